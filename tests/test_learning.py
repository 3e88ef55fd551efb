"""The name classifier's held-out accuracy and the clusters' coverage."""

from pyspark.sql import functions as F

from studgrid import runs
from studgrid.plans import learn
from tests.conftest import data_dir


def test_classifier_holdout_accuracy_and_consistency(spark):
    base = data_dir("sf0.01")
    parts = spark.read.parquet(base + "/parts.parquet")
    cats = spark.read.parquet(base + "/part_categories.parquet")
    pred = runs.part_category_classifier(spark, base)
    assert pred.count() == parts.count()
    assert pred.join(cats.select(F.col("id").alias("predicted_cat_id")), "predicted_cat_id", "left_anti").count() == 0
    assert pred.where((F.col("confidence") < 0) | (F.col("confidence") > 1)).count() == 0
    hold = learn.holdout_flags(parts).where("_holdout")
    scored = (
        pred.join(hold, "part_num")
        .join(parts.select("part_num", "part_cat_id", "name"), "part_num")
        .join(cats.select(F.col("id").alias("part_cat_id")), "part_cat_id", "left_semi")
    )
    acc = scored.agg(F.avg((F.col("predicted_cat_id") == F.col("part_cat_id")).cast("double"))).first()[0]
    assert acc >= 0.6, acc
    by_name = pred.join(parts.select("part_num", learn.normalized_name().alias("k")), "part_num")
    assert by_name.groupBy("k").agg(F.countDistinct("predicted_cat_id").alias("n")).where("n > 1").count() == 0


def test_clusters_cover_every_part_once(spark):
    base = data_dir("sf0.001")
    out = runs.part_name_clusters(spark, base)
    parts = spark.read.parquet(base + "/parts.parquet")
    assert out.count() == parts.count() == out.select("part_num").distinct().count()
    sizes = out.groupBy("cluster_id").agg(F.count("*").alias("n"), F.first("cluster_size").alias("s"))
    assert sizes.where("n != s").count() == 0


def test_review_lists_confident_disagreements(spark):
    base = data_dir("sf0.01")
    review = runs.part_category_review(spark, base)
    rows = review.collect()
    assert rows and all(r.confidence >= 0.8 and r.part_cat_id != r.predicted_cat_id for r in rows)
    pred = {r.part_num: r.predicted_cat_id for r in runs.part_category_classifier(spark, base).collect()}
    assert all(pred[r.part_num] == r.predicted_cat_id for r in rows)
