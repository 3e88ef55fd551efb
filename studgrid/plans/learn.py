"""Learning from part names: category prediction and name clusters (Spark ML pipelines).

Names are normalised first: case, surrounding white space and the ``×``
sign written for ``x`` make no difference.  Features are hashed word and
word-pair counts, so the feature space has a fixed size however many
distinct words the catalog holds.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, IDF, NGram, Normalizer, RegexTokenizer, SQLTransformer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studgrid.functions import edge_trim
from studgrid.operators.numbering import number_rows
from studgrid.operators.ranking import top_k_with_ties


def normalized_name(col: str = "name"):
    """Lower case, surrounding white space removed, '×' read as 'x'."""
    return F.lower(edge_trim(F.regexp_replace(F.coalesce(F.col(col), F.lit("")), "×", "x")))


def _features(num_features: int) -> list:
    return [
        RegexTokenizer(inputCol="_text", outputCol="_words", pattern="[^a-z0-9]+", minTokenLength=1),
        NGram(n=2, inputCol="_words", outputCol="_pairs"),
        SQLTransformer(statement="SELECT *, concat(_words, _pairs) AS _terms FROM __THIS__"),
        HashingTF(inputCol="_terms", outputCol="_tf", numFeatures=num_features),
    ]


def shape_phrase(text_col: str = "_text"):
    """The leading words of a name before its first size or number (the shape)."""
    return F.trim(F.regexp_extract(F.col(text_col), r"^([^0-9]*?)(\s+[0-9(]|$)", 1))


def _shape_features(num_features: int) -> list:
    """Shape words, the whole shape phrase as one term, and marks for prints and patterns."""
    return [
        SQLTransformer(
            statement=(
                "SELECT *, concat(split(_shape, ' '), array(concat('shape:', _shape)), "
                "CASE WHEN _text LIKE '%print%' THEN array('mark:print') ELSE array() END, "
                "CASE WHEN _text LIKE '%pattern%' THEN array('mark:pattern') ELSE array() END) AS _terms "
                "FROM __THIS__"
            )
        ),
        HashingTF(inputCol="_terms", outputCol="_tf", numFeatures=num_features),
    ]


def holdout_flags(parts: DataFrame) -> DataFrame:
    """``(part_num, _holdout)``: parts whose 0-based position in part-number order is divisible by 5."""
    pos = number_rows(parts.select("part_num"), [F.col("part_num").asc()], id_col="_pos", start=0)
    return pos.select("part_num", (F.col("_pos") % 5 == 0).alias("_holdout"))


def part_category_classifier(parts: DataFrame, part_categories: DataFrame, num_features: int = 1 << 12) -> DataFrame:
    """A predicted category and its probability for every part (multinomial naive Bayes).

    Trained on parts outside the holdout whose category exists; predicts
    every part, unknown categories included.
    """
    data = (
        parts.select("part_num", "part_cat_id", normalized_name().alias("_text"))
        .withColumn("_shape", shape_phrase())
        .join(holdout_flags(parts), "part_num")
    )
    known = part_categories.select(F.col("id").alias("part_cat_id"))
    train = data.where(~F.col("_holdout")).join(known, "part_cat_id", "left_semi").withColumn(
        "_label_text", F.col("part_cat_id").cast("string")
    )
    indexer = StringIndexer(inputCol="_label_text", outputCol="_label", stringOrderType="alphabetAsc")
    pipe = Pipeline(stages=_shape_features(num_features) + [indexer, NaiveBayes(featuresCol="_tf", labelCol="_label", smoothing=0.5)])
    model = pipe.fit(train)
    labels = model.stages[-2].labels
    spark = parts.sparkSession
    label_map = spark.createDataFrame([(float(i), int(v)) for i, v in enumerate(labels)], "prediction double, predicted_cat_id bigint")
    scored = model.transform(data.withColumn("_label_text", F.lit(labels[0])))
    return scored.join(F.broadcast(label_map), "prediction").select(
        "part_num", "predicted_cat_id", F.array_max(vector_to_array("probability")).alias("confidence")
    )


def part_name_clusters(parts: DataFrame, k: int = 100, num_features: int = 1 << 12, seed: int = 7) -> DataFrame:
    """Parts grouped by name text into ``k`` clusters, with k-means over tf-idf of words and word pairs.

    Returns ``(part_num, cluster_id, cluster_size, cluster_terms)``, where
    the terms are the three words most frequent among the cluster's names.
    """
    data = parts.select("part_num", normalized_name().alias("_text"))
    stages = _features(num_features) + [
        IDF(inputCol="_tf", outputCol="_tfidf"),
        Normalizer(inputCol="_tfidf", outputCol="_vec"),
        KMeans(featuresCol="_vec", predictionCol="cluster_id", k=k, seed=seed, maxIter=30),
    ]
    model = Pipeline(stages=stages).fit(data)
    assigned = model.transform(data).select("part_num", "cluster_id", "_words")
    sizes = assigned.groupBy("cluster_id").agg(F.count("*").alias("cluster_size"))
    word_counts = (
        assigned.select("cluster_id", F.explode(F.array_distinct("_words")).alias("w"))
        .where(F.length("w") > 1)
        .groupBy("cluster_id", "w")
        .agg(F.count("*").alias("c"))
    )
    best = top_k_with_ties(word_counts, ["cluster_id"], "c", 3, "w", rank_col="_r")
    top = best.groupBy("cluster_id").agg(
        F.slice(F.sort_array(F.collect_list(F.struct((-F.col("c")).alias("neg"), "w"))), 1, 3).alias("_top")
    )
    return (
        assigned.join(sizes, "cluster_id")
        .join(top, "cluster_id", "left")
        .select(
            "part_num",
            F.col("cluster_id").cast("int"),
            "cluster_size",
            F.concat_ws(" ", F.transform("_top", lambda s: s["w"])).alias("cluster_terms"),
        )
    )


def part_category_review(parts: DataFrame, part_categories: DataFrame, min_confidence: float = 0.8) -> DataFrame:
    """Parts whose name points to another category with high confidence, for a catalog review.

    Includes parts whose category id names no category.  Returns the
    assigned and the predicted category with the prediction's confidence.
    """
    pred = part_category_classifier(parts, part_categories)
    return (
        parts.select("part_num", "name", "part_cat_id")
        .join(pred, "part_num")
        .where(
            (F.col("confidence") >= F.lit(min_confidence))
            & (F.col("part_cat_id").isNull() | (F.col("part_cat_id") != F.col("predicted_cat_id")))
        )
        .select("part_num", "name", "part_cat_id", "predicted_cat_id", "confidence")
    )
