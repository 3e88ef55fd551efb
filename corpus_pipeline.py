"""From raw documents to a training mixture, in five stages.

Each stage takes a session, the documents that the stage before kept and the
folder of the other tables, and returns a DataFrame.  All but the last return
documents with the columns they had.  ``run`` applies them in turn and writes
every stage's result, so that a stage begins from files, whatever was lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from studgrid.llm.mixture import Mixture
from studgrid.llm.near_duplicates import near_duplicates
from studgrid.llm.passages import find_passages
from studgrid.llm.private_data import replace_private_data
from studgrid.llm.quality import classify_quality
from studgrid.llm.runs import SOURCE_WEIGHTS, SURROGATE_KEY
from studgrid.llm.store import stored
from studgrid.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return classify_quality(docs, read_table(spark, base, "labels")).where("accepted").select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of near copies, one row for each id; rows without an id stay."""
    copies = near_duplicates(docs).where("NOT kept").select("doc_id")
    row = F.row_number().over(Window.partitionBy("doc_id").orderBy("text"))
    return docs.join(copies, "doc_id", "left_anti").withColumn("_row", row).where(
        "_row = 1 OR doc_id IS NULL").select(*docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    return find_passages(docs, read_table(spark, base, "benchmark")).where("size(hits) = 0").select(*docs.columns)


def hide_private_data(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The same documents with surrogates for personal data and secrets."""
    return replace_private_data(docs, SURROGATE_KEY).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The mixture: blocks of text in their order, with their source and documents."""
    return Mixture(docs, SOURCE_WEIGHTS).blocks()


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark", drop_benchmark_copies),
    ("private data", hide_private_data),
    ("mixture", mix_sources),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """The training mixture of the documents in a folder of tables."""
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base), name.replace(" ", "-"))
    return docs
