"""Which captures of web pages were on a URL list when they were fetched.

List entries are dated: a host or domain is added one day and may be removed
on another.  They become intervals, and each capture is judged by those that
hold on the day of its fetch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def host_of(url: Column) -> Column:
    """The host of a URL in lower case, without user, port and final dot; empty if there is none."""
    return F.regexp_replace(F.regexp_extract(F.lower(F.trim(url)), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1), r"\.$", "")


def entry_intervals(entries: DataFrame) -> DataFrame:
    """``(list_name, domain, since, until)``: when each domain was listed; ``until`` is null if it still is.

    ``entries`` has ``(list_name, domain, day, listed)``.  Of several entries
    for one day, one that lists the domain wins; entries without a domain or
    day are ignored.  As a domain keeps one entry for each day, its history is
    short however often it is repeated.
    """
    daily = (
        entries.where("domain IS NOT NULL AND day IS NOT NULL AND listed IS NOT NULL")
        .groupBy("list_name", F.regexp_replace(F.lower(F.trim("domain")), r"^\.|\.$", "").alias("domain"),
                 F.to_date("day").alias("since"))
        .agg(F.max("listed").alias("listed"))
    )
    following = Window.partitionBy("list_name", "domain").orderBy("since")
    return daily.withColumn("until", F.lead("since").over(following)).where("listed").drop("listed")


def judge_captures(captures: DataFrame, entries: DataFrame, url: str = "url", fetched: str = "fetched_at") -> DataFrame:
    """``captures`` with ``host``, ``list_names`` and ``listed``, as of the day of the fetch.

    An entry covers its domain and all hosts below it.  Captures without a URL,
    a host or a time of fetch are on no list.  Each host is judged once for each
    day, so a host with very many captures costs no more than others.  Columns
    named like the new ones are replaced.
    """
    rows = captures.drop("host", "list_names", "listed").withColumn(
        "host", F.coalesce(host_of(F.col(url)), F.lit(""))).withColumn("_day", F.to_date(fetched))
    visits = rows.where("host <> '' AND _day IS NOT NULL").select("host", "_day").distinct()
    labels = F.split("host", r"\.")
    above = visits.withColumn("domain", F.explode(F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))))
    matched = (
        above.join(entry_intervals(entries), "domain")
        .where((F.col("_day") >= F.col("since")) & (F.col("until").isNull() | (F.col("_day") < F.col("until"))))
        .groupBy("host", "_day").agg(F.array_sort(F.collect_set(F.coalesce("list_name", F.lit("")))).alias("list_names"))
    )
    return (
        rows.join(matched, ["host", "_day"], "left")
        .withColumn("list_names", F.coalesce("list_names", F.array().cast("array<string>")))
        .withColumn("listed", F.size("list_names") > 0)
        .select(*[c for c in captures.columns if c not in ("host", "list_names", "listed")], "host", "list_names", "listed")
    )
