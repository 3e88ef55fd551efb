"""Inventories as baskets of parts: frequent pairs, recommendations, near-duplicate inventories.

Pair counting follows the A-priori rule: a pair can only be frequent when
both parts are, and at most ``lines / min_support`` parts can be frequent,
so the item filter has a size bound that does not grow with the number of
baskets and pairs are only formed between frequent parts.  Baskets that hold
the same frequent parts are counted, and given recommendations, as one.

Similar inventories are found by prefix filtering, which is exact for a
Jaccard threshold: items are ordered rarest first, and two sets with
Jaccard >= t must share one of the first ``n - ceil(t * n) + 1`` items of
each, so only sets sharing a prefix item are ever compared.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from studgrid.operators.numbering import number_rows
from studgrid.operators.sizing import cut_lineage


def baskets(inventory_parts: DataFrame) -> DataFrame:
    """Distinct (inventory_id, part_num) pairs: each inventory's set of parts."""
    return inventory_parts.where(F.col("inventory_id").isNotNull() & F.col("part_num").isNotNull()).select(
        "inventory_id", "part_num"
    ).distinct()


def default_min_support(n_baskets: int, share: float = 0.01) -> int:
    """``share`` of the baskets, rounded up (at least 1)."""
    from decimal import Decimal

    return max(1, math.ceil(Decimal(str(share)) * n_baskets))


def _common_contents(inventory_parts: DataFrame, min_support: int | None) -> tuple[DataFrame, int]:
    """``(inventory_id, held)``: each basket's parts in order, without those on too few lines to be frequent; and the support."""
    lines = inventory_parts.where(F.col("inventory_id").isNotNull() & F.col("part_num").isNotNull())
    support = min_support if min_support is not None else default_min_support(lines.select("inventory_id").distinct().count())
    # A part is on at least as many lines as in baskets.
    common = lines.groupBy("part_num").agg(F.count("*").alias("n")).where(F.col("n") >= support)
    held = baskets(lines.join(common, "part_num", "left_semi"))
    return cut_lineage(held.groupBy("inventory_id").agg(F.array_sort(F.collect_list("part_num")).alias("held"))), support


def _frequent_pairs(contents: DataFrame, support: int) -> DataFrame:
    """Pairs in at least ``support`` of the baskets whose different ``held`` parts occur ``n`` times each."""
    items = contents.select("n", "held", F.posexplode("held").alias("_at", "part_a"))
    pairs = (
        items.select("n", "part_a", F.explode(F.slice("held", F.col("_at") + 2, F.size("held"))).alias("part_b"))
        .groupBy("part_a", "part_b")
        .agg(F.sum("n").alias("support"))
        .where(F.col("support") >= support)
    )
    counts = items.groupBy("part_a").agg(F.sum("n").alias("_na"))
    na, nb = counts, counts.toDF("part_b", "_nb")
    return pairs.join(na, "part_a").join(nb, "part_b").select(
        "part_a",
        "part_b",
        "support",
        (F.col("support") / F.col("_na")).alias("confidence_ab"),
        (F.col("support") / F.col("_nb")).alias("confidence_ba"),
    )


def _different(contents: DataFrame) -> DataFrame:
    return cut_lineage(contents.groupBy("held").agg(F.count("*").alias("n")))


def frequent_part_pairs(inventory_parts: DataFrame, min_support: int | None = None) -> DataFrame:
    """Part pairs held by at least ``min_support`` baskets, with confidence both ways."""
    contents, support = _common_contents(inventory_parts, min_support)
    return _frequent_pairs(_different(contents), support)


def part_recommendations(
    inventory_parts: DataFrame, parts: DataFrame, k: int = 5, min_support: int | None = None
) -> DataFrame:
    """Up to ``k`` parts per inventory that it lacks, scored by association-rule confidence.

    Rules a -> b come from frequent pairs (both directions); an inventory
    holding a is recommended b with the rule's confidence, the best rule per
    (inventory, part) counting.  Only catalog parts are recommended.
    """
    contents, support = _common_contents(inventory_parts, min_support)
    different = _different(contents)
    pairs = cut_lineage(_frequent_pairs(different, support))
    rules = pairs.select(F.col("part_a").alias("_from"), F.col("part_b").alias("part_num"), F.col("confidence_ab").alias("score")).unionByName(
        pairs.select(F.col("part_b").alias("_from"), F.col("part_a").alias("part_num"), F.col("confidence_ba").alias("score"))
    )
    rules = rules.join(parts.select("part_num"), "part_num", "left_semi")
    # All parts of rules are frequent, so ``held`` tells whether a basket has them.
    scored = (
        different.select("held", F.explode("held").alias("_from"))
        .join(rules, "_from")
        .where(~F.array_contains("held", F.col("part_num")))
        .groupBy("held", "part_num")
        .agg(F.max("score").alias("score"))
    )
    w = Window.partitionBy("held").orderBy(F.desc("score"), F.asc("part_num"))
    best = scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return contents.join(best, "held").select("inventory_id", "part_num", "score", F.col("rank").cast("int"))


# Fixed fractions at which each set's item ranks are sketched; the prefix
# bound of a set is read at the smallest fraction that covers its prefix.
_PREFIX_FRACTIONS = [round(0.01 * i, 2) for i in range(1, 21)] + [round(0.05 * i, 2) for i in range(5, 21)]
_SKETCH_ACCURACY = 10_000


def similar_inventory_pairs(inventory_parts: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Inventory pairs whose (part, color) sets have Jaccard similarity >= ``threshold``.

    Inventories with equal sets are compared as one, and the pairs found are
    then spelled out for all of them.  So a part that very many small
    inventories consist of is compared once for each different set.
    """
    items = cut_lineage(
        inventory_parts.where(F.col("inventory_id").isNotNull())
        .select("inventory_id", F.struct("part_num", "color_id").alias("item"))
        .distinct()
    )
    # The size and two independent 64-bit hashes of a set stand for it.
    content = [F.count("*").alias("_n"), F.bit_xor(F.xxhash64("item")).alias("_x"),
               F.bit_xor(F.xxhash64(F.lit(1), "item")).alias("_y")]
    contents = items.groupBy("inventory_id").agg(*content)
    firsts = contents.groupBy("_n", "_x", "_y").agg(F.min("inventory_id").alias("_first"))
    sized = cut_lineage(contents.join(firsts, ["_n", "_x", "_y"]).select("_first", "inventory_id", "_n"))
    members = sized.drop("_n")
    different = sized.where("_first = inventory_id").select("inventory_id", "_n")
    # A set is at best as similar to a different one as to itself with one more item, so small sets need no comparison.
    large = different.where(F.col("_n") / (F.col("_n") + 1) >= F.lit(threshold))
    found = _similar_sets(cut_lineage(items.join(large, "inventory_id", "left_semi")), threshold)
    itself = different.select(F.col("inventory_id").alias("inventory_a"), F.col("inventory_id").alias("inventory_b"),
                              F.lit(1.0).alias("jaccard"))
    return (
        found.unionByName(itself)
        .join(members.toDF("inventory_a", "_a"), "inventory_a")
        .join(members.toDF("inventory_b", "_b"), "inventory_b")
        .where("inventory_a <> inventory_b OR _a < _b")
        .select(F.least("_a", "_b").alias("inventory_a"), F.greatest("_a", "_b").alias("inventory_b"), "jaccard")
    )


def _similar_sets(items: DataFrame, threshold: float) -> DataFrame:
    """Pairs of the different sets ``(inventory_id, item)`` that are similar enough.

    Exact: every qualifying pair is found (prefix filtering), and the
    reported Jaccard value is computed from the true intersection.  A set's
    prefix is taken as its items whose global rank is at most an upper bound
    of the rank of its ``p``-th rarest item, read from a mergeable quantile
    sketch of the set's item ranks (rank error at most ``n / accuracy``), so
    no set is ever sorted in one task and the prefix is never too short.
    """
    freq = items.groupBy("item").agg(F.count("*").alias("_f"))
    ranked = number_rows(freq, [F.col("_f").asc(), F.col("item").asc()], id_col="_rank")
    with_rank = cut_lineage(items.join(ranked.select("item", "_rank"), "item"))
    t = F.lit(str(threshold)).cast("decimal(12,10)")
    fractions = F.array(*[F.lit(q) for q in _PREFIX_FRACTIONS])
    stats = with_rank.groupBy("inventory_id").agg(
        F.count("*").alias("_n"),
        F.percentile_approx("_rank", _PREFIX_FRACTIONS, _SKETCH_ACCURACY).alias("_q"),
    )
    need = (F.col("_n") - F.ceil(t * F.col("_n")) + 1) / F.col("_n") + F.lit(2.0 / _SKETCH_ACCURACY)
    first_cover = F.array_position(F.transform(fractions, lambda q: q >= need), True)
    bound = F.when(first_cover > 0, F.element_at("_q", first_cover.cast("int"))).otherwise(F.lit(None))
    limits = stats.select("inventory_id", "_n", bound.alias("_bound"))
    prefix = with_rank.join(limits, "inventory_id").where(
        F.col("_bound").isNull() | (F.col("_rank") <= F.col("_bound"))
    ).select("inventory_id", "_rank", "_n")
    a = prefix.select(F.col("inventory_id").alias("inventory_a"), "_rank", F.col("_n").alias("_na"))
    b = prefix.select(F.col("inventory_id").alias("inventory_b"), "_rank", F.col("_n").alias("_nb"))
    candidates = (
        a.join(b, "_rank")
        .where(
            (F.col("inventory_a") < F.col("inventory_b"))
            & (F.col("_nb") >= t * F.col("_na"))
            & (F.col("_na") >= t * F.col("_nb"))
        )
        .select("inventory_a", "inventory_b", "_na", "_nb")
        .distinct()
    )
    common = (
        candidates.join(items.withColumnRenamed("inventory_id", "inventory_a"), "inventory_a")
        .join(items.withColumnRenamed("inventory_id", "inventory_b"), ["inventory_b", "item"], "left_semi")
        .groupBy("inventory_a", "inventory_b", "_na", "_nb")
        .agg(F.count("*").alias("_c"))
    )
    jac = F.col("_c") / (F.col("_na") + F.col("_nb") - F.col("_c"))
    return common.select("inventory_a", "inventory_b", jac.alias("jaccard")).where(F.col("jaccard") >= F.lit(threshold))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect), brute force over every pair in a basket.

FREQUENT_PART_PAIRS_SQL = """
WITH b AS (SELECT DISTINCT inventory_id, part_num FROM inventory_parts),
ms AS (SELECT greatest(1, ceil(0.01 * count(DISTINCT inventory_id))) AS m FROM b),
i AS (SELECT part_num, count(*) AS c FROM b GROUP BY 1),
p AS (SELECT x.part_num AS a, y.part_num AS bb, count(*) AS s
      FROM b x JOIN b y ON x.inventory_id = y.inventory_id AND x.part_num < y.part_num GROUP BY 1, 2)
SELECT a AS part_a, bb AS part_b, s AS support, s / ia.c AS confidence_ab, s / ib.c AS confidence_ba
FROM p JOIN i ia ON ia.part_num = a JOIN i ib ON ib.part_num = bb
WHERE s >= (SELECT m FROM ms)
"""

SIMILAR_INVENTORY_PAIRS_SQL = """
WITH it AS (SELECT DISTINCT inventory_id, part_num, color_id FROM inventory_parts),
sz AS (SELECT inventory_id, count(*) AS n FROM it GROUP BY 1),
c AS (SELECT a.inventory_id AS ia, b.inventory_id AS ib, count(*) AS c
      FROM it a JOIN it b ON a.part_num = b.part_num AND a.color_id = b.color_id AND a.inventory_id < b.inventory_id
      GROUP BY 1, 2)
SELECT ia AS inventory_a, ib AS inventory_b, c / (sa.n + sb.n - c) AS jaccard
FROM c JOIN sz sa ON sa.inventory_id = ia JOIN sz sb ON sb.inventory_id = ib
WHERE c / (sa.n + sb.n - c) >= 0.9
"""
