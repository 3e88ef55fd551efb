"""Mixing sources to target weights, in blocks of a fixed number of words.

The words of each source are packed into blocks.  Every source gets as many
slots of the mixture as its target needs, and a multinomial draw tells how many
of them lie in each output shard.  Shards are then filled side by side: a
source's slots take its blocks in the order of a pseudorandom permutation, and
join them by index.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from studgrid.llm.store import stored

WORD = r"[^\x20\x09-\x0D]+"
# Between a word's last white space and the next word, so that pieces keep the white space after each word.
_BREAK = r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])"
_ROUNDS = 16
_PER_BUCKET = 5000
_PER_TASK = 10_000


def permuted(at: Column, size: Column, *keys: Column) -> Column:
    """Where a pseudorandom permutation of ``0 .. size - 1`` puts ``at``.

    Each round mirrors the numbers about a random point and lets a hash of the
    pair decide whether its two members change places.
    """
    def swap(x: Column, r: Column) -> Column:
        mirror = F.pmod(F.pmod(F.xxhash64(r, *keys), size) + size - x, size)
        return F.when(F.pmod(F.xxhash64(F.greatest(x, mirror), r, *keys), F.lit(2)) == 0, mirror).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(_ROUNDS)), at.cast("long"), swap)


def source_targets(sizes: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """One row for each source: number, size, target and the number of its blocks and slots.

    Targets follow the weights and stop at ``most`` times a source's size; what
    is cut off goes to the others by weight.  Sources are sorted by the level
    at which they fill up, so one pass over running sums finds the final level.
    """
    cycle = F.array(*map(F.lit, weights))
    by_name, filling = Window.orderBy(F.col("source").asc_nulls_last()), Window.orderBy("_fills", "source_no")
    earlier = filling.rowsBetween(Window.unboundedPreceding, -1)
    numbered = (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("source_no", F.row_number().over(by_name))
        .withColumn("_weight", F.element_at(cycle, F.pmod(F.col("source_no") - 1, len(weights)) + 1))
        .withColumn("_fills", most * F.col("source_size") / F.col("_weight"))
    )
    every = Window.partitionBy()
    left = F.lit(share) * F.sum("source_size").over(every) - F.coalesce(
        F.sum(most * F.col("source_size")).over(earlier), F.lit(0.0))
    others = F.sum("_weight").over(every) - F.coalesce(F.sum("_weight").over(earlier), F.lit(0.0))
    levelled = numbered.withColumn("_level", left / others)
    # The first source that doesn't fill up sets the level for all later ones.
    open_at = F.when(F.col("_fills") >= F.col("_level"), F.struct("_fills", "source_no", "_level"))
    level = F.min(open_at).over(every)["_level"]
    return levelled.withColumn("_final", level).withColumn(
        "target", F.least(most * F.col("source_size"), F.coalesce(F.col("_final") * F.col("_weight"), F.lit(float("inf"))))
    ).select("source", "source_no", "source_size", "target")


class Mixture:
    """A planned mixture of ``documents``; its words are counted and its shards drawn at once, texts are
    read when a result is asked for.

    ``share`` is the mixture's size in proportion to all words, ``most`` how
    often a source (and so a document) may be repeated.  A null or empty text
    has no words and is never taken; a null source is a source like others,
    the last.  Rows that repeat an id are packed one after the other.
    """

    def __init__(self, documents: DataFrame, weights: list[float], share: float = 1.5, most: int = 2,
                 block_words: int = 256, shard_slots: int = 4096, seed: int = 1, key: str = "doc_id",
                 text: str = "text", source: str = "source"):
        self.block_words, self.shard_slots, self.seed = block_words, shard_slots, seed
        self.rows = documents.select(F.col(key).alias("id"), F.col(source).alias("source"), F.col(text).alias("text"))
        self.rows = self.rows.withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"))
        buckets = 1 + documents.count() // _PER_BUCKET
        self.rows = self.rows.withColumn("bucket", F.pmod(F.xxhash64("id"), F.lit(buckets)))
        sums = stored(self.rows.groupBy("source", "bucket").agg(F.sum("size").alias("size")), "sizes")
        blocks = F.ceil(F.col("source_size") / block_words)
        self.sources = stored(
            source_targets(sums, weights, share, most)
            .withColumn("blocks", blocks)
            .withColumn("slots", F.when(blocks > 0, F.least(most * blocks, F.round(
                F.col("target") * blocks / F.col("source_size")).cast("long"))).otherwise(F.lit(0)).cast("long")), "sources")
        self.tasks = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        self.counts = stored(self.shard_counts(), "counts")
        before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
        self.offsets = sums.withColumn("offset", F.coalesce(F.sum("size").over(before), F.lit(0))).drop("size").join(
            self.sources.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s"))).drop("_s")

    def placed(self) -> DataFrame:
        """Every document with the position of its first word among its source's words."""
        before = Window.partitionBy("source", "bucket").orderBy("id", "size").rowsBetween(Window.unboundedPreceding, -1)
        offsets = self.offsets.select(F.col("source").alias("_s"), F.col("bucket").alias("_b"), "offset", "source_no",
                                      "source_size", "target")
        return (
            self.rows.withColumn("begin", F.coalesce(F.sum("size").over(before), F.lit(0)))
            .join(offsets, F.col("source").eqNullSafe(F.col("_s")) & (F.col("bucket") == F.col("_b"))).drop("_s", "_b")
            .withColumn("begin", F.col("begin") + F.col("offset"))
        )

    def shard_counts(self) -> DataFrame:
        """``(shard, source_no, blocks, n, first)``: the slots that each source gets in each shard.

        A source's slots fall on the shards at random, so its counts are a
        multinomial draw that adds up to what its target needs.  ``first`` is
        the number of its slots in earlier shards.
        """
        shards = F.ceil(F.sum("slots").over(Window.partitionBy()) / self.shard_slots)
        chunk = F.lit(_PER_TASK).cast("long")
        parts = self.sources.withColumn("shards", shards).where("slots > 0").withColumn(
            "part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slots") - 1, chunk)))
        drawn = parts.repartition(self.tasks, "source_no", "part").withColumn("draw", F.explode(F.sequence(
            "part", F.least(F.col("part") + chunk, F.col("slots")) - 1)))
        shard = F.pmod(F.xxhash64(F.lit(self.seed), "source_no", "draw"), F.col("shards"))
        counts = drawn.groupBy("source_no", "blocks", shard.alias("shard")).agg(F.count("*").alias("n"))
        first = F.sum("n").over(Window.partitionBy("source_no").orderBy("shard")) - F.col("n")
        return counts.select("shard", "source_no", "blocks", "n", first.alias("first"))

    def slots(self) -> DataFrame:
        """``(shard, slot, source_no, block)``: which block of which source fills each slot of a shard."""
        # With a stated number of tasks the few rows of counts are not put into one.
        filled = self.counts.repartition(self.tasks, "shard").withColumn(
            "draw", F.explode(F.sequence("first", F.col("first") + F.col("n") - 1)))
        block = permuted(F.pmod("draw", "blocks"), F.col("blocks"), F.lit(self.seed), F.col("source_no"))
        mixed = Window.partitionBy("shard").orderBy(F.xxhash64(F.lit(self.seed), "draw", "source_no"), "source_no", "draw")
        return filled.select("shard", (F.row_number().over(mixed) - 1).alias("slot"), "source_no", block.alias("block"))

    def _pieces(self, placed: DataFrame, *columns: str) -> DataFrame:
        """A row for each block that a document has words in, with the words ``start`` to ``start + words``."""
        n = self.block_words
        last = F.floor((F.col("begin") + F.col("size") - 1) / n)
        pieces = placed.where("size > 0").withColumn("block", F.explode(F.sequence(F.floor(F.col("begin") / n), last)))
        start = F.greatest(F.lit(0), F.col("block") * n - F.col("begin"))
        stop = F.least(F.col("size"), (F.col("block") + 1) * n - F.col("begin"))
        return pieces.select("source_no", "block", start.alias("start"), (stop - start).alias("words"), *columns)

    def taken(self) -> DataFrame:
        """``(id, size, source_size, target, taken)`` for every document: the words the mixture takes of it."""
        placed = stored(self.placed().drop("text", "source", "bucket", "offset"), "placed")
        times = self.slots().groupBy("source_no", "block").agg(F.count("*").alias("times"))
        # Copies of a row lie at different positions, so the position tells them apart.
        taken = self._pieces(placed, "id", "begin").join(times.hint("merge"), ["source_no", "block"]).groupBy(
            "source_no", "begin").agg(F.sum(F.col("words") * F.col("times")).alias("taken"))
        full = placed.where("size > 0").join(taken, ["source_no", "begin"], "left")
        return full.unionByName(placed.where("size = 0").withColumn("taken", F.lit(0).cast("long"))).select(
            "id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))

    def blocks(self) -> DataFrame:
        """``(shard, slot, source, block, n_words, doc_ids, text)``: the mixture itself, a row for each slot."""
        parted = self.placed().where("size > 0").withColumn(
            "parts", F.split(F.regexp_replace("text", r"^[\x20\x09-\x0D]+", ""), _BREAK))
        n = self.block_words
        first = F.floor(F.col("begin") / n)
        cut = F.transform(F.sequence(first, F.floor((F.col("begin") + F.col("size") - 1) / n)), lambda b: F.struct(
            b.alias("block"),
            F.array_join(F.slice("parts", (F.greatest(F.lit(0), b * n - F.col("begin")) + 1).cast("int"),
                                 (F.least(F.col("size"), (b + 1) * n - F.col("begin"))
                                  - F.greatest(F.lit(0), b * n - F.col("begin"))).cast("int")), "").alias("text"),
            (F.least(F.col("size"), (b + 1) * n - F.col("begin"))
             - F.greatest(F.lit(0), b * n - F.col("begin"))).alias("words")))
        pieces = parted.select("source_no", "source", "id", "begin", F.explode(cut).alias("piece")).select(
            "source_no", "source", "id", "begin", "piece.*")
        packed = pieces.groupBy("source_no", "block").agg(
            F.first("source").alias("source"), F.sum("words").alias("n_words"),
            F.array_sort(F.collect_list(F.struct("begin", "id", "text"))).alias("parts"))
        # Slots are made from a few rows, so the planner would take them for few and broadcast them.
        return self.slots().hint("merge").join(packed, ["source_no", "block"]).select(
            "shard", "slot", "source", "block", "n_words", F.col("parts.id").alias("doc_ids"),
            F.array_join("parts.text", "\n").alias("text"))
