"""Graph work as iterated DataFrame joins: closure, components, parent walks.

Each loop keeps its state in a DataFrame that is checkpointed to the shared
folder every round, so plans stay small and a lost executor only costs the
current round.  Convergence is tested with a cheap emptiness check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studgrid.operators.sizing import without_matches
from studgrid.operators.sizing import cut_lineage as _ckpt


def transitive_closure(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Every (ancestor, descendant) pair joined by a directed path, with its shortest length.

    The longest known distance doubles every round: a pair at distance
    ``reach + d`` passes a node at distance ``reach`` exactly, from which the
    rest is known already.  So only the pairs at that distance are extended,
    each pair is found once, and a path of 1,000 edges takes ten rounds.  A
    node is its own descendant only through a loop.
    """
    pair = ["ancestor", "descendant"]
    known = _ckpt(
        edges.select(F.col(src).alias("ancestor"), F.col(dst).alias("descendant"))
        .dropna().distinct().withColumn("min_depth", F.lit(1))
    )
    reach = 1
    while True:
        far = known.where(F.col("min_depth") == reach).select("ancestor", F.col("descendant").alias("_via"))
        rest = known.select(F.col("ancestor").alias("_via"), "descendant", (F.col("min_depth") + reach).alias("min_depth"))
        longer = far.join(rest, "_via").groupBy(*pair).agg(F.min("min_depth").alias("min_depth"))
        new = _ckpt(without_matches(longer, known, pair, right_distinct=True))
        if new.isEmpty():
            return known
        known = known.unionByName(new)
        reach *= 2


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "node", a: str = "a", b: str = "b") -> DataFrame:
    """Label every node with the smallest node of its undirected connected component.

    Rounds alternate neighbour-minimum propagation with one pointer jump
    (a node adopts its label's label), which shortens long chains; the loop
    stops when no label changes.  Nodes without edges take no part in the
    rounds.  Returns ``(node, component)``.
    """
    und = _ckpt(
        edges.select(F.col(a).alias("_u"), F.col(b).alias("_v"))
        .unionByName(edges.select(F.col(b).alias("_u"), F.col(a).alias("_v")))
        .where(F.col("_u").isNotNull() & F.col("_v").isNotNull() & (F.col("_u") != F.col("_v")))
        .distinct()
    )
    ends = und.select(F.col("_u").alias("_n")).distinct().withColumn("_linked", F.lit(True))
    every = _ckpt(nodes.select(F.col(node).alias("_n")).distinct().join(ends, "_n", "left"))
    labels = every.where("_linked").select("_n", F.col("_n").alias("_l"))
    while True:
        msgs = und.join(labels.withColumnRenamed("_n", "_u"), "_u").select(F.col("_v").alias("_n"), "_l")
        # A node's own label comes along, so that changes show without another join.
        own = labels.withColumn("_old", F.col("_l"))
        cand = own.unionByName(msgs, allowMissingColumns=True).groupBy("_n").agg(F.min("_l").alias("_c"), F.max("_old").alias("_old"))
        new = _ckpt(
            cand.join(cand.select(F.col("_n").alias("_c"), F.col("_c").alias("_cc")), "_c", "left")
            .select("_n", F.least(F.col("_c"), F.coalesce(F.col("_cc"), F.col("_c"))).alias("_l"), "_old")
        )
        labels = new.drop("_old")
        if new.where("_l <> _old").isEmpty():
            break
    alone = every.where("_linked IS NULL").select("_n", F.col("_n").alias("_l"))
    return labels.unionByName(alone).select(F.col("_n").alias(node), F.col("_l").alias("component"))


def walk_to_root(tree: DataFrame, id_col: str = "id", parent_col: str = "parent_id") -> DataFrame:
    """Follow parent pointers from every node until a root, a missing parent, or a repeat.

    Returns ``(id, status, root_id, path, loop)`` where ``path`` lists the
    nodes reached from the node upward (itself first), ``status`` is 'ok'
    (reached a null parent), 'orphan' (reached a parent that is not a node)
    or 'cycle' (reached a node a second time), and ``loop`` holds the members
    of the loop reached, for 'cycle' rows.
    """
    links = tree.select(F.col(id_col).alias("_cur"), F.col(parent_col).alias("_p"))
    ids = tree.select(F.col(id_col).alias("_p")).distinct().withColumn("_exists", F.lit(True))
    nodes_info = links.join(ids, "_p", "left")
    state = tree.select(
        F.col(id_col).alias("id"), F.col(id_col).alias("_cur"), F.array(F.col(id_col)).alias("path")
    )
    done = None
    while True:
        step = state.join(nodes_info, "_cur")
        status = (
            F.when(F.col("_p").isNull(), F.lit("ok"))
            .when(F.col("_exists").isNull(), F.lit("orphan"))
            .when(F.array_contains("path", F.col("_p")), F.lit("cycle"))
        )
        step = _ckpt(step.withColumn("status", status))
        pos = F.array_position("path", F.col("_p")).cast("int")
        finished = step.where(F.col("status").isNotNull()).select(
            "id",
            "status",
            F.element_at("path", -1).alias("root_id"),
            "path",
            F.when(F.col("status") == "cycle", F.slice("path", pos, F.size("path") - pos + 1)).alias("loop"),
        )
        done = finished if done is None else _ckpt(done.unionByName(finished))
        state = step.where(F.col("status").isNull()).select(
            "id", F.col("_p").alias("_cur"), F.concat("path", F.array(F.col("_p"))).alias("path")
        )
        state = _ckpt(state)
        if state.isEmpty():
            break
    return _ckpt(done)
