"""Hierarchies of the catalog: theme trees, part relationship graphs, nested sets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studgrid.operators.graph import connected_components, transitive_closure, walk_to_root
from studgrid.operators.sizing import cut_lineage as _ckpt
from studgrid.plans.catalog import _set_inventories


def theme_tree_paths(themes: DataFrame) -> DataFrame:
    """Root, depth and root-to-theme path of every theme, or its broken status."""
    walk = walk_to_root(themes)
    ok = F.col("status") != "cycle"
    return walk.select(
        "id",
        "status",
        F.when(ok, F.col("root_id")).alias("root_id"),
        F.when(ok, F.size("path") - 1).cast("int").alias("depth"),
        F.when(ok, F.reverse("path")).alias("path_ids"),
    )


def theme_cycles(themes: DataFrame) -> DataFrame:
    """Loops of theme parent pointers: smallest member, members ascending, length."""
    loops = walk_to_root(themes).where(F.col("status") == "cycle").select(F.array_sort("loop").alias("member_ids"))
    return loops.distinct().select(
        F.col("member_ids")[0].alias("cycle_id"),
        "member_ids",
        F.size("member_ids").cast("int").alias("cycle_length"),
    )


def theme_rollup_set_totals(themes: DataFrame, set_catalog: DataFrame) -> DataFrame:
    """Sets and declared pieces over each theme's subtree (itself and its descendants).

    A theme's ancestors are the themes its parent walk reaches before it
    stops; exploding each walk gives (ancestor, theme) membership pairs.
    """
    walk = walk_to_root(themes)
    member = walk.select(F.col("id").alias("theme_id"), F.explode(F.array_distinct("path")).alias("ancestor"))
    per_theme = set_catalog.groupBy("theme_id").agg(
        F.count("*").alias("n"), F.sum("num_parts").alias("p")
    )
    subtree = member.join(per_theme, "theme_id").groupBy("ancestor").agg(
        F.sum("n").alias("n_sets_subtree"), F.sum("p").alias("declared_parts_subtree")
    )
    return (
        themes.select(F.col("id").alias("theme_id"))
        .join(per_theme.select("theme_id", F.col("n").alias("n_sets_direct")), "theme_id", "left")
        .join(subtree.withColumnRenamed("ancestor", "theme_id"), "theme_id", "left")
        .select(
            "theme_id",
            F.coalesce("n_sets_direct", F.lit(0)).cast("bigint").alias("n_sets_direct"),
            F.coalesce("n_sets_subtree", F.lit(0)).cast("bigint").alias("n_sets_subtree"),
            F.coalesce("declared_parts_subtree", F.lit(0)).cast("bigint").alias("declared_parts_subtree"),
        )
    )


def _edges(part_relationships: DataFrame, rel_types) -> DataFrame:
    rels = part_relationships
    if rel_types is not None:
        types = [t for t in rel_types if t is not None]
        cond = F.col("rel_type").isin(types) if types else F.lit(False)
        if any(t is None for t in rel_types):
            cond = cond | F.col("rel_type").isNull()
        rels = rels.where(cond)
    return rels


def part_relationship_closure(part_relationships: DataFrame, rel_types=None) -> DataFrame:
    """Every ancestor-descendant pair of the relationship graph with its shortest distance."""
    rels = _edges(part_relationships, rel_types)
    closure = transitive_closure(rels, src="parent_part_num", dst="child_part_num")
    return closure.select("ancestor", "descendant", F.col("min_depth").cast("int"))


def part_variant_groups(parts: DataFrame, part_relationships: DataFrame, rel_types=None) -> DataFrame:
    """Connected families of parts: smallest member as group id, and group size."""
    known = parts.select(F.col("part_num").alias("_k"))
    rels = (
        _edges(part_relationships, rel_types)
        .join(known.withColumnRenamed("_k", "child_part_num"), "child_part_num", "left_semi")
        .join(known.withColumnRenamed("_k", "parent_part_num"), "parent_part_num", "left_semi")
    )
    comp = connected_components(parts.select("part_num"), rels, node="part_num", a="child_part_num", b="parent_part_num")
    sizes = comp.groupBy("component").agg(F.count("*").alias("group_size"))
    return comp.join(sizes, "component").select(
        "part_num", F.col("component").alias("group_id"), "group_size"
    )


def nested_set_part_explosion(
    set_catalog: DataFrame,
    inventories: DataFrame,
    inventory_sets: DataFrame,
    inventory_parts: DataFrame,
) -> DataFrame:
    """Each set's pieces including nested sets (times their quantities), to any depth.

    Sets are resolved bottom-up in rounds: a set is finished once every set
    nested in it is finished.  State is one row per set, never one per
    (set, descendant) pair.  Sets on a nesting loop, or containing one,
    never finish and get null totals and depths.
    """
    catalog = set_catalog.select("set_num").distinct()
    inv = _set_inventories(set_catalog, inventories)
    direct = (
        inventory_parts.where((F.col("is_spare") == F.lit(False)) & F.col("quantity").isNotNull())
        .groupBy("inventory_id")
        .agg(F.sum("quantity").alias("_q"))
    )
    nodes = _ckpt(
        catalog.join(inv, "set_num", "left")
        .join(direct, "inventory_id", "left")
        .select("set_num", "inventory_id", F.coalesce("_q", F.lit(0)).cast("bigint").alias("direct_parts"))
    )
    edges = _ckpt(
        inventory_sets.join(catalog.withColumnRenamed("set_num", "_c"), F.col("set_num") == F.col("_c"), "left_semi")
        .join(inv.withColumnRenamed("set_num", "_s"), "inventory_id")
        .groupBy("_s", F.col("set_num").alias("_c"))
        .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("_m"))
    )
    n_children = edges.groupBy("_s").agg(F.count("*").alias("_k"))
    pending = _ckpt(nodes.join(n_children.withColumnRenamed("_s", "set_num"), "set_num", "left"))
    done = _ckpt(
        pending.where(F.col("_k").isNull()).select(
            "set_num", "inventory_id", "direct_parts", F.col("direct_parts").alias("total_parts"), F.lit(0).alias("depth")
        )
    )
    pending = _ckpt(pending.where(F.col("_k").isNotNull()))
    while True:
        if pending.isEmpty():
            break
        ready_children = (
            edges.join(done.select(F.col("set_num").alias("_c"), "total_parts", "depth"), "_c")
            .groupBy("_s")
            .agg(
                F.count("*").alias("_ready"),
                F.sum(F.col("_m") * F.col("total_parts")).alias("_nested"),
                F.max("depth").alias("_deepest"),
            )
        )
        step = pending.join(ready_children.withColumnRenamed("_s", "set_num"), "set_num", "left")
        finished = step.where(F.col("_ready") == F.col("_k")).select(
            "set_num",
            "inventory_id",
            "direct_parts",
            (F.col("direct_parts") + F.col("_nested")).alias("total_parts"),
            (F.col("_deepest") + 1).alias("depth"),
        )
        finished = _ckpt(finished)
        if finished.isEmpty():
            break
        done = _ckpt(done.unionByName(finished))
        pending = _ckpt(pending.join(finished.select("set_num"), "set_num", "left_anti"))
    stuck = pending.select(
        "set_num", "inventory_id", "direct_parts",
        F.lit(None).cast("bigint").alias("total_parts"), F.lit(None).cast("int").alias("depth"),
    )
    return done.unionByName(stuck).where(F.col("inventory_id").isNotNull()).select(
        "set_num", "direct_parts", F.col("total_parts").cast("bigint"), F.col("depth").cast("int")
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect): the parent walk as a recursive query that
# stops at a root, a missing parent or a repeated theme.

_THEME_WALK = """
WITH RECURSIVE w(id, cur, path, status, nxt) AS (
    SELECT id, id, [id], CAST(NULL AS VARCHAR), CAST(NULL AS BIGINT) FROM themes
    UNION ALL
    SELECT w.id,
           CASE WHEN s.st IS NULL THEN t.parent_id ELSE w.cur END,
           CASE WHEN s.st IS NULL THEN list_append(w.path, t.parent_id) ELSE w.path END,
           s.st,
           t.parent_id
    FROM w
    JOIN themes t ON t.id = w.cur
    LEFT JOIN themes p ON p.id = t.parent_id
    CROSS JOIN LATERAL (
        SELECT CASE WHEN t.parent_id IS NULL THEN 'ok'
                    WHEN p.id IS NULL THEN 'orphan'
                    WHEN list_contains(w.path, t.parent_id) THEN 'cycle' END AS st
    ) s
    WHERE w.status IS NULL
)
SELECT id, status, path, nxt FROM w WHERE status IS NOT NULL
"""

THEME_TREE_PATHS_SQL = f"""
SELECT id, status,
       CASE WHEN status <> 'cycle' THEN path[-1] END AS root_id,
       CASE WHEN status <> 'cycle' THEN CAST(len(path) - 1 AS INTEGER) END AS depth,
       CASE WHEN status <> 'cycle' THEN list_reverse(path) END AS path_ids
FROM ({_THEME_WALK})
"""

THEME_CYCLES_SQL = f"""
SELECT DISTINCT m[1] AS cycle_id, m AS member_ids, CAST(len(m) AS INTEGER) AS cycle_length
FROM (SELECT list_sort(list_slice(path, list_position(path, nxt), len(path))) AS m
      FROM ({_THEME_WALK}) WHERE status = 'cycle')
"""

THEME_ROLLUP_SET_TOTALS_SQL = f"""
WITH member AS (SELECT DISTINCT id AS theme_id, unnest(path) AS ancestor FROM ({_THEME_WALK})),
per AS (SELECT theme_id, count(*) AS n, sum(num_parts) AS p FROM set_catalog GROUP BY 1),
sub AS (SELECT m.ancestor, sum(per.n) AS n, sum(per.p) AS p FROM member m JOIN per ON per.theme_id = m.theme_id GROUP BY 1)
SELECT t.id AS theme_id, coalesce(per.n, 0) AS n_sets_direct, CAST(coalesce(sub.n, 0) AS BIGINT) AS n_sets_subtree,
       CAST(coalesce(sub.p, 0) AS BIGINT) AS declared_parts_subtree
FROM themes t LEFT JOIN per ON per.theme_id = t.id LEFT JOIN sub ON sub.ancestor = t.id
"""

PART_VARIANT_GROUPS_SQL = """
WITH RECURSIVE e AS (
    SELECT child_part_num AS a, parent_part_num AS b FROM part_relationships
    WHERE child_part_num IN (SELECT part_num FROM parts) AND parent_part_num IN (SELECT part_num FROM parts)
    UNION SELECT parent_part_num, child_part_num FROM part_relationships
    WHERE child_part_num IN (SELECT part_num FROM parts) AND parent_part_num IN (SELECT part_num FROM parts)
), r(n, m) AS (
    SELECT part_num, part_num FROM parts
    UNION SELECT r.n, e.b FROM r JOIN e ON e.a = r.m
)
SELECT n AS part_num, min(m) AS group_id, count(*) AS group_size FROM r GROUP BY n
"""

# Breadth-first: each round extends only the pairs found in the round before
# and keeps pairs not yet reached, so a pair's first depth is its shortest.
PART_RELATIONSHIP_CLOSURE_SQL = """
WITH RECURSIVE e AS (
    SELECT DISTINCT parent_part_num AS a, child_part_num AS d FROM part_relationships
    WHERE parent_part_num IS NOT NULL AND child_part_num IS NOT NULL
), r(ancestor, descendant, min_depth) USING KEY (ancestor, descendant) AS (
    SELECT a, d, 1 FROM e
    UNION
    SELECT r.ancestor, e.d, r.min_depth + 1 FROM r JOIN e ON e.a = r.descendant
    WHERE NOT EXISTS (SELECT 1 FROM recurring.r x WHERE x.ancestor = r.ancestor AND x.descendant = e.d)
)
SELECT ancestor, descendant, CAST(min(min_depth) AS INTEGER) AS min_depth FROM r GROUP BY 1, 2
"""

NESTED_SET_PART_EXPLOSION_SQL = """
WITH RECURSIVE lat AS (
    SELECT set_num, id FROM (
        SELECT i.*, row_number() OVER (PARTITION BY set_num ORDER BY version DESC NULLS LAST, id DESC) AS rn
        FROM inventories i WHERE set_num IN (SELECT set_num FROM set_catalog)
    ) WHERE rn = 1
), direct AS (
    SELECT s.set_num, l.id AS inv,
           CAST(coalesce((SELECT sum(ip.quantity) FROM inventory_parts ip
                          WHERE ip.inventory_id = l.id AND ip.is_spare = false AND ip.quantity IS NOT NULL), 0) AS BIGINT) AS d
    FROM (SELECT DISTINCT set_num FROM set_catalog) s LEFT JOIN lat l ON l.set_num = s.set_num
), edges AS (
    SELECT l.set_num AS s, x.set_num AS c, coalesce(sum(x.quantity), 0) AS m
    FROM inventory_sets x JOIN lat l ON l.id = x.inventory_id
    WHERE x.set_num IN (SELECT set_num FROM set_catalog)
    GROUP BY 1, 2
), reach(a, d) USING KEY (a, d) AS (
    SELECT s, c FROM edges
    UNION
    SELECT r.a, e.c FROM reach r JOIN edges e ON e.s = r.d
    WHERE NOT EXISTS (SELECT 1 FROM recurring.reach x WHERE x.a = r.a AND x.d = e.c)
), cyclic AS (SELECT a FROM reach WHERE a = d),
bad AS (SELECT a FROM cyclic UNION SELECT r.a FROM reach r JOIN cyclic c ON c.a = r.d),
paths(root, node, mult, len) AS (
    SELECT set_num, set_num, CAST(1 AS HUGEINT), 0 FROM direct WHERE set_num NOT IN (SELECT a FROM bad)
    UNION ALL
    SELECT p.root, e.c, p.mult * e.m, p.len + 1 FROM paths p JOIN edges e ON e.s = p.node
),
totals AS (
    SELECT p.root, sum(p.mult * d.d) AS total, max(p.len) AS depth
    FROM paths p JOIN direct d ON d.set_num = p.node GROUP BY p.root
)
SELECT d.set_num, d.d AS direct_parts, CAST(t.total AS BIGINT) AS total_parts, CAST(t.depth AS INTEGER) AS depth
FROM direct d LEFT JOIN totals t ON t.root = d.set_num
WHERE d.inv IS NOT NULL
"""
