"""Graph jobs against brute-force Python on whole small tables and on tiny odd graphs."""

from collections import defaultdict, deque

import duckdb

from studgrid import runs
from studgrid.operators import graph
from studgrid.plans import hierarchy
from tests.conftest import data_dir

BASE = "sf0.001"


def _rows(sql, base):
    con = duckdb.connect()
    return con.execute(sql.replace("{b}", base)).fetchall()


def brute_closure(edges):
    adj = defaultdict(set)
    for p, c in edges:
        adj[p].add(c)
    out = {}
    for a in list(adj):
        dist = {}
        q = deque((c, 1) for c in adj[a])
        while q:
            n, d = q.popleft()
            if n in dist:
                continue
            dist[n] = d
            for m in adj.get(n, ()):
                if m not in dist:
                    q.append((m, d + 1))
        for n, d in dist.items():
            out[(a, n)] = d
    return out


def brute_walk(parent):
    res = {}
    for t in parent:
        path, cur = [t], t
        while True:
            p = parent[cur]
            if p is None:
                res[t] = ("ok", path)
                break
            if p not in parent:
                res[t] = ("orphan", path)
                break
            if p in path:
                res[t] = ("cycle", path[path.index(p):])
                break
            path.append(p)
            cur = p
    return res


def test_closure_matches_bfs(spark):
    base = data_dir(BASE)
    edges = _rows("SELECT parent_part_num, child_part_num FROM '{b}/part_relationships.parquet'", base)
    want = brute_closure([(p, c) for p, c in edges if p is not None and c is not None])
    got = {(r.ancestor, r.descendant): r.min_depth for r in runs.part_relationship_closure(spark, base).collect()}
    assert got == want


def test_closure_on_a_loop(spark):
    df = spark.createDataFrame(
        [("P", "a", "b"), ("P", "b", "c"), ("P", "c", "a"), ("P", "c", "d"), ("P", "a", "b"), (None, "d", "d")],
        "rel_type string, parent_part_num string, child_part_num string",
    )
    got = {(r.ancestor, r.descendant): r.min_depth for r in hierarchy.part_relationship_closure(df).collect()}
    want = brute_closure([("a", "b"), ("b", "c"), ("c", "a"), ("c", "d"), ("d", "d")])
    assert got == want
    assert got[("a", "a")] == 3 and got[("d", "d")] == 1
    only_p = {(r.ancestor, r.descendant) for r in hierarchy.part_relationship_closure(df, ["P"]).collect()}
    assert ("d", "d") not in only_p


def test_theme_walks_match_python(spark):
    base = data_dir(BASE)
    themes = _rows("SELECT id, parent_id FROM '{b}/themes.parquet'", base)
    want = brute_walk({i: p for i, p in themes})
    got = {r.id: r for r in runs.theme_tree_paths(spark, base).collect()}
    assert set(got) == set(want)
    for t, (status, path) in want.items():
        assert got[t].status == status
        if status != "cycle":
            assert got[t].path_ids == list(reversed(path))
            assert got[t].depth == len(path) - 1
            assert got[t].root_id == path[-1]
        else:
            assert got[t].path_ids is None
    loops = {tuple(sorted(p)) for s, p in want.values() if s == "cycle"}
    cycles = {tuple(r.member_ids): r for r in runs.theme_cycles(spark, base).collect()}
    assert set(cycles) == loops
    for members, r in cycles.items():
        assert r.cycle_id == members[0] and r.cycle_length == len(members)


def test_self_parent_is_a_loop(spark):
    df = spark.createDataFrame([(1, "a", 1), (2, "b", 1), (3, "c", None), (4, "d", 77)], "id long, name string, parent_id long")
    got = {r.id: r.status for r in hierarchy.theme_tree_paths(df).collect()}
    assert got == {1: "cycle", 2: "cycle", 3: "ok", 4: "orphan"}
    assert [tuple(r.member_ids) for r in hierarchy.theme_cycles(df).collect()] == [(1,)]


def test_theme_rollup_matches_python(spark):
    base = data_dir(BASE)
    themes = _rows("SELECT id, parent_id FROM '{b}/themes.parquet'", base)
    sets = _rows("SELECT theme_id, num_parts FROM '{b}/set_catalog.parquet'", base)
    walks = brute_walk({i: p for i, p in themes})
    members = defaultdict(set)
    for t, (status, path) in walks.items():
        full = [t]
        cur = t
        parent = dict(themes)
        seen = {t}
        while parent.get(cur) is not None and parent[cur] in parent and parent[cur] not in seen:
            cur = parent[cur]
            seen.add(cur)
            full.append(cur)
        for a in full:
            members[a].add(t)
    per = defaultdict(lambda: [0, 0])
    for tid, n in sets:
        per[tid][0] += 1
        per[tid][1] += n or 0
    got = {r.theme_id: r for r in runs.theme_rollup_set_totals(spark, base).collect()}
    for t, _ in themes:
        assert got[t].n_sets_direct == per[t][0]
        assert got[t].n_sets_subtree == sum(per[m][0] for m in members[t] if m in per)
        assert got[t].declared_parts_subtree == sum(per[m][1] for m in members[t] if m in per)


def test_variant_groups_match_union_find(spark):
    base = data_dir(BASE)
    parts = [r[0] for r in _rows("SELECT part_num FROM '{b}/parts.parquet'", base)]
    rels = _rows("SELECT child_part_num, parent_part_num FROM '{b}/part_relationships.parquet'", base)
    known = set(parts)
    root = {p: p for p in parts}

    def find(x):
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    for c, p in rels:
        if c in known and p in known:
            a, b = find(c), find(p)
            if a != b:
                root[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for p in parts:
        groups[find(p)].append(p)
    want = {p: (min(g), len(g)) for g in groups.values() for p in g}
    got = {r.part_num: (r.group_id, r.group_size) for r in runs.part_variant_groups(spark, base).collect()}
    assert got == want


def test_nested_explosion_small(spark):
    sets = spark.createDataFrame(
        [("A-1",), ("B-1",), ("C-1",), ("D-1",), ("L-1",), ("M-1",), ("N-1",)], "set_num string"
    ).selectExpr("set_num", "'n' AS name", "2000 AS year", "1L AS theme_id", "0 AS num_parts", "'' AS img_url")
    inv = spark.createDataFrame(
        [(1, 1, "A-1"), (2, 1, "B-1"), (3, 1, "C-1"), (4, 1, "L-1"), (5, 1, "M-1"), (6, 1, "N-1"), (7, 2, "A-1")],
        "id long, version int, set_num string",
    )
    # A (inventory 7, the latest) holds 2 x B and 1 x C; B holds 3 x C; L and M nest each other; N holds L.
    nested = spark.createDataFrame(
        [(7, "B-1", 2), (7, "C-1", 1), (2, "C-1", 3), (4, "M-1", 1), (5, "L-1", 1), (6, "L-1", 1), (7, "D-1", 5)],
        "inventory_id long, set_num string, quantity int",
    )
    lines = spark.createDataFrame(
        [(7, "p", 0, 10, False), (2, "p", 0, 5, False), (2, "p", 0, 100, True), (3, "p", 0, 1, False), (6, "p", 0, 4, False)],
        "inventory_id long, part_num string, color_id long, quantity int, is_spare boolean",
    )
    got = {r.set_num: (r.direct_parts, r.total_parts, r.depth) for r in hierarchy.nested_set_part_explosion(sets, inv, nested, lines).collect()}
    assert got["C-1"] == (1, 1, 0)
    assert got["B-1"] == (5, 8, 1)
    assert got["A-1"] == (10, 10 + 2 * 8 + 1, 2)
    assert got["L-1"] == (0, None, None) and got["M-1"] == (0, None, None)
    assert got["N-1"] == (4, None, None)
    assert "D-1" not in got


def test_nodes_without_edges_take_no_part_in_the_rounds(spark, monkeypatch):
    sizes, keep = [], graph._ckpt

    def counted(rows):
        out = keep(rows)
        sizes.append(out.count())
        return out

    monkeypatch.setattr(graph, "_ckpt", counted)
    edges = spark.createDataFrame([(3, 2), (4, 3), (5, 5), (6, None)], "a int, b int")
    found = graph.connected_components(spark.range(50).selectExpr("cast(id AS int) AS node"), edges).collect()
    assert {r.node: r.component for r in found} == {i: 2 if i in (3, 4) else i for i in range(50)}
    assert len(found) == 50 and max(sizes[2:]) == 3
