"""Refreshes from changed rows, dimension versions and usage summaries, on rows made up for these tests."""

import random
import uuid
from collections import Counter

import pytest

from studgrid import runs
from studgrid.model import SPECS
from studgrid.plans.history import store_extracts
from studgrid.plans.incremental import USED, refresh_fact, store_fact
from studgrid.plans.mart import fact_parts
from studgrid.plans.rollups import EXACT_USAGE_ROLLUPS_SQL
from tests.compare import duck
from tests.conftest import data_dir


def extracts(spark, seed):
    rng = random.Random(seed)
    number = lambda: f"p{rng.randrange(25)}"
    rows = {
        "parts": [(p, rng.choice(["a", "b", None]), rng.randrange(3), None) for p in sorted({number() for _ in range(30)})],
        "elements": [(str(i), number(), rng.randrange(3), None) for i in range(30)],
        "inventory_parts": [(rng.randrange(5), number(), 0, rng.choice([1, 2, None]), False, None) for _ in range(80)],
        "part_relationships": [("P", number(), number()) for _ in range(40)],
    }
    return {name: spark.createDataFrame(rows[name], SPECS[name].schema()) for name in USED}


def test_refreshed_fact_equals_a_rebuild_and_keeps_ids(spark):
    database, given = f"refresh_{uuid.uuid4().hex[:8]}", {}
    store_fact(extracts(spark, 0), database)
    for seed in (1, 1, 2):
        tables = extracts(spark, seed)
        before = {(r.part_num, r.color_id): r.id for r in spark.table(f"{database}.fact_parts").collect()}
        given |= {i: pair for pair, i in before.items()}
        found = refresh_fact(tables, database).collect()
        rebuilt = fact_parts(*(tables[name] for name in USED)).collect()
        assert Counter(tuple(r)[1:] for r in found) == Counter(tuple(r)[1:] for r in rebuilt)
        assert len({r.id for r in found}) == len(found)
        for r in found:
            pair = (r.part_num, r.color_id)
            assert r.id == before[pair] if pair in before else r.id not in given


def test_storing_the_fact_reads_the_lines_once(spark):
    tables, read = extracts(spark, 3), spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    lines = tables["inventory_parts"]
    store_fact(tables | {"inventory_parts": lines.mapInArrow(counted, lines.schema)}, f"once_{uuid.uuid4().hex[:8]}")
    assert read.value == lines.count()


def test_versions_valid_in_a_year_are_its_extract(spark):
    names = {2000: {1: "a", 2: None, 3: "c"}, 2005: {1: "a", 2: None}, 2010: {1: "b", 2: "x", 3: "c"}, 2011: {}}
    frames = {y: spark.createDataFrame([("color", i, n) for i, n in held.items()], "dimension string, id long, name string")
              for y, held in names.items()}
    versions = store_extracts(frames, f"versions_{uuid.uuid4().hex[:8]}").collect()
    assert len(versions) == 6
    for year, held in names.items():
        assert {v.id: v.name for v in versions if v.valid_from <= year and (v.valid_to is None or year < v.valid_to)} == held


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rollups_come_close_to_exact_counts(spark, folder):
    exact = {r[:4]: r[4:] for r in duck(data_dir(folder)).execute(EXACT_USAGE_ROLLUPS_SQL).fetchall()}
    found = {tuple(r)[:4]: tuple(r)[4:] for r in runs.usage_rollups(spark, data_dir(folder), "rollup_test").collect()}
    assert found.keys() == exact.keys()
    for group, (lines, quantity, parts, inventories) in exact.items():
        assert found[group][:2] == (lines, quantity)
        assert abs(found[group][2] - parts) <= 0.05 * parts and abs(found[group][3] - inventories) <= 0.05 * inventories


def test_no_lines_give_no_rollups(spark, tmp_path):
    for name in ("inventory_parts", "parts", "inventories", "set_catalog"):
        spark.createDataFrame([], SPECS[name].schema()).write.parquet(f"{tmp_path}/{name}.parquet")
    assert runs.usage_rollups(spark, str(tmp_path), "rollup_test").count() == 0
