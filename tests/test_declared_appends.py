"""Appends to declared tables on rows made up for these tests."""

import uuid

from studgrid.model import SPECS
from studgrid.plans.appends import append_declared_tables, repeated_keys


def outcomes(spark, database, **tables):
    frames = {name: spark.createDataFrame(rows, SPECS[name].schema()) for name, rows in tables.items()}
    return {r.table_name: tuple(r)[1:] for r in append_declared_tables(spark, frames, database, 4).collect()}


def test_a_broken_rule_refuses_the_whole_table(spark):
    database = f"appends_{uuid.uuid4().hex[:8]}"
    line = (1, "p", 0, 1, False, "u")
    found = outcomes(spark, database, part_categories=[(1, "a"), (2, "b"), (2, "c"), (None, "d"), (3, "n" * 201)],
                     themes=[(1, "a", None), (2, "b" * 100 + "   ", 1)], inventory_parts=[line, line, (1, "p" * 21, 0, 1, None, "u")])
    assert found == {"part_categories": (5, 1, 1, 3, False, 0), "themes": (2, 0, 0, 0, True, 2), "inventory_parts": (3, 1, 1, 0, False, 0)}
    again = outcomes(spark, database, part_categories=[(1, "a")], themes=[(2, "x", None), (3, "y", None)], inventory_parts=[line, line])
    assert again == {"part_categories": (1, 0, 0, 0, True, 1), "themes": (2, 0, 0, 1, False, 2), "inventory_parts": (2, 0, 0, 0, True, 2)}
    assert outcomes(spark, database, inventory_parts=[line, line])["inventory_parts"] == (2, 0, 0, 0, True, 4)
    assert sorted(r.name for r in spark.table(f"{database}.themes").collect()) == ["a", "b" * 100 + "   "]


def test_stored_keys_are_not_shuffled(spark):
    database = f"appends_{uuid.uuid4().hex[:8]}"
    outcomes(spark, database, themes=[(i, "a", None) for i in range(100)])
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        new = spark.createDataFrame([(5, "a", None), (500, "b", None)], SPECS["themes"].schema())
        found = repeated_keys(new, spark.table(f"{database}.themes"), "id", 4)
        assert found.first().n_key_rows == 1
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 1 and "Bucketed: true" in plan
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
