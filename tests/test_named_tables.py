"""Tables readable by name, and the rules of typed appends."""
from studgrid.session import new_run_dir
from studgrid.sources.store import TableStore, register_views


def test_names_follow_the_current_version(spark):
    store = TableStore(spark, new_run_dir(spark, "named"))
    store.write(spark.range(3), "fact", "create")
    store.write(spark.range(3, 5), "fact", "append")
    register_views(store, "named_tables")
    assert sorted(r.id for r in spark.table("named_tables.fact").collect()) == [0, 1, 2, 3, 4]
    store.write(spark.range(9, 10), "fact", "overwrite")
    register_views(store, "named_tables")
    assert [r.id for r in spark.table("named_tables.fact").collect()] == [9]
