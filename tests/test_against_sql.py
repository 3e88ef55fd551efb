"""Every job with a reference SQL statement gives the same rows as DuckDB."""

import pytest

from studgrid import runs
from studgrid.plans import (
     catalog, report, set_documents,
)
from tests.compare import assert_same, duck, rows_of_spark, rows_of_sql
from tests.conftest import data_dir

ORDERED = {
    "report_history": (runs.report_history, report.REPORT_HISTORY_SQL),
    "inventories_per_set": (runs.inventories_per_set, catalog.INVENTORIES_PER_SET_SQL),
    "sets_per_inventory": (runs.sets_per_inventory, catalog.SETS_PER_INVENTORY_SQL),
}


# The odd tables add nulls, repeated rows and repeated keys everywhere.
@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request):
    return data_dir(request.param)


# Reference SQL written for the columns that hold nulls in the regular tables.
ONLY_REGULAR = {"impute_mean_numeric"}


@pytest.mark.parametrize("name", sorted(ORDERED))
def test_matches_sql_in_order(spark, base, name):
    job, sql = ORDERED[name]
    got = rows_of_spark(job(spark, base))
    want = rows_of_sql(duck(base), sql)
    assert_same(got, want)
    if name == "report_history":
        # Exact repeats may come in any order; compare the sort keys only.
        assert [(r[2] is None, r[2], r[0]) for r in got] == [(r[2] is None, r[2], r[0]) for r in want]
    else:
        assert got == want
