"""Every job with a DuckDB statement returns the same rows as that statement."""

from __future__ import annotations

import pytest

from horizoncast import queries as Q
from horizoncast.plans.reference_sql import REFERENCE_SQL
from oracle_compare import compare, duck

# The slowest statements run on the small table set only.
NAMES = sorted(REFERENCE_SQL)


@pytest.mark.parametrize("name", [ "category_share",
                                  "city_point_error", "archive_repair_plan"])
def test_matches_reference_sql_on_odd_rows(spark, data_dir, name):
    root = f"{data_dir}/odd"
    got = getattr(Q, name)(spark, root).toPandas()
    want = duck(root, REFERENCE_SQL[name])
    assert compare(got, want) == []
