"""Every packaged query with reference SQL, compared row by row with DuckDB."""

import pytest

from oracle import compare
from tagrollup.plans import queries, sql

# Upserts return the rows they write, which are those of the rollups.
SAME_AS = {"upsert_daily_consolidations": "ROLLUP_TAGS_DAILY_SQL",
           "upsert_monthly_consolidation": "ROLLUP_TAGS_PERIOD_SQL"}
NAMES = sorted([n for n in dir(queries) if hasattr(sql, n.upper() + "_SQL") and callable(getattr(queries, n))]
               + list(SAME_AS))


def _sql(name):
    return getattr(sql, SAME_AS.get(name, name.upper() + "_SQL"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql(spark, data_root, folder, name):
    tables_dir = f"{data_root}/{folder}"
    df = getattr(queries, name)(spark, tables_dir)
    assert compare(df, tables_dir, _sql(name)) == []
