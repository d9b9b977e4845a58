"""Every report that has DuckDB SQL returns the same rows as the SQL, on the
regular tables and on the odd ones (nulls, repeated rows, repeated keys)."""

import pytest

from compare import assert_same_rows, duck
from sellerlens import queries as Q
from sellerlens.sql import available, load

ORDERED = {"campaign_kpi_series", "ledger_view"}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("sql_name", available())
def test_report_matches_sql(spark, data_root, tables, sql_name):
    data = str(data_root / tables)
    df = getattr(Q, sql_name)(spark, data)
    cols, rows = duck(data, load(sql_name))
    assert_same_rows(df, cols, rows, ordered=sql_name in ORDERED)
