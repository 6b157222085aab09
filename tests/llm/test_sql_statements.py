from collections import Counter

import duckdb
import pytest

from mapsheaf.llm import queries, sql
from tests.llm import samples


@pytest.mark.parametrize("report", [queries.repeated_passages, queries.benchmark_leaks])
def test_report_matches_reference_sql(spark, small_tables, report):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{small_tables}/{name}.parquet").create_view(name)
        expected = connection.sql(sql.load_sql(report.__name__))
        actual_df = report(spark, small_tables)
        assert actual_df.columns == expected.columns
        assert samples.count_rows(actual_df) == Counter(expected.fetchall())
