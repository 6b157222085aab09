from pathlib import Path

import duckdb
import pytest

from mapsheaf.plans import areas, inventory, places, publishing, sql, streams
from tests.support.compare import check

JOBS = {
    "daily_place_counts": streams.stream_survey_counts,
    "district_ancestry": areas.district_ancestry,
    "overdue_sets": streams.stream_overdue_sets,
    "place_attributes_as_stored": publishing.dbf_table_write,
    "place_density_pyramid": places.place_density_pyramid,
    "sidecar_audit": inventory.sidecar_audit,
}


@pytest.mark.parametrize("name", JOBS)
def test_job_output_matches_sql_statement(spark, data, name):
    with duckdb.connect() as connection:
        for table_path in Path(data.folder).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        expected = connection.sql(sql.load_statement(name))
        actual_df = JOBS[name](spark, data.folder)
        assert actual_df.columns == expected.columns
        check(actual_df, None, expected.fetchall(), 1e-9)
