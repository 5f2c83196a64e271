"""Test Spark queries against their DuckDB SQL equivalents."""

import duckdb
import pytest

from rasterloom.queries import (
    analysis,
    archives,
    land,
    plain_sql,
    products,
    rainfall,
    streams,
    warps,
)
from rasterloom.sources.tables import SCHEMAS
from tests.support.compare import assert_rows

CASES = [
    (analysis.band_statistics, plain_sql.BAND_STATISTICS_SQL, 2),
    (analysis.undeclared_nodata, plain_sql.UNDECLARED_NODATA_SQL, 1),
    (products.overview_pyramid, plain_sql.OVERVIEW_PYRAMID_SQL, 5),
    (products.retile_cells, plain_sql.RETILE_CELLS_SQL, 3),
    (warps.warp_world_mercator, plain_sql.WARP_WORLD_MERCATOR_SQL, 4),
    (archives.key_collisions, plain_sql.KEY_COLLISIONS_SQL, 1),
    (rainfall.plan_output_names, plain_sql.PLAN_OUTPUT_NAMES_SQL, 1),
    (land.destination_uri, plain_sql.DESTINATION_URI_SQL, 1),
    (streams.stream_upload_sessions, plain_sql.UPLOAD_SESSIONS_SQL, 2),
]


@pytest.mark.parametrize(
    ("query", "sql", "key"), CASES, ids=[case[0].__name__ for case in CASES]
)
def test_query_matches_duckdb_sql(spark, tables, query, sql, key):
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(f"{tables.folder}/{name}.parquet").create_view(name)
        expected = conn.sql(sql)
        result_df = query(spark, tables.folder)
        assert result_df.columns == expected.columns
        assert_rows(result_df, expected.fetchall(), key=key)
