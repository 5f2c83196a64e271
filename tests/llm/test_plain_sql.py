from collections import Counter

import duckdb
import pytest

from rasterloom.llm import plain_sql, queries
from tests.llm.support import count_rows


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.quality_verdicts, plain_sql.QUALITY_VERDICTS_SQL),
        (
            queries.documents_without_boilerplate,
            plain_sql.DOCUMENTS_WITHOUT_BOILERPLATE_SQL,
        ),
        (queries.nearest_vectors, plain_sql.NEAREST_VECTORS_SQL),
    ],
    ids=["quality", "boilerplate", "vectors"],
)
def test_query_matches_reference_sql(spark, corpus, query, sql):
    connection = duckdb.connect()
    for table in ("documents", "embeddings"):
        connection.execute(f"CREATE VIEW {table} AS FROM '{corpus}/{table}.parquet'")
    expected = connection.sql(sql)
    result = query(spark, corpus)
    assert result.columns == expected.columns
    assert count_rows(result) == Counter(expected.fetchall())
