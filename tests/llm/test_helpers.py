from pathlib import Path

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from rasterloom.llm.arrays import dense_ranks, refine_ranks
from rasterloom.llm.batches import chunks
from rasterloom.llm.exchange import pack, unpack
from rasterloom.llm.staging import StagedTable, with_ordinal

NUMBERS = st.integers(0, 3) | st.integers(0, 2**64 - 1)
RECORDS = st.lists(st.tuples(NUMBERS, NUMBERS, NUMBERS), max_size=30)


def to_columns(records):
    return np.array(records, np.uint64).reshape(-1, 3).T


@given(RECORDS)
@settings(deadline=None)
def test_refine_ranks_matches_dense_ranks_of_pairs(records):
    first, second, _ = to_columns(records)
    ranks = 2 * dense_ranks(first)[0]
    refined, unique_indexes = refine_ranks(ranks, second)
    assert refined.tolist() == dense_ranks(first, second)[0].tolist()
    assert refined[unique_indexes].tolist() == sorted(set(refined))


@given(RECORDS)
@settings(deadline=None)
def test_pack_unpack_round_trip(records):
    for columns in (to_columns(records), to_columns(sorted(records))):
        assert np.array_equal(unpack(pack(*columns)), columns)
        assert np.array_equal(unpack(pack(*columns.view(np.int64))), columns)


@given(RECORDS)
@settings(deadline=None)
def test_dense_ranks_follow_lexicographic_order(records):
    ranks, unique_indexes = dense_ranks(*to_columns(records))
    distinct = sorted(set(records))
    assert [records[index] for index in unique_indexes] == distinct
    assert [distinct[rank] for rank in ranks] == records


@given(
    st.lists(st.lists(st.none() | st.text("a", max_size=25), max_size=8), max_size=5)
)
@settings(deadline=None)
def test_chunks_preserve_rows_and_split_at_target_size(groups):
    batches = [
        pa.record_batch({"text": pa.array(group, pa.string())}) for group in groups
    ]
    rechunked = [chunk["text"].to_pylist() for chunk in chunks(batches, "text", 10)]
    assert sum(rechunked, []) == sum(groups, [])
    assert all(
        chunk and sum(len(text or "") for text in chunk[:-1]) < 10
        for chunk in rechunked
    )


def test_ordinals_are_consecutive_across_partitions(spark, scattered):
    skewed_df = spark.range(5000).selectExpr("if(id < 4000, 0, id) AS common", "id")
    numbered_df = with_ordinal(skewed_df.repartition(5), "common", "id")
    assert numbered_df.where("ordinal = id").count() == 5000
    assert max(numbered_df.rdd.glom().map(len).collect()) < 1500


def test_staged_table_drop_deletes_only_its_own_directory(spark):
    retained_table, dropped_table = (
        StagedTable(spark.range(3), "example") for _ in range(2)
    )
    dropped_dir = Path(dropped_table.rows.inputFiles()[0].removeprefix("file:")).parent
    dropped_table.drop()
    assert not dropped_dir.exists() and retained_table.rows.count() == 3
