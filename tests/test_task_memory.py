"""Test that a task's Python memory usage does not grow with its row count."""

import tracemalloc

import pyarrow as pa

from rasterloom.sinks.sequencefile import write_sequencefile
from rasterloom.storage import Storage
from rasterloom.tasks import extend_records, map_records

MAX_MEMORY_BYTES = 8 << 20


def test_map_records_streams_nested_rows_with_bounded_memory(spark):
    def add_peak_memory(records):
        # A worker's first Arrow conversion imports pandas; keep that out of the measurement.
        pa.array([0])
        tracemalloc.start()
        try:
            for record in records:
                yield record | {"peak": tracemalloc.get_traced_memory()[1]}
        finally:
            tracemalloc.stop()

    colour_expr = "named_struct('palette', sequence(1000, 1767)) AS colour"
    input_df = spark.range(0, 1000, 1, 1).selectExpr("id", colour_expr)
    mapped_df = map_records(
        input_df,
        add_peak_memory,
        "id long, colour struct<palette: array<int>>, peak long",
    )
    rows = mapped_df.selectExpr("id", "size(colour.palette)", "peak").collect()
    assert [row[:2] for row in rows] == [(n, 768) for n in range(1000)]
    assert rows[-1].peak < MAX_MEMORY_BYTES


def test_extend_records_flushes_large_results_of_small_rows_early(spark):
    class TrackedResult(dict):
        held = 0

        def __del__(self):
            type(self).held -= 1

    def build_result(record):
        TrackedResult.held += 1
        return TrackedResult(palette=[record["id"]] * 768, held=TrackedResult.held)

    input_df = spark.range(0, 3000, 1, 1)
    extended_df = extend_records(
        input_df, ["id"], build_result, "palette array<int>, held int"
    )
    rows = extended_df.selectExpr("id", "palette[767]", "held").collect()
    assert [row[:2] for row in rows] == [(n, n) for n in range(3000)]
    assert max(row.held for row in rows) < 200


def test_part_file_writer_does_not_accumulate_records(spark, tmp_path):
    peak_memory_path = tmp_path / "peak"

    class MemoryTracingStorage(Storage):
        def write(self, uri, pieces):
            tracemalloc.start()
            try:
                return Storage.write(self, uri, pieces)
            finally:
                if "/part-" in uri:
                    peak_memory_path.write_text(str(tracemalloc.get_traced_memory()[1]))
                tracemalloc.stop()

    files_df = spark.range(0, 40_000, 1, 1).selectExpr(
        "string(id) AS path", "X'0102' AS content"
    )
    write_result = write_sequencefile(
        files_df, f"{tmp_path}/records", 1, MemoryTracingStorage()
    )
    totals = write_result.files.selectExpr(
        "count(DISTINCT path)", "sum(length)"
    ).first()
    assert totals == (40_000, 80_000)
    assert int(peak_memory_path.read_text()) < MAX_MEMORY_BYTES
