"""Count a corpus's words and n-grams in Spark to build the tables of a Kneser-Ney model.

Words are counted first and assigned ids, with lower ids for frequent words to reduce the n-gram
shuffle size. The highest order is counted from the texts, and each lower order is derived from the
one above it. Every order is pre-aggregated within each task and then partitioned by the hash of the
whole n-gram, so a frequent word or context is never a hot key. Nothing is pruned.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rasterloom.llm.arrays import RaggedArray, expand_ranges, splitmix64, sum_by
from rasterloom.llm.batches import Columns, chunks, map_batches
from rasterloom.llm.exchange import (
    BUCKET_SCHEMA,
    bucket_count,
    pack_buckets,
    pack,
    map_buckets,
    unpack_records,
)
from rasterloom.llm.hash_arrays import ShardedHashTable
from rasterloom.llm.staging import StagedTable

CHUNK_BYTES = 4 << 20

# Counters per n-gram: its adjusted count, then its statistics as a context: the total adjusted
# count of its successors, and the number of successors with a count of 1, 2 and 3+.
N_COUNTERS = 5

# Id 0 is reserved: lookups return it for unknown words.
_START_ID = 1
_FIRST_WORD_ID = 2

_TEXT_BYTES_PER_SHARD = 5 << 20

# Each staged order is shuffled in up to this many waves to avoid two full copies on disk.
_MAX_WAVES = 4


def count_ngrams(
    texts: DataFrame, folder: str, order: int
) -> tuple[ShardedHashTable, list[ShardedHashTable]]:
    """Write the word table (count and id) and the n-gram tables for orders 0 to ``order``."""
    spark = texts.sparkSession
    n_bytes = texts.selectExpr("sum(octet_length(text))").first()[0] or 0
    n_shards = bucket_count(spark, n_bytes, _TEXT_BYTES_PER_SHARD)
    n_word_shards = bucket_count(spark, n_bytes, 4 * _TEXT_BYTES_PER_SHARD)
    words = ShardedHashTable(f"{folder}/words", n_word_shards, width=2, compact=False)
    tables = [
        ShardedHashTable(
            f"{folder}/order-{n}",
            n_shards if n else 1,
            N_COUNTERS if n < order else 1,
            compact=True,
        )
        for n in range(order + 1)
    ]

    word_counts_df = map_batches(texts, partial(_partition_words, words), BUCKET_SCHEMA)
    word_counts_df = _pad_empty_shards(word_counts_df, range(words.n_shards), 2)
    shard_writes_df = map_buckets(
        word_counts_df, words.n_shards, partial(_write_word_shard, words), BUCKET_SCHEMA
    )
    StagedTable(shard_writes_df, "words").drop()

    waves, staged = [
        map_batches(texts, partial(_partition_ngrams, words, tables), BUCKET_SCHEMA)
    ], []
    for n in range(order, -1, -1):
        previous_staged, staged = staged, [
            _process_wave(tables, n, k, waves) for k in range(len(waves))
        ]
        for table in previous_staged:
            table.drop()
        lower_order_df = reduce(DataFrame.union, (table.rows for table in staged))
        n_waves = _wave_count(spark, tables[n - 1])
        waves = [
            lower_order_df.where(F.col("wave") == k).drop("wave")
            for k in range(n_waves)
        ]
    staged[0].drop()
    return words, tables


def tokenise(texts: pa.Array) -> tuple[np.ndarray, RaggedArray]:
    """Return the hashes of the distinct tokens, and each text as indexes into those hashes.

    Tokens are the ASCII-lowercased words followed by an end token. Appending a space makes the
    split end with an empty string, which cannot collide with a word and serves as the end token.
    """
    padded = pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", " ")
    tokens = pc.ascii_split_whitespace(
        pc.ascii_lower(pc.ascii_ltrim_whitespace(padded))
    )
    encoded = tokens.flatten().view(pa.binary()).dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )
    return hashes, RaggedArray(
        encoded.indices.to_numpy(), tokens.offsets.to_numpy().astype(np.int64)
    )


def ngram_columns(ids: RaggedArray, order: int) -> list[np.ndarray]:
    """Return the ids of the n-gram ending at each token, padding each text with start markers."""
    position = expand_ranges(0, ids.lengths)
    return [
        np.where(position >= lag, np.roll(ids.values, lag), _START_ID)
        for lag in reversed(range(order))
    ]


def ngram_hashes(columns: Sequence[np.ndarray], n_rows: int) -> np.ndarray:
    hashes = np.zeros(n_rows, np.uint64)
    for column in columns:
        hashes = splitmix64(hashes + column.view(np.uint64))
    return hashes


def start_hash(n: int) -> np.ndarray:
    """Return the hash of ``n`` start markers, the context of a text's first token."""
    return ngram_hashes([np.array([_START_ID])] * n, 1)


def _partition_words(
    words: ShardedHashTable, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for chunk in chunks(batches, "text", CHUNK_BYTES):
        hashes, tokens = tokenise(chunk["text"])
        yield pack_buckets(words.shard_of(hashes), hashes, np.bincount(tokens.values))


def _write_word_shard(words: ShardedHashTable, rows: pa.Table) -> list[Columns]:
    shard = rows["bucket"][0].as_py()
    records = unpack_records(rows)
    (hashes,), (counts,) = sum_by([records[0]], [records[1]])
    sort_order = np.argsort(-counts, kind="stable")
    ids = _FIRST_WORD_ID + shard + words.n_shards * np.arange(len(counts))
    words.write_shard(shard, hashes[sort_order], [counts[sort_order], ids])
    return []


def _partition_ngrams(
    words: ShardedHashTable,
    tables: list[ShardedHashTable],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    for chunk in chunks(batches, "text", CHUNK_BYTES):
        hashes, tokens = tokenise(chunk["text"])
        ids = RaggedArray(words.look_up(hashes)[1][tokens.values], tokens.offsets)
        ngrams = ngram_columns(ids, len(tables) - 1)
        yield _partition_sums(tables[-1], ngrams, [np.ones(len(ids.values))])


def _process_wave(
    tables: list[ShardedHashTable], n: int, wave: int, waves: list[DataFrame]
) -> StagedTable:
    """Write one wave of order-``n`` shards and stage their records for order ``n - 1``."""
    table = tables[n]
    lower_table = tables[n - 1]
    spark = waves[wave].sparkSession
    start_shard, stop_shard = (
        -(-k * table.n_shards // len(waves)) for k in (wave, wave + 1)
    )
    padded_df = _pad_empty_shards(
        waves[wave], range(start_shard, stop_shard), n + table.width
    )
    lower_order_df = map_buckets(
        padded_df,
        stop_shard - start_shard,
        partial(_write_ngram_shard, tables, n),
        BUCKET_SCHEMA,
    )
    next_wave = F.expr(
        f"int({_wave_count(spark, lower_table)}L * bucket div {lower_table.n_shards})"
    )
    return StagedTable(
        lower_order_df.withColumn("wave", next_wave), "ngrams", partition_by="wave"
    )


def _wave_count(spark: SparkSession, table: ShardedHashTable) -> int:
    """Return the largest wave count that keeps all cores busy, capped at ``_MAX_WAVES``."""
    return max(
        min(_MAX_WAVES, table.n_shards // spark.sparkContext.defaultParallelism), 1
    )


def _write_ngram_shard(
    tables: list[ShardedHashTable], n: int, rows: pa.Table
) -> Iterator[Columns]:
    """Write one shard of order ``n`` and yield its counter increments for order ``n - 1``.

    Each distinct n-gram adds one to its suffix's continuation count and is a successor of its
    prefix.
    """
    records = list(unpack_records(rows))
    ngrams, counters = sum_by(records[:n], records[n:])
    del records
    hashes = ngram_hashes(ngrams, len(counters[0]))
    tables[n].write_shard(rows["bucket"][0].as_py(), hashes, counters)
    if n == 0:
        return
    is_observed = counters[0] > 0
    ngrams, count = [column[is_observed] for column in ngrams], counters[0][is_observed]
    lower_ngrams = [
        np.append(suffix, prefix) for suffix, prefix in zip(ngrams[1:], ngrams)
    ]
    successor_counts = np.append(np.zeros_like(count), count)
    increments = [
        successor_counts == 0,
        successor_counts,
        successor_counts == 1,
        successor_counts == 2,
        successor_counts >= 3,
    ]
    yield _partition_sums(tables[n - 1], lower_ngrams, increments)


def _partition_sums(
    table: ShardedHashTable, ngrams: list[np.ndarray], increments: list[np.ndarray]
) -> Columns:
    ngrams, totals = sum_by(ngrams, increments)
    return pack_buckets(
        table.shard_of(ngram_hashes(ngrams, len(totals[0]))), *ngrams, *totals
    )


def _pad_empty_shards(
    bucketed_df: DataFrame, shards: range, n_columns: int
) -> DataFrame:
    """Add a placeholder row per shard so that a file is written even for empty shards."""
    shard_ids_df = bucketed_df.sparkSession.range(
        shards.start, shards.stop, numPartitions=1
    )
    empty_payload = pack(*np.empty((n_columns, 0)))
    return bucketed_df.union(
        shard_ids_df.select(F.col("id").cast("int"), F.lit(empty_payload))
    )
