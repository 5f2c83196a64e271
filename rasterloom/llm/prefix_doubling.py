"""Suffix sorting to a fixed depth by distributed prefix doubling (Manber and Myers, 1993).

Every position starts with the rank of its first eight bytes. Each pass pairs that rank with the
rank at a given offset and sorts the pairs across the cluster, which gives ranks for prefixes that
are longer by that offset. Positions with a unique rank are discarded (Dementiev et al., 2008).
After the last pass, equal ranks mean equal substrings of the target length; the comparison is
exact and uses no hashing.

Positions are stored in *shards* of bounded size, where the rank at an offset is an array lookup.
Each shard deduplicates its pairs before the shuffle, so even a string that makes up a third of the
corpus does not cause skew. Pairs are range-partitioned using sampled splitters. Each task processes
several shards or ranges in sequence and coalesces their shuffle output (:mod:`parcels`).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from rasterloom.llm.arrays import (
    RaggedArray,
    dense_ranks,
    expand_ranges,
    leading_bytes,
    refine_ranks,
    run_start_mask,
)
from rasterloom.llm.batches import Columns, chunks, map_batches
from rasterloom.llm.exchange import pack, map_buckets, unpack
from rasterloom.llm.parcels import (
    SHUFFLE_BLOCK_SCHEMA,
    Exchange,
    ShuffleBlock,
    delta_decode,
    delta_encode,
)
from rasterloom.llm.staging import StagedTable

POSITIONS_PER_TASK = 1 << 20

# Together these cap the splitter sample collected on the driver at about 64 MB. A corpus that
# would need more ranges gets larger ranges instead.
_MAX_RANGES = 1 << 17
_SAMPLES_PER_RANGE = 32

_SHARDS_PER_TASK = 8
_RANGES_PER_TASK = 4

_SEED_LENGTH = 8
_SHARDS_SCHEMA = "shard bigint, bucket int, regions binary, codes binary, ranks binary, sample binary"
_SPANS_SCHEMA = "doc_id bigint, text_hash bigint, start bigint, end bigint"


@dataclass(frozen=True)
class Shard:
    """Concatenated text regions, each followed by one padding position.

    ``regions`` holds their ``doc_id``, ``text_hash``, ``start`` and length. Ranks are
    dictionary-encoded: position ``i`` has rank ``ranks[codes[i] - 1]``, ``ranks`` is sorted in
    ascending order, and code 0 marks a discarded position. ``home`` is the bucket that receives
    the responses for this shard's pairs.
    """

    number: int
    home: int
    regions: np.ndarray
    codes: np.ndarray
    ranks: np.ndarray

    @classmethod
    def seeded(
        cls, shard_id: int, bucket: int, chunk: pa.RecordBatch, length: int
    ) -> Shard:
        """Build a shard, ranking each position by its first ``length`` bytes read as an integer."""
        text = RaggedArray.from_bytes(chunk["bytes"])
        metadata = [chunk[name].to_numpy() for name in ("doc_id", "text_hash", "start")]
        starts = text.offsets[:-1]
        counts = text.lengths - length + 1
        prefixes = leading_bytes(text.values, length)[expand_ranges(starts, counts)]
        prefix_ranks, unique_indexes = dense_ranks(prefixes)
        codes = np.zeros(len(text.values) + len(chunk), np.int64)
        codes[expand_ranges(starts + np.arange(len(chunk)), counts)] = prefix_ranks + 1
        return cls(
            shard_id,
            bucket,
            np.stack([*metadata, text.lengths]),
            codes,
            prefixes[unique_indexes],
        )

    @classmethod
    def from_rows(cls, rows: pa.RecordBatch | pa.Table) -> Iterator[Shard]:
        for index, shard_id in enumerate(rows["shard"].to_pylist()):
            regions, (codes,), (ranks,) = (
                unpack(rows[name][index].as_py())
                for name in ("regions", "codes", "ranks")
            )
            bucket = rows["bucket"][index].as_py()
            yield cls(
                shard_id, bucket, regions.view(np.int64), codes.view(np.int64), ranks
            )

    def to_row(self, next_offset: int, sample_rate: float) -> Columns:
        """Serialise the shard, along with a sample of the pairs that the next pass will sort."""
        active = self._paired(next_offset)
        rng = np.random.default_rng(self.number)
        sampled_positions = rng.choice(active, rng.binomial(len(active), sample_rate))
        sample = (
            pack(*self.rank_pairs(sampled_positions, next_offset))
            if len(sampled_positions)
            else None
        )
        packed = pack(*self.regions), pack(self.codes), pack(self.ranks)
        return [[field] for field in (self.number, self.home, *packed, sample)]

    def pair_up(self, offset: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the active positions, the index of each one's pair among the sorted distinct
        pairs, and a representative position for each distinct pair."""
        active = self._paired(offset)
        pair_indexes, unique_indexes = refine_ranks(
            self.codes[active], self.codes[offset:][active]
        )
        return active, pair_indexes, active[unique_indexes]

    def count_pairs(self, offset: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the first rank, second rank and count of each distinct pair, in sorted order."""
        active = self._paired(offset)
        pairs = np.sort(self.codes[active] << 32 | self.codes[offset:][active])
        starts = np.flatnonzero(run_start_mask(pairs))
        distinct = pairs[starts]
        first, second = (
            self.ranks[code - 1] for code in (distinct >> 32, distinct & 0xFFFFFFFF)
        )
        return first, second, np.diff(starts, append=len(pairs))

    def rank_pairs(self, positions: np.ndarray, offset: int) -> list[np.ndarray]:
        return [
            self.ranks[self.codes[indexes] - 1]
            for indexes in (positions, positions + offset)
        ]

    def documents(
        self, active: np.ndarray, pair_indexes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each active position's ``doc_id`` and the minimum ``doc_id`` per distinct pair."""
        doc_ids = np.repeat(self.regions[0], self.regions[3] + 1)[active]
        return doc_ids, _min_by_group(pair_indexes, doc_ids)

    def _paired(self, offset: int) -> np.ndarray:
        is_active = self.codes > 0
        return np.flatnonzero(is_active[: len(is_active) - offset] & is_active[offset:])


def repeated_spans(
    regions_df: DataFrame,
    n_bytes: int,
    length: int,
    positions_per_task: int = POSITIONS_PER_TASK,
) -> StagedTable:
    """Find substrings of ``length`` bytes that also occur in a document with a smaller id.

    Each region in ``regions_df`` (``doc_id``, ``text_hash``, ``start``, ``bytes``) must be at least
    ``length`` bytes long, and ``n_bytes`` is their approximate total size. Less data is shuffled
    if similar regions are adjacent. Returns the possibly overlapping spans covered by those
    substrings: ``doc_id``, ``text_hash``, ``start``, ``end``.
    """
    exchange = shard_exchange(regions_df.sparkSession, n_bytes, positions_per_task)
    sample_rate = min(
        1.0, _SAMPLES_PER_RANGE * _range_count(exchange) / max(n_bytes, 1)
    )
    offsets = doubling_offsets(length)

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        partition_id = TaskContext.get().partitionId()
        for k, chunk in enumerate(chunks(batches, "bytes", positions_per_task)):
            bucket = (partition_id + k) % exchange.n_buckets
            shard = Shard.seeded(
                (partition_id << 32) + k, bucket, chunk, min(length, _SEED_LENGTH)
            )
            yield shard.to_row(offsets[0], sample_rate)

    shards = StagedTable(
        map_batches(regions_df, build_shards, _SHARDS_SCHEMA), "suffix-ranks"
    )
    for offset, next_offset in zip(offsets, offsets[1:]):
        shards = _rerank(shards, offset, next_offset, exchange, sample_rate)
    return _mark_duplicates(shards, offsets[-1], exchange, length)


def shard_exchange(
    spark: SparkSession, n_bytes: int, positions_per_task: int
) -> Exchange:
    """Create the exchange between shard tasks and pair-sorting tasks for ``n_bytes`` of text."""
    return Exchange.sized(spark, n_bytes, _SHARDS_PER_TASK * positions_per_task)


def doubling_offsets(length: int) -> list[int]:
    """Return the offset for each pass, capping the last so prefixes reach exactly ``length``."""
    offsets, prefix_length = [], _SEED_LENGTH
    while prefix_length < length:
        offsets.append(min(prefix_length, length - prefix_length))
        prefix_length += offsets[-1]
    return offsets or [0]


def _rerank(
    shards: StagedTable,
    offset: int,
    next_offset: int,
    exchange: Exchange,
    sample_rate: float,
) -> StagedTable:
    """Assign each position the rank of its pair, discarding positions whose pair is unique."""

    def flag_local_duplicates(shard: Shard) -> list[np.ndarray]:
        first, second, counts = shard.count_pairs(offset)
        return [first, second, counts > 1]

    def encode_ranks(
        pair_ranks: np.ndarray, is_local_duplicate: np.ndarray, sizes: np.ndarray
    ) -> list[np.ndarray]:
        deltas = delta_encode(pair_ranks.astype(np.uint32), sizes)
        return [
            deltas,
            (np.bincount(pair_ranks, is_local_duplicate + 1) > 1)[pair_ranks],
        ]

    def update_ranks(shard: Shard, responses: ShuffleBlock) -> Columns:
        (range_ids, _), (deltas, is_duplicate) = responses.labels, responses.columns
        ranks = delta_decode(deltas, responses.sizes)
        ranks += np.repeat(range_ids.view(np.uint64) << 32, responses.sizes)
        is_duplicate = is_duplicate > 0
        active, pair_indexes, _ = shard.pair_up(offset)
        codes = np.zeros_like(shard.codes)
        codes[active] = (np.cumsum(is_duplicate) * is_duplicate)[pair_indexes]
        return replace(shard, codes=codes, ranks=ranks[is_duplicate]).to_row(
            next_offset, sample_rate
        )

    responses = _sort_pairs(shards.rows, exchange, flag_local_duplicates, encode_ranks)
    return _apply_responses(shards, responses, exchange, update_ranks, _SHARDS_SCHEMA)


def _mark_duplicates(
    shards: StagedTable, offset: int, exchange: Exchange, length: int
) -> StagedTable:
    """Among suffixes of equal rank, mark those outside the document with the smallest id."""

    def get_min_doc_ids(shard: Shard) -> list[np.ndarray]:
        active, pair_indexes, representatives = shard.pair_up(offset)
        return [
            *shard.rank_pairs(representatives, offset),
            shard.documents(active, pair_indexes)[1],
        ]

    def occurs_in_earlier_doc(
        pair_ranks: np.ndarray, doc_ids: np.ndarray, sizes: np.ndarray
    ) -> list[np.ndarray]:
        return [_min_by_group(pair_ranks, doc_ids)[pair_ranks] < doc_ids]

    def extract_spans(shard: Shard, responses: ShuffleBlock) -> Columns:
        active, pair_indexes, _ = shard.pair_up(offset)
        doc_ids, min_doc_ids = shard.documents(active, pair_indexes)
        is_duplicate = np.zeros(len(shard.codes), bool)
        is_duplicate[active] = (responses.columns[0] > 0)[pair_indexes] | (
            min_doc_ids[pair_indexes] < doc_ids
        )
        run_starts, run_ends = (
            np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T
        )
        doc_id, text_hash, start, size = shard.regions
        region_offsets = np.cumsum(size + 1) - size - 1
        region = np.searchsorted(region_offsets, run_starts, "right") - 1
        shift = (start - region_offsets)[region]
        return (
            doc_id[region],
            text_hash[region],
            run_starts + shift,
            run_ends + shift + length - 1,
        )

    responses = _sort_pairs(
        shards.rows, exchange, get_min_doc_ids, occurs_in_earlier_doc
    )
    return _apply_responses(shards, responses, exchange, extract_spans, _SPANS_SCHEMA)


def _sort_pairs(
    shards_df: DataFrame,
    exchange: Exchange,
    extract_pairs: Callable[[Shard], list[np.ndarray]],
    build_response: Callable[[np.ndarray, np.ndarray, np.ndarray], list[np.ndarray]],
) -> StagedTable:
    """Range-partition and sort the rank pairs of all shards, with one run per shard and range.

    ``extract_pairs`` returns both ranks of a shard's sorted distinct pairs, plus a numeric payload
    per pair. ``build_response`` receives the dense rank of each pair in a range, the payloads and
    the run sizes. Its output columns are sent back to the shards, in runs labelled with the range
    id and shard id.
    """
    n_ranges = _range_count(exchange)
    splitters_bc = shards_df.sparkSession.sparkContext.broadcast(
        _choose_splitters(shards_df, n_ranges)
    )

    def partition_by_range(shard: Shard) -> ShuffleBlock:
        first, second, payloads = extract_pairs(shard)
        counts = np.diff(
            np.r_[0, _count_below(first, second, splitters_bc.value), len(first)]
        )
        range_ids = np.flatnonzero(counts)
        sizes = counts[range_ids]
        lower_bounds = np.insert(splitters_bc.value[0], 0, 0)[range_ids]
        labels = [
            range_ids,
            np.full_like(range_ids, shard.number),
            np.full_like(range_ids, shard.home),
        ]
        columns = [delta_encode(first, sizes, lower_bounds), second, payloads]
        return ShuffleBlock(range_ids % exchange.n_buckets, sizes, labels, columns)

    def emit_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        local_shards = (shard for batch in batches for shard in Shard.from_rows(batch))
        return exchange.post(map(partition_by_range, local_shards))

    def sort_range(pairs: ShuffleBlock) -> ShuffleBlock:
        (deltas, second, payloads), (*labels, shard_buckets) = (
            pairs.columns,
            pairs.labels,
        )
        first, _ = dense_ranks(delta_decode(deltas, pairs.sizes))
        pair_ranks, _ = refine_ranks(first, second)
        columns = build_response(pair_ranks, payloads.view(np.int64), pairs.sizes)
        return ShuffleBlock(shard_buckets, pairs.sizes, labels, columns)

    def sort_ranges(pairs: ShuffleBlock) -> Iterable[Columns]:
        return exchange.post(
            sort_range(runs) for _, runs in pairs.grouped(pairs.labels[0])
        )

    blocks_df = map_batches(shards_df.drop("sample"), emit_pairs, SHUFFLE_BLOCK_SCHEMA)
    responses_df = exchange.route(
        exchange.receive(blocks_df, sort_ranges, SHUFFLE_BLOCK_SCHEMA)
    )
    return StagedTable(responses_df, "suffix-order")


def _apply_responses(
    shards: StagedTable,
    responses: StagedTable,
    exchange: Exchange,
    func: Callable[[Shard, ShuffleBlock], Columns],
    schema: str,
) -> StagedTable:
    """Apply ``func`` to each shard and its responses, stage the result, and drop both inputs."""

    def process_bucket(rows: pa.Table) -> Iterator[Columns]:
        if not len(response_rows := rows.filter(rows["records"].is_valid())):
            return
        block = ShuffleBlock.from_rows(response_rows)
        range_ids, shard_ids = block.labels
        for shard_id, shard_responses in block.grouped(shard_ids, order=range_ids):
            (shard,) = Shard.from_rows(
                rows.slice(rows["shard"].index(shard_id).as_py(), 1)
            )
            yield func(shard, shard_responses)

    combined_df = shards.rows.drop("sample").unionByName(
        responses.rows, allowMissingColumns=True
    )
    result = StagedTable(
        map_buckets(combined_df, exchange.n_buckets, process_bucket, schema),
        "suffix-ranks",
    )
    shards.drop()
    responses.drop()
    return result


def _range_count(exchange: Exchange) -> int:
    return min(_RANGES_PER_TASK * exchange.n_buckets, _MAX_RANGES)


def _choose_splitters(shards_df: DataFrame, n_ranges: int) -> np.ndarray:
    samples_df = shards_df.select("sample").dropna()
    sampled_pairs = np.hstack(
        [np.empty((2, 0), np.uint64), *(unpack(row[0]) for row in samples_df.collect())]
    )
    order = np.lexsort(sampled_pairs[::-1])
    return sampled_pairs[:, order[:: max(1, -(-len(order) // n_ranges))][1:]]


def _count_below(
    first: np.ndarray, second: np.ndarray, splitters: np.ndarray
) -> np.ndarray:
    """Count the sorted pairs that are less than each splitter, using binary search."""
    low, high = (
        np.searchsorted(first, splitters[0], side) for side in ("left", "right")
    )
    while len(unresolved := np.flatnonzero(low < high)):
        mid = (low[unresolved] + high[unresolved]) // 2
        is_below = second[mid] < splitters[1, unresolved]
        low[unresolved[is_below]], high[unresolved[~is_below]] = (
            mid[is_below] + 1,
            mid[~is_below],
        )
    return low


def _min_by_group(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    minimums = np.full(groups.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(minimums, groups, values)
    return minimums
