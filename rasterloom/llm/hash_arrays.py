"""Counter tables stored as sorted hash arrays and memory-mapped for lookups.

A 64-bit hash selects a shard file, then a slot within it. Hashes are sorted within each slot. A
compact table stores only their low 32 bits, since the shard and slot already discriminate on the
high bits. This gives about one false positive per 300 million lookups, regardless of table size.
Most entries share a few counter values, so the rows of counters are dictionary-encoded.
"""

from __future__ import annotations

import shutil
import tempfile
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from rasterloom.llm.arrays import RaggedArray, dense_ranks
from rasterloom.llm.exchange import group_indexes
from rasterloom.storage import DEFAULT_STORAGE

_ENTRIES_PER_SLOT = 14

# Half of the default Linux limit on memory maps per process.
_MAX_MAPPED_SHARDS = 32768


class _Shard(NamedTuple):
    slot_starts: np.ndarray
    hashes: np.ndarray
    row_numbers: np.ndarray
    rows: np.ndarray


@dataclass(frozen=True)
class ShardedHashTable:
    """A map from hashes to ``width`` counters, stored in ``n_shards`` files under ``folder``."""

    folder: str
    n_shards: int
    width: int
    compact: bool

    def shard_of(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> 32) * np.uint64(self.n_shards) >> 32

    def write_shard(
        self, shard_id: int, hashes: np.ndarray, counters: Sequence[np.ndarray]
    ) -> None:
        """Write all entries of one shard. The write is atomic, so task retries are safe."""
        n_slots = len(hashes) // _ENTRIES_PER_SLOT + 1
        slots = self._slots(hashes, n_slots)
        fingerprints = self._kept_bits(hashes)
        _, order = dense_ranks(slots, fingerprints)
        row_numbers, representatives = dense_ranks(*counters)
        arrays = _Shard(
            _downcast(np.searchsorted(slots[order], np.arange(n_slots + 1))),
            fingerprints[order],
            _downcast(row_numbers[order]),
            np.column_stack([counter[representatives] for counter in counters])
            .astype(np.int64)
            .ravel(),
        )
        columns = [
            RaggedArray(array, np.array([0, len(array)])).to_lists() for array in arrays
        ]
        batch = pa.record_batch(columns, names=arrays._fields)
        sink = pa.BufferOutputStream()
        with pa.ipc.new_file(sink, batch.schema) as writer:
            writer.write(batch)
        DEFAULT_STORAGE.write(self._uri(shard_id), [sink.getvalue()])

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Return one array per counter, with zeros for hashes that are not in the table."""
        counters = np.zeros((len(hashes), self.width), np.int64)
        for shard_id, indexes in group_indexes(self.shard_of(hashes)):
            shard = _mmap_shard(self._uri(shard_id))
            if len(shard.hashes):
                positions, found = self._search(shard, hashes[indexes])
                rows = shard.rows.reshape(-1, self.width)
                counters[indexes[found]] = rows.take(
                    shard.row_numbers[positions[found]], axis=0
                )
        return counters.T

    def distinct_counters(self, shard_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a shard's distinct counter rows, as columns, and the entry count for each."""
        shard = _mmap_shard(self._uri(shard_id))
        return shard.rows.reshape(-1, self.width).T, np.bincount(shard.row_numbers)

    def _search(
        self, shard: _Shard, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a vectorised binary search for each of ``hashes`` within its slot."""
        slots = self._slots(hashes, len(shard.slot_starts) - 1)
        targets = self._kept_bits(hashes)
        positions = shard.slot_starts[slots].astype(np.int64)
        ends = shard.slot_starts[slots + 1].astype(np.int64)
        for bit in reversed(range(int((ends - positions).max() - 1).bit_length())):
            probes = np.minimum(positions + (1 << bit), ends - 1)
            positions += (shard.hashes[probes] <= targets) * (probes - positions)
        positions = np.minimum(positions, ends - 1)
        return positions, (positions >= shard.slot_starts[slots]) & (
            shard.hashes[positions] == targets
        )

    def _slots(self, hashes: np.ndarray, n_slots: int) -> np.ndarray:
        within_shard = hashes * np.uint64(self.n_shards) >> 32
        return (within_shard * np.uint64(n_slots) >> 32).view(np.int64)

    def _kept_bits(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.astype(np.uint32) if self.compact else hashes

    def _uri(self, shard_id: int) -> str:
        return f"{self.folder}/shard-{shard_id:06d}.arrow"


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max(initial=0)))


@lru_cache(maxsize=_MAX_MAPPED_SHARDS)
def _mmap_shard(uri: str) -> _Shard:
    """Memory-map a local shard in place, or a remote shard from a private temporary copy."""
    filesystem, path = DEFAULT_STORAGE.locate(uri)
    if filesystem.type_name == "local":
        return _mmap_file(path)
    with filesystem.open_input_stream(
        path
    ) as source, tempfile.NamedTemporaryFile() as local_copy:
        shutil.copyfileobj(source, local_copy)
        local_copy.flush()
        return _mmap_file(local_copy.name)


def _mmap_file(path: str) -> _Shard:
    with pa.memory_map(path) as source:
        batch = pa.ipc.open_file(source).get_batch(0)
    return _Shard(*(column.values.to_numpy() for column in batch.columns))
