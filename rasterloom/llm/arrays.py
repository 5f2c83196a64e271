"""Executor-side NumPy helpers for ragged arrays and multi-column ranking."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa


class RaggedArray(NamedTuple):
    """Variable-length rows in a flat array: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def from_bytes(cls, column: pa.Array) -> RaggedArray:
        """Build from the bytes of a string or binary column. Nulls become empty rows."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets - offsets[0])

    @classmethod
    def from_lists(cls, column: pa.Array) -> RaggedArray:
        """Build from a numeric list column. Nulls become empty rows."""
        lengths = column.value_lengths().fill_null(0).to_numpy()
        return cls.from_lengths(column.flatten().to_numpy(), lengths)

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def take(self, indexes: np.ndarray) -> RaggedArray:
        starts = self.offsets[indexes]
        lengths = self.offsets[1:][indexes] - starts
        return RaggedArray.from_lengths(
            self.values[expand_ranges(starts, lengths)], lengths
        )

    def append(self, other: RaggedArray) -> RaggedArray:
        offsets = np.concatenate([self.offsets, other.offsets[1:] + self.offsets[-1]])
        return RaggedArray(np.concatenate([self.values, other.values]), offsets)

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        """Return an Arrow binary array with the raw bytes of each row."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32()).buffers()[1]
        data = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(
            pa.binary(), len(self.offsets) - 1, [None, offsets, data]
        )


def expand_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = np.cumsum(lengths) - lengths
    return np.repeat(starts - offsets, lengths) + np.arange(lengths.sum())


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal values."""
    starts = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=starts[1:])
    return starts


def dense_ranks(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rank the rows of non-negative integer ``columns`` in lexicographic order, starting at 0.

    Equal rows share a rank. Also returns the index of one representative row per rank.
    """
    keys, order = _sort_with_indexes(_composite_key(columns))
    is_run_start = run_start_mask(keys)
    # Use the narrowest dtype that fits the ranks to reduce cache misses on the scattered writes.
    ranks = np.empty(len(keys), np.min_scalar_type(len(keys)))
    ranks[order] = np.cumsum(is_run_start, dtype=ranks.dtype)
    return np.subtract(ranks, 1, dtype=np.int64), order.compress(is_run_start)


def refine_ranks(
    ranks: np.ndarray, column: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``dense_ranks(ranks, column)`` for ``ranks`` small enough to index an array.

    Only the rank groups that ``column`` splits are sorted (Larsson and Sadakane, 2007).
    """
    group_rows = np.full(ranks.max(initial=-1) + 1, -1)
    group_rows[ranks] = np.arange(len(ranks))
    is_split = np.zeros(len(group_rows), bool)
    is_split[ranks[column != column[group_rows][ranks]]] = True
    split_rows = np.flatnonzero(is_split[ranks])
    subgroups, subgroup_rows = dense_ranks(ranks[split_rows], column[split_rows])
    subgroup_rows = split_rows[subgroup_rows]

    is_unsplit = (group_rows >= 0) & ~is_split
    parent_ranks = ranks[subgroup_rows]
    n_unsplit_before = np.cumsum(is_unsplit) - is_unsplit
    unsplit_ranks = n_unsplit_before + np.cumsum(
        np.bincount(parent_ranks, minlength=len(is_unsplit))
    )
    subgroup_ranks = n_unsplit_before[parent_ranks] + np.arange(len(parent_ranks))
    refined = unsplit_ranks[ranks]
    refined[split_rows] = subgroup_ranks[subgroups]
    representatives = np.empty(
        np.count_nonzero(is_unsplit) + len(parent_ranks), np.int64
    )
    representatives[unsplit_ranks[is_unsplit]], representatives[subgroup_ranks] = (
        group_rows[is_unsplit],
        subgroup_rows,
    )
    return refined, representatives


def sum_by(
    keys: Sequence[np.ndarray], values: Sequence[np.ndarray]
) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Group by ``keys`` and return the sorted distinct keys with the sums of ``values``."""
    ranks, representatives = dense_ranks(*keys or [np.zeros(len(values[0]), np.int64)])
    totals = [
        np.bincount(ranks, column, len(representatives)).astype(np.int64)
        for column in values
    ]
    return [key[representatives] for key in keys], totals


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on ``uint64`` that mixes all bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def leading_bytes(data: np.ndarray, length: int) -> np.ndarray:
    """Read the ``length`` bytes (at most 8) starting at each position as a big-endian integer."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=(1,)) >> np.uint64(
        64 - 8 * length
    )


def bit_width(values: np.ndarray) -> int:
    return int(values.max(initial=0)).bit_length()


def _composite_key(columns: Sequence[np.ndarray]) -> np.ndarray:
    key = columns[0].astype(np.uint64, copy=False)
    for column in columns[1:]:
        width = bit_width(column)
        if bit_width(key) + width > 64:
            key = dense_ranks(key)[0].view(np.uint64)
            if bit_width(key) + width > 64:
                column = dense_ranks(column)[0]
                width = bit_width(column)
        key = key << np.uint64(width)
        np.bitwise_or(key, column, out=key, dtype=np.uint64, casting="unsafe")
    return key


def _sort_with_indexes(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort keys with their indexes, avoiding the slower argsort when both pack into 64 bits."""
    index_bits = len(keys).bit_length()
    if bit_width(keys) + index_bits > 64:
        order = np.argsort(keys)
        return keys[order], order
    packed = keys << index_bits
    order = np.arange(len(keys), dtype=np.uint64)
    packed |= order
    packed.sort()
    np.bitwise_and(packed, (1 << index_bits) - 1, out=order)
    packed >>= index_bits
    return packed, order.view(np.int64)
