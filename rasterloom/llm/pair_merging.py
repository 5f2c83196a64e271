"""Encode pre-tokenised pieces of text into token ids by BPE merging, caching recurring pieces."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import cached_property, lru_cache
from itertools import count, repeat

import numpy as np

from rasterloom.llm.arrays import RaggedArray
from rasterloom.llm.pretokenizer import piece_offsets
from rasterloom.llm.vocabulary import NO_MERGE, Vocabulary

_CACHE_BYTES = 3 << 20

# Pieces up to this length use a vectorised merge that is quadratic in the length. Longer pieces
# are merged one at a time with a heap. Both paths produce the same tokens.
_SHORT_PIECE_LENGTH = 48


class Encoder:
    """Encodes batches of texts. Pieces that recur in a batch are cached until the cache is full."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._byte_ranks = vocabulary.rank_of(
            vocabulary.byte_ids[:, None], vocabulary.byte_ids
        )
        self._cache_rows: dict[bytes, int] = {}
        self._cached_ids = RaggedArray(np.empty(0, np.int32), np.zeros(1, np.int64))
        self._cached_bytes = 0
        if vocabulary.whole_pieces:
            ids = np.flatnonzero(vocabulary.tokens.lengths).astype(np.int32)
            self._remember(
                vocabulary.tokens.take(ids), RaggedArray(ids, np.arange(len(ids) + 1))
            )

    def encode(self, texts: RaggedArray) -> RaggedArray:
        """Return the token ids of each UTF-8 text."""
        offsets = piece_offsets(texts)
        dict_encoded = (
            RaggedArray(texts.values, offsets).to_binary().dictionary_encode()
        )
        distinct = RaggedArray.from_bytes(dict_encoded.dictionary)
        piece_indexes = dict_encoded.indices.to_numpy()

        rows = np.fromiter(
            map(self._cache_rows.get, _as_bytes(distinct), repeat(-1)), np.int64
        )
        hits = np.flatnonzero(rows >= 0)
        misses = np.flatnonzero(rows < 0)
        distinct_ids = self._cached_ids.take(rows[hits]).append(
            self._merge(distinct.take(misses))
        )
        rows[np.append(hits, misses)] = np.arange(len(rows))
        if self._cached_bytes < _CACHE_BYTES:
            recurring = misses[np.bincount(piece_indexes)[misses] > 1]
            self._remember(distinct.take(recurring), distinct_ids.take(rows[recurring]))

        ids = distinct_ids.take(rows[piece_indexes])
        return RaggedArray(
            ids.values, ids.offsets[np.searchsorted(offsets, texts.offsets)]
        )

    def _remember(self, pieces: RaggedArray, ids: RaggedArray) -> None:
        self._cache_rows.update(zip(_as_bytes(pieces), count(len(self._cache_rows))))
        self._cached_ids = self._cached_ids.append(ids)
        self._cached_bytes += len(pieces.values)

    def _merge(self, pieces: RaggedArray) -> RaggedArray:
        """Encode each piece by writing its tokens over its leading byte ids and dropping the rest."""
        ids = self._vocabulary.byte_ids[pieces.values]
        is_token = np.zeros(len(pieces.values), bool)
        for starts, tokens in [*self._merge_short(pieces), *self._merge_long(pieces)]:
            positions = starts[:, None] + np.arange(tokens.shape[1])
            ids[positions], is_token[positions] = tokens, True
        return RaggedArray(
            ids[is_token], np.append(0, np.cumsum(is_token))[pieces.offsets]
        )

    def _merge_short(
        self, pieces: RaggedArray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merge pieces in batches by width. Each merge moves a piece to the next narrower batch."""
        vocabulary = self._vocabulary
        lengths = pieces.lengths
        max_width = min(lengths.max(initial=1), _SHORT_PIECE_LENGTH)
        starts = np.empty(0, np.int64)
        ids, ranks = np.empty((0, max_width), np.int32), np.empty(
            (0, max_width - 1), np.int32
        )
        for width in range(max_width, 0, -1):
            new_starts = pieces.offsets[:-1][lengths == width]
            raw_bytes = pieces.values[new_starts[:, None] + np.arange(width)]
            starts, ids = np.append(starts, new_starts), np.vstack(
                [ids, vocabulary.byte_ids[raw_bytes]]
            )
            if width == 1:
                yield starts, ids
                return
            ranks = np.vstack(
                [ranks, self._byte_ranks[raw_bytes[:, :-1], raw_bytes[:, 1:]]]
            )
            best_positions = ranks.argmin(axis=1)
            can_merge = (
                ranks[np.arange(len(best_positions)), best_positions] != NO_MERGE
            )
            yield starts[~can_merge], ids.compress(~can_merge, axis=0)
            starts, ids, ranks = (
                rows.compress(can_merge, axis=0) for rows in (starts, ids, ranks)
            )
            ids, ranks = self._merge_at(ids, ranks, best_positions[can_merge])

    def _merge_at(
        self, ids: np.ndarray, ranks: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the pair at ``positions[row]`` in each row and re-rank the two adjacent pairs."""
        n_rows, width = ranks.shape
        rows = np.arange(n_rows)
        flat_indexes = rows * width + positions
        ids = np.delete(ids, flat_indexes + rows)
        ids[flat_indexes] = self._vocabulary.merged[ranks.take(flat_indexes)]
        ranks = np.delete(ranks, flat_indexes)
        for left, in_bounds in (
            (flat_indexes - 1, positions > 0),
            (flat_indexes, positions < width - 1),
        ):
            left = left[in_bounds]
            ranks[left - rows[in_bounds]] = self._vocabulary.rank_of(
                ids[left], ids[left + 1]
            )
        return ids.reshape(n_rows, width), ranks.reshape(n_rows, width - 1)

    def _merge_long(
        self, pieces: RaggedArray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for row in np.flatnonzero(pieces.lengths > _SHORT_PIECE_LENGTH):
            start, stop = pieces.offsets[row : row + 2]
            ids = self._vocabulary.byte_ids[pieces.values[start:stop]].tolist()
            yield np.array([start]), np.array([self._merge_by_heap(ids)])

    def _merge_by_heap(self, ids: list[int | None]) -> list[int]:
        """Merge using a heap and a linked list, skipping stale entries whose ids have changed."""
        rules, n_ids = self._rules, len(ids)
        ids.append(None)
        next_pos = list(range(1, n_ids + 2))
        prev_pos = list(range(-1, n_ids))
        heap = [
            (*rules[pair], pos)
            for pos, pair in enumerate(zip(ids, ids[1:]))
            if pair in rules
        ]
        heapq.heapify(heap)
        while heap:
            rank, token, pos = heapq.heappop(heap)
            right_pos = next_pos[pos]
            if rules.get((ids[pos], ids[right_pos])) != (rank, token):
                continue
            ids[pos], ids[right_pos] = token, None
            next_pos[pos] = next_pos[right_pos]
            prev_pos[next_pos[pos]] = pos
            for left, right in ((prev_pos[pos], pos), (pos, next_pos[pos])):
                if rule := rules.get((ids[left], ids[right])):
                    heapq.heappush(heap, (*rule, left))
        return [token for token in ids if token is not None]

    @cached_property
    def _rules(self) -> dict[tuple[int, int], tuple[int, int]]:
        pairs = self._vocabulary.pairs[:-1]
        ranks = self._vocabulary.ranks[:-1]
        keys = zip((pairs >> 32).tolist(), (pairs & 0xFFFFFFFF).tolist())
        return dict(
            zip(keys, zip(ranks.tolist(), self._vocabulary.merged[ranks].tolist()))
        )


@lru_cache(maxsize=1)
def encoder_for(vocabulary: Vocabulary) -> Encoder:
    """Return one encoder per worker process so that its cache is reused across tasks."""
    return Encoder(vocabulary)


def _as_bytes(pieces: RaggedArray) -> np.ndarray:
    return pieces.to_binary().to_numpy(zero_copy_only=False)
