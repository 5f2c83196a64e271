"""Byte-level BPE vocabularies, loaded from public tokenizer files."""

from __future__ import annotations

import base64
import json
from collections.abc import Iterable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa

from rasterloom.llm.arrays import RaggedArray

NO_MERGE = np.iinfo(np.int32).max


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """Tokens and merge rules stored as arrays, a few megabytes regardless of corpus size.

    ``pairs`` is sorted ascending and holds ``left << 32 | right`` for each mergeable pair of ids.
    The pair with the lowest value in ``ranks`` is merged first, producing ``merged[rank]``. With
    ``whole_pieces``, a piece that is already a token maps directly to it without any merging.
    """

    tokens: RaggedArray
    byte_ids: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray
    whole_pieces: bool

    @classmethod
    def from_rank_file(cls, path: str | Path) -> Vocabulary:
        """Load lines of base64 token and rank. Two tokens merge if they concatenate to a third."""
        entries = map(bytes.split, Path(path).read_bytes().splitlines())
        token_to_id = {base64.b64decode(token): int(rank) for token, rank in entries}
        rules = (
            (token[:split_at], token[split_at:], rank)
            for token, rank in token_to_id.items()
            for split_at in range(1, len(token))
            if token[:split_at] in token_to_id and token[split_at:] in token_to_id
        )
        return cls._build(token_to_id, rules, whole_pieces=True)

    @classmethod
    def from_tokenizer_json(cls, path: str | Path) -> Vocabulary:
        """Load a ``tokenizers`` file for a byte-level BPE model with the default split pattern."""
        tokenizer = json.loads(Path(path).read_text(encoding="utf-8"))
        model = tokenizer["model"]
        pre_tokenizer = tokenizer.get("pre_tokenizer") or {}
        is_plain_split = pre_tokenizer.get("use_regex", True) and not pre_tokenizer.get(
            "add_prefix_space"
        )
        if (
            pre_tokenizer.get("type") != "ByteLevel"
            or not is_plain_split
            or tokenizer.get("normalizer")
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        alphabet = _build_byte_alphabet()

        def to_bytes(token: str) -> bytes:
            return token.translate(alphabet).encode("latin-1")

        merges = (
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        )
        rules = (
            (to_bytes(left), to_bytes(right), rank)
            for rank, (left, right) in enumerate(merges)
        )
        token_to_id = {
            to_bytes(token): token_id for token, token_id in model["vocab"].items()
        }
        return cls._build(
            token_to_id, rules, whole_pieces=bool(model.get("ignore_merges"))
        )

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair of ids, or ``NO_MERGE`` if it has none."""
        pair_keys = left.astype(np.int64) << 32 | right
        positions = np.searchsorted(self.pairs, pair_keys)
        return np.where(
            self.pairs[positions] == pair_keys, self.ranks[positions], NO_MERGE
        )

    @classmethod
    def _build(
        cls,
        token_to_id: dict[bytes, int],
        rules: Iterable[tuple[bytes, bytes, int]],
        whole_pieces: bool,
    ) -> Vocabulary:
        id_to_token = {token_id: token for token, token_id in token_to_id.items()}
        tokens = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)],
            pa.binary(),
        )
        merge_table = [
            (
                token_to_id[left] << 32 | token_to_id[right],
                rank,
                token_to_id[left + right],
            )
            for left, right, rank in rules
        ]
        pairs, ranks, result_ids = (
            np.array(sorted(merge_table), np.int64).reshape(-1, 3).T
        )
        merged = np.zeros(ranks.max(initial=0) + 1, np.int32)
        merged[ranks] = result_ids
        return cls(
            RaggedArray.from_bytes(tokens),
            np.array([token_to_id[bytes([byte])] for byte in range(256)], np.int32),
            np.append(pairs, np.iinfo(np.int64).max),
            np.append(ranks, NO_MERGE).astype(np.int32),
            merged,
            whole_pieces,
        )


def _build_byte_alphabet() -> dict[int, int]:
    """Map code points from 256 upwards to the non-printable bytes; printable ones are unchanged."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    return dict(enumerate((byte for byte in range(256) if byte not in printable), 256))
