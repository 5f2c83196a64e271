"""Compute the longest common subsequence (LCS) of two lists of line hashes in linear memory."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def longest_common_subsequence(left: list[int], right: list[int]) -> list[int]:
    """Return the ascending indexes in ``left`` of a longest common subsequence with ``right``."""
    common = set(left).intersection(right)
    positions = [index for index, value in enumerate(left) if value in common]
    matches = _align(
        [left[pos] for pos in positions], [v for v in right if v in common], 0
    )
    return [positions[match] for match in matches]


def _align(left: list[int], right: list[int], offset: int) -> Iterator[int]:
    """Match the common prefix and suffix, then recursively bisect the rest (Hirschberg, 1975)."""
    prefix_len = _common_prefix_length(left, right)
    suffix_len = _common_prefix_length(
        left[prefix_len:][::-1], right[prefix_len:][::-1]
    )
    yield from range(offset, offset + prefix_len)
    offset += prefix_len
    left = left[prefix_len : len(left) - suffix_len]
    right = right[prefix_len : len(right) - suffix_len]
    if len(left) == 1 and left[0] in right:
        yield offset
    elif len(left) > 1 and right:
        mid = len(left) // 2
        forward = _lcs_prefix_lengths(left[:mid], right)
        backward = _lcs_prefix_lengths(left[mid:][::-1], right[::-1])
        split = int((forward + backward[::-1]).argmax())
        yield from _align(left[:mid], right[:split], offset)
        yield from _align(left[mid:], right[split:], offset + mid)
    yield from range(offset + len(left), offset + len(left) + suffix_len)


def _lcs_prefix_lengths(left: list[int], right: list[int]) -> np.ndarray:
    """Return the LCS length of ``left`` and each prefix of ``right``."""
    values = np.array(right)
    lengths = np.zeros(len(right) + 1, np.int32)
    for value in left:
        extended = np.maximum(lengths[1:], lengths[:-1] + (values == value))
        np.maximum.accumulate(extended, out=lengths[1:])
    return lengths


def _common_prefix_length(left: list[int], right: list[int]) -> int:
    mismatches = (index for index, (a, b) in enumerate(zip(left, right)) if a != b)
    return next(mismatches, min(len(left), len(right)))
