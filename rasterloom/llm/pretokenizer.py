r"""Vectorised pre-tokenisation for byte-level BPE, without a regular expression.

The resulting pieces (pre-tokens) are exactly the matches of the standard split pattern::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point gets a character class from a lookup table, refined by two code points of lookahead.
The rest of the pattern is a small finite automaton, in which each class defines a state transition
function. Function composition is associative, so a prefix scan computes the state at every position
of a whole batch of texts in a few array operations.
"""

from __future__ import annotations

from enum import IntEnum
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rasterloom.llm.arrays import RaggedArray

# The code points with the Unicode property White_Space.
_WHITE_SPACE = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


class CharClass(IntEnum):
    """Character classes of code points. The last four depend on lookahead within the same text."""

    OTHER = 0
    LETTER = 1
    NUMBER = 2
    BLANK = 3
    SPACE_BEFORE_WORD = 4
    BLANK_BEFORE_WORD = 5
    SHORT_CONTRACTION = 6
    LONG_CONTRACTION = 7


class State(IntEnum):
    """Automaton state for the current piece. The first four continue a run of one ``CharClass``."""

    OTHERS = 0
    LETTERS = 1
    NUMBERS = 2
    BLANKS = 3
    LEADING_SPACE = 4
    COMPLETE = 5
    ONE_LETTER_DUE = 6
    TWO_LETTERS_DUE = 7


class _Automaton(NamedTuple):
    """Lookup tables over input symbols and transition function ids. Any index pair fits in a byte.

    A symbol is a ``CharClass`` value, offset by ``len(CharClass)`` at the start of a text.
    """

    function_of: np.ndarray
    composed: np.ndarray
    constant_state: np.ndarray
    opens_piece: np.ndarray


def piece_offsets(texts: RaggedArray) -> np.ndarray:
    """Return the byte offset of each piece in the UTF-8 ``texts``, followed by the total length."""
    data = texts.values
    text_start_mask = np.zeros(len(data) + 1, bool)
    text_start_mask[texts.offsets] = True
    positions = np.flatnonzero(((data & 0xC0) != 0x80) | text_start_mask[:-1])
    is_text_start = text_start_mask.take(positions)
    lead_bytes = data.take(positions)
    symbols = _apply_lookahead(
        _classify(data, positions, lead_bytes), lead_bytes, is_text_start
    ) + is_text_start * np.uint8(len(CharClass))

    automaton = _build_automaton()
    prev_states = np.roll(_scan_states(automaton, symbols), 1)
    is_piece_start = _look_up(
        automaton.opens_piece, symbols * np.uint8(len(State)) + prev_states
    )
    return np.append(positions.compress(is_piece_start.view(bool)), len(data))


def _scan_states(automaton: _Automaton, symbols: np.ndarray) -> np.ndarray:
    """Compute the state after each symbol with a Hillis-Steele scan of the transition functions.

    Stops as soon as every composition is constant, since earlier symbols cannot change the result.
    """
    function_ids = _look_up(automaton.function_of, symbols)
    stride = 1
    while (
        (states := _look_up(automaton.constant_state, function_ids)) >= len(State)
    ).any():
        pairs = (
            function_ids[:-stride] * np.uint8(len(automaton.composed))
            + function_ids[stride:]
        )
        function_ids[stride:] = _look_up(automaton.composed, pairs)
        stride *= 2
    return states


def _look_up(table: np.ndarray, indexes: np.ndarray) -> np.ndarray:
    """Compute ``table.take(indexes)`` for bytes, without widening every index to 64 bits."""
    return np.frombuffer(
        bytearray(indexes).translate(table.tobytes().ljust(256)), np.uint8
    )


def _classify(
    data: np.ndarray, positions: np.ndarray, lead_bytes: np.ndarray
) -> np.ndarray:
    table = _char_class_table()
    char_classes = _look_up(table[:256], lead_bytes)
    multibyte = np.flatnonzero(lead_bytes >= 0xC0)
    n_continuation = (
        1
        + (lead_bytes[multibyte] >= 0xE0).astype(np.int32)
        + (lead_bytes[multibyte] >= 0xF0)
    )
    code_points = lead_bytes[multibyte] & (0x3F >> n_continuation)
    for k in (1, 2, 3):
        continuation_bits = data.take(positions[multibyte] + k, mode="clip") & 0x3F
        code_points = np.where(
            k <= n_continuation, code_points << 6 | continuation_bits, code_points
        )
    char_classes[multibyte] = table.take(code_points, mode="clip")
    return char_classes


def _apply_lookahead(
    char_classes: np.ndarray, lead_bytes: np.ndarray, is_text_start: np.ndarray
) -> np.ndarray:
    """Refine the character classes with the pattern's lookahead, never crossing a text boundary."""
    is_whitespace = char_classes == CharClass.BLANK.value
    before_word = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_start[1:]
    )
    char_classes[before_word] = np.where(
        lead_bytes[before_word] == ord(" "),
        CharClass.SPACE_BEFORE_WORD,
        CharClass.BLANK_BEFORE_WORD,
    )

    apostrophes = np.flatnonzero(lead_bytes == ord("'"))
    lookahead = np.append(lead_bytes * ~is_text_start, np.zeros(2, np.uint8))
    for suffix in _CONTRACTIONS:
        is_match = np.all(
            [lookahead[apostrophes + k] == byte for k, byte in enumerate(suffix, 1)],
            axis=0,
        )
        char_class = (
            CharClass.SHORT_CONTRACTION
            if len(suffix) == 1
            else CharClass.LONG_CONTRACTION
        )
        char_classes[apostrophes[is_match]] = char_class
    return char_classes


def _transition(state: State, char_class: CharClass) -> tuple[State, bool]:
    """Return the next state and whether this code point starts a new piece."""
    if char_class == CharClass.LETTER and state in (
        State.ONE_LETTER_DUE,
        State.TWO_LETTERS_DUE,
    ):
        return State(state - 1), False
    if char_class >= CharClass.SHORT_CONTRACTION and state in (
        State.OTHERS,
        State.LEADING_SPACE,
    ):
        return State.OTHERS, False
    if char_class <= CharClass.BLANK:
        return State(char_class), state not in (State(char_class), State.LEADING_SPACE)
    return State(char_class), True


@cache
def _build_automaton() -> _Automaton:
    transitions = [
        [
            _transition(State.COMPLETE if is_text_start else state, char_class)
            for state in State
        ]
        for is_text_start in (False, True)
        for char_class in CharClass
    ]
    generators = [tuple(state for state, _ in row) for row in transitions]
    functions = list(dict.fromkeys(generators))
    for inner in functions:
        compositions = (tuple(outer[state] for state in inner) for outer in generators)
        functions += [
            composition
            for composition in dict.fromkeys(compositions)
            if composition not in functions
        ]
    function_to_id = {function: index for index, function in enumerate(functions)}
    composition_table = [
        [function_to_id[tuple(g[state] for state in f)] for g in functions]
        for f in functions
    ]
    return _Automaton(
        np.array([function_to_id[function] for function in generators], np.uint8),
        np.array(composition_table, np.uint8),
        np.array(
            [f[0] if len(set(f)) == 1 else len(State) for f in functions], np.uint8
        ),
        np.array(
            [[is_piece_start for _, is_piece_start in row] for row in transitions]
        ),
    )


@cache
def _char_class_table() -> np.ndarray:
    code_points = np.r_[0:0xD800, 0xE000:0x110000].astype("<u4")
    utf8 = np.frombuffer(code_points.tobytes().decode("utf-32-le").encode(), np.uint8)
    byte_lengths = 1 + np.searchsorted([0x80, 0x800, 0x10000], code_points, "right")
    characters = (
        RaggedArray.from_lengths(utf8, byte_lengths).to_binary().view(pa.string())
    )
    char_classes = np.full(0x110000, CharClass.OTHER, np.uint8)
    char_classes[code_points[np.asarray(pc.utf8_is_alpha(characters))]] = (
        CharClass.LETTER
    )
    char_classes[code_points[np.asarray(pc.utf8_is_numeric(characters))]] = (
        CharClass.NUMBER
    )
    char_classes[list(_WHITE_SPACE)] = CharClass.BLANK
    return char_classes
