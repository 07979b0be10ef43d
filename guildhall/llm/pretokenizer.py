r"""Vectorized pre-tokenization for byte-level BPE, without a regex engine.

Each text in a batch is split into pieces equivalent to the matches of

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point is assigned a character class, and each class defines a transition function of a
small automaton. Function composition is associative, so the state after each code point is computed
by a prefix scan (Hillis and Steele, 1986) in a few array passes instead of a step per character.
"""

from enum import IntEnum
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from guildhall.llm.arrays import from_byte_buffer, to_byte_buffer, code_point_offsets

# The code points with Unicode's White_Space property.
WHITE_SPACE = [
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
]
# Contraction suffixes (after the apostrophe) that form separate pieces.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


class CharClass(IntEnum):
    """The character class of a code point. The last four require lookahead."""

    OTHER = 0
    LETTER = 1
    NUMBER = 2
    BLANK = 3
    LAST_SPACE = 4
    LAST_OTHER_BLANK = 5
    SHORT_CONTRACTION = 6
    LONG_CONTRACTION = 7


class ScannerState(IntEnum):
    """Automaton state, indicating which characters can extend the current piece."""

    NOTHING = 0
    OTHERS = 1
    LETTERS = 2
    NUMBERS = 3
    BLANKS = 4
    ANY_RUN = 5
    ONE_LETTER = 6
    TWO_LETTERS = 7


_START_TRANSITIONS = {
    CharClass.OTHER: ScannerState.OTHERS,
    CharClass.LETTER: ScannerState.LETTERS,
    CharClass.NUMBER: ScannerState.NUMBERS,
    CharClass.BLANK: ScannerState.BLANKS,
    CharClass.LAST_SPACE: ScannerState.ANY_RUN,
    CharClass.LAST_OTHER_BLANK: ScannerState.NOTHING,
    CharClass.SHORT_CONTRACTION: ScannerState.ONE_LETTER,
    CharClass.LONG_CONTRACTION: ScannerState.TWO_LETTERS,
}
_CONTINUE_TRANSITIONS = {
    (ScannerState.LETTERS, CharClass.LETTER): ScannerState.LETTERS,
    (ScannerState.NUMBERS, CharClass.NUMBER): ScannerState.NUMBERS,
    (ScannerState.BLANKS, CharClass.BLANK): ScannerState.BLANKS,
    (ScannerState.ANY_RUN, CharClass.LETTER): ScannerState.LETTERS,
    (ScannerState.ANY_RUN, CharClass.NUMBER): ScannerState.NUMBERS,
    (ScannerState.TWO_LETTERS, CharClass.LETTER): ScannerState.ONE_LETTER,
    (ScannerState.ONE_LETTER, CharClass.LETTER): ScannerState.NOTHING,
} | {
    (state, char_class): ScannerState.OTHERS
    for state in (ScannerState.OTHERS, ScannerState.ANY_RUN)
    for char_class in (
        CharClass.OTHER,
        CharClass.SHORT_CONTRACTION,
        CharClass.LONG_CONTRACTION,
    )
}


class Pieces(NamedTuple):
    """Dictionary-encoded pieces: distinct values, a code per occurrence, and per-text offsets."""

    distinct: np.ndarray
    codes: np.ndarray
    offsets: np.ndarray


def split_pieces(texts: pa.Array) -> Pieces:
    """Split texts into pieces, preserving every byte. Texts must be non-null, valid UTF-8."""
    data, text_offsets = to_byte_buffer(texts)
    char_offsets = code_point_offsets(data)
    code_points = np.frombuffer(data.decode().encode("utf-32-le"), np.uint32)
    is_boundary = np.zeros(len(code_points) + 1, bool)
    is_boundary[np.searchsorted(char_offsets, text_offsets)] = True

    starts = char_offsets[
        np.flatnonzero(
            _mark_piece_starts(
                _classify_code_points(code_points, is_boundary), is_boundary[:-1]
            )
        )
    ]
    encoded = from_byte_buffer(data, np.append(starts, len(data))).dictionary_encode()
    offsets = np.searchsorted(starts, text_offsets)
    return Pieces(
        encoded.dictionary.to_numpy(False), encoded.indices.to_numpy(), offsets
    )


def _classify_code_points(
    code_points: np.ndarray, is_boundary: np.ndarray
) -> np.ndarray:
    """Classify each code point. ``is_boundary`` marks each text's start and the batch's end."""
    char_classes = _build_char_class_table().take(code_points)
    is_whitespace = char_classes == np.uint8(CharClass.BLANK)
    run_ends = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_boundary[1:-1]
    )
    char_classes[run_ends] = np.where(
        code_points[run_ends] == ord(" "),
        CharClass.LAST_SPACE,
        CharClass.LAST_OTHER_BLANK,
    )

    apostrophes = np.flatnonzero(code_points == ord("'"))
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        char_classes[matches] = (
            CharClass.SHORT_CONTRACTION
            if len(suffix) == 1
            else CharClass.LONG_CONTRACTION
        )
    return char_classes


def _mark_piece_starts(char_classes: np.ndarray, is_boundary: np.ndarray) -> np.ndarray:
    class_transitions, composition_table, starts_piece = _build_automaton()
    transitions = class_transitions.take(char_classes)
    transitions[is_boundary] = composition_table[
        ScannerState.NOTHING, transitions[is_boundary]
    ]
    # Each pass doubles the span a transition function covers. Once all are constant, earlier input
    # cannot affect them, and each function's ID equals the state after its code point.
    stride = 1
    while transitions.max(initial=0) >= len(ScannerState):
        transitions[stride:] = _look_up(
            composition_table, transitions[:-stride], transitions[stride:]
        )
        stride *= 2
    prev_states = np.roll(transitions, 1)
    prev_states[is_boundary] = ScannerState.NOTHING
    return _look_up(starts_piece, prev_states, char_classes)


def _look_up(table: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    return table.take(rows * np.uint16(table.shape[1]) + columns)


@cache
def _build_automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build lookup tables for per-class transitions, their compositions, and piece starts.

    Transition functions are identified by integer IDs, with the constant functions first.
    """
    class_transitions = [
        tuple(
            _CONTINUE_TRANSITIONS.get(
                (state, char_class), _START_TRANSITIONS[char_class]
            )
            for state in ScannerState
        )
        for char_class in CharClass
    ]
    transitions = list(
        dict.fromkeys(
            [(state,) * len(ScannerState) for state in ScannerState] + class_transitions
        )
    )
    for first in transitions:
        for second in class_transitions:
            if (composed := tuple(second[state] for state in first)) not in transitions:
                transitions.append(composed)
    transition_ids = {transition: i for i, transition in enumerate(transitions)}
    composition_table = [
        [
            transition_ids[tuple(second[state] for state in first)]
            for second in transitions
        ]
        for first in transitions
    ]
    return (
        np.array(
            [transition_ids[transition] for transition in class_transitions], np.uint8
        ),
        np.array(composition_table, np.uint8),
        np.array(
            [
                [
                    (state, char_class) not in _CONTINUE_TRANSITIONS
                    for char_class in CharClass
                ]
                for state in ScannerState
            ]
        ),
    )


@cache
def _build_char_class_table() -> np.ndarray:
    """Map each code point to its class using Arrow's Unicode tables (newer than Python's)."""
    code_points = np.concatenate(
        [np.arange(0xD800), np.arange(0xE000, 0x110000)]
    ).astype("<u4")
    data = code_points.tobytes().decode("utf-32-le").encode()
    characters = from_byte_buffer(
        data, np.append(code_point_offsets(data), len(data))
    ).cast(pa.large_utf8())
    char_classes = np.full(0x110000, CharClass.OTHER, np.uint8)
    char_classes[code_points[pc.utf8_is_alpha(characters).to_numpy(False)]] = (
        CharClass.LETTER
    )
    char_classes[code_points[pc.utf8_is_numeric(characters).to_numpy(False)]] = (
        CharClass.NUMBER
    )
    char_classes[WHITE_SPACE] = CharClass.BLANK
    return char_classes
