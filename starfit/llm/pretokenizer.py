r"""Byte-level BPE pre-tokenization without a regex engine.

The split pattern is ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``. With its
lookahead encoded in each character's symbol, it reduces to an eight-state finite automaton. Each symbol
defines a state transition function, and function composition is associative, so a single prefix scan
computes the state at every character of every text. Only the final state carries over from one byte
window to the next, so a window may end anywhere.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from starfit.llm import characters as unicode
from starfit.llm.arrays import PART_BYTES, pack_bytes, unpack_bytes, iter_utf8_windows

# Suffixes after the apostrophe for contractions that are split into separate pieces.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
LOOK_AHEAD = max(map(len, CONTRACTIONS))

STATES = (
    FRESH,
    IN_LETTERS,
    IN_NUMBERS,
    IN_SIGNS,
    IN_BLANKS,
    AFTER_SPACE,
    ONE_TO_GO,
    TWO_TO_GO,
) = range(8)

# Whitespace directly before a non-whitespace character is LEADING_SPACE if it is U+0020, and LAST_BLANK otherwise.
SYMBOLS = (
    LETTER,
    NUMBER,
    SIGN,
    BLANK,
    LAST_BLANK,
    LEADING_SPACE,
    SHORT_CONTRACTION,
    LONG_CONTRACTION,
) = range(8)

NEXT_STATE = {
    LETTER: IN_LETTERS,
    NUMBER: IN_NUMBERS,
    SIGN: IN_SIGNS,
    BLANK: IN_BLANKS,
    LAST_BLANK: FRESH,
    LEADING_SPACE: AFTER_SPACE,
    SHORT_CONTRACTION: ONE_TO_GO,
    LONG_CONTRACTION: TWO_TO_GO,
}
CLASS_TO_SYMBOL = {
    unicode.OTHER: SIGN,
    unicode.LETTER: LETTER,
    unicode.NUMBER: NUMBER,
    unicode.SPACE: BLANK,
    unicode.MARK: SIGN,
}


def apply_transition(state: int, symbol: int) -> tuple[int, bool]:
    """Return the next state and whether ``symbol`` starts a new piece."""
    if state in (ONE_TO_GO, TWO_TO_GO):
        return (FRESH if state == ONE_TO_GO else ONE_TO_GO), False
    if state in (IN_SIGNS, AFTER_SPACE) and symbol in (
        SHORT_CONTRACTION,
        LONG_CONTRACTION,
    ):
        return IN_SIGNS, False
    return NEXT_STATE[symbol], symbol == LAST_BLANK or state not in (
        NEXT_STATE[symbol],
        AFTER_SPACE,
    )


class Pretokenizer:
    """Splits texts into pieces using indexed transition functions and a precomputed composition table."""

    def __init__(self) -> None:
        # A second copy of the symbols represents the first character of a text, which resets the state.
        transitions = [
            [apply_transition(state, symbol) for state in STATES] for symbol in SYMBOLS
        ]
        transitions = np.array(
            transitions
            + [[apply_transition(FRESH, symbol)] * len(STATES) for symbol in SYMBOLS]
        )
        symbol_functions = list(map(tuple, transitions[:, :, 0].tolist()))
        functions = list(dict.fromkeys(symbol_functions))
        for function in functions:
            functions.extend(
                {
                    _compose_transitions(function, next_function)
                    for next_function in symbol_functions
                }
                - set(functions)
            )
        table = np.array(sorted(functions))
        radix_weights = len(STATES) ** np.array(STATES[::-1])
        self._function_of = np.searchsorted(
            table @ radix_weights, symbol_functions @ radix_weights
        ).astype(np.int32)
        self._composed = np.searchsorted(
            table @ radix_weights, table[:, table] @ radix_weights
        ).T.astype(np.int32, order="C")
        self._state_after = table.T.astype(np.uint8, order="C")
        self._starts_piece = transitions[:, :, 1].astype(bool)

    def split(
        self, texts: pa.Array, window_bytes: int = PART_BYTES
    ) -> tuple[pa.BinaryArray, np.ndarray]:
        """Split valid UTF-8 texts into zero-copy pieces, returning the pieces and each text's offset into them."""
        data, offsets = unpack_bytes(texts)
        piece_offsets, state = [], np.uint8(FRESH)
        for start, end in iter_utf8_windows(data, window_bytes):
            chars = unicode.decode_utf8_range(data, offsets, start, end + LOOK_AHEAD)
            symbols = _chars_to_symbols(chars)[
                : np.searchsorted(chars.byte_offsets, end - start)
            ]
            states = np.append(
                state,
                self._state_after[state].take(
                    self._scan(self._function_of.take(symbols))
                ),
            )
            piece_starts = np.flatnonzero(
                self._starts_piece.take(symbols * len(STATES) + states[:-1])
            )
            piece_offsets.append(
                (start + chars.byte_offsets[piece_starts]).astype(np.int32)
            )
            state = states[-1]
        piece_offsets = np.concatenate(
            [*piece_offsets, np.array([len(data)], np.int32)]
        )
        return pack_bytes(data, piece_offsets), np.searchsorted(
            piece_offsets, offsets.astype(np.int32)
        )

    def _scan(self, functions: np.ndarray) -> np.ndarray:
        """Compute an in-place inclusive prefix scan under composition, in linear work (Ladner and Fischer, 1980)."""
        if len(functions) > 1:
            functions[1::2] = self._scan(
                self._compose(functions[:-1:2], functions[1::2])
            )
            functions[2::2] = self._compose(functions[1:-1:2], functions[2::2])
        return functions

    def _compose(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return self._composed.take(first * len(self._composed) + second)


def _compose_transitions(
    first: tuple[int, ...], second: tuple[int, ...]
) -> tuple[int, ...]:
    return tuple(second[state] for state in first)


def _chars_to_symbols(chars: unicode.DecodedTexts) -> np.ndarray:
    symbols = np.array(
        [symbol for _, symbol in sorted(CLASS_TO_SYMBOL.items())], np.uint8
    ).take(chars.classes)
    is_text_start = np.zeros(len(symbols) + 2, bool)
    is_text_start[chars.text_offsets] = is_text_start[len(symbols)] = True

    is_whitespace = symbols == BLANK
    whitespace_ends = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_start[1:-2]
    )
    symbols[whitespace_ends] = np.where(
        chars.code_points[whitespace_ends] == ord(" "), LEADING_SPACE, LAST_BLANK
    )

    apostrophes = np.flatnonzero(chars.code_points == ord("'"))
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_text_start[matches + offset]]
            matches = matches[chars.code_points[matches + offset] == ord(letter)]
        symbols[matches] = SHORT_CONTRACTION if len(suffix) == 1 else LONG_CONTRACTION

    symbols[is_text_start[:-2]] += len(SYMBOLS)
    return symbols
