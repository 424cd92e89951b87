"""Vectorized UTF-8 decoding, Unicode character classification and word tokenization."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starfit.llm.arrays import (
    PART_BYTES,
    next_char_boundary,
    lengths_to_offsets,
    pack_bytes,
    unpack_bytes,
    iter_utf8_windows,
)

OTHER, LETTER, NUMBER, SPACE, MARK = range(5)

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


class DecodedTexts(NamedTuple):
    """A batch of concatenated, decoded texts. Character ``i`` is ``data[byte_offsets[i]:byte_offsets[i + 1]]``."""

    data: np.ndarray
    byte_offsets: np.ndarray
    code_points: np.ndarray
    classes: np.ndarray
    text_offsets: np.ndarray


class Words(NamedTuple):
    """Dictionary-encoded words. Word ``i`` is ``vocabulary[ids[i]]`` and spans characters ``starts[i]:ends[i]``."""

    vocabulary: pa.StringArray
    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_offsets: np.ndarray


def decode_utf8(texts: pa.Array) -> DecodedTexts:
    """Decode an array of valid, non-null UTF-8 texts."""
    data, offsets = unpack_bytes(texts)
    return decode_utf8_range(data, offsets, 0, len(data))


def decode_utf8_range(
    data: np.ndarray, offsets: np.ndarray, start: int, end: int
) -> DecodedTexts:
    """Decode the characters that start in the byte range ``start:end``, keeping the text boundaries within it."""
    end = next_char_boundary(data, end)
    data = data[start:end]
    offsets = offsets[(offsets >= start) & (offsets <= end)] - start
    byte_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
    code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
    return DecodedTexts(
        data,
        byte_offsets,
        code_points,
        classify_code_points(code_points),
        np.searchsorted(byte_offsets, offsets),
    )


def classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Return the character class of each code point, classifying each distinct value only once."""
    class_table = np.zeros(int(code_points.max(initial=127)) + 1, np.uint8)
    class_table[:128] = class_table[code_points[code_points > 127]] = 1
    distinct_codes = np.flatnonzero(class_table)
    distinct_chars = pa.array(map(chr, distinct_codes), pa.string())
    masks = {
        LETTER: pc.utf8_is_alpha(distinct_chars),
        NUMBER: pc.utf8_is_numeric(distinct_chars),
        SPACE: pc.is_in(distinct_chars, pa.array(list(WHITE_SPACE))),
        MARK: pc.match_substring_regex(distinct_chars, r"\pM"),
    }
    class_table[distinct_codes] = np.select(
        [mask.to_numpy(zero_copy_only=False) for mask in masks.values()],
        list(masks),
        OTHER,
    )
    return class_table.take(code_points)


def words(texts: pa.Array, window_bytes: int = PART_BYTES) -> Words:
    """Extract lowercased runs of letters and their combining marks. Positions are relative to each text's start.

    Texts are decoded one window at a time. Texts and words may span windows, so the window does not limit their length.
    """
    data, offsets = unpack_bytes(texts)
    # Alternating start and end positions of each run, as byte offsets and as character offsets.
    boundaries = [np.zeros((2, 0), np.int32)]
    char_offset = 0
    prev_in_word = False
    for start, end in iter_utf8_windows(data, window_bytes):
        chars = decode_utf8_range(data, offsets, start, end)
        in_word = np.concatenate(
            [
                [prev_in_word],
                (chars.classes == LETTER) | (chars.classes == MARK),
                [False],
            ]
        )
        n_boundaries = (in_word[1:] != in_word[:-1]).astype(np.int8)
        n_boundaries[chars.text_offsets] = (
            in_word[chars.text_offsets].astype(np.int8)
            + in_word[chars.text_offsets + 1]
        )
        positions = np.flatnonzero(
            n_boundaries if end == len(data) else n_boundaries[:-1]
        )
        positions = np.repeat(positions, n_boundaries[positions])
        boundaries.append(
            np.array(
                [start + chars.byte_offsets[positions], char_offset + positions],
                np.int32,
            )
        )
        char_offset = char_offset + len(chars.classes)
        prev_in_word = in_word[-2]

    byte_boundaries, boundaries = np.hstack(boundaries)
    runs = pack_bytes(data, np.append(byte_boundaries, np.int32(len(data)))).filter(
        np.tile([True, False], len(boundaries) // 2)
    )
    encoded = runs.view(pa.string()).dictionary_encode()
    spans = boundaries.reshape(-1, 2)
    has_letter = pc.match_substring_regex(encoded.dictionary, r"\PM").take(
        encoded.indices
    )
    if has_letter.false_count:
        encoded = runs.view(pa.string()).filter(has_letter).dictionary_encode()
        spans = spans[np.asarray(has_letter)]

    lowercased = pc.utf8_lower(encoded.dictionary).dictionary_encode()
    text_starts = lengths_to_offsets(pc.utf8_length(texts).to_numpy())
    text_offsets = np.searchsorted(spans[:, 0], text_starts)
    spans -= np.repeat(text_starts[:-1].astype(np.int32), np.diff(text_offsets))[
        :, None
    ]
    return Words(
        lowercased.dictionary,
        lowercased.indices.take(encoded.indices).to_numpy(),
        *spans.T,
        text_offsets,
    )
