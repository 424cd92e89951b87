"""Token ids from the tokenizers library, which sees a recurring word only once where that is safe."""

from __future__ import annotations

import os
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from starfit.llm.arrays import (
    is_visible_ascii,
    pack_bytes,
    concat_ragged_arrays,
    iter_text_slices,
    unpack_bytes,
)
from starfit.llm.merging import merge_in_chunks
from starfit.llm.piece_cache import ID_TYPE, PieceCache, unpack_ids
from starfit.llm.pretokenizer import Pretokenizer

# UTF-8 never holds this byte, so it can keep the pieces of one call apart.
SEPARATOR = 0xFF
CHUNKS_PER_CALL = 128
BYTES_PER_CALL = 2**18


class LibraryTokenizer:
    """Gives the ids of ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    A plain byte-level BPE encodes each piece of its split pattern on its own, so only new pieces go to
    the library's model, which is many times as fast. Any other tokenizer is given whole texts, as is
    this one if they hold an added token.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.vocabulary_size = max(self._tokenizer.get_vocab().values()) + 1
        self._added = [
            token.content.encode()
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._cache = (
            PieceCache(_ChunkEncoder(self._tokenizer))
            if _is_plain_byte_level(self._tokenizer)
            else None
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of valid UTF-8 texts end to end, and where each text's ids start."""
        data, offsets = unpack_bytes(texts)
        if self._cache is None:
            return self._encode_whole(texts)
        if added := list(filter(data.tobytes().__contains__, self._added)):
            has_added = reduce(
                pc.or_, (pc.match_substring(texts, token) for token in added)
            )
            packed = pa.nulls(len(texts), pa.binary())
            for chosen, encode in (
                (has_added, self._encode_whole),
                (pc.invert(has_added), self.encode),
            ):
                packed = pc.replace_with_mask(
                    packed, chosen, pack_bytes(*encode(texts.filter(chosen)))
                )
            return unpack_ids(packed)
        cuts = _find_ascii_split_points(data, offsets)
        return self._cache.encode(
            pack_bytes(data, cuts), np.searchsorted(cuts, offsets)
        )

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        calls = (
            _encode_texts(self._tokenizer, texts[rows].to_pylist())
            for rows in iter_text_slices(texts, BYTES_PER_CALL)
        )
        return concat_ragged_arrays(calls)


class _ChunkEncoder:
    """Runs a byte-level tokenizer's model on many short pieces at once, and on a long one a stretch at a time."""

    def __init__(self, tokenizer: Tokenizer):
        self._model = Tokenizer(tokenizer.model)
        self._pretokenizer = Pretokenizer()
        vocabulary = self._model.get_vocab()
        self._sizes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._sizes[list(vocabulary.values())] = list(map(len, vocabulary))
        # A printable byte is spelled as itself, and the others as the characters from U+0100 on.
        is_printable = np.isin(
            np.arange(256), list(map(ord, pre_tokenizers.ByteLevel.alphabet()))
        )
        self._spelling = np.where(
            is_printable, np.arange(256), 255 + np.cumsum(~is_printable)
        ).astype("<u2")

    def __call__(self, texts: pa.BinaryArray) -> pa.BinaryArray:
        pieces, text_offsets = self._pretokenizer.split(texts)
        ids, offsets = unpack_ids(merge_in_chunks(self._merge, self._sizes, pieces))
        return pack_bytes(ids, offsets[text_offsets])

    def _merge(self, pieces: pa.BinaryArray) -> pa.BinaryArray:
        data, offsets = unpack_bytes(pieces)
        spelled = str(
            self._spelling[np.insert(data, offsets[1:], SEPARATOR)], "utf-16-le"
        )
        calls = (offsets + np.arange(len(offsets)))[::CHUNKS_PER_CALL].tolist()
        ids, _ = _encode_texts(
            self._model,
            [spelled[start:end] for start, end in zip(calls, [*calls[1:], None])],
        )
        is_separator = ids == self._model.token_to_id(chr(SEPARATOR))
        return pack_bytes(
            ids[~is_separator],
            np.append(0, np.flatnonzero(is_separator) - np.arange(len(pieces))),
        )


def _encode_texts(
    tokenizer: Tokenizer, texts: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ids = pa.array([encoding.ids for encoding in encodings], pa.large_list(pa.uint32()))
    return ids.values.to_numpy().astype(ID_TYPE), ids.offsets.to_numpy()


def _find_ascii_split_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The cuts of the split pattern that two adjacent ASCII bytes prove, which are nearly all of them."""
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_cut = np.zeros(len(data) + 1, bool)
    is_cut[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 128)
    is_cut[:-2] |= (data[:-1] == ord(" ")) & is_visible_ascii(data[1:])
    is_cut[offsets] = True
    return np.flatnonzero(is_cut)


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    splitter = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        tokenizer.normalizer is None
        and isinstance(splitter, pre_tokenizers.ByteLevel)
        and splitter.use_regex
        and not splitter.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout
            or model.ignore_merges
            or model.continuing_subword_prefix
            or model.end_of_word_suffix
        )
        and [token for token in tokenizer.get_vocab() if chr(SEPARATOR) in token]
        == [chr(SEPARATOR)]
    )
