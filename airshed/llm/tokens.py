"""Encode text as token ids using a Hugging Face ``tokenizers`` file."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from airshed.llm.arrays import to_binary_array, flatten_binary_array, iter_text_blocks
from airshed.llm.corpus import doc_id, utf8_or_empty

# Token id columns store little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# Number of distinct words whose token ids each task caches. Frequent words tend to appear before the cache fills.
REMEMBERED_WORDS = 500_000

_LATIN_LETTERS = "".join(
    letter
    for letter in map(chr, [*range(0x80), *range(0xC0, 0x100)])
    if letter.isalpha()
)
_PLAIN_WORD_PATTERN = re.compile(f" ?[{_LATIN_LETTERS}]+")
_PUNCTUATION_CHARS = "!#$%&*,.:;?"
_OTHER, _SPACE, _VISIBLE, _LETTER, _STOP = range(5)
_BYTE_TO_CLASS = np.full(256, _OTHER, np.uint8)
_BYTE_TO_CLASS[list(b" \n")] = _SPACE
_BYTE_TO_CLASS[[*range(0x21, 0x7F), 0xC3]] = _VISIBLE
_BYTE_TO_CLASS[list(ascii_letters.encode())] = _LETTER
_BYTE_TO_CLASS[list(_PUNCTUATION_CHARS.encode())] = _STOP
_PROBE_TEXT = f"It's the  end of 12,345.6 Wörds,\n\n\tand  so \r\n on... (we'll see).\nSo!? Café; \n{_LATIN_LETTERS} 字 "


def tokenize(documents: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Return ``doc_id`` and the binary token ``ids`` of each full text plus ``end_id`` (only ``end_id`` if empty).

    No other special tokens are added. The tokenizer file is read on the driver and shipped to the executors.
    """
    encode = partial(_encode_batches, Path(tokenizer_path).read_text("utf-8"), end_id)
    return documents.select(doc_id(), utf8_or_empty()).mapInArrow(
        encode, "doc_id long, ids binary"
    )


def _encode_batches(
    definition: str, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = CachingEncoder(definition, end_id)
    for block in iter_text_blocks(batches):
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "ids": to_binary_array(*encoder.encode(block["text"])),
            }
        )


class CachingEncoder:
    """Tokenizer wrapper that caches token ids per distinct word and matches the output of full-text encoding.

    Byte-level tokenizers never merge across word boundaries, so a text's ids are the concatenation of its words' ids.
    Other tokenizers, and any that fail this check on a sample text, fall back to encoding full texts.
    """

    def __init__(self, definition: str, end_id: int) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._end_id = end_id
        self._words = pa.array([], pa.binary())
        self._word_ids = pa.array([], pa.list_(pa.uint32()))
        self.by_words = self._splits_into_words()
        if self.by_words:
            self._spelling = {
                ord(letter): self._spell(letter) for letter in _LATIN_LETTERS
            }
            self._spelling[ord(" ")] = self._spell(" a").removesuffix("a")
            self.by_words = self.encode(pa.array([_PROBE_TEXT.encode()]))[0][
                :-1
            ].tolist() == self._text_ids(_PROBE_TEXT)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 texts, appending the end id to each. Return the concatenated ids and the per-text offsets."""
        if self.by_words:
            data, text_offsets = flatten_binary_array(texts)
            word_offsets = _word_bounds(data, text_offsets)
            words = to_binary_array(data, word_offsets).dictionary_encode()
            id_lists = self._look_up(words.dictionary).take(words.indices)
            offsets = id_lists.offsets.to_numpy()[
                np.searchsorted(word_offsets, text_offsets)
            ]
        else:
            ids_per_text = [
                self._text_ids(text.decode(errors="replace"))
                for text in texts.to_pylist()
            ]
            id_lists = pa.array(ids_per_text, self._word_ids.type)
            offsets = id_lists.offsets.to_numpy()
        ids = np.insert(id_lists.flatten().to_numpy(), offsets[1:], self._end_id)
        return ids.astype(ID_TYPE, copy=False), offsets + np.arange(len(offsets))

    def _look_up(self, words: pa.Array) -> pa.Array:
        cache_idx = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        miss_idx = np.flatnonzero(cache_idx < 0)
        cache_idx[miss_idx] = len(self._words) + np.arange(len(miss_idx))
        new_words = words.take(miss_idx)
        new_ids = pa.array(
            map(self._new_word_ids, new_words.to_pylist()),
            self._word_ids.type,
            size=len(miss_idx),
        )
        word_ids = pa.concat_arrays([self._word_ids, new_ids])
        if len(self._words) < REMEMBERED_WORDS:
            self._words, self._word_ids = (
                pa.concat_arrays([self._words, new_words]),
                word_ids,
            )
        return word_ids.take(cache_idx)

    def _new_word_ids(self, word_bytes: bytes) -> list[int]:
        word = word_bytes.decode(errors="replace")
        if _PLAIN_WORD_PATTERN.fullmatch(word):
            # Skip normalisation and pre-tokenization: they cost 3x the merges and only remap a plain word's characters.
            return [
                token.id
                for token in self._model.tokenize(word.translate(self._spelling))
            ]
        return self._text_ids(word)

    def _text_ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _splits_into_words(self) -> bool:
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        may_span_words = any(
            token.lstrip
            or token.rstrip
            or not re.fullmatch(rf"<[^\s{_PUNCTUATION_CHARS}]+>", token.content)
            for token in added_tokens
        )
        return "ByteLevel" in repr(self._tokenizer.pre_tokenizer) and not may_span_words

    def _spell(self, text: str) -> str:
        normaliser = self._tokenizer.normalizer
        parts = self._tokenizer.pre_tokenizer.pre_tokenize_str(
            normaliser.normalize_str(text) if normaliser else text
        )
        return "".join(part for part, _ in parts)


def _word_bounds(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Find word boundaries: at definite whitespace starts, after a single newline, and at punctuation after letters."""
    byte_classes = _BYTE_TO_CLASS[data]
    byte_classes[1:][
        (data[:-1] == 0xC3) & (data[1:] | 0x20 != 0xB7)
    ] = _LETTER  # Second byte of an accented letter.
    prev_class = byte_classes[:-1]
    next_class = byte_classes[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((prev_class >= _VISIBLE) & (next_class == _SPACE)) | (
        (prev_class == _LETTER) & (next_class == _STOP)
    )
    is_boundary[2:-1] |= (
        is_boundary[1:-2] & (data[1:-1] == ord("\n")) & (byte_classes[2:] >= _VISIBLE)
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
