"""Batch text encoding with the ``tokenizers`` library, cached so that cost scales with the number of distinct words."""

import os
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from larder.llm.arrays import (
    bytes_and_offsets,
    from_binary,
    sizes_to_offsets,
    to_binary,
)

ENCODE_SLICE_BYTES = 4 << 20

_PARTS_PER_CALL = 256
_MAX_CACHED_PARTS = 750_000
_MAX_CACHED_PART_BYTES = 48
_PROBE_TEXT = "It's 12°C,  café!\n\n(we'll see) x2\t'tis  a-b. Ünd? \u00a0 end "

# Text may be split before any non-letter ASCII character except "|", which appears inside special tokens.
_CAN_FOLLOW_SPLIT = bytes(
    byte < 128 and not bytes([byte]).isalpha() and byte != ord("|")
    for byte in range(256)
)
_LETTER, _VISIBLE = 2, 1


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer definition to the executors. Its size is independent of the corpus."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


@lru_cache(maxsize=1)
def encoder(definition: str) -> "Encoder":
    """Return the encoder for a tokenizer definition, cached per Python worker for reuse across tasks."""
    return Encoder(definition)


class Encoder:
    """Caching encoder that produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    Tokenizers that pre-tokenize text into letters, digits and punctuation never merge across the end of a word.
    Texts are split at those boundaries, and only uncached parts are sent to the tokenizer. Falls back to encoding
    whole texts if splitting changes the ids of a probe text.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.id_type = np.dtype(
            "<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        )
        self._known: dict[bytes, bytes] = {}
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = " ".join([_PROBE_TEXT, *added_tokens, _PROBE_TEXT])
        self._in_parts = True
        expected_ids = self._tokenizer.encode(probe, add_special_tokens=False).ids
        self._in_parts = (
            self.encode(pa.array([probe]), 0)[0][:-1].tolist() == expected_ids
        )

    def encode(self, texts: pa.Array, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets, with ``eos_id`` appended to each text.

        Null texts are treated as empty.
        """
        data, text_offsets = bytes_and_offsets(texts.fill_null(""))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if self._in_parts:
            is_boundary[_word_ends(data)] = True
        boundaries = np.flatnonzero(is_boundary)
        parts = to_binary(data, boundaries).dictionary_encode()
        token_ids, part_offsets = from_binary(
            self._look_up(parts.dictionary).take(parts.indices), self.id_type
        )
        offsets = part_offsets[np.searchsorted(boundaries, text_offsets)]
        return np.insert(token_ids, offsets[1:], eos_id), offsets + np.arange(
            len(offsets)
        )

    def _look_up(self, distinct_parts: pa.Array) -> pa.Array:
        if len(self._known) > _MAX_CACHED_PARTS:
            self._known.clear()
        parts = distinct_parts.to_numpy(zero_copy_only=False)
        encoded_parts = list(map(self._known.get, parts))
        cache_misses = [
            idx for idx, token_ids in enumerate(encoded_parts) if token_ids is None
        ]
        for start in range(0, len(cache_misses), _PARTS_PER_CALL):
            indices = cache_misses[start : start + _PARTS_PER_CALL]
            for idx, token_ids in zip(indices, self._tokenize(parts[indices])):
                encoded_parts[idx] = token_ids
                if len(parts[idx]) <= _MAX_CACHED_PART_BYTES:
                    self._known[parts[idx]] = token_ids
        return pa.array(encoded_parts, pa.large_binary())

    def _tokenize(self, parts: np.ndarray) -> np.ndarray:
        words = [part.decode() for part in parts]
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        token_counts = np.bincount(
            np.array(encoding.word_ids, np.intp), minlength=len(parts)
        )
        return to_binary(
            np.array(encoding.ids, self.id_type), sizes_to_offsets(token_counts)
        ).to_numpy(zero_copy_only=False)


def _word_ends(data: np.ndarray) -> np.ndarray:
    """Return the byte offsets where non-letter ASCII follows a letter, or a space follows a visible character."""
    positions = np.flatnonzero(
        np.frombuffer(data[2:].tobytes().translate(_CAN_FOLLOW_SPLIT), bool)
    )
    prev_class = _build_char_class_table()[
        data[positions].astype(np.intp) << 8 | data[1:][positions]
    ]
    return (
        positions[
            (prev_class == _LETTER)
            | ((prev_class == _VISIBLE) & (data[2:][positions] == ord(" ")))
        ]
        + 2
    )


@lru_cache(maxsize=1)
def _build_char_class_table() -> np.ndarray:
    """Map the last two bytes of UTF-8 text to the class of its final character: Latin letter, visible or unknown."""
    char_classes = np.full((256, 256), _VISIBLE, np.uint8)
    # U+3000 is the highest whitespace code point, and the Latin letters common to all Unicode versions end at U+017F.
    for character in map(chr, range(0x3001)):
        is_letter = (
            character.isalpha()
            and character <= "\u017f"
            and len(character.lower()) == 1
        )
        if is_letter or character.isspace():
            *leading_bytes, last_byte = character.encode()
            char_classes[
                leading_bytes[-1] if leading_bytes else slice(None), last_byte
            ] = (_LETTER if is_letter else 0)
    return char_classes.ravel()
