"""Encode text as token ids using a tokenizer file from the ``tokenizers`` library."""

import json
import os
import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillwater.llm.arrays import lengths_to_offsets, chunk_by_size, concat_ranges

# Recommended input batch size for an ``Encoder``, in bytes of text.
BATCH_BYTES = 4 << 20

# The concatenated token ids of several texts, and the offsets that delimit each text.
RaggedArray = tuple[np.ndarray, np.ndarray]

_LATIN_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_MOST_REMEMBERED_BYTES = 48 << 20
_BYTES_PER_CALL = 1 << 12

# Normalizers that process each word independently, and a split pattern that never matches whitespace.
_WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORDWISE_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path to ``name`` in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the tokenizer definition so executors do not need a copy of the file."""
    return spark.sparkContext.broadcast(Tokenizer.from_file(path).to_str())


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> "Encoder":
    """Return the per-process encoder, which is reused across tasks along with its word cache."""
    return Encoder(definition)


class Encoder:
    """Encodes whole texts without special tokens, padding or truncation.

    If the tokenizer discards whitespace and uses no context across it, a text's ids are the concatenated
    ids of its words. Each distinct word is then encoded once and cached, which is several times faster.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self.largest_id = max(self._tokenizer.get_vocab().values())
        self.is_wordwise, self._folds_plain_words = _detect_fast_paths(
            json.loads(definition)
        )
        self._words = pa.array([], pa.string())
        self._ids = np.zeros(0, np.uint32)
        self._offsets = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array, end_id: int) -> RaggedArray:
        """Encode ``texts`` as token ids, appending ``end_id`` to each text."""
        ids, offsets = (
            self._by_word(texts) if self.is_wordwise else self._by_text(texts)
        )
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _by_text(self, texts: pa.Array) -> RaggedArray:
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        ids = [np.array(encoding.ids, np.uint32) for encoding in encodings]
        return np.concatenate(ids), lengths_to_offsets(
            np.array([len(token_ids) for token_ids in ids])
        )

    def _by_word(self, texts: pa.Array) -> RaggedArray:
        return _encode_by_word(
            texts,
            lambda words: _encode_by_word(self._simplified(words), self._recalled),
        )

    def _simplified(self, words: pa.Array) -> pa.Array:
        """Normalize plain Latin words as the tokenizer would, so "End." and "end" share a cache entry."""
        if not self._folds_plain_words:
            return words
        normalized = pc.replace_substring(
            pc.replace_substring(pc.utf8_lower(words), ".", " ."), ",", " ,"
        )
        return pc.if_else(
            pc.match_substring_regex(words, f"^[{_LATIN_LETTERS}]+[.,]?$"),
            normalized,
            words,
        )

    def _recalled(self, words: pa.Array) -> RaggedArray:
        """Look up the token ids of distinct ``words`` in the cache, encoding and caching any misses."""
        while (
            self._words.nbytes + self._ids.nbytes + self._offsets.nbytes
            > _MOST_REMEMBERED_BYTES
        ):
            # Evict the newest entries, since the words seen first tend to be the most frequent.
            n_retained = len(self._words) * 3 // 4
            self._words, self._offsets = (
                self._words[:n_retained],
                self._offsets[: n_retained + 1],
            )
            self._ids = self._ids[: self._offsets[-1]]

        # Build the hash table on the input words and probe it with the larger cache to keep the table small.
        matches = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))

        ids = [self._ids]
        lengths = [np.diff(self._offsets)]
        for chunk in chunk_by_size(
            pc.binary_length(new_words).to_numpy(), _BYTES_PER_CALL
        ):
            chunk_words = new_words[chunk].to_numpy(zero_copy_only=False).tolist()
            encoding = self._tokenizer.encode(
                chunk_words, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, np.uint32))
            lengths.append(
                np.bincount(
                    np.array(encoding.word_ids, np.int64), minlength=len(chunk_words)
                )
            )
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids, self._offsets = np.concatenate(ids), lengths_to_offsets(
            np.concatenate(lengths)
        )
        return _gather_ragged((self._ids, self._offsets), cache_indices)


def serialize_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize each slice of ``ids`` between consecutive ``offsets`` as a binary value of little-endian uint32s."""
    buffers = [
        None,
        pa.py_buffer(4 * offsets.astype(np.int64)),
        pa.py_buffer(np.ascontiguousarray(ids, "<u4")),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _encode_by_word(
    texts: pa.Array, encode_distinct: Callable[[pa.Array], RaggedArray]
) -> RaggedArray:
    words = pc.ascii_split_whitespace(texts.cast(pa.string()))
    dict_encoded = words.flatten().dictionary_encode()
    ids, offsets = _gather_ragged(
        encode_distinct(dict_encoded.dictionary), dict_encoded.indices.to_numpy()
    )
    return ids, offsets[lengths_to_offsets(pc.list_value_length(words).to_numpy())]


def _gather_ragged(ragged: RaggedArray, indices: np.ndarray) -> RaggedArray:
    ids, offsets = ragged
    lengths = np.diff(offsets)[indices]
    return ids[concat_ranges(offsets[indices], lengths)], lengths_to_offsets(lengths)


def _detect_fast_paths(definition: dict) -> tuple[bool, bool]:
    """Return whether the tokenizer encodes words independently, and whether it also lowercases and splits punctuation."""

    def get_steps(name: str, sequence_key: str) -> list[dict]:
        step = definition.get(name)
        return step.get(sequence_key, [step]) if step else []

    normalizers = get_steps("normalizer", "normalizers")
    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    added_tokens = [token["content"] for token in definition["added_tokens"]]
    is_wordwise = (
        all(step in _WORDWISE_NORMALIZERS for step in normalizers)
        and pre_tokenizers[:1] in ([_WORDWISE_SPLIT], [{"type": "Whitespace"}])
        and all(step["type"] == "ByteLevel" for step in pre_tokenizers[1:])
        and all(token.split() == [token] for token in added_tokens)
        and not definition["model"].get("dropout")
    )
    has_plain_token = any(
        re.fullmatch(f"[{_LATIN_LETTERS}.,]+", token) for token in added_tokens
    )
    return is_wordwise, {"type": "Lowercase"} in normalizers and not has_plain_token
