"""Language identification by multinomial naive Bayes over hashed character n-grams."""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillwater.llm.arrays import lengths_to_offsets, find_equal_runs
from tillwater.llm.batches import ColumnBatches, map_batches, map_partitions
from tillwater.llm.documents import text_or_empty

UNDETERMINED = "und"

# Maximum number of cells in the broadcast matrix, at four bytes each. Allows 256 languages with the default buckets.
MAX_WEIGHTS = 1 << 24

_SPACE = ord(" ")
# 2^32 divided by the golden ratio: an odd multiplier that mixes its input into the high bits.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CHUNK_CHARS = 1 << 16


@dataclass(frozen=True)
class CharNgramHasher:
    """Hashes n-grams of up to ``longest`` characters into ``2 ** bucket_bits`` buckets.

    Text is lowercased and padded with spaces, and each run of non-letters is collapsed to a single space.
    """

    longest: int = 4
    bucket_bits: int = 16

    def sparse_rows(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the sparse text-by-bucket matrix in chunks: the row index (ascending) and bucket of each occurrence."""
        padded = [f" {text} " for text in texts.to_pylist()]
        code_points = _build_case_folding_table()[
            np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
        ]
        starts = lengths_to_offsets(np.array([len(text) for text in padded]))[:-1]
        is_letter = code_points != _SPACE
        keep_mask = is_letter | np.roll(is_letter, 1)
        keep_mask[starts] = np.logical_or.reduceat(is_letter, starts)
        row_idx = np.repeat(
            np.arange(len(padded), dtype=np.int32),
            np.add.reduceat(keep_mask, starts, dtype=np.int32),
        )
        code_points = code_points[keep_mask]

        for start in range(0, len(code_points), _CHUNK_CHARS):
            hashes = np.ones(_CHUNK_CHARS, np.uint32)
            for end in range(start, start + self.longest):
                next_chars = code_points[end : end + _CHUNK_CHARS]
                hashes = hashes[: len(next_chars)] * _HASH_MULTIPLIER
                hashes = (hashes ^ (hashes >> 15) ^ next_chars) * _HASH_MULTIPLIER
                start_rows = row_idx[start : start + len(next_chars)]
                is_same_row = start_rows == row_idx[end : end + len(next_chars)]
                yield start_rows[is_same_row], hashes[is_same_row] >> (
                    32 - self.bucket_bits
                )


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained classifier: sorted ``languages``, their log priors, and per-language bucket log-probabilities."""

    features: CharNgramHasher
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, most likely language ``lang_pred``, and posterior probability ``score``.

        Predictions use the full ``text``. Null text, text without letters, or a model with no languages
        gives ``und`` with score 0. Ties go to the first language. Rows with null or duplicate IDs are
        kept, and other columns are ignored.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        texts = docs.select(col("doc_id").cast("long"), text_or_empty())
        return map_batches(
            texts,
            partial(_predict_batch, broadcast_model),
            "doc_id long, lang_pred string, score double",
        )


def train(
    docs: DataFrame,
    features: CharNgramHasher = CharNgramHasher(),
    smoothing: float = 0.1,
) -> LanguageIdentifier:
    """Train on the full ``text`` of every row with a non-null ``lang``. Rows are not deduplicated."""
    labelled_df = docs.filter(col("lang").isNotNull()).select(
        col("lang").cast("string"), text_or_empty()
    )
    num_buckets = 2**features.bucket_bits
    max_languages = MAX_WEIGHTS // num_buckets
    docs_per_language = dict(
        labelled_df.groupBy("lang").count().orderBy("lang").take(max_languages + 1)
    )
    if len(docs_per_language) > max_languages:
        raise ValueError(
            f"More than {max_languages} languages need fewer buckets than {num_buckets}."
        )
    languages = list(docs_per_language)

    partial_counts = map_partitions(
        labelled_df, partial(_count, features, languages), "cell int, count long"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    counts = np.full(len(languages) * num_buckets, float(smoothing))
    counts[totals["cell"].to_numpy()] += totals["count"].to_numpy()
    counts = counts.reshape(len(languages), num_buckets).T
    doc_counts = np.array(list(docs_per_language.values()))
    log_probabilities = np.ascontiguousarray(
        np.log(counts / counts.sum(axis=0)), np.float32
    )
    return LanguageIdentifier(
        features, languages, np.log(doc_counts / doc_counts.sum()), log_probabilities
    )


@cache
def _build_case_folding_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to lowercase and everything else to a space."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (ord(char.lower()[0]) if char.isalpha() else _SPACE for char in characters),
        np.uint32,
    )


def _count(
    features: CharNgramHasher, languages: list[str], batches: Iterator[pa.RecordBatch]
) -> ColumnBatches:
    """Yield the nonzero cells of one partition's language-by-bucket count matrix."""
    counts = np.zeros(len(languages) << features.bucket_bits, np.int64)
    for batch in batches:
        language_offsets = (
            pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
            << features.bucket_bits
        )
        for row_idx, buckets in features.sparse_rows(batch["text"]):
            np.add.at(counts, language_offsets[row_idx] + buckets, 1)
    nonzero_cells = np.flatnonzero(counts)
    yield nonzero_cells, counts[nonzero_cells]


def _predict_batch(shared: Broadcast, batch: pa.RecordBatch) -> ColumnBatches:
    model = shared.value
    scores = np.tile(model.log_priors, (batch.num_rows, 1))
    has_features = np.zeros(batch.num_rows, bool)
    for row_idx, buckets in (
        model.features.sparse_rows(batch["text"]) if model.languages else ()
    ):
        starts, _ = find_equal_runs(row_idx)
        scores[row_idx[starts]] += np.add.reduceat(
            model.log_probabilities.take(buckets, axis=0), starts, dtype=np.float64
        )
        has_features[row_idx[starts]] = True

    predictions = np.full(batch.num_rows, len(model.languages))
    posteriors = np.zeros(batch.num_rows)
    if has_features.any():
        scores = scores[has_features]
        predictions[has_features] = scores.argmax(axis=1)
        posteriors[has_features] = 1 / np.exp(
            scores - scores.max(axis=1, keepdims=True)
        ).sum(axis=1)
    yield batch["doc_id"], pa.array([*model.languages, UNDETERMINED]).take(
        predictions
    ), posteriors
