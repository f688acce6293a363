"""A trigram language model with interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998).

The model and its vocabulary grow with the training data, so both stay distributed. The model is a table of
weights that is joined to the n-grams of documents. To allow this, each log-probability is decomposed into a sum::

    log P(w | u v) = log floor + gain(w) + log backoff(v) + gain(v w) + log backoff(u v) + gain(u v w)

The floor is the probability of an unseen word. A gain is the log ratio of a seen n-gram's probability
to its backoff estimate. Unseen n-grams have neither a gain nor a backoff, and contribute zero.

There is no frequency cutoff for rare words. Words and n-grams are identified by 64-bit keys.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    exp,
    explode,
    lit,
    log,
    pmod,
    rint,
    stack,
    when,
    xxhash64,
)

from tillwater.llm.arrays import hash_ngrams, lengths_to_offsets, find_equal_runs
from tillwater.llm.batches import ColumnBatches, map_batches
from tillwater.llm.documents import text_as_utf8
from tillwater.llm.vocabulary import EDGE, STUTTER, encode, pad_rows
from tillwater.session import settings
from tillwater.sources.scratch import (
    LOW_DISK_SETTINGS,
    Materializer,
    materialize,
    workspace,
)

# Assumed number of out-of-vocabulary words. The STUTTER probability is divided among the same number of words.
UNKNOWN_VOCAB_SIZE = 1_000_000

# Discounts for counts of 1, 2 and 3+, used when there is too little training data to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Logs and discounts are quantized to multiples of a power of two, so their sums do not depend on summation order.
STEPS_PER_NAT, _STEPS_PER_COUNT = 4096, 2**20

_BLOCK_BYTES = 4 << 20


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: gains and log backoffs as (``gram``, ``weight``) rows, plus the unseen-word probability."""

    weights: DataFrame
    floor: float

    def perplexities(self, docs: DataFrame, passes: int = 3) -> DataFrame:
        """Return ``doc_id``, ``n_tokens`` and ``perplexity`` for each document with at least one token.

        Document IDs must be unique. The end-of-document token is also predicted. Documents are split across
        ``passes`` sequential joins, so only that fraction of the shuffle data is on disk at a time.
        """
        texts = docs.select(col("doc_id").cast("long"), text_as_utf8())
        with settings(docs.sparkSession, LOW_DISK_SETTINGS):
            pass_id = pmod(xxhash64("doc_id"), passes)
            pass_scores = [
                materialize(self._score(texts.filter(pass_id == i)))
                for i in range(passes)
            ]
        return reduce(DataFrame.union, pass_scores)

    def _score(self, texts: DataFrame) -> DataFrame:
        occurrences = map_batches(
            texts,
            _index_ngram_occurrences,
            "n byte, u long, v long, w long, doc_ids array<long>",
            _BLOCK_BYTES,
        )
        context_key = xxhash64("u", "v")
        bigram_key = xxhash64("v", "w")
        is_unigram = col("n") == 1
        join_key = (
            when(is_unigram, col("w"))
            .when(col("n") == 2, bigram_key)
            .otherwise(xxhash64(context_key, bigram_key))
        )
        # Both join inputs come directly from a shuffle, so Spark can split partitions skewed by frequent n-grams.
        doc_totals = (
            occurrences.select(
                join_key.alias("gram"), is_unigram.alias("is_word"), "doc_ids"
            )
            .join(self.weights, "gram", "left")
            .filter(col("is_word") | col("weight").isNotNull())
            .select(explode("doc_ids").alias("doc_id"), "is_word", "weight")
            .groupBy("doc_id")
            .agg(
                count_if("is_word").alias("predictions"),
                F.sum(coalesce("weight", lit(0))).alias("steps"),
            )
        )
        perplexity = (
            exp(-col("steps") / STEPS_PER_NAT / col("predictions")) / self.floor
        )
        return doc_totals.select(
            "doc_id",
            (col("predictions") - 1).alias("n_tokens"),
            perplexity.alias("perplexity"),
        )


def train(docs: DataFrame) -> LanguageModel:
    """Train a model on the full ``text`` of all ``docs``. An empty corpus gives a uniform distribution."""
    with workspace(docs.sparkSession) as materialize_temp:
        return _estimate_model(*_count(docs.select(text_as_utf8()), materialize_temp))


@dataclass(frozen=True)
class _Counts:
    """The n-grams of one order with their ``count``, plus their cardinality, total count and total discount."""

    rows: DataFrame
    size: int
    total: int
    set_aside: float
    discounts: Sequence[float]

    @classmethod
    def of(cls, df: DataFrame) -> "_Counts":
        """Compute the count statistics of ``df`` in a single scan."""
        counts_of_counts = (
            count_if(col("count") == frequency) for frequency in range(1, 5)
        )
        size, total, n1, n2, *rest = df.agg(
            F.count("*"), F.sum("count"), *counts_of_counts
        ).first()
        discounts = estimate_discounts([n1, n2, *rest])
        return cls(
            df,
            size,
            total or 0,
            float(np.dot([n1, n2, size - n1 - n2], discounts)),
            discounts,
        )

    def discount(self) -> Column:
        """Return the discount for each row's count."""
        return discount_for_count(col("count"), self.discounts)

    def kept(self) -> Column:
        """Return each row's discounted count."""
        return col("count") - self.discount()


def _count(texts: DataFrame, materialize_temp: Materializer) -> list[_Counts]:
    """Compute continuation counts for unigrams and bigrams, and raw counts for trigrams.

    A bigram at the start of a document has no left context, so it keeps its raw count.
    """

    def aggregate_counts(
        df: DataFrame, keys: Sequence[str], count: Column
    ) -> DataFrame:
        return materialize_temp(df.groupBy(*keys).agg(F.sum(count).alias("count")))

    partial_counts = map_batches(
        texts,
        _count_training_trigrams,
        "u long, v long, w long, count long",
        _BLOCK_BYTES,
    )
    trigrams = aggregate_counts(partial_counts, ["u", "v", "w"], col("count"))
    bigrams = aggregate_counts(
        trigrams, ["v", "w"], when(col("v") == EDGE, col("count")).otherwise(1)
    )
    return [
        _Counts.of(df)
        for df in (aggregate_counts(bigrams, ["w"], lit(1)), bigrams, trigrams)
    ]


def _estimate_model(
    unigrams: _Counts, bigrams: _Counts, trigrams: _Counts
) -> LanguageModel:
    spark = unigrams.rows.sparkSession
    floor, stutter_prob = compute_base_probabilities(
        unigrams.size, unigrams.total, unigrams.set_aside
    )
    unigram_df = unigrams.rows.select(
        "w", (unigrams.kept() / max(unigrams.total, 1) + floor).alias("unigram")
    )
    with workspace(spark) as materialize_temp:
        backoff = F.sum(bigrams.discount()) / F.sum("count")
        context_df = materialize_temp(
            bigrams.rows.groupBy("v").agg(
                F.sum("count").alias("total"), backoff.alias("backoff")
            )
        )
        backoff_prob = col("backoff") * col("unigram")
        bigram_prob = bigrams.kept() / col("total") + backoff_prob
        bigram_df = materialize_temp(
            bigrams.rows.join(context_df, "v")
            .join(unigram_df, "w")
            .select(
                "v",
                "w",
                bigram_prob.cast("float").alias("bigram"),
                _quantize_log(bigram_prob / backoff_prob),
            )
        )
        weight_dfs = [
            _compute_trigram_weights(trigrams, bigram_df),
            bigram_df.select(xxhash64("v", "w"), "weight"),
            # Every seen word is also a context. Emit one row for both, since predictions are counted after the join.
            unigram_df.join(context_df, col("w") == col("v")).select(
                "w", _quantize_log(backoff_prob / floor)
            ),
            spark.range(0, 1, 1, 1).select(
                lit(STUTTER),
                _quantize_log(lit(stutter_prob / UNKNOWN_VOCAB_SIZE / floor)),
            ),
        ]
        return LanguageModel(materialize(reduce(DataFrame.union, weight_dfs)), floor)


def _compute_trigram_weights(trigrams: _Counts, bigram_df: DataFrame) -> DataFrame:
    """Compute each trigram's gain and each context's log backoff. A context's window has at most one row per word."""
    bigram_key = xxhash64("v", "w").alias("pair")
    context_window = Window.partitionBy("context")
    df = trigrams.rows.select(xxhash64("u", "v").alias("context"), bigram_key, "count")
    df = df.join(bigram_df.select(bigram_key, "bigram"), "pair").select(
        "*",
        F.sum(trigrams.discount()).over(context_window).alias("set_aside"),
        F.sum("count").over(context_window).alias("total"),
        F.min("pair").over(context_window).alias("first_pair"),
    )
    gain = 1 + trigrams.kept() / (col("set_aside") * col("bigram"))
    backoff = when(col("pair") == col("first_pair"), col("set_aside") / col("total"))
    stacked_weights = stack(
        lit(2),
        xxhash64("context", "pair"),
        _quantize_log(gain),
        col("context"),
        _quantize_log(backoff),
    )
    return df.select(stacked_weights.alias("gram", "weight")).filter(
        col("weight").isNotNull()
    )


def estimate_discounts(counts_of_counts: Sequence[int]) -> Sequence[float]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the number of n-grams with counts 1, 2, 3 and 4."""
    if all(counts_of_counts):
        ratio = counts_of_counts[0] / (counts_of_counts[0] + 2 * counts_of_counts[1])
        estimates = [
            count
            - (count + 1)
            * ratio
            * counts_of_counts[count]
            / counts_of_counts[count - 1]
            for count in (1, 2, 3)
        ]
        if min(estimates) > 0:
            return [
                math.ceil(estimate * _STEPS_PER_COUNT) / _STEPS_PER_COUNT
                for estimate in estimates
            ]
    return FALLBACK_DISCOUNTS


def discount_for_count(count: Column, discounts: Sequence[float]) -> Column:
    """Return the discount to subtract from ``count``."""
    d1, d2, d3_plus = discounts
    return (
        when(count == 0, 0.0)
        .when(count == 1, d1)
        .when(count == 2, d2)
        .otherwise(d3_plus)
    )


def compute_base_probabilities(
    vocab_size: int, total_count: int, discount_mass: float
) -> tuple[float, float]:
    """Return the probabilities of an unseen word and of ``STUTTER``, given the total unigram count and discount."""
    reserved_prob = discount_mass / total_count if total_count else 1.0
    # STUTTER gets one equal share, counting one per seen word and one for all unseen words. All words split the rest.
    stutter_prob = reserved_prob / (vocab_size + 2)
    return (reserved_prob - stutter_prob) / (
        vocab_size + UNKNOWN_VOCAB_SIZE
    ), stutter_prob


def _quantize_log(value: Column) -> Column:
    return rint(log(value) * STEPS_PER_NAT).cast("int").alias("weight")


def _group_positions_by_key(
    positions: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return ``positions`` sorted by key, a representative position per distinct key, and the count per key."""
    positions = positions[np.argsort(keys[positions])]
    starts, lengths = find_equal_runs(keys[positions])
    return positions, positions[starts], lengths


def _count_training_trigrams(batch: pa.RecordBatch) -> ColumnBatches:
    """Count the occurrences of each trigram ``u v w`` in a batch."""
    token_ids, row_idx = encode(batch["text"])
    padded, _, prediction_positions = pad_rows(
        token_ids[token_ids != STUTTER], row_idx[token_ids != STUTTER]
    )
    _, starts, counts = _group_positions_by_key(
        prediction_positions, hash_ngrams(padded, 3)
    )
    yield padded[starts], padded[starts + 1], padded[starts + 2], counts


def _index_ngram_occurrences(batch: pa.RecordBatch) -> ColumnBatches:
    """Yield each distinct n-gram in a batch (the last ``n`` of ``u v w``) with the document ID of each occurrence."""
    padded, row_idx, prediction_positions = pad_rows(*encode(batch["text"]))
    doc_ids = batch["doc_id"].to_numpy()[row_idx]
    for n, positions in enumerate(
        [prediction_positions, np.arange(len(row_idx)), prediction_positions], 1
    ):
        sorted_positions, starts, counts = _group_positions_by_key(
            positions, hash_ngrams(padded[3 - n :], n)
        )
        postings = pa.ListArray.from_arrays(
            lengths_to_offsets(counts).astype(np.int32), doc_ids[sorted_positions]
        )
        yield np.full(len(starts), n, np.int8), padded[starts], padded[
            starts + 1
        ], padded[starts + 2], postings
