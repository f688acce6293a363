"""Filter low-quality documents by their perplexity under a language model trained on trusted text."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, exp, lit, log, when

from tillwater.llm.documents import flag_by_ids, deduplicate_by_key, exclude_ids
from tillwater.llm.held_out import compute_held_out_perplexities
from tillwater.operators.joins import lookup_join
from tillwater.operators.quantiles import cumulative_share
from tillwater.sources.scratch import materialize

# Number of cross-validation folds. Each model holds out one fold to measure perplexity on unseen trusted text.
HOLD_OUT_EVERY = 5

# A document is dropped if its perplexity exceeds TOLERANCE times this quantile of the held-out perplexities.
TOLERANCE, QUANTILE = 3.0, 0.95

# Quantiles are approximated from a histogram of all held-out perplexities, with bins about one percent wide.
_BINS_PER_NAT = 100


def score_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    quantile: float = QUANTILE,
    tolerance: float = TOLERANCE,
    min_examples: int = 20,
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``n_tokens``, ``perplexity``, ``threshold`` and ``keep`` for each document.

    Models are trained on the documents in ``trusted_ids``, and each document is scored by a model that
    has not seen its text. A language's threshold is ``tolerance`` times the ``quantile`` of the
    perplexities of all its trusted documents, so almost nothing is dropped from a clean corpus. Languages
    with fewer than ``min_examples`` trusted documents fall back to the global quantile. If there are no
    trusted documents at all, the threshold is null and no document is rejected for high perplexity.

    Null, empty or blank text has no perplexity and is not kept. A null ``lang`` is treated as its own language.
    Null and duplicate ids are handled by ``deduplicate_by_key``, and other columns are ignored.
    """
    docs = flag_by_ids(
        deduplicate_by_key(docs.select("doc_id", "text", "lang")),
        trusted_ids,
        "trusted",
    )
    perplexities = compute_held_out_perplexities(docs, col("trusted"), HOLD_OUT_EVERY)
    scores = materialize(docs.drop("text").join(perplexities, "doc_id", "left"))

    trusted_scores = scores.filter(col("trusted") & col("perplexity").isNotNull())
    bin_index = ceil(log("perplexity") * _BINS_PER_NAT).alias("step")
    histogram = materialize(trusted_scores.groupBy("lang", bin_index).count())
    global_stats = _histogram_quantiles(
        histogram.withColumn("all", lit(True)), ["all"], quantile
    ).first()
    lang_stats = _histogram_quantiles(histogram, ["lang"], quantile).filter(
        col("examples") >= min_examples
    )
    threshold = tolerance * coalesce(
        "quantile", lit(global_stats and global_stats["quantile"])
    )
    return lookup_join(scores, materialize(lang_stats), ["lang"]).select(
        "doc_id",
        "lang",
        coalesce("n_tokens", lit(0)).alias("n_tokens"),
        "perplexity",
        threshold.alias("threshold"),
        coalesce(col("perplexity") <= threshold, col("perplexity").isNotNull()).alias(
            "keep"
        ),
    )


def drop_low_quality(docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """Drop the documents rejected by ``score_quality``, preserving all columns."""
    docs = deduplicate_by_key(docs)
    return exclude_ids(docs, score_quality(docs, trusted_ids).filter(~col("keep")))


def get_trusted_ids(labels: DataFrame) -> DataFrame:
    """Return the ``doc_id`` of each document labelled as high quality and not labelled as toxic."""
    return labels.filter((col("quality") == 1) & ~col("toxic").eqNullSafe(1)).select(
        "doc_id"
    )


def _histogram_quantiles(
    histogram: DataFrame, keys: Sequence[str], quantile: float
) -> DataFrame:
    bin_counts = histogram.groupBy(*keys, "step").agg(F.sum("count").alias("count"))
    cdf = bin_counts.withColumn("share", cumulative_share("count", keys, "step"))
    quantile_bin = F.min(when(col("share") >= quantile, col("step")))
    return cdf.groupBy(*keys).agg(
        exp(quantile_bin / _BINS_PER_NAT).alias("quantile"),
        F.sum("count").alias("examples"),
    )
