"""Compute each document's held-out perplexity under a Kneser-Ney model that was not trained on its text.

There is one ``kneser_ney`` model per cross-validation fold. Materializing them would take several times the storage
of the corpus, so each trigram shard is counted and scored in a single step for all folds. Only cross-shard counts
are aggregated into a table, which is joined to the shards that need them.

A shard's lookup tables hold only n-grams seen by at least one model, and its trigrams are looked up in batches.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    exp,
    least,
    lit,
    octet_length,
    pmod,
    posexplode,
    when,
    xxhash64,
)

from tillwater.llm.arrays import (
    lengths_to_offsets,
    chunk_by_size,
    concat_ranges,
    find_equal_runs,
    mix64,
)
from tillwater.llm.batches import ColumnBatches, map_groups
from tillwater.llm.documents import text_or_empty, text_as_utf8
from tillwater.llm.kneser_ney import (
    STEPS_PER_NAT,
    UNKNOWN_VOCAB_SIZE,
    discount_for_count,
    estimate_discounts,
    compute_base_probabilities,
)
from tillwater.llm.shards import (
    PAIR,
    SHARD_BYTES,
    TRIGRAM,
    WORD,
    Layout,
    ngram_key,
    word_ids,
)
from tillwater.llm.vocabulary import EDGE, STUTTER
from tillwater.sources.scratch import Materializer, materialize, workspace

# Key kinds other than the n-grams themselves: the bigram context (middle word) and the trigram context.
_MIDDLE, _CONTEXT = 4, 5
_KEYS = {"w": WORD, "pair": PAIR, "v": _MIDDLE, "trigram": TRIGRAM, "context": _CONTEXT}
_KEYS_BY_ORDER = {
    WORD: ["w"],
    PAIR: ["pair", "v", "w"],
    TRIGRAM: ["trigram", "context", "pair", "v", "w"],
}
_SCORE_COLUMN_TYPES = {
    "doc_id": "long",
    "fold": "byte",
    "predictions": "long",
    "steps": "long",
}

_SLICE_TRIGRAMS = 1 << 15


@dataclass(frozen=True)
class _SmoothingParams:
    """One fold's smoothing parameters, shared by all shards. ``discounts`` is keyed by n-gram order."""

    discounts: dict[int, Sequence[float]]
    word_total: int
    floor: float
    stutter: float

    def taken(self, order: int, counts: np.ndarray) -> np.ndarray:
        """Return the discount for each of the ``counts``."""
        return np.array([0, *self.discounts[order]])[
            np.minimum(counts, 3).astype(np.intp, copy=False)
        ]


def compute_held_out_perplexities(
    docs: DataFrame, is_trusted: Column, folds: int, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and ``perplexity`` for each document with at least one token.

    Texts are split into ``folds``, and each fold is scored by a model trained on the texts matching ``is_trusted``
    in all other folds. Document IDs must be unique.
    """
    # Hash on the text so that exact duplicates land in the same fold.
    fold = pmod(xxhash64(text_or_empty()), folds).cast("byte").alias("fold")
    texts = docs.select(
        col("doc_id").cast("long"),
        text_as_utf8(),
        fold,
        is_trusted.eqNullSafe(True).alias("trusted"),
    )
    text_bytes = dict(
        texts.groupBy("trusted").agg(F.sum(octet_length("text"))).collect()
    )
    layout = Layout.of(texts, sum(text_bytes.values()), shard_bytes)
    training_passes = layout.deal(
        texts.where("trusted"),
        text_bytes.get(True, 0) / max(sum(text_bytes.values()), 1),
        ("doc_id",),
    )
    with workspace(docs.sparkSession) as materialize_temp:
        shared_counts, fold_params = _compute_cross_shard_counts(
            list(training_passes), folds, materialize_temp
        )
        pass_scores = [
            materialize_temp(
                _score_trigrams(trigrams, layout, shared_counts, fold_params)
            )
            for trigrams in layout.deal(texts)
        ]
        floor = lit([params.floor for params in fold_params])[col("fold")]
        perplexity = exp(-col("steps") / STEPS_PER_NAT / col("predictions")) / floor
        return materialize(
            _sum_scores_by_document(reduce(DataFrame.union, pass_scores)).select(
                "doc_id",
                (col("predictions") - 1).alias("n_tokens"),
                perplexity.alias("perplexity"),
            )
        )


def _compute_cross_shard_counts(
    passes: Sequence[DataFrame], folds: int, materialize_result: Materializer
) -> tuple[DataFrame, list[_SmoothingParams]]:
    """Return cross-shard counts as ``kind``, ``key`` and ``values``, plus each fold's smoothing parameters.

    For an n-gram, ``values`` holds its count in each fold's model; a bigram also appends the counts of its last word.
    For a context, it holds the per-fold total counts followed by the per-fold total discounts.
    """
    count_cols = [f"count_{fold}" for fold in range(folds)]
    schema = ", ".join(
        f"{name} long" for name in ["kind", "times", *_KEYS, *count_cols]
    )
    with workspace(passes[0].sparkSession) as materialize_temp:
        pass_counts = [
            materialize_temp(
                map_groups(trigrams, "shard", partial(_count_shard, folds), schema)
            )
            for trigrams in passes
        ]
        shard_counts = reduce(DataFrame.union, pass_counts)
        counts_by_order = {}
        for order in (TRIGRAM, PAIR, WORD):
            keys = _KEYS_BY_ORDER[order]
            df = shard_counts.where(
                (col("kind") == order) & (col("times") == 0)
            ).select(*keys, *count_cols)
            if order < TRIGRAM:
                use_raw_count = lit(order == PAIR) & (col("v") == EDGE)
                continuations = [
                    when(use_raw_count, col(name)).otherwise(least(name, lit(1)))
                    for name in count_cols
                ]
                df = df.union(counts_by_order[order + 1].select(*keys, *continuations))
            counts_by_order[order] = materialize_temp(
                df.groupBy(*keys).sum(*count_cols).toDF(*keys, *count_cols)
            )

        def to_lookup_rows(
            df: DataFrame, key: str, values: Sequence[Column | str]
        ) -> DataFrame:
            columns = lit(_KEYS[key]), key, array(*values).cast("array<double>")
            return df.select(*columns).toDF("kind", "key", "values")

        ngrams = {
            order: to_lookup_rows(df, _KEYS_BY_ORDER[order][0], count_cols)
            for order, df in counts_by_order.items()
        }
        local_histogram = (
            shard_counts.where("times > 0").groupBy("kind", "times").sum(*count_cols)
        )
        fold_params = _estimate_smoothing_params(
            reduce(DataFrame.union, ngrams.values()), local_histogram, folds
        )
        unigrams = counts_by_order[WORD].toDF(
            "w", *(f"word_{name}" for name in count_cols)
        )
        bigrams = to_lookup_rows(
            counts_by_order[PAIR].join(unigrams, "w"),
            "pair",
            [*count_cols, *unigrams.columns[1:]],
        )
        shared_counts = ngrams[WORD].union(bigrams).union(ngrams[TRIGRAM])
        for order, context_col in ((PAIR, "v"), (TRIGRAM, "context")):
            discounts = [
                discount_for_count(col(name), fold_params[fold].discounts[order])
                for fold, name in enumerate(count_cols)
            ]
            agg_exprs = [
                F.sum(value).alias(f"sum_{i}")
                for i, value in enumerate([*count_cols, *discounts])
            ]
            totals = counts_by_order[order].groupBy(context_col).agg(*agg_exprs)
            shared_counts = shared_counts.union(
                to_lookup_rows(totals, context_col, totals.columns[1:])
            )
        return materialize_result(shared_counts), fold_params


def _estimate_smoothing_params(
    shared_counts: DataFrame, local_histogram: DataFrame, folds: int
) -> list[_SmoothingParams]:
    """Estimate each fold's smoothing parameters from cross-shard counts and shard-local counts of counts."""
    counts = shared_counts.select(
        "kind", posexplode(col("values").cast("array<long>")).alias("fold", "count")
    )
    histogram = counts.groupBy("fold", "kind", least("count", lit(5))).agg(
        F.count("*"), F.sum("count")
    )
    sizes, totals = np.zeros((2, folds, TRIGRAM + 1, 6), np.int64)
    for fold, order, frequency, size, total in histogram.collect():
        sizes[fold, order, frequency], totals[fold, order, frequency] = size, total
    for order, frequency, *fold_sizes in local_histogram.collect():
        sizes[:, order, frequency] += fold_sizes

    fold_params = []
    for size, total in zip(
        sizes.tolist(), totals[:, WORD].sum(axis=1).tolist(), strict=True
    ):
        discounts = {
            order: estimate_discounts(size[order][1:5])
            for order in (WORD, PAIR, TRIGRAM)
        }
        _, n1, n2, *n3_plus = size[WORD]
        discount_mass = float(np.dot([n1, n2, sum(n3_plus)], discounts[WORD]))
        fold_params.append(
            _SmoothingParams(
                discounts,
                total,
                *compute_base_probabilities(
                    n1 + n2 + sum(n3_plus), total, discount_mass
                ),
            )
        )
    return fold_params


def _score_trigrams(
    trigrams: DataFrame,
    layout: Layout,
    shared_counts: DataFrame,
    fold_params: Sequence[_SmoothingParams],
) -> DataFrame:
    """Return each document's prediction count and total weight over ``trigrams``."""
    num_groups = layout.shards // layout.passes

    def score_and_pack(rows, shard_lookup):
        return _pack_scores_by_group(
            _score_shard(_Shard(rows), shard_lookup, fold_params), num_groups
        )

    # Lookup keys are deduplicated per shard, so this join has no skewed keys.
    lookup_keys = map_groups(
        trigrams, "shard", _find_lookup_keys, "shard long, kind int, key long"
    )
    matched_counts = layout.by_shard(
        lookup_keys.join(shared_counts.hint("shuffle_hash"), ["kind", "key"])
    )
    cogrouped = trigrams.groupBy("shard").cogroup(matched_counts.groupBy("shard"))
    array_schema = ", ".join(
        f"{name} array<{dtype}>" for name, dtype in _SCORE_COLUMN_TYPES.items()
    )
    partial_scores = cogrouped.applyInArrow(
        score_and_pack, f"group long, {array_schema}"
    )
    return map_groups(
        partial_scores,
        "group",
        _sum_group_scores,
        ", ".join(map(" ".join, _SCORE_COLUMN_TYPES.items())),
    )


def _pack_scores_by_group(scores: pa.Table, num_groups: int) -> pa.Table:
    """Pack a shard's scores into arrays by document group, avoiding nearly one row per token on a large corpus."""
    group_ids = (mix64(scores["doc_id"].to_numpy().view(np.uint64)) % num_groups).view(
        np.int64
    )
    sort_idx = np.argsort(
        group_ids.astype(np.min_scalar_type(num_groups)), kind="stable"
    )
    starts, lengths = find_equal_runs(group_ids[sort_idx])
    offsets = lengths_to_offsets(lengths).astype(np.int32)
    array_cols = {
        name: pa.ListArray.from_arrays(offsets, scores[name].to_numpy()[sort_idx])
        for name in _SCORE_COLUMN_TYPES
    }
    return pa.table({"group": group_ids[sort_idx[starts]], **array_cols})


def _sum_group_scores(parts: pa.Table) -> ColumnBatches:
    """Sum the partial scores from all shards for each document in a group."""
    doc_idx, doc_ids = pd.factorize(_flatten_column(parts, "doc_id"))
    folds = np.empty(len(doc_ids), np.int8)
    folds[doc_idx] = _flatten_column(parts, "fold")
    sums = (
        np.bincount(doc_idx, _flatten_column(parts, name)).astype(np.int64)
        for name in ("predictions", "steps")
    )
    yield doc_ids, folds, *sums


def _sum_scores_by_document(scores: DataFrame) -> DataFrame:
    return scores.groupBy("doc_id", "fold").agg(
        *(F.sum(name).alias(name) for name in ("predictions", "steps"))
    )


def _flatten_column(rows: pa.Table, name: str) -> np.ndarray:
    return pc.list_flatten(rows[name]).to_numpy()


class _Shard:
    """A shard's trigrams ``u v w``, each with its ``split``, ``fold`` and training flag (``learned``)."""

    def __init__(self, rows: pa.Table):
        self.rows = rows
        self.lengths = _flatten_column(rows, "length")
        self.u, self.v, self.w = (word_ids(rows[name]) for name in "uvw")
        self.split = np.repeat(
            rows["split"].to_numpy(),
            pc.binary_length(rows["w"]).to_numpy() // self.w.itemsize,
        )
        self.fold, self.learned = (
            np.repeat(_flatten_column(rows, name), self.lengths)
            for name in ("fold", "learned")
        )

    def keys(self, kind: int, positions: np.ndarray) -> np.ndarray:
        """Return the key of the given ``kind`` for each trigram at ``positions``."""
        if kind in (WORD, _MIDDLE):
            return (self.w if kind == WORD else self.v)[positions]
        if kind == _CONTEXT:
            return ngram_key(self.u[positions], self.v[positions])
        return ngram_key(
            self.keys(_MIDDLE if kind == PAIR else _CONTEXT, positions),
            self.w[positions],
        )


class _TrainingNgrams:
    """The distinct training n-grams in a shard, by n-gram order.

    ``at`` holds the position of a representative trigram, and ``is_whole`` flags counts that are complete in this
    shard. ``numbers`` maps each training trigram, and the suffix of each distinct higher-order n-gram, to its index.
    """

    def __init__(self, shard: _Shard):
        positions = np.flatnonzero(shard.learned)
        self._fold = shard.fold[positions]
        self.numbers = {}
        self.keys = {}
        self.at = {}
        for order in (TRIGRAM, PAIR, WORD):
            self.numbers[order], self.keys[order] = pd.factorize(
                shard.keys(order, positions)
            )
            self.at[order] = np.empty(len(self.keys[order]), np.int64)
            self.at[order][self.numbers[order]] = positions
            positions = self.at[order]
        self.is_whole = {
            order: shard.split[positions] < order
            for order, positions in self.at.items()
        }
        self._starts = np.flatnonzero(shard.v[self.at[TRIGRAM]] == EDGE)

    def counts(self, fold: int) -> dict[int, np.ndarray]:
        """Return this shard's partial trigram and continuation counts, excluding ``fold``.

        A bigram at the start of a document has no left context, so it keeps its raw count.
        """
        trigrams = self._summed(TRIGRAM, self._fold != fold)
        continuations = np.minimum(trigrams, 1)
        continuations[self._starts] = trigrams[self._starts]
        bigrams = self._summed(PAIR, continuations * self.is_whole[TRIGRAM])
        return {
            TRIGRAM: trigrams,
            PAIR: bigrams,
            WORD: self._summed(WORD, (bigrams > 0) & self.is_whole[PAIR]),
        }

    def _summed(self, order: int, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.numbers[order], values, len(self.at[order]))


class _KeyIndex:
    """An index of distinct keys of one kind: local keys, then cross-shard keys. Others map to the last slot, -1."""

    def __init__(self, local_keys: np.ndarray, shared_counts: pa.Table, folds: int):
        shared_keys = shared_counts["key"].to_numpy()
        self.keys = pd.Index(local_keys)
        self._answered = self.keys.get_indexer(shared_keys)
        unmatched = np.flatnonzero(self._answered < 0)
        if len(unmatched):
            codes, new_keys = pd.factorize(shared_keys[unmatched])
            self._answered[unmatched], self.keys = len(local_keys) + codes, pd.Index(
                np.append(local_keys, new_keys)
            )
        self.numbers = self.keys.get_indexer
        self._values = _flatten_column(shared_counts, "values")
        self._folds = folds

    def values(self, fold: int, *local_columns: np.ndarray) -> np.ndarray:
        """Return each key's values in a fold's model, with cross-shard values overriding ``local_columns``."""
        columns = np.zeros((len(local_columns), len(self.keys) + 1))
        for column, local_values in zip(columns, local_columns, strict=True):
            column[: len(local_values)] = local_values
        columns[:, self._answered] = self._values.reshape(
            -1, len(local_columns), self._folds
        ).T[fold]
        return columns


class _LookupTables:
    """A shard's key index for each kind (``seen``) and the context indices of its training n-grams (``contexts``)."""

    def __init__(self, shard: _Shard, shared_counts: pa.Table, folds: int):
        self.shard = shard
        self.learned = _TrainingNgrams(shard)
        self.contexts = {}
        keys = dict(self.learned.keys)
        for kind, order in ((_CONTEXT, TRIGRAM), (_MIDDLE, PAIR)):
            self.contexts[order], keys[kind] = pd.factorize(
                shard.keys(kind, self.learned.at[order])
            )
        kinds = shared_counts["kind"]
        self.seen = {
            kind: _KeyIndex(
                local_keys, shared_counts.filter(pc.equal(kinds, kind)), folds
            )
            for kind, local_keys in keys.items()
        }

    def recall(self, positions: np.ndarray) -> tuple[np.ndarray, ...]:
        """Like ``look_up``, but for ``positions`` among the training trigrams, reusing the indices from counting."""
        trigram_idx = self.learned.numbers[TRIGRAM][positions]
        bigram_idx = self.learned.numbers[PAIR][trigram_idx]
        return (
            self.contexts[PAIR][bigram_idx],
            bigram_idx,
            self.contexts[TRIGRAM][trigram_idx],
            trigram_idx,
        )

    def look_up(self, positions: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the middle-word, bigram, context and trigram indices for each trigram at ``positions``."""
        u = self.shard.u[positions]
        v = self.shard.v[positions]
        w = self.shard.w[positions]
        context_keys = ngram_key(u, v)
        trigram_idx = np.full(len(positions), -1)
        bigram_idx = self.seen[PAIR].numbers(ngram_key(v, w))
        context_idx = self.seen[_CONTEXT].numbers(context_keys)
        candidates = np.flatnonzero((bigram_idx >= 0) & (context_idx >= 0))
        trigram_idx[candidates] = self.seen[TRIGRAM].numbers(
            ngram_key(context_keys[candidates], w[candidates])
        )
        return self.seen[_MIDDLE].numbers(v), bigram_idx, context_idx, trigram_idx


def _count_shard(folds: int, rows: pa.Table) -> ColumnBatches:
    """Yield a shard's partial cross-shard counts, plus counts of counts (``times`` 1 to 4) for its local n-grams."""
    shard = _Shard(rows)
    ngrams = _TrainingNgrams(shard)
    cross_shard_idx = {
        order: np.flatnonzero(~is_complete)
        for order, is_complete in ngrams.is_whole.items()
    }
    partial_counts = {
        order: np.zeros((folds, len(indices)), np.int64)
        for order, indices in cross_shard_idx.items()
    }
    histograms = {order: np.zeros((folds, 4), np.int64) for order in cross_shard_idx}
    for fold in range(folds):
        for order, counts in ngrams.counts(fold).items():
            partial_counts[order][fold] = counts[cross_shard_idx[order]]
            counts[cross_shard_idx[order]] = 0
            histograms[order][fold] = [
                np.count_nonzero(counts == frequency) for frequency in range(1, 5)
            ]
    for order, counts in partial_counts.items():
        yield [order] * 4, range(1, 5), *([0] * 4 for _ in _KEYS), *histograms[order]
        is_seen = counts.any(axis=0)
        positions = ngrams.at[order][cross_shard_idx[order][is_seen]]
        zeros = np.zeros_like(positions)
        keys = {
            name: shard.keys(_KEYS[name], positions) for name in _KEYS_BY_ORDER[order]
        }
        yield zeros + order, zeros, *(keys.get(name, zeros) for name in _KEYS), *counts[
            :, is_seen
        ]


def _find_lookup_keys(rows: pa.Table) -> ColumnBatches:
    """Yield the distinct keys whose counts a shard needs but cannot compute locally.

    A last word's count is only needed for seen bigrams, and cross-shard bigram rows already include it.
    """
    shard = _Shard(rows)
    local_positions = np.flatnonzero(shard.learned & (shard.split == WORD))
    lookup_keys = {}
    for order, context_kind in ((PAIR, _MIDDLE), (TRIGRAM, _CONTEXT)):
        positions = np.flatnonzero(shard.split >= order)
        lookup_keys |= {
            kind: pd.unique(shard.keys(kind, positions))
            for kind in (order, context_kind)
        }
    lookup_keys[WORD] = pd.unique(
        np.concatenate(
            [
                shard.w[local_positions],
                pd.unique(shard.v[local_positions]),
                lookup_keys[_MIDDLE],
            ]
        )
    )
    for kind, keys in lookup_keys.items():
        yield np.full(len(keys), rows["shard"][0].as_py()), np.full(
            len(keys), kind, np.int32
        ), keys


def _score_shard(
    shard: _Shard, shared_counts: pa.Table, fold_params: Sequence[_SmoothingParams]
) -> pa.Table:
    """Return the prediction count and total weight for each run of a document's trigrams in this shard."""
    tables = _LookupTables(shard, shared_counts, len(fold_params))
    doc_ids, folds, is_training, is_scored = (
        _flatten_column(shard.rows, name)
        for name in ("doc_id", "fold", "learned", "scored")
    )
    starts = lengths_to_offsets(shard.lengths)
    scores = np.zeros(len(doc_ids), np.int64)
    lookup_strategies = (
        is_training,
        lengths_to_offsets(shard.lengths * is_training),
        tables.recall,
    ), (~is_training, starts, tables.look_up)
    stutter_runs = (
        np.searchsorted(starts, np.flatnonzero(shard.v == STUTTER), side="right") - 1
    )
    stutter_weights = np.array(
        [
            _quantize_log(params.stutter / UNKNOWN_VOCAB_SIZE / params.floor)
            for params in fold_params
        ],
        np.int64,
    )
    np.add.at(scores, stutter_runs, stutter_weights[folds[stutter_runs]])
    for fold, params in enumerate(fold_params):
        weight_fn = _make_weight_fn(tables, fold, params)
        for mask, offsets, lookup_fn in lookup_strategies:
            fold_runs = np.flatnonzero(mask & is_scored & (folds == fold))
            for chunk in chunk_by_size(shard.lengths[fold_runs], _SLICE_TRIGRAMS):
                chunk_runs = fold_runs[chunk]
                lengths = shard.lengths[chunk_runs]
                weights = weight_fn(
                    *lookup_fn(concat_ranges(offsets[chunk_runs], lengths))
                )
                scores[chunk_runs] += np.add.reduceat(
                    weights, lengths_to_offsets(lengths)[:-1]
                ).astype(np.int64)
        # Free this fold's tables before allocating the next fold's.
        del weight_fn
    return pa.table(
        [doc_ids, folds, shard.lengths.astype(np.int64), scores],
        names=list(_SCORE_COLUMN_TYPES),
    ).filter(is_scored)


def _make_weight_fn(
    tables: _LookupTables, fold: int, params: _SmoothingParams
) -> Callable:
    """Build a function that maps each trigram's indices in ``tables`` to the sum of its gains and log backoffs.

    A document's middle words are the same as its predicted words, so unigram gains are applied at the middle position.
    """

    def apply_discount(order: int, count: np.ndarray) -> np.ndarray:
        return count - params.taken(order, count)

    def compute_unigram_probs(count: np.ndarray) -> np.ndarray:
        return apply_discount(WORD, count) / max(params.word_total, 1) + params.floor

    def sum_by_context(context_kind: int, order: int) -> list[np.ndarray]:
        """Return the total count and discount per context. Unseen contexts back off fully to the lower order."""
        counts_and_discounts = counts[order], params.taken(order, counts[order])
        local_totals = (
            np.bincount(tables.contexts[order], values)
            for values in counts_and_discounts
        )
        return [
            totals + (totals == 0)
            for totals in key_indexes[context_kind].values(fold, *local_totals)
        ]

    key_indexes = tables.seen
    counts = tables.learned.counts(fold)
    (unigrams,) = key_indexes[WORD].values(fold, np.zeros(0))
    bigrams, last_words = key_indexes[PAIR].values(
        fold, counts[PAIR], unigrams[tables.learned.numbers[WORD]]
    )
    (trigrams,) = key_indexes[TRIGRAM].values(fold, counts[TRIGRAM])
    (middle_total, middle_discount), (context_total, context_discount) = sum_by_context(
        _MIDDLE, PAIR
    ), sum_by_context(_CONTEXT, TRIGRAM)
    middle_counts = np.append(
        unigrams[key_indexes[WORD].numbers(key_indexes[_MIDDLE].keys)], 0
    )
    backoff = middle_discount / middle_total
    middle_weights = _quantize_log(
        backoff * compute_unigram_probs(middle_counts) / params.floor
    )
    context_weights = _quantize_log(context_discount / context_total)
    bigrams, last_words = apply_discount(PAIR, bigrams), compute_unigram_probs(
        last_words
    )

    def compute_weights(
        middle_idx: np.ndarray,
        bigram_idx: np.ndarray,
        context_idx: np.ndarray,
        trigram_idx: np.ndarray,
    ) -> np.ndarray:
        # An unseen n-gram has a discounted count of zero, so its log gain is zero.
        backoff_prob = backoff[middle_idx] * last_words[bigram_idx]
        bigram_prob = bigrams[bigram_idx] / middle_total[middle_idx] + backoff_prob
        gain = 1 + apply_discount(TRIGRAM, trigrams[trigram_idx]) / (
            context_discount[context_idx] * bigram_prob.astype(np.float32)
        )
        return (
            middle_weights[middle_idx]
            + context_weights[context_idx]
            + _quantize_log(bigram_prob / backoff_prob)
            + _quantize_log(gain)
        )

    return compute_weights


def _quantize_log(value: np.ndarray | float) -> np.ndarray:
    return np.rint(np.log(value) * STEPS_PER_NAT)
