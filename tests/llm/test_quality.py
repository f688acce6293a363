"""Test the Kneser-Ney model against a reference implementation, and the quality filter on unseen low-quality text."""

import math
import random
import re
import tracemalloc
from collections import Counter, defaultdict
from unittest.mock import patch

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, lit, pmod, xxhash64

from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    table,
)
from tillwater.llm import kneser_ney
from tillwater.llm.held_out import compute_held_out_perplexities
from tillwater.llm.quality import (
    HOLD_OUT_EVERY,
    QUANTILE,
    TOLERANCE,
    score_quality,
    get_trusted_ids,
)
from tillwater.llm.queries import read_table
from tillwater.llm.vocabulary import EDGE, STUTTER, encode

PUNCTUATION_RANGES = r"!-/:-@\[-`{-~"


def reference_tokenize(text):
    return re.findall(
        rf"[{PUNCTUATION_RANGES}]|[^\x00- {PUNCTUATION_RANGES}]+", text or ""
    )


class ReferenceKneserNeyModel:
    def __init__(self, texts):
        sequences = (
            [symbol for symbol in self.encode(text) if symbol != "<stutter>"]
            for text in texts
        )
        trigrams = Counter(
            gram for symbols in sequences for gram in self.trigrams(symbols)
        )
        bigrams = Counter()
        for (_, v, w), count in trigrams.items():
            bigrams[v, w] += count if v == "<edge>" else 1
        orders = [Counter((w,) for _, w in bigrams), bigrams, trigrams]
        self.discounts = [self.estimate(Counter(order.values())) for order in orders]
        self.followers = defaultdict(dict)
        for order in orders:
            for gram, count in order.items():
                self.followers[gram[:-1]][gram[-1]] = count
        self.words = {word for (word,) in orders[0]}

    @staticmethod
    def estimate(n):
        ratio = n[1] / (n[1] + 2 * n[2]) if n[1] else 0
        discounts = [
            k - (k + 1) * ratio * n[k + 1] / n[k] if n[k] and n[k + 1] else 0
            for k in (1, 2, 3)
        ]
        return [
            0,
            *(discounts if min(discounts) > 0 else kneser_ney.FALLBACK_DISCOUNTS),
        ]

    @staticmethod
    def trigrams(symbols):
        padded = ["<edge>", "<edge>", *symbols, "<edge>"] if symbols else []
        return list(zip(padded, padded[1:], padded[2:], strict=False))

    def encode(self, text):
        tokens = reference_tokenize(text)
        return [
            "<stutter>" if i > 1 and len({*tokens[i - 2 : i + 1]}) == 1 else token
            for i, token in enumerate(tokens)
        ]

    def even_share(self, word):
        repeat_prob = 1 / (len(self.words) + 2)
        return (
            repeat_prob
            if word == "<stutter>"
            else (1 - repeat_prob) / (len(self.words) + kneser_ney.UNKNOWN_VOCAB_SIZE)
        )

    def probability(self, context, word):
        backoff_prob = (
            self.probability(context[1:], word) if context else self.even_share(word)
        )
        counts = self.followers.get(context)
        if not counts:
            return backoff_prob
        discounts = {
            token: self.discounts[len(context)][min(count, 3)]
            for token, count in counts.items()
        }
        return (
            counts.get(word, 0)
            - discounts.get(word, 0)
            + sum(discounts.values()) * backoff_prob
        ) / sum(counts.values())

    def perplexity(self, text):
        grams = self.trigrams(self.encode(text))
        class_sizes = {"<stutter>": kneser_ney.UNKNOWN_VOCAB_SIZE}
        log_probs = [
            math.log(self.probability((u, v), w) / class_sizes.get(w, 1))
            for u, v, w in grams
        ]
        return math.exp(-sum(log_probs) / len(grams))


@pytest.mark.parametrize("trained_on", [60, 2, 0])
def test_perplexities_match_reference_model(spark, trained_on):
    train_texts = [
        *(prose(seed) for seed in range(trained_on)),
        *(EDGE_CASE_TEXTS + ["no no no no way"] if trained_on else []),
    ]
    eval_texts = [
        *(prose(seed, 60) for seed in range(50, 130)),
        *EDGE_CASE_TEXTS,
        "er er er er er",
        "zzz zzz zzz qqq",
    ]
    reference = ReferenceKneserNeyModel(train_texts)
    vocab_prob_mass = sum(
        reference.probability(("er", ","), symbol)
        for symbol in [*reference.words, "<stutter>"]
    )
    assert vocab_prob_mass + kneser_ney.UNKNOWN_VOCAB_SIZE * reference.probability(
        ("er", ","), "unseen"
    ) == pytest.approx(1)

    model = kneser_ney.train(documents(spark, train_texts))
    actual = collect_by_id(model.perplexities(documents(spark, eval_texts), passes=2))
    assert {
        doc_id: (row.n_tokens, row.perplexity) for doc_id, row in actual.items()
    } == {
        doc_id: (
            len(reference_tokenize(text)),
            pytest.approx(reference.perplexity(text), rel=5e-4),
        )
        for doc_id, text in enumerate(eval_texts)
        if reference_tokenize(text)
    }


def test_rare_word_order_affects_perplexity_with_large_vocabulary(spark):
    # Synthetic data: 70,000 common words, plus phrases of words that are rarer, seen once, or very long.
    common = [
        " ".join(f"w{i}" for i in range(start, start + 100))
        for start in range(0, 70_000, 100)
    ]
    seen_twice, seen_once, long_words = (
        [f"{stem}{i}" for i in range(8)] for stem in ("twice", "once", "long" * 20)
    )
    train_texts = [
        *common * 3,
        *map(" ".join, [seen_twice, seen_twice, seen_once, *[long_words] * 4]),
    ]
    texts = [
        " ".join(words[::step])
        for words in (seen_twice, seen_once, long_words)
        for step in (1, -1)
    ]

    scores_df = kneser_ney.train(documents(spark, train_texts)).perplexities(
        documents(spark, texts), passes=1
    )
    actual = [row.perplexity for row in sorted(scores_df.collect())]
    assert all(
        backward > TOLERANCE * forward
        for forward, backward in zip(actual[::2], actual[1::2], strict=True)
    )
    assert actual == pytest.approx(
        list(map(ReferenceKneserNeyModel(train_texts).perplexity, texts)), rel=5e-4
    )


def test_distinguishes_low_resource_language_from_gibberish(spark):
    train_texts = [prose(seed) for seed in range(200)] + [
        prose(seed, lang="ru") for seed in range(5)
    ]
    model = kneser_ney.train(documents(spark, train_texts))

    text = prose("new", lang="ru")
    texts = [text, re.sub(r"\w+", r"\g<0>ъ", text)]
    scores_df = model.perplexities(documents(spark, texts), passes=1)
    real, gibberish = (row.perplexity for row in sorted(scores_df.collect()))
    assert [real, gibberish] == pytest.approx(
        list(map(ReferenceKneserNeyModel(train_texts).perplexity, texts)), rel=5e-4
    )
    assert gibberish > TOLERANCE * real


def test_predicts_held_out_labels(spark, sample_dir):
    labels = read_table(spark, sample_dir, "labels")
    is_train = F.col("doc_id") % 2 == 0
    scores_df = score_quality(
        read_table(spark, sample_dir, "documents"),
        get_trusted_ids(labels.where(is_train)),
    )
    held_out_df = scores_df.join(labels.where(~is_train), "doc_id")
    keep_rates = dict(
        held_out_df.groupBy("quality").agg(avg(F.col("keep").cast("int"))).collect()
    )
    assert keep_rates[1] >= 0.98 and keep_rates[0] <= 0.1


def test_uses_per_language_threshold_given_enough_examples(spark):
    repetitive = [
        (seed, f"{'sch ung keit. ' * 20}{prose(seed, 9, 'de')}", "de")
        for seed in range(150)
    ]
    varied = [(seed, prose(seed), "en") for seed in range(150, 300)]
    untrusted = [
        (300, prose("new"), "en"),
        (301, prose("new"), "de"),
        (302, prose("new"), None),
        (303, " ", "en"),
    ]
    low_quality = [
        (304, "er " * 200, "en"),
        (305, prose("loud").upper().replace(" ", "!! "), "en"),
        (306, None, None),
    ]
    docs = table(
        spark,
        [(*row, None, None) for row in repetitive + varied + untrusted + low_quality],
        DOCUMENT_SCHEMA,
    )
    scores = collect_by_id(score_quality(docs, docs.where("doc_id < 300")))
    assert scores[301].threshold < scores[302].threshold <= scores[300].threshold
    assert {doc_id for doc_id, row in scores.items() if not row.keep} == {
        301,
        303,
        304,
        305,
        306,
    }


def test_thresholds_use_out_of_fold_scores_of_all_trusted_documents(spark):
    doc_counts = {"en": 60, "de": 25, "ru": 4}
    texts = [
        (prose(seed, 80, lang), lang)
        for lang, count in doc_counts.items()
        for seed in range(count)
    ]
    docs = table(
        spark,
        [(doc_id, *row, None, None) for doc_id, row in enumerate(texts)],
        DOCUMENT_SCHEMA,
    )
    rows = docs.withColumn("fold", pmod(xxhash64("text"), HOLD_OUT_EVERY)).collect()
    models = [
        ReferenceKneserNeyModel([row.text for row in rows if row.fold != fold])
        for fold in range(HOLD_OUT_EVERY)
    ]
    expected = {row.doc_id: models[row.fold].perplexity(row.text) for row in rows}

    def expected_threshold(*langs):
        perplexities = sorted(expected[row.doc_id] for row in rows if row.lang in langs)
        return pytest.approx(
            TOLERANCE * perplexities[math.ceil(QUANTILE * len(perplexities)) - 1],
            rel=0.011,
        )

    scores = score_quality(docs, docs).collect()
    assert {row.doc_id: row.perplexity for row in scores} == pytest.approx(
        expected, rel=5e-4
    )
    thresholds = {row.lang: row.threshold for row in scores}
    assert thresholds == {
        "en": expected_threshold("en"),
        "de": expected_threshold("de"),
        "ru": expected_threshold(*doc_counts),
    }


def test_held_out_scores_match_reference_when_common_phrases_span_shards(spark):
    # Synthetic texts: prose, a phrase that fills several shards, many duplicates, and runs of a repeated token.
    phrases = [
        " ".join(f"of the {word}" for word in prose(seed, 30).split())
        for seed in range(30)
    ]
    texts = [
        *(prose(seed, 60) for seed in range(40)),
        *phrases,
        *["of the end"] * 40,
        *EDGE_CASE_TEXTS,
    ]
    texts += [f"no no no no way {prose(seed, 9)}" for seed in range(9)]
    docs = documents(spark, texts).withColumn("fold", pmod(xxhash64("text"), 3))
    rows = docs.collect()
    models = [
        ReferenceKneserNeyModel(
            [row.text for row in rows if row.doc_id % 4 and row.fold != fold]
        )
        for fold in range(3)
    ]

    total_bytes = sum(len((text or "").encode()) for text in texts)
    actual = collect_by_id(
        compute_held_out_perplexities(
            docs, F.col("doc_id") % 4 > 0, 3, shard_bytes=total_bytes // 8
        )
    )
    assert {
        doc_id: (row.n_tokens, row.perplexity) for doc_id, row in actual.items()
    } == {
        row.doc_id: (
            len(reference_tokenize(row.text)),
            pytest.approx(models[row.fold].perplexity(row.text), rel=5e-4),
        )
        for row in rows
        if reference_tokenize(row.text)
    }


def test_scoring_writes_fewer_bytes_than_input_text(spark):
    def get_bytes_written():
        return sum(
            stats.getBytesWritten()
            for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        )

    # Synthetic texts with a small vocabulary, in which nearly every trigram is unique.
    words = [f"word{i}" for i in range(500)]
    texts = [
        " ".join(random.Random(seed).choices(words, k=1000)) for seed in range(100)
    ]
    docs = documents(spark, texts)
    bytes_before = get_bytes_written()
    assert score_quality(docs, docs).where("keep").count() == len(texts)
    assert get_bytes_written() - bytes_before < sum(map(len, texts))


def test_shards_emit_fewer_rows_than_documents(spark):
    docs = documents(spark, list(map(prose, range(200))))
    output_counts = []
    original_apply = PandasCogroupedOps.applyInArrow

    def apply_and_count_rows(*args):
        output_df = original_apply(*args)
        output_counts.append(output_df.count())
        return output_df

    with patch.object(PandasCogroupedOps, "applyInArrow", apply_and_count_rows):
        assert compute_held_out_perplexities(docs, lit(True), 2).count() == 200
    assert 0 < sum(output_counts) < 200


def test_shard_scoring_peak_memory_is_under_three_times_trigram_size(spark):
    peak_bytes = spark.sparkContext.accumulator(0)
    original_apply = PandasCogroupedOps.applyInArrow

    def apply_and_trace_memory(cogrouped, score_fn, schema):
        def wrapper(left, right):
            tracemalloc.start()
            try:
                return score_fn(left, right)
            finally:
                peak_bytes.add(tracemalloc.get_traced_memory()[1])
                tracemalloc.stop()

        return original_apply(cogrouped, wrapper, schema)

    # Synthetic texts in which nearly every trigram is unique. The last ten duplicate the first ten, a few slices later.
    words = [f"word{i}" for i in range(2000)]
    texts = [
        " ".join(random.Random(seed % 290).choices(words, k=1000))
        for seed in range(300)
    ]
    with patch.object(PandasCogroupedOps, "applyInArrow", apply_and_trace_memory):
        actual = collect_by_id(
            compute_held_out_perplexities(
                documents(spark, texts).coalesce(1), F.col("doc_id") % 10 == 0, 5
            )
        )
    assert [row.n_tokens for row in actual.values()] == [1000] * 300
    assert all(
        actual[doc_id].perplexity == actual[doc_id + 290].perplexity
        for doc_id in range(10)
    )
    # A trigram's three word ids take 24 bytes.
    assert 0 < peak_bytes.value / 300_000 < 3 * 24


def test_shards_receive_few_values_per_document_regardless_of_text_length(spark):
    value_count = spark.sparkContext.accumulator(0)
    original_apply = PandasCogroupedOps.applyInArrow

    def apply_and_count_values(cogrouped, score_fn, schema):
        def wrapper(left, right):
            value_count.add(
                sum(
                    len(pc.list_flatten(col) if pa.types.is_list(col.type) else col)
                    for col in left
                )
            )
            return score_fn(left, right)

        return original_apply(cogrouped, wrapper, schema)

    # Each text appears twice, and only its first copy is trusted.
    texts = [prose(seed % 10, 2000) for seed in range(20)]
    with patch.object(PandasCogroupedOps, "applyInArrow", apply_and_count_values):
        actual = collect_by_id(
            compute_held_out_perplexities(
                documents(spark, texts).coalesce(1), F.col("doc_id") < 10, 3
            )
        )
    assert [actual[doc_id].n_tokens for doc_id in range(20)] == [
        len(reference_tokenize(text)) for text in texts
    ]
    assert all(
        actual[doc_id].perplexity == actual[doc_id + 10].perplexity
        for doc_id in range(10)
    )
    assert 0 < value_count.value < 20 * len(texts)


def test_classifies_characters_as_whitespace_punctuation_or_word():
    texts = [f"a{chr(code_point)}b" for code_point in range(0x800)]
    _, row_indices = encode(pa.array([text.encode() for text in texts]))
    assert Counter(row_indices.tolist()) == {
        i: len(reference_tokenize(text)) for i, text in enumerate(texts)
    }


def test_distinct_words_get_distinct_ids():
    words = ["a" * length for length in range(1, 40)] + [
        f"{'a' * pos}b{'a' * (39 - pos)}" for pos in range(40)
    ]
    ids, row_indices = encode(
        pa.array([" ".join(words).encode(), b"", "\n".join(words).encode()])
    )
    assert len({*ids, EDGE, STUTTER}) == len(words) + 2 and list(
        ids[row_indices == 0]
    ) == list(ids[row_indices == 2])


def test_weights_use_primitive_columns_and_scoring_accepts_any_doc_id(spark):
    train_texts = [prose(seed) for seed in range(3)]
    model = kneser_ney.train(documents(spark, train_texts))
    assert model.weights.dtypes == [("gram", "bigint"), ("weight", "int")]

    texts = dict.fromkeys([-(2**63), -1, 0, 2**63 - 1], prose("new"))
    actual = collect_by_id(
        model.perplexities(documents(spark, texts).repartition(3), passes=1)
    )
    (perplexity,) = {actual[doc_id].perplexity for doc_id in texts}
    assert perplexity == pytest.approx(
        ReferenceKneserNeyModel(train_texts).perplexity(prose("new")), rel=5e-4
    )
