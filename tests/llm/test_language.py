"""Tests for language identification: held-out accuracy and agreement with an unhashed naive Bayes reference."""

import math
from collections import Counter
from zlib import crc32

import pytest
from pyspark.sql.functions import col, when

from tests.llm.support import (
    DOCUMENT_SCHEMA,
    SYLLABLES,
    collect_by_id,
    documents,
    prose,
    load_sample_texts,
    table,
    write_tables,
)
from tillwater.llm.language import CharNgramHasher, train
from tillwater.llm.queries import document_languages, read_table


def make_labelled_docs(spark, pairs):
    return table(
        spark,
        [(doc_id, text, lang, None, None) for doc_id, (text, lang) in enumerate(pairs)],
        DOCUMENT_SCHEMA,
    )


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, sample_dir, tmp_path
):
    labels = load_sample_texts(sample_dir, content="lang")
    predictions = collect_by_id(document_languages(spark, sample_dir))
    held_out_ids = [doc_id for doc_id in labels if crc32(str(doc_id).encode()) % 4 == 2]
    assert sorted(held_out_ids) == sorted(
        doc_id for doc_id, row in predictions.items() if row.held_out
    )
    assert sum(
        predictions[doc_id].lang_pred == labels[doc_id] for doc_id in held_out_ids
    ) >= 0.98 * len(held_out_ids)

    masked_lang = when(col("doc_id").isin(held_out_ids), "xx").otherwise(col("lang"))
    masked_df = read_table(spark, sample_dir, "documents").withColumn(
        "lang", masked_lang
    )
    assert (
        collect_by_id(
            document_languages(spark, write_tables(tmp_path, documents=masked_df))
        )
        == predictions
    )


def test_posterior_matches_unhashed_naive_bayes(spark):
    def count_ngrams(text):
        return Counter(
            f" {text} "[i : i + size]
            for size in (1, 2)
            for i in range(len(text) + 3 - size)
        )

    def likelihood(text, counts):
        return math.prod(
            (counts[ngram] + 1) / (counts.total() + 2**20)
            for ngram in count_ngrams(text).elements()
        )

    model = train(
        make_labelled_docs(spark, [("ab ab", "x"), ("b", "x"), ("ba, BA!", "y")]),
        CharNgramHasher(2, 20),
        smoothing=1,
    )
    x = 2 * likelihood("ba", count_ngrams("ab ab") + count_ngrams("b"))
    y = likelihood("ba", count_ngrams("ba ba"))
    assert tuple(model.predict(documents(spark, ["Ba."])).first()) == (
        0,
        "y",
        pytest.approx(y / (x + y), rel=1e-4),
    )


def test_predicts_from_full_text_and_returns_undetermined_without_letters(spark):
    pairs = [(prose(seed, lang=lang), lang) for seed in range(5) for lang in SYLLABLES]
    model = train(
        make_labelled_docs(spark, [*pairs, (None, "en"), ("unlabelled", None)])
    )
    texts = [
        f"{prose(0, 20_000)} {prose(0, 90_000, 'ru')}",
        "KEITUNG",
        None,
        "",
        "12 + 3 = 15 😀",
        "东",
    ]
    predictions = [
        row
        for _, row in sorted(
            collect_by_id(model.predict(documents(spark, texts))).items()
        )
    ]
    assert [row.lang_pred for row in predictions[:5]] == [
        "ru",
        "de",
        "und",
        "und",
        "und",
    ] and predictions[5].lang_pred in SYLLABLES
    assert [row.score for row in predictions[2:5]] == [0, 0, 0] and all(
        0 <= row.score <= 1 for row in predictions
    )


def test_breaks_ties_alphabetically_and_returns_undetermined_without_training_data(
    spark,
):
    docs = documents(spark, ["same"])
    assert tuple(
        train(make_labelled_docs(spark, [("same", "b"), ("same", "a")]))
        .predict(docs)
        .first()
    ) == (0, "a", 0.5)
    assert tuple(train(make_labelled_docs(spark, [])).predict(docs).first()) == (
        0,
        "und",
        0,
    )


def test_rejects_matrix_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="More than 2 languages"):
        train(
            make_labelled_docs(spark, [("a", "x"), ("b", "y"), ("c", "z")]),
            CharNgramHasher(bucket_bits=23),
        )
