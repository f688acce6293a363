"""Tests for every operator and stage on nulls, duplicate rows and ids, conflicting column names and empty input."""

from datetime import datetime

import pytest
from pyspark.sql.functions import create_map, lit

from corpus_pipeline import STAGES
from tests.llm.support import DOCUMENT_SCHEMA, prose, table, write_tables
from tests.support import collect_sorted, run_checks_concurrently
from tillwater.llm import (
    decontamination,
    extraction,
    language,
    multiset_hash,
    packing,
    quality,
    repeats,
    simhash,
    token_files,
    warc,
)
from tillwater.llm.queries import TOKENIZER_FILE, read_table
from tillwater.llm.tokenizing import tokenizer_path
from tillwater.sources.scratch import create_scratch_folder

FIRST = prose(1)
GREATER = f"z {prose(2)}"
LONG = prose(3, 60_000)
ROWS = [
    (1, FIRST, "en", "web", 5),
    (1, FIRST, "en", "web", 5),
    (2, GREATER, None, None, None),
    (2, "a lesser text under the same id", "en", "web", 5),
    (2, None, "en", "web", 5),
    (3, None, None, None, None),
    (4, "", "en", "web", 0),
    (5, LONG, "en", "web", 5),
    (None, "a text without an id", "en", "web", 5),
    (None, None, None, None, None),
]
EVERY_ROW = [None, None, 1, 1, 2, 2, 2, 3, 4, 5]
EVERY_ID = [1, 2, 3, 4, 5]

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = "id row count spans fingerprint component_id keep perplexity offset length outcome key docs ids a.b".split()


def as_pages(docs):
    return docs.withColumnsRenamed(
        {"doc_id": "page_id", "text": "html", "source": "url"}
    )


def through_an_archive(spark, docs, folder):
    archive_dir = create_scratch_folder(spark)
    warc.write_archive(
        warc.build_page_records(as_pages(docs), datetime(2025, 1, 1)), archive_dir
    )
    return warc.parse_page_records(warc.read_archive(spark, archive_dir))


def through_token_files(spark, docs, folder):
    token_dir = create_scratch_folder(spark)
    token_files.write_token_files(docs, token_dir, tokenizer_path(TOKENIZER_FILE), 1)
    return token_files.read_token_files(spark, token_dir)


def first_pieces(spark, docs, folder):
    pieces = packing.tokenize_and_split(docs, tokenizer_path(TOKENIZER_FILE), 0)
    return packing.pack_pieces(
        pieces.withColumns({"offset": lit("x"), "rank": lit("x")})
    ).filter("piece = 0")


def overlaps(spark, docs, folder):
    return decontamination.find_overlaps(docs, read_table(spark, folder, "benchmark"))


# Each operator paired with its expected output ids for ROWS.
OPERATORS = {
    "extraction": (
        lambda spark, docs, folder: extraction.extract_pages(as_pages(docs)),
        EVERY_ROW,
    ),
    "language": (
        lambda spark, docs, folder: language.train(docs).predict(docs),
        EVERY_ROW,
    ),
    "fingerprints": (
        lambda spark, docs, folder: multiset_hash.with_fingerprints(docs),
        EVERY_ROW,
    ),
    "quality": (
        lambda spark, docs, folder: quality.score_quality(docs, docs),
        EVERY_ID,
    ),
    "repeats": (lambda spark, docs, folder: repeats.split_repeats(docs), EVERY_ID),
    "simhash": (
        lambda spark, docs, folder: simhash.group_near_duplicates(docs),
        EVERY_ID,
    ),
    "overlaps": (overlaps, EVERY_ID),
    "packing": (first_pieces, EVERY_ID),
    "archive": (through_an_archive, EVERY_ID),
    "token files": (through_token_files, EVERY_ID),
}
EXPECTED_IDS_BY_STAGE = {
    "quality_classifier": [1, 2, 5],
    "simhash_near_dedup": [1, 2, 3, 5],
    "suffix_array_dedup": EVERY_ID,
    "benchmark_decontamination": EVERY_ID,
}


@pytest.fixture(scope="module")
def docs(spark):
    extra_columns = [
        create_map(lit("made"), lit("up")).alias(name) for name in CONFLICTING_COLUMNS
    ]
    return table(spark, ROWS, DOCUMENT_SCHEMA).select("*", *extra_columns)


@pytest.fixture(scope="module")
def results(request, spark, docs, tmp_path_factory):
    labels = [
        (1, 1, None),
        (1, 1, None),
        (2, None, 0),
        (3, 1, 0),
        (None, 1, 0),
        (9, 1, 0),
    ]
    folder = write_tables(
        tmp_path_factory.mktemp("odd"),
        labels=table(spark, labels, "doc_id long, quality int, toxic int"),
        benchmark=table(
            spark,
            [(None, None), (1, ""), (1, "never quoted")],
            "item_id long, text string",
        ),
    )
    steps = {name: step for name, (step, _) in OPERATORS.items()} | dict(STAGES)
    return run_checks_concurrently(
        request,
        lambda name: [steps[name](spark, df, folder) for df in (docs, docs.limit(0))],
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_returns_expected_ids(results, name):
    result_df, empty_df = results[name].result()
    assert collect_sorted(result_df, result_df.columns[0]) == OPERATORS[name][
        1
    ] and len(result_df.collect()) == len(OPERATORS[name][1])
    assert empty_df.collect() == [] and empty_df.dtypes == result_df.dtypes


@pytest.mark.parametrize("name", EXPECTED_IDS_BY_STAGE)
def test_stage_returns_retained_documents_unchanged(results, docs, name):
    result_df, empty_df = results[name].result()
    expected_by_id = {
        row.doc_id: row
        for row in docs.collect()
        if row.doc_id != 2 or row.text == GREATER
    }
    assert result_df.orderBy("doc_id").collect() == [
        expected_by_id[doc_id] for doc_id in EXPECTED_IDS_BY_STAGE[name]
    ]
    assert (
        empty_df.collect() == [] and empty_df.dtypes == result_df.dtypes == docs.dtypes
    )


@pytest.mark.parametrize("name", ["best_fit_packing"])
def test_last_stage_packs_every_document(results, name):
    result_df, empty_df = results[name].result()
    assert (
        collect_sorted(result_df.filter("piece = 0"), "doc_id") == EVERY_ID
        and empty_df.collect() == []
    )
