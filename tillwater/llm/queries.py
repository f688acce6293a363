"""Queries that run each text operator on a data directory, returning digests in place of large outputs.

The directory contains ``documents``, ``pages``, ``labels`` and ``benchmark``, each stored as ``NAME.parquet``.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, lower, lpad, sha2, size

from tillwater.llm import (
    decontamination,
    extraction,
    language,
    packing,
    quality,
    repeats,
    simhash,
    token_files,
    warc,
)
from tillwater.llm.expressions import total_span_length
from tillwater.llm.tokenizing import tokenizer_path
from tillwater.sources.dataset import export_path
from tillwater.sources.scratch import create_scratch_folder

TOKENIZER_FILE = "word_bpe_49k.json"

# End-of-document token ids for packed sequences and token files, respectively.
SEQUENCE_END_ID, FILE_END_ID = 0, 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(export_path(data_dir, name))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each page, removing boilerplate such as menus, ads and code."""
    return extraction.extract_pages(read_table(spark, data_dir, "pages"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity under a model trained on trusted documents, and whether to keep it."""
    trusted_ids = quality.get_trusted_ids(read_table(spark, data_dir, "labels"))
    return quality.score_quality(read_table(spark, data_dir, "documents"), trusted_ids)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and token id checksum."""
    docs = read_table(spark, data_dir, "documents")
    pieces = packing.tokenize_and_split(
        docs, tokenizer_path(TOKENIZER_FILE, tokenizer_dir), SEQUENCE_END_ID
    )
    return packing.pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive each page as a WARC record, then read the records back and parse them."""
    scratch_dir = create_scratch_folder(spark)
    warc.write_archive(
        warc.build_page_records(
            read_table(spark, data_dir, "pages"), datetime.now(UTC)
        ),
        scratch_dir,
    )
    return warc.parse_page_records(warc.read_archive(spark, scratch_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out from training to measure accuracy."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = language.train(docs.filter(~is_held_out)).predict(docs)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by repeats of at least 200 bytes, with a digest of the remainder."""
    return repeats.split_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        total_span_length(col("spans")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words covered by benchmark 10-grams and the benchmark items matched, per document."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_overlaps(docs, benchmark).select(
        "doc_id",
        "n_words",
        total_span_length(col("spans")).alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (size("spans") > 0).alias("contaminated"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest document id in its near-duplicate group."""
    groups = simhash.group_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def stored_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files, then read them back and return each one's location and token id checksum."""
    scratch_dir = create_scratch_folder(spark)
    docs = read_table(spark, data_dir, "documents")
    token_files.write_token_files(
        docs, scratch_dir, tokenizer_path(TOKENIZER_FILE, tokenizer_dir), FILE_END_ID
    )
    return (
        token_files.read_token_files(spark, scratch_dir)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )
