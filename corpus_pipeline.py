"""Pipeline that turns raw documents into packed training sequences using the ``tillwater.llm`` operators.

    spark-submit corpus_pipeline.py TABLES_FOLDER OUTPUT_FOLDER

Each stage consumes the output of the previous one. All stages except the last preserve the input
schema, including any extra columns. Rows with a null ``doc_id`` are dropped, the rest are deduplicated
by ``doc_id``, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from tillwater.llm import decontamination, packing, quality, repeats, simhash
from tillwater.llm.queries import SEQUENCE_END_ID, TOKENIZER_FILE, read_table
from tillwater.llm.tokenizing import tokenizer_path
from tillwater.session import get_or_create_session
from tillwater.sources.scratch import materialize, workspace


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, blank, or scores far worse than those labelled high quality."""
    return quality.drop_low_quality(
        docs, quality.get_trusted_ids(read_table(spark, sf_dir, "labels"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate group. Texts without words form one group."""
    return simhash.drop_near_duplicates(docs)


def remove_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove all duplicated passages and drop documents left empty as a result. Null texts pass through."""
    return repeats.remove_repeats(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with the benchmark. Null texts pass through."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document piece with its token ids and sequence position. Null text yields only the end token."""
    pieces = packing.tokenize_and_split(
        docs, tokenizer_path(TOKENIZER_FILE), SEQUENCE_END_ID
    )
    return packing.pack_pieces(pieces.withColumn("ids_crc32", crc32("ids"))).select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", remove_repeats),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    with workspace(spark) as checkpoint:
        for _, stage in STAGES[:-1]:
            docs = checkpoint(stage(spark, docs, sf_dir))
        _, last_stage = STAGES[-1]
        return materialize(last_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "tables",
        help="the folder of documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the sequences, as Parquet")
    arguments = parser.parse_args()
    packing.assemble_sequences(
        run(get_or_create_session("corpus-pipeline"), arguments.tables)
    ).write.parquet(arguments.output)
