"""Test data and DataFrame helpers for the text operator tests. All texts defined here are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.types import StructType

from tillwater.sources.scratch import create_small_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "en": "th er ing on an st ed ly wh ea".split(),
    "de": "sch ung keit ach ver zu pf ei tz ü".split(),
    "ru": "ст но то на ен ов ни ра во ко".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two words",
    "ÉCOLE İstanbul ΟΔΟΣ ß café ́x 東京 😀😀 a b c\x1cd\x85e",
    "nul\x00byte it's 12,345.67 <|endoftext|> end<|startoftext|>",
    "\n\n\n",
    "a" * 5000,
]


def prose(seed, words=200, lang="en"):
    """Generate synthetic sentences with a long-tailed word frequency distribution."""
    rng = random.Random(f"{lang}{seed}")
    syllables = SYLLABLES[lang]
    ranks = (int(3000 ** rng.random()) for _ in range(words))
    generated_words = (
        "".join(syllables[int(digit)] for digit in str(rank)) for rank in ranks
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1])[0]
        for word in generated_words
    ).strip()


def table(spark, rows, schema):
    return create_small_df(spark, rows, StructType.fromDDL(schema))


def documents(spark, texts):
    """Create a documents DataFrame from a list of texts or a mapping of ids to texts."""
    id_text_pairs = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return table(
        spark,
        [
            (doc_id, text, "en", "web", text and len(text) or 0)
            for doc_id, text in id_text_pairs
        ],
        DOCUMENT_SCHEMA,
    )


def collect_by_id(df, id_col="doc_id"):
    rows = df.collect()
    rows_by_id = {row[id_col]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def load_sample_texts(
    sample_dir, table_name="documents", id_col="doc_id", content="text"
):
    columns = pq.read_table(Path(sample_dir, f"{table_name}.parquet")).to_pydict()
    return dict(zip(columns[id_col], columns[content], strict=True))


def write_tables(output_dir, **dfs):
    for table_name, df in dfs.items():
        pq.write_table(
            pa.table(df.toArrow()), Path(output_dir, f"{table_name}.parquet")
        )
    return str(output_dir)
