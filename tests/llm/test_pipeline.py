"""End-to-end test on a synthetic corpus with low-quality text, duplicates, shared passages and benchmark leaks."""

from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import documents, prose, table, write_tables
from tillwater.llm.queries import TOKENIZER_FILE
from tillwater.llm.tokenizing import tokenizer_path


def test_pipeline_removes_injected_defects_and_preserves_clean_tokens(spark, tmp_path):
    clean_texts = {doc_id: prose(doc_id) for doc_id in range(120)} | {
        120: prose("long", 6000)
    }
    shared_passage = prose("passage", 60)
    benchmark_text = prose("item", 30)
    unique_parts = {
        doc_id: (f"{prose(doc_id)} {doc_id}", f"{doc_id % 10} {prose(-doc_id)}")
        for doc_id in (301, 302)
    }
    dirty_texts = {
        201: prose("junk").upper().replace(" ", "!! "),
        202: None,
        203: clean_texts[7],
        204: f"{clean_texts[120]} postscript",
        205: f"{prose('leak')} {benchmark_text.capitalize()} {prose('more')}",
        **{
            doc_id: f"{prefix} {shared_passage} {suffix}"
            for doc_id, (prefix, suffix) in unique_parts.items()
        },
    }
    data_dir = write_tables(
        tmp_path,
        documents=documents(spark, clean_texts | dirty_texts),
        labels=table(
            spark,
            [(doc_id, 1, 0) for doc_id in range(100)],
            "doc_id long, quality int, toxic int",
        ),
        benchmark=table(spark, [(1, benchmark_text)], "item_id long, text string"),
    )

    token_ids_by_doc = defaultdict(list)
    for piece in sorted(corpus_pipeline.run(spark, data_dir).collect()):
        token_ids_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    tokenizer = Tokenizer.from_file(tokenizer_path(TOKENIZER_FILE))
    expected_texts = clean_texts | {
        doc_id: "".join(parts) for doc_id, parts in unique_parts.items()
    }
    assert token_ids_by_doc == {
        doc_id: [*tokenizer.encode(text).ids, 0]
        for doc_id, text in expected_texts.items()
    }
