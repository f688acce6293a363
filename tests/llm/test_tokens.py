"""Test that encoder output, packed sequences and token files match the reference tokenizer's ids."""

import random
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, product
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    load_sample_texts,
    table,
)
from tillwater.llm import tokenizing
from tillwater.llm.packing import (
    PackingPattern,
    assemble_sequences,
    tokenize_and_split,
    solve_subset_sum,
    pack_pieces,
    plan_patterns,
)
from tillwater.llm.queries import TOKENIZER_FILE, packed_pieces, stored_tokens
from tillwater.llm.token_files import TokenShard, read_token_files, write_token_files
from tillwater.llm.tokenizing import Encoder, tokenizer_path
from tillwater.operators.ordered import SLICE_ROWS_SETTING
from tillwater.session import settings as session_settings

BYTE_BPE_TOKENIZER = "byte_bpe_50k.json"


@cache
def tokenizer(name):
    return Tokenizer.from_file(tokenizer_path(name))


@cache
def encoder(name):
    return Encoder(tokenizer(name).to_str())


@cache
def plain_ids(text, name=TOKENIZER_FILE):
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


def pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("name", [TOKENIZER_FILE, BYTE_BPE_TOKENIZER])
@settings(deadline=None, database=None)
@given(
    st.lists(
        st.one_of(st.text(), st.text(" \t\n\x0b\x1c\x85\xa0'sSΣİé가1.")), min_size=1
    )
)
def test_encoder_matches_reference_tokenizer(name, texts):
    ids, offsets = encoder(name).encode(pa.array(texts), 7)
    assert encoder(name).is_wordwise == (name == TOKENIZER_FILE)
    assert [tokens.tolist() for tokens in np.split(ids, offsets[1:-1])] == [
        [*plain_ids(text, name), 7] for text in texts
    ]


def test_encoder_matches_reference_on_latin1_character_pairs():
    pairs = [
        chr(first) + chr(second)
        for first in range(33, 256)
        for second in (*range(33, 256), 0x30C)
    ]
    text = (
        " ".join(f"{pair} {pair}. {pair}," for pair in pairs)
        + " <|ENDOFTEXT|> End... it's, IT'S."
    )
    assert encoder(TOKENIZER_FILE).encode(pa.array([text]), 0)[0].tolist() == [
        *plain_ids(text),
        0,
    ]


def test_word_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "_MOST_REMEMBERED_BYTES", 2000)
    for text in map(prose, range(10)):
        assert encoder(TOKENIZER_FILE).encode(pa.array([text]), 0)[0].tolist() == [
            *plain_ids(text),
            0,
        ]


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 30), st.integers(0, 6), max_size=4),
    st.integers(0, 70),
)
def test_subset_sum_is_optimal(length_counts, capacity):
    selected = solve_subset_sum(length_counts, capacity)
    sums = (
        sum(map(int.__mul__, length_counts, counts))
        for counts in product(*(range(n + 1) for n in length_counts.values()))
    )
    assert selected <= Counter(length_counts) and sum(selected.elements()) == max(
        total for total in sums if total <= capacity
    )


def test_planner_beats_best_fit_decreasing_and_scales_to_billions_of_pieces():
    # Best-fit decreasing would pack the two length-5 pieces together and need three sequences.
    assert list(plan_patterns({5: 2, 3: 4}, 11)) == [
        PackingPattern(Counter([5, 3, 3]), sequences=2)
    ]
    rng = random.Random(0)
    length_counts = {
        length: rng.randrange(10**10 // length) for length in range(1, 513)
    }
    patterns = list(plan_patterns(length_counts, 512))
    packed_counts = Counter()
    for pattern in patterns:
        assert sum(pattern.pieces.elements()) <= 512
        packed_counts.update(
            {
                length: count * pattern.sequences
                for length, count in pattern.pieces.items()
            }
        )
    assert packed_counts == length_counts and len(patterns) < 5000


def test_packs_sample_corpus_with_minimal_unused_capacity(spark, sample_dir):
    rows = packed_pieces(spark, sample_dir).collect()
    sequences = defaultdict(list)
    assert sorted(
        (row.doc_id, row.piece, row.start, row.length, row.ids_crc32) for row in rows
    ) == [
        (doc_id, start // 2048, start, len(piece), crc32(pack_token_ids(piece)))
        for doc_id, text in sorted(load_sample_texts(sample_dir).items())
        for start in range(0, len(plain_ids(text)) + 1, 2048)
        for piece in [[*plain_ids(text), 0][start : start + 2048]]
    ]
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sum(sequences[row.sequence_id]) <= 2048 - row.length
        sequences[row.sequence_id].append(row.length)
    assert len(sequences) <= 1.005 * sum(row.length for row in rows) / 2048 + 1


def test_packing_preserves_all_tokens_regardless_of_partitioning(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 15,
        "a " * 16,
        *["the same"] * 100,
        *(prose(seed, seed) for seed in range(30)),
    ]
    pieces_df = tokenize_and_split(
        documents(spark, texts), tokenizer_path(TOKENIZER_FILE), 0, capacity=16
    )
    packed_df = pack_pieces(pieces_df, 16)
    sequences = collect_by_id(assemble_sequences(packed_df), "sequence_id")
    reconstructed = defaultdict(bytes)
    for row in sorted(packed_df.collect()):
        reconstructed[row.doc_id] += sequences[row.sequence_id].ids[
            4 * row.offset : 4 * (row.offset + row.length)
        ]
    assert reconstructed == {
        doc_id: pack_token_ids([*plain_ids(text), 0])
        for doc_id, text in enumerate(texts)
    }
    with session_settings(spark, {SLICE_ROWS_SETTING: 20}):
        assert sorted(pack_pieces(pieces_df.repartition(3), 16).collect()) == sorted(
            packed_df.collect()
        )


def test_rejects_oversized_and_null_length_pieces(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            table(
                spark,
                [(1, 0, 17), (2, 0, None), (3, 0, 16)],
                "doc_id long, piece int, length long",
            ),
            16,
        )


def test_sample_corpus_round_trips_through_token_files(spark, sample_dir):
    expected = {
        doc_id: [*plain_ids(text), 1]
        for doc_id, text in sorted(load_sample_texts(sample_dir).items())
    }
    starts = accumulate(map(len, expected.values()), initial=0)
    assert sorted(map(tuple, stored_tokens(spark, sample_dir).collect())) == [
        (doc_id, start, len(token_ids), crc32(pack_token_ids(token_ids)))
        for (doc_id, token_ids), start in zip(expected.items(), starts, strict=False)
    ]


@pytest.mark.parametrize(
    ("name", "end_id", "token_type"),
    [(TOKENIZER_FILE, 1, "<u2"), (BYTE_BPE_TOKENIZER, 70_000, "<u4")],
)
def test_numpy_reads_token_files_in_doc_id_order(
    spark, tmp_path, name, end_id, token_type
):
    doc_ids = random.Random(0).sample(range(-(2**60), 2**60), 60)
    texts = dict(zip(doc_ids, [*EDGE_CASE_TEXTS, *map(prose, range(51))], strict=True))
    expected = {
        doc_id: [*plain_ids(texts[doc_id], name), end_id] for doc_id in sorted(texts)
    }
    output_dir = tmp_path / "token files"
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(
            documents(spark, texts), str(output_dir), tokenizer_path(name), end_id
        )
    # Simulate the partial file that a task leaves behind when its executor is lost.
    Path(output_dir, "000003-abandoned.tokens").write_bytes(b"half written")

    shards = spark.read.parquet(str(output_dir / "manifest")).orderBy("base").collect()
    all_tokens = np.concatenate(
        [
            np.memmap(output_dir / f"{shard.name}.tokens", token_type, "r")
            for shard in shards
        ]
    )
    assert len(shards) > 1 and all_tokens.tolist() == [
        token for ids in expected.values() for token in ids
    ]
    for doc_id, row in collect_by_id(read_token_files(spark, str(output_dir))).items():
        assert (
            row.ids
            == pack_token_ids(expected[doc_id])
            == pack_token_ids(all_tokens[row.start : row.start + row.n_tokens])
        )
    last_shard = TokenShard(str(output_dir), shards[-1].name, shards[-1].token_bytes)
    assert (
        last_shard.document(len(last_shard.doc_ids) - 1).tolist()
        == expected[max(texts)]
    )
    with pytest.raises(FileExistsError):
        write_token_files(
            documents(spark, texts), str(output_dir), tokenizer_path(name), end_id
        )
