"""Test SimHash fingerprints against a reference implementation, and clusters against an all-pairs comparison."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size, xxhash64
from xxhash import xxh64_intdigest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    load_sample_texts,
    table,
    write_tables,
)
from tillwater.llm.queries import near_duplicates
from tillwater.llm.simhash import (
    PART_SIZE,
    build_candidate_tiles,
    drop_near_duplicates,
    cluster_fingerprints,
)

# Fingerprints that differ only in these bits share a bucket at the default radius.
HOT_BUCKET_BITS = [bit for bit in range(64) if bit % 4 < 2]


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_clusters(fingerprints, radius):
    clusters = {}
    for root in sorted(fingerprints):
        stack = [] if root in clusters else [root]
        while stack:
            clusters[current := stack.pop()] = root
            neighbours = [
                key
                for key in fingerprints.keys() - clusters
                if (fingerprints[key] ^ fingerprints[current]).bit_count() <= radius
            ]
            clusters |= dict.fromkeys(neighbours, root)
            stack += neighbours
    return clusters


def test_matches_reference_on_sample_edge_case_and_long_texts(
    spark, sample_dir, tmp_path
):
    texts = load_sample_texts(sample_dir) | dict(
        enumerate([*EDGE_CASE_TEXTS, prose(1, 70_000), "a b " * 70_000], -20)
    )
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    actual = collect_by_id(
        near_duplicates(
            spark, write_tables(tmp_path, documents=documents(spark, texts))
        )
    )
    assert {
        doc_id: (row.fingerprint, row.component_id) for doc_id, row in actual.items()
    } == {
        doc_id: (f"{fingerprints[doc_id]:016x}", cluster_id)
        for doc_id, cluster_id in reference_clusters(fingerprints, 2).items()
    }


@pytest.mark.parametrize(
    ("radius", "part_size"), [(0, 2048), (1, 2048), (2, 2048), (2, 16), (5, 100)]
)
def test_dense_and_chained_clusters_match_reference(spark, radius, part_size):
    rng, values = random.Random(radius), []
    for centre in [0, 2**64 - 1, rng.getrandbits(64)]:
        values += [
            centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(9)))
            for _ in range(300)
        ]
    for _ in range(200):
        values.append(
            values[-1]
            ^ sum(
                1 << bit for bit in rng.sample(range(64), radius + (rng.random() < 0.1))
            )
        )
    fingerprints = dict(
        zip(rng.sample(range(-5000, 5000), len(values)), values, strict=True)
    )
    signed_rows = [
        (doc_id, (value + 2**63) % 2**64 - 2**63)
        for doc_id, value in fingerprints.items()
    ]
    actual = collect_by_id(
        cluster_fingerprints(
            table(spark, signed_rows, "doc_id long, fingerprint long"),
            radius,
            part_size,
        )
    )
    assert {
        doc_id: row.component_id for doc_id, row in actual.items()
    } == reference_clusters(fingerprints, radius)


def test_splitting_hot_bucket_by_remaining_bits_preserves_clusters(spark):
    rng, values = random.Random(0), [0]
    for _ in range(2500):
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample(HOT_BUCKET_BITS, rng.randint(2, 3)))
        )
    fingerprints = dict(enumerate(values))
    actual = collect_by_id(
        cluster_fingerprints(
            table(spark, list(fingerprints.items()), "doc_id long, fingerprint long"),
            part_size=16,
        )
    )
    assert {
        doc_id: row.component_id for doc_id, row in actual.items()
    } == reference_clusters(fingerprints, 2)


def test_hot_bucket_scales_linearly(spark):
    # Tiling this bucket directly would by itself replicate each fingerprint 22 times.
    count = 22 * PART_SIZE
    skewed_fingerprint = xxhash64("id").bitwiseAND(
        sum(1 << bit for bit in HOT_BUCKET_BITS)
    )
    nodes = (
        spark.range(count)
        .groupBy(skewed_fingerprint.alias("fingerprint"))
        .agg(F.min("id").alias("node"))
    )
    total_members, max_tile_size = (
        build_candidate_tiles(nodes)
        .agg(F.sum(size("members")), F.max(size("members")))
        .first()
    )
    assert total_members <= 20 * count and max_tile_size <= 2 * PART_SIZE


def test_drop_near_duplicates_keeps_lowest_doc_id_per_cluster(spark):
    long_text = prose(1, 5000)
    docs = documents(
        spark,
        {
            7: long_text,
            3: f"{long_text} postscript",
            9: long_text.upper(),
            5: prose(2),
            8: None,
            6: "",
        },
    )
    assert sorted(collect_by_id(drop_near_duplicates(docs))) == [3, 5, 6]
