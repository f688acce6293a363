"""Homomorphic multiset fingerprints of a text's paragraphs, using only built-in Spark functions.

Each paragraph (non-empty line) is hashed to a vector of 64 lanes. A fingerprint is the sum of these
vectors modulo 2^32, encoded as 512 hex digits (following Bellare and Micciancio, 1997). It ignores
paragraph order but not multiplicity, and can be updated incrementally for inserted or deleted
paragraphs without reading the rest of the text.

Each lane is one byte of the paragraph's SHA-512, centred on zero. Because the values are small, the sum
is also a random projection of the paragraph counts, which ``tanimoto_similarity`` uses to estimate overlap.
The probability of an accidental collision is negligible, but the hash is not cryptographically secure.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_repeat,
    coalesce,
    col,
    collect_list,
    conv,
    flatten,
    greatest,
    lit,
    lower,
    lpad,
    pmod,
    posexplode,
    sequence,
    sha2,
    shiftright,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from tillwater.llm.expressions import once

LANES = 64
MODULUS = 2**32
_HEX_DIGITS_PER_LANE = 8


def fingerprint(text: Column) -> Column:
    """Compute the fingerprint of a text. Null, empty and newline-only texts hash to all zeros."""
    paragraphs = F.filter(split(coalesce(text, lit("")), "\n"), lambda line: line != "")
    zeros = array_repeat(lit(0).cast("long"), LANES)
    return _encode_lanes(
        aggregate(
            paragraphs,
            zeros,
            lambda acc, paragraph: _add_vectors(acc, _hash_to_vector(paragraph)),
        )
    )


def with_fingerprints(docs: DataFrame) -> DataFrame:
    """Add or replace the ``fingerprint`` column, computed from ``text``. Rows are not deduplicated."""
    return docs.withColumn("fingerprint", fingerprint(col("text")))


def add_paragraphs(base_hash: Column, paragraphs: Column) -> Column:
    """Update the fingerprint ``base_hash`` for the text ``paragraphs`` being inserted at any position."""
    return _encode_lanes(
        _add_vectors(_decode_lanes(base_hash), _decode_lanes(fingerprint(paragraphs)))
    )


def remove_paragraphs(base_hash: Column, paragraphs: Column) -> Column:
    """Update the fingerprint ``base_hash`` for the text ``paragraphs`` being removed."""
    return _encode_lanes(
        zip_with(
            _decode_lanes(base_hash),
            _decode_lanes(fingerprint(paragraphs)),
            lambda x, y: x - y,
        )
    )


def aggregate_fingerprints(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the combined ``fingerprint`` of each group, for comparing whole sources or copies of a corpus."""
    lanes = df.select(
        struct(*keys).alias("key"),
        posexplode(_decode_lanes(col("fingerprint"))).alias("lane", "value"),
    )
    total = (F.sum(col("value").cast("decimal(20)")) % MODULUS).cast("long")
    lane_sums = lanes.groupBy("key", "lane").agg(total.alias("value"))
    sorted_lanes = sort_array(collect_list(struct("lane", "value")))["value"]
    return (
        lane_sums.groupBy("key")
        .agg(_encode_lanes(sorted_lanes).alias("fingerprint"))
        .select("key.*", "fingerprint")
    )


def tanimoto_similarity(left: Column, right: Column) -> Column:
    """Return the Tanimoto coefficient of two fingerprints, in [0, 1]. Only equal fingerprints score 1.

    This estimates the fraction of all paragraphs that appear in both texts, with a standard error below 0.08.
    """

    def compute_tanimoto(pair: Column) -> Column:
        intersection = _dot_product(pair["one"], pair["other"])
        union = (
            _dot_product(pair["one"], pair["one"])
            + _dot_product(pair["other"], pair["other"])
            - intersection
        )
        return greatest(intersection / union, lit(0.0))

    pair = struct(_decode_lanes(left).alias("one"), _decode_lanes(right).alias("other"))
    return when(left == right, 1.0).when(left != right, once(pair, compute_tanimoto))


def _hash_to_vector(paragraph: Column) -> Column:
    """Map each byte of the paragraph's SHA-512 to an odd integer in [-255, 255]."""

    def to_centred_bytes(word: Column) -> Column:
        return array(
            *(
                shiftright(word, shift).bitwiseAND(255) * 2 - 255
                for shift in (24, 16, 8, 0)
            )
        )

    return flatten(
        transform(_words(sha2(paragraph, 512), LANES // 4), to_centred_bytes)
    )


def _decode_lanes(encoded: Column) -> Column:
    """Decode a hex fingerprint into signed 32-bit lanes."""
    return transform(
        _words(encoded, LANES),
        lambda word: (word + MODULUS // 2) % MODULUS - MODULUS // 2,
    )


def _words(hex_string: Column, num_words: int) -> Column:
    """Parse a hex string into ``num_words`` unsigned 32-bit integers."""

    def parse_words(data: Column) -> Column:
        positions = sequence(
            lit(1), lit(num_words * _HEX_DIGITS_PER_LANE), lit(_HEX_DIGITS_PER_LANE)
        )
        chunks = transform(
            positions,
            lambda pos: substring(data, pos, _HEX_DIGITS_PER_LANE).cast("string"),
        )
        return transform(chunks, lambda chunk: conv(chunk, 16, 10).cast("long"))

    # Cast to binary: substring indexes bytes directly, but rescans a string from the start on every call.
    return once(hex_string.cast("binary"), parse_words)


def _encode_lanes(lanes: Column) -> Column:
    hex_lanes = transform(
        lanes, lambda lane: lpad(F.hex(pmod(lane, MODULUS)), _HEX_DIGITS_PER_LANE, "0")
    )
    return lower(array_join(hex_lanes, ""))


def _add_vectors(left: Column, right: Column) -> Column:
    return zip_with(left, right, lambda x, y: x + y)


def _dot_product(left: Column, right: Column) -> Column:
    products = zip_with(left, right, lambda x, y: x.cast("double") * y)
    return aggregate(products, lit(0.0), lambda acc, product: acc + product)
