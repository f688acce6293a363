"""Join helpers that handle skewed keys and avoid shuffling a large history table for a single batch."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

# Maximum number of rows broadcast to filter a scan. Each row holds one or two 64-bit integers.
MAX_BROADCAST_KEYS = 5_000_000


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` on ``keys`` using null-safe equality. ``how`` is left, inner, semi or anti.

    ``df`` may be arbitrarily skewed. Spark broadcasts ``lookup_df`` if it is small enough, and otherwise
    splits the hot key's shuffle partition across several tasks. That skew join optimization requires both
    sides to come directly from a shuffle, which an aggregate joined on its grouping keys does not.
    Null-safe keys hash differently from plain keys, so here both sides always get a new shuffle.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    joined_df = df.join(
        lookup_df.withColumnsRenamed(key_aliases),
        reduce(operator.and_, join_conditions),
        how,
    )
    return joined_df.drop(*key_aliases.values())


def prefilter_history(
    history_df: DataFrame,
    batch_df: DataFrame,
    keys: Sequence[str],
    most_rows: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Drop the rows of ``history_df`` that cannot match a cached ``batch_df``, ahead of an exact join.

    The history is filtered during the scan by a bitmap of the batch's keys (a single-hash Bloom filter),
    broadcast as at most ``most_rows`` 64-bit words. The false positive rate grows with the number of
    distinct keys: with the default, 2% at five million keys and 27% at a hundred million.
    """

    def hash_to_word_and_mask(*columns: Column | str) -> tuple[Column, Column]:
        key_hash = xxhash64(*columns)
        bit_index = shiftrightunsigned(key_hash, 58).cast("int")
        return pmod(key_hash, most_rows), call_function(
            "shiftleft", lit(1).cast("long"), bit_index
        )

    word, mask = hash_to_word_and_mask(
        *[col(key).try_cast(history_df.schema[key].dataType) for key in keys]
    )
    bitmap_df = batch_df.groupBy(word.alias("_word")).agg(bit_or(mask).alias("_bits"))
    word, mask = hash_to_word_and_mask(*keys)
    return history_df.join(
        broadcast(bitmap_df),
        (word == col("_word")) & (mask.bitwiseAND(col("_bits")) != 0),
        "semi",
    )


def matching(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose keys occur in ``keys_df``. Null keys never match, here or in the functions below.

    If the distinct keys are small enough for Spark to broadcast, ``df`` is scanned but not shuffled.
    Otherwise both sides are shuffled with one row per key, so neither can be skewed.
    """
    return df.join(keys_df.select(*keys).distinct(), list(keys), "semi").select(
        *df.columns
    )


def find_existing_keys(
    df: DataFrame, history_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the distinct keys of ``df`` found in ``history_df``, which may be much larger and have duplicate keys."""
    return matching(history_df.select(*keys).distinct(), df, keys)


def filter_new_rows(
    df: DataFrame, history_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` whose keys are not in ``history_df``. ``df`` must have one row per key."""
    return df.join(find_existing_keys(df, history_df, keys), list(keys), "anti").select(
        *df.columns
    )
