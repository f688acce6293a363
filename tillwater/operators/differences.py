"""Row-level diffs between large, mostly identical tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    conv,
    lit,
    sha2,
    struct,
    substring,
    to_json,
    xxhash64,
)

from tillwater.operators.joins import prefilter_history
from tillwater.sources.scratch import Materializer

_JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


def surplus_rows(
    new_df: DataFrame,
    old_df: DataFrame,
    materializer: Materializer,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``new_df.exceptAll(old_df)`` for inputs that are cheap to scan twice.

    Rows common to both sides are eliminated by digest. Only the rest, plus a few false positives, are shuffled in full.
    For inputs partitioned by ``partition_by``, only partitions with added rows are scanned twice.
    One hash per such partition is collected to the driver.
    """
    # Align the schemas: digests are comparable only when column names and types match.
    new_df, old_df = (
        new_df.limit(0).union(old_df.limit(0)).union(df) for df in (new_df, old_df)
    )
    aliases = [f"c{index}" for index in range(len(new_df.columns))]
    partition_aliases = [
        alias
        for alias, column in zip(aliases, new_df.columns, strict=True)
        if column in partition_by
    ]
    hashes = {
        "hash": F.hash(*aliases),
        "partition": F.hash(*partition_aliases) if partition_aliases else lit(0),
    }
    hashed_dfs = [df.toDF(*aliases).withColumns(hashes) for df in (new_df, old_df)]
    digest = _row_digest(hashed_dfs[0].drop(*hashes)).alias("digest")
    # Use the digest's first 128 bits. As grouping keys, two longs take less memory than the equivalent binary value.
    digest_keys = [
        conv(substring("digest", start, 16), 16, -10).cast("long").alias(f"d{start}")
        for start in (1, 17)
    ]
    left_df, right_df = (
        df.select(*hashes, digest).select(*hashes, *digest_keys) for df in hashed_dfs
    )
    signed_df = left_df.withColumn("sign", lit(1)).union(
        right_df.withColumn("sign", lit(-1))
    )
    added_df = (
        signed_df.groupBy(*left_df.columns)
        .agg(F.sum("sign").alias("gain"))
        .filter("gain > 0")
    )
    added_hashes_df = materializer(added_df.select(*hashes))
    if partition_aliases:
        changed_partitions = [
            partition
            for (partition,) in added_hashes_df.select("partition").distinct().collect()
        ]
        hashed_dfs = [
            df.filter(col("partition").isin(changed_partitions)) for df in hashed_dfs
        ]
    left_df, right_df = (
        prefilter_history(df, added_hashes_df, ["hash"]).drop(*hashes)
        for df in hashed_dfs
    )
    return left_df.exceptAll(right_df).toDF(*new_df.columns)


def _row_digest(df: DataFrame) -> Column:
    """Return each row's SHA-256 hex digest.

    JSON distinguishes nulls and field boundaries; the extra xxhash64 distinguishes bytes that are not valid text.
    """
    row_json = to_json(
        struct(*df.columns, xxhash64(*df.columns).alias("bytes")),
        _JSON_TIMESTAMP_OPTIONS,
    )
    return sha2(row_json, 256)
