"""Joins and window aggregations that stay balanced on skewed keys.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, and it
never splits a window. Hot keys are therefore detected by sampling and salted into buckets that are
shuffled as separate keys. The sample affects only partition balance, never the results.
"""

from collections import defaultdict
from collections.abc import Sequence
from math import ceil, log2

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SAMPLE_FRACTION = 0.01
SALT_BUCKETS_PER_PARTITION = 4
MIN_ROWS_PER_LANE = 5_000
BROADCAST_ROWS = 100_000
MAX_BROADCAST_BYTES = 16 * 1024 * 1024


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def sample_table_files(df: DataFrame) -> DataFrame:
    """Sample a stored table for hot key detection, reading as few files as possible.

    Each file must be representative of the table. This holds when the table was written directly after
    ``distinct``, which hash-partitions rows on all columns.
    """
    file_names = sorted(path.rpartition("/")[2] for path in df.inputFiles())
    sampled_files = file_names[:: round(1 / SAMPLE_FRACTION)]
    subset_df = df.filter(F.col("_metadata.file_name").isin(sampled_files))
    return subset_df.sample(
        SAMPLE_FRACTION * len(file_names) / len(sampled_files), seed=1
    )


def _estimate_salt_buckets(
    df: DataFrame, keys: Sequence[str], sample: DataFrame | None = None
) -> Column | None:
    """Return an expression for the number of salt buckets a row's key needs, or None if no key is hot.

    A bucket holds a fixed fraction of an average partition, so the number of hot keys is bounded by the
    partition count, regardless of the row count.
    """
    key_hash = F.xxhash64(*keys)
    max_hot_keys = SALT_BUCKETS_PER_PARTITION * get_shuffle_partitions(df)
    if sample is None:
        sample = df.sample(SAMPLE_FRACTION, seed=1)
    key_counts_df = sample.select(key_hash.alias("key")).rollup("key").count()
    min_bucket_size = MIN_ROWS_PER_LANE * SAMPLE_FRACTION
    top_counts = dict(
        key_counts_df.filter(F.col("count") > min_bucket_size)
        .orderBy(F.desc("count"), "key")
        .take(max_hot_keys + 1)
    )
    # The rollup reports the total sample size under the null key.
    bucket_size = max(top_counts.pop(None, 0) / max_hot_keys, min_bucket_size)

    hot_keys = defaultdict(list)
    for key, count in top_counts.items():
        if count > bucket_size:
            hot_keys[2 ** ceil(log2(count / bucket_size))].append(key)
    if not hot_keys:
        return None
    return F.coalesce(
        *[
            F.when(key_hash.isin(hashes), num_buckets)
            for num_buckets, hashes in hot_keys.items()
        ],
        F.lit(1),
    )


def _with_salt(df: DataFrame, num_buckets: Column) -> DataFrame:
    """Add the salt column ``_lane``, derived from each row's partition ID.

    Unlike a hash, this spreads identical rows across buckets. Unlike a random salt, it is stable
    across task retries.
    """
    return df.withColumn("_lane", F.spark_partition_id() % num_buckets)


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    sample: DataFrame | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Add the named group-level aggregates to each row in one shuffle. Null is treated like any other key.

    Regular groups use a window. Hot groups are partially aggregated in each task, and the small
    result is broadcast. The key columns are sampled eagerly unless a ``sample`` is given.
    """

    def with_window_aggregates(input_df: DataFrame, *partition_cols: str) -> DataFrame:
        window = Window.partitionBy(*partition_cols)
        return input_df.withColumns(
            {name: aggregate.over(window) for name, aggregate in aggregates.items()}
        )

    num_buckets = _estimate_salt_buckets(df, keys, sample)
    if num_buckets is None:
        return with_window_aggregates(df, *keys)
    hot_groups_df = (
        df.filter(num_buckets > 1)
        .groupBy(F.struct(*keys).alias("_hot_key"))
        .agg(
            F.struct(
                *[aggregate.alias(name) for name, aggregate in aggregates.items()]
            ).alias("_hot")
        )
    )
    return (
        with_window_aggregates(_with_salt(df, num_buckets), *keys, "_lane")
        .join(F.broadcast(hot_groups_df), F.struct(*keys) == F.col("_hot_key"), "left")
        .withColumns(
            {
                name: F.expr(f"if(_hot IS NULL, {name}, _hot.{name})")
                for name in aggregates
            }
        )
        .drop("_lane", "_hot_key", "_hot")
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    row_count: int | None = None,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table of any size with few rows per key.

    Lookup rows for a hot key are replicated to each of its salt buckets. ``how`` must be inner, left,
    left_semi or left_anti. The join keys of ``df`` are sampled eagerly unless a ``sample`` is
    given or ``row_count`` is too small for any key to be hot.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a {how} join would repeat the lookup's unmatched rows in every lane"
        )
    if any(dict(df.dtypes)[name] != dict(lookup_df.dtypes)[name] for name in on):
        raise TypeError(
            "the keys must have the same types on both sides, or their hashes would differ"
        )
    num_buckets = (
        None
        if row_count is not None and row_count <= MIN_ROWS_PER_LANE
        else _estimate_salt_buckets(df, on, sample)
    )
    if num_buckets is None:
        return df.join(lookup_df, list(on), how)
    replicated_df = lookup_df.withColumn(
        "_lane", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return (
        _with_salt(df, num_buckets)
        .join(replicated_df, [*on, "_lane"], how)
        .drop("_lane")
    )


def broadcast_if_small(df: DataFrame) -> DataFrame | None:
    """Return ``df`` materialized with a broadcast hint, or None if it exceeds the row or byte limit."""
    arrow_table = df.limit(BROADCAST_ROWS + 1).toArrow()
    if (
        arrow_table.num_rows > BROADCAST_ROWS
        or arrow_table.nbytes > MAX_BROADCAST_BYTES
    ):
        return None
    return F.broadcast(df.sparkSession.createDataFrame(arrow_table, df.schema))


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join to a lookup table, using a broadcast join if it is small and a salted join otherwise."""
    broadcast_df = broadcast_if_small(lookup_df)
    return (
        salted_join(df, lookup_df, on, how)
        if broadcast_df is None
        else df.join(broadcast_df, list(on), how)
    )
