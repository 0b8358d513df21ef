"""Skew-aware joins to lookup tables whose size is not known in advance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from glasshouse.scratch import materialize

# Keys with more rows than ROWS_PER_SALT are salted across tasks. MAX_SALTS exceeds any cluster's parallelism.
ROWS_PER_SALT = 10_000
MAX_SALTS = 20_000

# Caps the broadcast list of hot keys. Any key past the cap holds under 1/10,000 of the rows and needs no salting.
MAX_HOT_KEYS = 10_000

_SLOT_BYTES = 8


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a stored table is the size of its files."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def can_broadcast(df: DataFrame) -> bool:
    """Whether the rows, unpacked, stay within the session's `spark.sql.autoBroadcastJoinThreshold`.

    Repetitive rows take a hundred times more room than their files, so those that seem small are measured.
    """
    if not _is_estimated_broadcastable(df):
        return False
    [size_bytes] = (
        df.coalesce(1)
        .agg(F.sum(_estimate_value_bytes(F.struct("*"), df.schema)))
        .first()
    )
    return (size_bytes or 0) <= _get_broadcast_threshold(df)


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    spread_by: Sequence[str],
    stored: bool = False,
    fits: bool = False,
    counted_in: str | None = None,
    keyed_like: DataFrame | None = None,
) -> DataFrame:
    """Join `df`, whose keys may be heavily skewed, to a lookup table with few rows per key.

    A small lookup is broadcast, so `df` is not shuffled. Spark greatly overestimates the size of
    aggregates, so a lookup estimated to be large is materialized first, unless it is already `stored`.
    Its size is then measured, unless `fits` indicates that it has already passed `can_broadcast`.
    If the lookup really is large and `df` is small, the lookup is prefiltered with a semi join.
    Otherwise a shuffle join is used, with hot keys salted by the `spread_by` columns. Finding hot keys
    scans `df`, unless `counted_in` names a lookup column with the row count per key, or `keyed_like`
    is a cheaper table with the same key distribution. `how` is inner, left, left_semi or left_anti.
    """
    keys = list(keys)
    if not (stored or fits or _is_estimated_broadcastable(lookup_df)):
        lookup_df = materialize(lookup_df)
    if fits or can_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), keys, how)
    if can_broadcast(df):
        filtered_lookup = lookup_df.join(
            F.broadcast(df.select(keys).distinct()), keys, "left_semi"
        )
        return df.join(filtered_lookup.hint("merge"), keys, how)
    key_counts = (
        lookup_df.select(*keys, counted_in)
        if counted_in
        else (keyed_like or df).groupBy(*keys).count()
    )
    hot_keys = _find_hot_keys(key_counts)
    left, right = _salt_join_inputs(
        df,
        lookup_df,
        keys,
        spread_by,
        hot_keys if counted_in else materialize(hot_keys),
    )
    # Force a sort-merge join; otherwise Spark would broadcast a side based on its file size.
    return left.join(right.hint("merge"), [*keys, "_salt"], how).drop("_salt")


def join_many_to_many(
    df: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    spread_by: Sequence[str],
) -> DataFrame:
    """Perform an inner or left join where keys may be skewed on both sides.

    Keys are salted according to their output row count. Spark sizes tasks by their input, so an
    explicit repartition prevents it from coalescing the salted partitions.
    """
    keys = list(keys)
    other_counts = other_df.groupBy(*keys).agg(F.count("*").alias("_partners"))
    key_counts = (
        df.groupBy(*keys)
        .agg(F.count("*").alias("_rows"))
        .join(other_counts.hint("merge"), keys, "left")
    )
    output_count = F.col("_rows") * F.least(
        F.coalesce("_partners", F.lit(1)), F.lit(ROWS_PER_SALT)
    )
    left, right = _salt_join_inputs(
        df,
        other_df,
        keys,
        spread_by,
        _find_hot_keys(key_counts.select(*keys, output_count)),
    )
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        left.repartition(num_partitions, *keys, "_salt")
        .join(right.hint("merge"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def _find_hot_keys(key_counts: DataFrame) -> DataFrame:
    """Return the number of salts for each hot key. `key_counts` holds the key columns followed by a row count."""
    keys = key_counts.columns[:-1]
    num_salts = F.least(F.ceil(F.col("_size") / ROWS_PER_SALT), F.lit(MAX_SALTS))
    return (
        key_counts.toDF(*keys, "_size")
        .filter(F.col("_size") > ROWS_PER_SALT)
        .orderBy(F.desc("_size"), *keys)
        .limit(MAX_HOT_KEYS)
        .select(F.struct(*keys).alias("_hot_key"), num_salts.alias("_salts"))
    )


def _salt_join_inputs(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    spread_by: Sequence[str],
    hot_keys: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Assign each row of `df` a `_salt`, and replicate each lookup row for every salt of its key."""

    def with_salt_count(side_df: DataFrame) -> DataFrame:
        # Wrapping the keys in a struct makes the join null-safe, so skewed null keys are salted too.
        return side_df.withColumn("_hot_key", F.struct(*keys)).join(
            F.broadcast(hot_keys), "_hot_key", "left"
        )

    num_salts = F.coalesce("_salts", F.lit(1))
    return (
        with_salt_count(df)
        .withColumn("_salt", F.pmod(F.xxhash64(*spread_by), num_salts))
        .drop("_hot_key", "_salts"),
        with_salt_count(lookup_df)
        .withColumn("_salt", F.explode(F.sequence(F.lit(0), num_salts - 1)))
        .drop("_hot_key", "_salts"),
    )


def _get_broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _is_estimated_broadcastable(df: DataFrame) -> bool:
    return estimate_size_bytes(df) <= _get_broadcast_threshold(df)


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the in-memory size of a value in bytes."""
    slot_bytes = F.lit(_SLOT_BYTES).cast("long")
    match data_type:
        case StringType() | BinaryType():
            payload_bytes = F.octet_length(value)
        case StructType():
            payload_bytes = sum(
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            )
        case ArrayType():
            payload_bytes = F.aggregate(
                value,
                slot_bytes,
                lambda acc, x: acc + _estimate_value_bytes(x, data_type.elementType),
            )
        case MapType():
            keys_type = ArrayType(data_type.keyType)
            values_type = ArrayType(data_type.valueType)
            payload_bytes = _estimate_value_bytes(
                F.map_keys(value), keys_type
            ) + _estimate_value_bytes(F.map_values(value), values_type)
        case _:
            return slot_bytes
    return F.coalesce(slot_bytes + payload_bytes, slot_bytes)
