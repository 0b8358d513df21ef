"""Unsupervised record linkage: learn which fields must agree for two records to match (Fellegi and Sunter, 1969).

The model needs the number of record pairs for each agreement pattern, encoded as a bitmask over the
fields. Pairs are never materialized: a group of n records with equal values in some fields contains
n(n-1)/2 pairs, and inclusion-exclusion converts these totals into exact per-pattern counts.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glasshouse.operators.lookup import join_lookup
from glasshouse.scratch import materialize

_EM_ITERATIONS = 200


def build_pattern_keys(
    records: DataFrame, fields: Sequence[str], patterns: Sequence[int]
) -> DataFrame:
    """Return one row per record and pattern whose fields are all non-null, with a `key` built from those fields."""
    non_null_mask = sum(
        F.isnotnull(field).cast("int") * 2**bit for bit, field in enumerate(fields)
    )
    pattern = F.col("pattern")
    key_values = (
        F.when(pattern.bitwiseAND(2**bit) > 0, F.col(field)).alias(field)
        for bit, field in enumerate(fields)
    )
    return (
        records.withColumn(
            "pattern", F.explode(F.lit(list(patterns)).cast("array<int>"))
        )
        .filter(pattern.bitwiseAND(non_null_mask) == pattern)
        .withColumn("key", F.struct("pattern", *key_values))
    )


def count_pairs_per_pattern(records: DataFrame, fields: Sequence[str]) -> np.ndarray:
    """Count the record pairs that agree on exactly the fields of each pattern. Nulls never agree."""
    patterns = np.arange(2 ** len(fields))
    group_size = F.col("count").cast("decimal(18,0)")
    inclusive_counts = dict(
        build_pattern_keys(
            _hash_shared_values(records, fields), fields, patterns[1:].tolist()
        )
        .groupBy("pattern", F.xxhash64("key"))
        .count()
        .groupBy("pattern")
        .agg(F.sum(group_size * (group_size - 1)))
        .collect()
    )
    record_count = records.count()
    inclusive_counts[0] = record_count * (record_count - 1)
    pair_counts = np.array(
        [int(inclusive_counts.get(pattern, 0)) // 2 for pattern in patterns],
        dtype=object,
    )
    for bit in range(len(fields)):
        patterns_without_bit = patterns[patterns & 2**bit == 0]
        pair_counts[patterns_without_bit] -= pair_counts[patterns_without_bit + 2**bit]
    return pair_counts.astype(float).clip(min=0)


def _hash_shared_values(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Hash values shared by multiple records. Unique values never agree, and dropping one halves a record's patterns."""
    hashes = F.array(
        *(
            F.when(F.isnotnull(field), F.xxhash64(F.lit(field), field))
            for field in fields
        )
    )
    records_with_id = records.withColumn("record", F.monotonically_increasing_id())
    values = records_with_id.select(
        "record", F.posexplode(hashes).alias("field", "value")
    )
    values = materialize(values.filter(F.isnotnull("value")))
    counts = materialize(values.groupBy("value").count().filter(F.col("count") > 1))
    shared_values = join_lookup(
        values,
        counts,
        ["value"],
        "left_semi",
        spread_by=["record"],
        stored=True,
        counted_in="count",
    )
    pivot_columns = (
        F.max(F.when(F.col("field") == index, F.col("value")))
        for index in range(len(fields))
    )
    return shared_values.groupBy("record").agg(*pivot_columns).toDF("record", *fields)


def estimate_match_probabilities(pair_counts: np.ndarray) -> np.ndarray:
    """Estimate the match probability of each agreement pattern using expectation-maximisation."""
    field_count = len(pair_counts).bit_length() - 1
    agreement_matrix = (
        np.arange(len(pair_counts))[:, None] >> np.arange(field_count)
    ) & 1

    def compute_expected_counts(weights: np.ndarray) -> np.ndarray:
        """Return one class's expected pair count per pattern, assuming conditionally independent fields."""
        agreement_probs = (weights @ agreement_matrix + 0.5) / (weights.sum() + 1)
        return (weights.sum() + 0.5) * np.where(
            agreement_matrix, agreement_probs, 1 - agreement_probs
        ).prod(axis=1)

    match_probs = (agreement_matrix.sum(axis=1) >= 2).astype(float)
    for _ in range(_EM_ITERATIONS):
        matches = compute_expected_counts(pair_counts * match_probs)
        non_matches = compute_expected_counts(pair_counts * (1 - match_probs))
        match_probs = matches / (matches + non_matches)
    return match_probs


def find_minimal_match_patterns(
    probabilities: np.ndarray, threshold: float
) -> list[int]:
    """Return the minimal patterns that meet `threshold`. Every other matching pattern is a superset of one of them."""
    matching = [
        pattern
        for pattern in range(1, len(probabilities))
        if probabilities[pattern] >= threshold
    ]
    return [
        pattern
        for pattern in matching
        if not any(other != pattern and other & pattern == other for other in matching)
    ]
