"""Deterministic train/test splitting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TEST_SPLIT_MODULUS = 5


def assign_split(id_column: str, label_column: str, unlabelled_split: str) -> Column:
    """Assign about 20% of labelled rows to 'test' and the rest to 'train', hashing the ID so reruns are consistent."""
    is_held_out = F.pmod(F.xxhash64(id_column), F.lit(TEST_SPLIT_MODULUS)) == 0
    return (
        F.when(F.isnull(label_column), unlabelled_split)
        .when(is_held_out, "test")
        .otherwise("train")
    )
