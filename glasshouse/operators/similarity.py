"""Exact similarity self-join on the Jaccard similarity of character trigrams.

With trigrams sorted by ascending frequency, two similar texts share at least one trigram in their
prefixes (prefix filtering; Xiao et al., WWW 2008), so only texts in the same bucket are compared. The
trigram vocabulary is bounded, so buckets grow with the data. An oversized bucket is therefore split by
the next shared trigram, and any still oversized at the last level is salted across tasks. No pair is lost.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glasshouse.functions.text import trigrams
from glasshouse.operators.lookup import join_lookup
from glasshouse.operators.shapes import union_all, with_computed
from glasshouse.scratch import materialize

BUCKET_SIZE = 1_000
MAX_LEVELS = 4

_SKETCH_COLUMNS = ("sketch_0", "sketch_1")


def find_similar_texts(texts: DataFrame, threshold: float) -> DataFrame:
    """Return the unique pairs (text_a, text_b, similarity) of distinct `text` values that meet the threshold."""
    min_similarity = Fraction(str(threshold))
    bucketed = _assign_prefix_buckets(
        materialize(_build_trigram_signatures(texts, min_similarity)), min_similarity
    )
    candidates = _find_candidate_pairs(bucketed, min_similarity).distinct()
    with_overlap = with_computed(
        candidates, a=trigrams("text_a"), b=trigrams("text_b")
    ).transform(with_computed, shared=F.size(F.array_intersect("a", "b")))
    union_size = F.size("a") + F.size("b") - F.col("shared")
    return with_overlap.filter(
        F.col("shared") >= _ceil_fraction(union_size, min_similarity)
    ).select("text_a", "text_b", (F.col("shared") / union_size).alias("similarity"))


def expand_to_member_pairs(members: DataFrame, text_pairs: DataFrame) -> DataFrame:
    """Expand text pairs into ID pairs (id_a < id_b) of the `members` (id, text) that have those texts.

    Members of a frequent text are salted with a `tile` number, so its pairs are generated across many tasks.
    """
    salt_counts = (
        members.groupBy("text")
        .agg(F.ceil(F.count("*") / BUCKET_SIZE).alias("tiles"))
        .filter(F.col("tiles") > 1)
    ).transform(materialize)
    num_salts = F.coalesce("tiles", F.lit(1))
    salted = join_lookup(
        members, salt_counts, ["text"], spread_by=["id"], stored=True
    ).select("id", "text", F.pmod(F.xxhash64("id"), num_salts).alias("tile"))
    pairs = text_pairs
    for side in "ab":
        pairs = (
            join_lookup(
                pairs,
                salt_counts.toDF(f"text_{side}", "tiles"),
                [f"text_{side}"],
                spread_by=pairs.columns,
                stored=True,
            )
            .withColumn(f"tile_{side}", F.explode(F.sequence(F.lit(0), num_salts - 1)))
            .drop("tiles")
        )
    # The data is small until the members are joined in; an explicit partition count prevents AQE coalescing.
    pairs = pairs.repartition(
        members.sparkSession.sparkContext.defaultParallelism,
        "text_a",
        "tile_a",
        "tile_b",
    )
    for side in "ab":
        pairs = pairs.join(
            salted.toDF(f"id_{side}", f"text_{side}", f"tile_{side}"),
            [f"text_{side}", f"tile_{side}"],
        )
    return pairs.filter(
        (F.col("text_a") != F.col("text_b")) | (F.col("id_a") < F.col("id_b"))
    ).select(
        F.least("id_a", "id_b").alias("id_a"),
        F.greatest("id_a", "id_b").alias("id_b"),
        "similarity",
    )


def _ceil_fraction(count: Column, fraction: Fraction) -> Column:
    """Return `ceil(count * fraction)`, using integer arithmetic to avoid rounding errors."""
    return F.call_function(
        "div",
        count.cast("bigint") * fraction.numerator + (fraction.denominator - 1),
        F.lit(fraction.denominator),
    )


def _build_trigram_signatures(texts: DataFrame, min_similarity: Fraction) -> DataFrame:
    """Compute each text's trigram count, rarest trigrams and 128-bit sketch of all its trigrams.

    `slack` is the maximum number of its trigrams that a matching text may lack.
    """
    tokens = texts.select("text", F.explode(trigrams("text")).alias("gram")).select(
        "text", F.xxhash64("gram").alias("token")
    )
    frequencies = tokens.groupBy("token").count()
    size = F.col("size")
    return (
        join_lookup(tokens, frequencies, ["token"], "inner", spread_by=["text"])
        .groupBy("text")
        .agg(
            F.count("*").alias("size"),
            F.sort_array(F.collect_list(F.struct("count", "token")))["token"].alias(
                "tokens"
            ),
            *(
                F.expr(
                    f"bit_or(if(getbit(token, 6) = {index}, shiftleft(1L, int(token & 63)), 0L)) AS {name}"
                )
                for index, name in enumerate(_SKETCH_COLUMNS)
            ),
        )
        .withColumn("slack", (size - _ceil_fraction(size, min_similarity)).cast("int"))
        .withColumn("tokens", F.slice("tokens", 1, F.col("slack") + MAX_LEVELS))
    )


def _assign_prefix_buckets(
    signatures: DataFrame, min_similarity: Fraction
) -> DataFrame:
    """Assign each text to one bucket per trigram sequence that could be the first it shares with a match."""
    pending = signatures.withColumns({"bucket": F.lit(0), "used": F.lit(0)})
    assigned = []
    for level in range(1, MAX_LEVELS + 1):
        prefix_tokens = F.slice(
            "tokens", F.col("used") + 1, F.col("slack") + level - F.col("used")
        )
        bucketed = (
            pending.select("*", F.posexplode(prefix_tokens).alias("passed", "token"))
            .withColumns(
                {
                    "bucket": F.xxhash64("bucket", "token"),
                    "used": F.col("used") + F.col("passed") + 1,
                }
            )
            .withColumn("skipped", F.col("used") - level)
            .drop("passed", "token")
        )
        oversized = materialize(
            bucketed.groupBy("bucket")
            .agg(F.ceil(F.count("*") / BUCKET_SIZE).alias("tiles"))
            .filter(F.col("tiles") > 1)
        )
        bucketed = join_lookup(
            bucketed, oversized, ["bucket"], spread_by=["text"], stored=True
        )
        if level == MAX_LEVELS or oversized.isEmpty():
            break
        # A very short text may share no further trigrams with its match, so it also stays in the oversized bucket.
        assigned.append(
            bucketed.filter(
                F.isnull("tiles")
                | (_ceil_fraction(F.col("size"), min_similarity) <= level)
            )
        )
        pending = bucketed.filter(F.isnotnull("tiles")).drop("tiles")
    return union_all([*assigned, bucketed]).fillna({"tiles": 1})


def _find_candidate_pairs(bucketed: DataFrame, min_similarity: Fraction) -> DataFrame:
    """Return the pairs that pass the size, position and sketch filters. `text_a` has no more trigrams than `text_b`."""
    overlap_ratio = min_similarity / (1 + min_similarity)
    columns = ("text", "size", "skipped", *_SKETCH_COLUMNS)
    shorter = bucketed.filter(
        F.col("size") - F.col("skipped")
        >= _ceil_fraction(F.col("size") * 2, overlap_ratio)
    ).select(
        "bucket",
        F.pmod(F.xxhash64("text"), "tiles").alias("tile"),
        *(F.col(name).alias(f"{name}_a") for name in columns),
    )
    longer = bucketed.select(
        "bucket",
        F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("tile"),
        *(F.col(name).alias(f"{name}_b") for name in columns),
    )
    size_a, size_b = F.col("size_a"), F.col("size_b")
    min_overlap = _ceil_fraction(size_a + size_b, overlap_ratio)
    hamming_distance = sum(
        F.bit_count(F.col(f"{name}_a").bitwiseXOR(F.col(f"{name}_b")))
        for name in _SKETCH_COLUMNS
    )
    is_candidate = (
        (hamming_distance <= size_a + size_b - min_overlap * 2)
        & (size_a - F.col("skipped_a") >= min_overlap)
        & (size_b - F.col("skipped_b") >= min_overlap)
        & (
            (size_a < size_b)
            | ((size_a == size_b) & (F.col("text_a") < F.col("text_b")))
        )
    )
    # Force a sort-merge join: both sides are far larger than the planner estimates and must not be broadcast.
    return (
        shorter.hint("merge")
        .join(longer, ["bucket", "tile"])
        .filter(is_candidate)
        .select("text_a", "text_b")
    )
