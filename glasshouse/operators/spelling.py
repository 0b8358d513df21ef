"""Fuzzy matching of words to a vocabulary by edit distance, without a cross join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_within_edit_distance(
    words: DataFrame, terms: DataFrame, max_distance: int
) -> DataFrame:
    """Return the pairs (word, term, distance) within `max_distance` edits, ignoring case. May contain duplicates.

    When a term is split into `max_distance + 1` segments, at least one appears unchanged in a matching word,
    at nearly the same position (Li et al., "Pass-Join", VLDB 2011). An equi-join on segments thus finds every pair.
    """
    num_segments = max_distance + 1
    probes = [
        f"named_struct('growth', {length_diff}, 'piece', {segment}, 'shift', {shift})"
        for length_diff in range(-max_distance, max_distance + 1)
        for segment in range(num_segments)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_distance - segment
    ]

    def extract_segment(column: str, shift: Column) -> Column:
        start, end = (
            F.floor(F.col("term_length") * (F.col("piece") + i) / num_segments).cast(
                "int"
            )
            for i in (0, 1)
        )
        return F.substr(F.lower(column), start + shift + 1, end - start)

    term_segments = (
        terms.select("term", F.length(F.lower("term")).alias("term_length"))
        .withColumn("piece", F.explode(F.sequence(F.lit(0), F.lit(max_distance))))
        .withColumn("text", extract_segment("term", F.lit(0)))
    )
    word_segments = (
        words.selectExpr("word", f"inline(array({', '.join(probes)}))")
        .withColumn("term_length", F.length(F.lower("word")) - F.col("growth"))
        .withColumn("text", extract_segment("word", F.col("shift")))
    )
    return (
        word_segments.join(term_segments, ["term_length", "piece", "text"])
        .select(
            "word",
            "term",
            F.levenshtein(F.lower("word"), F.lower("term"), max_distance).alias(
                "distance"
            ),
        )
        .filter(F.col("distance") >= 0)
    )
