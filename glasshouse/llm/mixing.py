"""Mix sources to target weights by sampling fixed-size token blocks, allocated with the Sainte-Laguë method.

Each source's documents are hash-partitioned into shards of bounded size. Within a shard, they are
concatenated in a seeded order and split into blocks. The block budget is allocated to sources by
highest quotient, then to each source's shards in the same way. Each shard fills its quota by systematic
sampling from a seeded offset, so no block is repeated until every block has been selected once.

Uses only built-in DataFrame functions and shuffles the documents once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glasshouse.functions.numbers import zero_if_null
from glasshouse.llm.apportionment import allocate_capped_shares, allocate_sainte_lague
from glasshouse.operators.lookup import join_lookup
from glasshouse.operators.ordered import with_row_number
from glasshouse.scratch import materialize

# The block size shrinks until the smallest target spans this many blocks, keeping per-source rounding error within 1%.
MIN_BLOCKS = 256

# Wrapping the source in a struct makes the join key null-safe.
_SOURCE_KEY = "struct(cast(source AS string) AS name) AS source"


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of `budget` times the corpus size, with each token sampled at most `max_repeats` times."""

    budget: float = 1.5
    max_repeats: int = 2
    block_tokens: int = 2048
    shard_tokens: int = 2**20
    seed: int = 0


def word_count(text_col: str = "text") -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return zero_if_null(F.regexp_count(text_col, F.lit(r"[^\x20\x09-\x0D]+"))).cast(
        "long"
    )


def assign_cyclic_weights(
    documents: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Return (source, weight) rows, assigning `weight_cycle` round-robin to sources in code point order, nulls last."""
    sources = materialize(documents.select("source").distinct())
    ranked = with_row_number(sources, [], [F.isnull("source"), "source"])
    return ranked.select(
        "source",
        F.lit(list(map(float, weight_cycle)))[
            (F.col("position") - 1) % len(weight_cycle)
        ].alias("weight"),
    )


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    size: Column,
    config: MixConfig = MixConfig(),
) -> DataFrame:
    """Compute the sampled tokens for every row of `documents` (doc_id, source), given its token count `size`.

    Returns the input row as `document`, its size, its source's source_size and target, and:

    - taken: the number of its tokens in selected blocks, including repeats;
    - spans: those tokens as (start, end, times), zero-based with `end` exclusive;
    - copies: how many times the block containing its middle token is selected, for whole-document sampling.

    `weights` has columns (source, weight); sources without a positive weight are not sampled. Null is
    treated as a regular source. Rows with a null or zero size are never sampled. Rows with a null or
    duplicate id are counted individually, and an empty corpus returns no rows. `size` is evaluated twice,
    so materialize it first if it is expensive.
    """
    rows = documents.select(
        F.struct("*").alias("document"),
        F.expr(_SOURCE_KEY),
        F.greatest(size.cast("long"), F.lit(0)).alias("size"),
        F.col("doc_id").alias("draw"),
    ).withColumn("draw", F.xxhash64(F.lit(config.seed), "draw", "size"))
    sizes = materialize(rows.select("source", "size", "draw"))
    sources = _compute_source_targets(sizes, weights, config)
    total_target, min_target = (
        sources.filter(F.col("target") > 0)
        .agg(F.sum("target"), F.min("target"))
        .first()
    )
    block_size = int(max(1, min(config.block_tokens, (min_target or 0) // MIN_BLOCKS)))

    def assign_shards(df: DataFrame) -> DataFrame:
        joined = join_lookup(
            df, sources, ["source"], spread_by=["draw"], stored=True, counted_in="rows"
        )
        return joined.withColumn("shard", F.pmod("draw", "shards")).drop("rows")

    quotas = _compute_shard_quotas(
        assign_shards(sizes),
        sources,
        round((total_target or 0) / block_size),
        block_size,
        config,
    )
    offset_window = (
        Window.partitionBy("source", "shard")
        .orderBy("draw")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_offsets = assign_shards(rows).withColumn(
        "offset", zero_if_null(F.sum("size").over(offset_window))
    )
    quota_defaults = {"blocks": 1, "quota": 0, "phase": 0}
    with_quotas = with_offsets.join(
        quotas.hint("merge"), ["source", "shard"], "left"
    ).fillna(quota_defaults)
    return with_quotas.select(
        "document", "size", "source_size", "target", *_selection_columns(block_size)
    )


def mix_documents(
    documents: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Sample whole documents, sized by word count, returning each row with all its columns once per selection."""
    mix = mix_sources(documents, weights, word_count(), config)
    return mix.select(
        "document", F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    ).select("document.*")


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    weights = weights.select(
        F.expr(_SOURCE_KEY),
        F.nanvl(F.col("weight").cast("double"), F.lit(0.0)).alias("weight"),
    )
    sources = materialize(
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
        .join(
            weights.groupBy("source")
            .agg(F.max("weight").alias("weight"))
            .hint("merge"),
            "source",
            "left",
        )
        .withColumn("cap", F.col("source_size") * config.max_repeats)
    )
    token_budget = config.budget * (sources.agg(F.sum("source_size")).first()[0] or 0)
    n_shards = F.ceil(F.greatest("source_size", "rows") / config.shard_tokens).alias(
        "shards"
    )
    return allocate_capped_shares(sources, "source", token_budget).select(
        "source", "source_size", "rows", "target", n_shards
    )


def _compute_shard_quotas(
    sizes: DataFrame,
    sources: DataFrame,
    total_blocks: int,
    block_size: int,
    config: MixConfig,
) -> DataFrame:
    """Return the block count (`blocks`), `quota` and sampling offset (`phase`) for each source and shard."""
    targets = sources.filter(F.col("target") > 0).select(
        "source", F.col("target").alias("votes")
    )
    source_quotas = allocate_sainte_lague(
        targets.withColumn("seats", F.lit(total_blocks)), [], "source"
    )
    shards = materialize(
        sizes.groupBy("source", "shard")
        .agg(F.sum("size").alias("votes"))
        .filter(F.col("votes") > 0)
        .join(
            source_quotas.select("source", F.col("quota").alias("seats")).hint("merge"),
            "source",
        )
    )
    n_blocks = F.ceil(F.col("votes") / block_size)
    return allocate_sainte_lague(shards, ["source"], "shard").select(
        "source",
        "shard",
        n_blocks.alias("blocks"),
        F.least("quota", n_blocks * config.max_repeats).alias("quota"),
        F.pmod(F.xxhash64(F.lit(config.seed), "source", "shard"), n_blocks).alias(
            "phase"
        ),
    )


def _selection_columns(block_size: int) -> list[Column]:
    """Build the `taken`, `spans` and `copies` columns for a document starting at `offset` in its shard."""
    start, size = F.col("offset"), F.col("size")

    def block_index(token_pos: Column) -> Column:
        return F.call_function("div", token_pos, F.lit(block_size))

    def selections_before(block: Column) -> Column:
        return F.call_function(
            "div", block * F.col("quota") + F.col("phase"), F.col("blocks")
        )

    def selection_count(block: Column) -> Column:
        return selections_before(block + 1) - selections_before(block)

    def sampled_tokens_before(token_pos: Column) -> Column:
        return block_size * selections_before(
            block_index(token_pos)
        ) + token_pos % block_size * selection_count(block_index(token_pos))

    def build_span(block: Column) -> Column:
        span_start = F.greatest(block * block_size - start, F.lit(0))
        span_end = F.least((block + 1) * block_size - start, size)
        return F.struct(
            span_start.alias("start"),
            span_end.alias("end"),
            selection_count(block).alias("times"),
        )

    spans = F.transform(
        F.sequence(block_index(start), block_index(start + size)), build_span
    )
    return [
        (sampled_tokens_before(start + size) - sampled_tokens_before(start)).alias(
            "taken"
        ),
        F.filter(
            spans, lambda span: (span["times"] > 0) & (span["end"] > span["start"])
        ).alias("spans"),
        F.when(size > 0, selection_count(block_index(start + F.shiftright(size, 1))))
        .otherwise(0)
        .cast("int")
        .alias("copies"),
    ]
