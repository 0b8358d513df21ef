"""Exact top-k inner product search with norm and partial-product pruning (Teflioudi et al. 2015, Li et al. 2017).

Candidates are range-partitioned into blocks by descending L2 norm. The first block gives each query a
score threshold, and the query then searches only the blocks whose norms could reach it. Within a
block, vectors are projected onto the leading singular directions. The partial product over those, plus a
Cauchy-Schwarz bound on the residuals, prunes most pairs; only the rest need a full inner product.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from glasshouse.llm.arrays import RaggedArray
from glasshouse.operators.latest import latest_per_key, top_n_per_key
from glasshouse.scratch import materialize

# Fraction of the total energy (sum of squared norms) that the leading directions must capture.
PRINCIPAL_COMPONENT_FRACTION = 0.75

# Maximum number of block norms collected to the driver. Beyond this, adjacent blocks share one upper bound.
_MAX_MARKS = 1024

# Limits on the array sizes in each search step.
_MAX_STRIP_SIZE = 512
_QUERIES_AT_ONCE = 1024
_MAX_BATCH_ELEMENTS = 2**20

# Slack added to every bound, relative to the product of the norms. Far exceeds any rounding error.
_TOLERANCE = 1e-6

_INT64_INFO = np.iinfo(np.int64)


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    *,
    skip_own_id: bool = True,
    block_numbers: int = 2**21,
    sample_rows: int = 4096,
) -> DataFrame:
    """Return each query's top `k` candidates as (query_id, rank, vec_id, score).

    Ranks start at 1, and ties go to the lower id. Both inputs need `vec_id` and an array `vector`; other
    columns are ignored. If both hold integers, scores are exact longs that saturate on overflow;
    otherwise they are doubles. Shorter vectors are zero-padded. Rows with a null id, a null vector or a
    null or non-finite component are dropped. Rows are deduplicated by id, keeping the vector that sorts
    highest. If there are fewer than `k` candidates, all are returned, so an empty input returns no rows.

    Each task holds one candidate block and one query block, of about `block_numbers` components each. The
    projection is fitted on `sample_rows` candidates. Both settings affect only performance.
    """
    element_types = [
        df.schema["vector"].dataType.elementType for df in (queries, candidates)
    ]
    numeric_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    n_candidates, candidate_dim = candidates.agg(
        F.count("*"), F.max(F.array_size("vector"))
    ).first()
    n_queries, query_dim = queries.agg(
        F.count("*"), F.max(F.array_size("vector"))
    ).first()
    dim = max(candidate_dim or 1, query_dim or 1)
    rows_per_block = max(block_numbers // dim, 1)

    queries, candidates = materialize(
        _clean_vectors(queries, numeric_type)
    ), _clean_vectors(candidates, numeric_type)
    partitioned_df = candidates.repartitionByRange(
        n_candidates // rows_per_block + 1, F.desc("length"), "vec_id"
    )
    blocks = materialize(partitioned_df.withColumn("block", F.spark_partition_id()))
    sample = blocks.orderBy(F.xxhash64("vec_id")).limit(sample_rows).toArrow()
    basis = compute_principal_directions(_to_matrix(sample, dim))
    queries = queries.withColumn(
        "group", F.pmod(F.xxhash64("vec_id"), F.lit(n_queries // rows_per_block + 1))
    )

    def search_cogroup(block_queries: pa.Table, block: pa.Table) -> pa.Table:
        sorted_block = ProjectedVectors.of(
            block.sort_by([("length", "descending")]), basis
        )
        starts = range(0, block_queries.num_rows, _QUERIES_AT_ONCE)
        return pa.concat_tables(
            search_block(
                ProjectedVectors.of(batch, basis),
                sorted_block,
                batch["to_beat"].to_numpy().copy(),
                k,
                skip_own_id,
            )
            for batch in (
                block_queries.slice(start, _QUERIES_AT_ONCE) for start in starts
            )
        )

    def run_probes(probes_df: DataFrame) -> DataFrame:
        probed_blocks_df = blocks.join(
            materialize(probes_df.select("group", "block").distinct()).hint("merge"),
            "block",
        )
        cogrouped = probes_df.groupBy("group", "block").cogroup(
            probed_blocks_df.groupBy("group", "block")
        )
        return cogrouped.applyInArrow(
            search_cogroup, f"query_id long, vec_id long, score {numeric_type}"
        )

    def select_top_k(scores_df: DataFrame) -> DataFrame:
        return top_n_per_key(
            scores_df, ["query_id"], [F.desc("score"), F.col("vec_id")], k, "rank"
        )

    first_pass_df = materialize(
        select_top_k(
            run_probes(
                queries.withColumns({"block": F.lit(0), "to_beat": F.lit(-math.inf)})
            )
        )
    )
    thresholds_df = first_pass_df.filter(F.col("rank") == k).select(
        F.col("query_id").alias("vec_id"), "score"
    )
    remaining_probes_df = (
        queries.join(thresholds_df.hint("merge"), "vec_id", "left")
        .withColumn(
            "to_beat", F.coalesce(F.col("score").cast("double"), F.lit(-math.inf))
        )
        .withColumn(
            "block", F.explode(F.sequence(F.lit(0), _last_candidate_block(blocks)))
        )
        .filter(F.col("block") > 0)
    )
    return select_top_k(
        run_probes(remaining_probes_df).unionByName(first_pass_df.drop("rank"))
    ).select("query_id", "rank", "vec_id", "score")


@dataclass(frozen=True)
class ProjectedVectors:
    """Vectors with their norms (`lengths`), projected coordinates (`leading`) and residual norms (`rests`)."""

    ids: np.ndarray
    values: np.ndarray
    lengths: np.ndarray
    leading: np.ndarray
    rests: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, basis: np.ndarray) -> ProjectedVectors:
        values = _to_matrix(table, len(basis))
        norms = table["length"].to_numpy()
        projected = values @ basis
        residual_norms = np.sqrt(np.maximum(norms**2 - (projected**2).sum(axis=1), 0))
        return cls(table["vec_id"].to_numpy(), values, norms, projected, residual_norms)


def compute_principal_directions(sample: np.ndarray) -> np.ndarray:
    """Return the leading right singular vectors of the sample, as columns."""
    scaled = sample / (np.abs(sample.astype(float)).max(initial=0) or 1)
    _, singular_values, directions = np.linalg.svd(scaled, full_matrices=False)
    energy = np.cumsum(singular_values**2)
    return directions[
        : 1
        + np.searchsorted(energy, PRINCIPAL_COMPONENT_FRACTION * energy.max(initial=0))
    ].T


def search_block(
    queries: ProjectedVectors,
    block: ProjectedVectors,
    to_beat: np.ndarray,
    k: int,
    skip_own_id: bool,
) -> pa.Table:
    """Return each query's top `k` in a block sorted by descending norm, pruning pairs that cannot reach `to_beat`."""
    query_idx = np.empty(0, int)
    candidate_idx = np.empty(0, int)
    scores = np.empty(0, block.values.dtype)
    start, strip_size = 0, k + 1
    while start < len(block.ids):
        slack = _TOLERANCE * queries.lengths * block.lengths[start]
        thresholds = np.where(to_beat > _INT64_INFO.min, to_beat - slack, -np.inf)
        active = np.flatnonzero(queries.lengths * block.lengths[start] >= thresholds)
        if not len(active):
            break
        strip = slice(start, start + strip_size)
        upper_bounds = queries.leading[active] @ block.leading[strip].T + np.outer(
            queries.rests[active], block.rests[strip]
        )
        rows, columns = np.nonzero(upper_bounds >= thresholds[active, None])
        rows, columns = active[rows], start + columns
        if skip_own_id:
            ids_differ = queries.ids[rows] != block.ids[columns]
            rows, columns = rows[ids_differ], columns[ids_differ]

        query_idx = np.concatenate([query_idx, rows])
        candidate_idx = np.concatenate([candidate_idx, columns])
        chunks = np.array_split(
            np.arange(len(rows)),
            len(rows) * block.values.shape[1] // _MAX_BATCH_ELEMENTS + 1,
        )
        products = (
            _products(queries.values[rows[chunk]], block.values[columns[chunk]])
            for chunk in chunks
        )
        scores = np.concatenate([scores, *products])

        order = np.lexsort((~block.ids[candidate_idx], scores, -query_idx))[::-1]
        ranks = np.arange(len(order)) - np.searchsorted(
            query_idx[order], query_idx[order]
        )
        kth_best = order[ranks == k - 1]
        top_k = order[ranks < k]
        to_beat[query_idx[kth_best]] = np.maximum(
            to_beat[query_idx[kth_best]], scores[kth_best]
        )
        query_idx = query_idx[top_k]
        candidate_idx = candidate_idx[top_k]
        scores = scores[top_k]
        start = strip.stop
        strip_size = min(2 * strip_size, _MAX_STRIP_SIZE)
    return pa.table(
        {
            "query_id": queries.ids[query_idx],
            "vec_id": block.ids[candidate_idx],
            "score": scores,
        }
    )


def _products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise inner products. Integer results that overflow are clamped to the int64 range."""
    products = np.einsum("ij,ij->i", left, right)
    if products.dtype.kind == "i":
        overflow = np.einsum("ij,ij->i", left, right, dtype=float) - products
        products[overflow > _INT64_INFO.max], products[overflow < _INT64_INFO.min] = (
            _INT64_INFO.max,
            _INT64_INFO.min,
        )
    return products


def _to_matrix(table: pa.Table, dim: int) -> np.ndarray:
    vectors = RaggedArray.from_arrow(table["vector"].combine_chunks())
    matrix = np.zeros((len(vectors), dim), vectors.values.dtype)
    matrix[np.arange(dim) < vectors.lengths[:, None]] = vectors.values
    return matrix


def _clean_vectors(vectors_df: DataFrame, numeric_type: str) -> DataFrame:
    squared_norm = F.aggregate(
        F.col("vector").cast("array<double>"), F.lit(0.0), lambda acc, x: acc + x * x
    )
    with_norms_df = vectors_df.select(
        F.col("vec_id").cast("long"),
        F.col("vector").cast(f"array<{numeric_type}>"),
        F.sqrt(squared_norm).alias("length"),
    )
    return latest_per_key(
        with_norms_df.filter(F.isnotnull("vec_id") & (F.col("length") < math.inf)),
        ["vec_id"],
        ["vector"],
    )


def _last_candidate_block(blocks: DataFrame) -> Column:
    """Return the last block whose maximum norm could reach a query's `to_beat` threshold, given its `length`."""
    last_block = blocks.agg(F.max("block")).first()[0] or 0
    stride = last_block // _MAX_MARKS + 1
    max_norms = dict(
        blocks.groupBy(F.floor(F.col("block") / stride)).agg(F.max("length")).collect()
    )
    norm_bounds = np.maximum.accumulate(
        [max_norms.get(bucket, 0.0) for bucket in range(last_block // stride, -1, -1)]
    )
    eligible_bounds = F.filter(
        F.lit(norm_bounds),
        lambda norm: norm * F.col("length") * (1 + _TOLERANCE) >= F.col("to_beat"),
    )
    return F.greatest(
        F.least(F.size(eligible_bounds) * stride - 1, F.lit(last_block)), F.lit(0)
    )
