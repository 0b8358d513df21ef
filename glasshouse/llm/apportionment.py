"""Weighted allocation: integer quotas by the Sainte-Laguë method, or capped proportional shares."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glasshouse.operators.ordered import (
    group_sum,
    with_window_columns,
    row_position,
    running_sum,
)
from glasshouse.scratch import materialize


def allocate_sainte_lague(
    df: DataFrame, group_cols: Sequence[str], party_col: str
) -> DataFrame:
    """Add `quota`: each party's share of its group's `seats`, by the highest quotients of `votes` over 1, 3, 5...

    `df` has one row per group and party, with positive `votes` and the group's total `seats`.
    Ties go to the lower `party_col` value. A quota is always close to the exact proportional share, so
    only the few seats around that share are generated and ranked, regardless of the total seat count.
    """
    totals_df = with_window_columns(
        df,
        group_cols,
        [party_col],
        _votes=group_sum("votes"),
        _parties=group_sum(F.lit(1)),
    )
    share = F.col("votes") / F.col("_votes")
    margin = F.col("_parties") / 2
    quotients_df = materialize(
        totals_df.withColumn(
            "_sure",
            F.greatest(F.floor(share * (F.col("seats") - margin)) - 1, F.lit(0)),
        )
        .withColumn(
            "_seat",
            F.explode(
                F.sequence(
                    F.col("_sure") + 1, F.ceil(share * (F.col("seats") + margin)) + 1
                )
            ),
        )
        .withColumn("_quotient", F.col("votes") / (2 * F.col("_seat") - 1))
    )
    ranked_df = with_window_columns(
        quotients_df,
        group_cols,
        [-F.col("_quotient"), party_col, "_seat"],
        _rank=row_position(),
        _all_sure=group_sum(
            F.when(F.col("_seat") == F.col("_sure") + 1, F.col("_sure"))
        ),
    )
    extra_seats = F.count_if(F.col("_rank") <= F.col("seats") - F.col("_all_sure"))
    return ranked_df.groupBy(*df.columns).agg(
        (F.max("_sure") + extra_seats).alias("quota")
    )


def allocate_capped_shares(df: DataFrame, party_col: str, total: float) -> DataFrame:
    """Add `target`: each party's share of `total` by `weight`, redistributing any excess over its `cap`.

    Uses water-filling: parties reach their caps in order of cap / weight. Each party's candidate rate is the
    remaining total over the remaining weight, assuming all earlier parties are capped. The maximum is the true rate.
    """
    weight, cap = F.col("weight"), F.col("cap")
    cumulative_df = with_window_columns(
        df.filter(weight > 0),
        [],
        [cap / weight, party_col],
        _caps=running_sum(cap),
        _weights=running_sum(weight),
        _all_weights=group_sum(weight),
    )
    remaining_weight = (
        F.greatest(F.col("_all_weights") - F.col("_weights"), F.lit(0.0)) + weight
    )
    [rate] = cumulative_df.agg(
        F.max((total - F.col("_caps") + cap) / remaining_weight)
    ).first()
    return df.withColumn(
        "target",
        F.when(weight > 0, F.least(cap, weight * (rate or 0.0))).otherwise(0.0),
    )
