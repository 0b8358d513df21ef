"""Detect anomalous registry deliveries by comparing them with a per-feed baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glasshouse.functions.text import is_blank
from glasshouse.layouts import REGISTRY_CELLS
from glasshouse.operators.ordered import with_row_number
from glasshouse.operators.validation import count_findings
from glasshouse.plans.registry.cleaning import REGISTRY_RULES, filter_known_feeds
from glasshouse.scratch import materialize
from glasshouse.sinks.store import Store
from glasshouse.sources.tables import read_table

DELIVERY_MODEL_PATH = "models/normal_deliveries"

# Flag a delivery for review when any metric is at least this many standard deviations from its baseline.
REVIEW_THRESHOLD = 5.0

_SIZE_METRIC = "log_row_count"

# Converts a median absolute deviation to the standard deviation of a normal distribution.
_MAD_TO_SIGMA = 1.4826

# Minimum spread for the log row count and the rate metrics, for when most deliveries have identical values.
_MIN_SIZE_SPREAD, _MIN_SHARE_SPREAD = 0.25, 0.02


def delivery_anomaly_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank each feed's deliveries by how far their size, blank rates or validation failure rates are from baseline.

    The score is the largest absolute z-score. `measure` names that metric, and `observed` and `usual`
    hold its actual and baseline values. Publishes the model and delivery_anomalies.
    """
    store = Store(spark, output_dir)
    metrics = materialize(
        compute_delivery_metrics(read_table(spark, data_dir, "registry_rows"))
    )
    model = store.publish(DELIVERY_MODEL_PATH, fit_baseline(metrics))
    ranked = with_row_number(
        materialize(score_deliveries(metrics, model)),
        ["feed"],
        [-F.col("score"), "delivery_id"],
    )
    return store.publish("delivery_anomalies", ranked)


def compute_delivery_metrics(registry_rows: DataFrame) -> DataFrame:
    """Return one row per delivery and metric: log row count, validation failure rates and per-column blank rates."""
    flags = {
        **{
            f"blank_{column}": F.get("blanks", index)
            for index, column in enumerate(REGISTRY_CELLS)
        },
        **{
            f"rows_with_{rule}_findings": count_findings(rule) > 0
            for rule in ("length", "type")
        },
    }
    delivery_keys = ["delivery_id", "feed"]
    return (
        REGISTRY_RULES.with_findings(filter_known_feeds(registry_rows))
        .withColumn("blanks", F.array(*map(is_blank, REGISTRY_CELLS)))
        .groupBy(delivery_keys)
        .agg(
            F.count("*").alias("row_count"),
            F.log(F.count("*")).alias(_SIZE_METRIC),
            *(
                (F.count_if(flag) / F.count("*")).alias(name)
                for name, flag in flags.items()
            ),
        )
        .unpivot([*delivery_keys, "row_count"], None, "measure", "observed")
    )


def fit_baseline(metrics: DataFrame) -> DataFrame:
    """Compute the median (`usual`) and scaled MAD (`spread`) per feed and metric. Both are robust to outliers."""
    metric_keys = ["feed", "measure"]
    central_stats = metrics.groupBy(metric_keys).agg(
        F.percentile_approx("observed", 0.5).alias("usual"),
        (F.sum(F.col("observed") * F.col("row_count")) / F.sum("row_count")).alias(
            "overall"
        ),
    )
    median_abs_deviation = F.percentile_approx(
        F.abs(F.col("observed") - F.col("usual")), 0.5
    )
    # Safe to broadcast: one row per feed and metric, 56 in total.
    return (
        metrics.join(F.broadcast(central_stats), metric_keys)
        .groupBy(*metric_keys, "usual", "overall")
        .agg((median_abs_deviation * _MAD_TO_SIGMA).alias("spread"))
    )


def score_deliveries(metrics: DataFrame, model: DataFrame) -> DataFrame:
    """Score deliveries against a stored model. Rates include sampling variance, which is larger for small deliveries."""
    row_count = F.col("row_count")
    overall_rate = F.col("overall")
    sampling_variance = (overall_rate * (1 - overall_rate) + 1 / row_count) / row_count
    variance = F.pow("spread", 2) + F.when(
        F.col("measure") == _SIZE_METRIC, _MIN_SIZE_SPREAD**2
    ).otherwise(sampling_variance + _MIN_SHARE_SPREAD**2)
    score = F.abs(F.col("observed") - F.col("usual")) / F.sqrt(variance)
    return (
        metrics.join(model, ["feed", "measure"])
        .groupBy("delivery_id", "feed", "row_count")
        .agg(
            F.max(F.struct(score.alias("score"), "measure", "observed", "usual")).alias(
                "worst"
            )
        )
        .select(
            "delivery_id",
            "feed",
            "row_count",
            "worst.*",
            (F.col("worst.score") >= REVIEW_THRESHOLD).alias("needs_review"),
        )
    )
