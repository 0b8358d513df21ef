"""Expected contract price model: a base price times one factor each for service, customer type and country.

The factors are fitted to log prices by median polish (Tukey, 1977), which is robust to outliers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glasshouse.functions.numbers import finite, zero_if_null
from glasshouse.functions.text import normalize_text, empty_if_null
from glasshouse.models.holdout import assign_split
from glasshouse.operators.lookup import join_lookup
from glasshouse.operators.shapes import union_all
from glasshouse.scratch import materialize
from glasshouse.sinks.store import Store
from glasshouse.sources.tables import read_table

PRICE_MODEL_PATH = "models/price_effects"

# A price is an outlier if it is above or below the expected price by more than this factor.
OUTLIER_RATIO = 2.0

_INTERCEPT = "base"
_FACTORS = (_INTERCEPT, "naam_dienst", "relatietype", "landcode")

# Service effects are refitted last because their first medians are confounded by each service's customer mix.
_BACKFIT_ORDER = (*_FACTORS, "naam_dienst")
_MEDIAN_ACCURACY = 1_000

# Log prices are clamped to this magnitude so that exp() does not overflow or underflow a double.
_MAX_LOG_PRICE = 700.0


def subscription_price_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the price model on service, customer type and country, and predict each contract's expected price.

    Publishes the model, expected_prices, unusual_prices and reports/price_model_error.
    """
    store = Store(spark, output_dir)
    contracts = (
        read_table(spark, data_dir, "subscriptions")
        .withColumn("price", F.when(F.col("netto_prijs") > 0, finite("netto_prijs")))
        .withColumn("split", assign_split("subscription_id", "price", "estimate"))
    )
    model = store.publish(
        PRICE_MODEL_PATH, train_price_model(contracts.filter(F.col("split") == "train"))
    )
    predictions = store.publish(
        "expected_prices",
        with_expected_price(contracts, model).select(
            "subscription_id", "price", "split", "expected_price"
        ),
    )
    price = F.col("price")
    error_metrics = (
        predictions.filter(F.col("split") == "test")
        .withColumn(
            "median_price",
            model.filter(F.col("factor") == _INTERCEPT)
            .select(F.exp("effect"))
            .scalar(),
        )
        .agg(
            F.count("*").alias("test_rows"),
            F.avg(F.abs(price - F.col("expected_price"))).alias("mean_absolute_error"),
            F.avg(F.abs(price - F.col("median_price"))).alias("baseline_error"),
        )
    )
    outliers = predictions.filter(
        ~(price / F.col("expected_price")).between(1 / OUTLIER_RATIO, OUTLIER_RATIO)
    )
    store.publish_all(
        {"reports/price_model_error": error_metrics, "unusual_prices": outliers}
    )
    return predictions


def train_price_model(contracts: DataFrame) -> DataFrame:
    """Fit the model (factor, level, effect) on contracts with a positive `price`. Effects sum to the log price."""
    residuals = contracts.withColumn("residual", F.log("price"))
    fitted_effects = []
    for factor in _BACKFIT_ORDER:
        median = F.percentile_approx("residual", 0.5, _MEDIAN_ACCURACY)
        effects = materialize(
            residuals.groupBy(_factor_level(factor).alias("level")).agg(
                median.alias("effect")
            )
        )
        fitted_effects.append(effects.withColumn("factor", F.lit(factor)))
        residuals = _apply_effects(residuals, "residual", factor, effects, sign=-1)
    return (
        union_all(fitted_effects)
        .groupBy("factor", "level")
        .agg(F.sum("effect").alias("effect"))
    )


def with_expected_price(contracts: DataFrame, model: DataFrame) -> DataFrame:
    """Add the expected_price predicted by a stored model. Factor levels unseen in training have no effect."""
    df = contracts.withColumn(
        "log_price",
        model.filter(F.col("factor") == _INTERCEPT).select("effect").scalar(),
    )
    for factor in _FACTORS[1:]:
        df = _apply_effects(
            df, "log_price", factor, model.filter(F.col("factor") == factor), sign=1
        )
    clamped = F.least(
        F.greatest("log_price", F.lit(-_MAX_LOG_PRICE)), F.lit(_MAX_LOG_PRICE)
    )
    return df.select(
        *contracts.columns,
        F.when(F.isnotnull("log_price"), F.exp(clamped)).alias("expected_price"),
    )


def _factor_level(factor: str) -> Column:
    return F.lit("") if factor == _INTERCEPT else normalize_text(empty_if_null(factor))


def _apply_effects(
    df: DataFrame, column: str, factor: str, effects: DataFrame, sign: int
) -> DataFrame:
    if factor == _INTERCEPT:
        return df.withColumn(
            column, F.col(column) + effects.select("effect").scalar() * sign
        )
    keyed_df = df.withColumn("level", _factor_level(factor))
    return (
        join_lookup(
            keyed_df,
            effects.select("level", "effect"),
            ["level"],
            spread_by=["subscription_id"],
            stored=True,
        )
        .withColumn(column, F.col(column) + zero_if_null("effect") * sign)
        .drop("level", "effect")
    )
