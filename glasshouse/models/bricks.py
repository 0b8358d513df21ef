"""Suggest brick codes from product names using a decision list (Yarowsky, ACL 1994).

Each name feature (the `clue` column) maps to the brick it most often occurs with, and the feature with
the highest confidence determines the prediction. Unlike a weight matrix, the model needs only one row
per feature regardless of the number of bricks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glasshouse.functions.text import is_blank, words
from glasshouse.models.holdout import assign_split
from glasshouse.operators.lookup import join_lookup
from glasshouse.plans.catalog.classification import read_classified_products
from glasshouse.plans.catalog.rules import FALLBACK_RULE
from glasshouse.scratch import materialize
from glasshouse.sinks.store import Store

BRICK_MODEL_PATH = "models/brick_clues"

# Pseudocount of negative examples per feature, so a feature seen only once does not get full confidence.
_SMOOTHING = 1.0

# Added to every name, so it predicts the most frequent brick as a fallback.
_WILDCARD_FEATURE = "*"


def brick_suggestions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on the names of products classified by rules 1 to 7 and suggest a brick for every named product.

    Publishes the model, brick_suggestions and reports/brick_model_accuracy. Codes assigned by the
    rules are never modified.
    """
    store = Store(spark, output_dir)
    label = F.when(F.col("matched_rule") != FALLBACK_RULE, F.col("brick_code"))
    products = materialize(
        read_classified_products(spark, data_dir)
        .filter(~is_blank("combined_product"))
        .select("product_id", "combined_product", label.alias("label"))
        .withColumn("split", assign_split("product_id", "label", "suggest"))
    )
    model = store.publish(
        BRICK_MODEL_PATH, train_brick_model(products.filter(F.col("split") == "train"))
    )
    suggestions = store.publish("brick_suggestions", predict_bricks(products, model))
    baseline_code = (
        model.filter(F.col("clue") == _WILDCARD_FEATURE)
        .select("suggested_code")
        .scalar()
    )
    accuracy = (
        suggestions.filter(F.col("split") == "test")
        .withColumn("commonest", baseline_code)
        .agg(
            F.count("*").alias("test_rows"),
            F.avg((F.col("suggested_code") == F.col("label")).cast("int")).alias(
                "accuracy"
            ),
            F.avg((F.col("commonest") == F.col("label")).cast("int")).alias(
                "baseline_accuracy"
            ),
        )
    )
    store.publish("reports/brick_model_accuracy", accuracy)
    return suggestions


def train_brick_model(products: DataFrame) -> DataFrame:
    """Build the model table (clue, suggested_code, confidence) from combined_product and label."""
    return (
        products.select(F.explode(_extract_name_features()).alias("clue"), "label")
        .groupBy("clue", "label")
        .count()
        .groupBy("clue")
        .agg(
            F.max_by("label", F.struct("count", -F.col("label"))).alias(
                "suggested_code"
            ),
            (F.max("count") / (F.sum("count") + _SMOOTHING)).alias("confidence"),
        )
    )


def predict_bricks(products: DataFrame, model: DataFrame) -> DataFrame:
    """Replace combined_product with the suggested_code and confidence predicted by a stored model."""
    passthrough_columns = products.drop("combined_product").columns
    features = products.select(
        *passthrough_columns, F.explode(_extract_name_features()).alias("clue")
    )
    return (
        join_lookup(features, model, ["clue"], spread_by=["product_id"], stored=True)
        .groupBy(passthrough_columns)
        .agg(F.max(F.struct("confidence", "suggested_code")).alias("best"))
        .select(*passthrough_columns, "best.suggested_code", "best.confidence")
    )


def _extract_name_features() -> Column:
    """Return the name's words, its leading bigram (usually genus and species) and the wildcard feature."""
    tokens = words(F.lower("combined_product"))
    return F.array_union(
        tokens,
        F.array(F.array_join(F.slice(tokens, 1, 2), " "), F.lit(_WILDCARD_FEATURE)),
    )
