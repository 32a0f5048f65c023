"""Predict cost centers for unlabelled resources by weighted voting.

Each feature of a resource, such as its sub-account, votes for the most frequent cost center among
labelled resources with that feature. Vote weight increases with the group's purity and size. A
resource with no matching features falls back to the most frequent cost center overall.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendmill.functions.tags import cost_center, parse_tags
from spendmill.operators.joins import lookup
from spendmill.sources.scratch import materialize

_LABEL = "label"
_FEATURE_COLUMNS = ["subaccountid", "compartmentid", "compartmentname", "resourcename"]

# Pseudocount added to each group's size to avoid overconfidence in groups of one or two.
_SMOOTHING_COUNT = 2

# Fallback feature shared by all resources. It has zero weight, so it only wins as the sole vote.
_ANY = "any"


def predict_cost_center(
    cost_df: DataFrame, holdout_pattern: str = r"[0-3]\z"
) -> DataFrame:
    """Predict cost centers for unlabelled resources and for a holdout set used for evaluation.

    Resources whose ID matches `holdout_pattern` are excluded from training.
    """
    resources = materialize(describe_resources(cost_df), "resources")
    features = resources.select(
        "resourceid", _LABEL, F.explode(_extract_features()).alias("trait")
    )
    is_training = F.col(_LABEL).isNotNull() & ~F.col("resourceid").rlike(
        holdout_pattern
    )
    votes = materialize(_fit_feature_votes(features.filter(is_training)), "votes")
    return (
        lookup(features.filter(~is_training), votes, "trait")
        .groupBy("resourceid", _LABEL, "vote")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("resourceid", F.col(_LABEL).alias("actual_cost_center"))
        .agg(_argmax_by_weight(F.col("vote"), "weight").alias("predicted_cost_center"))
    )


def describe_resources(cost_df: DataFrame) -> DataFrame:
    """Return each resource's most frequent cost center (`label`), sub-account, compartment and names."""
    variant_counts = (
        cost_df.filter(F.col("resourceid").isNotNull())
        .groupBy("resourceid", "tags", *_FEATURE_COLUMNS)
        .agg(F.count("*").alias("rows"))
        .withColumn("parsed", parse_tags())
        .withColumn(_LABEL, cost_center(F.col("parsed")))
    )
    columns = [_LABEL, *_FEATURE_COLUMNS]
    mode_exprs = [
        _argmax_by_weight(
            F.when(F.col("column") == name, F.col("value")), "rows"
        ).alias(name)
        for name in columns
    ]
    return (
        variant_counts.unpivot(["resourceid", "rows"], columns, "column", "value")
        .groupBy("resourceid", "column", "value")
        .agg(F.sum("rows").alias("rows"))
        .groupBy("resourceid")
        .agg(*mode_exprs)
    )


def _extract_features() -> Column:
    """Return a resource's features as an array of strings."""

    def extract_first_word(col_name: str) -> Column:
        return F.lower(F.regexp_substr(col_name, F.lit(r"\p{L}+")))

    feature_values = {
        "sub-account": F.col("subaccountid"),
        "compartment": F.col("compartmentid"),
        "compartment word": extract_first_word("compartmentname"),
        "name word": extract_first_word("resourcename"),
    }
    features = [
        F.concat(F.lit(f"{name}:"), value) for name, value in feature_values.items()
    ]
    return F.array_compact(F.array(*features, F.lit(_ANY)))


def _fit_feature_votes(training_df: DataFrame) -> DataFrame:
    """Compute each feature's `vote` and `weight`.

    Weights are decimals so that ties don't depend on row order.
    """
    purity = F.max("count") / (F.sum("count") + _SMOOTHING_COUNT)
    # Cube the purity so that several weak features don't outweigh a highly predictive one.
    weight = (
        F.when(F.col("trait") != _ANY, F.pow(purity, 3))
        .otherwise(0)
        .cast("decimal(10,9)")
    )
    return (
        training_df.groupBy("trait", _LABEL)
        .count()
        .groupBy("trait")
        .agg(
            _argmax_by_weight(F.col(_LABEL), "count").alias("vote"),
            weight.alias("weight"),
        )
    )


def _argmax_by_weight(value: Column, weight_col: str) -> Column:
    """Aggregate to the non-null value with the highest weight, breaking ties by smallest value."""
    return F.min_by(
        value, F.when(value.isNotNull(), F.struct(-F.col(weight_col), value))
    )
