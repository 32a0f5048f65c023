"""Cluster resources by their day-of-week cost distribution."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendmill.functions.amounts import safe_divide, total
from spendmill.functions.times import charge_day
from spendmill.sources.scratch import materialize

_SATURDAY = 5
_PROFILES_PER_TASK = 50_000
_SEED = 7


def build_weekly_profiles(cost_df: DataFrame, min_days: int = 14) -> DataFrame:
    """Build each resource's `profile`: its share of positive usage cost per day, Monday to Sunday."""
    usage_df = cost_df.filter(
        (F.col("chargecategory") == "Usage") & (F.col("effectivecost") > 0)
    )
    daily_df = (
        usage_df.groupBy("resourceid", charge_day().alias("day"))
        .agg(F.sum("effectivecost").alias("cost"))
        .filter(F.col("resourceid").isNotNull() & F.col("day").isNotNull())
    )
    weekday = F.weekday("day")
    shares = [safe_divide(total("cost", weekday == i), total("cost")) for i in range(7)]
    return (
        daily_df.groupBy("resourceid")
        .agg(
            F.count("*").alias("charged_days"),
            safe_divide(total("cost", weekday >= _SATURDAY), total("cost")).alias(
                "weekend_share"
            ),
            F.array(*shares).alias("profile"),
        )
        .filter(F.col("charged_days") >= min_days)
    )


def cluster_resource_usage(cost_df: DataFrame, n_clusters: int = 4) -> DataFrame:
    """Cluster weekly profiles with k-means, numbering clusters by ascending weekend cost share."""
    profiles = materialize(build_weekly_profiles(cost_df), "profiles")
    output_cols = ["resourceid", "charged_days", "weekend_share"]
    count, min_profile, max_profile = profiles.agg(
        F.count("*"), F.min("profile"), F.max("profile")
    ).first()
    # K-means requires at least two distinct points.
    if min_profile == max_profile:
        return profiles.select(*output_cols, F.lit(0).alias("cluster"))

    # Initialization samples per partition, so repartition and sort for deterministic results.
    features_df = profiles.withColumn("features", array_to_vector(F.col("profile")))
    partitioned_df = features_df.repartition(
        count // _PROFILES_PER_TASK + 1, "resourceid"
    )
    k_means = KMeans(k=n_clusters, seed=_SEED, maxIter=50, tol=1e-3)
    model = k_means.fit(partitioned_df.sortWithinPartitions("resourceid"))

    weekend_shares = [center[_SATURDAY:].sum() for center in model.clusterCenters()]
    cluster_order = sorted(range(len(weekend_shares)), key=weekend_shares.__getitem__)
    cluster_id = F.array_position(F.lit(cluster_order), F.col("prediction")) - 1
    return model.transform(features_df).select(
        *output_cols, cluster_id.cast("int").alias("cluster")
    )
