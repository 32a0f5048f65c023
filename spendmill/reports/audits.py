"""Data quality audits of the raw table, which stores charges as delivered."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendmill.functions.amounts import difference, total
from spendmill.functions.fingerprints import charge_fingerprint
from spendmill.functions.times import charge_day
from spendmill.operators.chains import traverse_links
from spendmill.operators.joins import lookup, split_by_candidate_keys
from spendmill.operators.listings import DELETED
from spendmill.settings import MAX_TEXT_LENGTH
from spendmill.sources.scratch import materialize

_REFERENCE_NUMBER_COLUMN = "referencenumber"


def duplicate_charges(cost_rows: DataFrame) -> DataFrame:
    """Find reference numbers that are duplicated because they were loaded twice or redelivered.

    Rows that match in all 49 columns are copies of one of the reference number's `versions`, and
    `surplus_cost` is the cost added by the copies after the first. Costs are summed across
    currencies.
    """
    keyed_rows = cost_rows.filter(F.col(_REFERENCE_NUMBER_COLUMN).isNotNull())
    duplicate_keys = materialize(
        keyed_rows.groupBy(_REFERENCE_NUMBER_COLUMN).count().filter("count > 1"),
        "repeated",
    )
    candidate_rows, _ = split_by_candidate_keys(
        keyed_rows, duplicate_keys, [_REFERENCE_NUMBER_COLUMN]
    )
    versions = candidate_rows.groupBy(
        _REFERENCE_NUMBER_COLUMN, "effectivecost", charge_fingerprint()
    ).agg(F.count("*").alias("copies"), F.sum("effectivecost").alias("cost"))
    return (
        versions.groupBy(_REFERENCE_NUMBER_COLUMN)
        .agg(
            F.sum("copies").alias("copies"),
            F.count("*").alias("versions"),
            total("cost").alias("total_cost"),
            difference(total("cost"), total("effectivecost")).alias("surplus_cost"),
        )
        .filter(F.col("copies") > 1)
    )


def correction_chains(cost_rows: DataFrame) -> DataFrame:
    """Trace each correction to its original charge and compute the net cost per origin.

    Corrections can be chained to any `depth`. The `status` is RESOLVED if the chain ends at a
    charge in the table, DANGLING if it ends at an unknown reference number, and CYCLE if it never
    ends. If a reference number has conflicting back references, the maximum is used. Costs are
    summed across currencies.
    """
    corrections = cost_rows.filter(
        F.isnotnull(_REFERENCE_NUMBER_COLUMN) & F.isnotnull("backreferencenumber")
    )
    links = materialize(
        corrections.groupBy(_REFERENCE_NUMBER_COLUMN).agg(
            F.max("backreferencenumber").alias("corrects")
        ),
        "links",
    )
    # Only corrections are traversed, so acyclic chains end at the first non-correction: the origin.
    reached_origin = F.col("onward").isNull()
    chains = traverse_links(links, _REFERENCE_NUMBER_COLUMN, F.col("corrects")).select(
        _REFERENCE_NUMBER_COLUMN,
        F.when(reached_origin, F.col("end")).alias("origin"),
        F.when(reached_origin, F.col("steps")).cast("int").alias("depth"),
    )
    chain_members = (
        chains.filter(F.col("origin").isNotNull())
        .select(
            F.explode(F.array(_REFERENCE_NUMBER_COLUMN, "origin")).alias(
                _REFERENCE_NUMBER_COLUMN
            ),
            "origin",
        )
        .distinct()
    )
    linked_keys = links.select(
        F.explode(F.array(_REFERENCE_NUMBER_COLUMN, "corrects")).alias(
            _REFERENCE_NUMBER_COLUMN
        )
    )
    candidate_rows, _ = split_by_candidate_keys(
        cost_rows, linked_keys, [_REFERENCE_NUMBER_COLUMN]
    )
    totals = (
        candidate_rows.groupBy(_REFERENCE_NUMBER_COLUMN)
        .agg(F.sum("effectivecost").alias("cost"))
        .join(chain_members, _REFERENCE_NUMBER_COLUMN)
        .groupBy("origin")
        .agg(
            total("cost").alias("chain_net_cost"),
            F.bool_or(F.col(_REFERENCE_NUMBER_COLUMN) == F.col("origin")).alias(
                "origin_is_charged"
            ),
        )
    )
    status = (
        F.when(F.col("origin").isNull(), "CYCLE")
        .when(F.col("origin_is_charged"), "RESOLVED")
        .otherwise("DANGLING")
    )
    return lookup(chains, materialize(totals, "chain-totals"), "origin").select(
        _REFERENCE_NUMBER_COLUMN,
        status.alias("status"),
        "origin",
        "depth",
        "chain_net_cost",
    )


def missing_cost_days(cost_rows: DataFrame) -> DataFrame:
    """Find gaps between the charge dates of each sub-account and region.

    Running resources are charged daily, so a gap usually means that reports never arrived or failed
    to load.
    """
    series_keys = ["subaccountid", "region"]
    days = cost_rows.select(*series_keys, charge_day().alias("day")).distinct()
    previous_day = F.lag("day").over(Window.partitionBy(*series_keys).orderBy("day"))
    return days.select(
        *series_keys,
        F.date_add(previous_day, 1).alias("gap_start"),
        F.date_sub("day", 1).alias("gap_end"),
        (F.datediff("day", previous_day) - 1).alias("missing_days"),
    ).filter(F.col("missing_days") > 0)


def tags_truncation(cost_rows: DataFrame) -> DataFrame:
    """Find resources whose tags the daily snapshot truncates, and count their distinct tag values.

    If `distinct_cut` is below `distinct_full`, charges with different tags share a snapshot row.
    """
    # Hash the tags to avoid shuffling long strings.
    full_hash, truncated_hash = (
        F.sha2(text, 256) for text in ("tags", F.substring("tags", 1, MAX_TEXT_LENGTH))
    )
    return (
        cost_rows.filter(F.length("tags") > MAX_TEXT_LENGTH)
        .groupBy("resourceid", full_hash, truncated_hash.alias("cut"))
        .agg(F.count("*").alias("rows"), F.max(F.length("tags")).alias("length"))
        .groupBy("resourceid")
        .agg(
            F.sum("rows").alias("long_rows"),
            F.max("length").alias("max_length"),
            F.count("*").alias("distinct_full"),
            F.count_distinct("cut").alias("distinct_cut"),
        )
    )


def cost_of_deleted_compartments(
    cost_rows: DataFrame, compartments: DataFrame
) -> DataFrame:
    """Return the cost attributed to deleted compartments.

    `cost_after_deletion` covers the days after the compartment was marked as deleted. It indicates
    resources that were left running, or a live compartment that was missing from a listing.
    """
    deleted = compartments.filter(F.col("lifecycle_state") == DELETED).select(
        "compartment_id",
        "name",
        F.col("last_refresh_ts").cast("date").alias("deleted_day"),
    )
    charges = cost_rows.withColumnRenamed("compartmentid", "compartment_id")
    is_after_deletion = F.col("day") > F.col("deleted_day")
    return (
        lookup(charges, deleted, "compartment_id", "inner")
        .withColumn("day", charge_day())
        .groupBy("compartment_id", "billingcurrency", "name", "deleted_day")
        .agg(
            total("effectivecost").alias("effective_cost"),
            F.max("day").alias("last_cost_day"),
            total("effectivecost", is_after_deletion).alias("cost_after_deletion"),
        )
    )


def compartment_name_drift(
    cost_rows: DataFrame, compartments: DataFrame, root_id: str
) -> DataFrame:
    """Find compartment names on charges that differ from the stored name, with their date ranges.

    The daily snapshot groups by name, so each variant appears as a separate compartment.
    The root is excluded because its stored name is a placeholder.
    """
    current_names = compartments.filter(F.col("compartment_id") != root_id).select(
        F.col("compartment_id").alias("compartmentid"),
        F.col("name").alias("current_name"),
    )
    reported_names = (
        cost_rows.filter(F.col("compartmentname").isNotNull())
        .withColumn("day", charge_day())
        .groupBy("compartmentid", F.col("compartmentname").alias("reported_name"))
        .agg(
            F.count("*").alias("charge_rows"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
    )
    mismatches = reported_names.join(current_names, "compartmentid").filter(
        ~F.col("reported_name").eqNullSafe(F.col("current_name"))
    )
    return mismatches.select(
        "compartmentid",
        "reported_name",
        "current_name",
        "charge_rows",
        "first_day",
        "last_day",
    )
