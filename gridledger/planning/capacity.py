"""Hosting capacity analytics: change history, connected DER, headroom and queue allocation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from gridledger.conform.entities import CIRCUIT, CIRCUIT_KEY
from gridledger.functions.amounts import (
    sum_summands,
    rounded_difference,
    rounded_sum,
    rounded_total,
    to_summand,
    mw_to_watts,
)
from gridledger.functions.parsing import parse_number
from gridledger.operators.first_fit import allocate_first_fit
from gridledger.operators.lookup import lookup_join
from gridledger.operators.running import median_from_counts, running_total
from gridledger.operators.versions import with_previous
from gridledger.planning.queue import filter_open_requests

ALL = "ALL"
CAPACITY = "max_hosting_capacity_mw"
RATING = "nameplate_rating_mw"


def detect_capacity_changes(circuit_versions: DataFrame) -> DataFrame:
    """Return each circuit's capacity changes, including to or from null, flagging those that came with a new study."""
    previous = col("previous")
    old, new = previous[CAPACITY], col(CAPACITY)
    direction = (
        when(new.isNull(), "lost")
        .when(old.isNull(), "gained")
        .when(new > old, "up")
        .otherwise("down")
    )
    lagged = with_previous(
        circuit_versions, CIRCUIT.identity, [CAPACITY, "hca_refresh_date"]
    )
    return lagged.filter(previous.isNotNull() & ~old.eqNullSafe(new)).select(
        "circuit_bk",
        col("effective_from").alias("changed_at"),
        old.alias("old_mw"),
        new.alias("new_mw"),
        rounded_difference(new, old).alias("delta_mw"),
        direction.alias("direction"),
        (~previous["hca_refresh_date"].eqNullSafe(col("hca_refresh_date"))).alias(
            "was_restudied"
        ),
    )


def build_capacity_timeline(
    der_versions: DataFrame, circuit_versions: DataFrame
) -> DataFrame:
    """Intersect each DER version with its circuit's validity periods, adding the circuit's capacity for each."""
    # A circuit has at most one version per load, so its periods fit in one short array.
    periods = collect_list(struct("effective_from", "effective_to", CAPACITY)).alias(
        "periods"
    )
    joined = lookup_join(
        der_versions,
        circuit_versions.groupBy(*CIRCUIT_KEY).agg(periods),
        CIRCUIT_KEY,
        "inner",
    )
    overlaps = joined.withColumn("period", explode("periods")).select(
        "der_bk",
        greatest("effective_from", "period.effective_from").alias("valid_from"),
        least("effective_to", "period.effective_to").alias("valid_to"),
        "circuit_id",
        RATING,
        f"period.{CAPACITY}",
    )
    return overlaps.filter(
        col("valid_to").isNull() | (col("valid_from") < col("valid_to"))
    )


def aggregate_capacity_by_type(der: DataFrame) -> DataFrame:
    """Compute DER count, capacity and exact median rating by status, utility and type.

    The result includes subtotals across utilities and types. Spark's exact median holds a whole group in one task,
    so the median is instead derived from a running total of the count per distinct rating.
    """
    group_keys = ["der_status", "source_utility", "der_type"]
    rating = col(RATING)
    rated_count = col("rated")
    rating_counts = der.groupBy(*group_keys, rating).agg(
        count("*").alias("ders"),
        count(rating).alias("rated"),
        sum_summands(to_summand(rating)).alias("mw"),
    )
    for dimension in ("source_utility", "der_type"):
        rating_counts = rating_counts.withColumn(
            dimension, explode(array(dimension, lit(ALL)))
        )
    histogram = rating_counts.groupBy(*group_keys, rating).agg(
        F.sum("ders").alias("ders"),
        F.sum(rated_count).alias("rated"),
        sum_summands(col("mw")).alias("mw"),
    )
    return (
        running_total(histogram, group_keys, [RATING], rated_count)
        .groupBy(*group_keys)
        .agg(
            F.sum("ders").alias("der_count"),
            F.sum(rated_count).alias("rated_count"),
            rounded_total(sum_summands(col("mw"))).alias("capacity_mw"),
            median_from_counts(rating, rated_count).alias("median_mw"),
        )
    )


def compute_headroom(circuits: DataFrame, planned: DataFrame) -> DataFrame:
    """Subtract open requests from each circuit's hosting capacity, which already accounts for installed DER."""
    open_mw = rounded_sum(when(col(RATING) > 0, col(RATING)))
    queued = (
        filter_open_requests(planned)
        .groupBy(*CIRCUIT_KEY)
        .agg(count("*").alias("requests"), open_mw.alias("mw"))
    )
    headroom = circuits.join(queued, CIRCUIT_KEY, "left").select(
        *CIRCUIT_KEY,
        CAPACITY,
        zeroifnull("requests").alias("open_requests"),
        zeroifnull("mw").alias("open_mw"),
        rounded_difference(col(CAPACITY), zeroifnull("mw")).alias("headroom_mw"),
    )
    return headroom.withColumn("is_oversubscribed", col("headroom_mw") < 0)


def allocate_capacity(circuits: DataFrame, planned: DataFrame) -> DataFrame:
    """Allocate each circuit's capacity to its open requests in queue order, skipping those that no longer fit.

    Amounts are integer watts, so rounding errors cannot affect whether a request fits. Requests with a missing or
    unparseable queue position sort last.
    """
    budgets = circuits.select(*CIRCUIT_KEY, mw_to_watts(col(CAPACITY)).alias("budget"))
    amount = mw_to_watts(col(RATING)).alias("amount")
    position = parse_number(col("queue_position")).alias("position")
    requests = (
        filter_open_requests(planned)
        .filter(col(RATING) > 0)
        .select(*CIRCUIT_KEY, "der_id", amount, position)
    )
    eligible_requests = lookup_join(requests, budgets, CIRCUIT_KEY, "inner").dropna(
        subset=["amount", "budget"]
    )
    queues = eligible_requests.withColumn("is_unplaced", col("position").isNull())
    return allocate_first_fit(
        queues, CIRCUIT_KEY, ["is_unplaced", "position", "der_id"]
    ).select(
        "der_id",
        *CIRCUIT_KEY,
        "turn_no",
        col("amount").alias("requested_w"),
        "fits",
        col("remaining").alias("remaining_w"),
    )
