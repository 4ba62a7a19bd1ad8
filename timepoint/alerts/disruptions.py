"""Route disruption periods derived from service alerts, and their impact on delays."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, stack, try_divide, when

from timepoint.alerts.history import ALERT_KEY, filter_valid_alerts
from timepoint.catalog.feeds import with_agency
from timepoint.functions.clock import epoch_to_timestamp, epochs_to_timestamps
from timepoint.functions.filters import all_positive, all_not_null
from timepoint.operators.scan import before, group_aggregate, scan
from timepoint.operators.spells import sessionize_intervals


def get_alert_periods(alerts_df: DataFrame) -> DataFrame:
    """Return the active period per alert and route. Missing bounds default to its first and last snapshot times."""

    def positive_or_null(name: str) -> Column:
        return when(all_positive(name), col(name))

    return (
        filter_valid_alerts(alerts_df)
        .withColumn("route_id", coalesce("route_id", "trip_route_id"))
        .filter(all_not_null("route_id"))
        .groupBy(*ALERT_KEY, "route_id")
        .agg(
            coalesce(
                F.min(positive_or_null("active_period_start")), F.min("feed_timestamp")
            ).alias("period_start"),
            coalesce(
                F.max(positive_or_null("active_period_end")), F.max("feed_timestamp")
            ).alias("period_end"),
        )
        .filter(col("period_end") > col("period_start"))
    )


def merge_alert_periods(alerts_df: DataFrame) -> DataFrame:
    """Merge each route's overlapping or adjacent alert periods into continuous disruptions."""
    route_key = ["feed_base64", "route_id"]
    start = F.min("period_start")
    end = F.max("period_end")
    return (
        sessionize_intervals(
            get_alert_periods(alerts_df),
            route_key,
            ["period_start", "entity_id"],
            "period_end",
            max_gap=0,
        )
        .groupBy(*route_key, "chain_no")
        .agg(
            epoch_to_timestamp(start).alias("disrupted_from"),
            epoch_to_timestamp(end).alias("disrupted_until"),
            (end - start).alias("duration_s"),
            count("*").alias("alert_count"),
        )
        .drop("chain_no")
    )


def compute_delay_impact(
    alerts_df: DataFrame, trip_updates_df: DataFrame, inventory_df: DataFrame
) -> DataFrame:
    """Compute a route's mean delay during and outside each alert's active period.

    Joining alerts to observations would fan out rows wherever alerts overlap. Instead, each period's totals
    are the difference between the route's cumulative sums at its end and start boundaries.
    """
    route_key = ["agency_id", "route_id"]
    period_columns = [*ALERT_KEY, "route_id", "agency_id", "period_start", "period_end"]
    valid_df = trip_updates_df.filter(
        all_not_null("route_id", "trip_id", "trip_delay")
        & all_positive("feed_timestamp")
    )
    observations_df = (
        with_agency(valid_df, inventory_df)
        .select(
            *route_key, "trip_id", "trip_delay", col("feed_timestamp").alias("second")
        )
        .distinct()
        .groupBy(*route_key, "second")
        .agg(
            count("*").alias("count"),
            F.sum("trip_delay").alias("delay"),
            lit(1).alias("turn"),
        )
    )
    bounds = stack(lit(2), "period_start", lit(-1), "period_end", lit(1)).alias(
        "second", "sign"
    )
    # Boundaries sort before observations with the same timestamp, so periods are half-open: [start, end).
    bounds_df = with_agency(get_alert_periods(alerts_df), inventory_df).select(
        *period_columns, bounds, lit(0).alias("turn")
    )
    folds = {}
    for metric in ("count", "delay"):
        folds |= {
            f"{metric}_before": before(F.sum, metric),
            f"{metric}_overall": group_aggregate(F.sum, metric),
        }
    totals_df = scan(
        bounds_df.unionByName(observations_df, allowMissingColumns=True),
        route_key,
        ["second", "turn"],
        folds,
    )

    def sum_during(metric: str) -> Column:
        return coalesce(F.sum(col("sign") * col(f"{metric}_before")), lit(0))

    def sum_outside(metric: str) -> Column:
        return F.max(f"{metric}_overall") - sum_during(metric)

    return (
        totals_df.filter(all_not_null("sign"))
        .groupBy(
            *period_columns[:-2], *epochs_to_timestamps("period_start", "period_end")
        )
        .agg(
            sum_during("count").alias("observations_during"),
            try_divide(sum_during("delay"), sum_during("count")).alias(
                "mean_delay_during_s"
            ),
            try_divide(sum_outside("delay"), sum_outside("count")).alias(
                "mean_delay_outside_s"
            ),
        )
    )
