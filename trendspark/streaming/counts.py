"""Track visit counts as snapshots arrive. Snapshots may arrive in parts and out of order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendspark.checkpoints import materialize
from trendspark.functions.times import date_literal
from trendspark.operators.revisions import explode_comparison_sides, side_total
from trendspark.operators.snapshots import (
    SNAPSHOT_DAY_KEY,
    clean_snapshot,
    aggregate_location_counts,
)
from trendspark.sources.locations import Location
from trendspark.sources.versions import REMOVED_COL
from trendspark.streaming.maintained import StreamingTable
from trendspark.vocabulary import DAY_KEY, DAYS_PER_WEEK

_DAY_KEY_TYPES = {"geo_value": "string", "disease": "string", "reference_date": "date"}


class CurrentCounts(StreamingTable):
    """Daily visit counts from the latest snapshot containing each day. The stored table is the only state."""

    inputs = ("visit_snapshots",)
    columns = {
        **_DAY_KEY_TYPES,
        "report_date": "date",
        "first_report_date": "date",
        "visits": "bigint",
    }
    keys = DAY_KEY
    output_mode = "append"

    def changes(self, batch: DataFrame) -> DataFrame:
        new_counts = materialize(aggregate_location_counts(batch)).withColumns(
            {"first_report_date": F.col("report_date"), "is_new": F.lit(True)}
        )
        affected_dates = [
            date_literal(row.reference_date)
            for row in new_counts.select("reference_date").distinct().collect()
        ]
        existing_counts = (
            self.read()
            .filter(F.col("reference_date").isin(affected_dates))
            .withColumn("is_new", F.lit(False))
        )
        common_aggs = [
            F.min("first_report_date").alias("first_report_date"),
            F.max("is_new").alias("is_new"),
        ]
        return (
            new_counts.unionByName(existing_counts)
            .repartition(*DAY_KEY)
            .groupBy(*SNAPSHOT_DAY_KEY)
            .agg(F.sum("visits").alias("visits"), *common_aggs)
            .groupBy(*DAY_KEY)
            .agg(
                F.max("report_date").alias("report_date"),
                F.max_by("visits", "report_date").alias("visits"),
                *common_aggs
            )
            .filter("is_new")
        )


class RevisionAlerts(StreamingTable):
    """Alerts for daily counts revised downward since the previous week's snapshot; late reports should only add visits.

    An alert requires a decrease of at least ``min_decrease`` visits and ``min_percent`` of the previous count.
    Alerts caused by a partially delivered snapshot are retracted when the rest arrives.
    """

    inputs = ("visit_snapshots",)
    columns = {
        "report_date": "date",
        **_DAY_KEY_TYPES,
        "visits": "bigint",
        "previous_visits": "bigint",
        "decrease": "bigint",
    }
    keys = SNAPSHOT_DAY_KEY

    def __init__(self, root: Location, min_decrease: int = 5, min_percent: int = 20):
        super().__init__(root)
        self.min_decrease = min_decrease
        self.min_percent = min_percent

    def prepare(self, stream: DataFrame) -> DataFrame:
        visits = clean_snapshot(stream).dropna(subset=["geo_value", "reference_date"])
        return (
            explode_comparison_sides(visits, F.date_add("report_date", DAYS_PER_WEEK))
            .groupBy(*SNAPSHOT_DAY_KEY)
            .agg(
                side_total(is_old=False).alias("visits"),
                side_total(is_old=True).alias("previous_visits"),
            )
        )

    def changes(self, batch: DataFrame) -> DataFrame:
        decrease = F.col("decrease")
        previous = F.col("previous_visits")
        should_alert = (decrease >= self.min_decrease) & (
            100 * decrease >= self.min_percent * previous
        )
        active_alerts = self.read().select(
            *SNAPSHOT_DAY_KEY, F.lit(True).alias("is_standing")
        )
        return (
            batch.dropna(subset=["visits", "previous_visits"])
            .withColumn("decrease", previous - F.col("visits"))
            .join(active_alerts, SNAPSHOT_DAY_KEY, "left")
            .filter(should_alert | F.col("is_standing"))
            .withColumn(REMOVED_COL, ~should_alert)
        )
