"""Maintain the table that feeds the data portals with the latest released estimate for each reference date."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendspark.checkpoints import materialize
from trendspark.functions.times import date_literal
from trendspark.jobs.layout import dated_name
from trendspark.operators.publication import PORTAL_COLUMNS
from trendspark.operators.runs import filter_by_production_date
from trendspark.problems import report
from trendspark.sources.locations import Location
from trendspark.sources.versions import KeyedTable

PORTAL_KEY = ["location", "disease", "reference_date"]


def portal_table(root: Location) -> KeyedTable:
    """Return the portal table. ``n_versions`` is the number of releases with an estimate for each key."""
    return KeyedTable(root, {**PORTAL_COLUMNS, "n_versions": "bigint"}, PORTAL_KEY)


def load_releases(table: KeyedTable, source_df: DataFrame) -> list[date]:
    """Upsert each production date that has not been loaded, oldest first, and return the dates loaded.

    Each release is committed as one table version, so an interruption loses at most the release in progress.
    """
    source_df = materialize(source_df)
    releases = (
        source_df.groupBy("production_date").agg(F.min("reference_date")).collect()
    )
    loaded_dates = []
    for production_date, min_reference_date in sorted(releases):
        version = int(dated_name(production_date))
        if table.versions.has(version):
            continue
        # A release only restates its most recent weeks, so skip reading older rows.
        existing_df = (
            table.read()
            .filter(F.col("reference_date") >= date_literal(min_reference_date))
            .select(*PORTAL_KEY, "n_versions")
        )
        updates_df = filter_by_production_date(source_df, production_date).join(
            existing_df, PORTAL_KEY, "left"
        )
        if table.upsert(
            version,
            updates_df.withColumn("n_versions", F.coalesce("n_versions", F.lit(0)) + 1),
        ):
            loaded_dates.append(production_date)
        else:
            report(
                f"Skipped the release of {production_date}: a later one is already loaded"
            )
    return loaded_dates
