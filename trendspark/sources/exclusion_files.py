"""Read the list of series to exclude from a release, which analysts maintain manually."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendspark.functions.times import parse_date
from trendspark.sources.locations import Location
from trendspark.sources.schemas import REVIEW_EXCLUSIONS, require_columns
from trendspark.vocabulary import RUN_KEY


def read_exclusions(file: Location) -> DataFrame:
    """Read exclusions from Parquet or a CSV with a header, matching columns by name. Unparseable dates become null."""
    if not file.name.endswith(".csv"):
        df = file.spark.read.parquet(file.pattern)
        return require_columns(
            df, {name: REVIEW_EXCLUSIONS[name] for name in RUN_KEY}, "exclusions"
        )
    df = file.spark.read.csv(file.pattern, header=True, multiLine=True, escape='"')
    validated_df = require_columns(df, dict.fromkeys(RUN_KEY, "string"), "exclusions")
    return validated_df.withColumn(
        "production_date", parse_date(F.col("production_date"))
    )
