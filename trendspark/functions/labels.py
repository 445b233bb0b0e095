"""Column expressions for disease names, file paths and chart labels."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from trendspark.vocabulary import DISEASE_ALIASES


def canonical_disease(
    disease: Column, aliases: Mapping[str, str] = DISEASE_ALIASES
) -> Column:
    """Map a disease alias to its canonical name. Only exact matches are replaced."""
    return F.coalesce(
        *[F.when(disease == alias, canonical) for alias, canonical in aliases.items()],
        disease,
    )


def artifact_path(job_id: Column, kind: str, task_id: Column) -> Column:
    """Build the model store path of a task's samples or summaries. Return null if either ID is null."""
    return F.concat(job_id, F.lit(f"/{kind}/"), task_id, F.lit(".parquet"))


def job_folder(path: Column) -> Column:
    """Return the top-level folder of a model store path, or null for a file at the root."""
    return F.when(path.contains("/"), F.substring_index(path, "/", 1))


def series_label(geo_value: Column, kind: Column | str) -> Column:
    """Build the legend label for a line or band in an Rt chart, such as ``US 95% Width``."""
    return F.concat(geo_value, F.lit(" "), F.lit(kind))


def ribbon_label(width: Column) -> Column:
    """Build the legend label for a nowcast band, rounding to two decimals so float and double widths match."""
    return F.concat(F.lit("Est. Total Interval: "), F.round(width, 2).cast("string"))


def panel_title(geo_value: Column, disease: Column) -> Column:
    """Build the title of a location's panel in the review report."""
    return F.concat(geo_value, F.lit(": "), disease, F.lit(" ED Visits"))
