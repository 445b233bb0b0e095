"""Build one self-contained document per anomaly report panel, with arrays in plotting order.

Array size depends on the number of days and interval widths in a series, not on the number of locations.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendspark.functions.labels import panel_title
from trendspark.operators import review
from trendspark.operators.joins import union_by_name
from trendspark.operators.snapshots import CURRENT_COUNT_COL, PREVIOUS_COUNT_COL
from trendspark.operators.summaries import COUNT_VARIABLES, WIDE_KEY
from trendspark.sources.schemas import Columns, to_ddl
from trendspark.vocabulary import DISEASES, NATIONAL_GEO_VALUE, NOWCAST, SERIES_KEY

# Entries are sorted by their fields from left to right.
ENTRY_FIELDS = {
    "geo_value": "string",
    "reference_date": "date",
    "time": "int",
    **dict.fromkeys(["_width", "value", "_lower", "_upper"], "double"),
}
VISIT_DAY_FIELDS = {
    "reference_date": "date",
    **dict.fromkeys([CURRENT_COUNT_COL, PREVIOUS_COUNT_COL], "bigint"),
    **dict.fromkeys(COUNT_VARIABLES, "double"),
}
_ARRAY_FIELDS = {
    "rt": ENTRY_FIELDS,
    "intervals": ENTRY_FIELDS,
    "visits": VISIT_DAY_FIELDS,
}

DOCUMENT_COLUMNS = {
    **dict.fromkeys(["panel_geo", "disease", "title"], "string"),
    **{
        name: f"array<struct<{to_ddl(fields)}>>"
        for name, fields in _ARRAY_FIELDS.items()
    },
}


def build_panel_documents(
    inputs: review.ReviewInputs, diseases: Sequence[str] = DISEASES
) -> DataFrame:
    """Return one row per location and disease with three arrays, each sorted by date, time and interval width.

    ``rt`` holds the national summaries up to the report date, followed by the location's. ``intervals`` holds the
    nowcast bounds up to the last observed day, and ``visits`` holds the five series of the visit chart.
    """
    is_national = F.col("geo_value") == NATIONAL_GEO_VALUE
    max_aggs = [F.max(name).alias(name) for name in ("value", "_lower", "_upper")]
    rt = (
        review.filter_chart_rt(inputs.summaries, inputs.report_date, diseases)
        .groupBy(*WIDE_KEY)
        .agg(*max_aggs)
    )
    bounds = {
        "value": F.lit(None),
        "_lower": F.col(f"_lower_{NOWCAST}"),
        "_upper": F.col(f"_upper_{NOWCAST}"),
    }
    series = {
        "rt": rt.filter(~is_national),
        "intervals": review.interval_series(inputs.nowcast_intervals).withColumns(
            bounds
        ),
        "visits": review.observation_series(
            inputs.observations.filter(F.col("is_total") == is_national)
        ),
    }
    panel_arrays = (
        union_by_name(
            df.select(*SERIES_KEY, _build_entry_struct(_ARRAY_FIELDS[name]).alias(name))
            for name, df in series.items()
        )
        .groupBy(*SERIES_KEY)
        .agg(*[_collect_sorted(F.col(name)).alias(name) for name in _ARRAY_FIELDS])
    )
    national_rt = (
        rt.filter(is_national)
        .groupBy("disease")
        .agg(_collect_sorted(_build_entry_struct(ENTRY_FIELDS)).alias("national"))
    )
    # The national table has at most one row per requested disease, so it is safe to broadcast.
    panels = review.build_panel_keys(inputs.summaries, diseases).join(
        panel_arrays, SERIES_KEY, "left"
    )
    return panels.join(F.broadcast(national_rt), "disease", "left").select(
        F.col("geo_value").alias("panel_geo"),
        "disease",
        panel_title(F.col("geo_value"), F.col("disease")).alias("title"),
        F.concat(
            _coalesce_to_empty_array("national"), _coalesce_to_empty_array("rt")
        ).alias("rt"),
        *[
            _coalesce_to_empty_array(name).alias(name)
            for name in ("intervals", "visits")
        ],
    )


def explode_chart_entries(documents: DataFrame) -> DataFrame:
    """Explode the ``rt`` and ``intervals`` arrays into rows with their ``chart`` and 1-based ``position``."""
    charts = F.create_map(F.lit("rt"), "rt", F.lit("intervals"), "intervals")
    return (
        documents.select(
            "panel_geo", "disease", F.explode(charts).alias("chart", "entries")
        )
        .select(
            "panel_geo",
            "disease",
            "chart",
            F.posexplode("entries").alias("index", "entry"),
        )
        .select(
            "panel_geo",
            "disease",
            "chart",
            (F.col("index") + 1).alias("position"),
            "entry.*",
        )
    )


def _build_entry_struct(fields: Columns) -> Column:
    return F.struct(
        *[F.col(name).cast(dtype).alias(name) for name, dtype in fields.items()]
    )


def _collect_sorted(entry: Column) -> Column:
    return F.sort_array(F.collect_list(entry))


def _coalesce_to_empty_array(name: str) -> Column:
    return F.coalesce(name, F.array())
