"""Column expressions for mapping Rt draws to published trend categories."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from trendspark.vocabulary import (
    GROWTH_THRESHOLD,
    NOT_ESTIMATED,
    TREND_BANDS,
    TrendBand,
)


def exceeds(draw: Column, threshold: float = GROWTH_THRESHOLD) -> Column:
    """Return whether a draw is strictly above the threshold: false for null, true for NaN."""
    return F.coalesce(draw > threshold, F.lit(False))


def band_field(
    probability: Column, field: str, bands: Sequence[TrendBand] = TREND_BANDS
) -> Column:
    """Return ``field`` of the band with the smallest upper threshold >= ``probability``, or null if none matches."""
    bounded_bands = [band for band in bands if band.upper_threshold is not None]
    bounded_bands.sort(key=lambda band: band.upper_threshold)
    return F.coalesce(
        *[
            F.when(probability <= band.upper_threshold, getattr(band, field))
            for band in bounded_bands
        ]
    )


def trend_category(
    probability: Column, bands: Sequence[TrendBand] = TREND_BANDS
) -> Column:
    """Map a growth probability to its trend category, or null outside [0, 1]. Upper bounds are inclusive."""
    return F.when(probability >= 0, band_field(probability, "cat", bands))


def fill_not_estimated(category: Column | str) -> Column:
    """Replace a null category with the ``NOT_ESTIMATED`` label used in maps and category counts."""
    return F.coalesce(category, F.lit(NOT_ESTIMATED.cat))
