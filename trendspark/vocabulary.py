"""Names and thresholds shared by the model output, visit snapshots and public releases."""

from typing import NamedTuple

# A task is one model fit. A rerun keeps the task_id and gets a new job_id.
TASK_KEY = ["job_id", "task_id"]
# A series is one disease in one location.
SERIES_KEY = ["geo_value", "disease"]
DAY_KEY = ["geo_value", "disease", "reference_date"]
# A weekly release includes only one task per key.
RUN_KEY = ["production_date", "geo_value", "disease"]

NATIONAL_GEO_VALUE = "US"

# The diseases that are reviewed and mapped, and legacy names still found in snapshots.
DISEASES = ("COVID-19", "Influenza")
DISEASE_ALIASES = {"COVID-19/Omicron": "COVID-19"}

VISIT_METRIC = "count_ed_visits"

# Values of `_variable`: the reproduction number, the model's input counts, and its estimates
# of visits reported so far and of total visits once reporting is complete.
RT = "Rt"
MODEL_INPUT = "processed_obs_data"
REPORTED = "expected_obs_cases"
NOWCAST = "expected_nowcast_cases"

# Values of `_width`: the probability mass inside an interval.
INNER_INTERVAL_WIDTH = 0.5
OUTER_INTERVAL_WIDTH = 0.95

# An epidemic is growing when Rt is strictly above this threshold.
GROWTH_THRESHOLD = 1.0

# Snapshots and releases are weekly, and reviews use an eight-week lookback window.
DAYS_PER_WEEK = 7
LOOKBACK_DAYS = 56
RELEASE_WEEKDAY = "Friday"


class TrendBand(NamedTuple):
    """A trend category: growth probabilities above ``lower_threshold`` up to ``upper_threshold``."""

    cat: str
    hex: str
    lower_threshold: float | None
    upper_threshold: float | None


# The published trend categories with their map colours, from lowest to highest.
DECLINING = TrendBand("Declining", "#006166", 0.0, 0.10)
LIKELY_DECLINING = TrendBand("Likely Declining", "#3bbbb0", 0.10, 0.25)
NOT_CHANGING = TrendBand("Not Changing", "#bdbdbd", 0.25, 0.75)
LIKELY_GROWING = TrendBand("Likely Growing", "#b83d93", 0.75, 0.90)
GROWING = TrendBand("Growing", "#6d085a", 0.90, 1.0)
NOT_ESTIMATED = TrendBand("Not Estimated", "#ffffff", None, None)

TREND_BANDS = (DECLINING, LIKELY_DECLINING, NOT_CHANGING, LIKELY_GROWING, GROWING)
