"""DuckDB SQL reference implementations of :mod:`trendspark.plans.maps`."""

from trendspark.plans.shared_sql import (
    CURRENT_TRENDS,
    RUN_SUMMARIES,
    SELECTED_RUNS,
    WIDTH_50,
    LATEST_WEEKLY_RUNS,
)
from trendspark.plans.trends_sql import BANDS

_SHAPE_DISEASE_PAIRS = "slots AS (SELECT id, unnest(['COVID-19', 'Influenza']) AS disease, geo_value FROM map_shapes)"

_BORDERS = """borders AS (
    SELECT * FROM (SELECT id, neighbor_id FROM map_borders UNION SELECT neighbor_id, id FROM map_borders)
    WHERE id <> neighbor_id AND id IN (SELECT id FROM map_shapes) AND neighbor_id IN (SELECT id FROM map_shapes))"""

TREND_MAP_TABLE = f"""
WITH {SELECTED_RUNS}, {CURRENT_TRENDS}, {BANDS}, {_SHAPE_DISEASE_PAIRS}
SELECT id, disease, geo_value, p_growing, coalesce(cat, 'Not Estimated') AS cat, coalesce(hex, '#ffffff') AS hex,
    upper_threshold
FROM slots LEFT JOIN trends USING (geo_value, disease) LEFT JOIN bands ON cat = category
"""

POPULATION_BY_TREND = f"""
WITH {LATEST_WEEKLY_RUNS}, {CURRENT_TRENDS},
labelled AS (
    SELECT production_date, disease, region_code, population, coalesce(category, 'Not Estimated') AS category
    FROM (SELECT DISTINCT production_date, disease FROM runs) CROSS JOIN map_shapes
    LEFT JOIN trends USING (production_date, disease, geo_value)),
tally AS (
    SELECT production_date, disease, grouping(region_code) = 1 AS is_total, region_code, category,
        count(*) AS n_shapes, coalesce(sum(population), 0)::BIGINT AS population
    FROM labelled GROUP BY production_date, disease, category, ROLLUP (region_code))
SELECT *, population / nullif(sum(population) OVER (PARTITION BY production_date, disease, is_total, region_code), 0)
    AS share
FROM tally
"""

GROWING_CLUSTERS = f"""
WITH RECURSIVE {LATEST_WEEKLY_RUNS}, {CURRENT_TRENDS}, {_BORDERS},
growing AS (
    SELECT production_date, disease, id, population FROM trends JOIN map_shapes USING (geo_value)
    WHERE p_growing > 0.75),
linked AS (
    SELECT production_date, disease, id, id AS other, population FROM growing
    UNION
    SELECT l.production_date, l.disease, l.id, g.id, g.population
    FROM linked l JOIN borders b ON b.id = l.other
    JOIN growing g ON g.id = b.neighbor_id AND g.production_date = l.production_date AND g.disease = l.disease)
SELECT production_date, disease, id, min(other) AS cluster_id, count(*) AS n_shapes,
    coalesce(sum(population), 0)::BIGINT AS cluster_population
FROM linked GROUP BY ALL
"""

DISTANCE_TO_GROWTH = f"""
WITH RECURSIVE {SELECTED_RUNS}, {CURRENT_TRENDS}, {_BORDERS}, {_SHAPE_DISEASE_PAIRS},
walks AS (
    SELECT disease, id, 0 AS hops, id AS source_id FROM slots JOIN trends USING (geo_value, disease)
    WHERE p_growing > 0.90::DOUBLE
    UNION ALL
    SELECT disease, neighbor_id, hops + 1, min(source_id) FROM walks JOIN borders USING (id)
    WHERE hops < (SELECT count(*) FROM map_shapes) GROUP BY ALL)
SELECT disease, id, min(hops) AS hops, arg_min(source_id, hops) AS source_id
FROM slots LEFT JOIN walks USING (disease, id) GROUP BY ALL
"""

SMOOTH_RT_OVER_BORDERS = f"""
WITH RECURSIVE {SELECTED_RUNS}, {RUN_SUMMARIES}, {_BORDERS},
nodes AS MATERIALIZED (
    SELECT disease, id, max(value) AS rt_median FROM summaries JOIN map_shapes USING (geo_value)
    WHERE _variable = 'Rt' AND {WIDTH_50} AND reference_date = DATE '2025-01-28' AND isfinite(value) GROUP BY ALL),
sweeps AS (
    SELECT 0 AS sweep, *, 0::BIGINT AS n_neighbors, rt_median AS rt_smoothed FROM nodes
    UNION ALL
    SELECT own.sweep + 1, own.disease, own.id, own.rt_median, count(other.id),
        coalesce((own.rt_median + avg(other.rt_smoothed)) / 2, own.rt_median)
    FROM sweeps own LEFT JOIN borders ON borders.id = own.id
    LEFT JOIN sweeps other ON other.id = neighbor_id AND other.disease = own.disease
    WHERE own.sweep < 60 GROUP BY own.sweep, own.disease, own.id, own.rt_median)
SELECT * EXCLUDE (sweep) FROM sweeps WHERE sweep = 60
"""
