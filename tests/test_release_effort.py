"""Tests that a release avoids redundant work on large inputs without changing its output."""

import math
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.model_output import WINDOW, write_task
from tests.support import assert_same_rows, day, collect_rows
from trendspark.jobs import merge
from trendspark.jobs.release import (
    ReleaseRequest,
    read_trends,
    release_inventory,
    run_release,
)
from trendspark.jobs.report import REPORT_TABLES, publish_report, read_report_table
from trendspark.operators.trends import row_tallies
from trendspark.settings import MAX_SCANNED_FILES
from trendspark.sources import sinks
from trendspark.sources.locations import sanitize_path_segment
from trendspark.sources.model_store import FileStore
from trendspark.sources.schemas import VISIT_SNAPSHOTS
from trendspark.sources.sinks import publish_partitions, read_output, writer
from trendspark.sources.small_files import read_preaggregated_rows
from trendspark.vocabulary import DISEASES, VISIT_METRIC


@pytest.fixture
def build(root):
    request = ReleaseRequest("2025-01-31", WINDOW, day(29), review_report=False)
    return lambda: run_release(
        request, FileStore(root / "store"), root / "out", today=day(30)
    ).release


def test_compacted_draws_are_preaggregated_before_reaching_spark(
    build, tmp_path, lower_limit, monkeypatch
):
    def nullify_geo_value(rows: pa.Table) -> pa.Table:
        return rows.drop_columns("geo_value").append_column(
            "geo_value", pa.nulls(len(rows), pa.string())
        )

    def spy_row_tallies(df, keys, **options):
        input_row_counts.append(df.count())
        return row_tallies(df, keys, **options)

    input_row_counts = []
    lower_limit(MAX_SCANNED_FILES, 0)
    monkeypatch.setattr(merge, "row_tallies", spy_row_tallies)
    write_task(
        tmp_path / "store",
        "job",
        "AA",
        draws=[0.5, 1.0, None, -math.inf, 0.9, math.nan, 1.5, math.inf] * 100,
    )
    write_task(
        tmp_path / "store",
        "job",
        "BB",
        draws=[math.nan, None, None, None],
        change=nullify_geo_value,
    )
    release = build()
    assert max(input_row_counts) < 30
    expected = [
        (geo_value, day(n), p_growing)
        for geo_value, p_growing in {"AA": 3 / 8, None: 1 / 4}.items()
        for n in (27, 28)
    ]
    assert_same_rows(
        read_trends(release).select("geo_value", "reference_date", "p_growing"),
        expected,
    )
    assert_same_rows(
        release_inventory(release).select("task_id", "n_samples"),
        [("AA", 1600), ("BB", 8)],
    )

    read_output(release.samples).filter("task_id = 'BB'").write.parquet(
        release.samples.uri, mode="append"
    )
    mixed_df = read_preaggregated_rows(release.samples, {"task_id": "string"})
    assert_same_rows(mixed_df, [("AA", 1600), ("BB", 8), *[("BB", 1)] * 8])


def test_report_scans_visits_once_per_snapshot(spark, build, tmp_path):
    write_task(tmp_path / "store", "job", "AA")
    n_rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_rows_read.add(len(batch))
            yield batch

    visit = {
        "reference_date": day(20),
        "geo_value": "AA",
        "disease": "Influenza",
        "metric": VISIT_METRIC,
        "value": 1,
    }
    report_date = F.when(F.col("id") % 2 == 0, day(22)).otherwise(day(29))
    visits_df = spark.range(800, numPartitions=8).withColumns(
        {name: F.lit(value) for name, value in visit.items()}
    )
    visits_df = visits_df.withColumn("report_date", report_date)
    release = build()
    assert (
        publish_report(release, visits_df.mapInArrow(count_rows, visits_df.schema))
        == []
    )
    assert n_rows_read.value < 3 * 800
    counts_df = read_report_table(release.report, "observations").select(
        "raw_obs_data", "raw_obs_data_prev_wk"
    )
    assert collect_rows(counts_df) == [(400, 400)] * 2


def test_charts_end_at_latest_visit_date_regardless_of_disease_filter(
    build, table, tmp_path
):
    write_task(tmp_path / "store", "job", "AA")
    visit = {
        "report_date": day(29),
        "geo_value": "AA",
        "metric": VISIT_METRIC,
        "value": 1,
    }
    end_dates = {"Influenza": day(20), "COVID-19": day(27)}
    visits_df = table(
        VISIT_SNAPSHOTS,
        *[
            {**visit, "disease": name, "reference_date": end}
            for name, end in end_dates.items()
        ],
    )
    release = build()
    for diseases in (DISEASES, ["Influenza"]):
        problems = publish_report(release, visits_df, diseases=diseases, overwrite=True)
        assert problems == ["There is no snapshot of 2025-01-22"]
        assert set(
            collect_rows(
                read_report_table(release.report, "intervals"), "reference_date"
            )
        ) == {(day(27),)}
        assert set(collect_rows(read_report_table(release.report, "ribbons"), "x")) == {
            (day(27),)
        }


def test_report_write_does_not_encode_or_sort_by_disease(
    build, table, tmp_path, monkeypatch
):
    def spy_writer(df, name):
        plans.append(df._jdf.queryExecution().analyzed().toString())
        return writer(df, name)

    write_task(tmp_path / "store", "job", "AA")
    plans, release = [], build()
    monkeypatch.setattr(sinks, "writer", spy_writer)
    publish_report(release, table(VISIT_SNAPSHOTS))
    assert len(plans) == len(REPORT_TABLES)
    for plan in plans:
        assert "base64" not in plan and "disease" not in re.match("Sort .*", plan)[0]


@pytest.mark.parametrize("only", [["b/é", "", "absent", "b/é"], ["1"], []])
def test_publishes_only_requested_partitions_with_all_rows_sorted(
    table, root, tmp_path, only
):
    def get_target_path(key):
        return root / f"of_{sanitize_path_segment(key)}.parquet"

    keys = ["", "1", "b/é", None]
    df = table(
        "key string, value int",
        *[(key, value) for value in (2, None, 1, 2) for key in keys],
    )
    written = publish_partitions(
        df, "key", root, get_target_path, order_by=["value", "key"], only=only
    ).written
    assert written.keys() == {*only} - {"absent"}
    for key, target in written.items():
        actual = pq.read_table(sorted((tmp_path / target.name).glob("part-*")))
        assert actual.to_pydict() == {"key": [key] * 4, "value": [None, 1, 2, 2]}
