"""A tiny store of model output as files. All values are made up for the tests."""

import json
import os
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import arrow_table, day
from trendspark.operators.runs import RunWindow
from trendspark.sources.schemas import SNAPSHOT_FILE, TASK_SAMPLES, TASK_SUMMARIES
from trendspark.sources.snapshot_files import get_snapshot_path
from trendspark.vocabulary import MODEL_INPUT, NOWCAST, REPORTED, RT, TASK_KEY

WINDOW = RunWindow(datetime(2025, 1, 29), datetime(2025, 1, 31))
DAYS = [day(27), day(28)]


def write_file(path: Path, table: pa.Table) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, path)


def write_task(
    store: Path,
    job_id: str,
    place: str,
    disease: str = "Influenza",
    draws=(1.1, 1.2),
    run_at: str = "2025-01-29T10:00:00+0000",
    kinds=("samples", "summaries"),
    change=lambda table: table,
) -> None:
    """Write one task's model output, using ``place`` as the task ID. ``change`` transforms each Arrow table."""
    series_key = {"geo_value": place, "disease": disease}
    dates = {"production_date": "2025-01-29", "report_date": "2025-01-29"}
    metadata_path = store / job_id / "tasks" / place / "metadata.json"
    metadata_path.parent.mkdir(parents=True, exist_ok=True)
    metadata = {
        "job_id": job_id,
        "task_id": place,
        **series_key,
        **dates,
        "run_at": run_at,
        "model": "gp",
        "seed": 7,
    }
    metadata_path.write_text(json.dumps(metadata, indent=2))
    os.utime(metadata_path, (datetime.fromisoformat(run_at).timestamp(),) * 2)

    base_rows = [
        {**series_key, "time": time, "reference_date": ref_date}
        for time, ref_date in enumerate(DAYS)
    ]
    samples = [
        {**row, "_variable": RT, "_draw": n, "value": value}
        for row in base_rows
        for n, value in enumerate(draws)
    ]
    summaries = [{**row, "_variable": MODEL_INPUT, "value": 5} for row in base_rows] + [
        {
            **row,
            "_variable": variable,
            "_width": width,
            "value": 1,
            "_lower": 1 - width,
            "_upper": 1 + width,
        }
        for row in base_rows
        for variable in (RT, REPORTED, NOWCAST)
        for width in (0.5, 0.95)
    ]
    tables = {
        "samples": arrow_table(samples, TASK_SAMPLES),
        "summaries": arrow_table(summaries, TASK_SUMMARIES),
    }
    for kind in kinds:
        write_file(
            store / job_id / kind / f"{place}.parquet",
            change(tables[kind].drop_columns(TASK_KEY)),
        )


def write_snapshots(root: Path, geo_values=("AA", "BB")) -> None:
    for report_date in (day(22), day(29)):
        visits = [
            {
                "reference_date": ref_date,
                "geo_value": geo_value,
                "disease": "Influenza",
                "metric": "count_ed_visits",
                "value": 5,
            }
            for ref_date in [day(20), *DAYS]
            for geo_value in geo_values
            if ref_date < report_date
        ]
        write_file(
            root / get_snapshot_path(report_date), arrow_table(visits, SNAPSHOT_FILE)
        )
