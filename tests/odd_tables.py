"""Small input tables with every flaw that the schemas allow. All values are made up for the tests."""

import json
import math
import random
from datetime import date, datetime, timedelta, timezone
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import arrow_table
from trendspark.sources.schemas import TABLES

PLACES = ["US", "AA", "BB", "CC", "DD", "EE", "FF", "us", ' É,"x" ', ""]
DISEASES = ["COVID-19", "Influenza", "_RSV/é+ *"]
WEEKS = [date(2025, 1, 15), date(2025, 1, 22), date(2025, 1, 29)]
SNAPSHOTS = [date(2025, 1, 4), *WEEKS, date(2025, 2, 5)]
EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, -1.0, 1.0, 0.0, -0.0]
INVALID_TIMESTAMPS = [
    None,
    "",
    "2025-01-29 10:00:00",
    "2025-02-30T10:00:00Z",
    "2025-01-29T24:00:00",
    "2025-01-29T10:00:00\n",
]


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write all input tables as Parquet. Any missing from ``tables`` are written empty."""
    for name, columns in TABLES.items():
        pq.write_table(
            arrow_table(tables.get(name, []), columns),
            data_dir / f"{name}.parquet",
            row_group_size=2000,
        )
    return str(data_dir)


class EdgeCaseTableGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def build(self) -> dict[str, list[dict]]:
        tasks = list(self.tasks())
        orphan = {**tasks[0], "job_id": "no-metadata"}
        tables_allowing_duplicates = {
            "task_metadata": tasks,
            "task_samples": [
                row
                for task in [*tasks, orphan]
                if self.chance(0.95)
                for row in self.samples(task)
            ],
            "task_summaries": [
                row
                for task in [*tasks, orphan]
                if self.chance(0.95)
                for row in self.summaries(task)
            ],
            "task_diagnostics": [
                row
                for task in tasks
                if self.chance(0.9)
                for row in self.diagnostics(task)
            ],
            "visit_snapshots": list(self.snapshots()),
            "review_exclusions": list(self.exclusions()),
            "map_borders": [
                {"id": self.pick(range(24)), "neighbor_id": self.pick(range(24))}
                for _ in range(30)
            ],
            "index_versions": list(self.index_versions()),
        }
        tables = {
            name: rows + self.random.sample(rows, len(rows) // 20 + 1)
            for name, rows in tables_allowing_duplicates.items()
        }
        tables |= {
            "experiment_files": list(self.files()),
            "map_shapes": list(self.shapes()),
            "release_requests": list(self.requests()),
        }
        for rows in tables.values():
            self.random.shuffle(rows)
        return tables

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def pick(self, values):
        return self.random.choice(list(values))

    def mostly(self, default, edge_cases, probability: float = 0.04):
        return self.pick(edge_cases) if self.chance(probability) else default

    def instant(self, day: date) -> datetime:
        minutes = self.pick([-1, 0, 600, 600, 630, 661, 1080, 1081, 2000, 2880, 2881])
        return datetime(day.year, day.month, day.day, tzinfo=timezone.utc) + timedelta(
            minutes=minutes
        )

    def spelled(self, timestamp: datetime) -> str:
        offset_minutes, suffix = self.pick(
            [(0, ""), (0, "Z"), (0, "+0000"), (-300, "-05:00"), (330, "+0530")]
        )
        return (timestamp + timedelta(minutes=offset_minutes)).strftime(
            "%Y-%m-%dT%H:%M:%S"
        ) + suffix

    def tasks(self):
        attempts = ["a", "b =%/:*[é]", "c"]
        for week, disease, geo_value, attempt in product(
            [date(2025, 1, 3), *WEEKS], DISEASES, PLACES, attempts
        ):
            is_common = disease != DISEASES[-1] and week in WEEKS
            if self.chance(
                (0.95 if attempt == "a" else 0.3) * (1 if is_common else 0.25)
            ):
                run_at = self.instant(week)
                yield {
                    "job_id": f"{disease[:3]}-{week}-{attempt}",
                    "task_id": f"{geo_value}_task",
                    "disease": disease,
                    "geo_value": geo_value,
                    "production_date": self.mostly(week, [None]),
                    "report_date": self.mostly(
                        week, [week - timedelta(7), week + timedelta(1)]
                    ),
                    "run_at": self.mostly(
                        self.spelled(run_at), INVALID_TIMESTAMPS, 0.08
                    ),
                    "model": self.pick(["gp", "gp", " walk\r\n2", "", None]),
                    "created_at": self.mostly(
                        run_at,
                        [run_at + timedelta(3), run_at + timedelta(microseconds=1)],
                        0.1,
                    ),
                }

    def cells(self, task: dict, variables: list[str]):
        for variable in variables:
            for time, lag_days in enumerate(
                [*range(17, -3, -1), *self.mostly([], [[400], [700_000]], 0.05)]
            ):
                for _ in range(self.mostly(1, [0, 2], 0.03)):
                    yield {
                        "job_id": task["job_id"],
                        "task_id": task["task_id"],
                        "geo_value": self.mostly(task["geo_value"], PLACES, 0.01),
                        "disease": self.mostly(task["disease"], DISEASES, 0.01),
                        "_variable": variable,
                        "time": self.mostly(time, [99]),
                        "reference_date": task["report_date"] - timedelta(lag_days),
                    }

    def samples(self, task: dict):
        base_rt = self.pick([0.8, 0.95, 1.0, 1.1, 1.3, 1.3])
        for draw in range(
            12 if task["geo_value"] == "US" else self.pick([1, 4, 5, 10])
        ):
            for row in self.cells(
                task, ["Rt", "expected_nowcast_cases", *["rt"] * self.chance(0.05)]
            ):
                value = (20 * base_rt + self.pick(range(-3, 4))) / (
                    20 if row["_variable"] == "Rt" else 1
                )
                yield {
                    **row,
                    "_chain": draw % 3,
                    "_draw": draw,
                    "value": self.mostly(value, EDGE_CASE_NUMBERS),
                }

    def summaries(self, task: dict):
        base_rt = self.pick([0.8, 1.0, 1.2])
        for width in [0.5, 0.95]:
            variables = [
                name
                for name in ["Rt", "expected_obs_cases", "expected_nowcast_cases"]
                if self.chance(0.95)
            ]
            for row in self.cells(
                task, [*variables, *["growth_rate"] * self.chance(0.1)]
            ):
                scale = 1 if row["_variable"] == "Rt" else 20
                median = scale * (
                    base_rt
                    + row["reference_date"].day % 4 / 10 * (task["geo_value"] != "FF")
                )
                stats = {
                    "value": median,
                    "_lower": median - scale * width / 4,
                    "_upper": median + scale * width / 4,
                }
                yield {
                    **row,
                    **{
                        name: self.mostly(stat, EDGE_CASE_NUMBERS, 0.02)
                        for name, stat in stats.items()
                    },
                    "_width": self.mostly(
                        width, [0.949999988, 0.8, None, math.nan, 1.0], 0.02
                    ),
                }
        last_observed_date = task["report_date"] - timedelta(
            self.pick([1, 1, 1, 3, 50])
        )
        for row in self.cells(task, ["processed_obs_data"]):
            if row["reference_date"] <= last_observed_date:
                value = self.mostly(float(self.pick(range(15, 25))), EDGE_CASE_NUMBERS)
                yield {**row, "value": value, "_width": self.mostly(None, [0.5])}

    def diagnostics(self, task: dict):
        names = [
            "mean_accept_stat",
            "p_divergent",
            "p_max_treedepth",
            "p_high_rhat",
            "elapsed_seconds",
            "P_DIVERGENT",
        ]
        for name in self.random.choices(names, k=8):
            value = self.mostly(
                self.pick([0.001, 0.01, 0.05, 0.2]), EDGE_CASE_NUMBERS, 0.2
            )
            yield {
                "job_id": task["job_id"],
                "task_id": task["task_id"],
                "diagnostic": name,
                "value": value,
            }

    def snapshots(self):
        for report_date in SNAPSHOTS:
            for facility in range(14):
                min_lag_days = self.pick([-1, 1, 1, 1, 1, 4, 12, 70])
                for lag_days in [*range(min_lag_days, 60), *[380] * self.chance(0.1)]:
                    for disease in ["COVID-19", "Influenza"] * (
                        lag_days // 4 % 7 != facility or self.chance(0.2)
                    ):
                        yield {
                            "report_date": report_date,
                            "reference_date": self.mostly(
                                report_date - timedelta(lag_days), [None], 0.01
                            ),
                            "geo_value": self.mostly(
                                PLACES[facility % 6], [None, PLACES[-2]], 0.01
                            ),
                            "facility_id": self.mostly(facility, [None], 0.01),
                            "disease": self.mostly(
                                disease,
                                ["COVID-19/Omicron", "influenza", "RSV", None],
                                0.08,
                            ),
                            "metric": self.mostly(
                                "count_ed_visits", ["count_admissions", None]
                            ),
                            "value": self.mostly(
                                0 if facility == 5 else 8 + self.chance(0.3),
                                [None, -1, 0, 90],
                            ),
                        }

    def exclusions(self):
        for _ in range(20):
            yield {
                "geo_value": self.pick([*PLACES, "aa", "AA ", None]),
                "disease": self.pick(DISEASES[:2]),
                "production_date": self.pick([*WEEKS, None]),
                "reason": self.pick([None, 'chains "stuck",\nsee notes']),
            }

    def shapes(self):
        for shape_id in range(22):
            yield {
                "id": shape_id,
                "geo_value": self.pick([*PLACES, "never run", None]),
                "region_code": self.pick(["R1", "R1", "R2", "R3", None]),
                "population": self.pick([None, 0, 1000 + shape_id]),
            }

    def index_versions(self):
        created_at = datetime(2025, 1, 22, tzinfo=timezone.utc)
        files = [
            ("production_index/b.csv", 1),
            ("production_index/b.csv", 0),
            ("production_index_a.csv", 1),
        ]
        for name, microseconds in [
            *files,
            ("production_index/c.csv.bak", 2),
            ("drafts/production_index.csv", 2),
        ]:
            current_release_dates = [date(2025, 1, 31)] * self.pick([0, 2])
            for release_date in [
                date(2025, 1, 17),
                date(2025, 1, 24),
                *current_release_dates,
                None,
                None,
            ]:
                yield {
                    "file_name": name,
                    "created_at": created_at + timedelta(microseconds=microseconds),
                    "release_date": release_date,
                    "run_date": self.pick([*WEEKS, None]),
                }

    def requests(self):
        for request_id in range(40):
            week = self.pick(WEEKS)
            start = self.spelled(self.instant(week - timedelta(self.pick([0, 2, 20]))))
            end = self.spelled(self.instant(week))
            yield {
                "request_id": request_id,
                "received_at": self.instant(week + timedelta(1)),
                "release_name": self.mostly("name", [None, ""], 0.1),
                "min_runat": self.mostly(
                    start, [*INVALID_TIMESTAMPS, "1969-12-31T23:59:59"], 0.15
                ),
                "max_runat": self.mostly(
                    end, [*INVALID_TIMESTAMPS, "2999-01-01T00:00:00"], 0.15
                ),
                "prod_date": self.pick([week, None]),
                "overwrite_blobs": self.pick([True, True, True, False, None]),
                "is_prod_run": self.pick([True, True, False, None]),
            }

    def files(self):
        for task_index in range(40):
            task_dir = f"trial {task_index % 3}/tasks/{task_index}"
            metadata = {
                "job_id": self.mostly(
                    "trial", [7, None, " é\n", {"a": [1]}, True], 0.3
                ),
                "task_id": str(task_index),
                "disease": "Influenza",
                self.mostly("geo_value", ["Geo_Value"], 0.1): "AA",
                "production_date": self.mostly(
                    "2025-01-29", [None, "2025-1-29", "2025-02-30", 20250129], 0.3
                ),
                "report_date": "2025-01-29",
                "run_at": self.mostly(
                    self.spelled(self.instant(WEEKS[-1])), INVALID_TIMESTAMPS, 0.2
                ),
                "sampler": {"chains": 4, "job_id": "nested"},
            }
            text = json.dumps(metadata, indent=self.pick([None, 2]))
            duplicate_key_json = text[:-1] + ', "task_id": "last"}'
            malformed_json = [
                None,
                "",
                "[]",
                f"[{text}]",
                text[:40],
                text + "]",
                text + text,
                duplicate_key_json,
            ]
            name = self.mostly(
                "metadata.json",
                ["old_metadata.json", "metadata.json.tmp", "METADATA.JSON"],
                0.1,
            )
            contents = {f"{task_dir}/{name}": self.mostly(text, malformed_json, 0.3)}
            contents |= {
                f"{task_dir}/{log}": self.log()
                for log in ["stdout.log", "stderr.log", "old_stderr.log"]
            }
            for path, content in {
                **contents,
                **({"metadata.json": text} if task_index == 0 else {}),
            }.items():
                yield {
                    "path": path,
                    "created_at": self.instant(WEEKS[-1]),
                    "content": content,
                }

    def log(self) -> str | None:
        def generate_line() -> str:
            level = self.pick(["INFO", "WARN", "ERROR", "WARNING", " WARN"])
            timestamp = self.mostly(
                f"2025-01-29 10:00:{self.pick(range(10, 60))}",
                ["2025-13-01 00:00:00"],
                0.1,
            )
            message = self.pick(
                ["chain 12 took 3.5s", "chain 1 took 40.25s", "", "٣ é  x\r", "a\rb"]
            )
            return f"{level} [{timestamp}] {message}"

        return self.mostly(
            self.pick(["\n", "\r\n"]).join(generate_line() for _ in range(6)),
            [None, ""],
            0.1,
        )
