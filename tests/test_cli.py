import pytest

from tests.model_output import write_file, write_task
from tests.support import arrow_table, data_folder, day, collect_rows
from trendspark.cli import main
from trendspark.operators.publication import RELEASE_COLUMNS
from trendspark.plans.catalog import QUERIES
from trendspark.sources.index_files import IndexFiles
from trendspark.sources.schemas import TASK_SAMPLES
from trendspark.sources.sinks import read_output
from trendspark.streaming.runs import LiveTrends


def test_list_command_prints_every_query_with_description(capsys):
    assert main(["list"]) == 0
    stdout = capsys.readouterr().out
    assert all(
        f"{name}\n    {query.__doc__[:20]}" in stdout for name, query in QUERIES.items()
    )


def test_release_and_publish(spark, root, tmp_path, caplog):
    write_task(tmp_path / "store", "job", "AA")
    write_task(tmp_path / "store", "job", "BB")
    exclusion_lines = [
        "disease,geo_value,production_date",
        "Influenza,BB,2025-01-29",
        "Influenza,AA,29.1.2025",
    ]
    (tmp_path / "exclusions.csv").write_text("\r\n".join(exclusion_lines))
    output_args = ["--output-root", f"{root}/out"]
    release_args = [
        "release",
        "week",
        "2025-01-29",
        "2025-01-31",
        "--model-output",
        f"{root}/store",
        *output_args,
    ]

    with pytest.raises(SystemExit):
        main(release_args, spark)
    release_args.append("--no-report")
    with pytest.raises(SystemExit):
        main([*release_args, "--production"], spark)
    assert (
        main(
            [
                *release_args,
                "--production",
                "--overwrite",
                "--first-release",
                "--today",
                "2025-01-30",
            ],
            spark,
        )
        == 0
    )
    assert main(release_args, spark) == 1
    assert collect_rows(IndexFiles(root / "out").read()) == [(day(31), day(29))]
    assert (
        main(
            ["publish", "week", "--exclusions", f"{root}/exclusions.csv", *output_args],
            spark,
        )
        == 0
    )
    release_df = read_output(
        root / "out/week/release/merged_release.csv", RELEASE_COLUMNS
    )
    assert set(collect_rows(release_df, "location")) == {("AA",)}
    assert "1 exclusions match no selected task" in caplog.text


def test_query_command_overrides_production_date(spark, root):
    options = ["--tables", data_folder("sf0.001"), "--production-date", "2025-01-22"]
    assert (
        main(
            ["query", "candidate_runs", *options, "--save", f"{root}/runs.parquet"],
            spark,
        )
        == 0
    )
    assert set(collect_rows(read_output(root / "runs.parquet"), "production_date")) == {
        (day(22),)
    }
    with pytest.raises(SystemExit):
        main(["query", "growth_categories", *options], spark)


def test_follow_command_writes_live_trends(spark, root, tmp_path):
    write_file(
        tmp_path / "task_samples/a.parquet",
        arrow_table([{"_variable": "Rt", "value": 2.0}], TASK_SAMPLES),
    )
    assert (
        main(
            ["follow", "live_trends", "--inbox", root.uri, "--output-root", root.uri],
            spark,
        )
        == 0
    )
    assert collect_rows(
        LiveTrends(root / "live_trends").read(), "five_cat_p_growing"
    ) == [("Growing",)]
