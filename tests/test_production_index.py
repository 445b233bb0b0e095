import os

import pytest

from tests.support import assert_same_rows, day, collect_rows
from trendspark.jobs.production_index import advance_index
from trendspark.operators.production_index import sort_index, upsert_index
from trendspark.operators.runs import with_run_timestamp
from trendspark.sources.index_files import IndexFiles
from trendspark.sources.schemas import PRODUCTION_INDEX

WEDNESDAY = day(29)
THURSDAY = day(30)
FRIDAY = day(31)
THIS_WEEK = (FRIDAY, WEDNESDAY)
NEXT_WEEK = (day(38), day(36))


@pytest.mark.parametrize(
    ("before", "update", "after"),
    [
        pytest.param([], THIS_WEEK, [THIS_WEEK], id="first release"),
        pytest.param(
            [THIS_WEEK],
            (FRIDAY, THURSDAY),
            [(FRIDAY, THURSDAY)],
            id="rerun a day later",
        ),
        pytest.param(
            [THIS_WEEK], (FRIDAY, FRIDAY), [(FRIDAY, FRIDAY)], id="rerun on release day"
        ),
        pytest.param(
            [THIS_WEEK], NEXT_WEEK, [THIS_WEEK, NEXT_WEEK], id="following release"
        ),
        pytest.param(
            [NEXT_WEEK], THIS_WEEK, [THIS_WEEK, NEXT_WEEK], id="earlier release"
        ),
        pytest.param([THIS_WEEK], (FRIDAY, None), [THIS_WEEK], id="no run date"),
        pytest.param(
            [(FRIDAY, None)] * 2 + [(None, None)],
            THIS_WEEK,
            [(None, None)] + [THIS_WEEK] * 2,
            id="nulls",
        ),
    ],
)
def test_upsert(table, before, update, after):
    index_df = table(PRODUCTION_INDEX, *before)
    updates_df = table(PRODUCTION_INDEX, update)
    upserted_df = upsert_index(index_df, updates_df)
    assert upserted_df.dtypes == index_df.dtypes
    assert collect_rows(sort_index(upserted_df)) == after
    assert_same_rows(upsert_index(upserted_df, updates_df), after)


def test_latest_version_is_most_recently_modified_complete_index_file(root, tmp_path):
    paths = [
        "production_index/2025-01-22T19:00:00.csv",
        "production_index.csv",
        "production_index/2025-01-22T12:00:00.csv",
        "production_index/2025-01-23T12:00:00.csv.bak",
        "drafts/production_index.csv",
        "production_index/half-written.csv/part-0.csv",
    ]
    for i, path in enumerate(paths, start=1):
        (tmp_path / path).parent.mkdir(exist_ok=True)
        (tmp_path / path).write_bytes(
            f"release_date,run_date\r\n{FRIDAY},{day(i)}\r\n".encode()
        )
        os.utime(tmp_path / path, (i, i))
    assert len(IndexFiles(root).versions()) == 3
    assert collect_rows(IndexFiles(root).read()) == [(FRIDAY, day(3))]


def test_advance_index_adds_sorted_version_and_warns_on_multiple_run_dates(
    table, root, tmp_path, caplog
):
    index = IndexFiles(root)
    first_version = index.add(table(PRODUCTION_INDEX, NEXT_WEEK))
    runs = with_run_timestamp(
        table("run_at string", ("2025-01-29T10:00:00Z",), ("2025-01-29T22:00:00-0500",))
    )
    second_version = advance_index(index, runs, today=THURSDAY)

    assert "ran on 2 days" in caplog.text
    assert [version.uri for version in index.versions()] == [
        first_version.uri,
        second_version.uri,
    ]
    assert collect_rows(index.read(first_version)) == [NEXT_WEEK]
    (part_file,) = (tmp_path / "production_index" / second_version.name).glob("part-*")
    assert (
        part_file.read_text()
        == "release_date,run_date\n2025-01-31,2025-01-29\n2025-02-07,2025-02-05\n"
    )


def test_advance_index_without_runs_adds_no_version(table, root):
    assert (
        advance_index(IndexFiles(root), table("run_at timestamp"), today=THURSDAY)
        is None
    )
    assert IndexFiles(root).versions() == []
