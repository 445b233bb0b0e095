import os
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pytest
from pyarrow import fs

from tests.model_output import WINDOW, write_task
from tests.support import assert_same_rows, collect_rows
from trendspark.cli import main
from trendspark.operators.joins import salted_semi_join
from trendspark.problems import DataValidationError
from trendspark.settings import MAX_GROUP_ROWS
from trendspark.sources import file_tasks, listing, store_catalog
from trendspark.sources.locations import Location
from trendspark.sources.model_store import FileStore
from trendspark.sources.store_catalog import ListingSchedule, StoreCatalog


def at(microseconds: int) -> datetime:
    return datetime(1970, 1, 1) + timedelta(microseconds=microseconds)


@pytest.fixture
def put(tmp_path):
    def write(path: str, content: str = "x", microseconds: int = 1) -> Path:
        file = tmp_path / "store" / path
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text(content)
        os.utime(file, ns=(microseconds * 1000,) * 2)
        return file

    return write


@pytest.fixture
def catalog(root) -> StoreCatalog:
    return StoreCatalog(root / "catalog", snapshot_every=2)


def test_walk_parallelizes_large_directories_and_includes_special_file_names(
    spark, root, put
):
    paths = [f"hot/tasks/{i}/deep/file" for i in range(30)] + [
        "_SUCCESS",
        ".hidden/a:b",
        "50% é [x]",
    ]
    for path in paths:
        put(path, "")
    files_df = listing.walk(
        listing.build_uri_table(spark, [root / "store", root / "absent"]),
        root / "scratch",
        4,
    )
    assert_same_rows(
        files_df, [(f"{root.absolute}/store/{path}", 0, at(1)) for path in paths]
    )
    assert (
        files_df.filter("uri like '%/hot/%'")
        .selectExpr("spark_partition_id()")
        .distinct()
        .count()
        > 1
    )


def test_walk_limits_stat_calls_per_task_in_flat_directory(
    spark, root, put, monkeypatch
):
    def get_sizes_after_one_pass() -> pa.Array:
        (entries,) = file_tasks.walk(
            4, [pa.record_batch({"uri": [f"{root.absolute}/store"]})]
        )
        return entries["n_bytes"]

    expected = [
        (f"file:{put(f'é {size}', 'x' * size)}", size, at(1)) for size in range(50)
    ]
    assert_same_rows(
        listing.walk(
            listing.build_uri_table(spark, [root / "store"]), root / "scratch", 4
        ),
        expected,
    )
    assert get_sizes_after_one_pass().null_count == 46

    # Simulate remote storage, where listings already include file sizes.
    remote_fs = fs.SubTreeFileSystem("/", fs.LocalFileSystem())
    monkeypatch.setattr(
        file_tasks.StorageClient,
        "locate",
        lambda _, uri: (remote_fs, uri.removeprefix("file:/")),
    )
    assert sorted(get_sizes_after_one_pass().to_pylist()) == [*range(50)]


def test_refresh_records_added_changed_and_removed_files(root, put, catalog):
    put("old/resized")
    put("old/touched")
    removed_file = put("old/gone", "é")
    assert catalog.refresh(root / "store") == (1, 3, 0, 0)
    put("old/resized", "")
    put("old/touched", microseconds=2)
    put("old/deep/late")
    removed_file.unlink()
    assert catalog.refresh(root / "store") == (2, 1, 2, 1)
    put("top")
    assert catalog.refresh(root / "store") == (3, 1, 0, 0)
    put("old/gone")
    assert catalog.refresh(root / "store") == (4, 1, 0, 0)

    expected_history = [
        (2, "old/resized", "changed", "old", 0, at(1)),
        (2, "old/touched", "changed", "old", 1, at(2)),
        (2, "old/deep/late", "added", "old", 1, at(1)),
        (2, "old/gone", "removed", "old", 2, at(1)),
        (3, "top", "added", None, 1, at(1)),
        (4, "old/gone", "added", "old", 1, at(1)),
    ]
    assert_same_rows(catalog.history(after=1), expected_history)
    assert_same_rows(
        catalog.files(), listing.list_files(root / "store", root / "scratch")
    )
    assert [catalog.files(as_of=version).count() for version in range(5)] == [
        0,
        3,
        3,
        4,
        5,
    ]
    assert {Path(file).parents[1].name for file in catalog.files().inputFiles()} == {
        f"{n:012d}" for n in (3, 4)
    }


def test_noop_refresh_increments_version_without_writing_or_modifying_data(
    spark, root, tmp_path, put, catalog
):
    def get_data_file_mtimes() -> set[tuple[Path, int]]:
        return {
            (file, file.stat().st_mtime_ns)
            for pattern in ("part-*", "a")
            for file in tmp_path.rglob(pattern)
        }

    put("job/a")
    catalog.refresh(root / "store")
    mtimes_before = get_data_file_mtimes()
    assert (
        main(
            [
                "catalog",
                "--model-output",
                f"{root}/store",
                "--catalog",
                f"{root}/catalog",
            ],
            spark,
        )
        == 0
    )
    assert get_data_file_mtimes() == mtimes_before and catalog.versions.newest() == 2


def test_failed_refresh_leaves_catalog_unchanged(root, put, catalog, monkeypatch):
    put("a")
    catalog.refresh(root / "store")
    put("b")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Location, "claim", lambda *_: 1 / 0)
        catalog.refresh(root / "store")
    assert collect_rows(catalog.files(), "path") == [("a",)]
    catalog.refresh(root / "store")
    assert_same_rows(catalog.history().select("refresh", "path"), [(1, "a"), (2, "b")])


def test_concurrent_refresh_does_not_duplicate_history(root, put, catalog, monkeypatch):
    def list_after_concurrent_refresh(*args):
        monkeypatch.undo()
        catalog.refresh(root / "store")
        return listing.list_files(*args)

    put("a")
    monkeypatch.setattr(store_catalog, "list_files", list_after_concurrent_refresh)
    assert catalog.refresh(root / "store") == (2, 0, 0, 0)
    assert collect_rows(catalog.history(), "refresh", "path") == [(1, "a")]


def test_refresh_rejects_missing_store_and_catalog_inside_store(root, catalog):
    with pytest.raises(DataValidationError, match="no store"):
        catalog.refresh(root / "not mounted")
    with pytest.raises(ValueError, match="inside"):
        catalog.refresh(root)


def test_refresh_finds_late_arriving_document_without_spark_file_index(
    root, tmp_path, catalog, monkeypatch
):
    def get_task_ids(**options) -> list[tuple]:
        return sorted(
            collect_rows(
                FileStore(root / "store", catalog=catalog, **options).metadata(
                    WINDOW, True
                ),
                "task_id",
            )
        )

    monkeypatch.setattr(
        listing,
        "_scanned",
        lambda *_: pytest.fail("The store was listed in one process"),
    )
    write_task(tmp_path / "store", "job", "AA")
    # Deliberately malformed but older than the window: a strict read would fail if it opened this file.
    old_file = tmp_path / "store/job/metadata.json"
    old_file.write_text("{")
    os.utime(old_file, (0, 0))
    assert get_task_ids() == [("AA",)]
    write_task(tmp_path / "store", "job", "BB")
    assert get_task_ids(refresh=False) == [("AA",)]
    assert get_task_ids() == [("AA",), ("BB",)]


def test_finds_documents_on_hadoop_only_filesystem(tmp_path, hadoop_only):
    write_task(tmp_path / "store", "job", "AA")
    runs_df = FileStore(hadoop_only / "store").metadata(WINDOW, strict=True)
    assert collect_rows(runs_df, "path", "seed") == [("job/tasks/AA/metadata.json", 7)]


@pytest.fixture
def listed_folders(monkeypatch) -> list[set[str]]:
    """Record the top-level folders listed by each refresh that uses a listing schedule."""
    folders_per_refresh = []

    def list_files_spy(store, scratch, under=None):
        if under is not None:
            folders_per_refresh.append({path for (path,) in collect_rows(under)})
        return listing.list_files(store, scratch, under)

    monkeypatch.setattr(store_catalog, "list_files", list_files_spy)
    return folders_per_refresh


def test_inactive_folders_are_listed_in_rotation_without_missing_changes(
    root, put, catalog, listed_folders, lower_limit
):
    lower_limit(MAX_GROUP_ROWS, 2)
    inactive = {f"job {i}" for i in range(12)}
    schedule = ListingSchedule(at(100), n_turns=3)
    logs = [
        put(f"{folder}/tasks/{task}/log") for folder in inactive for task in range(5)
    ]
    put("running/first", microseconds=100)
    removed_file = put("vanished/file")
    catalog.refresh(root / "store")
    for folder in (*inactive, "running", "new"):
        put(f"{folder}/late")
    for file in (*logs[::5], removed_file):
        file.unlink()
    removed_file.parent.rmdir()

    catalog.refresh(root / "store", schedule)
    assert {"running", "new"} < listed_folders[0] and len(
        listed_folders[0] & inactive
    ) < len(inactive)
    assert {
        folder for (folder,) in collect_rows(catalog.history(after=1), "job_folder")
    } == {*listed_folders[0], "vanished"}
    catalog.refresh(root / "store", schedule)
    catalog.refresh(root / "store", schedule)
    assert (
        listed_folders[0] <= listed_folders[1]
        and not listed_folders[0] & listed_folders[2] & inactive
    )
    assert_same_rows(
        catalog.files(), listing.list_files(root / "store", root / "scratch")
    )
    assert catalog.history(after=1).count() == 2 * len(inactive) + 3


def test_first_refresh_with_schedule_lists_all_files(
    spark, root, put, catalog, hadoop_only
):
    put("top")
    put("50% é [x]/deep/file")
    assert (
        main(
            [
                "catalog",
                "--model-output",
                f"{root}/store",
                "--catalog",
                f"{root}/catalog",
                "--turns=9",
            ],
            spark,
        )
        == 0
    )
    assert sorted(collect_rows(catalog.files(), "path")) == [
        ("50% é [x]/deep/file",),
        ("top",),
    ]
    assert StoreCatalog(root / "other").refresh(
        hadoop_only / "store", ListingSchedule(at(100))
    ) == (1, 2, 0, 0)
    with pytest.raises(ValueError):
        ListingSchedule(at(100), n_turns=0)


def test_salted_semi_join_distributes_skewed_key_across_partitions(
    spark, lower_limit, configure
):
    lower_limit(MAX_GROUP_ROWS, 20)
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    files_df = spark.range(3000).selectExpr(
        "id AS path", "if(id < 1000, -1, id % 500) AS top"
    )
    folders_df = files_df.groupBy("top").count().filter("top < 10")
    matched_df = salted_semi_join(
        files_df, folders_df, ["top"], size="count", spread_by="path"
    )
    assert_same_rows(matched_df, files_df.filter("top < 10"))
    partition_counts_df = (
        matched_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert max(collect_rows(partition_counts_df, "count")) < (400,)
