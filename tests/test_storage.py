import math
from itertools import count
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, day
from trendspark.checkpoints import materialize, shared_folder
from trendspark.sources.locations import Location, sanitize_path_segment
from trendspark.sources.sinks import (
    OutputExistsError,
    publish,
    publish_partitions,
    read_output,
)
from trendspark.sources.versions import KeyedTable

EDGE_CASE_TEXTS = [
    "",
    " padded ",
    'a,"b"',
    "two\r\nlines",
    "back\\slash",
    "_é/:%2F+*[x]{y}",
    "null",
    "流感" * 20,
]
KEY_VALUE_COLUMNS = {"key": "string", "value": "bigint"}


def inject_write_failure(df):
    return df.filter(F.assert_true(F.rand() > 2, "the write fails").isNull())


@pytest.mark.parametrize("name", ["out [1].csv", "out [1].parquet"])
def test_output_round_trips_exactly(table, root, name):
    numbers = [
        0.1 + 0.2,
        1e-300,
        -math.inf,
        math.inf,
        math.nan,
        0.949999988,
        None,
        1e308,
    ]
    df = table(
        "text string, number double, on date",
        *zip(EDGE_CASE_TEXTS, numbers, map(day, range(9))),
        (None,) * 3,
    )
    publish(df, root / name)
    assert_same_rows(read_output(root / name, dict(df.dtypes)), df)


def test_parquet_is_compressed_with_zstd(spark, root, tmp_path):
    publish(spark.range(100).coalesce(1), root / "out.parquet", zstd_level=15)
    (part_file,) = (tmp_path / "out.parquet").glob("part-*")
    assert pq.read_metadata(part_file).row_group(0).column(0).compression == "ZSTD"


def test_replacing_output_requires_overwrite_and_keeps_backup(spark, root):
    publish(spark.range(1), root / "out.parquet")
    with pytest.raises(OutputExistsError):
        publish(spark.range(2), root / "out.parquet")
    publish(spark.range(3), root / "out.parquet", overwrite=True)
    assert read_output(root / "out.parquet").count() == 3
    assert [
        read_output(backup / "out.parquet").count()
        for backup in (root / "_replaced").children()
    ] == [1]


def test_failed_write_preserves_existing_output_and_leaves_no_temp_files(
    spark, root, tmp_path
):
    publish(spark.range(1), root / "out.parquet")
    with pytest.raises(Exception, match="the write fails"):
        publish(
            inject_write_failure(spark.range(0, 5, 1, 1)),
            root / "out.parquet",
            overwrite=True,
        )
    assert read_output(root / "out.parquet").count() == 1
    assert [path.name for path in tmp_path.iterdir()] == ["out.parquet"]


@pytest.mark.parametrize(
    "failing_moves", [{2}, {2, 3}], ids=["at once", "on the next start"]
)
def test_failed_rename_rolls_back_to_previous_output(
    spark, root, monkeypatch, failing_moves
):
    publish(spark.range(1), root / "out.parquet")
    original_move_to = Location.move_to
    move_counter = count(1)

    def flaky_move_to(source: Location, target: Location) -> None:
        if next(move_counter) in failing_moves:
            raise OSError("the rename fails")
        original_move_to(source, target)

    monkeypatch.setattr(Location, "move_to", flaky_move_to)
    with pytest.raises(OSError, match="the rename fails"):
        publish(spark.range(2), root / "out.parquet", overwrite=True)
    assert (root / "out.parquet").exists() == (failing_moves == {2})
    with pytest.raises(OutputExistsError):
        publish(spark.range(3), root / "out.parquet")
    assert read_output(root / "out.parquet").count() == 1


def test_partitioned_write_sorts_rows_and_handles_special_characters_in_keys(
    table, root
):
    df = table(
        KEY_VALUE_COLUMNS,
        *[(key, value) for value in (3, 1, 2) for key in EDGE_CASE_TEXTS],
    )

    def get_target_path(key):
        return root / f"of_{sanitize_path_segment(key)}.csv"

    written = publish_partitions(
        df, "key", root, get_target_path, order_by=["value"], even_if_empty=["none"]
    ).written
    assert len(root.children()) == len(EDGE_CASE_TEXTS) + 1
    assert read_output(written["none"], KEY_VALUE_COLUMNS).isEmpty()
    for key in EDGE_CASE_TEXTS:
        assert read_output(written[key], KEY_VALUE_COLUMNS).collect() == [
            (key, 1),
            (key, 2),
            (key, 3),
        ]


def test_partitioned_write_fails_on_existing_outputs_unless_skipped(table, root):
    def write(*rows, **options):
        return publish_partitions(
            table(KEY_VALUE_COLUMNS, *rows),
            "key",
            root,
            lambda key: root / f"{key}.parquet",
            **options,
        )

    write(("a", 1))
    with pytest.raises(OutputExistsError):
        write(("a", 2), ("b", 2))
    assert not (root / "b.parquet").exists()
    assert write(("a", 3), ("b", 3), skip_existing=True).refused == ["a"]
    assert [read_output(output).first() for output in root.children()] == [
        ("a", 1),
        ("b", 3),
    ]


@pytest.mark.parametrize("compact_every", [2, 16])
def test_upsert_updates_inserts_and_deletes_rows(table, root, compact_every):
    keyed_table = KeyedTable(root, KEY_VALUE_COLUMNS, ["key"], compact_every)
    assert keyed_table.read().isEmpty()
    keyed_table.upsert(
        0, table(KEY_VALUE_COLUMNS, ("a", 1), ("b", 1), ("c", 1), (None, 1))
    )
    keyed_table.upsert(1, table(KEY_VALUE_COLUMNS, ("a", None), (None, 2), ("d", 2)))
    keyed_table.upsert(
        2,
        table(
            {**KEY_VALUE_COLUMNS, "_removed": "bool"},
            ("b", 0, True),
            ("c", 0, True),
            ("unknown", 0, True),
        ),
    )
    keyed_table.upsert(5, table(KEY_VALUE_COLUMNS, ("c", 5)))
    assert not keyed_table.upsert(5, table(KEY_VALUE_COLUMNS, ("again", 0)))
    assert_same_rows(keyed_table.read(), [("a", None), ("c", 5), ("d", 2), (None, 2)])
    assert_same_rows(keyed_table.read().filter("key IN ('b', 'c')"), [("c", 5)])
    assert len({Path(file).parent for file in keyed_table.read().inputFiles()}) == min(
        compact_every, 4
    )


def test_old_versions_are_pruned_from_listing_but_still_tracked(table, root):
    keyed_table = KeyedTable(root, KEY_VALUE_COLUMNS, ["key"], compact_every=2)
    for version in range(9):
        keyed_table.upsert(
            version, table(KEY_VALUE_COLUMNS, (str(version % 5), version))
        )
        assert len(root.children()) <= 4
    assert keyed_table.versions.has(0) and not keyed_table.upsert(
        0, table(KEY_VALUE_COLUMNS)
    )
    assert_same_rows(
        keyed_table.read(), [(str(version % 5), version) for version in range(4, 9)]
    )


def test_failed_upsert_leaves_table_unchanged(table, root):
    keyed_table = KeyedTable(root, KEY_VALUE_COLUMNS, ["key"])
    keyed_table.upsert(0, table(KEY_VALUE_COLUMNS, ("a", 1)))
    with pytest.raises(Exception, match="the write fails"):
        keyed_table.upsert(1, inject_write_failure(table(KEY_VALUE_COLUMNS, ("a", 2))))
    assert_same_rows(keyed_table.read(), [("a", 1)])
    assert keyed_table.upsert(1, table(KEY_VALUE_COLUMNS, ("a", 2)))


def test_materialize_checkpoints_to_shared_folder(spark):
    materialize(spark.range(3))
    assert (
        shared_folder(spark).removeprefix("file:")
        in spark.sparkContext.getCheckpointDir()
    )


def test_cluster_requires_configured_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
