import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import arrow_table, assert_same_rows, day, collect_rows
from trendspark.operators import snapshots
from trendspark.sources.schemas import SNAPSHOT_FILE
from trendspark.sources.snapshot_files import read_snapshots, get_snapshot_path

COUNT_COLUMNS = ["geo_value", "is_total", "raw_obs_data", "raw_obs_data_prev_wk"]


def visit_row(geo_value: str | None, value: int | None, **overrides) -> dict:
    defaults = {
        "reference_date": day(20),
        "disease": "COVID-19",
        "metric": "count_ed_visits",
    }
    return {**defaults, "geo_value": geo_value, "value": value, **overrides}


def compute_revisions(table, current: list[dict], previous: list[dict]):
    return snapshots.compute_snapshot_revisions(
        table(SNAPSHOT_FILE, *current), table(SNAPSHOT_FILE, *previous), day(29)
    )


def test_daily_counts_sum_disease_aliases_and_exclude_other_rows(table):
    excluded_rows = [
        visit_row("AA", 9, disease="RSV"),
        visit_row("AA", 9, disease="COVID-19 "),
        visit_row("AA", 9, metric="admissions"),
    ]
    included_rows = [
        visit_row("AA", 2, disease="COVID-19/Omicron"),
        visit_row("AA", 3),
        visit_row("BB", None),
    ]
    counts_df = snapshots.aggregate_daily_counts(
        table(SNAPSHOT_FILE, *included_rows, *excluded_rows), "n"
    )
    assert_same_rows(
        counts_df.drop("reference_date"), [("AA", "COVID-19", 5), ("BB", "COVID-19", 0)]
    )


def test_revisions_cover_eight_weeks_and_drop_keys_only_in_previous_snapshot(table):
    current_rows = [
        visit_row("AA", 1, reference_date=day(29 - 56)),
        visit_row("AA", 2, reference_date=day(29 - 57)),
    ]
    revisions_df = compute_revisions(table, current_rows, [visit_row("BB", 7)])
    assert set(collect_rows(revisions_df, "reference_date", "geo_value")) == {
        (day(29 - 56), "AA"),
        (day(29 - 56), "US"),
    }


def test_missing_previous_count_is_null_for_locations_and_zero_for_national_total(
    table,
):
    revisions_df = compute_revisions(
        table, [visit_row("AA", 3), visit_row("BB", 4)], []
    )
    assert_same_rows(
        revisions_df.select(*COUNT_COLUMNS),
        [("AA", False, 3, None), ("BB", False, 4, None), ("US", True, 7, 0)],
    )


def test_national_total_excludes_national_and_null_location_rows(table):
    rows = [visit_row("AA", 3), visit_row("US", 10), visit_row(None, 100)]
    expected = [
        ("AA", False, 3, 3),
        ("US", False, 10, 10),
        (None, False, 100, None),
        ("US", True, 3, 3),
    ]
    assert_same_rows(
        compute_revisions(table, rows, rows).select(*COUNT_COLUMNS), expected
    )


def test_national_total_can_replace_existing_national_rows(table):
    counts_df = table("geo_value string, n bigint", ("AA", 3), ("BB", 4), ("US", 10))
    replaced_df = snapshots.with_national_totals(
        counts_df, ["n"], replace_national=True
    )
    assert_same_rows(replaced_df.drop("is_total"), [("AA", 3), ("BB", 4), ("US", 7)])
    assert_same_rows(snapshots.compute_national_totals(counts_df, ["n"]), [("US", 7)])


def test_reads_snapshots_with_dictionary_encoded_strings_and_int32_counts(
    root, tmp_path
):
    current_table = arrow_table([visit_row("AA", 3)], SNAPSHOT_FILE)
    legacy_types = {
        pa.string(): pa.dictionary(pa.int8(), pa.string()),
        pa.int64(): pa.int32(),
    }
    legacy_table = current_table.cast(
        pa.schema(
            [
                (field.name, legacy_types.get(field.type, field.type))
                for field in current_table.schema
            ]
        )
    )
    (tmp_path / "gold").mkdir()
    pq.write_table(legacy_table, tmp_path / get_snapshot_path(day(22)))
    pq.write_table(current_table, tmp_path / get_snapshot_path(day(29)))
    (tmp_path / "gold/notes.txt").touch()

    snapshots_df = read_snapshots(root)
    assert_same_rows(
        snapshots_df.select("report_date", "geo_value", "value"),
        [(day(22), "AA", 3), (day(29), "AA", 3)],
    )

    # Deliberately invalid Parquet: the report date filter must prune this file before it is opened.
    (tmp_path / get_snapshot_path(day(22))).write_text("made up for the test")
    assert collect_rows(
        snapshots.filter_snapshot(read_snapshots(root), day(29)), "value"
    ) == [(3,)]


def test_reads_five_years_of_snapshots_in_one_scan(root, tmp_path, capsys):
    (tmp_path / "gold").mkdir()
    for week in range(260):
        pq.write_table(
            arrow_table([visit_row("AA", week)], SNAPSHOT_FILE),
            tmp_path / get_snapshot_path(day(7 * week)),
        )
    snapshots_df = read_snapshots(root)
    snapshots_df.explain()
    assert capsys.readouterr().out.count("FileScan") == 1
    assert_same_rows(
        snapshots_df.select("report_date", "value"),
        [(day(7 * week), week) for week in range(260)],
    )
