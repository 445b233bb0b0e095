"""Tests for the exported chart documents, read without Spark as a web page would read them."""

import json

import pyarrow.parquet as pq

from trendspark.plans.review import export_review_charts
from trendspark.vocabulary import DISEASES


def test_chart_documents_and_wide_summaries_are_written_in_plot_order(
    spark, odd_data, tmp_path, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    export_review_charts(spark, odd_data, output_root=str(tmp_path))
    review_dir = tmp_path / "2025-01-31/internal-review"

    part_files = sorted(review_dir.glob("wide_summaries.parquet/part-*"))
    wide_rows = [row for path in part_files for row in pq.read_table(path).to_pylist()]
    keys = [
        (row["disease"], row["geo_value"], row["reference_date"]) for row in wide_rows
    ]
    assert len(part_files) > 1 and keys == sorted(keys)

    for disease in DISEASES:
        part_files = sorted(review_dir.glob(f"report/{disease}/charts.json/part-*"))
        documents = [
            json.loads(line)
            for path in part_files
            for line in path.read_text("utf-8").splitlines()
        ]
        panels = {doc["panel_geo"]: doc for doc in documents}
        assert list(panels) == sorted(panels) and len(panels) == len(documents)
        for doc in documents:
            rt_keys = [
                (entry["geo_value"] != "US", entry["reference_date"])
                for entry in doc["rt"]
            ]
            ci_dates, visit_dates = (
                [row["reference_date"] for row in doc[name]]
                for name in ("intervals", "visits")
            )
            assert (
                rt_keys == sorted(rt_keys)
                and ci_dates == sorted(ci_dates)
                and visit_dates == sorted(visit_dates)
            )
        us_dates, state_dates = (
            {row["reference_date"] for row in panels[geo]["visits"]}
            for geo in ("US", "AA")
        )
        assert state_dates and state_dates <= us_dates
