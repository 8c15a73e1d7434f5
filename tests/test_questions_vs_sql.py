"""Trip questions, key questions and employee questions against their expected-result SQL."""

from __future__ import annotations

import os

import pytest

from faregrid.plans import trip_questions as tq


def test_table_profile_lists_every_column(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    rows = tq.yellow_table_profile(spark, folder).orderBy("position").collect()
    assert [r.column_name for r in rows][:3] == ["file_name", "line_no", "VendorID"]
    assert rows[3].data_type == "timestamp_ntz"
    assert {r.row_count for r in rows} == {spark.read.parquet(f"{folder}/yellow_trips.parquet").count()}
    assert {r.column_count for r in rows} == {20}
