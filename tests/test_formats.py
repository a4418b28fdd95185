"""Line ends, leading white space and time zones at the edges of the input formats."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cropstress.operators import warehouse
from cropstress.sources import export_files, shapes


def test_only_one_carriage_return_is_dropped(spark):
    line = "2024-01-01 00:00:00|2023-05-01|TMAX|XA|r||wheat|1.5"
    lines = spark.createDataFrame([("f", 2, line + "\r"), ("f", 3, line + "\r\r")], "file_name string, line_no long, line string")
    rows, rejected = export_files.parse_lines(lines)
    assert [r.value for r in rows.collect()] == [1.5] and [r.line_no for r in rejected.collect()] == [3]


def test_a_shape_document_may_start_with_a_newline(spark):
    body = '\n [{"location": "XA", "sub_location": "r", "coordinates": [[1, 2], [3, 4], [5, 6]]}]'
    files = spark.createDataFrame([("crop_regions_XA.json", "XA", body)], "file_name string, country string, body string")
    assert [r.n_vertices for r in shapes.scan_shapes(files).collect()] == [3]


def test_stamps_do_not_shift_with_the_session_zone(spark):
    stamp = dt.datetime(2024, 3, 10, 2, 30, 0, 900000)  # skipped by New York's clocks
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = spark.createDataFrame([(stamp,)], "ts timestamp_ntz")
        assert rows.select(warehouse.truncate_to_second("ts").cast("string")).first()[0] == "2024-03-10 02:30:00"
        line = rows.select("ts", F.lit(dt.date(2024, 1, 1)).alias("date"), *[F.lit("a").alias(c) for c in export_files.LABELS], F.lit(1.0).alias("value"))
        assert line.select(export_files.format_line()).first()[0].startswith("2024-03-10 02:30:00|2024-01-01|")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_export_files_are_read_in_splits(spark, tmp_path):
    (tmp_path / "a.csv").write_text("".join(f"line {i}\n" for i in range(1, 2001)))
    (tmp_path / "b.csv").write_text("line 1\r\n\nline 3")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 3
        rows = export_files.read_export_files(spark, str(tmp_path)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert {(r.line_no, r.line) for r in rows if r.file_name == "a.csv"} == {(i, f"line {i}") for i in range(1, 2001)}
    assert sorted((r.line_no, r.line) for r in rows if r.file_name == "b.csv") == [(1, "line 1\r"), (2, ""), (3, "line 3")]


def test_a_line_is_split_once(spark):
    lines = spark.createDataFrame([("f", 2, "a|b")], "file_name string, line_no long, line string")
    plan = export_files.line_outcomes(lines)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all") == 1


def test_shape_documents_are_read_from_a_folder(spark, tmp_path):
    body = '[{"location": "XA",\n "sub_location": "Ñandú", "coordinates": [[1, 2], [3, 4], [5, 6]]}]\n'
    (tmp_path / "crop_regions_XA.json").write_text(body, encoding="utf-8")
    (tmp_path / "crop_regions_XC.json").write_text("damaged")
    rows = shapes.scan_shapes(shapes.read_shape_folder(spark, str(tmp_path), ["XA"])).collect()
    assert [(r.file_name, r.country, r.sub_location, r.n_vertices) for r in rows] == [("crop_regions_XA.json", "XA", "Ñandú", 3)]
    with pytest.raises(FileNotFoundError, match="crop_regions_XB.json"):
        shapes.read_shape_folder(spark, str(tmp_path), ["XA", "XB"])
