"""Export files, stored tables, replays and exports, with literal expected values."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from brasa import record_versions, sinks
from brasa.operators.records import audit_columns, record_export
from brasa.operators.rollup import exact_mean, exact_sum
from brasa.plans.detections import distances_to_next_line
from brasa.schema import FEATURE_COLUMNS, RAW_TABLE_SCHEMA


def test_sums_keep_tiny_and_huge_readings(spark):
    df = spark.createDataFrame([("tiny", 1e-10), ("tiny", 2e-10), ("huge", 9e28), ("huge", 9e28), ("both", 1e300),
                                ("both", 0.1), ("plain", 0.1), ("plain", 0.2), ("none", None)], "k string, x double")
    got = {r.k: (r.s, r.m) for r in df.groupBy("k").agg(exact_sum(F.col("x")).alias("s"), exact_mean(F.col("x")).alias("m")).collect()}
    assert got == {"tiny": (3e-10, 1.5e-10), "huge": (1.8e29, 9e28), "both": (1e300, 5e299),
                   "plain": (0.3, 0.15), "none": (None, None)}


def _features(spark, *rows):
    names = {"Municipio": "string", "Categoria_Risco": "string", "Data": "date"}
    df = spark.createDataFrame(list(rows), "source_file string, Municipio string, Ano int")
    return df.select("source_file", *[c if c in df.columns else F.lit(None).cast(names.get(c, "double")).alias(c)
                                      for c in FEATURE_COLUMNS])


def test_loading_one_file_again_leaves_the_others(spark, tmp_path):
    path = str(tmp_path / "features")
    read = lambda: sorted((r.source_file, r.Municipio) for r in sinks.read_feature_table(spark, path, ["source_file"]).collect())
    sinks.write_feature_table(_features(spark, ("1", "x", 2024), ("2", "y", 2024)), path, extra_keys=["source_file"])
    sinks.write_feature_table(_features(spark, ("1", "z", 2024)), path, overwrite=True, extra_keys=["source_file"])
    assert read() == [("1", "z"), ("2", "y")]
    sinks.write_feature_table(_features(spark, ("1", "z", 2024)), path, extra_keys=["source_file"])
    assert read() == [("1", "z"), ("1", "z"), ("2", "y")]


def test_exported_records_keep_microseconds_and_nulls(spark):
    at = dt.datetime(2025, 7, 1, 9, 33, 58, 982147)
    df = audit_columns(spark.createDataFrame([(1, None), (2, "é ")], "row_id long, Municipio string"), "ana", at)
    rows = df.collect()
    assert all(r.created_by == r.updated_by == "ana" and r.created_at == r.updated_at == at for r in rows)
    assert all(r.deleted_at is None and r.is_deleted is False and len(r.id) == 36 for r in rows) and rows[0].id != rows[1].id
    records = {r.row_id: json.loads(r.record) for r in record_export(df, df.columns).collect()}
    assert records[1]["created_at"] == "2025-07-01T09:33:58.982147" and records[1]["Municipio"] is None
    assert set(records[2]) == set(df.columns) and records[2]["Municipio"] == "é " and records[2]["deleted_at"] is None


def _raw(spark, *rows):
    df = spark.createDataFrame(list(rows), "row_id long, source_file string, FRP double")
    return df.select(*[f.name if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in RAW_TABLE_SCHEMA.fields])


def test_a_stopped_load_goes_on_with_the_missing_files(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "raw")
    ids = lambda: sorted(r.row_id for r in sinks.read_raw_table(spark, path).collect())
    rows = _raw(spark, (1, "a", 1.0), (2, "a", 2.0), (3, "b", 3.0), (4, "c", 4.0), (5, "c", 5.0))
    assert ids() == []
    commits = []

    def stopped(*args, **kwargs):  # the job is lost before it commits its second file
        commits.append(args)
        if len(commits) == 2:
            raise RuntimeError("stopped")
        return real(*args, **kwargs)

    real = spark.createDataFrame
    monkeypatch.setattr(spark, "createDataFrame", stopped)
    with pytest.raises(RuntimeError):
        sinks.write_raw_table(rows, path, "monday", rows_per_commit=1)
    monkeypatch.setattr(spark, "createDataFrame", real)
    assert ids() == [1, 2]
    for _ in range(2):  # the second run finds nothing left to do
        sinks.write_raw_table(rows, path, "monday", rows_per_commit=1)
        assert ids() == [1, 2, 3, 4, 5]
    sinks.write_raw_table(rows.where("row_id = 3"), path, "tuesday")
    assert ids() == [1, 2, 3, 3, 4, 5]
    sinks.write_raw_table(_raw(spark, (6, "c", 6.0), (7, "b", 7.0)), path, "wednesday", overwrite=True)
    assert ids() == [1, 2, 6, 7]


def test_a_task_that_inserts_twice_adds_no_row(spark):
    url, properties = "jdbc:derby:memory:twice;create=true", {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    table = spark.createDataFrame([("x", 1), ("x", 1), ("y", None)], "Municipio string, Ano int")
    text = "VARCHAR(100)"
    sinks.write_jdbc(table, url, "T", properties=properties, text_type=text)
    read = lambda: sorted(map(tuple, spark.read.jdbc(url, "T", properties=properties).collect()), key=str)
    once = sorted([("x", 1), ("x", 1), ("y", None)], key=str)
    assert read() == once
    staging = sinks.fill_staging(table, url, "T", properties=properties, text_type=text)
    again = spark.createDataFrame(spark.read.jdbc(url, staging, properties=properties).collect(), "row long, Municipio string, Ano int")
    again.where("Municipio = 'x'").write.mode("append").jdbc(url, staging, properties=properties)
    sinks.publish_staging(spark, url, "T", table.columns, properties)
    assert read() == sorted(once * 2, key=str)
    sinks.write_jdbc(table, url, "T", properties=properties, overwrite=True, text_type=text)
    assert read() == once


def test_a_corrected_file_leaves_no_rows_of_its_old_years(spark, tmp_path):
    path = str(tmp_path / "features")
    sinks.write_feature_table(_features(spark, ("1", "x", 2023), ("1", "x", 2024), ("2", "y", 2023)), path, extra_keys=["source_file"])
    sinks.write_feature_table(_features(spark, ("1", "x", 2024)), path, overwrite=True, extra_keys=["source_file"])
    assert sorted((r.source_file, r.Ano) for r in sinks.read_feature_table(spark, path, ["source_file"]).collect()) == [("1", 2024), ("2", 2023)]


def test_distances_are_the_same_over_any_ranges_of_lines(spark):
    rows = [(i, f"f{i % 2}", i // 2, None if i % 17 == 0 else i / 50, i / 70) for i in range(200) if i != 90]
    df = spark.createDataFrame(rows, "row_id long, source_file string, line_no int, Latitude double, Longitude double")
    whole, cut = (sorted(map(tuple, distances_to_next_line(df, n).collect())) for n in (1000, 7))
    assert whole == cut and len(whole) > 150


def test_few_actions_write_few_rows_and_versions_stay(spark, tmp_path):
    root, at = str(tmp_path / "records"), lambda day: dt.datetime(2025, 8, day)
    schema = "action_id long, row_id long, action string, actor string, acted_at timestamp_ntz"
    apply = lambda version, *rows: record_versions.apply_actions(spark, root, spark.createDataFrame(list(rows), schema), version)
    state = lambda version=None: {r.row_id: (r.is_deleted, r.deleted_by, r.actions) for r in record_versions.read_version(spark, root, version).collect()
                                  if r.actions}
    record_versions.create_records(audit_columns(spark.range(1000).withColumnRenamed("id", "row_id"), "ana", at(1)), root, "loaded")
    apply("monday", (1, 5, "soft_delete", "bia", at(3)), (2, 7, "soft_delete", None, at(3)), (3, -1, "restore", "bia", at(3)))
    apply("tuesday", (4, 5, "restore", "caio", at(4)), (5, 7, "restore", "caio", at(2)))  # the second comes late
    apply("tuesday", (6, 9, "soft_delete", "caio", at(9)))  # this version is there already
    monday, tuesday = {5: (True, "bia", 1), 7: (True, None, 1)}, {5: (False, None, 2), 7: (True, None, 2)}
    assert (state("loaded"), state("monday"), state("tuesday"), state()) == ({}, monday, tuesday, tuesday)
    assert [spark.read.parquet(f"{root}/{e.folder}").count() for e in record_versions.versions(spark, root)] == [1000, 2, 2]
    record_versions.compact(spark, root)
    assert state("monday") == monday and state() == tuesday and record_versions.read_version(spark, root).count() == 1000
    with pytest.raises(ValueError):
        record_versions.read_version(spark, root, "sunday")


def test_staged_tables_are_small(spark):
    import glob

    import pyarrow.parquet as pq

    from brasa.session import scratch_scope
    from brasa.sinks import stage_table

    with scratch_scope(spark, "small") as root:
        stage_table(spark.range(10), "numbers")
        files = glob.glob(f"{root.removeprefix('file:')}/*/*.parquet")
        assert {pq.ParquetFile(f).metadata.row_group(0).column(0).compression for f in files} == {"ZSTD"}
