"""End-to-end jobs: resumable writers, streams, labels and the learned classifier."""

from __future__ import annotations

from pyspark.sql import functions as F

from lakeprobe.operators import profiling as P
from lakeprobe.plans import labelling as lab
from lakeprobe.plans import requests as req
from lakeprobe.plans.profile_lake import profile_lake
from lakeprobe.sources.lake import read_lake
from lakeprobe.streaming.lake_stream import stream_profile_new_files
from lakeprobe.streaming.request_stream import stream_request_counts
from tests.conftest import rows_of


def test_profile_lake_rerun_gives_same_rows(spark, sf001):
    first = rows_of(profile_lake(spark, sf001))
    second = rows_of(profile_lake(spark, sf001))
    assert first == second
    datasets, rows = read_lake(spark, sf001)
    statuses = {r[0]: r[1] for r in first}
    assert set(statuses) == {r[0] for r in datasets.select("dataset_name").collect()}
    shapes = {r["dataset_name"]: (r["row_count"], r["col_count"]) for r in P.table_shape(datasets, rows).collect()}
    for name, status, row_count, col_count, _ in first:
        if status == "ok":
            assert shapes[name] == (row_count, col_count)
        else:
            assert status == "unreadable" and row_count is None


def test_stream_profile_equals_batch_and_restarts_once(spark, sf001):
    datasets, rows = read_lake(spark, sf001)
    batch = {(r[0], r[1], r[2]): r[3] for r in P.infer_cell_types(datasets, rows).collect()}
    for r in P.column_completeness(datasets, rows).collect():
        if r["empty_cells"] > 0:
            batch[(r["dataset_name"], r["column_index"], "Empty")] = r["empty_cells"]
    first = {(r[0], r[1], r[2]): r[3] for r in stream_profile_new_files(spark, sf001).collect()}
    again = {(r[0], r[1], r[2]): r[3] for r in stream_profile_new_files(spark, sf001).collect()}
    assert first == batch == again


def test_stream_request_counts_equal_batch(spark, sf001):
    from lakeprobe.operators.requests import request_day

    exports = spark.read.parquet(f"{sf001}/service_requests.parquet")
    batch = (
        exports.select(F.trunc(request_day("created_date"), "month").alias("month"), "complaint_type", "unique_key")
        .where("month is not null")
        .groupBy("month", "complaint_type")
        .agg(F.count_distinct("unique_key").alias("requests"))
    )
    assert rows_of(stream_request_counts(spark, sf001)) == rows_of(batch)
    assert rows_of(stream_request_counts(spark, sf001)) == rows_of(batch)


def test_upsert_rerun_changes_nothing(spark, sf001):
    first = rows_of(req.upsert_service_requests(spark, sf001))
    assert rows_of(req.upsert_service_requests(spark, sf001)) == first


def test_label_reports_are_one_per_file_and_column(spark, sf001):
    rows = lab.label_lake_columns(spark, sf001)
    per_column = rows.groupBy("dataset_name", "column_index").count().collect()
    assert per_column and all(r["count"] == 24 for r in per_column)
    predictions = {(r[0], r[1]): r[3] for r in lab.predict_column_labels(spark, sf001).collect()}
    labels = {(r["dataset_name"], r["column_index"]): r["label"] for r in rows.where("rank = 1").collect()}
    assert labels == predictions


def test_manifest_status_rows(spark, sf001):
    got = lab.label_manifest_columns(spark, sf001).collect()
    entries = spark.read.parquet(f"{sf001}/column_manifest.parquet").count()
    assert len(got) == entries
    assert {r["status"] for r in got} <= {"malformed", "missing_dataset", "missing_column", "labelled"}
    assert all((r["label"] is not None) == (r["status"] == "labelled") for r in got)


def test_classifier_beats_rules_on_held_out_columns(spark, sf001):
    from lakeprobe.operators import classifier as C
    from lakeprobe.sources.lexicons import Lexicons

    predictions = lab.column_type_classifier(spark, sf001)
    datasets, rows = read_lake(spark, sf001)
    assert predictions.count() == P.normalize_column_names(datasets).count()
    assert predictions.where((F.col("confidence") < 0) | (F.col("confidence") > 1)).count() == 0
    features = C.column_features(datasets, rows, Lexicons.from_folder(spark, sf001)).cache()
    model, labelled = C.train_column_classifier(features, spark.read.parquet(f"{sf001}/column_labels.parquet"))
    scores = C.held_out_agreement(model, labelled).collect()[0]
    assert scores["held_out_columns"] > 0
    assert scores["model_agreement"] >= scores["rule_agreement"]
    features.unpersist()


def test_manifest_size_gate(spark, sf001):
    gated = {r["position"]: r for r in lab.label_manifest_columns(spark, sf001, max_rows=500).collect()}
    free = {r["position"]: r for r in lab.label_manifest_columns(spark, sf001).collect()}
    counts = {r["dataset_name"]: r["row_count"] for r in P.table_shape(*read_lake(spark, sf001)).collect()}
    assert gated.keys() == free.keys()
    for pos, row in free.items():
        if row["status"] == "labelled" and counts[row["dataset_name"]] > 500:
            assert gated[pos]["status"] == "too_large" and gated[pos]["label"] is None
        else:
            assert gated[pos]["status"] == row["status"] and gated[pos]["label"] == row["label"]


def test_a_failing_file_does_not_stop_the_others(spark):
    import tempfile

    from pyspark.sql import types as T

    from lakeprobe.plans.profile_lake import profile_lake_to
    from tests.helpers import make_lake

    files = {f"f{i}.tsv.gz": (["a", "b"], [[str(i), "x"], [str(i + 1), None]]) for i in range(6)}
    files["broken.tsv.gz"] = (["a"], [["1"]])
    files["unreadable.tsv.gz"] = (None, [])
    datasets, rows = make_lake(spark, files)

    @F.udf(T.ArrayType(T.StringType()))
    def fragile(name, cells):
        # made up for the test: reading this one file fails
        if name == "broken.tsv.gz":
            raise ValueError("cannot read this file")
        return cells

    rows = rows.withColumn("cells", fragile("dataset_name", "cells"))
    out = tempfile.mkdtemp(prefix="profile-lake-")
    status = {r["dataset_name"]: r for r in profile_lake_to(spark, datasets, rows, out).collect()}
    assert status["broken.tsv.gz"]["status"] == "failed"
    assert status["unreadable.tsv.gz"]["status"] == "unreadable"
    for i in range(6):
        assert status[f"f{i}.tsv.gz"]["status"] == "ok" and status[f"f{i}.tsv.gz"]["row_count"] == 2


def _latest_run(spark, job, folder):
    from lakeprobe.session import job_folder
    from lakeprobe.sources.store import list_children

    base = job_folder(spark, job, folder)
    runs = [name for name in list_children(spark, base) if name.startswith("run-")]
    assert runs
    return base, runs


def test_written_reports_are_keyed_per_file_and_column(spark, sf001):
    lab.label_lake_columns(spark, sf001)
    base, runs = _latest_run(spark, "label_lake_columns", sf001)
    for run in runs:
        reports = spark.read.json(f"{base}/{run}/reports")
        keys = reports.groupBy("dataset_name", "column_index").count()
        assert keys.where("count > 1").count() == 0
        assert reports.where(F.size("semantic_types") != 24).count() == 0
    datasets, _ = read_lake(spark, sf001)
    assert reports.count() == P.normalize_column_names(datasets).count()


def test_profile_reports_are_one_per_readable_file(spark, sf001):
    from lakeprobe.session import job_folder

    profile_lake(spark, sf001)
    reports = spark.read.json(job_folder(spark, "profile_lake", sf001) + "/reports")
    datasets, rows = read_lake(spark, sf001)
    assert reports.count() == reports.select("dataset_name").distinct().count() == P.table_shape(datasets, rows).count()


def test_written_profiles_round_trip_through_report_analytics(spark, sf001):
    from lakeprobe.operators import report_analytics as RA
    from lakeprobe.session import job_folder

    profile_lake(spark, sf001)
    folder = job_folder(spark, "profile_lake", sf001) + "/reports"
    bodies = spark.read.option("wholetext", True).text(folder).select(
        F.col("_metadata.file_path").alias("report_path"), F.col("value").alias("body")
    )
    from_reports = {(r["report_path"].split("file=")[1].split("/")[0], r["cell_type"]): r["cells"] for r in RA.type_cell_histogram(bodies).collect()}
    datasets, rows = read_lake(spark, sf001)
    live = {}
    for r in P.infer_cell_types(datasets, rows).collect():
        live[(r["dataset_name"], r["cell_type"])] = live.get((r["dataset_name"], r["cell_type"]), 0) + r["cells"]
    assert from_reports == live
    summary = {r["dataset_name"]: r for r in RA.profile_run_summary(bodies).collect()}
    shapes = {r["dataset_name"]: r for r in P.table_shape(datasets, rows).collect()}
    assert summary.keys() == shapes.keys()
    for name, r in summary.items():
        assert (r["row_count"], r["columns"]) == (shapes[name]["row_count"], shapes[name]["col_count"])


def test_stream_counts_rows_arriving_in_parts_once(spark, sf001):
    import shutil
    import tempfile

    import pyarrow.parquet as pq

    folder = tempfile.mkdtemp(prefix="arriving-")
    shutil.copy(f"{sf001}/lake_datasets.parquet", f"{folder}/lake_datasets.parquet")
    table = pq.read_table(f"{sf001}/lake_rows.parquet")
    third = table.num_rows // 3
    parts = [table.slice(0, third), table.slice(third, third), table.slice(2 * third)]
    pq.write_table(parts[0], f"{folder}/lake_rows-0001.parquet")
    pq.write_table(parts[1], f"{folder}/lake_rows-0002.parquet")
    first = {(r[0], r[1], r[2]): r[3] for r in stream_profile_new_files(spark, folder).collect()}
    pq.write_table(parts[2], f"{folder}/lake_rows-0003.parquet")
    final = {(r[0], r[1], r[2]): r[3] for r in stream_profile_new_files(spark, folder).collect()}
    again = {(r[0], r[1], r[2]): r[3] for r in stream_profile_new_files(spark, folder).collect()}
    datasets, rows = read_lake(spark, sf001)
    batch = {(r[0], r[1], r[2]): r[3] for r in P.infer_cell_types(datasets, rows).collect()}
    for r in P.column_completeness(datasets, rows).collect():
        if r["empty_cells"] > 0:
            batch[(r["dataset_name"], r["column_index"], "Empty")] = r["empty_cells"]
    assert final == batch == again
    assert sum(first.values()) < sum(final.values())


def test_request_stream_counts_each_request_once_across_late_batches(spark, sf001):
    import tempfile

    import pyarrow.compute as pc
    import pyarrow.parquet as pq

    from lakeprobe.operators.requests import request_day

    folder = tempfile.mkdtemp(prefix="exports-")
    table = pq.read_table(f"{sf001}/service_requests.parquet")
    table = table.take(pc.sort_indices(table, sort_keys=[("exported_at", "descending")]))
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), f"{folder}/service_requests-0001.parquet")
    stream_request_counts(spark, folder).collect()
    pq.write_table(table.slice(half), f"{folder}/service_requests-0002.parquet")
    got = rows_of(stream_request_counts(spark, folder))
    exports = spark.read.parquet(f"{sf001}/service_requests.parquet")
    batch = (
        exports.select(F.trunc(request_day("created_date"), "month").alias("month"), "complaint_type", "unique_key")
        .where("month is not null")
        .groupBy("month", "complaint_type")
        .agg(F.count_distinct("unique_key").alias("requests"))
    )
    assert got == rows_of(batch)


def test_both_detector_presets_agree_with_the_label_job(spark, sf001):
    from lakeprobe.plans import labelling

    first = {tuple(r[:2]): (r["label"], r["matched"]) for r in labelling.predict_column_labels(spark, sf001).collect()}
    rows = labelling.compare_label_rules(spark, sf001).collect()
    assert {tuple(r[:2]): (r["label"], r["matched"]) for r in rows} == first
    assert all(r["changed"] == (r["label"] != r["other_label"]) for r in rows)
    assert any(r["matched"] != r["other_matched"] for r in rows)


def test_stream_reads_folders_of_part_files_and_late_headers(spark):
    import tempfile

    from tests.helpers import make_lake

    folder = tempfile.mkdtemp(prefix="late-headers-")
    datasets, rows = make_lake(spark, {"a": (["x", "y"], [["1", None, "beyond"], [], ["b", "2"]]), "b": (["z"], [[None]]), "c": (None, [])})
    rows.repartition(3).write.parquet(f"{folder}/lake_rows.parquet")
    datasets.where("dataset_name = 'c'").write.parquet(f"{folder}/lake_datasets.parquet")
    assert stream_profile_new_files(spark, folder).count() == 0
    datasets.where("dataset_name != 'c'").write.mode("append").parquet(f"{folder}/lake_datasets.parquet")
    assert {tuple(r) for r in stream_profile_new_files(spark, folder).collect()} == {
        ("a", 1, "Integer", 1), ("a", 1, "Text", 1), ("a", 1, "Empty", 1), ("a", 2, "Integer", 1), ("a", 2, "Empty", 2), ("b", 1, "Empty", 1),
    }
