"""Physical plans stay inside the JVM, prune columns at the scan and limit top-k per task."""

from __future__ import annotations

import contextlib
import io

import pytest

from lakeprobe.plans import labelling, lake_profiling, requests


def plan_text(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


JOBS = [
    lake_profiling.column_completeness,
    lake_profiling.infer_cell_types,
    lake_profiling.frequent_values,
    lake_profiling.integer_stats,
    labelling.detect_city,
    labelling.detect_person_name,
    labelling.detect_neighborhood,
    labelling.semantic_type_counts,
    requests.service_request_report,
    requests.seasonal_top_categories,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_evaluation(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_lake_scan_reads_only_needed_columns(spark, sf001):
    text = plan_text(lake_profiling.column_completeness(spark, sf001))
    scans = [line for line in text.splitlines() if "ReadSchema" in line and "lake_rows" in text]
    assert any("struct<dataset_name:string,cells:array<string>>" in line for line in scans)
    assert not any("row_no" in line for line in scans if "cells" in line)


def test_top_k_is_limited_before_the_shuffle(spark, sf001):
    text = plan_text(lake_profiling.frequent_values(spark, sf001))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_lexicon_side_is_broadcast_after_its_size_check(spark, sf001):
    from pyspark.sql import functions as F

    from lakeprobe.operators import detectors as D
    from lakeprobe.sources.lexicons import Lexicons

    strings = spark.read.parquet(f"{sf001}/service_requests.parquet").select(F.col("city").alias("value")).distinct()
    text = plan_text(D.matched_strings(strings, D.detector("city"), Lexicons.from_folder(spark, sf001)))
    assert "BroadcastExchange" in text


def test_completeness_shuffles_no_values(spark, sf001):
    text = plan_text(lake_profiling.column_completeness(spark, sf001))
    assert "hashpartitioning" in text and not any("value#" in line for line in text.splitlines() if "hashpartitioning" in line)
