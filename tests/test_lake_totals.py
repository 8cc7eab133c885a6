"""Lake-wide totals from stored per-file statistics equal those of a full run."""

from __future__ import annotations

import math
import random
import statistics

from pyspark.sql import functions as F

from lakeprobe.operators.lake_state import file_statistics, merged_statistics
from lakeprobe.operators.profiling import infer_cell_types
from lakeprobe.plans.lake_totals import lake_totals, update_file_statistics
from lakeprobe.sources.lake import read_lake
from lakeprobe.sources.store import VersionedTable
from tests.helpers import make_lake


def totals(state) -> dict:
    return {r.cell_type: r for r in merged_statistics(state.where("cell_type is not null"), "cell_type").collect()}


def same(a: dict, b: dict) -> bool:
    """Equal rows, where means and deviations may differ in their last digits."""
    near = lambda x, y: x == y or isinstance(x, float) and isinstance(y, float) and math.isclose(x, y, rel_tol=1e-9)
    return a.keys() == b.keys() and all(near(x, y) for t in a for x, y in zip(a[t], b[t]))


def test_merged_statistics_equal_those_of_all_cells(spark):
    rng = random.Random(1)
    numbers = {f"f{i}": [10**9 + rng.randrange(i + 3) for _ in range(50 * i + 1)] for i in range(5)}
    cells = {name: (["n", "t"], [[str(n), f"text {n}"] for n in values]) for name, values in numbers.items()}
    got = totals(file_statistics(*make_lake(spark, cells)))
    everything = [n for values in numbers.values() for n in values]
    number, text = got["Integer"], got["Text"]
    assert (number.files, number.columns, number.cells, number.approx_distinct) == (5, 5, len(everything), len(set(everything)))
    assert (number.min_number, number.max_number) == (min(everything), max(everything))
    assert math.isclose(number.mean, statistics.fmean(everything)) and math.isclose(number.std_dev, statistics.stdev(everything), rel_tol=1e-6)
    assert (text.cells, text.average_length, text.mean, text.std_dev) == (len(everything), 15.0, None, None)


def test_only_changed_files_are_read(spark, tmp_path):
    files = {"a": (["x"], [["1"], ["2.5"], ["one"]]), "b": (["x", "y"], [["3", "1/2/2019"], [None, "two"]]), "empty": (["x"], []), "broken": (None, [])}
    table = VersionedTable(spark, f"{tmp_path}/state")
    datasets, rows = make_lake(spark, files)
    first = totals(update_file_statistics(datasets, rows, table))
    assert first["Integer"].cells == 2 and same(first, totals(update_file_statistics(datasets, rows, table)))
    assert table.versions() == [0]

    # "b" changes and says so; "a" has other rows too, which nobody looks at as long as its size and time stay.
    files["b"] = (["x", "y"], [["4", "5"], ["6", None]])
    _, changed = make_lake(spark, {**files, "a": (["x"], [["999"]] * 9)})
    datasets = datasets.withColumn("size_bytes", F.when(F.col("dataset_name") == "b", 200).otherwise(F.col("size_bytes")))
    after = totals(update_file_statistics(datasets, changed, table))
    assert same(after, totals(file_statistics(*make_lake(spark, files)))) and after["Integer"].cells == 4

    left = totals(update_file_statistics(datasets.where("dataset_name <> 'a'"), changed, table))
    assert left.keys() == {"Integer"} and left["Integer"].cells == 3


def test_totals_of_a_folder(spark, sf001):
    cells = {r[0]: r[1] for r in infer_cell_types(*read_lake(spark, sf001)).groupBy("cell_type").agg(F.sum("cells")).collect()}
    assert {r.cell_type: r.cells for r in lake_totals(spark, sf001).collect()} == cells
