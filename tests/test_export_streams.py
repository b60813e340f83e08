"""Files that arrive together count one after another, as if each had come alone."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest

from salesmart.operators.clean import modes_so_far, value_counts

# Made-up lines: row number, order date, region and sales of three files.
FILES = [
    [(1, "03-01-2021", "East", "1.005"), (2, "30-06-2021", "West", "2"), (2, "30-06-2021", "West", "2")],
    [(3, "05-01-2021", "East", "4"), (1, "03-01-2021", "East", "1.005"), (4, "01-06-2021", None, "8")],
    [(5, "07-06-2021", "West", "16"), (3, "05-01-2021", "East", "4")],
]


def _batches(folder):
    return len([name for name in os.listdir(folder) if name.startswith("batch=")])


def test_modes_so_far(spark):
    rows = [(1, "b"), (1, "a"), (2, None), (3, "b"), (4, "a"), (4, "a"), (5, "c")]
    lines = spark.createDataFrame(rows, "place long, City string")
    counts = value_counts(lines, ["City"], ["place"]).unionByName(lines.select("place").distinct(), allowMissingColumns=True)
    found = modes_so_far(counts, lines.schema, ["City"], "place").orderBy("place").collect()
    assert [r["City"] for r in found] == ["a", "a", "b", "a", "a"]
