"""Reading ARFF files from a folder and converting exports into a place that is kept."""

import csv

import pytest

from tabclass.plans import ingest
from tabclass.sources.tables import read_table

#: A made-up export with a quoted value, a bad line, a comment between rows and bytes that are not UTF-8.
EXPORT = b"% made up\n@relation r\n@attribute loc numeric\r\n@attribute 'module name' string\n@attribute bug {true,false}\n\n@DATA\n"


@pytest.fixture
def small_splits(spark):
    names = ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"]
    old = [spark.conf.get(n) for n in names]
    for name, value in zip(names, ("150", "0")):
        spark.conf.set(name, value)
    yield
    for name, value in zip(names, old):
        spark.conf.set(name, value)


def test_a_rerun_writes_nothing(spark, data_root):
    from pathlib import Path
    folder = f"{data_root}/sf0.001"
    place = Path(ingest.output_place(read_table(spark, folder, "arff_lines")).removeprefix("file:"))
    once = ingest.exports_to_csv(spark, folder).count()
    files = sorted((p, p.stat().st_mtime_ns) for p in place.rglob("*"))
    assert ingest.exports_to_csv(spark, folder).count() == once > 0
    assert files and sorted((p, p.stat().st_mtime_ns) for p in place.rglob("*")) == files
