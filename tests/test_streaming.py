"""Streaming jobs on small files that the tests land."""

from tabclass.streaming import jobs

LINES = ["@relation r", "@attribute loc numeric", "@attribute defects {true,false}", "@data",
         "1,true", "2,false", "3", "4,true"]


def land(spark, folder, name, first, last):
    rows = [(i, name, i, LINES[i - 1]) for i in range(first, last + 1)]
    df = spark.createDataFrame(rows, "line_id long, file_name string, line_no long, line string")
    df.coalesce(1).write.mode("append").parquet(f"{folder}/landing")
    stream = jobs.file_stream(spark, f"{folder}/landing", df.schema)
    jobs.start_arff_ingest(stream, f"{folder}/out", f"{folder}/bad", f"{folder}/lines",
                           f"{folder}/checkpoint").awaitTermination()


def test_an_export_that_arrives_in_pieces_is_converted_whole(spark, tmp_path):
    land(spark, tmp_path, "a b.arff", 1, 3)
    land(spark, tmp_path, "a b.arff", 4, 6)
    land(spark, tmp_path, "whole.arff", 1, 8)
    land(spark, tmp_path, "a b.arff", 7, 8)
    rows = jobs.arff_ingest_result(spark, str(tmp_path / "out")).collect()
    want = [(5, 1.0, True), (6, 2.0, False), (8, 4.0, True)]
    for name in ("a b.arff", "whole.arff"):
        assert sorted((r.line_no, r.loc, r.defects) for r in rows if r.file_name == name) == want
    bad = spark.read.parquet(str(tmp_path / "bad")).collect()
    assert sorted((r.file_name, r.line_no) for r in bad) == [("a b.arff", 7), ("whole.arff", 7)]


def test_tasks_share_a_large_export(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "PARSED_LINES", 2)
    land(spark, tmp_path, "large.arff", 1, 8)
    written = spark.read.parquet(str(tmp_path / "out"))
    assert sorted((r.line_no, r.loc) for r in written.collect()) == [(5, 1.0), (6, 2.0), (8, 4.0)]
    assert len(written.inputFiles()) > 1
