"""Readers and writers: declared-schema CSV with quoted multi-line fields, positional lines,
text output, partitioned overwrite, merge by key and the document stores. All rows are made
up for the tests."""

import glob
import json
import os
import shutil

import pytest
from pyspark.sql import types as T

from peakstats.sinks import ClientDocumentSink, DocumentLog, write_documents, write_key_value_lines
from peakstats.sources import SCHEMAS, read_posts_csv
from peakstats.sources.text import project_positional


def test_post_csv_keeps_quoted_commas_and_multiline_bodies(spark, tmp_path):
    header = ",".join(f.name for f in SCHEMAS["tweets"].fields if f.name != "hashtags")
    schema = T.StructType([f for f in SCHEMAS["tweets"].fields if f.name != "hashtags"])
    body = '"first line\nsecond ""quoted"" line"'
    line = f'1,ann,"Rome, IT",desc,2019-01-01T00:00:00Z,1,2,3,false,2020-07-25 10:00:00,{body},web,false,2020-07-25T11:00:00Z'
    path = tmp_path / "posts.csv"
    path.write_text(header + "\n" + line + "\n" + "2,bob,Oslo\n")
    rows = read_posts_csv(spark, str(path), schema).collect()
    assert len(rows) == 1
    assert rows[0].user_location == "Rome, IT"
    assert rows[0].body == 'first line\nsecond "quoted" line'


def test_positional_lines_skip_header_and_malformed(spark):
    lines = spark.createDataFrame([("h0,h1,h2",), ("0,2020-03-01T17:00:00,7",), ("1,x,not-a-number",), ("2",),
                                   ("3,2020-03-02T17:00:00,2.9,,",)], "value string")
    cols = [(1, "day", T.DateType()), (2, "total", T.LongType()), (-1, "last", T.StringType())]
    got = project_positional(lines, cols, header="h0,h1,h2").orderBy("day").collect()
    assert [(str(r.day), r.total, r.last) for r in got] == [("2020-03-01", 7, "7"), ("2020-03-02", 2, "2.9")]


def test_key_value_lines_sorted_and_refuse_existing(spark, tmp_path):
    df = spark.createDataFrame([("b", "2"), ("a", "1"), ("c", "3")], "key string, value string").repartition(3)
    out = str(tmp_path / "lines")
    write_key_value_lines(df, out)
    text = "".join(open(p).read() for p in sorted(glob.glob(out + "/part-*")))
    assert text == "a\t1\nb\t2\nc\t3\n"
    try:
        write_key_value_lines(df, out)
        raise AssertionError("existing output was overwritten")
    except Exception as e:
        assert "already exists" in str(e)


def test_document_log_survives_a_lost_marker_write_and_a_replay(spark, tmp_path):
    log = DocumentLog(str(tmp_path / "docs"), ["k"])
    rows = lambda *r: spark.createDataFrame(list(r), "k int, v string")
    log.upsert(rows((1, "a"), (2, "b")), 0)
    log.compact(spark, 0)
    log.upsert(rows((1, "c")), 1)
    markers = set(os.listdir(tmp_path / "docs.snapshots" / "latest"))
    log.compact(spark, 1)
    # the second snapshot is there, but its marker was not written
    for name in set(os.listdir(tmp_path / "docs.snapshots" / "latest")) - markers:
        os.remove(tmp_path / "docs.snapshots" / "latest" / name)
    assert sorted(tuple(r) for r in log.read(spark).collect()) == [(1, "c"), (2, "b")]
    for _ in range(2):
        log.upsert(rows((1, "c")), 1)
        log.compact(spark, 1)
    log.upsert(rows((2, "d")), 2)
    assert sorted(tuple(r) for r in log.read(spark).collect()) == [(1, "c"), (2, "d")]


def test_document_log_newest_wins_and_replay_is_harmless(spark, tmp_path):
    log = DocumentLog(str(tmp_path / "docs"), ["k"])
    log.upsert(spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string"), 0)
    log.upsert(spark.createDataFrame([(1, "c")], "k int, v string"), 1)
    log.upsert(spark.createDataFrame([(1, "c")], "k int, v string"), 1)
    assert sorted(tuple(r) for r in log.read(spark).collect()) == [(1, "c"), (2, "b")]


def test_documents_keep_null_fields(spark, tmp_path):
    out = str(tmp_path / "json")
    write_documents(spark.createDataFrame([(None, "2020-07-26")], "location string, day string"), out)
    docs = [json.loads(line) for p in glob.glob(out + "/part-*") for line in open(p)]
    assert docs == [{"location": None, "day": "2020-07-26"}]


class FileClient:
    """A stand-in database client that appends upserted documents to a folder."""

    def __init__(self, folder):
        self.folder = folder

    def upsert_many(self, collection, keys, documents):
        path = os.path.join(self.folder, f"{collection}-{os.getpid()}-{id(documents)}.json")
        with open(path, "w") as f:
            json.dump({"keys": keys, "docs": documents}, f)


def test_client_sink_sends_every_document_in_chunks(spark, tmp_path):
    folder = str(tmp_path / "db")
    os.makedirs(folder)
    sink = ClientDocumentSink(lambda: FileClient(folder), "months", ["month"], chunk_size=2)
    sink.write(spark.createDataFrame([(m, f"p{m}") for m in range(1, 6)], "month int, province string").repartition(2))
    sent = [json.load(open(p)) for p in glob.glob(folder + "/*.json")]
    assert all(len(s["docs"]) <= 2 and s["keys"] == ["month"] for s in sent)
    assert sorted(d["month"] for s in sent for d in s["docs"]) == [1, 2, 3, 4, 5]


def test_document_log_compaction_keeps_the_current_documents(spark, tmp_path):
    log = DocumentLog(str(tmp_path / "docs"), ["k"])
    for batch, rows in enumerate([[(1, "a"), (2, "b")], [(1, "c")], [(3, "d")]]):
        log.upsert(spark.createDataFrame(rows, "k int, v string"), batch)
        if batch == 1:
            log.compact(spark, batch)
    log.upsert(spark.createDataFrame([(2, "e")], "k int, v string"), 3)
    assert sorted(tuple(r) for r in log.read(spark).collect()) == [(1, "c"), (2, "e"), (3, "d")]
    # batches after the snapshot start a new generation; reads list only that one
    assert os.path.isdir(tmp_path / "docs" / "generation=1" / "batch_id=2")
    assert not os.path.isdir(tmp_path / "docs" / "generation=0" / "batch_id=2")
    log.compact(spark, 3)
    log.upsert(spark.createDataFrame([(3, "f")], "k int, v string"), 4)
    assert sorted(tuple(r) for r in log.read(spark).collect()) == [(1, "c"), (2, "e"), (3, "f")]


def test_first_line_and_fail_on_malformed(spark, tmp_path):
    from peakstats.sources import first_line
    path = tmp_path / "lines.txt"
    path.write_text("h0,h1\n0,2020-03-01T17:00:00\n")
    assert first_line(spark, str(path)) == "h0,h1"
    lines = spark.createDataFrame([("0,2020-03-01T17:00:00",), ("1,garbage",)], "value string")
    with pytest.raises(Exception):
        project_positional(lines, [(1, "day", T.DateType())], on_malformed="fail").collect()
