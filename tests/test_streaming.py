"""Streaming jobs over small feeds written by the tests: restart from a checkpoint, replayed
batches, malformed lines, late reports and per-batch documents. All rows are made up."""

import glob
import json
import os

import pytest
from hypothesis import strategies as st

from peakstats import streaming
from peakstats.sinks import DocumentLog


def _province(i, ts, arrived, region, province, total, code=None):
    return {"report_id": i, "reported_at": f"{ts}Z", "country": "X", "region_code": 1, "region_name": region,
            "province_code": code if code is not None else i, "province_name": province,
            "total_cases": total, "received_at": f"{arrived}Z"}


def _write(folder, name, rows, junk=False):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as f:
        for r in rows:
            f.write(json.dumps(r) + "\n")
        if junk:
            f.write("{not json at all\n")


BATCH_1 = [_province(1, "2020-03-01T17:00:00", "2020-03-01T17:10:00", "North", "Alpha", 10, 1),
           _province(2, "2020-03-01T17:00:00", "2020-03-01T17:20:00", "North", "Beta", 25, 2)]
BATCH_2 = [_province(3, "2020-03-01T17:00:00", "2020-03-03T09:00:00", "North", "Alpha", 30, 1),
           _province(4, "2020-03-02T17:00:00", "2020-03-02T17:05:00", "South", "Gamma", 0, 3),
           _province(1, "2020-03-01T17:00:00", "2020-03-03T10:00:00", "North", "Alpha", 10, 1)]


def _run(job, spark, feed, out, ckpt):
    job(spark, feed, out, ckpt, trigger="available_now", max_files_per_trigger=1).awaitTermination()


def _as_row(r):
    from tests.helpers import utc
    return {**r, "reported_at": utc(r["reported_at"][:-1]), "received_at": utc(r["received_at"][:-1])}


STATES_1 = [{"day_code": 20200331, "state": "AA", "hospitalized_cumulative": "20"},
            {"day_code": 20200430, "state": "AA", "hospitalized_cumulative": "45"}]
STATES_2 = [{"day_code": 20200331, "state": "BB", "hospitalized_cumulative": "500"},
            {"day_code": 20200430, "state": "BB", "hospitalized_cumulative": "520"},
            {"day_code": 20200331, "state": "AA", "hospitalized_cumulative": "20"}]


def _post(i, loc, text, arrived="2020-07-30T00:00:00Z"):
    return {"tweet_id": i, "user_name": f"u{i}", "user_location": loc, "posted_text": text, "body": "b",
            "is_retweet": False, "user_verified": False, "user_followers": 1, "user_friends": 1,
            "user_favourites": 1, "user_created": "2019-01-01T00:00:00Z", "ingested_at": arrived}


def _as_post_row(p):
    from tests.helpers import utc
    return {**p, "ingested_at": utc(p["ingested_at"][:-1]), "user_created": utc(p["user_created"][:-1])}


_REPORTS = st.lists(st.tuples(st.integers(1, 3), st.sampled_from(["North", "South"]),
                              st.sampled_from(["Alpha", "Beta", "Gamma"]), st.one_of(st.none(), st.integers(0, 5)),
                              st.integers(0, 2)), min_size=1, max_size=12)


def _forget_commit(checkpoint, batch):
    for name in (f"{batch}", f".{batch}.crc"):
        os.remove(os.path.join(checkpoint, "commits", name))


def test_province_lines_fill_two_tables_once_through_a_restart(spark, tmp_path):
    feed, out, ckpt = tmp_path / "feed", str(tmp_path / "out"), str(tmp_path / "ckpt")
    feed.mkdir()
    line = lambda day, region, province, total: f"7,{day}T17:00:00,X,1,{region},2,{province},AL,45.1,7.2,{total}"
    # made-up lines: good ones, a repeated one, and several that don't fit
    good = [line("2020-03-01", "North", "Alpha", 10), line("2020-03-01", "North", "Alpha", 10), line("2020-03-02", "", " Beta ", "-3")]
    bad = [line("2020-02-30", "North", "Alpha", 1), line("2020-03-01", "North", "Alpha", ""), line("2020-03-01", "North", "Alpha", "2.5"),
           line("2020-03-01", "North, East", "Alpha", 5), "7,2020-03-01T17:00:00,X,1,Nor", "th,2,Alpha,AL,45.1,7.2,10", "", line("2020-03-01", "N", "A", 2**63),
           "7,2020-03-01 17:00:00,X,1,N,2,A,AL,45.1,7.2,1"]
    header = streaming.arrivals.LINE_HEADER
    (feed / "a.txt").write_text("\n".join([header, *good[:2], *bad[:5]]) + "\n")
    _run(streaming.province_line_stream, spark, str(feed), out, ckpt)
    (feed / "b.txt").write_text("\n".join([header, good[2], *bad[5:]]) + "\n")
    _run(streaming.province_line_stream, spark, str(feed), out, ckpt)
    # the second batch is repeated: its files came, but the stream died before it noted that
    _forget_commit(ckpt, 1)
    _run(streaming.province_line_stream, spark, str(feed), out, ckpt)
    rows = spark.read.parquet(f"{out}/reports").drop("batch_id").collect()
    assert sorted((str(r.day), r.region_name, r.province_name, r.total_cases) for r in rows) == [
        ("2020-03-01", "North", "Alpha", 10)] * 2 + [("2020-03-02", "", " Beta ", -3)]
    assert sorted(r.line for r in spark.read.parquet(f"{out}/quarantine").collect()) == sorted(bad)


def test_every_arrival_hour_has_one_document_even_if_nothing_came(spark, tmp_path):
    feed, ticks, out, ckpt = (str(tmp_path / n) for n in ("feed", "ticks", "out", "ckpt"))
    reports = [_province(1, "2020-03-01T17:00:00", "2020-03-01T17:10:00", "North", "Alpha", 10), _province(2, "2020-03-01T17:00:00", "2020-03-01T17:20:00", "North", "Beta", 25),
               _province(3, "2020-03-01T17:00:00", "2020-03-01T19:20:00", "North", "Alpha", 11), _province(4, "2020-03-01T17:00:00", "2020-03-01T20:20:00", "North", "Alpha", None)]

    def run(*hours):
        _write(ticks, f"{hours[0]}.json", [{"timestamp": f"2020-03-01T{h}:30:00Z"} for h in hours])
        clock = spark.readStream.schema("timestamp timestamp").json(ticks)
        streaming.arrival_hour_documents_stream(spark, feed, out, ckpt, trigger="available_now", clock=clock).awaitTermination()
        return {r.batch_start.hour: [tuple(x) for x in r.content] for r in DocumentLog(out, ["batch_start"]).read(spark).collect()}

    _write(feed, "a.json", reports[:2])
    first = run(17, 18)
    assert first == {17: [("2020-03-01", "North", "Beta", "25")]}
    _write(feed, "b.json", reports[2:])
    want = first | {18: [], 19: [("2020-03-01", "North", "Alpha", "11")], 20: [], 21: []}
    assert run(19, 20, 21, 22) == want
    last = max(int(n) for n in os.listdir(os.path.join(ckpt, "commits")) if n.isdigit())
    _forget_commit(ckpt, last)
    assert run(22) == want  # the last batch is repeated
    documents = DocumentLog(out, ["batch_start"]).read(spark)
    assert streaming.arrivals.arrival_hour_rows(documents).count() == 2


def test_logs_stay_short_however_many_batches_come(spark, tmp_path):
    log = DocumentLog(str(tmp_path / "docs"), ["k"], compact_every=4)
    for i in range(14):
        log.upsert(spark.createDataFrame([(i % 3, i)], "k int, v int").coalesce(1), i)
    newest = max((tmp_path / "docs").glob("generation=*"), key=lambda p: int(p.name.split("=")[1]))
    assert len(list(newest.glob("batch_id=*"))) == 2
    assert sorted(tuple(r) for r in log.read(spark).collect()) == [(0, 12), (1, 13), (2, 11)]
