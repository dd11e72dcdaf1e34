"""A content-addressed archive of web records in the WARC format.

An archive is a folder with two tables. ``payloads`` holds every different payload once, under its
SHA-256 digest. ``records`` holds the exact header of every record (its WARC header and the HTTP
header after it) and the digest of its payload. A record is put together again by joining the two;
reading checks each payload against its digest.

Of records with the same payload one is a ``response``; the others are ``revisit`` records that
refer to it, which have no payload of their own when written out as WARC. ``write_warc_files`` and
``read_warc_files`` exchange records with other tools.
"""

from __future__ import annotations

import gzip
import io
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peakstats.llm.storage import staged

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_LINE = "\r\n"


def _field(name: str, value: Column) -> Column:
    """A header line, or nothing for a null value. Line ends inside values are percent-encoded."""
    value = F.replace(F.replace(value.cast("string"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(_LINE)), F.lit(""))


def _headers(record_type: Column, refers_to: Column, captured: Column) -> Column:
    """WARC header and HTTP header of a row with ``id``, ``url``, ``digest`` and ``size``."""
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{_LINE}"), _field("Content-Type", F.lit("text/html; charset=utf-8")), _field("Content-Length", F.col("size")), F.lit(_LINE))
    revisit = record_type == "revisit"
    urn = lambda one: F.concat(F.lit("<urn:page:"), one.cast("string"), F.lit(">"))
    return F.concat(
        F.lit(f"WARC/1.1{_LINE}"), _field("WARC-Type", record_type), _field("WARC-Record-ID", F.coalesce(urn(F.col("id")), F.lit("<urn:page:>"))),
        _field("WARC-Date", captured), _field("WARC-Target-URI", F.col("url")),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        _field("WARC-Profile", F.when(revisit, F.lit(REVISIT_PROFILE))), _field("WARC-Refers-To", F.when(revisit, urn(refers_to))),
        _field("Content-Type", F.lit("application/http; msgtype=response")),
        _field("Content-Length", F.length(http) + F.when(revisit, 0).otherwise(F.col("size"))), F.lit(_LINE), http)


def write_archive(pages: DataFrame, folder: str, least_revisit: int = 1000, page_id: str = "page_id", url: str = "url",
                  html: str = "html") -> None:
    """Write a record for every row of ``pages`` to the new archive ``folder``. The payload is the
    html in UTF-8 (null: empty).

    Of the records with the same payload of at least ``least_revisit`` bytes, that with the largest
    id is the response, and the others revisit it. Rows that repeat the largest id are responses
    too, as are all rows of a payload that comes without any id. Smaller payloads are always
    responses. Null urls leave out the field."""
    payload = F.encode(F.coalesce(F.col(html), F.lit("")), "UTF-8")
    rows = pages.select(F.col(page_id).cast("long").alias("id"), F.col(url).alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    rows.select("digest", "payload").dropDuplicates(["digest"]).write.parquet(f"{folder}/payloads")
    light = staged(rows.select("id", "url", "digest", F.length("payload").cast("long").alias("size")), "archived")
    # A payload that very many records share is one row here; the join splits its records.
    kept = light.where(F.col("size") >= least_revisit).groupBy("digest").agg(F.max("id").alias("kept"), F.count("*").alias("times")).where("times > 1")
    joined = light.join(kept.drop("times"), "digest", "left")
    record_type = F.when(F.col("kept").isNull() | F.col("kept").eqNullSafe(F.col("id")), "response").otherwise("revisit")
    captured = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    joined.select(_headers(record_type, F.col("kept"), captured).alias("header"), "digest").write.parquet(f"{folder}/records")


def header_field(header: Column, name: str) -> Column:
    """A field of a WARC header, null if it has none."""
    found = F.regexp_extract(F.substring_index(header, _LINE * 2, 1), rf"\r\n{name}: ([^\r]*)", 1)
    return F.when(found != "", found)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of an archive: ``header``, ``record_type``, ``page_id``, ``refers_to``, ``url``
    and its full ``payload``, also that of revisits. A payload that doesn't fit its digest
    makes the job fail."""
    payloads = spark.read.schema("digest string, payload binary").parquet(f"{folder}/payloads")
    verified = F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest"))).cast("binary"))
    records = spark.read.schema("header string, digest string").parquet(f"{folder}/records")
    page = lambda name: F.regexp_extract(header_field(F.col("header"), name), r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    return records.join(payloads.select("digest", verified.alias("payload")), "digest").select(
        "header", header_field(F.col("header"), "WARC-Type").alias("record_type"), page("WARC-Record-ID").alias("page_id"),
        page("WARC-Refers-To").alias("refers_to"), header_field(F.col("header"), "WARC-Target-URI").alias("url"), "payload")


def record_bytes(records: DataFrame) -> DataFrame:
    """The records of ``read_archive`` as they stand in a WARC file, in the column ``record``."""
    body = F.when(F.col("record_type") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    return records.withColumn("record", F.concat(F.encode("header", "UTF-8"), body, F.lit((_LINE * 2).encode())))


def write_warc_files(records: DataFrame, folder: str) -> None:
    """Write the records of ``read_archive`` to gzipped WARC files, one per partition, in the new
    ``folder`` on a file system that all executors reach. Each record is a gzip member of its own, so
    that readers can start at any of them."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = fs.FileSystem.from_uri(folder)
        files.create_dir(base, recursive=True)
        name, own, count = f"{TaskContext.get().partitionId():08d}.warc.gz", f"{base}/.{uuid.uuid4().hex}", 0
        with files.open_output_stream(own, compression=None) as out:
            for record in (r for batch in batches for r in batch.column("record")):
                out.write(gzip.compress(record.as_py(), 6, mtime=0))
                count += 1
        files.move(own, f"{base}/{name}")  # a repeated task puts the same complete file there
        yield pa.RecordBatch.from_pydict({"file": [name], "records": [count]})

    record_bytes(records).select("record").mapInArrow(write, "file string, records long").write.parquet(f"{folder}/manifest")


def _records_of(stream: io.BufferedIOBase) -> Iterator[tuple[str, bytes]]:
    """WARC header and block of each record of an open, unpacked file."""
    while line := stream.readline():
        if not line.strip():
            continue
        head = [line]
        while (line := stream.readline()).strip():
            head.append(line)
        text = b"".join(head).decode("utf-8", "replace")
        length = re.search(r"(?im)^content-length:\s*(\d+)", text)
        yield text, stream.read(int(length[1]) if length else 0)


def read_warc_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the gzipped WARC files in ``folder``, one file per task and one record at a
    time: ``header`` (WARC and HTTP header), ``record_type``, ``url`` and ``payload``, the block without
    its HTTP header."""
    files, base = fs.FileSystem.from_uri(folder)
    paths = [(f.path,) for f in files.get_file_info(fs.FileSelector(base)) if f.path.endswith(".warc.gz")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, _ = fs.FileSystem.from_uri(folder)
        for path in (p.as_py() for batch in batches for p in batch.column("path")):
            with here.open_input_stream(path, compression=None) as packed, gzip.open(packed) as stream:
                for head, block in _records_of(stream):
                    http, gap, payload = block.partition(b"\r\n\r\n") if block.startswith(b"HTTP/") else (b"", b"", block)
                    yield pa.RecordBatch.from_pydict({"header": [f"{head}\r\n{(http + gap).decode('utf-8', 'replace')}"], "payload": [payload]})

    listed = spark.createDataFrame(paths, "path string").repartition(max(1, len(paths)), "path")
    found = listed.mapInArrow(read, "header string, payload binary")
    return found.select("header", header_field(F.col("header"), "WARC-Type").alias("record_type"),
                        header_field(F.col("header"), "WARC-Target-URI").alias("url"), "payload")
