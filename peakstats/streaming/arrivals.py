"""Streams that follow the arrival of province reports: the text feed as it comes, and one document
for each hour of arrival."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from peakstats.functions import integer_literal, utc_day
from peakstats.sinks import DocumentLog
from peakstats.sources import project_positional
from peakstats.sources.tables import SCHEMAS
from peakstats.streaming.feeds import LINE_FIELDS, line_source, read_feed
from peakstats.streaming.jobs import _start

LINE_HEADER = ",".join(SCHEMAS["province_reports"].fieldNames()[:LINE_FIELDS["province_reports"]])


def _day_before_t(field: Column) -> Column:
    return F.when(field.contains("T"), F.try_to_date(F.substring_index(field, "T", 1), "yyyy-MM-dd"))


def province_lines_of(lines: DataFrame, header: str | None = LINE_HEADER) -> DataFrame:
    """``day``, ``region_name``, ``province_name`` and ``total_cases`` of province report lines, with
    ``malformed`` and the untouched ``line``. Lines are split at every comma. One is well formed if
    it has exactly eleven fields, a real date before the T of the second, and a 64-bit integer at the
    end. Lines equal to ``header`` are skipped."""
    as_is = lambda field: field
    columns = [(1, "day", _day_before_t), (4, "region_name", as_is), (6, "province_name", as_is), (10, "total_cases", integer_literal)]
    return project_positional(lines, columns, header=header, on_malformed="keep", n_fields=LINE_FIELDS["province_reports"])


def province_line_stream(spark: SparkSession, feed: str, out: str, checkpoint: str, trigger: str = "available_now",
                         fmt: str = "lines", max_files_per_trigger: int | None = None, header: str | None = LINE_HEADER) -> StreamingQuery:
    """Read the text feed of province reports (a folder that receives files, or a TCP peer with
    ``fmt="socket"``) into two tables: typed rows in ``out/reports`` and malformed lines, unchanged,
    in ``out/quarantine``.

    Each batch has a folder of its own in either table. A batch that is repeated after a failure
    rewrites both, so every line is in one of them exactly once."""
    lines = line_source(spark, feed, fmt, max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = province_lines_of(batch, header).persist()
        rows.where(~F.col("malformed")).drop("malformed", "line").write.mode("overwrite").parquet(f"{out}/reports/batch_id={int(batch_id)}")
        rows.where("malformed").select("line").write.mode("overwrite").parquet(f"{out}/quarantine/batch_id={int(batch_id)}")
        rows.unpersist()

    return _start(lines.writeStream.foreachBatch(write), checkpoint, trigger)


def arrival_hour_documents_stream(spark: SparkSession, feed: str, out: str, checkpoint: str, trigger: str = "1 minute",
                                  fmt: str = "json", max_files_per_trigger: int | None = None, clock: DataFrame | None = None,
                                  delay: str = "5 minutes") -> StreamingQuery:
    """Publish one document for each hour of arrival: ``batch_start`` and ``content``, the list of
    ``[day, region, province, total_cases]`` with the leading province per day and region among the
    reports received in that hour alone.

    ``clock`` is a stream with the column ``timestamp`` (by default Spark's own ticks). It closes hours
    in which nothing arrived, with an empty list. An hour is published ``delay`` after its end;
    reports that reach the feed later than that are left out. Documents are upserted into the
    ``DocumentLog`` at ``out`` by ``batch_start``, so a repeated batch writes none twice."""
    reports = read_feed(spark, feed, "province_reports", fmt, max_files_per_trigger)
    counted = F.col("total_cases").isNotNull()  # other reports only show that the hour was there
    rows = reports.select("received_at", F.when(counted, utc_day("reported_at")).alias("day"), F.when(counted, F.col("region_name")).alias("region_name"),
                          F.when(counted, F.struct((-F.col("total_cases")).alias("neg_total"), "province_name")).alias("best"))
    if clock is None:
        clock = spark.readStream.format("rate").option("rowsPerSecond", 1).load()
    nothing = [F.lit(None).cast(f.dataType).alias(f.name) for f in rows.schema.fields[1:]]
    both = rows.unionByName(clock.select(F.col("timestamp").alias("received_at"), *nothing)).withWatermark("received_at", delay)
    best = both.groupBy(F.window("received_at", "1 hour").alias("hour"), "day", "region_name").agg(F.min("best").alias("best"))
    log = DocumentLog(out, ["batch_start"])
    line = F.when(F.col("best").isNotNull(), F.array(F.col("day").cast("string"), F.col("region_name"), F.col("best.province_name"),
                                                     (-F.col("best.neg_total")).cast("string")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        # All groups of an hour are closed in the same batch.
        log.upsert(batch.groupBy(F.col("hour.start").alias("batch_start")).agg(F.sort_array(F.collect_list(line)).alias("content")), batch_id)

    return _start(best.writeStream.outputMode("append").foreachBatch(publish), checkpoint, trigger)


def arrival_hour_rows(documents: DataFrame) -> DataFrame:
    """The rows inside the documents of ``arrival_hour_documents_stream``."""
    row = F.col("row")
    return documents.select("batch_start", F.explode("content").alias("row")).select(
        "batch_start", row[0].cast(T.DateType()).alias("day"), row[1].alias("region_name"), row[2].alias("province_name"), row[3].cast("long").alias("total_cases"))
