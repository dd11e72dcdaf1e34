"""Batch jobs that read an input path and write their result, as run with spark-submit:

    spark-submit -m peakstats.jobs <job> --input <path> --output <path> [options]
    python -m peakstats.jobs <job> --input <path> --output <path> [options]

Inputs are a parquet table, a folder of them, or a raw delimited export (``--format csv``,
read with the table's declared schema: header skipped, quoted and multi-line fields,
malformed lines dropped). Outputs are text lines, JSON documents or partitioned tables.
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peakstats.functions import mdy_date, utc_day
from peakstats.models.sentiment import train_sentiment_model
from peakstats.plans import bulletins, counties, provinces, regions, states, tweets, world
from peakstats.session import build_session
from peakstats.sinks import write_documents, write_key_value_lines
from peakstats.sinks.tables import append_new, finish_replacement, merge_latest, read_existing, replace_partitions
from peakstats.sources import SCHEMAS, read_delimited
from peakstats.sources.tables import text_schema, typed_from_text
from peakstats.sources.text import CORRUPT_COL, first_line

log = logging.getLogger(__name__)


def load(spark: SparkSession, path: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read one input in the declared schema of ``table`` (malformed CSV lines dropped)."""
    if fmt == "csv":
        return typed_from_text(read_delimited(spark, path, text_schema(table), header=True,
                                              multiline=(table == "tweets")), table)
    return spark.read.schema(SCHEMAS[table]).parquet(path)


def load_with_malformed(spark: SparkSession, path: str, table: str, fmt: str = "parquet"
                        ) -> tuple[DataFrame, DataFrame]:
    """(well-formed rows, malformed lines as ``line`` and ``reason``). Parquet input has no
    malformed lines."""
    if fmt != "csv":
        rows = load(spark, path, table, fmt)
        return rows, rows.limit(0).select(F.lit("").alias("line"), F.lit("").alias("reason"))
    rows = read_delimited(spark, path, text_schema(table), header=True, multiline=(table == "tweets"),
                          on_malformed="keep")
    good = typed_from_text(rows.filter(F.col(CORRUPT_COL).isNull()).drop(CORRUPT_COL), table)
    # The raw line is read together with the parsed key so the scan is not a
    # corrupt-record-only query.
    bad = (rows.filter(F.col(CORRUPT_COL).isNotNull())
           .select(F.coalesce(F.col(CORRUPT_COL), F.col(SCHEMAS[table].fields[0].name).cast("string")).alias("line"),
                   F.lit("line does not match the declared schema").alias("reason")))
    return good, bad


LINE_COL = "source_line"


def load_with_lines(spark: SparkSession, path: str, table: str, fmt: str = "parquet") -> tuple[DataFrame, DataFrame]:
    """(well-formed rows with the text they came from as ``source_line``, malformed lines as ``line``
    and ``reason``), for tables whose rows are single lines. A CSV line is kept character for
    character; a parquet row has no text, so its fields are joined by commas."""
    if fmt != "csv":
        rows = load(spark, path, table, fmt)
        text = F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in rows.columns])
        return rows.withColumn(LINE_COL, text), rows.limit(0).select(F.lit("").alias("line"), F.lit("").alias("reason"))
    lines = spark.read.text(path)
    header = first_line(spark, path) or ""
    fields = text_schema(table).fields
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields) + f", `{CORRUPT_COL}` string"
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_COL, "quote": '"', "escape": '"'}
    parsed = (lines.where(F.col("value") != F.lit(header))
              .select(F.col("value").alias(LINE_COL), F.from_csv("value", F.lit(schema), options).alias("_row"))
              .select(LINE_COL, "_row.*"))
    good = parsed.where(F.col(CORRUPT_COL).isNull()).drop(CORRUPT_COL)
    bad = parsed.where(F.col(CORRUPT_COL).isNotNull()).select(
        F.col(LINE_COL).alias("line"), F.lit("line does not match the declared schema").alias("reason"))
    return typed_from_text(good, table), bad


# ---------------------------------------------------------------- peak queries with text and document outputs

def top_death_increase_job(spark, input_path, output_path, fmt="csv", year=2020,
                           country="Mainland China", semantics="as_coded"):
    """One JSON document per month: month, province, increase."""
    reports = load(spark, input_path, "world_reports", fmt)
    fn = world.top_death_increase_of if semantics == "as_coded" else world.top_death_increase_documented_of
    write_documents(fn(reports, year, country).withColumnRenamed("province_state", "province"), output_path)


def top_icu_share_job(spark, input_path, output_path, fmt="parquet"):
    """Text lines ``day<TAB>region,share`` sorted by day; fails if the output exists."""
    write_key_value_lines(regions.icu_share_text_lines_of(load(spark, input_path, "region_reports", fmt)),
                          output_path)


def peak_month_job(spark, input_path, output_path, fmt="parquet"):
    """Text lines ``county<TAB>month`` sorted by county; fails if the output exists."""
    write_key_value_lines(counties.peak_month_text_lines_of(load(spark, input_path, "county_reports", fmt)),
                          output_path)


def peak_tweet_day_job(spark, input_path, output_path, fmt="csv"):
    """One JSON document per location (the null location included): location and day."""
    result = tweets.peak_tweet_day_of(load(spark, input_path, "tweets", fmt))
    write_documents(result.select(F.col("user_location").alias("location"),
                                  F.col("day").cast("string").alias("day")), output_path)


def max_hospital_increase_job(spark, input_path, output_path, fmt="parquet", semantics="as_coded"):
    """One JSON document per state: state and monthly_increase (``as_documented``: state,
    year_month and increase of the month-end reading)."""
    rows = load(spark, input_path, "state_reports", fmt)
    if semantics == "as_documented":
        result = states.max_hospital_increase_documented_of(rows)
    else:
        result = states.max_increase_of(states.monthly_hospitalized_sums_of(rows))
    write_documents(result, output_path)


# ---------------------------------------------------------------- cleaning and merging

def _quarantine(bad: DataFrame, malformed: DataFrame, path: str) -> None:
    """Record rejected lines; those that an earlier load recorded aren't repeated."""
    append_new(bad.select(F.col(LINE_COL).alias("line"), "reason").unionByName(malformed), path, "json")


def merge_world_reports(rows: DataFrame, output_path: str) -> None:
    """Merge worldwide reports into the table of typed place-days, partitioned by year and month.

    The source rows are merged by their number into ``<output>_rows``, and the months that they
    touch are counted anew from there, so loads in parts equal one load, and repeating a load
    changes nothing."""
    dated = (rows.withColumn("report_month", F.date_format(mdy_date("observation_date"), "yyyy-MM"))
             .where(F.col("report_month").isNotNull()))
    source_path = f"{output_path.rstrip('/')}_rows"
    merge_latest(dated, source_path, ["sno"], [F.col(c).desc() for c in dated.columns], "report_month")
    months = [r[0] for r in dated.select("report_month").distinct().collect()]
    source = rows.sparkSession.read.schema(dated.schema).parquet(source_path)
    merged, _ = world.split_world_reports(source.where(F.col("report_month").isin(months)))
    replace_partitions(merged.withColumn("year", F.year("day")).withColumn("month", F.month("day")), output_path, ["year", "month"])


def merge_county_reports(rows: DataFrame, output_path: str) -> None:
    """Merge county reports into the table with new cases and deaths, partitioned by report month.

    New cases are differences from the report before, which another load may have brought. What each
    county last reported in every month is kept in ``<output>_last_known``. So only the months from
    the earliest new row on are read and written again: for the newest day, one month."""
    spark, known_path = rows.sparkSession, f"{output_path.rstrip('/')}_last_known"
    columns = [*counties.COUNTY, "report_date", "cases", "deaths"]
    fresh = rows.select(*columns)
    finish_replacement(spark, output_path)
    first = fresh.agg(F.min("report_date")).first()[0]
    if first is None:
        return
    month = first.strftime("%Y-%m")
    schema = counties.clean_county_reports_of(fresh).withColumn("report_month", F.lit("")).schema
    existing, known = read_existing(spark, output_path, schema), read_existing(spark, known_path, counties.last_known_by_month(fresh).schema)
    if existing is not None:
        fresh = fresh.unionByName(existing.where(F.col("report_month") >= month).select(*columns))
    with_before = fresh if known is None else fresh.unionByName(counties.carried_into(known, month))
    clean = counties.clean_county_reports_of(with_before).where(F.col("report_date") >= F.lit(f"{month}-01").cast("date"))
    replace_partitions(counties.last_known_by_month(fresh), known_path, ["report_month"])  # before its source changes
    replace_partitions(clean.withColumn("report_month", F.date_format("report_date", "yyyy-MM")), output_path, ["report_month"])


def merge_state_reports(clean: DataFrame, output_path: str) -> None:
    """Merge typed state rows by state and day into a table partitioned by month."""
    clean = clean.withColumn("month", F.date_format("day", "yyyy-MM"))
    merge_latest(clean, output_path, ["state", "day"], [F.col(c).desc_nulls_last() for c in clean.columns], "month")


def merge_tweets(clean: DataFrame, output_path: str) -> None:
    """Merge typed posts by tweet_id into a table partitioned by post date."""
    merge_latest(clean.withColumn("post_date", utc_day("posted_at")), output_path, ["tweet_id"], [F.col("ingested_at").desc()], "post_date")


def clean_world_reports_job(spark, input_path, output_path, quarantine_path, fmt="csv"):
    """Typed place-days partitioned by year and month (see ``merge_world_reports``); malformed lines
    and rows whose date does not parse are quarantined with their raw line and a reason."""
    rows, malformed = load_with_lines(spark, input_path, "world_reports", fmt)
    _, bad = world.split_world_reports(rows)
    _quarantine(bad, malformed, quarantine_path)
    merge_world_reports(rows.drop(LINE_COL), output_path)


def clean_county_reports_job(spark, input_path, output_path, fmt="parquet"):
    """Deduplicated county rows with new cases and deaths (see ``merge_county_reports``)."""
    merge_county_reports(load(spark, input_path, "county_reports", fmt), output_path)


def clean_state_reports_job(spark, input_path, output_path, quarantine_path, fmt="parquet"):
    """Typed state rows merged by state and day into a table partitioned by month; rows with an
    impossible day code quarantined."""
    rows, malformed = load_with_lines(spark, input_path, "state_reports", fmt)
    clean, bad = states.split_state_reports(rows)
    _quarantine(bad, malformed, quarantine_path)
    merge_state_reports(clean, output_path)


def clean_tweets_job(spark, input_path, output_path, quarantine_path, fmt="csv"):
    """Posts merged by tweet_id with parsed times, partitioned by post date; invalid times
    quarantined with a reason."""
    rows, malformed = load_with_malformed(spark, input_path, "tweets", fmt)
    clean, bad = tweets.split_tweets(rows)
    line = F.to_json(F.struct(*[c for c in bad.columns if c != "reason"]))
    _quarantine(bad.select(line.alias(LINE_COL), "reason"), malformed, quarantine_path)
    merge_tweets(clean, output_path)


def merge_province_reports(latest: DataFrame, output_path: str) -> None:
    """Merge latest province reports into those already stored for their days; the newer one wins."""
    merge_latest(latest, output_path, ["province_code", "day"], [F.col("received_at").desc(), F.col("report_id").desc()], "day")


def province_latest_job(spark, input_path, output_path, fmt="parquet", merge=False):
    """Latest report per province and day, written partitioned by day. The days present in
    the input are overwritten and all other days of an existing table are left as they are;
    with ``merge=True`` the input's reports are merged with those already stored for those
    days instead (the newer report wins), so a partial resend cannot drop a province."""
    latest = provinces.latest_reports_of(load(spark, input_path, "province_reports", fmt))
    if merge:
        merge_province_reports(latest, output_path)
    else:
        replace_partitions(latest, output_path, ["day"])


def region_latest_job(spark, input_path, output_path, fmt="parquet"):
    """Latest report per region and day, written partitioned by day (days present replaced)."""
    replace_partitions(regions.region_latest_of(load(spark, input_path, "region_reports", fmt)), output_path, ["day"])


def merge_report_history(readings: DataFrame, output_path: str) -> None:
    """Add readings (see ``bulletins.readings_of``) to the history table, partitioned by report month.

    What arrived is kept in ``<output>_readings``, and the months that it touches are written anew from
    there. So loads in any order equal one load, and repeating a load changes nothing."""
    spark, source_path = readings.sparkSession, f"{output_path.rstrip('/')}_readings"
    dated = readings.withColumn("report_month", F.date_format("day", "yyyy-MM"))
    merge_latest(dated, source_path, [*bulletins.REPORT, "received_at"], [F.col("report_id").desc()], "report_month")
    months = [r[0] for r in dated.select("report_month").distinct().collect()]
    known = spark.read.schema(dated.schema).parquet(source_path).where(F.col("report_month").isin(months))
    replace_partitions(bulletins.history_of(known).withColumn("report_month", F.date_format("day", "yyyy-MM")), output_path, ["report_month"])


def report_history_job(spark, input_path, output_path):
    """Add the province and region reports of a tables folder to the history of all figures."""
    for source in ("province", "region"):
        reports = load(spark, f"{input_path}/{source}_reports.parquet", f"{source}_reports")
        merge_report_history(bulletins.readings_of(reports, source), output_path)


def issue_bulletins(bulletin: DataFrame, output_path: str) -> list:
    """Write one bulletin (a partition) per week, and again only those that differ from what was
    issued. Returns the Mondays of the weeks issued by this run."""
    spark = bulletin.sparkSession
    finish_replacement(spark, output_path)
    issued = read_existing(spark, output_path, bulletin.schema)
    if issued is None:
        changed = bulletin
    else:
        issued = issued.select(*bulletin.columns)  # partition columns are read last
        changed = bulletin.exceptAll(issued).union(issued.exceptAll(bulletin))
    weeks = sorted(r[0] for r in changed.select("week_start").distinct().collect())
    if weeks:
        replace_partitions(bulletin.where(F.col("week_start").isin(weeks)), output_path, ["week_start"])
    return weeks


def weekly_bulletins_job(spark, input_path, output_path):
    """Issue the weekly bulletins of a tables folder; late reports reissue the weeks that they change."""
    return issue_bulletins(bulletins.weekly_region_bulletin(spark, input_path), output_path)


def user_profiles_job(spark, input_path, profiles_path, fmt="parquet"):
    """Merge the input's author profiles into the profile table at ``profiles_path``: per
    author the newer ingestion wins, and ``posts`` counts the distinct posts of all loads, whose
    ids are kept in ``<profiles>_posts``. Repeated and overlapping loads change nothing.

    The table is replaced from a finished copy in ``<profiles>_versions``. If the job dies while it
    does so, the next run starts from that copy."""
    posts = load(spark, input_path, "tweets", fmt)
    base = profiles_path.rstrip("/")
    ids = posts.select("user_name", "tweet_id").distinct()
    append_new(ids, f"{base}_posts")
    counts = (spark.read.schema(ids.schema).parquet(f"{base}_posts").distinct()
              .groupBy("user_name").agg(F.count(F.lit(1)).alias("posts")))
    fresh = tweets.profile_versions_of(posts)
    log_schema = "version long"
    versions = read_existing(spark, f"{base}_versions/log", log_schema)
    last = versions.agg(F.max("version")).first()[0] if versions is not None else None
    current = read_existing(spark, profiles_path if last is None else f"{base}_versions/{last}", fresh.schema)
    both = fresh if current is None else fresh.unionByName(current)
    newest = F.max_by(F.struct(*[c for c in fresh.columns if c not in ("user_name", "posts")]),
                      F.struct("profile_ingested_at", "profile_tweet_id"))
    profiles = both.groupBy("user_name").agg(newest.alias("_p")).select("user_name", "_p.*")
    merged = profiles.join(counts, profiles["user_name"].eqNullSafe(counts["user_name"])).drop(counts["user_name"])
    version = (last or 0) + 1
    merged.select(*fresh.columns).write.mode("overwrite").parquet(f"{base}_versions/{version}")
    spark.range(1).select(F.lit(version).cast("long").alias("version")).write.mode("append").parquet(f"{base}_versions/log")
    spark.read.schema(fresh.schema).parquet(f"{base}_versions/{version}").write.mode("overwrite").parquet(profiles_path)
    spark.catalog.refreshByPath(profiles_path)


def run_query_job(spark, tables_dir, output_path, query, output_format="parquet"):
    """Run any catalogued query over the tables in ``tables_dir`` and save its result
    (parquet, JSON documents or CSV with a header); fails if the output exists."""
    from peakstats.catalog import queries
    result = queries()[query](spark, tables_dir)
    if output_format == "json":
        write_documents(result, output_path)
    else:
        result.write.mode("errorifexists").option("header", True).format(output_format).save(output_path)


def train_sentiment_job(spark, tables_dir, model_path):
    """Train the post sentiment model, save it, and report held-out accuracy."""
    _, accuracy = train_sentiment_model(spark, tables_dir, model_path)
    print(f"held-out accuracy: {accuracy:.4f}")
    return accuracy


JOBS = {
    "top-death-increase": top_death_increase_job,
    "top-icu-share": top_icu_share_job,
    "peak-month": peak_month_job,
    "peak-tweet-day": peak_tweet_day_job,
    "max-hospital-increase": max_hospital_increase_job,
    "clean-world-reports": clean_world_reports_job,
    "clean-county-reports": clean_county_reports_job,
    "clean-state-reports": clean_state_reports_job,
    "clean-tweets": clean_tweets_job,
    "province-latest": province_latest_job,
    "region-latest": region_latest_job,
    "user-profiles": user_profiles_job,
    "report-history": report_history_job,
    "weekly-bulletins": weekly_bulletins_job,
}


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="peakstats.jobs", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(JOBS) + ["train-sentiment", "run", "list"])
    parser.add_argument("--input", help="input path (a tables folder for run, train-sentiment, report-history and weekly-bulletins)")
    parser.add_argument("--output", help="output path (model path for train-sentiment)")
    parser.add_argument("--query", help="query name for run (see the list job)")
    parser.add_argument("--output-format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--quarantine", help="quarantine path for the cleaning jobs")
    parser.add_argument("--format", choices=["parquet", "csv"], help="input format")
    parser.add_argument("--semantics", choices=["as_coded", "as_documented"], default="as_coded")
    parser.add_argument("--merge", action="store_true", help="province-latest: merge instead of overwrite")
    args = parser.parse_args(argv)
    if args.job == "list":
        from peakstats.catalog import describe
        for name, summary in describe():
            print(f"{name:45s} {summary}")
        return
    if not args.input or not args.output:
        parser.error("--input and --output are required")
    if args.job == "run":
        from peakstats.catalog import queries
        if args.query not in queries():
            parser.error(f"unknown query {args.query!r}; the list job shows the names")
    spark = build_session(f"peakstats-{args.job}")
    if args.job == "run":
        run_query_job(spark, args.input, args.output, args.query, args.output_format)
        return
    if args.job == "train-sentiment":
        train_sentiment_job(spark, args.input, args.output)
        return
    kwargs = {}
    if args.format:
        kwargs["fmt"] = args.format
    if args.job.startswith("clean-") and args.job != "clean-county-reports":
        kwargs["quarantine_path"] = args.quarantine or f"{args.output.rstrip('/')}_quarantine"
    if args.job in ("top-death-increase", "max-hospital-increase"):
        kwargs["semantics"] = args.semantics
    if args.job == "province-latest" and args.merge:
        kwargs["merge"] = True
    JOBS[args.job](spark, args.input, args.output, **kwargs)


if __name__ == "__main__":
    main()
