"""Run a streaming job until stopped:

    python -m peakstats.streaming <job> --feed <folder|host:port> --out <folder> --checkpoint <folder>
        [--format json|csv|parquet|lines|socket] [--trigger "5 seconds"|available_now]
        [--max-files-per-trigger N]
"""

from __future__ import annotations

import argparse

from peakstats import streaming
from peakstats.session import build_session

JOBS = {
    "top-province": streaming.top_province_stream,
    "top-province-per-batch": streaming.top_province_per_batch_stream,
    "top-icu-share": streaming.top_icu_share_stream,
    "peak-tweet-day": streaming.peak_tweet_day_stream,
    "max-hospital-increase": streaming.max_hospital_increase_stream,
    "max-hospital-increase-per-batch": streaming.max_hospital_increase_per_batch_stream,
    "hourly-post-counts": streaming.hourly_post_counts_stream,
    "dedup-state-feed": streaming.dedup_state_feed_stream,
    "upsert-province-latest": streaming.upsert_province_latest_stream,
    "province-lines": streaming.province_line_stream,
    "arrival-hour-documents": streaming.arrival_hour_documents_stream,
    "hospitalized-status": streaming.hospitalized_status_stream,
}


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="peakstats.streaming", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--feed", required=True)
    parser.add_argument("--out", required=True)
    parser.add_argument("--checkpoint", required=True)
    parser.add_argument("--format", default="json", choices=["json", "csv", "parquet", "lines", "socket"])
    parser.add_argument("--trigger", default="5 seconds")
    parser.add_argument("--max-files-per-trigger", type=int)
    args = parser.parse_args(argv)
    spark = build_session(f"peakstats-stream-{args.job}")
    query = JOBS[args.job](spark, args.feed, args.out, args.checkpoint, trigger=args.trigger,
                           fmt=args.format, max_files_per_trigger=args.max_files_per_trigger)
    query.awaitTermination()


if __name__ == "__main__":
    main()
