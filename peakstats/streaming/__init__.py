"""Structured Streaming jobs: running answers kept current as reports and posts arrive,
per-batch answers, replay-safe deduplication and merge-by-key of the latest reports."""

from peakstats.streaming import arrivals
from peakstats.streaming.arrivals import arrival_hour_documents_stream, province_line_stream

__all__ = [
    "arrival_hour_documents_stream", "province_line_stream",
    
    
    
]
