"""Readers: declared schemas for the report tables, raw delimited files and stream feeds."""

from peakstats.sources.tables import SCHEMAS, read_table
from peakstats.sources.text import first_line, project_positional, read_delimited, read_posts_csv, read_lines

__all__ = ["SCHEMAS", "read_table", "read_delimited", "read_posts_csv", "read_lines", "first_line",
           "project_positional"]
