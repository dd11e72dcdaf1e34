"""Readers for raw delimited files: headerless positional lines and quoted CSV with a header.

Raw feeds arrive as text; these readers turn them into typed columns at once, so everything
downstream works on ordinary DataFrames. Malformed lines are dropped (``on_malformed="drop"``)
or make the read fail (``"fail"``).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


CORRUPT_COL = "corrupt_line"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Splittable line scan of a file or folder (local, HDFS or object store URI): column ``value``."""
    return spark.read.text(path)


def first_line(spark: SparkSession, path: str) -> str | None:
    """The first line of a text file, such as its header (one line reaches the driver)."""
    head = spark.read.text(path).limit(1).collect()
    return head[0].value if head else None


def last_nonempty_field(line: Column, sep: str = ",") -> Column:
    """The last non-empty field of a variable-width line (trailing empty fields are ignored)."""
    stripped = F.regexp_replace(line, f"({_re_escape(sep)})+$", "")
    return F.try_element_at(F.split(stripped, _re_escape(sep)), F.lit(-1))


def _re_escape(sep: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?{}[]\|()" else ch for ch in sep)


def project_positional(lines: DataFrame, columns: Sequence[tuple[int, str, T.DataType | Callable[[Column], Column]]],
                       sep: str = ",", header: str | None = None, on_malformed: str = "drop",
                       line_col: str = "value", n_fields: int | None = None) -> DataFrame:
    """Type fields of delimited lines by position.

    ``columns`` lists ``(index, name, type)``; index ``-1`` means the last non-empty field. Instead
    of a type, a function of the field's text may be given, whose result must not be null.
    Lines equal to ``header`` are skipped. A line is malformed when it has another number of fields
    than ``n_fields`` (if given), or when a required field is missing or does not convert. Such
    lines are dropped, raise when ``on_malformed="fail"``, or stay with ``"keep"``, which adds the
    columns ``malformed`` and ``line`` to every row.
    """
    if on_malformed not in ("drop", "fail", "keep"):
        raise ValueError("on_malformed must be 'drop', 'fail' or 'keep'")
    src = lines
    if header is not None:
        src = src.filter(F.col(line_col) != F.lit(header))
    parts = F.split(F.col(line_col), _re_escape(sep), -1)
    bad = F.lit(False) if n_fields is None else F.size(parts) != n_fields
    projected = []
    for index, name, kind in columns:
        raw = last_nonempty_field(F.col(line_col), sep) if index == -1 else F.get(parts, index)
        if isinstance(kind, T.DataType):
            raw_trimmed = F.when(raw == "", None).otherwise(raw)
            typed = raw_trimmed if isinstance(kind, T.StringType) else _convert(raw_trimmed, kind)
            bad = bad | raw.isNull() | (raw_trimmed.isNotNull() & typed.isNull())
        else:
            typed = kind(raw)
            bad = bad | typed.isNull()
        projected.append(typed.alias(name))
    if on_malformed == "keep":
        return src.select(*projected, bad.alias("malformed"), F.col(line_col).alias("line"))
    if on_malformed == "fail":
        bad = F.when(bad, F.raise_error(F.lit("malformed input line"))).otherwise(bad)
    return src.select(*projected, bad.alias("_malformed")).filter(~F.col("_malformed")).drop("_malformed")


def _convert(raw: Column, kind: T.DataType) -> Column:
    if isinstance(kind, (T.LongType, T.IntegerType)):
        # "2.9" is a valid measure whose integer value truncates toward zero.
        as_int = raw.try_cast(kind)
        return F.coalesce(as_int, raw.try_cast("double").try_cast(kind))
    if isinstance(kind, T.DateType):
        return F.coalesce(F.try_to_date(F.substring_index(raw, "T", 1)), F.try_to_date(raw, "M/d/yyyy"))
    return raw.try_cast(kind)


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, header: bool = True,
                   sep: str = ",", on_malformed: str = "drop", multiline: bool = False) -> DataFrame:
    """CSV scan with a declared schema: quoted fields, doubled-quote escapes, optional header.

    Fields map to the schema by position. Rows that do not fit the schema are dropped
    (``on_malformed="drop"``), fail the read (``"fail"``), or are kept with their raw text in
    an extra ``corrupt_line`` column (``"keep"``; NULL for well-formed rows).
    """
    if on_malformed == "keep":
        schema = T.StructType(list(schema.fields) + [T.StructField(CORRUPT_COL, T.StringType())])
        return (spark.read.schema(schema)
                .option("header", header).option("sep", sep)
                .option("quote", '"').option("escape", '"')
                .option("multiLine", multiline).option("mode", "PERMISSIVE")
                .option("columnNameOfCorruptRecord", CORRUPT_COL)
                .csv(path))
    mode = {"drop": "DROPMALFORMED", "fail": "FAILFAST"}[on_malformed]
    return (spark.read.schema(schema)
            .option("header", header).option("sep", sep)
            .option("quote", '"').option("escape", '"')
            .option("multiLine", multiline).option("mode", mode)
            .csv(path))


def read_posts_csv(spark: SparkSession, path: str, schema: T.StructType,
                   on_malformed: str = "drop") -> DataFrame:
    """Read a raw post export: header line, quoted fields, bodies spanning several lines."""
    return read_delimited(spark, path, schema, header=True, on_malformed=on_malformed, multiline=True)
