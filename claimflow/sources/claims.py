"""Readers for the claim feed: Parquet tables, headed CSV files and in-memory frames.

Every reader returns the feed with its declared raw schema and fails, naming
the column, when a required column is missing. Nothing is inferred from data.
"""

from __future__ import annotations

import csv
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimflow.config import DEFAULT, ClaimsConfig
from claimflow.schemas import RAW_CLAIMS, MissingColumnsError, conform
from claimflow.session import stored

# RFC 4180 quoting; blanks are data, so nothing is trimmed. An unquoted empty
# field is null and a quoted empty field ("") is the empty string: the null
# sentinel below never occurs in a file, so only truly empty fields are null.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\u0000",
    "mode": "PERMISSIVE",
    "multiLine": "true",
}
CSV_WRITE_OPTIONS = {k: v for k, v in CSV_OPTIONS.items() if k not in ("nullValue", "mode", "multiLine")}


def read_feed_parquet(spark: SparkSession, path: str) -> DataFrame:
    return conform(spark.read.parquet(path), RAW_CLAIMS, "claim_records")


def extract_dataframe(df: DataFrame) -> DataFrame:
    """Accept a frame as a claim source, typed to the raw schema."""
    return conform(df, RAW_CLAIMS, "claim_records")


def parse_date(text: Column, formats: tuple[str, ...]) -> Column:
    """First format that parses; any other text (including empty) is null, never an error."""
    return F.coalesce(*[F.try_to_date(text, f) for f in formats])


def _typed(name: str, dtype: T.DataType, cfg: ClaimsConfig) -> Column:
    c = F.col(name)
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, T.DateType):
        return parse_date(c, cfg.date_formats).alias(name)
    return c.try_cast(dtype).alias(name)


_FIELD = r'(?:(?:"[^"]*+")++|[^",]*+)'


def _headers(spark: SparkSession, path: str | list[str]) -> dict[tuple[tuple[str, ...], bool], list[str]]:
    """Files by their column names and by whether each line is a record; a header holds no line breaks.

    Each line is a record if all lines consist of whole fields, quoted ones closed, and as many as the header.
    """
    unquoted = F.regexp_replace("value", '"[^"]*+"', "")
    commas = F.when(F.col("value") != "", F.length(unquoted) - F.length(F.translate(unquoted, ",", "")))
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("at"),
        F.monotonically_increasing_id().alias("n"), F.col("value"),
        F.col("value").rlike(f"^{_FIELD}(?:,{_FIELD})*+$").alias("whole"), commas.alias("commas"),
    )
    first = lines.groupBy("file").agg(
        F.min_by("value", F.when(F.col("at") == 0, F.col("n"))).alias("line"),
        (F.bool_and("whole") & F.coalesce(F.min("commas") == F.max("commas"), F.lit(True))).alias("by_line"),
    )
    first = stored(first, "csv-headers")
    texts = {r["line"]: None for r in first.select("line").distinct().collect()}
    names = {t: next(csv.reader([t.removeprefix("\ufeff")]), []) for t in texts}
    found: dict[tuple[tuple[str, ...], bool], list[str]] = {}
    for row in first.toLocalIterator():
        found.setdefault((tuple(names[row["line"]]), row["by_line"]), []).append(unquote(row["file"]))
    return found


def read_feed_csv(spark: SparkSession, path: str | list[str], cfg: ClaimsConfig = DEFAULT) -> DataFrame:
    """Read headed CSV claim files with the declared raw schema.

    Each file's own header names its columns, so files may order them
    differently; a required column missing from any file fails the read.
    Columns are read as text and typed with ``try_`` conversions, so a bad
    value becomes null instead of failing the job. Extra columns are ignored,
    and quoted values may hold line breaks. A file with such breaks is parsed
    by one task; all others are split among many, however large they are.
    """
    parts = []
    for (header, by_line), files in sorted(_headers(spark, path).items()):
        missing = [f.name for f in RAW_CLAIMS.fields if f.name not in header]
        if missing:
            raise MissingColumnsError("claim_records", missing)
        text = T.StructType([T.StructField(c, T.StringType(), True) for c in header])
        df = spark.read.options(**CSV_OPTIONS | {"multiLine": str(not by_line).lower()}).schema(text).csv(files)
        parts.append(df.select([_typed(f.name, f.dataType, cfg) for f in RAW_CLAIMS.fields]))
    if not parts:
        raise MissingColumnsError("claim_records", [f.name for f in RAW_CLAIMS.fields])
    return reduce(DataFrame.unionByName, parts)


def feed_as_text(df: DataFrame) -> DataFrame:
    """The feed with every column as CSV-ready text: ISO dates, full-precision amounts."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.DateType):
            c = F.date_format(c, "yyyy-MM-dd")
        elif isinstance(f.dataType, (T.TimestampNTZType, T.TimestampType)):
            c = F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
        else:
            c = c.cast("string")
        cols.append(c.alias(f.name))
    return df.select(cols)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Headed CSV that :func:`read_feed_csv` reads back exactly; replaces ``path``."""
    out = feed_as_text(df)
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def extraction_summary(df: DataFrame, source: str) -> DataFrame:
    """What one source delivered: rows (repeats and null ids included) and its columns."""
    cols = df.columns
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(source).alias("source"),
        "row_count",
        F.lit(len(cols)).alias("column_count"),
        F.array(*[F.lit(c) for c in cols]).alias("columns"),
        F.current_timestamp().alias("extracted_at"),
    )


def extraction_summaries(sources: dict[str, DataFrame]) -> DataFrame:
    """One row per named source; sources are summarised lazily and unioned."""
    parts = [extraction_summary(df, name) for name, df in sources.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
