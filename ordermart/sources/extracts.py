"""Read raw CSV extracts as text, exactly as received.

Every column is read as a string by its header name; nothing is inferred,
trimmed, typed or deduplicated, so padding, leading zeros and malformed values
reach the cleaning step untouched.  A field left empty in the file, quoted or
not, becomes ''.  Files are read without multi-line parsing, so each file
splits into many tasks; set ``multi_line=True`` only for extracts whose quoted
fields hold line breaks.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.schemas import RAW_REQUIRED_COLUMNS


#: Files whose headers one job reads.
HEADERS_PER_JOB = 100


class MissingColumnsError(ValueError):
    """An extract lacks a column the warehouse build needs."""


def check_columns(df: DataFrame, required: Iterable[str], name: str = "extract") -> DataFrame:
    """Fail, naming the columns, when any required column is absent; keep extras."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"{name} is missing required column(s): {', '.join(missing)}")
    return df


def _first_lines(spark: SparkSession, files: list[str]) -> list[tuple[str, str]]:
    """(path, first line) of each file that has one, in one job for up to ``HEADERS_PER_JOB`` files.

    A listed name is a URL, so it is decoded; characters that would make it a
    pattern are escaped.  Only the start of each file is read.
    """
    paths = [re.sub(r"([\\\[\]{}*?])", r"\\\1", unquote(f)) for f in files]
    found = []
    for i in range(0, len(paths), HEADERS_PER_JOB):
        lines = [spark.read.text(p).limit(1).select(F.lit(p).alias("path"), "value") for p in paths[i : i + HEADERS_PER_JOB]]
        found += [tuple(row) for row in reduce(DataFrame.union, lines).collect()]
    return found


def read_csv_extract(
    spark: SparkSession,
    path: str,
    required_cols: Iterable[str] = (),
    name: str = "extract",
    multi_line: bool = False,
) -> DataFrame:
    """Read one CSV extract, every column as text, blanks as ''.

    An extract may come as several files.  Each has a header row and is read by
    it, so files may order their columns differently; a file that lacks a required
    column fails.  An optional column that only some files have is '' in the others.
    """
    header = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("multiLine", multi_line)
        .option("mode", "PERMISSIVE")
        .option("encoding", "UTF-8")
    )
    by_header: dict[str, list[str]] = {}
    for file, first in _first_lines(spark, header.csv(path).inputFiles()):
        by_header.setdefault(first, []).append(file)
    parts = [
        check_columns(header.csv(files), required_cols, f"{name} ({files[0]})" if len(by_header) > 1 else name)
        for files in by_header.values()
    ] or [check_columns(header.csv(path), required_cols, name)]
    df = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    # Every column is text, so an empty field (NULL to the CSV reader) becomes ''.
    return df.select(*[F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(c) for c in df.columns])


def read_raw_extracts(
    spark: SparkSession, paths: dict[str, str], multi_line: bool = False
) -> dict[str, DataFrame]:
    """Read the four raw extracts, checking each one's required columns."""
    return {
        name: read_csv_extract(spark, path, RAW_REQUIRED_COLUMNS.get(name, ()), name, multi_line)
        for name, path in paths.items()
    }
