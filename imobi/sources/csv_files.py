"""Listing CSV files read with Spark's CSV reader.

The files carry one header row naming the columns in Portuguese (see
:data:`imobi.schema.EXPORT_HEADERS`).  Columns are bound by header name and
typed by the rules of the raw-line loader (doubles may also carry an
exponent): an empty field or a number that is not a number of its type
becomes null, so one stray 'N/A' cannot turn a whole column into text.

Files may differ in column order: those with the same header line are read
together, so every file is bound by its own header.  Finding the headers reads
the text once before.
"""

from __future__ import annotations

import re
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from imobi import schema as S
from imobi.sources.export_files import BOM, parse_typed


class MissingHeadersError(ValueError):
    """A listing CSV lacks required header names."""


def _reader(spark: SparkSession, encoding: str):
    return (spark.read.option("header", True).option("encoding", encoding)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("escape", '"').option("mode", "PERMISSIVE"))


def files_by_header(spark: SparkSession, path: str) -> list[list[str]]:
    """The files at ``path``, grouped by their first line."""
    lines = (spark.read.text(path).select("value", "_metadata.file_path", "_metadata.file_block_start")
             .where("file_block_start = 0").withColumn("nth", F.monotonically_increasing_id()))
    headers = lines.groupBy("file_path").agg(F.min_by("value", "nth").alias("header"))
    groups = headers.groupBy("header").agg(F.sort_array(F.collect_list("file_path")).alias("files"))
    return sorted([_literal(unquote(f)) for f in row.files] for row in groups.collect())


def _literal(path: str) -> str:
    """The path with the characters that Spark takes for a pattern escaped."""
    return re.sub(r"([\\\[\]{}*?])", r"\\\1", path)


def raw_listing_csv(spark: SparkSession, path: str | list[str], encoding: str = "UTF-8") -> DataFrame:
    """The columns of CSV files with one header layout as text, under their
    header names (a leading byte-order mark removed from the first name)."""
    raw = _reader(spark, encoding).option("inferSchema", False).csv(path)
    return raw.withColumnsRenamed({c: c.lstrip(BOM) for c in raw.columns if c.startswith(BOM)})


def rename_listing_columns(raw: DataFrame) -> DataFrame:
    """Renames the Portuguese headers to column names; other columns pass
    through.  Raises :class:`MissingHeadersError` naming every required
    header that is absent (for example after reading Latin-1 bytes as
    UTF-8, which garbles accented names)."""
    missing = [h for h, _, _ in S.EXPORT_HEADERS if h not in raw.columns]
    if missing:
        raise MissingHeadersError("listing CSV lacks headers: " + ", ".join(missing))
    return raw.withColumnsRenamed(S.HEADER_TO_COLUMN)


def read_listing_csv(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Typed listing rows of the CSV files at ``path``."""
    typed = [parse_typed(F.coalesce(F.col(name), F.lit("")), data_type, exponent=True).alias(name)
             for _, name, data_type in S.EXPORT_HEADERS]
    parts = [rename_listing_columns(raw_listing_csv(spark, files, encoding)).select(*typed)
             for files in files_by_header(spark, path)]
    return reduce(DataFrame.unionByName, parts) if parts else rename_listing_columns(
        raw_listing_csv(spark, path, encoding)).select(*typed)


def csv_schema_report(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """The types Spark's schema inference finds for each CSV column.

    Inference is one distributed pass over the files; the report is the
    resulting schema as a table of (column_name, data_type).
    """
    parts = [_reader(spark, encoding).option("inferSchema", True).csv(files)
             for files in files_by_header(spark, path) or [path]]
    named = [p.toDF(*[c.lstrip(BOM) for c in p.columns]) for p in parts]
    inferred = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), named)
    fields = [(f.name, f.dataType.simpleString()) for f in inferred.schema.fields]
    return spark.createDataFrame(fields, "column_name string, data_type string")
