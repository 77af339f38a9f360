"""Listing export CSV files stored as raw lines.

Each export file arrives as rows ``(file_name, line_no, line)``.  Line 1 of a
file is its header, naming the columns in Portuguese; column order differs
between files, so columns are bound by header name, never by position.

The parse is written with built-in expressions only and is distributed by
line, not by file: the header row of every file is extracted once and joined
back to that file's data lines.  Most files share one of a few headers, so the
lines first look up the number of their file's header and then the header
itself.  The file names are broadcast while they take at most 128 MB, so the
lines are not shuffled; beyond that it is a shuffle join whose skewed keys (one
huge file) adaptive execution splits across tasks.

CSV rules: fields are separated by commas outside double quotes; a quoted
field may contain commas, and a doubled quote stands for one quote.  A comma
is outside quotes exactly when an even number of quote characters precede
it, so splitting the line on quote characters leaves the separators in the
even-numbered pieces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from imobi import schema as S
from imobi.operators.joins import join_small_side
from imobi.session import ensure_spark_checkpoint_dir

BOM = "\ufeff"
# Stand-in for a comma inside quotes while a line is split on real commas: a
# code point that Unicode sets aside and no text holds.
_PROTECTED_COMMA = "\uffff"

INT_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# Decimal with an optional exponent, as Spark and most tools write doubles.
FLOAT_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

MAX_FILE_NAME_BYTES = 128 << 20

MISSING_COLUMNS = "missing_columns"
FIELD_COUNT = "field_count"

REQUIRED_HEADERS = [header for header, _, _ in S.EXPORT_HEADERS]


def strip_bom(line: Column) -> Column:
    """Removes one leading byte-order mark."""
    return F.regexp_replace(line, f"^{BOM}", "")


def _unquote(field: Column) -> Column:
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_replace(F.substring(field, 2, 2**31 - 1), '"$', "")
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def split_raw(line: Column) -> Column:
    """A CSV line cut at its separators: the commas outside quotes.  Quotes
    are still in place and commas inside quotes are held by a stand-in, so
    the array's size is the line's field count."""
    pieces = F.split(line, '"', -1)
    protected = F.transform(
        pieces,
        lambda p, i: F.when(i % 2 == 1, F.replace(p, F.lit(","), F.lit(_PROTECTED_COMMA)))
        .otherwise(p))
    return F.split(F.array_join(protected, '"'), ",", -1)


def unquote_fields(raw: Column) -> Column:
    """Field values of a :func:`split_raw` array: commas restored, outer
    quotes removed and doubled quotes undone."""
    return F.transform(raw, lambda f: _unquote(F.replace(f, F.lit(_PROTECTED_COMMA), F.lit(","))))


def _has_quote(line: Column) -> Column:
    return F.instr(line, '"') > 0


def split_csv_line(line: Column) -> Column:
    """The fields of one CSV line, unquoted, as an array of strings.

    Most lines hold no quote character; they are split on commas directly and
    only quoted lines take the quote-aware path.
    """
    return F.when(_has_quote(line), unquote_fields(split_raw(line))).otherwise(
        F.split(line, ",", -1))


def field_count(line: Column) -> Column:
    """Commas outside double quotes, plus one.

    For a quoted line these are the commas of the even-numbered pieces
    between quote characters; a line without quotes just counts its commas.
    """
    pieces = F.split(line, '"', -1)
    commas = F.transform(
        pieces,
        lambda p, i: F.when(i % 2 == 0, F.length(p) - F.length(F.replace(p, F.lit(","), F.lit(""))))
        .otherwise(F.lit(0)))
    quoted = F.aggregate(commas, F.lit(0), lambda acc, x: acc + x) + 1
    plain = F.length(line) - F.length(F.replace(line, F.lit(","), F.lit(""))) + 1
    return F.when(_has_quote(line), quoted).otherwise(plain)


def parse_typed(value: Column, data_type: str, exponent: bool = False) -> Column:
    """Typed value of a text field: empty becomes null, and a number that is
    not a plain number of its type (or out of its range) becomes null.
    ``exponent`` also accepts doubles written with an exponent (4.09E8)."""
    if data_type == "string":
        return F.when(value != "", value)
    if data_type in ("int", "bigint"):
        pattern = INT_PATTERN
    else:
        pattern = FLOAT_PATTERN if exponent else DECIMAL_PATTERN
    return F.when(value.rlike(pattern), value.try_cast(data_type))


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file: its header fields and the missing required headers."""
    header = split_csv_line(strip_bom(F.col("line")))
    required = F.array(*[F.lit(h) for h in REQUIRED_HEADERS])
    return (lines.where(F.col("line_no") == 1)
            .select("file_name", header.alias("header"))
            .withColumn("missing", F.filter(required,
                                            lambda h: ~F.array_contains(F.col("header"), h))))


def materialized_headers(lines: DataFrame) -> DataFrame:
    """:func:`file_headers`, computed once into the shared checkpoint folder
    so that loading, rejecting and profiling the same lines reuse it."""
    ensure_spark_checkpoint_dir(lines.sparkSession)
    return file_headers(lines).checkpoint(eager=True)


def _data_lines(lines: DataFrame) -> DataFrame:
    return (lines.where((F.col("line_no") > 1) & (F.col("line") != ""))
            .select("file_name", "line_no", "line"))


def _with_headers(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Non-empty data lines of the files in ``headers``, with their header."""
    layout = F.xxhash64("header").alias("layout")
    bound = join_small_side(_data_lines(lines), headers.select("file_name", layout), "file_name",
                            materialize=False, max_bytes=MAX_FILE_NAME_BYTES)
    layouts = headers.groupBy(layout).agg(F.first("header").alias("header"))
    return join_small_side(bound, layouts, "layout").drop("layout")


def _bound_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Non-empty data lines of files that have every required header, with
    their header and both field counts."""
    return (_with_headers(lines, headers.where(F.size("missing") == 0))
            .withColumn("found", field_count(F.col("line")))
            .withColumn("expected", F.size("header")))


def load_export_rows(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Typed listing rows of the export files.

    Files lacking a required header give no rows, nor do empty lines or lines
    whose field count differs from the header's.  Repeated lines are kept.
    ``headers`` may pass :func:`materialized_headers` of the same lines.
    """
    if headers is None:
        headers = materialized_headers(lines)
    bound = _bound_lines(lines, headers).where(F.col("found") == F.col("expected"))
    fields = bound.withColumn("fields", split_csv_line(F.col("line")))
    typed = [
        parse_typed(F.element_at(F.col("fields"), F.array_position("header", F.lit(header)).cast("int")),
                    data_type).alias(name)
        for header, name, data_type in S.EXPORT_HEADERS
    ]
    out = fields.select("file_name", "line_no", *typed)
    return out.select("file_name", "line_no", *S.EXPORT_ROW_COLUMNS)


def export_rejects(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """What the load rejects, one row per rejection, with the reason.

    A file lacking required headers gives one row at line 1 naming them,
    joined by '|'; in other files each non-empty data line with a wrong field
    count gives one row whose detail is the count found.
    """
    if headers is None:
        headers = materialized_headers(lines)
    files = (headers.where(F.size("missing") > 0)
             .select("file_name", F.lit(1).alias("line_no"),
                     F.lit(MISSING_COLUMNS).alias("reason"),
                     F.array_join("missing", "|").alias("detail")))
    bad_lines = (_bound_lines(lines, headers).where(F.col("found") != F.col("expected"))
                 .select("file_name", "line_no", F.lit(FIELD_COUNT).alias("reason"),
                         F.col("found").cast("string").alias("detail")))
    return files.unionByName(bad_lines)


def _significant_digits(v: Column) -> Column:
    """Digits of an integer text without its sign and leading zeros."""
    return F.length(F.ltrim(F.ltrim(v, F.lit("+-")), F.lit("0")))


def _value_kind(v: Column) -> Column:
    """Narrowest type of one field: 1 int, 2 bigint, 3 double, 4 string;
    null for an empty or missing field.

    One pattern match per field: a decimal number without a point is an
    integer.  Its count of significant digits settles the range -- up to 9
    always fit an int, up to 18 a bigint -- and only the rare values of
    exactly 10 or 19 digits are tried as casts, because a cast that fails is
    far slower than one that succeeds.
    """
    decimal = v.rlike(DECIMAL_PATTERN)
    integer = decimal & ~v.contains(".")
    digits = _significant_digits(v)
    fits_int = (digits <= 9) | ((digits == 10) & v.try_cast("int").isNotNull())
    fits_bigint = (digits <= 18) | ((digits == 19) & v.try_cast("bigint").isNotNull())
    return (F.when(v.isNull() | (v == ""), F.lit(None).cast("int"))
            .when(integer & fits_int, F.lit(1))
            .when(integer & fits_bigint, F.lit(2))
            .when(decimal, F.lit(3))
            .otherwise(F.lit(4)))


def export_schema_report(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Per file and header field, the type its values would be read as.

    Looks at the field on every data line whose field count matches the
    header, ignoring empty values: 'int' if all fit 32-bit integers, 'bigint'
    if all fit 64-bit integers, 'double' if all are decimal numbers, else
    'string'; a column without values is 'string'.

    Fields become one row each, reduced on every map task to the widest kind
    per file and position, so the plan does not depend on the headers' width.
    """
    if headers is None:
        headers = materialized_headers(lines)
    fields = (_with_headers(lines, headers)
              .where(field_count(F.col("line")) == F.size("header"))
              .select("file_name", F.posexplode(split_csv_line(F.col("line"))).alias("pos", "value")))
    kinds = fields.groupBy("file_name", "pos").agg(F.max(_value_kind(F.col("value"))).alias("kind"))
    names = F.when(F.col("kind") == 1, "int").when(F.col("kind") == 2, "bigint") \
        .when(F.col("kind") == 3, "double").otherwise("string")
    return (headers.select("file_name", F.posexplode("header").alias("pos", "column_name"))
            .join(kinds, ["file_name", "pos"], "left")
            .select("file_name", (F.col("pos") + 1).cast("int").alias("position"), "column_name",
                    names.alias("data_type")))
