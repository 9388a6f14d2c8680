"""Uploaded sales CSV files: load them into the raw table and list the lines that do not parse.

Files are read by Spark's CSV reader with every column as text, then typed by
strict rules in JVM expressions (no Python per row):

* ``order_id``, ``customer_id``: optional minus and digits, as BIGINT;
* ``quantity``: optional minus and digits, as INT (``3.0``, ``two``, ``N/A`` are not);
* ``price``: optional minus, digits, optionally a point and one or two digits,
  as DECIMAL(12,2) (``$45.00`` and ``1,100.00`` are not);
* ``order_date``: ``yyyy-MM-dd`` and a real calendar day (``15/01/2024`` is not).

A field that is empty or not of its form becomes null; strings are kept
exactly.  The first line of each file is its header; blank lines give no row;
a byte-order mark and carriage returns at line ends are not data; missing
trailing fields are null and fields beyond the eighth are ignored.  Fields are
comma separated, and double quotes enclose a field, doubled inside it.

The same rules applied to a table of lines (``file_name, line_no, line``)
give :func:`rejected_lines`, the validation report of an upload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.schema import RAW_COLUMNS, RAW_SALES_SCHEMA
from tallyspark.sources.tables import WriteResult, write_table

# Every column read as text first; typing follows the strict rules below.
TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in RAW_COLUMNS])
TEXT_SCHEMA_DDL = ", ".join(f"{c} STRING" for c in RAW_COLUMNS)

# Reader options shared by batch and streaming reads of uploaded files.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

INTEGER_FORM = r"^-?[0-9]+$"
PRICE_FORM = r"^-?[0-9]+(\.[0-9]{1,2})?$"
DATE_FORM = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# Typed columns, their text form and the SQL type they parse to, in schema order.
TYPED_FIELDS: dict[str, tuple[str, str]] = {
    "order_id": (INTEGER_FORM, "bigint"),
    "order_date": (DATE_FORM, "date"),
    "customer_id": (INTEGER_FORM, "bigint"),
    "quantity": (INTEGER_FORM, "int"),
    "price": (PRICE_FORM, "decimal(12,2)"),
}

# A quoted field, with doubled quotes inside it.
QUOTED_FIELD = r'"[^"]*(?:""[^"]*)*"'


def parse_field(text: Column, name: str) -> Column:
    """The typed value of one text field: null when empty or not of its form."""
    if name not in TYPED_FIELDS:
        return text
    form, sql_type = TYPED_FIELDS[name]
    return F.when(text.rlike(form), text.try_cast(sql_type))


def typed_sales(text_rows: DataFrame) -> DataFrame:
    """Type the eight text columns of parsed CSV rows by the strict rules."""
    return text_rows.select(
        *[parse_field(F.col(f.name), f.name).cast(f.dataType).alias(f.name) for f in RAW_SALES_SCHEMA.fields]
    )


def read_sales_csv(spark: SparkSession, folder: str) -> DataFrame:
    """All CSV files under ``folder`` (subfolders included), typed as the raw sales table."""
    text = (
        spark.read.schema(TEXT_SCHEMA).options(**CSV_OPTIONS).option("recursiveFileLookup", "true").csv(folder)
    )
    return typed_sales(text)


def ingest_csv(spark: SparkSession, folder: str, table: str, schema: T.StructType | str | None = None) -> WriteResult:
    """Load every CSV file under ``folder`` into ``table`` (replacing its rows).

    Without ``schema`` the files are sales uploads, typed by the strict rules
    above; with one, they are read under that schema by Spark's own parsing
    (unparseable fields become null), for other file layouts.
    """
    if schema is None:
        rows = read_sales_csv(spark, folder)
    else:
        reader = spark.read.schema(schema).options(**CSV_OPTIONS).option("recursiveFileLookup", "true")
        rows = reader.csv(folder)
    return write_table(rows, table, operation="CSV INGEST")


def clean_line(line: Column) -> Column:
    """A line without a leading byte-order mark or a trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(line, "^﻿", ""), "\r$", "")


def field_count(line: Column) -> Column:
    """Number of comma-separated fields of a cleaned line, commas inside quotes not counted."""
    return F.size(F.split(F.regexp_replace(line, QUOTED_FIELD, ""), ",", -1))


def data_lines(lines: DataFrame) -> DataFrame:
    """Data lines of a line table: not a file's first (header) line, not blank.

    As in a file read, a line of spaces and control characters alone is blank.
    """
    return lines.select("file_name", "line_no", clean_line(F.col("line")).alias("text")).where(
        (F.col("line_no") > 1) & F.col("text").rlike(r"[^\x00-\x20]")
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Raw sales rows from a table of CSV lines, typed by the same rules as a file read."""
    fields = F.from_csv(F.col("text"), TEXT_SCHEMA_DDL, CSV_OPTIONS)
    return typed_sales(data_lines(lines).select(fields.alias("f")).select("f.*"))


def _bad_fields() -> Column:
    """Names of the non-empty typed fields of the parsed line ``f`` that don't parse, in schema order."""
    return F.array_compact(F.array(*[
        F.when(F.col(f"f.{name}").isNotNull() & parse_field(F.col(f"f.{name}"), name).isNull(), F.lit(name))
        for name in TYPED_FIELDS
    ]))


def _parsed(lines: DataFrame) -> DataFrame:
    fields = F.from_csv(F.col("text"), TEXT_SCHEMA_DDL, CSV_OPTIONS)
    return data_lines(lines).select(
        "file_name", "line_no", field_count(F.col("text")).alias("field_count"), fields.alias("f")
    )


def checked_lines(lines: DataFrame) -> DataFrame:
    """Every data line with its typed fields, ``field_count``, ``bad_fields`` and whether it is ``accepted``."""
    typed = [parse_field(F.col(f"f.{f.name}"), f.name).cast(f.dataType).alias(f.name) for f in RAW_SALES_SCHEMA.fields]
    checked = _parsed(lines).select("file_name", "line_no", "field_count", _bad_fields().alias("bad_fields"), *typed)
    return checked.withColumn("accepted", (F.col("field_count") == len(RAW_COLUMNS)) & (F.size("bad_fields") == 0))


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Data lines with a field count other than eight or a typed field that does not parse.

    ``bad_fields`` names the non-empty typed fields that fail, in schema order.
    """
    checked = _parsed(lines).select("file_name", "line_no", F.struct("field_count", _bad_fields().alias("bad_fields")).alias("c"))
    # A generator gives the rejected lines only.  A filter would be pushed below the parse, repeating it for every field.
    rejected = F.filter(F.array("c"), lambda c: (c["field_count"] != len(RAW_COLUMNS)) | (F.size(c["bad_fields"]) > 0))
    return checked.select("file_name", "line_no", F.inline(rejected))


# Expected results as DuckDB SQL, for tests -------------------------------------------------

# Field count of every data line: commas outside quoted fields, plus one.
DATA_LINE_FIELD_COUNTS_SQL = """
WITH l AS (
  SELECT file_name, line_no, regexp_replace(regexp_replace(line, '^﻿', ''), '\r$', '') AS text
  FROM upload_lines
)
SELECT file_name, line_no,
       CAST(length(regexp_replace(text, '"[^"]*(""[^"]*)*"', '', 'g'))
            - length(replace(regexp_replace(text, '"[^"]*(""[^"]*)*"', '', 'g'), ',', '')) + 1 AS INTEGER) AS field_count
FROM l WHERE line_no > 1 AND regexp_matches(text, '[^\x00-\x20]')
"""
