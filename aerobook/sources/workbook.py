"""Booking workbooks: SpreadsheetML files, their rows, and raw booking records.

A workbook row arrives as an ordered array of cells. An empty cell is left out
and the next present cell carries its 1-based column in ``ss_index``; the
position of a cell without an index is the previous cell's position plus one.
Only sheet ``Sheet1`` holds bookings, and the first row of each file's
``Sheet1`` is a header.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerobook.config import BOOKING_FIELDS, FIELD_DEFAULTS
from aerobook.functions.text import strip_text
from aerobook.sources.sinks import materialize

BOOKING_SHEET = "Sheet1"

RAW_BOOKING_SCHEMA = T.StructType(
    [T.StructField("booking_seq", T.LongType())]
    + [T.StructField(name, T.StringType()) for name in BOOKING_FIELDS]
)

# Resolved 1-based column of every cell, in one pass over the row's cells:
# a cell's ss_index when set, else the previous cell's column plus one.
_CELL_POSITIONS = """
aggregate(
  cells,
  cast(array() as array<int>),
  (acc, c) -> concat(acc, array(coalesce(c.ss_index, if(size(acc) = 0, 0, acc[size(acc) - 1]) + 1))))
"""


def cell_positions():
    """Array of the resolved column position of each cell of ``cells``."""
    return F.expr(_CELL_POSITIONS)


def cell_value_at(positions, position: int):
    """Value of the first cell placed at ``position``; null when no cell is there or it has no data."""
    idx = F.array_position(positions, position).cast("int")
    return F.when(idx > 0, F.element_at(F.col("cells"), idx)["value"])


def booking_sheet_rows(pnr_rows: DataFrame) -> DataFrame:
    """Rows of sheet ``Sheet1`` minus each file's header row.

    The header is the row with the smallest (table_no, row_no) in its file. The
    header set has one row per file. It is stored first, so that its size is known
    and it is broadcast when small, before any workbook row is shuffled.
    """
    sheet = pnr_rows.filter(F.col("sheet_name") == BOOKING_SHEET)
    headers = (
        sheet.groupBy("file_name")
        .agg(F.min(F.struct("table_no", "row_no", "row_seq")).alias("h"))
        .select(F.col("h.row_seq").alias("row_seq"))
    )
    return sheet.join(materialize(headers), "row_seq", "left_anti")


def assemble_booking_rows(pnr_rows: DataFrame, keep_file: bool = False) -> DataFrame:
    """Raw booking records: ten stripped text fields with defaults for missing cells.

    A missing position or a cell without data takes the field default; a value
    that is empty after stripping stays empty. Cells past column 10 are ignored.
    """
    rows = booking_sheet_rows(pnr_rows).withColumn("_pos", cell_positions())
    fields = [F.col("row_seq").alias("booking_seq")]
    for i, name in enumerate(BOOKING_FIELDS, start=1):
        value = cell_value_at(F.col("_pos"), i)
        fields.append(F.coalesce(strip_text(value), F.lit(FIELD_DEFAULTS[name])).alias(name))
    if keep_file:
        fields.append(F.col("file_name"))
    # inline() of a one-element array is a Generate node: later filters on these
    # fields stay above it instead of copying the cell expressions into the scan.
    return rows.select(F.inline(F.array(F.struct(*fields))))


def missing_booking_fields(pnr_rows: DataFrame) -> DataFrame:
    """Per workbook file and booking field, rows where the field was missing."""
    rows = booking_sheet_rows(pnr_rows).withColumn("_pos", cell_positions())
    flags = F.array(
        *[
            F.when(cell_value_at(F.col("_pos"), i).isNull(), F.lit(name))
            for i, name in enumerate(BOOKING_FIELDS, start=1)
        ]
    )
    return (
        rows.select("file_name", F.explode(F.filter(flags, lambda x: x.isNotNull())).alias("field"))
        .groupBy("file_name", "field")
        .agg(F.count(F.lit(1)).alias("missing"))
    )


# --- SpreadsheetML files -------------------------------------------------------------

_NS = "ss:"


def _worksheet_schema(prefix: str) -> T.StructType:
    """Read schema of one Worksheet record; ``prefix`` is '' or 'ss:' for prefixed elements."""
    data = T.StructType(
        [T.StructField("_VALUE", T.StringType()), T.StructField("_ss:Type", T.StringType())]
    )
    cell = T.StructType(
        [T.StructField("_ss:Index", T.IntegerType()), T.StructField(f"{prefix}Data", data)]
    )
    row = T.StructType([T.StructField(f"{prefix}Cell", T.ArrayType(cell))])
    table = T.StructType([T.StructField(f"{prefix}Row", T.ArrayType(row))])
    return T.StructType(
        [
            T.StructField("_ss:Name", T.StringType()),
            T.StructField(f"{prefix}Table", T.ArrayType(table)),
        ]
    )


def read_workbook_rows(spark: SparkSession, path: str, prefixed: bool = False) -> DataFrame:
    """Read SpreadsheetML workbooks into one row per worksheet row.

    Columns match the stored workbook-row table: file_name, sheet_name,
    table_no, row_no and cells (ss_index, data_type, value), plus row_seq
    numbered by file, sheet order, table and row. Each worksheet is one XML
    record, so parallelism comes from the number of files.
    """
    prefix = _NS if prefixed else ""
    sheets = (
        spark.read.format("xml")
        .option("rowTag", f"{prefix}Worksheet")
        .option("valueTag", "_VALUE")
        .schema(_worksheet_schema(prefix))
        .load(path)
        .withColumn("file_name", F.input_file_name())
        .withColumn("sheet_id", F.monotonically_increasing_id())
    )
    tables = sheets.select(
        "file_name",
        "sheet_id",
        F.col("`_ss:Name`").alias("sheet_name"),
        F.posexplode(F.col(f"`{prefix}Table`")).alias("t_pos", "t"),
    )
    rows = tables.select(
        "file_name",
        "sheet_id",
        "sheet_name",
        (F.col("t_pos") + 1).alias("table_no"),
        F.posexplode(F.col("t").getField(f"{prefix}Row")).alias("r_pos", "r"),
    )
    cells = F.transform(
        F.col("r").getField(f"{prefix}Cell"),
        lambda c: F.struct(
            c.getField("_ss:Index").alias("ss_index"),
            c.getField(f"{prefix}Data").getField("_ss:Type").alias("data_type"),
            c.getField(f"{prefix}Data").getField("_VALUE").alias("value"),
        ),
    )
    out = rows.select(
        "file_name",
        "sheet_id",
        "sheet_name",
        "table_no",
        (F.col("r_pos") + 1).alias("row_no"),
        cells.alias("cells"),
    )
    from aerobook.operators.numbering import number_within

    numbered = number_within(
        out,
        [],
        ["file_name", "sheet_id", "table_no", "row_no"],
        [F.col("file_name")],
        pos_name="row_seq",
    )
    return numbered.select("row_seq", "file_name", "sheet_name", "table_no", "row_no", "cells")


# Reference SQL (DuckDB): raw booking records with their file, from the pnr_rows view.
_WS = "||".join(f"chr({c})" for c in [9, 10, 11, 12, 13, 32, 133, 160, 5760, *range(8192, 8203), 8232, 8233, 8239, 8287, 12288])
RAW_BOOKINGS_SQL = f"""
WITH sheet AS (SELECT * FROM pnr_rows WHERE sheet_name = 'Sheet1'),
hdr AS (SELECT arg_min(row_seq, table_no * 1000000000 + row_no) AS hseq FROM sheet GROUP BY file_name),
body AS (SELECT * FROM sheet WHERE row_seq NOT IN (SELECT hseq FROM hdr)),
cells AS (
  SELECT row_seq, unnest(cells) AS c, generate_subscripts(cells, 1) AS i FROM body
),
marked AS (
  SELECT row_seq, i, c.value AS v,
         max(CASE WHEN c.ss_index IS NOT NULL THEN i END)
           OVER (PARTITION BY row_seq ORDER BY i ROWS UNBOUNDED PRECEDING) AS j,
         last_value(c.ss_index IGNORE NULLS)
           OVER (PARTITION BY row_seq ORDER BY i ROWS UNBOUNDED PRECEDING) AS jidx
  FROM cells
),
positioned AS (
  SELECT row_seq, i, v, CASE WHEN j IS NULL THEN i ELSE jidx + (i - j) END AS p FROM marked
),
firsts AS (SELECT row_seq, p, arg_min(v, i) AS v, count(*) AS n FROM positioned GROUP BY row_seq, p),
wide AS (
  SELECT b.row_seq, b.file_name,
    {", ".join(f"max(CASE WHEN f.p = {k} THEN coalesce(trim(f.v, {_WS}), '\\x00') END) AS f{k}" for k in range(1, 11))}
  FROM body b LEFT JOIN firsts f ON f.row_seq = b.row_seq
  GROUP BY b.row_seq, b.file_name
)
SELECT row_seq AS booking_seq,
  {", ".join(f"CASE WHEN f{k} IS NULL OR f{k} = '\\x00' THEN '{d}' ELSE f{k} END AS {n}" for k, (n, d) in enumerate(FIELD_DEFAULTS.items(), start=1))},
  file_name
FROM wide
"""

ASSEMBLE_BOOKING_ROWS_SQL = f"SELECT * EXCLUDE (file_name) FROM ({RAW_BOOKINGS_SQL})"
