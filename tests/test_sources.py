"""Readers for raw files: SpreadsheetML workbooks, CSV exports and the airport list.

Every file here is written by the test itself; names and values are made up.
"""

import datetime as dt
import os
import tempfile

from aerobook.sources.airports import load_airport_list, read_airport_lines
from aerobook.sources.exports import TIMETABLE_FIELDS, load_timetable, read_export_csv
from aerobook.sources.workbook import assemble_booking_rows, read_workbook_rows
from aerobook.streaming.bookings import PNR_SCHEMA

WORKBOOK = """<?xml version="1.0"?>
<Workbook xmlns="urn:schemas-microsoft-com:office:spreadsheet"
 xmlns:ss="urn:schemas-microsoft-com:office:spreadsheet">
 <Worksheet ss:Name="Cover">
  <Table><Row><Cell><Data ss:Type="String">Made-up export</Data></Cell></Row></Table>
 </Worksheet>
 <Worksheet ss:Name="Sheet1">
  <Table>
   <Row><Cell><Data ss:Type="String">firstName</Data></Cell><Cell><Data ss:Type="String">lastName</Data></Cell></Row>
   <Row>
    <Cell><Data ss:Type="String"> Ana </Data></Cell>
    <Cell ss:Index="4"><Data ss:Type="Number">41</Data></Cell>
    <Cell><Data ss:Type="String">AAA</Data></Cell>
    <Cell><Data ss:Type="String">BBB</Data></Cell>
    <Cell><Data ss:Type="String">2026-04-02</Data></Cell>
    <Cell><Data ss:Type="String">first</Data></Cell>
    <Cell><Data ss:Type="String">7:5:3</Data></Cell>
    <Cell><Data ss:Type="Number">2</Data></Cell>
   </Row>
  </Table>
  <Table>
   <Row><Cell><Data ss:Type="String">Bo</Data></Cell><Cell ss:Index="10"><Data ss:Type="Number">0</Data></Cell></Row>
  </Table>
 </Worksheet>
</Workbook>
"""


def test_header_rows_are_left_out_without_a_shuffle_of_the_workbook_rows(spark):
    rows = [(i, f"book{i % 3}", "Sheet1", 1, i, [(None, "String", "x" * 50)]) for i in range(1, 901)]
    pnr = spark.createDataFrame(rows, PNR_SCHEMA)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20000")  # between the sizes of the headers and of all rows
    try:
        raw = assemble_booking_rows(pnr)
        assert "Exchange hashpartitioning" not in raw._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sorted(r.booking_seq for r in raw.collect()) == list(range(4, 901))


def test_workbook_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="aerobook-xml-")
    with open(os.path.join(folder, "book1.xml"), "w") as f:
        f.write(WORKBOOK)
    rows = read_workbook_rows(spark, folder)
    got = sorted((r.sheet_name, r.table_no, r.row_no) for r in rows.collect())
    assert got == [("Cover", 1, 1), ("Sheet1", 1, 1), ("Sheet1", 1, 2), ("Sheet1", 2, 1)]
    seqs = [r.row_seq for r in rows.orderBy("row_seq").collect()]
    assert seqs == [1, 2, 3, 4]
    raw = {r.first_name: r.asDict() for r in assemble_booking_rows(rows).collect()}
    assert set(raw) == {"Ana", "Bo"}
    ana = raw["Ana"]
    # ss:Index 4 skips columns 2 and 3, which take their defaults.
    assert (ana["last_name"], ana["address"], ana["age"], ana["npass"]) == ("AAAAA", "AAAAA", "41", "2")
    assert (ana["origin"], ana["dest"], ana["booking_time"]) == ("AAA", "BBB", "7:5:3")
    bo = raw["Bo"]
    assert (bo["origin"], bo["travel_date"], bo["npass"]) == ("***", "0000-00-00", "0")


def test_timetable_csv_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="aerobook-csv-")
    path = os.path.join(folder, "flights.csv")
    with open(path, "w", newline="") as f:
        f.write("flightCode,carrier ,origin,departure,dest,arrival,duration,seats,status\r\n")
        f.write("XY001,MADEUP AIR,AAA,02/04/2026 10:30,BBB,02/04/2026 12:30,2,180,ON TIME\r\n")
        f.write("XY002,MADEUP AIR ,AAA,31/02/2026 10:30,BBB,,x,N/A,delayed\r\n")
    typed = {r.flight_code: r for r in load_timetable(read_export_csv(spark, path, TIMETABLE_FIELDS)).collect()}
    assert typed["XY001"].departure == dt.datetime(2026, 4, 2, 10, 30)
    assert (typed["XY001"].duration_hours, typed["XY001"].total_seats, typed["XY001"].parse_errors) == (2, 180, 0)
    assert typed["XY002"].parse_errors == 4 and typed["XY002"].carrier == "MADEUP AIR "


def test_airport_list_text(spark):
    folder = tempfile.mkdtemp(prefix="aerobook-txt-")
    path = os.path.join(folder, "airports.txt")
    with open(path, "w", newline="") as f:
        f.write("AAA\r\n\tBBB \n\n  \nAAA\nccc\nCCC\r\n")
    lines = read_airport_lines(spark, path)
    assert [r.line_no for r in lines.orderBy("line_no").collect()] == list(range(1, 8))
    assert sorted(r.airport_id for r in load_airport_list(lines).collect()) == ["AAA", "BBB", "CCC", "ccc"]


PREFIXED = """<?xml version="1.0"?>
<ss:Workbook xmlns:ss="urn:schemas-microsoft-com:office:spreadsheet">
 <ss:Worksheet ss:Name="Sheet1">
  <ss:Table>
   <ss:Row><ss:Cell><ss:Data ss:Type="String">firstName</ss:Data></ss:Cell></ss:Row>
   <ss:Row>
    <ss:Cell><ss:Data ss:Type="String">Cy</ss:Data></ss:Cell>
    <ss:Cell ss:Index="5"><ss:Data ss:Type="String">AAA</ss:Data></ss:Cell>
    <ss:Cell><ss:Data ss:Type="String">BBB</ss:Data></ss:Cell>
   </ss:Row>
  </ss:Table>
 </ss:Worksheet>
</ss:Workbook>
"""


def test_prefixed_workbook(spark):
    folder = tempfile.mkdtemp(prefix="aerobook-xml-ss-")
    with open(os.path.join(folder, "book2.xml"), "w") as f:
        f.write(PREFIXED)
    rows = read_workbook_rows(spark, folder, prefixed=True)
    raw = assemble_booking_rows(rows).collect()
    assert len(raw) == 1
    r = raw[0]
    assert (r.first_name, r.last_name, r.origin, r.dest, r.npass) == ("Cy", "AAAAA", "AAA", "BBB", "-1")
