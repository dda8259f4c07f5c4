"""Tick files loaded from a folder tree: numbering, new files, repeated runs, rejected rows."""

import csv
import io

# Made-up export files: preambles, two header orders, quoted names, rows of every reject reason.
WIDE = """# CLIENT ID: 4471
some preamble

ID,SecType,Date,Name,Last,Trading time,Trading date
AAA.FR,E,03-11-2025,"Arm, Ltd"z,12.5,09:00:01.000,03-11-2025
# comment
,E,03-11-2025,x,1,09:00:01.000,03-11-2025
AAA.FR,E,03-11-2025,"a""b",N/A,09:00:02.000,03-11-2025
AAA.FR,,03-11-2025,x,1,09:00:02.000,03-11-2025
BBB.NL,E,03-11-2025,x,7,25:00:02.000,
"""
SHORT = "Trading date,Trading time,ID,Last\n04-11-2025,9:5:3.5,AAA.FR,3\n"


def rows(df):
    return sorted((r.file_path, r.line_no, r.symbol, r.price, r.reject_reason) for r in df.collect())


FIRST = [
    ("a/x y+1.csv", 5, "AAA.FR", 12.5, None),
    ("a/x y+1.csv", 8, "AAA.FR", None, "bad_price"),
    ("a/x y+1.csv", 9, "AAA.FR", 1.0, "missing_field"),
    ("a/x y+1.csv", 10, "BBB.NL", 7.0, "bad_time"),
]


def test_quoted_fields_equal_the_csv_module(spark):
    from pyspark.sql import functions as F

    from tickwise.functions.text import csv_fields

    lines = ['"p, q"z,b', '"abc"def,"x y","a""b"', ",,", '"","a b",', '"a"b"c",d', "é,'x'"]
    got = [r.f for r in spark.createDataFrame([(x,) for x in lines], "line string").select(csv_fields(F.col("line")).alias("f")).collect()]
    assert got == [next(csv.reader(io.StringIO(x, newline="\n"))) for x in lines]
