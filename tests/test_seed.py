"""Seed files: quoting, blanks, decimal marks, short lines and the byte-order mark."""

from pyspark.sql import types as T

from sparkmart.sources import seed

TYPES = {"code": T.StringType(), "name": T.StringType(), "rate": T.DoubleType()}

# Made-up seed lines exercising each parsing rule.
LINES = [
    (1, "﻿code;name;rate"),
    (2, 'A;"Quoted; with semicolon";1.5'),
    (3, 'B;"Say ""hi""";2'),
    (4, "C;Trailing  ;"),
    (5, ""),
    (6, "D;Comma;6,0"),
    (7, "E;short"),
    (8, "A;Duplicate code;0.0"),
]


def test_load_seed(spark):
    lines = spark.createDataFrame(LINES, "line_no int, line string")
    accepted, rejected = seed.load_seed(lines, TYPES, sep=";")
    got = {r.line_no: (r.code, r.name, r.rate) for r in accepted.collect()}
    assert got == {2: ("A", "Quoted; with semicolon", 1.5), 3: ("B", 'Say "hi"', 2.0),
                   4: ("C", "Trailing  ", None), 8: ("A", "Duplicate code", 0.0)}
    assert sorted(r.line_no for r in rejected.collect()) == [6, 7]
