"""Loading raw export CSV lines, checked against Python's csv module."""

import math

import pytest
from brute import load_export, schema_report

from imobi.sources import export_files as X
from imobi.sources.tables import read_listing_files

HEADER = "ID,Cidade,Bairro,Área (m²),Número de quartos,Número de banheiros,Ano de construção,Distância do centro,Preço"
REORDERED = "Preço,Bairro,ID,Cidade,Número de quartos,Área (m²),Número de banheiros,Distância do centro,Ano de construção,Observações"

# Made-up export files with the usual damage: a byte-order mark, a header
# garbled by a wrong encoding, a missing column, quoted fields, blank and
# cut-short lines, repeated lines and unparsable numbers.
LINES = [
    ("a.csv", 1, "﻿" + HEADER),
    ("a.csv", 2, '1,São Paulo,"Centro, Setor 1",120,3,2,2016,4.5,1500000'),
    ("a.csv", 3, '2,Curitiba,"Vila ""Nova""",N/A,2.5,1,1990,,800000'),
    ("a.csv", 4, ""),
    ("a.csv", 5, '3,Curitiba,"Zona Sul, Setor'),
    ("a.csv", 6, '4, Curitiba ,Centro,80,99999999999,1,1990,5.0,1e6'),
    ("a.csv", 7, '4, Curitiba ,Centro,80,99999999999,1,1990,5.0,1e6'),
    ("a.csv", 8, "5,Rio,Centro,100,2,2,2000,1,-700000.50"),
    ("b.csv", 1, REORDERED),
    ("b.csv", 2, '1200000,Centro,10,Santos,3,101.5,2,3.3,2018,"nota, com vírgula"'),
    ("b.csv", 3, "900000,Centro,11,Santos,3,99,2,3.3,2018"),
    ("b.csv", 4, "+5,,12,,,,,,,"),
    ("c.csv", 1, HEADER.replace("Preço", "Pre�o")),
    ("c.csv", 2, "20,Rio,Centro,100,2,2,2000,1,700000"),
    ("d.csv", 1, "ID,Cidade,Bairro,Área (m²),Número de quartos,Ano de construção,Distância do centro,Preço"),
    ("d.csv", 2, "21,Rio,Centro,100,2,2000,1,700000"),
]


@pytest.fixture(scope="module")
def made_up(spark):
    return spark.createDataFrame([(i, f, n, line) for i, (f, n, line) in enumerate(LINES)],
                                 "line_id bigint, file_name string, line_no int, line string")


def _norm(rows):
    return sorted(tuple("" if v is None or (isinstance(v, float) and math.isnan(v)) else str(v)
                        for v in r) for r in rows)


def test_made_up_files_load_like_csv_module(made_up):
    rows, rejects = load_export(LINES)
    got = [tuple(r) for r in X.load_export_rows(made_up).collect()]
    assert _norm(got) == _norm(rows)
    assert sorted(tuple(r) for r in X.export_rejects(made_up).collect()) == sorted(rejects)


def test_made_up_values(made_up):
    got = {(r.file_name, r.line_no): r for r in X.load_export_rows(made_up).collect()}
    a2 = got[("a.csv", 2)]
    assert a2.district == "Centro, Setor 1" and a2.area_m2 == 120.0 and a2.price == 1500000.0
    a3 = got[("a.csv", 3)]
    assert a3.district == 'Vila "Nova"' and a3.area_m2 is None and a3.bedrooms is None
    assert a3.distance_km is None
    a6 = got[("a.csv", 6)]
    assert a6.city == " Curitiba " and a6.bedrooms is None and a6.price is None
    assert ("a.csv", 7) in got
    assert got[("a.csv", 8)].price == -700000.5
    b2 = got[("b.csv", 2)]
    assert (b2.listing_id, b2.city, b2.area_m2, b2.price) == (10, "Santos", 101.5, 1200000.0)
    assert got[("b.csv", 4)].price == 5.0 and got[("b.csv", 4)].city is None
    assert not any(k[0] in ("c.csv", "d.csv") for k in got)
    assert ("a.csv", 5) not in got and ("a.csv", 4) not in got and ("b.csv", 3) not in got


def test_made_up_rejects(made_up):
    got = {(r.file_name, r.line_no): (r.reason, r.detail) for r in X.export_rejects(made_up).collect()}
    assert got[("c.csv", 1)] == ("missing_columns", "Preço")
    assert got[("d.csv", 1)] == ("missing_columns", "Número de banheiros")
    assert got[("a.csv", 5)] == ("field_count", "3")
    assert got[("b.csv", 3)] == ("field_count", "9")
    assert ("c.csv", 2) not in got and ("a.csv", 4) not in got


def test_schema_report_made_up(made_up):
    got = sorted(tuple(r) for r in X.export_schema_report(made_up).collect())
    assert got == sorted(schema_report(LINES))
    types = {(f, p): t for f, p, _, t in got}
    assert types[("a.csv", 1)] == "int"
    assert types[("a.csv", 5)] == "double"
    assert types[("a.csv", 9)] == "string"
    assert types[("b.csv", 1)] == "int"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tables_load_like_csv_module(spark, folder):
    import os

    from conftest import data_root

    lines = read_listing_files(spark, os.path.join(data_root(), folder))
    raw = [(r.file_name, r.line_no, r.line) for r in lines.collect()]
    rows, rejects = load_export(raw)
    assert _norm(X.load_export_rows(lines).collect()) == _norm(rows)
    assert sorted(tuple(r) for r in X.export_rejects(lines).collect()) == sorted(rejects)
    assert sorted(tuple(r) for r in X.export_schema_report(lines).collect()) == sorted(schema_report(raw))


def _python_kind(v):
    import re

    if v == "":
        return None
    if re.fullmatch(r"[+-]?[0-9]+", v):
        n = int(v)
        if -2**31 <= n < 2**31:
            return 1
        if -2**63 <= n < 2**63:
            return 2
    if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", v):
        return 3
    return 4


def test_value_kinds_at_range_edges(spark):
    from pyspark.sql import functions as F

    # Made-up field values at the edges of the int and bigint ranges.
    values = ["", "0", "-0", "+7", "007", "123456789", "2147483647", "2147483648",
              "-2147483648", "-2147483649", "0000000000000012", "9223372036854775807",
              "9223372036854775808", "-9223372036854775808", "-9223372036854775809",
              "00000000000000000000000001", "12345678901234567890", "1.5", "-0.25",
              "1e5", "abc", "+", "-", "4000094436776"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = {r.v: r.k for r in df.select("v", X._value_kind(F.col("v")).alias("k")).collect()}
    assert got == {v: _python_kind(v) for v in values}


def test_one_wide_header_and_many_files(spark):
    """A made-up junk header of 1,500 fields leaves the plan as it is, and many
    files of one layout are loaded without a shuffle of their lines."""
    from pyspark.sql import functions as F

    wide = [("wide.csv", 1, ",".join(f"x{i}" for i in range(1500))), ("wide.csv", 2, ",".join(["7"] * 1500))]
    lines = spark.createDataFrame(LINES + wide, "file_name string, line_no int, line string")
    got = sorted(tuple(r) for r in X.export_schema_report(lines).collect())
    assert got == sorted(schema_report(LINES + wide))

    rows = spark.createDataFrame([(1, HEADER), (2, "1,Rio,Centro,100,2,2,2000,1,700000")], "line_no int, line string")
    many = spark.range(60_000).select(F.concat(F.lit("f"), "id").alias("file_name")).crossJoin(F.broadcast(rows))
    loaded = X.load_export_rows(many)
    plan = loaded._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan
    assert loaded.count() == 60_000
