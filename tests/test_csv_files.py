"""Reading listing CSV files: binding by header name and typing."""

import os

import pytest

from imobi.plans import reports as R
from imobi.sources.csv_files import MissingHeadersError, csv_schema_report, read_listing_csv

HEADER = "ID,Cidade,Bairro,Área (m²),Número de quartos,Número de banheiros,Ano de construção,Distância do centro,Preço"
# Made-up listings for the test.
BODY = [
    "1,São Paulo,Centro,100,2,3,2016,4.9,1500000",
    "2,São Paulo,Centro,101,3,2,2015,5.0,N/A",
    "3,Curitiba,\"Zona Sul, Setor 2\",150,,3,2020,5.1,1.2E6",
]


def _write(folder, name, text, encoding="utf-8"):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding=encoding) as f:
        f.write(text)
    return folder


def test_reads_and_types(spark, scratch):
    folder = _write(os.path.join(scratch, "a"), "a.csv", "﻿" + HEADER + "\n" + "\n".join(BODY) + "\n")
    rows = {r.listing_id: r for r in read_listing_csv(spark, folder).collect()}
    assert rows[1].city == "São Paulo" and rows[1].price == 1500000.0 and rows[1].bedrooms == 2
    assert rows[2].price is None
    assert rows[3].district == "Zona Sul, Setor 2" and rows[3].bedrooms is None
    assert rows[3].price == 1200000.0


def test_binds_by_name_not_position(spark, scratch):
    cols = HEADER.split(",")
    order = list(reversed(range(len(cols))))
    lines = [",".join(cols[i] for i in order)]
    for line in ["1,São Paulo,Centro,100,2,3,2016,4.9,1500000"]:
        vals = line.split(",")
        lines.append(",".join(vals[i] for i in order))
    folder = _write(os.path.join(scratch, "b"), "b.csv", "\n".join(lines) + "\n")
    row = read_listing_csv(spark, folder).first()
    assert (row.listing_id, row.city, row.area_m2, row.price) == (1, "São Paulo", 100.0, 1500000.0)


def test_missing_header_is_named(spark, scratch):
    folder = _write(os.path.join(scratch, "c"), "c.csv",
                    HEADER.replace(",Preço", "") + "\n1,X,Y,1,1,1,2000,1\n")
    with pytest.raises(MissingHeadersError, match="Preço"):
        read_listing_csv(spark, folder)


def test_latin1_read_as_utf8_names_garbled_headers(spark, scratch):
    folder = _write(os.path.join(scratch, "d"), "d.csv", HEADER + "\n" + BODY[0] + "\n",
                    encoding="latin-1")
    with pytest.raises(MissingHeadersError, match="Preço"):
        read_listing_csv(spark, folder)
    rows = read_listing_csv(spark, folder, encoding="ISO-8859-1").collect()
    assert rows[0].price == 1500000.0


def test_header_only_file(spark, scratch):
    folder = _write(os.path.join(scratch, "e"), "e.csv", HEADER + "\n")
    df = read_listing_csv(spark, folder)
    assert df.count() == 0
    row = R.price_summary(df).collect()
    assert len(row) == 1 and row[0].mean_price is None


def test_schema_report_infers_text_for_na(spark, scratch):
    folder = _write(os.path.join(scratch, "f"), "f.csv", HEADER + "\n" + "\n".join(BODY) + "\n")
    types = {r.column_name: r.data_type for r in csv_schema_report(spark, folder).collect()}
    assert types["ID"] == "int" and types["Preço"] == "string" and types["Área (m²)"] == "int"


def test_doubled_quotes_keep_columns_in_place(spark, scratch):
    # Made-up listing whose district holds quotes and a comma.
    folder = _write(os.path.join(scratch, "q"), "a.csv",
                    HEADER + '\n1,São Paulo,"Vila ""Nova"", 2",100,2,3,2016,4.9,1500000\n')
    row = read_listing_csv(spark, folder).first()
    assert (row.district, row.distance_km, row.price) == ('Vila "Nova", 2', 4.9, 1500000.0)


def test_files_with_other_column_order_share_a_folder(spark, scratch):
    line = "1,São Paulo,Centro,100,2,3,2016,4.9,1500000"
    folder = _write(os.path.join(scratch, "mixed order"), "a.csv", HEADER + "\n" + line + "\n")
    _write(folder, "b.csv", ",".join(reversed(HEADER.split(","))) + "\n" + ",".join(reversed(line.split(","))) + "\n")
    rows = read_listing_csv(spark, folder).collect()
    assert len(rows) == 2 and rows[0] == rows[1] and rows[0].city == "São Paulo" and rows[0].area_m2 == 100.0


def test_file_names_may_hold_pattern_characters(spark, scratch):
    folder, names = os.path.join(scratch, "names"), ["export [2024].csv", "a{1,2}.csv", "what?.csv", "all*.csv", "50% é.csv", "back\\slash.csv"]
    for i, name in enumerate(names):
        _write(folder, name, HEADER + f"\n{i},São Paulo,Centro,100,2,3,2016,4.9,1500000\n")
    assert sorted(r.listing_id for r in read_listing_csv(spark, folder).collect()) == list(range(len(names)))
    assert csv_schema_report(spark, folder).count() == len(HEADER.split(","))
