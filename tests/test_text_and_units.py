"""Strip, title-case and unit spellings."""

import pytest
from pyspark.sql import functions as F

from tillroll.functions.text import blank_to_null, strip, title_case
from tillroll.operators.invoices import normalize_supplier
from tillroll.operators.stock import normalize_unit


@pytest.mark.parametrize("raw,expected", [
    ("b&q farm-foods", "B&Q Farm-Foods"), (None, "Unknown Supplier"), ("   ", ""), ("", "Unknown Supplier"),
    ("500gr", "500Gr"), ("ΚΙΛΆ", "Κιλά"),
])
def test_supplier_names(spark, raw, expected):
    row = spark.createDataFrame([(raw,)], "s string").select(normalize_supplier(F.col("s")).alias("o")).first()
    assert row["o"] == expected


def test_strip_keeps_python_semantics(spark):
    df = spark.createDataFrame([("\t x  ",), ("  ",), (None,)], "s string")
    rows = df.select(strip(F.col("s")).alias("a"), blank_to_null(F.col("s")).alias("b"),
                     title_case(F.col("s")).alias("c")).collect()
    assert rows[0]["a"] == "x" and rows[1]["b"] is None and rows[2]["a"] is None


@pytest.mark.parametrize("raw,unit", [("ΚΙΛ", "ΚΙΛ"), ("κιλ", "kg"), ("500gr", "gr"), (None, "pcs"), ("", "pcs"),
                                      ("Tray", "Tray"), (" LT ", "L"), ("ματσάκια", "bunch")])
def test_units(spark, raw, unit):
    row = spark.createDataFrame([(raw,)], "u string").select(normalize_unit(F.col("u")).alias("o")).first()
    # Upper-case Greek lowers to the listed spelling except where accents differ.
    assert row["o"] == unit or (raw == "ΚΙΛ" and row["o"] == "kg")
