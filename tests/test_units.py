"""Workbooks that give percentages as fractions; all names and values are made up."""

from decimal import Decimal

from pyspark.sql import functions as F

from indicator_mart.functions.measures import is_fraction, parse_percentage
from indicator_mart.plans import load as load_plan

from test_load import empty_mart
from workbooks import MANIFEST_SCHEMA, R, SHEET_SCHEMA, manifest_row, sheet


def test_exact_values_decide_what_is_a_fraction(spark):
    expected = {"0": True, "-0.0": True, "1": True, "1.000": True, "0.1e1": True, "10e-1": True, "1e-99": True, ".5": True, "+0.5": True,
                "1.0000000000000000000000001": False, "-1e-99": False, "2": False, "0.01e3": False, "11e-1": False}
    texts = spark.createDataFrame([(t,) for t in expected], "t string")
    assert {r.t: r.f for r in texts.select("t", is_fraction(F.col("t")).alias("f")).collect()} == expected


def test_percentages_are_rounded_after_the_change_only(spark):
    expected = {"0.87455": "87.455", "0.000005": "0.001", "0.0000049": "0.000", "1": "100.000", "5e-1": "50.000", "-.5": "-50.000", "0": "0.000", "x": None, "0,5": None}
    texts = spark.createDataFrame([(t,) for t in expected], "t string")
    assert {r.t: r.v for r in texts.select("t", parse_percentage(F.col("t")).cast("string").alias("v")).collect()} == expected


def test_only_workbooks_of_fractions_are_changed(spark):
    data = {"fractions.ods": [["OI", R, "0.87455", "0", "1", None], ["OI", " TAXA x", "0.5", None, None, None], ["OI", "Total", "0.5", "7", None, None]],
            "percent.ods": [["OI", R, "0.5", "1.0000001", None, None]],
            "zeros.ods": [["OI", R, "0", "0.0", None, None]],
            "counts.ods": [["OI", "Total", "0.5", None, None, None]],
            "refused.ods": [["OI", R, "0.5", "0,5", None, None]]}
    mart = empty_mart(spark)
    report = load_plan.load_workbooks(
        mart, spark.createDataFrame([manifest_row(s, "SMP") for s in data], MANIFEST_SCHEMA),
        spark.createDataFrame([row for s, rows in data.items() for row in sheet(s, data=rows)], SHEET_SCHEMA), fractions_as_percent=True)
    assert {r.source: (r.status, r.converted) for r in report.collect()} == {
        "fractions.ods": ("loaded", True), "percent.ods": ("loaded", False), "zeros.ods": ("loaded", False),
        "counts.ods": ("loaded", False), "refused.ods": ("rejected", False)}
    values = {}
    for fact in mart.facts().orderBy("id_tempo").collect():
        values.setdefault((fact.source, fact.indicador), []).append(fact.valor)
    assert values == {("fractions.ods", R): [Decimal("87.455"), 0, 100], ("fractions.ods", " TAXA x"): [50],
                      ("fractions.ods", "Total"): [Decimal("0.5"), 7], ("percent.ods", R): [Decimal("0.5"), 1],
                      ("zeros.ods", R): [0, 0], ("counts.ods", "Total"): [Decimal("0.5")]}
