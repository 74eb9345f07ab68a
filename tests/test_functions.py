from decimal import Decimal
import datetime as dt

from pyspark.sql import functions as F

from indicator_mart.functions.measures import parse_measure
from indicator_mart.functions.periods import parse_month_label
from indicator_mart.functions.text import canonical_name, fold_name, is_missing_cell, trim_unicode


def _one_col(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    return [r[0] for r in df.select(fn(F.col("t"))).collect()]


def test_month_labels(spark):
    labels = ["2015-01", "2015", " 2015-02\t", " 2015-03", "2015-01-15", "2015-01-01 00:00:00",
              "03/2015", "2015-13", "jan/15", "Unnamed: 14", "2015-02-30", "13/2015", None, "Observação"]
    got = _one_col(spark, labels, parse_month_label)
    assert got == [dt.date(2015, 1, 1), dt.date(2015, 1, 1), dt.date(2015, 2, 1), dt.date(2015, 3, 1),
                   dt.date(2015, 1, 15), dt.date(2015, 1, 1), dt.date(2015, 3, 1), None, None, None,
                   None, None, None, None]


def test_measures_round_half_away_and_fit(spark):
    texts = ["87.45", "87.450", "0.87450", "1.0005", "-1.0005", "85,5", "12.5%", "ND", "-", "n.d.",
             "1e17", "1E2", " 5", "99999999999999999.999", "99999999999999999.9995", "0", "+3"]
    got = _one_col(spark, texts, parse_measure)
    assert got == [Decimal("87.450"), Decimal("87.450"), Decimal("0.875"), Decimal("1.001"),
                   Decimal("-1.001"), None, None, None, None, None, None, Decimal("100.000"), None,
                   Decimal("99999999999999999.999"), None, Decimal("0.000"), Decimal("3.000")]


def test_missing_cells(spark):
    cells = [None, "", "N/A", "NA", "#N/A", "NaN", "NULL", "None", "nan", "n/a", "null", "ND", "-", " ", "0"]
    got = _one_col(spark, cells, is_missing_cell)
    assert got == [True] * 11 + [False] * 4


def test_trim_and_fold(spark):
    names = ["VOXA", "VOXA ", "\u00a0Voxa", "\tvoxa\t", "Vo xa"]
    assert _one_col(spark, names, trim_unicode) == ["VOXA", "VOXA", "Voxa", "voxa", "Vo xa"]
    assert _one_col(spark, names, fold_name) == ["VOXA", "VOXA", "VOXA", "VOXA", "VO XA"]


def test_canonical_name(spark):
    names = [" Taxa de Resolvidas em 5 dias ÚTEIS ", "TAXA DE RESOLVIDAS EM 5 DIAS UTEIS", None]
    assert _one_col(spark, names, canonical_name) == ["taxa de resolvidas em 5 dias uteis"] * 2 + [None]


def test_a_plain_number_is_rounded_once(spark):
    texts = ["0.00049999999999999999", "0.0005", "-7.0004999999999999999999999", "2.00050000000000000000001", ".5", "5.", "1e-3", "100000000000000000", "00000000000000000000012.5"]
    assert _one_col(spark, texts, parse_measure) == [Decimal(t) if t else None for t in ("0", "0.001", "-7", "2.001", "0.5", "5", "0.001", None, "12.5")]
