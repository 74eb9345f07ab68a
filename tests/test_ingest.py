"""Unpivot, month parsing, validation and the batch gate on hand-made sheets."""

from pyspark.sql import functions as F

from indicator_mart.operators import quality, reshape
from indicator_mart.plans import load as load_plan

from workbooks import (BASE_DATA, HEADER, MANIFEST_SCHEMA, R, SHEET_SCHEMA, manifest_row, sheet)


def frames(spark, rows, manifest):
    return (spark.createDataFrame(rows, SHEET_SCHEMA), spark.createDataFrame(manifest, MANIFEST_SCHEMA))


def long_of(spark, rows):
    return reshape.wide_to_long(spark.createDataFrame(rows, SHEET_SCHEMA))


def test_base_workbook_gives_fourteen_cells(spark):
    long_rows = long_of(spark, sheet("SMP2015_A1.ods"))
    assert long_rows.count() == 14
    got = {(r.row_idx, r.col_idx): (r.grupo, r.ano_mes, r.valor) for r in long_rows.collect()}
    assert got[(9, 2)] == ("ALGAR", "2015-01", "80")
    assert got[(12, 2)] == ("OI", "2015-01", "1.0005")
    assert (11, 3) not in got


def test_padded_headers_and_date_label(spark):
    header = [" GRUPO ECONÔMICO ", "\tVARIÁVEL", " 2015-01", "2015-02-01 00:00:00", "2015-03\t", "03/2015"]
    data = [row[:5] + ["9"] for row in BASE_DATA]
    prepared = reshape.prepare_periods(long_of(spark, sheet("SMP2015_A2.ods", header, data)),
                                       spark.createDataFrame([manifest_row("SMP2015_A2.ods", "SMP")],
                                                             MANIFEST_SCHEMA))
    months = sorted({r.mes_ano.isoformat() for r in prepared.collect()})
    assert months == ["2015-01-01", "2015-02-01", "2015-03-01"]
    # 03/2015 names March again under another text, so it is a period column of its own.
    assert prepared.where(F.col("col_idx") == 5).count() == 4


def test_repeated_label_and_text_column_and_na_words(spark):
    header = HEADER + ["2015-01", "Observação", None]
    data = [row + ["999", "texto livre", "1"] for row in BASE_DATA]
    data[0][2] = "N/A"
    cells = reshape.header_cells(spark.createDataFrame(sheet("X2015_A3.ods", header, data), SHEET_SCHEMA))
    roles = {r.col_idx: (r.label, r.role) for r in cells.collect()}
    assert roles[6] == ("2015-01", "duplicate")
    assert roles[8] == ("Unnamed: 8", "period")
    long_rows = long_of(spark, sheet("X2015_A3.ods", header, data))
    assert long_rows.where(F.col("col_idx") == 6).count() == 0
    prepared = reshape.prepare_periods(long_rows, spark.createDataFrame(
        [manifest_row("X2015_A3.ods", "SMP")], MANIFEST_SCHEMA))
    assert prepared.count() == 13


def test_missing_id_label_gives_nothing(spark):
    header = ["GRUPO ECONÔMICO", "INDICADOR"] + HEADER[2:]
    assert long_of(spark, sheet("SMP2015_A4.ods", header)).count() == 0


def test_table_copies_are_read_once_but_repeated_rows_count(spark):
    data = BASE_DATA + [BASE_DATA[-1]]
    rows = sheet("SMP2015_A5.ods", data=data)
    rows = rows + rows[8:11]
    assert long_of(spark, rows).count() == 18


def test_gate_is_all_or_nothing(spark):
    bad = [row[:] for row in BASE_DATA] + [["NOVO GRUPO", R, "85,5", "1", "2", "3"]]
    empty = sheet("SMP2015_E.ods", data=[])
    unlabelled = sheet("SMP2015_U.ods", header=["GRUPO ECONÔMICO", "VARIAVEL"] + HEADER[2:])
    rows = sheet("SMP2015_OK.ods") + sheet("SCM2015_BAD.ods", data=bad) + empty + unlabelled
    manifest = [manifest_row(s, s[:3]) for s in
                ["SMP2015_OK.ods", "SCM2015_BAD.ods", "SMP2015_E.ods", "SMP2015_U.ods", "STFC2015_GONE.ods"]]
    manifest.append(manifest_row("SMP2015_OK.ods", "SMP"))
    sheet_rows, manifest_df = frames(spark, rows, manifest)
    staged = load_plan.stage_workbooks(manifest_df, sheet_rows)
    report = {r.source: (r.status, r.long_rows, r.loaded_rows, r.violations) for r in staged.report.collect()}
    assert report == {
        "SMP2015_OK.ods": ("loaded", 14, 14, 0),
        "SCM2015_BAD.ods": ("rejected", 18, 0, 1),
        "SMP2015_E.ods": ("empty", 0, 0, 0),
        "SMP2015_U.ods": ("rejected", 0, 0, 0),
        "STFC2015_GONE.ods": ("missing", 0, 0, 0),
    }
    loadable = load_plan.loadable_rows(staged)
    assert {r.nome_grupo for r in loadable.collect()} == {"ALGAR", "CLARO", "OI"}


def test_violation_reasons(spark):
    long_name = "G" * 101
    data = [[None, R, "1", "2", "3", "4"], [long_name, R, "1e17", "12.5%", "ND", "-"], ["OK", None, "1", "2", "3", "4"]]
    rows = sheet("SMP2015_V.ods", data=data)
    prepared = reshape.prepare_periods(long_of(spark, rows), spark.createDataFrame(
        [manifest_row("SMP2015_V.ods", "S" * 51)], MANIFEST_SCHEMA))
    reasons = quality.column_violations(prepared).groupBy("reason").count().collect()
    assert {r.reason: r["count"] for r in reasons} == {
        "group_null": 4, "group_too_long": 4, "value_invalid": 4, "indicator_null": 4, "service_too_long": 12}


def test_an_empty_header_row_is_not_a_missing_one(spark):
    rows = sheet("empty.ods", header=[]) + [r for r in sheet("none.ods") if r[2] != 8] + sheet("none.ods", sheet_no=1)
    frame = spark.createDataFrame(rows, SHEET_SCHEMA)
    found = quality.header_anomalies(frame, reshape.header_cells(frame)).collect()
    assert {r.source: (r.missing_header, r.unnamed, r.has_group) for r in found} == {"empty.ods": (False, 0, False), "none.ods": (True, 0, False)}
