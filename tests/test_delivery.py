"""Deliveries of raw files, repairs and report changes on small made-up marts."""

import datetime as dt
import io
import os
import tempfile
import zipfile
from decimal import Decimal
from indicator_mart.plans import repair, variation
from indicator_mart.plans import load as load_plan

from test_load import base_inputs, empty_mart, report
from workbooks import HEADER, MANIFEST_SCHEMA, R, SHEET_SCHEMA, manifest_row, sheet

_SPACES = " ".join(f'xmlns:{n}="urn:oasis:names:tc:opendocument:xmlns:{n}:1.0"' for n in ("table", "office", "text"))
WHEN = dt.datetime(2016, 2, 1)


def _ods(data):
    rows = [[]] * 8 + [HEADER, *data]
    cells = ("".join(f"<table:table-cell><text:p>{c or ''}</text:p></table:table-cell>" for c in row) for row in rows)
    xml = "".join(f"<table:table-row>{row}</table:table-row>" for row in cells)
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w") as archive:
        archive.writestr("content.xml", f"<office:document-content {_SPACES}><table:table>{xml}</table:table></office:document-content>")
    return packed.getvalue()


def test_repair_keeps_the_newest_fact_of_each_cell(spark):
    mart = empty_mart(spark)
    manifest, rows = base_inputs(spark)
    load_plan.load_workbooks(mart, manifest, rows, mode="append")
    load_plan.load_workbooks(mart, manifest, rows, mode="append")
    newest = sorted(r.id_fato for r in mart.facts().collect())[14:]
    orphans = [(100, 1, 999, 1, R, Decimal(1), "SMP2015_A.ods"), (101, 1, 999, 1, R, Decimal(2), "SMP2015_A.ods"), (102, 9, 1, 1, R, Decimal(1), "lost.ods")]
    frame = spark.createDataFrame(orphans, load_plan.SCHEMAS[load_plan.FACTS])
    mart.write_facts(frame, "append", mart.reserve_fact_ids(3), frame)
    assert {tuple(r) for r in repair.repair_mart(mart).collect()} == {("SMP2015_A.ods", 30, 2, 14, 14), ("lost.ods", 1, 1, 0, 0)}
    assert sorted(r.id_fato for r in mart.facts().collect()) == newest
    removed = repair.quarantine(mart).groupBy("reason").count().collect()
    assert {tuple(r) for r in removed} == {("orphaned", 3), ("replaced", 14)}
    assert {tuple(r) for r in repair.repair_mart(mart).collect()} == {("SMP2015_A.ods", 14, 0, 0, 14)}
    assert repair.quarantine(mart).count() == 17


def test_report_changes_equal_the_difference_of_two_reports(spark):
    mart = empty_mart(spark)
    manifest, rows = base_inputs(spark)
    other = spark.createDataFrame([manifest_row("SMP2015_B.ods", "SMP")], MANIFEST_SCHEMA)
    load_plan.load_workbooks(mart, manifest, rows)
    load_plan.load_workbooks(mart, other, spark.createDataFrame(sheet("SMP2015_B.ods", data=[["TIM", R, "5", "6", "7", "8"]]), SHEET_SCHEMA))
    old = load_plan.materialise(mart.facts())
    revised = [["CLARO", R, "50", "10", "40", "50"], ["NOVO", R, None, "1", "2", None], ["OI", R, "60", None, "72", None]]
    load_plan.load_workbooks(mart, manifest, spark.createDataFrame(sheet("SMP2015_A.ods", data=revised), SHEET_SCHEMA))
    _, grupo, tempo = mart.dims()
    got = variation.report_changes(old, mart.facts(), manifest.select("source"), tempo, grupo).collect()

    def full(facts):
        return {(r.mes_ano, r.nome_grupo): (r.taxa_variacao_media, r.deviation)
                for r in variation.report_with_means(variation.pooled_rates(facts, tempo, grupo)).collect()}

    before, after, none = full(old), full(mart.facts()), (None, None)
    expected = {(*k, before.get(k, none)[0], after.get(k, none)[0], before.get(k, none)[1], after.get(k, none)[1])
                for k in before.keys() | after.keys() if before.get(k) != after.get(k)}
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected
    assert {"ALGAR", "NOVO", "TIM"} <= {r.nome_grupo for r in got}
