"""Loading hand-made workbooks into an empty mart, and load invariants on the test tables."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from indicator_mart import jobs
from indicator_mart.plans import load as load_plan
from indicator_mart.plans import variation
from indicator_mart.session import scratch_root

from workbooks import MANIFEST_SCHEMA, R, SHEET_SCHEMA, manifest_row, sheet


def empty_mart(spark):
    path = tempfile.mkdtemp(prefix="mart-test-")
    return load_plan.Mart.create(
        spark, path,
        spark.createDataFrame([], "id_servico bigint, nome_servico string"),
        spark.createDataFrame([], "id_grupo bigint, nome_grupo string"),
        spark.createDataFrame([], "id_tempo bigint, ano int, mes int, mes_ano date"))


def report(mart):
    facts = mart.facts()
    _, grupo, tempo = mart.dims()
    wide = variation.variation_report(facts, tempo, grupo)
    return [tuple(r) for r in wide.collect()]


def D(x):
    return None if x is None else Decimal(x)


M = [dt.date(2015, m, 1) for m in (1, 2, 3, 4)]
FIRST_LOAD = [
    (M[0], D("0.00"), D("0.00"), D("0.00"), D("0.00")),
    (M[1], D("-45.00"), D("55.00"), D("-55.00"), None),
    (M[2], D("-1.67"), D("-23.33"), D("1.67"), D("21.67")),
    (M[3], D("12.50"), D("-12.50"), D("12.50"), None),
]


def base_inputs(spark):
    return (spark.createDataFrame([manifest_row("SMP2015_A.ods", "SMP")], MANIFEST_SCHEMA),
            spark.createDataFrame(sheet("SMP2015_A.ods"), SHEET_SCHEMA))


def test_replace_twice_equals_once(spark):
    mart = empty_mart(spark)
    manifest, rows = base_inputs(spark)
    first = load_plan.load_workbooks(mart, manifest, rows, mode="replace")
    assert [tuple(r) for r in first.collect()] == [("SMP2015_A.ods", "loaded", 14, 14, 0)]
    ids = sorted(tuple(r) for r in mart.read("dim_grupo").collect())
    load_plan.load_workbooks(mart, manifest, rows, mode="replace")
    assert mart.facts().count() == 14
    assert sorted(tuple(r) for r in mart.read("dim_grupo").collect()) == ids
    assert report(mart) == FIRST_LOAD
    assert mart.facts().where(F.col("valor") == Decimal("1.001")).count() == 1


def test_append_twice_doubles_facts_and_changes_report(spark):
    mart = empty_mart(spark)
    manifest, rows = base_inputs(spark)
    load_plan.load_workbooks(mart, manifest, rows, mode="append")
    load_plan.load_workbooks(mart, manifest, rows, mode="append")
    assert mart.facts().count() == 28
    assert mart.facts().select("id_fato").distinct().count() == 28
    assert report(mart) == [
        (M[0], D("0.00"), D("0.00"), D("0.00"), D("0.00")),
        (M[1], D("-22.50"), D("22.50"), D("22.50"), None),
        (M[2], D("-0.83"), D("0.83"), D("0.83"), D("0.83")),
        (M[3], D("6.25"), D("-6.25"), D("-6.25"), None),
    ]


def test_later_year_keeps_ids_and_continues_series(spark):
    mart = empty_mart(spark)
    manifest, rows = base_inputs(spark)
    load_plan.load_workbooks(mart, manifest, rows, mode="replace")
    before = {r.nome_grupo: r.id_grupo for r in mart.read("dim_grupo").collect()}
    header = ["GRUPO ECONÔMICO", "VARIÁVEL", "2016-01", "2016-02"]
    data = [["OI", R, "90", "99"], ["TIM", R, "50", "55"]]
    manifest2 = spark.createDataFrame([manifest_row("SMP2016_B.ods", "SMP", 2016)], MANIFEST_SCHEMA)
    rows2 = spark.createDataFrame(sheet("SMP2016_B.ods", header, data), SHEET_SCHEMA)
    load_plan.load_workbooks(mart, manifest2, rows2, mode="replace")
    after = {r.nome_grupo: r.id_grupo for r in mart.read("dim_grupo").collect()}
    assert {k: after[k] for k in before} == before
    assert after["TIM"] not in before.values()
    _, grupo, tempo = mart.dims()
    pc = variation.pct_change(variation.indicator_series(mart.facts(), tempo, grupo))
    oi_jan = pc.where((F.col("nome_grupo") == "OI") & (F.col("mes_ano") == dt.date(2016, 1, 1))).collect()[0]
    assert oi_jan.prev_valor == Decimal("72.000")
    assert oi_jan.rate == pytest.approx(25.0)


def test_rejected_workbook_adds_no_members(spark):
    mart = empty_mart(spark)
    manifest = spark.createDataFrame([manifest_row("SMP2015_A.ods", "SMP"), manifest_row("SCM2015_X.ods", "SCM")],
                                     MANIFEST_SCHEMA)
    bad = sheet("SCM2015_X.ods", data=[["NOVO", R, "ND", "1", "2", "3"]])
    rows = spark.createDataFrame(sheet("SMP2015_A.ods") + bad, SHEET_SCHEMA)
    result = {r.source: r.status for r in load_plan.load_workbooks(mart, manifest, rows).collect()}
    assert result == {"SMP2015_A.ods": "loaded", "SCM2015_X.ods": "rejected"}
    assert {r.nome_servico for r in mart.read("dim_servico").collect()} == {"SMP"}
    assert "NOVO" not in {r.nome_grupo for r in mart.read("dim_grupo").collect()}


def test_invariants_on_test_tables(spark, sf001):
    assert jobs.star_round_trip(spark, sf001).where(~F.col("equal")).count() == 0
    assert jobs.ordered_batch_loads(spark, sf001).where(~F.col("stable")).count() == 0
    modes = {(r["mode"], r.source): (r.once, r.twice) for r in jobs.fact_reload_modes(spark, sf001).collect()}
    assert all(once == twice for (mode, _), (once, twice) in modes.items() if mode == "replace")
    assert all(twice > once for (mode, _), (once, twice) in modes.items() if mode == "append")
    single = {tuple(r) for r in jobs.workbook_load_append(spark, sf001).select("source").collect()}
    assert single


def test_restart_equals_uninterrupted_run(spark, sf001):
    restarted = sorted(tuple(r) for r in jobs.load_restart_after_stop(spark, sf001).collect())
    mart, _ = jobs._new_mart(spark, sf001, "single")
    load_plan.load_workbooks(mart, jobs._t(spark, sf001, "workbook_manifest"),
                             jobs._t(spark, sf001, "sheet_rows"))
    single = sorted(tuple(r) for r in load_plan.fact_counts(mart).select("source", "fact_rows").collect())
    assert restarted == single


def test_streams_equal_batch(spark, sf001):
    stream = jobs.streaming_variation_report(spark, sf001)
    batch = jobs.variation_report_long(spark, sf001)
    assert stream.exceptAll(batch).count() == 0 and batch.exceptAll(stream).count() == 0
    stream = jobs.streaming_workbook_load(spark, sf001)
    batch = jobs.batch_gate(spark, sf001)
    assert stream.exceptAll(batch).count() == 0 and batch.exceptAll(stream).count() == 0


def test_mart_tables_registered_with_comments(spark):
    mart = empty_mart(spark)
    manifest, rows = base_inputs(spark)
    load_plan.load_workbooks(mart, manifest, rows, mode="replace")
    load_plan.register_mart(mart, "mart_test")
    assert spark.table("mart_test.fato_indicador").count() == 14
    assert spark.table("mart_test.dim_grupo").count() == 3
    load_plan.load_workbooks(mart, manifest, rows, mode="append")
    assert spark.table("mart_test.fato_indicador").count() == 28
    mart.compact()
    load_plan.register_mart(mart, "mart_test")
    assert spark.table("mart_test.fato_indicador").count() == 28
    described = {r.col_name: r.comment for r in spark.sql("DESCRIBE TABLE mart_test.dim_tempo").collect()}
    assert described["mes_ano"] == "First day of the month."


def test_compaction_keeps_facts_and_later_loads(spark):
    mart = empty_mart(spark)
    manifest, rows = base_inputs(spark)
    load_plan.load_workbooks(mart, manifest, rows, mode="append")
    load_plan.load_workbooks(mart, manifest, rows, mode="append")
    before = sorted(tuple(r) for r in mart.facts().collect())
    mart.compact()
    assert mart.facts().where(f"id_fato < {before[0][0]}").count() == 0
    assert sorted(tuple(r) for r in mart.facts().collect()) == before
    reopened = load_plan.Mart(spark, mart.path)
    assert reopened.facts().count() == 28
    load_plan.load_workbooks(reopened, manifest, rows, mode="replace")
    assert reopened.facts().count() == 14
    assert report(reopened) == FIRST_LOAD


def test_facts_survive_shuffled_dimension_joins(spark):
    """Every loaded row is stored once, with its own id, when no dimension is broadcast."""
    months = [f"2015-{m:02d}" for m in range(1, 13)]
    sheets, manifest = [], []
    for number in range(12):
        name = f"SMP20{number + 10}_A{number:07d}.ods"
        manifest.append(manifest_row(name, "SMP", 2015))
        sheets += sheet(name, ["GRUPO ECONÔMICO", "VARIÁVEL", *months],
                        [[f"GRUPO {g}", R, *[str(g + m) for m in range(12)]] for g in range(40)])
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    before = {k: spark.conf.get(k) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "-1")
        mart = empty_mart(spark)
        rows = spark.createDataFrame(sheets, SHEET_SCHEMA).repartition(7)
        outcome = load_plan.load_workbooks(mart, spark.createDataFrame(manifest, MANIFEST_SCHEMA), rows)
        loaded = outcome.agg(F.sum("loaded_rows")).first()[0]
        stored = mart.facts().agg(F.count("*"), F.count_distinct("id_fato")).first()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert tuple(stored) == (loaded, loaded) == (12 * 40 * 12,) * 2


def test_stopped_load_shows_each_workbook_once(spark, monkeypatch):
    mart = empty_mart(spark)
    manifest, rows = base_inputs(spark)
    load_plan.load_workbooks(mart, manifest, rows)
    append = load_plan.Mart.append_rows

    def stop(self, name, df):
        if name == load_plan.LOADS:
            raise load_plan.StopRequested(name)
        append(self, name, df)

    monkeypatch.setattr(load_plan.Mart, "append_rows", stop)
    with pytest.raises(load_plan.StopRequested):
        load_plan.load_workbooks(mart, manifest, rows)
    assert mart.facts().count() == 14
    monkeypatch.undo()
    load_plan.load_workbooks(mart, manifest, rows)
    assert mart.facts().count() == 14


def test_load_keeps_little_beside_the_mart(spark):
    def scratch_bytes():
        root = scratch_root(spark).removeprefix("file:")
        return sum(os.path.getsize(os.path.join(at, name)) for at, _, names in os.walk(root) for name in names)

    mart = empty_mart(spark)
    data = [[f"GRUPO {i % 7}", R, "80", "88", "66", "66"] for i in range(5000)]
    manifest, _ = base_inputs(spark)
    rows = spark.createDataFrame(sheet("SMP2015_A.ods", data=data), SHEET_SCHEMA)
    before = scratch_bytes()
    load_plan.load_workbooks(mart, manifest, rows)
    assert mart.facts().count() == 20_000
    assert scratch_bytes() - before < 10 * 20_000
