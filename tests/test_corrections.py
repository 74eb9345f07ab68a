"""Merged groups, undone revisions and the review of new values, on made-up facts and workbooks."""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from indicator_mart.plans import load as load_plan
from indicator_mart.plans import repair

from workbooks import MANIFEST_SCHEMA, R, SHEET_SCHEMA, manifest_row, sheet

GROUPS = [(1, "VOXA"), (2, "Voxa"), (3, " voxa\u00a0"), (4, "OI"), (5, "Água"), (6, "AGUA"), (7, "Sul"), (8, "SUL")]
FACTS = [(1, 1, 1, 1, R, 5, "A.ods"), (2, 1, 2, 1, R, 6, "A.ods"), (3, 1, 2, 1, R, 6, "B.ods"), (4, 1, 3, 1, R, 7, "C.ods"),
         (5, 1, 4, 1, R, 8, "D.ods"), (6, 1, 5, 1, R, 9, "D.ods"), (7, 1, 99, 1, R, 9, "D.ods")]


@pytest.fixture
def mart(spark):
    path = tempfile.mkdtemp(prefix="mart-test-")
    schema = load_plan.SCHEMAS
    facts = [(*f[:5], Decimal(f[5]), f[6]) for f in FACTS]
    spark.createDataFrame(facts, schema["fato_indicador"]).write.parquet(f"{path}/base")
    return load_plan.Mart.create(
        spark, f"{path}/mart", spark.createDataFrame([(1, "SMP")], schema["dim_servico"]), spark.createDataFrame(GROUPS, schema["dim_grupo"]),
        spark.createDataFrame([(1, 2015, 1, dt.date(2015, 1, 1))], schema["dim_tempo"]), base_facts=f"{path}/base")


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def load(mart, source, group):
    data = [[group, R, "1", "2", "3", "4"]]
    return load_plan.load_workbooks(mart, mart.spark.createDataFrame([manifest_row(source, "SMP")], MANIFEST_SCHEMA),
                                    mart.spark.createDataFrame(sheet(source, data=data), SHEET_SCHEMA))


def test_spellings_become_one_group(spark, mart):
    before = rows(mart.facts())
    database = "merged_groups_test"
    load_plan.register_mart(mart, database)
    assert rows(repair.merge_group_spellings(mart)) == [("SUL", 2, 0, 0), ("Voxa", 3, 4, 2)]
    assert rows(mart.facts()) == [(i, s, 2 if g in (1, 3) else g, *rest) for i, s, g, *rest in before]
    left = [(2, "Voxa"), (4, "OI"), (5, "Água"), (6, "AGUA"), (8, "SUL")]
    assert rows(mart.dims()[1]) == rows(spark.table(f"{database}.dim_grupo")) == left
    assert repair.merge_group_spellings(mart).count() == 0 and rows(mart.dims()[1]) == left
    spark.sql(f"DROP DATABASE {database} CASCADE")


def test_merged_ids_are_never_given_again(spark, mart):
    groups = spark.createDataFrame([(20, "oi")], load_plan.SCHEMAS["dim_grupo"])
    mart.append_dimension("dim_grupo", groups)
    repair.merge_group_spellings(mart)
    load(mart, "E.ods", "oi")
    assert (21, "oi") in rows(mart.dims()[1]) and mart.facts().where("id_grupo = 21").count() == 4
    assert rows(repair.merge_group_spellings(mart)) == [("oi", 2, 5, 1)]


def test_stopped_merge_changes_nothing(mart, monkeypatch):
    before = rows(mart.facts()), rows(mart.dims()[1])

    def stop(*args, **kwargs):
        raise load_plan.StopRequested

    with monkeypatch.context() as patch, pytest.raises(load_plan.StopRequested):
        patch.setattr(load_plan.Mart, "_log", stop)
        repair.merge_group_spellings(mart)
    assert (rows(mart.facts()), rows(mart.dims()[1])) == before
    assert repair.merge_group_spellings(mart).count() == 2


def test_undo_restores_revised_workbooks_only(spark, mart):
    assert repair.undo_revisions(mart).count() == 0
    before = rows(mart.facts())
    manifest = spark.createDataFrame([manifest_row(s, "SMP") for s in ("A.ods", "N.ods")], MANIFEST_SCHEMA)
    sheets = spark.createDataFrame(sheet("A.ods") + sheet("N.ods"), SHEET_SCHEMA)
    load_plan.load_workbooks(mart, manifest, sheets)
    assert mart.facts().where("source = 'A.ods'").count() == 14
    assert rows(repair.undo_revisions(mart)) == [("A.ods",)]
    assert rows(mart.facts().where("source <> 'N.ods'")) == before and mart.facts().where("source = 'N.ods'").count() == 14
    assert repair.undo_revisions(mart).count() == 0
    load_plan.load_workbooks(mart, manifest, sheets)
    assert mart.facts().where("source = 'A.ods'").count() == 14
    assert rows(repair.undo_revisions(mart)) == [("A.ods",), ("N.ods",)]
    assert mart.facts().where("source = 'N.ods'").count() == 14
    repair.merge_group_spellings(mart)
    with pytest.raises(ValueError):
        repair.undo_revisions(mart)
