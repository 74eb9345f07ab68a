"""Physical-plan checks of the report: JVM-only, partitioned windows, pruned scans."""

import contextlib
import io
import re

from indicator_mart import catalog, jobs
from indicator_mart.catalog import read_table
from indicator_mart.operators import quality
from indicator_mart.plans import variation
from indicator_mart.session import materialise


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def _report_plan(spark, folder):
    facts, tempo, grupo = (read_table(spark, folder, n) for n in ("fato_indicador", "dim_tempo", "dim_grupo"))
    return _plan(variation.report_with_means(variation.pooled_rates(facts, tempo, grupo)))


def test_report_runs_without_python(spark, sf001):
    plan = _report_plan(spark, sf001)
    assert "Python" not in plan and "ArrowEval" not in plan


def test_every_window_is_partitioned(spark, sf001):
    plan = _report_plan(spark, sf001)
    windows = re.findall(r"\(\d+\) Window\n.*?\nArguments: (.*?)\n", plan, flags=re.S)
    assert len(windows) == 3
    for arguments in windows:
        # Window arguments end with ", [partition keys]" or ", [partition keys], [order]".
        assert not re.search(r"\], \[\](, \[.*\])?$", arguments), arguments


def test_fact_scan_reads_only_needed_columns(spark, sf001):
    plan = _report_plan(spark, sf001)
    schemas = re.findall(r"ReadSchema: (struct<.*?>)\n", plan)
    fact_schemas = [s for s in schemas if "indicador" in s]
    assert fact_schemas
    for schema in fact_schemas:
        assert "source" not in schema


def _thousand_facts(spark):
    return materialise(spark.range(1000).selectExpr("id id_fato", "1L id_servico", "1L id_grupo", "1L id_tempo", "'X' indicador", "CAST(id % 999 AS decimal(20,3)) valor", "'a.ods' source"))


def test_tasks_that_group_facts_follow_their_number(spark, monkeypatch):
    monkeypatch.setattr(catalog, "TASK_ROWS", 100)
    repeated = quality.duplicate_fact_loads(_thousand_facts(spark))
    assert repeated.rdd.getNumPartitions() == 11
    assert [(r.copies, r.first_id, r.last_id) for r in repeated.collect()] == [(2, 0, 999)]


def test_loaded_facts_are_compared_after_one_shuffle(spark, sf001, monkeypatch):
    monkeypatch.setattr(catalog, "TASK_ROWS", 1000)
    compared = jobs.star_round_trip(spark, sf001)
    plan = _plan(compared)
    assert "REPARTITION_BY_NUM" in plan and "FullOuter" not in plan
    rows = compared.collect()
    assert rows and all(r.equal and r.prepared == r.stored > 0 for r in rows)


def test_cells_are_counted_after_the_shuffle(spark, sf001, monkeypatch):
    monkeypatch.setattr(catalog, "TASK_ROWS", 1000)
    counts = jobs.workbook_load_append(spark, sf001)
    assert "REPARTITION_BY_NUM" in _plan(counts)
    assert all(r.fact_rows >= r.distinct_cells > 0 for r in counts.collect())
