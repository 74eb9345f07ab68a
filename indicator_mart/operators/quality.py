"""Validation of prepared rows and integrity checks of the mart.

Parquet tables enforce no NOT NULL, length, key or foreign-key constraint, so
each rule is a query returning the rows that break it.  Rules of the mart
columns: group name present and at most 100 code points, indicator present and
at most 200, value a valid ``decimal(20,3)`` measure, service name at most 50.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indicator_mart.catalog import join_bounded, spread
from indicator_mart.functions.measures import parse_measure
from indicator_mart.functions.periods import parse_month_label
from indicator_mart.functions.text import GROUP_LABEL, INDICATOR_LABEL, trim_unicode
from indicator_mart.operators.reshape import DATA_SHEET, HEADER_ROW

MAX_GROUP = 100
MAX_INDICATOR = 200
MAX_SERVICE = 50


def violation_reasons(group: Column, indicator: Column, value: Column,
                      service: Column | None = None) -> Column:
    """Array of reason codes a prepared row breaks (empty when clean)."""
    reasons = [
        F.when(group.isNull(), F.lit("group_null")),
        F.when(F.length(group) > MAX_GROUP, F.lit("group_too_long")),
        F.when(indicator.isNull(), F.lit("indicator_null")),
        F.when(F.length(indicator) > MAX_INDICATOR, F.lit("indicator_too_long")),
        F.when(value.isNull(), F.lit("value_invalid")),
    ]
    if service is not None:
        reasons.append(F.when(F.length(service) > MAX_SERVICE, F.lit("service_too_long")))
    return F.array_compact(F.array(*reasons))


def is_violating(group: Column, indicator: Column, value: Column) -> Column:
    """True when a row may not be loaded (the service rule is not a row fault)."""
    return (group.isNull() | (F.length(group) > MAX_GROUP) | indicator.isNull()
            | (F.length(indicator) > MAX_INDICATOR) | value.isNull())


def column_violations(prepared: DataFrame) -> DataFrame:
    """One row per (prepared row, broken rule) with the value text."""
    reasons = violation_reasons(F.col("nome_grupo"), F.col("indicador"), F.col("valor"), F.col("servico"))
    return (prepared.select("source", "row_idx", "col_idx", "valor_texto", F.explode(reasons).alias("reason"))
            .select("source", "row_idx", "col_idx", "reason", "valor_texto"))


def workbook_counts(long_rows: DataFrame) -> DataFrame:
    """Per workbook, in one pass over its long rows: ``long_rows``,
    ``prepared_rows`` (month labels), ``violations`` (prepared rows that may
    not be loaded) and ``bad_values`` (prepared rows whose value is a fault)."""
    kept = F.col("mes_ano").isNotNull()
    value = parse_measure(F.col("valor"))
    violating = kept & is_violating(F.col("grupo"), F.col("variavel"), value)
    return long_rows.groupBy("source").agg(
        F.count(F.lit(1)).alias("long_rows"),
        F.count(F.when(kept, F.lit(1))).alias("prepared_rows"),
        F.count(F.when(violating, F.lit(1))).alias("violations"),
        F.count(F.when(kept & value.isNull(), F.lit(1))).alias("bad_values"),
    )


def batch_gate(manifest: DataFrame, sheet_sources: DataFrame, layout: DataFrame,
               counts: DataFrame) -> DataFrame:
    """All-or-nothing decision per distinct manifest workbook.

    ``missing``: no sheet rows; ``rejected``: an id label absent from the header
    or any violating row; ``empty``: nothing with a month label; else
    ``loaded``.  Every input is one row per workbook.
    """
    sources = manifest.select("source").distinct()
    present = sheet_sources.select("source").distinct().withColumn("_present", F.lit(True))
    labelled = layout.select("source").withColumn("_labelled", F.lit(True))
    joined = (sources.join(present, "source", "left").join(labelled, "source", "left")
              .join(counts, "source", "left"))
    long_rows = F.coalesce(F.col("long_rows"), F.lit(0)).cast("bigint")
    prepared = F.coalesce(F.col("prepared_rows"), F.lit(0)).cast("bigint")
    violations = F.coalesce(F.col("violations"), F.lit(0)).cast("bigint")
    status = (F.when(F.col("_present").isNull(), F.lit("missing"))
              .when(F.col("_labelled").isNull() | (violations > 0), F.lit("rejected"))
              .when(prepared == 0, F.lit("empty"))
              .otherwise(F.lit("loaded")))
    return joined.select(
        "source", status.alias("status"), long_rows.alias("long_rows"),
        F.when(status == "loaded", prepared).otherwise(F.lit(0).cast("bigint")).alias("loaded_rows"),
        violations.alias("violations"))


def empty_batches(manifest: DataFrame, layout: DataFrame, counts: DataFrame) -> DataFrame:
    """Labelled manifest workbooks that give nothing to load, with the reason."""
    sources = manifest.select("source").distinct()
    labelled = sources.join(layout.select("source"), "source", "inner")
    joined = labelled.join(counts, "source", "left")
    long_rows = F.coalesce(F.col("long_rows"), F.lit(0)).cast("bigint")
    kept = F.coalesce(F.col("prepared_rows"), F.lit(0)).cast("bigint")
    return (joined.select("source", long_rows.alias("long_rows"), kept.alias("kept_rows"))
            .where(F.col("kept_rows") == 0)
            .withColumn("reason", F.when(F.col("long_rows") == 0, F.lit("no_values"))
                        .otherwise(F.lit("no_months"))))


def header_anomalies(sheet_rows: DataFrame, cells: DataFrame) -> DataFrame:
    """Per workbook: padded, unnamed, non-month and repeated header labels and
    whether the id labels are present.  ``cells`` are the header cells with
    roles and parsed months; a header row without cells is there, but empty."""
    per_source = cells.groupBy("source").agg(
        F.count(F.when(F.col("raw").isNotNull() & (F.col("raw") != trim_unicode(F.col("raw"))),
                       F.lit(1))).cast("int").alias("padded"),
        F.count(F.when(F.col("raw").isNull(), F.lit(1))).cast("int").alias("unnamed"),
        F.count(F.when((F.col("role") == "period") & parse_month_label(F.col("label")).isNull(),
                       F.lit(1))).cast("int").alias("non_month"),
        F.count(F.when(F.col("role") == "duplicate", F.lit(1))).cast("int").alias("repeated"),
        F.max(F.col("label") == GROUP_LABEL).alias("has_group"),
        F.max(F.col("label") == INDICATOR_LABEL).alias("has_indicator"),
    )
    is_header = (F.col("sheet") == DATA_SHEET) & (F.col("sheet_row") == HEADER_ROW)
    sources = sheet_rows.groupBy("source").agg(F.bool_or(is_header).alias("_has_header"))
    joined = sources.join(per_source, "source", "left")
    zero = F.lit(0).cast("int")
    return joined.select(
        "source",
        (~F.col("_has_header")).alias("missing_header"),
        F.coalesce("padded", zero).alias("padded"),
        F.coalesce("unnamed", zero).alias("unnamed"),
        F.coalesce("non_month", zero).alias("non_month"),
        F.coalesce("repeated", zero).alias("repeated"),
        F.coalesce("has_group", F.lit(False)).alias("has_group"),
        F.coalesce("has_indicator", F.lit(False)).alias("has_indicator"),
    )


def _duplicated_values(df: DataFrame, table: str, key: str, as_text: Column | None = None) -> DataFrame:
    text = as_text if as_text is not None else F.col(key).cast("string")
    return (df.where(F.col(key).isNotNull())
            .groupBy(key).agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1)
            .select(F.lit(table).alias("table_name"), F.lit(key).alias("key_column"),
                    text.alias("key_value"), "occurrences"))


def duplicate_keys(servico: DataFrame, grupo: DataFrame, tempo: DataFrame, facts: DataFrame) -> DataFrame:
    """Key values that occur on two or more rows of a dimension or the fact table."""
    checks = [
        _duplicated_values(servico, "dim_servico", "id_servico"),
        _duplicated_values(servico, "dim_servico", "nome_servico"),
        _duplicated_values(grupo, "dim_grupo", "id_grupo"),
        _duplicated_values(grupo, "dim_grupo", "nome_grupo"),
        _duplicated_values(tempo, "dim_tempo", "id_tempo"),
        _duplicated_values(tempo, "dim_tempo", "mes_ano", F.date_format("mes_ano", "yyyy-MM-dd")),
        _duplicated_values(facts, "fato_indicador", "id_fato"),
    ]
    return reduce(DataFrame.unionByName, checks)


_FACT_KEYS = ["id_servico", "id_grupo", "id_tempo"]


def _facts_with_member_flags(facts: DataFrame, servico: DataFrame, grupo: DataFrame,
                             tempo: DataFrame, columns: list[str]) -> DataFrame:
    """Facts with ``has_<key>`` flags, from one scan and three size-checked joins
    against the distinct ids of each dimension."""
    dims = {"id_servico": servico, "id_grupo": grupo, "id_tempo": tempo}
    out = facts.select(*columns)
    for key in _FACT_KEYS:
        members = dims[key].select(key).distinct().withColumn("has_" + key, F.lit(True))
        out = join_bounded(out, members, key, "left")
    return out


def orphan_facts(facts: DataFrame, servico: DataFrame, grupo: DataFrame, tempo: DataFrame) -> DataFrame:
    """One row per (fact, key) whose key is null or has no dimension member."""
    flagged = _facts_with_member_flags(facts, servico, grupo, tempo,
                                       ["id_fato", "source"] + _FACT_KEYS)
    missing = F.array_compact(F.array(*[
        F.when(F.col("has_" + key).isNull(),
               F.struct(F.lit(key).alias("missing"), F.col(key).cast("bigint").alias("missing_value")))
        for key in _FACT_KEYS]))
    return (flagged.select("id_fato", "source", F.explode(missing).alias("m"))
            .select("id_fato", "m.missing", "m.missing_value", "source"))


def _rows_with_duplicated_key(df: DataFrame, key: str) -> DataFrame:
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") > 1).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("violations"))


def _stack(counts: DataFrame, names: list[str]) -> DataFrame:
    """Turn one row of named counts into rows of (check_name, violations)."""
    pairs = ", ".join(f"'{n}', `{n}`" for n in names)
    return counts.selectExpr(f"stack({len(names)}, {pairs}) as (check_name, violations)")


def mart_integrity_audit(servico: DataFrame, grupo: DataFrame, tempo: DataFrame,
                         facts: DataFrame) -> DataFrame:
    """Every integrity check of the mart as one row of counts (0 when clean).

    The fact table is read twice: once for the id uniqueness check (a shuffle
    on ``id_fato``) and once for all per-row checks together.
    """
    def named(check: str, counted: DataFrame) -> DataFrame:
        return counted.select(F.lit(check).alias("check_name"),
                              F.col("violations").cast("bigint").alias("violations"))

    def count_where(cond: Column, name: str) -> Column:
        return F.count(F.when(cond, F.lit(1))).cast("bigint").alias(name)

    checks = [
        named("dup_id_servico", _rows_with_duplicated_key(servico, "id_servico")),
        named("dup_nome_servico", _rows_with_duplicated_key(servico, "nome_servico")),
        named("dup_id_grupo", _rows_with_duplicated_key(grupo, "id_grupo")),
        named("dup_nome_grupo", _rows_with_duplicated_key(grupo, "nome_grupo")),
        named("dup_id_tempo", _rows_with_duplicated_key(tempo, "id_tempo")),
        named("dup_mes_ano", _rows_with_duplicated_key(tempo, "mes_ano")),
        named("dup_id_fato", _rows_with_duplicated_key(facts, "id_fato")),
    ]
    flagged = _facts_with_member_flags(facts, servico, grupo, tempo, _FACT_KEYS + ["indicador"])
    fact_counts = flagged.agg(
        count_where(F.col("has_id_servico").isNull(), "orphan_servico"),
        count_where(F.col("has_id_grupo").isNull(), "orphan_grupo"),
        count_where(F.col("has_id_tempo").isNull(), "orphan_tempo"),
        count_where(F.length("indicador") > MAX_INDICATOR, "long_indicador"),
    )
    checks.append(_stack(fact_counts, ["orphan_servico", "orphan_grupo", "orphan_tempo", "long_indicador"]))
    checks.append(_stack(grupo.agg(count_where(F.length("nome_grupo") > MAX_GROUP, "long_nome_grupo")),
                         ["long_nome_grupo"]))
    not_first = ((F.dayofmonth("mes_ano") != 1) | (F.year("mes_ano") != F.col("ano"))
                 | (F.month("mes_ano") != F.col("mes")))
    checks.append(_stack(tempo.agg(count_where(not_first, "tempo_not_first_day")), ["tempo_not_first_day"]))
    return reduce(DataFrame.unionByName, checks)


def duplicate_fact_loads(facts: DataFrame) -> DataFrame:
    """Fact contents stored more than once, as a second append-mode load leaves them.

    Nearly all contents are stored once, so counting them before the shuffle would hold
    every fact of a file in memory and save nothing.
    """
    content = ["source", "id_servico", "id_grupo", "id_tempo", "indicador", "valor"]
    return (spread(facts, *content).groupBy(*content).agg(
                F.count(F.lit(1)).alias("copies"),
                F.min("id_fato").alias("first_id"),
                F.max("id_fato").alias("last_id"))
            .where(F.col("copies") > 1))
