"""The variation report: each group's change rate against the mean of all groups.

For one indicator (matched by a case-insensitive pattern) the facts of each
operator group form one series ordered by month, then service, indicator,
value and fact id.  A row's rate is ``100 x (value - previous) / previous``,
0 for a series' first row or after a 0.  Per month the report gives the mean
of all rates (every row counts, zeros and rows tied in the month included),
rounded to two places, and each group's deviation: the rate of its last row in
the month minus the unrounded mean, rounded once.  Rounding is half away from
zero.

Plan shape: one scan of the facts with the indicator filter, broadcast joins to
the (size-checked) time and group dimensions, the two-level lag of
:mod:`indicator_mart.operators.series`, then two partial aggregates (per month
and per month and group) and a join of the per-month means back to the cells.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from indicator_mart.catalog import join_bounded
from indicator_mart.operators.series import RATE_TYPE, ordered_lag, pct_change_expr
from indicator_mart.session import materialise

# Indicator matched by the report, as a case-insensitive LIKE pattern.
FLAGSHIP_PATTERN = "%resolvidas em 5 dias úteis%"

REPORT_TYPE = "decimal(20,2)"

# Columns of :func:`month_cells`, for tables that keep them.
CELLS_SCHEMA = "mes_ano date, nome_grupo string, _sum decimal(38,15), _n bigint, _last_rate decimal(38,15)"

def _named_facts(facts: DataFrame, tempo: DataFrame, grupo: DataFrame,
                 servico: DataFrame | None = None) -> DataFrame:
    """Facts with ``mes_ano`` and ``nome_grupo`` (and ``nome_servico``); orphans dropped."""
    named = join_bounded(facts, tempo.select("id_tempo", "mes_ano"), "id_tempo", "inner")
    named = join_bounded(named, grupo.select("id_grupo", "nome_grupo"), "id_grupo", "inner")
    if servico is not None:
        named = join_bounded(named, servico.select("id_servico", "nome_servico"), "id_servico", "inner")
    return named


def indicator_series(facts: DataFrame, tempo: DataFrame, grupo: DataFrame,
                     pattern: str = FLAGSHIP_PATTERN) -> DataFrame:
    """Facts of the matched indicator with month and group name, duplicates kept."""
    matching = facts.where(F.col("indicador").ilike(pattern)).select(
        "id_fato", "id_tempo", "id_grupo", "id_servico", "indicador", "valor")
    return _named_facts(matching, tempo, grupo).select(
        "id_fato", "mes_ano", "nome_grupo", "id_servico", "indicador", "valor")


def with_rates(rows: DataFrame, series: Sequence[str], segment: Sequence[str],
               within: Sequence[str]) -> DataFrame:
    """Add ``prev_valor``, ``seq`` and the exact ``rate`` along each series."""
    lagged = ordered_lag(rows, series, segment, within, "valor")
    return lagged.withColumn("rate", pct_change_expr(F.col("valor"), F.col("prev_valor")))


# Series order of the pooled report: a group's rows across services.
POOLED_SERIES = ["nome_grupo"]
POOLED_SEGMENT = ["mes_ano", "id_servico", "indicador"]
POOLED_WITHIN = ["valor", "id_fato"]


def pct_change(series_rows: DataFrame) -> DataFrame:
    """Previous value, position and change rate of each flagship row."""
    rated = with_rates(series_rows, POOLED_SERIES, POOLED_SEGMENT, POOLED_WITHIN)
    return rated.select("id_fato", "nome_grupo", "mes_ano", "seq", "valor", "prev_valor",
                        F.col("rate").cast("double").alias("rate"))


def month_cells(rated: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """One row per (scope, month, group): rate sum and count, and the last rate.

    This is the only aggregate over the rated rows; month means are derived
    from it, so the rows are scanned and shuffled once.
    """
    keys = list(scope) + ["mes_ano", "nome_grupo"]
    return rated.groupBy(*keys).agg(
        F.sum("rate").alias("_sum"),
        F.count(F.lit(1)).alias("_n"),
        F.max_by("rate", "seq").alias("_last_rate"),
    )


def _month_means(cells: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Unrounded mean of all rates per (scope, month), from the cell sums."""
    keys = list(scope) + ["mes_ano"]
    totals = cells.groupBy(*keys).agg(F.sum("_sum").alias("_total"), F.sum("_n").alias("rows"))
    mean = (F.col("_total") / F.col("rows")).cast("decimal(38,18)")
    return totals.select(*keys, mean.alias("_mean"), "rows")


def _round2(col):
    return F.round(col, 2).cast(REPORT_TYPE)


def long_report(rated: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Per (scope, month, group): rounded mean rate and the group's deviation.

    The month mean is a window sum over the cells of the month (one row per
    group), not a join of the cells with their own aggregate, so the rated
    rows are computed once.
    """
    return cell_report(month_cells(rated, list(scope)), list(scope))


def cell_report(cells: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """The long report from its cells (see :func:`month_cells`)."""
    month = Window.partitionBy(*scope, "mes_ano")
    mean = (F.sum("_sum").over(month) / F.sum("_n").over(month)).cast("decimal(38,18)")
    return cells.withColumn("_mean", mean).select(
        *scope, "mes_ano", "nome_grupo",
        _round2(F.col("_mean")).alias("mean_rate"),
        _round2(F.col("_last_rate") - F.col("_mean")).alias("deviation"),
    )


def pooled_rates(facts: DataFrame, tempo: DataFrame, grupo: DataFrame,
                 pattern: str = FLAGSHIP_PATTERN) -> DataFrame:
    return with_rates(indicator_series(facts, tempo, grupo, pattern),
                      POOLED_SERIES, POOLED_SEGMENT, POOLED_WITHIN)


def monthly_mean(rated: DataFrame) -> DataFrame:
    """Rounded unweighted mean of all rates per month, with the row count."""
    means = _month_means(month_cells(rated, []), [])
    return means.select("mes_ano", _round2(F.col("_mean")).alias("taxa_variacao_media"), "rows")


def deviation_from_mean(rated: DataFrame) -> DataFrame:
    """Each group's deviation from the month's mean, sorted by month and group."""
    return (long_report(rated).select("mes_ano", "nome_grupo", "deviation")
            .orderBy("mes_ano", "nome_grupo"))


def pivot_categories(facts: DataFrame, grupo: DataFrame, pattern: str = FLAGSHIP_PATTERN) -> DataFrame:
    """Sorted distinct groups having the indicator; ``position`` counts from 1.

    The numbering window runs over distinct group names only (one row per
    report column), never over facts.
    """
    groups = (join_bounded(facts.where(F.col("indicador").ilike(pattern)).select("id_grupo"),
                           grupo.select("id_grupo", "nome_grupo"), "id_grupo", "inner")
              .select("nome_grupo").distinct())
    return groups.select("nome_grupo", F.row_number().over(Window.orderBy("nome_grupo"))
                         .cast("int").alias("position"))


def variation_report(facts: DataFrame, tempo: DataFrame, grupo: DataFrame,
                     pattern: str = FLAGSHIP_PATTERN,
                     groups: Sequence[str] | None = None) -> DataFrame:
    """The wide report: ``mes_ano``, ``taxa_variacao_media``, one column per group.

    Columns bind to groups by name: an explicit ``groups`` list, or the sorted
    groups that have the indicator.  A listed group without data is all null; a
    group not listed still counts in the mean.  Months are sorted ascending.
    """
    rated = pooled_rates(facts, tempo, grupo, pattern)
    long = long_report(rated)
    if groups is None:
        # The names become columns of the plan; the long report needs none of this.
        groups = [r.nome_grupo for r in pivot_categories(facts, grupo, pattern).orderBy("position").collect()]
    groups = list(groups)
    at = {name: position for position, name in enumerate(groups)}
    columns = long.sparkSession.createDataFrame(list(at.items()), "nome_grupo string, _at int")
    # One row per month: the mean and the deviations in the order of the columns.
    # Each column then takes its place in that array; looking groups up by name would
    # search all of them for every column.
    cells = join_bounded(long, columns, "nome_grupo", "left").groupBy("mes_ano").agg(
        F.max("mean_rate").alias("taxa_variacao_media"),
        F.sort_array(F.collect_list(F.when(F.col("_at").isNotNull(), F.struct("_at", "deviation")))).alias("_cells"))
    # Sorted before the columns are made, while rows are narrow.
    placed = cells.select("mes_ano", "taxa_variacao_media", F.expr(_PLACED).alias("_cells")).orderBy("mes_ano")
    # One SQL projection string per column, sent in a single call: building
    # hundreds of Column objects one by one costs more than running the query.
    lookups = [f"get(_cells, {at[name]}) AS {_sql_name(name)}" for name in groups]
    return placed.selectExpr("mes_ano", "taxa_variacao_media", *lookups)


# Every deviation at its position, with nulls for the groups between it and the one before.
_PLACED = f"""flatten(transform(_cells, (cell, i) -> concat(
    array_repeat(CAST(NULL AS {REPORT_TYPE}), cell._at - coalesce(get(_cells, i - 1)._at, -1) - 1), array(cell.deviation))))"""


def _sql_name(text: str) -> str:
    return "`" + text.replace("`", "``") + "`"


def variation_report_by_service(facts: DataFrame, tempo: DataFrame, grupo: DataFrame,
                                servico: DataFrame, pattern: str = FLAGSHIP_PATTERN) -> DataFrame:
    """Mean rate and deviations per service: series run within service and group."""
    matching = facts.where(F.col("indicador").ilike(pattern))
    named = _named_facts(matching, tempo, grupo, servico).select(
        "id_fato", "nome_servico", "mes_ano", "nome_grupo", "indicador", "valor")
    rated = with_rates(named, ["nome_servico", "nome_grupo"], ["mes_ano", "indicador"],
                       ["valor", "id_fato"])
    return long_report(rated, ["nome_servico"])


def variation_report_all_indicators(facts: DataFrame, tempo: DataFrame, grupo: DataFrame) -> DataFrame:
    """The variation analysis for every distinct indicator text at once, long form."""
    named = _named_facts(facts, tempo, grupo).select(
        "id_fato", "indicador", "mes_ano", "nome_grupo", "id_servico", "valor")
    rated = with_rates(named, ["indicador", "nome_grupo"], ["mes_ano", "id_servico"],
                       ["valor", "id_fato"])
    return long_report(rated, ["indicador"])


def mean_first_rates(facts: DataFrame, tempo: DataFrame, grupo: DataFrame,
                     pattern: str = FLAGSHIP_PATTERN) -> DataFrame:
    """Rates of each group's monthly average value (one row per group and month).

    The values of a group in a month (several services or indicator spellings)
    are averaged first; the change is then taken month over month.  A group's
    series has at most one row per calendar month, so one window per group is
    bounded by the number of months, not by the facts.
    """
    series = indicator_series(facts, tempo, grupo, pattern)
    monthly = series.groupBy("nome_grupo", "mes_ano").agg(F.avg("valor").alias("valor"))
    by_month = Window.partitionBy("nome_grupo").orderBy("mes_ano")
    prev = F.lag("valor").over(by_month)
    scaled = ((F.col("valor") - prev) * F.lit(100)).cast("decimal(28,7)")
    rate = F.when(prev.isNull() | (prev == 0), F.lit(0).cast(RATE_TYPE)).otherwise(
        (scaled / prev).cast(RATE_TYPE))
    return monthly.select("nome_grupo", "mes_ano", rate.alias("rate"),
                          F.row_number().over(by_month).cast("bigint").alias("seq"))


def variation_report_mean_first(facts: DataFrame, tempo: DataFrame, grupo: DataFrame,
                                pattern: str = FLAGSHIP_PATTERN) -> DataFrame:
    """Long report over :func:`mean_first_rates`: month, group, rounded mean, deviation."""
    return (long_report(mean_first_rates(facts, tempo, grupo, pattern))
            .select("mes_ano", "nome_grupo", F.col("mean_rate").alias("taxa_variacao_media"), "deviation")
            .orderBy("mes_ano", "nome_grupo"))


def report_with_means(rated: DataFrame) -> DataFrame:
    """Long report of the flagship: month, group, rounded mean and deviation."""
    return (long_report(rated)
            .select("mes_ano", "nome_grupo", F.col("mean_rate").alias("taxa_variacao_media"), "deviation")
            .orderBy("mes_ano", "nome_grupo"))


def report_changes(old_facts: DataFrame, new_facts: DataFrame, sources: DataFrame, tempo: DataFrame, grupo: DataFrame,
                   pattern: str = FLAGSHIP_PATTERN) -> DataFrame:
    """What replacing the facts of some workbooks changes in the report, by month and group.

    ``sources`` lists these workbooks.  Only groups with facts in them, before or
    after, get new rates; all other groups keep their cells, and month means follow
    from the cells.  One row per month and group that only one report has or whose
    rounded figures differ; where a report lacks the pair, its figures are null.
    """
    def groups(facts):
        return indicator_series(facts.join(sources, "source", "left_semi"), tempo, grupo, pattern).select("nome_grupo")

    touched = materialise(groups(old_facts).union(groups(new_facts)).distinct())
    before = materialise(month_cells(pooled_rates(old_facts, tempo, grupo, pattern), []))
    ids = grupo.join(touched, "nome_grupo", "left_semi")
    again = month_cells(pooled_rates(new_facts, tempo, ids, pattern), [])
    after = before.join(touched, "nome_grupo", "left_anti").unionByName(again)

    old, new = (cell_report(cells, []).select("mes_ano", "nome_grupo", F.col("mean_rate").alias(f"{name}_mean"), F.col("deviation").alias(f"{name}_deviation"))
                for name, cells in (("old", before), ("new", after)))
    differs = ~(F.col("old_mean").eqNullSafe(F.col("new_mean")) & F.col("old_deviation").eqNullSafe(F.col("new_deviation")))
    return (old.join(new, ["mes_ano", "nome_grupo"], "full_outer").where(differs)
            .select("mes_ano", "nome_grupo", "old_mean", "new_mean", "old_deviation", "new_deviation"))


__all__ = ["report_changes", "FLAGSHIP_PATTERN", "RATE_TYPE", "indicator_series", "pct_change", "monthly_mean",
           "deviation_from_mean", "pivot_categories", "variation_report",
           "variation_report_by_service", "variation_report_all_indicators", "report_with_means",
           "pooled_rates", "long_report", "with_rates"]
