"""Runnable jobs: each reads the tables it needs from one folder and returns a DataFrame.

Every function takes ``(spark, folder)`` where ``folder`` holds the input tables
as ``<table>.parquet``.  Jobs that write (the mart loads, snapshots, fetches)
write below a fresh folder inside the cluster's checkpoint folder, never into
``folder``.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indicator_mart.catalog import read_table, spread, stream_path, table_path
from indicator_mart.functions.measures import parse_measure
from indicator_mart.functions.periods import parse_month_label
from indicator_mart.functions.text import canonical_name, fold_name
from indicator_mart.operators import quality, reshape, star, stats
from indicator_mart.plans import load as load_plan
from indicator_mart.plans import delivery, repair, snapshots, variation
from indicator_mart.session import materialise, new_scratch_dir
from indicator_mart.sources import fetch as fetch_source
from indicator_mart.sources import manifest as manifest_source
from indicator_mart.sources import workbook, workbook_writer
from indicator_mart.streaming import report as report_stream
from indicator_mart.streaming import workbook_load as load_stream


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def _mart_tables(spark, folder):
    return [_t(spark, folder, n) for n in ("fato_indicador", "dim_tempo", "dim_grupo")]


# ---------------------------------------------------------------- report


def indicator_series(spark, folder):
    """Flagship indicator facts with month and group name."""
    facts, tempo, grupo = _mart_tables(spark, folder)
    return variation.indicator_series(facts, tempo, grupo)


def pct_change(spark, folder):
    """Each flagship row's change from the previous row of its group."""
    facts, tempo, grupo = _mart_tables(spark, folder)
    return variation.pct_change(variation.indicator_series(facts, tempo, grupo))


def monthly_mean(spark, folder):
    """Rounded mean change rate of all groups per month."""
    facts, tempo, grupo = _mart_tables(spark, folder)
    return variation.monthly_mean(variation.pooled_rates(facts, tempo, grupo))


def deviation_from_mean(spark, folder):
    """Each group's deviation from the month's mean rate, long form."""
    facts, tempo, grupo = _mart_tables(spark, folder)
    return variation.deviation_from_mean(variation.pooled_rates(facts, tempo, grupo))


def pivot_categories(spark, folder):
    """Sorted groups that become report columns."""
    return variation.pivot_categories(_t(spark, folder, "fato_indicador"), _t(spark, folder, "dim_grupo"))


def variation_report(spark, folder):
    """The wide report: month, mean rate, one deviation column per group."""
    facts, tempo, grupo = _mart_tables(spark, folder)
    return variation.variation_report(facts, tempo, grupo)


def variation_report_long(spark, folder):
    """The report in long form: month, group, rounded mean and deviation."""
    facts, tempo, grupo = _mart_tables(spark, folder)
    return variation.report_with_means(variation.pooled_rates(facts, tempo, grupo))


def variation_report_mean_first(spark, folder):
    """The long report with values averaged per group and month before the change."""
    facts, tempo, grupo = _mart_tables(spark, folder)
    return variation.variation_report_mean_first(facts, tempo, grupo)


def published_view(spark, folder):
    """The long report published as a view and read back through the catalog."""
    facts, tempo, grupo = _mart_tables(spark, folder)
    load_plan.publish_report_frames(facts, tempo, grupo)
    return spark.table(load_plan.REPORT_VIEW)


def variation_report_by_service(spark, folder):
    """Mean rate and deviations per service, series taken within service and group."""
    facts, tempo, grupo = _mart_tables(spark, folder)
    return variation.variation_report_by_service(facts, tempo, grupo, _t(spark, folder, "dim_servico"))


def variation_report_all_indicators(spark, folder):
    """The variation analysis of every indicator at once."""
    facts, tempo, grupo = _mart_tables(spark, folder)
    return variation.variation_report_all_indicators(facts, tempo, grupo)


def tied_series_cells(spark, folder):
    """Flagship (group, month) cells holding more than one fact."""
    return stats.tied_series_cells(indicator_series(spark, folder))


def approx_rate_quantiles(spark, folder):
    """Approximate quartiles of the flagship change rates per month."""
    facts, tempo, grupo = _mart_tables(spark, folder)
    return stats.rate_quantiles(variation.pooled_rates(facts, tempo, grupo))


# ---------------------------------------------------------------- mart summaries


def approx_monthly_quantiles(spark, folder):
    """Approximate quartiles of each indicator's values per month."""
    named = stats.named(_t(spark, folder, "fato_indicador"), tempo=_t(spark, folder, "dim_tempo"))
    return stats.monthly_quantiles(named)


def approx_distinct_groups(spark, folder):
    """Approximate distinct reporting groups per service and month."""
    named = stats.named(_t(spark, folder, "fato_indicador"), tempo=_t(spark, folder, "dim_tempo"),
                        servico=_t(spark, folder, "dim_servico"))
    return stats.distinct_groups(named).select("nome_servico", "mes_ano", "groups", "facts")


def group_coverage(spark, folder):
    """How completely each group reports each indicator."""
    named = stats.named(_t(spark, folder, "fato_indicador"), tempo=_t(spark, folder, "dim_tempo"),
                        grupo=_t(spark, folder, "dim_grupo"))
    return stats.group_coverage(named)


def service_month_summary(spark, folder):
    """Facts, groups, mean and largest value per service, indicator and month."""
    named = stats.named(_t(spark, folder, "fato_indicador"), tempo=_t(spark, folder, "dim_tempo"),
                        servico=_t(spark, folder, "dim_servico"))
    return stats.service_month_summary(named)


def year_over_year_change(spark, folder):
    """Change of each group's monthly mean value against the same month a year earlier."""
    named = stats.named(_t(spark, folder, "fato_indicador"), tempo=_t(spark, folder, "dim_tempo"),
                        grupo=_t(spark, folder, "dim_grupo"), servico=_t(spark, folder, "dim_servico"))
    return stats.year_over_year(named)


def below_average_runs(spark, folder):
    """How long each group stayed below its service's average in the flagship indicator."""
    facts = _t(spark, folder, "fato_indicador").where(F.col("indicador").ilike(variation.FLAGSHIP_PATTERN))
    return stats.below_average_runs(stats.named(facts, *(_t(spark, folder, n) for n in ("dim_tempo", "dim_grupo", "dim_servico"))))


def mart_denormalize(spark, folder):
    """Every fact with its service, group and month names."""
    return star.denormalize(_t(spark, folder, "fato_indicador"), _t(spark, folder, "dim_servico"),
                            _t(spark, folder, "dim_grupo"), _t(spark, folder, "dim_tempo"))


def group_name_collisions(spark, folder):
    """Group names that collide once trimmed and upper-cased."""
    grupo = _t(spark, folder, "dim_grupo").withColumn("folded", fold_name(F.col("nome_grupo")))
    shared = grupo.groupBy("folded").agg(F.count(F.lit(1)).alias("members")).where(F.col("members") > 1)
    return grupo.join(shared, "folded", "inner").select("id_grupo", "nome_grupo", "folded", "members")


# ---------------------------------------------------------------- integrity


def duplicate_keys(spark, folder):
    """Key values stored more than once in the mart."""
    return quality.duplicate_keys(_t(spark, folder, "dim_servico"), _t(spark, folder, "dim_grupo"),
                                  _t(spark, folder, "dim_tempo"), _t(spark, folder, "fato_indicador"))


def orphan_facts(spark, folder):
    """Facts whose key has no dimension member."""
    return quality.orphan_facts(_t(spark, folder, "fato_indicador"), _t(spark, folder, "dim_servico"),
                                _t(spark, folder, "dim_grupo"), _t(spark, folder, "dim_tempo"))


def mart_integrity_audit(spark, folder):
    """All integrity checks of the mart as counts."""
    return quality.mart_integrity_audit(_t(spark, folder, "dim_servico"), _t(spark, folder, "dim_grupo"),
                                        _t(spark, folder, "dim_tempo"), _t(spark, folder, "fato_indicador"))


def duplicate_fact_loads(spark, folder):
    """Fact contents stored more than once."""
    return quality.duplicate_fact_loads(_t(spark, folder, "fato_indicador"))


# ---------------------------------------------------------------- sources


def source_manifest(spark, folder):
    """Services by years expanded into workbook names and URLs."""
    return manifest_source.source_manifest(_t(spark, folder, "workbook_manifest"))


def fetch_plan(spark, folder):
    """Per manifest workbook: already in the raw folder, or to fetch."""
    return manifest_source.fetch_plan(_t(spark, folder, "workbook_manifest"), _t(spark, folder, "raw_listing"))


def incremental_fetch(spark, folder):
    """Fetch the workbooks missing from the raw folder; report each entry's outcome."""
    plan = manifest_source.fetch_plan(_t(spark, folder, "workbook_manifest"), _t(spark, folder, "raw_listing"))
    raw_dir = new_scratch_dir(spark, "raw")
    return fetch_source.fetch_missing(plan, raw_dir)


def stray_raw_files(spark, folder):
    """Raw files that are no usable manifest workbook."""
    return manifest_source.stray_raw_files(_t(spark, folder, "raw_listing"), _t(spark, folder, "workbook_manifest"))


def source_from_path(spark, folder):
    """Workbook name, service and year of each raw path."""
    return manifest_source.source_from_path(_t(spark, folder, "raw_listing"))


def late_revisions(spark, folder):
    """Manifest workbooks replacing facts already loaded, with their lateness."""
    return manifest_source.late_revisions(_t(spark, folder, "workbook_manifest"), _t(spark, folder, "fato_indicador"))


def raw_file_check(spark, folder):
    """Whether each delivered workbook file is intact, and what its sheets hold."""
    return workbook.check_workbooks(_t(spark, folder, "workbook_files"))


def value_scale_check(spark, folder):
    """Median values of new workbooks beside those of the mart, to reveal other units."""
    return stats.value_scale_check(_prepared(spark, folder), _t(spark, folder, "fato_indicador"))


def unusual_new_values(spark, folder):
    """Values of new workbooks that break with the same group's history in the mart."""
    named = stats.named(_t(spark, folder, "fato_indicador"), grupo=_t(spark, folder, "dim_grupo"), servico=_t(spark, folder, "dim_servico"))
    return stats.unusual_new_values(_prepared(spark, folder), named)


# ---------------------------------------------------------------- reshaping


def _sheet(spark, folder):
    return _t(spark, folder, "sheet_rows")


def header_normalise(spark, folder):
    """Trimmed header labels of every workbook with their positions and roles."""
    return reshape.header_cells(_sheet(spark, folder)).select("source", "col_idx", "label", "role")


def header_anomalies(spark, folder):
    """What is irregular in each workbook's header."""
    sheet = _sheet(spark, folder)
    return quality.header_anomalies(sheet, reshape.header_cells(sheet))


def workbook_scan_round_trip(spark, folder):
    """The filled rows of every workbook's first sheet, written as spreadsheet files and scanned back."""
    raw = new_scratch_dir(spark, "workbooks")
    workbook_writer.write_workbooks(_sheet(spark, folder), raw)
    first = workbook.scan_workbooks(spark, raw).where((F.col("sheet") == reshape.DATA_SHEET) & (F.size("cells") > 0))
    return first.select("source", "sheet_row", "cells")


def wide_to_long(spark, folder):
    """Every workbook's month columns unpivoted into non-missing cells."""
    return reshape.wide_to_long(_sheet(spark, folder)).select(*reshape.LONG_COLUMNS)


def _prepared(spark, folder):
    long_rows = reshape.wide_to_long(_sheet(spark, folder))
    return reshape.prepare_periods(long_rows, _t(spark, folder, "workbook_manifest"))


def prepare_periods(spark, folder):
    """Long rows turned into prepared mart rows."""
    return _prepared(spark, folder).select(*reshape.PREPARED_COLUMNS)


def prepared_preview(spark, folder):
    """The first five prepared rows."""
    return reshape.prepared_preview(_prepared(spark, folder).select(*reshape.PREPARED_COLUMNS))


def consolidate_batches(spark, folder):
    """Prepared rows of all workbooks, counted per service and month."""
    return _prepared(spark, folder).groupBy("servico", "mes_ano").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("source").alias("sources"),
        F.count_distinct("nome_grupo").alias("groups"))


def period_label_parse(spark, folder):
    """Every distinct period label parsed into a month, or nulls."""
    labels = (reshape.header_cells(_sheet(spark, folder)).where(F.col("role") == "period")
              .select("label").distinct())
    month = parse_month_label(F.col("label"))
    return labels.select("label", month.alias("mes_ano"), F.year(month).alias("ano"),
                         F.month(month).alias("mes"))


def measure_coercion(spark, folder):
    """Every distinct month-column value text classified as a measure or a fault."""
    long_rows = reshape.wide_to_long(_sheet(spark, folder)).where(F.col("mes_ano").isNotNull())
    texts = long_rows.groupBy(F.col("valor").alias("valor_texto")).agg(F.count(F.lit(1)).alias("occurrences"))
    value = parse_measure(F.col("valor_texto"))
    return texts.select("valor_texto", value.isNotNull().alias("valid"), value.alias("valor"), "occurrences")


def indicator_name_variants(spark, folder):
    """Raw indicator names with their canonical form and whether the report matches them."""
    long_rows = reshape.wide_to_long(_sheet(spark, folder)).where(F.col("variavel").isNotNull())
    names = long_rows.groupBy(F.col("variavel").alias("indicador")).agg(F.count(F.lit(1)).alias("rows"))
    return names.select("indicador", canonical_name(F.col("indicador")).alias("canonical"),
                        F.col("indicador").ilike(variation.FLAGSHIP_PATTERN).alias("matched"), "rows")


def column_violations(spark, folder):
    """Prepared rows breaking a mart column rule, with the reasons."""
    return quality.column_violations(_prepared(spark, folder))


def _staged(spark, folder):
    return load_plan.stage_workbooks(_t(spark, folder, "workbook_manifest"), _sheet(spark, folder))


def batch_gate(spark, folder):
    """Per workbook: may it load (all or nothing), with row counts."""
    return _staged(spark, folder).report


def empty_batches(spark, folder):
    """Workbooks that give nothing to load."""
    sheet = _sheet(spark, folder)
    layout = reshape.header_layout(sheet)
    counts = quality.workbook_counts(reshape.wide_to_long(sheet, layout=layout))
    return quality.empty_batches(_t(spark, folder, "workbook_manifest"), layout, counts)


def batch_row_counts(spark, folder):
    """Rows per workbook at each stage: scanned data rows, long rows, prepared rows."""
    sheet = _sheet(spark, folder)
    layout = reshape.header_layout(sheet)
    counts = quality.workbook_counts(reshape.wide_to_long(sheet, layout=layout))
    data_rows = (reshape.distinct_sheet_rows(sheet.where((F.col("sheet") == reshape.DATA_SHEET)
                                                         & (F.col("sheet_row") > reshape.HEADER_ROW)))
                 .groupBy("source").agg(F.count(F.lit(1)).alias("data_rows")))
    zero = F.lit(0).cast("bigint")
    return (layout.select("source").join(data_rows, "source", "left").join(counts, "source", "left")
            .select("source", F.coalesce("data_rows", zero).alias("data_rows"),
                    F.coalesce("long_rows", zero).alias("long_rows"),
                    F.coalesce("prepared_rows", zero).alias("prepared_rows"),
                    F.coalesce("bad_values", zero).alias("bad_values")))


# ---------------------------------------------------------------- dimensions


def _loadable(spark, folder):
    return load_plan.loadable_rows(_staged(spark, folder))


def service_dimension_upsert(spark, folder):
    """Service dimension after adding the manifest's services."""
    names = _t(spark, folder, "workbook_manifest").select("servico")
    return star.service_dimension_upsert(_t(spark, folder, "dim_servico"), names)


def group_dimension_upsert(spark, folder):
    """Group dimension after adding the groups of loadable workbooks."""
    return star.group_dimension_upsert(_t(spark, folder, "dim_grupo"), _loadable(spark, folder))


def time_dimension_upsert(spark, folder):
    """Time dimension after adding the months of loadable workbooks."""
    return star.time_dimension_upsert(_t(spark, folder, "dim_tempo"), _loadable(spark, folder))


def fact_key_lookup(spark, folder):
    """Prepared rows of loadable workbooks with their surrogate keys."""
    rows = materialise(_loadable(spark, folder))
    s = star.service_dimension_upsert(_t(spark, folder, "dim_servico"),
                                      _t(spark, folder, "workbook_manifest").select("servico"))
    g = star.group_dimension_upsert(_t(spark, folder, "dim_grupo"), rows)
    t = star.time_dimension_upsert(_t(spark, folder, "dim_tempo"), rows)
    keyed = star.resolve_keys(rows, s, g, t)
    return keyed.select("source", "row_idx", "col_idx", "id_servico", "id_grupo", "id_tempo",
                        "indicador", "valor")


# ---------------------------------------------------------------- loads


def _new_mart(spark, folder, purpose):
    path = new_scratch_dir(spark, purpose)
    return load_plan.Mart.create(spark, f"{path}/mart", _t(spark, folder, "dim_servico"),
                                 _t(spark, folder, "dim_grupo"), _t(spark, folder, "dim_tempo"),
                                 base_facts=table_path(folder, "fato_indicador")), path


def _new_database() -> str:
    """A catalog name for one run's mart."""
    return f"indicadores_{uuid.uuid4().hex[:12]}"


def workbook_load_replace(spark, folder):
    """Load every manifest workbook in replace mode and report each outcome."""
    mart, path = _new_mart(spark, folder, "load-replace")
    return load_plan.load_workbooks(mart, _t(spark, folder, "workbook_manifest"), _sheet(spark, folder),
                                    mode="replace", snapshot_dir=f"{path}/snapshots", database=_new_database())


def load_fractions_as_percent(spark, folder):
    """The variation report after a load that brings percentages given as fractions to the mart's unit.

    The outcome per workbook, with those converted, is stored beside the mart.
    """
    mart, path = _new_mart(spark, folder, "load-percent")
    outcome = load_plan.load_workbooks(mart, _t(spark, folder, "workbook_manifest"), _sheet(spark, folder), fractions_as_percent=True)
    outcome.write.parquet(f"{path}/outcome")
    _, grupo, tempo = mart.dims()
    return variation.report_with_means(variation.pooled_rates(mart.facts(), tempo, grupo))


def raw_files_to_report(spark, folder):
    """A delivery of raw workbook files saved, read, loaded and reported in one run."""
    mart, path = _new_mart(spark, folder, "delivery")
    database = _new_database()
    outcome = delivery.load_delivery(mart, _t(spark, folder, "workbook_files"), f"{path}/raw", f"{path}/snapshots", database)
    outcome.write.parquet(f"{path}/outcome")
    return spark.table(f"{database}.{load_plan.REPORT_VIEW}")


def lasting_report_view(spark, folder):
    """The report view, published once, as it reads before a load, after replacing and after appending."""
    mart, _ = _new_mart(spark, folder, "lasting-view")
    database = _new_database()
    load_plan.register_mart(mart, database)
    load_plan.publish_report(mart, database)

    def shown(stage):
        return materialise(spark.table(f"{database}.{load_plan.REPORT_VIEW}").select(
            F.lit(stage).alias("stage"), "mes_ano", "nome_grupo", "taxa_variacao_media", "deviation"))

    stages = [shown("published")]
    for mode, stage in (("replace", "replaced"), ("append", "appended")):
        load_plan.load_workbooks(mart, _t(spark, folder, "workbook_manifest"), _sheet(spark, folder), mode=mode)
        stages.append(shown(stage))
    return reduce(DataFrame.unionByName, stages)


def report_changes_by_load(spark, folder):
    """What loading the manifest's workbooks changes in the variation report."""
    mart, _ = _new_mart(spark, folder, "changes")
    report = load_plan.load_workbooks(mart, _t(spark, folder, "workbook_manifest"), _sheet(spark, folder))
    _, grupo, tempo = mart.dims()
    return variation.report_changes(_t(spark, folder, "fato_indicador"), mart.facts(),
                                    report.where(F.col("status") == "loaded").select("source"), tempo, grupo)


def mart_repair(spark, folder):
    """One fact per cell again, the removed facts in quarantine; counts per workbook."""
    mart, _ = _new_mart(spark, folder, "repair")
    return repair.repair_mart(mart)


def merge_group_spellings(spark, folder):
    """One member per group after a load, whatever the case and outer white space of its name."""
    mart, _ = _new_mart(spark, folder, "merge-groups")
    load_plan.load_workbooks(mart, _t(spark, folder, "workbook_manifest"), _sheet(spark, folder))
    return repair.merge_group_spellings(mart)


def undo_revisions(spark, folder):
    """Facts per workbook after a load whose revised editions were taken back."""
    mart, _ = _new_mart(spark, folder, "undo")
    load_plan.load_workbooks(mart, _t(spark, folder, "workbook_manifest"), _sheet(spark, folder))
    restored = repair.undo_revisions(mart).withColumn("restored", F.lit(True))
    totals = mart.facts().groupBy("source").agg(F.count(F.lit(1)).alias("facts"), F.sum("valor").alias("valor_total"))
    return totals.join(restored, "source", "left").select("source", F.coalesce("restored", F.lit(False)).alias("restored"), "facts", "valor_total")


def workbook_load_append(spark, folder):
    """Load every manifest workbook in append mode; fact counts per source afterwards."""
    mart, _ = _new_mart(spark, folder, "load-append")
    load_plan.load_workbooks(mart, _t(spark, folder, "workbook_manifest"), _sheet(spark, folder),
                             mode="append")
    return load_plan.fact_counts(mart)


def fact_reload_modes(spark, folder):
    """Fact counts per source after one and after two loads, in both modes."""
    manifest, sheet = _t(spark, folder, "workbook_manifest"), _sheet(spark, folder)
    parts = []
    for mode in ("replace", "append"):
        mart, _ = _new_mart(spark, folder, f"reload-{mode}")
        report = load_plan.load_workbooks(mart, manifest, sheet, mode=mode)
        loaded = report.where(F.col("status") == "loaded").select("source")
        once = load_plan.fact_counts(mart).select("source", F.col("fact_rows").alias("once"))
        once = materialise(once.join(loaded, "source", "left_semi"))
        load_plan.load_workbooks(mart, manifest, sheet, mode=mode)
        twice = load_plan.fact_counts(mart).select("source", F.col("fact_rows").alias("twice"))
        parts.append(once.join(twice, "source", "inner")
                     .select(F.lit(mode).alias("mode"), "source", "once", "twice"))
    return reduce(DataFrame.unionByName, parts)


def load_restart_after_stop(spark, folder):
    """A replace-mode load stopped after its dimensions, then after its facts,
    then run to the end: facts per source must be as after one clean run."""
    mart, _ = _new_mart(spark, folder, "restart")
    manifest, sheet = _t(spark, folder, "workbook_manifest"), _sheet(spark, folder)
    for stop_at in ("dimensions", "facts"):
        def stop(step, stop_at=stop_at):
            if step == stop_at:
                raise load_plan.StopRequested(step)
        try:
            load_plan.load_workbooks(mart, manifest, sheet, mode="replace", on_step=stop)
        except load_plan.StopRequested:
            pass
    load_plan.load_workbooks(mart, manifest, sheet, mode="replace")
    return load_plan.fact_counts(mart).select("source", "fact_rows")


def ordered_batch_loads(spark, folder):
    """One replace-mode load per year, ascending; every group id must stay stable."""
    mart, _ = _new_mart(spark, folder, "ordered")
    manifest, sheet = _t(spark, folder, "workbook_manifest"), _sheet(spark, folder)
    years = [r.ano for r in manifest.select("ano").distinct().orderBy("ano").collect()]
    seen = mart.read("dim_grupo").select("nome_grupo", "id_grupo", F.lit(None).cast("int").alias("ano"))
    snapshots_ = [materialise(seen)]
    for year in years:
        load_plan.load_workbooks(mart, manifest.where(F.col("ano") == year), sheet,
                                 mode="replace")
        snapshots_.append(materialise(mart.read("dim_grupo").select(
            "nome_grupo", "id_grupo", F.lit(year).cast("int").alias("ano"))))
    history = reduce(DataFrame.unionByName, snapshots_)
    initial = snapshots_[0].select("nome_grupo").distinct().withColumn("_initial", F.lit(True))
    per_name = history.groupBy("nome_grupo").agg(
        F.min("ano").alias("first_seen"),
        (F.count_distinct("id_grupo") == 1).alias("stable"))
    final = mart.read("dim_grupo").select("nome_grupo").distinct()
    return (final.join(per_name, "nome_grupo", "left").join(initial, "nome_grupo", "left")
            .select("nome_grupo",
                    F.when(F.col("_initial").isNull(), F.col("first_seen")).cast("int").alias("first_ano"),
                    "stable"))


def star_round_trip(spark, folder):
    """After a replace-mode load, the star joined back equals each workbook's prepared rows."""
    mart, _ = _new_mart(spark, folder, "round-trip")
    manifest, sheet = _t(spark, folder, "workbook_manifest"), _sheet(spark, folder)
    report = load_plan.load_workbooks(mart, manifest, sheet, mode="replace")
    loaded = report.where(F.col("status") == "loaded").select("source")
    content = ["source", "servico", "nome_grupo", "indicador", "mes_ano", "valor"]
    prepared = load_plan.stage_workbooks(manifest, sheet).prepared.join(loaded, "source", "left_semi")
    stored = (star.denormalize(mart.facts().join(loaded, "source", "left_semi"), *mart.dims())
              .withColumnRenamed("nome_servico", "servico"))
    # Both sides meet in one shuffle, as they are: hardly any row repeats another of its side.
    both = (prepared.select(*content, F.lit(1).alias("p"), F.lit(0).alias("s"))
            .unionByName(stored.select(*content, F.lit(0).alias("p"), F.lit(1).alias("s"))))
    facts = report.agg(F.sum("loaded_rows")).first()[0] or 0
    counted = spread(both, *content, count=2 * facts).groupBy(*content).agg(F.sum("p").alias("p"), F.sum("s").alias("s"))
    return counted.groupBy("source").agg(
        F.sum("p").alias("prepared"), F.sum("s").alias("stored"), F.bool_and(F.col("p") == F.col("s")).alias("equal"))


def revised_workbook_changes(spark, folder):
    """Cell-by-cell differences between revised workbooks and the facts loaded before."""
    prepared = _prepared(spark, folder)
    facts, tempo, grupo = _mart_tables(spark, folder)
    cell = ["source", "nome_grupo", "indicador", "mes_ano"]
    with_rows = prepared.select("source").distinct()
    with_facts = facts.select("source").distinct()
    sources = with_rows.join(with_facts, "source", "inner")
    new = (prepared.join(sources, "source", "left_semi").groupBy(*cell)
           .agg(F.max("valor").alias("new_valor"), F.count(F.lit(1)).alias("new_rows")))
    old = (stats.named(facts.join(sources, "source", "left_semi"), tempo=tempo, grupo=grupo)
           .select(*cell, "valor").groupBy(*cell)
           .agg(F.max("valor").alias("old_valor"), F.count(F.lit(1)).alias("old_rows")))
    both = old.join(new, cell, "full_outer")
    zero = F.lit(0).cast("bigint")
    return (both.where(~F.col("old_valor").eqNullSafe(F.col("new_valor"))
                       | F.col("old_rows").isNull() | F.col("new_rows").isNull())
            .select(*cell, "old_valor", "new_valor", F.coalesce("old_rows", zero).alias("old_rows"),
                    F.coalesce("new_rows", zero).alias("new_rows")))


# ---------------------------------------------------------------- snapshots


def transformed_snapshot(spark, folder):
    """Write the long layer as CSV per workbook and read it back."""
    path = new_scratch_dir(spark, "transformed")
    snapshots.write_transformed(reshape.wide_to_long(_sheet(spark, folder)), path)
    return snapshots.read_transformed(spark, path)


def cleaned_snapshot(spark, folder):
    """Write the cleaned layer as CSV per workbook and read it back."""
    path = new_scratch_dir(spark, "cleaned")
    sheet = _sheet(spark, folder)
    layout = reshape.header_layout(sheet)
    long_rows = reshape.wide_to_long(sheet, layout=layout)
    snapshots.write_cleaned(reshape.cleaned_rows(long_rows, _t(spark, folder, "workbook_manifest")),
                            layout, path)
    return snapshots.read_cleaned(spark, path)


# ---------------------------------------------------------------- streaming


def streaming_variation_report(spark, folder):
    """The long report kept current by a stream over the facts."""
    path = new_scratch_dir(spark, "report-stream")
    query = report_stream.start_report_stream(
        spark, stream_path(folder, "fato_indicador"), _t(spark, folder, "dim_tempo"), _t(spark, folder, "dim_grupo"),
        f"{path}/state", f"{path}/checkpoint")
    query.awaitTermination()
    return report_stream.read_report(spark, f"{path}/state")


def streaming_workbook_load(spark, folder):
    """Workbooks loaded by a stream over the sheet rows; outcome per workbook."""
    mart, path = _new_mart(spark, folder, "load-stream")
    manifest = _t(spark, folder, "workbook_manifest")
    query = load_stream.start_load_stream(spark, stream_path(folder, "sheet_rows"), mart, manifest,
                                          f"{path}/state", f"{path}/checkpoint")
    query.awaitTermination()
    load_stream.flush(spark, mart, manifest, f"{path}/state")
    return load_stream.load_report(spark, manifest, f"{path}/state")
