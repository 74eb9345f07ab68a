"""Loading workbooks into the star schema.

A mart is a folder of Parquet tables: ``dim_servico``, ``dim_grupo``,
``dim_tempo``, ``fato_indicador`` and a log of loads.  One load:

1. unpivots every workbook's sheet rows, counts and validates them per
   workbook and decides its status (``missing``, ``rejected``, ``empty``,
   ``loaded``); a rejected workbook adds nothing, not even dimension members;
2. stores the prepared rows of loaded workbooks (a table in the scratch folder);
3. appends absent services, groups and months to the dimensions with new ids
   (existing ids never change; re-running adds nothing);
4. looks up the keys, reserves a range of fact ids in a small control table
   (no scan of the fact table), numbers the facts and appends them;
5. makes them current by one appended file of the load log: in ``replace`` mode
   earlier facts of the same workbooks are hidden by it, in ``append`` mode they
   stay beside the new ones;
6. optionally writes long and cleaned CSV snapshots per workbook.

Parquet has no transactions, so the order above makes a stopped run safe to
repeat: dimension members written by it are found again, and facts without an
entry in the log are never shown.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indicator_mart.catalog import spread
from indicator_mart.operators import quality, reshape, star, units
from indicator_mart.plans import snapshots, variation
from indicator_mart.session import materialise, store

DIMENSIONS = ("dim_servico", "dim_grupo", "dim_tempo")
FACTS = "fato_indicador"
FACT_COLUMNS = ["id_fato", "id_servico", "id_grupo", "id_tempo", "indicador", "valor", "source"]
REPORT_VIEW = "vw_variacao_indicador"
# Facts per file that a load writes.
FILE_ROWS = 500_000

REPORT_COMMENT = ("Monthly change of the share of requests resolved within 5 working days: "
                  "the mean over all groups and the distance of each group from it.")
REPORT_COLUMNS = {"mes_ano": "First day of the month.", "nome_grupo": "Operator group.",
                  "taxa_variacao_media": "Mean percentage change of all groups in the month.",
                  "deviation": "Change of the group minus that mean, in percentage points."}

# Schemas of the mart tables; reads name them so an empty table reads as empty.
SCHEMAS = {
    "dim_servico": "id_servico bigint, nome_servico string",
    "dim_grupo": "id_grupo bigint, nome_grupo string",
    "dim_tempo": "id_tempo bigint, ano int, mes int, mes_ano date",
    FACTS: ("id_fato bigint, id_servico bigint, id_grupo bigint, id_tempo bigint, indicador string, "
            "valor decimal(20,3), source string"),
    # Fact id ranges handed out by loads: one small row per load.
    "fact_id_ranges": "first_id bigint, last_id bigint, reserved_at timestamp",
    # What each load made current: a row per workbook, all rows of a load in one file.
    # A row with ``undoes`` takes that load of the workbook back; ``loader`` names a job that may do so later.
    "fact_loads": "source string, load_id bigint, replaces boolean, loaded_at timestamp, undoes bigint, loader string",
    # Groups that became part of another one, and the load that moved their facts.
    "merged_groups": "id_grupo bigint, kept_id bigint, load_id bigint",
    # Where the read-only facts are that the mart started from.
    "fact_base": "base_facts string",
    # Facts taken out of the mart by a repair, with the reason.
    "quarantine": ("id_fato bigint, id_servico bigint, id_grupo bigint, id_tempo bigint, indicador string, "
                   "valor decimal(20,3), source string, reason string, load_id bigint"),
}
# Loaded facts as stored, with the load they belong to.
STORED = {FACTS: SCHEMAS[FACTS] + ", load_id bigint"}
LOADS = "fact_loads"
BASE = "fact_base"
QUARANTINE = "quarantine"
MERGED = "merged_groups"


class StopRequested(RuntimeError):
    """Raised by a step hook to stop a load part way (used to exercise restarts)."""


@dataclass
class Mart:
    """A star schema stored as Parquet tables under one folder.

    Facts live in two parts.  The base (optional) is a read-only table of earlier
    facts, never rewritten.  Loads append to ``fato_indicador``; the id of its load
    stands beside each fact.  The log ``fact_loads`` says which workbooks a load
    holds and whether it replaces what was there: a fact counts when its load is
    logged and not undone, and no later load replaces its workbook.  So a load writes only the
    workbooks it loads, however large the history is, and becomes current as a whole.
    """

    spark: SparkSession
    path: str

    def table_path(self, name: str) -> str:
        return f"{self.path.rstrip('/')}/{name}"

    @cached_property
    def base_facts(self) -> str | None:
        return self.read(BASE).first()["base_facts"]

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.table_path(name))

    def append_rows(self, name: str, rows: DataFrame) -> None:
        """Add rows to one of the mart's tables."""
        rows.write.mode("append").parquet(self.table_path(name))

    def compact(self) -> None:
        """Write all current facts as one load that replaces every earlier one.

        Reading then skips the base and all earlier files.  They are left in place
        for the operator to remove; a compaction stopped part way changes nothing.
        """
        facts = self.facts()
        self.write_facts(facts, "replace", self.reserve_fact_ids(1), facts.select("source"))

    def dims(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        return tuple(self.spark.sql(self.dimension_sql(n)) for n in DIMENSIONS)

    def dimension_sql(self, name: str) -> str:
        """A dimension's current members as SQL; groups merged into another one are left out."""
        members = f"SELECT {', '.join(c.split()[0] for c in SCHEMAS[name].split(', '))} FROM parquet.`{self.table_path(name)}`"
        if name != "dim_grupo":
            return members
        return f"""
            {members} g LEFT ANTI JOIN (
                SELECT id_grupo FROM parquet.`{self.table_path(MERGED)}` m LEFT SEMI JOIN parquet.`{self.table_path(LOADS)}` l ON m.load_id = l.load_id) gone
            USING (id_grupo)"""

    def loads_sql(self) -> str:
        """The log's entries that were not undone, as SQL."""
        log = f"parquet.`{self.table_path(LOADS)}`"
        return f"""
            SELECT source, load_id, replaces, loader FROM {log} a WHERE undoes IS NULL
            AND NOT EXISTS (SELECT 1 FROM {log} u WHERE u.undoes = a.load_id AND u.source = a.source)"""

    def facts_sql(self) -> str:
        """The current facts as SQL over the mart's files, listed anew whenever it is planned."""
        columns, log = ", ".join(FACT_COLUMNS), f"({self.loads_sql()})"
        loaded = f"""
            SELECT {columns} FROM parquet.`{self.table_path(FACTS)}` f LEFT SEMI JOIN (
                SELECT source, load_id, max(CASE WHEN replaces THEN load_id ELSE 0 END) OVER (PARTITION BY source) AS since FROM {log}) l
            ON f.source = l.source AND f.load_id = l.load_id AND l.load_id >= l.since"""
        if self.base_facts is None:
            return loaded
        return f"""
            SELECT {columns} FROM parquet.`{self.base_facts}` b
            WHERE NOT EXISTS (SELECT 1 FROM {log} l WHERE l.replaces AND l.source = b.source)
            UNION ALL {loaded}"""

    def facts(self) -> DataFrame:
        """All current facts: base rows of workbooks not replaced, plus loaded rows."""
        return self.spark.sql(self.facts_sql())

    @classmethod
    def create(cls, spark: SparkSession, path: str, dim_servico: DataFrame, dim_grupo: DataFrame,
               dim_tempo: DataFrame, base_facts: str | None = None) -> "Mart":
        """Start a mart from the given dimensions and, optionally, a base fact table.

        The base table is referenced, not copied; its largest fact id is read
        once and recorded so that loads number their facts above it.
        """
        mart = cls(spark, path)
        for name, df in zip(DIMENSIONS, (dim_servico, dim_grupo, dim_tempo)):
            df.select(*[c.split()[0] for c in SCHEMAS[name].split(", ")]).write.mode("overwrite").parquet(
                mart.table_path(name))
        for name in (FACTS, LOADS, QUARANTINE, MERGED):
            spark.createDataFrame([], STORED.get(name, SCHEMAS[name])).write.mode("overwrite").parquet(mart.table_path(name))
        spark.createDataFrame([(base_facts,)], SCHEMAS[BASE]).write.mode("overwrite").parquet(mart.table_path(BASE))
        last = 0
        if base_facts is not None:
            last = star.max_id(spark.read.parquet(base_facts), "id_fato")
        (spark.createDataFrame([(0, last)], "first_id bigint, last_id bigint")
         .withColumn("reserved_at", F.current_timestamp())
         .write.mode("overwrite").parquet(mart.table_path("fact_id_ranges")))
        return mart

    def reserve_fact_ids(self, count: int) -> int:
        """Reserve ``count`` new fact ids and return the first.

        The range is recorded before any fact is written, so a load stopped
        after its reservation leaves a gap, never a reused id.
        """
        ranges_path = self.table_path("fact_id_ranges")
        last = self.read("fact_id_ranges").agg(F.max("last_id").alias("m")).collect()[0]["m"]
        if last is None:
            last = star.max_id(self.facts(), "id_fato")
        first = int(last) + 1
        (self.spark.createDataFrame([(first, first + count - 1)], "first_id bigint, last_id bigint")
         .withColumn("reserved_at", F.current_timestamp())
         .write.mode("append").parquet(ranges_path))
        return first

    def append_dimension(self, name: str, rows: DataFrame | None) -> None:
        """Append new members (nothing to do when there are none)."""
        if rows is not None:
            self.append_rows(name, rows)

    def write_facts(self, facts: DataFrame, mode: str, load_id: int, sources: DataFrame, loader: str | None = None,
                    count: int | None = None) -> None:
        """Append facts and make them current; ``replace`` hides every earlier fact of their workbooks.

        ``load_id`` is an id reserved for this load, so files left by a stopped run
        never count.  ``sources`` lists the workbooks being written.  With the ``count`` of
        facts they are written as they lie; else they are shuffled into files of even size.
        """
        if mode not in ("replace", "append"):
            raise ValueError(f"unknown load mode {mode!r}")
        # Either way the number of files follows the size of the load.
        facts = facts.select(*FACT_COLUMNS)
        facts = facts.hint("rebalance") if count is None else facts.coalesce(count // FILE_ROWS + 1)
        self.append_rows(FACTS, facts.withColumn("load_id", F.lit(load_id).cast("bigint")))
        self._log(sources.select("source", F.lit(None).alias("undoes")), load_id, mode == "replace", loader)

    def _log(self, entries: DataFrame, load_id: int, replaces: bool, loader: str | None = None) -> None:
        self.append_rows(LOADS, entries.distinct().select(
            "source", F.lit(load_id).cast("bigint").alias("load_id"), F.lit(replaces).alias("replaces"),
            F.current_timestamp().alias("loaded_at"), F.col("undoes").cast("bigint").alias("undoes"),
            F.lit(loader).cast("string").alias("loader")).coalesce(1))

    def undo(self, loads: DataFrame) -> None:
        """Take loads of workbooks back (``source, load_id``): the facts that they replaced are current again, as they were.

        One appended file of the log does it, so readers see old or new facts of a
        workbook, never both or neither.
        """
        self._log(loads.select("source", F.col("load_id").alias("undoes")), self.reserve_fact_ids(1), False)


# Table and column descriptions of the star schema, registered with the tables.
TABLE_COMMENTS = {
    "dim_servico": ("Services (SMP mobile, STFC landline, SCM broadband, ...).",
                    {"id_servico": "Surrogate key.", "nome_servico": "Service name, at most 50 characters."}),
    "dim_grupo": ("Operator groups; names are exact text.",
                  {"id_grupo": "Surrogate key.", "nome_grupo": "Group name, at most 100 characters."}),
    "dim_tempo": ("Months.",
                  {"id_tempo": "Surrogate key.", "ano": "Year.", "mes": "Month number.",
                   "mes_ano": "First day of the month."}),
    FACTS: ("One indicator value per service, group and month, as loaded from a workbook.",
            {"id_fato": "Surrogate key, increasing in load order.", "id_servico": "Service key.",
             "id_grupo": "Group key.", "id_tempo": "Month key.",
             "indicador": "Indicator name as loaded, at most 200 characters.",
             "valor": "Value, three decimals.", "source": "Workbook the fact came from."}),
}


def register_mart(mart: Mart, database: str) -> None:
    """Put the mart's tables, with descriptions, in the catalog.

    Each is a view over the mart's files, which are listed whenever it is read: it
    stays right after later loads and compactions, in every session.
    """
    spark = mart.spark
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name, (comment, columns) in TABLE_COMMENTS.items():
        listed = ", ".join(f"`{column}` COMMENT '{text}'" for column, text in columns.items())
        stored = mart.facts_sql() if name == FACTS else mart.dimension_sql(name)
        spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` ({listed}) COMMENT '{comment}' AS {stored}")


def publish_report(mart: Mart, database: str, view: str = REPORT_VIEW) -> None:
    """Publish the long variation report as a lasting, commented view, replacing an earlier one of that name.

    The view reads the mart's tables in ``database`` (see :func:`register_mart`), so
    it follows every later load without being published again.
    """
    report = (Path(__file__).parent / "report_view.sql").read_text()
    tables = {name: f"`{database}`.`{name}`" for name in (FACTS, "dim_tempo", "dim_grupo")}
    mart.spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{view}` ({', '.join(f'`{c}` COMMENT {t!r}' for c, t in REPORT_COLUMNS.items())}) "
                   f"COMMENT '{REPORT_COMMENT}' AS {report.format(pattern=variation.FLAGSHIP_PATTERN, **tables)}")


@dataclass
class Staged:
    """What a load derives from the workbooks before writing anything."""

    long_rows: DataFrame
    layout: DataFrame
    report: DataFrame
    prepared: DataFrame


def stage_workbooks(manifest: DataFrame, sheet_rows: DataFrame, keep: bool = False) -> Staged:
    """Unpivot, count and gate every manifest workbook.

    With ``keep`` the long rows and the per-workbook report are
    stored (in the cluster's checkpoint folder), so the sheets are
    unpivoted once however many steps read the result.
    """
    listed = manifest.select("source").distinct()
    sheet_rows = (sheet_rows.select("source", "sheet", "sheet_row", "cells")
                  .join(listed, "source", "left_semi"))
    layout = reshape.header_layout(sheet_rows)
    if keep:
        layout = materialise(layout)
    long_rows = reshape.wide_to_long(sheet_rows, layout=layout)
    if keep:
        long_rows = store(long_rows)
    counts = quality.workbook_counts(long_rows)
    report = quality.batch_gate(manifest, sheet_rows.select("source").distinct(), layout, counts)
    if keep:
        report = materialise(report)
    prepared = reshape.prepare_periods(long_rows, manifest)
    return Staged(long_rows, layout, report, prepared)


def loadable_rows(staged: Staged) -> DataFrame:
    """Prepared rows of the workbooks whose status is ``loaded``."""
    loaded = staged.report.where(F.col("status") == "loaded").select("source")
    return staged.prepared.join(loaded, "source", "left_semi")


def load_workbooks(mart: Mart, manifest: DataFrame, sheet_rows: DataFrame, mode: str = "replace",
                   snapshot_dir: str | None = None, database: str | None = None,
                   on_step: Callable[[str], None] | None = None, fractions_as_percent: bool = False,
                   loader: str | None = None) -> DataFrame:
    """Load every manifest workbook found in ``sheet_rows``; return the load report.

    The report has one row per distinct manifest source: ``source, status,
    long_rows, loaded_rows, violations``.  ``on_step`` is called with the name
    of each finished step (``staged``, ``dimensions``, ``facts``).  With ``database``
    the mart and its report are published there.  With ``fractions_as_percent``
    workbooks that give percentages as fractions are loaded in the mart's unit, and the
    report tells in ``converted`` which ones; snapshots keep the texts as they came.
    ``loader`` is noted in the log of loads.
    """
    step = on_step or (lambda name: None)
    staged = stage_workbooks(manifest, sheet_rows, keep=True)
    rows, report = loadable_rows(staged), staged.report
    if fractions_as_percent:
        fractions = materialise(units.fraction_workbooks(rows))
        rows = units.fractions_as_percent(rows, fractions)
        converted = fractions.withColumn("converted", F.lit(True))
        report = report.join(converted, "source", "left").fillna(False, "converted")
    rows = store(rows.select("source", "servico", "nome_grupo", "indicador", "mes_ano", "valor"))
    step("staged")

    dim_servico, dim_grupo, dim_tempo = mart.dims()
    _, new_s = star.upsert_dimension(dim_servico, rows.select(F.col("servico").alias("nome_servico")),
                                     ["nome_servico"], "id_servico")
    mart.append_dimension("dim_servico", new_s)
    _, new_g = star.upsert_dimension(dim_grupo, rows.select("nome_grupo"), ["nome_grupo"], "id_grupo",
                                     last_id=star.max_id(mart.read("dim_grupo"), "id_grupo"))
    mart.append_dimension("dim_grupo", new_g)
    _, new_t = star.upsert_dimension(dim_tempo, rows.select("mes_ano"), ["mes_ano"], "id_tempo",
                                     {"ano": F.year("mes_ano"), "mes": F.month("mes_ano")})
    mart.append_dimension("dim_tempo", new_t)
    step("dimensions")

    dim_servico, dim_grupo, dim_tempo = mart.dims()
    # Ids first: the joins below may shuffle, and then have no fixed partitions.
    count = rows.count()
    first_id = mart.reserve_fact_ids(max(1, count))
    numbered = star.number_rows(rows, "id_fato", first_id)
    facts = star.resolve_keys(numbered, dim_servico, dim_grupo, dim_tempo)
    mart.write_facts(facts, mode, first_id, rows.select("source"), loader, count)
    step("facts")

    if snapshot_dir is not None:
        snapshots.write_transformed(staged.long_rows, f"{snapshot_dir}/transformed")
        snapshots.write_cleaned(reshape.cleaned_rows(staged.long_rows, manifest), staged.layout,
                                f"{snapshot_dir}/cleaned")
        step("snapshots")
    if database is not None:
        register_mart(mart, database)
        publish_report(mart, database)
    return report


def publish_report_frames(facts: DataFrame, tempo: DataFrame, grupo: DataFrame,
                          view: str = REPORT_VIEW) -> None:
    """Register the long variation report over the given tables as a view.

    The view is a plan, not a copy: reading it recomputes the report from the
    current files, as a database view would.
    """
    rated = variation.pooled_rates(facts, tempo, grupo)
    variation.report_with_means(rated).createOrReplaceTempView(view)


def fact_counts(mart: Mart) -> DataFrame:
    """Facts per source, with the number of distinct (service, group, month, indicator).

    Nearly every fact has a cell of its own, so the facts are shuffled before the cells
    are counted: doing that first would hold, or spill, all of them for nothing.
    """
    cell = ["id_servico", "id_grupo", "id_tempo", "indicador"]
    return spread(mart.facts().select("source", *cell), "source", *cell).groupBy("source").agg(
        F.count(F.lit(1)).alias("fact_rows"), F.count_distinct(*cell).alias("distinct_cells"))
