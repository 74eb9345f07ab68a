"""Corrections to a loaded mart: one fact per cell, one member per group, wrong revisions taken back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from indicator_mart.catalog import join_bounded
from indicator_mart.functions.text import fold_name
from indicator_mart.plans.load import FACT_COLUMNS, LOADS, MERGED, QUARANTINE, Mart
from indicator_mart.session import materialise

CELL = ["source", "id_servico", "id_grupo", "id_tempo", "indicador"]


def judged_facts(facts: DataFrame, servico: DataFrame, grupo: DataFrame, tempo: DataFrame) -> DataFrame:
    """Facts with the ``reason`` to remove them: ``orphaned`` (a key without a member), ``replaced`` (a later
    fact has the same cell) or null."""
    known = facts.select(*FACT_COLUMNS)
    for key, dimension in (("id_servico", servico), ("id_grupo", grupo), ("id_tempo", tempo)):
        members = dimension.select(key).distinct().withColumn(f"_{key}", F.lit(True))
        known = join_bounded(known, members, key, "left")
    orphaned = F.col("_id_servico").isNull() | F.col("_id_grupo").isNull() | F.col("_id_tempo").isNull()
    # An orphan shares no cell with a fact that has members for the same keys.
    newest = F.max("id_fato").over(Window.partitionBy(*CELL))
    reason = F.when(orphaned, F.lit("orphaned")).when(F.col("id_fato") < newest, F.lit("replaced"))
    return known.withColumn("reason", reason).select(*FACT_COLUMNS, "reason")


def repair_mart(mart: Mart) -> DataFrame:
    """Keep the newest fact of every cell; move the others and all orphans to the quarantine.

    Only workbooks that lose facts are written again, as one load that becomes
    current as a whole, so a repair stopped part way changes nothing.  Returns
    ``source, facts_before, orphaned, replaced, facts_after``; dimensions stay as
    they are, and a second repair removes nothing.
    """
    judged = judged_facts(mart.facts(), *mart.dims())
    count = F.count(F.lit(1))
    summary = materialise(judged.groupBy("source").agg(
        count.alias("facts_before"), F.count_if(F.col("reason") == "orphaned").alias("orphaned"),
        F.count_if(F.col("reason") == "replaced").alias("replaced"), F.count_if(F.col("reason").isNull()).alias("facts_after")))
    changed = summary.where("facts_before > facts_after").select("source")
    if changed.isEmpty():
        return summary
    load_id = mart.reserve_fact_ids(1)
    affected = materialise(judged.join(changed, "source", "left_semi"))
    mart.append_rows(QUARANTINE, affected.where("reason is not null").withColumn("load_id", F.lit(load_id).cast("bigint")))
    mart.write_facts(affected.where("reason is null"), "replace", load_id, changed)
    return summary


def quarantine(mart: Mart) -> DataFrame:
    """The facts that finished repairs removed, with their reason."""
    finished = mart.spark.sql(mart.loads_sql()).select("source", "load_id").distinct()
    return mart.read(QUARANTINE).join(finished, ["source", "load_id"], "left_semi").select(*FACT_COLUMNS, "reason")


def group_spellings(grupo: DataFrame, facts: DataFrame) -> DataFrame:
    """Groups whose names are equal but for case and outer white space, with the member to keep.

    That is the one with the most facts, then the first name by code point.  Returns
    ``id_grupo, nome_grupo, facts, kept_id, kept_name, members`` for sets of two or more.
    """
    counts = facts.groupBy("id_grupo").agg(F.count(F.lit(1)).alias("facts"))
    same = Window.partitionBy("folded")
    best = F.first(F.struct("id_grupo", "nome_grupo")).over(
        same.orderBy(F.desc("facts"), "nome_grupo", "id_grupo").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return (join_bounded(grupo, counts, "id_grupo", "left").fillna(0, "facts").withColumn("folded", fold_name(F.col("nome_grupo")))
            .where("folded is not null").withColumn("members", F.count(F.lit(1)).over(same)).withColumn("best", best).where("members > 1")
            .select("id_grupo", "nome_grupo", "facts", F.col("best.id_grupo").alias("kept_id"), F.col("best.nome_grupo").alias("kept_name"), "members"))


def merge_group_spellings(mart: Mart) -> DataFrame:
    """Give each set of equally spelled groups one member, which takes the facts of the others.

    Facts change in nothing but their group.  Only workbooks with such facts are
    written again; they and the dimension change together, with one entry of the load
    log, so a merge stopped part way changes nothing.  Returns ``nome_grupo, members,
    facts, moved``, a row per set; a second run finds none.  A later load may bring a
    merged spelling back as a new group, so merge after each load.
    """
    found = materialise(group_spellings(mart.dims()[1], mart.facts()))
    merged = found.where("id_grupo <> kept_id").select("id_grupo", "kept_id")
    if not merged.isEmpty():
        facts = mart.facts()
        touched = materialise(join_bounded(facts, merged, "id_grupo", "left_semi").select("source").distinct())
        moved = join_bounded(join_bounded(facts, touched, "source", "left_semi"), merged, "id_grupo", "left")
        load_id = mart.reserve_fact_ids(1)
        mart.append_rows(MERGED, merged.withColumn("load_id", F.lit(load_id).cast("bigint")))
        # The entry without a workbook also completes a merge of members that have no facts.
        entries = touched.union(mart.spark.createDataFrame([(None,)], "source string"))
        mart.write_facts(moved.withColumn("id_grupo", F.coalesce("kept_id", "id_grupo")), "replace", load_id, entries)
    return found.groupBy("kept_id", F.col("kept_name").alias("nome_grupo")).agg(
        F.max("members").alias("members"), F.sum("facts").alias("facts"),
        F.sum(F.when(F.col("id_grupo") != F.col("kept_id"), F.col("facts")).otherwise(0)).alias("moved")).drop("kept_id")


def undo_revisions(mart: Mart) -> DataFrame:
    """Take the last load back for workbooks that had facts before it; new workbooks stay.

    The facts that the load replaced come back exactly as they were, from the mart's
    own files.  Dimensions stay.  Returns the ``source`` of each workbook restored; a
    second undo restores none.  A merge of groups cannot be undone, nor can what was
    loaded before it: the old facts would name groups that are gone.
    """
    last = mart.read(LOADS).where("undoes is null").agg(F.max("load_id")).first()[0]
    if last is None:
        return mart.read(LOADS).select("source").limit(0)
    if not mart.read(MERGED).where(F.col("load_id") == last).isEmpty():
        raise ValueError("groups were merged since the last load of workbooks")
    loads = mart.spark.sql(mart.loads_sql())
    before = loads.where(F.col("load_id") < last).select("source")
    if mart.base_facts is not None:
        before = before.union(mart.spark.read.parquet(mart.base_facts).select("source").distinct())
    revised = materialise(loads.where((F.col("load_id") == last) & F.col("replaces")).select("source").join(before, "source", "left_semi"))
    if not revised.isEmpty():
        mart.undo(revised.withColumn("load_id", F.lit(last)))
    return revised
