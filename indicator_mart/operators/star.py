"""Star-schema maintenance: dimension upserts, surrogate keys and lookups.

Dimensions are insert-only: a natural key already present keeps its id, a new
one gets an id never used before.  Names compare as exact text, so ``OI``,
``Oi`` and ``OI `` are three groups.

Surrogate ids are assigned without a global window over the rows: the frame to
number is materialised first (so its partitions are fixed), one small
aggregate counts rows per partition, and each row's id is the partition's
offset plus its position in the partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from indicator_mart.catalog import join_bounded
from indicator_mart.session import materialise


def max_id(dim: DataFrame, id_col: str) -> int:
    """Largest id in use (0 for an empty table)."""
    row = dim.agg(F.max(id_col).alias("m")).collect()[0]
    return int(row["m"] or 0)


def number_rows(materialised: DataFrame, id_col: str, start: int,
                order: Sequence[str] = ()) -> DataFrame:
    """Add dense ids ``start, start+1, ...`` to a materialised frame.

    The frame is read twice and must have the same partitions both times, so it
    has to come straight from a checkpoint or a table.  With ``order`` it is
    sorted and checkpointed again first, so ids follow that order.  The
    per-partition counts table has one row per partition, whatever the data size.
    """
    df = materialise(materialised.orderBy(*order)) if order else materialised
    df = df.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    per_part = df.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    offsets = per_part.select(
        "_pid", "_first",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    # One row per partition of ``df``: a bounded table, safe to broadcast.
    numbered = df.join(F.broadcast(offsets), "_pid", "inner")
    return (numbered.withColumn(id_col, (F.lit(start) + F.col("_offset") + F.col("_mid") - F.col("_first"))
                                .cast("bigint"))
            .drop("_pid", "_mid", "_first", "_offset"))


def new_members(existing: DataFrame, incoming: DataFrame, key: Sequence[str]) -> DataFrame:
    """Distinct incoming natural keys that the dimension does not hold yet."""
    key = list(key)
    present = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key])
    wanted = incoming.select(*key).where(present)
    return wanted.distinct().join(existing.select(*key), key, "left_anti")


def upsert_dimension(existing: DataFrame, incoming: DataFrame, key: Sequence[str], id_col: str,
                     extra: dict | None = None, last_id: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Return ``(dimension after the upsert, new rows or None when nothing is new)``.

    New members are materialised with a reliable checkpoint (in the cluster's
    checkpoint folder) before they are numbered, so a recomputation cannot
    change their ids.  ``extra`` maps added columns to expressions over the key
    (the year and month of a time member).  New ids follow ``last_id``, by default
    the largest one of the existing members.
    """
    added = new_members(existing, incoming, key)
    for name, expr in (extra or {}).items():
        added = added.withColumn(name, expr)
    added = materialise(added)
    if added.isEmpty():
        return existing, None
    start = (max_id(existing, id_col) if last_id is None else last_id) + 1
    numbered = number_rows(added, id_col, start, order=list(key)).select(*existing.columns)
    return existing.unionByName(numbered), numbered


def service_dimension_upsert(dim_servico: DataFrame, names: DataFrame) -> DataFrame:
    """Service dimension after adding every distinct ``servico`` not yet present."""
    incoming = names.select(F.col("servico").alias("nome_servico"))
    return upsert_dimension(dim_servico, incoming, ["nome_servico"], "id_servico")[0]


def group_dimension_upsert(dim_grupo: DataFrame, prepared: DataFrame) -> DataFrame:
    """Group dimension after adding every exact group name of ``prepared``."""
    return upsert_dimension(dim_grupo, prepared.select("nome_grupo"), ["nome_grupo"], "id_grupo")[0]


def time_dimension_upsert(dim_tempo: DataFrame, prepared: DataFrame) -> DataFrame:
    """Time dimension after adding every month of ``prepared``."""
    extra = {"ano": F.year("mes_ano"), "mes": F.month("mes_ano")}
    return upsert_dimension(dim_tempo, prepared.select("mes_ano"), ["mes_ano"], "id_tempo", extra)[0]


def resolve_keys(prepared: DataFrame, dim_servico: DataFrame, dim_grupo: DataFrame,
                 dim_tempo: DataFrame) -> DataFrame:
    """Attach ``id_servico``, ``id_grupo`` and ``id_tempo`` by exact natural key.

    Each dimension is joined with its size checked by the planner (dimensions
    are broadcast); a missing member leaves a null key.
    """
    s = dim_servico.select("id_servico", F.col("nome_servico").alias("servico"))
    g = dim_grupo.select("id_grupo", "nome_grupo")
    t = dim_tempo.select("id_tempo", "mes_ano")
    keyed = join_bounded(prepared, s, "servico", "left")
    keyed = join_bounded(keyed, g, "nome_grupo", "left")
    return join_bounded(keyed, t, "mes_ano", "left")


def denormalize(facts: DataFrame, dim_servico: DataFrame, dim_grupo: DataFrame,
                dim_tempo: DataFrame) -> DataFrame:
    """Every fact with its service, group and month names; orphans left out."""
    named = join_bounded(facts, dim_servico.select("id_servico", "nome_servico"), "id_servico", "inner")
    named = join_bounded(named, dim_grupo.select("id_grupo", "nome_grupo"), "id_grupo", "inner")
    named = join_bounded(named, dim_tempo.select("id_tempo", "mes_ano", "ano", "mes"), "id_tempo", "inner")
    return named.select("id_fato", "nome_servico", "nome_grupo", "mes_ano", "ano", "mes",
                        "indicador", "valor", "source")
