"""From scanned sheet rows to long rows and prepared mart rows.

``sheet_rows`` holds one row per sheet row of every workbook: ``source``,
``sheet``, ``sheet_row`` and ``cells`` (the cell texts left to right).  The
first sheet's row 8 is the header: the ``GRUPO ECONÔMICO`` and ``VARIÁVEL``
columns identify a data row and every other first-occurrence label is a period.

The header is parsed once per workbook (a table with one row per workbook),
then attached to the data rows; each data row is exploded over its workbook's
period columns.  No per-cell join and no per-cell Python run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from indicator_mart.catalog import join_bounded
from indicator_mart.functions.measures import parse_measure
from indicator_mart.functions.periods import parse_month_label
from indicator_mart.functions.text import (GROUP_LABEL, INDICATOR_LABEL, is_missing_cell,
                                           trim_unicode)
from indicator_mart.sources.manifest import latest_manifest

DATA_SHEET = 0
HEADER_ROW = 8


def distinct_sheet_rows(sheet_rows: DataFrame) -> DataFrame:
    """Sheet rows with table-level copies removed.

    Rows equal in (source, sheet, sheet_row) are copies of one sheet row; the
    shuffle is keyed on all three, so a large workbook spreads over many tasks.
    """
    return sheet_rows.dropDuplicates(["source", "sheet", "sheet_row"])


def header_cells(sheet_rows: DataFrame, header_row: int = HEADER_ROW,
                 sheet: int = DATA_SHEET) -> DataFrame:
    """One row per header cell: ``source, col_idx, raw, label, role``.

    ``label`` is the cell trimmed of Unicode white space, or ``Unnamed: n`` for
    a null cell.  ``role`` is ``group`` / ``indicator`` for the first id labels,
    ``duplicate`` for any later repeat of a label, else ``period``.
    """
    header = (sheet_rows.where((F.col("sheet") == sheet) & (F.col("sheet_row") == header_row))
              .select("source", "cells")
              .dropDuplicates(["source"]))
    cells = header.select("source", F.posexplode("cells").alias("col_idx", "raw"))
    label = F.coalesce(trim_unicode(F.col("raw")),
                       F.concat(F.lit("Unnamed: "), F.col("col_idx").cast("string")))
    first = Window.partitionBy("source", "label").orderBy("col_idx")
    ranked = cells.withColumn("label", label).withColumn("occurrence", F.row_number().over(first))
    role = (F.when(F.col("occurrence") > 1, F.lit("duplicate"))
            .when(F.col("label") == GROUP_LABEL, F.lit("group"))
            .when(F.col("label") == INDICATOR_LABEL, F.lit("indicator"))
            .otherwise(F.lit("period")))
    return ranked.select("source", F.col("col_idx").cast("int"), "raw", "label", role.alias("role"))


def header_layout(sheet_rows: DataFrame, header_row: int = HEADER_ROW,
                  sheet: int = DATA_SHEET) -> DataFrame:
    """One row per workbook whose header has both id labels.

    Columns: ``source, group_idx, indicator_idx, periods`` where ``periods`` is
    an array of ``(col_idx, label, mes_ano)`` over the period columns; month
    labels are parsed here, once per workbook, not once per cell.
    """
    cells = header_cells(sheet_rows, header_row, sheet)
    period = F.struct(F.col("col_idx"), F.col("label"), parse_month_label(F.col("label")).alias("mes_ano"))
    return (cells.groupBy("source").agg(
                F.min(F.when(F.col("role") == "group", F.col("col_idx"))).alias("group_idx"),
                F.min(F.when(F.col("role") == "indicator", F.col("col_idx"))).alias("indicator_idx"),
                F.array_sort(F.collect_list(F.when(F.col("role") == "period", period))).alias("periods"))
            .where(F.col("group_idx").isNotNull() & F.col("indicator_idx").isNotNull()))


def _data_rows(sheet_rows: DataFrame, header_row: int, sheet: int) -> DataFrame:
    return (distinct_sheet_rows(sheet_rows.where((F.col("sheet") == sheet) & (F.col("sheet_row") > header_row)))
            .select("source", "sheet_row", "cells"))


def wide_to_long(sheet_rows: DataFrame, header_row: int = HEADER_ROW,
                 sheet: int = DATA_SHEET, layout: DataFrame | None = None) -> DataFrame:
    """Unpivot every workbook's period columns: one row per non-missing cell.

    Output: ``source, row_idx, col_idx, grupo, variavel, ano_mes, valor`` plus
    ``mes_ano`` (the parsed month of the label, null when it is none).
    Cells past the end of a row are null and give nothing; values keep their
    untrimmed text.
    """
    layout = header_layout(sheet_rows, header_row, sheet) if layout is None else layout
    rows = join_bounded(_data_rows(sheet_rows, header_row, sheet), layout, "source", "inner")
    exploded = rows.select(
        "source",
        F.col("sheet_row").alias("row_idx"),
        F.try_element_at("cells", F.col("group_idx") + 1).alias("grupo"),
        F.try_element_at("cells", F.col("indicator_idx") + 1).alias("variavel"),
        "cells",
        F.explode("periods").alias("p"),
    )
    valor = F.try_element_at("cells", F.col("p.col_idx") + 1)
    return (exploded.select(
                "source", F.col("row_idx").cast("int"), F.col("p.col_idx").cast("int").alias("col_idx"),
                "grupo", "variavel", F.col("p.label").alias("ano_mes"), valor.alias("valor"),
                F.col("p.mes_ano").alias("mes_ano"))
            .where(~is_missing_cell(F.col("valor"))))


LONG_COLUMNS = ["source", "row_idx", "col_idx", "grupo", "variavel", "ano_mes", "valor"]

PREPARED_COLUMNS = ["source", "row_idx", "col_idx", "servico", "nome_grupo", "indicador",
                    "valor_texto", "valor", "mes_ano", "ano", "mes"]


def prepare_periods(long_rows: DataFrame, manifest: DataFrame) -> DataFrame:
    """Prepared mart rows: month labels only, service from the manifest.

    ``servico`` comes from the workbook's latest-published manifest row, so a
    workbook's service is that of its batch and not something read from the
    sheet.  ``valor`` is the coerced measure (null for a fault) and
    ``valor_texto`` keeps the cell text for the validation report.
    """
    services = latest_manifest(manifest).select("source", "servico")
    kept = long_rows.where(F.col("mes_ano").isNotNull())
    tagged = join_bounded(kept, services, "source", "left")
    return tagged.select(
        "source", "row_idx", "col_idx", "servico",
        F.col("grupo").alias("nome_grupo"), F.col("variavel").alias("indicador"),
        F.col("valor").alias("valor_texto"), parse_measure(F.col("valor")).alias("valor"),
        "mes_ano", F.year("mes_ano").alias("ano"), F.month("mes_ano").alias("mes"))


def prepared_preview(prepared: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` prepared rows by source, column and row (a top-k)."""
    return prepared.orderBy("source", "col_idx", "row_idx").limit(n)


def cleaned_rows(long_rows: DataFrame, manifest: DataFrame) -> DataFrame:
    """Long rows with a month label, tagged with service and month (the cleaned layer)."""
    services = latest_manifest(manifest).select("source", "servico")
    kept = long_rows.where(F.col("mes_ano").isNotNull())
    return (join_bounded(kept, services, "source", "left")
            .select("source", "grupo", "variavel", "ano_mes", "valor", "servico", "mes_ano"))
