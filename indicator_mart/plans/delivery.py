"""From a delivery of raw workbook files to the published variation report.

Files are saved in the raw folder, read from there, checked, loaded and reported
in one run.  A damaged file is named in the outcome and the others still load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indicator_mart.plans.load import Mart, load_workbooks
from indicator_mart.session import materialise
from indicator_mart.sources import fetch, manifest, workbook


def load_delivery(mart: Mart, files: DataFrame, raw_dir: str, snapshot_dir: str, database: str) -> DataFrame:
    """Load every delivered file and publish the report in ``database``; one outcome row per file.

    ``files`` has ``path``, ``modification_time`` and ``content``.  A name that the
    raw folder already holds is not saved again, and its file there is loaded.
    Outcome: ``source``, ``saved`` (``fetched``, ``cached`` or ``failed``) and the
    load report, whose status is ``damaged`` for a file that cannot be read and null for
    one whose name is not that of a workbook.
    """
    saved = fetch.save_files(files, raw_dir)
    listed = manifest.source_from_path(files).where("servico is not null").join(
        files.select("path", F.col("path").alias("url"), F.col("modification_time").alias("published_at")), "path")
    # The folder may hold earlier deliveries; only this one's names are read.
    raw = workbook.read_files(mart.spark, raw_dir).withColumn("source", manifest.file_name()).join(listed.select("source").distinct(), "source", "left_semi")
    checked = materialise(workbook.check_workbooks(raw).select(manifest.file_name().alias("source"), "readable"))
    rows = materialise(workbook.scan_files(raw))
    report = load_workbooks(mart, listed, rows, mode="replace", snapshot_dir=snapshot_dir, database=database)
    # An empty file is not even listed with a content to check.
    damaged = F.col("status").isNotNull() & ~F.coalesce("readable", F.lit(False))
    return (saved.select("source", F.col("status").alias("saved")).join(report, "source", "left").join(checked, "source", "left")
            .select("source", "saved", F.when(damaged, F.lit("damaged")).otherwise(F.col("status")).alias("status"),
                    "long_rows", "loaded_rows", "violations"))
