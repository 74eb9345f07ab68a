"""Reading the input tables and the helpers every job shares.

Input tables are Parquet files named ``<table>.parquet`` inside one folder.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

# Byte size up to which Spark broadcasts a join side.  The planner compares it
# with the size estimated from file statistics (dimension tables), and adaptive
# execution compares it again with the measured shuffle output of computed
# sides (per-month or per-segment summaries), so a side is broadcast only
# after its size was checked; anything larger takes a shuffle join, where
# adaptive execution splits skewed partitions.
BROADCAST_BYTES = 64 * 1024 * 1024

# Rows that one task groups or sorts after :func:`spread`.
TASK_ROWS = 500_000


def query_sql(name: str) -> str:
    """The DuckDB/ANSI SQL statement stored beside a query's code as ``<name>.sql``."""
    package = Path(__file__).resolve().parent
    return next(package.glob(f"*/{name}.sql")).read_text()


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def stream_path(folder: str, name: str) -> str:
    """The table's path for a file stream, whether it is one file or a folder of part files.

    A stream takes a plain path for a folder; a pattern may match either.
    """
    return f"{folder.rstrip('/')}/{name}.parque[t]"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table."""
    return spark.read.parquet(table_path(folder, name))


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, n) for n in names]


def join_bounded(big: DataFrame, small: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join ``big`` with a side expected to be small (a dimension or a summary).

    No hint is given: Spark broadcasts ``small`` only when its estimated or
    measured size is under ``spark.sql.autoBroadcastJoinThreshold`` (see
    :data:`BROADCAST_BYTES`), and otherwise plans a shuffle join.  The fact
    side is never a broadcast candidate.
    """
    return big.join(small, on, how)


def spread(rows: DataFrame, *keys: str, count: int | None = None) -> DataFrame:
    """Shuffle ``rows`` by the keys into partitions of about :data:`TASK_ROWS` rows.

    Partitions made by size follow the compressed bytes and a fixed number of them
    follows nothing, so what a task holds would grow with the table.  Without their
    ``count`` the rows are counted first; they should then come from a table, where that is cheap.
    """
    return rows.repartition((rows.count() if count is None else count) // TASK_ROWS + 1, *keys)
