"""Fetching missing workbooks into the raw folder, in parallel on the executors.

The fetch plan (see :func:`indicator_mart.sources.manifest.fetch_plan`) says per
workbook whether the raw folder already holds it.  Workbooks to fetch are
spread over tasks; each task downloads its URLs with a timeout, writes to a
temporary name and renames it into place, so a failed or interrupted download
never leaves a partial workbook.  Every entry ends with a status row:
``cached``, ``fetched`` or ``failed`` (with the error).

``raw_dir`` must be a folder every executor can write (a shared mount).
"""

from __future__ import annotations

import os
import urllib.request
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indicator_mart.session import materialise
from indicator_mart.sources.manifest import file_name

FETCH_SCHEMA = "source string, url string, status string, bytes bigint, error string"

# Seconds a single download may take.
TIMEOUT_SECONDS = 30


def local_path(path: str) -> str:
    """The folder as Python file calls take it."""
    return path[len("file:"):] if path.startswith("file:") else path


def _download(url: str, target: str, timeout: float) -> int:
    partial = f"{target}.part-{os.getpid()}"
    try:
        with urllib.request.urlopen(url, timeout=timeout) as response, open(partial, "wb") as out:
            size = 0
            while True:
                chunk = response.read(1 << 20)
                if not chunk:
                    break
                out.write(chunk)
                size += len(chunk)
        os.replace(partial, target)
        return size
    finally:
        if os.path.exists(partial):
            os.remove(partial)


def _fetcher(raw_dir: str, timeout: float):
    folder = local_path(raw_dir)

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.makedirs(folder, exist_ok=True)
        for batch in batches:
            out = []
            for source, url in zip(batch["source"], batch["url"]):
                try:
                    size = _download(url, os.path.join(folder, source), timeout)
                    out.append((source, url, "fetched", size, None))
                except Exception as exc:  # every failure becomes a status row
                    out.append((source, url, "failed", None, f"{type(exc).__name__}: {exc}"))
            yield pd.DataFrame(out, columns=["source", "url", "status", "bytes", "error"])

    return fetch


def fetch_missing(plan: DataFrame, raw_dir: str, timeout: float = TIMEOUT_SECONDS) -> DataFrame:
    """Download planned workbooks not yet cached; one status row per plan entry.

    The downloads run once, here: the result is a stored table.
    """
    cached = plan.where(F.col("status") == "cached").select(
        "source", "url", F.lit("cached").alias("status"), F.col("cached_length").alias("bytes"),
        F.lit(None).cast("string").alias("error"))
    todo = plan.where(F.col("status") == "fetch").select("source", "url")
    fetched = todo.repartition("source").mapInPandas(_fetcher(raw_dir, timeout), FETCH_SCHEMA)
    return materialise(cached.unionByName(fetched))


def _saver(raw_dir: str):
    folder = local_path(raw_dir)

    def save(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.makedirs(folder, exist_ok=True)
        for batch in batches:
            out = []
            for source, url, content in zip(batch["source"], batch["path"], batch["content"]):
                target = os.path.join(folder, source)
                if os.path.exists(target):
                    out.append((source, url, "cached", os.path.getsize(target), None))
                    continue
                partial = f"{target}.part-{os.getpid()}"
                with open(partial, "wb") as file:
                    file.write(content)
                os.replace(partial, target)
                out.append((source, url, "fetched", len(content), None))
            yield pd.DataFrame(out, columns=["source", "url", "status", "bytes", "error"])

    return save


def save_files(files: DataFrame, raw_dir: str) -> DataFrame:
    """Save delivered files (``path``, ``content``) in the raw folder under their names; one status row per file.

    A name that the folder already holds is left as it is (``cached``).  Runs once.
    """
    named = files.select(file_name().alias("source"), "path", F.coalesce("content", F.lit(b"")).alias("content"))
    return materialise(named.mapInPandas(_saver(raw_dir), FETCH_SCHEMA))
