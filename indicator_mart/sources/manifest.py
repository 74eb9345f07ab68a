"""The workbook manifest and the raw-folder listing.

The manifest lists workbooks to process (one row per listing, rows may repeat).
The raw listing is a file listing of the raw folder, without content, as
``spark.read.format("binaryFile")`` or a storage inventory would give it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indicator_mart.catalog import join_bounded

# Address prefix under which the publisher serves workbooks.
DEFAULT_URL_PREFIX = "https://dados.example.org/indicadores/"

# A raw path's last segment; a stem is ``letters + four digits + _ + rest``.
_LAST_SEGMENT = r"([^/]*)$"
_WORKBOOK_NAME = r"(?s)^([A-Z]+)([0-9]{4})_.+\.ods\z"


def _micros(ts):
    """Microseconds since the epoch of a timestamp with or without time zone (UTC session)."""
    return F.unix_micros(ts.cast("timestamp"))


def latest_manifest(manifest: DataFrame) -> DataFrame:
    """One row per source from its latest-published manifest row.

    Ties on ``published_at`` take the smallest ``servico`` (and, for the URL,
    the smallest ``url``).  Built as one partial aggregate, so repeated rows
    and a source listed many times cost no extra shuffle.
    """
    newest_first = -_micros(F.col("published_at"))
    return manifest.groupBy("source").agg(
        F.min_by("servico", F.struct(newest_first, F.col("servico"))).alias("servico"),
        F.min_by("ano", F.struct(newest_first, F.col("ano"))).alias("ano"),
        F.min_by("url", F.struct(newest_first, F.col("url"))).alias("url"),
        F.max("published_at").alias("published_at"),
    )


def source_manifest(manifest: DataFrame, url_prefix: str = DEFAULT_URL_PREFIX) -> DataFrame:
    """Expand distinct services by distinct years into workbook names and URLs.

    The cross product is of two tiny distinct lists (services and years), not of
    data rows; both sides are aggregated before the product.
    """
    services = manifest.select("servico").distinct()
    years = manifest.select("ano").distinct()
    source = F.concat(F.col("servico"), F.col("ano").cast("string"), F.lit(".ods"))
    return (services.crossJoin(F.broadcast(years))
            .select("servico", "ano", source.alias("source"),
                    F.concat(F.lit(url_prefix), source).alias("url")))


def file_name(path_col: str = "path"):
    return F.regexp_extract(F.col(path_col), _LAST_SEGMENT, 1)


def source_from_path(listing: DataFrame) -> DataFrame:
    """Workbook name, stem, service and year derived from each raw file path.

    Service and year are null unless the whole name is that of a workbook.
    """
    source = file_name()
    stem = F.when(source.contains("."), F.regexp_extract(source, r"^(.*)\.[^.]*$", 1)).otherwise(source)
    workbook = source.rlike(_WORKBOOK_NAME)
    return listing.select(
        "path",
        source.alias("source"),
        stem.alias("stem"),
        F.when(workbook, F.regexp_extract(source, _WORKBOOK_NAME, 1)).alias("servico"),
        F.when(workbook, F.regexp_extract(source, _WORKBOOK_NAME, 2).cast("int")).alias("ano"),
    )


def fetch_plan(manifest: DataFrame, listing: DataFrame) -> DataFrame:
    """Per distinct manifest source: ``cached`` when the raw folder holds a file
    of exactly that name (any length), else ``fetch``."""
    latest = latest_manifest(manifest).select("source", "url")
    files = listing.select(file_name().alias("source"), F.col("length").alias("cached_length"))
    cached = files.groupBy("source").agg(F.max("cached_length").alias("cached_length"))
    return (latest.join(cached, "source", "left")
            .select("source", "url",
                    F.when(F.col("cached_length").isNotNull(), F.lit("cached"))
                    .otherwise(F.lit("fetch")).alias("status"),
                    "cached_length"))


def stray_raw_files(listing: DataFrame, manifest: DataFrame) -> DataFrame:
    """Raw files that are no usable workbook: unlisted names or empty files."""
    sources = manifest.select("source").distinct().withColumn("listed", F.lit(True))
    files = listing.select("path", "length", file_name().alias("source"))
    joined = join_bounded(files, sources, "source", "left")
    reason = (F.when(F.col("listed").isNull(), F.lit("unlisted"))
              .when(F.col("length") == 0, F.lit("empty")))
    return (joined.select("path", "length", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def late_revisions(manifest: DataFrame, facts: DataFrame) -> DataFrame:
    """Manifest workbooks whose name already has facts in the mart.

    ``days_late`` counts whole days from the first of January after the
    workbook's year to its latest publication.
    """
    newest_first = -_micros(F.col("published_at"))
    latest = manifest.groupBy("source").agg(
        F.max("published_at").alias("published_at"),
        F.min_by("ano", F.struct(newest_first, F.col("ano"))).alias("ano"),
    )
    old = facts.groupBy("source").agg(F.count(F.lit(1)).alias("old_facts"))
    year_end = F.make_timestamp(F.col("ano") + 1, F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    seconds = _micros(F.col("published_at")) - _micros(year_end)
    days = F.floor(seconds / F.lit(86_400_000_000)).cast("int")
    return (latest.join(old, "source", "inner")
            .select("source", "ano", "published_at", days.alias("days_late"), "old_facts"))
