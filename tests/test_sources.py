"""Manifest, fetch and id numbering on small made-up inputs.

File names, paths, addresses and file contents below are made up for the tests.
"""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from indicator_mart.operators import star
from indicator_mart.session import materialise
from indicator_mart.sources import fetch, manifest

MANIFEST_SCHEMA = "source string, servico string, ano int, url string, published_at timestamp_ntz"
LISTING_SCHEMA = "path string, length bigint, modification_time timestamp_ntz"


def test_fetch_reports_cached_fetched_failed(spark):
    upstream = tempfile.mkdtemp(prefix="upstream-")
    with open(os.path.join(upstream, "SMP2015_B.ods"), "wb") as out:
        out.write(b"made-up workbook bytes")
    when = dt.datetime(2016, 1, 5)
    rows = [("SMP2015_A.ods", "SMP", 2015, f"file://{upstream}/SMP2015_A.ods", when),
            ("SMP2015_B.ods", "SMP", 2015, f"file://{upstream}/SMP2015_B.ods", when),
            ("SMP2015_C.ods", "SMP", 2015, f"file://{upstream}/SMP2015_C.ods", when)]
    listing = [("file:/srv/raw/SMP2015_A.ods", 10, when), ("file:/srv/raw/SMP2015_B.ods.part", 3, when),
               ("file:/srv/raw/.~lock.SMP2015_C.ods#", 0, when)]
    plan = manifest.fetch_plan(spark.createDataFrame(rows, MANIFEST_SCHEMA),
                               spark.createDataFrame(listing, LISTING_SCHEMA))
    raw = tempfile.mkdtemp(prefix="raw-")
    result = {r.source: (r.status, r.bytes) for r in fetch.fetch_missing(plan, raw, timeout=5).collect()}
    assert result == {"SMP2015_A.ods": ("cached", 10), "SMP2015_B.ods": ("fetched", 22),
                      "SMP2015_C.ods": ("failed", None)}
    assert sorted(os.listdir(raw)) == ["SMP2015_B.ods"]


def test_stray_files_and_names_from_paths(spark):
    when = dt.datetime(2016, 1, 5)
    listing = spark.createDataFrame(
        [("file:/srv/raw/SMP2015_A.ods", 10, when), ("file:/srv/raw/SMP2015_B.ods", 0, when),
         ("file:/srv/raw/SMP2015_A.ods.part", 3, when), ("file:/srv/raw/.~lock.SMP2015_A.ods#", 0, when)],
        LISTING_SCHEMA)
    listed = spark.createDataFrame([("SMP2015_A.ods", "SMP", 2015, "u", when), ("SMP2015_B.ods", "SMP", 2015, "u", when)],
                                   MANIFEST_SCHEMA)
    stray = {r.path: r.reason for r in manifest.stray_raw_files(listing, listed).collect()}
    assert stray == {"file:/srv/raw/SMP2015_B.ods": "empty", "file:/srv/raw/SMP2015_A.ods.part": "unlisted",
                     "file:/srv/raw/.~lock.SMP2015_A.ods#": "unlisted"}
    names = {r.path: (r.stem, r.servico, r.ano) for r in manifest.source_from_path(listing).collect()}
    assert names["file:/srv/raw/SMP2015_A.ods"] == ("SMP2015_A", "SMP", 2015)
    assert names["file:/srv/raw/.~lock.SMP2015_A.ods#"][1:] == (None, None)


def test_dense_ids_over_many_partitions(spark):
    rows = materialise(spark.range(0, 5000, numPartitions=7).withColumn("key", F.col("id") * 3 % 1000))
    numbered = star.number_rows(rows, "sid", 101).collect()
    ids = sorted(r.sid for r in numbered)
    assert ids == list(range(101, 101 + 5000))
    ordered = star.number_rows(materialise(spark.range(0, 300, numPartitions=5).select(
        (F.lit(1000) - F.col("id")).alias("k"))), "sid", 1, order=["k"]).collect()
    assert [r.k for r in sorted(ordered, key=lambda r: r.sid)] == sorted(r.k for r in ordered)
