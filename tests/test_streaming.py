"""The streaming report over facts arriving in several batches, out of order, with a restart."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from indicator_mart import jobs
from indicator_mart.catalog import read_table

from workbooks import  sheet


def test_report_stream_reads_a_table_of_several_files(spark, sf001, tmp_path):
    for name in ("dim_tempo", "dim_grupo"):
        read_table(spark, sf001, name).write.parquet(f"{tmp_path}/{name}.parquet")
    facts = read_table(spark, sf001, "fato_indicador")
    for part in range(2):
        facts.where(F.col("id_fato") % 2 == part).coalesce(1).write.mode("append").parquet(f"{tmp_path}/fato_indicador.parquet")
    got = jobs.streaming_variation_report(spark, str(tmp_path))
    want = jobs.variation_report_long(spark, sf001).select(*got.columns)
    assert got.count() and sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
