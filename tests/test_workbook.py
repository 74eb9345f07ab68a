"""Reading hand-written spreadsheet content; all names and values are made up."""

import io
import zipfile

from pyspark.sql import functions as F

from indicator_mart.functions.measures import parse_measure

_SPACES = " ".join(f'xmlns:{n}="urn:oasis:names:tc:opendocument:xmlns:{n}:1.0"' for n in ("table", "office", "text"))


def _cell(content, attributes=""):
    return f"<table:table-cell {attributes}>{content}</table:table-cell>"


def _file(rows):
    xml = f"<office:document-content {_SPACES}><table:table>{rows}</table:table></office:document-content>"
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w") as archive:
        archive.writestr("content.xml", xml)
    return packed.getvalue()


def test_measures_round_once_and_take_no_line_break(spark):
    texts = ["5\n", "0.000499999999999999999999", "0.0005", "5", "0.000000000000000000005e21", "4.99999999999999999999e-4", "5e-4", "-.5E-3", "4e-5",
             "1e17", "99999999999999999.9994e0", "9e16", "-12.3456e+2", "0e99999999999999999999", "1e-99999999999999999999", "1e99999999999999999999", "00.1e1"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_measure(F.col("t")).cast("string")).collect()
    assert [r[0] for r in rows] == [None, "0.000", "0.001", "5.000", "5.000", "0.000", "0.001", "-0.001", "0.000",
                                      None, "99999999999999999.999", "90000000000000000.000", "-1234.560", "0.000", "0.000", None, "1.000"]
