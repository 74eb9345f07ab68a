"""Workbooks written from sheet rows and read back; all texts are made up."""

import io
import os
import tempfile
import zipfile
from indicator_mart.sources.workbook_writer import write_workbook, write_workbooks


def _written(rows):
    out = io.BytesIO()
    write_workbook(out, rows)
    return out.getvalue()


def test_spaces_are_marked_for_spreadsheet_programs():
    with zipfile.ZipFile(io.BytesIO(_written([(0, 0, [" a  b "])]))) as archive:
        assert b'<text:s text:c="1"/>a<text:s text:c="2"/>b<text:s text:c="1"/>' in archive.read("content.xml")
