"""Writing sheet rows as OpenDocument spreadsheet workbooks, one file per source.

The rows are sorted by workbook, sheet and position across the cluster, and each
task writes its workbooks row by row as they arrive: it never holds more than one
batch of rows, however large a workbook is.  A file gets its name when it is whole,
so a lost task leaves no partial workbook and its repetition replaces nothing else.

Texts keep tabs, line breaks and repeated or outer spaces; only characters that XML
cannot hold are left out.
"""

from __future__ import annotations

import os
import re
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import BinaryIO
from xml.sax.saxutils import escape

import pandas as pd
from pyspark.sql import DataFrame

from indicator_mart.session import materialise
from indicator_mart.sources.fetch import local_path

_TYPE = "application/vnd.oasis.opendocument.spreadsheet"
_NAMES = "urn:oasis:names:tc:opendocument:xmlns"
_MANIFEST = (f'<manifest:manifest xmlns:manifest="{_NAMES}:manifest:1.0" manifest:version="1.2">'
             f'<manifest:file-entry manifest:full-path="/" manifest:media-type="{_TYPE}"/>'
             '<manifest:file-entry manifest:full-path="content.xml" manifest:media-type="text/xml"/></manifest:manifest>')
_HEAD = ('<?xml version="1.0" encoding="UTF-8"?><office:document-content office:version="1.2" '
         + " ".join(f'xmlns:{n}="{_NAMES}:{n}:1.0"' for n in ("office", "table", "text"))
         + "><office:body><office:spreadsheet>")
_TAIL = "</office:spreadsheet></office:body></office:document-content>"

_NOT_IN_XML = re.compile("[\x00-\x08\x0b\x0c\x0e-\x1f\ud800-\udfff\ufffe\uffff]")
# Spaces that a spreadsheet program would collapse or drop if written plainly.
_SPACES = re.compile("^ +| {2,}| +$")


def _paragraph(text: str) -> str:
    marked = _SPACES.sub(lambda run: f'<text:s text:c="{len(run[0])}"/>', escape(text, {"\r": "&#13;"}))
    return f"<text:p>{marked.replace(chr(9), '<text:tab/>')}</text:p>"


def _cell(text: str | None) -> str:
    held = _NOT_IN_XML.sub("", text or "")
    if not held:
        return "<table:table-cell/>"
    return f'<table:table-cell office:value-type="string">{"".join(map(_paragraph, held.split(chr(10))))}</table:table-cell>'


def _content(rows: Iterable[tuple[int, int, list]]) -> Iterator[str]:
    """The sheets of one workbook as XML; ``rows`` are ``(sheet, row, cells)`` in order, copies included."""
    yield _HEAD
    sheet, at = 0, 0
    yield '<table:table table:name="Sheet1">'
    for number, row, cells in rows:
        if number != sheet:
            yield f'</table:table><table:table table:name="Sheet{number + 1}">'
            sheet, at = number, 0
        if row < at:
            continue                 # a copy of the row before
        if row > at:
            yield f'<table:table-row table:number-rows-repeated="{row - at}"><table:table-cell/></table:table-row>'
        yield f"<table:table-row>{''.join(map(_cell, cells)) or '<table:table-cell/>'}</table:table-row>"
        at = row + 1
    yield "</table:table>" + _TAIL


def write_workbook(out: BinaryIO, rows: Iterable[tuple[int, int, list]]) -> None:
    """Write one workbook; ``rows`` are ``(sheet, row, cells)`` in order.  Sheet 0 is there even without rows."""
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr("mimetype", _TYPE, compress_type=zipfile.ZIP_STORED)
        archive.writestr("META-INF/manifest.xml", _MANIFEST)
        with archive.open("content.xml", "w", force_zip64=True) as content:
            for part in _content(rows):
                content.write(part.encode())


def write_workbooks(sheet_rows: DataFrame, folder: str) -> DataFrame:
    """Write every source's sheets to a file of its name in ``folder``; returns ``source, bytes`` per file.

    ``folder`` must be one that every executor can write (a shared mount).  Rows equal
    in source, sheet and position count once.  A file of the same name is replaced.
    """
    target = local_path(folder)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.makedirs(target, exist_ok=True)
        rows = (row for batch in batches for row in batch.itertuples(index=False, name=None))
        for source, own in groupby(rows, key=lambda row: row[0]):
            path = os.path.join(target, source)
            partial = f"{path}.part-{uuid.uuid4().hex}"
            try:
                with open(partial, "wb") as out:
                    write_workbook(out, ((sheet, row, [] if cells is None else cells) for _, sheet, row, cells in own))
                os.replace(partial, path)
            finally:
                if os.path.exists(partial):
                    os.remove(partial)
            yield pd.DataFrame({"source": [source], "bytes": [os.path.getsize(path)]})

    ordered = (sheet_rows.select("source", "sheet", "sheet_row", "cells").repartition("source")
               .sortWithinPartitions("source", "sheet", "sheet_row"))
    return materialise(ordered.mapInPandas(write, "source string, bytes bigint"))
