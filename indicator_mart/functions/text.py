"""Text expressions: trimming, missing-cell words and name folding."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# Header labels of the two id columns of a workbook sheet.
GROUP_LABEL = "GRUPO ECONÔMICO"
INDICATOR_LABEL = "VARIÁVEL"

# Cell texts read as missing values (compared as exact text), as a spreadsheet
# reader with default missing-value words treats them; the empty text is
# missing too.
NA_WORDS = ["N/A", "NA", "#N/A", "NaN", "NULL", "None", "nan", "n/a", "null"]

# Leading or trailing Unicode white space (spaces, tabs, NBSP, ...).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def trim_unicode(col: Column) -> Column:
    """Strip leading and trailing Unicode white space; inner text is kept."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def is_missing_cell(col: Column) -> Column:
    """True when a cell is null, empty text or one of the missing-value words."""
    return col.isNull() | (col == F.lit("")) | col.isin(NA_WORDS)


def fold_name(col: Column) -> Column:
    """Trimmed and upper-cased name: names equal after folding collide as columns."""
    return F.upper(trim_unicode(col))


def code_points(col: Column) -> Column:
    """Length in Unicode code points (Spark's ``length`` counts code points)."""
    return F.length(col)


def _strip_accents(text: str | None) -> str | None:
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFD", text)
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch))


@pandas_udf(StringType())
def unaccent(texts: pd.Series) -> pd.Series:
    """Canonical decomposition with combining marks dropped.

    Spark has no Unicode normalisation function, so this small Arrow-batched
    helper does it; callers apply it to distinct names only.
    """
    return texts.map(_strip_accents, na_action="ignore")


def canonical_name(col: Column) -> Column:
    """Trimmed, lower-cased, accent-free form of a name."""
    return unaccent(F.lower(trim_unicode(col)))
