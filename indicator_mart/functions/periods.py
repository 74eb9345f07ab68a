"""Parsing header labels into months.

A label is a month when, after trimming, it has one of these forms with a valid
calendar date: ``yyyy-MM``, ``yyyy``, ``yyyy-MM-dd``, ``yyyy-MM-dd HH:mm:ss`` or
``MM/yyyy``.  ``yyyy`` and ``yyyy-MM`` give the first of the month; the others
give the day written.  Anything else (``2015-13``, ``jan/15``, ``Observação``)
is not a month.  Every label is parsed on its own, so one odd label never
affects the others.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from indicator_mart.functions.text import trim_unicode

# Accepted label shapes, each with the date pattern its text is checked against.
_YEAR = r"^\d{4}$"
_YEAR_MONTH = r"^\d{4}-\d{2}$"
_DAY = r"^\d{4}-\d{2}-\d{2}$"
_DAY_TIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
_MONTH_SLASH_YEAR = r"^\d{2}/\d{4}$"


def _strict(text: Column, pattern: str) -> Column:
    return F.to_date(F.try_to_timestamp(text, F.lit(pattern)))


def parse_month_label(label: Column) -> Column:
    """Date of a month label, or null when the label is not a month."""
    t = trim_unicode(label)
    return (
        F.when(t.rlike(_YEAR_MONTH), _strict(F.concat(t, F.lit("-01")), "yyyy-MM-dd"))
        .when(t.rlike(_DAY), _strict(t, "yyyy-MM-dd"))
        .when(t.rlike(_DAY_TIME), _strict(t, "yyyy-MM-dd HH:mm:ss"))
        .when(t.rlike(_MONTH_SLASH_YEAR),
              _strict(F.concat(F.substring(t, 4, 4), F.lit("-"), F.substring(t, 1, 2), F.lit("-01")),
                      "yyyy-MM-dd"))
        .when(t.rlike(_YEAR), _strict(F.concat(t, F.lit("-01-01")), "yyyy-MM-dd"))
    )
