"""Spark jobs for monthly customer-service indicators of telecom operator groups.

The package reads wide, month-per-column workbooks (already scanned into one row
per sheet row), reshapes them to long form, validates them, loads a star schema
with stable surrogate keys and reports each group's period-over-period change
against the mean of all groups.

Sub-packages:

* ``functions``  column expressions (label trimming, month parsing, measure coercion)
* ``sources``    manifest, raw-folder listing, fetch and workbook scan jobs
* ``operators``  reshaping, validation, dimension upserts, ordered series
* ``plans``      composite jobs: the variation report, the mart load, snapshots
* ``streaming``  Structured Streaming versions of the load and the report
"""

from indicator_mart.session import build_session, scratch_root

__all__ = ["build_session", "scratch_root"]
