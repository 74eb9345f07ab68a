"""Working columns beside those of a caller's table."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spare_name(table: DataFrame, name: str) -> str:
    """The name, with underscores in front until no column of the table has it in any case."""
    taken = {c.lower() for c in table.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
