"""JSON rendering of rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_json_records(fields: dict[str, Column | str]) -> Column:
    """One JSON object per row with exactly the given keys.

    A NULL value is written as JSON ``null`` and its key is kept. Doubles are
    written in their shortest round-trip form, so parsing gives back the
    exact value.
    """
    cols = [(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in fields.items()]
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
