"""JSON text as the replica's JSON string type stores it: any value serialised on write."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def row_json(*cols: Column | str) -> Column:
    """A JSON object of the given columns by name; NULL fields are kept as JSON null."""
    return F.to_json(F.struct(*cols), JSON_OPTIONS)


def json_string(c: Column | str, nested: bool = False) -> Column:
    """A value as JSON text; NULL becomes the text ``null``.

    Scalars go through ``variant`` so that text is quoted and numbers are not; pass ``nested``
    for a struct, map or array, which serialise directly with NULL fields kept.
    """
    c = F.col(c) if isinstance(c, str) else c
    text = F.to_json(c, JSON_OPTIONS) if nested else F.to_json(c.cast("variant"), JSON_OPTIONS)
    return F.coalesce(text, F.lit("null"))
