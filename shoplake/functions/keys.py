"""Hashed surrogate keys and date keys that link facts to dimensions without a join."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator between key parts and the text that stands for a NULL part.
KEY_SEPARATOR = "-"
NULL_TOKEN = "__null__"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def surrogate_key(*cols: str | Column, sep: str = KEY_SEPARATOR, null_token: str = NULL_TOKEN) -> Column:
    """Lower-case hex MD5 of the parts' text joined by ``sep``.

    Parts are cast to text and NULL parts written as ``null_token`` before joining,
    since ``concat_ws`` would silently skip them. Numeric ids must be integral
    types, so that ``42`` and ``'42'`` hash alike.
    """
    parts = [F.coalesce(_col(c).cast("string"), F.lit(null_token)) for c in cols]
    return F.md5(F.concat_ws(sep, *parts))


def date_id(c: str | Column) -> Column:
    """Day of a date or timestamp as ``yyyy-MM-dd`` text; NULL stays NULL."""
    return F.date_format(_col(c).cast("date"), "yyyy-MM-dd")
