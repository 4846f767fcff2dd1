"""Column expressions for comparing row images.

Everything here builds Catalyst expressions, so comparisons stay inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _field(image: str | Column, name: str) -> Column:
    """Field ``name`` of a struct column, or of the prefix ``image`` when it is a
    string naming a struct column."""
    if isinstance(image, str):
        return F.col(image)[name]
    return image[name]


def column_differs(old: Column, new: Column, null_safe: bool = True) -> Column:
    """True when two values differ.

    Null-safe: NULL equals NULL, and a change to or from NULL counts.
    Plain SQL (``null_safe=False``): a NULL on either side is never a change.
    The result is never NULL.
    """
    if null_safe:
        return ~old.eqNullSafe(new)
    return F.coalesce(old != new, F.lit(False))


def images_differ(old: str | Column, new: str | Column, columns: Sequence[str], null_safe: bool = True) -> Column:
    """True when the struct images ``old`` and ``new`` differ in any of ``columns``."""
    if not columns:
        raise ValueError("no columns to compare")
    cond = None
    for c in columns:
        d = column_differs(_field(old, c), _field(new, c), null_safe)
        cond = d if cond is None else (cond | d)
    return cond


def changed_columns(old: str | Column, new: str | Column, columns: Sequence[str], null_safe: bool = True) -> Column:
    """Array of the names in ``columns`` (in that order) whose values differ."""
    flags = [F.when(column_differs(_field(old, c), _field(new, c), null_safe), F.lit(c)) for c in columns]
    return F.array_compact(F.array(*flags))


def as_text(value: Column, data_type: T.DataType) -> Column:
    """Render a value as text for audit output.

    Integers as plain digits, dates as ``yyyy-MM-dd``, timestamps as
    ``yyyy-MM-dd HH:mm:ss[.ffffff]``, strings unchanged, NULL as NULL.
    """
    if isinstance(data_type, T.StringType):
        return value
    if isinstance(data_type, T.DateType):
        return F.date_format(value, "yyyy-MM-dd")
    return value.cast("string")


def row_struct(columns: Sequence[str]) -> Column:
    """Pack ``columns`` into one struct, keeping their names."""
    return F.struct(*[F.col(c) for c in columns])


def unpack(image: str, columns: Sequence[str]) -> list[Column]:
    """Unpack the fields of struct column ``image`` back into top-level columns."""
    return [F.col(image)[c].alias(c) for c in columns]


def keys_not_null(keys: Sequence[str]) -> Column:
    """True when none of the key columns is NULL."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else (cond & c)
    return cond


def epoch_micros(value: Column, data_type: T.DataType) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a timestamp, as a number for
    ordering and range frames.  A timestamp without zone is measured without
    any zone conversion, so the result does not depend on the session's zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast(data_type)
    return F.timestamp_diff("MICROSECOND", epoch, value)
