"""Table specifications: which columns identify a row and which ones are tracked.

A :class:`TableSpec` is passed to every change-data-capture operator.  Keys are
matched by equality; tracked columns decide whether a matched row changed.
Validation happens up front so that a bad spec raises instead of producing an
empty or wrong result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T


class TableSpec:
    """Keys and tracked columns of a keyed table.

    ``keys``      columns that identify a row; never NULL in a clean table.
    ``tracked``   columns whose change makes a row "changed".  Other columns are
                  carried along, but a difference in them alone is not a change.
    ``null_safe`` compare tracked values with ``<=>`` (a change to or from NULL
                  counts) when true; with plain SQL ``<>`` when false, where a
                  NULL on either side never counts as a change.
    """

    __slots__ = ("keys", "tracked", "null_safe")

    def __init__(self, keys, tracked, null_safe: bool = True):
        keys = tuple(keys)
        tracked = tuple(tracked)
        if not keys:
            raise ValueError("a table spec needs at least one key column")
        if not tracked:
            raise ValueError("a table spec needs at least one tracked column")
        both = set(keys) & set(tracked)
        if both:
            raise ValueError(f"columns cannot be both key and tracked: {sorted(both)}")
        if len(set(keys)) != len(keys) or len(set(tracked)) != len(tracked):
            raise ValueError("key and tracked column lists must not repeat a name")
        self.keys = keys
        self.tracked = tracked
        self.null_safe = bool(null_safe)

    def __repr__(self) -> str:
        return f"TableSpec(keys={list(self.keys)}, tracked={list(self.tracked)}, null_safe={self.null_safe})"

    def value_columns(self, df: DataFrame) -> list[str]:
        """All non-key columns of ``df`` in their stored order."""
        return [c for c in df.columns if c not in self.keys]

    def check(self, df: DataFrame, what: str = "table") -> None:
        """Raise ``ValueError`` when ``df`` lacks a key or tracked column, or a
        key or tracked column holds a map, which Spark cannot compare."""
        missing = [c for c in (*self.keys, *self.tracked) if c not in df.columns]
        if missing:
            raise ValueError(f"{what} lacks columns {missing}")
        types = {f.name: f.dataType for f in df.schema.fields}
        for c in (*self.keys, *self.tracked):
            if _has_map(types[c]):
                raise ValueError(f"column {c!r} holds a map, which cannot be compared")


def _has_map(dt: T.DataType) -> bool:
    if isinstance(dt, T.MapType):
        return True
    if isinstance(dt, T.ArrayType):
        return _has_map(dt.elementType)
    if isinstance(dt, T.StructType):
        return any(_has_map(f.dataType) for f in dt.fields)
    return False
