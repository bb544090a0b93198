"""Text rules used by the migration.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def norm(c: Column) -> Column:
    """Drop leading and trailing U+0020 spaces (tabs stay), then upper-case.

    Spark's ``trim`` removes only the space character and ``upper`` applies full
    Unicode case mapping, so ``ß`` becomes ``SS``.
    """
    return F.upper(F.trim(c))


def char_len(c: Column) -> Column:
    """Length in Unicode code points."""
    return F.char_length(c)


def as_text(c: Column) -> Column:
    """Render a value as text: integers plainly, decimals with their scale,
    timestamps as ``yyyy-MM-dd HH:mm:ss`` with a fraction only when non-zero,
    booleans as ``false``/``true``.  Spark's cast to string already does this."""
    return c.cast("string")


def ts(text: str) -> Column:
    """A zone-less timestamp literal."""
    return F.lit(text).cast("timestamp_ntz")


def null_safe_differs(a: Column, b: Column) -> Column:
    """True when a and b differ, with NULL equal to NULL."""
    return ~a.eqNullSafe(b)
