"""Scalar column expressions.

Everything here returns a ``Column`` made of built-in functions, so it stays
inside whole-stage code generation; nothing calls back into Python per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number in plain (``12``, ``-1.5``, ``.5``) or exponent (``2.1E+03``)
# form.  Text such as '', 'n.a.', '-' or 'NaN' does not match.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes null, so that counts and aggregates skip it."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def is_decimal_text(c: Column | str) -> Column:
    """True when the text, without surrounding spaces, is a decimal number."""
    return F.trim(_col(c)).rlike(DECIMAL_PATTERN)


def decimal_or_null(c: Column | str) -> Column:
    """The number written in the text, or null when it is not a decimal number."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def safe_ln(c: Column | str) -> Column:
    """Natural log; null for null, zero and negative values."""
    c = _col(c)
    return F.when(c > 0, F.ln(c))


def period_year(c: Column | str) -> Column:
    """Year of an SDMX period (``yyyy`` or ``yyyy-Qn``) as an integer."""
    return F.substring(_col(c), 1, 4).try_cast("int")


def split_bucket(seed: int, key: Column | str) -> Column:
    """Repeatable bucket 0..99 of a key: first 8 hex digits of md5(seed|key) mod 100.

    Depends only on the seed and the key, never on row order or partitioning,
    so train/test assignment is stable across runs and cluster layouts.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}|"), _col(key)))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("long"), F.lit(100))


def family_matches(name: Column | str, families: Sequence[str]) -> Column:
    """Array of the families whose pattern occurs in ``name`` (case-sensitive regex).

    Families may overlap, so one name can belong to several.  The patterns are
    literals, so this is a per-row expression and needs no join.
    """
    name = _col(name)
    tagged = F.array(*[F.when(name.rlike(f), F.lit(f)) for f in families])
    return F.filter(tagged, lambda x: x.isNotNull())
