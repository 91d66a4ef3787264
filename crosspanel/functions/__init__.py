"""Column expressions shared by the operators; all are built-in Spark functions."""

from crosspanel.functions.expressions import (
    DECIMAL_PATTERN,
    decimal_or_null,
    family_matches,
    is_decimal_text,
    nan_to_null,
    period_year,
    safe_ln,
    split_bucket,
)

__all__ = [
    "DECIMAL_PATTERN",
    "decimal_or_null",
    "family_matches",
    "is_decimal_text",
    "nan_to_null",
    "period_year",
    "safe_ln",
    "split_bucket",
]
