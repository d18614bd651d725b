"""Column-level helpers shared by the operators (all JVM-side expressions)."""

from cartwheel.functions.columns import (
    WHITESPACE_CHARS,
    as_timestamp,
    exact_ratio,
    in_trailing_window,
    is_exactly,
    micros,
    percent,
    round_half_even,
    sanitize_text,
)

__all__ = [
    "WHITESPACE_CHARS",
    "as_timestamp",
    "exact_ratio",
    "in_trailing_window",
    "is_exactly",
    "micros",
    "percent",
    "round_half_even",
    "sanitize_text",
]
