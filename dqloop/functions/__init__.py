"""Column expressions shared by every check, fix and report."""

from dqloop.functions.values import (
    NULL_TOKENS,
    as_date,
    as_number,
    full_match,
    normalize,
    normalize_frame,
)

__all__ = ["NULL_TOKENS", "as_date", "as_number", "full_match", "normalize", "normalize_frame"]
