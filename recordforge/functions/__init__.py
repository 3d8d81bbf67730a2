"""Column functions shared by the operators and the domain jobs."""

from recordforge.functions.scalar import (
    canonical_enum,
    day_of,
    fold_case_accents,
    grade_band,
    is_json_document,
    mean_half_up,
    month_label,
    round_half_up,
    sum_or_null,
)

__all__ = [
    "canonical_enum", "day_of", "fold_case_accents", "grade_band", "is_json_document",
    "mean_half_up", "month_label", "round_half_up", "sum_or_null",
]
