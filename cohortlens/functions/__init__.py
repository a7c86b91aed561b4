"""Column expressions shared by the jobs."""

from cohortlens.functions.dates import (
    parse_iso_date,
    parse_mixed_date,
    quarter_label,
    quarter_order,
    quarter_order_from_label,
    repair_year,
)
from cohortlens.functions.text import (
    format_provider_id,
    is_non_answer,
    is_test_account,
    norm_key,
    normalize_round_number,
    null_non_answer,
    provider_digits,
    round_digit,
    round_label,
    squish,
    whole_number,
)

__all__ = [
    "format_provider_id", "is_non_answer", "is_test_account", "norm_key",
    "normalize_round_number", "null_non_answer", "parse_iso_date", "parse_mixed_date",
    "provider_digits", "quarter_label", "quarter_order", "quarter_order_from_label",
    "repair_year", "round_digit", "round_label", "squish", "whole_number",
]
