"""Column expressions: membership numbers, dates, category text, censoring."""

from rebuy.functions.dates import days_between, parse_mdy, parse_ymd
from rebuy.functions.members import is_non_employee, member_number, normalised_level
from rebuy.functions.survival import censor_duration, purchase_flag
from rebuy.functions.text import contains_ignore_case

__all__ = [
    "censor_duration",
    "contains_ignore_case",
    "days_between",
    "is_non_employee",
    "member_number",
    "normalised_level",
    "parse_mdy",
    "parse_ymd",
    "purchase_flag",
]
