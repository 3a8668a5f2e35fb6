"""Column expressions shared by the jobs; all run inside the JVM except `fold_name` and `plain_text`."""
from tallyhouse.functions.dates import (
    calendar_key,
    date_key,
    exact_calendar_key,
    is_midnight,
    month_start,
    parse_mdy,
    sale_day,
)
from tallyhouse.functions.money import line_amount, money_sum, round_money, unit_sum
from tallyhouse.functions.text import fold_name, phone_digits, plain_text

__all__ = [
    "calendar_key", "date_key", "exact_calendar_key", "is_midnight",
    "line_amount", "money_sum", "month_start", "parse_mdy", "phone_digits", "plain_text",
    "round_money", "sale_day", "unit_sum", "fold_name",
]
