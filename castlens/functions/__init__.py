"""Scalar column functions: time parsing, rounding, verdicts, row fill counts."""

from castlens.functions.scalar import (
    clock_hour,
    iso_date,
    n_present,
    parse_timestamp,
    percent,
    round_half_even,
    seconds_between,
    verdict,
    weekday_monday0,
)

__all__ = [
    "clock_hour",
    "iso_date",
    "n_present",
    "parse_timestamp",
    "percent",
    "round_half_even",
    "seconds_between",
    "verdict",
    "weekday_monday0",
]
