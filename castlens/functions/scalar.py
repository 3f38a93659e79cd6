"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from castlens import schema as S



def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c: str | Column) -> Column:
    """Zone-less timestamp from ``yyyy-MM-dd HH:mm:ss`` text, whatever the session's zone; else null."""
    c = _col(c)
    return F.when(c.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"), c.try_cast("timestamp_ntz"))


def iso_date(c: str | Column) -> Column:
    """Date from ``yyyy-MM-dd`` text; any other form gives null."""
    c = _col(c)
    return F.when(c.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(c, "yyyy-MM-dd"))


def clock_hour(c: str | Column) -> Column:
    """Hour of ``H:m:s`` clock text, accepting an unpadded hour; null if unreadable."""
    c = _col(c)
    return F.hour(F.when(c.rlike(r"^\d{1,2}:\d{1,2}:\d{1,2}$"), F.try_to_timestamp(c, F.lit("H:m:s"))))


def weekday_monday0(c: str | Column) -> Column:
    """Day of week with Monday = 0 and Sunday = 6."""
    return F.weekday(_col(c))


def _clock_seconds(t: Column) -> Column:
    """Seconds since the start of 1970 on the timestamp's own clock."""
    return F.unix_date(t.cast("date")).cast("bigint") * 86_400 + F.hour(t) * 3600 + F.minute(t) * 60 + F.extract(F.lit("SECOND"), t)


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Fractional seconds from one zone-less timestamp to another, whatever the session's zone."""
    return (_clock_seconds(_col(end)) - _clock_seconds(_col(start))).cast("double")


def round_half_even(c: str | Column, digits: int = 2) -> Column:
    """Round as NumPy does: scale, round half to even on the binary value, unscale."""
    scale = 10.0**digits
    return F.rint(_col(c) * scale) / scale


def percent(c: str | Column, digits: int = 2) -> Column:
    """A share as a percent, rounded half to even."""
    return round_half_even(_col(c) * 100.0, digits)


def verdict(c: str | Column) -> Column:
    """Verdict text of a predicted class: 1 is defective, anything else good."""
    return F.when(_col(c) == 1, F.lit(S.VERDICT_DEFECTIVE)).otherwise(F.lit(S.VERDICT_GOOD))


def n_present(cols: Iterable[str]) -> Column:
    """Number of non-null values among ``cols`` in each row."""
    terms = [F.col(c).isNotNull().cast("int") for c in cols]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total
