"""Business rules as Column expressions.

Everything here is a Spark built-in expression, so it stays inside
whole-stage code generation and pushes down where Spark can push it.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from typing import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

SENTINEL_TS = "1900-01-01 00:00:00"   # stand-in for a missing date in the case data

SEGMENT_CODES = ("A", "C", "I")        # segind values inside the segment

# Assignee id validity: overall range, then the digit groups of the 8-digit id.
ASSIGNEE_RANGE = (21011000, 35165899)
ASSIGNEE_MOD_1E6 = (10000, 169999)
ASSIGNEE_MOD_1E4 = (1000, 5899)

ID_WIDTH = 8                           # digits of an assignee id


def ts_lit(value: datetime | str) -> Column:
    """A TIMESTAMP_NTZ literal (never a zoned timestamp)."""
    if isinstance(value, datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.expr(f"TIMESTAMP_NTZ'{value}'")


def sentinel_ts() -> Column:
    return ts_lit(SENTINEL_TS)


def as_datetime(value: datetime | str) -> datetime:
    return value if isinstance(value, datetime) else datetime.fromisoformat(str(value))


def midnight(value: datetime | str) -> datetime:
    d = as_datetime(value)
    return datetime(d.year, d.month, d.day)


def days_ago(as_of: datetime | str, days: int, whole_days: bool = True) -> datetime:
    """The age cutoff: midnight of ``as_of`` (or the instant itself) minus ``days`` days."""
    base = midnight(as_of) if whole_days else as_datetime(as_of)
    return base - timedelta(days=days)


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_assignee(c: str | Column) -> Column:
    """True when an assignee id passes the range and digit-group rules; NULL ids are invalid."""
    x = col_(c)
    rule = (x.between(*ASSIGNEE_RANGE)
            & (x % 1000000).between(*ASSIGNEE_MOD_1E6)
            & (x % 10000).between(*ASSIGNEE_MOD_1E4))
    return F.coalesce(rule, F.lit(False))


def hierarchy_bounds(level: int, value: int, width: int = ID_WIDTH) -> tuple[int, int]:
    """Ids whose first ``level`` digits equal ``value`` form the range returned.

    The range form lets Parquet min/max statistics skip row groups, which
    ``id div 10^k = value`` would not.
    """
    if not 0 <= level <= width:
        raise ValueError(f"hierarchy level must be within 0..{width}, got {level}")
    k = 10 ** (width - level)
    return value * k, (value + 1) * k - 1


def in_hierarchy(c: str | Column, level: int, value: int, width: int = ID_WIDTH) -> Column:
    lo, hi = hierarchy_bounds(level, value, width)
    return col_(c).between(lo, hi)


def seg_match(segind: str | Column = "segind") -> Column:
    """Segment class of a trail row: 1 inside the segment, else 0 (NULL is 0)."""
    return F.when(col_(segind).isin(*SEGMENT_CODES), F.lit(1)).otherwise(F.lit(0))


def in_segment(segind: str | Column = "segind") -> Column:
    return F.coalesce(col_(segind).isin(*SEGMENT_CODES), F.lit(False))


def activity_class(mft: str | Column = "mft") -> Column:
    """Class of an activity: 0 when mft is 0, else 1 (NULL is 1)."""
    return F.when(col_(mft) == 0, F.lit(0)).otherwise(F.lit(1))


def greatest_strict(*cols: str | Column) -> Column:
    """GREATEST that is NULL when any argument is NULL (Spark's skips NULLs)."""
    cs = [col_(c) for c in cols]
    any_null = cs[0].isNull()
    for c in cs[1:]:
        any_null = any_null | c.isNull()
    return F.when(any_null, F.lit(None)).otherwise(F.greatest(*cs))


def only_digits(c: str | Column) -> Column:
    return F.coalesce(col_(c).rlike(r"^[0-9]+\z"), F.lit(False))


def contains_ci(c: str | Column, text: str) -> Column:
    """Case-insensitive substring test."""
    return F.lower(col_(c)).contains(text.lower())


def trimmed_user(c: str | Column = "seid") -> Column:
    """User id with blanks removed at both ends; an empty result is NULL."""
    return F.nullif(F.trim(col_(c)), F.lit(""))


def micros_since_epoch(c: str | Column) -> Column:
    """TIMESTAMP_NTZ as microseconds since 1970-01-01 (for ordering keys)."""
    return F.timestamp_diff("MICROSECOND", ts_lit("1970-01-01 00:00:00"), col_(c))


def order_key(spec: Iterable[tuple]) -> Column:
    """A struct whose ascending order is the requested row order.

    ``spec`` items are ``(column, ascending, nulls_last)``.  Descending
    numeric and timestamp columns are negated so that ``min`` over the
    struct picks the first row; each column is preceded by a null flag.
    This lets top-1-per-group run as a partial aggregation instead of a
    window that gathers each group in one task.
    """
    fields = []
    for i, (c, ascending, nulls_last) in enumerate(spec):
        x = col_(c)
        flag = x.isNull() if nulls_last else x.isNotNull()
        fields.append(flag.alias(f"n{i}"))
        fields.append((x if ascending else -x).alias(f"v{i}"))
    return F.struct(*fields)


def interleaved(parts: list[Column], bits: int) -> Column:
    """One number from the bits of several numbers below ``2**bits``, highest bits first and in turn.

    Rows that are close in any one of them are often close in this order too.
    """
    key = F.lit(0).cast("bigint")
    for bit in range(bits - 1, -1, -1):
        for part in parts:
            key = F.shiftleft(key, 1).bitwiseOR(F.shiftright(part, bit).bitwiseAND(1))
    return key
