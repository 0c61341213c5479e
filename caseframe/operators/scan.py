"""Running sums and maxima along an order, without gathering a key into one task.

A window partitioned only by the key would send every row of a hot key (a
busy pod, a user with many roles) to a single task.  Instead the ordered
rows are cut into chunks by a caller-chosen chunk expression that never
decreases along the order.  The scan runs in two passes:

1. a local window per (key, chunk), plus one summary row per (key, chunk);
2. a window over the small summary table gives each chunk the total of all
   earlier chunks, which is joined back and combined with the local value.

Work per task is bounded by the chunk size, not by the key's size.  The
summary table has one row per chunk, so the second window is cheap.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_AGG = {"sum": F.sum, "max": F.max, "min": F.min}


def prefix_scan(df: DataFrame, by: Sequence[str], order: Sequence[Column], chunk: Sequence[Column],
                specs: Sequence[tuple[str, str, Column, bool]] = (), sums: dict[str, Column] | None = None,
                maxes: dict[str, Column] | None = None, inclusive: bool = True) -> DataFrame:
    """Add running aggregates of expressions along ``order`` within ``by``.

    ``specs`` items are ``(name, kind, expr, inclusive)`` with ``kind`` one of
    ``sum``, ``max`` or ``min``; ``inclusive`` decides whether the current row
    counts.  ``sums`` / ``maxes`` are shorthands using the shared ``inclusive``.
    Keys and chunks must not be NULL.
    ``chunk`` must be non-decreasing along ``order`` within each ``by`` group.
    A running sum over no rows is 0; a running max over no rows is NULL.
    """
    specs = list(specs)
    specs += [(n, "sum", e, inclusive) for n, e in (sums or {}).items()]
    specs += [(n, "max", e, inclusive) for n, e in (maxes or {}).items()]
    by = list(by)
    cnames = [f"_chunk{i}" for i in range(len(chunk))]
    base = df.select("*", *[c.alias(n) for c, n in zip(chunk, cnames)],
                     *[e.alias(f"_val_{n}") for n, _, e, _ in specs])

    w = Window.partitionBy(*by, *cnames).orderBy(*order)
    local = base
    for n, kind, _, inc in specs:
        frame = w.rowsBetween(Window.unboundedPreceding, Window.currentRow if inc else -1)
        local = local.withColumn(f"_loc_{n}", _AGG[kind](F.col(f"_val_{n}")).over(frame))

    summary = base.groupBy(*by, *cnames).agg(
        *[_AGG[kind](F.col(f"_val_{n}")).alias(f"_tot_{n}") for n, kind, _, _ in specs])
    wc = Window.partitionBy(*by).orderBy(*cnames).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*[F.col(c).alias(f"_ck_{c}") for c in (*by, *cnames)],
                           *[_AGG[kind](F.col(f"_tot_{n}")).over(wc).alias(f"_car_{n}")
                             for n, kind, _, _ in specs])

    cond = None
    for c in (*by, *cnames):
        eq = local[c] == carry[f"_ck_{c}"]
        cond = eq if cond is None else cond & eq
    j = local.join(carry, cond, "inner")

    outs = []
    for n, kind, _, _ in specs:
        loc, car = F.col(f"_loc_{n}"), F.col(f"_car_{n}")
        if kind == "sum":
            v = F.coalesce(loc, F.lit(0)) + F.coalesce(car, F.lit(0))
        elif kind == "max":
            v = F.greatest(loc, car)
        else:
            v = F.least(loc, car)
        outs.append(v.alias(n))
    drop = set(cnames) | {f"_ck_{c}" for c in (*by, *cnames)}
    drop |= {f"_{p}_{n}" for n, _, _, _ in specs for p in ("val", "loc", "car")}
    keep = [c for c in j.columns if c not in drop]
    return j.select(*keep, *outs)
