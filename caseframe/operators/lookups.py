"""Stored-function answers as lookup joins.

The snapshot needs answers of database functions whose rules live outside
these tables.  Each is modelled as a caller-supplied answer table, unique on the call's
arguments, joined to the rows that make the call.  The due-date calendar is
the one lookup the tables provide.
"""

from __future__ import annotations

from typing import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseframe.functions.columns import SEGMENT_CODES

DUE_DATE_MFTS = (1, 9, 11, 12, 13, 14, 16, 64)   # module types that count for the latest due date
OPEN_MODULE = "O"
OVERSEAS_CITIES = ("APO", "FPO")                   # military post cities routed to the international pick
QUEUE_PICK_CODES = tuple(range(8))                 # pick ids shown as themselves; others become '?'


def unique_lookup(lookup: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Collapse a lookup to one row per key.  Copies of a row are allowed; different answers end the job."""
    conflict = F.raise_error(F.concat(F.lit(f"different answers in {value} for "), F.to_json(F.struct(*keys))))
    return lookup.groupBy(*keys).agg(F.max(value).alias(value), F.min(value).alias("_least")).select(
        *keys, F.when(F.col(value) != F.col("_least"), conflict).otherwise(F.col(value)).alias(value))


def attach_due_date(module: DataFrame, due_dates: DataFrame) -> DataFrame:
    """Due date of each module by (mft, period); NULL when absent or either key is NULL.

    The calendar has one row per module type and quarter, so it stays small
    as the data grows; Spark broadcasts it by its measured size.
    """
    d = unique_lookup(due_dates, ["mft", "period"], "due").select(
        F.col("mft").alias("_d_mft"), F.col("period").alias("_d_period"), "due")
    return module.join(d, (module.mft == d._d_mft) & (module.period == d._d_period), "left").drop(
        "_d_mft", "_d_period")


ATTACH_DUE_DATE_SQL = """
SELECT m.emodsid, m.mft, m.period, NULLIF(m.status, '') AS status, d.due
FROM case_module m LEFT JOIN due_dates d ON d.mft = m.mft AND d.period = m.period
"""


def max_due_date(module: DataFrame, due_dates: DataFrame, mfts: Sequence[int] = DUE_DATE_MFTS) -> DataFrame:
    """Latest due date per entity over its open modules of the listed types (the EXISTS rewritten as MAX)."""
    open_mods = module.filter((F.col("status") == OPEN_MODULE) & F.col("mft").isin(list(mfts)))
    return (attach_due_date(open_mods, due_dates)
            .groupBy(F.col("emodsid").alias("tinsid")).agg(F.max("due").alias("max_due")))


MAX_DUE_DATE_SQL = """
SELECT m.emodsid AS tinsid, max(d.due) AS max_due
FROM case_module m LEFT JOIN due_dates d ON d.mft = m.mft AND d.period = m.period
WHERE m.status = 'O' AND m.mft IN (1, 9, 11, 12, 13, 14, 16, 64)
GROUP BY m.emodsid
"""


def _args(columns: Sequence[Column], lookup: DataFrame, keys: Sequence[str]) -> Column:
    """A call's arguments as one value.  Structs compare field by field with NULL equal to NULL; a single one must not be NULL."""
    if len(keys) == 1:
        return columns[0]
    types = ["bigint" if lookup.schema[k].dataType.typeName() in ("integer", "long") else lookup.schema[k].dataType for k in keys]
    return F.struct(*[c.cast(t).alias(k) for c, t, k in zip(columns, types, keys)])


def _join_answers(df: DataFrame, lookup: DataFrame, arg_cols: Sequence[Column], lookup_keys: Sequence[str],
                  out: str) -> DataFrame:
    """Answers are made unique and joined by the same single key, so they are shuffled once."""
    answered = lookup.filter(F.col("result").isNotNull())
    keyed = answered.select(_args([F.col(k) for k in lookup_keys], lookup, lookup_keys).alias("_args"), "result")
    ans = unique_lookup(keyed, ["_args"], "result").withColumnRenamed("result", out)
    return df.join(ans, _args(arg_cols, lookup, lookup_keys) == ans._args, "left").drop("_args")


def status_indicator(df: DataFrame, lookup: DataFrame, status: str = "b_status", key: str = "actsid",
                     out: str = "statind") -> DataFrame:
    """The function's answer for the activity when the latest trail is open, else 0.

    ``lookup``: (actsid, result).
    """
    j = _join_answers(df, lookup, [F.col(key)], ["actsid"], "_statind")
    return j.withColumn(out, F.when(F.col(status) == OPEN_MODULE, F.col("_statind")).otherwise(F.lit(0))
                        ).drop("_statind")


def queue_date(df: DataFrame, lookup: DataFrame, out: str = "assnque") -> DataFrame:
    """In segment, the function's queue date for (tin, tintt, tinfs, assncff, assnro); else the trail's assnro.

    ``lookup``: (tin, tintt, tinfs, assncff, assnro, result); NULL arguments match NULL.
    """
    args = [F.col("e_tin"), F.col("e_tintt"), F.col("e_tinfs"), F.col("e_assncff"), F.col("b_assnro")]
    j = _join_answers(df, lookup, args, ["tin", "tintt", "tinfs", "assncff", "assnro"], "_que")
    seg = F.coalesce(F.col("b_segind").isin(*SEGMENT_CODES), F.lit(False))
    return j.withColumn(out, F.when(seg, F.col("_que")).otherwise(F.col("b_assnro"))).drop("_que")


def _pick_call(status: Column, proid: Column) -> Column:
    """What a pick date depends on besides the taxpayer and the assignee."""
    return F.struct(F.coalesce(status, F.lit("P")).alias("status"), F.coalesce(proid, F.lit(0)).cast("bigint").alias("proid"))


def pick_date(df: DataFrame, lookup: DataFrame, out: str = "pickdt") -> DataFrame:
    """The function's pick date for (tin, tinfs, tintt, status or 'P', proid or 0, roid), cut to the day.

    ``lookup``: (tin, tinfs, tintt, status, proid, roid, result).
    """
    call = _pick_call(F.col("b_status"), F.col("b_proid"))
    args = [F.col("e_tin"), F.col("e_tinfs"), F.col("e_tintt"), call["status"], call["proid"], F.col("roid")]
    j = _join_answers(df, lookup, args, ["tin", "tinfs", "tintt", "status", "proid", "roid"], "_pick")
    return j.withColumn(out, F.to_date(F.col("_pick")).cast("timestamp_ntz")).drop("_pick")


def assignee_picks(activity: DataFrame, entity: DataFrame, latest: DataFrame, lookup: DataFrame) -> DataFrame:
    """The answers of :func:`pick_date` by entity and assignee: ``tinsid``, ``roid`` and ``answer``, for :func:`picked_date`.

    ``latest`` has the entities' latest trail rows.  Calls and answers meet in one grouping by their arguments, in which
    NULL equals NULL.  So activities can take their answers along before they are joined to anything wide.
    """
    taxpayer = ["tin", "tinfs", "tintt"]
    trail = latest.select("tinsid", _pick_call(F.col("status"), F.col("proid")).alias("call"))
    none = _pick_call(F.lit(None).cast("string"), F.lit(None).cast("bigint"))   # asked for activities without trail
    asked = entity.select("tinsid", *taxpayer, none.alias("call")).unionByName(trail, allowMissingColumns=True).groupBy("tinsid").agg(
        *[F.max(c).alias(c) for c in taxpayer], F.collect_set("call").alias("calls"))
    a = activity.select("actsid", "roid")
    calls = a.join(asked, a.actsid == asked.tinsid, "inner").select("tinsid", *taxpayer, "roid", F.explode("calls").alias("call"))
    # An answer for a missing status or proid is never asked for.
    answers = lookup.filter("result IS NOT NULL AND status IS NOT NULL AND proid IS NOT NULL").select(
        *taxpayer, "roid", _pick_call(F.col("status"), F.col("proid")).alias("call"), "result")
    args = [*taxpayer, "roid", "call"]
    met = calls.unionByName(answers, allowMissingColumns=True).groupBy(*args).agg(
        F.collect_set("tinsid").alias("tinsids"), F.max("result").alias("result"), F.min("result").alias("_least"))
    conflict = F.raise_error(F.concat(F.lit("different answers in result for "), F.to_json(F.struct(*args))))
    unique = F.when(F.col("result") != F.col("_least"), conflict).otherwise(F.col("result"))
    return met.filter(F.col("result").isNotNull()).select(
        F.explode("tinsids").alias("tinsid"), "roid", F.struct("call", unique.alias("result")).alias("answer"))


def picked_date(picks: Column, status: Column, proid: Column) -> Column:
    """The pick date of one activity and trail row, from the answers of its assignee."""
    return F.to_date(F.map_from_entries(picks)[_pick_call(status, proid)]).cast("timestamp_ntz")


def queue_pick(df: DataFrame, intl_lookup: DataFrame, pick_lookup: DataFrame, out: str = "qpickind") -> DataFrame:
    """Queue pick indicator: international or domestic pick id, then its pick code as '0'..'7' or '?'.

    ``intl_lookup``: (tin, tinfs, tintt, status, result) gives the pick id of
    entities without a postal code or at a military post; others use the
    trail's ``proid`` (0 when NULL).  ``pick_lookup``: (tin, tinfs, tintt, id,
    result) maps the id to a code; NULL shows as '0'.
    """
    intl_args = [F.col("e_tin"), F.col("e_tinfs"), F.col("e_tintt"), F.coalesce(F.col("b_status"), F.lit("P"))]
    j = _join_answers(df, intl_lookup, intl_args, ["tin", "tinfs", "tintt", "status"], "_intl")
    overseas = (F.coalesce(F.col("b_zipcde"), F.lit(0)) == 0) | F.coalesce(
        F.col("e_city").isin(*OVERSEAS_CITIES), F.lit(False))
    j = j.withColumn("_pick_id", F.when(overseas, F.col("_intl")).otherwise(
        F.coalesce(F.col("b_proid"), F.lit(0).cast("bigint"))))
    pick_args = [F.col("e_tin"), F.col("e_tinfs"), F.col("e_tintt"), F.col("_pick_id")]
    j = _join_answers(j, pick_lookup, pick_args, ["tin", "tinfs", "tintt", "id"], "_code")
    code = F.col("_code")
    return j.withColumn(out, F.when(code.isNull(), F.lit("0"))
                        .when(code.isin(*QUEUE_PICK_CODES), code.cast("string"))
                        .otherwise(F.lit("?"))).drop("_intl", "_pick_id", "_code")


def apply_distinct(df: DataFrame, arg_cols: Sequence[str], fn: Callable[..., Column], out: str,
                   default: Column | None = None) -> DataFrame:
    """Evaluate ``fn`` once per distinct argument tuple and join the answers back to every row.

    ``fn`` takes the argument Columns and returns a Column (a built-in
    expression or a pandas UDF).  The distinct step is a partial
    aggregation, so the function runs on far fewer rows than the input
    when arguments repeat; ``default`` replaces a NULL answer.
    """
    args = df.select(*arg_cols).distinct()
    ans = args.withColumn(out, fn(*[F.col(c) for c in arg_cols]))
    if default is not None:
        ans = ans.withColumn(out, F.coalesce(F.col(out), default))
    ren = ans.select(*[F.col(c).alias(f"_a{i}") for i, c in enumerate(arg_cols)], out)
    cond = None
    for i, c in enumerate(arg_cols):
        eq = df[c].eqNullSafe(ren[f"_a{i}"])
        cond = eq if cond is None else cond & eq
    return df.join(ren, cond, "left").drop(*[f"_a{i}" for i in range(len(arg_cols))])


def apply_distinct_safely(df: DataFrame, arg: str, fn: Callable[[str], object], returns: str, out: str,
                          default: Column) -> DataFrame:
    """Answer a text column with a plain Python function that may fail, called once per distinct text.

    Adds ``out``, the answer or ``default`` where there is none, and ``failed``, true where the function raised an
    error.  NULL is not passed to the function.
    """
    @F.pandas_udf(f"answer {returns}, failed boolean")
    def answers(texts: pd.Series) -> pd.DataFrame:
        found = []
        for text in texts:
            try:
                found.append((fn(text), False))
            except Exception:  # whatever the caller's function raises is its way to refuse a text
                found.append((None, True))
        return pd.DataFrame(found, columns=["answer", "failed"])

    known = df.select(F.col(arg).alias("_arg")).dropna().distinct().withColumn("_found", answers("_arg"))
    return df.join(known, F.col(arg) == F.col("_arg"), "left").select(
        *df.columns, F.coalesce(F.col("_found.answer"), default).alias(out),
        F.coalesce(F.col("_found.failed"), F.lit(False)).alias("failed"))


REQUEST_DATES_SQL = """
SELECT request_id, coalesce(parsed, TIMESTAMP '1900-01-01') AS assigned,
       NULLIF(assndt, '') IS NOT NULL AND parsed IS NULL AS failed
FROM (SELECT request_id, assndt,
        CASE WHEN regexp_full_match(assndt, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}')
             THEN try_strptime(assndt, '%m/%d/%Y %H:%M:%S')
             WHEN regexp_full_match(assndt, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(assndt, '%m/%d/%Y')
        END AS parsed FROM trail_requests)
"""
