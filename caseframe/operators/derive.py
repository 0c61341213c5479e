"""Derived columns of the snapshot, each a single ``select`` of built-in expressions.

``e`` is the entity, ``a`` the activity and ``b`` the latest trail row of
the entity in an organisation.  Functions taking a joined frame expect the
trail columns prefixed ``b_`` (see :func:`entity_with_latest_trail`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from caseframe.functions.columns import greatest_strict, in_segment, only_digits, sentinel_ts
from caseframe.operators.history import latest_trail

DEC = DecimalType(18, 2)
BLANKED_CONTROLS = ("E3", "E7")        # control codes shown as a blank
DISPLAY_WIDTH = 35                     # characters kept of names and street
CLOSING_STATUSES = ("C", "X")          # statuses that carry a close date
OWN_FIGURES_ORG = "CP"                 # organisation that reports its own hours and touches


def prefixed(df: DataFrame, prefix: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return df.select([F.col(c).alias(c if c in keep else f"{prefix}{c}") for c in df.columns])


def entity_with_latest_trail(entity: DataFrame, trail: DataFrame, trail_cols: tuple[str, ...] | None = None,
                             org: str | None = None) -> DataFrame:
    """Each entity with each of its latest trail rows per org (trail columns as ``b_*``).

    An entity without trail appears once with NULL ``b_`` columns.  With
    ``org``, only that organisation's trail is considered.
    """
    t = trail if org is None else trail.filter(F.col("org") == org)
    lt = latest_trail(t, payload=list(trail_cols) if trail_cols else None)
    b = prefixed(lt, "b_")
    return entity.join(b, entity.tinsid == b.b_tinsid, "left")


def named(cols: dict[str, Column]) -> list[Column]:
    return [c.alias(n) for n, c in cols.items()]


def clean_entity_cols(tpctrl: Column, tp: Column, tp2: Column, street: Column, street2: Column,
                      dt_dod: Column) -> dict[str, Column]:
    return {
        "tpctrl": F.when(tpctrl.isin(*BLANKED_CONTROLS), F.lit(" ")).otherwise(tpctrl),
        "tp": F.substring(tp, 1, DISPLAY_WIDTH),
        "tp2": F.substring(tp2, 1, DISPLAY_WIDTH),
        "street": F.substring(street, 1, DISPLAY_WIDTH),
        "street2": F.coalesce(street2, F.lit(" ")),
        "dt_dod": F.coalesce(dt_dod, sentinel_ts()),
    }


def clean_entity(entity: DataFrame) -> DataFrame:
    return entity.select("tinsid", *named(clean_entity_cols(
        F.col("tpctrl"), F.col("tp"), F.col("tp2"), F.col("street"), F.col("street2"), F.col("dt_dod"))))


CLEAN_ENTITY_SQL = """
SELECT tinsid,
       CASE WHEN NULLIF(tpctrl, '') IN ('E3','E7') THEN ' ' ELSE NULLIF(tpctrl, '') END AS tpctrl,
       substring(NULLIF(tp, ''), 1, 35) AS tp, substring(NULLIF(tp2, ''), 1, 35) AS tp2,
       substring(NULLIF(street, ''), 1, 35) AS street,
       coalesce(NULLIF(street2, ''), ' ') AS street2,
       coalesce(dt_dod, TIMESTAMP '1900-01-01 00:00:00') AS dt_dod
FROM case_entity
"""


def postal_zone(z: Column) -> Column:
    """Five-digit zone of a 5-, 9- or 12-digit postal code; 0 for NULL, NULL at 10^12 or more."""
    return (F.when(z.isNull(), F.lit(0).cast("bigint"))
            .when(z < 100000, z)
            .when(z <= 999999999, F.floor(z / 10000).cast("bigint"))
            .when(z <= 999999999999, F.floor(z / 10000000).cast("bigint"))
            .otherwise(F.lit(None).cast("bigint")))


def normalize_postal_code(df: DataFrame, col: str = "zipcde", out: str = "zipcde_out") -> DataFrame:
    return df.withColumn(out, postal_zone(F.col(col)))


NORMALIZE_POSTAL_CODE_SQL = """
SELECT tinsid, zipcde,
       CAST(CASE WHEN zipcde IS NULL THEN 0
                 WHEN zipcde < 100000 THEN zipcde
                 WHEN zipcde < 1000000000 THEN zipcde // 10000
                 WHEN zipcde < 1000000000000 THEN zipcde // 10000000
                 ELSE NULL END AS BIGINT) AS zipcde_out
FROM case_entity
"""


def trail_default_cols(p: str = "") -> dict[str, Column]:
    def c(name: str) -> Column:
        return F.col(f"{p}{name}")

    zero = F.lit(0).cast(DEC)
    return {
        "tdacnt": F.coalesce(c("tdacnt"), F.lit(0)),
        "tdicnt": F.coalesce(c("tdicnt"), F.lit(0)),
        "modcnt": F.coalesce(c("tdacnt") + c("tdicnt"), F.lit(0)),
        "fldhrs": F.coalesce(c("fldhrs"), zero),
        "emphrs": F.coalesce(c("emphrs"), zero),
        "hrs": F.coalesce(c("hrs"), zero),
        "proid": F.coalesce(c("proid"), F.lit(0).cast("bigint")),
        "naicscd": F.coalesce(c("naicscd"), F.lit(" ")),
    }


def trail_defaults(trail: DataFrame) -> DataFrame:
    return trail.select("row_id", *named(trail_default_cols()))


TRAIL_DEFAULTS_SQL = """
SELECT row_id, coalesce(tdacnt, 0) AS tdacnt, coalesce(tdicnt, 0) AS tdicnt,
       coalesce(tdacnt + tdicnt, 0) AS modcnt,
       coalesce(fldhrs, 0)::DECIMAL(18,2) AS fldhrs, coalesce(emphrs, 0)::DECIMAL(18,2) AS emphrs,
       coalesce(hrs, 0)::DECIMAL(18,2) AS hrs, coalesce(proid, 0)::BIGINT AS proid,
       coalesce(NULLIF(naicscd, ''), ' ') AS naicscd
FROM assign_trail
"""


def closed_date_col(status: Column, closedt: Column) -> Column:
    return F.coalesce(F.when(status.isin(*CLOSING_STATUSES), closedt), sentinel_ts())


def closed_date(trail: DataFrame) -> DataFrame:
    lt = latest_trail(trail, payload=["row_id", "status", "closedt"])
    return lt.select("tinsid", "org", "row_id", "status",
                     closed_date_col(F.col("status"), F.col("closedt")).alias("closedt_out"))


CLOSED_DATE_SQL = """
SELECT tinsid, org, row_id, status,
       CASE WHEN status IN ('C','X') AND closedt IS NOT NULL THEN closedt
            ELSE TIMESTAMP '1900-01-01 00:00:00' END AS closedt_out
FROM (SELECT *, row_number() OVER (PARTITION BY tinsid, org ORDER BY extrdt DESC NULLS FIRST, row_id DESC) rn
      FROM assign_trail) WHERE rn = 1
"""


def effort_cols(org: Column, ccphrs: Column, ccptouch: Column, tothrs: Column, emphrs: Column,
                tottouch: Column, emptouch: Column) -> dict[str, Column]:
    zero = F.lit(0).cast(DEC)
    own = org == OWN_FIGURES_ORG
    return {
        "tothrs": F.when(own, ccphrs).otherwise(
            F.greatest(F.coalesce(tothrs, zero), F.coalesce(emphrs, zero))).cast(DEC),
        "tottouch": F.when(own, ccptouch).otherwise(greatest_strict(tottouch, emptouch)),
    }


def effort_totals(entity: DataFrame, trail: DataFrame) -> DataFrame:
    j = entity_with_latest_trail(entity, trail, ("org", "emphrs", "emptouch", "row_id"))
    cols = effort_cols(F.col("b_org"), F.col("ccphrs"), F.col("ccptouch"), F.col("tothrs"), F.col("b_emphrs"),
                       F.col("tottouch"), F.col("b_emptouch"))
    return j.select("tinsid", F.col("b_org").alias("org"), cols["tothrs"].alias("tothrs_out"),
                    cols["tottouch"].alias("tottouch_out"))


_LATEST_PER_ORG_SQL = """
(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY tinsid, org
                                             ORDER BY extrdt DESC NULLS FIRST, row_id DESC) rn
                FROM assign_trail) WHERE rn = 1)
"""

EFFORT_TOTALS_SQL = f"""
SELECT e.tinsid, b.org,
       CAST(CASE WHEN b.org = 'CP' THEN e.ccphrs
                 ELSE greatest(coalesce(e.tothrs, 0), coalesce(b.emphrs, 0)) END AS DECIMAL(18,2)) AS tothrs_out,
       CASE WHEN b.org = 'CP' THEN e.ccptouch
            WHEN e.tottouch IS NULL OR b.emptouch IS NULL THEN NULL
            ELSE greatest(e.tottouch, b.emptouch) END AS tottouch_out
FROM case_entity e LEFT JOIN {_LATEST_PER_ORG_SQL} b ON b.tinsid = e.tinsid
"""


def segment_indicator_cols(segind: Column, ageind: Column, pyrind: Column, rptind: Column) -> dict[str, Column]:
    seg = in_segment(segind)
    return {
        "ageind": F.when(seg, ageind).otherwise(F.lit("C")),
        "pyrind": F.when(seg, pyrind).otherwise(F.lit(0)),
        "rptind": F.when(seg, rptind).otherwise(F.lit("F")),
    }


def segment_indicators(entity: DataFrame, trail: DataFrame) -> DataFrame:
    j = entity_with_latest_trail(entity, trail, ("org", "segind", "row_id"))
    return j.select("tinsid", F.col("b_org").alias("org"), *named(segment_indicator_cols(
        F.col("b_segind"), F.col("ageind"), F.col("pyrind"), F.col("rptind"))))


SEGMENT_INDICATORS_SQL = f"""
SELECT e.tinsid, b.org,
       CASE WHEN b.segind IN ('A','C','I') THEN NULLIF(e.ageind, '') ELSE 'C' END AS ageind,
       CASE WHEN b.segind IN ('A','C','I') THEN e.pyrind ELSE 0 END AS pyrind,
       CASE WHEN b.segind IN ('A','C','I') THEN NULLIF(e.rptind, '') ELSE 'F' END AS rptind
FROM case_entity e LEFT JOIN {_LATEST_PER_ORG_SQL} b ON b.tinsid = e.tinsid
"""

DEFAULT_RISK = 399                     # numeric risk when missing
DEFAULT_RISK_LETTER = "e"              # risk letter when missing
RANK_WIDTH = 4


def risk_rank_col(risk: Column, arisk: Column) -> Column:
    text = F.concat(F.coalesce(risk.cast("string"), F.lit(str(DEFAULT_RISK))),
                    F.coalesce(arisk, F.lit(DEFAULT_RISK_LETTER)))
    return F.lpad(text, RANK_WIDTH, " ")


def risk_rank(entity: DataFrame) -> DataFrame:
    return entity.select("tinsid", risk_rank_col(F.col("risk"), F.col("arisk")).alias("arank"))


RISK_RANK_SQL = """
SELECT tinsid, CASE WHEN length(s) >= 4 THEN substring(s, 1, 4) ELSE lpad(s, 4, ' ') END AS arank
FROM (SELECT tinsid, coalesce(CAST(risk AS VARCHAR), '399') || coalesce(NULLIF(arisk, ''), 'e') AS s
      FROM case_entity)
"""


def indicator_label_cols(ind_941: Column, pdtind: Column, lfiind: Column) -> dict[str, Column]:
    return {
        "formatted_ind_941": F.when(ind_941 == 0, F.lit("No")).otherwise(F.lit("Yes")),
        "cauind": F.when(only_digits(pdtind), pdtind.try_cast("int")),
        "lfiind": F.when(lfiind.isNull(), F.lit(0)).when(only_digits(lfiind), lfiind.try_cast("int")),
    }


def indicator_labels(entity: DataFrame, indicators: DataFrame) -> DataFrame:
    e = entity.select(F.col("tinsid").alias("_e_tinsid"), "pdtind", F.col("lfiind").alias("_e_lfiind"))
    j = indicators.join(e, indicators.tinsid == e._e_tinsid, "inner")
    return j.select("tinsid", "tinfs", "ind_941",
                    *named(indicator_label_cols(F.col("ind_941"), F.col("pdtind"), F.col("_e_lfiind"))))


INDICATOR_LABELS_SQL = """
SELECT c.tinsid, c.tinfs, c.ind_941,
       CASE WHEN c.ind_941 = 0 THEN 'No' ELSE 'Yes' END AS formatted_ind_941,
       CASE WHEN regexp_full_match(e.pdtind, '[0-9]+') THEN TRY_CAST(e.pdtind AS INTEGER) END AS cauind,
       CASE WHEN NULLIF(e.lfiind, '') IS NULL THEN 0
            WHEN regexp_full_match(e.lfiind, '[0-9]+') THEN TRY_CAST(e.lfiind AS INTEGER) END AS lfiind
FROM case_indicators c JOIN case_entity e ON e.tinsid = c.tinsid
"""
