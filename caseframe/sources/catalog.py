"""Declared schemas of the case tables and the scan that every job uses.

Tables are Parquet folders or files named ``<table>.parquet`` under one root.
Scans always use the declared schema, never an inferred one, and turn an
empty string into NULL in every string column (the source database stores
``''`` as NULL; a single blank ``' '`` is a real value and is kept).
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DecimalType, IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType,
)

# Declared column lists of the case tables, in file order.
TABLE_DDL: dict[str, str] = {
    "case_entity": (
        "tinsid BIGINT, extrdt TIMESTAMP_NTZ, tin BIGINT, tinfs INT, tintt INT, tp STRING, tp2 STRING, "
        "tpctrl STRING, street STRING, street2 STRING, city STRING, state STRING, zipcde BIGINT, "
        "casecode STRING, subcode STRING, rwms INT, totassd DECIMAL(18,2), assngrp STRING, tottouch INT, "
        "tothrs DECIMAL(18,2), caseind STRING, ldind STRING, selind STRING, fr1120 STRING, fr1065 STRING, "
        "dvictcd STRING, inspcind STRING, errfdind STRING, fmslvind STRING, lgcorpcd STRING, cepcd STRING, "
        "bodcd STRING, bodclcd STRING, l903 STRING, fedconind STRING, theftind STRING, llcind STRING, "
        "ccnipselectcd STRING, cobra STRING, frvls STRING, hinfind STRING, fedempind STRING, "
        "irsempind STRING, fatcaind STRING, agi_tpi_ind STRING, ageind STRING, lfiind STRING, "
        "pdtind STRING, rptind STRING, pyrind INT, assncff TIMESTAMP_NTZ, ia_rejdt TIMESTAMP_NTZ, "
        "status STRING, closedt TIMESTAMP_NTZ, risk INT, arisk STRING, grade INT, predcd STRING, "
        "assnque STRING, wihrs DECIMAL(18,2), witouch INT, tstouch INT, tshrs DECIMAL(18,2), "
        "ccptouch INT, ccphrs DECIMAL(18,2), country STRING, oicaccyr STRING, foreignpostalcd STRING, "
        "forprovincecntry STRING, pred_updt_cyc INT, dt_oa TIMESTAMP_NTZ, dt_poa TIMESTAMP_NTZ, "
        "prgname1 STRING, prgname2 STRING, modelrank INT, dt_dod TIMESTAMP_NTZ, agi_amt DECIMAL(18,2), "
        "tpi_amt DECIMAL(18,2), agi_tpi_tx_yr INT, prvsubcode STRING"
    ),
    "case_activity": (
        "actsid BIGINT, roid BIGINT, aroid BIGINT, tin BIGINT, tintt INT, tinfs INT, cc INT, "
        "actdt TIMESTAMP_NTZ, extrdt TIMESTAMP_NTZ, period TIMESTAMP_NTZ, code STRING, subcode STRING, "
        "typeid STRING, tsactcd STRING, mft INT, tc INT, amount DECIMAL(18,2), typcd STRING, "
        "rtnsec STRING, dispcode STRING, grpind STRING, form809 STRING, rptcd STRING"
    ),
    "assign_trail": (
        "row_id BIGINT, tinsid BIGINT, roid BIGINT, proid BIGINT, zipcde BIGINT, org STRING, "
        "segind STRING, status STRING, naicscd STRING, extrdt TIMESTAMP_NTZ, assnro TIMESTAMP_NTZ, "
        "assnfld TIMESTAMP_NTZ, closedt TIMESTAMP_NTZ, xxdt TIMESTAMP_NTZ, initdt TIMESTAMP_NTZ, "
        "lsttouch TIMESTAMP_NTZ, tdacnt INT, tdicnt INT, emptouch INT, fldhrs DECIMAL(18,2), "
        "emphrs DECIMAL(18,2), hrs DECIMAL(18,2)"
    ),
    "case_module": "emodsid BIGINT, status STRING, mft INT, period TIMESTAMP_NTZ, selcode INT",
    "module_balance": "modsid BIGINT, mft INT, rectype INT, dtper TIMESTAMP_NTZ, baldue DECIMAL(18,2)",
    "case_indicators": (
        "tinsid BIGINT, tinfs INT, ind_941 INT, cnt_941 BIGINT, cnt_941_14 BIGINT, tdi_cnt_941 BIGINT, "
        "bal_941 DECIMAL(18,2), bal_941_14 DECIMAL(18,2), mft INT"
    ),
    "staff_role": (
        "roid BIGINT, seid STRING, elevel INT, eactive STRING, primary_roid STRING, podcd STRING, "
        "title STRING"
    ),
    "trail_requests": "request_id BIGINT, tinsid BIGINT, roid BIGINT, assndt STRING",
    "job_logs": (
        "seq BIGINT, ts TIMESTAMP_NTZ, index STRING, cluster_name STRING, namespace STRING, "
        "container_name STRING, pod STRING, raw STRING"
    ),
    "db_sessions": (
        "sid INT, serial INT, logon_time TIMESTAMP_NTZ, sample_time TIMESTAMP_NTZ, username STRING, "
        "osuser STRING, machine STRING, program STRING, module STRING, action STRING, "
        "client_identifier STRING, status STRING, sql_id STRING, event STRING, last_call_et INT"
    ),
    "due_dates": "mft INT, period TIMESTAMP_NTZ, due TIMESTAMP_NTZ",
}
TABLE_DDL["entity_replica"] = TABLE_DDL["case_entity"]


_TYPES = {"BIGINT": LongType(), "INT": IntegerType(), "STRING": StringType(), "TIMESTAMP_NTZ": TimestampNTZType()}


def _field_type(text: str):
    m = re.fullmatch(r"DECIMAL\((\d+),(\d+)\)", text)
    return DecimalType(int(m.group(1)), int(m.group(2))) if m else _TYPES[text]


def table_schema(name: str) -> StructType:
    """The declared StructType of a case table (built without a running session)."""
    fields = []
    for item in re.split(r",\s*(?![^()]*\))", TABLE_DDL[name]):
        col, typ = item.strip().split(" ", 1)
        fields.append(StructField(col, _field_type(typ.strip()), True))
    return StructType(fields)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def empty_to_null(df: DataFrame) -> DataFrame:
    """Replace ``''`` with NULL in every string column; other values stay byte for byte."""
    return df.select([
        F.nullif(F.col(f.name), F.lit("")).alias(f.name) if isinstance(f.dataType, StringType)
        else F.col(f.name)
        for f in df.schema.fields
    ])


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that has fewer partitions than the cluster has cores, round-robin.

    A large table already arrives in many file splits and is left alone.  A
    small one (a single file is a single task) would otherwise run a long
    chain of broadcast joins on one core.  Round-robin keeps a hot key from
    landing in one task, which hash partitioning on it would not.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(2 * cores) if df.rdd.getNumPartitions() < cores else df


class SchemaMismatch(ValueError):
    """A file's columns or types differ from the declared schema."""


def check_schema(spark: SparkSession, path: str, schema: StructType) -> None:
    """Fail when the file's own schema differs from the declared one.

    Only the Parquet footer is read; names and types must match in order.
    """
    found = spark.read.parquet(path).schema
    want = [(f.name, f.dataType.simpleString()) for f in schema.fields]
    got = [(f.name, f.dataType.simpleString()) for f in found.fields]
    if want != got:
        missing = sorted(set(want) - set(got))
        extra = sorted(set(got) - set(want))
        raise SchemaMismatch(f"{path}: schema differs; expected but absent {missing}, unexpected {extra}")


def scan_table(spark: SparkSession, path: str, schema: StructType, *,
               empty_as_null: bool = True, validate: bool = False, where: Column | None = None) -> DataFrame:
    """Read a Parquet table under a declared schema.

    ``validate`` checks the file footer first, so a file with other columns
    or types fails instead of being read as NULLs.  ``where`` is applied to
    the stored values before ``''`` becomes NULL, so string predicates reach
    the Parquet reader as pushed filters; use it only for predicates that
    reject ``''`` and NULL alike (equality to a non-empty value, a prefix).
    """
    if validate:
        check_schema(spark, path, schema)
    df = spark.read.schema(schema).parquet(path)
    if where is not None:
        df = df.filter(where)
    return empty_to_null(df) if empty_as_null else df


def read_table(spark: SparkSession, root: str, name: str, *, empty_as_null: bool = True,
               validate: bool = False, where: Column | None = None) -> DataFrame:
    """Read the case table ``name`` from the folder ``root``."""
    return scan_table(spark, table_path(root, name), table_schema(name),
                      empty_as_null=empty_as_null, validate=validate, where=where)


class Tables:
    """Lazy access to the case tables under one root: ``Tables(spark, root).trail``."""

    ALIASES = {
        "entity": "case_entity", "replica": "entity_replica", "activity": "case_activity",
        "trail": "assign_trail", "module": "case_module", "balance": "module_balance",
        "indicators": "case_indicators", "roles": "staff_role", "requests": "trail_requests",
        "logs": "job_logs", "sessions": "db_sessions", "due_dates": "due_dates",
    }

    def __init__(self, spark: SparkSession, root: str, *, empty_as_null: bool = True):
        self.spark = spark
        self.root = root
        self.empty_as_null = empty_as_null

    def table(self, name: str, where: Column | None = None) -> DataFrame:
        return read_table(self.spark, self.root, self.ALIASES.get(name, name),
                          empty_as_null=self.empty_as_null, where=where)

    def __getattr__(self, name: str) -> DataFrame:
        if name in self.ALIASES:
            return self.table(name)
        raise AttributeError(name)
