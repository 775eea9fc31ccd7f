"""Raw ERP extracts: required columns, types, keys and a checked reader.

Each raw table is one Parquet dataset named after the ERP table.  Column
names are the ERP field names in lower case and are matched
case-insensitively.  Identifiers are zero-padded strings and never numbers.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, _parse_datatype_string


class SourceSchemaError(ValueError):
    """A raw table lacks a required column or holds it with the wrong type."""


_M = "decimal(15,2)"  # stored amount
_Q = "decimal(15,3)"  # quantity
_P = "decimal(3,1)"  # percentage
_R = "decimal(9,5)"  # exchange rate
_D = "date"
_TS = "timestamp_ntz"


def _cols(spec: str, **typed: str) -> tuple[tuple[str, str], ...]:
    """Column list in table order; unnamed types default to string."""
    return tuple((name, typed.get(name, "string")) for name in spec.split())


# Required columns of every raw table, in table order, with their types.
RAW_SCHEMAS: dict[str, tuple[tuple[str, str], ...]] = {
    "vbak": _cols(
        "mandt vbeln erdat erzet vbtyp auart waerk vkorg vtweg spart knumv vdatu kunnr kurst bstnk vgbel netwr gbstk lfgsk",
        erdat=_D, vdatu=_D, netwr=_M,
    ),
    "vbap": _cols(
        "mandt vbeln posnr matnr arktx erdat abgru meins waerk kwmeng netpr netwr wavwr mwsbp vgbel vgpos vgtyp vstel werks recordstamp",
        erdat=_D, kwmeng=_Q, netpr=_M, netwr=_M, wavwr=_M, mwsbp=_M, recordstamp=_TS,
    ),
    "vbep": _cols("mandt vbeln posnr etenr edatu wmeng bmeng", edatu=_D, wmeng=_Q, bmeng=_Q),
    "likp": _cols(
        "mandt vbeln vbtyp lfart vstel kunnr waerk netwr erdat lfdat wadat wadat_ist podat potim fkdat lifsk faksk",
        netwr=_M, erdat=_D, lfdat=_D, wadat=_D, wadat_ist=_D, podat=_D, fkdat=_D,
    ),
    "lips": _cols(
        "mandt vbeln posnr matnr vgbel vgpos lfimg meins netpr netwr wavwr shkzg ntgew brgew volum erdat aedat recordstamp",
        lfimg=_Q, netpr=_M, netwr=_M, wavwr=_M, ntgew=_Q, brgew=_Q, volum=_Q, erdat=_D, aedat=_D, recordstamp=_TS,
    ),
    "vbrk": _cols(
        "mandt vbeln fkart vbtyp fkdat waerk knumv kunag netwr mwsbk erdat",
        fkdat=_D, netwr=_M, mwsbk=_M, erdat=_D,
    ),
    "vbrp": _cols(
        "mandt vbeln posnr aubel aupos vgbel vgpos vgtyp matnr fkimg netwr mwsbp volum brgew ntgew",
        fkimg=_Q, netwr=_M, mwsbp=_M, volum=_Q, brgew=_Q, ntgew=_Q,
    ),
    "ekko": _cols("mandt ebeln bukrs bsart statu aedat bedat lifnr ekorg ekgrp waers", aedat=_D, bedat=_D),
    "ekpo": _cols(
        "mandt ebeln ebelp loekz matnr txz01 mtart matkl werks menge meins untto uebto elikz pstyp netpr netwr brtwr zwert effwr gnetwr bonba",
        menge=_Q, untto=_P, uebto=_P, netpr=_M, netwr=_M, brtwr=_M, zwert=_M, effwr=_M, gnetwr=_M, bonba=_M,
    ),
    "eket": _cols("mandt ebeln ebelp etenr eindt bedat menge", eindt=_D, bedat=_D, menge=_Q),
    "ekbe": _cols(
        "mandt ebeln ebelp zekkn vgabe gjahr belnr buzei bewtp bwart budat bldat cpudt menge waers dmbtr wrbtr shkzg",
        budat=_D, bldat=_D, cpudt=_D, menge=_Q, dmbtr=_M, wrbtr=_M,
    ),
    "tcurr": _cols("mandt kurst fcurr tcurr gdatu ukurs", ukurs=_R),
}

# Columns that the models read from each master and code table.
MASTER_SCHEMAS: dict[str, tuple[tuple[str, str], ...]] = {
    "kna1": _cols("mandt kunnr name1 land1 ort01 pstlz regio adrnr"),
    "adrc": _cols("client addrnumber date_from nation date_to post_code1 region", date_from=_D, date_to=_D),
    "lfa1": _cols("mandt lifnr name1 land1 adrnr"),
    "mara": _cols("mandt matnr spart mtart"),
    "makt": _cols("mandt matnr spras maktx"),
    "t134": _cols("mandt mtart mtref mbref"),
    "t134t": _cols("mandt mtart spras mtbez"),
    "t005": _cols("mandt land1 intca"),
    "t005t": _cols("mandt land1 spras landx"),
    "t001": _cols("mandt bukrs butxt land1 waers periv"),
    "t002": _cols("spras laspez lahq laiso"),
    "tvko": _cols("mandt vkorg waers bukrs"),
    "tvkot": _cols("mandt vkorg spras vtext"),
    "tvtw": _cols("mandt vtweg"),
    "tvtwt": _cols("mandt vtweg spras vtext"),
    "tspa": _cols("mandt spart"),
    "tspat": _cols("mandt spart spras vtext"),
    "tvlst": _cols("mandt lifsp spras vtext"),
    "tvfst": _cols("mandt faksp spras vtext"),
    "t024": _cols("mandt ekgrp eknam"),
    "t024e": _cols("mandt ekorg ekotx bukrs"),
    "tcurx": _cols("currkey currdec", currdec="int"),
    "t009": _cols("mandt periv xkale xjabh"),
    "t009b": _cols("mandt periv bdatj bumon butag poper reljr"),
    "konv": _cols("mandt knumv kposn kschl krech koaid kinak kfkiv kwert", kwert=_M),
    "vbpa": _cols("mandt vbeln posnr parvw kunnr"),
}

# Document key of every raw table, tenant first.
RAW_KEYS: dict[str, tuple[str, ...]] = {
    "vbak": ("mandt", "vbeln"),
    "vbap": ("mandt", "vbeln", "posnr"),
    "vbep": ("mandt", "vbeln", "posnr", "etenr"),
    "likp": ("mandt", "vbeln"),
    "lips": ("mandt", "vbeln", "posnr"),
    "vbrk": ("mandt", "vbeln"),
    "vbrp": ("mandt", "vbeln", "posnr"),
    "ekko": ("mandt", "ebeln"),
    "ekpo": ("mandt", "ebeln", "ebelp"),
    "eket": ("mandt", "ebeln", "ebelp", "etenr"),
    "ekbe": ("mandt", "ebeln", "ebelp", "vgabe", "gjahr", "belnr", "buzei"),
    "tcurr": ("mandt", "kurst", "fcurr", "tcurr", "gdatu"),
}


def _type(name: str) -> DataType:
    return _parse_datatype_string(name)


def _match(df: DataFrame, required: Iterable[tuple[str, str]]):
    """Pair each required column with the actual field (case-insensitive)."""
    fields = {f.name.lower(): f for f in df.schema.fields}
    for col, typ in required:
        yield col, typ, fields.get(col.lower())


def conform(df: DataFrame, table: str, schema: Mapping[str, tuple[tuple[str, str], ...]] = RAW_SCHEMAS) -> DataFrame:
    """Check required columns and types; rename to lower case and cast.

    Raises ``SourceSchemaError`` listing every missing or mistyped column, so
    a refresh stops before any model is built.  Extra columns pass through.
    """
    problems = []
    renames = {}
    for col, typ, field in _match(df, schema[table]):
        if field is None:
            problems.append(f"{table}.{col} is missing")
        elif field.dataType != _type(typ):
            problems.append(f"{table}.{col} is {field.dataType.simpleString()}, expected {typ}")
        elif field.name != col:
            renames[field.name] = col
    if problems:
        raise SourceSchemaError("; ".join(problems))
    if renames:
        df = df.withColumnsRenamed(renames)
    casts = {col: F.col(col).cast(typ) for col, typ in schema[table]}
    return df.withColumns(casts)


def conform_all(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Every known table of ``tables`` as by ``conform``; the error names the
    problems of all tables.  Other tables pass through."""
    schemas = {**RAW_SCHEMAS, **MASTER_SCHEMAS}
    out, problems = dict(tables), []
    for name in tables.keys() & schemas.keys():
        try:
            out[name] = conform(tables[name], name, schemas)
        except SourceSchemaError as err:
            problems.append(str(err))
    if problems:
        raise SourceSchemaError("; ".join(sorted(problems)))
    return out


def read_source(spark: SparkSession, source_dir: str, table: str, *, validate: bool = True) -> DataFrame:
    """Scan one raw table ``{source_dir}/{table}.parquet``.

    With ``validate`` the required columns are checked and cast to the listed
    types (a no-op cast when the file already holds them, so the scan keeps
    its pushed filters and pruned read schema).
    """
    df = spark.read.parquet(f"{source_dir}/{table}.parquet")
    if validate and table in RAW_SCHEMAS:
        df = conform(df, table)
    return df


def load_sources(spark: SparkSession, source_dir: str, tables: Iterable[str] | None = None) -> dict[str, DataFrame]:
    """Read and validate several raw tables; fails on the first bad schema."""
    names = list(tables) if tables is not None else list(RAW_SCHEMAS)
    return {name: read_source(spark, source_dir, name) for name in names}


def _table_report(df: DataFrame, table: str, required) -> DataFrame:
    """One row per required column: presence, type, NULL and row counts."""
    matched = list(_match(df, required))
    aggs: list[Column] = [F.count(F.lit(1)).alias("total_rows")]
    for i, (_, _, field) in enumerate(matched):
        if field is not None:
            aggs.append(F.count_if(F.col(f"`{field.name}`").isNull()).alias(f"n{i}"))
    counts = df.agg(*aggs)
    rows = []
    for i, (col, typ, field) in enumerate(matched):
        present = field is not None
        type_ok = present and field.dataType == _type(typ)
        rows.append(
            F.struct(
                F.lit(table).alias("table_name"),
                F.lit(col).alias("column_name"),
                F.lit(present).alias("present"),
                F.lit(type_ok).alias("type_ok"),
                (F.col(f"n{i}") if present else F.lit(None)).cast("bigint").alias("null_rows"),
                F.col("total_rows").cast("bigint").alias("total_rows"),
            )
        )
    return counts.select(F.inline(F.array(*rows)))


def source_validation_report(
    spark: SparkSession,
    source_dir: str,
    tables: Iterable[str] | None = None,
    schema: Mapping[str, tuple[tuple[str, str], ...]] = RAW_SCHEMAS,
) -> DataFrame:
    """Required-column report over raw tables, read without validation.

    Each table is scanned once for its row count and the NULL counts of all
    its present required columns; the per-table results are unioned.
    """
    names = list(tables) if tables is not None else list(schema)
    return validation_report({name: spark.read.parquet(f"{source_dir}/{name}.parquet") for name in names}, schema)


def validation_report(
    tables: Mapping[str, DataFrame], schema: Mapping[str, tuple[tuple[str, str], ...]] = MASTER_SCHEMAS
) -> DataFrame:
    """The required-column report over tables that are read already."""
    parts = [_table_report(df, name, schema[name]) for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
