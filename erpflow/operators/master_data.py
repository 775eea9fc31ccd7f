"""Master data: customers, vendors, materials and code tables with texts.

Text tables hold one row per key and language; joins to them keep that
grain, so a dimension with two languages gives two rows per key.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN_END = dt.date(9999, 12, 31)


def customers(kna1: DataFrame, adrc: DataFrame) -> DataFrame:
    """Customers with their current address (valid to 9999-12-31).

    Postal code and region fall back to the address.  The address nation is
    not filtered, so several current versions give several rows; a customer
    without one keeps one row with NULL address fields.
    """
    addr = adrc.where(F.col("date_to") == F.lit(OPEN_END)).select(
        F.col("client").alias("__client"),
        F.col("addrnumber").alias("__addr"),
        "nation",
        F.col("post_code1").alias("__post_code1"),
        F.col("region").alias("__region"),
        F.col("date_from").alias("address_valid_from"),
        F.col("date_to").alias("address_valid_to"),
    )
    cond = (F.col("mandt") == F.col("__client")) & (F.col("adrnr") == F.col("__addr"))
    df = kna1.join(addr, cond, "left")
    return df.withColumns(
        {
            "post_code": F.coalesce(F.col("pstlz"), F.col("__post_code1")),
            "region": F.coalesce(F.col("regio"), F.col("__region")),
        }
    ).drop("__client", "__addr", "__post_code1", "__region")


def vendors(lfa1: DataFrame, adrc: DataFrame) -> DataFrame:
    """Vendors joined to every version of their address (inner join)."""
    addr = adrc.select(
        F.col("client").alias("__client"),
        F.col("addrnumber").alias("__addr"),
        "date_from",
        "date_to",
        "nation",
        *[c for c in adrc.columns if c not in ("client", "addrnumber", "date_from", "date_to", "nation")
          and c not in lfa1.columns],
    )
    cond = (F.col("mandt") == F.col("__client")) & (F.col("adrnr") == F.col("__addr"))
    return lfa1.join(addr, cond, "inner").drop("__client", "__addr")


def _texts(base: DataFrame, texts: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join a base table to its text table; the text's language wins."""
    base_cols = [c for c in base.columns if c != "spras"]
    text_cols = [c for c in texts.columns if c not in keys and (c == "spras" or c not in base_cols)]
    return base.select(*base_cols).join(texts.select(*keys, *text_cols), keys, how)


def materials(mara: DataFrame, makt: DataFrame) -> DataFrame:
    """One row per material and text language; materials without text drop out."""
    return _texts(mara, makt, ["mandt", "matnr"])


def material_types(t134: DataFrame, t134t: DataFrame) -> DataFrame:
    """One row per material type and language."""
    return _texts(t134, t134t, ["mandt", "mtart"])


def countries(t005: DataFrame, t005t: DataFrame) -> DataFrame:
    """One row per country and text language (the text's language wins)."""
    return _texts(t005, t005t, ["mandt", "land1"])


def sales_organizations(tvko: DataFrame, t001: DataFrame, tvkot: DataFrame) -> DataFrame:
    """Sales organizations with optional company and required text."""
    company = t001.select("mandt", "bukrs", "butxt", F.col("waers").alias("company_currency"))
    df = tvko.join(company, ["mandt", "bukrs"], "left")
    return df.join(tvkot.select("mandt", "vkorg", "spras", "vtext"), ["mandt", "vkorg"], "inner")


def distribution_channels(tvtw: DataFrame, tvtwt: DataFrame) -> DataFrame:
    return tvtw.select("mandt", "vtweg").join(tvtwt.select("mandt", "vtweg", "spras", "vtext"),
                                              ["mandt", "vtweg"], "inner")


def divisions(tspa: DataFrame, tspat: DataFrame) -> DataFrame:
    """Divisions with their texts; a division without text keeps one row."""
    return tspa.select("mandt", "spart").join(tspat.select("mandt", "spart", "spras", "vtext"),
                                              ["mandt", "spart"], "left")


def companies(t001: DataFrame) -> DataFrame:
    return t001.select("mandt", "bukrs", "butxt", "land1", "waers", "periv")


def purchasing_organizations(t024e: DataFrame) -> DataFrame:
    return t024e.select("mandt", "ekorg", "ekotx", "bukrs")


def purchasing_groups(t024: DataFrame) -> DataFrame:
    return t024.select("mandt", "ekgrp", "eknam")


def languages(t002: DataFrame, keep: Iterable[str] | None = None) -> DataFrame:
    """Language keys with ISO codes, limited to ``keep`` unless it is empty."""
    df = t002.select("spras", "laspez", "lahq", "laiso")
    keep = list(keep or [])
    return df.where(F.col("spras").isin(keep)) if keep else df


def delivery_block_reasons(tvlst: DataFrame) -> DataFrame:
    return tvlst.select("mandt", "lifsp", "spras", "vtext")


def billing_block_reasons(tvfst: DataFrame) -> DataFrame:
    return tvfst.select("mandt", "faksp", "spras", "vtext")
