"""Currency decimals, exchange-rate intervals and conversion.

The ERP stores amounts as if every currency had two decimals; a currency's
factor shifts them to true units.  Exchange rates are stored per inverted
date key; they become validity intervals so that a fact table can look up
its rate with an equi-join on the currency pair plus a range condition.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from erpflow.functions.dates import decode_inverted_date
from erpflow.functions.rates import apply_rate
from erpflow.params import RunParams

RATE_KEY = ("mandt", "kurst", "fcurr", "tcurr")


def currency_factors(tcurx: DataFrame) -> DataFrame:
    """Distinct ``(currkey, currfix)``, ``currfix = 10^(2 - decimals)``.

    NULL decimals count as 0.  The fraction is kept, so a three-decimal
    currency gets 0.1.  A currency listed with two different decimal counts
    gives two rows.
    """
    exp = F.lit(2) - F.coalesce(F.col("currdec").cast("int"), F.lit(0))
    return tcurx.select(
        F.col("currkey"),
        F.pow(F.lit(10.0), exp).cast("decimal(7,4)").alias("currfix"),
    ).distinct()


def scale_amounts(df: DataFrame, factors: DataFrame, currency: str, columns: Iterable[str]) -> DataFrame:
    """Multiply amount columns by the factor of the row's currency.

    Currencies without a factor keep their amounts.  The factor table has one
    row per currency code, a set bounded by the ISO code list, so it is
    broadcast.  No tenant key is used: decimals are global.
    """
    cols = list(columns)
    f = F.broadcast(factors.select(F.col("currkey").alias("__cur"), F.col("currfix").alias("__fix")))
    joined = df.join(f, F.col(currency) == F.col("__cur"), "left")
    scaled = {c: F.coalesce(F.col(c) * F.col("__fix"), F.col(c)) for c in cols}
    return joined.withColumns(scaled).drop("__cur", "__fix")


def rate_intervals(tcurr: DataFrame) -> DataFrame:
    """Validity intervals per tenant, rate type and currency pair.

    ``valid_from`` decodes the inverted date key; rows with no valid date are
    dropped.  Several rates on one day keep the greatest, so intervals never
    overlap.  ``valid_to`` is the day before the next start of the same key,
    or 1000 years after the start for the latest rate.  Both ends are
    inclusive.  The window is partitioned by the full currency-pair key, so
    each partition holds one pair's rate history.
    """
    daily = (
        tcurr.select(*RATE_KEY, decode_inverted_date("gdatu").alias("valid_from"), "ukurs")
        .where(F.col("valid_from").isNotNull())
        .groupBy(*RATE_KEY, "valid_from")
        .agg(F.max("ukurs").alias("ukurs"))
    )
    w = Window.partitionBy(*RATE_KEY).orderBy("valid_from")
    nxt = F.lead("valid_from").over(w)
    return daily.select(
        *RATE_KEY,
        "valid_from",
        F.coalesce(F.date_sub(nxt, 1), F.add_months("valid_from", 12000)).alias("valid_to"),
        F.col("ukurs").cast("decimal(9,5)").alias("ukurs"),
    )


def lookup_rate(
    df: DataFrame,
    intervals: DataFrame,
    *,
    client: str,
    source_currency: str,
    date: str,
    rate_type: str,
    target_currency,
    rate_alias: str = "rate",
) -> DataFrame:
    """Left-join each row to the rate whose interval holds its date.

    ``target_currency`` is a column name of ``df`` or a literal code wrapped
    in ``F.lit``.  Rows without a rate keep NULL.  There is no same-currency
    or cross-rate rule.  The join is an equi-join on tenant and currency pair
    with the date range as residual condition.  The interval table is
    broadcast after its row count is checked (rate tables do not grow with
    the documents); beyond the bound it is a shuffle join with skew
    splitting.
    """
    from erpflow.operators.joins import broadcast_if_bounded

    tgt = F.col(target_currency) if isinstance(target_currency, str) else target_currency
    r = intervals.where(F.col("kurst") == rate_type).select(
        F.col("mandt").alias("__r_mandt"),
        F.col("fcurr").alias("__r_fcurr"),
        F.col("tcurr").alias("__r_tcurr"),
        F.col("valid_from").alias("__r_from"),
        F.col("valid_to").alias("__r_to"),
        F.col("ukurs").alias(rate_alias),
    )
    r = broadcast_if_bounded(r)
    cond = (
        (F.col(client) == F.col("__r_mandt"))
        & (F.col(source_currency) == F.col("__r_fcurr"))
        & (tgt == F.col("__r_tcurr"))
        & F.col(date).between(F.col("__r_from"), F.col("__r_to"))
    )
    return df.join(r, cond, "left").drop("__r_mandt", "__r_fcurr", "__r_tcurr", "__r_from", "__r_to")


def convert_currency(
    df: DataFrame,
    intervals: DataFrame,
    *,
    client: str,
    rate_type: str,
    source_currency: str,
    target_currency,
    date: str,
    amount: str,
    output: str = "converted_amount",
) -> DataFrame:
    """Convert one amount column with the rate valid on the row's date;
    rows without a rate keep a NULL result."""
    df = lookup_rate(df, intervals, client=client, source_currency=source_currency, date=date,
                     rate_type=rate_type, target_currency=target_currency)
    return df.withColumn(output, apply_rate(amount, "rate"))


def _params_row(spark: SparkSession, params: RunParams) -> DataFrame:
    return spark.range(1).select(
        F.lit(params.client).alias("client"),
        F.lit(params.rate_type).alias("rate_type"),
        F.lit(params.from_currency).alias("from_currency"),
        F.lit(params.to_currency).alias("to_currency"),
        F.lit(params.conversion_date).alias("conversion_date"),
        F.lit(params.amount).cast("decimal(15,2)").alias("amount"),
    )


def _matching_intervals(intervals: DataFrame, params: RunParams) -> DataFrame:
    return intervals.where(
        (F.col("mandt") == params.client)
        & (F.col("kurst") == params.rate_type)
        & (F.col("fcurr") == params.from_currency)
        & (F.col("tcurr") == params.to_currency)
        & F.lit(params.conversion_date).between(F.col("valid_from"), F.col("valid_to"))
    )


def conversion_quote(spark: SparkSession, intervals: DataFrame, params: RunParams) -> DataFrame:
    """Always one row: the parameters, the matching rate and interval, and
    the converted amount; NULLs when no interval holds the date."""
    match = _matching_intervals(intervals, params).select(
        F.lit(1).alias("__k"), F.col("ukurs").alias("rate"), "valid_from", "valid_to"
    )
    quote = _params_row(spark, params).withColumn("__k", F.lit(1))
    out = quote.join(F.broadcast(match), "__k", "left")
    return out.select(
        "client",
        "rate_type",
        "from_currency",
        "to_currency",
        "conversion_date",
        "amount",
        "rate",
        "valid_from",
        "valid_to",
        apply_rate("amount", "rate").alias("converted_amount"),
    )


def converted_amounts(intervals: DataFrame, params: RunParams) -> DataFrame:
    """One row per interval holding the conversion date (at most one)."""
    amount = F.lit(params.amount).cast("decimal(15,2)")
    return _matching_intervals(intervals, params).select(
        "valid_from",
        "valid_to",
        F.col("ukurs").alias("rate"),
        apply_rate(amount, "ukurs").alias("converted_amount"),
    )
