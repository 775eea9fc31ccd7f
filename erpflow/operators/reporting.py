"""Approximate reporting aggregates for large tables.

Percentiles and distinct counts use Spark's mergeable sketches
(``percentile_approx``, HyperLogLog++), so partial results combine
map-side and no group is ever held in memory as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erpflow.operators.sales import delivery_delay


def delivery_delay_quantiles(likp: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of goods-issue delay in days per tenant,
    shipping point and month of the planned goods issue.

    ``percentile_approx`` returns a value of the group whose rank is within
    ``n / accuracy`` of the exact rank.
    """
    df = likp.where(F.col("wadat").isNotNull() & F.col("wadat_ist").isNotNull()).select(
        "mandt", "vstel", F.trunc("wadat", "month").alias("month"), delivery_delay("wadat", "wadat_ist").alias("delay")
    )
    out = df.groupBy("mandt", "vstel", "month").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("delay", 0.5, accuracy).alias("p50"),
        F.percentile_approx("delay", 0.9, accuracy).alias("p90"),
    )
    return out.select(
        "mandt", "vstel", "month", F.col("n").cast("bigint"), F.col("p50").cast("int"), F.col("p90").cast("int")
    )


def distinct_customers_by_month(vbak: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Orders and estimated distinct ordering customers per tenant, sales
    organization and month of creation."""
    out = vbak.groupBy("mandt", "vkorg", F.trunc("erdat", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.approx_count_distinct("kunnr", rsd).alias("customers"),
    )
    return out.select("mandt", "vkorg", "month", F.col("orders").cast("bigint"), F.col("customers").cast("bigint"))
