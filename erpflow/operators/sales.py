"""Sales facts: pricing, confirmations, partners, orders, deliveries,
invoices and one-touch order items.

Many-per-item sources (conditions, schedule lines, partners) are aggregated
to the item before any join, which fixes the grain and lets Spark combine
map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erpflow.functions.dates import with_date_parts

ITEM_KEY = ("mandt", "vbeln", "posnr")
RETURN_CATEGORIES = ("H", "K", "N", "O", "T", "6")  # document categories that negate a delivery
RETURN_ITEM_FLAGS = ("B", "S", "X")  # shkzg values of a returns item
PARTNER_ROLES = (("AG", "sold_to"), ("WE", "ship_to"), ("RE", "bill_to"), ("RG", "payer"))
HEADER_ITEM = "000000"


def header_item(header: DataFrame, item: DataFrame, keys: tuple[str, ...], suffix: str = "_hdr") -> DataFrame:
    """Inner-join header to item on keys; header columns that clash get a suffix."""
    item_cols = set(item.columns)
    renamed = {c: c + suffix for c in header.columns if c in item_cols and c not in keys}
    return item.join(header.withColumnsRenamed(renamed), list(keys), "inner")


def pricing_conditions(konv: DataFrame) -> DataFrame:
    """Five condition sums per pricing document and item.

    Active means ``kinak`` is NULL (a blank marks it inactive).  Each sum is
    NULL when no condition of the item matches.
    """
    active = F.col("kinak").isNull()
    priced = (F.col("krech") == "C") & (F.col("koaid") == "B")

    def total(cond: Column, name: str) -> Column:
        return F.sum(F.when(cond, F.col("kwert"))).alias(name)

    return konv.groupBy("mandt", "knumv", "kposn").agg(
        total(priced & active, "list_price"),
        total(priced & (F.col("kschl") == "PB00"), "adjusted_price"),
        total((F.col("koaid") == "A") & active, "discount"),
        total((F.col("kfkiv") == "X") & (F.col("koaid") == "B") & active, "intercompany_price"),
        total((F.col("koaid") == "C") & active, "rebate"),
    )


def confirmed_quantities(vbep: DataFrame) -> DataFrame:
    """Confirmed quantity and schedule-line count per order item.

    Exact duplicate lines count each time; NULL quantities are skipped.
    """
    return vbep.groupBy(*ITEM_KEY).agg(
        F.sum("bmeng").alias("confirmed"), F.count(F.lit(1)).alias("lines")
    )


def _partner_pivot(vbpa: DataFrame, kna1: DataFrame, keys: list[str]) -> DataFrame:
    """Pivot partner roles into columns; number and name are maxima taken
    separately, so they may belong to different customers."""
    customers = kna1.select("mandt", "kunnr", F.col("name1").alias("__name"))
    partners = vbpa.select(*keys, "parvw", "kunnr").join(customers, ["mandt", "kunnr"], "inner")
    aggs = []
    for role, name in PARTNER_ROLES:
        is_role = F.col("parvw") == role
        aggs.append(F.max(F.when(is_role, F.col("kunnr"))).alias(name))
        aggs.append(F.max(F.when(is_role, F.col("__name"))).alias(f"{name}_name"))
    return partners.groupBy(*keys).agg(*aggs)


def item_partners(vbpa: DataFrame, kna1: DataFrame) -> DataFrame:
    """Partner numbers and names per ``(mandt, vbeln, posnr)`` as stored;
    partners whose customer is unknown are dropped."""
    return _partner_pivot(vbpa, kna1, list(ITEM_KEY))


def header_partners(vbpa: DataFrame, kna1: DataFrame) -> DataFrame:
    """The partner pivot over header-level rows (item NULL or 000000), one
    row per sales document."""
    header_rows = vbpa.where(F.col("posnr").isNull() | (F.col("posnr") == HEADER_ITEM))
    return _partner_pivot(header_rows, kna1, ["mandt", "vbeln"])


def sales_orders(
    vbak: DataFrame,
    vbap: DataFrame,
    confirmed: DataFrame,
    items_partners: DataFrame,
    headers_partners: DataFrame,
    pricing: DataFrame,
    factors: DataFrame,
) -> DataFrame:
    """Cleaned order item table: header x item with status, confirmed
    quantity, partners, pricing and creation-date parts.

    The header net value is scaled by the header currency and the item's
    cost and tax by the item currency; item price and value stay as stored.
    Pricing is looked up by the header's pricing document and the item
    number zero-padded to six digits.  Item partners do not fall back to the
    header's.

    Lookups are joined among themselves first, while their rows are narrow:
    the wide item rows move once to meet what belongs to the item, and once to
    meet their header.
    """
    from erpflow.operators.currency import scale_amounts

    ip = items_partners.withColumnsRenamed({c: f"item_{c}" for c in items_partners.columns if c not in ITEM_KEY})
    hp = headers_partners.withColumnsRenamed(
        {c: f"header_{c}" for c in headers_partners.columns if c not in ("mandt", "vbeln")}
    )
    header = scale_amounts(vbak, factors, "waerk", ["netwr"]).join(hp, ["mandt", "vbeln"], "left")
    items = scale_amounts(vbap, factors, "waerk", ["wavwr", "mwsbp"])
    items = items.join(confirmed.drop("lines"), list(ITEM_KEY), "left").join(ip, list(ITEM_KEY), "left")
    items = items.join(_item_prices(vbak, vbap, pricing), list(ITEM_KEY), "left")
    orders = header_item(header, items, ("mandt", "vbeln"))
    # An order has one pricing document; copies of its header may name others.
    own = F.filter("__prices", lambda price: price["__document"] == F.col("knumv"))
    orders = orders.select("*", F.inline_outer(own)).drop("__prices", "__document")
    orders = with_date_parts(orders, "erdat_hdr", ("year", "month", "week", "day"), prefix="created")
    orders = orders.withColumn("line_value", F.col("netpr") * F.col("kwmeng"))
    looked_up = [c for c in (*confirmed.columns, *ip.columns, *hp.columns) if c not in (*ITEM_KEY, "lines")]
    last = [*looked_up, *orders.columns[orders.columns.index(hp.columns[-1]) + 1 :]]
    return orders.select(*ITEM_KEY, *[c for c in orders.columns if c not in (*ITEM_KEY, *last)], *last)


def _item_prices(vbak: DataFrame, vbap: DataFrame, pricing: DataFrame) -> DataFrame:
    """The condition sums of each order item as a list ``__prices``, with the
    pricing document of each."""
    documents = vbak.select("mandt", "vbeln", "knumv").distinct()
    items = vbap.select(*ITEM_KEY).distinct().join(documents, ["mandt", "vbeln"])
    items = items.withColumn("kposn", F.lpad("posnr", 6, "0"))
    sums = [c for c in pricing.columns if c not in ("mandt", "knumv", "kposn")]
    priced = items.join(pricing, ["mandt", "knumv", "kposn"])
    return priced.groupBy(*ITEM_KEY).agg(F.collect_list(F.struct(F.col("knumv").alias("__document"), *sums)).alias("__prices"))


def delivery_delay(planned: str, actual: str) -> Column:
    """Days from planned to actual goods issue; positive is late."""
    return F.datediff(F.col(actual), F.col(planned))


def with_return_signs(df: DataFrame, category: str = "vbtyp", item_flag: str = "shkzg",
                      header_value: str = "netwr_hdr") -> DataFrame:
    """Negate the header value for return categories and weights and volume
    for returns items; ``is_return`` is X for either, else an empty string."""
    ret_doc = F.col(category).isin(*RETURN_CATEGORIES)
    ret_item = F.col(item_flag).isin(*RETURN_ITEM_FLAGS)
    signed = {
        header_value: F.when(ret_doc, -F.col(header_value)).otherwise(F.col(header_value)),
        **{c: F.when(ret_item, -F.col(c)).otherwise(F.col(c)) for c in ("ntgew", "brgew", "volum")},
        "is_return": F.when(ret_doc | ret_item, "X").otherwise(""),
    }
    return df.withColumns(signed)


def delivery_items_signed(likp: DataFrame, lips: DataFrame) -> DataFrame:
    """Delivery items with header: return flag, signed weights and header
    value, goods-issue delay and the unscaled delivered net value."""
    head = likp.select(
        "mandt", "vbeln", "vbtyp", F.col("netwr").alias("netwr_hdr"), "wadat", "wadat_ist"
    )
    items = lips.select("mandt", "vbeln", "posnr", "shkzg", "ntgew", "brgew", "volum", "lfimg", "netpr")
    df = with_return_signs(items.join(head, ["mandt", "vbeln"], "inner"))
    return df.select(
        "mandt",
        "vbeln",
        "posnr",
        "is_return",
        F.col("netwr_hdr").cast("decimal(15,2)").alias("header_net_value"),
        F.col("ntgew").cast("decimal(15,3)").alias("ntgew"),
        F.col("brgew").cast("decimal(15,3)").alias("brgew"),
        F.col("volum").cast("decimal(15,3)").alias("volum"),
        delivery_delay("wadat", "wadat_ist").alias("delay_days"),
        (F.col("lfimg") * F.col("netpr")).alias("delivered_net_value"),
    )


def deliveries(likp: DataFrame, lips: DataFrame, factors: DataFrame) -> DataFrame:
    """Cleaned delivery item table: header x item, return signs, delay,
    date parts of due and proof-of-delivery dates, scaled amounts.

    ``delivered_net_value`` is quantity x stored price, before scaling.
    """
    from erpflow.operators.currency import scale_amounts

    df = header_item(likp, lips, ("mandt", "vbeln"))
    df = df.withColumns(
        {
            "delivered_net_value": F.col("lfimg") * F.col("netpr"),
            "delay_days": delivery_delay("wadat", "wadat_ist"),
        }
    )
    df = with_return_signs(df)
    df = scale_amounts(df, factors, "waerk", ["netpr", "wavwr", "netwr", "netwr_hdr"])
    df = with_date_parts(df, "lfdat", ("year", "quarter", "month", "week", "day"))
    return with_date_parts(df, "podat", ("year", "quarter", "month", "week", "day"))


def billing_period_counts(vbrk: DataFrame, vbrp: DataFrame, date_col: str = "fkdat") -> DataFrame:
    """Invoice item rows per billing year, month and ISO week of the header
    date (NULL dates form one group), across tenants.

    Items are counted per invoice first (map-side combined) and then
    joined to their header, so the item table is never joined row by row
    for the counts.
    """
    per_invoice = vbrp.groupBy("mandt", "vbeln").agg(F.count(F.lit(1)).alias("n"))
    d = F.col(date_col)
    dated = per_invoice.join(vbrk.select("mandt", "vbeln", date_col), ["mandt", "vbeln"], "inner")
    return dated.groupBy(
        F.year(d).alias("billing_year"), F.month(d).alias("billing_month"), F.weekofyear(d).alias("billing_week")
    ).agg(F.sum("n").alias("n"))


def with_billing_counts(df: DataFrame, date_col: str = "fkdat", weekly: DataFrame | None = None) -> DataFrame:
    """Row counts per billing year, year-month and year-month-week on every
    row, across all tenants; NULL dates form one group.

    The counts are aggregated (map-side combined) and joined back on a
    null-safe key instead of a window, because a window per year would put
    a whole year in one task.  The count tables are bounded by the number
    of calendar weeks in the data and are broadcast.  ``weekly`` may supply
    precomputed week counts (``billing_period_counts``); otherwise they are
    counted from ``df``.
    """
    d = F.col(date_col)
    parts = {
        "billing_year": F.year(d),
        "billing_month": F.month(d),
        "billing_week": F.weekofyear(d),
    }
    df = df.withColumns(parts)
    if weekly is None:
        weekly = df.groupBy("billing_year", "billing_month", "billing_week").agg(F.count(F.lit(1)).alias("n"))
    yearly = weekly.groupBy("billing_year").agg(F.sum("n").alias("count_year"))
    monthly = weekly.groupBy("billing_year", "billing_month").agg(F.sum("n").alias("count_month"))
    weekly = weekly.withColumnRenamed("n", "count_week")

    def attach(left: DataFrame, counts: DataFrame, keys: list[str]) -> DataFrame:
        c = counts.withColumnsRenamed({k: f"__{k}" for k in keys})
        cond = [left[k].eqNullSafe(c[f"__{k}"]) for k in keys]
        return left.join(F.broadcast(c), cond, "left").drop(*[f"__{k}" for k in keys])

    df = attach(df, yearly, ["billing_year"])
    df = attach(df, monthly, ["billing_year", "billing_month"])
    return attach(df, weekly, ["billing_year", "billing_month", "billing_week"])


def billing_items_dated(vbrk: DataFrame, vbrp: DataFrame) -> DataFrame:
    """Invoice items with header billing date, its parts and row counts per
    year, month and week.  ``day_of_billing_date`` holds the quarter, as the
    established report does."""
    df = vbrp.select("mandt", "vbeln", "posnr").join(vbrk.select("mandt", "vbeln", "fkdat"), ["mandt", "vbeln"])
    df = with_billing_counts(df, weekly=billing_period_counts(vbrk, vbrp))
    q = F.quarter("fkdat")
    return df.select(
        "mandt",
        "vbeln",
        "posnr",
        "fkdat",
        F.col("billing_year").cast("int"),
        F.col("billing_month").cast("int"),
        F.col("billing_week").cast("int"),
        q.cast("int").alias("billing_quarter"),
        q.cast("int").alias("day_of_billing_date"),
        F.col("count_year").cast("bigint"),
        F.col("count_month").cast("bigint"),
        F.col("count_week").cast("bigint"),
    )


def billing(vbrk: DataFrame, vbrp: DataFrame, pricing: DataFrame, factors: DataFrame,
            *, corrected: bool = False) -> DataFrame:
    """Cleaned invoice item table: header x item, the rebate found by header
    pricing document and item number, scaled amounts, billing-date parts
    and the per-period row counts.  ``day_of_billing_date`` holds the
    quarter, as the established report does, or the day of the month with
    ``corrected``."""
    from erpflow.operators.currency import scale_amounts

    df = header_item(vbrk, vbrp, ("mandt", "vbeln"))
    reb = pricing.select(
        F.col("mandt").alias("__p_mandt"), F.col("knumv").alias("__p_knumv"),
        F.col("kposn").alias("__p_kposn"), "rebate",
    )
    cond = (
        (F.col("mandt") == F.col("__p_mandt"))
        & (F.col("knumv") == F.col("__p_knumv"))
        & (F.col("posnr") == F.col("__p_kposn"))
    )
    df = df.join(reb, cond, "left").drop("__p_mandt", "__p_knumv", "__p_kposn")
    df = scale_amounts(df, factors, "waerk", ["netwr", "netwr_hdr", "mwsbk", "mwsbp", "rebate"])
    df = with_billing_counts(df, weekly=billing_period_counts(vbrk, vbrp))
    day = F.dayofmonth("fkdat") if corrected else F.quarter("fkdat")
    return df.withColumns({"billing_quarter": F.quarter("fkdat"), "day_of_billing_date": day})


def one_touch_orders(vbap: DataFrame, vbep: DataFrame, lips: DataFrame, vbrp: DataFrame,
                     *, corrected: bool = False) -> DataFrame:
    """Order items processed in one touch.

    A combination of order item row, schedule line and delivery item is
    one-touch when it occurs exactly once.  Its multiplicity is the product
    of the multiplicities of its three parts (each part's grouping columns
    include the item key it joins on), so it occurs once exactly when each
    part is unique.  The item therefore qualifies when its order row is
    unique and it has at least one unique schedule line and one unique
    delivery item: three aggregates and two semi-joins, never the pairs.
    Qualifying items must be billed for exactly the ordered quantity by an
    invoice item with the same number (``corrected``: whose ordered item
    reference matches).  ``touch_count`` is the multiplicity, always 1.
    """
    order_rows = (
        vbap.groupBy("mandt", "vbeln", "posnr", "kwmeng", "netwr", "recordstamp")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") == 1)
    )
    lines = (
        vbep.groupBy("mandt", "vbeln", "posnr", "etenr", "bmeng")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") == 1)
        .select(*ITEM_KEY)
    )
    deliveries_once = (
        lips.groupBy("mandt", "vgbel", "vgpos", "vbeln", "posnr", "erdat", "aedat", "recordstamp")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") == 1)
        .select("mandt", F.col("vgbel").alias("vbeln"), F.col("vgpos").alias("posnr"))
    )
    items = (
        order_rows.join(lines, list(ITEM_KEY), "left_semi")
        .join(deliveries_once, list(ITEM_KEY), "left_semi")
        .select(*ITEM_KEY, "kwmeng")
    )
    item_ref = "aupos" if corrected else "posnr"
    invoices = vbrp.select(
        "mandt", F.col("aubel").alias("vbeln"), F.col(item_ref).alias("posnr"), "fkimg"
    )
    billed = items.join(invoices, list(ITEM_KEY), "inner").where(F.col("kwmeng") == F.col("fkimg"))
    return billed.select(
        *ITEM_KEY,
        "kwmeng",
        "fkimg",
        F.lit(1).cast("bigint").alias("touch_count"),
    ).distinct()
