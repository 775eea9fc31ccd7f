"""Model refresh: build and store every silver and gold table in
dependency order.

Each stored model is read back by its consumers, so a later stage starts
from files rather than from the whole lineage: a lost executor only
recomputes the current stage, and a rerun after a stop rebuilds the same
tables (every write replaces its table in full, as a new version).

``tables`` maps raw table names to DataFrames: the sales and purchasing
extracts (vbak, vbap, vbep, likp, lips, vbrk, vbrp, ekko, ekpo, eket,
ekbe, tcurr) and the master and code tables (tcurx, kna1, adrc, lfa1,
mara, makt, t134, t134t, t005, t005t, t001, t002, tvko, tvkot, tvtw, tvtwt,
tspa, tspat, tvlst, tvfst, t024, t024e, t009, t009b, konv, vbpa).
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erpflow.operators import currency, fiscal, marts, master_data, procurement, quality, sales, sales_values, vendors
from erpflow.params import DEFAULT_PARAMS, RunParams
from erpflow.sources.raw import conform_all
from erpflow.sources.store import read_model, write_model

SALES_DIMENSIONS = (
    "customers", "materials", "countries", "sales_organizations", "distribution_channels", "divisions",
    "delivery_block_reasons", "billing_block_reasons",
)
VENDOR_DIMENSIONS = (
    "vendors", "companies", "purchasing_organizations", "purchasing_groups", "languages", "materials",
    "material_types",
)


STORED_AT_ONCE = 4


class Warehouse:
    """Writes models under a root folder and reads them back."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.built: list[tuple[str, str]] = []

    def store(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        self.built.append((layer, name))
        return write_model(df, self.root, layer, name)

    def store_all(self, layer: str, models: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Store models that don't depend on each other, several at once: a small
        table leaves most of a cluster idle."""
        with ThreadPoolExecutor(STORED_AT_ONCE) as pool:
            stored = list(pool.map(lambda name: write_model(models[name], self.root, layer, name), models))
        self.built += [(layer, name) for name in models]
        return dict(zip(models, stored))

    def read(self, layer: str, name: str) -> DataFrame:
        return read_model(self.spark, self.root, layer, name)

    def summary(self) -> DataFrame:
        """One row per stored model with its row count (footer metadata)."""
        rows = [(layer, name, self.read(layer, name).count()) for layer, name in self.built]
        return self.spark.createDataFrame(rows, "layer string, model string, rows bigint")


def build_currency(wh: Warehouse, t: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    models = {"currency_factors": currency.currency_factors(t["tcurx"]), "rate_intervals": currency.rate_intervals(t["tcurr"])}
    return wh.store_all("silver", models)


def build_master_data(wh: Warehouse, t: Mapping[str, DataFrame], vendor_addresses: DataFrame | None = None,
                      names: tuple[str, ...] | None = None) -> dict[str, DataFrame]:
    """Store the master-data tables (all, or those in ``names``)."""
    builders = {
        "customers": lambda: master_data.customers(t["kna1"], t["adrc"]),
        "vendors": lambda: master_data.vendors(
            t["lfa1"], vendor_addresses if vendor_addresses is not None else t["adrc"]
        ),
        "materials": lambda: master_data.materials(t["mara"], t["makt"]),
        "material_types": lambda: master_data.material_types(t["t134"], t["t134t"]),
        "countries": lambda: master_data.countries(t["t005"], t["t005t"]),
        "sales_organizations": lambda: master_data.sales_organizations(t["tvko"], t["t001"], t["tvkot"]),
        "distribution_channels": lambda: master_data.distribution_channels(t["tvtw"], t["tvtwt"]),
        "divisions": lambda: master_data.divisions(t["tspa"], t["tspat"]),
        "companies": lambda: master_data.companies(t["t001"]),
        "purchasing_organizations": lambda: master_data.purchasing_organizations(t["t024e"]),
        "purchasing_groups": lambda: master_data.purchasing_groups(t["t024"]),
        "languages": lambda: master_data.languages(t["t002"]),
        "delivery_block_reasons": lambda: master_data.delivery_block_reasons(t["tvlst"]),
        "billing_block_reasons": lambda: master_data.billing_block_reasons(t["tvfst"]),
    }
    wanted = names if names is not None else tuple(builders)
    return wh.store_all("silver", {name: builders[name]() for name in wanted})


def build_fiscal(wh: Warehouse, t: Mapping[str, DataFrame], params: RunParams) -> DataFrame:
    """The fiscal date dimension; with ``ekko`` it also covers every year of a purchase order."""
    years = ()
    if "ekko" in t:
        rows = t["ekko"].select(F.year("bedat").alias("year")).where("year between 1 and 9999").distinct().collect()
        years = tuple(sorted(r.year for r in rows))
    dim = fiscal.fiscal_calendar(t["t009"], t["t009b"], params.as_of, extra_years=years)
    return wh.store(dim, "silver", "fiscal_date_dimension")


def build_sales_silver(wh: Warehouse, t: Mapping[str, DataFrame], factors: DataFrame,
                       corrected: bool = False) -> dict[str, DataFrame]:
    parts = wh.store_all("silver", {
        "pricing_conditions": sales.pricing_conditions(t["konv"]),
        "confirmed_quantities": sales.confirmed_quantities(t["vbep"]),
        "item_partners": sales.item_partners(t["vbpa"], t["kna1"]),
        "header_partners": sales.header_partners(t["vbpa"], t["kna1"]),
    })
    pricing, confirmed, *partners = parts.values()
    documents = wh.store_all("silver", {
        "sales_orders": sales.sales_orders(t["vbak"], t["vbap"], confirmed, *partners, pricing, factors),
        "deliveries": sales.deliveries(t["likp"], t["lips"], factors),
        "billing": sales.billing(t["vbrk"], t["vbrp"], pricing, factors, corrected=corrected),
        "one_touch_orders": sales.one_touch_orders(t["vbap"], t["vbep"], t["lips"], t["vbrp"]),
    })
    # The marts keep invoice items whose header is missing, which the billing table drops.
    return {**parts, **documents, "invoices": sales_values.valued_invoice_items(t["vbrk"], t["vbrp"], pricing, factors)}


SALES_MARTS = ("sales_fulfilment_mart", "sales_fulfilment_mart_localized")


def build_sales_marts(wh: Warehouse, silver: Mapping[str, DataFrame], md: Mapping[str, DataFrame], params: RunParams,
                      which: tuple[str, ...] = SALES_MARTS) -> dict[str, DataFrame]:
    """The sales marts (both, or those in ``which``) from the cleaned sales
    tables, then the not-null report over the marts built."""
    dims = {name: md[name] for name in SALES_DIMENSIONS}
    out = {}
    for name in which:
        languages = params.languages if name == "sales_fulfilment_mart_localized" else None
        mart = marts.sales_fulfilment(silver, dims, languages=languages, corrected=params.corrected)
        out[name] = wh.store(mart, "gold", name)
    reports = [quality.not_null_report(out[name], name, marts.MART_KEY_COLUMNS) for name in which]
    out["sales_quality_report"] = wh.store(reduce(DataFrame.unionByName, reports), "gold", "sales_quality_report")
    return out


def build_procurement(wh: Warehouse, t: Mapping[str, DataFrame], factors: DataFrame,
                      params: RunParams) -> dict[str, DataFrame]:
    wh.store_all("gold", {"po_schedule_mart": procurement.po_schedule(t["eket"])})
    docs = wh.store_all("silver", {
        "purchase_documents": procurement.purchase_documents(t["ekko"], t["ekpo"], factors),
        "purchase_history": procurement.purchase_history(t["ekbe"], factors),
        "po_schedule_lines": procurement.po_schedule_lines(t["ekko"], t["ekpo"], t["eket"]),
    })
    receipts = procurement.goods_receipts(docs["po_schedule_lines"], t["ekbe"], corrected=params.corrected)
    return {**docs, "goods_receipts": wh.store(receipts, "silver", "goods_receipts")}


def build_vendor_mart(wh: Warehouse, t: Mapping[str, DataFrame], md: Mapping[str, DataFrame],
                      lines: DataFrame, cur: Mapping[str, DataFrame], fiscal_days: DataFrame,
                      params: RunParams) -> DataFrame:
    rollup = vendors.po_item_rollup(lines, t["ekbe"], corrected=params.corrected)
    mart = vendors.vendor_performance(
        rollup, t["ekko"], t["ekpo"], cur["rate_intervals"], md["vendors"], md["companies"],
        md["purchasing_organizations"], md["purchasing_groups"], md["languages"], md["materials"],
        md["material_types"], fiscal_days, cur["currency_factors"], params,
    )
    return wh.store(mart, "gold", "vendor_performance_mart")


def refresh_models(spark: SparkSession, tables: Mapping[str, DataFrame], warehouse: str,
                   params: RunParams = DEFAULT_PARAMS, vendor_addresses: DataFrame | None = None) -> DataFrame:
    """Rebuild every stored table in dependency order; returns one row per
    stored model with its row count.

    A table without a column that the models need, or with one of another
    type, raises ``SourceSchemaError`` before anything is written.
    """
    tables = conform_all(tables)
    wh = Warehouse(spark, warehouse)
    cur = build_currency(wh, tables)
    md = build_master_data(wh, tables, vendor_addresses)
    fiscal_days = build_fiscal(wh, tables, params)
    sales_silver = build_sales_silver(wh, tables, cur["currency_factors"], params.corrected)
    build_sales_marts(wh, sales_silver, md, params)
    proc = build_procurement(wh, tables, cur["currency_factors"], params)
    build_vendor_mart(wh, tables, md, proc["po_schedule_lines"], cur, fiscal_days, params)
    return wh.summary()
