"""Values of the cleaned sales and purchase tables, worked out by hand: a
currency without decimals (JPY), one with three (KWD), and a return."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from erpflow.operators import currency, procurement, sales
from tests.rows import D, frame, table

PRICES = "mandt string, knumv string, kposn string, list_price decimal(25,2), adjusted_price decimal(25,2), discount decimal(25,2), intercompany_price decimal(25,2), rebate decimal(25,2)"


@pytest.fixture(scope="module")
def factors(spark):
    return currency.currency_factors(frame(spark, "currkey string, currdec string", [("JPY", None), ("KWD", "3"), ("USD", "2")]))


@pytest.fixture(scope="module")
def pricing(spark):
    rows = [("100", "K1", "000010", *map(Decimal, ("90", "80", "5", "70", "7"))), ("200", "K1", "000010", *map(Decimal, "11111"))]
    return frame(spark, PRICES, rows)


def values(row, *columns):
    return tuple(float(v) if isinstance(v := row[c], Decimal) else v for c in columns)


def test_sales_orders(spark, factors, pricing):
    vbak = table(spark, "vbak", [{"vbeln": "1", "waerk": "JPY", "netwr": 15, "knumv": "K1", "erdat": D(2024, 12, 30)}])
    vbap = table(spark, "vbap", [
        {"vbeln": "1", "posnr": "000010", "waerk": "JPY", "kwmeng": 3, "netpr": "1.50", "netwr": "4.50", "wavwr": 2, "mwsbp": "0.45"},
        {"vbeln": "1", "posnr": "000020", "waerk": "KWD", "kwmeng": 2, "netpr": 10, "netwr": 20, "wavwr": 2, "mwsbp": 1},
        {"vbeln": "2", "posnr": "000010", "waerk": "USD", "kwmeng": 1},
    ])
    vbep = table(spark, "vbep", [{"vbeln": "1", "posnr": "000010", "etenr": e, "bmeng": q} for e, q in (("1", 1), ("2", "0.5"))])
    kna1 = frame(spark, "mandt string, kunnr string, name1 string", [("100", "C1", "One"), ("100", "C2", "Two")])
    vbpa = frame(spark, "mandt string, vbeln string, posnr string, parvw string, kunnr string", [
        ("100", "1", "000010", "AG", "C1"), ("100", "1", None, "AG", "C2"), ("100", "1", "000010", "AG", "C9"),
    ])
    df = sales.sales_orders(vbak, vbap, sales.confirmed_quantities(vbep), sales.item_partners(vbpa, kna1),
                            sales.header_partners(vbpa, kna1), pricing, factors)
    first, second = sorted(df.collect(), key=lambda r: r.posnr)
    # JPY is stored as hundredths: cost, tax and header value times 100, price and value as stored.
    assert values(first, "netwr_hdr", "wavwr", "mwsbp", "netpr", "netwr", "line_value") == (1500, 200, 45, 1.5, 4.5, 4.5)
    assert values(second, "netwr_hdr", "wavwr", "mwsbp", "line_value") == (1500, 0.2, 0.1, 20)
    assert values(first, "confirmed", "item_sold_to", "header_sold_to", "list_price", "rebate") == (1.5, "C1", "C2", 90, 7)
    assert values(second, "confirmed", "item_sold_to", "header_sold_to", "list_price") == (None, None, "C2", None)
    assert values(first, "created_year", "created_month", "created_week", "created_day") == (2024, 12, 1, 30)


def test_deliveries(spark, factors):
    head = {"waerk": "JPY", "netwr": 10, "wadat": D(2024, 1, 10), "wadat_ist": D(2024, 1, 13), "lfdat": D(2024, 4, 1)}
    likp = table(spark, "likp", [{"vbeln": "1", "vbtyp": "J", **head}, {"vbeln": "2", "vbtyp": "T", **head, "waerk": "KWD"}])
    item = {"posnr": "000010", "lfimg": 4, "netpr": 2, "netwr": 8, "wavwr": 1, "ntgew": 5, "brgew": 6, "volum": 7}
    lips = table(spark, "lips", [{"vbeln": "1", **item}, {"vbeln": "1", **item, "posnr": "000020", "shkzg": "X"}, {"vbeln": "2", **item}])
    sold, returned, refund = sorted(sales.deliveries(likp, lips, factors).collect(), key=lambda r: (r.vbeln, r.posnr))
    amounts = ("netpr", "netwr", "wavwr", "netwr_hdr", "delivered_net_value")
    assert values(sold, *amounts, "ntgew", "brgew", "volum", "is_return") == (200, 800, 100, 1000, 8, 5, 6, 7, "")
    assert values(returned, *amounts, "ntgew", "brgew", "volum", "is_return") == (200, 800, 100, 1000, 8, -5, -6, -7, "X")
    assert values(refund, *amounts, "ntgew", "is_return") == (0.2, 0.8, 0.1, -1, 8, 5, "X")
    assert values(sold, "delay_days", "lfdat_quarter", "lfdat_week", "podat_year") == (3, 2, 14, None)


def test_billing(spark, factors, pricing):
    head = {"knumv": "K1", "netwr": 50, "mwsbk": 5}
    vbrk = table(spark, "vbrk", [{"vbeln": "1", "waerk": "JPY", "fkdat": D(2024, 5, 6), **head}, {"vbeln": "2", "waerk": "KWD", "fkdat": D(2024, 5, 20), **head}])
    vbrp = table(spark, "vbrp", [{"vbeln": v, "posnr": p, "netwr": 20, "mwsbp": 2} for v, p in (("1", "000010"), ("1", "000020"), ("2", "000010"))])
    amounts = ("netwr", "netwr_hdr", "mwsbk", "mwsbp", "rebate")
    for corrected, day in ((False, 2), (True, 6)):
        df = sales.billing(vbrk, vbrp, pricing, factors, corrected=corrected)
        first, second, third = sorted(df.collect(), key=lambda r: (r.vbeln, r.posnr))
        assert values(first, *amounts) == (2000, 5000, 500, 200, 700)
        assert values(second, *amounts) == (2000, 5000, 500, 200, None)
        assert values(third, *amounts) == (2, 5, 0.5, 0.2, 0.7)
        assert values(first, "count_year", "count_month", "count_week", "billing_quarter", "day_of_billing_date") == (3, 3, 2, 2, day)


def test_purchase_documents(spark, factors):
    ekko = table(spark, "ekko", [{"ebeln": "1", "waers": "KWD", "bedat": D(2024, 1, 1), "aedat": D(2023, 12, 31)}])
    names = ("netpr", "netwr", "brtwr", "zwert", "effwr", "gnetwr", "bonba")
    ekpo = table(spark, "ekpo", [{"ebeln": "1", "ebelp": "00010", "loekz": "L", **{c: 10 * i for i, c in enumerate(names, 1)}}, {"ebeln": "9", "ebelp": "00010"}])
    (row,) = procurement.purchase_documents(ekko, ekpo, factors).collect()
    assert values(row, *names) == (1, 2, 3, 4, 5, 6, 7) and row.loekz == "L"
    assert values(row, *(f"{d}_{p}" for d in ("aedat", "bedat") for p in ("year", "quarter", "month", "week"))) == (2023, 4, 12, 52, 2024, 1, 1, 1)


def test_purchase_history(spark, factors):
    row = {"ebeln": "1", "ebelp": "00010", "waers": "JPY", "dmbtr": 3, "wrbtr": 4, "budat": D(2024, 2, 29), "bldat": D(2021, 1, 3)}
    ekbe = table(spark, "ekbe", [{**row, "vgabe": v} for v in ("1", "2", "9")])
    got = procurement.purchase_history(ekbe, factors).collect()
    assert {r.vgabe for r in got} == {"1", "2"}
    parts = [f"{d}_{p}" for d in ("budat", "bldat") for p in ("year", "month", "week", "quarter")]
    assert {values(r, "dmbtr", "wrbtr", *parts) for r in got} == {(300, 400, 2024, 2, 9, 1, 2021, 1, 53, 1)}


def test_amounts_in_another_currency(spark):
    rates = table(spark, "tcurr", [
        {"kurst": "M", "fcurr": "EUR", "tcurr": "USD", "gdatu": str(99999999 - day), "ukurs": rate} for day, rate in ((20240101, "1.1"), (20240201, "-0.5"))
    ])
    rows = frame(spark, "mandt string, cur string, day date, v decimal(15,2)", [
        ("100", cur, day, Decimal(10)) for cur, day in (("EUR", D(2024, 1, 31)), ("EUR", D(2024, 2, 1)), ("EUR", D(2023, 1, 1)), ("USD", D(2024, 1, 1)), ("KWD", D(2024, 1, 1)))
    ])
    df = currency.convert_currency(rows, currency.rate_intervals(rates), client="mandt", rate_type="M", source_currency="cur",
                                   target_currency=F.lit("USD"), date="day", amount="v")
    got = {(r.cur, r.day): r.converted_amount for r in df.collect()}
    # The second rate is an indirect quote: half a euro for a dollar.
    assert [got["EUR", day] for day in (D(2024, 1, 31), D(2024, 2, 1), D(2023, 1, 1))] == [pytest.approx(11), pytest.approx(20), None]
    # Neither a currency without rates nor the target currency itself has a rate.
    assert got["KWD", D(2024, 1, 1)] is None and got["USD", D(2024, 1, 1)] is None
