"""Column parsers on small, hand-made inputs, including malformed text."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from kirana.functions import dates, labels, money


def _one_col(spark, values, name="v"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_order_dates_first_matching_pattern(spark):
    cases = {
        "03/04/2020": (dt.date(2020, 4, 3), "dd/MM/yyyy"),
        "29/02/2020": (dt.date(2020, 2, 29), "dd/MM/yyyy"),
        "29/02/2021": (None, None),
        "31/02/2019": (None, None),
        "0000-00-00": (None, None),
        "2020-08-01 20:24:29": (dt.date(2020, 8, 1), "yyyy-MM-dd HH:mm:ss"),
        "2020-08-01 24:00:00": (None, None),
        "2019-1-5": (dt.date(2019, 1, 5), "yyyy-MM-dd"),
        "1-2-2019": (dt.date(2019, 2, 1), "dd-MM-yyyy"),
        " 5 jan 2019 ": (dt.date(2019, 1, 5), "dd MMM yyyy"),
        "5 Foo 2019": (None, None),
        "": (None, None),
        "TBD": (None, None),
        "not available": (None, None),
        None: (None, None),
    }
    df = dates.with_order_timestamp(_one_col(spark, list(cases)), "v", "ts", "pattern")
    got = {r["v"]: (r["ts"].date() if r["ts"] else None, r["pattern"]) for r in df.collect()}
    assert got == cases
    # the single-expression form agrees with the staged one
    expr = _one_col(spark, list(cases)).select("v", dates.parse_order_timestamp(F.col("v")).alias("p"))
    assert {r["v"]: (r["p"]["ts"].date() if r["p"]["ts"] else None, r["p"]["pattern"])
            for r in expr.collect()} == cases


def test_rupee_amounts(spark):
    cases = {
        "₹1,25,000.50": Decimal("125000.50"),
        "Rs. 499": Decimal("499.00"),
        "rs499": Decimal("499.00"),
        "INR 18999.00": Decimal("18999.00"),
        " 125,000 ": Decimal("125000.00"),
        "-20": Decimal("-20.00"),
        "₹-20.5": Decimal("-20.50"),
        "N/A": None,
        "": None,
        "1.2.3": None,
        "12.345": None,
        "-₹20": None,
        "Rs. ,100": None,
        None: None,
    }
    df = _one_col(spark, list(cases)).select("v", money.parse_rupees(F.col("v")).alias("a"))
    assert {r["v"]: r["a"] for r in df.collect()} == cases


def test_line_revenue_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame(
        [(Decimal("10.05"), 1, 50.0), (Decimal("100.00"), 3, None), (Decimal("0.01"), 1, 50.0)],
        "price decimal(18,2), qty int, disc double")
    got = [r[0] for r in df.select(money.line_revenue(F.col("price"), F.col("qty"), F.col("disc"))).collect()]
    assert got == [Decimal("5.03"), Decimal("300.00"), Decimal("0.01")]


def test_labels_are_canonical(spark):
    df = spark.createDataFrame(
        [(" ELECTRONICS ", "Debit  Card", "RETURNED", " west  bengal", "Y"),
         ("Home and Kitchen", "bnpl", "return requested", "TAMIL NADU", "false"),
         ("gadgets ", "NetBanking", None, "", "maybe")],
        "category string, payment string, status string, state string, member string")
    rows = df.select(labels.standard_category(F.col("category")), labels.standard_payment(F.col("payment")),
                     labels.standard_status(F.col("status")), labels.standard_state(F.col("state")),
                     labels.member_flag(F.col("member")), labels.member_label(F.col("member"))).collect()
    assert [tuple(r) for r in rows] == [
        ("Electronics", "Debit Card", "Returned", "West Bengal", True, "true"),
        ("Home & Kitchen", "Pay Later", "Return Requested", "Tamil Nadu", False, "false"),
        ("gadgets", "Net Banking", None, None, None, "maybe"),
    ]


def test_fiscal_calendar(spark):
    df = spark.createDataFrame([(dt.date(2020, 3, 31),), (dt.date(2020, 4, 1),), (dt.date(2021, 1, 1),)], "d date")
    rows = df.select(dates.fiscal_year(F.col("d")), dates.fiscal_quarter(F.col("d")),
                     dates.iso_weekday(F.col("d"))).collect()
    assert [tuple(r) for r in rows] == [(2019, 4, 2), (2020, 1, 3), (2020, 4, 5)]
