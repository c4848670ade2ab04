"""Hand-made P&L, payables and date cases."""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from tillroll.operators import finance as Fin
from tillroll.operators import invoices as Inv
from tillroll.operators import payables as P


def test_pnl_and_break_even(spark):
    revenue = spark.createDataFrame([(date(2026, 1, 1), Decimal("1000.00"))], "month date, revenue decimal(28,2)")
    staff = spark.createDataFrame([("A", "Chef", Decimal("300.00"), None, True)],
                                  "name string, role string, monthly_salary decimal(18,2), start_date date, active boolean")
    exp = spark.createDataFrame([("Rent", date(2026, 1, 1), "Rent", Decimal("190.00"), "monthly")],
                                "description string, month date, category string, amount decimal(18,2), frequency string")
    pnl = Fin.monthly_pnl(revenue, staff, exp)
    row = pnl.first()
    assert row["net"] == Decimal("210.0000")
    assert Fin.break_even(revenue, pnl).first()["break_even"] == 700.0
    health = Fin.pnl_health(pnl).first()
    assert health["gross_ok"] is True and health["net_ok"] is True


def test_capital_runway_tiers(spark):
    for c, status in [(0, "profitable"), (-100, "expected"), (-150, "warning"), (-180, "danger"), (-181, "critical")]:
        cum = spark.createDataFrame([(date(2026, 1, 1), Decimal(c))], "month date, cumulative_net decimal(38,4)")
        assert Fin.capital_runway(cum, 200).first()["status"] == status


def test_balances_and_aging(spark):
    d = spark.createDataFrame([(1, "Acme", date(2026, 6, 1), Decimal("60.00"), None, False, datetime(2026, 6, 1)),
                               (2, "Acme", date(2026, 1, 1), Decimal("40.00"), None, True, datetime(2026, 1, 1))],
                              "delivery_id bigint, supplier_name string, delivery_date date, amount decimal(18,2), "
                              "description string, paid boolean, created_at timestamp_ntz")
    r = spark.createDataFrame([("Acme", Decimal("10.00"))], "supplier_name string, amount decimal(18,2)")
    a = spark.createDataFrame([(" acme ", Decimal("20.00"))], "supplier_name string, amount decimal(18,2)")
    b = P.supplier_balances(d, r, a).first()
    assert (b["outstanding"], b["owed"]) == (Decimal("50.00"), Decimal("30.00"))
    ages = spark.createDataFrame([(i, "X", date(2026, 6, 30) - __import__("datetime").timedelta(days=n),
                                   Decimal(1), None, False, None) for i, n in
                                  enumerate([-1, 30, 31, 60, 61, 90, 91])], d.schema)
    buckets = [r["bucket"] for r in P.age_deliveries(ages, "2026-06-30").orderBy("delivery_id").collect()]
    assert buckets == ["0-30", "0-30", "31-60", "31-60", "61-90", "61-90", "90+"]


def test_date_repair(spark):
    df = spark.createDataFrame([("2025-04-06",), ("2025-10-01",), ("2024-02-29",), ("x",), (None,)], "date_text string")
    got = [r["invoice_date"] for r in Inv.repair_invoice_dates(df, "2026-04-10").collect()]
    assert got == [date(2026, 4, 6), date(2025, 10, 1), date(2026, 4, 10), date(2026, 4, 10), date(2026, 4, 10)]
    flags = [r["flag"] for r in Inv.flag_invoice_dates(
        spark.createDataFrame([("2026-05-02",), ("2026-05-01",), ("2026-07-08",), ("2026-07-09",), ("bad",)],
                              "date_text string"), "2026-07-01").collect()]
    assert flags == [None, "stale", None, "future", "invalid"]


def test_amounts(spark):
    df = spark.createDataFrame([("€44.00",), ("1,250.00",), ("44,00",), ("58.03 €",), ("x",)], "t string")
    got = [r["a"] for r in df.select(Inv.clean_amount(F.col("t")).alias("a")).collect()]
    assert got == [Decimal("44.00"), Decimal("1250.00"), Decimal("44.00"), Decimal("58.03"), None]
