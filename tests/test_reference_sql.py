"""Jobs that have reference SQL agree with DuckDB over the same tables."""

import glob
import os
from decimal import Decimal

import duckdb
import pytest

from tillroll.plans import finance, payables, stock

CASES = [
    (stock.stock_status, stock.STOCK_STATUS_SQL), (stock.stock_kpis, stock.STOCK_KPIS_SQL),
    (stock.set_reorder_thresholds, stock.REORDER_THRESHOLDS_SQL), (stock.movement_log, stock.MOVEMENT_LOG_SQL),
    (stock.adjust_stock, stock.ADJUSTED_STOCK_SQL),
    (payables.age_deliveries, payables.AGED_DELIVERIES_SQL), (payables.supplier_aging, payables.SUPPLIER_AGING_SQL),
    (payables.set_paid, payables.TOGGLED_PAID_SQL), (payables.settle_suppliers, payables.SETTLED_DELIVERIES_SQL),
    (payables.delete_deliveries, payables.REMAINING_LINES_SQL), (payables.delivery_audit, payables.DELIVERY_AUDIT_SQL),
    (payables.audit_by_supplier, payables.AUDIT_BY_SUPPLIER_SQL),
    (finance.upsert_employees, finance.LATEST_EMPLOYEES_SQL), (finance.payroll_by_role, finance.PAYROLL_BY_ROLE_SQL),
    (finance.payroll_kpis, finance.PAYROLL_KPIS_SQL),
]


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, Decimal):
        return Decimal(v).normalize()
    return v


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_duckdb(spark, data_dir, job, sql, folder):
    root = os.path.join(data_dir, folder)
    con = duckdb.connect()
    for path in glob.glob(os.path.join(root, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(path)[:-8]} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = rel.columns
    want = sorted((tuple(norm(v) for v in r) for r in rel.fetchall()), key=repr)
    got = sorted((tuple(norm(r[c]) for c in cols) for r in job(spark, root).collect()), key=repr)
    assert got == want
