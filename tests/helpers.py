"""Small typed tables built row by row for the tests (all values are made up for the tests)."""

import datetime as dt
from decimal import Decimal

from delaylens.schemas import TABLES

D = dt.date


def table(spark, name, rows):
    """A typed cleaned table from dicts; missing columns are NULL."""
    spec = TABLES[name]
    return spark.createDataFrame([tuple(r.get(c) for c in spec.names) for r in rows], spec.struct())


def supplier(sid="SUP-1", name="Acme", score="0.800", band="medium"):
    return {"supplier_id": sid, "supplier_name": name, "country": "Spain", "reliability_score": Decimal(score),
            "reliability_band": band, "standard_lead_time_days": 5, "active_flag": True}


def warehouse(wid="WH-1", band="low", capacity=100):
    return {"warehouse_id": wid, "warehouse_name": f"{wid} hub", "city": "Metz", "state": "GE",
            "daily_capacity_units": capacity, "storage_capacity_units": 20 * capacity, "overload_risk_band": band}


def product(pid="PRD-1", category="Optics", supplier_id="SUP-1", cost="10.00", reorder=100):
    return {"product_id": pid, "product_name": f"{pid} name", "category": category,
            "primary_supplier_id": supplier_id, "unit_cost_eur": Decimal(cost), "reorder_point": reorder,
            "hazmat_flag": False}


def order(oid, pid="PRD-1", sid="SUP-1", wid="WH-1", qty=1, value="10.00", date=D(2026, 5, 1), priority="standard",
          status="fulfilled", region="EU-West"):
    return {"order_id": oid, "customer_region": region, "product_id": pid, "supplier_id": sid, "warehouse_id": wid,
            "order_date": date, "order_quantity": qty, "order_value_eur": Decimal(value), "priority": priority,
            "order_status": status}


def shipment(shid, oid, status="delivered", promised=D(2026, 5, 7), actual=D(2026, 5, 9), delay=2, late=True,
             reason=None, pid="PRD-1", sid="SUP-1", wid="WH-1", stockout=False, overload=False, carrier="C1"):
    return {"shipment_id": shid, "order_id": oid, "supplier_id": sid, "warehouse_id": wid, "product_id": pid,
            "ship_date": D(2026, 5, 2), "promised_delivery_date": promised, "actual_delivery_date": actual,
            "delay_days": delay, "is_delayed": late, "delay_reason": reason, "carrier": carrier,
            "shipment_status": status, "stockout_flag": stockout, "warehouse_overload_flag": overload}


def stock(pid="PRD-1", wid="WH-1", on_hand=50, reserved=5, reorder=100):
    return {"inventory_id": f"INV-{pid}-{wid}", "product_id": pid, "warehouse_id": wid, "on_hand_units": on_hand,
            "reserved_units": reserved, "reorder_point": reorder, "last_stock_count_date": D(2026, 11, 1)}
