"""Call-by-call Python models of the replays, for tests on small tables."""

from __future__ import annotations

import os
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

LIMIT12 = Decimal("9999999999.99")


def rows(root, name):
    return pq.read_table(os.path.join(root, f"{name}.parquet")).to_pylist()


def calls_in_order(root, types):
    seen = {}
    for c in rows(root, "call_log"):
        if c["CallType"] in types:
            seen.setdefault(c["CallID"], c)
    return sorted(seen.values(), key=lambda c: (c["CalledAt"], c["CallID"]))


def marketplace(root):
    users = {u["UserID"] for u in rows(root, "shop_users")}
    sellers = {s["VendorID"] for s in rows(root, "sellers")}
    products = {p["ProductID"]: p for p in rows(root, "products")}
    stock = {k: p["StockQty"] for k, p in products.items()}
    orders = {o["OrderID"]: o for o in rows(root, "shop_orders")}
    lines = {}
    for l in rows(root, "order_lines"):
        lines.setdefault(l["OrderItemID"], l)
    bought = set()
    sales = {}
    for l in lines.values():
        o = orders.get(l["OrderID"])
        if o is not None and o["CustomerID"] is not None and l["ProductID"] is not None:
            bought.add((o["CustomerID"], l["ProductID"]))
        p = products.get(l["ProductID"])
        if o is not None and p is not None and p["VendorID"] is not None and o["OrderDate"] is not None:
            if l["Quantity"] is not None and l["ItemPrice"] is not None:
                k = (p["VendorID"], o["OrderDate"].strftime("%Y-%m"))
                sales[k] = sales.get(k, Decimal(0)) + l["Quantity"] * l["ItemPrice"]
    next_order = max(orders, default=0)
    next_item = max(lines, default=0)
    placed_calls = {}
    n_pay = n_rev = n_comm = 0
    out = {}
    methods = {m.lower(): m for m in ("Card", "UPI", "COD", "Wallet")}
    statuses = {m.lower(): m for m in ("Pending", "Completed", "Failed")}
    for c in calls_in_order(root, ("place_order", "add_payment", "add_review", "calculate_commission")):
        t = c["CallType"]
        res = dict(OrderID=None, OrderItemID=None, PaymentID=None, ReviewID=None, CommissionID=None)
        reason = None
        if t == "place_order":
            pid, q = c["ProductID"], c["Quantity"]
            s = stock.get(pid) if pid in products else None
            if s is not None and q is not None and s < q:
                reason = "INSUFFICIENT_STOCK"
            elif (c["CustomerID"] is not None and c["CustomerID"] not in users) or (
                pid is not None and pid not in products
            ):
                reason = "FOREIGN_KEY"
            else:
                next_order += 1
                next_item += 1
                res.update(OrderID=next_order, OrderItemID=next_item)
                placed_calls[c["CallID"]] = next_order
                if pid in products:
                    stock[pid] = None if (s is None or q is None) else s - 2 * q
                    p = products[pid]
                    if c["CustomerID"] is not None:
                        bought.add((c["CustomerID"], pid))
                    if p["VendorID"] is not None and q is not None and p["Price"] is not None:
                        k = (p["VendorID"], c["CalledAt"].strftime("%Y-%m"))
                        sales[k] = sales.get(k, Decimal(0)) + q * p["Price"]
                elif c["CustomerID"] is not None and pid is not None:
                    bought.add((c["CustomerID"], pid))
        elif t == "add_payment":
            m, st = c["Method"], c["PaymentStatus"]
            if c["OrderCallID"] is None:
                reason = "NOT_NULL"
            elif c["OrderCallID"] not in placed_calls:
                reason = "FOREIGN_KEY"
            elif (m is not None and m.lower() not in methods) or (
                st is not None and st.lower() not in statuses
            ):
                reason = "ENUM"
            else:
                n_pay += 1
                res["PaymentID"] = n_pay
        elif t == "add_review":
            r, cm = c["Rating"], c["Comment"]
            if (c["CustomerID"], c["ProductID"]) not in bought:
                reason = "NOT_PURCHASED"
            elif cm is not None and len(cm.encode()) > 65535:
                reason = "CAPACITY"
            elif r is not None and not 1 <= r <= 5:
                reason = "RANGE"
            elif c["CustomerID"] not in users or c["ProductID"] not in products:
                reason = "FOREIGN_KEY"
            else:
                n_rev += 1
                res["ReviewID"] = n_rev
        else:
            v, mo = c["VendorID"], c["Month"]
            total = sales.get((v, mo), Decimal(0)) if v is not None and mo is not None else Decimal(0)
            if total > LIMIT12:
                reason = "OVERFLOW"
            elif mo is not None and len(mo) > 7:
                reason = "CAPACITY"
            elif v is not None and v not in sellers:
                reason = "FOREIGN_KEY"
            else:
                n_comm += 1
                res["CommissionID"] = n_comm
        out[c["CallID"]] = (t, reason is None, reason, *res.values())
    return out


def money(x):
    return Decimal(x).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


LIMIT10 = Decimal("99999999.99")


def clinic(root):
    patients = {p["PatientID"] for p in rows(root, "patients")}
    doctors = {d["DoctorID"] for d in rows(root, "doctors")}
    types = {t["TreatmentTypeID"] for t in rows(root, "treatment_types")}
    appts = {a["AppointmentID"]: a for a in rows(root, "appointments")}
    treats = rows(root, "treatments")
    total = {}
    for t in treats:
        a = appts.get(t["AppointmentID"])
        if a is not None and a["PatientID"] is not None:
            total[a["PatientID"]] = total.get(a["PatientID"], Decimal(0)) + t["Cost"]
    free = {}
    for s in sorted(rows(root, "doctor_slots"), key=lambda s: s["SlotID"]):
        if s["IsBooked"] is False:
            free.setdefault((s["DoctorID"], s["SlotTime"]), []).append(s["SlotID"])
    next_a = max(appts, default=0)
    next_t = max((t["TreatmentID"] for t in treats), default=0)
    next_b = 0
    out = {}
    for c in calls_in_order(root, ("book_appointment", "book_with_treatment", "generate_bill")):
        t, p, d, when = c["CallType"], c["PatientID"], c["DoctorID"], c["AppointmentDate"]
        slot = appt = treat = bill = None
        reason = None
        places = free.get((d, when), []) if d is not None and when is not None else []
        if t == "book_appointment":
            if not places:
                reason = "NO_SLOT"
            else:
                slot = places.pop(0)
                if p is None:
                    reason = "NOT_NULL"
                elif p not in patients or d not in doctors:
                    reason = "FOREIGN_KEY"
                else:
                    next_a += 1
                    appt = next_a
        elif t == "book_with_treatment":
            notes = c["Notes"]
            if None in (p, d, when, c["TreatmentTypeID"], c["Cost"]):
                reason = "NOT_NULL"
            elif p not in patients or d not in doctors or c["TreatmentTypeID"] not in types:
                reason = "FOREIGN_KEY"
            elif notes is not None and len(notes.encode()) > 65535:
                reason = "CAPACITY"
            elif total.get(p, Decimal(0)) + c["Cost"] > LIMIT10:
                reason = "OVERFLOW"
            elif not places:
                reason = "NO_SLOT"
            else:
                slot = places.pop(0)
                next_a += 1
                next_t += 1
                appt, treat = next_a, next_t
                total[p] = total.get(p, Decimal(0)) + c["Cost"]
        else:
            if p is None:
                reason = "NOT_NULL"
            elif p not in patients:
                reason = "FOREIGN_KEY"
            elif total.get(p, Decimal(0)) > LIMIT10:
                reason = "OVERFLOW"
            else:
                next_b += 1
                bill = next_b
        out[c["CallID"]] = (t, reason is None, reason, slot, appt, treat, bill)
    return out
