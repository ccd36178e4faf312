"""Replaying a whole call log, each call seeing the effects of earlier ones.

The marketplace calls interact only through a few facts, each of which can be
computed for all calls at once:

* an order's admission depends only on the stock left by earlier orders of
  the same product (the per-product fold);
* a payment needs an earlier accepted order call;
* a review needs a purchase: a stored one, or an order accepted earlier for
  the same customer and product (the first such order decides);
* a commission sums the stored sales of its vendor and month plus the orders
  accepted earlier in that vendor and month (a running total per vendor and
  month over orders and commission calls together).

"Earlier" compares call order keys (CalledAt, CallID) as structs.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotmart.functions.money import commission_of
from slotmart.functions.text import canonical_enum, enum_ok, over_capacity
from slotmart.operators import booking, care, orders
from slotmart.operators.keys import number_accepted, number_rows, stable
from slotmart.operators.limited_booking import match_limited
from slotmart.operators.quality import CAPACITY, ENUM, FOREIGN_KEY, NOT_NULL, OVERFLOW
from slotmart.operators.running import running_total
from slotmart.operators.sales import line_sales
from slotmart.operators.update import flag_known, keyed_update
from slotmart.schemas import (
    ADD_PAYMENT,
    ADD_REVIEW,
    BIG_MONEY_MAX,
    BOOK_APPOINTMENT,
    BOOK_WITH_TREATMENT,
    CALCULATE_COMMISSION,
    CALL_LOG,
    GENERATE_BILL,
    MONEY_MAX,
    PAYMENT_METHODS,
    PAYMENT_STATUSES,
    PLACE_ORDER,
    TREATMENTS,
)
from slotmart.sources.calls import CALL_ORDER


def call_key(prefix: str = "") -> Column:
    return F.struct(F.col(f"{prefix}CalledAt"), F.col(f"{prefix}CallID"))


def _last(db: dict[str, DataFrame], name: str, key: str) -> int:
    """The last key of a table that an earlier replay may have started."""
    return orders.max_key(db[name], key) if name in db else 0


@dataclass
class MarketplaceReplay:
    outcomes: DataFrame
    tables: dict[str, DataFrame]  # those that replays start hold this one's rows
    added: dict[str, DataFrame]  # new rows of the tables that only grow
    order_calls: DataFrame  # CallID, CalledAt and OrderID of accepted orders


def replay_marketplace(calls: DataFrame, db: dict[str, DataFrame]) -> MarketplaceReplay:
    """Apply place_order, add_payment, add_review and calculate_commission calls
    in call order. ``calls`` holds one row per distinct call.

    To go on from an earlier replay, ``db`` also holds its payments, reviews,
    commissions, audit_log and order_calls.
    """
    def of(call_type: str) -> DataFrame:
        return calls.where(F.col("CallType") == call_type)

    placed = orders.place_orders(of(PLACE_ORDER), db, deductions=2, log_base=_last(db, "audit_log", "LogID"))
    ok = placed.decided.where("Accepted")
    order_calls = ok.select("CallID", "CalledAt", "OrderID")

    # Payments: the named order call must be an accepted one made earlier.
    pays = of(ADD_PAYMENT).select(
        "CallID", "CalledAt", "OrderCallID", "Amount", "Method", "PaymentStatus"
    )
    named = order_calls.unionByName(db["order_calls"]) if "order_calls" in db else order_calls
    named = named.toDF("OrderCallID", "_oat", "OrderID")
    pays = pays.join(named, "OrderCallID", "left").withColumn(
        "OrderID",
        F.when(F.struct("_oat", "OrderCallID") < call_key(), F.col("OrderID")),
    )
    pays = stable(
        pays.withColumn(
            "Reason",
            F.when(F.col("OrderCallID").isNull(), F.lit(NOT_NULL))
            .when(F.col("OrderID").isNull(), F.lit(FOREIGN_KEY))
            .when(
                ~enum_ok(F.col("Method"), PAYMENT_METHODS)
                | ~enum_ok(F.col("PaymentStatus"), PAYMENT_STATUSES),
                F.lit(ENUM),
            ),
        ).withColumn("Accepted", F.col("Reason").isNull())
    )
    pays = number_accepted(pays, list(CALL_ORDER), {"PaymentID": _last(db, "payments", "PaymentID")})
    payments = pays.where("Accepted").select(
        "PaymentID",
        "OrderID",
        "Amount",
        canonical_enum(F.col("Method"), PAYMENT_METHODS).alias("Method"),
        F.coalesce(
            canonical_enum(F.col("PaymentStatus"), PAYMENT_STATUSES), F.lit("Pending")
        ).alias("PaymentStatus"),
    )

    # Reviews: a stored purchase, or an order accepted earlier.
    given = orders.purchases(db["order_lines"], db["shop_orders"]).withColumn("_given", F.lit(True))
    first_buy = (
        ok.where(F.col("CustomerID").isNotNull() & F.col("ProductID").isNotNull())
        .groupBy("CustomerID", "ProductID")
        .agg(F.min(call_key()).alias("_first"))
    )
    revs = (
        of(ADD_REVIEW)
        .select("CallID", "CalledAt", "CustomerID", "ProductID", "Rating", "Comment")
        .join(given, ["CustomerID", "ProductID"], "left")
        .join(first_buy, ["CustomerID", "ProductID"], "left")
        .withColumn(
            "_bought",
            F.coalesce(F.col("_given"), F.lit(False))
            | F.coalesce(F.col("_first") < call_key(), F.lit(False)),
        )
    )
    reviewed = orders.add_reviews(revs, db)

    # Commissions: stored sales plus orders accepted earlier, per vendor and month.
    asked = of(CALCULATE_COMMISSION).select("CallID", "CalledAt", "VendorID", "Month")
    vendor_of = db["products"].select("ProductID", "VendorID", "Price")
    order_sales = ok.join(vendor_of.drop("Price"), "ProductID").where(
        F.col("VendorID").isNotNull()
    ).select(
        "CallID",
        "CalledAt",
        "VendorID",
        F.date_format("CalledAt", "yyyy-MM").alias("Month"),
        (F.col("Quantity").cast("decimal(10,0)") * F.col("Price")).alias("_amount"),
    )
    events = order_sales.unionByName(
        asked.where(F.col("VendorID").isNotNull() & F.col("Month").isNotNull()).withColumn(
            "_amount", F.lit(None).cast("decimal(21,2)")
        )
    )
    sofar = (
        running_total(events, ["VendorID", "Month"], list(CALL_ORDER), "_amount", "_sofar")
        .join(asked.select("CallID"), "CallID", "left_semi")
        .select("CallID", "_sofar")
    )
    pairs = asked.select("VendorID", "Month").distinct()
    stored = (
        line_sales(db["order_lines"], db["products"], db["shop_orders"])
        .join(pairs, ["VendorID", "Month"], "left_semi")
        .groupBy("VendorID", "Month")
        .agg(F.sum("Amount").alias("_stored"))
    )
    sellers = db["sellers"].select("VendorID").distinct().withColumn("_vk", F.lit(True))
    comm = (
        asked.join(stored, ["VendorID", "Month"], "left")
        .join(sofar, "CallID", "left")
        .join(sellers, "VendorID", "left")
        .withColumn(
            "_total",
            (
                F.coalesce(F.col("_stored"), F.lit(0)) + F.coalesce(F.col("_sofar"), F.lit(0))
            ).cast("decimal(38,2)"),
        )
    )
    comm = stable(
        comm.withColumn(
            "Reason",
            F.when(F.col("_total") > F.lit(Decimal(BIG_MONEY_MAX)), F.lit(OVERFLOW))
            .when(over_capacity(F.col("Month"), CALL_LOG.capacity["Month"]), F.lit(CAPACITY))
            .when(F.col("VendorID").isNotNull() & F.col("_vk").isNull(), F.lit(FOREIGN_KEY)),
        ).withColumn("Accepted", F.col("Reason").isNull())
    )
    comm = number_accepted(comm, list(CALL_ORDER), {"CommissionID": _last(db, "commissions", "CommissionID")})
    commissions = comm.where("Accepted").select(
        "CommissionID",
        "VendorID",
        "Month",
        F.col("_total").cast("decimal(12,2)").alias("TotalSales"),
        commission_of(F.col("_total")).cast("decimal(12,2)").alias("CommissionAmount"),
    )

    nulls = {k: F.lit(None).cast("long") for k in
             ("OrderID", "OrderItemID", "PaymentID", "ReviewID", "CommissionID")}

    def outcome(df: DataFrame, call_type: str, **keys: Column) -> DataFrame:
        cols = {**nulls, **keys}
        return df.select(
            "CallID", "Accepted", "Reason", *[cols[k].alias(k) for k in nulls], F.lit(call_type).alias("CallType")
        )

    outcomes = (
        outcome(placed.decided, PLACE_ORDER, OrderID=F.col("OrderID"), OrderItemID=F.col("OrderItemID"))
        .unionByName(outcome(pays, ADD_PAYMENT, PaymentID=F.col("PaymentID")))
        .unionByName(outcome(reviewed.decided, ADD_REVIEW, ReviewID=F.col("ReviewID")))
        .unionByName(outcome(comm, CALCULATE_COMMISSION, CommissionID=F.col("CommissionID")))
        .select("CallID", "CallType", "Accepted", "Reason", *nulls)
    )
    products = keyed_update(
        placed.products, reviewed.ratings, "ProductID", ["AvgRating"]
    )
    started = {
        "payments": payments,
        "reviews": reviewed.reviews,
        "commissions": commissions,
        "audit_log": placed.new_audit,
    }
    return MarketplaceReplay(
        outcomes=outcomes,
        tables={
            "products": products,
            "shop_orders": db["shop_orders"].unionByName(placed.new_orders),
            "order_lines": db["order_lines"].unionByName(placed.new_lines),
            **started,
        },
        added={"shop_orders": placed.new_orders, "order_lines": placed.new_lines, **started},
        order_calls=order_calls,
    )


@dataclass
class ClinicReplay:
    outcomes: DataFrame
    tables: dict[str, DataFrame]
    added: dict[str, DataFrame]  # new rows of the tables that only grow


def replay_clinic(calls: DataFrame, db: dict[str, DataFrame]) -> ClinicReplay:
    """Apply book_appointment, book_with_treatment and generate_bill calls in
    call order. ``calls`` holds one row per distinct call. To go on from an
    earlier replay, ``db`` also holds its bills; their amounts are left alone.

    Two things couple the calls: those at one (doctor, time) compete for its
    free slots, and a booking with treatment is rejected OVERFLOW, and takes no
    slot, when the patient's running total, stored treatments plus earlier
    accepted ones, would pass the most a bill holds. ``limited_booking`` settles
    both together.
    """
    c = calls.select(
        "CallID", "CalledAt", "CallType", "PatientID", "DoctorID", "AppointmentDate",
        "TreatmentTypeID", "Cost", "Notes",
    )
    c = flag_known(c, db["patients"], "PatientID", "PatientID", "_pk")
    c = flag_known(c, db["doctors"], "DoctorID", "DoctorID", "_dk")
    c = flag_known(c, db["treatment_types"], "TreatmentTypeID", "TreatmentTypeID", "_tk")
    named = c.select("PatientID").where(F.col("PatientID").isNotNull()).distinct()
    given = care.patient_totals(
        db["treatments"], db["appointments"].join(named, "PatientID", "left_semi")
    ).select("PatientID", F.col("TotalCost").alias("_given"))
    any_null = F.lit(False)
    for k in ("PatientID", "DoctorID", "AppointmentDate", "TreatmentTypeID", "Cost"):
        any_null = any_null | F.col(k).isNull()
    is_bwt = F.col("CallType") == BOOK_WITH_TREATMENT
    limit_cents = int(Decimal(MONEY_MAX) * 100)
    c = stable(
        c.join(given, "PatientID", "left")
        .withColumn("_given", F.coalesce(F.col("_given"), F.lit(0).cast("decimal(20,2)")))
        .withColumn(
            "_invalid",
            F.when(
                is_bwt,
                F.when(any_null, F.lit(NOT_NULL))
                .when(~F.col("_pk") | ~F.col("_dk") | ~F.col("_tk"), F.lit(FOREIGN_KEY))
                .when(over_capacity(F.col("Notes"), TREATMENTS.capacity["Notes"]), F.lit(CAPACITY)),
            ),
        )
        .withColumn("_cents", (F.col("Cost") * F.lit(100)).cast("long"))
        .withColumn("_room", (F.lit(limit_cents) - F.col("_given") * F.lit(100)).cast("long"))
    )
    seek_cols = ["CallID", "CalledAt", "DoctorID", "AppointmentDate"]
    limit = [F.when(is_bwt, F.col(f"_{k}")).alias(k.capitalize()) for k in ("cents", "room")]
    seekers = c.where((F.col("CallType") == BOOK_APPOINTMENT) | (is_bwt & F.col("_invalid").isNull()))
    matched = stable(match_limited(seekers.select(*seek_cols, "PatientID", *limit), db["doctor_slots"]))

    bwt = (
        c.where(is_bwt)
        .join(matched, "CallID", "left")
        .withColumn(
            "Reason",
            F.coalesce(
                F.col("_invalid"),
                F.when(F.col("Over"), F.lit(OVERFLOW)).when(F.col("SlotID").isNull(), F.lit(booking.NO_SLOT)),
            ),
        )
        .withColumn("Accepted", F.col("Reason").isNull())
        .withColumn("SlotID", F.when(F.col("Accepted"), F.col("SlotID")))
    )
    plain = (
        c.where(F.col("CallType") == BOOK_APPOINTMENT)
        .join(matched, "CallID", "left")
        .withColumn(
            "Reason",
            F.when(F.col("SlotID").isNull(), F.lit(booking.NO_SLOT))
            .when(F.col("PatientID").isNull(), F.lit(NOT_NULL))
            .when(~F.col("_pk") | ~F.col("_dk"), F.lit(FOREIGN_KEY)),
        )
        .withColumn("Accepted", F.col("Reason").isNull())
    )
    booked = stable(
        plain.select(*seek_cols, "CallType", "PatientID", "SlotID", "Accepted", "Reason", "Cost",
                     "TreatmentTypeID", "Notes")
        .unionByName(
            bwt.select(*seek_cols, "CallType", "PatientID", "SlotID", "Accepted", "Reason", "Cost",
                       "TreatmentTypeID", "Notes")
        )
    )
    base_a = orders.max_key(db["appointments"], "AppointmentID")
    base_t = orders.max_key(db["treatments"], "TreatmentID")
    appt_ids = number_rows(
        booked.where("Accepted").select("CallID", "CalledAt"), list(CALL_ORDER), "_a"
    ).select("CallID", (F.col("_a") + F.lit(base_a)).alias("AppointmentID"))
    treat_ids = number_rows(
        booked.where(F.col("Accepted") & (F.col("CallType") == BOOK_WITH_TREATMENT)).select(
            "CallID", "CalledAt"
        ),
        list(CALL_ORDER),
        "_t",
    ).select("CallID", (F.col("_t") + F.lit(base_t)).alias("TreatmentID"))
    booked = stable(booked.join(appt_ids, "CallID", "left").join(treat_ids, "CallID", "left"))
    new_treat = booked.where(F.col("TreatmentID").isNotNull())

    # Bills: total so far = stored treatments + treatments accepted earlier.
    bills_in = c.where(F.col("CallType") == GENERATE_BILL)
    events = new_treat.select(
        "CallID", "CalledAt", "PatientID", F.col("Cost").cast("decimal(20,2)").alias("_amount")
    ).unionByName(
        bills_in.select(
            "CallID", "CalledAt", "PatientID", F.lit(None).cast("decimal(20,2)").alias("_amount")
        )
    )
    sofar = (
        running_total(events, ["PatientID"], list(CALL_ORDER), "_amount", "_sofar")
        .join(bills_in.select("CallID"), "CallID", "left_semi")
        .select("CallID", "_sofar")
    )
    bills = stable(
        bills_in.join(sofar, "CallID", "left")
        .withColumn("_total", F.col("_given") + F.coalesce(F.col("_sofar"), F.lit(0)))
        .withColumn(
            "Reason",
            F.when(F.col("PatientID").isNull(), F.lit(NOT_NULL))
            .when(~F.col("_pk"), F.lit(FOREIGN_KEY))
            .when(F.col("_total") > F.lit(Decimal(MONEY_MAX)), F.lit(OVERFLOW)),
        )
        .withColumn("Accepted", F.col("Reason").isNull())
    )
    bills = number_accepted(bills, list(CALL_ORDER), {"BillID": _last(db, "bills", "BillID")})
    added = new_treat.groupBy("PatientID").agg(F.sum("Cost").alias("_added"))
    bill_rows = (
        bills.where("Accepted")
        .join(added, "PatientID", "left")
        .select(
            "BillID",
            "PatientID",
            (F.col("_given") + F.coalesce(F.col("_added"), F.lit(0))).cast("decimal(10,2)").alias(
                "TotalAmount"
            ),
            F.lit("Pending").alias("PaymentStatus"),
        )
    )

    none = F.lit(None).cast("long")
    outcomes = booked.select(
        "CallID", "CallType", "Accepted", "Reason", "SlotID", "AppointmentID", "TreatmentID",
        none.alias("BillID"),
    ).unionByName(
        bills.select(
            "CallID", "CallType", "Accepted", "Reason", none.alias("SlotID"),
            none.alias("AppointmentID"), none.alias("TreatmentID"), "BillID",
        )
    )
    new_appts = booked.where("Accepted").select(
        "AppointmentID",
        "PatientID",
        "DoctorID",
        "AppointmentDate",
        F.lit("Scheduled").alias("Status"),
        F.when(F.col("CallType") == BOOK_WITH_TREATMENT, F.col("SlotID")).alias("SlotID"),
    )
    treatments = new_treat.select("TreatmentID", "AppointmentID", "TreatmentTypeID", "Cost", "Notes")
    return ClinicReplay(
        outcomes=outcomes,
        tables={
            "doctor_slots": booking.book_slots_taken(db["doctor_slots"], booked),
            "appointments": db["appointments"].unionByName(new_appts),
            "treatments": db["treatments"].unionByName(treatments),
            "bills": bill_rows,
        },
        added={"appointments": new_appts, "treatments": treatments, "bills": bill_rows},
    )
