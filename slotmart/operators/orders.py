"""Marketplace procedures as set operators over a batch of calls.

Order admission is the one step that is sequential by nature: whether a call
is accepted depends on the stock left by the earlier accepted calls of the
same product. It runs as the per-product fold in ``admission``; everything
else (keys, payments, reviews, commissions, audit rows, ratings) is joins and
aggregates over the decided calls.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotmart.functions.money import commission_of, exact_mean
from slotmart.functions.text import canonical_enum, enum_ok, over_capacity
from slotmart.operators.admission import admit_in_order, final_balance
from slotmart.operators.keys import max_key, number_accepted, stable
from slotmart.operators.quality import CAPACITY, ENUM, FOREIGN_KEY, NOT_NULL, OVERFLOW, RANGE
from slotmart.operators.sales import distinct_lines, line_sales
from slotmart.operators.update import flag_known, keyed_update
from slotmart.schemas import (
    BIG_MONEY_MAX,
    CALL_LOG,
    PAYMENT_METHODS,
    PAYMENT_STATUSES,
    REVIEWS,
)
from slotmart.sources.calls import CALL_ORDER

NOT_PURCHASED = "NOT_PURCHASED"
PLACE_ORDER_ACTION = "PlaceOrder"
UPDATE_PRODUCT_ACTION = "Update Product"
OUTCOME = ("CallID", "Accepted", "Reason", "OrderID", "OrderItemID", "StockAfter")


@dataclass
class PlacedOrders:
    decided: DataFrame  # one row per call with its arguments and decision
    outcomes: DataFrame
    products: DataFrame
    new_orders: DataFrame
    new_lines: DataFrame
    new_audit: DataFrame


def order_requests(calls: DataFrame, db: dict[str, DataFrame]) -> DataFrame:
    """Order calls with what the tables say about them: stock, price, and a FOREIGN_KEY reason to reject them."""
    c = calls.select("CallID", "CalledAt", "CustomerID", "ProductID", "Quantity")
    prods = db["products"].select(
        "ProductID", F.col("StockQty").alias("StartStock"), "Price", F.lit(True).alias("_pk")
    )
    c = c.join(prods, "ProductID", "left")
    c = flag_known(c, db["shop_users"], "CustomerID", "UserID", "_ck")
    return c.withColumn(
        "Reject",
        F.when(
            (F.col("CustomerID").isNotNull() & ~F.col("_ck"))
            | (F.col("ProductID").isNotNull() & F.col("_pk").isNull()),
            F.lit(FOREIGN_KEY),
        ),
    ).withColumn("KnownProduct", F.col("_pk").isNotNull()).drop("_pk", "_ck")


def decide_orders(
    requests: DataFrame, deductions: int, log_base: int, key_bases: tuple[int, int], ranges: int | None = None
) -> DataFrame:
    """Every order request with its decision, its new keys and its product's stock afterwards.

    Rejected INSUFFICIENT_STOCK when stock < quantity (NULL passes), else for the
    reason it came with. An accepted call lowers stock by ``deductions`` times
    its quantity. Keys follow ``key_bases``, the last OrderID and OrderItemID, and
    ``log_base``, the last LogID. For ``ranges`` see ``keys.by_range``.
    """
    # The decisions feed several tables: materialise them once.
    decided = stable(admit_in_order(requests, "ProductID", list(CALL_ORDER), deductions=deductions, ranges=ranges))
    starts = dict(zip(("OrderID", "OrderItemID", "LogID"), (*key_bases, log_base), strict=True))
    return number_accepted(decided, list(CALL_ORDER), starts, ranges)


def place_orders(
    calls: DataFrame,
    db: dict[str, DataFrame],
    deductions: int = 2,
    log_base: int = 0,
    key_bases: tuple[int, int] | None = None,
) -> PlacedOrders:
    """Admit order calls against running stock, one at a time in call order.

    An accepted call adds an order, a line at the current price and a PlaceOrder
    audit row; see ``decide_orders`` for the rules. Keys continue from the
    largest stored ones unless the caller gives the last ones.
    """
    if key_bases is None:
        key_bases = (max_key(db["shop_orders"], "OrderID"), max_key(db["order_lines"], "OrderItemID"))
    decided = decide_orders(order_requests(calls, db), deductions, log_base, key_bases)
    final = final_balance(decided.where(F.col("KnownProduct")), "ProductID", list(CALL_ORDER))
    products = keyed_update(
        db["products"], final.withColumnRenamed("StockAfter", "StockQty"), "ProductID", ["StockQty"]
    )
    added = added_rows(decided)
    return PlacedOrders(
        decided=decided,
        outcomes=decided.select(*OUTCOME),
        products=products,
        new_orders=added["shop_orders"],
        new_lines=added["order_lines"],
        new_audit=added["audit_log"],
    )


def added_rows(decided: DataFrame) -> dict[str, DataFrame]:
    """The order, line and audit row that each accepted call adds."""
    ok = decided.where("Accepted")
    return {
        "shop_orders": ok.select(
            "OrderID",
            "CustomerID",
            F.col("CalledAt").alias("OrderDate"),
            F.lit("Placed").alias("Status"),
        ),
        "order_lines": ok.select(
            "OrderItemID", "OrderID", "ProductID", "Quantity", F.col("Price").alias("ItemPrice")
        ),
        "audit_log": ok.select(
            "LogID",
            F.col("CustomerID").alias("UserID"),
            F.lit(PLACE_ORDER_ACTION).alias("Action"),
            F.lit("Orders").alias("TableAffected"),
            F.col("CalledAt").alias("Timestamp"),
        ),
    }


def vendor_users(products: DataFrame, sellers: DataFrame) -> DataFrame:
    """(ProductID, UserID) for products whose vendor has an owning user."""
    return (
        products.select("ProductID", "VendorID")
        .where(F.col("VendorID").isNotNull())
        .join(
            sellers.select("VendorID", "UserID").where(F.col("UserID").isNotNull()),
            "VendorID",
        )
        .select("ProductID", "UserID")
    )


def order_audit_trail(placed: PlacedOrders, db: dict[str, DataFrame], deductions: int = 2):
    """Audit rows of order admission when product updates are logged.

    Each accepted call with a known product updates it once per deduction;
    each update is credited to the user owning the product's vendor (none when
    there is no such user). Then the call's own PlaceOrder row. Returns rows
    (CallID, Seq, UserID, Action, TableAffected, Timestamp, CalledAt).
    """
    ok = placed.decided.where("Accepted")
    owners = vendor_users(db["products"], db["sellers"])
    updates = (
        ok.where(F.col("KnownProduct"))
        .select("CallID", "CalledAt", "ProductID")
        .join(owners, "ProductID")
        .withColumn("Seq", F.explode(F.sequence(F.lit(1), F.lit(deductions))))
        .select(
            "CallID",
            F.col("Seq").cast("int"),
            "UserID",
            F.lit(UPDATE_PRODUCT_ACTION).alias("Action"),
            F.lit("Products").alias("TableAffected"),
            F.col("CalledAt").alias("Timestamp"),
            "CalledAt",
        )
    )
    own = ok.select(
        "CallID",
        F.lit(deductions + 1).cast("int").alias("Seq"),
        F.col("CustomerID").alias("UserID"),
        F.lit(PLACE_ORDER_ACTION).alias("Action"),
        F.lit("Orders").alias("TableAffected"),
        F.col("CalledAt").alias("Timestamp"),
        "CalledAt",
    )
    return updates.unionByName(own)


def record_payments(calls: DataFrame, placed: PlacedOrders) -> tuple[DataFrame, DataFrame]:
    """Attach each payment call to the order its order call created.

    Returns (outcomes, new payments). Method and status take their declared
    spelling; a missing status is Pending. The amount is not compared with
    the order total, and an order may be paid several times.
    """
    c = calls.select("CallID", "CalledAt", "OrderCallID", "Amount", "Method", "PaymentStatus")
    orders = placed.decided.where("Accepted").select(
        F.col("CallID").alias("OrderCallID"), "OrderID"
    )
    c = c.join(orders, "OrderCallID", "left")
    c = c.withColumn(
        "Reason",
        F.when(F.col("OrderCallID").isNull(), F.lit(NOT_NULL))
        .when(F.col("OrderID").isNull(), F.lit(FOREIGN_KEY))
        .when(
            ~enum_ok(F.col("Method"), PAYMENT_METHODS)
            | ~enum_ok(F.col("PaymentStatus"), PAYMENT_STATUSES),
            F.lit(ENUM),
        ),
    ).withColumn("Accepted", F.col("Reason").isNull())
    c = stable(c)
    d = number_accepted(c, list(CALL_ORDER), {"PaymentID": 0})
    acc = F.col("Accepted")
    outcomes = d.select(
        "CallID",
        "Accepted",
        "Reason",
        "PaymentID",
        F.when(acc, F.col("OrderID")).alias("OrderID"),
        F.when(acc, F.col("Amount")).alias("Amount"),
        F.when(acc, canonical_enum(F.col("Method"), PAYMENT_METHODS)).alias("Method"),
        F.when(
            acc,
            F.coalesce(canonical_enum(F.col("PaymentStatus"), PAYMENT_STATUSES), F.lit("Pending")),
        ).alias("PaymentStatus"),
    )
    payments = outcomes.where("Accepted").select(
        "PaymentID", "OrderID", "Amount", "Method", "PaymentStatus"
    )
    return outcomes, payments


def top_customers(
    payments: DataFrame,
    orders: DataFrame,
    users: DataFrame,
    n: int = 5,
    distinct_orders: bool = False,
) -> DataFrame:
    """Customers with the highest completed spend, with their count of payments.

    ``TotalOrders`` counts completed payments (an order paid twice counts
    twice) unless ``distinct_orders``. Ties go to the lower UserID.
    """
    done = payments.where(F.col("PaymentStatus") == "Completed").select(
        "OrderID", "Amount"
    )
    per = (
        done.join(orders.select("OrderID", F.col("CustomerID").alias("UserID")), "OrderID")
        .groupBy("UserID")
        .agg(
            (F.count_distinct("OrderID") if distinct_orders else F.count(F.lit(1)))
            .cast("long")
            .alias("TotalOrders"),
            F.sum("Amount").cast("decimal(20,2)").alias("TotalSpend"),
        )
    )
    return (
        per.join(users.select("UserID", "Name"), "UserID")
        .select("UserID", "Name", "TotalOrders", "TotalSpend")
        .orderBy(F.col("TotalSpend").desc_nulls_last(), F.col("UserID"))
        .limit(n)
    )


def order_balances(placed: PlacedOrders, payments: DataFrame) -> DataFrame:
    """What each newly placed order costs, what was paid for it, and the difference.

    Only completed payments count. The amount due, and so the balance, is NULL
    when the line has no quantity or price. Payments are summed per order before
    the join, so an order paid in very many parts is one row there.
    """
    paid = (
        payments.where(F.col("PaymentStatus") == "Completed")
        .groupBy("OrderID")
        .agg(F.sum("Amount").alias("_paid"))
    )
    due = (F.col("Quantity") * F.col("Price")).cast("decimal(20,2)")
    amount = F.coalesce(F.col("_paid"), F.lit(0)).cast("decimal(20,2)")
    return (
        placed.decided.where("Accepted")
        .join(paid, "OrderID", "left")
        .select("OrderID", "CustomerID", due.alias("AmountDue"), amount.alias("AmountPaid"))
        .withColumn("Balance", (F.col("AmountDue") - F.col("AmountPaid")).cast("decimal(20,2)"))
    )


def calculate_commissions(
    calls: DataFrame, db: dict[str, DataFrame], sales: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Commission calls: sum a vendor's sales in a month, append 10 per cent.

    Sales are summed only for the (vendor, month) pairs that calls ask for.
    Returns (outcomes, new commission rows).
    """
    c = calls.select("CallID", "CalledAt", "VendorID", "Month")
    asked = c.select("VendorID", "Month").where(
        F.col("VendorID").isNotNull() & F.col("Month").isNotNull()
    ).distinct()
    if sales is None:
        sales = line_sales(db["order_lines"], db["products"], db["shop_orders"])
    totals = (
        sales.join(asked, ["VendorID", "Month"], "left_semi")
        .groupBy("VendorID", "Month")
        .agg(F.sum("Amount").alias("_sales"))
    )
    c = c.join(totals, ["VendorID", "Month"], "left").withColumn(
        "_total", F.coalesce(F.col("_sales"), F.lit(0)).cast("decimal(38,2)")
    )
    c = flag_known(c, db["sellers"], "VendorID", "VendorID", "_vk")
    c = c.withColumn(
        "Reason",
        F.when(F.col("_total") > F.lit(Decimal(BIG_MONEY_MAX)), F.lit(OVERFLOW))
        .when(over_capacity(F.col("Month"), CALL_LOG.capacity["Month"]), F.lit(CAPACITY))
        .when(F.col("VendorID").isNotNull() & ~F.col("_vk"), F.lit(FOREIGN_KEY)),
    ).withColumn("Accepted", F.col("Reason").isNull())
    c = stable(c)
    d = number_accepted(c, list(CALL_ORDER), {"CommissionID": 0})
    acc = F.col("Accepted")
    outcomes = d.select(
        "CallID",
        "Accepted",
        "Reason",
        "CommissionID",
        "VendorID",
        "Month",
        F.when(acc, F.col("_total").cast("decimal(12,2)")).alias("TotalSales"),
        F.when(acc, commission_of(F.col("_total")).cast("decimal(12,2)")).alias(
            "CommissionAmount"
        ),
    )
    rows = outcomes.where("Accepted").select(
        "CommissionID", "VendorID", "Month", "TotalSales", "CommissionAmount"
    )
    return outcomes, rows


def vendor_monthly_commissions(commissions: DataFrame, sellers: DataFrame) -> DataFrame:
    """Stored commission rows with the vendor's company name, newest month first."""
    return (
        commissions.join(sellers.select("VendorID", "CompanyName"), "VendorID")
        .orderBy(F.col("Month").desc_nulls_last(), F.col("CommissionID"))
        .select("CompanyName", "Month", "TotalSales", "CommissionAmount")
    )


@dataclass
class ReviewResult:
    decided: DataFrame
    outcomes: DataFrame
    reviews: DataFrame
    ratings: DataFrame  # (ProductID, AvgRating) for reviewed products
    products: DataFrame


def purchases(order_lines: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """Distinct (CustomerID, ProductID) pairs with a purchase, any status."""
    lines = distinct_lines(order_lines, "OrderID", "ProductID").where(
        F.col("ProductID").isNotNull()
    )
    return (
        lines.join(
            shop_orders.select("OrderID", "CustomerID").where(F.col("CustomerID").isNotNull()),
            "OrderID",
        )
        .select("CustomerID", "ProductID")
        .distinct()
    )


def review_ratings(reviews: DataFrame) -> DataFrame:
    """(ProductID, _sum, _cnt) over non-NULL ratings of each reviewed product."""
    return reviews.groupBy("ProductID").agg(
        F.sum("Rating").cast("long").alias("_sum"),
        F.count("Rating").alias("_cnt"),
    )


def review_decisions(calls: DataFrame, db: dict[str, DataFrame], bought: DataFrame | None = None):
    """Review calls with ``Reason`` and ``Accepted``; works on batches and streams.

    NOT_PURCHASED without a purchase of the product by the customer (always
    when either is NULL); then CAPACITY (comment size), RANGE (rating outside
    1 to 5, NULL passes) and FOREIGN_KEY. If ``calls`` already carries a
    ``_bought`` flag (true or NULL), it decides the purchase test instead.
    """
    extra = ["_bought"] if "_bought" in calls.columns else []
    c = calls.select("CallID", "CalledAt", "CustomerID", "ProductID", "Rating", "Comment", *extra)
    if not extra:
        if bought is None:
            bought = purchases(db["order_lines"], db["shop_orders"])
        c = c.join(bought.withColumn("_bought", F.lit(True)), ["CustomerID", "ProductID"], "left")
    c = flag_known(c, db["shop_users"], "CustomerID", "UserID", "_ck")
    c = flag_known(c, db["products"], "ProductID", "ProductID", "_pk")
    return c.withColumn(
        "Reason",
        F.when(F.col("_bought").isNull() | ~F.col("_bought"), F.lit(NOT_PURCHASED))
        .when(over_capacity(F.col("Comment"), REVIEWS.capacity["Comment"]), F.lit(CAPACITY))
        .when(F.coalesce(~F.col("Rating").between(1, 5), F.lit(False)), F.lit(RANGE))
        .when(~F.col("_ck") | ~F.col("_pk"), F.lit(FOREIGN_KEY)),
    ).withColumn("Accepted", F.col("Reason").isNull()).drop("_bought", "_ck", "_pk")


def add_reviews(calls: DataFrame, db: dict[str, DataFrame], bought: DataFrame | None = None):
    """Accept reviews only from customers who bought the product.

    Accepted reviews are numbered in call order and stored, and each reviewed
    product's AvgRating becomes the mean of its ratings, rounded half up to one
    place; the stored value is replaced, not blended. If ``db`` holds reviews
    accepted before, numbering goes on from them and they count for the mean.
    """
    before = db.get("reviews")
    c = stable(review_decisions(calls, db, bought))
    d = number_accepted(c, list(CALL_ORDER), {"ReviewID": max_key(before, "ReviewID") if before else 0})
    reviews = d.where("Accepted").select(
        "ReviewID",
        "ProductID",
        "CustomerID",
        "Rating",
        "Comment",
        F.col("CalledAt").alias("ReviewDate"),
    )
    rated = reviews
    if before:
        rated = reviews.unionByName(before.join(reviews.select("ProductID").distinct(), "ProductID", "left_semi"))
    ratings = review_ratings(rated).select(
        "ProductID", exact_mean(F.col("_sum"), F.col("_cnt"), 1).cast("decimal(2,1)").alias(
            "AvgRating"
        )
    )
    return ReviewResult(
        decided=d,
        outcomes=d.select("CallID", "Accepted", "Reason", "ReviewID"),
        reviews=reviews,
        ratings=ratings,
        products=keyed_update(db["products"], ratings, "ProductID", ["AvgRating"]),
    )


def product_ratings(reviews: DataFrame, products: DataFrame, sellers: DataFrame) -> DataFrame:
    """Average rating per reviewed product with a known vendor, best first."""
    means = review_ratings(reviews).select(
        "ProductID",
        exact_mean(F.col("_sum"), F.col("_cnt"), 2).cast("decimal(3,2)").alias("AverageRating"),
    )
    return (
        means.join(products.select("ProductID", F.col("Name").alias("ProductName"), "VendorID"),
                   "ProductID")
        .join(sellers.select("VendorID", F.col("CompanyName").alias("VendorName")), "VendorID")
        .orderBy(F.col("AverageRating").desc_nulls_last(), F.col("ProductID"))
        .select("ProductID", "ProductName", "VendorName", "AverageRating")
    )


def review_audit_trail(result: ReviewResult, db: dict[str, DataFrame]) -> DataFrame:
    """One Update Product audit row per accepted review, credited to the vendor's user."""
    owners = vendor_users(db["products"], db["sellers"])
    return (
        result.decided.where("Accepted")
        .select("CallID", "CalledAt", "ProductID")
        .join(owners, "ProductID")
        .select(
            "CallID",
            "UserID",
            F.lit(UPDATE_PRODUCT_ACTION).alias("Action"),
            F.lit("Products").alias("TableAffected"),
            F.col("CalledAt").alias("Timestamp"),
            "CalledAt",
        )
    )


@dataclass
class StockDeduction:
    decided: DataFrame
    outcomes: DataFrame
    stock: DataFrame  # ProductID and StockQty of the products with lines
    products: DataFrame


def deduct_stock(order_lines: DataFrame, products: DataFrame, shop_orders: DataFrame) -> StockDeduction:
    """Apply directly loaded order lines to stock one at a time, in OrderItemID order.

    A line larger than the stock left is rejected (NULL passes); then unknown
    products or orders are rejected; otherwise stock drops by the quantity once.
    """
    lines = distinct_lines(order_lines, "OrderID", "ProductID", "Quantity")
    prods = products.select(
        "ProductID", F.col("StockQty").alias("StartStock"), F.lit(True).alias("_pk")
    )
    lines = lines.join(prods, "ProductID", "left")
    lines = flag_known(lines, shop_orders, "OrderID", "OrderID", "_ok")
    lines = lines.withColumn(
        "Reject",
        F.when(
            (F.col("ProductID").isNotNull() & F.col("_pk").isNull()) | ~F.col("_ok"),
            F.lit(FOREIGN_KEY),
        ),
    ).withColumn("KnownProduct", F.col("_pk").isNotNull()).drop("_pk", "_ok")
    decided = stable(admit_in_order(lines, "ProductID", ["OrderItemID"], deductions=1))
    stock = final_balance(decided.where("KnownProduct"), "ProductID", ["OrderItemID"]).toDF("ProductID", "StockQty")
    return StockDeduction(
        decided=decided,
        outcomes=decided.select("OrderItemID", "ProductID", "Accepted", "Reason", "StockAfter"),
        stock=stock,
        products=keyed_update(products, stock, "ProductID", ["StockQty"]),
    )


def stock_audit_trail(deduction: StockDeduction, products: DataFrame, sellers: DataFrame):
    """One Update Product audit row per accepted line of a known product."""
    owners = vendor_users(products, sellers)
    return (
        deduction.decided.where(F.col("Accepted") & F.col("KnownProduct"))
        .select("OrderItemID", "ProductID")
        .join(owners, "ProductID")
        .select(
            "OrderItemID",
            "UserID",
            F.lit(UPDATE_PRODUCT_ACTION).alias("Action"),
            F.lit("Products").alias("TableAffected"),
        )
    )
