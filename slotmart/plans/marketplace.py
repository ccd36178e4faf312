"""Marketplace jobs: order admission, payments, commissions, reviews and audit.

Each job reads the marketplace tables and the call log from a folder, applies
one procedure to all of its calls with the result of making them one at a time
in call order, writes the tables it changes and an outcomes table to a new run
folder, publishes the run, and returns its result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotmart.operators import orders
from slotmart.operators.keys import number_rows
from slotmart.schemas import ADD_PAYMENT, ADD_REVIEW, CALCULATE_COMMISSION, PLACE_ORDER
from slotmart.sources.calls import CALL_ORDER, distinct_calls, read_calls
from slotmart.sources.store import OutputFolder, new_run_folder
from slotmart.sources.tables import read_db

MARKETPLACE = ("shop_users", "sellers", "products", "shop_orders", "order_lines")

ORDER_ARGS = ("CustomerID", "ProductID", "Quantity")
PAYMENT_ARGS = ("OrderCallID", "Amount", "Method", "PaymentStatus")
REVIEW_ARGS = ("CustomerID", "ProductID", "Rating", "Comment")
COMMISSION_ARGS = ("VendorID", "Month")


def marketplace_db(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return read_db(spark, root, MARKETPLACE)


def _calls(spark: SparkSession, root: str, call_type: str, cols) -> DataFrame:
    return distinct_calls(read_calls(spark, root), call_type, cols)


def _placed(spark, root, db, deductions=2) -> orders.PlacedOrders:
    return orders.place_orders(_calls(spark, root, PLACE_ORDER, ORDER_ARGS), db, deductions)


def _write_placed(folder: OutputFolder, placed: orders.PlacedOrders, audit: DataFrame | None = None):
    folder.write("products", placed.products)
    folder.write("shop_orders_appended", placed.new_orders)
    folder.write("order_lines_appended", placed.new_lines)
    folder.write("audit_log", placed.new_audit if audit is None else audit)


def _place(spark, root, out, deductions, job) -> DataFrame:
    placed = _placed(spark, root, marketplace_db(spark, root), deductions)
    folder = OutputFolder(spark, new_run_folder(spark, job, out))
    outcomes = folder.write("outcomes", placed.outcomes)
    _write_placed(folder, placed)
    folder.publish()
    return outcomes


def place_orders(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Admit each order call against running stock, deducting stock twice as the
    order procedure and its line trigger together do."""
    return _place(spark, root, out, 2, "place_orders")


def place_orders_single_deduction(
    spark: SparkSession, root: str, out: str | None = None
) -> DataFrame:
    """Order admission as intended: an accepted call lowers stock by its quantity once."""
    return _place(spark, root, out, 1, "place_orders_single_deduction")


def place_orders_with_audit(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Order admission with product updates logged: two Update Product rows per
    accepted call (one per deduction) and the call's PlaceOrder row."""
    db = marketplace_db(spark, root)
    placed = _placed(spark, root, db)
    trail = orders.order_audit_trail(placed, db, deductions=2)
    numbered = number_rows(trail, [*CALL_ORDER, "Seq"], "LogID")
    folder = OutputFolder(spark, new_run_folder(spark, "place_orders_with_audit", out))
    audit = folder.write(
        "audit_log",
        numbered.select("LogID", "CallID", "Seq", "UserID", "Action", "TableAffected", "Timestamp"),
    )
    folder.write("products", placed.products)
    folder.write("shop_orders_appended", placed.new_orders)
    folder.write("order_lines_appended", placed.new_lines)
    folder.publish()
    return audit.select("CallID", "Seq", "UserID", "Action", "TableAffected", "Timestamp")


def oversold_products(spark: SparkSession, root: str) -> DataFrame:
    """Products whose stock is below zero after order admission with two deductions."""
    db = marketplace_db(spark, root)
    placed = _placed(spark, root, db)
    before = db["products"].select("ProductID", F.col("StockQty").alias("StockBefore"))
    return (
        placed.products.select("ProductID", F.col("StockQty").alias("StockAfter"))
        .where(F.col("StockAfter") < 0)
        .join(before, "ProductID")
        .select("ProductID", "StockBefore", "StockAfter")
    )


def _payments(spark, root, db):
    placed = _placed(spark, root, db)
    outcomes, payments = orders.record_payments(
        _calls(spark, root, ADD_PAYMENT, PAYMENT_ARGS), placed
    )
    return placed, outcomes, payments


def record_payments(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Attach each payment call to the order its order call created."""
    placed, outcomes, payments = _payments(spark, root, marketplace_db(spark, root))
    folder = OutputFolder(spark, new_run_folder(spark, "record_payments", out))
    written = folder.write("outcomes", outcomes)
    folder.write("payments", written.where("Accepted").select(
        "PaymentID", "OrderID", "Amount", "Method", "PaymentStatus"))
    folder.publish()
    return written


def _top_customers(spark, root, distinct_orders: bool) -> DataFrame:
    db = marketplace_db(spark, root)
    placed, _, payments = _payments(spark, root, db)
    return orders.top_customers(
        payments, placed.new_orders, db["shop_users"], distinct_orders=distinct_orders
    )


def top_customers(spark: SparkSession, root: str) -> DataFrame:
    """The five customers with the highest completed spend and their completed payments."""
    return _top_customers(spark, root, False)


def top_customers_distinct_orders(spark: SparkSession, root: str) -> DataFrame:
    """Top customers by completed spend, counting each paid order once."""
    return _top_customers(spark, root, True)


def order_balances(spark: SparkSession, root: str) -> DataFrame:
    """Amount due, amount paid and balance of every order that the call log placed."""
    placed, _, payments = _payments(spark, root, marketplace_db(spark, root))
    return orders.order_balances(placed, payments)


def calculate_commissions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Sum a vendor's sales in a month per commission call and append 10 per cent."""
    db = marketplace_db(spark, root)
    outcomes, rows = orders.calculate_commissions(
        _calls(spark, root, CALCULATE_COMMISSION, COMMISSION_ARGS), db
    )
    folder = OutputFolder(spark, new_run_folder(spark, "calculate_commissions", out))
    written = folder.write("outcomes", outcomes)
    folder.write("commissions", written.where("Accepted").select(
        "CommissionID", "VendorID", "Month", "TotalSales", "CommissionAmount"))
    folder.publish()
    return written


def vendor_monthly_commissions(spark: SparkSession, root: str) -> DataFrame:
    """Stored commission rows with the vendor's company name, newest month first."""
    db = marketplace_db(spark, root)
    _, rows = orders.calculate_commissions(
        _calls(spark, root, CALCULATE_COMMISSION, COMMISSION_ARGS), db
    )
    return orders.vendor_monthly_commissions(rows, db["sellers"])


def _reviews(spark, root, db) -> orders.ReviewResult:
    return orders.add_reviews(_calls(spark, root, ADD_REVIEW, REVIEW_ARGS), db)


def add_reviews(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Accept reviews from verified buyers, store them and refresh average ratings."""
    res = _reviews(spark, root, marketplace_db(spark, root))
    folder = OutputFolder(spark, new_run_folder(spark, "add_reviews", out))
    written = folder.write("outcomes", res.outcomes)
    folder.write("reviews", res.reviews)
    folder.write("products", res.products)
    folder.publish()
    return written


def add_reviews_with_audit(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Review intake with product updates logged: one audit row per accepted review."""
    db = marketplace_db(spark, root)
    res = _reviews(spark, root, db)
    trail = number_rows(orders.review_audit_trail(res, db), list(CALL_ORDER), "LogID")
    folder = OutputFolder(spark, new_run_folder(spark, "add_reviews_with_audit", out))
    audit = folder.write(
        "audit_log",
        trail.select("LogID", "CallID", "UserID", "Action", "TableAffected", "Timestamp"),
    )
    folder.write("reviews", res.reviews)
    folder.write("products", res.products)
    folder.publish()
    return audit.select("CallID", "UserID", "Action", "TableAffected", "Timestamp")


def refresh_avg_rating(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Products reviewed in the call log take their new mean rating; others keep theirs."""
    res = _reviews(spark, root, marketplace_db(spark, root))
    folder = OutputFolder(spark, new_run_folder(spark, "refresh_avg_rating", out))
    written = folder.write("products", res.products)
    folder.publish()
    return written.select("ProductID", "AvgRating")


def product_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Average review rating per reviewed product with product and vendor names."""
    db = marketplace_db(spark, root)
    res = _reviews(spark, root, db)
    return orders.product_ratings(res.reviews, db["products"], db["sellers"])


def deduct_stock(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply directly loaded order lines to stock one at a time in line order."""
    db = marketplace_db(spark, root)
    res = orders.deduct_stock(db["order_lines"], db["products"], db["shop_orders"])
    folder = OutputFolder(spark, new_run_folder(spark, "deduct_stock", out))
    written = folder.write("outcomes", res.outcomes)
    folder.write("products", res.products)
    folder.publish()
    return written


def audit_product_updates(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One audit row per stock update of a directly loaded line, credited to the
    user who owns the product's vendor."""
    db = marketplace_db(spark, root)
    res = orders.deduct_stock(db["order_lines"], db["products"], db["shop_orders"])
    trail = orders.stock_audit_trail(res, db["products"], db["sellers"])
    numbered = number_rows(trail, ["OrderItemID"], "LogID")
    folder = OutputFolder(spark, new_run_folder(spark, "audit_product_updates", out))
    written = folder.write(
        "audit_log", numbered.select("LogID", "OrderItemID", "UserID", "Action", "TableAffected")
    )
    folder.publish()
    return written.select("OrderItemID", "UserID", "Action", "TableAffected")


# --- SQL oracles ---------------------------------------------------------------
# Admission against stock is a fold per product; in SQL it is a recursive CTE
# that walks each product's calls in order, one step per call.


def _admission_sql(deductions: int, on_time_only: bool = False) -> str:
    """CTEs ``po`` (one decided row per order call) for the given deductions."""
    on_time = " AND ReceivedAt <= CalledAt + INTERVAL 24 HOUR" if on_time_only else ""
    return f"""
oc AS (SELECT DISTINCT CallID, CalledAt, CustomerID, ProductID, Quantity
       FROM call_log WHERE CallType = '{PLACE_ORDER}'{on_time}),
ok AS (SELECT oc.*, p.StockQty AS s0, p.Price, p.ProductID IS NOT NULL AS known,
          CASE WHEN (oc.CustomerID IS NOT NULL
                     AND NOT EXISTS (SELECT 1 FROM shop_users u WHERE u.UserID = oc.CustomerID))
                 OR (oc.ProductID IS NOT NULL AND p.ProductID IS NULL)
               THEN 'FOREIGN_KEY' END AS rej,
          row_number() OVER (PARTITION BY oc.ProductID ORDER BY oc.CalledAt, oc.CallID) AS rn
       FROM oc LEFT JOIN products p ON p.ProductID = oc.ProductID),
ofold AS (
  SELECT ProductID, rn, CallID,
         CASE WHEN Quantity IS NOT NULL AND s0 < Quantity THEN 'INSUFFICIENT_STOCK' ELSE rej END AS reason,
         CASE WHEN (Quantity IS NOT NULL AND s0 < Quantity) OR rej IS NOT NULL THEN s0
              WHEN Quantity IS NULL THEN NULL ELSE s0 - {deductions} * Quantity END AS stock
  FROM ok WHERE rn = 1 AND s0 IS NOT NULL
  UNION ALL
  SELECT k.ProductID, k.rn, k.CallID,
         CASE WHEN f.stock IS NOT NULL AND k.Quantity IS NOT NULL AND f.stock < k.Quantity
              THEN 'INSUFFICIENT_STOCK' ELSE k.rej END,
         CASE WHEN (f.stock IS NOT NULL AND k.Quantity IS NOT NULL AND f.stock < k.Quantity)
                   OR k.rej IS NOT NULL THEN f.stock
              WHEN f.stock IS NULL OR k.Quantity IS NULL THEN NULL
              ELSE f.stock - {deductions} * k.Quantity END
  FROM ofold f JOIN ok k ON k.ProductID = f.ProductID AND k.rn = f.rn + 1),
odec AS (SELECT CallID, reason, stock FROM ofold
         UNION ALL SELECT CallID, rej, NULL FROM ok WHERE s0 IS NULL),
po AS (SELECT ok.CallID, ok.CalledAt, ok.CustomerID, ok.ProductID, ok.Quantity, ok.Price,
              ok.known, odec.reason IS NULL AS Accepted, odec.reason AS Reason,
              odec.stock AS StockAfter,
              CASE WHEN odec.reason IS NULL THEN row_number() OVER
                (PARTITION BY odec.reason IS NULL ORDER BY ok.CalledAt, ok.CallID) END AS n
       FROM ok JOIN odec USING (CallID)),
ofinal AS (SELECT ProductID, stock FROM ofold
           WHERE (ProductID, rn) IN (SELECT (ProductID, max(rn)) FROM ofold GROUP BY ProductID))
"""


def _place_orders_sql(deductions: int) -> str:
    return f"""
WITH RECURSIVE {_admission_sql(deductions)}
SELECT CallID, Accepted, Reason,
       (SELECT COALESCE(MAX(OrderID), 0) FROM shop_orders) + n AS OrderID,
       (SELECT COALESCE(MAX(OrderItemID), 0) FROM order_lines) + n AS OrderItemID,
       StockAfter
FROM po
"""


PLACE_ORDERS_SQL = _place_orders_sql(2)

# Order admission over the calls received within 24 hours, and LATE for the rest.
STREAM_PLACE_ORDERS_SQL = f"""
WITH RECURSIVE {_admission_sql(2, on_time_only=True)}
SELECT CallID, Accepted, Reason,
       (SELECT COALESCE(MAX(OrderID), 0) FROM shop_orders) + n AS OrderID,
       (SELECT COALESCE(MAX(OrderItemID), 0) FROM order_lines) + n AS OrderItemID,
       StockAfter
FROM po
UNION ALL
SELECT DISTINCT CallID, FALSE, 'LATE', CAST(NULL AS BIGINT), CAST(NULL AS BIGINT),
       CAST(NULL AS INTEGER)
FROM call_log
WHERE CallType = '{PLACE_ORDER}' AND ReceivedAt > CalledAt + INTERVAL 24 HOUR
"""
PLACE_ORDERS_SINGLE_DEDUCTION_SQL = _place_orders_sql(1)

OVERSOLD_PRODUCTS_SQL = f"""
WITH RECURSIVE {_admission_sql(2)}
SELECT p.ProductID, p.StockQty AS StockBefore,
       CASE WHEN f.ProductID IS NULL THEN p.StockQty ELSE f.stock END AS StockAfter
FROM products p LEFT JOIN ofinal f USING (ProductID)
WHERE (CASE WHEN f.ProductID IS NULL THEN p.StockQty ELSE f.stock END) < 0
"""

PLACE_ORDERS_WITH_AUDIT_SQL = f"""
WITH RECURSIVE {_admission_sql(2)},
owners AS (SELECT p.ProductID, v.UserID FROM products p JOIN sellers v ON v.VendorID = p.VendorID
           WHERE v.UserID IS NOT NULL)
SELECT po.CallID, CAST(s.Seq AS INTEGER) AS Seq, owners.UserID, 'Update Product' AS Action,
       'Products' AS TableAffected, po.CalledAt AS Timestamp
FROM po JOIN owners USING (ProductID) CROSS JOIN (VALUES (1), (2)) s(Seq)
WHERE po.Accepted AND po.known
UNION ALL
SELECT CallID, 3, CustomerID, 'PlaceOrder', 'Orders', CalledAt FROM po WHERE Accepted
"""

_PAYMENTS = f"""
pc AS (SELECT DISTINCT CallID, CalledAt, OrderCallID, Amount, Method, PaymentStatus
       FROM call_log WHERE CallType = '{ADD_PAYMENT}'),
pd AS (SELECT pc.*, po.n + (SELECT COALESCE(MAX(OrderID), 0) FROM shop_orders) AS OrderID,
          po.CustomerID,
          CASE WHEN pc.OrderCallID IS NULL THEN 'NOT_NULL'
               WHEN po.CallID IS NULL THEN 'FOREIGN_KEY'
               WHEN (pc.Method IS NOT NULL AND lower(pc.Method) NOT IN ('card', 'upi', 'cod', 'wallet'))
                 OR (pc.PaymentStatus IS NOT NULL
                     AND lower(pc.PaymentStatus) NOT IN ('pending', 'completed', 'failed'))
               THEN 'ENUM' END AS Reason
       FROM pc LEFT JOIN po ON po.CallID = pc.OrderCallID AND po.Accepted),
pay AS (SELECT CallID, Reason IS NULL AS Accepted, Reason,
          CASE WHEN Reason IS NULL THEN row_number() OVER
            (PARTITION BY Reason IS NULL ORDER BY CalledAt, CallID) END AS PaymentID,
          CASE WHEN Reason IS NULL THEN OrderID END AS OrderID,
          CASE WHEN Reason IS NULL THEN Amount END AS Amount,
          CASE WHEN Reason IS NULL THEN CASE lower(Method) WHEN 'card' THEN 'Card'
               WHEN 'upi' THEN 'UPI' WHEN 'cod' THEN 'COD' WHEN 'wallet' THEN 'Wallet' END END
            AS Method,
          CASE WHEN Reason IS NULL THEN CASE lower(PaymentStatus) WHEN 'completed' THEN 'Completed'
               WHEN 'failed' THEN 'Failed' ELSE 'Pending' END END AS PaymentStatus,
          CustomerID
       FROM pd)
"""

RECORD_PAYMENTS_SQL = f"""
WITH RECURSIVE {_admission_sql(2)}, {_PAYMENTS}
SELECT CallID, Accepted, Reason, PaymentID, OrderID, Amount, Method, PaymentStatus FROM pay
"""


def _top_customers_sql(distinct_orders: bool) -> str:
    count = "COUNT(DISTINCT pay.OrderID)" if distinct_orders else "COUNT(*)"
    return f"""
WITH RECURSIVE {_admission_sql(2)}, {_PAYMENTS}
SELECT u.UserID, u.Name, CAST({count} AS BIGINT) AS TotalOrders,
       CAST(SUM(pay.Amount) AS DECIMAL(20,2)) AS TotalSpend
FROM pay JOIN shop_users u ON u.UserID = pay.CustomerID
WHERE pay.Accepted AND pay.PaymentStatus = 'Completed'
GROUP BY u.UserID, u.Name
ORDER BY TotalSpend DESC NULLS LAST, u.UserID
LIMIT 5
"""


TOP_CUSTOMERS_SQL = _top_customers_sql(False)
TOP_CUSTOMERS_DISTINCT_ORDERS_SQL = _top_customers_sql(True)

ORDER_BALANCES_SQL = f"""
WITH RECURSIVE {_admission_sql(2)}, {_PAYMENTS},
paid AS (SELECT OrderID, SUM(Amount) AS amount FROM pay
         WHERE Accepted AND PaymentStatus = 'Completed' GROUP BY OrderID),
due AS (SELECT n + (SELECT COALESCE(MAX(OrderID), 0) FROM shop_orders) AS OrderID, CustomerID,
               CAST(Quantity * Price AS DECIMAL(20,2)) AS AmountDue
        FROM po WHERE Accepted)
SELECT OrderID, CustomerID, AmountDue, CAST(COALESCE(amount, 0) AS DECIMAL(20,2)) AS AmountPaid,
       CAST(AmountDue - COALESCE(amount, 0) AS DECIMAL(20,2)) AS Balance
FROM due LEFT JOIN paid USING (OrderID)
"""

_COMMISSIONS = f"""
cmc AS (SELECT DISTINCT CallID, CalledAt, VendorID, Month FROM call_log
        WHERE CallType = '{CALCULATE_COMMISSION}'),
cml AS (SELECT DISTINCT OrderItemID, OrderID, ProductID, Quantity, ItemPrice FROM order_lines),
cms AS (SELECT p.VendorID, strftime(o.OrderDate, '%Y-%m') AS Month,
               SUM(cml.Quantity * cml.ItemPrice) AS total
        FROM cml JOIN products p ON p.ProductID = cml.ProductID
        JOIN shop_orders o ON o.OrderID = cml.OrderID
        WHERE p.VendorID IS NOT NULL AND o.OrderDate IS NOT NULL GROUP BY 1, 2),
cmd AS (SELECT cmc.*, COALESCE(cms.total, 0) AS total,
          CASE WHEN COALESCE(cms.total, 0) > 9999999999.99 THEN 'OVERFLOW'
               WHEN length(cmc.Month) > 7 THEN 'CAPACITY'
               WHEN cmc.VendorID IS NOT NULL
                    AND NOT EXISTS (SELECT 1 FROM sellers v WHERE v.VendorID = cmc.VendorID)
               THEN 'FOREIGN_KEY' END AS Reason
        FROM cmc LEFT JOIN cms ON cms.VendorID = cmc.VendorID AND cms.Month = cmc.Month),
cc AS (SELECT CallID, Reason IS NULL AS Accepted, Reason,
          CASE WHEN Reason IS NULL THEN row_number() OVER
            (PARTITION BY Reason IS NULL ORDER BY CalledAt, CallID) END AS CommissionID,
          VendorID, Month,
          CASE WHEN Reason IS NULL THEN CAST(total AS DECIMAL(12,2)) END AS TotalSales,
          CASE WHEN Reason IS NULL THEN CAST(ROUND(total * 0.10, 2) AS DECIMAL(12,2)) END
            AS CommissionAmount
       FROM cmd)
"""

CALCULATE_COMMISSIONS_SQL = f"""
WITH {_COMMISSIONS}
SELECT CallID, Accepted, Reason, CommissionID, VendorID, Month, TotalSales, CommissionAmount
FROM cc
"""

VENDOR_MONTHLY_COMMISSIONS_SQL = f"""
WITH {_COMMISSIONS}
SELECT v.CompanyName, cc.Month, cc.TotalSales, cc.CommissionAmount
FROM cc JOIN sellers v ON v.VendorID = cc.VendorID
WHERE cc.Accepted
ORDER BY cc.Month DESC NULLS LAST, cc.CommissionID
"""

_REVIEWS = f"""
rvc AS (SELECT DISTINCT CallID, CalledAt, CustomerID, ProductID, Rating, Comment FROM call_log
        WHERE CallType = '{ADD_REVIEW}'),
rvb AS (SELECT DISTINCT o.CustomerID, l.ProductID
        FROM (SELECT DISTINCT OrderItemID, OrderID, ProductID FROM order_lines) l
        JOIN shop_orders o ON o.OrderID = l.OrderID),
rvd AS (SELECT rvc.*,
          CASE WHEN NOT EXISTS (SELECT 1 FROM rvb WHERE rvb.CustomerID = rvc.CustomerID
                                AND rvb.ProductID = rvc.ProductID) THEN 'NOT_PURCHASED'
               WHEN octet_length(encode(rvc.Comment)) > 65535 THEN 'CAPACITY'
               WHEN rvc.Rating IS NOT NULL AND (rvc.Rating < 1 OR rvc.Rating > 5) THEN 'RANGE'
               WHEN NOT EXISTS (SELECT 1 FROM shop_users u WHERE u.UserID = rvc.CustomerID)
                 OR NOT EXISTS (SELECT 1 FROM products p WHERE p.ProductID = rvc.ProductID)
               THEN 'FOREIGN_KEY' END AS Reason
        FROM rvc),
ar AS (SELECT CallID, CalledAt, Reason IS NULL AS Accepted, Reason,
          CASE WHEN Reason IS NULL THEN row_number() OVER
            (PARTITION BY Reason IS NULL ORDER BY CalledAt, CallID) END AS ReviewID,
          ProductID, CustomerID, Rating
       FROM rvd),
rr AS (SELECT ProductID, SUM(Rating) AS s, COUNT(Rating) AS n FROM ar WHERE Accepted
       GROUP BY ProductID)
"""

ADD_REVIEWS_SQL = f"""
WITH {_REVIEWS}
SELECT CallID, Accepted, Reason, ReviewID FROM ar
"""

REFRESH_AVG_RATING_SQL = f"""
WITH {_REVIEWS}
SELECT p.ProductID,
       CASE WHEN rr.ProductID IS NULL THEN p.AvgRating
            WHEN rr.n = 0 THEN NULL
            ELSE CAST(((20 * rr.s + rr.n) // (2 * rr.n)) / 10.0 AS DECIMAL(2,1)) END AS AvgRating
FROM products p LEFT JOIN rr USING (ProductID)
"""

PRODUCT_RATINGS_SQL = f"""
WITH {_REVIEWS}
SELECT rr.ProductID, p.Name AS ProductName, v.CompanyName AS VendorName,
       CASE WHEN rr.n = 0 THEN NULL
            ELSE CAST(((200 * rr.s + rr.n) // (2 * rr.n)) / 100.0 AS DECIMAL(3,2)) END
         AS AverageRating
FROM rr JOIN products p ON p.ProductID = rr.ProductID JOIN sellers v ON v.VendorID = p.VendorID
ORDER BY AverageRating DESC NULLS LAST, rr.ProductID
"""

ADD_REVIEWS_WITH_AUDIT_SQL = f"""
WITH {_REVIEWS}
SELECT ar.CallID, v.UserID, 'Update Product' AS Action, 'Products' AS TableAffected,
       ar.CalledAt AS Timestamp
FROM ar JOIN products p ON p.ProductID = ar.ProductID JOIN sellers v ON v.VendorID = p.VendorID
WHERE ar.Accepted AND v.UserID IS NOT NULL
"""

_DEDUCTION = """
dl AS (SELECT DISTINCT OrderItemID, OrderID, ProductID, Quantity FROM order_lines),
dk AS (SELECT dl.*, p.StockQty AS s0, p.ProductID IS NOT NULL AS known,
          CASE WHEN (dl.ProductID IS NOT NULL AND p.ProductID IS NULL)
                 OR NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.OrderID = dl.OrderID)
               THEN 'FOREIGN_KEY' END AS rej,
          row_number() OVER (PARTITION BY dl.ProductID ORDER BY dl.OrderItemID) AS rn
       FROM dl LEFT JOIN products p ON p.ProductID = dl.ProductID),
dfold AS (
  SELECT ProductID, rn, OrderItemID,
         CASE WHEN Quantity IS NOT NULL AND s0 < Quantity THEN 'INSUFFICIENT_STOCK' ELSE rej END AS reason,
         CASE WHEN (Quantity IS NOT NULL AND s0 < Quantity) OR rej IS NOT NULL THEN s0
              WHEN Quantity IS NULL THEN NULL ELSE s0 - Quantity END AS stock
  FROM dk WHERE rn = 1 AND s0 IS NOT NULL
  UNION ALL
  SELECT k.ProductID, k.rn, k.OrderItemID,
         CASE WHEN f.stock IS NOT NULL AND k.Quantity IS NOT NULL AND f.stock < k.Quantity
              THEN 'INSUFFICIENT_STOCK' ELSE k.rej END,
         CASE WHEN (f.stock IS NOT NULL AND k.Quantity IS NOT NULL AND f.stock < k.Quantity)
                   OR k.rej IS NOT NULL THEN f.stock
              WHEN f.stock IS NULL OR k.Quantity IS NULL THEN NULL
              ELSE f.stock - k.Quantity END
  FROM dfold f JOIN dk k ON k.ProductID = f.ProductID AND k.rn = f.rn + 1),
ddec AS (SELECT OrderItemID, reason, stock FROM dfold
         UNION ALL SELECT OrderItemID, rej, NULL FROM dk WHERE s0 IS NULL),
ds AS (SELECT dk.OrderItemID, dk.ProductID, dk.known, ddec.reason IS NULL AS Accepted,
              ddec.reason AS Reason, ddec.stock AS StockAfter
       FROM dk JOIN ddec USING (OrderItemID))
"""

DEDUCT_STOCK_SQL = f"""
WITH RECURSIVE {_DEDUCTION}
SELECT OrderItemID, ProductID, Accepted, Reason, StockAfter FROM ds
"""

AUDIT_PRODUCT_UPDATES_SQL = f"""
WITH RECURSIVE {_DEDUCTION}
SELECT ds.OrderItemID, v.UserID, 'Update Product' AS Action, 'Products' AS TableAffected
FROM ds JOIN products p ON p.ProductID = ds.ProductID JOIN sellers v ON v.VendorID = p.VendorID
WHERE ds.Accepted AND ds.known AND v.UserID IS NOT NULL
"""
