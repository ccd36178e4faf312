"""Report jobs over the stored tables.

Each job takes a session and the folder holding the tables and returns the
report as a DataFrame. The SQL constants beside them state the same reports
for DuckDB over the tables registered as views, and serve as test oracles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotmart.operators import care, sales
from slotmart.operators.sketch import heavy_hitters
from slotmart.sources.tables import read_table


def top_products(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The five products with the most units sold, cancelled orders included."""
    return sales.top_products(
        read_table(spark, root, "order_lines"), read_table(spark, root, "products"), n
    )


TOP_PRODUCTS_SQL = """
SELECT p.ProductID, p.Name, CAST(SUM(l.Quantity) AS BIGINT) AS TotalSold
FROM (SELECT DISTINCT OrderItemID, ProductID, Quantity FROM order_lines) l
JOIN products p ON p.ProductID = l.ProductID
GROUP BY p.ProductID, p.Name
ORDER BY TotalSold DESC NULLS LAST, p.ProductID
LIMIT 5
"""


def verified_purchases(spark: SparkSession, root: str) -> DataFrame:
    """Every customer and product pair with a purchase: who may review what."""
    return sales.verified_purchases(
        read_table(spark, root, "order_lines"), read_table(spark, root, "shop_orders")
    )


VERIFIED_PURCHASES_SQL = """
SELECT o.CustomerID, l.ProductID, COUNT(*) AS Lines, MIN(o.OrderDate) AS FirstOrderDate
FROM (SELECT DISTINCT OrderItemID, OrderID, ProductID FROM order_lines) l
JOIN shop_orders o ON o.OrderID = l.OrderID
WHERE o.CustomerID IS NOT NULL AND l.ProductID IS NOT NULL
GROUP BY o.CustomerID, l.ProductID
"""


def vendor_monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales and ten per cent commission for every vendor and month with sales."""
    return sales.vendor_monthly_sales(
        read_table(spark, root, "order_lines"),
        read_table(spark, root, "products"),
        read_table(spark, root, "shop_orders"),
    )


VENDOR_MONTHLY_SALES_SQL = """
SELECT p.VendorID, strftime(o.OrderDate, '%Y-%m') AS Month, COUNT(*) AS Lines,
       CAST(SUM(l.Quantity * l.ItemPrice) AS DECIMAL(20,2)) AS TotalSales,
       CAST(ROUND(SUM(l.Quantity * l.ItemPrice) * 0.10, 2) AS DECIMAL(20,2)) AS CommissionAmount
FROM (SELECT DISTINCT OrderItemID, OrderID, ProductID, Quantity, ItemPrice FROM order_lines) l
JOIN products p ON p.ProductID = l.ProductID
JOIN shop_orders o ON o.OrderID = l.OrderID
WHERE p.VendorID IS NOT NULL AND o.OrderDate IS NOT NULL
GROUP BY 1, 2
"""


def appointment_details(spark: SparkSession, root: str) -> DataFrame:
    """Every appointment with its patient's name and doctor's name and specialty."""
    return care.appointment_details(
        read_table(spark, root, "appointments"),
        read_table(spark, root, "patients"),
        read_table(spark, root, "doctors"),
    )


def treatments_by_doctor(spark: SparkSession, root: str, doctor_id: int = 1) -> DataFrame:
    """Treatments given at one doctor's appointments (doctor 1 by default)."""
    return care.treatments_by_doctor(
        read_table(spark, root, "treatments"),
        read_table(spark, root, "treatment_types"),
        read_table(spark, root, "appointments"),
        read_table(spark, root, "patients"),
        read_table(spark, root, "doctors"),
        doctor_id,
    )


def patient_treatment_totals(spark: SparkSession, root: str) -> DataFrame:
    """All-time treatment count and cost per patient, the figure bills hold."""
    return care.patient_treatment_totals(
        read_table(spark, root, "patients"),
        read_table(spark, root, "appointments"),
        read_table(spark, root, "treatments"),
    )


PATIENT_TREATMENT_TOTALS_SQL = """
SELECT p.PatientID, COUNT(t.TreatmentID) AS TreatmentCount,
       CAST(COALESCE(SUM(t.Cost), 0) AS DECIMAL(20,2)) AS TotalCost
FROM patients p
LEFT JOIN appointments a ON a.PatientID = p.PatientID
LEFT JOIN treatments t ON t.AppointmentID = a.AppointmentID
GROUP BY p.PatientID
"""


def free_slot_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Free places per doctor and time, and the slot the next booking would take."""
    return care.free_slot_inventory(read_table(spark, root, "doctor_slots"))


FREE_SLOT_INVENTORY_SQL = """
SELECT DoctorID, SlotTime, COUNT(*) AS FreeSlots, MIN(SlotID) AS FirstSlotID
FROM doctor_slots
WHERE IsBooked = FALSE
GROUP BY DoctorID, SlotTime
"""


# Products reported by approx_top_products: every product with a share of at
# least 1 per cent must appear and none below 0.5 per cent may; the cut lies
# between, and the sketch's error (total / 10001) is far below the gap.
HEAVY_SHARE_CUT = 0.0075


def approx_top_products(spark: SparkSession, root: str, k: int = 10000) -> DataFrame:
    """Products carrying a large share of all units sold, estimated in bounded memory."""
    units = (
        sales.distinct_lines(read_table(spark, root, "order_lines"), "ProductID", "Quantity")
        .where(F.col("ProductID").isNotNull() & (F.col("Quantity") > 0))
    )
    return heavy_hitters(units, "ProductID", "Quantity", HEAVY_SHARE_CUT, k)


def doctor_slot_utilisation(spark: SparkSession, root: str) -> DataFrame:
    """Bookable places per doctor and month, how many are taken and the share taken."""
    return care.doctor_slot_utilisation(read_table(spark, root, "doctor_slots"))


DOCTOR_SLOT_UTILISATION_SQL = """
SELECT DoctorID, strftime(SlotTime, '%Y-%m') AS Month, COUNT(*) AS Slots,
       COUNT(*) FILTER (WHERE IsBooked) AS Booked,
       COUNT(*) FILTER (WHERE NOT IsBooked) AS Free,
       CAST(ROUND(CAST(COUNT(*) FILTER (WHERE IsBooked) AS DECIMAL(20,0)) / COUNT(*), 4)
            AS DECIMAL(5,4)) AS Utilisation
FROM doctor_slots
WHERE SlotTime IS NOT NULL
GROUP BY 1, 2
"""


def customer_reorder_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per customer, distinct products bought, those bought again, and the share."""
    return sales.customer_reorder_rate(
        read_table(spark, root, "order_lines"), read_table(spark, root, "shop_orders")
    )


CUSTOMER_REORDER_RATE_SQL = """
WITH t AS (
  SELECT DISTINCT o.CustomerID, l.ProductID, l.OrderID
  FROM (SELECT DISTINCT OrderItemID, OrderID, ProductID FROM order_lines) l
  JOIN shop_orders o ON o.OrderID = l.OrderID
  WHERE o.CustomerID IS NOT NULL AND l.ProductID IS NOT NULL),
p AS (SELECT CustomerID, ProductID, COUNT(*) AS n FROM t GROUP BY 1, 2)
SELECT CustomerID, COUNT(*) AS Products, COUNT(*) FILTER (WHERE n > 1) AS Reordered,
       CAST(ROUND(CAST(COUNT(*) FILTER (WHERE n > 1) AS DECIMAL(20,0)) / COUNT(*), 4)
            AS DECIMAL(5,4)) AS ReorderRate
FROM p GROUP BY 1
"""


def bought_together(spark: SparkSession, root: str) -> DataFrame:
    """The five products to recommend with each product: those most often in the same order."""
    return sales.bought_together(read_table(spark, root, "order_lines"), read_table(spark, root, "products"))


BOUGHT_TOGETHER_SQL = """
WITH l AS (SELECT DISTINCT OrderID, ProductID FROM order_lines
           WHERE ProductID IN (SELECT ProductID FROM products)),
pairs AS (SELECT a.ProductID, b.ProductID AS OtherProductID, COUNT(*) AS Orders
          FROM l a JOIN l b ON a.OrderID = b.OrderID AND a.ProductID <> b.ProductID
          GROUP BY ALL)
SELECT ProductID, OtherProductID, Orders,
       CAST(row_number() OVER (PARTITION BY ProductID ORDER BY Orders DESC, OtherProductID) AS INTEGER) AS Rank
FROM pairs
QUALIFY Rank <= 5
"""
