"""Marketplace reports over orders and order lines.

Order lines may be delivered twice as identical copies, so every report first
keeps one row per ``OrderItemID`` (a hash shuffle on a unique id, never
skewed). Aggregations are written before joins with the dimension tables so
that the join sees one row per product or vendor, and partial aggregation
absorbs the hot product before any shuffle on the product key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotmart.functions.money import commission_of


def distinct_lines(order_lines: DataFrame, *columns: str) -> DataFrame:
    """One row per OrderItemID with the given columns."""
    cols = ["OrderItemID", *[c for c in columns if c != "OrderItemID"]]
    return order_lines.select(*cols).dropDuplicates(["OrderItemID"])


def top_products(order_lines: DataFrame, products: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` products with the most units sold, any order status.

    Units, not revenue; NULL quantities are skipped and negative ones subtract.
    Ties go to the lower ProductID. Only products present in ``products``.
    """
    sold = (
        distinct_lines(order_lines, "ProductID", "Quantity")
        .where(F.col("ProductID").isNotNull())
        .groupBy("ProductID")
        .agg(F.sum("Quantity").cast("long").alias("TotalSold"))
    )
    return (
        sold.join(products.select("ProductID", "Name"), "ProductID")
        .select("ProductID", "Name", "TotalSold")
        .orderBy(F.col("TotalSold").desc_nulls_last(), F.col("ProductID"))
        .limit(n)
    )


def verified_purchases(order_lines: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """Every (customer, product) pair with a purchase, in any order status."""
    lines = distinct_lines(order_lines, "OrderID", "ProductID").where(
        F.col("ProductID").isNotNull()
    )
    orders = shop_orders.select("OrderID", "CustomerID", "OrderDate").where(
        F.col("CustomerID").isNotNull()
    )
    return (
        lines.join(orders, "OrderID")
        .groupBy("CustomerID", "ProductID")
        .agg(
            F.count(F.lit(1)).alias("Lines"),
            F.min("OrderDate").alias("FirstOrderDate"),
        )
    )


def line_sales(order_lines: DataFrame, products: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """Distinct lines with their vendor, month (yyyy-MM) and amount.

    Lines whose product has no vendor or whose order has no date are dropped.
    """
    lines = distinct_lines(order_lines, "OrderID", "ProductID", "Quantity", "ItemPrice")
    vendors = products.select("ProductID", "VendorID").where(F.col("VendorID").isNotNull())
    months = shop_orders.select(
        "OrderID", F.date_format("OrderDate", "yyyy-MM").alias("Month")
    ).where(F.col("Month").isNotNull())
    return (
        lines.join(vendors, "ProductID")
        .join(months, "OrderID")
        .select(
            "OrderItemID",
            "VendorID",
            "Month",
            (F.col("Quantity").cast("decimal(10,0)") * F.col("ItemPrice")).alias("Amount"),
        )
    )


def vendor_monthly_sales(
    order_lines: DataFrame, products: DataFrame, shop_orders: DataFrame
) -> DataFrame:
    """Sales and ten per cent commission per vendor and calendar month with sales."""
    sales = line_sales(order_lines, products, shop_orders)
    return summarise_sales(sales)


def summarise_sales(sales: DataFrame) -> DataFrame:
    totals = sales.groupBy("VendorID", "Month").agg(
        F.count(F.lit(1)).alias("Lines"),
        F.sum("Amount").cast("decimal(20,2)").alias("TotalSales"),
    )
    return totals.select(
        "VendorID",
        "Month",
        "Lines",
        "TotalSales",
        commission_of(F.col("TotalSales")).cast("decimal(20,2)").alias("CommissionAmount"),
    )


def customer_reorder_rate(order_lines: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """Per customer, how many distinct products they bought and how many of
    those they bought again in another order, with the share bought again.

    Lines with a product, in orders with a customer, any status. A product was
    bought again when its lowest and highest order differ, so copies of a line
    do no harm and neither lines nor orders have to be told apart first. Tasks
    look orders up in a table of their part of them, without sorting the lines.
    """
    lines = order_lines.select("OrderID", "ProductID").where(F.col("ProductID").isNotNull())
    orders = shop_orders.select("OrderID", "CustomerID").where(F.col("CustomerID").isNotNull())
    per_product = (
        lines.join(orders.hint("shuffle_hash"), "OrderID")
        .groupBy("CustomerID", "ProductID")
        .agg((F.min("OrderID") < F.max("OrderID")).alias("_again"))
    )
    return (
        per_product.groupBy("CustomerID")
        .agg(
            F.count(F.lit(1)).alias("Products"),
            F.count_if("_again").alias("Reordered"),
        )
        .withColumn(
            "ReorderRate",
            F.round(F.col("Reordered").cast("decimal(20,0)") / F.col("Products"), 4).cast(
                "decimal(5,4)"
            ),
        )
    )


def bought_together(order_lines: DataFrame, products: DataFrame, n: int = 5) -> DataFrame:
    """For each product the ``n`` others that stand in the most orders with it.

    Every order is reduced to its set of known products, which also absorbs
    repeated lines. Each pair is then made once, with the lower id first, and
    counted before and after the shuffle. Counts are spread by pair, not by
    product, and every task passes on at most ``n`` candidates per product, so
    the most popular product is no larger to rank than others. The pairs of one
    order grow with the square of its number of products.
    """
    lines = order_lines.select("OrderID", "ProductID").where(F.col("OrderID").isNotNull())
    known = products.select("ProductID").where(F.col("ProductID").isNotNull())
    baskets = (
        lines.join(known, "ProductID", "left_semi")
        .groupBy("OrderID")
        .agg(F.array_sort(F.collect_set("ProductID")).alias("basket"))
        .where(F.size("basket") > 1)
    )
    firsts = baskets.select("basket", F.posexplode("basket").alias("at", "a"))
    pairs = firsts.select("a", F.explode(F.slice("basket", F.col("at") + 2, F.size("basket"))).alias("b"))
    counted = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("Orders"))
    both = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    sides = counted.select("Orders", F.inline(both).alias("ProductID", "OtherProductID"))
    best = Window.partitionBy("ProductID").orderBy(F.desc("Orders"), "OtherProductID")
    return (
        sides.withColumn("Rank", F.row_number().over(best))
        .where(F.col("Rank") <= n)
        .select("ProductID", "OtherProductID", "Orders", "Rank")
    )
