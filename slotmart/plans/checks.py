"""Data-quality jobs: find the rows that break a declared rule.

Each job reads the tables it checks and returns one row per offence. The SQL
constants state the same checks for DuckDB over the stored tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotmart.functions.text import enum_ok, over_capacity
from slotmart.operators import quality as Q
from slotmart.schemas import (
    ADD_PAYMENT,
    ADD_REVIEW,
    BOOK_APPOINTMENT,
    BOOK_WITH_TREATMENT,
    CALCULATE_COMMISSION,
    CALL_LOG,
    GENERATE_BILL,
    PAYMENT_METHODS,
    PAYMENT_STATUSES,
    Capacity,
    spec,
)
from slotmart.sources.calls import read_calls
from slotmart.sources.store import OutputFolder, new_run_folder
from slotmart.sources.tables import read_table


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _distinct_calls(spark: SparkSession, root: str) -> DataFrame:
    return read_calls(spark, root).dropDuplicates(["CallID"])


# Declared NOT NULL columns, apart from keys, per table.
NOT_NULL_TABLES = (
    "patients",
    "doctors",
    "doctor_slots",
    "treatment_types",
    "appointments",
    "treatments",
    "shop_users",
)


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Every NULL in a column declared NOT NULL, across all tables."""
    frames = []
    for name in NOT_NULL_TABLES:
        s = spec(name)
        frames.append(Q.check_not_null(read_table(spark, root, s), name, s.key, s.not_null))
    return _union(frames)


def _not_null_sql() -> str:
    parts = []
    for name in NOT_NULL_TABLES:
        s = spec(name)
        for c in s.not_null:
            parts.append(
                f"SELECT '{name}' AS TableName, CAST({s.key} AS BIGINT) AS RowKey, "
                f"'{c}' AS ColumnName FROM {name} WHERE {c} IS NULL"
            )
    return "\nUNION ALL\n".join(parts)


CHECK_NOT_NULL_SQL = _not_null_sql()

PRIMARY_KEY_TABLES = (
    "patients",
    "doctors",
    "doctor_slots",
    "treatment_types",
    "appointments",
    "treatments",
    "shop_users",
    "sellers",
    "products",
    "shop_orders",
    "order_lines",
    "call_log",
)


def check_primary_key(spark: SparkSession, root: str) -> DataFrame:
    """Every key value that is NULL or held by more than one row, per table."""
    frames = []
    for name in PRIMARY_KEY_TABLES:
        s = spec(name)
        frames.append(Q.check_primary_key(read_table(spark, root, s), name, s.key))
    return _union(frames)


def _primary_key_sql() -> str:
    parts = []
    for name in PRIMARY_KEY_TABLES:
        s = spec(name)
        cols = ", ".join(s.names)
        parts.append(
            f"SELECT '{name}' AS TableName, CAST({s.key} AS BIGINT) AS RowKey, "
            f"COUNT(*) AS Rows, COUNT(DISTINCT struct_pack({cols})) = 1 AS Identical "
            f"FROM {name} GROUP BY {s.key} HAVING COUNT(*) > 1 OR {s.key} IS NULL"
        )
    return "\nUNION ALL\n".join(parts)


CHECK_PRIMARY_KEY_SQL = _primary_key_sql()

# Columns declared unique, and whether they hold text.
UNIQUE_COLUMNS = (
    ("treatment_types", "TreatmentName", True),
    ("shop_users", "Email", True),
    ("sellers", "UserID", False),
)


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose unique value clashes with that of a row with a lower key."""
    frames = []
    for name, col, text in UNIQUE_COLUMNS:
        s = spec(name)
        frames.append(Q.unique_clashes(read_table(spark, root, s), name, s.key, col, text))
    return _union(frames)


def check_foreign_key(spark: SparkSession, root: str) -> DataFrame:
    """Every non-NULL foreign key value that matches no parent row."""
    frames = []
    for child in (
        "doctor_slots",
        "appointments",
        "treatments",
        "sellers",
        "products",
        "shop_orders",
        "order_lines",
    ):
        s = spec(child)
        df = read_table(spark, root, s)
        for col, parent in s.foreign_keys.items():
            p = spec(parent)
            found = Q.orphans(df, child, s.key, col, read_table(spark, root, p), p.key)
            # A line can be stored twice; only the few that are reported are told apart.
            frames.append(found.dropDuplicates(["RowKey"]) if child == "order_lines" else found)
    return _union(frames)


def _foreign_key_sql() -> str:
    parts = []
    for child in (
        "doctor_slots",
        "appointments",
        "treatments",
        "sellers",
        "products",
        "shop_orders",
        "order_lines",
    ):
        s = spec(child)
        src = f"(SELECT DISTINCT * FROM {child})" if child == "order_lines" else child
        for col, parent in s.foreign_keys.items():
            p = spec(parent)
            parts.append(
                f"SELECT '{child}' AS TableName, CAST(c.{s.key} AS BIGINT) AS RowKey, "
                f"'{col}' AS ColumnName, CAST(c.{col} AS VARCHAR) AS Value FROM {src} c "
                f"WHERE c.{col} IS NOT NULL AND NOT EXISTS "
                f"(SELECT 1 FROM {parent} p WHERE p.{p.key} = c.{col})"
            )
    return "\nUNION ALL\n".join(parts)


CHECK_FOREIGN_KEY_SQL = _foreign_key_sql()

ENUM_TABLES = ("patients", "appointments", "shop_users", "shop_orders")
CALL_ENUMS = (("Method", PAYMENT_METHODS), ("PaymentStatus", PAYMENT_STATUSES))


def check_enum(spark: SparkSession, root: str) -> DataFrame:
    """Every value outside the allowed list of an enumerated column."""
    frames = []
    for name in ENUM_TABLES:
        s = spec(name)
        frames.append(
            Q.enum_violations(read_table(spark, root, s), name, s.key, s.enums.items())
        )
    payments = (
        read_calls(spark, root)
        .where(F.col("CallType") == ADD_PAYMENT)
        .select("CallID", "Method", "PaymentStatus")
        .dropDuplicates(["CallID"])
    )
    frames.append(Q.enum_violations(payments, "call_log", "CallID", CALL_ENUMS))
    return _union(frames)


def _enum_sql() -> str:
    parts = []
    targets = [(n, spec(n).key, list(spec(n).enums.items()), "") for n in ENUM_TABLES]
    targets.append(("call_log", "CallID", list(CALL_ENUMS), f" AND CallType = '{ADD_PAYMENT}'"))
    for name, key, enums, extra in targets:
        src = f"(SELECT DISTINCT * FROM {name})" if name == "call_log" else name
        for col, allowed in enums:
            lows = ", ".join(f"'{a.lower()}'" for a in allowed)
            parts.append(
                f"SELECT '{name}' AS TableName, CAST({key} AS BIGINT) AS RowKey, "
                f"'{col}' AS ColumnName, {col} AS Value FROM {src} "
                f"WHERE {col} IS NOT NULL AND lower({col}) NOT IN ({lows}){extra}"
            )
    return "\nUNION ALL\n".join(parts)


CHECK_ENUM_SQL = _enum_sql()


def check_range(spark: SparkSession, root: str) -> DataFrame:
    """Review calls whose rating lies outside 1 to 5; NULL passes."""
    return (
        read_calls(spark, root)
        .where((F.col("CallType") == ADD_REVIEW) & ~F.col("Rating").between(1, 5))
        .select("CallID", "CustomerID", "ProductID", "Rating")
        .dropDuplicates(["CallID"])
    )


CHECK_RANGE_SQL = f"""
SELECT DISTINCT CallID, CustomerID, ProductID, Rating FROM call_log
WHERE CallType = '{ADD_REVIEW}' AND Rating IS NOT NULL AND (Rating < 1 OR Rating > 5)
"""

# Declared text sizes checked by check_capacity.
CAPACITY_COLUMNS = (
    ("patients", "Name", Capacity(100)),
    ("patients", "ContactInfo", Capacity(255)),
    ("doctors", "Name", Capacity(100)),
    ("doctors", "Specialty", Capacity(100)),
    ("treatment_types", "TreatmentName", Capacity(100)),
    ("treatments", "Notes", Capacity(65535, "bytes")),
    ("shop_users", "Name", Capacity(100)),
    ("shop_users", "Email", Capacity(100)),
    ("sellers", "CompanyName", Capacity(150)),
    ("products", "Name", Capacity(100)),
    ("products", "Category", Capacity(50)),
    ("call_log", "Notes", Capacity(65535, "bytes")),
    ("call_log", "Comment", Capacity(65535, "bytes")),
    ("call_log", "Month", Capacity(7)),
)


def _capacity_by_table() -> dict[str, list[tuple[str, Capacity]]]:
    out: dict[str, list[tuple[str, Capacity]]] = {}
    for t, c, cap in CAPACITY_COLUMNS:
        out.setdefault(t, []).append((c, cap))
    return out


def check_capacity(spark: SparkSession, root: str) -> DataFrame:
    """Text values longer than their declared column size."""
    frames = []
    for name, caps in _capacity_by_table().items():
        s = spec(name)
        df = read_table(spark, root, s).select(s.key, *[c for c, _ in caps])
        if name == "call_log":
            df = df.dropDuplicates(["CallID"])
        frames.append(Q.capacity_violations(df, name, s.key, caps))
    return _union(frames)


def _capacity_sql() -> str:
    parts = []
    for name, caps in _capacity_by_table().items():
        s = spec(name)
        src = f"(SELECT DISTINCT * FROM {name})" if name == "call_log" else name
        for col, cap in caps:
            size = f"octet_length(encode({col}))" if cap.unit == "bytes" else f"length({col})"
            parts.append(
                f"SELECT '{name}' AS TableName, CAST({s.key} AS BIGINT) AS RowKey, "
                f"'{col}' AS ColumnName, CAST({size} AS BIGINT) AS Size, "
                f"CAST({cap.limit} AS BIGINT) AS Limit FROM {src} WHERE {size} > {cap.limit}"
            )
    return "\nUNION ALL\n".join(parts)


CHECK_CAPACITY_SQL = _capacity_sql()

# Rules checked on call arguments, in the order they are tried.
CALL_RULES = (
    (Q.NOT_NULL, "PatientID", (BOOK_APPOINTMENT, BOOK_WITH_TREATMENT, GENERATE_BILL)),
    (Q.NOT_NULL, "DoctorID", (BOOK_APPOINTMENT, BOOK_WITH_TREATMENT)),
    (Q.NOT_NULL, "AppointmentDate", (BOOK_APPOINTMENT, BOOK_WITH_TREATMENT)),
    (Q.NOT_NULL, "TreatmentTypeID", (BOOK_WITH_TREATMENT,)),
    (Q.NOT_NULL, "Cost", (BOOK_WITH_TREATMENT,)),
    (Q.ENUM, "Method", (ADD_PAYMENT,)),
    (Q.ENUM, "PaymentStatus", (ADD_PAYMENT,)),
    (Q.RANGE, "Rating", (ADD_REVIEW,)),
    (Q.CAPACITY, "Month", (CALCULATE_COMMISSION,)),
    (Q.CAPACITY, "Notes", (BOOK_WITH_TREATMENT,)),
    (Q.CAPACITY, "Comment", (ADD_REVIEW,)),
)


def _call_rule_test(rule: str, col: str):
    c = F.col(col)
    if rule == Q.NOT_NULL:
        return c.isNull()
    if rule == Q.ENUM:
        allowed = PAYMENT_METHODS if col == "Method" else PAYMENT_STATUSES
        return ~enum_ok(c, allowed)
    if rule == Q.RANGE:
        return F.coalesce(~c.between(1, 5), F.lit(False))
    return over_capacity(c, CALL_LOG.capacity[col])


def call_rule_failure(calls: DataFrame) -> DataFrame:
    """Adds ``_fail``: the first (Rule, ColumnName) a call breaks, else NULL."""
    tests = [
        (rule, col, F.col("CallType").isin(list(types)) & _call_rule_test(rule, col))
        for rule, col, types in CALL_RULES
    ]
    return calls.withColumn("_fail", Q.first_failure(tests))


def validate_calls(spark: SparkSession, root: str) -> DataFrame:
    """Every call whose arguments break a declared column rule, first rule only."""
    return (
        call_rule_failure(_distinct_calls(spark, root))
        .where(F.col("_fail").isNotNull())
        .select("CallID", "CallType", "_fail.Rule", "_fail.ColumnName")
    )


def _validate_sql() -> str:
    whens = []
    for rule, col, types in CALL_RULES:
        tlist = ", ".join(f"'{t}'" for t in types)
        if rule == Q.NOT_NULL:
            cond = f"{col} IS NULL"
        elif rule == Q.ENUM:
            allowed = PAYMENT_METHODS if col == "Method" else PAYMENT_STATUSES
            lows = ", ".join(f"'{a.lower()}'" for a in allowed)
            cond = f"{col} IS NOT NULL AND lower({col}) NOT IN ({lows})"
        elif rule == Q.RANGE:
            cond = f"{col} IS NOT NULL AND ({col} < 1 OR {col} > 5)"
        else:
            cap = CALL_LOG.capacity[col]
            size = f"octet_length(encode({col}))" if cap.unit == "bytes" else f"length({col})"
            cond = f"{size} > {cap.limit}"
        whens.append((f"CallType IN ({tlist}) AND {cond}", rule, col))
    rule_case = " ".join(f"WHEN {c} THEN '{r}'" for c, r, _ in whens)
    col_case = " ".join(f"WHEN {c} THEN '{k}'" for c, _, k in whens)
    return (
        f"SELECT CallID, CallType, Rule, ColumnName FROM ("
        f"SELECT CallID, CallType, CASE {rule_case} END AS Rule, "
        f"CASE {col_case} END AS ColumnName FROM (SELECT DISTINCT * FROM call_log)) "
        f"WHERE Rule IS NOT NULL"
    )


VALIDATE_CALLS_SQL = _validate_sql()


def quarantine_lines(order_lines: DataFrame, shop_orders: DataFrame, products: DataFrame):
    """Decide each distinct order line with whole orders as the unit.

    Returns (OrderItemID, OrderID, Accepted, Reason) for every distinct line and
    the distinct lines themselves with the same decision columns.
    """
    lines = order_lines.dropDuplicates(["OrderItemID"])
    orders = shop_orders.select(F.col("OrderID"), F.lit(True).alias("_order_ok")).distinct()
    prods = products.select(F.col("ProductID"), F.lit(True).alias("_product_ok")).distinct()
    own = (
        lines.join(orders, "OrderID", "left")
        .join(prods, "ProductID", "left")
        .withColumn(
            "_own",
            F.when(F.col("_order_ok").isNull(), F.lit("FOREIGN_KEY:OrderID")).when(
                F.col("ProductID").isNotNull() & F.col("_product_ok").isNull(),
                F.lit("FOREIGN_KEY:ProductID"),
            ),
        )
        .drop("_order_ok", "_product_ok")
    )
    failed_orders = (
        own.where(F.col("_own").isNotNull())
        .select("OrderID")
        .distinct()
        .withColumn("_unit_failed", F.lit(True))
    )
    decided = (
        own.join(failed_orders, "OrderID", "left")
        .withColumn(
            "Reason",
            F.coalesce(
                F.col("_own"), F.when(F.col("_unit_failed"), F.lit("UNIT"))
            ),
        )
        .withColumn("Accepted", F.col("Reason").isNull())
        .drop("_own", "_unit_failed")
    )
    return decided


QUARANTINE_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines),
own AS (
  SELECT l.OrderItemID, l.OrderID,
         CASE WHEN NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.OrderID = l.OrderID)
                THEN 'FOREIGN_KEY:OrderID'
              WHEN l.ProductID IS NOT NULL
                   AND NOT EXISTS (SELECT 1 FROM products p WHERE p.ProductID = l.ProductID)
                THEN 'FOREIGN_KEY:ProductID' END AS r
  FROM l),
bad AS (SELECT DISTINCT OrderID FROM own WHERE r IS NOT NULL)
SELECT OrderItemID, OrderID,
       r IS NULL AND OrderID NOT IN (SELECT OrderID FROM bad) AS Accepted,
       COALESCE(r, CASE WHEN OrderID IN (SELECT OrderID FROM bad) THEN 'UNIT' END) AS Reason
FROM own
"""


def quarantine(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Split order lines into accepted and rejected ones, whole orders as the unit.

    Writes the accepted lines and the rejected lines with their reason to a new
    run folder and returns one decision row per distinct line.
    """
    decided = quarantine_lines(
        read_table(spark, root, "order_lines"),
        read_table(spark, root, "shop_orders"),
        read_table(spark, root, "products"),
    )
    folder = OutputFolder(spark, new_run_folder(spark, "quarantine", out))
    written = folder.write("decisions", decided)
    folder.write(
        "order_lines", written.where("Accepted").select(*spec("order_lines").names)
    )
    folder.write(
        "rejected_order_lines",
        written.where(~F.col("Accepted")).select(*spec("order_lines").names, "Reason"),
    )
    folder.publish()
    return written.select("OrderItemID", "OrderID", "Accepted", "Reason")
