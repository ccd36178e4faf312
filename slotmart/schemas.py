"""Declared table specs for the clinic and marketplace domains.

Each table has one spec: its columns and Spark types in declared order, its
primary key (the first column), the non-key columns declared NOT NULL, the
enumerated columns with their allowed spellings, text capacities, foreign keys
and unique columns. The quality checks, the loaders and the procedures all read
their rules from here, so a rule is stated once.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
BOOL = T.BooleanType()
DATE = T.DateType()
TS = T.TimestampNTZType()
MONEY = T.DecimalType(10, 2)
BIG_MONEY = T.DecimalType(12, 2)
RATING = T.DecimalType(2, 1)

# Largest value a DECIMAL(10,2) column holds, and a DECIMAL(12,2) one.
MONEY_MAX = "99999999.99"
BIG_MONEY_MAX = "9999999999.99"

# Largest TEXT value in UTF-8 bytes.
TEXT_BYTES = 65535


@dataclass(frozen=True)
class Capacity:
    """A text size limit, counted in characters (code points) or UTF-8 bytes."""

    limit: int
    unit: str = "chars"  # "chars" or "bytes"


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[tuple[str, T.DataType], ...]
    not_null: tuple[str, ...] = ()
    enums: dict[str, tuple[str, ...]] = field(default_factory=dict)
    capacity: dict[str, Capacity] = field(default_factory=dict)
    foreign_keys: dict[str, str] = field(default_factory=dict)  # column -> parent table
    unique: tuple[str, ...] = ()
    defaults: dict[str, object] = field(default_factory=dict)

    @property
    def key(self) -> str:
        return self.columns[0][0]

    @property
    def names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, t, True) for c, t in self.columns])

    def type_of(self, column: str) -> T.DataType:
        return dict(self.columns)[column]


def _spec(name, columns, **kw) -> TableSpec:
    return TableSpec(name=name, columns=tuple(columns), **kw)


# Allowed values of the enumerated columns, in their declared spelling.
GENDERS = ("Male", "Female", "Other")
APPOINTMENT_STATUSES = ("Scheduled", "Completed", "Cancelled")
BILL_STATUSES = ("Paid", "Unpaid", "Pending")
ROLES = ("Admin", "Vendor", "Customer")
ORDER_STATUSES = ("Placed", "Shipped", "Delivered", "Cancelled")
PAYMENT_METHODS = ("Card", "UPI", "COD", "Wallet")
PAYMENT_STATUSES = ("Pending", "Completed", "Failed")

# --- clinic -------------------------------------------------------------------

PATIENTS = _spec(
    "patients",
    [("PatientID", LONG), ("Name", STR), ("DOB", DATE), ("Gender", STR), ("ContactInfo", STR)],
    not_null=("Name", "DOB"),
    enums={"Gender": GENDERS},
    capacity={"Name": Capacity(100), "ContactInfo": Capacity(255)},
)

DOCTORS = _spec(
    "doctors",
    [("DoctorID", LONG), ("Name", STR), ("Specialty", STR)],
    not_null=("Name",),
    capacity={"Name": Capacity(100), "Specialty": Capacity(100)},
)

DOCTOR_SLOTS = _spec(
    "doctor_slots",
    [("SlotID", LONG), ("DoctorID", LONG), ("SlotTime", TS), ("IsBooked", BOOL)],
    not_null=("DoctorID", "SlotTime"),
    foreign_keys={"DoctorID": "doctors"},
    defaults={"IsBooked": False},
)

APPOINTMENTS = _spec(
    "appointments",
    [
        ("AppointmentID", LONG),
        ("PatientID", LONG),
        ("DoctorID", LONG),
        ("AppointmentDate", TS),
        ("Status", STR),
        ("SlotID", LONG),
    ],
    not_null=("PatientID", "DoctorID", "AppointmentDate"),
    enums={"Status": APPOINTMENT_STATUSES},
    foreign_keys={"PatientID": "patients", "DoctorID": "doctors", "SlotID": "doctor_slots"},
)

TREATMENT_TYPES = _spec(
    "treatment_types",
    [("TreatmentTypeID", LONG), ("TreatmentName", STR), ("StandardCost", MONEY)],
    not_null=("TreatmentName", "StandardCost"),
    capacity={"TreatmentName": Capacity(100)},
    unique=("TreatmentName",),
)

TREATMENTS = _spec(
    "treatments",
    [
        ("TreatmentID", LONG),
        ("AppointmentID", LONG),
        ("TreatmentTypeID", LONG),
        ("Cost", MONEY),
        ("Notes", STR),
    ],
    not_null=("AppointmentID", "TreatmentTypeID", "Cost"),
    capacity={"Notes": Capacity(TEXT_BYTES, "bytes")},
    foreign_keys={"AppointmentID": "appointments", "TreatmentTypeID": "treatment_types"},
)

BILLS = _spec(
    "bills",
    [("BillID", LONG), ("PatientID", LONG), ("TotalAmount", MONEY), ("PaymentStatus", STR)],
    not_null=("PatientID", "TotalAmount"),
    enums={"PaymentStatus": BILL_STATUSES},
    foreign_keys={"PatientID": "patients"},
)

# --- marketplace --------------------------------------------------------------

SHOP_USERS = _spec(
    "shop_users",
    [("UserID", LONG), ("Name", STR), ("Email", STR), ("Role", STR)],
    not_null=("Role",),
    enums={"Role": ROLES},
    capacity={"Name": Capacity(100), "Email": Capacity(100)},
    unique=("Email",),
)

SELLERS = _spec(
    "sellers",
    [("VendorID", LONG), ("UserID", LONG), ("CompanyName", STR), ("Rating", RATING)],
    capacity={"CompanyName": Capacity(150)},
    foreign_keys={"UserID": "shop_users"},
    unique=("UserID",),
)

PRODUCTS = _spec(
    "products",
    [
        ("ProductID", LONG),
        ("VendorID", LONG),
        ("Name", STR),
        ("Price", MONEY),
        ("StockQty", INT),
        ("Category", STR),
        ("AvgRating", RATING),
    ],
    capacity={"Name": Capacity(100), "Category": Capacity(50)},
    foreign_keys={"VendorID": "sellers"},
)

SHOP_ORDERS = _spec(
    "shop_orders",
    [("OrderID", LONG), ("CustomerID", LONG), ("OrderDate", TS), ("Status", STR)],
    enums={"Status": ORDER_STATUSES},
    foreign_keys={"CustomerID": "shop_users"},
    defaults={"Status": "Placed"},
)

ORDER_LINES = _spec(
    "order_lines",
    [
        ("OrderItemID", LONG),
        ("OrderID", LONG),
        ("ProductID", LONG),
        ("Quantity", INT),
        ("ItemPrice", MONEY),
    ],
    foreign_keys={"OrderID": "shop_orders", "ProductID": "products"},
)

PAYMENTS = _spec(
    "payments",
    [
        ("PaymentID", LONG),
        ("OrderID", LONG),
        ("Amount", MONEY),
        ("Method", STR),
        ("PaymentStatus", STR),
    ],
    enums={"Method": PAYMENT_METHODS, "PaymentStatus": PAYMENT_STATUSES},
    foreign_keys={"OrderID": "shop_orders"},
    defaults={"PaymentStatus": "Pending"},
)

REVIEWS = _spec(
    "reviews",
    [
        ("ReviewID", LONG),
        ("ProductID", LONG),
        ("CustomerID", LONG),
        ("Rating", INT),
        ("Comment", STR),
        ("ReviewDate", TS),
    ],
    capacity={"Comment": Capacity(TEXT_BYTES, "bytes")},
    foreign_keys={"ProductID": "products", "CustomerID": "shop_users"},
)

COMMISSIONS = _spec(
    "commissions",
    [
        ("CommissionID", LONG),
        ("VendorID", LONG),
        ("Month", STR),
        ("TotalSales", BIG_MONEY),
        ("CommissionAmount", BIG_MONEY),
    ],
    capacity={"Month": Capacity(7)},
    foreign_keys={"VendorID": "sellers"},
)

AUDIT_LOG = _spec(
    "audit_log",
    [
        ("LogID", LONG),
        ("UserID", LONG),
        ("Action", STR),
        ("TableAffected", STR),
        ("Timestamp", TS),
    ],
    capacity={"Action": Capacity(50), "TableAffected": Capacity(50)},
    foreign_keys={"UserID": "shop_users"},
)

# --- the log of procedure calls -----------------------------------------------

CALL_LOG = _spec(
    "call_log",
    [
        ("CallID", LONG),
        ("CalledAt", TS),
        ("ReceivedAt", TS),
        ("CallType", STR),
        ("PatientID", LONG),
        ("DoctorID", LONG),
        ("AppointmentDate", TS),
        ("TreatmentTypeID", LONG),
        ("Cost", MONEY),
        ("Notes", STR),
        ("CustomerID", LONG),
        ("ProductID", LONG),
        ("Quantity", INT),
        ("Rating", INT),
        ("Comment", STR),
        ("VendorID", LONG),
        ("Month", STR),
        ("OrderCallID", LONG),
        ("Amount", MONEY),
        ("Method", STR),
        ("PaymentStatus", STR),
    ],
    capacity={
        "Notes": Capacity(TEXT_BYTES, "bytes"),
        "Comment": Capacity(TEXT_BYTES, "bytes"),
        "Month": Capacity(7),
    },
)

# The seven call types of the log, one per procedure.
BOOK_APPOINTMENT = "book_appointment"
BOOK_WITH_TREATMENT = "book_with_treatment"
GENERATE_BILL = "generate_bill"
PLACE_ORDER = "place_order"
ADD_PAYMENT = "add_payment"
ADD_REVIEW = "add_review"
CALCULATE_COMMISSION = "calculate_commission"

CLINIC_CALLS = (BOOK_APPOINTMENT, BOOK_WITH_TREATMENT, GENERATE_BILL)
MARKETPLACE_CALLS = (PLACE_ORDER, ADD_PAYMENT, ADD_REVIEW, CALCULATE_COMMISSION)

# Tables in load order: a parent always comes before its children.
CLINIC_TABLES = (PATIENTS, DOCTORS, TREATMENT_TYPES, DOCTOR_SLOTS, APPOINTMENTS, TREATMENTS)
CLINIC_OUTPUT_TABLES = (BILLS,)
MARKETPLACE_TABLES = (SHOP_USERS, SELLERS, PRODUCTS, SHOP_ORDERS, ORDER_LINES)
MARKETPLACE_OUTPUT_TABLES = (PAYMENTS, REVIEWS, COMMISSIONS, AUDIT_LOG)

SPECS: dict[str, TableSpec] = {
    s.name: s
    for s in (
        *CLINIC_TABLES,
        *CLINIC_OUTPUT_TABLES,
        *MARKETPLACE_TABLES,
        *MARKETPLACE_OUTPUT_TABLES,
        CALL_LOG,
    )
}


def spec(name: str) -> TableSpec:
    return SPECS[name]
