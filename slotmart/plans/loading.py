"""Load jobs: read each table with its declared schema, check every declared
rule, write the accepted rows and report the rejected ones.

Tables are loaded parents first. Each table's accepted rows are written and
read back before its children are checked, so a child's foreign key is
compared with the parent's accepted keys and the plan of each table stays
short. The run is published when all tables are written.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotmart.operators.loading import LoadRules, accepted_rows, decide_rows, rejected_rows
from slotmart.operators.tables import conform_schema, convertible, unconverted
from slotmart.schemas import (
    APPOINTMENTS,
    CLINIC_TABLES,
    DOCTOR_SLOTS,
    DOCTORS,
    MARKETPLACE_TABLES,
    ORDER_LINES,
    PATIENTS,
    PRODUCTS,
    SELLERS,
    SHOP_ORDERS,
    SHOP_USERS,
    SPECS,
    TREATMENT_TYPES,
    TREATMENTS,
    Capacity,
)
from slotmart.sources.store import OutputFolder, new_run_folder
from slotmart.sources.tables import read_table
from slotmart.sources.text import read_text

C100 = Capacity(100)

# The rules of the clinic load, table by table, parents first.
CLINIC_LOAD = (
    LoadRules(
        PATIENTS,
        not_null=("Name", "DOB"),
        enums={"Gender": PATIENTS.enums["Gender"]},
        capacity={"Name": C100, "ContactInfo": Capacity(255)},
    ),
    LoadRules(DOCTORS, not_null=("Name",), capacity={"Name": C100, "Specialty": C100}),
    LoadRules(
        TREATMENT_TYPES,
        not_null=("TreatmentName", "StandardCost"),
        capacity={"TreatmentName": C100},
        unique="TreatmentName",
    ),
    LoadRules(
        DOCTOR_SLOTS, not_null=("DoctorID", "SlotTime"), foreign_keys={"DoctorID": "doctors"}
    ),
    LoadRules(
        APPOINTMENTS,
        not_null=("PatientID", "DoctorID", "AppointmentDate"),
        enums={"Status": APPOINTMENTS.enums["Status"]},
        foreign_keys=dict(APPOINTMENTS.foreign_keys),
    ),
    LoadRules(
        TREATMENTS,
        not_null=("AppointmentID", "TreatmentTypeID", "Cost"),
        foreign_keys=dict(TREATMENTS.foreign_keys),
    ),
)

# The rules of the marketplace load, table by table, parents first.
MARKETPLACE_LOAD = (
    LoadRules(
        SHOP_USERS,
        not_null=("Role",),
        enums={"Role": SHOP_USERS.enums["Role"]},
        capacity={"Name": C100, "Email": C100},
        unique="Email",
    ),
    LoadRules(
        SELLERS,
        capacity={"CompanyName": Capacity(150)},
        foreign_keys={"UserID": "shop_users"},
        unique="UserID",
        unique_text=False,
    ),
    LoadRules(
        PRODUCTS,
        capacity={"Name": C100, "Category": Capacity(50)},
        foreign_keys={"VendorID": "sellers"},
    ),
    LoadRules(
        SHOP_ORDERS,
        enums={"Status": SHOP_ORDERS.enums["Status"]},
        foreign_keys={"CustomerID": "shop_users"},
    ),
    LoadRules(ORDER_LINES, foreign_keys=dict(ORDER_LINES.foreign_keys), distinct_rows=True),
)


def load_tables(
    spark: SparkSession, root: str, plan: tuple[LoadRules, ...], job: str, out: str | None = None
) -> DataFrame:
    folder = OutputFolder(spark, new_run_folder(spark, job, out))
    accepted: dict[str, DataFrame] = {}
    rejected: list[DataFrame] = []
    for rules in plan:
        decided = decide_rows(read_table(spark, root, rules.spec), rules, accepted, SPECS)
        decided = folder.write(f"_decided_{rules.spec.name}", decided)
        accepted[rules.spec.name] = folder.write(rules.spec.name, accepted_rows(decided, rules))
        rejected.append(rejected_rows(decided, rules))
    report = folder.write("rejected", reduce(lambda a, b: a.unionByName(b), rejected))
    folder.publish()
    return report


def load_clinic_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load the six clinic tables under their declared rules; report rejected rows."""
    return load_tables(spark, root, CLINIC_LOAD, "load_clinic_tables", out)


def load_marketplace_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load the five marketplace tables under their declared rules; report rejected rows."""
    return load_tables(spark, root, MARKETPLACE_LOAD, "load_marketplace_tables", out)


def load_text_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load all clinic and marketplace tables from text files into their declared types.

    ``root`` holds one text file or folder per table, named ``<table>.txt``. A
    row with a value that does not convert is not loaded; it is written to
    ``<table>_rejected`` as the text it was. Returns one row per such value:
    TableName, RowKey (NULL if the key itself does not convert), ColumnName and
    Value. Copies of a row are reported once. No other rule is checked.
    """
    folder = OutputFolder(spark, new_run_folder(spark, "load_text_tables", out))
    found = []
    for spec in (*CLINIC_TABLES, *MARKETPLACE_TABLES):
        raw = read_text(spark, f"{root.rstrip('/')}/{spec.name}.txt", spec.names)
        fits = convertible(raw, spec)
        folder.write(spec.name, conform_schema(raw.where(fits), spec).drop("_unconverted"))
        # What is wrong with a row is only listed where something is.
        rejected = raw.where(~fits).withColumn("_unconverted", unconverted(raw, spec))
        rejected = folder.write(f"{spec.name}_rejected", rejected)
        found.append(
            rejected.select(
                F.lit(spec.name).alias("TableName"),
                F.col(spec.key).try_cast("long").alias("RowKey"),
                F.inline("_unconverted"),
            ).distinct()
        )
    report = folder.write("unconverted", reduce(DataFrame.unionByName, found))
    folder.publish()
    return report
