"""Tables written as text and read back."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from slotmart.plans.loading import load_text_tables
from slotmart.schemas import CLINIC_TABLES, MARKETPLACE_TABLES, PATIENTS
from slotmart.sources.tables import read_table
from slotmart.sources.text import read_text, write_text

# Made up for this test: everything that a separator, quote or escape could spoil.
VALUES = ["", None, " outer spaces ", "\ttab\t", "line\nbreak", "\r\n", "\\", "\\N", "\\\\n", "\n\\", "\\\n", "\\t\t\\", "\0nul\\0",
          '"quoted, text"', "'", "naïve 你好 🎉 \u2028\x85", "NULL", "#"]


def test_any_text_survives(spark, tmp_path):
    rows = [(i, a, b) for i, (a, b) in enumerate((a, b) for a in VALUES for b in VALUES)]
    table = spark.createDataFrame(rows, "id long, a string, b string")
    write_text(table.repartition(3), f"{tmp_path}/t")
    got = read_text(spark, f"{tmp_path}/t", ["id", "a", "b", "missing"]).collect()
    assert sorted((int(r.id), r.a, r.b) for r in got) == rows
    assert {r.missing for r in got} == {None}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_all_tables_load_as_they_were(spark, request, tmp_path, folder):
    root = request.getfixturevalue(folder)
    for spec in (*CLINIC_TABLES, *MARKETPLACE_TABLES):
        write_text(read_table(spark, root, spec), f"{tmp_path}/{spec.name}.txt")
    assert load_text_tables(spark, str(tmp_path), str(tmp_path)).count() == 0
    run = next(tmp_path.glob("load_text_tables-*"))
    for spec in (*CLINIC_TABLES, *MARKETPLACE_TABLES):
        given, loaded = read_table(spark, root, spec), spark.read.parquet(f"{run}/{spec.name}")
        assert loaded.schema == given.schema
        assert loaded.exceptAll(given).count() == given.exceptAll(loaded).count() == 0


def test_values_that_do_not_convert_keep_their_text(spark, tmp_path):
    for spec in (*CLINIC_TABLES, *MARKETPLACE_TABLES):
        empty = spark.createDataFrame([], spec.schema)
        write_text(empty.select(*[F.col(c).cast("string") for c in spec.names]), f"{tmp_path}/{spec.name}.txt")
    # Made-up rows with dates and amounts that are not any.
    patients = [("1", "A", "1990-02-30", None, ""), ("2", "B", "1990", None, None), ("x", "C", "2000-01-02", None, None), ("4", "D", "2000-01-02", None, None)]
    write_text(spark.createDataFrame(patients, PATIENTS.schema.simpleString()[7:-1].replace("bigint", "string").replace("date", "string").replace(":", " ")), f"{tmp_path}/bad")
    types = [("1", "a", "1500,00"), ("2", "b", "1.005"), ("3", "c", "7.5"), ("4", "d", "123456789.00")]
    write_text(spark.createDataFrame(types, "a string, b string, c string"), f"{tmp_path}/types")
    folder = tmp_path / "in"
    folder.mkdir()
    for spec in (*CLINIC_TABLES, *MARKETPLACE_TABLES):
        name = {"patients": "bad", "treatment_types": "types"}.get(spec.name, f"{spec.name}.txt")
        (folder / f"{spec.name}.txt").symlink_to(tmp_path / name)
    got = sorted(tuple(r) for r in load_text_tables(spark, str(folder), str(tmp_path)).na.fill(-1).collect())
    assert got == [
        ("patients", -1, "PatientID", "x"),
        ("patients", 1, "DOB", "1990-02-30"),
        ("patients", 2, "DOB", "1990"),
        ("treatment_types", 1, "StandardCost", "1500,00"),
        ("treatment_types", 2, "StandardCost", "1.005"),
        ("treatment_types", 4, "StandardCost", "123456789.00"),
    ]
    run = next(tmp_path.glob("load_text_tables-*"))
    assert [tuple(r) for r in spark.read.parquet(f"{run}/patients").collect()] == [(4, "D", dt.date(2000, 1, 2), None, None)]
    assert spark.read.parquet(f"{run}/treatment_types").first().StandardCost == Decimal("7.50")
    assert spark.read.parquet(f"{run}/patients_rejected").where("PatientID = '1'").first().ContactInfo == ""


def test_a_line_is_read_once_for_all_its_uses(spark, tmp_path):
    # Made-up escapes, known and unknown ones, at the end and in a row.
    lines = [r"1	a\\tb\t\\\\\r\n\0\\	x", r"2	\N	\q\\0\\r\\n\\", "3\t\t", "4\t\r\\\\\t\r"]
    (tmp_path / "t.txt").write_bytes("\n".join(lines).encode())
    got = read_text(spark, str(tmp_path / "t.txt"), ["a", "b", "c"])
    assert sorted(map(tuple, got.collect())) == [("1", "a\\tb\t\\\\\r\n\0\\", "x"), ("2", None, "q\\0\\r\\n\\"), ("3", "", ""), ("4", "\r\\", "\r")]
    plan = got.where("a > 1 AND b <> c")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 1
