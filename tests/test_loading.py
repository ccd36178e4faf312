"""The load jobs against a row-by-row Python model of the same rules."""

import os

import pyarrow.parquet as pq
import pytest

from slotmart.functions.text import _fold_one
from slotmart.plans import loading


def _rows(root, name):
    return pq.read_table(os.path.join(root, f"{name}.parquet")).to_pylist()


def _first_failure(row, rules):
    for c in rules.in_table_order(rules.not_null):
        if row[c] is None:
            return ("NOT_NULL", c)
    for c in rules.in_table_order(rules.enums):
        v = row[c]
        if v is not None and v.lower() not in [a.lower() for a in rules.enums[c]]:
            return ("ENUM", c)
    for c in rules.in_table_order(rules.capacity):
        v = row[c]
        cap = rules.capacity[c]
        size = None if v is None else (len(v.encode()) if cap.unit == "bytes" else len(v))
        if size is not None and size > cap.limit:
            return ("CAPACITY", c)
    return None


def model(root, plan):
    accepted_keys = {}
    rejected = set()
    for rules in plan:
        s = rules.spec
        rows = _rows(root, s.name)
        if rules.distinct_rows:
            seen = {}
            for r in rows:
                seen.setdefault(r[s.key], r)
            rows = list(seen.values())
        decided = []
        for r in rows:
            fail = _first_failure(r, rules)
            if fail is None:
                for c in rules.in_table_order(rules.foreign_keys):
                    parent = rules.foreign_keys[c]
                    if r[c] is not None and r[c] not in accepted_keys[parent]:
                        fail = ("FOREIGN_KEY", c)
                        break
            decided.append([r, fail])
        if rules.unique:
            keeper = {}
            for r, fail in sorted(decided, key=lambda x: x[0][s.key]):
                if fail is None and r[rules.unique] is not None:
                    k = _fold_one(r[rules.unique]) if rules.unique_text else r[rules.unique]
                    keeper.setdefault(k, r[s.key])
            for d in decided:
                r, fail = d
                if fail is None and r[rules.unique] is not None:
                    k = _fold_one(r[rules.unique]) if rules.unique_text else r[rules.unique]
                    if keeper[k] != r[s.key]:
                        d[1] = ("UNIQUE", rules.unique)
        accepted_keys[s.name] = {r[s.key] for r, f in decided if f is None}
        rejected |= {(s.name, r[s.key], f[0], f[1]) for r, f in decided if f is not None}
    return rejected


@pytest.mark.parametrize(
    "job,plan",
    [
        (loading.load_clinic_tables, loading.CLINIC_LOAD),
        (loading.load_marketplace_tables, loading.MARKETPLACE_LOAD),
    ],
    ids=["clinic", "marketplace"],
)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_load_matches_model(spark, request, folder, job, plan):
    root = request.getfixturevalue(folder)
    got = {(r.TableName, r.RowKey, r.Rule, r.ColumnName) for r in job(spark, root).collect()}
    want = model(root, plan)
    assert got == want
    assert {r[2] for r in got} >= {"NOT_NULL", "ENUM", "CAPACITY", "FOREIGN_KEY"}


def test_load_restores_enum_spelling(spark, odd, tmp_path):
    loading.load_clinic_tables(spark, odd, out=str(tmp_path))
    (run,) = [p for p in tmp_path.iterdir()]
    patients = spark.read.parquet(str(run / "patients"))
    genders = {r.Gender for r in patients.select("Gender").distinct().collect()}
    assert genders <= {"Male", "Female", "Other", None}
