"""Changes between two versions of the tables, put back into the first version."""

import glob

import pytest

from slotmart.operators.update import changed_rows, put_rows
from slotmart.plans import replay
from slotmart.schemas import spec
from slotmart.sources.tables import read_table


def test_changed_rows_compares_nulls_as_equal(spark):
    kind = "k long, a string, b int"
    before = spark.createDataFrame([(1, None, 1), (2, "x", None), (3, "y", 3), (4, None, 4)], kind)
    after = spark.createDataFrame([(1, None, 1), (2, None, None), (3, "y", 3), (4, "", 4), (5, None, None)], kind)
    changes = changed_rows(before, after, "k")
    assert {r.k: r.Change for r in changes.collect()} == {2: "UPDATE", 4: "UPDATE", 5: "INSERT"}
    assert changed_rows(put_rows(before, changes, "k"), after, "k").count() == 0
    assert changed_rows(before.limit(0), after, "k").count() == 5


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_changes_put_back_give_the_final_tables(spark, request, tmp_path, folder):
    root = request.getfixturevalue(folder)
    listed = {(r.TableName, r.RowKey): r.Change for r in replay.write_back_changes(spark, root, str(tmp_path)).collect()}
    replay.clinic_call_replay(spark, root, str(tmp_path))
    replay.marketplace_call_replay(spark, root, str(tmp_path))
    written = glob.glob(f"{tmp_path}/write_back_changes-*")[0]
    found = 0
    for job in ("clinic_call_replay", "marketplace_call_replay"):
        for path in glob.glob(f"{tmp_path}/{job}-*/[a-z]*"):
            name = path.rsplit("/", 1)[1]
            if name == "outcomes":
                continue
            key = spec(name).key
            final = spark.read.parquet(path).dropDuplicates([key])
            given = final.limit(0)
            if name in ("doctor_slots", "appointments", "treatments", "products", "shop_orders", "order_lines"):
                given = read_table(spark, root, name).dropDuplicates([key])
            want = {(name, r[key]): r.Change for r in changed_rows(given, final, key).collect()}
            assert want == {k: v for k, v in listed.items() if k[0] == name}
            found += len(want)
            again = put_rows(given, spark.read.parquet(f"{written}/{name}"), key)
            assert changed_rows(again, final, key).count() == 0 and again.count() == final.count()
    assert found == len(listed) > 0
