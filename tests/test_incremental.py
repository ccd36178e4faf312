"""Daily order admission ends where one run over all calls does, also when stopped and restarted."""

from slotmart.plans import incremental, marketplace
from slotmart.schemas import AUDIT_LOG, spec


def _rows(df):
    return sorted(df.collect(), key=str)


def test_stopped_and_restarted_runs_end_where_one_run_does(spark, odd, tmp_path):
    want = marketplace.place_orders(spark, odd, str(tmp_path))
    once = next(tmp_path.glob("place_orders-*"))
    folder = str(tmp_path / "daily")
    first = incremental.run_days(spark, odd, folder, days_per_run=9, most_runs=3, layers_per_stock=2).count()
    # A run that stopped before its note: its layer must not count.
    spark.createDataFrame([], incremental.LAYER).write.parquet(f"{folder}/layers/unfinished")
    got = incremental.run_days(spark, odd, folder, days_per_run=20, layers_per_stock=2)
    assert 0 < first < got.count() and _rows(got) == _rows(want)
    assert _rows(incremental.run_days(spark, odd, folder)) == _rows(want)
    tables = incremental.read_tables(spark, odd, folder)
    assert _rows(tables["products"]) == _rows(spark.read.schema(spec("products").schema).parquet(f"{once}/products"))
    assert _rows(tables["audit_log"]) == _rows(spark.read.schema(AUDIT_LOG.schema).parquet(f"{once}/audit_log"))
    for name in ("shop_orders", "order_lines"):
        stored = incremental.read_db(spark, odd, [name])[name]
        added = spark.read.schema(spec(name).schema).parquet(f"{once}/{name}_appended")
        assert _rows(tables[name]) == _rows(stored.unionByName(added))
