from slotmart.schemas import spec
from slotmart.sources.tables import read_table
from slotmart.streaming.sinks import stream_table


def test_file_and_folder_tables_stream_alike(spark, sf0001, tmp_path):
    table = read_table(spark, sf0001, "call_log")
    table.repartition(3).write.parquet(str(tmp_path / "call_log.parquet"))
    for i, root in enumerate((sf0001, str(tmp_path))):
        rows = stream_table(spark, root, spec("call_log"), "call_log.parquet")
        out, log = str(tmp_path / f"out{i}"), str(tmp_path / f"log{i}")
        rows.writeStream.option("checkpointLocation", log).trigger(availableNow=True).start(out, format="parquet").awaitTermination()
        assert spark.read.parquet(out).count() == table.count() > 0
