"""Structured Streaming jobs over the impression and behaviour logs.

Both read the log as a file stream and keep running aggregates in the state
store. Late rows are never dropped: there is no watermark, so a row counts
in its own day however late it arrives. State grows with the number of
keys, so it is kept by RocksDB, on disk, in as many partitions as the log's size
asks for. Results are
written with ``foreachBatch``: each micro-batch's updated keys go to a
folder named by the batch id, overwritten if the batch is replayed, so a
restart from the checkpoint never counts twice. The current table is, per
key, the row of the latest batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.functions.dates import epoch_date
from kiln.session import checkpoint_dir, output_dir
from kiln.sources.files import is_folder, stored_bytes
from kiln.sources.tables import table_path

IMPRESSION_SCHEMA = "user bigint, time_stamp bigint, adgroup_id bigint, pid string, nonclk int, clk int"
BEHAVIOR_SCHEMA = "user bigint, time_stamp bigint, btag string, cate bigint, brand bigint"


# Parquet bytes of a log whose keys one task keeps: about a million rows.
STATE_BYTES = 8 << 20


@contextmanager
def state_settings(spark: SparkSession, log_bytes: int) -> Iterator[None]:
    """Streams that first start inside keep their state on disk, in partitions that don't grow with
    the log. A restarted stream has the settings of its first start."""
    key, store = "spark.sql.shuffle.partitions", "spark.sql.streaming.stateStore"
    wanted = {key: str(max(int(spark.conf.get(key)), -(-log_bytes // STATE_BYTES))),
              f"{store}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
              f"{store}.rocksdb.trackTotalNumberOfRows": "false",  # it costs a lookup for every row written
              f"{store}.rocksdb.boundedMemoryUsage": "true"}
    before = {k: spark.conf.get(k, None) for k in wanted}
    try:
        for k, value in wanted.items():
            spark.conf.set(k, value)
        yield
    finally:
        for k, value in before.items():
            spark.conf.unset(k) if value is None else spark.conf.set(k, value)


def folder_stream(spark: SparkSession, path: str, schema: str, max_files: int | None = None) -> DataFrame:
    """A file stream of every Parquet file in ``path``, ``max_files`` per micro-batch."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def table_stream(spark: SparkSession, folder: str, name: str, schema: str, batch_bytes: int = 16 << 30) -> DataFrame:
    """A file stream of table ``name``: the file ``name.parquet`` or all files in a
    folder of that name, in any store that Spark reads. Each micro-batch takes
    files of about ``batch_bytes``."""
    path = table_path(folder, name)
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", path.rpartition("/")[2]).parquet(folder)


def _batch_writer(out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
    return write


def run_update_stream(result: DataFrame, out: str, checkpoint: str) -> None:
    """Run an update-mode streaming aggregate until the input available now is
    consumed. Restarting with the same checkpoint continues where it stopped."""
    query = (result.writeStream.outputMode("update").foreachBatch(_batch_writer(out))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def latest_state(spark: SparkSession, out: str, keys: list[str]) -> DataFrame:
    """Per key, the row written by the latest micro-batch."""
    rows = spark.read.parquet(out)
    latest = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return rows.withColumn("_r", F.row_number().over(latest)).where(F.col("_r") == 1).drop("_r", "batch_id")


def daily_ctr_stream(stream: DataFrame) -> DataFrame:
    """Running shows, clicks and click rate per ad and UTC day."""
    agg = stream.withColumn("day", epoch_date("time_stamp")).groupBy("adgroup_id", "day").agg(
        F.count(F.lit(1)).alias("shows"), F.sum("clk").cast("long").alias("clicks"))
    return agg.withColumn("ctr", F.col("clicks") / F.col("shows"))


def dedup_action_stream(stream: DataFrame) -> DataFrame:
    """Distinct rows counted per user, UTC day and action tag."""
    distinct = stream.dropDuplicates(["user", "time_stamp", "btag", "cate", "brand"])
    return distinct.withColumn("day", epoch_date("time_stamp")).groupBy("user", "day", "btag") \
        .agg(F.count(F.lit(1)).alias("n"))


def _stream_folder(spark: SparkSession, name: str) -> tuple[str, str]:
    base = output_dir(spark, name)
    return f"{base}/result", f"{checkpoint_dir(spark).rstrip('/')}/streams/{base.rsplit('/', 1)[-1]}"


def impression_stream_daily_ctr(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the impressions and return the final clicks, shows and rate per ad and day."""
    stream = table_stream(spark, folder, "impressions", IMPRESSION_SCHEMA)
    out, ckpt = _stream_folder(spark, "impression_stream_daily_ctr")
    with state_settings(spark, stored_bytes(spark, table_path(folder, "impressions"))):
        run_update_stream(daily_ctr_stream(stream), out, ckpt)
    return latest_state(spark, out, ["adgroup_id", "day"]).select("adgroup_id", "day", "shows", "clicks", "ctr")


def behavior_stream_dedup_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the behaviour log, drop repeated rows, and return counts per user, day and tag."""
    stream = table_stream(spark, folder, "behavior_log", BEHAVIOR_SCHEMA)
    out, ckpt = _stream_folder(spark, "behavior_stream_dedup_counts")
    with state_settings(spark, stored_bytes(spark, table_path(folder, "behavior_log"))):
        run_update_stream(dedup_action_stream(stream), out, ckpt)
    return latest_state(spark, out, ["user", "day", "btag"]).select("user", "day", "btag", "n")


DAILY_CTR_SQL = """
SELECT adgroup_id, DATE '1970-01-01' + CAST(floor(time_stamp / 86400) AS INTEGER) AS day,
       count(*) AS shows, sum(clk) AS clicks, sum(clk) / count(*) AS ctr
FROM impressions GROUP BY 1, 2
"""

DEDUP_COUNTS_SQL = """
WITH d AS (SELECT DISTINCT "user", time_stamp, btag, cate, brand FROM behavior_log)
SELECT "user", DATE '1970-01-01' + CAST(floor(time_stamp / 86400) AS INTEGER) AS day, btag, count(*) AS n
FROM d GROUP BY 1, 2, 3
"""
