"""Running staff totals over staff exports arriving as files.

The staff folder is read as a file stream; each micro-batch is restricted to
home-state units (a stream-static semi join) and folded into running sums per
unit, year and job code held in the state store.  Each batch's changed totals
are written to their own ``batch=<id>`` folder, overwriting it: a batch
replayed after a failure rewrites the same folder with the same rows, so the
output never double counts.  The current totals are, per key, the row from
the newest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numeric import sum_or_zero
from ..functions.text import unit_key
from ..plans.settings import Settings
from ..plans.units import home_universe_keys
from ..sources.tables import SCHEMAS, table_path

KEYS = ["fiscal_year", "st_leaid", "job_code"]
TOTALS = ["fte_positions", "head_ct", "rows"]


def staff_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet", files_per_batch: int = 1000) -> DataFrame:
    return (
        spark.readStream.schema(SCHEMAS["staff_positions"])
        .option("pathGlobFilter", file_glob)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def staff_table_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staff table of a data folder as a stream, be it one file or a folder of part files."""
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, "staff_positions"))
    status = path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path)
    if status.isDirectory():
        return staff_stream(spark, path.toString())
    return staff_stream(spark, data_dir, path.getName())


def running_totals(stream: DataFrame, districts: DataFrame, s: Settings) -> DataFrame:
    keyed = stream.select(
        "fiscal_year",
        unit_key(s.unit_prefix, "system_id").alias("st_leaid"),
        "job_code",
        "fte_positions",
        "head_ct",
    )
    home = home_universe_keys(districts, s).distinct()
    kept = keyed.join(home, "st_leaid", "left_semi")
    return kept.groupBy(*KEYS).agg(
        sum_or_zero("fte_positions").alias("fte_positions"),
        sum_or_zero("head_ct").alias("head_ct"),
        F.count(F.lit(1)).alias("rows"),
    )


def _batch_writer(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")

    return write


def run_until_caught_up(totals: DataFrame, out_dir: str, checkpoint: str, name: str | None = None):
    """Process every file present now, then stop; resumes from ``checkpoint`` next time."""
    writer = (
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_batch_writer(out_dir))
        .trigger(availableNow=True)
    )
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    return query


def current_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Latest running totals per key across all written batches."""
    batches = spark.read.parquet(out_dir)
    newest = batches.groupBy(*KEYS).agg(F.max_by(F.struct(*TOTALS), F.col("batch")).alias("t"))
    return newest.select(*KEYS, *[F.col(f"t.{c}").alias(c) for c in TOTALS])
