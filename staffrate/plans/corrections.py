"""Staff lines that a later export sends again, in place of the lines that they correct."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import exact_sum, sum_or_zero
from ..session import run_folder
from ..sources.sinks import write_parquet

LINE_KEY = ["fiscal_year", "st_leaid", "job_code"]


@dataclass(frozen=True)
class CorrectedTables:
    """Where the corrected lines, and the replaced ones beside their corrections, are written."""

    lines: str
    replaced: str


def apply_corrections(staff: DataFrame, out: CorrectedTables) -> DataFrame:
    """Replace staff lines by their corrections; returns the corrected sums per year, unit and code.

    ``staff`` has two columns besides those of the staff table: ``correction``
    (whether the line is one) and ``line``, which a correction shares with the
    line of the same year, unit and code that it replaces.  A correction
    without such a line is added.  A missing value in a correction is taken
    over as missing.  Both results are written by fiscal year from the lines as
    reported, so that applying the same corrections again changes nothing.

    Lines and corrections meet in one shuffle, by year, unit and code.  The
    pairs are stored, those with a replaced line apart from all others, and all
    three results are read from there: the replaced lines from their own part,
    the sums from the measures alone.
    """
    columns = [c for c in staff.columns if c not in ("correction", "line")]
    is_correction, whole = F.col("correction"), F.struct(*columns)
    pairs = staff.groupBy(*LINE_KEY, "line").agg(
        F.max(F.when(~is_correction, whole)).alias("reported"), F.max(F.when(is_correction, whole)).alias("corrected")
    )
    spark = staff.sparkSession
    pairs = pairs.withColumn("replaced", F.col("reported").isNotNull() & F.col("corrected").isNotNull())
    stored = write_parquet(pairs, f"{run_folder(spark, 'corrected_pairs')}/table", ["replaced"])
    pairs = spark.read.schema(pairs.schema).parquet(stored)
    valid = F.coalesce("corrected", "reported").alias("valid")
    write_parquet(pairs.select(valid).select("valid.*"), out.lines, ["fiscal_year"])
    write_parquet(pairs.where("replaced").drop("replaced"), out.replaced, ["fiscal_year"])

    def of_valid(measure: str) -> F.Column:
        """The measure of the valid line; taking it from the whole line would read all columns."""
        return F.when(F.col("corrected").isNotNull(), F.col(f"corrected.{measure}")).otherwise(F.col(f"reported.{measure}"))

    either = [F.col(f"{c}.fte_positions") for c in ("reported", "corrected")]
    return (
        pairs.withColumns({"fte": of_valid("fte_positions"), "heads": of_valid("head_ct"), "first": either[0], "second": either[1]})
        .groupBy(*LINE_KEY)
        .agg(
            sum_or_zero("fte").alias("fte_positions"),
            sum_or_zero("heads").alias("head_ct"),
            (F.coalesce(exact_sum("first"), F.lit(0.0)) + F.coalesce(exact_sum("second"), F.lit(0.0))).alias("reported_fte"),
            F.count_if("replaced").alias("replaced_lines"),
        )
    )
