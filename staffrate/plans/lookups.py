"""Job-code dictionary and code-to-group lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import paste, trim_space, zero_pad_code
from ..operators.rollup import apply_rules
from .settings import MERGE_RULES


def code_dictionary(job_codes: DataFrame) -> DataFrame:
    return job_codes.select(
        zero_pad_code("job_code").alias("job_code"),
        trim_space("title").alias("title"),
        trim_space("code_title_comb").alias("code_title_comb"),
        "denom_variable",
    )


def code_group_lookup(groups: DataFrame) -> DataFrame:
    return groups.select(
        zero_pad_code("job_code").alias("job_code"),
        trim_space("title").alias("title"),
        trim_space("cluster_group").alias("cluster_group"),
        "cluster_codes",
        "denom_variable",
    )


def grouped_codes(lookup: DataFrame) -> DataFrame:
    """Lookup rows that name a group (NULL and empty group names dropped)."""
    return lookup.filter(F.col("cluster_group") != "")


def group_remap(lookup: DataFrame) -> DataFrame:
    """Merged variant of the lookup: the merge rules applied in order."""
    return apply_rules(grouped_codes(lookup), MERGE_RULES)


def job_code_dimension(lookup: DataFrame) -> DataFrame:
    return lookup.withColumn("code_title_comb", paste("job_code", "title", sep=" - "))


def code_title_variants(staff: DataFrame, home_keys: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Reported job titles per job code beside the dictionary title.

    One row per home-state (job code, reported title): staff lines and
    distinct units reporting it, the dictionary title, and whether the
    reported title equals it once blanks are trimmed and case is ignored
    (NULL when either is missing).  Lines are reduced to distinct
    (code, title, unit) with map-side combining before the universe filter.
    """
    per_unit = staff.groupBy("job_code", "job_title", "st_leaid").agg(F.count(F.lit(1)).alias("lines"))
    home = per_unit.join(home_keys.select("st_leaid"), "st_leaid", "left_semi")
    titles = home.groupBy("job_code", "job_title").agg(
        F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("units")
    )
    named = titles.join(F.broadcast(dictionary.select("job_code", "title")), "job_code", "left")
    same = F.lower(trim_space("job_title")) == F.lower(F.col("title"))
    return named.select(
        "job_code",
        "job_title",
        "lines",
        "units",
        F.col("title").alias("dictionary_title"),
        same.alias("matches_dictionary"),
    )
