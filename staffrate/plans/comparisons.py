"""Units compared with the state, with units of similar size, and with the poverty of their students."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import exact_sum
from ..operators.joins import null_safe_join

GROUP = ["cluster_group", "cluster_codes", "denom_variable"]


def rated_groups(totals: DataFrame) -> DataFrame:
    """Job groups of units that have students to relate their staff to."""
    rated = totals.filter(F.col("student_fte_count") > 0)
    return rated.select("st_leaid", "fiscal_year", *GROUP, "fte_positions", "student_fte_count", "staff_fte_per_1000")


def staffing_need(totals: DataFrame) -> DataFrame:
    """Staff that each unit would have at the state's overall rate, beside the staff it has.

    ``staffed_share`` is NULL where the whole state has no staff in the group.
    """
    rows = rated_groups(totals)
    keys = ["fiscal_year", *GROUP]
    state = rows.groupBy(*keys).agg(
        (exact_sum("fte_positions") / exact_sum("student_fte_count")).alias("state_rate")
    )
    needed = null_safe_join(rows, state, keys).withColumn("needed_fte", F.col("state_rate") * F.col("student_fte_count"))
    share = F.when(F.col("needed_fte") != 0, F.try_divide("fte_positions", "needed_fte"))
    return needed.select(
        "st_leaid", *keys, "fte_positions", "student_fte_count", "needed_fte", share.alias("staffed_share")
    )


def nearest_units(sizes: DataFrame, n: int) -> DataFrame:
    """(fiscal_year, st_leaid, peer): the ``n`` other units of the year closest in ``size``, ties by unit key.

    Units of equal size share their surroundings, so only distinct sizes are
    put in order: the n sizes on either side, with the first n + 1 units of
    each, hold every unit that can be among the nearest.  A year has at most
    as many distinct sizes as its largest unit has students.
    """
    by_key = Window.partitionBy("fiscal_year", "size").orderBy("st_leaid")
    first = sizes.withColumn("place", F.row_number().over(by_key)).filter(F.col("place") <= n + 1)
    levels = first.groupBy("fiscal_year", "size").agg(F.collect_list("st_leaid").alias("units"))
    around = Window.partitionBy("fiscal_year").orderBy("size").rowsBetween(-n, n)
    near = levels.withColumn("near", F.collect_list(F.struct("size", "units")).over(around))
    ranked = F.array_sort(
        F.flatten(
            F.transform(
                "near",
                lambda level: F.transform(
                    level["units"],
                    lambda unit: F.struct(F.abs(level["size"] - F.col("size")).alias("distance"), unit.alias("peer")),
                ),
            )
        )
    )
    shared = near.select("fiscal_year", "size", F.slice(ranked, 1, n + 1).alias("ranked"))
    others = F.slice(F.filter("ranked", lambda r: r["peer"] != F.col("st_leaid")), 1, n)
    found = sizes.join(shared, ["fiscal_year", "size"]).select("fiscal_year", "st_leaid", F.explode(others).alias("p"))
    return found.select("fiscal_year", "st_leaid", F.col("p.peer").alias("peer"))


def peer_staffing(rates: DataFrame, regular_units: DataFrame, wide: DataFrame, n: int = 10) -> DataFrame:
    """Staffing rates of regular units beside the mean rate of the ``n`` units closest in enrolment.

    ``rates`` comes from :func:`rated_groups`.  Being a peer is not mutual.  A
    unit whose peers have no rate in a group gets NULL and 0 peer rows.
    """
    sizes = (
        wide.filter(F.col("student_count_pk_12").isNotNull())
        .join(regular_units.select("st_leaid"), "st_leaid", "left_semi")
        .groupBy("fiscal_year", "st_leaid")
        .agg(F.max("student_count_pk_12").alias("size"))
    )
    of_peer = rates.select(F.col("st_leaid").alias("peer"), "fiscal_year", *GROUP, "staff_fte_per_1000")
    keys = ["fiscal_year", "st_leaid", *GROUP]
    means = nearest_units(sizes, n).join(of_peer, ["fiscal_year", "peer"]).groupBy(*keys).agg(
        F.avg("staff_fte_per_1000").alias("peer_staff_fte_per_1000"), F.count(F.lit(1)).alias("peer_rows")
    )
    own = rates.join(sizes, ["fiscal_year", "st_leaid"], "left_semi")
    return null_safe_join(own, means, keys).select(
        "st_leaid",
        "fiscal_year",
        *GROUP,
        "staff_fte_per_1000",
        "peer_staff_fte_per_1000",
        F.coalesce("peer_rows", F.lit(0).cast("long")).alias("peer_rows"),
    )


def poverty_staffing_link(totals: DataFrame, poverty: DataFrame) -> DataFrame:
    """Per job group, how staffing rates move with the share of economically disadvantaged students.

    ``slope`` is the change of the rate per percentage point.  Both figures are
    NULL when all units have the same rate or the same share.
    """
    rate, share = F.col("staff_fte_per_1000"), F.col("enroll_percent_ed")
    pairs = rated_groups(totals).join(poverty.filter(share.isNotNull()), "st_leaid")
    varied = (F.min(rate) != F.max(rate)) & (F.min(share) != F.max(share))
    return pairs.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("pair_count"),
        F.when(varied, F.corr(rate, share)).alias("correlation"),
        F.when(varied, F.regr_slope(rate, share)).alias("slope"),
    )
