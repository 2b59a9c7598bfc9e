"""Repair yearly enrolment sheets into a typed table.

Each sheet file arrives as rows of text cells ``c01..c19`` with its own
``row_num``.  Rows above the header are titles; the header row (at a fixed
position in every file) names the columns.  Rows of a distributed table carry
no order, so the header is found by its ``row_num`` and every data row is
joined to the header row of its own file; each wanted column is then picked
by header *text*, not by position, so files with shuffled or renamed columns
still line up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELL_COLUMNS = [f"c{i:02d}" for i in range(1, 20)]

# Header texts that mean the same column: older files call the total
# "PK-12 Enrollment", newer ones "PK-12 Student Count".
HEADER_SYNONYMS = {"PK-12 Enrollment": "PK-12 Student Count"}

TOTAL_HEADER = "PK-12 Student Count"
GRADES = ["PK", "KK"] + [f"GR{g:02d}" for g in range(1, 13)]

# Grade bands summed across the grade columns (first and last grade, inclusive).
BANDS = [
    ("student_count_kk_05", "KK", "GR05"),
    ("student_count_pk_05", "PK", "GR05"),
    ("student_count_01_03", "GR01", "GR03"),
    ("student_count_04_05", "GR04", "GR05"),
    ("student_count_06_08", "GR06", "GR08"),
    ("student_count_09_12", "GR09", "GR12"),
    ("student_count_kk_12", "KK", "GR12"),
    ("student_count_pk_08", "PK", "GR08"),
    ("student_count_06_12", "GR06", "GR12"),
]

COUNT_COLUMNS = ["student_count_pk_12"] + [g.lower() for g in GRADES] + [b[0] for b in BANDS]

# A plain decimal number, optionally signed, with optional surrounding blanks.
PLAIN_NUMBER = r"^\s*[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def cells_by_header(
    sheets: DataFrame,
    names: list[str],
    header_row: int = 3,
    synonyms: dict[str, str] = HEADER_SYNONYMS,
) -> DataFrame:
    """Data rows of every file with the cells of the named header columns.

    Returns ``sheet_file``, ``row_num`` and one text column per name in
    ``names``; a name missing from a file's header gives NULL.  Each picked
    column is one SQL CASE over the cell positions, written as an expression
    string so the plan is built with one call per column.
    """
    def canonical(c: str) -> str:
        t = f"regexp_replace({c}, '^\\\\s+|\\\\s+$', '')"
        for old, new in synonyms.items():
            t = f"CASE WHEN {t} = {_sql_text(old)} THEN {_sql_text(new)} ELSE {t} END"
        return t

    header = sheets.filter(F.col("row_num") == header_row).select(
        "sheet_file", *[F.expr(canonical(c)).alias(f"h_{c}") for c in CELL_COLUMNS]
    )
    data = sheets.filter(F.col("row_num") > header_row)
    # One header row per sheet file: their number grows, so that Spark decides by
    # size whether to broadcast them; the rows of a very large file are split.
    joined = data.join(header, "sheet_file", "inner")
    picked = [
        F.expr(
            "CASE " + " ".join(f"WHEN h_{c} = {_sql_text(name)} THEN {c}" for c in CELL_COLUMNS) + " END"
        ).alias(name)
        for name in names
    ]
    return joined.select("sheet_file", "row_num", *picked)


def repair_enrolment(sheets: DataFrame, unit_prefix: str, header_row: int = 3) -> DataFrame:
    """One typed row per data row: unit key, year, total, grades and grade bands."""
    cells = cells_by_header(
        sheets, ["FISCAL_YEAR", "SYSTEM_ID", TOTAL_HEADER] + GRADES, header_row=header_row
    )
    def parsed(name: str) -> str:
        cell = f"`{name}`"
        return f"CASE WHEN {cell} RLIKE {_sql_text(PLAIN_NUMBER)} THEN try_cast(trim({cell}) AS DOUBLE) END"

    def band(first: str, last: str) -> str:
        i, j = GRADES.index(first), GRADES.index(last)
        return " + ".join(g.lower() for g in GRADES[i : j + 1])

    typed = cells.select(
        F.concat(F.lit(unit_prefix), F.col("SYSTEM_ID")).alias("st_leaid"),
        F.col("FISCAL_YEAR").alias("fiscal_year"),
        F.expr(parsed(TOTAL_HEADER)).alias("student_count_pk_12"),
        *[F.expr(parsed(g)).alias(g.lower()) for g in GRADES],
    )
    return typed.select("*", *[F.expr(band(a, b)).alias(name) for name, a, b in BANDS])


def enrolment_long(wide: DataFrame) -> DataFrame:
    """One row per unit, year and count column; the column name becomes the denominator."""
    named = wide.select("st_leaid", "fiscal_year", *[F.col(c).alias(c.upper()) for c in COUNT_COLUMNS])
    return named.unpivot(
        ["st_leaid", "fiscal_year"],
        [c.upper() for c in COUNT_COLUMNS],
        "denom_variable",
        "student_fte_count",
    )
