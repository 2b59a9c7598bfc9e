"""Input tables with declared schemas.

Every source is read with an explicit ``StructType`` (no inference), and
Parquet scans prune columns and push filters down from the first stage.  The
column names of every staff file are compared with the declared ones first,
because a renamed or lacking column would otherwise be read as missing values.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from ..operators.checks import require_same_headers
from .exports import file_layouts


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


S, D, I, L = StringType(), DoubleType(), IntegerType(), LongType()

SCHEMAS: dict[str, StructType] = {
    "staff_positions": _schema(
        ("fiscal_year", S),
        ("system_id", S),
        ("system_name", S),
        ("job_code", S),
        ("job_title", S),
        ("head_ct", D),
        ("fte_positions", D),
        ("source_file", S),
        ("extracted_at", TimestampType()),
    ),
    "enrollment_sheets": _schema(
        ("sheet_file", S), ("row_num", I), *[(f"c{i:02d}", S) for i in range(1, 20)]
    ),
    "districts": _schema(
        ("st_leaid", S),
        ("leaid", L),
        ("mstate", S),
        ("lea_name", S),
        ("locale", S),
        ("lat", D),
        ("lon", D),
        ("nmcnty", S),
        ("lea_type_text", S),
        ("nmcbsa", S),
        ("nmcsa", S),
        ("operational_schools", I),
    ),
    "county_regions": _schema(("nmcnty", S), ("resa_num", I), ("resa_name", S)),
    "job_codes": _schema(
        ("job_code", I), ("title", S), ("code_title_comb", S), ("denom_variable", S)
    ),
    "job_code_groups": _schema(
        ("job_code", I),
        ("title", S),
        ("cluster_group", S),
        ("cluster_codes", S),
        ("denom_variable", S),
    ),
    "group_short_names": _schema(
        ("cluster_code_comb", S), ("cluster_group_short", S), ("index", I)
    ),
    "subgroup_enrollment": _schema(
        ("detail_lvl_desc", S), ("school_dstrct_cd", S), ("instn_number", S), ("enroll_percent_ed", D)
    ),
    "school_directory": _schema(
        ("st_schid", S), ("sch_name", S), ("mstate", S), ("titlei_status_text", S)
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


@dataclass
class Tables:
    """Lazily read input tables of one data folder; ``given`` tables take the place of the folder's."""

    spark: SparkSession
    data_dir: str
    given: dict[str, DataFrame] = field(default_factory=dict)
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            if name == "staff_positions":
                require_same_headers(SCHEMAS[name].names, self.columns_of(name))
            given = self.given.get(name)
            self._cache[name] = read_table(self.spark, self.data_dir, name) if given is None else given
        return self._cache[name]

    def columns_of(self, name: str) -> list[str]:
        """Column names that the table's files really have: those of the first file that is not as declared, if any."""
        if name in self.given:
            return self.given[name].columns
        declared = SCHEMAS[name].names
        found = [list(f.columns) for f in file_layouts(self.spark, table_path(self.data_dir, name))]
        return next((columns for columns in found if columns != declared), declared)
