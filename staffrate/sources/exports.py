"""Staff exports as they arrive: each file's own column names, and the intake of a folder of exports.

Parquet is read by column name, so that a column which a file lacks would
silently become NULL.  The names are therefore taken from the footer of every
single file, not from the schema of the table as a whole.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

AT_ONCE = 32  # footers read at a time


@dataclass(frozen=True)
class FileLayout:
    """Column names, in order, and number of rows of one Parquet file."""

    path: str
    columns: tuple[str, ...]
    rows: int


def file_layouts(spark: SparkSession, path: str) -> list[FileLayout]:
    """The layout of every Parquet file under ``path``; only footers are read."""
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    files = spark.read.schema("none int").option("recursiveFileLookup", True).parquet(path).inputFiles()

    def layout(file: str) -> FileLayout:
        source = jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file)), conf)
        reader = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(source)
        try:
            fields = reader.getFileMetaData().getSchema().getFields()
            return FileLayout(unquote(file), tuple(f.getName() for f in fields), reader.getRecordCount())
        finally:
            reader.close()

    with ThreadPoolExecutor(AT_ONCE) as pool:
        return sorted(pool.map(layout, files), key=lambda f: f.path)


def first_difference(expected: Sequence[str], found: Sequence[str]) -> int | None:
    """First position, from 1, at which two lists of names differ; None if they are equal."""
    for i in range(max(len(expected), len(found))):
        if expected[i : i + 1] != found[i : i + 1]:
            return i + 1
    return None


INTAKE_REPORT = (
    "export string, export_rows long, accepted boolean, loaded_rows long, "
    "first_difference int, missing_columns string, unexpected_columns string"
)


def take_in_exports(spark: SparkSession, folder: str, schema: StructType, loaded: str, set_aside: str) -> DataFrame:
    """Load the exports of ``folder`` whose column names are those of ``schema``; set the others aside.

    Each export is a Parquet file or folder in ``folder``.  It is accepted if
    every one of its files has exactly the expected names in the expected
    order.  Accepted exports become one table under ``loaded``, partitioned by
    ``export``: taking an export in again replaces its rows.  The others are
    copied to ``set_aside`` with the columns that they have.

    Returns a row for each export.  Where its files differ from one another,
    names and position are those of its first file that is not as expected.
    """
    expected = tuple(schema.names)
    exports: dict[str, list[FileLayout]] = {}
    root = unquote(spark._jvm.org.apache.hadoop.fs.Path(folder).toUri().getPath()).rstrip("/") + "/"
    for file in file_layouts(spark, folder):
        exports.setdefault(file.path[file.path.index(root) + len(root) :].split("/")[0], []).append(file)
    faulty = {name: next((f for f in files if f.columns != expected), None) for name, files in exports.items()}

    accepted = [name for name, file in faulty.items() if file is None]
    if accepted:
        tables = spark.read.schema(schema).parquet(*[f"{folder}/{name}" for name in accepted])
        place = F.substring_index("_metadata.file_path", f"{root}", -1)
        named = tables.withColumn("export", F.url_decode(F.substring_index(place, "/", 1)))
        named.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("export").parquet(loaded)
    for name in exports.keys() - set(accepted):
        spark.read.parquet(f"{folder}/{name}").write.mode("overwrite").parquet(f"{set_aside}/{name}")

    rows_loaded = {r.export: r["count"] for r in read_taken_in(spark, loaded, schema).groupBy("export").count().collect()} if accepted else {}
    report = []
    for name, files in exports.items():
        found = faulty[name].columns if faulty[name] else expected
        missing, unexpected = (", ".join(sorted(set(a) - set(b))) for a, b in ((expected, found), (found, expected)))
        counts = sum(f.rows for f in files), faulty[name] is None, rows_loaded.get(name, 0) if faulty[name] is None else 0
        report.append((name, *counts, first_difference(expected, found), missing, unexpected))
    return spark.createDataFrame(report, INTAKE_REPORT)


def read_taken_in(spark: SparkSession, loaded: str, schema: StructType) -> DataFrame:
    """The table of all exports taken in so far, with the name of its export on each row."""
    return spark.read.schema(StructType([*schema.fields]).add("export", StringType())).parquet(loaded)
