"""The published forecast table, as a folder of files or a named table of the catalog.

Either way a publish replaces all rows of the providers it has rows for and leaves
the others as stored, copies included. The provider match is exact: a stored
lower-case ``aws`` is not ``AWS``. Files are partitioned by an encoded form of the
provider, as a partition's name can't hold every value: an empty one would come back
as null.

A catalog table takes any number of runs at once, one per provider. Each writes its rows
to a new folder and then makes that the location of its provider's partition. Until
that one change of the catalog, readers see the provider's old rows, and no other
provider's partition is touched. Replaced folders stay for readers that have begun with
them; ``replaced_folders`` lists them for removal.

A folder without a catalog uses Spark's dynamic partition overwrite, for one run at a
time. New files are staged in a hidden folder and moved into place when the job commits,
so a run stopped before the commit leaves the table as it was. A stop during the
commit can leave the provider's partition missing until the run is repeated.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from spendcast.sources.schemas import FORECAST_COLUMNS, FORECAST_TABLE

PARTITION = "provider"


def is_folder(table: str) -> bool:
    """Whether ``table`` is a folder's path and not a name such as ``finance.forecast``."""
    return "/" in table


def _partition_of(csp: Column) -> Column:
    """A name for each provider value that needs no quoting in paths or SQL: ``p-AWS``, ``p-`` or ``null``."""
    name = F.url_encode(csp)
    for character in "_*":
        name = F.replace(name, F.lit(character), F.lit(f"%{ord(character):02X}"))
    return F.coalesce(F.concat(F.lit("p-"), F.replace(name, F.lit("%"), F.lit("_"))), F.lit("null"))


def _stored_form(rows: DataFrame) -> DataFrame:
    return rows.select(*FORECAST_COLUMNS, _partition_of(F.col("csp")).alias(PARTITION))


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """The stored rows, typed as the forecast table."""
    if is_folder(table):
        return spark.read.schema(FORECAST_TABLE).parquet(table).select(*FORECAST_COLUMNS)
    return spark.read.table(table).select(*FORECAST_COLUMNS)


def create_table(rows: DataFrame, table: str) -> None:
    """Write ``rows`` as a new forecast table."""
    writer = _stored_form(rows).write.mode("errorifexists").partitionBy(PARTITION)
    if is_folder(table):
        writer.parquet(table)
    else:
        writer.format("parquet").saveAsTable(table)


def replace_providers(rows: DataFrame, table: str) -> None:
    """Replace the stored rows of every provider present in ``rows``.

    Providers without new rows keep their stored rows; an empty ``rows``
    changes nothing.
    """
    if is_folder(table):
        writer = _stored_form(rows).write.option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(PARTITION).mode("overwrite").parquet(table)
    else:
        switch_partitions(rows.sparkSession, table, write_version(rows, table))


def write_version(rows: DataFrame, table: str) -> str:
    """Write ``rows`` beside a catalog table, which doesn't change yet; returns their folder."""
    spark = rows.sparkSession
    folder = f"{_location(spark, table)}-version-{uuid.uuid4().hex}"
    try:
        _stored_form(rows).write.partitionBy(PARTITION).parquet(folder)
    except Exception:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
        raise
    return folder


def switch_partitions(spark: SparkSession, table: str, folder: str) -> None:
    """Let the table read the providers in ``folder`` from there, one after the other."""
    stored = spark.read.schema(StructType([*FORECAST_TABLE, StructField(PARTITION, StringType())])).parquet(folder)
    for row in stored.select(PARTITION).distinct().collect():  # one per provider
        name = row[PARTITION]
        location = f"{folder}/{PARTITION}={name}".replace("\\", "\\\\").replace("'", "\\'")
        partition = f"PARTITION ({PARTITION} = '{name}')"
        # A new provider has its rows from the start; for a known one, the second statement is the switch.
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {partition} LOCATION '{location}'")
        spark.sql(f"ALTER TABLE {table} {partition} SET LOCATION '{location}'")
    spark.catalog.refreshTable(table)


def _location(spark: SparkSession, table: str, partition: str = "") -> str:
    about = spark.sql(f"DESCRIBE TABLE EXTENDED {table} {partition}").where("col_name = 'Location'")
    return about.first()["data_type"].rstrip("/")


def replaced_folders(spark: SparkSession, table: str) -> list[str]:
    """Folders with providers' rows that a catalog table no longer reads.

    A run that hasn't switched yet is listed too, so remove folders only when no run or
    reader older than they are is left.
    """
    root, path = _location(spark, table), spark._jvm.org.apache.hadoop.fs.Path
    names = [row["partition"].split("=", 1)[1] for row in spark.sql(f"SHOW PARTITIONS {table}").collect()]
    used = {path(_location(spark, table, f"PARTITION ({PARTITION} = '{name}')")).toUri().getPath() for name in names}
    files = path(root).getFileSystem(spark._jsc.hadoopConfiguration())
    found = [each.getPath() for pattern in (root, f"{root}-version-*") for each in files.globStatus(path(f"{pattern}/{PARTITION}=*")) or []]
    return sorted(each.toString() for each in found if each.toUri().getPath() not in used)
