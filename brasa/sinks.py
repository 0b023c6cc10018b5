"""Writing the raw detection table, the feature table and relational tables.

All writes select columns by name, so a table is never filled by position.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brasa.schema import FEATURE_COLUMNS, RAW_TABLE_SCHEMA, STORED_COLUMNS
from brasa.session import fresh_path, path_exists


def _mode(overwrite: bool) -> str:
    return "overwrite" if overwrite else "append"


def write_raw_table(raw_rows: DataFrame, path: str, load: str | None = None, overwrite: bool = False,
                    rows_per_commit: int = 50_000_000) -> str:
    """Append landed lines to the raw detection table (created on first write), file by file.

    Each file's lines come in with a single commit, or not at all. Small files share one, up to
    ``rows_per_commit`` lines. A ledger beside the rows lists the committed files of each
    ``load``: running a load of the same name again after it was stopped goes on with the files
    that are missing, and a new name appends again. With ``overwrite`` a file's lines replace
    those of earlier loads.
    """
    spark = raw_rows.sparkSession
    load, fresh = load or uuid.uuid4().hex, not path_exists(spark, f"{path}/ledger")
    sizes = raw_rows.groupBy("source_file").agg(F.count("*").alias("lines"))
    if not fresh:
        done = _ledger(spark, path).where(F.col("load") == load).select(F.col("source_file").alias("done"))
        sizes = sizes.join(done, F.col("source_file").eqNullSafe(F.col("done")), "left_anti")
    # One entry per file, as for Spark's own list of files. Files next to each other by name are
    # read together, which leaves out the other parts of an input that is sorted by file.
    commits: list[list] = []
    for file in sizes.orderBy("source_file").collect():
        if not commits or sum(f.lines for f in commits[-1]) + file.lines > rows_per_commit:
            commits.append([])
        commits[-1].append(file)
    for files in commits:
        batch = uuid.uuid4().hex
        rows = raw_rows.select(*[f.name for f in RAW_TABLE_SCHEMA.fields])
        if not fresh or len(commits) > 1:
            rows = rows.where(F.col("source_file").between(files[0].source_file, files[-1].source_file)
                              & F.col("source_file").isin([f.source_file for f in files]))
        rows.write.parquet(f"{path}/rows/batch={batch}")
        # The ledger's entry makes the rows part of the table.
        at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        spark.createDataFrame([(f.source_file, load, batch, overwrite, at) for f in files], _LEDGER).coalesce(1).write.mode(
            "append").parquet(f"{path}/ledger")
    return path


_LEDGER = "source_file string, load string, batch string, overwrite boolean, committed_at timestamp_ntz"


def _ledger(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_LEDGER).parquet(f"{path}/ledger")


def read_raw_table(spark: SparkSession, path: str) -> DataFrame:
    """The committed lines of the raw detection table."""
    if not path_exists(spark, f"{path}/ledger"):
        return spark.createDataFrame([], RAW_TABLE_SCHEMA)
    ledger = _ledger(spark, path)
    # Of a file that was overwritten, only the last load that did so and later ones count.
    last = F.max(F.when(F.col("overwrite"), F.col("committed_at"))).over(Window.partitionBy("source_file"))
    current = ledger.withColumn("since", last).where("since IS NULL OR committed_at >= since").select(
        F.col("source_file").alias("file"), F.col("batch").alias("in_batch"))
    schema = T.StructType([*RAW_TABLE_SCHEMA.fields, T.StructField("batch", T.StringType())])
    rows = spark.read.schema(schema).parquet(f"{path}/rows")
    return rows.join(current, F.col("source_file").eqNullSafe(F.col("file")) & (F.col("batch") == F.col("in_batch")),
                     "left_semi").drop("batch")


def preview(table: DataFrame, n: int = 5, order_by: str = "row_id") -> tuple[DataFrame, tuple[int, int]]:
    """First ``n`` rows by ``order_by`` (a top-n, not a sort of the table) and the shape."""
    return table.orderBy(order_by).limit(n), (table.count(), len(table.columns))


def write_feature_table(features: DataFrame, path: str, overwrite: bool = False,
                        extra_keys: list[str] | None = None) -> str:
    """Write the 31-column feature table by name, partitioned by ``extra_keys`` or, without
    any, by year.

    ``overwrite`` replaces the whole table or, with ``extra_keys`` (``source_file``), everything
    that it holds of the files in ``features`` and nothing else.
    """
    cols = list(extra_keys or []) + FEATURE_COLUMNS
    (features.select(*cols).write.mode(_mode(overwrite))
     .option("partitionOverwriteMode", "dynamic" if extra_keys else "static")
     .partitionBy(*(extra_keys or ["Ano"])).parquet(path))
    return path


def read_feature_table(spark: SparkSession, path: str,
                       extra_keys: list[str] | None = None) -> DataFrame:
    cols = list(extra_keys or []) + FEATURE_COLUMNS
    return read_partitioned(spark, path).select(*cols)


def read_partitioned(spark: SparkSession, path: str) -> DataFrame:
    """A stored table whose ``source_file`` is text whatever the file names look like (a
    name of digits would otherwise be read as a number)."""
    schema = spark.read.parquet(path).schema
    return spark.read.schema(T.StructType([
        T.StructField(f.name, T.StringType()) if f.name == "source_file" else f
        for f in schema.fields])).parquet(path)


def write_stored_projection(projection: DataFrame, path: str, overwrite: bool = False) -> str:
    """Write the 24-column stored layout, by name."""
    projection.select(*STORED_COLUMNS).write.mode(_mode(overwrite)).parquet(path)
    return path


def _typed_writer(table: DataFrame, text_type: str | None) -> DataFrameWriter:
    texts = [c for c, kind in table.dtypes if kind == "string"] if text_type else []
    types = ", ".join(f"`{c}` {text_type}" for c in texts)
    return table.write.option("createTableColumnTypes", types) if types else table.write


def fill_staging(table: DataFrame, url: str, name: str, batch_size: int = 5000, properties: dict | None = None,
                 text_type: str | None = None) -> str:
    """Put ``table`` into the new staging table of ``name``, ``batch_size`` rows per batch.

    Every row gets a number that is stored first. A task that inserts its rows and then runs
    again, as its end was not heard of, thus leaves rows that can be told as repeated.
    """
    staging = f"{name}_STAGING"
    _typed_writer(stage_numbered(table, "relational_rows"), text_type).mode("overwrite").option(
        "batchsize", batch_size).jdbc(url, staging, properties=properties or {})
    return staging


def publish_staging(spark: SparkSession, url: str, name: str, columns: list[str], properties: dict | None = None,
                    overwrite: bool = False) -> None:
    """Move each row of the staging table to ``name`` once, in one transaction: readers see all
    of them or none. The database's driver must be on the class path of the Spark driver."""
    jvm = spark.sparkContext._jvm
    known = jvm.java.util.Properties()
    for key, value in (properties or {}).items():
        known.setProperty(key, value)
    listed, staging = ", ".join(f'"{c}"' for c in columns), f"{name}_STAGING"
    connection = jvm.java.sql.DriverManager.getConnection(url, known)
    try:
        connection.setAutoCommit(False)
        statement = connection.createStatement()
        if overwrite:
            statement.executeUpdate(f"DELETE FROM {name}")
        statement.executeUpdate(f'INSERT INTO {name} ({listed}) SELECT {listed} FROM (SELECT DISTINCT "row", {listed} FROM {staging}) AS one_each')
        statement.executeUpdate(f"DROP TABLE {staging}")
        connection.commit()
    except Exception:
        connection.rollback()
        raise
    finally:
        connection.close()


def write_jdbc(table: DataFrame, url: str, name: str, batch_size: int = 5000,
               properties: dict | None = None, overwrite: bool = False, text_type: str | None = None) -> None:
    """Append rows to a relational table (created if missing): first into a staging table, then
    all at once, so that neither a failure nor a task that runs twice leaves wrong rows.

    Rows are compared to find repeated ones. Where the database cannot compare its own type for
    texts, ``text_type`` names another, such as ``VARCHAR(4000)``.
    """
    _typed_writer(table.limit(0), text_type).mode("append").jdbc(url, name, properties=properties or {})
    fill_staging(table, url, name, batch_size, properties, text_type)
    publish_staging(table.sparkSession, url, name, table.columns, properties, overwrite)


def read_jdbc(spark: SparkSession, url: str, name: str, partition_column: str,
              lower: int, upper: int, partitions: int, properties: dict | None = None) -> DataFrame:
    """Read a relational table in parallel, split by ranges of a numeric column."""
    return spark.read.jdbc(url, name, column=partition_column, lowerBound=lower,
                           upperBound=upper, numPartitions=partitions,
                           properties=properties or {})


def stage_table(table: DataFrame, name: str) -> DataFrame:
    """Write ``table`` as a Parquet table in a fresh folder under the shared checkpoint
    root and return it read back.

    Jobs that read one input in several branches (the repair reads detections as
    donors, recipients and survivors) stage it once: the parse runs a single time,
    each branch then reads only its columns, and the lineage is cut so a lost
    executor costs a re-read rather than a re-parse.
    """
    path = fresh_path(table.sparkSession, name)
    table.write.parquet(path, compression="zstd")
    return table.sparkSession.read.parquet(path)


def stage_numbered(table: DataFrame, name: str) -> DataFrame:
    """``table`` with a unique number ``row`` for each row, staged.

    Numbers given while reading follow how the input is split, and Spark splits it by the
    cores registered at that moment. Only stored numbers are the same in every later job.
    """
    return stage_table(table.select(F.monotonically_increasing_id().alias("row"), "*"), name)
