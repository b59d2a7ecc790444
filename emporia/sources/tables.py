"""Layered tables (bronze, silver, gold, staging) stored as folders of files.

A ``Lakehouse`` maps a qualified name such as ``silver.order_events`` to a
directory under its root and offers the writes the pipeline needs:

* ``create_if_absent``: idempotent creation with the declared schema;
* ``replace``: full overwrite, also with no rows, reporting the row count;
* ``append`` and ``overwrite_partitions``: the latter replaces only the
  partitions present in the new rows (dynamic partition overwrite), which
  is how a retried ingest batch replaces itself.

Reads always use the declared schema, so an empty table keeps its columns.
Tables are Parquet unless ``format`` names another format that Spark reads and
writes by path, such as ``orc``. Plain files have no atomic replace: a failed overwrite can leave a table empty
and a reader can see it mid-write; rerunning the job repairs it.

With ``catalog=True`` every table is also registered in the session catalog
under its qualified name (``CREATE NAMESPACE`` / ``CREATE TABLE IF NOT
EXISTS ... LOCATION``) so SQL users can query it by name.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporia import schemas

# Declared schema of each known table.
def with_bookkeeping(schema: T.StructType) -> T.StructType:
    return T.StructType(
        schema.fields
        + [T.StructField(schemas.LOAD_ID, T.StringType()), T.StructField(schemas.BATCH_ID, T.LongType())]
    )


# Bronze tables carry the load and batch that wrote each row, as partitions.
TABLE_SCHEMAS: dict[str, T.StructType] = {
    "bronze.clickstream_events": with_bookkeeping(schemas.BRONZE_CLICKS),
    "bronze.order_events": with_bookkeeping(schemas.BRONZE_ORDERS),
    "silver.clickstream_events": schemas.SILVER_CLICKS,
    "silver.order_events": schemas.SILVER_ORDERS,
    "gold.user_summary": schemas.USER_SUMMARY,
    "staging.stg_clickstream": schemas.SILVER_CLICKS,
    "staging.stg_orders": schemas.SILVER_ORDERS,
}


def warehouse_root(spark: SparkSession) -> str:
    """Base location for tables: ``emporia.warehouse`` or Spark's warehouse."""
    return spark.conf.get("emporia.warehouse", None) or spark.conf.get("spark.sql.warehouse.dir")


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    When the session names none, a folder under the warehouse is used and
    set as the checkpoint directory, so lineage can still be cut.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current
    path = _join(warehouse_root(spark), "_checkpoints")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


def observed_rows(obs: Observation) -> int:
    """Rows counted by an observation; 0 when the plan ran on no data.

    A plan that Catalyst reduces to an empty relation never evaluates its
    observation, so there is no metric to read.
    """
    try:
        return int(obs.get.get("rows", 0))
    except Exception:
        return 0


def _join(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/"), *[p.strip("/") for p in parts]])


@dataclass
class Lakehouse:
    spark: SparkSession
    root: str
    catalog: bool = False
    format: str = "parquet"
    schemas: dict[str, T.StructType] = field(default_factory=lambda: dict(TABLE_SCHEMAS))

    @classmethod
    def for_run(cls, spark: SparkSession, job: str, catalog: bool = False) -> Lakehouse:
        """A fresh lakehouse for one run of ``job`` under the warehouse root."""
        run = f"{job}-{uuid.uuid4().hex[:12]}"
        return cls(spark, _join(warehouse_root(spark), "emporia-runs", run), catalog=catalog)

    def path(self, name: str) -> str:
        return _join(self.root, *name.split("."))

    def scratch(self, label: str) -> str:
        """A new folder for this run's bookkeeping (stream checkpoints)."""
        return _join(self.root, "_streams", f"{label}-{uuid.uuid4().hex[:8]}")

    def schema(self, name: str) -> T.StructType:
        return self.schemas[name]

    def _fs_exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return bool(fs.exists(jpath))

    def exists(self, name: str) -> bool:
        return self._fs_exists(self.path(name))

    def _register(self, name: str, partition_by: tuple[str, ...] = (), written: T.StructType | None = None) -> None:
        """Register the table in the session catalog (idempotent) and refresh it.

        ``written`` is the schema of the files, bookkeeping columns included.
        """
        if not self.catalog:
            return
        namespace = name.split(".")[0]
        self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")
        schema = written or self.schema(name)
        fields = [f for f in schema.fields if f.name not in partition_by]
        fields += [f for f in schema.fields if f.name in partition_by]
        ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
        parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING {self.format}{parts} LOCATION '{self.path(name)}'"
        )
        if partition_by:
            self.spark.sql(f"MSCK REPAIR TABLE {name} SYNC PARTITIONS")
        self.spark.catalog.refreshTable(name)

    def create_if_absent(self, name: str, schema: T.StructType | None = None,
                         partition_by: tuple[str, ...] = ()) -> None:
        """Create an empty table with its declared schema unless it exists."""
        if schema is not None:
            self.schemas[name] = schema
        if not self.exists(name):
            empty = self.spark.createDataFrame([], self.schema(name))
            writer = empty.write.mode("overwrite")
            if partition_by:
                writer = writer.partitionBy(*partition_by)
            writer.format(self.format).save(self.path(name))
        self._register(name, partition_by, self.schema(name))

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """The table with the columns of ``schema``, else its declared ones, else those of its files."""
        reader, columns = self.spark.read.format(self.format), schema or self.schemas.get(name)
        return (reader.schema(columns) if columns else reader).load(self.path(name))

    def replace(self, name: str, df: DataFrame, partition_by: tuple[str, ...] = ()) -> int:
        """Overwrite the table with ``df``, even when empty; return its rows.

        A missing table is created by the write itself. The count is
        observed during the write, so ``df`` is computed once.
        """
        self.schemas.setdefault(name, df.schema)
        obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
        writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.format(self.format).save(self.path(name))
        self._register(name, partition_by, df.schema)
        return observed_rows(obs)

    def append(self, name: str, df: DataFrame, partition_by: tuple[str, ...] = ()) -> int:
        self.schemas.setdefault(name, df.schema)
        obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
        writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.format(self.format).save(self.path(name))
        self._register(name, partition_by, df.schema)
        return observed_rows(obs)

    def empty_partition(self, name: str, values: dict[str, object]) -> None:
        """Overwrite one partition of a table with no rows."""
        folder = _join(self.path(name), *(f"{column}={value}" for column, value in values.items()))
        fields = [f for f in self.schema(name) if f.name not in values]
        self.spark.createDataFrame([], T.StructType(fields)).write.format(self.format).mode("overwrite").save(folder)
        self._register(name, tuple(values))

    def overwrite_partitions(self, name: str, df: DataFrame, partition_by: tuple[str, ...]) -> int:
        """Replace only the partitions that ``df`` has rows for."""
        self.schemas.setdefault(name, df.schema)
        obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
        (
            df.observe(obs, F.count(F.lit(1)).alias("rows"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_by)
            .format(self.format)
            .save(self.path(name))
        )
        self._register(name, partition_by, df.schema)
        return observed_rows(obs)


def read_source_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read input table ``name`` stored as ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(source_dir, f"{name}.parquet"))


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def read_small_text(spark: SparkSession, path: str) -> str | None:
    """Contents of a small bookkeeping file, or None if it does not exist."""
    jpath, fs = _hadoop_path(spark, path)
    if not fs.exists(jpath):
        return None
    stream = fs.open(jpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        return reader.readLine()
    finally:
        stream.close()


def write_small_text(spark: SparkSession, path: str, text: str, replace: bool = False) -> None:
    """Create a small bookkeeping file; unless ``replace``, fail if it exists.

    A new file gets its name when it is complete, so a crash leaves no half of it.
    """
    jpath, fs = _hadoop_path(spark, path)
    if not replace and fs.exists(jpath):
        raise FileExistsError(path)
    target = jpath if replace else _hadoop_path(spark, f"{path}.{uuid.uuid4().hex}")[0]
    out = fs.create(target, replace)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not replace and not fs.rename(target, jpath):
        raise FileExistsError(path)
