"""Table storage: work folders, materialised tables, partition overwrites and
published layers.

Every location is derived from an argument or from the session's
``spark.checkpoint.dir``, which on a cluster names shared storage. Nothing
here deletes data: replacing a table publishes a new version, and replacing a
day uses Spark's dynamic partition overwrite.
"""

from __future__ import annotations

import hashlib
import json
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, the shared place for job outputs."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder on shared storage"
        )
    return root.rstrip("/")


def lasting_dir(spark: SparkSession, label: str, source: str) -> str:
    """The folder, under the shared root, of a table that later runs over the same source go on with."""
    return f"{shared_root(spark)}/pawprint/lasting/{label}/{hashlib.sha256(source.rstrip('/').encode()).hexdigest()[:16]}"


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of a job, under the shared root."""
    return f"{shared_root(spark)}/pawprint/{label}/{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and read it back, cutting lineage.

    Used where a table is read by several consumers or must exist before its
    readers run, so that it is computed once and survives lost executors.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def small_python_batches(spark: SparkSession) -> Iterator[None]:
    """Tables written meanwhile hand long texts to Python about a megabyte at a time.

    A Python worker holds a whole Arrow batch, by default 64 MB, and the one
    before it while it takes the next. The session's own limit comes back
    afterwards. Frames that run later are not affected.
    """
    limit = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "1m")
    try:
        yield
    finally:
        spark.conf.set(limit, before)


def overwrite_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Replace only the partitions present in ``df``; all others stay untouched.

    Spark writes the new files to a staging folder and swaps each partition at
    job commit, so a failed or stopped job leaves every stored partition as
    it was.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table has been written at ``path`` (Parquet footer readable)."""
    try:
        spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return False
        raise
    return True


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a stored table, or an empty frame of ``schema`` if none is stored yet."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


# ---------------------------------------------------------------------------
# Published layers
#
# A layer (landing, staging, marts) of a target (dev, prod) is published as a
# whole: all its tables are written into a new version folder, then a one-row
# commit record naming that version is appended to the layer's commit log.
# Readers use the newest committed version, so a publish that stops midway is
# never seen and the previous tables stay exactly as they were.
# ---------------------------------------------------------------------------

_COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("committed_ms", T.LongType()),
        T.StructField("version", T.StringType()),
        T.StructField("tables", T.ArrayType(T.StringType())),
        # Per table: its schema as JSON and its partition columns, so a read
        # gets back exactly the written types (partition values are text on
        # disk and would otherwise be re-inferred, e.g. as dates).
        T.StructField("schemas", T.MapType(T.StringType(), T.StringType())),
        T.StructField("partitions", T.MapType(T.StringType(), T.ArrayType(T.StringType()))),
    ]
)


def layer_dir(root: str, target: str, layer: str) -> str:
    return f"{root.rstrip('/')}/{target}/{layer}"


def layer_table_path(root: str, target: str, layer: str, version: str, name: str) -> str:
    return f"{layer_dir(root, target, layer)}/version={version}/{name}"


def current_layer_version(spark: SparkSession, root: str, target: str, layer: str):
    """The newest committed version of a layer (a Row with ``version``, ``tables``,
    ``schemas`` and ``partitions``), or None."""
    log = f"{layer_dir(root, target, layer)}/_commits"
    if not path_exists(spark, log):
        return None
    row = (
        spark.read.schema(_COMMIT_SCHEMA)
        .parquet(log)
        .agg(
            F.max_by(F.struct("version", "tables", "schemas", "partitions"), F.struct("committed_ms", "version")).alias(
                "v"
            )
        )
        .first()
    )
    return None if row is None else row.v


def new_layer_version(root: str, target: str, layer: str) -> tuple[str, str]:
    """A new version of a layer and the folder for its tables, unseen until committed."""
    version = f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"
    return version, f"{layer_dir(root, target, layer)}/version={version}"


def commit_layer(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    root: str,
    target: str,
    layer: str,
    version: str,
    partition_by: dict[str, list[str]] | None = None,
) -> None:
    """Make ``version`` the current one; its folder already holds every table under its name."""
    schemas = {n: df.schema.json() for n, df in tables.items()}
    partitions = {n: list((partition_by or {}).get(n, [])) for n in tables}
    _append_commit(spark, f"{layer_dir(root, target, layer)}/_commits", version, sorted(tables), schemas, partitions)


def _append_commit(spark: SparkSession, log: str, *record) -> None:
    row = (int(time.time() * 1000), *record)
    spark.createDataFrame([row], _COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(log)


def republish_layer(spark: SparkSession, root: str, target: str, layer: str) -> None:
    """Commit the current version of a layer again, for a run that came to the same tables."""
    _append_commit(spark, f"{layer_dir(root, target, layer)}/_commits", *current_layer_version(spark, root, target, layer))


def publish_layer(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    root: str,
    target: str,
    layer: str,
    partition_by: dict[str, list[str]] | None = None,
) -> str:
    """Write every table of a layer into a new version, then commit it at once.

    ``partition_by`` names partition columns per table (for example a landing
    table by ``run_date``, so readers of the newest day prune to it).
    """
    version, folder = new_layer_version(root, target, layer)
    for name, df in tables.items():
        df.write.partitionBy(*(partition_by or {}).get(name, [])).parquet(f"{folder}/{name}")
    commit_layer(spark, tables, root, target, layer, version, partition_by)
    return version


def layer_scan(spark: SparkSession, root: str, target: str, layer: str, name: str) -> DataFrame:
    """Read a published table with its written types; a table never published is an error."""
    current = current_layer_version(spark, root, target, layer)
    if current is None or name not in current.tables:
        raise FileNotFoundError(f"table {target}/{layer}/{name} has not been published")
    schema = T.StructType.fromJson(json.loads(current.schemas[name]))
    df = spark.read.schema(schema).parquet(layer_table_path(root, target, layer, current.version, name))
    for col in current.partitions.get(name) or []:
        if isinstance(schema[col].dataType, T.StringType):
            # The file layout stores an empty partition value as NULL.
            df = df.withColumn(col, F.coalesce(F.col(col), F.lit("")))
    return df.select(*schema.fieldNames())
