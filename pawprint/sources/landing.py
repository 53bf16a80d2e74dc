"""Landing: raw snapshot records as text, with the file or payload they came from."""

from __future__ import annotations

from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.json_gate import json_array_elements
from ..functions.text import partition_value
from .schema import LANDING_COLUMNS, RECORD_SCHEMA

SNAPSHOT_FILE = "breeds.json"
# Fail on what the parser refuses, and let texts be as long as a row can hold.
LIMITS = {"mode": "FAILFAST", "maxStringLen": str(2**31 - 1)}


def landing_from_files(records: DataFrame, file_name: str = SNAPSHOT_FILE) -> DataFrame:
    """Keep records of real snapshot files and add the snapshot date from the path.

    Rows of any other file, such as a crashed run's ``breeds.json.tmp``, are
    dropped; repeated rows stay. ``run_date`` is text and is never cast, so a
    path without a date gives ``''``.
    """
    return records.where(F.col("source_file").endswith("/" + file_name)).withColumn(
        "run_date", partition_value("source_file")
    )


def scan_snapshot_files(
    spark: SparkSession, raw_root: str, file_name: str = SNAPSHOT_FILE, json_lines: bool = False
) -> DataFrame:
    """Read every snapshot file under ``raw_root`` with the declared all-text schema.

    Files are JSON arrays (one per shard and day), or with ``json_lines`` one
    record per line, which Spark can split inside a file. Only files named
    exactly ``file_name`` are read, partition inference is off so
    ``run_date`` is never turned into a date, and a malformed file fails the
    read instead of becoming an all-NULL row. A JSON array file cannot be
    split, so its parallelism comes from the number of files.
    """
    return (
        spark.read.schema(RECORD_SCHEMA)
        .option("multiLine", not json_lines)
        .options(**LIMITS)
        .option("pathGlobFilter", file_name)
        .option("recursiveFileLookup", True)
        .json(raw_root)
        .withColumn("source_file", F.col("_metadata.file_path"))
    )


def land_snapshot_files(spark: SparkSession, raw_root: str) -> DataFrame:
    """Every record of the snapshot files under ``raw_root``, shaped like ``landing_from_files``.

    ``source_file`` is the path below ``raw_root``. A file that can't be read fails the job.
    """
    # File paths arrive as URIs; a plus sign stands for itself there.
    path = F.url_decode(F.replace("source_file", F.lit("+"), F.lit("%2B")))
    folder = urlsplit(raw_root).path.rstrip("/") + "/"
    below = F.substr(path, F.instr(path, folder) + len(folder))
    return landing_from_files(scan_snapshot_files(spark, raw_root).withColumn("source_file", below))


def snapshot_path() -> Column:
    """The path of a stored snapshot, from its ``run_date`` and ``feed``."""
    return F.concat(F.lit("run_date="), F.col("run_date"), F.lit("/"), F.col("feed"), F.lit("/" + SNAPSHOT_FILE))


def explode_payloads(stored: DataFrame, content: str = "content", keep: tuple[str, ...] = ()) -> DataFrame:
    """One landing row per top-level element of each stored JSON array body.

    The body is first split into its elements, then each element is read with
    the declared schema, so every element keeps its row even when it is not
    an object (its fields are then NULL). A body or element that can't be read
    fails the job.
    Undeclared keys are dropped, missing keys are NULL, and a JSON number or
    boolean in a text field keeps its JSON text. ``source_file`` is
    ``run_date=<day>/<feed>/breeds.json``; ``keep`` columns are carried along.
    """
    elements = stored.select(
        *keep,
        snapshot_path().alias("source_file"),
        F.explode(json_array_elements(content, RECORD_SCHEMA)).alias("_element"),
    )
    parsed = elements.select(*keep, "source_file", F.from_json("_element", RECORD_SCHEMA, LIMITS).alias("r"))
    return parsed.select(
        *[F.col("r." + c).alias(c) for c in LANDING_COLUMNS if c != "source_file"], "source_file", *keep
    )
