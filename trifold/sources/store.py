"""Published outputs: write-once versions behind commit markers.

A job never deletes or overwrites a folder it was given.  Each write goes to
a new version folder under the output folder, and only after the write has
finished does a one-row commit marker name that version.  Readers take the
newest committed version, so a run that stops half-way leaves nothing a
reader can see, and a rerun replaces the earlier output for every reader at
the moment it commits.  Older versions stay in place for the operator to
prune.

    out/
      v<time>-<tag>/part-*        data of one version
      _commits/v<time>-<tag>/     marker: version name and input fingerprint
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_MARKER_SCHEMA = "version STRING, input STRING"


@dataclass(frozen=True)
class Version:
    """A committed version of an output folder."""

    name: str
    path: str
    input: str


def _new_version_name() -> str:
    return f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def latest(spark: SparkSession, out_dir: str) -> Version | None:
    """The newest committed version of ``out_dir``, or ``None`` if there is none."""
    try:
        markers = spark.read.schema(_MARKER_SCHEMA).json(f"{out_dir}/_commits/*")
        row = markers.orderBy(F.col("version").desc()).limit(1).collect()
    except AnalysisException:
        return None
    if not row:
        return None
    return Version(row[0]["version"], f"{out_dir}/{row[0]['version']}", row[0]["input"] or "")


def publish(df: DataFrame, out_dir: str, input_fingerprint: str = "", fmt: str = "parquet") -> Version:
    """Write ``df`` into a new version of ``out_dir`` and commit it.

    ``fmt`` is ``parquet`` or ``text``; text needs a single ``value`` column.
    """
    spark = df.sparkSession
    name = _new_version_name()
    path = f"{out_dir}/{name}"
    df.write.mode("errorifexists").format(fmt).save(path)
    marker = spark.createDataFrame([(name, input_fingerprint)], _MARKER_SCHEMA)
    marker.coalesce(1).write.mode("errorifexists").json(f"{out_dir}/_commits/{name}")
    return Version(name, path, input_fingerprint)


def publish_tables(tables: dict[str, DataFrame], out_dir: str, input_fingerprint: str = "") -> Version:
    """Write several Parquet tables into one new version of ``out_dir`` and commit them together.

    Table ``name`` lands in ``<version>/<name>``; readers see all of them or
    none, so state made of several tables never mixes two versions.
    """
    first = next(iter(tables.values()))
    spark = first.sparkSession
    name = _new_version_name()
    path = f"{out_dir}/{name}"
    for table, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{path}/{table}")
    marker = spark.createDataFrame([(name, input_fingerprint)], _MARKER_SCHEMA)
    marker.coalesce(1).write.mode("errorifexists").json(f"{out_dir}/_commits/{name}")
    return Version(name, path, input_fingerprint)


def publish_text(lines: DataFrame, out_dir: str, input_fingerprint: str = "") -> Version:
    """Write a ``(value)`` DataFrame as text into a new version of ``out_dir`` and commit it."""
    return publish(lines, out_dir, input_fingerprint, fmt="text")


def current_path(spark: SparkSession, out_dir: str) -> str:
    """Path of the newest committed version; fails when nothing was published."""
    v = latest(spark, out_dir)
    if v is None:
        raise FileNotFoundError(f"no committed output in {out_dir}")
    return v.path


def fingerprint(lines: DataFrame) -> str:
    """Order-independent digest of a ``(file, line_no, value)`` table.

    One pass of partial aggregates; equal contents give equal digests
    whatever the partitioning.
    """
    h = F.xxhash64("file", "line_no", "value").cast("decimal(38,0)")
    row = lines.agg(F.count(F.lit(1)).alias("n"), F.sum(h).alias("h")).collect()[0]
    return f"lines={row['n']};hash={row['h'] or 0}"
