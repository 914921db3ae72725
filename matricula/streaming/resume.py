"""Resumable enrolment loads: each call commits the workbooks it is given; a manifest of
committed workbooks lets a restart skip them.

Commit protocol: the new state version is written first, then the commit's workbooks are
appended to the manifest with that version and its folder. A stop between the two leaves the
manifest at the previous version; the restart writes the version anew, to another folder.
Stored tables are thus always a whole number of workbooks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matricula.sinks.store import cut_lineage, read_existing
from matricula.streaming.state import EnrolmentState, merged_version, read_state, write_version

MANIFEST_SCHEMA = "src_file string, version int, folder string"


def read_manifest(spark: SparkSession, manifest_dir: str) -> DataFrame:
    """The committed workbooks; none before the first commit."""
    found = read_existing(spark, manifest_dir, MANIFEST_SCHEMA)
    return spark.createDataFrame([], MANIFEST_SCHEMA) if found is None else found


def load_workbooks(spark: SparkSession, sheet: DataFrame, track_keys: DataFrame, state_dir: str, manifest_dir: str) -> EnrolmentState:
    """Apply every workbook of ``sheet`` not yet in the manifest, in one pass; return the final
    state. Call it once per delivery: what a call is given is one commit."""
    manifest = read_manifest(spark, manifest_dir)
    done = manifest.agg(F.max("version").alias("v")).first()["v"]
    version = 0 if done is None else done + 1
    log = manifest.where(F.col("version") >= merged_version(max(version - 1, 0)))
    pending = cut_lineage(sheet.select("src_file").distinct().join(manifest.select("src_file"), "src_file", "left_anti"), "pending")
    state = read_state(spark, log)
    if pending.isEmpty():
        return state
    rows = sheet.join(pending, "src_file", "left_semi")
    folder = write_version(state, rows, cut_lineage(track_keys, "track-keys"), state_dir, version)
    pending.select("src_file", F.lit(version).alias("version"), F.lit(folder).alias("folder")).write.mode("append").parquet(manifest_dir)
    return read_state(spark, read_manifest(spark, manifest_dir).where(F.col("version") >= merged_version(version)))
