"""Reopens an expanded version instead of migrating again.

Every part of the expansion (see :data:`schemashift.plans.medical.EXPANSIONS`) is listed in a catalogue under the
identity of what it was built from: the input's files and the settings that matter. A part is built
only if the catalogue has no entry for its present identity, or the tables of that entry are gone. Entries are only ever added.
"""

from __future__ import annotations

import hashlib
import hmac

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schemashift.plans import medical as M
from schemashift.session import checkpoint_root, new_run_dir
from schemashift.sources.specs import INPUTS
from schemashift.sources.tables import table_path

ENTRY = "object string, path string, built_at timestamp"


def files_identity(spark: SparkSession, path: str) -> str:
    """A digest of the paths, sizes and times of a table's files; their contents are not read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    one = files.agg(F.count("*"), F.sum("length"), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()
    return " ".join(map(str, one))


def _stored(spark: SparkSession, entry: str) -> M.Version | None:
    """The latest tables of a catalogue entry, if they are still there."""
    try:
        rows = spark.read.schema(ENTRY).json(entry)
        last = rows.where(F.col("built_at") == rows.agg(F.max("built_at")).first()[0]).collect()  # a few tables
        found = M.Version("v2", entry, {r["object"]: r["path"] for r in last})
        if M.COPY in found.paths:
            found.layouts[M.COPY] = M.copy_schema()
        for table in found.paths:
            found.read(spark, table)
        return found if last else None
    except AnalysisException:  # no entry, or a table was removed
        return None


def open_expanded(spark: SparkSession, sources: dict[str, str], key: bytes, as_of=None,
                  catalogue: str | None = None) -> tuple[M.Version, dict[str, str]]:
    """The expanded version of the tables at the paths ``sources``, and for each table whether it was 'built' or 'reused'.

    Tables that are reused stay as stored. By default all sessions with the same checkpoint folder share a catalogue."""
    catalogue = catalogue or f"{checkpoint_root(spark)}/schemashift/catalogue"
    settings = {"patients": hmac.new(key, b"identity of the key", hashlib.sha256).hexdigest(), "consultations": str(as_of)}
    run = new_run_dir(spark, "expand")
    version, actions = M.Version("v2", f"{run}/v2", views=M.EXPANDED_VIEWS), {}
    for part, build in M.EXPANSIONS.items():
        given = files_identity(spark, sources[part]) if part in sources else ""
        identity = hashlib.sha256(f"{given} {settings.get(part)}".encode()).hexdigest()
        entry = f"{catalogue}/{part}-{identity}"
        found = _stored(spark, entry)
        action = "built" if found is None else "reused"
        if found is None:
            found = M.Version("v2", f"{run}/v2")
            rows = spark.read.schema(INPUTS[part].struct()).parquet(sources[part]) if part in sources else None
            build(spark, found, rows, key, as_of)
            spark.createDataFrame(list(found.paths.items()), "object string, path string").coalesce(1) \
                .withColumn("built_at", F.current_timestamp()).write.mode("append").json(entry)
        version.refer(found, *found.paths)
        actions |= dict.fromkeys(found.paths, action)
    return version, actions


def sources_in(folder: str) -> dict[str, str]:
    """The paths of the initial tables in a folder."""
    return {name: table_path(folder, name) for name in ("patients", "consultations", "prescriptions")}


def served_tables(spark: SparkSession, sources: dict[str, str], key: bytes, catalogue: str) -> DataFrame:
    """Each table of the version for ``sources``: whether it was built or reused, and its rows."""
    version, actions = open_expanded(spark, sources, key, catalogue=catalogue)
    done = spark.createDataFrame(list(actions.items()), "table_name string, action string")
    return done.join(version.row_counts(spark), "table_name")
