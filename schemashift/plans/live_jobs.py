"""Releases that take in the changes written meanwhile: the move to the yearly layout, and migration without downtime."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schemashift.operators import changes
from schemashift.plans import medical as M
from schemashift.plans.change_jobs import apply_consultation_changes, merged_consultations
from schemashift.plans.copy_jobs import write_copy
from schemashift.plans.load_jobs import conform_address_changes, conform_consultation_changes
from schemashift.plans.phase_jobs import run_expand
from schemashift.session import new_run_dir
from schemashift.sources import layout
from schemashift.sources.tables import read_table


def _bucket(date: str):
    return F.coalesce(layout.route_expr(F.col(date), layout.YEARLY), F.lit(layout.REJECTED))


def cutover_consultations(spark: SparkSession, folder: str) -> DataFrame:
    """The yearly layout with all pending changes applied, and what they did to each partition.

    An update may move a consultation to another year, into quarantine or out of it."""
    run = new_run_dir(spark, "cutover_consultations")
    base, merged = merged_consultations(spark, folder, run)
    write_copy(spark, merged.select(*M.COPY_COLUMNS), run)
    before = base.select(F.col("id").alias("_id"), _bucket("consultation_date").alias("before"))
    moves = (merged.select("id", "last_seq", _bucket("consultation_date").alias("after"))
             .join(before, F.col("id") == F.col("_id"), "left").groupBy("before", "after")
             .agg(F.count(F.lit(1)).alias("n"), F.count("last_seq").alias("written")))
    old, moved = F.col("before").isNotNull(), F.col("before") != F.col("after")
    counts = {"row_count": F.col("n"), "inserted": F.when(~old, F.col("n")), "updated": F.when(old & ~moved, F.col("written")),
              "moved_in": F.when(moved, F.col("n"))}
    arrived = moves.select(F.col("after").alias("bucket"), *(c.alias(name) for name, c in counts.items()), F.lit(0).alias("moved_out"))
    left = moves.where(moved).select(F.col("before").alias("bucket"), *(F.lit(0).alias(name) for name in counts), F.col("n").alias("moved_out"))
    declared = spark.createDataFrame([(b.label,) for b in layout.YEARLY] + [(layout.REJECTED,)], "bucket string")
    return (declared.join(arrived.unionByName(left), "bucket", "left").groupBy("bucket")
            .agg(*(F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in (*counts, "moved_out"))))


def _accepted(spark: SparkSession, conformed: DataFrame, run: str, table: str) -> DataFrame:
    """The rows of a feed that keep its rules; the others are quarantined with their reason."""
    conformed.write.partitionBy("status").parquet(f"{run}/feeds/{table}")
    stored = spark.read.parquet(f"{run}/feeds/{table}")
    stored.where("status = 'rejected'").write.parquet(f"{run}/quarantine/{table}")
    return stored.where("status = 'ok'").drop("status", "reason", "copies")


def live_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Expand, apply what both feeds brought while old and new schemas coexisted, and contract.

    Returns each final table's rows and how many of them hold values from a feed."""
    run, key, v2 = run_expand(spark, folder, "live_migration")
    patients, doctors, old_addresses = (v2.read(spark, t) for t in ("patients", "doctors", "addresses"))
    address_feed = _accepted(spark, conform_address_changes(read_table(spark, folder, "address_changes"), patients), run, "address_changes")
    visit_feed = _accepted(spark, conform_consultation_changes(
        read_table(spark, folder, "consultation_changes"), v2.read(spark, "consultations"), patients, doctors), run, "consultation_changes")
    M.gate_contract(spark, v2, key, address_feed, f"{run}/checks")

    live = M.Version("live", f"{run}/live")
    live.refer(v2, "prescriptions", "doctors", "gender_ref")
    live.write(M.sync_address(patients, address_feed), "patients")
    synced = address_feed.where(M.acting_address_change()).select("patient_id").distinct()

    # an address keeps its time of creation; a new one has that of its last change
    merged = changes.merge_upsert(old_addresses.withColumnRenamed("id", "address_id"), address_feed, "address_id",
                                  M.ADDRESS_IMAGE | {"created_at": "changed_at"})
    created = old_addresses.select(F.col("id").alias("address_id"), F.col("created_at").alias("_created"))
    merged = merged.join(created, "address_id", "left").withColumn("created_at", F.coalesce("_created", "created_at"))
    merged.withColumnRenamed("address_id", "id").drop("_created").write.parquet(f"{run}/merged/addresses")
    addresses = spark.read.parquet(f"{run}/merged/addresses")
    live.write(addresses.select(*M.ADDRESS_COLUMNS), "addresses")

    visits = apply_consultation_changes(v2.read(spark, "consultations"), visit_feed, doctors, f"{run}/merged")
    live.write(visits.select(*M.CONSULTATION_V2_COLUMNS), "consultations")
    live.paths[M.COPY], live.layouts[M.COPY] = write_copy(spark, visits.select(*M.COPY_COLUMNS), f"{run}/live"), M.copy_schema()

    final = M.contract(spark, live, run_dir=run)
    changed = F.col("last_seq").isNotNull()
    in_copy = layout.route_expr(F.col("consultation_date"), layout.YEARLY).isNotNull()
    touched = [("patients", synced), ("addresses", addresses.where(changed)), ("consultations", visits.where(changed)),
               (M.COPY, visits.where(changed & in_copy))]
    counts = spark.createDataFrame([], "table_name string, n bigint")
    for name, rows in touched:
        counts = counts.unionByName(rows.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("table_name"), "n"))
    return (final.row_counts(spark).join(counts, "table_name", "left")
            .select("table_name", "row_count", F.coalesce("n", F.lit(0)).alias("from_feed")))
