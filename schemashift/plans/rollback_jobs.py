"""Undoing the contract phase without loss: what it drops is archived first, and later changes are kept."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schemashift.plans import medical as M
from schemashift.plans.change_jobs import apply_consultation_changes
from schemashift.plans.phase_jobs import DROPPED_COLUMNS, reopen
from schemashift.sources.tables import read_table


def archive_dropped(spark: SparkSession, v2: M.Version, folder: str) -> dict[str, DataFrame]:
    """The columns that contracting drops, with the id of each row, written for a later rollback."""
    for table, columns in DROPPED_COLUMNS:
        v2.read(spark, table).select("id", *columns).write.parquet(f"{folder}/{table}")
    return {table: spark.read.parquet(f"{folder}/{table}") for table, _ in DROPPED_COLUMNS}


def changed_since(spark: SparkSession, v3: M.Version, address_feed: DataFrame, visit_feed: DataFrame, run: str) -> M.Version:
    """The contracted version after both feeds. ``doctor_names`` logs the names that changes bring, which
    the contracted consultations have no column for."""
    live = M.Version("v3", f"{run}/v3_live", views=v3.views)
    merged = M.merge_addresses(v3.read(spark, "addresses").drop("created_at"), address_feed)
    live.write(merged.withColumnRenamed("address_id", "id"), "addresses")
    nameless = v3.read(spark, "consultations").withColumn("doctor_name", F.lit(None).cast("string"))
    visits = apply_consultation_changes(nameless.select(*M.CONSULTATION_V2_COLUMNS), visit_feed, v3.read(spark, "doctors"), f"{run}/merged")
    live.write(visits.select(*M.CONSULTATION_V3_COLUMNS), "consultations")
    live.write(visits.where("last_seq is not null").select("id", "doctor_name"), "doctor_names")
    live.refer(v3, "patients", "prescriptions", "doctors", "gender_ref", M.COPY)
    return live


def restore(spark: SparkSession, live: M.Version, archive: dict[str, DataFrame], address_feed: DataFrame, run: str) -> M.Version:
    """The expanded version as if it had never been contracted: old columns from the archive, then from later changes."""
    back = M.Version("v2r", f"{run}/v2_restored", views=("patients_v1_view", "consultations_v2_view"))
    patients = live.read(spark, "patients").withColumnRenamed("gender", "gender_new").join(archive["patients"], "id", "left")
    back.write(M.sync_address(patients, address_feed).select(*M.PATIENT_V2_COLUMNS), "patients")
    later = live.read(spark, "doctor_names").select("id", F.col("doctor_name").alias("_later"), F.lit(True).alias("_changed"))
    visits = live.read(spark, "consultations").join(archive["consultations"], "id", "left").join(later, "id", "left")
    named = visits.withColumn("doctor_name", F.when(F.col("_changed"), F.col("_later")).otherwise(F.col("doctor_name")))
    back.write(named.select(*M.CONSULTATION_V2_COLUMNS), "consultations")
    back.refer(live, "addresses", "prescriptions", "doctors", "gender_ref", M.COPY)
    back.write_manifest(spark)
    return back


def _old_values(now: DataFrame, before: DataFrame, table: str, columns: tuple[str, ...]) -> DataFrame:
    """Per column the rows, values, different values, and rows of ``before`` that hold another value now."""
    was = before.select(F.col("id").alias("_id"), *(F.col(c).alias(f"_{c}") for c in columns))
    values = F.explode(F.array(*(F.struct(
        F.lit(c).alias("column_name"), F.col(c).alias("value"),
        (F.col("_id").isNotNull() & ~F.col(c).eqNullSafe(F.col(f"_{c}"))).cast("long").alias("changed")) for c in columns)))
    each = now.select("id", *columns).join(was, F.col("id") == F.col("_id"), "left").select(values.alias("v")).select("v.*")
    by_value = each.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"), F.sum("changed").alias("changed"))
    found = by_value.groupBy("column_name").agg(
        F.sum("n").alias("total"), F.sum(F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)).alias("filled"),
        F.count("value").alias("distinct_values"), F.sum("changed").alias("changed"))
    names = now.sparkSession.createDataFrame([(c,) for c in columns], "column_name string").join(found, "column_name", "left").fillna(0)
    return names.select(F.lit(table).alias("table_name"), "column_name", "total", "filled", "distinct_values", "changed")



def rollback_without_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Contract, let both feeds change the database, then undo the contraction; what each old column holds afterwards.

    Original spellings, codes and addresses come back from the archive, and changes made since then stay."""
    run, key, v2 = reopen(spark, folder, "rollback_without_loss")
    address_feed, visit_feed = (read_table(spark, folder, t) for t in ("address_changes", "consultation_changes"))
    M.gate_contract(spark, v2, key, address_feed, f"{run}/checks")
    archive = archive_dropped(spark, v2, f"{run}/archive")
    live = changed_since(spark, M.contract(spark, v2, run_dir=run), address_feed, visit_feed, run)
    back = restore(spark, live, archive, address_feed, run)
    return reduce(DataFrame.unionByName, (_old_values(back.read(spark, table), v2.read(spark, table), table, columns)
                                          for table, columns in DROPPED_COLUMNS))
