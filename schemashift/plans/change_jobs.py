"""Change propagation in batch: the address and consultation feeds applied to
the new tables, propagated back to the old columns, and erasure requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from schemashift.operators import changes, ids
from schemashift.plans import medical as M
from schemashift.plans.check_jobs import _address_state
from schemashift.plans.copy_jobs import new_consultations
from schemashift.session import new_run_dir
from schemashift.sources.conform import collapse_copies
from schemashift.sources.tables import read_table


def merge_address_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses upserted from the feed: latest seq per address wins, D deletes."""
    run = new_run_dir(spark, "merge_address_changes")
    state = _address_state(spark, folder, run)
    return state.select("address_id", "patient_id", "address_type", "line1", "city", "is_primary", "last_seq")


def sync_address(spark: SparkSession, folder: str) -> DataFrame:
    """Old inline patient address from the latest primary I/U change per patient."""
    run = new_run_dir(spark, "sync_address")
    synced = M.sync_address(read_table(spark, folder, "patients"), read_table(spark, folder, "address_changes"))
    synced.write.parquet(f"{run}/patients")
    return spark.read.parquet(f"{run}/patients").select(
        "id", "address_line1", "address_line2", "city", "postal_code", "updated_at")


def merge_consultation_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Consultations after the feed: U rows replace by id (latest seq), I rows are
    appended with fresh dense ids; names rewritten from the doctor key, rows
    with an unknown doctor or consultation quarantined."""
    run = new_run_dir(spark, "merge_consultation_changes")
    _, merged = merged_consultations(spark, folder, run)
    return merged.select("id", "patient_id", "doctor_id", "doctor_name", "consultation_date", "fee_amount", "last_seq")


def merged_consultations(spark: SparkSession, folder: str, run: str) -> tuple[DataFrame, DataFrame]:
    """Linked consultations before and after the change feed."""
    cons = read_table(spark, folder, "consultations")
    M.build_doctors(cons, M.default_as_of(cons)).select(*M.DOCTOR_COLUMNS).write.parquet(f"{run}/doctors")
    doctors = spark.read.parquet(f"{run}/doctors")
    M.link_doctors(M.distinct_consultations(cons), doctors).select(*M.CONSULTATION_V2_COLUMNS).write.parquet(f"{run}/base")
    base = spark.read.parquet(f"{run}/base")
    return base, apply_consultation_changes(base, read_table(spark, folder, "consultation_changes"), doctors, run)


def apply_consultation_changes(base: DataFrame, feed: DataFrame, doctors: DataFrame, run: str) -> DataFrame:
    """``base`` with the feed applied, written; ``last_seq`` is the change that wrote a row, if any."""
    spark = base.sparkSession
    numbered = ids.append_with_ids(base, new_consultations(feed).drop("id"), ["seq"], "id")
    numbered.select("seq", F.col("id").alias("_new_id")).write.parquet(f"{run}/new_ids")
    new_ids = spark.read.parquet(f"{run}/new_ids")

    enriched = M.sync_doctor_names(feed, doctors)
    known_ids = base.select(F.col("id").alias("_known"))
    tagged = (enriched.join(known_ids, enriched["id"] == known_ids["_known"], "left")
              .join(new_ids, "seq", "left"))
    unknown_cons = (F.col("op") == "U") & (F.col("id").isNull() | F.col("_known").isNull())
    tagged = tagged.withColumn("_reason", F.when(F.col("rejected"), "reference:doctor_id")
                               .when(unknown_cons, "reference:id"))
    tagged.write.parquet(f"{run}/feed_tagged")
    tagged = spark.read.parquet(f"{run}/feed_tagged")
    tagged.where(F.col("_reason").isNotNull()).write.parquet(f"{run}/quarantine/consultation_changes")
    good = tagged.where(F.col("_reason").isNull())

    image = {c: c for c in M.CONSULTATION_V2_COLUMNS if c != "id"}
    merged = changes.merge_upsert(base, good.where(F.col("op") == "U"), "id", image)
    inserts = good.where((F.col("op") == "I") & F.col("_new_id").isNotNull()).select(
        F.col("_new_id").alias("id"), *[F.col(c) for c in image], F.col("seq").alias("last_seq"))
    merged.unionByName(inserts).write.parquet(f"{run}/consultations")
    return spark.read.parquet(f"{run}/consultations")


def cascade_delete(spark: SparkSession, folder: str) -> DataFrame:
    """Erasure requests: delete a patient and their addresses unless a
    consultation still refers to them.  Writes the reduced tables."""
    run = new_run_dir(spark, "cascade_delete")
    patients = read_table(spark, folder, "patients")
    cons = read_table(spark, folder, "consultations")
    addresses, _ = M.extract_addresses(patients)
    addresses.write.parquet(f"{run}/addresses_before")
    addresses = spark.read.parquet(f"{run}/addresses_before")

    asked = read_table(spark, folder, "erasure_requests").select("patient_id").distinct()
    known = patients.select(F.col("id").alias("patient_id")).withColumn("_known", F.lit(True))
    referenced = cons.select("patient_id").distinct().withColumn("_blocked", F.lit(True))
    owned = addresses.groupBy("patient_id").agg(F.count(F.lit(1)).alias("_n"))
    decided = (asked.join(known, "patient_id", "left").join(referenced, "patient_id", "left")
               .join(owned, "patient_id", "left"))
    outcome = (F.when(F.col("_known").isNull(), "unknown").when(F.col("_blocked").isNotNull(), "blocked")
               .otherwise("deleted"))
    result = decided.select("patient_id", outcome.alias("outcome"),
                            F.when(outcome == "deleted", F.coalesce("_n", F.lit(0))).otherwise(0)
                            .cast("bigint").alias("addresses_removed"))
    result.write.parquet(f"{run}/erasure_outcomes")
    result = spark.read.parquet(f"{run}/erasure_outcomes")
    gone = result.where(F.col("outcome") == "deleted").select("patient_id")
    patients.join(gone, patients["id"] == gone["patient_id"], "left_anti").write.parquet(f"{run}/patients")
    addresses.join(gone, "patient_id", "left_anti").write.parquet(f"{run}/addresses")
    result.where(F.col("outcome") == "blocked").write.parquet(f"{run}/blocked_requests")
    return result


def address_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each patient's address changes in order of application, redeliveries counted, late clocks and winners marked.

    ``address_latest`` marks the last change of an address, ``winner`` the one that sets a known patient's
    old address columns.  Both are found by aggregation, so only the running order needs a window."""
    feed = read_table(spark, folder, "address_changes")
    once = collapse_copies(feed.select("seq", "patient_id", "address_id", "op", "changed_at", "is_primary"), "seq", "deliveries")
    patients = read_table(spark, folder, "patients").select(F.col("id").alias("patient_id"))
    latest = feed.groupBy("address_id").agg(F.max("seq").alias("seq")).select("seq", F.lit(True).alias("_latest"))
    winners = (feed.where(M.acting_address_change()).groupBy("patient_id").agg(F.max("seq").alias("seq"))
               .join(patients, "patient_id", "left_semi").select("seq", F.lit(True).alias("_winner")))
    order = Window.partitionBy("patient_id").orderBy("seq")
    earlier = F.max("changed_at").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return (once.join(latest, "seq", "left").join(winners, "seq", "left").select(
        "patient_id", F.row_number().over(order).cast("bigint").alias("position"), "seq", "address_id", "op", "changed_at",
        F.col("deliveries").cast("bigint").alias("deliveries"), F.coalesce(earlier > F.col("changed_at"), F.lit(False)).alias("late"),
        F.coalesce("_latest", F.lit(False)).alias("address_latest"), F.coalesce("_winner", F.lit(False)).alias("winner")))
