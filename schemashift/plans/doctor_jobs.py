"""Jobs of the doctor evolution: free-text practitioner names become a
dimension and a key on consultations.

Every job takes ``(spark, folder)`` where ``folder`` holds the input tables as
``<name>.parquet``, writes its tables into a fresh run folder under
``spark.checkpoint.dir`` and returns its result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schemashift.plans import medical as M
from schemashift.session import new_run_dir
from schemashift.sources.tables import read_table


def _doctors(spark: SparkSession, cons: DataFrame, run: str) -> DataFrame:
    """Build and write the doctor dimension; return it read back."""
    path = f"{run}/doctors"
    M.build_doctors(cons, M.default_as_of(cons)).select(*M.DOCTOR_COLUMNS).write.parquet(path)
    return spark.read.parquet(path)


def doctor_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (normalised, original) practitioner spellings: the dimension's input."""
    return M.entities.spellings(read_table(spark, folder, "consultations"), "doctor_name")


def build_doctors(spark: SparkSession, folder: str) -> DataFrame:
    """The doctor dimension: one row per spelling, registry number from the rank,
    first and last name from rules, written as the doctors table."""
    cons = read_table(spark, folder, "consultations")
    return _doctors(spark, cons, new_run_dir(spark, "build_doctors"))


def link_doctors(spark: SparkSession, folder: str) -> DataFrame:
    """Consultations (copies once) with doctor_id = smallest doctor whose surname
    occurs in the name; written as consultations with the key added."""
    run = new_run_dir(spark, "link_doctors")
    cons = read_table(spark, folder, "consultations")
    doctors = _doctors(spark, cons, run)
    linked = M.link_doctors(M.distinct_consultations(cons), doctors).select(*M.CONSULTATION_V2_COLUMNS)
    linked.write.parquet(f"{run}/consultations")
    return spark.read.parquet(f"{run}/consultations").select("id", "doctor_name", "doctor_id")


def consultations_per_doctor(spark: SparkSession, folder: str) -> DataFrame:
    """Consultations linked to each doctor, zeros kept, most consulted first.

    Counting distinct ids after the (small, broadcastable) crosswalk join means
    the hot spelling never needs a join of its own: the distinct aggregate is
    keyed by (doctor, id), which spreads evenly."""
    run = new_run_dir(spark, "consultations_per_doctor")
    cons = read_table(spark, folder, "consultations").select("id", "doctor_name")
    doctors = _doctors(spark, read_table(spark, folder, "consultations"), run)
    linked = M.link_doctors(cons, doctors)
    counts = (linked.where(F.col("doctor_id").isNotNull()).groupBy("doctor_id")
              .agg(F.count_distinct("id").alias("n")))
    out = doctors.select("id", "last_name").join(counts, F.col("id") == F.col("doctor_id"), "left")
    return (out.select("id", "last_name", F.coalesce("n", F.lit(0)).cast("bigint").alias("consultation_count"))
            .orderBy(F.desc("consultation_count"), F.asc("id")))


def resolve_doctors(spark: SparkSession, folder: str) -> DataFrame:
    """Crosswalk from each spelling to one entity per practitioner, written out."""
    run = new_run_dir(spark, "resolve_doctors")
    xwalk = M.resolve_doctors(read_table(spark, folder, "consultations"))
    xwalk.write.parquet(f"{run}/doctor_entities")
    return spark.read.parquet(f"{run}/doctor_entities")


def doctor_entity_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Spellings and consultations (copies once) per resolved practitioner.

    Consultations whose name is NULL or names nobody share one row with a NULL key.  Consultations are
    counted per spelling first, so a very common name is one row when entities are joined."""
    entities = resolve_doctors(spark, folder)
    once = read_table(spark, folder, "consultations").select("id", "doctor_name").dropDuplicates(["id"])
    by_name = once.groupBy("doctor_name").agg(F.count(F.lit(1)).alias("n"))
    return (by_name.join(entities, "doctor_name", "left").groupBy("entity_key")
            .agg(F.count("doctor_name").alias("spelling_count"), F.sum("n").alias("consultation_count"),
                 F.coalesce(F.bool_or("ambiguous"), F.lit(False)).alias("ambiguous")))


def doctor_directory(spark: SparkSession, folder: str) -> DataFrame:
    """The doctor dimension ordered by last name, first name, id."""
    doctors = build_doctors(spark, folder)
    return (doctors.select("id", "rpps_number", "first_name", "last_name", "specialty")
            .orderBy(F.asc_nulls_last("last_name"), F.asc_nulls_last("first_name"), "id"))


def consultation_doctor_sample(spark: SparkSession, folder: str) -> DataFrame:
    """The 15 smallest consultation ids with their linked doctor's names."""
    run = new_run_dir(spark, "consultation_doctor_sample")
    cons = read_table(spark, folder, "consultations")
    doctors = _doctors(spark, cons, run)
    linked = M.link_doctors(M.distinct_consultations(cons), doctors)
    names = doctors.select(F.col("id").alias("_did"), "first_name", "last_name")
    top = linked.orderBy("id").limit(15)
    return (top.join(names, top["doctor_id"] == names["_did"], "left")
            .select("id", "consultation_date", "first_name", "last_name", "doctor_name").orderBy("id"))


def sync_doctor_name(spark: SparkSession, folder: str) -> DataFrame:
    """Consultation changes (copies once) with the name rewritten from doctor_id;
    unknown ids are rejected and quarantined."""
    run = new_run_dir(spark, "sync_doctor_name")
    doctors = _doctors(spark, read_table(spark, folder, "consultations"), run)
    out = M.sync_doctor_names(read_table(spark, folder, "consultation_changes"), doctors)
    out.write.parquet(f"{run}/consultation_changes_enriched")
    res = spark.read.parquet(f"{run}/consultation_changes_enriched")
    res.where("rejected").write.parquet(f"{run}/quarantine/consultation_changes")
    return res.select("seq", "doctor_id", "doctor_name", "rejected")


def restore_doctor_name(spark: SparkSession, folder: str) -> DataFrame:
    """Undoing the contract: doctor_name rebuilt as 'Dr first last' from the key."""
    run = new_run_dir(spark, "restore_doctor_name")
    cons = read_table(spark, folder, "consultations")
    doctors = _doctors(spark, cons, run)
    v3 = M.contract_consultations(M.link_doctors(M.distinct_consultations(cons), doctors)
                                  .select(*M.CONSULTATION_V2_COLUMNS))
    return M.restore_doctor_name(v3, doctors).select("id", "doctor_id", "doctor_name")
