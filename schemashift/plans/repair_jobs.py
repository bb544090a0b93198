"""Jobs that repair migrated data: rejected rows loaded again, patients registered twice merged, and
practitioners with several spellings brought under one key.

Each writes the repaired tables into a fresh run folder and returns what became of the rows that it touched.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schemashift.plans import medical as M
from schemashift.plans.load_jobs import conform_consultations, conform_patients, conform_prescriptions, load_initial_tables
from schemashift.session import delete_folder, new_run_dir
from schemashift.sources import layout
from schemashift.sources.specs import INPUTS
from schemashift.sources.tables import read_table


def _kept(df: DataFrame, path: str) -> DataFrame:
    """The same rows, read back from where they were written."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# ----------------------------------------------------------------------------------------------
# Rejected rows
# ----------------------------------------------------------------------------------------------

def corrected_patients(patients: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Patients with case and edge spaces of ``gender`` and all spaces of ``ssn`` put right, and a record of each change.

    The record has ``id``, ``column_name``, ``old_value`` and ``new_value``. NULLs stay."""
    right = {"gender": F.upper(F.trim("gender")), "ssn": F.replace("ssn", F.lit(" "), F.lit(""))}
    changes = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("old_value"), new.alias("new_value")) for c, new in right.items()))
    record = patients.select("id", F.inline(changes)).where("old_value != new_value")
    return patients.withColumns(right), record


def reload_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Correct the rows that the initial load rejected and load them again; rows per table, old and new outcome.

    A visit or prescription rejected only because of its patient comes back with the patient. Recovered rows are
    appended to the accepted tables, which are not rewritten; what is left of the quarantine replaces it."""
    run = new_run_dir(spark, "reload_quarantine")
    loaded = load_initial_tables(spark, folder, run)
    rejected = {table: rows.where("status = 'rejected'").withColumnRenamed("reason", "before").drop("status", "copies")
                for table, rows in loaded.items()}
    rejected["patients"], corrections = corrected_patients(rejected["patients"])
    corrections.write.parquet(f"{run}/corrections")
    outcomes = []
    parents = loaded["patients"].where("status = 'ok'")
    for table, conform in (("patients", conform_patients), ("consultations", conform_consultations), ("prescriptions", conform_prescriptions)):
        judged = _kept(conform(rejected[table], parents), f"{run}/_judged/{table}")
        recovered = judged.where("status = 'ok'").select(*INPUTS[table].names)
        recovered.write.mode("append").parquet(f"{run}/{table}")
        judged.where("status = 'rejected'").write.parquet(f"{run}/still_rejected/{table}")
        parents = loaded[table].where("status = 'ok'").select("id").unionByName(recovered.select("id"))
        outcomes.append(judged.groupBy("before", F.coalesce("reason", F.lit("ok")).alias("after")).agg(F.count(F.lit(1)).alias("row_count"))
                        .select(F.lit(table).alias("table_name"), "before", "after", "row_count"))
    delete_folder(spark, f"{run}/quarantine")
    return reduce(DataFrame.unionByName, outcomes)


# ----------------------------------------------------------------------------------------------
# Patients registered twice
# ----------------------------------------------------------------------------------------------

def duplicate_patients(patients: DataFrame) -> DataFrame:
    """``id``, ``survivor_id`` and ``birth_date_differs`` of every patient whose national number a smaller id has too.

    Spaces in the number don't count; a missing or empty one matches nothing."""
    number = F.nullif(F.replace("ssn", F.lit(" "), F.lit("")), F.lit(""))
    numbered = patients.dropDuplicates(["id"]).select("id", "birth_date", number.alias("number")).where("number is not null")
    first = numbered.groupBy("number").agg(F.min(F.struct("id", "birth_date")).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return (numbered.join(first, "number").where("id != first.id")
            .select("id", F.col("first.id").alias("survivor_id"), (~F.col("birth_date").eqNullSafe(F.col("first.birth_date"))).alias("birth_date_differs")))


def merge_duplicate_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Merge patients with one national number into the record with the smallest id; what moved, per merged record.

    Visits and both change feeds name the survivor afterwards, and merged records are archived. Erasure requests are
    not moved: one against a double must not erase the merged patient, so they are set apart for review."""
    run = new_run_dir(spark, "merge_duplicate_patients")
    patients = read_table(spark, folder, "patients")
    merged = _kept(duplicate_patients(patients), f"{run}/merged")  # of known size: if it is small, the joins below need no shuffle
    gone = merged.select("id")
    patients.join(gone, "id", "left_anti").write.parquet(f"{run}/patients")
    patients.join(gone, "id", "left_semi").write.parquet(f"{run}/archive/patients")
    moves = merged.select(F.col("id").alias("patient_id"), "survivor_id")
    result = merged
    for table, key in (("consultations", "id"), ("address_changes", "seq"), ("consultation_changes", "seq"), ("erasure_requests", "request_id")):
        rows = read_table(spark, folder, table)
        if table == "erasure_requests":
            rows.join(moves, "patient_id").write.parquet(f"{run}/review/{table}")
        else:
            (rows.join(moves, "patient_id", "left").withColumn("patient_id", F.coalesce("survivor_id", "patient_id"))
             .select(*rows.columns).write.parquet(f"{run}/{table}"))
        moved = (rows.join(moves, "patient_id", "left_semi").groupBy(F.col("patient_id").alias("id"))
                 .agg(F.count_distinct(key).alias(table)))
        result = result.join(moved, "id", "left")
    return result.fillna(0)


# ----------------------------------------------------------------------------------------------
# Practitioners with several spellings
# ----------------------------------------------------------------------------------------------

def surviving_doctors(doctors: DataFrame, entities: DataFrame) -> DataFrame:
    """``doctor_id``, ``survivor_id`` and ``doctor_name`` of every doctor: the smallest id among those of one practitioner.

    ``doctors`` has one row per spelling (``original_name``) and ``entities`` the practitioner (``entity_key``) of each
    ``doctor_name``. A spelling that names nobody has no survivor."""
    known = doctors.select(F.col("id").alias("doctor_id"), F.col("original_name").alias("doctor_name")).join(
        entities.select("doctor_name", "entity_key"), "doctor_name", "left")
    smallest = known.where("entity_key is not null").groupBy("entity_key").agg(F.min("doctor_id").alias("survivor_id"))
    return known.join(smallest, "entity_key", "left").select("doctor_id", "survivor_id", "doctor_name")


def consolidate_doctors(spark: SparkSession, folder: str) -> DataFrame:
    """Keep one doctor per practitioner and point every consultation to it; consultations per old doctor before and after.

    Linked by its own name, a visit no longer goes to a doctor whose surname merely occurs in that name. Consultations
    are counted per spelling first, so a very common one is a single row in every join but that of the copy."""
    run = new_run_dir(spark, "consolidate_doctors")
    cons = read_table(spark, folder, "consultations")
    doctors = _kept(M.build_doctors(cons, M.default_as_of(cons)), f"{run}/_spellings")
    keys = _kept(surviving_doctors(doctors, M.resolve_doctors(cons)), f"{run}/doctor_keys")
    survivors = keys.where("doctor_id = survivor_id").select(F.col("doctor_id").alias("id"))
    doctors.join(survivors, "id", "left_semi").select(*M.DOCTOR_COLUMNS).write.parquet(f"{run}/doctors")

    pointed = cons.join(keys.select("doctor_name", F.col("survivor_id").alias("doctor_id")), "doctor_name", "left")
    copy = f"{run}/{M.COPY}"
    layout.write_once(pointed.select(*M.COPY_COLUMNS), copy, "consultation_date")
    layout.read_all(spark, copy, M.copy_schema()).select(*M.CONSULTATION_V2_COLUMNS).write.parquet(f"{run}/consultations")

    names = _kept(cons.select("id", "doctor_name").distinct().groupBy("doctor_name").agg(F.count(F.lit(1)).alias("n")), f"{run}/_names")
    before = M.link_doctors(names, doctors).groupBy("doctor_id").agg(F.sum("n").alias("consultations_before"))
    after = (names.join(keys, "doctor_name").groupBy(F.col("survivor_id").alias("doctor_id"))
             .agg(F.sum("n").alias("consultations_after")))
    return (keys.select("doctor_id", "survivor_id").join(before, "doctor_id", "left").join(after, "doctor_id", "left")
            .fillna(0, ["consultations_before", "consultations_after"]))
