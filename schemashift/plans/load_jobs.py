"""Typed loading: conform raw tables and change feeds to their declared
schemas, collapse exported copies and quarantine rows with the first rule
they break.  Accepted rows keep every value unchanged."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schemashift.functions.text import ts
from schemashift.plans import medical as M
from schemashift.session import new_run_dir
from schemashift.sources import conform as C
from schemashift.sources.specs import (ADDRESS_CHANGES, ADDRESS_TYPES, CONSULTATIONS, GENDER_CODES_V1,
                                       PATIENTS, PRESCRIPTIONS)
from schemashift.sources.tables import read_table


def _write_split(spark: SparkSession, df: DataFrame, run: str, table: str, key: str, extra=()) -> DataFrame:
    """Write accepted rows as the table and rejected rows to quarantine; return
    the per-key status read back from what was written."""
    df.write.parquet(f"{run}/_conformed/{table}")
    done = spark.read.parquet(f"{run}/_conformed/{table}")
    ok, bad = C.split_status(done)
    ok.drop("status", "reason", *extra).write.parquet(f"{run}/{table}")
    bad.write.parquet(f"{run}/quarantine/{table}")
    return done


def conform_patients(patients: DataFrame, accepted: DataFrame | None = None) -> DataFrame:
    """Patients with their status. A national number is taken if one of ``accepted``, loaded earlier, has it or a valid smaller id."""
    rules = (C.null_rules(["first_name", "last_name", "birth_date", "gender", "ssn", "created_at", "updated_at"])
             + [C.domain_rule("gender", GENDER_CODES_V1)] + C.length_rules(PATIENTS.lengths))
    staged = patients.withColumn("_early", C.first_failure(rules))
    flagged = C.flag_later_duplicates(staged, "ssn", "id", F.col("_early").isNull(), "_dup_ssn")
    taken = F.col("_dup_ssn")
    if accepted is not None:
        flagged = C.flag_reference(flagged, "ssn", accepted, "ssn", "_held")
        taken = taken | F.col("_held")
    return C.with_status(flagged, rules + [("duplicate:ssn", taken)]).drop("_early", "_dup_ssn", "_held")


def typed_load_patients(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_dir(spark, "typed_load_patients")
    done = _write_split(spark, conform_patients(read_table(spark, folder, "patients")), run, "patients", "id")
    return done.select("id", "status", "reason")


def conform_consultations(cons: DataFrame, patients: DataFrame) -> DataFrame:
    once = C.collapse_copies(cons, "id")
    flagged = C.flag_reference(once, "patient_id", patients, "id", "_has_patient")
    rules = (C.null_rules(["patient_id", "doctor_name", "consultation_date", "consultation_type", "fee_amount",
                           "fee_currency", "is_paid", "created_at"])
             + C.length_rules(CONSULTATIONS.lengths)
             + [("reference:patient_id", ~F.col("_has_patient"))])
    return C.with_status(flagged, rules).drop("_has_patient")


def typed_load_consultations(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_dir(spark, "typed_load_consultations")
    df = conform_consultations(read_table(spark, folder, "consultations"), read_table(spark, folder, "patients"))
    done = _write_split(spark, df, run, "consultations", "id", extra=("copies",))
    return done.select("id", "copies", "status", "reason")


def load_consultation_exports(exports: Sequence[DataFrame], patients: DataFrame, as_of: str, run: str) -> DataFrame:
    """Exports of different age loaded as one table; optional columns that one lacks take their declared defaults.

    ``created_at`` defaults to ``as_of``, the time of loading."""
    whole = reduce(DataFrame.unionByName, (C.with_absent_columns(e, CONSULTATIONS, {"created_at": ts(as_of)}) for e in exports))
    done = _write_split(patients.sparkSession, conform_consultations(whole, patients), run, "consultations", "id", extra=("copies",))
    return done.select("id", "fee_currency", "is_paid", "created_at", "status", "reason")


def conform_prescriptions(pres: DataFrame, cons: DataFrame) -> DataFrame:
    once = C.collapse_copies(pres, "id")
    flagged = C.flag_reference(once, "consultation_id", cons, "id", "_has_cons")
    rules = (C.null_rules(["consultation_id", "medication_name", "dosage", "frequency", "duration_days",
                           "created_at"])
             + C.length_rules(PRESCRIPTIONS.lengths)
             + [("reference:consultation_id", ~F.col("_has_cons"))])
    return C.with_status(flagged, rules).drop("_has_cons")


def typed_load_prescriptions(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_dir(spark, "typed_load_prescriptions")
    df = conform_prescriptions(read_table(spark, folder, "prescriptions"),
                               read_table(spark, folder, "consultations"))
    done = _write_split(spark, df, run, "prescriptions", "id", extra=("copies",))
    return done.select("id", "copies", "status", "reason")


def conform_address_changes(feed: DataFrame, patients: DataFrame) -> DataFrame:
    once = C.collapse_copies(feed, "seq")
    flagged = C.flag_reference(once, "patient_id", patients, "id", "_has_patient")
    image = F.col("op").isin("I", "U")
    lengths = [(c, n) for c, n in ADDRESS_CHANGES.lengths if c != "address_type"]
    image_rules = (C.null_rules(["address_type", "line1", "city", "postal_code", "country"])
                   + [C.domain_rule("address_type", ADDRESS_TYPES)] + C.length_rules(lengths))
    rules = ([C.domain_rule("op", ("I", "U", "D"))]
             + [(reason, image & fails) for reason, fails in image_rules]
             + [("reference:patient_id", ~F.col("_has_patient"))])
    return C.with_status(flagged, rules).drop("_has_patient")


def typed_load_address_changes(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_dir(spark, "typed_load_address_changes")
    df = conform_address_changes(read_table(spark, folder, "address_changes"), read_table(spark, folder, "patients"))
    done = _write_split(spark, df, run, "address_changes", "seq", extra=("copies",))
    return done.select("seq", "copies", "status", "reason")


def conform_consultation_changes(feed: DataFrame, cons: DataFrame, patients: DataFrame,
                                 doctors: DataFrame) -> DataFrame:
    once = C.collapse_copies(feed, "seq")
    flagged = C.flag_reference(once, "id", cons, "id", "_has_cons")
    flagged = C.flag_reference(flagged, "patient_id", patients, "id", "_has_patient")
    flagged = C.flag_reference(flagged, "doctor_id", doctors, "id", "_has_doctor")
    op, cid = F.col("op"), F.col("id")
    rules = ([C.domain_rule("op", ("I", "U")),
              ("key:id", ((op == "I") & cid.isNotNull()) | ((op == "U") & cid.isNull())),
              ("reference:id", (op == "U") & ~F.col("_has_cons")),
              ("reference:patient_id", ~F.col("_has_patient")),
              ("reference:doctor_id", F.col("doctor_id").isNotNull() & ~F.col("_has_doctor"))]
             + C.null_rules(["consultation_date", "consultation_type", "fee_amount", "fee_currency", "is_paid"]))
    return C.with_status(flagged, rules).drop("_has_cons", "_has_patient", "_has_doctor")


def typed_load_consultation_changes(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_dir(spark, "typed_load_consultation_changes")
    cons = read_table(spark, folder, "consultations")
    path = f"{run}/doctors"
    M.build_doctors(cons, M.default_as_of(cons)).select(*M.DOCTOR_COLUMNS).write.parquet(path)
    df = conform_consultation_changes(read_table(spark, folder, "consultation_changes"), cons,
                                      read_table(spark, folder, "patients"), spark.read.parquet(path))
    done = _write_split(spark, df, run, "consultation_changes", "seq", extra=("copies",))
    return done.select("seq", "copies", "status", "reason")


INITIAL_TABLES = (("patients", None), ("consultations", conform_consultations), ("prescriptions", conform_prescriptions))


def _load_parents_first(spark: SparkSession, folder: str, finish) -> dict[str, DataFrame]:
    done = {}
    parent = None
    for table, conform in INITIAL_TABLES:
        rows = read_table(spark, folder, table)
        done[table] = finish(conform(rows, parent) if conform else conform_patients(rows.dropDuplicates(["id"])), table)
        parent = done[table].where(F.col("status") == "ok")
    return done


def load_initial_tables(spark: SparkSession, folder: str, run: str) -> dict[str, DataFrame]:
    """Write the three initial tables and their quarantine to ``run``; all their rows with ``status`` and ``reason``."""
    return _load_parents_first(spark, folder, lambda rows, table: _write_split(spark, rows, run, table, "id", extra=("copies",)))


def initial_load(spark: SparkSession, folder: str, quarantine: bool = True) -> DataFrame:
    """Load the three initial tables so that every declared rule holds at once; rows per table and outcome.

    A reference counts only if the row it names was accepted itself, so the tables are loaded parents
    first.  Without ``quarantine`` any reject fails the run before a table is written."""
    if not quarantine:
        for table, rows in _load_parents_first(spark, folder, lambda rows, table: rows).items():
            if not rows.where(F.col("status") == "rejected").isEmpty():
                raise M.RejectsFound(f"the load of {table} found rejects and quarantine is off")
    loaded = load_initial_tables(spark, folder, new_run_dir(spark, "initial_load"))
    return reduce(DataFrame.unionByName, (
        rows.groupBy(F.coalesce("reason", F.lit("ok")).alias("outcome")).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(table).alias("table_name"), "outcome", "row_count") for table, rows in loaded.items()))
