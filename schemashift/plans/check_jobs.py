"""Set-based constraint checks over the initial tables and change feeds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from schemashift.operators import quality
from schemashift.plans import medical as M
from schemashift.session import new_run_dir
from schemashift.sources.specs import ADDRESS_TYPES, CONSULTATIONS, GENDER_CODES_V1, PATIENTS, PRESCRIPTIONS
from schemashift.sources.tables import read_table


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """NULL counts of every required column of the three initial tables."""
    parts = [quality.null_counts(read_table(spark, folder, s.name), s.name, s.required)
             for s in (PATIENTS, CONSULTATIONS, PRESCRIPTIONS)]
    return _union(parts)


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Values of declared keys that occur on more than one row."""
    keys = [("patients", "id"), ("patients", "ssn"), ("consultations", "id"), ("prescriptions", "id")]
    return _union([quality.duplicate_values(read_table(spark, folder, t), t, c) for t, c in keys])


def check_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Values outside the declared enumerations (exact match, NULL allowed)."""
    return quality.out_of_domain(read_table(spark, folder, "patients"), "patients", "gender", GENDER_CODES_V1) \
        .unionByName(quality.out_of_domain(read_table(spark, folder, "address_changes"), "address_changes",
                                           "address_type", ADDRESS_TYPES))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Orphan rows and keys for every foreign key of the tables and feeds."""
    run = new_run_dir(spark, "check_foreign_keys")
    t = {n: read_table(spark, folder, n) for n in ("patients", "consultations", "prescriptions",
                                                    "address_changes", "consultation_changes")}
    cons = t["consultations"]
    M.build_doctors(cons, M.default_as_of(cons)).select(*M.DOCTOR_COLUMNS).write.parquet(f"{run}/doctors")
    doctors = spark.read.parquet(f"{run}/doctors")
    fks = [("consultations", "patient_id", t["patients"], "id"),
           ("prescriptions", "consultation_id", cons, "id"),
           ("address_changes", "patient_id", t["patients"], "id"),
           ("consultation_changes", "patient_id", t["patients"], "id"),
           ("consultation_changes", "id", cons, "id"),
           ("consultation_changes", "doctor_id", doctors, "id")]
    return _union([quality.orphans(t[child], col, parent, pcol, f"{child}.{col}")
                   for child, col, parent, pcol in fks])


def check_primary_address(spark: SparkSession, folder: str) -> DataFrame:
    """Patients with addresses, after the feed: how many are primary."""
    run = new_run_dir(spark, "check_primary_address")
    state = _address_state(spark, folder, run)
    return quality.one_flagged_per_parent(state, "patient_id", "is_primary")


def _address_state(spark: SparkSession, folder: str, run: str) -> DataFrame:
    """Extracted addresses with the address feed merged in, written and read back."""
    addresses, _ = M.extract_addresses(read_table(spark, folder, "patients"))
    addresses.write.parquet(f"{run}/addresses_extracted")
    merged = M.merge_addresses(spark.read.parquet(f"{run}/addresses_extracted"),
                               read_table(spark, folder, "address_changes"))
    merged.write.parquet(f"{run}/addresses")
    return spark.read.parquet(f"{run}/addresses")
