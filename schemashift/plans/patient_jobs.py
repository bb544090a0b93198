"""Jobs of the patient evolutions: addresses become a child table, gender is
widened to four codes, and the national number gains an encrypted copy.

Keys for encryption and for the lookup token are supplied by the caller; when
none is given a random one is drawn for the application, so no key is ever fixed in
code or stored with the data.
"""

from __future__ import annotations

import os
from functools import lru_cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schemashift.functions.crypto import derive_key
from schemashift.operators.protect import shared_token_pairs
from schemashift.plans import medical as M
from schemashift.session import new_run_dir
from schemashift.sources.tables import read_table

KEY_CONF = "spark.schemashift.ssn.keyFile"
INDEX_KEY_CONF = "spark.schemashift.ssn.indexKeyFile"


def session_key(spark: SparkSession, conf: str = KEY_CONF) -> bytes:
    """A key from the file that a session setting names, else a random one for this application.

    The setting holds a path: Spark writes settings to its event log."""
    path = spark.conf.get(conf, None)
    return derive_key(Path(path).read_text().strip()) if path else _random_key(spark.sparkContext.applicationId, conf)


@lru_cache(maxsize=None)
def _random_key(application: str, conf: str) -> bytes:
    return os.urandom(32)


def extract_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """The addresses child table, one primary HOME row per complete inline
    address; partial addresses are quarantined with a reason."""
    run = new_run_dir(spark, "extract_addresses")
    addresses, rejects = M.extract_addresses(read_table(spark, folder, "patients"))
    addresses.write.parquet(f"{run}/addresses")
    rejects.write.parquet(f"{run}/quarantine/addresses")
    return spark.read.parquet(f"{run}/addresses")


def addresses_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Extracted addresses per address type."""
    addresses = extract_addresses(spark, folder)
    return (addresses.groupBy("address_type").agg(F.count(F.lit(1)).alias("address_count"))
            .orderBy("address_type"))


def patient_address_sample(spark: SparkSession, folder: str) -> DataFrame:
    """The first ten (patient, address) rows by patient id then address id."""
    addresses = extract_addresses(spark, folder)
    patients = read_table(spark, folder, "patients").select("id", "first_name", "last_name")
    a = addresses.select(F.col("patient_id"), F.col("id").alias("_aid"), "address_type", "line1", "city")
    j = patients.join(a, patients["id"] == a["patient_id"])
    return (j.orderBy("id", "_aid").limit(10)
            .select("id", "first_name", "last_name", "address_type", "line1", "city"))


def widen_gender(spark: SparkSession, folder: str) -> DataFrame:
    """gender_new backfilled from gender (M and F kept, all else U), with the
    four-code lookup table written beside it."""
    run = new_run_dir(spark, "widen_gender")
    M.gender_ref(spark).coalesce(1).write.parquet(f"{run}/gender_ref")
    M.widen_gender(read_table(spark, folder, "patients")).write.parquet(f"{run}/patients")
    return spark.read.parquet(f"{run}/patients").select("id", "gender", "gender_new")


def gender_distribution(spark: SparkSession, folder: str) -> DataFrame:
    widened = M.widen_gender(read_table(spark, folder, "patients"))
    return (widened.groupBy("gender_new").agg(F.count(F.lit(1)).alias("patient_count"))
            .orderBy("gender_new"))


def gender_sample(spark: SparkSession, folder: str) -> DataFrame:
    widened = M.widen_gender(read_table(spark, folder, "patients"))
    return widened.orderBy("id").limit(10).select("id", "first_name", "last_name", "gender", "gender_new")


def _encrypted_patients(spark: SparkSession, folder: str, key: bytes, run: str) -> DataFrame:
    """Patients with ssn_encrypted, written once so the random ciphertext is fixed."""
    M.encrypt_ssn(read_table(spark, folder, "patients"), key).write.parquet(f"{run}/patients")
    return spark.read.parquet(f"{run}/patients")


def encrypt_ssn(spark: SparkSession, folder: str) -> DataFrame:
    """Patients with an AES-GCM copy of the national number; plaintext kept."""
    run = new_run_dir(spark, "encrypt_ssn")
    enc = _encrypted_patients(spark, folder, session_key(spark), run)
    return enc.select("id", "ssn", "ssn_encrypted")


def decrypt_ssn(spark: SparkSession, folder: str) -> DataFrame:
    """Round trip with the right key, and NULL (no error) with a wrong one."""
    run = new_run_dir(spark, "decrypt_ssn")
    key = session_key(spark)
    wrong = os.urandom(32)
    while wrong == key:
        wrong = os.urandom(32)
    enc = _encrypted_patients(spark, folder, key, run)
    out = M.decrypt_ssn(M.decrypt_ssn(enc, key, "ssn_plain"), wrong, "ssn_wrong_key")
    return out.select("id", "ssn_plain", "ssn_wrong_key")


def encrypted_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of patients sharing a national number, found by comparing keyed
    tokens stored beside the ciphertext (plaintext is not read at lookup)."""
    run = new_run_dir(spark, "encrypted_lookup")
    key, index_key = session_key(spark), session_key(spark, INDEX_KEY_CONF)
    protected = M.ssn_tokens(M.encrypt_ssn(read_table(spark, folder, "patients"), key), index_key)
    protected.select("id", "ssn_encrypted", "ssn_token").write.parquet(f"{run}/patients_protected")
    stored = spark.read.parquet(f"{run}/patients_protected")
    return shared_token_pairs(stored, "id", "ssn_token")


def rotate_key(patients: DataFrame, old: bytes, new: bytes, run: str) -> DataFrame:
    """Patients written with national numbers encrypted under ``new``; what was done to each, and which key reads it now."""
    M.rotate_ssn_key(patients, old, new).write.parquet(f"{run}/patients_rotated")
    stored = patients.sparkSession.read.parquet(f"{run}/patients_rotated")
    read = M.decrypt_ssn(M.decrypt_ssn(stored, new, "_by_new"), old, "_by_old")
    return read.select("id", "action", F.coalesce(F.col("_by_new") == F.col("ssn"), F.lit(False)).alias("new_key_ok"),
                       F.coalesce(F.col("_by_old") == F.col("ssn"), F.lit(False)).alias("old_key_ok"))


def check_encryption(spark: SparkSession, folder: str) -> DataFrame:
    """Audit: unencrypted rows, ciphertext equal to plaintext, failed round trips."""
    run = new_run_dir(spark, "check_encryption")
    key = session_key(spark)
    return M.encryption_audit(_encrypted_patients(spark, folder, key, run), key)


def ssn_status(spark: SparkSession, folder: str) -> DataFrame:
    """Ten patients with presence labels; no national number or ciphertext shown.

    ``cipher_text_length`` is the length of the ciphertext's hex text with a
    two-character prefix: 2 + 2 per byte."""
    run = new_run_dir(spark, "ssn_status")
    enc = _encrypted_patients(spark, folder, session_key(spark), run)
    ct = F.col("ssn_encrypted")
    return enc.orderBy("id").limit(10).select(
        "id", "first_name",
        F.when(F.col("ssn").isNotNull(), "present").otherwise("missing").alias("ssn_state"),
        F.when(ct.isNotNull(), "encrypted").otherwise("not encrypted").alias("cipher_state"),
        (F.lit(2) + F.lit(2) * F.octet_length(ct)).cast("int").alias("cipher_text_length"))


def encryption_coverage(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_dir(spark, "encryption_coverage")
    enc = _encrypted_patients(spark, folder, session_key(spark), run)
    return enc.agg(F.count(F.lit(1)).alias("total_patients"),
                   F.count_if(F.col("ssn").isNotNull()).alias("with_ssn"),
                   F.count_if(F.col("ssn_encrypted").isNotNull()).alias("with_ciphertext"))


def restore_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Undoing the contract: the wide code back under gender_new, and gender
    narrowed to M/F (NB and U become NULL)."""
    v3 = M.contract_patients(M.widen_gender(read_table(spark, folder, "patients"))
                             .withColumn("ssn_encrypted", F.lit(None).cast("binary"))
                             .select(*M.PATIENT_V2_COLUMNS))
    return M.restore_gender(v3).select("id", "gender", "gender_new")


def restore_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Undoing the contract: inline address from the primary address with the
    highest id (NULLs when none); updated_at untouched."""
    run = new_run_dir(spark, "restore_addresses")
    patients = read_table(spark, folder, "patients")
    addresses, _ = M.extract_addresses(patients)
    addresses.write.parquet(f"{run}/addresses")
    v3 = M.contract_patients(M.widen_gender(patients).withColumn("ssn_encrypted", F.lit(None).cast("binary"))
                             .select(*M.PATIENT_V2_COLUMNS))
    out = M.restore_addresses(v3, spark.read.parquet(f"{run}/addresses"))
    return out.select("id", "address_line1", "address_line2", "city", "postal_code", "updated_at")


def contract_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Patients in the contracted 11-column shape; fails on a NULL gender."""
    run = new_run_dir(spark, "contract_patients")
    v2 = M.encrypt_ssn(M.widen_gender(read_table(spark, folder, "patients")), session_key(spark))
    v2.select(*M.PATIENT_V2_COLUMNS).write.parquet(f"{run}/v2/patients")
    v3 = M.contract_patients(spark.read.parquet(f"{run}/v2/patients"))
    M.require_not_null(v3, "gender", "contract patients")
    v3.write.parquet(f"{run}/v3/patients")
    return spark.read.parquet(f"{run}/v3/patients")
