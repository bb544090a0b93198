"""Recipe: the expand/contract migration of the medical-records schema.

Names of tables, columns and rules of this schema live here; the operators in
``schemashift.operators`` know nothing about them.  Each phase writes a new
version folder and returns a :class:`Version`; unchanged tables are referenced,
not copied, and readers switch folders once validation passes.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from schemashift.functions.text import char_len, null_safe_differs
from schemashift.operators import changes, entities, reshape, statistics
from schemashift.operators.protect import blind_index, decrypt_column, encrypt_column, rotate_column
from schemashift.session import new_run_dir
from schemashift.sources import layout
from schemashift.sources.specs import (ADDRESS_TYPES, CONSULTATIONS, GENDER_CODES_V1, GENDER_REF_ROWS,
                                       PATIENTS, PRESCRIPTIONS)
from schemashift.sources.conform import first_failure
from schemashift.sources.tables import read_inputs

# Doctor dimension rules, applied to the normalised spelling.
# First names: (first name, words that must all occur), first hit wins.
FIRST_NAME_RULES = (("Jean", ("MARTIN", "JEAN")), ("Claire", ("DUBOIS", "CLAIRE")), ("Anne", ("PETIT", "ANNE")))
# Surnames: (surname, word that must occur), first hit wins; otherwise the whole normalised text.
SURNAME_RULES = (("Martin", "MARTIN"), ("Dubois", "DUBOIS"), ("Petit", "PETIT"))
# Words that are titles, not names, when resolving practitioners.
TITLE_WORDS = ("DR", "DOCTEUR", "PR")
GENDER_CODES_V2 = ("M", "F", "NB", "U")
UNKNOWN_GENDER = "U"

# Inline patient address column -> addresses column.
ADDRESS_FIELDS = {"address_line1": "line1", "address_line2": "line2", "city": "city", "postal_code": "postal_code"}
ADDRESS_COLUMNS = ["id", "patient_id", "address_type", "line1", "line2", "city", "postal_code", "country",
                   "is_primary", "created_at"]
DOCTOR_COLUMNS = ["id", "rpps_number", "first_name", "last_name", "specialty", "email", "created_at"]
PATIENT_V2_COLUMNS = PATIENTS.names + ["gender_new", "ssn_encrypted"]
CONSULTATION_V2_COLUMNS = CONSULTATIONS.names + ["doctor_id"]
COPY_COLUMNS = ["id", "patient_id", "doctor_id", "doctor_name", "consultation_date", "symptoms", "diagnosis",
                "notes", "consultation_type", "fee_amount", "fee_currency", "is_paid", "created_at"]
PATIENT_V3_COLUMNS = ["id", "first_name", "last_name", "birth_date", "ssn", "phone", "email", "created_at",
                      "updated_at", "gender", "ssn_encrypted"]
CONSULTATION_V3_COLUMNS = [c for c in CONSULTATION_V2_COLUMNS if c != "doctor_name"]
# Columns the contracted schema declares NOT NULL.
PATIENT_V3_REQUIRED = ("id", "first_name", "last_name", "birth_date", "ssn", "created_at", "updated_at", "gender")
CONSULTATION_V3_REQUIRED = ("id", "patient_id", "consultation_date", "consultation_type", "fee_amount",
                            "fee_currency", "is_paid", "created_at")
COPY = "consultations_partitioned"
EXPANDED_TABLES = ("patients", "consultations", "prescriptions", "addresses", "doctors", "gender_ref", COPY)


def copy_schema() -> T.StructType:
    by_name = {f.name: f for f in CONSULTATIONS.struct().fields}
    by_name["doctor_id"] = T.StructField("doctor_id", T.LongType(), True)
    return T.StructType([by_name[c] for c in COPY_COLUMNS])


class RejectsFound(RuntimeError):
    """A phase found rejects and was not allowed to quarantine them."""


class CheckFailed(RuntimeError):
    """An error-level check failed; the result table was written first."""


@dataclass
class Version:
    """A schema version: a folder of tables plus references to unchanged ones, and the views its readers use."""
    name: str
    folder: str
    paths: dict[str, str] = field(default_factory=dict)
    layouts: dict[str, T.StructType] = field(default_factory=dict)
    views: tuple[str, ...] = ()

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        if table in self.layouts:
            return layout.read_layout(spark, self.paths[table], self.layouts[table])
        return spark.read.parquet(self.paths[table])

    def read_view(self, spark: SparkSession, view: str) -> DataFrame:
        """The rows of a view that this version has."""
        if view not in self.views:
            raise KeyError(f"version {self.name} has no view {view}")
        return VIEWS[view](self, spark)

    def objects(self, spark: SparkSession) -> dict[str, DataFrame]:
        """Tables and views by name."""
        return {t: self.read(spark, t) for t in self.paths} | {v: self.read_view(spark, v) for v in self.views}

    def write(self, df: DataFrame, table: str) -> DataFrame:
        path = f"{self.folder}/{table}"
        df.write.mode("errorifexists").parquet(path)
        self.paths[table] = path
        return df.sparkSession.read.parquet(path)

    def refer(self, other: "Version", *tables: str) -> None:
        for t in tables:
            self.paths[t] = other.paths[t]
            if t in other.layouts:
                self.layouts[t] = other.layouts[t]

    def write_manifest(self, spark: SparkSession) -> None:
        rows = [(t, "table", p) for t, p in sorted(self.paths.items())] + [(v, "view", None) for v in self.views]
        spark.createDataFrame(rows, "object string, kind string, path string").coalesce(1) \
            .write.mode("errorifexists").json(f"{self.folder}/_manifest")

    def row_counts(self, spark: SparkSession) -> DataFrame:
        parts = [self.read(spark, t).agg(F.count(F.lit(1)).alias("row_count"))
                 .select(F.lit(t).alias("table_name"), F.col("row_count").cast("bigint")) for t in self.paths]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


# ----------------------------------------------------------------------------------------------
# Building blocks
# ----------------------------------------------------------------------------------------------

def distinct_consultations(cons: DataFrame) -> DataFrame:
    """Exported copies share an id and are identical, so one row per id."""
    return cons.dropDuplicates(["id"])


def default_as_of(cons: DataFrame) -> dt.datetime:
    """A repeatable migration time: the latest ``created_at`` in the data."""
    v = cons.agg(F.max("created_at")).first()[0]
    return v or dt.datetime(2000, 1, 1)


def build_doctors(cons: DataFrame, as_of) -> DataFrame:
    """Doctor dimension, one row per distinct spelling (ids are checkpointed)."""
    pairs = entities.spellings(cons, "doctor_name")
    return entities.build_dimension(pairs, FIRST_NAME_RULES, SURNAME_RULES, as_of)


def link_doctors(cons: DataFrame, doctors: DataFrame) -> DataFrame:
    """Consultations with ``doctor_id`` set from the surname found in the name."""
    return entities.link_by_substring(cons, "doctor_name", doctors, "id", "last_name", "doctor_id")


def doctor_crosswalk(cons: DataFrame, doctors: DataFrame) -> DataFrame:
    """Normalised spelling -> doctor id, for linking rows that arrive later."""
    return entities.label_crosswalk(cons, "doctor_name", doctors, "id", "last_name")


def resolve_doctors(cons: DataFrame) -> DataFrame:
    return entities.resolve_entities(cons, "doctor_name", TITLE_WORDS)


def extract_addresses(patients: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One primary HOME address per patient with a complete inline address.

    Candidates have line 1 or city; a candidate missing line 1, city or postcode,
    or with one too long, is a reject.  Patients with only line 2 or only a
    postcode are not candidates.  Returns (addresses, rejects with reason)."""
    return _extract(patients, _address_rules())


def address_rejects(patients: DataFrame) -> DataFrame:
    """Candidates that fail an address rule, without numbering the accepted ones."""
    cand = patients.where(F.col("address_line1").isNotNull() | F.col("city").isNotNull())
    return cand.withColumn("reason", first_failure(_address_rules())).where(F.col("reason").isNotNull())


def _extract(patients: DataFrame, rules) -> tuple[DataFrame, DataFrame]:
    child, rejects = reshape.extract_child(
        patients.withColumn("_created", F.col("created_at")), "id", "patient_id",
        {"line1": "address_line1", "line2": "address_line2", "city": "city", "postal_code": "postal_code",
         "created_at": "_created"},
        {"address_type": "HOME", "country": "France", "is_primary": True},
        F.col("address_line1").isNotNull() | F.col("city").isNotNull(), rules, ADDRESS_COLUMNS, "id")
    return child, rejects.drop("_created")


def widen_gender(patients: DataFrame) -> DataFrame:
    return reshape.remap_codes(patients, "gender", "gender_new", GENDER_CODES_V1, UNKNOWN_GENDER)


def gender_ref(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(list(GENDER_REF_ROWS), "code string, label string, description string")


def encrypt_ssn(patients: DataFrame, key: bytes) -> DataFrame:
    return encrypt_column(patients, "ssn", "ssn_encrypted", key)


def decrypt_ssn(patients: DataFrame, key: bytes, out: str = "ssn_plain") -> DataFrame:
    return decrypt_column(patients, "ssn_encrypted", out, key)


def rotate_ssn_key(patients: DataFrame, old: bytes, new: bytes) -> DataFrame:
    return rotate_column(patients, "ssn_encrypted", old, new)


def ssn_tokens(patients: DataFrame, index_key: bytes) -> DataFrame:
    return blind_index(patients, "ssn", "ssn_token", index_key)


def doctor_label(titled: bool):
    name = F.concat(F.col("first_name"), F.lit(" "), F.col("last_name"))
    return F.concat(F.lit("Dr "), name) if titled else name


def sync_doctor_names(feed: DataFrame, doctors: DataFrame) -> DataFrame:
    """Feed rows (copies once) with the name rewritten from the doctor key."""
    once = feed.dropDuplicates(["seq"])
    return changes.enrich_from_dimension(once, doctors, "doctor_id", "id", doctor_label(True), "doctor_name")


def acting_address_change() -> "F.Column":
    return F.col("op").isin("I", "U") & F.col("is_primary")


def sync_address(patients: DataFrame, feed: DataFrame) -> DataFrame:
    """Old inline address columns from the latest acting primary-address change."""
    return changes.apply_child_changes(
        patients, feed, "id", "patient_id", acting_address_change(), ADDRESS_FIELDS,
        stamp=("updated_at", "changed_at"))


ADDRESS_IMAGE = {"patient_id": "patient_id", "address_type": "address_type", "line1": "line1", "line2": "line2",
                 "city": "city", "postal_code": "postal_code", "country": "country", "is_primary": "is_primary"}


def merge_addresses(addresses: DataFrame, feed: DataFrame) -> DataFrame:
    """Address state after the feed: latest change per address_id wins."""
    base = addresses.withColumnRenamed("id", "address_id")
    return changes.merge_upsert(base, feed, "address_id", ADDRESS_IMAGE)


def primary_of(state: DataFrame) -> DataFrame:
    """Per patient, the primary address with the highest address id."""
    return reshape.latest_flagged_child(state, "patient_id", "is_primary", "address_id",
                                        ["line1", "line2", "city", "postal_code"])


def address_drift(patients: DataFrame, state: DataFrame) -> DataFrame:
    """Patients whose inline address disagrees with their primary address."""
    prim = primary_of(state)
    j = patients.join(prim, patients["id"] == prim["_fk"], "left")
    differs = None
    for src, dst in ADDRESS_FIELDS.items():
        d = null_safe_differs(F.col(src), F.col(f"_w_{dst}"))
        differs = d if differs is None else differs | d
    any_inline = None
    for c in ADDRESS_FIELDS:
        any_inline = F.col(c).isNotNull() if any_inline is None else any_inline | F.col(c).isNotNull()
    has_primary = F.col("_fk").isNotNull()
    return j.where((has_primary & differs) | (~has_primary & any_inline))


# ----------------------------------------------------------------------------------------------
# Phases
# ----------------------------------------------------------------------------------------------

@dataclass
class Inputs:
    tables: dict[str, DataFrame]
    folder: str

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]


def load_inputs(spark: SparkSession, folder: str) -> Inputs:
    return Inputs(read_inputs(spark, folder), folder)


def linked_visits(spark: SparkSession, cons: DataFrame, doctors: DataFrame, folder: str) -> DataFrame:
    """Consultations with ``doctor_id``, exported copies included, in the column order of the yearly copy.

    The crosswalk is written first: its size is then known, and if it is small the visits need no shuffle."""
    doctor_crosswalk(cons, doctors).write.mode("errorifexists").parquet(f"{folder}/_crosswalk")
    return entities.apply_crosswalk(cons, "doctor_name", spark.read.parquet(f"{folder}/_crosswalk"), "doctor_id").select(*COPY_COLUMNS)


def _expand_consultations(spark: SparkSession, v2: Version, cons: DataFrame, key: bytes, as_of) -> None:
    """Doctors, the yearly copy, and from its rows the consultations. Whole rows are shuffled once, to write the copy."""
    doctors = v2.write(build_doctors(cons, as_of or default_as_of(cons)).select(*DOCTOR_COLUMNS), "doctors")
    copy_path = f"{v2.folder}/{COPY}"
    layout.write_once(linked_visits(spark, cons, doctors, v2.folder), copy_path, "consultation_date")
    v2.write(layout.read_all(spark, copy_path, copy_schema()).select(*CONSULTATION_V2_COLUMNS), "consultations")
    v2.paths[COPY], v2.layouts[COPY] = copy_path, copy_schema()


def _expand_patients(spark: SparkSession, v2: Version, patients: DataFrame, key: bytes, as_of) -> None:
    v2.write(encrypt_ssn(widen_gender(patients), key).select(*PATIENT_V2_COLUMNS), "patients")
    addresses, rejects = extract_addresses(patients)
    v2.write(addresses, "addresses")
    rejects.write.mode("errorifexists").parquet(f"{v2.folder}/_quarantine/addresses")


def _expand_prescriptions(spark: SparkSession, v2: Version, prescriptions: DataFrame, key: bytes, as_of) -> None:
    v2.write(prescriptions, "prescriptions")


def _expand_codes(spark: SparkSession, v2: Version, rows: None, key: bytes, as_of) -> None:
    v2.write(gender_ref(spark), "gender_ref")


#: The parts of the expansion by the initial table that they are built from; the last one needs none.
EXPANSIONS = {"consultations": _expand_consultations, "patients": _expand_patients, "prescriptions": _expand_prescriptions,
              "gender_ref": _expand_codes}
EXPANDED_VIEWS = ("patients_v1_view", "patients_v2_view", "consultations_v2_view")


def expand(spark: SparkSession, inputs: Inputs, key: bytes, as_of=None, quarantine: bool = True,
           run_dir: str | None = None) -> Version:
    """V1 -> V2: every old column and value kept; new tables and columns added.

    Doctors are linked before the yearly copy, so the copy carries doctor_id.
    Without ``quarantine``, any reject raises before anything is written."""
    run = run_dir or new_run_dir(spark, "expand")
    v2 = Version("v2", f"{run}/v2", views=EXPANDED_VIEWS)
    if not quarantine:
        _, date_rejects = layout.route_ranges(inputs["consultations"].select("id", "consultation_date").distinct(), "consultation_date")
        n = address_rejects(inputs["patients"]).count() + date_rejects.count()
        if n:
            raise RejectsFound(f"expand found {n} rejected rows and quarantine is off")
    for part, build in EXPANSIONS.items():
        build(spark, v2, inputs.tables.get(part), key, as_of)
    v2.write_manifest(spark)
    return v2


def _address_rules():
    p = F.col
    return [("null:line1", p("address_line1").isNull()), ("null:city", p("city").isNull()),
            ("null:postal_code", p("postal_code").isNull()),
            ("length:line1", char_len(p("address_line1")) > 255), ("length:city", char_len(p("city")) > 100),
            ("length:postal_code", char_len(p("postal_code")) > 10)]


def contract_patients(patients_v2: DataFrame) -> DataFrame:
    return patients_v2.drop("gender").withColumnRenamed("gender_new", "gender").drop(
        *ADDRESS_FIELDS).select(*PATIENT_V3_COLUMNS)


def contract_consultations(cons_v2: DataFrame) -> DataFrame:
    return cons_v2.select(*CONSULTATION_V3_COLUMNS)


def require_not_null(df: DataFrame, col: str, what: str) -> None:
    n = df.agg(F.count_if(F.col(col).isNull())).first()[0]
    if n:
        raise CheckFailed(f"{what}: {n} rows have NULL {col}")


def contract(spark: SparkSession, v2: Version, run_dir: str | None = None) -> Version:
    """V2 -> V3: drop the old forms and the views over them, promote the wide gender, add the legacy view.

    The caller gates this on the expand checks (see :func:`gate_contract`)."""
    run = run_dir or new_run_dir(spark, "contract")
    v3 = Version("v3", f"{run}/v3")
    pat3 = contract_patients(v2.read(spark, "patients"))
    require_not_null(pat3, "gender", "contract")
    v3.write(pat3, "patients")
    v3.write(contract_consultations(v2.read(spark, "consultations")), "consultations")
    v3.refer(v2, "prescriptions", "addresses", "doctors", "gender_ref", COPY)
    v3.views = ("consultations_legacy",)
    for t in ("patients", "consultations"):
        statistics.profile(statistics.sketched(v3.read(spark, t))).write.mode("errorifexists").parquet(f"{v3.folder}/_stats/{t}")
    v3.write_manifest(spark)
    return v3


def rollback_expand(spark: SparkSession, v2: Version, run_dir: str | None = None) -> Version:
    """V2 -> V1: drop the added columns and tables (data held only there is lost)."""
    run = run_dir or new_run_dir(spark, "rollback-expand")
    v1 = Version("v1", f"{run}/v1")
    v1.write(v2.read(spark, "patients").select(*PATIENTS.names), "patients")
    v1.write(v2.read(spark, "consultations").select(*CONSULTATIONS.names), "consultations")
    v1.refer(v2, "prescriptions")
    v1.write_manifest(spark)
    return v1


def restore_addresses(patients_v3: DataFrame, addresses: DataFrame) -> DataFrame:
    """Inline address from the primary address with the highest id; NULLs if none."""
    return reshape.backfill_from(patients_v3, addresses, "id", "patient_id", "is_primary", "id",
                                 ADDRESS_FIELDS)


def restore_gender(patients_v3: DataFrame) -> DataFrame:
    wide = patients_v3.withColumnRenamed("gender", "gender_new")
    return reshape.narrow_codes(wide, "gender_new", "gender", GENDER_CODES_V1)


def restore_doctor_name(cons_v3: DataFrame, doctors: DataFrame) -> DataFrame:
    """doctor_name = 'Dr first last' of the linked doctor; NULL when unlinked."""
    labels = doctors.select(F.col("id").alias("_did"), doctor_label(True).alias("doctor_name"))
    return cons_v3.join(labels, cons_v3["doctor_id"] == labels["_did"], "left").drop("_did")


def rollback_contract(spark: SparkSession, v3: Version, run_dir: str | None = None) -> Version:
    """V3 -> V2 shape with its views for old readers.  Original spellings, NB and U codes are not recovered."""
    run = run_dir or new_run_dir(spark, "rollback-contract")
    back = Version("v2r", f"{run}/v2_restored")
    pat = restore_gender(restore_addresses(v3.read(spark, "patients"), v3.read(spark, "addresses")))
    back.write(pat.select(*PATIENT_V2_COLUMNS), "patients")
    cons = restore_doctor_name(v3.read(spark, "consultations"), v3.read(spark, "doctors"))
    back.write(cons.select(*CONSULTATION_V2_COLUMNS), "consultations")
    back.refer(v3, "prescriptions", "addresses", "doctors", "gender_ref", COPY)
    back.views = ("patients_v1_view", "consultations_v2_view")
    back.write_manifest(spark)
    return back


# ----------------------------------------------------------------------------------------------
# Views
# ----------------------------------------------------------------------------------------------

def patients_v1_view(patients_v2: DataFrame, addresses: DataFrame) -> DataFrame:
    flat = reshape.flatten_child(patients_v2.select(*PATIENTS.names), addresses, "id", "patient_id", "is_primary",
                                 ADDRESS_FIELDS)
    return flat.select(*PATIENTS.names)


def consultations_v2_view(cons_v2: DataFrame, doctors: DataFrame) -> DataFrame:
    labels = doctors.select(F.col("id").alias("_did"), doctor_label(False).alias("_label"))
    j = cons_v2.join(labels, cons_v2["doctor_id"] == labels["_did"], "left")
    return j.select(*[F.coalesce("_label", "doctor_name").alias("doctor_name") if c == "doctor_name"
                      else F.col(c) for c in CONSULTATION_V2_COLUMNS])


def patients_v2_view(patients_v2: DataFrame) -> DataFrame:
    return patients_v2.select(*[F.coalesce("gender_new", "gender").alias("gender") if c == "gender"
                                else F.col(c) for c in PATIENTS.names], "ssn_encrypted")


def consultations_legacy(version: Version, spark: SparkSession) -> DataFrame:
    return version.read(spark, COPY).drop("bucket")


#: Views by name: what each reads from a version.
VIEWS = {
    "patients_v1_view": lambda v, spark: patients_v1_view(v.read(spark, "patients"), v.read(spark, "addresses")),
    "patients_v2_view": lambda v, spark: patients_v2_view(v.read(spark, "patients")),
    "consultations_v2_view": lambda v, spark: consultations_v2_view(v.read(spark, "consultations"), v.read(spark, "doctors")),
    "consultations_legacy": consultations_legacy,
}


# ----------------------------------------------------------------------------------------------
# Checks
# ----------------------------------------------------------------------------------------------

ENCRYPTION_FAULTS = ("unencrypted", "equal_to_plaintext", "failed_round_trip")


def _encryption_counts() -> list:
    """Aggregates over patients with the decrypted number in ``_plain``."""
    has_ct = F.col("ssn_encrypted").isNotNull()
    return [F.count_if(F.col("ssn").isNotNull()).alias("with_ssn"),
            F.count_if(F.col("ssn").isNotNull() & ~has_ct).alias("unencrypted"),
            F.count_if(has_ct & (F.col("ssn_encrypted") == F.encode(F.col("ssn"), "UTF-8"))).alias("equal_to_plaintext"),
            F.count_if(has_ct & null_safe_differs(F.col("_plain"), F.col("ssn"))).alias("failed_round_trip")]


def encryption_audit(patients: DataFrame, key: bytes) -> DataFrame:
    counts = decrypt_ssn(patients, key, "_plain").agg(F.count(F.lit(1)).alias("total"), *_encryption_counts())
    return counts.withColumn("passed", sum(F.col(c) for c in ENCRYPTION_FAULTS) == 0)


def drifting_rows(spark: SparkSession, v2: Version, address_feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Patients whose addresses drift, and consultations whose doctor name has no key."""
    state = merge_addresses(v2.read(spark, "addresses"), address_feed)
    patients = address_drift(sync_address(v2.read(spark, "patients"), address_feed), state)
    return patients, v2.read(spark, "consultations").where(F.col("doctor_name").isNotNull() & F.col("doctor_id").isNull())


def drift(spark: SparkSession, v2: Version, address_feed: DataFrame) -> DataFrame:
    """(evolution, drift_rows, passed): rows whose old and new forms disagree."""
    patients = v2.read(spark, "patients")
    addresses, names = drifting_rows(spark, v2, address_feed)
    a = addresses.agg(F.count(F.lit(1)).alias("n")).select(F.lit("A").alias("evolution"), "n")
    b = names.agg(F.count(F.lit(1)).alias("n")).select(F.lit("B").alias("evolution"), "n")
    cd = patients.agg(
        F.count_if(F.col("gender_new").isNull() | (F.col("gender").isin(*GENDER_CODES_V1)
                                                  & (F.col("gender_new") != F.col("gender")))).alias("c"),
        F.count_if(F.col("ssn").isNotNull() & F.col("ssn_encrypted").isNull()).alias("d"))
    c = cd.select(F.lit("C").alias("evolution"), F.col("c").alias("n"))
    d = cd.select(F.lit("D").alias("evolution"), F.col("d").alias("n"))
    out = a.unionByName(b).unionByName(c).unionByName(d)
    return out.select("evolution", F.col("n").cast("bigint").alias("drift_rows"), (F.col("n") == 0).alias("passed"))


# Severity of drift per evolution when it gates the contract phase.  Address drift
# from quarantined partial addresses and unlinkable blank names are reported, not
# blocking; a missing gender code or ciphertext blocks.
DRIFT_SEVERITY = {"A": "warning", "B": "warning", "C": "error", "D": "error"}


def _check(suite, name, severity, observed, passed):
    return F.struct(F.lit(suite).alias("suite"), F.lit(name).alias("check_name"), F.lit(severity).alias("severity"),
                    observed.cast("bigint").alias("observed"), passed.alias("passed"))


def expand_suite(spark: SparkSession, v2: Version, key: bytes, address_feed: DataFrame, doctors_lo: int = 3,
                 doctors_hi: int | None = None) -> DataFrame:
    """Suites A-E over an expanded version, from one aggregate per table and view.

    The doctor dimension has one row per spelling, so ``doctors_hi`` is by default the number of
    spellings.  Address types are a warning, as the feed may bring types that are not declared."""
    col, rows = F.col, F.count(F.lit(1))
    bad_type = F.count_if(~col("address_type").isin(*ADDRESS_TYPES))
    per_patient = v2.read(spark, "addresses").groupBy("patient_id").agg(
        rows.alias("n"), F.count_if("is_primary").alias("primaries"), bad_type.alias("bad"))
    wide = col("gender_new")
    aggregates = [
        per_patient.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("addresses"), F.count_if(col("primaries") != 1).alias("bad_primary"),
                        F.coalesce(F.sum("bad"), F.lit(0)).alias("bad_types")),
        address_feed.agg(bad_type.alias("bad_feed_types")),
        v2.read_view(spark, "patients_v1_view").agg(rows.alias("v1_rows")),
        v2.read(spark, "doctors").agg(rows.alias("doctors"), F.count_if(col("last_name").isNull()).alias("null_last"),
                                      (rows - F.count_distinct("rpps_number")).alias("rpps_dups")),
        v2.read(spark, "consultations").agg(rows.alias("cons_rows"), F.count("doctor_id").alias("linked"),
                                            F.count_distinct("doctor_name").alias("spellings")),
        v2.read(spark, "gender_ref").agg(rows.alias("codes")),
        decrypt_ssn(v2.read(spark, "patients"), key, "_plain").agg(
            F.count_if(wide.isNull()).alias("gender_null"), F.count_if(~wide.isin(*GENDER_CODES_V2)).alias("gender_bad"),
            F.count("ssn_encrypted").alias("encrypted"), *_encryption_counts()),
        v2.read(spark, COPY).agg(rows.alias("copy_rows"), F.count_distinct(F.year("consultation_date")).alias("copy_years"),
                                 (rows - F.count_distinct("id", "consultation_date")).alias("copy_dup_keys")),
        layout.read_rejected(spark, v2.paths[COPY], copy_schema()).agg(F.count_distinct("id").alias("copy_rejects")),
    ]
    one = reduce(DataFrame.crossJoin, aggregates)  # of one row each

    def some(suite, name, counted):
        return _check(suite, name, "error", col(counted), col(counted) > 0)

    def none(suite, name, faults, severity="error"):
        return _check(suite, name, severity, faults, faults == 0)

    most = col("spellings") if doctors_hi is None else F.lit(doctors_hi)
    checks = [
        some("A", "addresses_nonempty", "addresses"),
        some("A", "v1_view_nonempty", "v1_rows"),
        none("A", "primary_integrity", col("bad_primary")),
        none("A", "address_type_domain", col("bad_types") + col("bad_feed_types"), "warning"),
        _check("B", "doctors_in_range", "error", col("doctors"), col("doctors").between(F.lit(doctors_lo), most)),
        some("B", "linked_some", "linked"),
        none("B", "doctor_name_not_null", col("null_last")),
        none("B", "rpps_unique", col("rpps_dups")),
        _check("C", "gender_codes", "error", col("codes"), col("codes") == len(GENDER_CODES_V2)),
        none("C", "gender_new_not_null", col("gender_null")),
        none("C", "gender_new_domain", col("gender_bad")),
        some("D", "encrypted_some", "encrypted"),
        some("D", "plaintext_kept", "with_ssn"),
        none("D", "encryption_audit", sum(col(c) for c in ENCRYPTION_FAULTS)),
        some("E", "copy_nonempty", "copy_rows"),
        _check("E", "copy_equal", "error", col("copy_rows"), col("copy_rows") + col("copy_rejects") == col("cons_rows")),
        some("E", "copy_years", "copy_years"),
        none("E", "copy_key_unique", col("copy_dup_keys")),
    ]
    return one.select(F.explode(F.array(*checks)).alias("_r")).select("_r.*")


def contract_suite(spark: SparkSession, v3: Version) -> DataFrame:
    patients = v3.read(spark, "patients")
    cons = v3.read(spark, "consultations")
    doctors = v3.read(spark, "doctors")
    addresses = v3.read(spark, "addresses")
    pc, cc = set(patients.columns), set(cons.columns)
    old_gone = int(not (set(ADDRESS_FIELDS) & pc))
    gnew_gone = int("gender_new" not in pc)
    g_present = int("gender" in pc)
    dn_gone = int("doctor_name" not in cc)
    legacy = int("consultations_legacy" in v3.views)
    p = patients.agg(F.count_if(F.col("gender").isNull()).alias("gender_null"), F.count(F.lit(1)).alias("np"))
    c = cons.agg(F.count_if(F.col("doctor_id").isNotNull()).alias("linked"), F.count(F.lit(1)).alias("nc"))
    d = doctors.agg(F.count(F.lit(1)).alias("nd"))
    a = addresses.agg(F.count_if(F.col("is_primary")).alias("primaries"))
    one = p.crossJoin(c).crossJoin(d).crossJoin(a)
    col = F.col
    empty = (F.when(col("np") == 0, 1).otherwise(0) + F.when(col("nc") == 0, 1).otherwise(0)
             + F.when(col("nd") == 0, 1).otherwise(0))

    def chk(name, sev, obs, ok):
        return F.struct(F.lit(name).alias("check_name"), F.lit(sev).alias("severity"),
                        obs.cast("bigint").alias("observed"), ok.alias("passed"))
    checks = [
        chk("old_address_columns_gone", "error", F.lit(old_gone), F.lit(bool(old_gone))),
        chk("gender_new_gone", "error", F.lit(gnew_gone), F.lit(bool(gnew_gone))),
        chk("gender_present", "error", F.lit(g_present), F.lit(bool(g_present))),
        chk("doctor_name_gone", "error", F.lit(dn_gone), F.lit(bool(dn_gone))),
        chk("gender_not_null", "error", col("gender_null"), col("gender_null") == 0),
        chk("linked_some", "error", col("linked"), col("linked") > 0),
        chk("tables_nonempty", "error", empty, empty == 0),
        chk("primary_some", "warning", col("primaries"), col("primaries") > 0),
        chk("legacy_view", "warning", F.lit(legacy), F.lit(bool(legacy))),
    ]
    return one.select(F.explode(F.array(*checks)).alias("_r")).select("_r.*")


def enforce(results: DataFrame, what: str) -> None:
    """Raise :class:`CheckFailed` when an error-level check failed."""
    failed = [r["check_name"] for r in results.where((F.col("severity") == "error") & ~F.col("passed"))
              .select("check_name").collect()]
    if failed:
        raise CheckFailed(f"{what}: error-level checks failed: {', '.join(failed)}")


def gate_contract(spark: SparkSession, v2: Version, key: bytes, address_feed: DataFrame, out_dir: str) -> None:
    """Write the expand suite and drift results, and stop on an error-level failure.

    If the phase may go on, the old values of drifting rows are archived, as their columns go."""
    suite = expand_suite(spark, v2, key, address_feed)
    suite.write.mode("errorifexists").parquet(f"{out_dir}/expand_checks")
    suite = spark.read.parquet(f"{out_dir}/expand_checks")
    enforce(suite, "expand validation")
    sev = F.create_map(*[x for k, v in DRIFT_SEVERITY.items() for x in (F.lit(k), F.lit(v))])
    dr = drift(spark, v2, address_feed).select(F.col("evolution").alias("check_name"),
                                                  sev[F.col("evolution")].alias("severity"), "drift_rows", "passed")
    dr.write.mode("errorifexists").parquet(f"{out_dir}/drift_checks")
    enforce(spark.read.parquet(f"{out_dir}/drift_checks"), "sync drift")
    addresses, names = drifting_rows(spark, v2, address_feed)
    old = v2.read(spark, "patients").select("id", *ADDRESS_FIELDS)
    old.join(addresses.select("id"), "id", "left_semi").write.mode("errorifexists").parquet(f"{out_dir}/drifting/patients")
    names.select("id", "doctor_name").write.mode("errorifexists").parquet(f"{out_dir}/drifting/consultations")


def rerun_backfills(spark: SparkSession, v2: Version, patients_v1: DataFrame, key: bytes,
                    run_dir: str) -> tuple[Version, DataFrame]:
    """Rerun the expand backfills on an expanded version after a partial run.

    Only missing values are filled: addresses for patients that have none,
    gender_new and ssn_encrypted where NULL, doctor_id where NULL.  Returns the
    new version and (table_name, added, changed) against the given version."""
    out = Version("v2", f"{run_dir}/v2_backfilled")
    before_addr = v2.read(spark, "addresses")
    fresh, _ = extract_addresses(patients_v1.join(before_addr.select(F.col("patient_id").alias("id")), "id",
                                                  "left_anti"))
    start = before_addr.agg(F.max("id")).first()[0] or 0
    fresh = fresh.withColumn("id", F.col("id") + F.lit(start))
    out.write(before_addr.unionByName(fresh), "addresses")

    before_pat = v2.read(spark, "patients")
    pat = encrypt_ssn(widen_gender(before_pat), key).select(*PATIENT_V2_COLUMNS)
    out.write(pat, "patients")
    before_cons = v2.read(spark, "consultations")
    doctors = v2.read(spark, "doctors")
    out.write(link_doctors(before_cons, doctors).select(*CONSULTATION_V2_COLUMNS), "consultations")
    out.refer(v2, "prescriptions", "doctors", "gender_ref", COPY)

    def changed(before: DataFrame, after: DataFrame, cols: list[str]) -> DataFrame:
        b = before.select("id", *[F.col(c).alias(f"_b_{c}") for c in cols])
        j = after.select("id", *cols).join(b, "id")
        differs = None
        for c in cols:
            d = null_safe_differs(F.col(c), F.col(f"_b_{c}"))
            differs = d if differs is None else differs | d
        return j.agg(F.count_if(differs).cast("bigint").alias("changed"))

    def added(before: DataFrame, after: DataFrame) -> DataFrame:
        return after.select("id").join(before.select("id"), "id", "left_anti").agg(
            F.count(F.lit(1)).cast("bigint").alias("added"))

    rows = []
    for table, cols in (("addresses", ["patient_id", "line1", "city", "postal_code"]),
                        ("patients", ["gender_new", "ssn_encrypted"]), ("consultations", ["doctor_id"])):
        b, a = v2.read(spark, table), out.read(spark, table)
        rows.append(added(b, a).crossJoin(changed(b, a, cols)).select(F.lit(table).alias("table_name"),
                                                                      "added", "changed"))
    return out, rows[0].unionByName(rows[1]).unionByName(rows[2])
