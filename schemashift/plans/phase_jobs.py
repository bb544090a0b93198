"""Whole phases: expand, contract, both rollbacks, their validation suites,
the compatibility views over an expanded version, and schema reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schemashift.operators import quality
from schemashift.plans import medical as M
from schemashift.plans import versions
from schemashift.plans.patient_jobs import session_key
from schemashift.session import delete_folder, new_run_dir
from schemashift.sources import layout
from schemashift.sources.specs import CONSULTATIONS, PATIENTS
from schemashift.sources.tables import read_table


def run_expand(spark: SparkSession, folder: str, job: str, as_of=None, quarantine: bool = True):
    run = new_run_dir(spark, job)
    key = session_key(spark)
    v2 = M.expand(spark, M.load_inputs(spark, folder), key, as_of=as_of, quarantine=quarantine, run_dir=run)
    return run, key, v2


def reopen(spark: SparkSession, folder: str, job: str):
    """A new run folder, the key, and the expanded version of ``folder``, built only if there is none yet."""
    key = session_key(spark)
    v2, _ = versions.open_expanded(spark, versions.sources_in(folder), key)
    return new_run_dir(spark, job), key, v2


def run_contract(spark: SparkSession, folder: str, job: str):
    """Open the expanded version, gate on the expand suite and drift, then contract."""
    run, key, v2 = reopen(spark, folder, job)
    M.gate_contract(spark, v2, key, read_table(spark, folder, "address_changes"), f"{run}/checks")
    v3 = M.contract(spark, v2, run_dir=run)
    return run, key, v2, v3


def expand_migration(spark: SparkSession, folder: str, as_of=None, quarantine: bool = True) -> DataFrame:
    """Migrate V1 to V2 into a new version folder; one row count per table.

    ``as_of`` is the doctors' creation time (by default the latest in the data). Without
    ``quarantine`` a row that cannot be migrated fails the run before anything is written."""
    _, _, v2 = run_expand(spark, folder, "expand_migration", as_of, quarantine)
    return v2.row_counts(spark)


def table_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Sizes of the five main tables after expansion, in one row."""
    _, _, v2 = reopen(spark, folder, "table_counts")
    counts = {t: v2.read(spark, t).agg(F.count(F.lit(1)).alias(t))
              for t in ("patients", "addresses", "doctors", "consultations", "prescriptions")}
    out = counts["patients"]
    for t in ("addresses", "doctors", "consultations", "prescriptions"):
        out = out.crossJoin(counts[t])
    return out


def check_counts(spark: SparkSession, folder: str, doctors_lo: int = 3, doctors_hi: int | None = None) -> DataFrame:
    """The row counts that a good expansion has; at most ``doctors_hi`` doctors, by default one per spelling."""
    _, key, v2 = reopen(spark, folder, "check_counts")
    suite = M.expand_suite(spark, v2, key, read_table(spark, folder, "address_changes"), doctors_lo, doctors_hi)
    wanted = ["addresses_nonempty", "v1_view_nonempty", "doctors_in_range", "linked_some", "gender_codes",
              "encrypted_some", "copy_equal", "copy_years"]
    order = F.create_map(*[x for i, n in enumerate(wanted) for x in (F.lit(n), F.lit(i))])
    return (suite.where(F.col("check_name").isin(wanted)).orderBy(order[F.col("check_name")])
            .select("check_name", "observed", "passed"))


def validation_suite_expand(spark: SparkSession, folder: str) -> DataFrame:
    """Suites A-E over the expanded version; raises after writing the results
    when an error-level check failed."""
    run, key, v2 = reopen(spark, folder, "validation_suite_expand")
    M.expand_suite(spark, v2, key, read_table(spark, folder, "address_changes")).write.parquet(f"{run}/checks/expand")
    res = spark.read.parquet(f"{run}/checks/expand")
    M.enforce(res, "expand validation")
    return res


def check_sync_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose old and new forms disagree, per evolution, after the feeds."""
    _, _, v2 = reopen(spark, folder, "check_sync_drift")
    return M.drift(spark, v2, read_table(spark, folder, "address_changes"))


def contract_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Expand, validate, then contract into a new version; row count per table."""
    _, _, _, v3 = run_contract(spark, folder, "contract_migration")
    return v3.row_counts(spark)


def validation_suite_contract(spark: SparkSession, folder: str) -> DataFrame:
    run, _, _, v3 = run_contract(spark, folder, "validation_suite_contract")
    M.contract_suite(spark, v3).write.parquet(f"{run}/checks/contract")
    res = spark.read.parquet(f"{run}/checks/contract")
    M.enforce(res, "contract validation")
    return res


EXPANDED_EXPECTED = (
    [(t, "present") for t in ("addresses", "doctors", "gender_ref", M.COPY)]
    + [(f"addresses.{c}", "present") for c in M.ADDRESS_COLUMNS]
    + [(f"doctors.{c}", "present") for c in M.DOCTOR_COLUMNS]
    + [("consultations.doctor_id", "present"), ("patients.gender_new", "present"),
       ("patients.ssn_encrypted", "present"), ("patients.gender", "present")])
CONTRACTED_EXPECTED = (
    [(f"patients.{c}", "absent") for c in ("address_line1", "address_line2", "city", "postal_code", "gender_new")]
    + [("consultations.doctor_name", "absent"), ("patients.gender", "present"),
       ("consultations_legacy", "present")])


def check_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Tables and columns each version must have, and those it must have dropped."""
    _, _, v2, v3 = run_contract(spark, folder, "check_schema")
    return quality.schema_rows(spark, "expanded", v2.objects(spark), EXPANDED_EXPECTED).unionByName(
        quality.schema_rows(spark, "contracted", v3.objects(spark), CONTRACTED_EXPECTED))


def final_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Column name, type and declared nullability of the contracted tables."""
    _, _, v2 = reopen(spark, folder, "final_schema")
    contracted = {"patients": M.contract_patients(v2.read(spark, "patients")),
                  "consultations": M.contract_consultations(v2.read(spark, "consultations"))}
    required = {"patients": set(M.PATIENT_V3_REQUIRED), "consultations": set(M.CONSULTATION_V3_REQUIRED)}
    rows = []
    for table in ("patients", "consultations"):
        for pos, f in enumerate(contracted[table].schema.fields, start=1):
            rows.append((table, pos, f.name, f.dataType.simpleString(), f.name not in required[table]))
    return spark.createDataFrame(
        rows, "table_name string, position int, column_name string, data_type string, nullable boolean")


def rollback_expand(spark: SparkSession, folder: str) -> DataFrame:
    """Expand then undo it; compare each initial table with the given one by id."""
    run, _, v2 = reopen(spark, folder, "rollback_expand")
    v1 = M.rollback_expand(spark, v2, run_dir=run)
    out = []
    for spec in (PATIENTS, CONSULTATIONS, M.PRESCRIPTIONS):
        given = read_table(spark, folder, spec.name).dropDuplicates(["id"])
        back = v1.read(spark, spec.name)
        n = back.agg(F.count_distinct("id").cast("bigint").alias("row_count"))  # exported copies count once
        diff = quality.compare_by_key(given, back.dropDuplicates(["id"]), "id", spec.names[1:])
        out.append(n.crossJoin(diff).select(F.lit(spec.name).alias("table_name"), "row_count", "missing",
                                            "extra", "changed"))
    return out[0].unionByName(out[1]).unionByName(out[2])


def rollback_contract(spark: SparkSession, folder: str) -> DataFrame:
    """Expand, contract, then undo the contract; row count per table."""
    run, _, _, v3 = run_contract(spark, folder, "rollback_contract")
    back = M.rollback_contract(spark, v3, run_dir=run)
    return back.row_counts(spark)


def patients_v1_view(spark: SparkSession, folder: str) -> DataFrame:
    """Old readers' 14-column patients, address from the primary address."""
    _, _, v2 = reopen(spark, folder, "patients_v1_view")
    return M.patients_v1_view(v2.read(spark, "patients"), v2.read(spark, "addresses"))


def consultations_v2_view(spark: SparkSession, folder: str) -> DataFrame:
    _, _, v2 = reopen(spark, folder, "consultations_v2_view")
    view = M.consultations_v2_view(v2.read(spark, "consultations"), v2.read(spark, "doctors"))
    return view.select("id", "doctor_id", "doctor_name")


def patients_v2_view(spark: SparkSession, folder: str) -> DataFrame:
    _, _, v2 = reopen(spark, folder, "patients_v2_view")
    view = M.patients_v2_view(v2.read(spark, "patients"))
    return view.select("id", "gender", "ssn", F.col("ssn_encrypted").isNotNull().alias("has_ciphertext"))


def contract_consultations(spark: SparkSession, folder: str) -> DataFrame:
    """Expanded consultations without doctor_name, written to a new version."""
    run, _, v2 = reopen(spark, folder, "contract_consultations")
    out = M.contract_consultations(v2.read(spark, "consultations"))
    out.write.parquet(f"{run}/v3/consultations")
    return spark.read.parquet(f"{run}/v3/consultations")


def migration_rehearsal(spark: SparkSession, folder: str) -> DataFrame:
    """Every phase and its rollback in turn; the rows behind each table and view of the four versions."""
    run, _, v2, v3 = run_contract(spark, folder, "migration_rehearsal")
    restored = M.rollback_contract(spark, v3, run_dir=run)
    initial = M.rollback_expand(spark, restored, run_dir=run)
    counts = []
    for label, version in (("expanded", v2), ("contracted", v3), ("restored", restored), ("initial", initial)):
        for name, rows in version.objects(spark).items():
            kind = "view" if name in version.views else "table"
            counts.append(rows.agg(F.count(F.lit(1)).alias("row_count"))
                          .select(F.lit(label).alias("version"), F.lit(name).alias("object"), F.lit(kind).alias("kind"), "row_count"))
    return reduce(DataFrame.unionByName, counts)


DROPPED_COLUMNS = (("patients", (*M.ADDRESS_FIELDS, "gender")), ("consultations", ("doctor_name",)))


def contract_losses(spark: SparkSession, folder: str) -> DataFrame:
    """For each column the contract phase drops, how many values its rollback keeps, loses or changes.

    Lost and changed values are archived with their table, id and column; the counts are taken from the archive."""
    run, _, v2, v3 = run_contract(spark, folder, "contract_losses")
    back = M.rollback_contract(spark, v3, run_dir=run)
    out = []
    for table, columns in DROPPED_COLUMNS:
        before = v2.read(spark, table)
        after = back.read(spark, table).select(F.col("id").alias("_id"), *(F.col(c).alias(f"_{c}") for c in columns))
        values = F.explode(F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("old"), F.col(f"_{c}").alias("new"))
                                     for c in columns)))
        compared = before.join(after, F.col("id") == F.col("_id"), "left").select("id", values.alias("v")).select("id", "v.*")
        archive = f"{run}/archive/{table}"
        (compared.where(~F.col("old").eqNullSafe(F.col("new")))
         .select(F.lit(table).alias("table_name"), "id", "column_name", F.col("old").alias("old_value"),
                 F.col("new").isNull().alias("lost")).write.parquet(archive))
        found = spark.read.parquet(archive).groupBy("column_name").agg(
            F.count_if("lost").alias("lost"), F.count_if(~F.col("lost")).alias("changed"))
        names = spark.createDataFrame([(c,) for c in columns], "column_name string")
        total = before.agg(F.count(F.lit(1)).alias("total"))
        counted = names.join(found, "column_name", "left").fillna(0).crossJoin(total)
        out.append(counted.select(F.lit(table).alias("table_name"), "column_name", "total",
                                  (F.col("total") - F.col("lost") - F.col("changed")).alias("kept"), "lost", "changed"))
    return out[0].unionByName(out[1])


def erase_patient_records(spark: SparkSession, folder: str) -> DataFrame:
    """Everything held on patients who asked for erasure, removed from every table, feed and quarantine.

    Rows are removed by patient, and prescriptions and changes also by the consultations that go. Every table of the
    expanded version is written anew without them, its quarantine too. The version that this run expanded
    for the purpose is deleted then, so nothing that it wrote holds the erased rows. Counts rows removed and left."""
    run, _, v2 = run_expand(spark, folder, "erase_patient_records")
    subjects = read_table(spark, folder, "erasure_requests").select(F.col("patient_id").alias("_gone")).distinct()
    gone = v2.read(spark, "consultations").join(subjects, F.col("patient_id") == F.col("_gone"), "left_semi").select(F.col("id").alias("_gone"))
    feeds = {t: read_table(spark, folder, t) for t in ("address_changes", "consultation_changes")}
    keys = {"patients": [("id", subjects)], "addresses": [("patient_id", subjects)], "consultations": [("patient_id", subjects)],
            M.COPY: [("patient_id", subjects)], "prescriptions": [("consultation_id", gone)], "address_changes": [("patient_id", subjects)],
            "consultation_changes": [("patient_id", subjects), ("id", gone)]}
    erased, counts = M.Version("v2", f"{run}/erased", views=M.EXPANDED_VIEWS), []
    for name in ("doctors", "gender_ref"):
        erased.write(v2.read(spark, name), name)
    for name, columns in keys.items():
        before = feeds[name] if name in feeds else v2.read(spark, name)
        left = layout.read_all(spark, v2.paths[M.COPY], M.copy_schema()).drop("bucket") if name == M.COPY else before
        for column, ids in columns:
            left = left.join(ids, F.col(column) == F.col("_gone"), "left_anti")
        if name == M.COPY:  # with its quarantine
            layout.write_once(left, f"{erased.folder}/{name}", "consultation_date")
            erased.paths[name], erased.layouts[name] = f"{erased.folder}/{name}", M.copy_schema()
        else:
            erased.write(left, name)
        counts.append(before.agg(F.count(F.lit(1)).alias("n")).crossJoin(erased.read(spark, name).agg(F.count(F.lit(1)).alias("remaining_rows")))
                      .select(F.lit(name).alias("table_name"), (F.col("n") - F.col("remaining_rows")).alias("removed_rows"), "remaining_rows"))
    M.address_rejects(erased.read(spark, "patients")).write.parquet(f"{erased.folder}/_quarantine/addresses")
    erased.write_manifest(spark)
    reduce(DataFrame.unionByName, counts).coalesce(1).write.parquet(f"{run}/counts")
    delete_folder(spark, v2.folder)
    return spark.read.parquet(f"{run}/counts")
