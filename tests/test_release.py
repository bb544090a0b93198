"""Release jobs on a few rows made up for the test: rehearsal, losses, erasure, loading and the yearly layout."""

import datetime as dt
from decimal import Decimal
from functools import reduce
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schemashift.plans import change_jobs, copy_jobs, doctor_jobs, live_jobs, load_jobs, patient_jobs, phase_jobs, versions
from schemashift.plans import medical as M
from schemashift.sources import layout
from schemashift.sources.specs import INPUTS
from schemashift.sources.tables import read_table

NOON = dt.datetime(2024, 5, 1, 12)
COMMON = {"birth_date": dt.date(1980, 1, 1), "created_at": NOON, "updated_at": NOON, "changed_at": NOON, "requested_at": NOON,
          "first_name": "Ada", "last_name": "Roy", "gender": "F", "doctor_name": "Dr Martin", "consultation_date": NOON,
          "consultation_type": "GENERAL", "fee_amount": Decimal("25.00"), "fee_currency": "EUR", "is_paid": True,
          "medication_name": "A", "dosage": "1", "frequency": "daily", "duration_days": 5, "op": "I", "address_type": "HOME",
          "line1": "1 rue A", "city": "Lyon", "postal_code": "69001", "country": "France", "is_primary": True, "channel": "mail"}


@pytest.fixture
def folder(spark, tmp_path):
    """Writes tables from partly given rows; what a row leaves out is common to all, or NULL."""
    def written(**tables):
        for name, spec in INPUTS.items():
            own = {"last_name": "Roy"} if name == "patients" else {}
            skip = {"city", "postal_code"} if name == "patients" else {"doctor_name"} if name == "consultation_changes" else set()
            rows = [tuple((COMMON | own | row).get(c) if c in row or c not in skip else None for c in spec.names)
                    for row in tables.get(name, [])]
            types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in spec.struct())
            spark.createDataFrame(rows, types).coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)
    return written


PATIENTS = [{"id": 1, "ssn": "1", "address_line1": "2 rue B", "city": "Paris", "postal_code": "75001"},
            {"id": 2, "ssn": "2", "gender": "X", "city": "Nice"}, {"id": 3, "ssn": "3", "first_name": None}]
VISITS = [{"id": 10, "patient_id": 1}, {"id": 10, "patient_id": 1}, {"id": 11, "patient_id": 2, "doctor_name": "martin"},
          {"id": 12, "patient_id": 3, "consultation_date": dt.datetime(2020, 12, 31, 23, 59, 59)},
          {"id": 13, "patient_id": 2, "doctor_name": None, "consultation_date": dt.datetime(2026, 1, 1)},
          {"id": 14, "patient_id": 9, "doctor_name": " ", "consultation_date": dt.datetime(2019, 6, 1)}]
DRUGS = [{"id": 20, "consultation_id": 10}, {"id": 20, "consultation_id": 10}, {"id": 21, "consultation_id": 12}, {"id": 22, "consultation_id": 99}]


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_initial_load_accepts_only_references_to_accepted_rows(spark, folder):
    path = folder(patients=PATIENTS, consultations=VISITS, prescriptions=DRUGS)
    assert rows(load_jobs.initial_load(spark, path)) == sorted([
        ("patients", "ok", 1), ("patients", "domain:gender", 1), ("patients", "null:first_name", 1),
        ("consultations", "ok", 1), ("consultations", "reference:patient_id", 3), ("consultations", "null:doctor_name", 1),
        ("prescriptions", "ok", 1), ("prescriptions", "reference:consultation_id", 2)], key=repr)
    with pytest.raises(M.RejectsFound):
        load_jobs.initial_load(spark, path, quarantine=False)


def test_prescriptions_point_at_the_yearly_copy(spark, folder):
    path = folder(consultations=VISITS, prescriptions=DRUGS)
    assert rows(copy_jobs.repoint_prescriptions(spark, path)) == [
        (20, 10, NOON, "ok"), (21, 12, dt.datetime(2020, 12, 31, 23, 59, 59), "quarantined"), (22, 99, None, "orphan")]


def test_new_years_take_rows_from_the_open_range_and_quarantine(spark, folder):
    path = folder(consultations=VISITS)
    found = {r.bucket: (r.row_count, r.added) for r in copy_jobs.extend_partitions(spark, path).collect()}
    assert found == {"2020": (1, 1), "2021": (0, 0), "2022": (0, 0), "2023": (0, 0), "2024": (2, 0), "2025": (0, 0),
                     "2026": (1, 1), "future": (0, 0), "rejected": (1, 0)}


def test_an_extended_layout_reads_as_one(spark, folder, tmp_path):
    _, old = copy_jobs.build_copy(spark, folder(consultations=VISITS), "test")
    listed = copy_jobs.extend_layout(spark, old, f"{tmp_path}/extended", layout.yearly_bounds(2020, 2026))
    assert rows(layout.read_listed(spark, listed, M.copy_schema()).select("id", "bucket")) == [
        (10, "2024"), (11, "2024"), (12, "2020"), (13, "2026"), (14, "rejected")]


def test_consultations_count_per_practitioner(spark, folder):
    path = folder(consultations=VISITS)
    assert rows(doctor_jobs.doctor_entity_counts(spark, path)) == [("MARTIN", 2, 3, False), (None, 1, 2, False)]


def test_address_history_marks_late_latest_and_winning_changes(spark, folder):
    later = NOON + dt.timedelta(days=1)
    path = folder(patients=PATIENTS, address_changes=[
        {"seq": 1, "patient_id": 1, "address_id": 5, "changed_at": later}, {"seq": 1, "patient_id": 1, "address_id": 5, "changed_at": later},
        {"seq": 2, "patient_id": 1, "address_id": 6}, {"seq": 4, "patient_id": 1, "address_id": 6, "op": "D"},
        {"seq": 3, "patient_id": 99, "address_id": 7}])
    assert rows(change_jobs.address_history(spark, path)) == [
        (1, 1, 1, 5, "I", later, 2, False, True, False), (1, 2, 2, 6, "I", NOON, 1, True, False, True),
        (1, 3, 4, 6, "D", NOON, 1, True, True, False), (99, 1, 3, 7, "I", NOON, 1, False, True, False)]


def test_erasure_reaches_every_table_and_feed(spark, folder):
    path = folder(patients=PATIENTS, consultations=VISITS, prescriptions=DRUGS, erasure_requests=[
        {"request_id": 1, "patient_id": 1}, {"request_id": 2, "patient_id": 1}, {"request_id": 3, "patient_id": 77}],
        address_changes=[{"seq": 1, "patient_id": 77, "address_id": 5}, {"seq": 2, "patient_id": 2, "address_id": 6}],
        consultation_changes=[{"seq": 1, "patient_id": 2, "id": 10, "op": "U"}, {"seq": 2, "patient_id": 2}])
    assert rows(phase_jobs.erase_patient_records(spark, path)) == [
        ("address_changes", 1, 1), ("addresses", 1, 0), ("consultation_changes", 1, 1), ("consultations", 1, 4),
        ("consultations_partitioned", 1, 2), ("patients", 1, 2), ("prescriptions", 2, 2)]
    run = max(Path(spark.conf.get("spark.checkpoint.dir"), "schemashift").glob("erase_patient_records-*"), key=lambda p: p.stat().st_mtime)
    tables = {p.parent for p in run.rglob("*.parquet") if "bucket=" not in str(p)} | {run / "erased" / M.COPY}
    found = [t for t in tables for df in [spark.read.parquet(str(t))] for c in {"patient_id"} & set(df.columns)
             if df.where(F.col(c).isin(1, 77)).count()]
    assert len(tables) >= 9 and not found and not spark.read.parquet(f"{run}/erased/patients").where("id = 1").count()


def stored_files(spark):
    return {str(p): p.stat().st_mtime_ns for p in Path(spark.conf.get("spark.checkpoint.dir")).rglob("*.parquet")}


def test_views_and_reports_reuse_a_version_until_an_input_changes(spark, folder, tmp_path):
    path = folder(patients=PATIENTS, consultations=VISITS, prescriptions=DRUGS)
    first = rows(phase_jobs.patients_v1_view(spark, path))
    before = stored_files(spark)
    assert rows(phase_jobs.patients_v1_view(spark, path)) == first and phase_jobs.patients_v2_view(spark, path).count() == 3
    assert phase_jobs.table_counts(spark, path).first().consultations == 5 and phase_jobs.final_schema(spark, path).count() == 23
    assert stored_files(spark) == before
    read_table(spark, path, "patients").where("id > 1").coalesce(1).write.parquet(f"{tmp_path}/fewer")
    key, sources = patient_jobs.session_key(spark), versions.sources_in(path)
    version, actions = versions.open_expanded(spark, sources | {"patients": f"{tmp_path}/fewer"}, key)
    assert {t for t, action in actions.items() if action == "built"} == {"patients", "addresses"}
    assert version.read(spark, "patients").count() == 2 and len(actions) == 7
    assert versions.open_expanded(spark, sources, bytes(32))[1]["patients"] == "built"  # another key


def test_versions_carry_their_views(spark, folder):
    path = folder(patients=PATIENTS, consultations=VISITS, prescriptions=DRUGS)
    found = {(r.version, r.object): r.row_count for r in phase_jobs.migration_rehearsal(spark, path).collect() if r.kind == "view"}
    assert found == {("expanded", "patients_v1_view"): 3, ("expanded", "patients_v2_view"): 3, ("expanded", "consultations_v2_view"): 5,
                     ("contracted", "consultations_legacy"): 3, ("restored", "patients_v1_view"): 3, ("restored", "consultations_v2_view"): 5}


def test_losses_and_a_missing_view_are_reported(spark, folder):
    path = folder(patients=PATIENTS, consultations=VISITS, prescriptions=DRUGS)
    found = {r.column_name: (r.total, r.kept, r.lost, r.changed) for r in phase_jobs.contract_losses(spark, path).collect()}
    assert found["city"] == (3, 2, 1, 0) and found["gender"] == (3, 2, 1, 0) and found["address_line1"] == (3, 3, 0, 0)
    assert found["doctor_name"] == (5, 1, 1, 3)
    _, _, _, v3 = phase_jobs.run_contract(spark, path, "test")
    legacy = lambda: M.contract_suite(spark, v3).where("check_name = 'legacy_view'").first().passed
    assert legacy()
    v3.views = ()
    assert not legacy() and "consultations_legacy" not in v3.objects(spark)


def test_a_reject_stops_expansion_when_quarantine_is_off(spark, folder):
    path = folder(patients=PATIENTS, consultations=VISITS, prescriptions=DRUGS)
    with pytest.raises(M.RejectsFound):
        phase_jobs.expand_migration(spark, path, quarantine=False)


def test_cutover_moves_consultations_between_partitions(spark, folder):
    path = folder(patients=PATIENTS, consultations=VISITS, consultation_changes=[
        {"seq": 1, "id": 10, "patient_id": 1, "op": "U", "consultation_date": dt.datetime(2025, 3, 1)}, {"seq": 2, "id": 11, "patient_id": 2, "op": "U"},
        {"seq": 3, "id": 12, "patient_id": 3, "op": "U"}, {"seq": 4, "patient_id": 2}, {"seq": 5, "id": 99, "patient_id": 2, "op": "U"}])
    found = {r[0]: tuple(r)[1:] for r in live_jobs.cutover_consultations(spark, path).collect()}
    assert found.pop("2024") == (3, 1, 1, 1, 1) and found.pop("2025") == (1, 0, 0, 1, 0)
    assert found.pop("rejected") == (1, 0, 0, 0, 1) and found.pop("future") == (1, 0, 0, 0, 0)
    assert found == {year: (0,) * 5 for year in ("2021", "2022", "2023")}


def test_live_migration_applies_accepted_changes_only(spark, folder):
    path = folder(patients=PATIENTS, consultations=VISITS, prescriptions=DRUGS, address_changes=[
        {"seq": 1, "patient_id": 2, "address_id": 5}, {"seq": 2, "patient_id": 77, "address_id": 6}, {"seq": 3, "patient_id": 1, "address_id": 7, "city": None}],
        consultation_changes=[{"seq": 1, "patient_id": 2}, {"seq": 2, "id": 12, "patient_id": 3, "op": "U"}, {"seq": 3, "patient_id": 77}])
    assert {r[0]: tuple(r)[1:] for r in live_jobs.live_migration(spark, path).collect()} == {
        "patients": (3, 1), "addresses": (2, 1), "consultations": (6, 2), "consultations_partitioned": (5, 2), "prescriptions": (4, 0),
        "doctors": (3, 0), "gender_ref": (4, 0)}


def test_absent_columns_take_defaults_and_nulls_stay(spark, folder):
    path = folder(patients=[PATIENTS[0]], consultations=[{"id": 1, "patient_id": 1}, {"id": 2, "patient_id": 1, "fee_currency": None}])
    visits = read_table(spark, path, "consultations")
    exports = [visits.where("id = 1").drop("fee_currency", "is_paid", "created_at"), visits.where("id = 2")]
    loaded = load_jobs.load_consultation_exports(exports, read_table(spark, path, "patients"), "2026-04-01 00:00:00", f"{path}/run")
    assert rows(loaded) == [(1, "EUR", False, dt.datetime(2026, 4, 1), "ok", None), (2, None, True, NOON, "rejected", "null:fee_currency")]


def test_key_rotation_resumes_and_reports_unreadable_values(spark, tmp_path):
    # Keys and numbers made up for the test.
    old, new, other = (bytes([k]) * 32 for k in (1, 2, 3))
    people = spark.createDataFrame([(1, "11"), (2, "22"), (3, "33"), (4, None)], "id long, ssn string")
    parts = [M.encrypt_ssn(people.where(f"id = {i}"), key) for i, key in ((1, old), (2, new), (3, other), (4, old))]
    reduce(DataFrame.unionByName, parts).write.parquet(f"{tmp_path}/people")
    assert rows(patient_jobs.rotate_key(spark.read.parquet(f"{tmp_path}/people"), old, new, str(tmp_path))) == [
        (1, "rotated", True, False), (2, "already", True, False), (3, "failed", False, False), (4, "none", False, False)]
    again = M.rotate_ssn_key(spark.read.parquet(f"{tmp_path}/patients_rotated"), old, new)
    assert again.where("action = 'rotated'").isEmpty()


def test_expand_suite_fails_on_a_broken_table(spark, folder):
    path = folder(patients=PATIENTS, consultations=VISITS, prescriptions=DRUGS, address_changes=[
        {"seq": 1, "patient_id": 1, "address_id": 5, "address_type": "BOAT"}])
    run, key, v2 = phase_jobs.run_expand(spark, path, "test")
    feed = read_table(spark, path, "address_changes")
    found = {r.check_name: (r.severity, r.observed, r.passed) for r in M.expand_suite(spark, v2, key, feed).collect()}
    assert {name for name, (_, _, passed) in found.items() if not passed} == {"address_type_domain"}
    assert found["address_type_domain"] == ("warning", 1, False) and found["copy_equal"] == ("error", 3, True)
    v2.paths["gender_ref"] = f"{run}/short_ref"
    M.gender_ref(spark).limit(3).write.parquet(v2.paths["gender_ref"])
    with pytest.raises(M.CheckFailed, match="gender_codes"):
        M.gate_contract(spark, v2, key, feed, f"{run}/checks")
