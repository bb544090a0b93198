"""Repairs of migrated data against the rows that they start from."""

from collections import defaultdict

from pyspark.sql import functions as F

from schemashift.operators import quality
from schemashift.plans import load_jobs, medical, repair_jobs
from schemashift.session import new_run_dir
from schemashift.sources.tables import read_table


def test_rejected_rows_are_loaded_again(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    first = {(r["table_name"], r["outcome"]): r["row_count"] for r in load_jobs.initial_load(spark, folder).collect()}
    rows = repair_jobs.reload_quarantine(spark, folder).collect()
    per_reason = defaultdict(int)
    for r in rows:
        per_reason[r["table_name"], r["before"]] += r["row_count"]
    assert dict(per_reason) == {k: n for k, n in first.items() if k[1] != "ok"}
    recovered = {(r["table_name"], r["before"]) for r in rows if r["after"] == "ok"}
    assert ("consultations", "reference:patient_id") in recovered
    assert not [r for r in rows if r["before"].startswith("null:") and r["after"] != r["before"]]


def test_corrections_and_numbers_that_are_taken(spark):
    # made-up patients
    schema = "id long, first_name string, last_name string, birth_date date, gender string, ssn string, phone string, email string, " \
             "address_line1 string, address_line2 string, city string, postal_code string, created_at timestamp_ntz, updated_at timestamp_ntz"
    people = spark.createDataFrame([(2, " f", "1 2"), (3, "M", "12"), (4, "x", "3"), (5, "m", "9 9"), (6, None, "7")], "id long, gender string, ssn string")
    filled = people.selectExpr("id", "'A' first_name", "'B' last_name", "date'1990-01-01' birth_date", "gender", "ssn", *(
        f"cast(null as string) {c}" for c in ("phone", "email", "address_line1", "address_line2", "city", "postal_code")),
        "timestamp_ntz'2020-01-01' created_at", "timestamp_ntz'2020-01-01' updated_at").to(spark.createDataFrame([], schema).schema)
    right, record = repair_jobs.corrected_patients(filled)
    accepted = spark.createDataFrame([(9, "99")], "id long, ssn string")
    got = {r["id"]: r["reason"] for r in load_jobs.conform_patients(right, accepted).collect()}
    assert got == {2: None, 3: "duplicate:ssn", 4: "domain:gender", 5: "duplicate:ssn", 6: "null:gender"}
    assert {(r["id"], r["column_name"], r["old_value"], r["new_value"]) for r in record.collect()} == {
        (2, "gender", " f", "F"), (2, "ssn", "1 2", "12"), (4, "gender", "x", "X"), (5, "gender", "m", "M"), (5, "ssn", "9 9", "99")}


def test_patients_with_one_number_are_merged(spark, data_dir):
    # made-up patients
    people = spark.createDataFrame([(1, "1 2", "a"), (2, "12", "a"), (3, "12 ", "b"), (4, "", "a"), (5, " ", "a"), (6, None, "a"), (7, "7", "a"), (2, "12", "a")],
                                   "id long, ssn string, birth_date string")
    assert {tuple(r) for r in repair_jobs.duplicate_patients(people).collect()} == {(2, 1, False), (3, 1, True)}

    folder = f"{data_dir}/sf0.01"
    merged = {r["id"]: r for r in repair_jobs.merge_duplicate_patients(spark, folder).collect()}
    first, want = {}, {}
    for r in read_table(spark, folder, "patients").orderBy("id").collect():
        number = (r["ssn"] or "").replace(" ", "")
        if number and first.setdefault(number, r["id"]) != r["id"]:
            want[r["id"]] = first[number]
    assert want and {i: r["survivor_id"] for i, r in merged.items()} == want
    visits = defaultdict(set)
    for r in read_table(spark, folder, "consultations").select("id", "patient_id").collect():
        visits[r["patient_id"]].add(r["id"])
    assert {i: r["consultations"] for i, r in merged.items()} == {i: len(visits[i]) for i in want}


def test_each_practitioner_keeps_one_doctor(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    rows = repair_jobs.consolidate_doctors(spark, folder).collect()
    cons = read_table(spark, folder, "consultations")
    entity = {r["doctor_name"]: r["entity_key"] for r in medical.resolve_doctors(cons).collect()}
    named = [r for r in cons.select("id", "doctor_name").distinct().collect() if entity.get(r["doctor_name"])]
    assert sum(r["consultations_after"] for r in rows) == len(named)
    assert all(r["doctor_id"] == r["survivor_id"] for r in rows if r["consultations_after"])
    assert len({r["survivor_id"] for r in rows} - {None}) == len(set(entity.values()) - {None})
    linked = medical.link_doctors(cons.dropDuplicates(["id"]), medical.build_doctors(cons, medical.default_as_of(cons)))
    before = {r["doctor_id"]: r["count"] for r in linked.where(F.col("doctor_id").isNotNull()).groupBy("doctor_id").count().collect()}
    assert {r["doctor_id"]: r["consultations_before"] for r in rows if r["consultations_before"]} == before


def test_digests_find_the_same_differences_as_rows(spark):
    schema = "id long, a string, b string"
    same = [(i, f"a{i}", None) for i in range(50)]
    before = spark.createDataFrame([*same, same[0], same[1], (60, "x", None), (61, None, None), (62, "gone", ""), (63, "", "")], schema)
    after = spark.createDataFrame([*same, (60, None, "x"), (61, None, ""), (63, "", ""), (64, "new", None)], schema)
    got = quality.reconcile_by_digest(before, after, "id", ["a", "b"], f"{new_run_dir(spark, 'differing')}/rows")
    want = {(60, "changed", ("a", "b")), (61, "changed", ("b",)), (62, "missing", ()), (64, "extra", ())}
    assert {(r["id"], r["status"], tuple(r["changed_columns"])) for r in got.collect()} == want
    plain = quality.reconcile(before.dropDuplicates(["id"]), after, "id", ["a", "b"])
    assert {(r["id"], r["status"], tuple(r["changed_columns"])) for r in plain.collect()} == want
    equal = quality.reconcile_by_digest(after, after, "id", ["a", "b"], f"{new_run_dir(spark, 'differing')}/rows")
    assert equal.isEmpty()
