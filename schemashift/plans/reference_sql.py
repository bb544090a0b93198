"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant is a complete query over the input tables, registered as views
under their names (patients, consultations, ...).  Tests run them with DuckDB
and compare with the Spark jobs.  DuckDB upper-cases ``ß`` to ``ẞ`` where Spark
gives ``SS``, so the normalisation below maps it back.
"""

from __future__ import annotations

# Normalised practitioner name: spaces trimmed, full upper case.
NORM = "replace(upper(trim({x}, ' ')), 'ẞ', 'SS')"

DOCTORS_CTE = f"""
spellings AS (
  SELECT DISTINCT {NORM.format(x='doctor_name')} AS n, doctor_name AS o
  FROM consultations WHERE doctor_name IS NOT NULL),
doctors AS (
  SELECT CAST(row_number() OVER (ORDER BY n, o) AS BIGINT) AS id, n, o FROM spellings),
doctor_dim AS (
  SELECT id, lpad(CAST(id AS VARCHAR), 11, '0') AS rpps_number,
    CASE WHEN contains(n, 'MARTIN') AND contains(n, 'JEAN') THEN 'Jean'
         WHEN contains(n, 'DUBOIS') AND contains(n, 'CLAIRE') THEN 'Claire'
         WHEN contains(n, 'PETIT') AND contains(n, 'ANNE') THEN 'Anne' ELSE 'Unknown' END AS first_name,
    CASE WHEN contains(n, 'MARTIN') THEN 'Martin' WHEN contains(n, 'DUBOIS') THEN 'Dubois'
         WHEN contains(n, 'PETIT') THEN 'Petit' ELSE n END AS last_name,
    CAST(NULL AS VARCHAR) AS specialty, CAST(NULL AS VARCHAR) AS email,
    (SELECT max(created_at) FROM consultations) AS created_at
  FROM doctors)"""

LINK_CTE = f"""
surnames AS (
  SELECT {NORM.format(x='last_name')} AS s, min(id) AS id FROM doctor_dim GROUP BY 1),
distinct_consultations AS (SELECT DISTINCT id, doctor_name FROM consultations),
matches AS (
  SELECT c.id, min(s.id) AS doctor_id
  FROM distinct_consultations c JOIN surnames s
    ON s.s <> '' AND contains({NORM.format(x='c.doctor_name')}, s.s)
  GROUP BY c.id),
linked AS (
  SELECT c.id, c.doctor_name, m.doctor_id FROM distinct_consultations c LEFT JOIN matches m USING (id))"""

DOCTOR_SPELLINGS_SQL = f"""
SELECT DISTINCT {NORM.format(x='doctor_name')} AS normalized_name, doctor_name AS original_name
FROM consultations WHERE doctor_name IS NOT NULL"""

BUILD_DOCTORS_SQL = f"WITH {DOCTORS_CTE} SELECT * FROM doctor_dim"

LINK_DOCTORS_SQL = f"WITH {DOCTORS_CTE}, {LINK_CTE} SELECT id, doctor_name, doctor_id FROM linked"

CONSULTATIONS_PER_DOCTOR_SQL = f"""
WITH {DOCTORS_CTE}, {LINK_CTE},
counts AS (SELECT doctor_id, count(DISTINCT id) AS n FROM linked WHERE doctor_id IS NOT NULL GROUP BY 1)
SELECT d.id, d.last_name, CAST(coalesce(c.n, 0) AS BIGINT) AS consultation_count
FROM doctor_dim d LEFT JOIN counts c ON c.doctor_id = d.id
ORDER BY consultation_count DESC, d.id"""

DOCTOR_DIRECTORY_SQL = f"""
WITH {DOCTORS_CTE}
SELECT id, rpps_number, first_name, last_name, specialty FROM doctor_dim
ORDER BY last_name NULLS LAST, first_name NULLS LAST, id"""

WIDEN_GENDER_SQL = """
SELECT id, gender, CASE WHEN gender IN ('M', 'F') THEN gender ELSE 'U' END AS gender_new FROM patients"""

GENDER_DISTRIBUTION_SQL = f"""
SELECT gender_new, count(*) AS patient_count FROM ({WIDEN_GENDER_SQL}) GROUP BY 1 ORDER BY 1"""

GENDER_SAMPLE_SQL = """
SELECT id, first_name, last_name, gender, CASE WHEN gender IN ('M', 'F') THEN gender ELSE 'U' END AS gender_new
FROM patients ORDER BY id LIMIT 10"""

ADDRESSES_CTE = """
addresses AS (
  SELECT CAST(row_number() OVER (ORDER BY id) AS BIGINT) AS id, id AS patient_id, 'HOME' AS address_type,
    address_line1 AS line1, address_line2 AS line2, city, postal_code, 'France' AS country,
    true AS is_primary, created_at
  FROM patients
  WHERE (address_line1 IS NOT NULL OR city IS NOT NULL)
    AND address_line1 IS NOT NULL AND city IS NOT NULL AND postal_code IS NOT NULL
    AND length(address_line1) <= 255 AND length(city) <= 100 AND length(postal_code) <= 10)"""

EXTRACT_ADDRESSES_SQL = f"WITH {ADDRESSES_CTE} SELECT * FROM addresses"

ADDRESSES_BY_TYPE_SQL = f"""
WITH {ADDRESSES_CTE} SELECT address_type, count(*) AS address_count FROM addresses GROUP BY 1 ORDER BY 1"""

PATIENT_ADDRESS_SAMPLE_SQL = f"""
WITH {ADDRESSES_CTE}
SELECT p.id, p.first_name, p.last_name, a.address_type, a.line1, a.city
FROM patients p JOIN addresses a ON a.patient_id = p.id ORDER BY p.id, a.id LIMIT 10"""

ROUTE_EXPR = """CASE WHEN consultation_date < TIMESTAMP '2021-01-01 00:00:00' THEN NULL
         WHEN consultation_date >= TIMESTAMP '2026-01-01 00:00:00' THEN 'future'
         ELSE CAST(year(consultation_date) AS VARCHAR) END"""

RANGE_ROUTE_SQL = f"""
SELECT id, consultation_date, {ROUTE_EXPR} AS bucket, ({ROUTE_EXPR}) IS NULL AS rejected
FROM (SELECT DISTINCT id, consultation_date FROM consultations)"""

COPY_CTE = """
yearly_copy AS (
  SELECT DISTINCT id, patient_id, doctor_name, consultation_date, fee_amount FROM consultations
  WHERE consultation_date >= TIMESTAMP '2021-01-01 00:00:00')"""

CONSULTATIONS_PER_YEAR_SQL = f"""
WITH {COPY_CTE}
SELECT CAST(year(consultation_date) AS INTEGER) AS year, count(*) AS consultation_count
FROM yearly_copy GROUP BY 1 ORDER BY 1"""

CONSULTATION_SUMMARY_SQL = f"""
WITH {COPY_CTE}
SELECT count(*) AS total_rows, min(consultation_date) AS earliest, max(consultation_date) AS latest,
  count(DISTINCT patient_id) AS distinct_patients FROM yearly_copy"""

LATEST_CONSULTATIONS_SQL = f"""
WITH {COPY_CTE}
SELECT id, patient_id, consultation_date, doctor_name FROM yearly_copy
ORDER BY consultation_date DESC, id LIMIT 10"""

PRUNED_SCAN_SQL = f"""
WITH {COPY_CTE}
SELECT id, patient_id, consultation_date, fee_amount FROM yearly_copy
WHERE consultation_date >= TIMESTAMP '2024-01-01 00:00:00' AND consultation_date < TIMESTAMP '2025-01-01 00:00:00'"""

CHECK_NOT_NULL_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) "
    f"AS null_count, count(*) FILTER (WHERE {c} IS NULL) = 0 AS passed FROM {t}"
    for t, cols in (("patients", ("id", "first_name", "last_name", "birth_date", "gender", "ssn", "created_at",
                                  "updated_at")),
                    ("consultations", ("id", "patient_id", "doctor_name", "consultation_date", "consultation_type",
                                       "fee_amount", "fee_currency", "is_paid", "created_at")),
                    ("prescriptions", ("id", "consultation_id", "medication_name", "dosage", "frequency",
                                       "duration_days", "created_at")))
    for c in cols)

CHECK_UNIQUE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS key_column, CAST({c} AS VARCHAR) AS key_value, "
    f"CAST(count(*) AS BIGINT) AS occurrences FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1"
    for t, c in (("patients", "id"), ("patients", "ssn"), ("consultations", "id"), ("prescriptions", "id")))

CHECK_DOMAIN_SQL = """
SELECT 'patients' AS table_name, 'gender' AS column_name, gender AS value, CAST(count(*) AS BIGINT) AS row_count
FROM patients WHERE gender IS NOT NULL AND gender NOT IN ('M', 'F') GROUP BY gender
UNION ALL
SELECT 'address_changes', 'address_type', address_type, CAST(count(*) AS BIGINT)
FROM address_changes WHERE address_type IS NOT NULL AND address_type NOT IN ('HOME', 'WORK', 'BILLING')
GROUP BY address_type"""

SYNC_ADDRESS_SQL = """
WITH acting AS (
  SELECT DISTINCT * FROM address_changes WHERE op IN ('I', 'U') AND is_primary),
winner AS (
  SELECT patient_id, arg_max(struct_pack(line1, line2, city, postal_code, changed_at), seq) AS w
  FROM acting GROUP BY patient_id)
SELECT p.id,
  CASE WHEN w.patient_id IS NULL THEN p.address_line1 ELSE w.w.line1 END AS address_line1,
  CASE WHEN w.patient_id IS NULL THEN p.address_line2 ELSE w.w.line2 END AS address_line2,
  CASE WHEN w.patient_id IS NULL THEN p.city ELSE w.w.city END AS city,
  CASE WHEN w.patient_id IS NULL THEN p.postal_code ELSE w.w.postal_code END AS postal_code,
  CASE WHEN w.patient_id IS NULL THEN p.updated_at ELSE w.w.changed_at END AS updated_at
FROM patients p LEFT JOIN winner w ON w.patient_id = p.id"""

ADDRESS_STATE_CTE = f"""
{ADDRESSES_CTE},
latest AS (
  SELECT address_id, arg_max(struct_pack(seq, op, patient_id, address_type, line1, city, is_primary), seq) AS w
  FROM address_changes GROUP BY address_id),
state AS (
  SELECT coalesce(l.address_id, a.id) AS address_id,
    CASE WHEN l.address_id IS NULL THEN a.patient_id ELSE l.w.patient_id END AS patient_id,
    CASE WHEN l.address_id IS NULL THEN a.address_type ELSE l.w.address_type END AS address_type,
    CASE WHEN l.address_id IS NULL THEN a.line1 ELSE l.w.line1 END AS line1,
    CASE WHEN l.address_id IS NULL THEN a.city ELSE l.w.city END AS city,
    CASE WHEN l.address_id IS NULL THEN a.is_primary ELSE l.w.is_primary END AS is_primary,
    l.w.seq AS last_seq
  FROM addresses a FULL OUTER JOIN latest l ON l.address_id = a.id
  WHERE l.address_id IS NULL OR l.w.op <> 'D')"""

MERGE_ADDRESS_CHANGES_SQL = f"WITH {ADDRESS_STATE_CTE} SELECT * FROM state"

CHECK_PRIMARY_ADDRESS_SQL = f"""
WITH {ADDRESS_STATE_CTE}
SELECT patient_id, CAST(count(*) AS BIGINT) AS address_count,
  CAST(count(*) FILTER (WHERE is_primary) AS BIGINT) AS primary_count,
  CASE count(*) FILTER (WHERE is_primary) WHEN 1 THEN 'ok' WHEN 0 THEN 'none' ELSE 'several' END AS status
FROM state GROUP BY patient_id"""

TABLE_COUNTS_SQL = f"""
WITH {DOCTORS_CTE}, {ADDRESSES_CTE}
SELECT (SELECT count(*) FROM patients) AS patients, (SELECT count(*) FROM addresses) AS addresses,
  (SELECT count(*) FROM doctor_dim) AS doctors, (SELECT count(DISTINCT id) FROM consultations) AS consultations,
  (SELECT count(*) FROM prescriptions) AS prescriptions"""

ENCRYPTION_COVERAGE_SQL = """
SELECT count(*) AS total_patients, count(ssn) AS with_ssn, count(ssn) AS with_ciphertext FROM patients"""

APPEND_WITH_IDS_SQL = """
WITH new_rows AS (SELECT DISTINCT seq, patient_id FROM consultation_changes WHERE op = 'I' AND id IS NULL)
SELECT seq, CAST((SELECT coalesce(max(id), 0) FROM consultations) + row_number() OVER (ORDER BY seq) AS BIGINT) AS id,
  patient_id
FROM new_rows"""

CASCADE_DELETE_SQL = f"""
WITH {ADDRESSES_CTE},
asked AS (SELECT DISTINCT patient_id FROM erasure_requests),
decided AS (
  SELECT a.patient_id,
    CASE WHEN NOT EXISTS (SELECT 1 FROM patients p WHERE p.id = a.patient_id) THEN 'unknown'
         WHEN EXISTS (SELECT 1 FROM consultations c WHERE c.patient_id = a.patient_id) THEN 'blocked'
         ELSE 'deleted' END AS outcome
  FROM asked a)
SELECT d.patient_id, d.outcome,
  CAST(CASE WHEN d.outcome = 'deleted' THEN (SELECT count(*) FROM addresses x WHERE x.patient_id = d.patient_id)
       ELSE 0 END AS BIGINT) AS addresses_removed
FROM decided d"""

TYPED_LOAD_PATIENTS_SQL = """
WITH early AS (
  SELECT id, ssn, CASE
    WHEN first_name IS NULL THEN 'null:first_name' WHEN last_name IS NULL THEN 'null:last_name'
    WHEN birth_date IS NULL THEN 'null:birth_date' WHEN gender IS NULL THEN 'null:gender'
    WHEN ssn IS NULL THEN 'null:ssn' WHEN created_at IS NULL THEN 'null:created_at'
    WHEN updated_at IS NULL THEN 'null:updated_at'
    WHEN gender NOT IN ('M', 'F') THEN 'domain:gender'
    WHEN length(first_name) > 100 THEN 'length:first_name' WHEN length(last_name) > 100 THEN 'length:last_name'
    WHEN length(ssn) > 15 THEN 'length:ssn' WHEN length(phone) > 20 THEN 'length:phone'
    WHEN length(email) > 255 THEN 'length:email' WHEN length(address_line1) > 255 THEN 'length:address_line1'
    WHEN length(address_line2) > 255 THEN 'length:address_line2' WHEN length(city) > 100 THEN 'length:city'
    WHEN length(postal_code) > 10 THEN 'length:postal_code' END AS reason
  FROM patients),
firsts AS (SELECT ssn, min(id) AS first_id FROM early WHERE reason IS NULL GROUP BY ssn),
final AS (
  SELECT e.id, coalesce(e.reason, CASE WHEN e.id > f.first_id THEN 'duplicate:ssn' END) AS reason
  FROM early e LEFT JOIN firsts f ON f.ssn = e.ssn)
SELECT id, CASE WHEN reason IS NULL THEN 'ok' ELSE 'rejected' END AS status, reason FROM final"""

TYPED_LOAD_CONSULTATIONS_SQL = """
WITH once AS (
  SELECT id, CAST(count(*) AS INTEGER) AS copies, any_value(patient_id) AS patient_id,
    any_value(doctor_name) AS doctor_name, any_value(consultation_date) AS consultation_date,
    any_value(consultation_type) AS consultation_type, any_value(fee_amount) AS fee_amount,
    any_value(fee_currency) AS fee_currency, any_value(is_paid) AS is_paid, any_value(created_at) AS created_at
  FROM consultations GROUP BY id),
r AS (
  SELECT id, copies, CASE
    WHEN patient_id IS NULL THEN 'null:patient_id' WHEN doctor_name IS NULL THEN 'null:doctor_name'
    WHEN consultation_date IS NULL THEN 'null:consultation_date'
    WHEN consultation_type IS NULL THEN 'null:consultation_type' WHEN fee_amount IS NULL THEN 'null:fee_amount'
    WHEN fee_currency IS NULL THEN 'null:fee_currency' WHEN is_paid IS NULL THEN 'null:is_paid'
    WHEN created_at IS NULL THEN 'null:created_at'
    WHEN length(doctor_name) > 200 THEN 'length:doctor_name'
    WHEN length(consultation_type) > 50 THEN 'length:consultation_type'
    WHEN length(fee_currency) > 3 THEN 'length:fee_currency'
    WHEN patient_id NOT IN (SELECT id FROM patients) THEN 'reference:patient_id' END AS reason
  FROM once)
SELECT id, copies, CASE WHEN reason IS NULL THEN 'ok' ELSE 'rejected' END AS status, reason FROM r"""

TYPED_LOAD_PRESCRIPTIONS_SQL = """
WITH once AS (
  SELECT id, CAST(count(*) AS INTEGER) AS copies, any_value(consultation_id) AS consultation_id,
    any_value(medication_name) AS medication_name, any_value(dosage) AS dosage,
    any_value(frequency) AS frequency, any_value(duration_days) AS duration_days,
    any_value(created_at) AS created_at
  FROM prescriptions GROUP BY id),
r AS (
  SELECT id, copies, CASE
    WHEN consultation_id IS NULL THEN 'null:consultation_id' WHEN medication_name IS NULL THEN 'null:medication_name'
    WHEN dosage IS NULL THEN 'null:dosage' WHEN frequency IS NULL THEN 'null:frequency'
    WHEN duration_days IS NULL THEN 'null:duration_days' WHEN created_at IS NULL THEN 'null:created_at'
    WHEN length(medication_name) > 255 THEN 'length:medication_name'
    WHEN length(dosage) > 100 THEN 'length:dosage' WHEN length(frequency) > 100 THEN 'length:frequency'
    WHEN consultation_id NOT IN (SELECT id FROM consultations) THEN 'reference:consultation_id' END AS reason
  FROM once)
SELECT id, copies, CASE WHEN reason IS NULL THEN 'ok' ELSE 'rejected' END AS status, reason FROM r"""

SYNC_DOCTOR_NAME_SQL = f"""
WITH {DOCTORS_CTE},
feed AS (SELECT DISTINCT seq, doctor_id, doctor_name FROM consultation_changes)
SELECT f.seq, f.doctor_id,
  CASE WHEN d.id IS NOT NULL THEN 'Dr ' || d.first_name || ' ' || d.last_name ELSE f.doctor_name END AS doctor_name,
  f.doctor_id IS NOT NULL AND d.id IS NULL AS rejected
FROM feed f LEFT JOIN doctor_dim d ON d.id = f.doctor_id"""

QUERIES = {
    "doctor_spellings": DOCTOR_SPELLINGS_SQL,
    "build_doctors": BUILD_DOCTORS_SQL,
    "link_doctors": LINK_DOCTORS_SQL,
    "consultations_per_doctor": CONSULTATIONS_PER_DOCTOR_SQL,
    "doctor_directory": DOCTOR_DIRECTORY_SQL,
    "widen_gender": WIDEN_GENDER_SQL,
    "gender_distribution": GENDER_DISTRIBUTION_SQL,
    "gender_sample": GENDER_SAMPLE_SQL,
    "extract_addresses": EXTRACT_ADDRESSES_SQL,
    "addresses_by_type": ADDRESSES_BY_TYPE_SQL,
    "patient_address_sample": PATIENT_ADDRESS_SAMPLE_SQL,
    "range_route": RANGE_ROUTE_SQL,
    "consultations_per_year": CONSULTATIONS_PER_YEAR_SQL,
    "consultation_summary": CONSULTATION_SUMMARY_SQL,
    "latest_consultations": LATEST_CONSULTATIONS_SQL,
    "pruned_scan": PRUNED_SCAN_SQL,
    "check_not_null": CHECK_NOT_NULL_SQL,
    "check_unique": CHECK_UNIQUE_SQL,
    "check_domain": CHECK_DOMAIN_SQL,
    "sync_address": SYNC_ADDRESS_SQL,
    "stream_sync_address": SYNC_ADDRESS_SQL,
    "merge_address_changes": MERGE_ADDRESS_CHANGES_SQL,
    "stream_merge_address_changes": MERGE_ADDRESS_CHANGES_SQL,
    "check_primary_address": CHECK_PRIMARY_ADDRESS_SQL,
    "table_counts": TABLE_COUNTS_SQL,
    "encryption_coverage": ENCRYPTION_COVERAGE_SQL,
    "append_with_ids": APPEND_WITH_IDS_SQL,
    "cascade_delete": CASCADE_DELETE_SQL,
    "typed_load_patients": TYPED_LOAD_PATIENTS_SQL,
    "typed_load_consultations": TYPED_LOAD_CONSULTATIONS_SQL,
    "typed_load_prescriptions": TYPED_LOAD_PRESCRIPTIONS_SQL,
    "sync_doctor_name": SYNC_DOCTOR_NAME_SQL,
    "stream_sync_doctor_name": SYNC_DOCTOR_NAME_SQL,
}


def reference_sql() -> dict[str, str]:
    return dict(QUERIES)
