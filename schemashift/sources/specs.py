"""Declared schemas: column types, required columns and text-length limits.

A ``TableSpec`` is what the source database declared.  Parquet does not enforce
``NOT NULL`` or ``VARCHAR(n)``, so these rules are evaluated as queries
(``schemashift.sources.conform`` and ``schemashift.operators.quality``).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "decimal(10,2)": T.DecimalType(10, 2),
    "boolean": T.BooleanType(),
    "binary": T.BinaryType(),
}


@dataclass(frozen=True)
class Col:
    name: str
    dtype: str
    required: bool = False
    max_len: int | None = None


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Col, ...]
    key: tuple[str, ...] = ("id",)
    defaults: dict = field(default_factory=dict)

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def required(self) -> list[str]:
        return [c.name for c in self.columns if c.required]

    @property
    def lengths(self) -> list[tuple[str, int]]:
        return [(c.name, c.max_len) for c in self.columns if c.max_len]

    def struct(self) -> T.StructType:
        return T.StructType(
            [T.StructField(c.name, _TYPES[c.dtype], not c.required) for c in self.columns]
        )

    def col(self, name: str) -> Col:
        return next(c for c in self.columns if c.name == name)


# Initial (V1) schema of the medical-records database.
PATIENTS = TableSpec(
    "patients",
    (
        Col("id", "bigint", True),
        Col("first_name", "string", True, 100),
        Col("last_name", "string", True, 100),
        Col("birth_date", "date", True),
        Col("gender", "string", True),
        Col("ssn", "string", True, 15),
        Col("phone", "string", False, 20),
        Col("email", "string", False, 255),
        Col("address_line1", "string", False, 255),
        Col("address_line2", "string", False, 255),
        Col("city", "string", False, 100),
        Col("postal_code", "string", False, 10),
        Col("created_at", "timestamp_ntz", True),
        Col("updated_at", "timestamp_ntz", True),
    ),
)

CONSULTATIONS = TableSpec(
    "consultations",
    (
        Col("id", "bigint", True),
        Col("patient_id", "bigint", True),
        Col("doctor_name", "string", True, 200),
        Col("consultation_date", "timestamp_ntz", True),
        Col("symptoms", "string"),
        Col("diagnosis", "string"),
        Col("notes", "string"),
        Col("consultation_type", "string", True, 50),
        Col("fee_amount", "decimal(10,2)", True),
        Col("fee_currency", "string", True, 3),
        Col("is_paid", "boolean", True),
        Col("created_at", "timestamp_ntz", True),
    ),
    defaults={"fee_currency": "EUR", "is_paid": False},
)

PRESCRIPTIONS = TableSpec(
    "prescriptions",
    (
        Col("id", "bigint", True),
        Col("consultation_id", "bigint", True),
        Col("medication_name", "string", True, 255),
        Col("dosage", "string", True, 100),
        Col("frequency", "string", True, 100),
        Col("duration_days", "int", True),
        Col("notes", "string"),
        Col("created_at", "timestamp_ntz", True),
    ),
)

# Change feeds written while both schemas coexist: new row image plus seq and op.
ADDRESS_CHANGES = TableSpec(
    "address_changes",
    (
        Col("seq", "bigint", True),
        Col("op", "string", True),
        Col("changed_at", "timestamp_ntz", True),
        Col("address_id", "bigint", True),
        Col("patient_id", "bigint", True),
        Col("address_type", "string", True, 20),
        Col("line1", "string", True, 255),
        Col("line2", "string", False, 255),
        Col("city", "string", True, 100),
        Col("postal_code", "string", True, 10),
        Col("country", "string", True, 100),
        Col("is_primary", "boolean", True),
    ),
    key=("seq",),
)

CONSULTATION_CHANGES = TableSpec(
    "consultation_changes",
    (
        Col("seq", "bigint", True),
        Col("op", "string", True),
        Col("changed_at", "timestamp_ntz", True),
        Col("id", "bigint"),
        Col("patient_id", "bigint", True),
        Col("doctor_id", "bigint"),
        Col("doctor_name", "string", False, 200),
        Col("consultation_date", "timestamp_ntz", True),
        Col("symptoms", "string"),
        Col("diagnosis", "string"),
        Col("notes", "string"),
        Col("consultation_type", "string", True, 50),
        Col("fee_amount", "decimal(10,2)", True),
        Col("fee_currency", "string", True, 3),
        Col("is_paid", "boolean", True),
        Col("created_at", "timestamp_ntz", True),
    ),
    key=("seq",),
)

ERASURE_REQUESTS = TableSpec(
    "erasure_requests",
    (
        Col("request_id", "bigint", True),
        Col("patient_id", "bigint", True),
        Col("requested_at", "timestamp_ntz", True),
        Col("channel", "string", True),
        Col("reason", "string"),
    ),
    key=("request_id",),
)

# Tables the expand phase adds (V2).
ADDRESSES = TableSpec(
    "addresses",
    (
        Col("id", "bigint", True),
        Col("patient_id", "bigint", True),
        Col("address_type", "string", True, 20),
        Col("line1", "string", True, 255),
        Col("line2", "string", False, 255),
        Col("city", "string", True, 100),
        Col("postal_code", "string", True, 10),
        Col("country", "string", True, 100),
        Col("is_primary", "boolean", True),
        Col("created_at", "timestamp_ntz", True),
    ),
    defaults={"country": "France", "is_primary": False},
)

DOCTORS = TableSpec(
    "doctors",
    (
        Col("id", "bigint", True),
        Col("rpps_number", "string", True, 11),
        Col("first_name", "string", True, 100),
        Col("last_name", "string", True, 100),
        Col("specialty", "string", False, 100),
        Col("email", "string", False, 255),
        Col("created_at", "timestamp_ntz", True),
    ),
)

INPUTS = {s.name: s for s in (PATIENTS, CONSULTATIONS, PRESCRIPTIONS, ADDRESS_CHANGES,
                              CONSULTATION_CHANGES, ERASURE_REQUESTS)}

# Enumerations declared by the schemas.
GENDER_CODES_V1 = ("M", "F")
ADDRESS_TYPES = ("HOME", "WORK", "BILLING")
# The widened gender lookup: code, label, description.
GENDER_REF_ROWS = (
    ("M", "Masculin", "Masculin"),
    ("F", "Féminin", "Féminin"),
    ("NB", "Non-binaire", "Non-binaire"),
    ("U", "Non renseigné", "Non renseigné / Inconnu"),
)
