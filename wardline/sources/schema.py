"""The declared model of the hospital network.

Each table has a spec: its columns with declared types, text length limits
and NOT NULL flags, its declared key, and whether its size is fixed (a small
lookup table that is safe to broadcast).  Foreign keys and value domains
are listed once here and drive the integrity jobs, the cascading deletes and
the validated loads.
"""

from __future__ import annotations

from dataclasses import dataclass, field

PHONE_TYPE = "array<struct<phone_number:string,phone_type:string>>"


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    dtype: str
    length: int | None = None
    required: bool = False


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[ColumnSpec, ...]
    key: tuple[str, ...]
    fixed_size: bool = False
    # Declared limits and NOT NULL flags of the entries of person.phones.
    entry_lengths: dict = field(default_factory=dict)

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> ColumnSpec:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)


def _c(name, dtype="string", length=None, required=False):
    return ColumnSpec(name, dtype, length, required)


TABLES: dict[str, TableSpec] = {
    t.name: t
    for t in [
        TableSpec(
            "hospital",
            (
                _c("hospital_name", length=100, required=True),
                _c("street", length=50),
                _c("city", length=60),
                _c("annual_budget", "decimal(15,2)"),
                _c("main_department", length=60, required=True),
            ),
            key=("hospital_name",),
            fixed_size=True,
        ),
        TableSpec(
            "department",
            (
                _c("department_name", length=60, required=True),
                _c("hospital_name", length=100, required=True),
                _c("annual_budget", "decimal(15,2)"),
                _c("services", length=100),
            ),
            key=("department_name", "hospital_name"),
            fixed_size=True,
        ),
        TableSpec(
            "drug",
            (
                _c("drug_code", length=20, required=True),
                _c("drug_name", length=100),
                _c("category", length=50),
                _c("unit_cost", "int"),
            ),
            key=("drug_code",),
            fixed_size=True,
        ),
        TableSpec(
            "person",
            (
                _c("person_id", "bigint", required=True),
                _c("first_name", length=60),
                _c("last_name", length=60),
                _c("gender", length=60),
                _c("date_of_birth", "date"),
                _c("street", length=50),
                _c("city", length=25),
                _c("province", length=20),
                _c("postal_code", length=6),
                _c("phones", PHONE_TYPE),
            ),
            key=("person_id",),
            entry_lengths={"phone_number": 15, "phone_type": 10},
        ),
        TableSpec(
            "physician",
            (
                _c("physician_id", "bigint", required=True),
                _c("specialty", length=100),
                _c("years_of_practice", "int"),
                _c("salary", "int"),
                _c("department_name", length=60, required=True),
                _c("hospital_name", length=100, required=True),
            ),
            key=("physician_id",),
        ),
        TableSpec(
            "nurse",
            (
                _c("nurse_id", "bigint", required=True),
                _c("years_of_practice", "int"),
                _c("salary", "int"),
                _c("department_name", length=60, required=True),
                _c("hospital_name", length=100, required=True),
            ),
            key=("nurse_id",),
        ),
        TableSpec(
            "nurse_assignment",
            (
                _c("nurse_id", "bigint", required=True),
                _c("department_name", length=60, required=True),
                _c("hospital_name", length=100, required=True),
            ),
            key=("nurse_id", "department_name", "hospital_name"),
        ),
        TableSpec(
            "patient",
            (
                _c("patient_id", "bigint", required=True),
                _c("insurance_type", length=12, required=True),
                _c("nurse_id", "bigint"),
            ),
            key=("patient_id",),
        ),
        TableSpec(
            "admission",
            (
                _c("patient_id", "bigint", required=True),
                _c("admission_date", "date", required=True),
                _c("priority", length=20),
                _c("hospital_name", length=100),
                _c("recorded_at", "timestamp"),
            ),
            key=("patient_id", "admission_date"),
        ),
        TableSpec(
            "diagnosis",
            (
                _c("patient_id", "bigint", required=True),
                _c("physician_id", "bigint", required=True),
                _c("disease", length=200),
                _c("diagnosis_date", "date", required=True),
                _c("prognosis", length=60),
            ),
            key=("patient_id", "physician_id"),
        ),
        TableSpec(
            "medical_test",
            (
                _c("patient_id", "bigint", required=True),
                _c("test_id", "int", required=True),
                _c("test_name", length=60),
                _c("fee", "decimal(9,2)"),
                _c("test_date", "date", required=True),
                _c("results", length=500),
            ),
            key=("patient_id", "test_id"),
        ),
        TableSpec(
            "prescription",
            (
                _c("physician_id", "bigint", required=True),
                _c("patient_id", "bigint", required=True),
                _c("drug_code", length=20, required=True),
                _c("prescription_date", "date", required=True),
                _c("drug_label", length=100),
                _c("dosage", length=100),
                _c("recorded_at", "timestamp"),
            ),
            key=("physician_id", "patient_id", "drug_code"),
        ),
    ]
}

TABLE_ORDER = list(TABLES)

# Declared value domains: (table, column) -> allowed values.
DOMAINS: dict[tuple[str, str], tuple[str, ...]] = {
    ("person", "phone_type"): ("home", "work", "mobile"),
    ("patient", "insurance_type"): ("public", "private", "self-funded"),
    ("admission", "priority"): ("immediate", "urgent", "standard", "non-urgent"),
    ("diagnosis", "prognosis"): ("excellent", "good", "fair", "poor", "very poor"),
}

ADMISSION_PRIORITIES = DOMAINS[("admission", "priority")]


@dataclass(frozen=True)
class ForeignKey:
    child: str
    child_columns: tuple[str, ...]
    parent: str
    parent_columns: tuple[str, ...]
    cascade: bool


def _fk(child, child_columns, parent, parent_columns, cascade):
    return ForeignKey(child, tuple(child_columns), parent, tuple(parent_columns), cascade)


_PAIR = ("department_name", "hospital_name")

# Every foreign key of the model.  ``cascade`` is True where a delete of the
# parent removes the child rows, False where the child blocks the delete.
FOREIGN_KEYS: tuple[ForeignKey, ...] = (
    _fk("department", ["hospital_name"], "hospital", ["hospital_name"], True),
    _fk("physician", _PAIR, "department", _PAIR, True),
    _fk("nurse", _PAIR, "department", _PAIR, True),
    _fk("nurse_assignment", _PAIR, "department", _PAIR, True),
    _fk("physician", ["physician_id"], "person", ["person_id"], False),
    _fk("nurse", ["nurse_id"], "person", ["person_id"], False),
    _fk("patient", ["patient_id"], "person", ["person_id"], True),
    _fk("admission", ["patient_id"], "person", ["person_id"], False),
    _fk("nurse_assignment", ["nurse_id"], "nurse", ["nurse_id"], False),
    _fk("patient", ["nurse_id"], "nurse", ["nurse_id"], False),
    _fk("admission", ["hospital_name"], "hospital", ["hospital_name"], True),
    _fk("diagnosis", ["patient_id"], "patient", ["patient_id"], False),
    _fk("medical_test", ["patient_id"], "patient", ["patient_id"], True),
    _fk("prescription", ["patient_id"], "patient", ["patient_id"], False),
    _fk("diagnosis", ["physician_id"], "physician", ["physician_id"], True),
    _fk("prescription", ["physician_id"], "physician", ["physician_id"], False),
    _fk("prescription", ["drug_code"], "drug", ["drug_code"], True),
)


def required_columns(table: str) -> list[str]:
    """NOT NULL columns of a table, with person's phone numbers as ``phones.phone_number``."""
    cols = [c.name for c in TABLES[table].columns if c.required]
    if table == "person":
        cols.append("phones.phone_number")
    return cols


def stored_ddl(table: str) -> str:
    """The schema of a table as stored, as a DDL string.

    The same as the declared types, except that birth dates arrive as
    month-first text and are parsed by the jobs.
    """
    cols = []
    for c in TABLES[table].columns:
        dtype = "string" if (table, c.name) == ("person", "date_of_birth") else c.dtype
        cols.append(f"`{c.name}` {dtype}")
    return ", ".join(cols)
