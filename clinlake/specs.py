"""Declarative entity specs: bronze shapes and silver mappings with cleaning rules.

One spec per resource replaces both a column-mapping file and hand-written
per-resource cleaning code: each silver column names its source path and the
rule that cleans it.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql.types import StructType

META = "struct<versionId:string,lastUpdated:string>"
REFERENCE = "struct<reference:string>"
TEXT = "struct<text:string>"
ADDRESS = "array<struct<line:array<string>,city:string,state:string,postalCode:string,country:string>>"

# Resource fields of each bronze table, after the audit columns.
RESOURCE_FIELDS: dict[str, str] = {
    "Patient": (
        f"resourceType string, id string, meta {META}, active string, gender string, "
        f"birthDate string, address {ADDRESS}"
    ),
    "Encounter": (
        f"resourceType string, id string, meta {META}, status string, "
        f"class struct<system:string,code:string>, period struct<start:string,end:string>, "
        f"subject {REFERENCE}"
    ),
    "Observation": (
        f"resourceType string, id string, meta {META}, status string, code {TEXT}, "
        f"valueQuantity struct<value:double,unit:string>, effectiveDateTime string, "
        f"subject {REFERENCE}, encounter {REFERENCE}"
    ),
    "Condition": (
        f"resourceType string, id string, meta {META}, code {TEXT}, onsetDateTime string, "
        f"clinicalStatus {TEXT}, verificationStatus {TEXT}, subject {REFERENCE}, "
        f"encounter {REFERENCE}, note array<struct<text:string>>"
    ),
}

# Audit columns every bronze row starts with.
BRONZE_AUDIT = "load_timestamp timestamp, row_hash string, api_url string"


def resource_schema(resource: str) -> StructType:
    return StructType.fromDDL(RESOURCE_FIELDS[resource])


def bronze_schema(resource: str) -> StructType:
    return StructType.fromDDL(f"{BRONZE_AUDIT}, {RESOURCE_FIELDS[resource]}")


# Cleaning rules a silver column may use.
COPY = "copy"                 # value as stored
TRIM = "trim"                 # U+0020 trimmed, blank kept as ''
TRIM_BLANK_NULL = "blank"     # trimmed, blank becomes NULL
GENDER = "gender"             # Male / Female / Unknown
FLAG = "flag"                 # true only for lower-case text 'true'
DATE = "date"                 # calendar date written at the start of the text
INSTANT = "instant"           # UTC instant, offsets applied


@dataclass(frozen=True)
class ColumnSpec:
    target: str
    path: str
    rule: str = COPY


@dataclass(frozen=True)
class EntitySpec:
    resource: str
    key: str
    columns: tuple[ColumnSpec, ...]
    table: str
    versioned: bool = False
    audit: tuple[str, ...] = ("row_hash", "api_url", "load_timestamp")
    extra: dict = field(default_factory=dict)

    @property
    def key_path(self) -> str:
        return next(c.path for c in self.columns if c.target == self.key)

    def with_columns(self, columns: tuple[ColumnSpec, ...], versioned: bool | None = None) -> "EntitySpec":
        return replace(self, columns=columns,
                       versioned=self.versioned if versioned is None else versioned)


PATIENT = EntitySpec(
    resource="Patient", key="patient_id", table="patient", versioned=True,
    columns=(
        ColumnSpec("patient_id", "id", TRIM),
        ColumnSpec("active", "active", FLAG),
        ColumnSpec("gender", "gender", GENDER),
        ColumnSpec("address", "address", COPY),
        ColumnSpec("country", "address[0].country", TRIM_BLANK_NULL),
        ColumnSpec("birth_date", "birthDate", DATE),
        ColumnSpec("resourceType", "resourceType", COPY),
    ),
)

ENCOUNTER = EntitySpec(
    resource="Encounter", key="encounter_id", table="encounter",
    columns=(
        ColumnSpec("encounter_id", "id", TRIM),
        ColumnSpec("status", "status", TRIM_BLANK_NULL),
        ColumnSpec("class", "class.code", TRIM),
        ColumnSpec("start_date", "period.start", DATE),
        ColumnSpec("end_date", "period.end", DATE),
        ColumnSpec("patient_reference", "subject.reference", COPY),
        ColumnSpec("resourceType", "resourceType", COPY),
    ),
)

OBSERVATION = EntitySpec(
    resource="Observation", key="observation_id", table="observation",
    columns=(
        ColumnSpec("observation_id", "id", TRIM),
        ColumnSpec("status", "status", TRIM),
        ColumnSpec("observation_code", "code.text", TRIM),
        ColumnSpec("effective_datetime", "effectiveDateTime", INSTANT),
        ColumnSpec("patient_reference", "subject.reference", COPY),
        ColumnSpec("encounter_reference", "encounter.reference", COPY),
        ColumnSpec("resourceType", "resourceType", COPY),
    ),
)

# Observations with their measured value.
MEASUREMENT = OBSERVATION.with_columns((*OBSERVATION.columns, ColumnSpec("value", "valueQuantity.value"), ColumnSpec("unit", "valueQuantity.unit")))

CONDITION = EntitySpec(
    resource="Condition", key="condition_id", table="condition",
    columns=(
        ColumnSpec("condition_id", "id", TRIM),
        ColumnSpec("patient_reference", "subject.reference", COPY),
        ColumnSpec("encounter_reference", "encounter.reference", COPY),
        ColumnSpec("condition", "code.text", TRIM),
        ColumnSpec("onset_datetime", "onsetDateTime", INSTANT),
        ColumnSpec("clinicalStatus", "clinicalStatus.text", TRIM),
        ColumnSpec("resourceType", "resourceType", COPY),
    ),
)

# Patients without validity columns, with the first address's city and state.
PATIENT_ADDRESS = PATIENT.with_columns(
    (
        ColumnSpec("patient_id", "id", TRIM),
        ColumnSpec("active", "active", FLAG),
        ColumnSpec("gender", "gender", GENDER),
        ColumnSpec("country", "address[0].country", TRIM_BLANK_NULL),
        ColumnSpec("city", "address[0].city", TRIM_BLANK_NULL),
        ColumnSpec("state", "address[0].state", TRIM_BLANK_NULL),
        ColumnSpec("birth_date", "birthDate", DATE),
        ColumnSpec("resourceType", "resourceType", COPY),
    ),
    versioned=False,
)

# Conditions with snake-case clinical status and the verification status.
CONDITION_STATUS = CONDITION.with_columns(
    (
        ColumnSpec("condition_id", "id", TRIM),
        ColumnSpec("patient_reference", "subject.reference", COPY),
        ColumnSpec("encounter_reference", "encounter.reference", COPY),
        ColumnSpec("condition", "code.text", TRIM),
        ColumnSpec("onset_datetime", "onsetDateTime", INSTANT),
        ColumnSpec("clinical_status", "clinicalStatus.text", TRIM),
        ColumnSpec("verification_status", "verificationStatus.text", TRIM),
        ColumnSpec("resourceType", "resourceType", COPY),
    )
)

SPECS: dict[str, EntitySpec] = {s.resource: s for s in (PATIENT, ENCOUNTER, OBSERVATION, CONDITION)}


def spec_for(resource: str) -> EntitySpec:
    try:
        return SPECS[resource]
    except KeyError:
        raise ValueError(f"unknown resource {resource!r}; expected one of {sorted(SPECS)}") from None
