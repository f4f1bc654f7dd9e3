"""Column sets of the registry tables and the document paths that feed them."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    """A curated column read from a JSON path, with its type and change sentinel."""

    name: str
    path: str
    kind: str  # one of: text, decimal, boolean, date, timestamp
    tracked: bool = True


# The 15 document fields of a registry record: curated column, JSON path, type.
# The 13 tracked fields are compared for changes; entity_uuid is carried only.
DOCUMENT_FIELDS: tuple[Field, ...] = (
    Field("registration_number", "$.registration_number", "text", tracked=False),
    Field("business_id", "$.id", "decimal"),
    Field("business_type_slug", "$.business_type_slug", "text"),
    Field("name", "$.name", "text"),
    Field("email", "$.email", "text"),
    Field("phone_number", "$.phone_number", "text"),
    Field("registration_date", "$.registration_date", "date"),
    Field("status", "$.status", "text"),
    Field("verified", "$.verified", "boolean"),
    Field("entity_id", "$.entity.id", "decimal"),
    Field("entity_type", "$.entity.entity_type", "text"),
    Field("dataset_id", "$.entity.dataset_id", "decimal"),
    Field("entity_inserted_at", "$.entity.inserted_at", "timestamp"),
    Field("entity_updated_at", "$.entity.updated_at", "timestamp"),
    Field("entity_uuid", "$.entity.uuid", "text", tracked=False),
)

KEY = "registration_number"

SPARK_TYPES = {
    "text": "string",
    "decimal": "decimal(38,0)",
    "boolean": "boolean",
    "date": "date",
    "timestamp": "timestamp_ntz",
}

# Null replacements used when comparing tracked columns: a null equals its sentinel.
SENTINELS = {
    "text": "'X'",
    "decimal": "CAST(-1 AS DECIMAL(38,0))",
    "boolean": "false",
    "date": "DATE'1900-01-01'",
    "timestamp": "TIMESTAMP_NTZ'1900-01-01 00:00:00'",
}

TRACKED: tuple[Field, ...] = tuple(f for f in DOCUMENT_FIELDS if f.tracked)
TRACKED_COLUMNS: tuple[str, ...] = tuple(f.name for f in TRACKED)
DOCUMENT_COLUMNS: tuple[str, ...] = tuple(f.name for f in DOCUMENT_FIELDS)
AUDIT_COLUMNS: tuple[str, ...] = ("inserted_at", "updated_at", "raw_load_timestamp")
CURATED_COLUMNS: tuple[str, ...] = DOCUMENT_COLUMNS + AUDIT_COLUMNS
CHANGE_META_COLUMNS: tuple[str, ...] = ("_action", "_is_update", "_row_id", "_version")
CHANGE_COLUMNS: tuple[str, ...] = CURATED_COLUMNS + CHANGE_META_COLUMNS
RAW_COLUMNS: tuple[str, ...] = ("file_name", "s3_last_modified", "load_timestamp", "raw_data")
RAW_CHANGE_COLUMNS: tuple[str, ...] = RAW_COLUMNS + CHANGE_META_COLUMNS

CURATED_DDL = ", ".join(
    [f"{f.name} {SPARK_TYPES[f.kind]}" for f in DOCUMENT_FIELDS]
    + [f"{c} timestamp_ntz" for c in AUDIT_COLUMNS]
)
CHANGE_DDL = CURATED_DDL + ", _action string, _is_update boolean, _row_id string, _version bigint"
RAW_DDL = "file_name string, s3_last_modified timestamp_ntz, load_timestamp timestamp_ntz, raw_data string"
UPLOAD_DDL = "upload_id bigint, file_name string, last_modified timestamp_ntz, size bigint, body string"
