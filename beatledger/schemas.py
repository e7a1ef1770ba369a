"""Schemas for the incident export and the input tables."""

from typing import NamedTuple


class ExportField(NamedTuple):
    """An export field's header title, with its column name and data type in a typed table."""

    title: str
    column: str
    type: str


EXPORT_FIELDS = (
    ExportField("ID", "incident_id", "bigint"),
    ExportField("Case Number", "case_number", "string"),
    ExportField("Date", "occurred_at", "timestamp_ntz"),
    ExportField("Block", "street_block", "string"),
    ExportField("Channel", "report_channel", "string"),
    ExportField("Primary Type", "primary_type", "string"),
    ExportField("Description", "description", "string"),
    ExportField("Location", "location_type", "string"),
    ExportField("Arrest", "arrest", "boolean"),
    ExportField("Domestic", "domestic", "boolean"),
    ExportField("Beat", "beat_id", "bigint"),
    ExportField("District", "district_id", "bigint"),
    ExportField("X", "x_m", "int"),
    ExportField("Y", "y_m", "int"),
    ExportField("Updated On", "updated_at", "timestamp_ntz"),
)

STANDARD_HEADER = ",".join(field.title for field in EXPORT_FIELDS)
HEADER_MARKER = EXPORT_FIELDS[0].title
INCIDENT_COLUMNS = tuple(field.column for field in EXPORT_FIELDS)
FIELD_INDEX = {column: index for index, column in enumerate(INCIDENT_COLUMNS)}
INCIDENT_SCHEMA = ", ".join(f"{field.column} {field.type}" for field in EXPORT_FIELDS)

TABLE_SCHEMAS = {
    "incident_lines": "line_id bigint, source_file string, line string",
    "sample_lines": "line_id bigint, line string",
    "count_lines": "line_id bigint, report string, run_date date, line string",
    "incident_records": INCIDENT_SCHEMA,
    "incident_updates": (
        f"update_id bigint, received_at timestamp_ntz, change_kind string, {INCIDENT_SCHEMA}"
    ),
    "districts": "district_id bigint, district_name string, division string, residents bigint",
    "type_renames": "old_name string, new_name string, renamed_on date",
}
