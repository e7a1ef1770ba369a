"""Write typed incidents in the CSV format of the raw export."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace, substring_index

from beatledger.functions.times import EXPORT_TIME_FORMAT
from beatledger.schemas import EXPORT_FIELDS, STANDARD_HEADER, ExportField
from beatledger.sources.files import require_complete, require_not_exists
from beatledger.sources.text import read_lines


def export_incidents(incidents: DataFrame, output: str) -> None:
    """Write `incidents` to a new directory of UTF-8 CSV files, each with a header.

    A field is quoted if and only if it contains a comma or a quote. Line breaks are replaced with
    spaces to keep each incident on one line; all other characters are preserved.
    """
    require_not_exists(incidents.sparkSession, output)
    incidents.select(*map(_format_export_field, EXPORT_FIELDS)).write.options(
        header=True,
        escape='"',
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampNTZFormat=EXPORT_TIME_FORMAT,
    ).csv(output)


def read_exported_lines(spark: SparkSession, output: str) -> DataFrame:
    """Read `incident_id` and `line` for each non-header line of a completed export."""
    require_complete(spark, output)
    lines = read_lines(spark, output).filter(col("line") != STANDARD_HEADER)
    incident_id = substring_index("line", ",", 1).try_cast("bigint")
    return lines.select(incident_id.alias("incident_id"), "line")


def _format_export_field(field: ExportField) -> Column:
    value = col(field.column)
    if field.type == "string":
        for line_break in "\r\n":
            value = replace(value, lit(line_break), lit(" "))
    return value.alias(field.title)
