"""Field-level and file-level profiling of a raw export."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    length,
    min_by,
    posexplode,
    size,
    struct,
    when,
)

from beatledger.functions.fields import is_header_ignore_case
from beatledger.functions.numbers import zero_if_null
from beatledger.functions.text import fingerprint
from beatledger.operators.aggregates import count_by
from beatledger.operators.records import (
    drop_blank_lines,
    drop_header,
    split_fields,
    trim_lines,
)
from beatledger.schemas import EXPORT_FIELDS, STANDARD_HEADER


def profile_fields(lines: DataFrame) -> DataFrame:
    """Compute completeness and cardinality statistics for each field position.

    Values are compared exactly. `n_distinct` and `top_value` exclude empty strings, and ties
    for `top_value` are broken by the smallest value. Headers are not profiled.
    """
    records = drop_header(split_fields(drop_blank_lines(lines)))
    values = records.select(posexplode("fields").alias("field_index", "value"))
    is_non_empty = col("value") != ""
    most_frequent = F.min(
        when(is_non_empty, struct((-col("n")).alias("rarity"), "value"))
    )
    return (
        count_by(values, ["field_index", "value"])
        .groupBy("field_index")
        .agg(
            F.sum("n").alias("n_present"),
            zero_if_null(F.sum(when(~is_non_empty, col("n")))).alias("n_empty"),
            count_if(is_non_empty).alias("n_distinct"),
            F.max(length("value")).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            zero_if_null(-most_frequent["rarity"]).alias("top_n"),
        )
    )


def audit_files(lines: DataFrame) -> DataFrame:
    """Check each `source_file` for header issues, wrong field counts and duplicate lines.

    `header_status` is `standard`, `different` or `missing`, based on the file's first line.
    `repeated_lines` counts data lines that duplicate a line with a lower `line_id` in any file.
    """
    trimmed = trim_lines(lines)
    is_header = is_header_ignore_case()
    is_non_empty = col("line") != ""
    is_data = is_non_empty & ~is_header
    first_id = F.min("line_id")
    starts_with_header = F.min(when(is_header, col("line_id"))).eqNullSafe(first_id)
    has_standard_header = (
        F.min(when(col("line") == STANDARD_HEADER, col("line_id"))) == first_id
    )
    status = when(has_standard_header, "standard").when(starts_with_header, "different")
    file_stats = (
        split_fields(trimmed, last_index=len(EXPORT_FIELDS) - 1)
        .groupBy("source_file")
        .agg(
            count("*").alias("n_lines"),
            status.otherwise("missing").alias("header_status"),
            (count_if(is_header) - starts_with_header.cast("int")).alias(
                "later_headers"
            ),
            count_if(is_non_empty & (size("fields") < len(EXPORT_FIELDS))).alias(
                "narrow_lines"
            ),
            count_if(size("fields") > len(EXPORT_FIELDS)).alias("wide_lines"),
            count_if(is_data).alias("data_lines"),
        )
    )

    # Counting first occurrences avoids a join back to the lines, however many duplicates exist.
    first_occurrences = (
        split_fields(trimmed, last_index=0)
        .filter(is_data)
        .groupBy(fingerprint("line"))
        .agg(min_by("source_file", "line_id").alias("source_file"))
    )
    return (
        file_stats.join(
            count_by(first_occurrences, "source_file"), "source_file", "left"
        )
        .withColumn("repeated_lines", col("data_lines") - zero_if_null("n"))
        .drop("data_lines", "n")
    )
