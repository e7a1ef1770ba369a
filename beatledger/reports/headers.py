"""Counts by column name, with the column position resolved from each file's header."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    lit,
    lower,
    min_by,
    split,
    transform,
    trim,
)

from beatledger.functions.fields import field, is_header_ignore_case
from beatledger.operators.aggregates import count_by
from beatledger.operators.records import clean_keys, drop_blank_lines, split_fields
from beatledger.plans.lineage import checkpointed
from beatledger.plans.skew import lookup_join
from beatledger.schemas import EXPORT_FIELDS
from beatledger.sources.tables import write_table

log = logging.getLogger(__name__)

_ABSENT = -1


def count_by_header_name(
    lines: DataFrame, title: str, skipped_output: str
) -> DataFrame:
    """Count lines by the column named `title`, across files whose column order may differ.

    A file's first header defines its layout; files without a header are assumed to use the
    standard layout. Files whose header lacks `title` are skipped, and their names and headers
    are written to a new table at `skipped_output`.
    """
    col_name = title.strip(" ").lower()
    standard_names = [export_field.title.lower() for export_field in EXPORT_FIELDS]
    standard_index = (
        standard_names.index(col_name) if col_name in standard_names else _ABSENT
    )

    trimmed = drop_blank_lines(lines)
    header_names = transform(split("header", ","), lambda name: lower(trim(name)))
    index_overrides = checkpointed(
        split_fields(trimmed, last_index=0)
        .filter(is_header_ignore_case())
        .groupBy("source_file")
        .agg(min_by("line", "line_id").alias("header"))
        .withColumn("index", array_position(header_names, col_name).cast("int") - 1)
        .filter((col("index") != standard_index) | (col("index") == _ABSENT))
    )
    skipped_files = index_overrides.filter(col("index") == _ABSENT).drop("index")
    if not write_table(skipped_files, skipped_output).isEmpty():
        log.warning(
            "files without a %r column were skipped; see %s", title, skipped_output
        )

    lines_with_index = lookup_join(
        trimmed, index_overrides.drop("header"), ["source_file"], "left"
    )
    records = split_fields(lines_with_index).filter(~is_header_ignore_case())
    value = field(coalesce("index", lit(standard_index)))
    return count_by(clean_keys(records.withColumn("key", lower(value))))
