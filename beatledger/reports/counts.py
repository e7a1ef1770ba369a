"""Individual count reports. Each reads a `line` column and returns `key` and `n`, sorted by key.

Lines are split on every comma, quoted or not, and each report requires only the fields it
uses, so report totals can differ for the same input. `beatledger.quality.quoting` measures
the impact of quoted commas on the counts.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lower, when

from beatledger.functions.fields import ARRESTED, field, flag_label, is_header
from beatledger.operators.aggregates import count_by, sort_by_key
from beatledger.operators.records import (
    clean_keys,
    drop_blank_lines,
    drop_header,
    extract_year,
    label_flag,
    require_field,
    select_field,
    split_fields,
)
from beatledger.reports.keys import REPORT_FIELDS
from beatledger.schemas import FIELD_INDEX


def count_by_field(
    lines: DataFrame, index: int, sep: str = ",", skip_header: bool = False
) -> DataFrame:
    """Count lines by the lowercased value of field `index`."""
    return _count_keys(
        select_field(parse_records(lines, index, sep, skip_header), index)
    )


def count_by_type(
    lines: DataFrame, index: int = REPORT_FIELDS["type"], skip_header: bool = False
) -> DataFrame:
    """Count lines by crime type. Unless skipped, headers are counted under `primary type`."""
    return count_by_field(lines, index, skip_header=skip_header)


def count_by_location(
    lines: DataFrame, index: int = REPORT_FIELDS["location"], skip_header: bool = False
) -> DataFrame:
    """Count lines by location type. Unless skipped, headers are counted under `location`."""
    return count_by_field(lines, index, skip_header=skip_header)


def count_by_year(
    lines: DataFrame, index: int = REPORT_FIELDS["year"], on_error: str = "fail"
) -> DataFrame:
    """Count non-header lines by year. A date with no year fails unless `on_error="drop"`."""
    # Null out header dates instead of filtering, since a filter might run after date validation.
    date_text = when(~is_header(), lower(field(index)))
    return _count_keys(extract_year(parse_records(lines, index), date_text, on_error))


def count_by_arrest(
    lines: DataFrame, index: int = REPORT_FIELDS["arrest"], skip_header: bool = False
) -> DataFrame:
    """Count lines by arrest label. Unless skipped, headers are counted as `Not Arrested`."""
    records = parse_records(lines, index, skip_header=skip_header)
    return sort_by_key(count_by(label_flag(records, field(index))))


def arrests_by_district(lines: DataFrame) -> DataFrame:
    """Count arrests by district. Districts are strings, so `007` and `7` are distinct keys."""
    index = FIELD_INDEX["district_id"]
    is_arrest = flag_label(field(REPORT_FIELDS["arrest"])) == ARRESTED
    return _count_keys(
        select_field(parse_records(lines, index).filter(is_arrest), index)
    )


def parse_records(
    lines: DataFrame, index: int, sep: str = ",", skip_header: bool = False
) -> DataFrame:
    """Split non-blank lines up to field `index`, dropping those with too few fields."""
    records = require_field(split_fields(drop_blank_lines(lines), sep, index), index)
    return drop_header(records) if skip_header else records


def _count_keys(df: DataFrame) -> DataFrame:
    return sort_by_key(count_by(clean_keys(df)))
