"""Filter typed incident records to those with the fields an analysis requires."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lower, trim

# Maps each grouping key to the source text column it is derived from with `name_key`.
NAME_KEYS = {
    "type_key": "primary_type",
    "block_key": "street_block",
    "case_key": "case_number",
}


def filter_not_null(incidents: DataFrame, *columns: str) -> DataFrame:
    """Keep incidents where all `columns` are non-null, deriving any that are in `NAME_KEYS`.

    Filtering on the source columns allows predicate pushdown to the Parquet scan and avoids
    computing a key twice; `dropna` on a derived column would do neither.
    """
    key_sources = {key: source for key, source in NAME_KEYS.items() if key in columns}
    predicates = [
        f"{key_sources.get(column, column)} IS NOT NULL" for column in columns
    ]
    predicates += [f"trim({source}) != ''" for source in key_sources.values()]
    key_columns = {key: lower(trim(source)) for key, source in key_sources.items()}
    return incidents.filter(" AND ".join(predicates)).withColumns(key_columns)
