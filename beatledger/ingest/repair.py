"""Repair quarantined lines that have only formatting errors."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, regexp_replace, when

from beatledger.ingest.parsing import get_accepted_lines
from beatledger.operators.records import trim_lines
from beatledger.plans.hints import with_columns_no_pushdown

# Regex pattern and replacement for each repair, applied in order.
REPAIRS = {
    "decorated_id": (r"\A#?(\d+)(?:\.0+)?,", "$1,"),
    "iso_date": (r"\A([^,]*,[^,]*,)(\d{4})-(\d\d)-(\d\d),", "$1$3/$4/$2,"),
    "midnight_assumed": (r"\A([^,]*,[^,]*,\d\d/\d\d/\d{4}),", "$1 12:00:00 AM,"),
    "space_before_quote": (r', +"([^",])', ',"$1'),
    "stray_quote": (r',([^",]+)"([^",]+),', ',"$1""$2",'),
    "trailing_commas": (r"( [AP]M),+\z", "$1"),
}


def repair_lines(quarantine: DataFrame) -> DataFrame:
    """Apply `REPAIRS` to each quarantined `line` and return the rows that now pass validation.

    `repairs` lists the repairs that changed the line. Unrecoverable lines, such as truncated
    ones or those with an invalid date, stay in quarantine.
    """
    repaired = trim_lines(quarantine).withColumnRenamed("reason", "first_reason")
    for name, (pattern, replacement) in REPAIRS.items():
        line = regexp_replace("line", pattern, replacement)
        repaired = with_columns_no_pushdown(
            repaired.withColumn(name, line != col("line")), line=line
        )
    repairs = concat_ws(",", *(when(col(name), name) for name in REPAIRS))
    return (
        get_accepted_lines(repaired)
        .withColumnRenamed("first_reason", "reason")
        .select(*quarantine.columns, repairs.alias("repairs"))
    )
