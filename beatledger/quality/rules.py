"""Validation rules that a typed incident table should pass before reporting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, when

from beatledger.functions.geometry import is_unplaced
from beatledger.functions.numbers import zero_if_null
from beatledger.functions.text import name_key
from beatledger.operators.aggregates import count_by
from beatledger.operators.incidents import filter_not_null
from beatledger.plans.lineage import checkpointed
from beatledger.plans.skew import lookup_join
from beatledger.sources.tables import write_table

# Violation predicates for row-level rules, which do not depend on other incidents.
_ROW_RULES = {
    "missing_time": lambda: col("occurred_at").isNull(),
    "missing_type": lambda: name_key("primary_type").isNull(),
    "missing_arrest": lambda: col("arrest").isNull(),
    "unknown_district": lambda: col("is_listed").isNull(),
    "unplaced": is_unplaced,
    "updated_before_occurred": lambda: col("updated_at") < col("occurred_at"),
}
_SHARED_CASE = "shared_case_number"
RULES = (*_ROW_RULES, _SHARED_CASE)


def find_violations(incidents: DataFrame, districts: DataFrame) -> DataFrame:
    """Check incidents against `RULES` and return `incident_id` and `rule` for each violation."""
    known_districts = districts.select("district_id", lit(True).alias("is_listed"))
    failed_rules = array(
        *(when(predicate(), rule) for rule, predicate in _ROW_RULES.items())
    )
    row_violations = (
        incidents.join(known_districts, "district_id", "left")
        .select("incident_id", explode(failed_rules).alias("rule"))
        .dropna()
    )
    cases = filter_not_null(incidents, "case_key").select("incident_id", "case_key")
    duplicate_cases = checkpointed(count_by(cases, "case_key").filter(col("n") > 1))
    case_violations = lookup_join(cases, duplicate_cases, ["case_key"], "left_semi")
    return row_violations.union(
        case_violations.select("incident_id", lit(_SHARED_CASE))
    )


def validate_incidents(
    incidents: DataFrame, districts: DataFrame, findings: str
) -> DataFrame:
    """Write all violations to a new table at `findings` and return a summary.

    The summary has one row per rule, with the `checked` and `failed` row counts and the lowest
    failing incident ID.
    """
    violations = write_table(find_violations(incidents, districts), findings)
    failures = violations.groupBy("rule").agg(
        count("*").alias("failed"), F.min("incident_id").alias("first_incident_id")
    )
    return (
        incidents.agg(count("*").alias("checked"))
        .select(explode(lit(list(RULES))).alias("rule"), "checked")
        .join(failures, "rule", "left")
        .withColumn("failed", zero_if_null("failed"))
    )
