"""Load the raw export into typed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when, year

from beatledger.functions.text import fingerprint, trim_white_space
from beatledger.ingest.parsing import (
    get_accepted_lines,
    parse_lines,
    get_rejected_lines,
    parse_accepted_lines,
)
from beatledger.schemas import INCIDENT_COLUMNS, INCIDENT_SCHEMA
from beatledger.sources.files import resolve_save_mode, require_complete
from beatledger.sources.tables import write_table
from beatledger.sources.text import read_lines, with_source_file

INCIDENTS = "incidents"
QUARANTINE = "quarantine"
QUARANTINE_SCHEMA = "source_file string, line string, reason string"


def load_incidents(spark: SparkSession, source: str, output: str) -> None:
    """Load the text files at `source` into two tables under `output`, overwriting both.

    `table=incidents` contains all accepted lines, including duplicates, partitioned by `year`.
    `table=quarantine` contains rejected lines with their source file and reason. Both are written
    in a single scan and commit, so they stay consistent.
    """
    mode = resolve_save_mode(spark, output, replace=True, sources=[source])
    is_accepted = col("reason").isNull()
    parsed = parse_lines(with_source_file(read_lines(spark, source))).select(
        *(when(is_accepted, col(name)).alias(name) for name in INCIDENT_COLUMNS),
        *(
            when(~is_accepted, col(name)).alias(name)
            for name in ("source_file", "line")
        ),
        "reason",
        when(is_accepted, INCIDENTS).otherwise(QUARANTINE).alias("table"),
    )
    parsed.withColumn("year", year("occurred_at")).write.parquet(
        output, mode, ["table", "year"]
    )


def read_loaded_incidents(spark: SparkSession, output: str) -> DataFrame:
    """Read the 15 incident columns and `year` from a completed load."""
    return _read_loaded_table(spark, output, INCIDENTS).select(
        *INCIDENT_COLUMNS, "year"
    )


def read_loaded_quarantine(spark: SparkSession, output: str) -> DataFrame:
    """Read the rejected lines from a completed load, with their source file and reason."""
    return _read_loaded_table(spark, output, QUARANTINE).select(
        "source_file", "line", "reason"
    )


def write_quarantine(
    lines: DataFrame, path: str, mode: str = "errorifexists"
) -> DataFrame:
    """Write the lines that fail validation, partitioned by `reason`, and return that table."""
    rejected = get_rejected_lines(lines).hint("rebalance", "reason")
    return write_table(rejected, path, mode, divide_by="reason")


def latest_versions(lines: DataFrame) -> DataFrame:
    """Deduplicate overlapping exports, given as `line_id` and `line`, to one row per incident.

    Keeps the line with the latest `updated_at`, breaking ties by the highest `line_id`. The result
    has the 15 incident columns, `line_id`, `n_lines` (the incident's accepted line count) and
    `n_versions` (the number of distinct texts among those lines).
    """
    latest_line_ids = (
        get_accepted_lines(lines)
        .groupBy("incident_id", "updated_at", fingerprint("text"))
        .agg(F.max("line_id").alias("line_id"), count("*").alias("copies"))
        .groupBy("incident_id")
        .agg(
            F.max(struct("updated_at", "line_id"))["line_id"].alias("line_id"),
            F.sum("copies").alias("n_lines"),
            count("*").alias("n_versions"),
        )
    )
    # Versions are counted by digest, so the full text is shuffled at most once, for this join.
    latest_lines = lines.join(latest_line_ids, "line_id").withColumn(
        "text", trim_white_space("line")
    )
    return parse_accepted_lines(latest_lines, "text").select(
        *INCIDENT_COLUMNS, "line_id", "n_lines", "n_versions"
    )


def _read_loaded_table(spark: SparkSession, output: str, table: str) -> DataFrame:
    require_complete(spark, output)
    schema = f"{INCIDENT_SCHEMA}, {QUARANTINE_SCHEMA}, table string, year int"
    return spark.read.schema(schema).parquet(output).filter(col("table") == table)
