"""Readers and writers for count files: `key<TAB>n` lines with no header and no quoting.

A *result directory* contains one report. A *report root* contains several, each in a partition
directory named `report=<name>`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, get, lit, split, struct, when

from beatledger.functions.numbers import parse_signed
from beatledger.functions.text import trim_white_space
from beatledger.operators.ordered import SLICE_COLUMN, running_totals
from beatledger.plans.hints import with_columns_no_pushdown
from beatledger.sources.files import exists, is_complete, list_names, require_complete
from beatledger.sources.tables import create_small_dataframe
from beatledger.sources.text import read_lines


def validate_count_lines(lines: DataFrame) -> DataFrame:
    """Replace `line` with `status`, `key` and `n`; the last two are null unless `status` is `ok`.

    The other statuses are `blank`, `no_tab` and `bad_count`. The line is trimmed before it is
    split, so an empty key or an empty count is reported as `no_tab`.
    """
    is_valid = col("n").isNotNull()
    status = (
        when(is_valid, "ok")
        .when(col("count_text").isNotNull(), "bad_count")
        .when(col("key") != "", "no_tab")
        .otherwise("blank")
    )
    passthrough_columns = [column for column in lines.columns if column != "line"]
    return _split_count_lines(lines).select(
        *passthrough_columns,
        status.alias("status"),
        when(is_valid, col("key")).alias("key"),
        "n",
    )


def parse_counts(lines: DataFrame) -> DataFrame:
    """Replace `line` with the parsed `key` and `n`, dropping malformed lines."""
    return _split_count_lines(lines).filter("n IS NOT NULL").drop("line", "count_text")


def write_counts(
    counts: DataFrame,
    path: str,
    mode: str = "errorifexists",
    single_file: bool = True,
    files: int | None = None,
) -> None:
    """Write `key` and `n` to a result directory, in ascending key order.

    A single file suits low-cardinality reports. With `single_file=False` the output is
    range-partitioned by key, so it is globally sorted when read in file name order. `files` sets
    the number of partitions; by default Spark chooses it from the size of the result.
    """
    if single_file:
        partitioned = counts.repartition(1)
    elif files is None:
        partitioned = counts.repartitionByRange("key")
    else:
        partitioned = counts.repartitionByRange(files, "key")
    partitioned.sortWithinPartitions("key").select(_format_count_line()).write.mode(
        mode
    ).text(path)


def read_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read `key` and `n` from a completed result directory."""
    require_complete(spark, path)
    return parse_counts(read_lines(spark, path))


def read_numbered_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read completed counts and add `position`, each key's line number across the sorted files."""
    require_complete(spark, path)
    file_block = struct("_metadata.file_name", "_metadata.file_block_start")
    lines = read_lines(spark, path).select("line", file_block.alias(SLICE_COLUMN))
    return running_totals(parse_counts(lines), ["key"], position=lit(1))


def report_folder(root: str, report: str) -> str:
    """Return the partition directory of `report` under a report root."""
    return f"{root}/report={report}"


def write_reports(
    counts: DataFrame, root: str, mode: str = "errorifexists", single_file: bool = True
) -> None:
    """Write `key` and `n` to a report root in a single commit, partitioned by `report`.

    Each report is one sorted file. With `single_file=False`, the file count depends on its size.
    """
    partitioned = (
        counts.repartition("report")
        if single_file
        else counts.repartitionByRange("report", "key")
    )
    lines = partitioned.sortWithinPartitions("report", "key").select(
        "report", _format_count_line()
    )
    lines.write.mode(mode).partitionBy("report").text(root)


def read_reports(spark: SparkSession, root: str) -> DataFrame:
    """Read `report`, `key` and `n` from a report root, skipping malformed lines.

    `_SUCCESS` markers are optional because a root may be assembled manually. A root without one
    is rejected as incomplete if it has an empty or partially written directory.
    """
    report_dirs = [f"{root}/{name}" for name in list_names(spark, root)]
    if not is_complete(spark, root):
        for path in (root, *report_dirs):
            if exists(spark, f"{path}/_temporary") or not list_names(spark, path):
                raise FileNotFoundError(f"{path} holds no finished result")
    schema = "line string, report string"
    lines = (
        spark.read.schema(schema).text(root)
        if report_dirs
        else create_small_dataframe(spark, [], schema)
    )
    return parse_counts(lines.fillna("", "report"))


def _split_count_lines(lines: DataFrame) -> DataFrame:
    """Split each line on the first tab into `key` and `count_text`, and parse the count as `n`."""
    parts = split(trim_white_space("line"), "\t", 2)
    split_df = lines.withColumns({"key": get(parts, 0), "count_text": get(parts, 1)})
    trimmed_df = split_df.withColumn("count_text", trim_white_space("count_text"))
    return with_columns_no_pushdown(trimmed_df, n=parse_signed("count_text"))


def _format_count_line() -> Column:
    return concat_ws("\t", "key", col("n").cast("string")).alias("line")
