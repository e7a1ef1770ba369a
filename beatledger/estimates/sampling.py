"""Reproducible random sampling of the raw export.

Whether a line is sampled depends only on its `line_id` and the seed, never on the input's order or
partitioning.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_first, col, sqrt, substring_index

from beatledger.functions.numbers import uniform
from beatledger.functions.text import trim_white_space
from beatledger.plans.hints import with_columns_no_pushdown
from beatledger.plans.lineage import checkpointed
from beatledger.reports.keys import count_reports
from beatledger.schemas import HEADER_MARKER, STANDARD_HEADER
from beatledger.sources.files import require_not_exists
from beatledger.sources.tables import create_small_dataframe
from beatledger.sources.text import write_lines

_Z_SCORE_95 = 1.96


def sample_data_lines(lines: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample `size` non-blank, non-header lines, or return all of them if there are fewer.

    Each line gets a random key, and the lines with the lowest keys are selected. Only those below
    a threshold are sorted; the threshold is raised if too few qualify.
    """
    if size < 0:
        raise ValueError(f"the size must not be negative, got {size}")
    random_key = uniform("line_id", seed)
    threshold = (1.25 * size + 10 * math.sqrt(size)) / max(lines.count(), 1)
    while True:
        candidates = with_columns_no_pushdown(
            lines.filter(random_key < threshold), text=trim_white_space("line")
        )
        is_data = (col("text") != "") & (
            substring_index("text", ",", 1) != HEADER_MARKER
        )
        sample = (
            candidates.filter(is_data)
            .drop("text")
            .orderBy(random_key, "line_id")
            .limit(size)
        )
        sample = checkpointed(sample)
        if threshold >= 1 or sample.count() == size:
            return sample
        threshold *= 4


def write_sample_file(
    lines: DataFrame, output: str, size: int = 10_000, seed: int = 0
) -> DataFrame:
    """Write a sample file with the standard header and `size` random lines in their original order.

    Creates a single file in `output`, a directory that must not exist yet. Returns the sampled rows.
    """
    spark = lines.sparkSession
    require_not_exists(spark, output)
    sample = sample_data_lines(lines, size, seed)
    header = create_small_dataframe(
        spark, [(None, STANDARD_HEADER)], "line_id bigint, line string"
    )
    file_lines = header.union(sample.select("line_id", "line")).repartition(1)
    write_lines(file_lines.sortWithinPartitions(asc_nulls_first("line_id")), output)
    return sample


def estimate_type_counts(
    lines: DataFrame, scale_factor: int = 10, seed: int = 0
) -> DataFrame:
    """Estimate counts per crime type from a 1/`scale_factor` sample, with a 95% `margin` of error."""
    sample = lines.filter(uniform("line_id", seed) < 1 / scale_factor)
    n = col("n")
    return count_reports(sample, ["type"]).select(
        "key",
        n.alias("sample_n"),
        (n * scale_factor).alias("estimate"),
        (sqrt(n * (scale_factor * (scale_factor - 1))) * _Z_SCORE_95).alias("margin"),
    )
