"""Fixed-size sketches that avoid shuffling every distinct value."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lower,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

from beatledger.functions.fields import field
from beatledger.functions.text import ALL_KEYS, report_key, trim_white_space
from beatledger.functions.times import seconds_between
from beatledger.operators.aggregates import count_by, global_aggregate
from beatledger.plans.hints import with_columns_no_pushdown
from beatledger.plans.lineage import checkpointed
from beatledger.reports.keys import keyed_data_lines
from beatledger.schemas import FIELD_INDEX

# 2^14 registers give a standard error under 1%, at about 8 kB per sketch.
_REGISTER_BITS = 14

# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2_000
_QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}


def summarise_cases(lines: DataFrame) -> DataFrame:
    """Compute `n_lines` and a HyperLogLog sketch of case numbers (`cases`) per type and year."""
    keyed_lines = keyed_data_lines(lines, ["type", "year"]).dropna(
        subset=["type_key", "year_key"]
    )
    case_lines = keyed_lines.withColumn(
        "case_number", field(FIELD_INDEX["case_number"])
    )
    return (
        with_columns_no_pushdown(
            case_lines, case=lower(trim_white_space("case_number"))
        )
        .filter(col("case") != "")
        .groupBy("type_key", "year_key")
        .agg(
            count("*").alias("n_lines"),
            hll_sketch_agg("case", _REGISTER_BITS).alias("cases"),
        )
    )


def estimate_cases(summaries: DataFrame) -> DataFrame:
    """Merge summaries into line counts and approximate distinct case counts per type and year.

    Includes `ALL` totals. Summaries may span several exports; a case in more than one counts once.
    """
    return (
        summaries.cube("type_key", "year_key")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            hll_sketch_estimate(hll_union_agg("cases")).alias("approx_cases"),
        )
        .fillna(ALL_KEYS)
    )


def find_frequent_block_types(
    lines: DataFrame, inverse_support: int = 500
) -> DataFrame:
    """Find (street block, crime type) pairs that occur in at least 1 / `inverse_support` of lines.

    The first pass uses a fixed number of counters (Misra and Gries 1982) and cannot miss a heavy
    hitter. The second pass counts only those candidates, so the long tail is never shuffled
    and `approx_n` is in fact exact.
    """
    keyed_lines = with_columns_no_pushdown(
        keyed_data_lines(lines, ["type"]),
        block_key=report_key(field(FIELD_INDEX["street_block"])),
    )
    pairs = keyed_lines.select("block_key", "type_key").dropna()
    pairs = pairs.withColumn("hash", xxhash64("block_key", "type_key"))
    frequent_hashes = pairs.freqItems(["hash"], support=1 / (inverse_support + 1))
    candidates = frequent_hashes.select(explode("hash_freqItems").alias("candidate"))

    # Group non-candidate pairs under null so they still count towards the total.
    pair = when(col("candidate").isNotNull(), struct("block_key", "type_key")).alias(
        "pair"
    )
    joined = pairs.join(broadcast(candidates), col("hash") == col("candidate"), "left")
    counts = checkpointed(count_by(joined, pair))
    is_frequent = col("pair").isNotNull() & (
        col("n") * inverse_support >= global_aggregate(counts, F.sum("n"))
    )
    return counts.filter(is_frequent).select("pair.*", col("n").alias("approx_n"))


def compute_update_delay_quantiles(incidents: DataFrame) -> DataFrame:
    """Compute per-district quantiles of the seconds between an incident and its last update.

    `n` and `max_seconds` are exact. Each quantile is an observed delay at an approximate rank.
    Records with `updated_at` before `occurred_at` are excluded.
    """
    delay = seconds_between("occurred_at", "updated_at")
    quantiles = percentile_approx(delay, list(_QUANTILES.values()), _QUANTILE_ACCURACY)
    return (
        incidents.filter(col("district_id").isNotNull())
        .filter(col("updated_at") >= col("occurred_at"))
        .groupBy("district_id")
        .agg(
            count("*").alias("n"),
            F.max(delay).alias("max_seconds"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )
