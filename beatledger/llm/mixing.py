"""Mix sources to target weights on a low-discrepancy schedule, using only DataFrame operations.

Each source's documents are shuffled once per epoch and split into blocks with a fixed word count.
Output slots are assigned to sources by mapping van der Corput points through the cumulative
weights, so every contiguous range of the mix approximates the target proportions. A source's k-th
slot is then filled with its k-th block.

A null text has no words, and a null source is treated as a separate source. Every row is a
document, even if its id is null or duplicated. Other columns are ignored, and empty input produces
empty output.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    sequence,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
)

from beatledger.functions.numbers import zero_if_null
from beatledger.llm.steps import (
    null_safe_key,
    deduplicate_by_key,
    materialize,
    with_prefix_sums,
    text_or_empty,
)
from beatledger.operators.aggregates import global_aggregate
from beatledger.plans.hints import broadcast_if_small
from beatledger.plans.lineage import checkpointed
from beatledger.plans.skew import lookup_join

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def measure_documents(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `source`, word count (`size`), `fingerprint` and a unique `row` id."""
    return materialize(
        docs.select(
            "doc_id",
            "source",
            regexp_count(text_or_empty(), lit(WORD_PATTERN))
            .cast("bigint")
            .alias("size"),
            _fingerprint().alias("fingerprint"),
            monotonically_increasing_id().alias("row"),
        )
    )


def assign_cyclic_weights(doc_sizes: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` by cycling `pattern` in code point order, nulls last."""
    sources = (
        doc_sizes.select("source").distinct().withColumn("key", null_safe_key("source"))
    )
    ranked = with_prefix_sums(sources, ["key"], rank=lit(1))
    weights = lit([float(weight) for weight in pattern])
    weight = get(weights, (col("rank") % len(pattern)).cast("int"))
    return ranked.select("source", weight.alias("weight"))


def compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, share: float = 1.0, max_epochs: int = 1
) -> DataFrame:
    """Return each `source` with its `source_size` and `target` word count.

    A budget of `share` times the total word count is allocated by `weights`, a table of `source`
    and `weight`. Each target is capped at `max_epochs` times the source's size, and the excess is
    redistributed to the other sources by weight. A source without a positive weight gets a target
    of zero, and multiple weights for one source are summed.
    """
    sources = checkpointed(
        doc_sizes.select("source", "size")
        .unionByName(weights.select("source", "weight"), allowMissingColumns=True)
        .groupBy("source")
        .agg(
            F.sum("size").alias("source_size"),
            F.sum("weight").cast("double").alias("weight"),
        )
        .filter("source_size IS NOT NULL")
        .withColumn("ceiling", col("source_size") * max_epochs)
    )
    weighted = sources.filter("weight > 0").withColumn(
        "full_at", try_divide("ceiling", "weight")
    )
    prefix_sums = with_prefix_sums(
        weighted,
        ["full_at", "source"],
        full_words=col("ceiling"),
        full_weight=col("weight"),
    )
    # Water-filling: assuming that only the sources before a given row are capped never overestimates
    # the words per unit of weight, and is exact for one row. The maximum is therefore the true level.
    remaining_words = share * global_aggregate(sources, F.sum("source_size")) - col(
        "full_words"
    )
    remaining_weight = global_aggregate(weighted, F.sum("weight")) - col("full_weight")
    levels = prefix_sums.select(
        try_divide(remaining_words, remaining_weight).alias("level")
    )
    target = least("ceiling", global_aggregate(levels, F.max("level")) * col("weight"))
    target = when(col("weight") > 0, target).otherwise(0.0)
    return checkpointed(sources.select("source", "source_size", target.alias("target")))


def schedule_mix(
    doc_sizes: DataFrame, targets: DataFrame, block_words: int = 2048, seed: int = 0
) -> DataFrame:
    """Return the document segments that make up the mix, to be read in `slot`, `offset` order.

    A segment covers `words` words of document `row`, starting at `first_word`, in a given `epoch`.
    Each source meets its target to the nearest word, so its last block may be partial. Slot numbers
    have gaps. The result depends on the rows and `seed`, not on row order or partitioning.
    """
    sources = _assign_source_intervals(targets, block_words)
    segments = _split_into_blocks(doc_sizes, sources, block_words, seed)
    return segments.join(_assign_slots(sources), ["first_point", "block"]).select(
        *"slot offset row doc_id fingerprint source size epoch first_word words".split()
    )


def count_sampled_words(
    doc_sizes: DataFrame, targets: DataFrame, segments: DataFrame
) -> DataFrame:
    """Return each document's `size`, sampled word count (`taken`), and source size and `target`."""
    sampled = segments.groupBy("row").agg(
        F.sum("words").alias("taken"), F.min("slot").alias("slot")
    )
    return _join_sources(doc_sizes.join(sampled, "row", "left"), targets).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        zero_if_null("taken").alias("taken"),
        "source",
        col("slot").alias("first_slot"),
    )


def mix_documents(
    docs: DataFrame,
    weights: DataFrame | Sequence[float],
    share: float = 1.0,
    max_epochs: int = 1,
    block_words: int = 2048,
    seed: int = 0,
) -> DataFrame:
    """Return full rows of `docs` in mix order, once for each time they are sampled.

    `weights` is a table (see `compute_source_targets`) or a pattern (see `assign_cyclic_weights`).
    Texts are never truncated: the document that crosses a source's target is included if at least
    half of it was sampled. Rows that share an id count as one document.
    """
    docs = deduplicate_by_key(docs, "doc_id")
    doc_sizes = measure_documents(docs)
    if not isinstance(weights, DataFrame):
        weights = assign_cyclic_weights(doc_sizes, weights)
    targets = compute_source_targets(doc_sizes, weights, share, max_epochs)
    position = col("slot") * block_words + col("offset")
    samples = (
        schedule_mix(doc_sizes, targets, block_words, seed)
        .groupBy(null_safe_key("doc_id").alias("id"), "fingerprint", "size", "epoch")
        .agg(F.sum("words").alias("words"), F.min(position).alias("place"))
        .filter("2 * words >= size")
        .select("id", "fingerprint", "place")
    )
    keyed_docs = docs.select(
        null_safe_key("doc_id").alias("id"),
        _fingerprint().alias("fingerprint"),
        struct("*").alias("document"),
    )
    mixed = keyed_docs.join(
        broadcast_if_small(materialize(samples)), ["id", "fingerprint"]
    )
    return mixed.orderBy("place").select("document.*")


def _fingerprint() -> Column:
    return xxhash64("doc_id", null_safe_key("source"), "text")


def _join_sources(df: DataFrame, sources: DataFrame) -> DataFrame:
    keyed_sources = sources.withColumn("key", null_safe_key("source")).drop("source")
    return lookup_join(
        df.withColumn("key", null_safe_key("source")), keyed_sources, ["key"]
    )


def _assign_source_intervals(targets: DataFrame, block_words: int) -> DataFrame:
    """Assign each sampled source a contiguous interval of points, one point per block."""
    sources = (
        targets.withColumn("quota", F.round("target").cast("bigint"))
        .filter("quota > 0 AND source_size > 0")
        .withColumn("epochs", expr("(quota - 1) div source_size + 1"))
        .withColumn("blocks", expr(f"(quota - 1) div {block_words} + 1"))
    )
    stream_words = col("epochs") * col("source_size")
    return checkpointed(
        with_prefix_sums(
            sources, ["source"], first_point=col("blocks"), stream_start=stream_words
        )
    )


def _assign_slots(sources: DataFrame) -> DataFrame:
    """Return each `slot` with its source's `first_point` and its rank in that source (`block`).

    A slot's van der Corput point is its bit-reversed number. Bit reversal is a permutation of a
    power-of-two range, so each source gets exactly one slot per block.
    """
    n_points, mean_blocks = sources.agg(
        *(zero_if_null(agg_fn("blocks")) for agg_fn in (F.sum, avg))
    ).first()
    bits = max(n_points - 1, 1).bit_length()
    bit_reversal_sql = " + ".join(
        f"shiftleft(shiftright(id, {bit}) & 1, {bits - 1 - bit})" for bit in range(bits)
    )
    # Turn the range join into an equi-join by binning points into cells that each overlap few
    # intervals. Intervals are exploded into cells in two steps to keep the arrays small.
    cell_bits = min(int(mean_blocks).bit_length(), bits // 2)
    slots = (
        sources.sparkSession.range(1 << bits)
        .selectExpr("id AS slot", f"{bit_reversal_sql} AS point")
        .withColumn("cell", shiftright("point", cell_bits))
    )
    intervals = sources.selectExpr(
        "first_point", "first_point + blocks - 1 AS last_point"
    )
    first_cell, last_cell = (
        shiftright(bound, cell_bits) for bound in ("first_point", "last_point")
    )
    stride = lit(1 << bits // 2)
    cell_ranges = intervals.withColumn(
        "cell", explode(sequence(first_cell, last_cell, stride))
    )
    cells = sequence("cell", least(col("cell") + stride - 1, last_cell))
    return (
        slots.join(cell_ranges.withColumn("cell", explode(cells)), "cell")
        .filter("point BETWEEN first_point AND last_point")
        .selectExpr("slot", "first_point", f"{_rank_in_interval_sql(bits)} AS block")
    )


def _rank_in_interval_sql(bits: int) -> str:
    """Build a SQL expression that counts earlier slots whose points lie in the same interval.

    Each set bit of a slot represents a range of earlier slots with evenly spaced points. These
    can be counted by division, so ranking needs no sort, however many slots a source has.
    """
    terms = []
    for bit in range(bits):
        spacing_bits = bits - bit
        phase = f"(point & {(1 << spacing_bits - 1) - 1}L)"
        up_to_last = f"shiftright(last_point - {phase}, {spacing_bits})"
        before_first = f"shiftright(first_point - 1 - {phase}, {spacing_bits})"
        terms.append(f"(shiftright(slot, {bit}) & 1) * ({up_to_last} - {before_first})")
    return " + ".join(terms)


def _split_into_blocks(
    doc_sizes: DataFrame, sources: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Concatenate each source's shuffled epochs, truncate at the quota and split into blocks."""
    doc_epochs = (
        _join_sources(doc_sizes.filter("size > 0"), sources)
        .select(*doc_sizes.columns, "quota", "first_point", "stream_start", "epochs")
        .withColumn("epoch", explode(sequence(lit(0), col("epochs") - 1)))
        .withColumn("lot", xxhash64(lit(seed), "epoch", "fingerprint"))
    )
    doc_offsets = with_prefix_sums(
        doc_epochs, ["first_point", "epoch", "lot", "row"], before=col("size")
    )
    blocks = expr(f"sequence(start div {block_words}, (end - 1) div {block_words})")
    segment_start = greatest("start", col("block") * block_words)
    segment_end = least("end", (col("block") + 1) * block_words)
    return (
        doc_offsets.withColumn("start", col("before") - col("stream_start"))
        .filter("start < quota")
        .withColumn("end", least(col("start") + col("size"), "quota"))
        .withColumn("block", explode(blocks))
        .withColumn("offset", segment_start % block_words)
        .withColumn("first_word", segment_start - col("start"))
        .withColumn("words", segment_end - segment_start)
    )
