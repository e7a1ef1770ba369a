"""Render canonical turns as training text with a loss mask, and parse that text back into turns.

Each turn is a row of `conv_id`, `position`, `item`, `role` and `text`, sorted by the last four.
Null positions sort last, a null role or text is treated as empty, and duplicate rows are kept as
separate turns. Rows with a null `conv_id` form one conversation. Other columns are ignored, and
empty input produces empty output.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import groupby, islice
from operator import itemgetter, or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    expr,
    floor,
    isnull,
    length,
    lit,
    regexp_replace,
    sort_array,
    struct,
    transform,
    when,
)

from beatledger.llm.chat_layouts import (
    STANDARD_LAYOUTS,
    Layouts,
    extract_canonical_turns,
)
from beatledger.llm.steps import null_safe_key, materialize, text_or_empty
from beatledger.llm.tasks import (
    Batches,
    rows_to_batch,
    split_batches_by_size,
    map_batches,
)
from beatledger.operators.ordered import scan_groups, slice_groups
from beatledger.plans.skew import HotKeys, find_hot_keys

# Escape sequences for the characters that can start a control token or another escape sequence.
_ESCAPES = {"&": "&amp;", "<": "&lt;", "[": "&#91;"}
_CONTROL_STRING = re.compile(r"[<\[]+[^<>\[\]&]+[>\]]+")
_DIGESTS_PER_BATCH = 4096
_DIGEST_SCHEMA = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("n_turns", pa.int64()),
        ("turns_sha256", pa.string()),
        ("loss_chars", pa.int64()),
        ("loss_sha256", pa.string()),
        ("formatted_chars", pa.int64()),
    ]
)
_PART_OR_DIGEST_SCHEMA = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("part", pa.int64()),
        ("formatted", pa.string()),
        (
            "loss_spans",
            pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])),
        ),
        ("digest", pa.struct(_DIGEST_SCHEMA)),
    ]
)


@dataclass(frozen=True)
class ChatTemplate:
    """A chat template whose `markers` map each role to its opening and closing control tokens.

    Other roles use `named`: the role goes between the first two tokens and the text before the
    third. A control token is a name in angle or square brackets, and is always escaped in turn text.
    """

    markers: Mapping[str, tuple[str, str]]
    named: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]")
    loss_role: str = "assistant"

    def __post_init__(self) -> None:
        if not all(map(_CONTROL_STRING.fullmatch, self.controls)):
            raise ValueError(
                "a control string must be a name in angle or square brackets"
            )
        if len({*self._roles, self.named[0]}) <= len(self.markers):
            raise ValueError("each role needs an opening string of its own")

    @cached_property
    def controls(self) -> list[str]:
        """All distinct control tokens, sorted."""
        return sorted(
            {*self.named, *(token for pair in self.markers.values() for token in pair)}
        )

    def escape(self, text: Column) -> Column:
        """Escape the first character of every control token and escape sequence in `text`."""
        escaped_text = text
        for character, entity in _ESCAPES.items():
            suffixes = [
                s[1:] for s in (*_ESCAPES.values(), *self.controls) if s[0] == character
            ]
            if suffixes:
                suffix_pattern = "|".join(map(re.escape, suffixes))
                escaped_text = regexp_replace(
                    escaped_text, f"{re.escape(character)}(?={suffix_pattern})", entity
                )
        return when(reduce(or_, map(text.contains, _ESCAPES)), escaped_text).otherwise(
            text
        )

    @staticmethod
    def unescape(text: str) -> str:
        """Restore the original text from the output of `escape`."""
        for character, entity in reversed(_ESCAPES.items()):
            text = text.replace(entity, character)
        return text

    def frame(self, role: Column) -> tuple[Column, Column]:
        """Return the opening and closing delimiters for a turn with the given `role`."""
        start_token, separator, end_token = map(lit, self.named)
        opening = concat(start_token, self.escape(role), separator)
        closing = end_token
        for name, (open_token, close_token) in self.markers.items():
            opening = when(role == name, open_token).otherwise(opening)
            closing = when(role == name, close_token).otherwise(closing)
        return opening, closing

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Yield the role and text of each turn. Raise `ValueError` if a turn is malformed."""
        leading_text, *parts = self._splitter.split(formatted)
        segments = zip(parts[::2], parts[1::2])
        for opening, text in segments:
            role = self._roles.get(opening)
            expected = self.named
            found = [opening]
            if role is None:
                role, (separator, text) = self.unescape(text), next(segments, ("", ""))
                found.append(separator)
            else:
                expected = self.markers[role]
            closing, trailing_text = next(segments, ("", ""))
            if (*found, closing) != tuple(expected) or trailing_text:
                raise ValueError(f"the turn opened by {opening} is not well marked")
            yield role, self.unescape(text)
        if leading_text:
            raise ValueError("there is text before the first turn")

    @cached_property
    def _roles(self) -> dict[str, str]:
        return {opening: role for role, (opening, _) in self.markers.items()}

    @cached_property
    def _splitter(self) -> re.Pattern:
        return re.compile(f"({'|'.join(map(re.escape, self.controls))})")


STANDARD_TEMPLATE = ChatTemplate(
    {
        "system": ("<<SYS>>", "<</SYS>>"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("<s>", "</s>"),
    }
)


def format_records(
    records: DataFrame,
    layouts: Layouts = STANDARD_LAYOUTS,
    template: ChatTemplate = STANDARD_TEMPLATE,
    part_chars: int = 1 << 20,
) -> DataFrame:
    """Run `format_conversations` on the canonical turns of JSON records, parsing each only once."""
    hot = find_hot_keys(records, ["conv_id"])
    return format_conversations(
        extract_canonical_turns(records, layouts), template, part_chars, hot
    )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = STANDARD_TEMPLATE,
    part_chars: int = 1 << 20,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Render turns into rows of `conv_id`, `part`, `formatted`, `loss_spans` and `is_short`.

    Loss spans are [`start`, `end`) code point offsets covering only the text of the template's loss
    role. A conversation shorter than `part_chars` is a single row flagged `is_short`. Longer ones
    are split at turn boundaries into parts numbered in ascending order. Text is shuffled once; only
    skewed conversations (very many turns) are materialized and spread across tasks. Pass their ids
    as `hot` to skip the hot key scan.
    """
    role = text_or_empty("role")
    text = text_or_empty()
    opening, closing = template.frame(role)
    rendered = turns.select(
        "conv_id",
        null_safe_key("conv_id").alias("key"),
        isnull("position").alias("unplaced"),
        "position",
        "item",
        role.alias("role"),
        text.alias("text"),
        opening.alias("opening"),
        closing.alias("closing"),
        length(template.escape(text)).alias("text_chars"),
    ).withColumn("chars", expr("length(opening) + text_chars + length(closing)"))
    order_cols = ["unplaced", "position", "item", "role", "text"]
    if hot is None:
        hot = find_hot_keys(turns, ["conv_id"])
    if hot:
        is_hot = hot.holds(["conv_id"])
        sliced = slice_groups(materialize(rendered.filter(is_hot)), ["key"], order_cols)
        rendered = rendered.filter(~is_hot).unionByName(
            sliced, allowMissingColumns=True
        )
    with_offsets = scan_groups(
        rendered, ["key"], order_cols, totals={"reached": col("chars")}
    )

    turn_start = col("reached") - col("chars")
    turn_struct = struct(
        (turn_start + length("opening")).alias("text_start"),
        "text_chars",
        (col("role") == template.loss_role).alias("bears_loss"),
        concat("opening", template.escape(col("text")), "closing").alias("rendered"),
    )

    def to_loss_span(turn: Column) -> Column:
        span_start = turn["text_start"] - col("part_start")
        return struct(
            span_start.alias("start"), (span_start + turn["text_chars"]).alias("end")
        )

    loss_turns = F.filter("pieces", lambda turn: turn["bears_loss"])
    return (
        with_offsets.groupBy(
            "key", "conv_id", floor(turn_start / part_chars).alias("part")
        )
        .agg(
            sort_array(collect_list(turn_struct)).alias("pieces"),
            F.min(turn_start).alias("part_start"),
            (F.max("reached") < part_chars).alias("is_short"),
        )
        .select(
            "conv_id",
            "part",
            array_join("pieces.rendered", "").alias("formatted"),
            transform(loss_turns, to_loss_span).alias("loss_spans"),
            "is_short",
        )
    )


def audit_conversations(
    formatted: DataFrame, template: ChatTemplate = STANDARD_TEMPLATE
) -> DataFrame:
    """Parse formatted conversations and hash their turns and the text in their loss spans.

    `turns_sha256` covers role, newline, text, newline for each turn. Short conversations are hashed
    before the shuffle. Hashing is sequential, so all parts of a longer conversation go to one task,
    which holds only one part at a time.
    """

    def compute_digest(conv_id: int | None, parts: Iterable[dict]) -> tuple:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for part in parts:
            formatted_chars += len(part["formatted"])
            for role, text in template.parse(part["formatted"]):
                turns_hash.update(f"{role}\n{text}\n".encode())
                n_turns += 1
            for span in part["loss_spans"]:
                text = template.unescape(part["formatted"][span["start"] : span["end"]])
                loss_hash.update(text.encode())
                loss_chars += len(text)
        return (
            conv_id,
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            formatted_chars,
        )

    def hash_short_conversations(batches: Batches) -> Batches:
        for batch in split_batches_by_size(batches, "formatted"):
            rows = batch.to_pylist()
            for row in filter(itemgetter("is_short"), rows):
                row.update(
                    digest=compute_digest(row["conv_id"], [row]),
                    formatted=None,
                    loss_spans=None,
                )
            yield pa.RecordBatch.from_pylist(rows, _PART_OR_DIGEST_SCHEMA)

    def finalize_digests(rows: Iterable[dict]) -> Iterator[tuple]:
        for (conv_id, precomputed), parts in groupby(
            rows, itemgetter("conv_id", "digest")
        ):
            yield (
                tuple(precomputed.values())
                if precomputed
                else compute_digest(conv_id, parts)
            )

    def hash_long_conversations(batches: Batches) -> Batches:
        bounded_batches = split_batches_by_size(batches, "formatted")
        digests = finalize_digests(
            row for batch in bounded_batches for row in batch.to_pylist()
        )
        while chunk := list(islice(digests, _DIGESTS_PER_BATCH)):
            yield rows_to_batch(chunk, _DIGEST_SCHEMA)

    parts = formatted.select("conv_id", "part", "formatted", "loss_spans", "is_short")
    partial_results = map_batches(
        parts, hash_short_conversations, _PART_OR_DIGEST_SCHEMA
    ).repartition("conv_id")
    return map_batches(
        partial_results.sortWithinPartitions("conv_id", "part"),
        hash_long_conversations,
        _DIGEST_SCHEMA,
    )
