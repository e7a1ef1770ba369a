"""Normalize JSON records with different layouts into canonical turns.

A record's *fingerprint* is a hash of its nested field paths, such as `messages[].role`. Each task
matches the distinct fingerprints it sees against a list of declarative layouts. Every record is
then converted by the Spark expression for its layout. Nothing is shuffled or materialized.

Records are rows of `conv_id`, `position` and the JSON string `record`; a conversation may span any
number of records. Null, malformed and unrecognized records produce no turns and are reported by
`count_records_by_schema`. Other columns are ignored, and empty input produces empty output.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    lit,
    nullif,
    posexplode,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type
from xxhash import xxh3_64_intdigest

from beatledger.llm.steps import text_or_empty
from beatledger.plans.hints import with_columns_no_pushdown
from beatledger.plans.shipping import ship_package

_FINGERPRINT_SCHEMA = pa.struct(
    [
        ("paths", pa.list_(pa.string())),
        ("fingerprint", pa.int64()),
        ("layout", pa.string()),
    ]
)


@dataclass(frozen=True)
class Fields:
    """A rule that builds one turn with a fixed `role` by concatenating the text at `paths`.

    Only the first path is required. An `optional` turn requires none and is omitted if empty.
    """

    role: str
    paths: tuple[str, ...]
    optional: bool = False

    def required(self) -> list[str]:
        """Return the field paths that a record must have."""
        return [] if self.optional else [self.paths[0]]

    def turns(self, record: Column) -> Column:
        """Extract an array of turns from a parsed `record`."""
        parts = (nullif(_text_at(record, path), lit("")) for path in self.paths)
        turns = array(_turn_struct(lit(self.role), concat_ws("\n\n", *parts)))
        return (
            F.filter(turns, lambda turn: turn["text"] != "") if self.optional else turns
        )


@dataclass(frozen=True)
class Messages:
    """A rule that builds one turn per item of the array at `path`, or per record if there is no path.

    `role` and `text` are paths within an item, and `aliases` maps source roles to canonical roles.
    """

    path: str | None
    role: str
    text: str
    aliases: Mapping[str, str] = field(default_factory=dict)

    def required(self) -> list[str]:
        """Return the field paths that a record must have."""
        return [
            f"{self.path}[].{name}" if self.path else name
            for name in (self.role, self.text)
        ]

    def turns(self, record: Column) -> Column:
        """Extract an array of turns from a parsed `record`."""

        def to_turn(item: Column) -> Column:
            role = _text_at(item, self.role)
            alias_cases = (
                when(role == alias, canonical)
                for alias, canonical in self.aliases.items()
            )
            return _turn_struct(coalesce(*alias_cases, role), _text_at(item, self.text))

        return transform(
            _items_at(record, self.path) if self.path else array(record), to_turn
        )


Layouts = Mapping[str, Sequence[Fields | Messages]]

_SYSTEM = Fields("system", ("system",), optional=True)

# Common layouts of chat and instruction data. The first layout that matches a record is used.
STANDARD_LAYOUTS: Layouts = {
    "content_blocks": (_SYSTEM, Messages("messages", "role", "content[].text")),
    "messages": (_SYSTEM, Messages("messages", "role", "content")),
    "speakers": (
        _SYSTEM,
        Messages(
            "conversations", "from", "value", {"human": "user", "gpt": "assistant"}
        ),
    ),
    "instruction": (
        _SYSTEM,
        Fields("user", ("instruction", "input")),
        Fields("assistant", ("output",)),
    ),
    "completion": (
        _SYSTEM,
        Fields("user", ("prompt",)),
        Fields("assistant", ("completion",)),
    ),
    "question": (
        _SYSTEM,
        Fields("user", ("question",)),
        Fields("assistant", ("answer",)),
    ),
    "single_turn": (Messages(None, "role", "text"),),
}


def fingerprint_records(
    records: DataFrame, layouts: Layouts = STANDARD_LAYOUTS
) -> DataFrame:
    """Return each record with its sorted field `paths`, `fingerprint` and `layout` (null if none)."""
    required_paths = {
        name: {path for rule in rules for path in rule.required()}
        for name, rules in layouts.items()
    }

    @arrow_udf(from_arrow_type(_FINGERPRINT_SCHEMA))
    def fingerprint_batch(json_strings: pa.Array) -> pa.Array:
        results, layout_cache = [], {}
        for json_string in json_strings:
            paths = extract_field_paths(json_string.as_py())
            fingerprint = xxh3_64_intdigest(json.dumps(paths).encode()) >> 1
            if fingerprint not in layout_cache:
                matches = (
                    name
                    for name in required_paths
                    if required_paths[name].issubset(paths)
                )
                layout_cache[fingerprint] = next(matches, None)
            results.append((paths, fingerprint, layout_cache[fingerprint]))
        return pa.array(results, _FINGERPRINT_SCHEMA)

    ship_package(records.sparkSession)
    fingerprinted = records.select(
        "conv_id", "position", "record", fingerprint_batch("record").alias("shape")
    )
    return fingerprinted.select("conv_id", "position", "record", "shape.*")


def count_records_by_schema(
    records: DataFrame, layouts: Layouts = STANDARD_LAYOUTS
) -> DataFrame:
    """Count the records per `fingerprint`, along with its `paths` and `layout` (null if none)."""
    by_schema = fingerprint_records(records, layouts).groupBy(
        "fingerprint", "paths", "layout"
    )
    return by_schema.agg(count("*").alias("records"))


def extract_canonical_turns(
    records: DataFrame, layouts: Layouts = STANDARD_LAYOUTS
) -> DataFrame:
    """Explode records into one row per turn: `conv_id`, `position`, `item`, `role` and `text`.

    `item` is the turn's index within the record at `position`. A null role or text becomes empty.
    """
    conversions = (
        when(
            col("layout") == name,
            concat(*(rule.turns(col("parsed")) for rule in rules)),
        )
        for name, rules in layouts.items()
    )
    return (
        with_columns_no_pushdown(
            fingerprint_records(records, layouts), parsed=try_parse_json("record")
        )
        .select(
            "conv_id",
            "position",
            posexplode(coalesce(*conversions)).alias("item", "turn"),
        )
        .select("conv_id", "position", "item", "turn.role", "turn.text")
    )


def extract_field_paths(record: str | None) -> list[str]:
    """Return the sorted leaf paths of a JSON string, or [] if it is malformed or has duplicate keys."""

    def walk(value: object, path: str) -> Iterator[str]:
        if isinstance(value, dict):
            for name, child in value.items():
                yield from walk(child, f"{path}.{name}" if path else name)
        elif isinstance(value, list):
            for child in value:
                yield from walk(child, f"{path}[]")
        else:
            yield path

    def reject_duplicate_keys(pairs: list[tuple]) -> dict:
        if len(fields := dict(pairs)) < len(pairs):
            raise ValueError("a field occurs twice")
        return fields

    try:
        parsed = json.loads(
            record or "", object_pairs_hook=reject_duplicate_keys, parse_constant=int
        )
        return sorted(
            {path.encode(errors="replace").decode() for path in walk(parsed, "")}
        )
    except (ValueError, RecursionError):
        return []


def _turn_struct(role: Column, text: Column) -> Column:
    return struct(text_or_empty(role).alias("role"), text_or_empty(text).alias("text"))


def _items_at(value: Column, path: str) -> Column:
    return try_variant_get(value, f"$.{path}", "array<variant>")


def _text_at(value: Column, path: str) -> Column:
    """Extract the text at `path`, concatenating array items. Accept a string in place of an array."""
    outer_path, array_separator, item_path = path.partition("[].")
    plain_text = try_variant_get(value, f"$.{outer_path}", "string")
    if not array_separator:
        return plain_text
    texts = transform(
        _items_at(value, outer_path), lambda item: _text_at(item, item_path)
    )
    return coalesce(array_join(texts, ""), plain_text)
