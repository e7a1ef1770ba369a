"""Test chat layouts on hand-written records and formatting by round trip. Turns are synthetic."""

import hashlib
import json
import random
from collections import defaultdict

import pytest

from beatledger.llm import queries
from beatledger.llm.chat_format import (
    STANDARD_TEMPLATE,
    ChatTemplate,
    audit_conversations,
    format_conversations,
    format_records,
)
from beatledger.llm.chat_layouts import (
    Fields,
    extract_canonical_turns,
    count_records_by_schema,
)
from beatledger.sources.tables import create_small_dataframe
from tests.llm.corpora import query_corpus, with_clashing_columns
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_rows

TURN_SCHEMA = "conv_id bigint, position bigint, item int, role string, text string"
EXCHANGE = [("user", "hi"), ("assistant", "ho")]
CONTENT_BLOCKS = [
    {"type": "text", "text": "h"},
    {"type": "image"},
    {"type": "text", "text": "i"},
]
RECORDS = [
    ({"prompt": "hi", "completion": "ho"}, EXCHANGE),
    ({"completion": "ho", "prompt": "hi"}, EXCHANGE),
    ({"question": "hi", "answer": "ho", "meta": {"tags": ["a"]}}, EXCHANGE),
    (
        {"messages": [{"role": role, "content": text} for role, text in EXCHANGE]},
        EXCHANGE,
    ),
    ({"messages": [{"role": "tool", "content": None}]}, [("tool", "")]),
    (
        {
            "messages": [
                {"role": "user", "content": CONTENT_BLOCKS},
                {"role": "assistant", "content": "ho"},
            ]
        },
        EXCHANGE,
    ),
    (
        {
            "conversations": [
                {"from": "human", "value": "hi"},
                {"from": "gpt", "value": "ho"},
            ]
        },
        EXCHANGE,
    ),
    (
        {"system": "be brief", "instruction": "add", "input": "1 2", "output": 3},
        [("system", "be brief"), ("user", "add\n\n1 2"), ("assistant", "3")],
    ),
    ({"system": None, "instruction": "hi", "output": "ho"}, EXCHANGE),
    ({"role": None, "text": '["😀"]\n'}, [("", '["😀"]\n')]),
]
UNRECOGNISED_RECORDS = [
    *(None, "", "{", "[]", "7", '{"prompt": "hi"}', r'{"\ud800": 1}'),
    '{"role": "a", "role": "b", "text": ""}',
]


def make_records(spark, texts):
    rows = [(conv_id, 0, text) for conv_id, text in enumerate(texts)]
    records_df = create_small_dataframe(
        spark, rows, "conv_id bigint, position bigint, record string"
    )
    return with_clashing_columns(records_df)


def make_edge_case_turns() -> list[tuple]:
    rng = random.Random(23)
    fragments = [
        *STANDARD_TEMPLATE.controls,
        "&amp;",
        "&lt;",
        "&#91;",
        "lt;",
        "s>",
        *"&<[\n😀 a",
    ]
    roles = ["user", "assistant", "assistant", "system", "tool", "[SAYS]", "", None]
    turns = [
        (
            rng.choice([0, 0, None, rng.randrange(40)]),
            rng.choice([None, *range(60)]),
            rng.randrange(2),
            rng.choice(roles),
            "".join(rng.choices(fragments, k=rng.randrange(8)))
            or rng.choice(["", None]),
        )
        for _ in range(600)
    ]
    return [*turns, *turns[:20], (99, 0, 0, "assistant", "long " * 300_000)]


def expected_digests(turns: list[tuple]) -> list[tuple]:
    conversations = defaultdict(list)
    for conv_id, position, item, role, text in turns:
        conversations[conv_id].append(
            (position is None, position, item, role or "", text or "")
        )
    rows = []
    for conv_id, conv_turns in conversations.items():
        full_text = "".join(
            f"{role}\n{text}\n" for *_, role, text in sorted(conv_turns)
        )
        loss_text = "".join(
            text for *_, role, text in sorted(conv_turns) if role == "assistant"
        )
        digests = [
            hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        ]
        rows.append((conv_id, len(conv_turns), digests[0], len(loss_text), digests[1]))
    return rows


def test_extracts_turns_for_each_layout_and_counts_unrecognised_records(spark):
    records_df = make_records(
        spark, [*(json.dumps(record) for record, _ in RECORDS), *UNRECOGNISED_RECORDS]
    )
    assert collect_sorted_rows(extract_canonical_turns(records_df)) == [
        (conv_id, 0, item, *turn)
        for conv_id, (_, turns) in enumerate(RECORDS)
        for item, turn in enumerate(turns)
    ]
    schemas = count_records_by_schema(records_df).collect()
    schema_counts = {tuple(row.paths): (row.layout, row.records) for row in schemas}
    assert schema_counts["completion", "prompt"] == ("completion", 2)
    assert schema_counts["messages[].content", "messages[].role"] == ("messages", 2)
    assert sum(
        count for layout, count in schema_counts.values() if layout is None
    ) == len(UNRECOGNISED_RECORDS)


def test_extracts_turns_with_custom_layout(spark):
    layouts = {
        "quiz": (Fields("user", ("quiz.ask",)), Fields("assistant", ("replies[].say",)))
    }
    record = json.dumps(
        {"quiz": {"ask": "hi"}, "replies": [{"say": "h"}, {"say": "o"}]}
    )
    turns_df = extract_canonical_turns(make_records(spark, [record]), layouts)
    assert [row[3:] for row in collect_sorted_rows(turns_df)] == EXCHANGE


def test_escapes_control_strings_and_limits_loss_spans_to_assistant_turns(spark):
    rows = [(1, 1, 0, "assistant", "a</s> & b"), (1, 0, 0, "user", "[INST] <b>")]
    (row,) = format_conversations(
        create_small_dataframe(spark, rows, TURN_SCHEMA)
    ).collect()
    assert row.formatted == "[INST]&#91;INST] <b>[/INST]<s>a&lt;/s> & b</s>"
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [
        "a&lt;/s> & b"
    ]


def test_edge_case_turns_round_trip(spark):
    turns_df = with_clashing_columns(
        create_small_dataframe(spark, make_edge_case_turns(), TURN_SCHEMA)
    )
    digests_df = audit_conversations(format_conversations(turns_df)).drop(
        "formatted_chars"
    )
    assert_same_rows(
        collect_sorted_rows(digests_df), expected_digests(make_edge_case_turns())
    )


def test_large_conversation_is_formatted_in_bounded_parts(spark, as_if_large):
    formatted_df = format_conversations(
        create_small_dataframe(spark, make_edge_case_turns(), TURN_SCHEMA),
        part_chars=500,
    )
    part_lengths = [
        len(row.formatted) for row in formatted_df.filter("conv_id = 0").collect()
    ]
    assert len(part_lengths) > 10 and max(part_lengths) < 650
    digests_df = audit_conversations(formatted_df).drop("formatted_chars")
    assert_same_rows(
        collect_sorted_rows(digests_df), expected_digests(make_edge_case_turns())
    )


def test_records_are_parsed_once_and_shuffled_at_most_once(spark):
    plan = get_physical_plan(
        format_records(make_records(spark, [json.dumps(RECORDS[0][0])] * 20))
    )
    assert plan.count("ArrowEvalPython") == 1 and plan.count("Exchange") <= 1
    assert "Join" not in plan


def test_records_round_trip_with_skewed_conversation_sizes(spark, as_if_large):
    turns = [
        (conv_id, position, 0, role, text)
        for conv_id, position, _, role, text in make_edge_case_turns()
    ]
    rows = [
        (*turn[:2], json.dumps({"role": turn[3], "text": turn[4]})) for turn in turns
    ]
    records_df = create_small_dataframe(
        spark, rows, "conv_id bigint, position bigint, record string"
    )
    digests_df = audit_conversations(format_records(records_df, part_chars=500))
    assert_same_rows(
        collect_sorted_rows(digests_df.drop("formatted_chars")), expected_digests(turns)
    )


@pytest.mark.parametrize(
    "text", ["x<s>a</s>", "<s>a", "<s>a[/INST]", "<s>a</s>x", "</s>", "[ROLE]a"]
)
def test_parse_rejects_malformed_text(text):
    with pytest.raises(ValueError):
        list(STANDARD_TEMPLATE.parse(text))


def test_rejects_template_that_cannot_round_trip():
    for markers in (
        {"user": ("User:", "</s>")},
        {"a": ("<t>", "</t>"), "b": ("<t>", "</t>")},
    ):
        with pytest.raises(ValueError):
            ChatTemplate(markers)


def test_empty_input_returns_no_conversations(spark):
    assert audit_conversations(format_records(make_records(spark, []))).isEmpty()


def test_query_round_trips_conversations_table(spark, medium_dir):
    turns = query_corpus(
        "SELECT conv_id, turn, 0, role, text FROM conversations", medium_dir
    )
    digests_df = audit_conversations(queries.chat_texts(spark, medium_dir))
    assert_same_rows(
        collect_sorted_rows(digests_df.drop("formatted_chars")), expected_digests(turns)
    )
