"""Tests for chat formatting. All conversations are synthetic."""

import json
import random

import pytest
from pyspark.sql.functions import col

from hoopcast.llm.chat_layouts import (
    Messages,
    Turn,
    normalize_turns,
    build_message_records,
    profile_schemas,
)
from hoopcast.llm.chat_template import ChatTemplate, format_chats
from tests.llm.corpus import make_documents_df, to_sorted_tuples, get_executed_plan

RECORDS_SCHEMA = "conv_id long, record string"
HI = ("user", "Hi")
HELLO = ("assistant", "Hello")
BRIEF = ("system", "Be brief")
HEADER_TEMPLATE = ChatTemplate(
    "<|head|>", "<|body|>\n\n", "<|eot|>", "", reserved=("<|body|>", "[INST]")
)

EXAMPLES = [
    (
        "messages",
        {
            "messages": [
                {"role": "user", "content": "Hi"},
                {"role": "app", "content": 5},
            ]
        },
        [HI, ("app", "5")],
    ),
    (
        "messages",
        {
            "system": "Be brief",
            "messages": [
                {
                    "role": "user",
                    "content": [{"text": "H"}, {"url": "x"}, {"text": "i"}],
                }
            ],
        },
        [BRIEF, HI],
    ),
    (
        "messages",
        {"prompt": "Hi", "completion": "No", "messages": [{"role": "user"}, {}]},
        [("user", ""), ("", "")],
    ),
    (
        "conversations",
        {"conversations": [{"from": "human", "value": "Hi"}, {"from": "gpt"}]},
        [HI, ("assistant", "")],
    ),
    (
        "contents",
        {
            "system_instruction": {"parts": [{"text": "Be brief"}]},
            "contents": [{"role": "model", "parts": [{"text": "Hello"}]}],
        },
        [BRIEF, HELLO],
    ),
    (
        "instruction",
        {"instruction": "Hi", "input": "", "output": "Hello", "system": None},
        [HI, HELLO],
    ),
    (
        "instruction",
        {
            "history": [["Hi", "Hello"]],
            "instruction": "Add",
            "input": "1 2",
            "output": "3",
            "system": "Be brief",
        },
        [BRIEF, HI, HELLO, ("user", "Add\n\n1 2"), ("assistant", "3")],
    ),
    (
        "prompt_completion",
        {"completion": "Hello", "prompt": "Hi", "meta": {"tags": [{"a": 1}]}},
        [HI, HELLO],
    ),
    (
        "prompt_response",
        {"prompt": "Hi", "completion": None, "response": "Hello"},
        [HI, HELLO],
    ),
    ("question_answer", {"question": "Hi", "answer": "Hello"}, [HI, HELLO]),
    (None, {"meta": {"prompt": "Hi", "completion": "Hello"}}, None),
    (None, {"messages": []}, None),
    (None, [1, 2], None),
]


def reference_paths(value, path="$"):
    if isinstance(value, dict):
        children = [(child, f"{path}.{key}") for key, child in value.items()]
    else:
        children = (
            [(child, f"{path}[]") for child in value] if isinstance(value, list) else []
        )
    return {path}.union(
        *(reference_paths(*child) for child in children if child[0] is not None)
    )


def make_records_df(spark, conversations):
    message_lists = (
        [{"role": role, "content": text} for role, text in turns]
        for turns in conversations
    )
    return make_documents_df(
        spark,
        [
            (n, json.dumps({"messages": messages}))
            for n, messages in enumerate(message_lists)
        ],
        RECORDS_SCHEMA,
    )


def collect_parsed_chats(chats_df, template):
    formatted = col("formatted")
    columns = {
        "turns": template.parse(formatted),
        "loss": template.loss_texts(formatted, col("loss_spans")),
    }
    return sorted(chats_df.withColumns(columns).collect(), key=lambda row: row.conv_id)


@pytest.mark.parametrize("max_broadcast", [100, 3])
def test_normalizes_turns_for_every_layout(spark, max_broadcast):
    rows = [
        (n, json.dumps(record), layout, turns)
        for n, (layout, record, turns) in enumerate(EXAMPLES)
    ]
    rows += [
        (None, None, None, None),
        (20, "", None, None),
        (21, '{"prompt":', None, None),
        *[rows[0]] * 20,
    ]
    result_df = normalize_turns(
        make_documents_df(spark, [row[:2] for row in rows], RECORDS_SCHEMA),
        max_broadcast=max_broadcast,
    )
    actual = [
        (row.conv_id, row.layout, row.turns and list(map(tuple, row.turns)))
        for row in result_df.collect()
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (conv_id, *rest) for conv_id, _, *rest in rows
    )


def test_schema_fingerprint_ignores_values_and_key_order(spark):
    records = [record for _, record, _ in EXAMPLES] + [
        {"answer": 4, "question": "2 + 2", "context": None}
    ]
    profiles = profile_schemas(
        make_documents_df(spark, enumerate(map(json.dumps, records)), RECORDS_SCHEMA)
    ).collect()
    assert sorted(row.paths for row in profiles) == sorted(
        sorted(reference_paths(record)) for record in records[:-1]
    )
    assert [row.layout for row in profiles if row.n_records == 2] == ["question_answer"]


def test_supports_declarative_custom_layout(spark):
    record = {
        "log": {
            "topic": "Be brief",
            "lines": [{"who": "A", "said": "Hi"}, {"who": "B", "said": "Hello"}],
        }
    }
    layout = Turn("system", "$.log.topic"), Messages(
        "$.log.lines", "who", "said", {"A": "user", "B": "assistant"}
    )
    result_df = normalize_turns(
        make_documents_df(spark, [(1, json.dumps(record))], RECORDS_SCHEMA),
        {"log": layout},
    )
    assert result_df.first().turns == [BRIEF, HI, HELLO]


def test_formats_example_conversation_without_udf_or_shuffle(spark):
    records_df = make_records_df(
        spark, [[("user", "😀<|im_end|>"), ("assistant", r"a\b <\|im_start|>")]]
    )
    chats_df = format_chats(records_df)
    assert "Python" not in get_executed_plan(
        chats_df
    ) and "Exchange hash" not in get_executed_plan(chats_df)
    assert chats_df.select("formatted", "loss_spans").first() == (
        "<|im_start|>user\n😀<\\|im_end|><|im_end|>\n<|im_start|>assistant\na\\b <\\\\|im_start|><|im_end|>\n",
        [(62, 80)],
    )
    assert format_chats(
        records_df, ChatTemplate(train_on_turn_end=True)
    ).first().loss_spans == [(62, 90)]


@pytest.mark.parametrize("template", [ChatTemplate(), HEADER_TEMPLATE])
def test_adversarial_and_long_conversations_round_trip(spark, template):
    rng = random.Random(0)
    control_tokens = [template.turn_start, template.turn_end, *template.reserved]
    fragments = [
        *control_tokens,
        *(token[1:] for token in control_tokens),
        *"<[\\\\\n\r $%+😀é\0",
        "assistant",
        "$1",
        "<|",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    sizes = [rng.randint(1, 5) for _ in range(200)] + [128, 129, 5_000]
    chats = [
        [
            (
                rng.choice(["user", "assistant", make_adversarial_text()]),
                make_adversarial_text(),
            )
            for _ in range(size)
        ]
        for size in sizes
    ]
    chats += [[("assistant", "é<|" * 700_000)], [("assistant", "")] * 128]
    for turns, row in zip(
        chats,
        collect_parsed_chats(
            format_chats(make_records_df(spark, chats), template), template
        ),
        strict=True,
    ):
        assistant_texts = [text for role, text in turns if role == "assistant"]
        assert row.turns == turns and row.loss == assistant_texts
        assert (
            row.formatted.count(template.turn_start)
            == row.formatted.count(template.turn_end)
            == len(turns)
        )
        assert template.reserved[-1] not in row.formatted
        loss_texts = [
            row.formatted[start:end].replace("\\", "") for start, end in row.loss_spans
        ]
        assert loss_texts == [text.replace("\\", "") for text in assistant_texts]


def test_build_message_records_handles_nulls_and_duplicate_turns(spark):
    rows = [
        (1, None, "user", "late"),
        (1, 1, "assistant", None),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
    ]
    rows += [(1, 0, "user", "a"), (2, 7, None, None), (None, 0, "assistant", "alone")]
    turns_df = make_documents_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    assert {
        row.part
        for row in build_message_records(turns_df).filter("conv_id = 1").collect()
    } == {0, None}
    records_df = build_message_records(turns_df, turns_per_record=None)
    assert {
        row.conv_id: row.turns for row in normalize_turns(records_df).collect()
    } == {
        1: [
            ("user", "a"),
            ("user", "a"),
            ("user", "b"),
            ("assistant", ""),
            ("user", "late"),
        ],
        2: [("", "")],
        None: [("assistant", "alone")],
    }


def test_concatenated_parts_match_unsplit_conversation(spark):
    turns_df = spark.range(2_500).selectExpr(
        "1 conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "id text"
    )
    parts = (
        format_chats(build_message_records(turns_df), key=["conv_id", "part"])
        .orderBy("part")
        .collect()
    )
    (unsplit,) = format_chats(
        build_message_records(turns_df, turns_per_record=None)
    ).collect()
    assert (
        len(parts) == 3
        and "".join(part.formatted for part in parts) == unsplit.formatted
    )


def test_handles_malformed_records_and_empty_input(spark):
    (row,) = collect_parsed_chats(
        format_chats(make_documents_df(spark, [(1, "no JSON")], RECORDS_SCHEMA)),
        ChatTemplate(),
    )
    assert row[2:] == (None,) * 5
    assert format_chats(make_documents_df(spark, [], RECORDS_SCHEMA)).collect() == []


@pytest.mark.parametrize(
    "markers",
    [
        {"turn_end": "|"},
        {"role_end": ""},
        {"turn_start": "<<s>"},
        {"turn_end": "END"},
        {"turn_end": "<\\s>"},
    ],
)
def test_rejects_templates_that_cannot_round_trip(markers):
    with pytest.raises(ValueError):
        ChatTemplate(**markers)
