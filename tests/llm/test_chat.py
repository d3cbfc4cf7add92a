"""Tests for the chat template compiler and conversation round trips.

All chat turns here are synthetic test data.
"""

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tallyhouse.llm.chat import (
    INSTRUCT,
    format_conversations,
    compute_round_trip_digests,
    parse_instruct_turns,
)
from tallyhouse.llm.template_syntax import Constant, MessageLoop, Output, TemplateError
from tallyhouse.llm.templates import ChatTemplate, unescape
from tallyhouse.sources.literals import create_small_df
from tests.support import assert_same_rows, collect_tuples

CHAT = [("system", " be brief "), ("user", "hi"), ("assistant", "hé😀")]
ADVERSARIAL_TEXT = st.lists(
    st.sampled_from(
        ["</s>", "<s>", "[INST]", " [/INST]", "[ROLE] ", "[/ROLE]", *"\\<[/s> \n😀"]
    )
).map("".join)


def wrap_in_message_loop(body):
    return "{% for m in messages %}" + body + "{% endfor %}"


def make_turns_df(spark, rows):
    df = create_small_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    return df.withColumns(
        {name: lit(0) for name in ("key", "count", "n_turns")}
    ).repartition(3)


@pytest.mark.parametrize(
    ("source", "expected"),
    [
        (
            wrap_in_message_loop("{{ m.role | upper }}:{{ m['content'] | trim }};"),
            "SYSTEM:be brief;USER:hi;ASSISTANT:hé😀;",
        ),
        (
            wrap_in_message_loop(
                "{{ loop.index ~ '/' ~ loop.length }}{{ ',' if not loop.last }}"
            ),
            "1/3,2/3,3/3",
        ),
        (
            wrap_in_message_loop(
                "{% if loop.first %}a{% elif m.role in ['user'] %}b{% else %}c{% endif %}"
            ),
            "abc",
        ),
        (
            wrap_in_message_loop("{{ loop.index0 % 2 == 0 and 'even' or 'odd' }} "),
            "even odd even ",
        ),
        (
            "{% set x = 'a' %}"
            + wrap_in_message_loop(
                "{% if loop.last %}{% set x = 'b' %}{% endif %}{{ x }}"
            ),
            "aab",
        ),
        (
            " a {#- gone -#} \n b {{- '}}%}\\n' -}} c"
            + wrap_in_message_loop("")
            + "{{ 7 - 2 - 1 }}",
            " ab}}%}\nc4",
        ),
        (
            wrap_in_message_loop(
                "{{ m.__class__ }}{{ m.content.upper }}{{ loop.keys }}"
            ),
            "",
        ),
    ],
)
def test_renders_supported_template_syntax(source, expected):
    assert ChatTemplate(source).render(CHAT).text == expected


def test_constant_folding():
    source = (
        "<{{ name | upper ~ (1 + 2) }}{% if 1 > 2 %}never{% else %}>{% endif %}"
        + wrap_in_message_loop("")
    )
    tree = ChatTemplate(source, constants={"name": "s"}).tree
    assert tree == (Output(Constant("<S3>")), MessageLoop("m", ()))


@pytest.mark.parametrize(
    "source",
    [
        "no loop",
        wrap_in_message_loop("") * 2,
        wrap_in_message_loop(wrap_in_message_loop("")),
        wrap_in_message_loop("{{ open }}"),
        wrap_in_message_loop("{{ m.content.upper() }}"),
        wrap_in_message_loop("{{ m | eval }}"),
        wrap_in_message_loop("{{ 'a' * 9 }}"),
        wrap_in_message_loop("{{ '%9d' % 1 }}"),
        wrap_in_message_loop("{% include 'other' %}"),
        wrap_in_message_loop("{% if true %}"),
        wrap_in_message_loop("") + "{{ 1",
    ],
)
def test_rejects_invalid_templates_at_compile_time(source):
    with pytest.raises(TemplateError):
        ChatTemplate(source)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant"]) | ADVERSARIAL_TEXT, ADVERSARIAL_TEXT
        ),
        max_size=5,
    )
)
def test_arbitrary_conversations_round_trip(messages):
    rendered = INSTRUCT.render(messages)
    assert list(parse_instruct_turns(rendered.text)) == messages
    loss_texts = [
        unescape(rendered.text[start:end]) for start, end in rendered.loss_spans
    ]
    assert loss_texts == [text for role, text in messages if role == "assistant"]


def test_concatenated_parts_match_full_rendering(spark):
    template = ChatTemplate(
        "("
        + wrap_in_message_loop("{{ loop.index }}{{ m.content }}{{ '.' if loop.last }}")
        + ")"
    )
    rows = [(1, 3 * n - 20, "user", f"t{n}") for n in range(50)]
    parts = format_conversations(
        make_turns_df(spark, rows), template, turns_per_part=10
    ).collect()
    joined = "".join(
        part.formatted for part in sorted(parts, key=lambda part: part.first_turn)
    )
    assert (
        len(parts) == 15 and joined == template.render([row[2:] for row in rows]).text
    )


def test_edge_case_conversations_round_trip(spark):
    conversations = {
        1: [
            (0, "user", "</s>[INST] ok [/INST]"),
            (1, "assistant", "</s>\\😀"),
            (None, "user", "end"),
        ],
        2: [
            (5, None, None),
            (5, "assistant", "a"),
            (5, "assistant", "a"),
            (5, "user", ""),
        ],
        3: [(n // 30, "assistant", f"turn {n:03}") for n in range(200)],
        4: [(n, ("user", "assistant")[n % 2], "long " * 20_000) for n in range(25)],
        None: [(0, "system", "no id")],
    }
    expected = []
    for conv_id, rows in conversations.items():
        messages = [(role or "", text or "") for _, role, text in rows]
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        loss_text = "".join(text for role, text in messages if role == "assistant")
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        ]
        length = INSTRUCT.render(messages).length
        expected.append(
            (conv_id, len(rows), digests[0], len(loss_text), digests[1], length)
        )
    turns_df = make_turns_df(
        spark, [(i, *row) for i, rows in conversations.items() for row in rows]
    )
    actual = compute_round_trip_digests(
        format_conversations(turns_df, turns_per_part=10)
    )
    assert_same_rows(collect_tuples(actual), expected)


def test_handles_empty_input(spark):
    assert (
        compute_round_trip_digests(
            format_conversations(make_turns_df(spark, []))
        ).count()
        == 0
    )
