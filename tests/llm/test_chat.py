"""Tests for chat template syntax, sandboxing, constant folding and conversation round trips."""

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.chat import (
    CONTROL_TOKENS,
    audit_conversations,
    format_conversations,
    build_default_template,
    parse_turns,
)
from tallyhouse.llm.template_compiler import Template, escape, unescape
from tallyhouse.llm.template_syntax import Const, For, Name, TemplateError, Write
from tests.llm.support import EDGE_CASE_TEXTS, generate_text
from tests.support import (
    get_executed_plan,
    make_df,
    group_rows,
    sort_rows,
    collect_rows,
)

TURN_SCHEMA = "conv_id long, turn long, role string, text string, part string"
# All conversations in this file are synthetic test data.
CHAT = [
    {"role": "user", "text": " Hi "},
    {"role": "assistant", "text": "😀!"},
    {"role": "user", "text": "Bye"},
]
EMPTY_LOOP_TEMPLATE = "{% for turn in messages %}{% endfor %}"
ADVERSARIAL_TEXT = st.lists(
    st.sampled_from([*CONTROL_TOKENS, "\\", "<", "turn>", "\n", "#", "assistant", "😀"])
).map("".join)


@pytest.mark.parametrize(
    ("source", "text"),
    [
        (
            "{{ 7 - 2 - 1 }} {{ 1 + 7 % 4 }} {{ -1 ~ 'a' ~ none }} {{ 'it\\'s }}\\n' }}",
            "4 4 -1a it's }}\n",
        ),
        (
            "{{ not 1 == 2 and 'x' not in 'abc' }} {{ 0 or '' or 'last' }} {{ 'a' if 1 > 2 else 'b' }}",
            "True last b",
        ),
        (
            "{{ ['a', 'b'][-1] | upper }}{{ [1, 2] | join('+') }}{{ 'ab'[5] | default('?') }}{{ 'ab'.upper }}",
            "B1+2?",
        ),
        ("a {#- gone -#} b {{- ' c ' -}} d {# kept #} e", "ab c d  e"),
        (
            "{% for n in 'abc' %}{% if loop.first %}<{% elif loop.last %}>{% else %}{{n}}{% endif %}{% endfor %}",
            "<b>",
        ),
        (
            "{% set x = 1 %}{% for n in [5] %}{% set x = n %}{{ x }}{% endfor %}{{ x }}",
            "51",
        ),
        (
            "{% set x = 'few' %}{% if turn_count > 2 %}{% set x = 'many' %}{% endif %}{{ x }}",
            "many",
        ),
        (
            "{% set x = 'few' %}{% if turn_count > 9 %}{% set x = 'many' %}{% set y = 1 %}{% endif %}{{ x ~ y }}",
            "few",
        ),
        ("{{ turn_count and 'some' }} {{ turn_count or 1 % turn_count }}", "some 3"),
    ],
)
def test_template_renders_expected_text(source, text):
    assert Template(source + EMPTY_LOOP_TEMPLATE).render(CHAT).text == text


@pytest.mark.parametrize(
    "source",
    [
        "{{ ''.__class__ }}",
        "{{ open('x') }}",
        "{{ 'a' | eval }}",
        "{{ unknown }}",
        "{{ '%999999999d' % 1 }}",
        "{{ 9 ** 9 }}",
        "{{ messages[0] }}",
        "{% import os %}",
        "{% if true %}",
        "{% endfor %}",
        "{{ 1 + }}",
        "{{ 'open }}",
        "{# open",
        EMPTY_LOOP_TEMPLATE,
    ],
)
def test_rejects_malformed_templates_and_sandbox_escapes(source):
    with pytest.raises(TemplateError):
        Template(EMPTY_LOOP_TEMPLATE + source)


def test_folds_constants_and_eliminates_dead_branches():
    source = "{% set tag = '[' ~ name | upper ~ ']' %}a{{ tag }}{% if debug %}{{ turn_count }}{% else %}b{% endif %}"
    template = Template(source + EMPTY_LOOP_TEMPLATE, name="bos", debug=False)
    assert template.tree == (Write(Const("a[BOS]b")), For("turn", Name("messages"), ()))


def test_generation_blocks_mark_spans_and_chunked_render_matches_full_render():
    source = """{% set total = turn_count %}<s>{% for turn in messages %}{{ loop.index }}/{{ total }}
        {%- if turn.role == 'assistant' %}{% generation %}{{ turn.text }}{% generation %}</s>{% endgeneration %}
        {%- endgeneration %}{% else %}{{ turn.text | trim }}{% endif %}{% endfor %}."""
    template = Template(source)
    rendered = template.render(CHAT)
    assert (rendered.text, rendered.spans) == ("<s>1/3Hi2/3😀!</s>3/3Bye.", [(11, 17)])
    assert (
        "".join(
            template.render([turn], offset, 3).text for offset, turn in enumerate(CHAT)
        )
        == rendered.text
    )
    assert (
        build_default_template(add_generation_prompt=True)
        .render(CHAT[:1])
        .text.endswith("</turn>\n<turn>assistant<text>")
    )


@given(st.lists(st.tuples(ADVERSARIAL_TEXT, ADVERSARIAL_TEXT)))
@settings(deadline=None, database=None)
def test_escaping_prevents_control_token_injection(turns):
    assert (
        parse_turns(
            build_default_template()
            .render([{"role": role, "text": text} for role, text in turns])
            .text
        )
        == turns
    )
    for _, text in turns:
        escaped = escape(text, ["##", "#<"])
        assert unescape(escaped) == text and "##" not in escaped and "#<" not in escaped


@pytest.mark.parametrize("turns_per_part", [3, 1000])
def test_conversations_round_trip_regardless_of_part_size(spark, turns_per_part):
    rows = [
        (1, -turn, ("user", "assistant")[turn % 2], text)
        for turn, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (None, turn % 7, "assistant", f"\\</turn>{turn % 2}") for turn in range(60)
    ]
    rows += [
        (2, None, "assistant", "last"),
        (2, 0, None, "b"),
        (2, 0, None, "a"),
        (3, 0, "assistant", generate_text(0, 10**5)),
    ]
    expected = []
    for conv_id, conv_rows in group_rows(rows, lambda row: row[0]).items():
        turns = [
            turn[2:]
            for turn in sorted(
                (n is None, n, role or "", text or "") for _, n, role, text in conv_rows
            )
        ]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        length = (
            build_default_template()
            .render([{"role": role, "text": text} for role, text in turns])
            .length
        )
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, assistant_text)
        ]
        expected.append(
            (conv_id, len(turns), digests[0], len(assistant_text), digests[1], length)
        )
    turns_df = make_df(
        spark, TURN_SCHEMA, [(*row, "clash") for row in rows]
    ).repartition(3)
    formatted_df = format_conversations(
        turns_df, build_default_template(), turns_per_part
    )
    assert collect_rows(audit_conversations(formatted_df)) == sort_rows(expected)
    assert formatted_df.where("conv_id IS NULL").count() == -(-60 // turns_per_part)


def test_audit_renders_each_conversation_once(spark):
    rows = [
        (conv_id, turn, "user", "hello", None)
        for conv_id, n_turns in enumerate([2, 9])
        for turn in range(n_turns)
    ]
    audit_df = audit_conversations(
        format_conversations(
            make_df(spark, TURN_SCHEMA, rows),
            build_default_template(),
            turns_per_part=3,
        )
    )
    plan = get_executed_plan(audit_df)
    assert plan.count("MapInArrow render") == 2 and plan.count("Union") == 1


def test_empty_input_returns_no_conversations(spark):
    assert audit_conversations(
        format_conversations(make_df(spark, TURN_SCHEMA, []), build_default_template())
    ).isEmpty()
