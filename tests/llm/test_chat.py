"""All conversations here are made up for the tests."""

import hashlib
import random
from collections import defaultdict
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, collect_rows
from trendspark.llm.chat import conversation_digests, prefix_examples, parse_examples
from trendspark.llm.chat_template import (
    HEADER_TEMPLATE,
    INSTRUCT_TEMPLATE,
    ChatTemplate,
)
from trendspark.settings import MAX_BROADCAST_ROWS

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def make_edge_case_turns(template, n_rows=400):
    rng = random.Random(2)
    partial_tokens = [
        part
        for control in template.controls
        for part in (control[:1], control[1:], control[:-1])
    ]
    fragments = [
        *template.controls,
        *partial_tokens,
        "\\",
        "\\\\",
        "$1",
        " ",
        "\n",
        "é😀",
        "\x00",
        "word",
    ]
    roles = [
        "user",
        "user",
        "assistant",
        "assistant",
        "assistant",
        "system",
        "tool",
        None,
        template.naming[1] + "\\",
    ]
    rows = [
        (
            conv_id,
            rng.choice([None, *range(9)]),
            rng.choice(roles),
            "".join(rng.choices(fragments, k=n % 7)),
        )
        for n, conv_id in enumerate(rng.choices([None, *range(40)], k=n_rows))
    ]
    return [
        *rows,
        *rows[:20],
        (50, 0, "assistant", None),
        (51, 0, "user", "unanswered"),
    ]


def group_conversations(rows):
    turns_by_conv = defaultdict(list)
    for conv_id, turn, role, text in rows:
        turns_by_conv[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    return {
        conv_id: [turn[2:] for turn in sorted(turns)]
        for conv_id, turns in turns_by_conv.items()
    }


def expected_digests(rows):
    for conv_id, turns in group_conversations(rows).items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        turns_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        yield conv_id, len(turns), turns_digest, len(loss_text), loss_digest


def reassemble_examples(examples):
    """Yield each example with its parts concatenated, along with the text of its loss spans."""
    rows = examples.orderBy("conv_id", "example", "part").collect()
    for key, parts in groupby(rows, lambda row: (row.conv_id, row.example)):
        parts = list(parts)
        loss_texts = [
            part.text[part.loss_start : part.loss_end]
            for part in parts
            if part.loss_start is not None
        ]
        yield *key, "".join(part.text for part in parts), loss_texts


def test_each_reply_yields_an_example_with_loss_on_that_reply_only(table):
    turns = [
        ("system", "Be brief."),
        ("user", "Hi"),
        ("assistant", "Hé"),
        ("user", "</s>"),
        ("assistant", "a\\b"),
    ]
    rows = [(7, index, *turn) for index, turn in enumerate([*turns, ("user", "Bye")])]
    first = "<s><<SYS>>\nBe brief.\n<</SYS>>\n\n[INST] Hi [/INST] Hé</s>"
    second = first + "[INST] <\\/s> [/INST] a\\\\b</s>"
    expected = [(7, 0, first, ["Hé"]), (7, 1, second, ["a\\\\b"])]
    turns = table(f"{TURNS_SCHEMA}, example string, part string", *rows[::-1])
    assert [*reassemble_examples(prefix_examples(turns))] == expected
    unanswered = (7, 2, second + "[INST] Bye [/INST]", [])
    assert [*reassemble_examples(prefix_examples(turns, keep_unanswered=True))] == [
        *expected,
        unanswered,
    ]


@pytest.mark.parametrize(
    "template", [INSTRUCT_TEMPLATE, HEADER_TEMPLATE], ids=["instruct", "headers"]
)
def test_examples_round_trip_and_escape_control_tokens(table, template):
    rows = make_edge_case_turns(template)
    examples = parse_examples(
        prefix_examples(table(TURNS_SCHEMA, *rows), template), template
    ).collect()
    expected = [
        (conv_id, turns[: end + 1], text)
        for conv_id, turns in group_conversations(rows).items()
        for end, (role, text) in enumerate(turns)
        if role == "assistant"
    ]
    assert_same_rows(
        [(row.conv_id, [*map(tuple, row.turns)], row.target) for row in examples],
        expected,
    )
    escaped = collect_rows(
        table(TURNS_SCHEMA, *rows).dropna().select(template.escape(F.col("text")))
    )
    assert not any(
        control in text for (text,) in escaped for control in template.controls
    )


def test_skewed_conversation_is_split_into_bounded_parts(
    table, lower_limit, tmp_path, spark
):
    lower_limit(MAX_BROADCAST_ROWS, 3)
    rows = make_edge_case_turns(INSTRUCT_TEMPLATE) + [
        (99, n, ("user", "assistant")[n % 2], f"turn {n}") for n in range(201)
    ]
    rows += [(98, 0, "assistant", "again")] * 30 + [
        (97, 0, "user", "é" * 200_000),
        (97, 1, "assistant", "long"),
    ]
    unsplit, split = (
        prefix_examples(table(TURNS_SCHEMA, *rows), INSTRUCT_TEMPLATE, True, size)
        for size in (10**6, 800)
    )
    assert [*reassemble_examples(split)] == [*reassemble_examples(unsplit)]
    assert split.filter("conv_id = 99").agg(F.max(F.length("text"))).first()[0] < 800

    split.repartition(5).write.parquet(f"{tmp_path}/examples")
    digests = conversation_digests(spark.read.parquet(f"{tmp_path}/examples"))
    assert_same_rows(
        digests.drop("formatted_chars", "n_replies"), expected_digests(rows)
    )
    assert_same_rows(digests, conversation_digests(unsplit))


def test_texts_are_shuffled_once(table):
    digests = conversation_digests(
        prefix_examples(table(TURNS_SCHEMA, *make_edge_case_turns(INSTRUCT_TEMPLATE)))
    )
    assert (
        digests._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )


def test_empty_input_returns_no_rows(table):
    assert (
        collect_rows(conversation_digests(prefix_examples(table(TURNS_SCHEMA)))) == []
    )


@pytest.mark.parametrize(
    "naming", ["<a>,\n,<e>", "<a>,<e>,<e>", "<a>,##,<e>", "<a,<a>,e!"]
)
def test_rejects_ambiguous_template(naming):
    with pytest.raises(ValueError):
        ChatTemplate("", {}, tuple(naming.split(",")))
