"""Tests for building training examples from conversations. All chat turns are synthetic."""

import random
from collections import Counter
from hashlib import sha256

from tallymill.llm.chat import (
    EXAMPLE_BYTES,
    digest_examples,
    build_training_examples,
    parse_turns,
    extract_trainable_text,
)
from tallymill.settings import configured
from tests.llm.support import sorted_rows, with_conflicting_columns
from tests.support import frame, get_query_plan

SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
CHAT = [
    (1, 30, "assistant", "Tschüß 😀"),
    (1, 2, "user", "Hi"),
    (1, 10, "assistant", "Hello"),
    (1, 20, "user", "Bye"),
    (1, 40, "user", "Wait"),
    (2, 0, "user", "Anyone?"),
]
FIRST_EXCHANGE = (
    "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nHello<|im_end|>\n"
)
SECOND = (
    FIRST_EXCHANGE
    + "<|im_start|>user\nBye<|im_end|>\n<|im_start|>assistant\nTschüß 😀<|im_end|>\n"
)


def test_builds_one_example_per_reply_with_loss_on_that_reply_only(spark):
    assert sorted_rows(build_training_examples(frame(spark, CHAT, SCHEMA))) == [
        (1, 0, 2, FIRST_EXCHANGE, FIRST_EXCHANGE.index("Hello"), 5),
        (1, 1, 4, SECOND, SECOND.index("Tschüß"), 8),
    ]


def test_digests_include_unanswered_turns_and_count_each_reply_once(spark):
    def sha256_hex(text: str) -> str:
        return sha256(text.encode()).hexdigest()

    examples_df = build_training_examples(
        frame(spark, CHAT, SCHEMA), keep_unanswered=True
    )
    transcript = (
        "user\nHi\nassistant\nHello\nuser\nBye\nassistant\nTschüß 😀\nuser\nWait\n"
    )
    assert sorted_rows(digest_examples(examples_df)) == [
        (
            1,
            5,
            sha256_hex(transcript),
            13,
            sha256_hex("HelloTschüß 😀"),
            len(FIRST_EXCHANGE) + 2 * len(SECOND) + 32,
        ),
        (2, 1, sha256_hex("user\nAnyone?\n"), 0, sha256_hex(""), 35),
    ]


def test_escaping_prevents_turn_injection_via_text_or_role(spark):
    rng = random.Random(0)
    fragments = [
        "<",
        "|",
        "\\",
        "\n",
        "$1",
        "%",
        "+",
        " ",
        "<|im_start|>",
        "<|im_end|>\n",
        "<\\|",
    ]

    def make_fuzz_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 7)))

    chats = [
        [(make_fuzz_text(), make_fuzz_text()), ("assistant", make_fuzz_text())]
        for _ in range(500)
    ]
    rows = [
        (conv_id, turn, *message)
        for conv_id, chat in enumerate(chats)
        for turn, message in enumerate(chat)
    ]
    examples_df = build_training_examples(frame(spark, rows, SCHEMA))
    parsed = sorted_rows(
        examples_df.select(
            "conv_id", parse_turns("text"), extract_trainable_text(), "text"
        )
    )
    assert [(turns, loss_text) for _, turns, loss_text, _ in parsed] == [
        (chat, chat[1][1]) for chat in chats
    ]
    assert all(text.count("<|") == 4 for *_, text in parsed)


def test_handles_edge_case_rows(spark):
    long_text = "word " * 10**6
    rows = [
        (None, None, "assistant", None),
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
        (None, 1, "user", "a"),
        (None, 0, None, long_text),
    ]
    turns_df = with_conflicting_columns(
        frame(spark, rows, SCHEMA), "turns", "parts", "example"
    )
    examples_df = build_training_examples(turns_df).select(
        "conv_id", parse_turns("text"), "loss_length"
    )
    expected_turns = [
        ("", long_text),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("assistant", ""),
    ]
    assert sorted_rows(examples_df) == [(None, expected_turns, 0)]


def test_long_conversation_examples_are_spread_across_partitions(spark):
    long_chat = [
        (None, n, ("user", "assistant")[n % 2], f"turn {n}") for n in range(401)
    ]
    turns_df = frame(spark, [*CHAT, *long_chat], SCHEMA)
    baseline_df = build_training_examples(turns_df, keep_unanswered=True)
    with configured(spark, {EXAMPLE_BYTES.key: "50000"}):
        split_df = build_training_examples(turns_df, keep_unanswered=True)
    assert sorted_rows(split_df) == sorted_rows(baseline_df)
    assert sorted_rows(digest_examples(split_df)) == sorted_rows(
        digest_examples(baseline_df)
    )
    partition_sizes = Counter(
        row[0] for row in split_df.selectExpr("spark_partition_id()").collect()
    )
    assert max(partition_sizes.values()) < partition_sizes.total() / 3


def test_handles_empty_input(spark):
    assert (
        digest_examples(build_training_examples(frame(spark, [], SCHEMA))).count() == 0
    )


def test_plan_has_one_shuffle_and_no_python_udfs(spark):
    plan = get_query_plan(
        digest_examples(build_training_examples(frame(spark, CHAT, SCHEMA)))
    )
    assert plan.count("hashpartitioning") == 1
    assert not any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))
