"""Chat formatting with one training example per assistant turn, using only Spark SQL functions.

A turn is rendered as ``<|im_start|>ROLE\\nTEXT<|im_end|>\\n``. Text is escaped by adding a
backslash between any ``<`` and ``|`` separated by zero or more backslashes. This prevents control
token injection, is reversible, and leaves ordinary text unchanged. Roles are percent-encoded.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    instr,
    isnull,
    least,
    length,
    lit,
    max_by,
    octet_length,
    regexp_replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    url_decode,
    url_encode,
)

from tallymill.llm.batches import sanitize_text
from tallymill.llm.workspace import spread
from tallymill.settings import Setting

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

# A conversation's output is quadratic in its turn count. Above this size, it is split across tasks.
EXAMPLE_BYTES = Setting("spark.tallymill.llm.exampleBytes", 64 << 20)


def build_training_examples(
    turns_df: DataFrame, trained_role: str = "assistant", keep_unanswered: bool = False
) -> DataFrame:
    """Return ``(conv_id, example, n_turns, text, loss_start, loss_length)`` for each reply.

    An example contains all turns from ``turns_df(conv_id, turn, role, text)`` up to and including
    its reply. Only that reply's text is trainable: ``loss_length`` code points starting at offset
    ``loss_start``. Examples are numbered from 0. With ``keep_unanswered``, a conversation that does
    not end in a reply gets a final example with all its turns and an empty loss span, so no turn
    is dropped.

    Turns are ordered by number (nulls last), then by role and text; duplicates are kept. A null
    role or text is treated as empty, and rows with a null id form one conversation. Other columns
    are ignored. The last example contains the full conversation, which must fit in one row.
    """
    role = sanitize_text("role")
    text = sanitize_text("text")
    turn_struct = struct(isnull("turn"), "turn", role.alias("role"), text.alias("text"))
    grouped = turns_df.groupBy("conv_id")
    n_splits = _count_splits(EXAMPLE_BYTES.get(turns_df.sparkSession))
    conversations_df = grouped.agg(
        n_splits, sort_array(collect_list(turn_struct)).alias("turns")
    )
    rendered_df = conversations_df.select(
        "conv_id",
        "n_shares",
        transform("turns", _render_turn).alias("parts"),
        transform("turns", lambda turn: turn.role == trained_role).alias("is_reply"),
    )
    splits_df = _explode_splits(
        rendered_df, not grouped.agg(n_splits).filter("n_shares > 1").isEmpty()
    )
    is_example_end = f"is_reply[n - 1] OR {keep_unanswered} AND n = size(is_reply)"
    end_turns_expr = f"filter(sequence(1, size(is_reply)), n -> {is_example_end})"
    indexed_expr = f"transform({end_turns_expr}, (n, place) -> struct(place AS example, n AS n_turns))"
    split_examples_expr = (
        f"inline(filter({indexed_expr}, one -> one.example % n_shares = share))"
    )
    examples_df = splits_df.selectExpr("*", split_examples_expr).selectExpr(
        "conv_id",
        "example",
        "bigint(n_turns) AS n_turns",
        "array_join(slice(parts, 1, n_turns), '') AS text",
        "IF(is_reply[n_turns - 1], parts[n_turns - 1], NULL) AS reply",
    )
    loss_length = coalesce(
        length("reply") - instr("reply", "\n") - len(TURN_END), lit(0)
    )
    loss_cols = {
        "loss_start": length("text") - len(TURN_END) - loss_length,
        "loss_length": loss_length,
    }
    return examples_df.withColumns(loss_cols).drop("reply")


def parse_turns(text: Column | str) -> Column:
    """Parse formatted text back into the original ``(role, text)`` of each turn."""

    def parse_turn(part: Column) -> Column:
        header_end = instr(part, "\n")
        body = substring(
            part, header_end + 1, length(part) - header_end - len(TURN_END)
        )
        role = url_decode(substring_index(part, "\n", 1))
        return struct(role.alias("role"), unescape(body).alias("text"))

    parts = F.filter(split(text, re.escape(TURN_START)), lambda part: part != "")
    return transform(parts, parse_turn)


def extract_trainable_text() -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    return unescape(substring("text", col("loss_start") + 1, col("loss_length")))


def digest_examples(examples_df: DataFrame) -> DataFrame:
    """Compute per-conversation counts and checksums for reconciling examples with their source.

    ``n_turns`` and ``turns_sha256`` (role, newline, text, newline for each turn) come from the
    longest example. ``loss_chars`` and ``loss_sha256`` cover the trainable text of all examples
    in order, and ``formatted_chars`` is the total length of all examples.
    """
    replies = sort_array(
        collect_list(struct("example", extract_trainable_text().alias("text")))
    )
    conversations_df = examples_df.groupBy("conv_id").agg(
        parse_turns(max_by("text", "example")).alias("turns"),
        array_join(replies.getField("text"), "").alias("loss"),
        F.sum(length("text")).alias("formatted_chars"),
    )
    lines = expr(r"transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n'))")
    return conversations_df.select(
        "conv_id",
        size("turns").cast("bigint").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("loss").cast("bigint").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def escape(text: Column) -> Column:
    """Escape the text so that it contains no ``<|``."""
    return regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Reverse ``escape``."""
    return regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _count_splits(bytes_per_task: int) -> Column:
    """Return an aggregate giving the number of tasks to split a conversation's examples across."""
    n_turns = count("*")
    n_bytes = F.sum(octet_length(sanitize_text()) + len(TURN_START + TURN_END))
    return least(ceil(n_turns / 2 * n_bytes / bytes_per_task), n_turns).alias(
        "n_shares"
    )


def _explode_splits(conversations_df: DataFrame, needs_split: bool) -> DataFrame:
    """Return one row per conversation split (``share``), shuffling only splits after the first."""
    first_splits_df = conversations_df.withColumn("share", lit(0))
    if not needs_split:
        return first_splits_df
    split_index = explode(sequence(lit(1), col("n_shares") - 1))
    extra_splits_df = conversations_df.filter("n_shares > 1").withColumn(
        "share", split_index
    )
    return first_splits_df.union(spread(extra_splits_df, "conv_id", "share"))


def _render_turn(turn: Column) -> Column:
    header = concat(lit(TURN_START), url_encode(turn.role), lit("\n"))
    return concat(header, escape(turn.text), lit(TURN_END))
