"""Preference pairs for training: one shared prompt and two masked completions. Only Spark expressions are used."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.operators.projection import with_columns_once

SIDES = ("chosen", "rejected")
UNKNOWN_ROLE = "unknown"


class ChatTemplate(NamedTuple):
    """Chat format in which a turn is rendered as `opening`, role, newline, text, `closing`, newline."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    trained_role: str = "assistant"


def _escape_markers(text: Column, template: ChatTemplate) -> Column:
    """Insert a space into each template marker in `text`, so that message content cannot inject a turn."""
    for marker in (template.opening, template.closing):
        text = F.replace(text, F.lit(marker), F.lit(f"{marker[0]} {marker[1:]}"))
    return text


def _header(turn: Column, template: ChatTemplate) -> Column:
    return F.concat(
        F.lit(template.opening), _escape_markers(turn["role"], template), F.lit("\n")
    )


def _body(turn: Column, template: ChatTemplate) -> Column:
    return F.concat(_escape_markers(turn["text"], template), F.lit(template.closing))


def _render(turns: Column, template: ChatTemplate) -> Column:
    rendered = F.transform(
        turns,
        lambda turn: F.concat(
            _header(turn, template), _body(turn, template), F.lit("\n")
        ),
    )
    return F.array_join(rendered, "")


def _mask(turns: Column, template: ChatTemplate) -> Column:
    def build_turn_mask(turn: Column) -> Column:
        mask_bit = F.when(turn["role"] == template.trained_role, "1").otherwise("0")
        header_length = F.length(_header(turn, template))
        body_length = F.length(_body(turn, template))
        return F.concat(
            F.repeat(F.lit("0"), header_length),
            F.repeat(mask_bit, body_length),
            F.lit("0"),
        )

    return F.array_join(F.transform(turns, build_turn_mask), "")


def _select_turns(df: DataFrame, side: str) -> DataFrame:
    role = F.coalesce("role", F.lit(UNKNOWN_ROLE)).alias("role")
    text = F.coalesce("text", F.lit("")).alias("text")
    turn = F.struct(
        F.col("turn").isNull().alias("is_unnumbered"),
        "turn",
        F.struct(role, text).alias("said"),
    )
    return df.filter(F.col("conv_id").isNotNull()).select(
        "conv_id", F.lit(side).alias("side"), turn.alias("turn")
    )


def format_preferences(
    chosen: DataFrame, rejected: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Build preference pairs from two DataFrames of turns (`conv_id`, `turn`, `role`, `text`) in a single shuffle.

    For each `conv_id`, `prompt` is the longest common prefix of turns, compared by role and text, and `n_prompt_turns`
    is its length. `chosen` and `rejected` hold the remaining turns. `chosen_mask` and `rejected_mask` are per-character
    loss masks: 1 for the trained role's text and closing marker, 0 otherwise. A pair is `usable` if both masks contain
    a 1, which excludes identical and one-sided conversations.

    Turns are sorted by number (nulls last), then by role and text. Duplicate rows and rows with a null `conv_id` are
    dropped. A null text becomes an empty string and a null role becomes `UNKNOWN_ROLE`. Other columns are ignored, and
    empty inputs produce no rows.
    """

    def collect_turns(side: str) -> Column:
        return F.sort_array(
            F.collect_set(F.when(F.col("side") == side, F.col("turn")))
        )["said"].alias(side)

    turns = _select_turns(chosen, SIDES[0]).union(_select_turns(rejected, SIDES[1]))
    pairs = turns.groupBy("conv_id").agg(*map(collect_turns, SIDES))
    turn_matches = F.array_append(
        F.zip_with(*SIDES, lambda a, b: a.eqNullSafe(b)), False
    )
    with_prompt_length = with_columns_once(
        pairs,
        {"n_prompt_turns": (F.array_position(turn_matches, False) - 1).cast("int")},
    )

    completions = {
        side: F.slice(side, F.col("n_prompt_turns") + 1, F.size(side)) for side in SIDES
    }
    rendered = with_prompt_length.select(
        "conv_id",
        "n_prompt_turns",
        _render(F.slice(SIDES[0], 1, F.col("n_prompt_turns")), template).alias(
            "prompt"
        ),
        *(
            _render(completion, template).alias(side)
            for side, completion in completions.items()
        ),
        *(
            _mask(completion, template).alias(f"{side}_mask")
            for side, completion in completions.items()
        ),
    )
    return rendered.withColumn(
        "usable",
        F.col("chosen_mask").contains("1") & F.col("rejected_mask").contains("1"),
    )
