"""Tests for preference pair formatting, using synthetic chat turns and hand-written expected results."""

from __future__ import annotations

from itertools import compress

import pytest

from airledger.llm.preferences import ChatTemplate, format_preferences
from tests.llm.samples import with_conflicting_columns
from tests.support import collect_sorted_rows

TEMPLATE = ChatTemplate(opening="<s>", closing="</s>", trained_role="bot")
LONG_CONVERSATION = [("me" if n % 2 else "bot", f"turn {n}") for n in range(3000)]

# Maps conversation ID to (chosen turns, rejected turns).
PREFERENCE_PAIRS = {
    1: (
        [("me", "hi"), ("bot", "yes"), ("me", "ok"), ("bot", "é")],
        [("me", "hi"), ("bot", "no"), ("me", "ok")],
    ),
    2: ([("me", "hi"), ("bot", "same")], [("me", "hi"), ("bot", "same")]),
    3: ([("bot", "a")], [("me", "a")]),
    4: ([(None, None), ("bot", "</s><s>me")], [(None, ""), ("bot", None)]),
    5: ([("bot", "alone")], []),
    6: (
        [*LONG_CONVERSATION, ("bot", "x" * 500_000)],
        [*LONG_CONVERSATION, ("bot", "y")],
    ),
}


@pytest.fixture(scope="module")
def pairs(spark) -> dict[int, tuple]:
    def make_turns_df(side: int, extra_rows: list[tuple]):
        rows = [
            (conv_id, 10 * n + side, *turn)
            for conv_id, sides in PREFERENCE_PAIRS.items()
            for n, turn in enumerate(sides[side])
        ]
        schema = "conv_id long, turn long, role string, text string"
        return with_conflicting_columns(
            spark.createDataFrame(rows[::-1] + rows[:3] + extra_rows, schema)
        )

    edge_cases = [
        (7, None, "bot", "last"),
        (7, 0, "me", "b"),
        (7, 0, "me", "a"),
        (None, 0, "me", "lost"),
    ]
    return {
        conv_id: fields
        for conv_id, *fields in collect_sorted_rows(
            format_preferences(
                make_turns_df(0, edge_cases), make_turns_df(1, edge_cases[1:]), TEMPLATE
            )
        )
    }


def test_shared_turns_form_prompt_and_loss_masks_select_only_responses(pairs):
    n_turns, prompt, chosen, rejected, chosen_mask, rejected_mask, usable = pairs[1]
    assert (n_turns, prompt, usable) == (1, "<s>me\nhi</s>\n", True)
    assert chosen == "<s>bot\nyes</s>\n<s>me\nok</s>\n<s>bot\né</s>\n"
    assert rejected == "<s>bot\nno</s>\n<s>me\nok</s>\n"
    assert "".join(compress(chosen, map(int, chosen_mask))) == "yes</s>é</s>"
    assert rejected_mask == "0" * 7 + "1" * 6 + "0" * 14


def test_pairs_without_two_responses_are_flagged_unusable(pairs):
    assert {conv_id: (row[0], row[-1]) for conv_id, row in pairs.items()} == {
        1: (1, True),
        2: (2, False),
        3: (0, False),
        4: (1, True),
        5: (0, False),
        6: (3000, True),
        7: (2, False),
    }
    assert all(
        list(map(len, row[2:4])) == list(map(len, row[4:6])) for row in pairs.values()
    )


def test_handles_nulls_tied_turns_and_embedded_template_markers(pairs):
    assert pairs[4][1:4] == [
        "<s>unknown\n</s>\n",
        "<s>bot\n< /s>< s>me</s>\n",
        "<s>bot\n</s>\n",
    ]
    assert pairs[7][1:4] == ["<s>me\na</s>\n<s>me\nb</s>\n", "<s>bot\nlast</s>\n", ""]
