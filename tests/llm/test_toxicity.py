"""Tests for lexicon matching and learning. The toxic examples are synthetic."""

from __future__ import annotations

import math
import os

import pytest

from airledger.llm import queries
from airledger.llm.lexicon import TextNormalizer, Lexicon, Matcher
from airledger.llm.toxicity import drop_toxic, learn_lexicon, score_toxicity
from tests.llm.samples import documents, random_text, collect_filtered_docs
from tests.support import collect_sorted_rows

TERMS = ("idiot*", "loser", "scum", "shut up", "ass")


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("You IDIOTS, shut\n  up!", ["idiot*", "shut up"]),
        ("1d10t 1o5er $cum", ["idiot*", "loser", "scum"]),
        ("ѕсum ｌｏｓｅｒ ídïot lo​ser", ["scum", "loser", "idiot*", "loser"]),
        ("loser loser", ["loser", "loser"]),
        ("closer to class 455", []),
        ("Pond scum, scum", ["scum"]),
        ("idiot-proof", []),
        ("", []),
    ],
)
def test_matcher_finds_obfuscated_terms_and_ignores_benign_words(text, expected):
    matcher = Matcher(TERMS, ["pond scum", "idiot proof"])
    assert [
        TERMS[index] for index in matcher.find(TextNormalizer().fold(text))
    ] == expected


def test_scores_use_term_weights_and_length_without_truncating_long_text(spark):
    lexicon = Lexicon({"loser": 6.0, "scum": 14.0})
    rows = [
        (1, "loser scum" + " so" * 298),
        (2, "so " * 89_899 + "loser"),
        (3, "loser"),
    ]
    rows += [(4, ""), (4, ""), (None, None)]
    docs = documents(spark, rows)
    scores = [score for _, score in collect_sorted_rows(score_toxicity(docs, lexicon))]
    normalized_weights = [0, 20 / 4**0.75, 6 / 900**0.75, 6 / 1.01**0.75, 0, 0]
    assert scores == pytest.approx(
        [1 / (1 + math.exp(4 - weight)) for weight in normalized_weights]
    )
    assert collect_filtered_docs(drop_toxic(docs, lexicon), "doc_id") == [
        (2,),
        (4,),
        (4,),
        (None,),
    ]


def test_learn_lexicon_finds_new_stem_and_ignores_cooccurring_terms(spark):
    toxic = [
        (
            n,
            f"{random_text(n, 30)} zorg{'abc'[n % 3]}{n % 7 * 'u'} {'bystander' * (n < 3)}",
        )
        for n in range(30)
    ]
    clean = [(n, f"{random_text(n, 30)} jerk") for n in range(30, 90)]
    labels = [(doc_id, int(doc_id < 30)) for doc_id in range(90)] + [
        (0, 0),
        (None, 1),
        (90, None),
        (91, 1),
        (999, 1),
    ]
    docs = documents(spark, toxic + clean + [(90, "zorg"), (91, None), (None, "zorg")])
    weights = learn_lexicon(
        docs, spark.createDataFrame(labels, "doc_id long, toxic int").coalesce(1)
    ).weights
    assert weights["zorg*"] > 2
    assert weights["scum"] == 3
    assert not any(term.startswith(("byst", "jerk")) for term in weights)


@pytest.mark.parametrize(("scale", "found_per_missed"), [("sf0.01", 3), ("sf0.1", 9)])
def test_toxicity_query_is_accurate_on_held_out_labels(spark, scale, found_per_missed):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/{scale}"
    held_out = queries.toxicity_scores(spark, data_dir).filter("held_out")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    outcomes = collect_sorted_rows(
        held_out.join(labels, "doc_id"), "toxic", "predicted"
    )
    assert outcomes.count((0, 1)) <= 0.01 * len(outcomes)
    assert outcomes.count((1, 1)) >= found_per_missed * outcomes.count((1, 0))
