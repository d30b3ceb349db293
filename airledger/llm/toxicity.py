"""Score toxicity with a weighted lexicon, and train that lexicon on labelled documents.

The log-odds that a text is toxic start at `CLEAN_LOG_ODDS`. Each match adds its weight, normalized for text length.
Weights are non-negative, so padding a text with benign words cannot offset a match.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.llm.arrays import flatten_lists, offsets_to_parent_indices
from airledger.llm.frames import make_text_udf
from airledger.llm.lexicon import (
    SHORT_TEXT_WORDS,
    STEM_WILDCARD,
    TextNormalizer,
    Lexicon,
    Matcher,
    length_factor,
)
from airledger.sources.scratch import get_checkpoint_folder, staged

THRESHOLD = 0.7
CLEAN_LOG_ODDS = -4.0

# Common English insults, with harmless phrases as exceptions. Two matches classify a short text as toxic.
BASIC_LEXICON = Lexicon(
    weights=dict.fromkeys(
        ("idiot*", "imbecile*", "jerk", "loser", "moron*", "scum", "shut up", "stupid"),
        3.0,
    ),
    exceptions=(
        "clown fish",
        "idiot proof",
        "jerk chicken",
        "knee jerk",
        "pond scum",
        "soap scum",
        "trash can",
    ),
)

_STEM_LENGTHS = range(4, 9)
# A candidate term's relative frequency must be this many times higher in toxic examples than in clean ones.
_MIN_LIFT = 4
_FITTING_STEPS, _STEP_SIZE = 400, 2.0
# L1 penalty on the log-likelihood. It zeroes out terms that merely co-occur with more predictive ones.
_WEIGHT_PENALTY = 0.03
_MIN_WEIGHT = 0.02
_SLICE_BYTES = 1 << 20


def _count_words(normalized: str) -> int:
    return normalized.count(" ") + 1


def _probability(match_score: float | np.ndarray) -> float | np.ndarray:
    return 1 / (1 + np.exp(-CLEAN_LOG_ODDS - match_score))


def _make_scorer(lexicon: Lexicon) -> Callable[[pa.Array], pa.Array]:
    normalizer = TextNormalizer()
    matcher = Matcher(*lexicon)
    weights = list(lexicon.weights.values())

    def score(text: str | None) -> float:
        normalized = normalizer.fold(text or "")
        return _probability(
            sum(weights[term] for term in matcher.find(normalized))
            * length_factor(_count_words(normalized))
        )

    return lambda texts: pa.array(map(score, texts.to_pylist()), pa.float64())


def _score(docs: DataFrame, lexicon: Lexicon) -> Column:
    return make_text_udf(
        docs.sparkSession, partial(_make_scorer, lexicon), "double", _SLICE_BYTES
    )("text")


def score_toxicity(docs: DataFrame, lexicon: Lexicon = BASIC_LEXICON) -> DataFrame:
    """Return each row's `doc_id` and a `score` from 0 to 1, computed solely from its full text.

    A null or empty text gets the minimum score, the same as a text with no matches. Duplicate rows and rows with null
    ids are scored normally. Other columns are ignored, and empty input returns no rows.
    """
    return docs.select("doc_id", _score(docs, lexicon).alias("score"))


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon = BASIC_LEXICON, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below the threshold, preserving all columns."""
    return docs.filter(_score(docs, lexicon) < threshold)


def _make_text_normalizer() -> Callable[[pa.Array], pa.Array]:
    normalizer = TextNormalizer()
    return lambda texts: pa.array(
        [normalizer.fold(text or "") for text in texts.to_pylist()], pa.string()
    )


def _make_evidence_counter(
    terms: Sequence[str], exceptions: Sequence[str]
) -> Callable[[pa.Array], pa.Array]:
    matcher = Matcher(terms, exceptions)
    result_type = pa.list_(pa.struct({"term": pa.int64(), "amount": pa.float64()}))

    def count_matches(normalized: str) -> list[tuple[int, float]]:
        factor = length_factor(_count_words(normalized))
        return [
            (term, n * factor) for term, n in Counter(matcher.find(normalized)).items()
        ]

    return lambda texts: pa.array(map(count_matches, texts.to_pylist()), result_type)


def _find_candidate_terms(examples: DataFrame, max_terms: int) -> list[str]:
    """Return words and stems that occur in multiple toxic examples and have high lift over clean examples."""
    tokenized = examples.select(
        "toxic",
        F.xxhash64("folded").alias("example"),
        F.split("folded", " ").alias("words"),
    )
    weighted = tokenized.withColumn("share", 1 / (SHORT_TEXT_WORDS + F.size("words")))
    class_totals = dict(
        weighted.groupBy("toxic").agg(F.sum(F.col("share") * F.size("words"))).collect()
    )
    is_toxic, weight = F.col("toxic"), F.col("share")
    excess_freq = F.when(is_toxic, weight / class_totals.get(True, 1)).otherwise(
        -_MIN_LIFT * weight / class_totals.get(False, 1)
    )
    occurrences = weighted.select(
        F.explode("words").alias("term"),
        is_toxic.cast("long").alias("n_toxic"),
        excess_freq.alias("surplus"),
        *(F.when(is_toxic, F.col("example")).alias(name) for name in ("first", "last")),
    )

    def aggregate_by_term(df: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("n_toxic", "surplus"))
        return df.groupBy("term").agg(
            *sums, F.min("first").alias("first"), F.max("last").alias("last")
        )

    stems = (
        F.when(
            F.length("term") >= n,
            F.concat(F.left("term", F.lit(n)), F.lit(STEM_WILDCARD)),
        )
        for n in _STEM_LENGTHS
    )
    term_stats = aggregate_by_term(
        aggregate_by_term(occurrences)
        .withColumn("term", F.explode(F.array("term", *stems)))
        .filter("term != ''")
    )
    candidates = term_stats.filter("first != last AND n_toxic >= 3 AND surplus > 0")
    return [
        row.term
        for row in candidates.orderBy(F.desc("n_toxic"), "term").take(max_terms)
    ]


def _fit_weights(training_data: pa.Table, n_terms: int) -> np.ndarray:
    """Fit non-negative, L1-regularized logistic regression weights by projected AdaGrad. Unseen terms get NaN."""
    matches, offsets = flatten_lists(training_data["matches"].combine_chunks())
    example_ids = offsets_to_parent_indices(offsets)
    term_ids = matches.field("term").to_numpy()
    term_freqs = matches.field("amount").to_numpy()
    is_toxic = training_data["toxic"].to_numpy()
    weights = np.zeros(n_terms)
    sum_sq_gradients = np.full(n_terms, 1e-9)
    for _ in range(_FITTING_STEPS):
        errors = (
            _probability(
                np.bincount(example_ids, weights[term_ids] * term_freqs, len(is_toxic))
            )
            - is_toxic
        )
        gradients = (
            np.bincount(term_ids, errors[example_ids] * term_freqs, n_terms)
            + _WEIGHT_PENALTY
        )
        sum_sq_gradients += gradients**2 * ((weights > 0) | (gradients < 0))
        weights = np.maximum(
            weights - _STEP_SIZE * gradients / np.sqrt(sum_sq_gradients), 0
        )
    return np.where(np.bincount(term_ids, minlength=n_terms) > 0, weights, np.nan)


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    base: Lexicon = BASIC_LEXICON,
    max_examples: int = 20_000,
    max_terms: int = 5_000,
) -> Lexicon:
    """Return `base` extended by up to `max_terms` terms, with weights fitted to the `toxic` flags in `labels`.

    At most `max_examples` labelled ids are sampled by hash and broadcast. Labels with a null id or flag are dropped,
    and an id with multiple labels is toxic if any of them is. Base terms that occur in no example keep their weights.
    """
    spark = docs.sparkSession
    labels_by_doc = (
        labels.select("doc_id", F.col("toxic").cast("boolean"))
        .dropna()
        .groupBy("doc_id")
    )
    sampled_labels = (
        labels_by_doc.agg(F.bool_or("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    normalize_udf = make_text_udf(spark, _make_text_normalizer, "string", _SLICE_BYTES)
    labelled = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    normalized = labelled.select("toxic", normalize_udf("text").alias("folded"))

    with staged(normalized.distinct(), get_checkpoint_folder(spark)) as examples:
        base_weights = {
            TextNormalizer().fold(term)
            + STEM_WILDCARD * term.endswith(STEM_WILDCARD): w
            for term, w in base.weights.items()
        }
        terms = sorted({*base_weights, *_find_candidate_terms(examples, max_terms)})
        make_counter = partial(_make_evidence_counter, terms, base.exceptions)
        count_udf = make_text_udf(
            spark,
            make_counter,
            "array<struct<term: long, amount: double>>",
            _SLICE_BYTES,
        )
        fitted = _fit_weights(
            examples.select("toxic", count_udf("folded").alias("matches")).toArrow(),
            len(terms),
        )
    weights = base_weights | {
        term: round(float(w), 4) for term, w in zip(terms, fitted) if not math.isnan(w)
    }
    return Lexicon(
        {term: weight for term, weight in weights.items() if weight >= _MIN_WEIGHT},
        base.exceptions,
    )
