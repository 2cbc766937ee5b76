"""Quality filtering with weak supervision: rules vote or abstain, and their weights are learned from the corpus.

Requiring every rule to pass would drop more good text with each added rule, so votes are treated as evidence for a
latent label instead. Expectation-maximisation (Dawid and Skene 1979) estimates each rule's accuracy on good and bad
documents from the agreement between rules, without labelled data. No Python runs on the executors.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, exp, expr, lit, when

from swipewatch.sources.scratch import materialize

GOOD, ABSTAIN, BAD = 1, 0, -1
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Documents are counted by vote combination, giving at most 3 ** MAX_RULES groups.
MAX_RULES = 12
MAX_ITERATIONS = 200
TOLERANCE = 1e-7

# Priors, and their strength as a pseudo-count of documents. A rule rarely flags good text, but it only detects one
# of the many kinds of bad text.
PRIOR_GOOD_SHARE = 0.8
PRIOR_ON_GOOD = 0.98
PRIOR_ON_BAD = 0.4
PRIOR_DOCUMENTS = 10


class LabellingRule(NamedTuple):
    """SQL predicates on the text signals. ``bad`` takes precedence, and the rule abstains if neither holds."""

    name: str
    good: str
    bad: str

    def vote(self) -> Column:
        return when(expr(self.bad), BAD).when(expr(self.good), GOOD).otherwise(ABSTAIN)


RULES = (
    LabellingRule("symbols", "n_symbols < 0.02 * n_words", "n_symbols > 0.1 * n_words"),
    LabellingRule(
        "repeated_phrases",
        "n_repeat_words < 0.15 * n_words",
        "n_repeat_words > 0.5 * n_words",
    ),
    LabellingRule(
        "repeated_lines", "n_dup_lines < 0.1 * n_lines", "n_dup_lines > 0.4 * n_lines"
    ),
    LabellingRule(
        "capitals", "n_capitals < 0.1 * word_chars", "n_capitals > 0.4 * word_chars"
    ),
    LabellingRule(
        "non_letters",
        "n_non_letters < 0.08 * word_chars",
        "n_non_letters > 0.2 * word_chars",
    ),
    LabellingRule(
        "letterless_words",
        "n_letterless_words < 0.05 * n_words",
        "n_letterless_words > 0.2 * n_words",
    ),
    LabellingRule(
        "stop_words", "n_stop_words >= 4", "n_words >= 50 AND n_stop_words < 2"
    ),
    LabellingRule(
        "variety",
        "n_distinct_words > 5 * sqrt(n_words)",
        "n_words >= 50 AND n_distinct_words < 3 * sqrt(n_words)",
    ),
    LabellingRule(
        "word_length",
        "word_chars > 3.5 * n_words AND word_chars < 7 * n_words",
        "word_chars < 3 * n_words OR word_chars > 10 * n_words",
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good documents, and each rule's accuracy on good and bad documents, excluding abstentions."""

    good_share: float
    on_good: tuple[float, ...]
    on_bad: tuple[float, ...]

    @property
    def prior_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def evidence(self) -> list[dict[int, float]]:
        """Return the log-likelihood ratio (good vs. bad) of each possible vote, for each rule."""
        return [
            {
                BAD: math.log((1 - sensitivity) / specificity),
                ABSTAIN: 0.0,
                GOOD: math.log(sensitivity / (1 - specificity)),
            }
            for sensitivity, specificity in zip(self.on_good, self.on_bad)
        ]

    def posterior(self, votes: Sequence[Column]) -> Column:
        """Return the probability that a document is good given its votes."""
        weights = (
            lit(list(vote_weights.values()))[vote - BAD]
            for vote_weights, vote in zip(self.evidence(), votes)
        )
        return 1 / (1 + exp(-sum(weights, lit(self.prior_odds))))


def fit_label_model(
    signals_df: DataFrame, rules: Sequence[LabellingRule] = RULES
) -> LabelModel:
    """Estimate rule accuracies from all documents. Votes are aggregated once and reused in every EM iteration."""
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"there must be 1 to {MAX_RULES} rules")
    count_rows = signals_df.groupBy(*(rule.vote() for rule in rules)).count().collect()
    counts = {row[:-1]: row[-1] for row in sorted(count_rows)}
    model = LabelModel(
        PRIOR_GOOD_SHARE, (PRIOR_ON_GOOD,) * len(rules), (PRIOR_ON_BAD,) * len(rules)
    )
    for _ in range(MAX_ITERATIONS):
        prev_model, model = model, _run_em_step(model, counts)
        if (
            math.dist(
                *((m.good_share, *m.on_good, *m.on_bad) for m in (prev_model, model))
            )
            < TOLERANCE
        ):
            break
    return model


def _run_em_step(
    model: LabelModel, counts: Mapping[tuple[int, ...], int]
) -> LabelModel:
    """Compute expected good and bad counts per vote combination (E-step), then re-estimate the model (M-step)."""
    evidence = model.evidence()
    good_counts = {}
    bad_counts = {}
    for votes, count in counts.items():
        logit = model.prior_odds + sum(
            vote_weights[vote] for vote_weights, vote in zip(evidence, votes)
        )
        good_counts[votes] = count * (1 + math.tanh(logit / 2)) / 2
        bad_counts[votes] = count - good_counts[votes]

    def smooth_rate(successes: float, total: float, prior: float) -> float:
        return (successes + prior * PRIOR_DOCUMENTS) / (total + PRIOR_DOCUMENTS)

    def estimate_accuracy(
        rule_idx: int,
        class_counts: Mapping[tuple[int, ...], float],
        label: int,
        prior: float,
    ) -> float:
        num_correct = sum(
            count for votes, count in class_counts.items() if votes[rule_idx] == label
        )
        return smooth_rate(
            num_correct,
            sum(
                count
                for votes, count in class_counts.items()
                if votes[rule_idx] != ABSTAIN
            ),
            prior,
        )

    on_good = tuple(
        estimate_accuracy(i, good_counts, GOOD, PRIOR_ON_GOOD)
        for i in range(len(evidence))
    )
    # Clamp the accuracy: a rule may be uninformative, but a BAD vote must never raise a document's score.
    on_bad = tuple(
        max(estimate_accuracy(i, bad_counts, BAD, PRIOR_ON_BAD), 1 - sensitivity)
        for i, sensitivity in enumerate(on_good)
    )
    return LabelModel(
        smooth_rate(sum(good_counts.values()), sum(counts.values()), PRIOR_GOOD_SHARE),
        on_good,
        on_bad,
    )


def classify_by_rules(
    signals_df: DataFrame,
    rules: Sequence[LabellingRule] = RULES,
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``objections``, ``quality_probability``, ``base_failed`` and ``kept`` to :func:`with_text_signals` output.

    A document always fails if it has fewer than 50 words (including null and empty texts) or if over half of its
    words are in repeated phrases. Otherwise it is kept if its probability is at least ``threshold``. Rules abstain
    on null signals.

    Duplicate rows are each counted and get the same result. Existing columns with the output names are overwritten,
    and empty input returns an empty result. The input is materialized once, so drop ``text`` first unless it is
    needed downstream.
    """
    positional_df = signals_df.toDF(*(f"_{i}" for i in range(len(signals_df.columns))))
    signals_df = materialize(positional_df).toDF(*signals_df.columns)
    probability = fit_label_model(signals_df, rules).posterior(
        [rule.vote() for rule in rules]
    )
    num_words = col("n_words")
    base_failed = (num_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * num_words
    )
    return signals_df.withColumns(
        {
            "objections": array_compact(
                array(*(when(rule.vote() == BAD, rule.name) for rule in rules))
            ),
            "quality_probability": probability,
            "base_failed": base_failed,
            "kept": ~base_failed & (probability >= threshold),
        }
    )
