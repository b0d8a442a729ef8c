"""Quality filtering by weak supervision.

Each rule votes good or bad, or abstains. Rule accuracies are estimated from agreement across the whole
corpus, and documents are filtered on the resulting probability of being good. A single failed rule
therefore need not reject a text that the other rules rate as good.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, coalesce, col, expr, lit, when

from docketlake.llm.label_model import LabelModel
from docketlake.llm.text_signals import with_signals
from docketlake.operators.frames import collect_bounded, materialize

# The model is fitted on one row count per vote pattern. This is the most patterns twelve rules can produce.
MAX_VOTE_PATTERNS = 3**12

Range = tuple[float, float]


@dataclass(frozen=True)
class Rule:
    """Labeling function over a SQL ``measure`` of text signals: bad in any ``bad`` range, else good in ``good``."""

    name: str
    measure: str
    bad: Sequence[Range]
    good: Range | None = None

    def vote(self) -> Column:
        """Return 1 (good), -1 (bad) or 0 (abstain, when the measure is null or outside all ranges)."""
        measure = expr(self.measure)
        votes = [when(measure.between(*bad_range), -1) for bad_range in self.bad]
        if self.good:
            votes.append(when(measure.between(*self.good), 1))
        return coalesce(*votes, lit(0))


RULES = (
    Rule(
        "plain_words",
        "try_divide(n_plain_words, n_words)",
        bad=[(0, 0.45)],
        good=(0.6, 0.95),
    ),
    Rule(
        "punctuation",
        "try_divide(n_marks, n_words)",
        bad=[(0, 0.02), (0.55, math.inf)],
        good=(0.05, 0.35),
    ),
    Rule(
        "non_letters",
        "try_divide(n_marks + n_digits, word_chars)",
        bad=[(0.125, 1)],
        good=(0.01, 0.08),
    ),
    Rule(
        "word_length", "try_divide(word_chars, n_words)", bad=[(0, 3), (10, math.inf)]
    ),
    Rule("symbols", "try_divide(n_symbols, n_words)", bad=[(0.1, math.inf)]),
    Rule("capitals", "try_divide(n_capitals, word_chars)", bad=[(0.2, 1)]),
    Rule("exclamations", "try_divide(n_exclamations, n_words)", bad=[(0.1, math.inf)]),
    Rule("duplicate_lines", "try_divide(n_dup_lines, n_lines)", bad=[(0.3, 1)]),
    Rule("repeated_phrases", "try_divide(n_repeat_words, n_words)", bad=[(0.4, 1)]),
    Rule("echoed_words", "try_divide(n_echo_words, n_words)", bad=[(0.1, 1)]),
)


def learn_rule_accuracies(
    signals: DataFrame, rules: Sequence[Rule] = RULES
) -> LabelModel:
    """Fit the rule accuracies on the full output of ``with_signals``."""
    patterns = signals.groupBy(
        *[rule.vote().alias(f"vote_{index}") for index, rule in enumerate(rules)]
    ).count()
    *votes, counts = (
        column.to_numpy()
        for column in collect_bounded(patterns, MAX_VOTE_PATTERNS).columns
    )
    order = np.lexsort(votes)
    return LabelModel.fit(np.stack(votes, axis=1)[order], counts[order])


def score_quality(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    *,
    min_probability: float = 0.5,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Return each row's ``doc_id``, signals, failed rules (``objections``), ``quality`` score and ``kept`` flag.

    ``quality`` is the posterior probability that the text is good. Regardless of that score, a text is
    marked ``base_failed`` and rejected if it has too few words or too many words in repeated phrases.
    Null and empty texts fail this check; all rules abstain on them, so their quality is the corpus prior.
    Duplicate rows are counted separately. Texts are never truncated, other input columns are ignored,
    and empty input returns no rows.
    """
    signals = materialize(with_signals(documents.select("doc_id", "text")).drop("text"))
    quality = learn_rule_accuracies(signals, rules).posterior_column(
        [rule.vote() for rule in rules]
    )
    n_words = col("n_words")
    return signals.withColumns(
        {
            "base_failed": (n_words < min_words)
            | (100 * col("n_repeat_words") > max_repeat_percent * n_words),
            "quality": quality,
            "objections": array_compact(
                array(*[when(rule.vote() < 0, rule.name) for rule in rules])
            ),
        }
    ).withColumn("kept", ~col("base_failed") & (col("quality") >= min_probability))
