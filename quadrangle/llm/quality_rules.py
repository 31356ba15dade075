"""Text statistics and learned decision lists that say which documents to keep.

The statistics of a document are counted in one pass over its whole text.  A
decision list is learned from the statistics of labelled documents by
sequential covering: conjunctions of thresholds are grown on one part of the
labels, pruned on the other, and accepted one after the other until none is
precise enough.  The list becomes one ordered Spark conditional expression.
"""

from __future__ import annotations

import operator
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadrangle.llm.text import map_rows, with_text

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\r\v\f"
UPPER_CASE = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"

COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_upper long, n_exclaims long"

#: What rules may test: shares and means, so that a rule means the same for short and long texts.
FEATURES = {
    "symbol_share": ("n_symbols", "word_chars"),
    "upper_share": ("n_upper", "word_chars"),
    "exclaim_share": ("n_exclaims", "n_words"),
    "dup_lines_per_word": ("n_dup_lines", "n_words"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "word_length": ("word_chars", "n_words"),
}

#: At most this many labelled documents train a list; they are those with the smallest id hashes.
TRAINING_ROWS = 20_000

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


def repeated_words(words: list) -> int:
    """Words inside three-word windows that occur at least twice."""
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    covered, reach = 0, 0
    for at, window in enumerate(windows):
        if counts[window] > 1:
            covered += at + 3 - max(at, reach)
            reach = at + 3
    return covered


def text_counts(text: str | None) -> tuple[int, ...]:
    """The counts named in ``COUNTS``; all are 0 for a null text."""
    text = text or ""
    data = text.encode()
    words = data.split()
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words),
            len(data) - len(data.translate(None, UPPER_CASE)), data.count(b"!"))


def with_counts(documents: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` and the text's counts, one row per document."""
    columns = with_text(keep)
    at, kept = columns.index("text"), len(keep)

    def count(rows: Iterable[tuple]) -> Iterator[tuple]:
        for row in rows:
            yield *row[:kept], *text_counts(row[at])

    types = documents.select(*keep).schema
    schema = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in types)
    return map_rows(documents, columns, count, f"{schema}, {COUNTS}")


def feature(name: str) -> Column:
    part, whole = FEATURES[name]
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


@dataclass(frozen=True)
class Test:
    """A threshold on one feature."""
    feature: str
    above: bool
    threshold: float

    def holds(self, values):
        return (operator.gt if self.above else operator.le)(values, self.threshold)


Rule = tuple[Test, ...]


def matches(rule: Rule, table: dict[str, np.ndarray], size: int) -> np.ndarray:
    found = np.ones(size, bool)
    for test in rule:
        found &= test.holds(table[test.feature])
    return found


def grow(table: dict[str, np.ndarray], bad: np.ndarray, cuts: dict[str, np.ndarray],
         longest: int) -> Rule:
    """Add the test with the largest information gain until only bad rows match."""
    rule: Rule = ()
    inside = np.ones(len(bad), bool)
    while len(rule) < longest and not bad[inside].all():
        base = np.log2(max(bad[inside].mean(), 1e-9))
        best, best_gain = None, 1e-9
        for name, thresholds in cuts.items():
            for threshold in thresholds:
                for above in (True, False):
                    test = Test(name, above, float(threshold))
                    match = inside & test.holds(table[name])
                    hits = int(bad[match].sum())
                    if hits:
                        gain = hits * (np.log2(hits / match.sum()) - base)
                        if gain > best_gain:
                            best, best_gain = test, gain
        if best is None:
            break
        rule += (best,)
        inside &= best.holds(table[best.feature])
    return rule


def prune(rule: Rule, table: dict[str, np.ndarray], bad: np.ndarray) -> Rule:
    """The beginning of the rule that tells bad from good best on held-back rows."""
    def worth(part: Rule) -> float:
        match = matches(part, table, len(bad))
        hits = int(bad[match].sum())
        return (2 * hits - int(match.sum())) / max(int(match.sum()), 1)

    return max((rule[:n] for n in range(1, len(rule) + 1)), key=worth, default=())


def learn_rules(table: dict[str, np.ndarray], bad: np.ndarray, precision: float = 0.95,
                most_rules: int = 12, longest: int = 3, seed: int = 11) -> list[Rule]:
    """Decision list whose rules each mark rows as bad.

    A rule is accepted if at least ``precision`` of the held-back rows that it
    matches, and of all rows left, are bad.  What a refused rule matches grows
    no further rules.  No bad rows, or none to tell from the good ones, give an
    empty list, which keeps everything.
    """
    left, tried = np.ones(len(bad), bool), np.zeros(len(bad), bool)
    held = np.random.default_rng(seed).random(len(bad)) < 1 / 3
    steps = np.linspace(0, 1, 33)
    cuts = {name: np.unique([np.quantile(values, steps), np.quantile(values[bad], steps)]) if bad.any() else values
            for name, values in table.items()}
    rules: list[Rule] = []
    while len(rules) < most_rules and bad[left & ~tried].any():
        def part(rows: np.ndarray) -> dict[str, np.ndarray]:
            return {name: values[rows] for name, values in table.items()}

        growing = left & ~held & ~tried
        grown = grow(part(growing), bad[growing], cuts, longest) if bad[growing].any() else ()
        rule = prune(grown, part(left & held), bad[left & held])
        match = left & matches(rule, table, len(bad))
        if not rule or not (match & ~tried).any():
            break
        if all(not len(x) or x.mean() >= precision for x in (bad[match], bad[match & held])):
            rules.append(rule)
            left &= ~match
        else:
            tried |= match
    return rules


def verdict(rules: list[Rule]) -> Column:
    """Ordered conditional expression: false at the first rule that matches, else true."""
    kept = None
    for rule in rules:
        condition = F.lit(True)
        for test in rule:
            value = feature(test.feature)
            condition &= value > test.threshold if test.above else value <= test.threshold
        kept = (F if kept is None else kept).when(condition, False)
    return F.lit(True) if kept is None else kept.otherwise(True)


def train(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> list[Rule]:
    """Learn a list from documents whose ``quality`` label is 0 (bad) or 1 (good).

    Labels that are null, or whose document is missing or null, are not used.
    The sample holds ``rows`` pairs of numbers at most, so every task gets a
    copy and texts stay where they are.
    """
    sample = (labels.where("quality IS NOT NULL AND doc_id IS NOT NULL")
              .select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "quality").limit(rows))
    texts = documents.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(sample), "doc_id")
    table = (with_counts(texts, ["quality"])
             .select("quality", *(feature(name).alias(name) for name in FEATURES)).toPandas())
    return learn_rules({name: table[name].to_numpy(float) for name in FEATURES},
                       table["quality"].to_numpy() == 0)


def base_failed() -> Column:
    """Too few words, or too many of them in repeated passages."""
    return ((F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))


def judge(documents: DataFrame, rules: list[Rule], keep: list[str]) -> DataFrame:
    """Counts, ``base_failed`` and ``kept`` for every document; null texts count as empty."""
    return (with_counts(documents, keep).withColumn("base_failed", base_failed())
            .withColumn("kept", ~F.col("base_failed") & verdict(rules)))
