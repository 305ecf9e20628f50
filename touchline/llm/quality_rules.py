"""Heuristic quality rules, run as a cascade that short-circuits on a text's first failure.

Each rule's cost and rejection rate are profiled on a sample. Rules are then ordered by rejections
per second, so expensive rules run only on texts that pass the cheap ones. The order affects the
runtime and which rule a rejection is attributed to, but never whether a text is kept.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.ragged import RaggedArray
from touchline.llm.tasks import (
    Arrays,
    map_texts,
    compute_text_column,
    with_struct_fields,
)
from touchline.llm.words import NON_NEWLINE_CLASSES, WHITESPACE, TokenizedTexts, mix64

SYMBOL_BYTES = b"#*$%&|<>"
SAMPLE_ROWS = 2_000

_REPEAT_NGRAM_SIZE = 3
_SAMPLE_ROWS_PER_TASK = 500


class TextBatch:
    """A batch of texts whose :data:`TEXT_METRICS` are computed lazily and cached by name."""

    def __init__(
        self, strings: pa.Array, cache: dict[str, np.ndarray] | None = None
    ) -> None:
        self.strings = strings
        self._known = cache or {}

    def __getitem__(self, metric: str) -> np.ndarray:
        if metric not in self._known:
            self._known[metric] = TEXT_METRICS[metric](self)
        return self._known[metric]

    @cached_property
    def words(self) -> TokenizedTexts:
        return TokenizedTexts.split(self.strings)

    def only(self, mask: np.ndarray) -> TextBatch:
        cache = {name: values[mask] for name, values in self._known.items()}
        return self if mask.all() else TextBatch(self.strings.filter(mask), cache)


def _count_bytes(texts: TextBatch, target_bytes: bytes) -> np.ndarray:
    utf8 = RaggedArray.of_binary(texts.strings)
    mask = utf8.values.tobytes().translate(
        bytes(byte in target_bytes for byte in range(256))
    )
    return utf8.where(np.frombuffer(mask, bool)).sizes


def _count_characters(
    texts: TextBatch, predicate: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    characters = RaggedArray.of_characters(texts.strings)
    code_points = np.arange(characters.values.max(initial=0) + 1, dtype=np.uint32)
    return characters.sums(predicate(code_points.view("U1"))[characters.values])


def _count_word_chars(texts: TextBatch) -> np.ndarray:
    return pc.utf8_length(texts.strings).to_numpy() - _count_bytes(texts, WHITESPACE)


def _hash_lines(texts: TextBatch) -> RaggedArray:
    """Return the hashes of each text's non-blank lines."""
    lines = TokenizedTexts.split(texts.strings, NON_NEWLINE_CLASSES)
    starts = texts.words.starts
    has_word = np.searchsorted(starts, lines.ends) > np.searchsorted(
        starts, lines.starts
    )
    return lines.by_text.with_values(lines.hashes).where(has_word)


def _mark_duplicates(hashes: RaggedArray, with_first: bool) -> np.ndarray:
    salted_hashes = pd.Series(hashes.values + mix64(hashes.rows.view(np.uint64)))
    return salted_hashes.duplicated(keep=False if with_first else "first").to_numpy()


def _count_duplicate_lines(texts: TextBatch) -> np.ndarray:
    lines = _hash_lines(texts)
    return lines.sums(_mark_duplicates(lines, with_first=False))


def _count_repeated_words(texts: TextBatch) -> np.ndarray:
    words = texts.words
    repeated = _mark_duplicates(words.ngrams(_REPEAT_NGRAM_SIZE), with_first=True)
    covered = np.zeros(len(words.starts), bool)
    covered[
        words.windows(_REPEAT_NGRAM_SIZE).values[repeated, None]
        + np.arange(_REPEAT_NGRAM_SIZE)
    ] = True
    return words.by_text.sums(covered)


TEXT_METRICS: dict[str, Callable[[TextBatch], np.ndarray]] = {
    "n_words": lambda texts: texts.words.by_text.sizes,
    # Number of code points in words.
    "word_chars": _count_word_chars,
    "n_symbols": lambda texts: _count_bytes(texts, SYMBOL_BYTES),
    "n_letters": lambda texts: _count_characters(texts, np.char.isalpha),
    "n_capitals": lambda texts: _count_characters(texts, np.char.isupper),
    # Number of non-blank lines, and how many of them duplicate an earlier line.
    "n_lines": lambda texts: _hash_lines(texts).sizes,
    "n_dup_lines": _count_duplicate_lines,
    # Number of words covered by a trigram that occurs more than once in the text.
    "n_repeat_words": _count_repeated_words,
}


@dataclass(frozen=True)
class QualityRule:
    """A named rule whose ``rejects`` returns a boolean mask of the failing texts in a batch."""

    name: str
    rejects: Callable[[TextBatch], np.ndarray]


def max_percent_rule(name: str, metric: str, percent: int, of: str) -> QualityRule:
    """Build a rule that rejects texts where ``metric`` exceeds ``percent`` of metric ``of``."""
    return QualityRule(name, lambda texts: 100 * texts[metric] > percent * texts[of])


def min_percent_rule(name: str, metric: str, percent: int, of: str) -> QualityRule:
    """Build a rule that rejects texts where ``metric`` is below ``percent`` of metric ``of``."""
    return QualityRule(name, lambda texts: 100 * texts[metric] < percent * texts[of])


MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

RULES = (
    QualityRule("too_short", lambda texts: texts["n_words"] < MIN_WORDS),
    max_percent_rule(
        "repeated_phrases", "n_repeat_words", MAX_REPEATED_PERCENT, of="n_words"
    ),
    max_percent_rule("repeated_lines", "n_dup_lines", 50, of="n_lines"),
    max_percent_rule("symbols", "n_symbols", 2, of="word_chars"),
    max_percent_rule("shouting", "n_capitals", 40, of="word_chars"),
    min_percent_rule("few_letters", "n_letters", 50, of="word_chars"),
    min_percent_rule("short_words", "word_chars", 300, of="n_words"),
    max_percent_rule("long_words", "word_chars", 1200, of="n_words"),
)


def profile_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    sample_rows: int = SAMPLE_ROWS,
    free: Sequence[str] = (),
) -> DataFrame:
    """Profile each rule independently on a sample of about ``sample_rows`` rows.

    Returns ``tried``, ``rejected`` and ``seconds`` per ``rule``. Metrics in ``free`` are excluded
    from the timings because the caller will compute them anyway.
    """

    def profile_batch(batch: pa.RecordBatch) -> Arrays:
        metric_cache = TextBatch(batch["text"])
        rejected = []
        seconds = []
        for rule in rules:
            texts = TextBatch(
                batch["text"], {name: metric_cache[name] for name in free}
            )
            start_time = time.thread_time()
            rejected.append(int(rule.rejects(texts).sum()))
            seconds.append(time.thread_time() - start_time)
        names = [rule.name for rule in rules]
        row_counts = [len(batch)] * len(rules)
        return {
            "rule": names,
            "tried": row_counts,
            "rejected": rejected,
            "seconds": seconds,
        }

    fraction = min(1.0, sample_rows / max(1, docs.count()))
    # With many tiny partitions, per-call overhead would dominate the rule timings.
    num_partitions = max(1, sample_rows // _SAMPLE_ROWS_PER_TASK)
    sample = docs.select("text").sample(fraction, seed=0).repartition(num_partitions)
    stats = map_texts(
        sample, profile_batch, "rule string, tried long, rejected long, seconds double"
    )
    return stats.groupBy("rule").agg(
        *(F.sum(name).alias(name) for name in stats.columns[1:])
    )


def order_rules(rules: Sequence[QualityRule], profile: DataFrame) -> list[QualityRule]:
    """Sort the rules by descending rejections per second, preserving input order on ties.

    Rejection counts are smoothed by adding 0.5, so rules with no rejections sort cheapest first.
    """
    rates = {
        row.rule: (row.rejected + 0.5) / max(row.seconds, 1e-9)
        for row in profile.collect()
    }
    return sorted(rules, key=lambda rule: -rates.get(rule.name, 0))


def find_first_failed_rules(texts: TextBatch, rules: Sequence[QualityRule]) -> pa.Array:
    """Return the name of the first rule each text fails, or null. Later rules skip failed texts."""
    failed_rules = np.full(len(texts.strings), None, object)
    remaining_indices = np.arange(len(failed_rules))
    for rule in rules:
        if not len(remaining_indices):
            break
        rejected = rule.rejects(texts)
        failed_rules[remaining_indices[rejected]] = rule.name
        remaining_indices = remaining_indices[~rejected]
        texts = texts.only(~rejected)
    return pa.array(failed_rules, pa.string())


def apply_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    report: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Add ``kept``, ``rejected_by`` and the :data:`TEXT_METRICS` in ``report`` to every row.

    A null text is treated as empty, with all metrics zero, and there is no length limit. Rules
    depend only on the text, so duplicate rows get the same result. Existing columns with the same
    names are replaced, and empty input gives empty output.
    """
    ordered_rules = order_rules(
        rules, profile_rules(docs, rules, sample_rows, free=report)
    )

    def evaluate_batch(strings: pa.Array) -> Arrays:
        texts = TextBatch(strings)
        metrics = {name: texts[name] for name in report}
        failed_rules = find_first_failed_rules(texts, ordered_rules)
        return {**metrics, "kept": failed_rules.is_null(), "rejected_by": failed_rules}

    fields = [
        *(f"{name} bigint" for name in report),
        "kept boolean",
        "rejected_by string",
    ]
    result = compute_text_column(docs, evaluate_batch, ", ".join(fields))
    return with_struct_fields(docs, result, *report, "kept", "rejected_by")


def filter_by_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return the rows that :func:`apply_rules` would mark as kept, with the input schema."""
    ordered_rules = order_rules(rules, profile_rules(docs, rules, sample_rows))
    failed_rule = compute_text_column(
        docs,
        lambda strings: find_first_failed_rules(TextBatch(strings), ordered_rules),
        "string",
    )
    return docs.where(failed_rule.isNull())
