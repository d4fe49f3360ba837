"""Quality filtering: fixed base checks, followed by a decision list learned from labelled data.

The statistics and rules are row-level Spark expressions, so evaluating a corpus takes a single
pass with no shuffle and no Python on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    explode,
    get,
    isnull,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from caseline.llm.decision_list import Rule, first_match, learn_rules
from caseline.llm.frames import sample_labelled_docs, let, with_struct_fields

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30

_WORD = r"[^\x20\x09-\x0D]+"
# Maps each count column to the regex character class it counts.
_CHAR_CLASS_PATTERNS = {
    "n_symbols": "[#*$%&|<>]",
    "n_upper": r"\p{Lu}",
    "n_digits": "[0-9]",
    "n_punctuation": r"\p{Punct}",
}
# Statistics available to rules besides ``n_words``, as (numerator, denominator) count columns.
_RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "upper_share": ("n_upper", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "echo_word_share": ("n_echo_words", "n_words"),
}


def with_text_counts(docs: DataFrame) -> DataFrame:
    """Add word, line and character counts per document. All are 0 for null or empty text.

    n_words, word_chars  words delimited by ASCII whitespace, and their total code points
    n_lines, n_dup_lines non-blank lines, and those that duplicate an earlier line
    n_repeat_words       words covered by an 8-gram that occurs at least twice in the text
    n_echo_words         words equal to the preceding word
    n_symbols, n_upper, n_digits, n_punctuation  characters in each class
    """
    text = coalesce("text", lit(""))
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD))

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_echo_words": size(
                F.filter(words, lambda word, i: word == get(words, i - 1))
            ),
            **{
                name: regexp_count(text, lit(pattern))
                for name, pattern in _CHAR_CLASS_PATTERNS.items()
            },
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    word_array = regexp_extract_all(text, lit(_WORD), 0)
    counts_struct = let(
        word_array, lambda words: let(lines, lambda lines: build_counts(words, lines))
    )
    # Use a generator because Spark would inline a plain projection into every downstream filter.
    return with_struct_fields(docs, explode(array(counts_struct)))


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    *,
    max_examples: int = 20_000,
) -> list[Rule]:
    """Learn rules to reject low-quality documents (``label_col`` 0) that pass the base checks.

    Collects statistics for at most ``max_examples`` labelled documents to the driver. Duplicates
    count once. Returns no rules unless there are both good and bad examples.
    """
    counts_df = with_text_counts(
        sample_labelled_docs(docs, labels, label_col, max_examples)
    )
    statistics = _statistic_columns()
    examples = (
        counts_df.filter(~_fails_base_checks())
        .select(*(value.alias(name) for name, value in statistics.items()), "label")
        .distinct()
    )
    rows = examples.orderBy(xxhash64(*examples.columns)).limit(max_examples).collect()
    *features, targets = np.array(rows, float).reshape(-1, len(statistics) + 1).T
    return learn_rules(dict(zip(statistics, features)), targets < 0.5)


def evaluate_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the text counts, ``base_failed``, the first ``rule`` that rejects the text, and ``kept``.

    A text fails the base checks if it has fewer than 20 words (including null or empty text) or
    if over 30% of its words are in repeated n-grams. It is kept if it passes the base checks and
    no rule rejects it.
    """
    check_columns = {
        "base_failed": _fails_base_checks(),
        "rule": first_match(rules, _statistic_columns()),
    }
    evaluated_df = with_text_counts(docs).withColumns(check_columns)
    return evaluated_df.withColumn("kept", ~col("base_failed") & isnull("rule"))


def _fails_base_checks() -> Column:
    n_words = col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )


def _statistic_columns() -> dict[str, Column]:
    ratios = {
        name: zeroifnull(try_divide(*count_cols))
        for name, count_cols in _RATIOS.items()
    }
    return {"n_words": col("n_words"), **ratios}


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams, sorting to make duplicates adjacent.

    Most texts have no repeated n-gram, so the hashes are checked first to skip the sort.
    """
    n_ngrams = size(words) - REPEAT_WINDOW + 1
    starts = sequence(lit(0), n_ngrams - 1)

    # ``slice`` inside a lambda would copy the whole array for every n-gram.
    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_WINDOW)]

    def build_entry(start: Column) -> Column:
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    def find_repeat_starts(entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["words"].isin(
                *(get(entries, i + offset)["words"] for offset in (-1, 1))
            )

        return sort_array(F.filter(entries, is_duplicate)["start"])

    def count_covered_words(repeat_starts: Column) -> Column:
        def count_new_words(start: Column, i: Column) -> Column:
            return least(start - get(repeat_starts, i - 1), lit(REPEAT_WINDOW))

        return aggregate(
            transform(repeat_starts, count_new_words), lit(0), lambda acc, x: acc + x
        )

    hashes = transform(starts, lambda start: xxhash64(*get_ngram(start)))
    return (
        when(n_ngrams < 2, 0)
        .when(size(array_distinct(hashes)) == n_ngrams, 0)
        .otherwise(
            let(
                let(sort_array(transform(starts, build_entry)), find_repeat_starts),
                count_covered_words,
            )
        )
    )
