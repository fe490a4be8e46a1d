"""Reject documents whose text statistics are unlike those of their language and source."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.columns import with_non_inlined_column
from landfall.llm.frames import (
    NON_WHITESPACE_PATTERN,
    bind_once,
    null_to_empty,
    restore_columns,
    stash_columns,
    split_words,
)
from landfall.llm.mcd import chi_square_quantile, with_robust_distance
from landfall.workspace import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_NGRAM_SIZE = 3
SYMBOL_PATTERN = r"[#*$%&|<>]"
STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)

# Differences below these say nothing about a text, however uniform the rest of its source may be.
FEATURE_RESOLUTIONS = {
    "word_length": 0.08,
    "symbols": 0.04,
    "capitals": 0.08,
    "dup_lines": 0.12,
    "repeats": 0.12,
}


def evaluate_quality(
    docs: DataFrame, *, support: float = 0.75, false_alarms: float = 1e-6
) -> DataFrame:
    """One verdict for each row of ``docs`` (``doc_id``, ``text``, ``lang``, ``source``), by built-in functions.

    A document is ``base_failed`` with under 50 words, or over half of them in repeated three-word windows.
    The others are described by the logarithm of their word length and by the arcsine roots of their shares
    of symbols, capitals, repeated lines and repeated words. Their ``distance`` is measured from the robust
    estimate of their language and source, which assumes that ``support`` of them are regular. A document is
    ``kept`` unless a normal vector would lie that far out with a chance below ``false_alarms``.

    The result also has the ``STATISTICS`` and a ``row_hash`` of the four input columns; other columns are
    ignored. A null text has no words. Null is a language and a source like any other. A document alone in its
    group is at distance 0. Repeated rows each count and each get a verdict.
    Texts of any length are taken whole, and an empty table gives an empty result.
    """
    # Hashing skips nulls, so the flag tells (null, x) from (x, null).
    group = F.xxhash64("lang", "source", F.col("lang").isNull())
    rows = docs.select(
        "doc_id", "text", group.alias("group"), _row_hash().alias("row_hash")
    )
    rows = with_non_inlined_column(rows, "counts", text_statistics("text"))
    rows = materialize(rows.select("doc_id", "row_hash", "group", "counts.*"))
    n_words = F.col("n_words")
    failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    features = {
        "word_length": F.log(F.try_divide("word_chars", n_words)),
        "symbols": _arcsine_transform("n_symbols", "word_chars"),
        "capitals": _arcsine_transform("n_capitals", "word_chars"),
        "dup_lines": _arcsine_transform("n_dup_lines", "n_lines"),
        "repeats": _arcsine_transform("n_repeat_words", "n_words"),
    }
    rows = rows.withColumns(
        {name: F.when(~failed, feature) for name, feature in features.items()}
    )
    cutoff = math.sqrt(chi_square_quantile(1 - false_alarms, len(features)))
    kept = F.coalesce(F.col("distance") <= cutoff, ~failed)
    return with_robust_distance(rows, FEATURE_RESOLUTIONS, support).select(
        "doc_id",
        *STATISTICS,
        failed.alias("base_failed"),
        kept.alias("kept"),
        "distance",
        "row_hash",
    )


def drop_low_quality(docs: DataFrame, **options: float) -> DataFrame:
    """The rows that ``judge_quality`` keeps, unchanged."""
    rejected = evaluate_quality(docs, **options).filter(~F.col("kept"))
    rejected = rejected.select(F.struct("doc_id", "row_hash").alias("row"))
    rows = stash_columns(docs, "doc_id", "text", "lang", "source")
    rows = rows.withColumn("row", F.struct("doc_id", _row_hash().alias("row_hash")))
    return restore_columns(rows.join(rejected, "row", "left_anti"), docs)


def text_statistics(text: Column | str) -> Column:
    """A struct of the ``STATISTICS`` of a text. Lines count only if they hold a word."""
    text = null_to_empty(text)
    lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(NON_WHITESPACE_PATTERN)
    )

    def counted(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": F.when(
                F.size(words) > REPEAT_NGRAM_SIZE, _count_repeated_words(words)
            ).otherwise(0),
            "n_lines": F.size(lines),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return bind_once(
        split_words(text),
        lambda words: bind_once(lines, lambda lines: counted(words, lines)),
    )


def _count_repeated_words(words: Column) -> Column:
    """How many words lie in a window that occurs twice. Only windows with equal hashes are compared as text."""

    def hashed(at: Column) -> Column:
        return (
            F.shiftleft(
                F.hash(*(words[at + n] for n in range(REPEAT_NGRAM_SIZE))).cast("long"),
                32,
            )
            + at
        )

    def spelled(entry: Column) -> Column:
        at = entry.bitwiseAND((1 << 32) - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *(words[at + n] for n in range(REPEAT_NGRAM_SIZE))).alias(
                "text"
            ),
            at.alias("at"),
        )

    def covered(starts: Column) -> Column:
        new_words = F.transform(
            starts,
            lambda at, n: F.least(at - F.get(starts, n - 1), F.lit(REPEAT_NGRAM_SIZE)),
        )
        return F.aggregate(new_words, F.lit(0), lambda total, more: total + more)

    windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - REPEAT_NGRAM_SIZE), hashed
    )
    suspects = _find_duplicate_entries(windows, lambda entry: F.shiftright(entry, 32))
    repeated = _find_duplicate_entries(
        F.transform(suspects, spelled), lambda entry: entry["text"]
    )
    return bind_once(
        F.sort_array(F.transform(repeated, lambda entry: entry["at"])), covered
    )


def _find_duplicate_entries(entries: Column, key: Callable[[Column], Column]) -> Column:
    """The entries whose ``key``, which must lead their sort order, is not unique."""

    def has_twin(ordered: Column) -> Callable[[Column, Column], Column]:
        return lambda entry, at: key(entry).isin(
            key(F.get(ordered, at - 1)), key(F.get(ordered, at + 1))
        )

    return bind_once(
        F.sort_array(entries), lambda ordered: F.filter(ordered, has_twin(ordered))
    )


def _arcsine_transform(part: str, whole: str) -> Column:
    """A share on the scale at which its variance does not depend on its size."""
    return F.asin(F.sqrt(F.try_divide(part, whole)))


def _row_hash() -> Column:
    return F.xxhash64("text", "lang", "source", F.col("lang").isNull())
