"""Quality rules for web text, compiled into one Spark projection.

A table of thresholds names ratios of a text (word length, symbols, stop words,
repeated lines and words) and the range that each may take. The table becomes
plain Spark expressions: no user function runs, nothing is shuffled, and a text
is looked at only in its own row.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.llm.words import SPACE_PATTERN

# Frequent function words of English, German, French and Spanish.
STOP_WORDS: tuple[str, ...] = (
    "the", "of", "and", "to", "in", "is", "that", "for", "it", "with", "as", "was", "on", "be",
    "der", "die", "das", "und", "von", "zu", "mit", "den", "ist", "nicht", "ein", "eine", "für",
    "le", "la", "les", "de", "et", "des", "un", "une", "du", "est", "que", "pour", "dans",
    "el", "los", "las", "y", "en", "por", "con", "para", "una", "se", "del")


# Languages of the stop words, and letters that none of them has.
STOP_WORD_LANGUAGES: tuple[str, ...] = ("en", "de", "fr", "es")
OTHER_LETTERS = r"[\p{L}&&[^A-Za-z\u00AA\u00B5\u00BA\u00C0-\u00FF\u0152\u0153\u0178\u1E9E]]"
LEAST_OTHER_LETTERS = 0.01

COUNTS: tuple[str, ...] = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines",
                           "n_repeat_words", "n_stop_words")


@dataclass(frozen=True)
class Rule:
    """A ratio and the range in which a text passes; None leaves a side open."""

    ratio: str
    least: float | None = None
    most: float | None = None


# Ranges that ordinary prose keeps in any of the languages above.
DEFAULT_RULES: tuple[Rule, ...] = (
    Rule("word_length", least=2.0, most=14.0),
    Rule("symbols_per_word", most=0.25),
    Rule("stop_word_share", least=0.01),
    Rule("repeated_line_share", most=0.5),
)


def split_words(text: Column) -> Column:
    """The words of a text: maximal runs of characters other than ASCII white space."""
    return F.array_remove(F.split(text, SPACE_PATTERN), "")


def _with(df: DataFrame, value: Column) -> tuple[DataFrame, Column]:
    """Add ``value`` as a column of its own, computed once for all that use it."""
    name = f"_{len(df.columns)}_{uuid.uuid4().hex[:8]}"
    return df.withColumn(name, value), F.col(name)


def _repeated_words(df: DataFrame, words: Column) -> tuple[DataFrame, Column]:
    """Count the words that lie in a 3-word window occurring twice or more in ``words``.

    Window hashes show whether any repeats, which most texts end with. Only
    else are (hash, position) pairs sorted, and the words that the repeated
    windows cover are counted from the gaps between their positions.
    """
    # The last two windows are cut short; no other window of the text can equal them.
    df, hashes = _with(df, F.transform(
        words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2))))
    df, pairs = _with(df, F.when(
        F.size(F.array_distinct(hashes)) < F.size(hashes),
        F.sort_array(F.transform(hashes, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))))
    df, places = _with(df, F.sort_array(F.transform(
        F.filter(pairs, lambda x, k: x["h"].eqNullSafe(F.get(pairs, k - 1)["h"])
                 | x["h"].eqNullSafe(F.get(pairs, k + 1)["h"])),
        lambda x: x["i"])))
    covered = F.aggregate(
        F.transform(places, lambda x, k: F.least(F.lit(3), F.coalesce(F.get(places, k + 1) - x, F.lit(3)))),
        F.lit(0), lambda total, x: total + x)
    return df, F.coalesce(covered, F.lit(0))


def with_measures(df: DataFrame, text: Column,
                  stop_words: Sequence[str] = STOP_WORDS) -> tuple[DataFrame, dict[str, Column]]:
    """Count what the rules need of each text; NULL counts as empty.

    n_words, word_chars (code points in words), n_symbols (of ``#*$%&|<>``),
    n_lines and n_dup_lines (lines with a word; those equal to an earlier one),
    n_repeat_words (words in repeated 3-word windows) and n_stop_words.
    Returns ``df`` with working columns added, and the counts by name.
    """
    text = F.coalesce(text, F.lit(""))
    df, words = _with(df, split_words(text))
    df, lines = _with(df, F.filter(F.split(text, "\n"),
                                   lambda x: F.length(F.btrim(x, F.lit(" \t\x0b\f\r"))) > 0))
    df, repeated = _repeated_words(df, words)
    stops = [form for w in stop_words for form in (w, w.capitalize())]
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.size(F.split(text, "[#*$%&|<>]")) - 1,
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": repeated,
        "n_stop_words": F.size(F.filter(words, lambda w: w.isin(stops))),
    }
    return df, {name: count.cast("long") for name, count in counts.items()}


def ratios(measures: dict[str, Column]) -> dict[str, Column]:
    """The ratios that rules can name, from the counts of ``with_measures``."""
    words = F.greatest(measures["n_words"], F.lit(1))
    return {
        "word_length": measures["word_chars"] / words,
        "symbols_per_word": measures["n_symbols"] / words,
        "stop_word_share": measures["n_stop_words"] / words,
        "repeated_line_share": measures["n_dup_lines"] / F.greatest(measures["n_lines"], F.lit(1)),
        "repeated_word_share": measures["n_repeat_words"] / words,
    }


def has_stop_words(text: Column, language: Column | None = None) -> Column:
    """Whether a text may be in a language of the stop words.

    The language code decides; without one, the share of letters that these languages don't have.
    """
    text = F.coalesce(text, F.lit(""))
    others = F.length(text) - F.length(F.regexp_replace(text, OTHER_LETTERS, ""))
    by_letters = others <= LEAST_OTHER_LETTERS * F.length(text)
    if language is None:
        return by_letters
    code = F.regexp_extract(F.lower(language), "^([a-z]{2})(?:[_-].*)?$", 1)
    return F.when(code != "", code.isin(*STOP_WORD_LANGUAGES)).otherwise(by_letters)


def failed_rules(measures: dict[str, Column], rules: Sequence[Rule] = DEFAULT_RULES,
                 stop_words_apply: Column | None = None) -> Column:
    """Names of the rules that a text breaks, in the table's order.

    The rule for stop words holds only where ``stop_words_apply`` is true, or everywhere without it.
    """
    known = ratios(measures)
    checks = []
    for rule in rules:
        value, broken = known[rule.ratio], F.lit(False)
        if rule.least is not None:
            broken = broken | (value < rule.least)
        if rule.most is not None:
            broken = broken | (value > rule.most)
        if rule.ratio == "stop_word_share" and stop_words_apply is not None:
            broken = broken & stop_words_apply
        checks.append(F.when(broken, F.lit(rule.ratio)))
    return F.array_compact(F.array(*checks)) if checks else F.array().cast("array<string>")


def rate_texts(docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, text: str = "text",
               least_words: int = 50, most_repeated_percent: int = 50,
               into: str = "quality") -> DataFrame:
    """Add the struct column ``into`` with a text's counts and the verdict.

    ``base_failed`` marks texts of fewer than ``least_words`` words or with more
    than ``most_repeated_percent`` of them in repeated 3-word windows; ``kept`` is
    true for the others if they break no rule. NULL and empty texts have no
    words and fail. The stop-word rule is left out for languages without listed stop words, which the
    column ``lang`` tells if there is one, or else the letters. Equal rows get equal verdicts; other columns stay as they
    are, and a column named ``into`` is replaced.
    """
    df, counts = with_measures(docs, F.col(f"`{text}`"))
    df, counts = _with(df, F.struct(*[c.alias(name) for name, c in counts.items()]))
    failed = ((counts["n_words"] < least_words)
              | (100 * counts["n_repeat_words"] > most_repeated_percent * counts["n_words"]))
    df, apply = _with(df, has_stop_words(F.col(f"`{text}`"), F.col("lang") if "lang" in docs.columns else None))
    broken = failed_rules(counts, rules, apply)
    verdict = F.struct(
        *[counts[c].alias(c) for c in COUNTS], failed.alias("base_failed"),
        broken.alias("failed_rules"), (~failed & (F.size(broken) == 0)).alias("kept"))
    return df.select(*[F.col(f"`{c}`") for c in docs.columns if c != into], verdict.alias(into))


def keep_good_texts(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with the same columns.

    The filter also reads a row number. Without it, Spark would copy every step of the
    verdict into the filter as often as a later step uses it.
    """
    verdict, row = f"_verdict_{uuid.uuid4().hex[:8]}", f"_row_{uuid.uuid4().hex[:8]}"
    rated = rate_texts(docs, into=verdict, **options)
    numbered = rated.withColumn(verdict, F.col(f"{verdict}.kept")).withColumn(row, F.monotonically_increasing_id())
    return numbered.where(F.col(verdict) & (F.col(row) >= 0)).drop(verdict, row)
