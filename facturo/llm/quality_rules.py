"""Rule-based quality filter: a threshold table compiled into built-in column expressions.

The measures and the verdict are plain expressions over one row, so the whole
filter runs inside the scan: no shuffle, no user function, no state.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from facturo.llm.tables import read_corpus

WHITESPACE = " \t\n\u000b\f\r"
WHITESPACE_RUN = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
REPEAT_WINDOW = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30

# Frequent function words by language; a language without an entry skips the stop-word rule.
STOP_WORDS = {
    "de": ["das", "dem", "den", "der", "des", "die", "ein", "eine", "ist", "mit", "und", "von", "zu"],
    "en": ["and", "be", "for", "from", "in", "is", "it", "of", "on", "that", "the", "to", "was", "with"],
    "es": ["de", "del", "el", "en", "la", "las", "los", "para", "por", "que", "se", "un", "una", "y"],
    "fr": ["dans", "de", "des", "du", "en", "est", "et", "la", "le", "les", "pour", "que", "un", "une"],
}


class Threshold(NamedTuple):
    """A measure and the closed range it must lie in; a null measure passes."""

    measure: str
    least: float | None
    most: float | None


THRESHOLDS = (
    Threshold("chars_per_word", 2.0, 20.0),
    Threshold("symbols_per_word", None, 0.25),
    Threshold("exclamations_per_word", None, 0.5),
    Threshold("stop_word_ratio", 0.02, None),
    Threshold("duplicate_line_ratio", None, 0.5),
)


def _ratio(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, part / whole)


def _stop_word_count(words: Column, lang: Column) -> Column:
    count = F.lit(None)
    for code, stop_words in STOP_WORDS.items():
        count = F.when(lang == code, _listed(words, stop_words)).otherwise(count)
    return count


def _listed(words: Column, stop_words: list[str]) -> Column:
    return F.size(F.filter(words, lambda word: F.lower(word).isin(stop_words)))


def _with_follower(hashes: str, reach: int) -> Column:
    """Combine each hash with the one ``reach`` places on; the last ``reach`` have none and end."""
    pairs = F.size(hashes) - reach
    return F.zip_with(
        F.slice(hashes, F.lit(1), pairs), F.slice(hashes, F.lit(1 + reach), pairs), lambda a, b: F.xxhash64(a, b)
    )


def within(thresholds: tuple[Threshold, ...]) -> Column:
    """Compile the threshold table into one boolean expression over the measures."""
    verdict = F.lit(True)
    for rule in thresholds:
        value = F.col(rule.measure)
        if rule.least is not None:
            verdict &= F.coalesce(value >= rule.least, F.lit(True))
        if rule.most is not None:
            verdict &= F.coalesce(value <= rule.most, F.lit(True))
    return verdict


def quality_rules(docs: DataFrame, thresholds: tuple[Threshold, ...] = THRESHOLDS) -> DataFrame:
    """Measure every document and judge it against ``thresholds``.

    ``docs`` needs ``text``; ``lang`` selects the stop words. Returns one row per
    input row: ``row`` (a struct of all input columns, so no name can clash), the
    measures, ``base_failed`` and ``kept``.

    Words are runs of characters other than space and ``\\t`` to ``\\r``.
    ``n_repeat_words`` counts the words inside any window of eight words that
    occurs twice or more in the text. A document fails the base rule with fewer
    than 20 words or with over 30 % repeated words; null, empty and blank texts
    have no words and therefore fail. A ratio that is undefined passes its rule.
    """
    lang = F.col("lang") if "lang" in docs.columns else F.lit(None).cast("string")
    text = F.coalesce(F.col("text"), F.lit(""))
    trimmed = F.btrim(text, F.lit(WHITESPACE))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITESPACE)) != "")
    parts = docs.select(
        F.struct("*").alias("row"),
        F.when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, WHITESPACE_RUN))
        .alias("words"),
        lines.alias("lines"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit("!")).alias("n_exclamations"),
        lang.alias("language"),
    )
    counted = parts.select(
        "row",
        "n_symbols",
        "n_exclamations",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _stop_word_count(F.col("words"), F.col("language")).alias("n_stop_words"),
        F.when(F.size("words") >= REPEAT_WINDOW, F.transform("words", lambda w: F.xxhash64(w))).alias("windows"),
    )
    for reach in (1, 2, 4):  # hashes of one word become hashes of two, four and eight
        counted = counted.withColumn("windows", _with_follower("windows", reach))
    measures = _with_repeated_words(counted)
    judged = measures.select(
        "row",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        _ratio(F.col("word_chars"), F.col("n_words")).alias("chars_per_word"),
        _ratio(F.col("n_symbols"), F.col("n_words")).alias("symbols_per_word"),
        _ratio(F.col("n_exclamations"), F.col("n_words")).alias("exclamations_per_word"),
        _ratio(F.col("n_stop_words"), F.col("n_words")).alias("stop_word_ratio"),
        _ratio(F.col("n_dup_lines"), F.col("n_lines")).alias("duplicate_line_ratio"),
        (
            (F.col("n_words") < LEAST_WORDS)
            | (F.col("n_repeat_words") * 100 > F.col("n_words") * MOST_REPEATED_PERCENT)
        ).alias("base_failed"),
        F.monotonically_increasing_id().alias("position"),
    )
    return judged.withColumn("kept", ~F.col("base_failed") & within(thresholds))


def good_quality(docs: DataFrame, thresholds: tuple[Threshold, ...] = THRESHOLDS) -> DataFrame:
    """Keep the documents that :func:`quality_rules` keeps, with all their columns."""
    # Spark would move a filter on the verdict alone below the measures and compute them
    # once for every mention; it leaves one on the row's position where it stands.
    return quality_rules(docs, thresholds).where(F.col("kept") & (F.col("position") >= 0)).select("row.*")


def _with_repeated_words(counted: DataFrame) -> DataFrame:
    """Add ``n_repeat_words`` from the hashes of each text's windows.

    Equal windows meet as neighbours once hashes are sorted with their positions.
    Only texts in which some hash repeats are sorted.
    """
    kept = [c for c in counted.columns if c != "windows"]
    some_repeat = F.size(F.array_distinct("windows")) < F.size("windows")
    positions = F.sequence(F.lit(0), F.size("windows") - 1)
    ranked = counted.select(
        *kept,
        F.when(some_repeat, F.sort_array(F.arrays_zip(F.col("windows").alias("h"), positions.alias("at")))).alias(
            "ranked"
        ),
    )
    repeated = F.filter(
        "ranked",
        lambda x, i: F.coalesce(x["h"] == F.get("ranked", i - 1)["h"], F.lit(False))
        | F.coalesce(x["h"] == F.get("ranked", i + 1)["h"], F.lit(False)),
    )
    found = ranked.select(*kept, F.sort_array(F.transform(repeated, lambda x: x["at"])).alias("at"))
    followers = F.slice("at", F.lit(2), F.size("at") - 1)
    steps = F.zip_with(
        followers, F.slice("at", F.lit(1), F.size("at") - 1), lambda b, a: F.least(b - a, F.lit(REPEAT_WINDOW))
    )
    covered = F.aggregate(steps, F.lit(REPEAT_WINDOW), lambda total, step: total + step)
    return found.select(*kept, F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))


def quality_rules_of_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict for every document of ``folder``."""
    return quality_rules(read_corpus(spark, folder, "documents")).select(
        "row.doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "chars_per_word",
        "symbols_per_word",
        "exclamations_per_word",
        "stop_word_ratio",
        "duplicate_line_ratio",
    )
