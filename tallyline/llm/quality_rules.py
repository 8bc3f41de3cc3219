"""Rule-based quality filter whose rules run as a short-circuit cascade, the best rejections per cost first.

Everything is an expression of built-in functions evaluated row by row: no shuffle, whatever the length of a text.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]+"

#: Rows, about, on which cost and selectivity of the rules are estimated. They only set the order in which rules run.
SAMPLE_ROWS = 1000
#: Each rule is timed this often; the shortest time counts.
TIMINGS = 3


@dataclass(frozen=True)
class Rule:
    """``rejects`` is an SQL condition over ``text``, ``words`` and the measures; true rejects the text."""
    name: str
    rejects: str


RULES = (
    Rule("symbols", "n_symbols > 0.2 * n_words"),
    Rule("repeated_lines", "n_dup_lines >= 5 AND n_dup_lines > 0.3 * size(split(text, '\n'))"),
    Rule("word_length", "word_chars < 2.5 * n_words OR word_chars > 20 * n_words"),
    Rule("few_letters", r"length(regexp_replace(text, '[^\\p{L}]+', '')) < 0.6 * word_chars"),
    Rule("list_lines", r"regexp_count(text, '(?m)^\\s*[-•*]') > 0.9 * size(split(text, '\n'))"),
    Rule("cut_lines", r"regexp_count(text, '(?m)(\\.\\.\\.|…)\\s*$') > 0.3 * size(split(text, '\n'))"),
)


def measured(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``document`` (the whole row), ``text`` (null: empty), ``words`` and the measures of each text.

    ``n_repeat_words`` counts the words that lie in a window of three words found twice or more in the text. Windows are
    sorted by their 64-bit hashes, so that equal ones stand next to each other.
    """
    text, words = F.col("text"), F.col("words")
    df = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("document"),
                     F.coalesce(docs[text_column], F.lit("")).alias("text"))
    df = df.withColumn("words", F.regexp_extract_all(text, F.lit(WORD), F.lit(0)))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    df = df.select("*", F.size(words).cast("long").alias("n_words"), lines.alias("lines"),
                   F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
                   (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("long").alias("n_symbols"))
    df = df.withColumn("windows", F.expr("""
        CASE WHEN n_words >= 3 THEN sort_array(transform(sequence(0, CAST(n_words AS INT) - 3),
             i -> struct(xxhash64(words[i], words[i + 1], words[i + 2]) AS hash, i AS place))) END"""))
    df = df.withColumn("repeated", F.expr("""
        transform(filter(windows, (w, i) -> w.hash = get(windows, i - 1).hash OR w.hash = get(windows, i + 1).hash),
            w -> w.place)"""))
    return df.select(
        "document", "text", "words", "n_words", "word_chars", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.expr("""CASE WHEN size(repeated) > 0 THEN CAST(size(array_distinct(concat(
                  repeated, transform(repeated, p -> p + 1), transform(repeated, p -> p + 2)))) AS BIGINT)
                  ELSE 0L END""").alias("n_repeat_words"))


def sampled(docs: DataFrame, rows: int = SAMPLE_ROWS) -> DataFrame:
    """About ``rows`` rows from all over the table, drawn where they are read: no task gathers them."""
    return docs.sample(min(1.0, rows / max(1, docs.count())), seed=3)


def by_rejection_per_cost(sample: DataFrame, rules: tuple[Rule, ...]) -> list[Rule]:
    """Order the rules by the share of the sample that each rejects per second it takes. ``sample`` is from ``measured``.

    What a query over the sample takes without any rule is subtracted, or else the start of the job would hide the costs.
    """
    def timed(condition: str) -> tuple[int, float]:
        query, times = sample.agg(F.count_if(F.expr(condition))), []
        rejected = query.first()[0]
        for _ in range(TIMINGS):
            began = time.perf_counter()
            query.first()
            times.append(time.perf_counter() - began)
        return rejected, min(times)

    sample = sample.persist()
    try:
        _, start = timed("text IS NULL")
        rates = {}
        for rule in rules:
            rejected, seconds = timed(rule.rejects)
            rates[rule.name] = rejected / max(seconds - start, 1e-4)
        return sorted(rules, key=lambda rule: -rates[rule.name])
    finally:
        sample.unpersist()


def _first_rejection(rules: list[Rule]) -> Column:
    """True for a rejected text. A CASE stops at the first condition that holds, so later rules aren't evaluated."""
    verdict = F.when(F.lit(False), F.lit(False))
    for rule in rules:
        verdict = verdict.when(F.expr(rule.rejects), F.lit(True))
    return verdict.otherwise(F.lit(False))


def judged(docs: DataFrame, text_column: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Judge every text: ``document`` (the whole row), the measures, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than 50 words, or over half of them in repeated windows. ``kept``: neither that nor rejected by
    a rule. Null and empty texts fail. The order of the rules, found on about ``SAMPLE_ROWS`` rows, changes the time taken and
    never the verdict.
    """
    df = measured(docs, text_column)
    order = by_rejection_per_cost(measured(sampled(docs), text_column), rules)
    failed = F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
    return (df.withColumn("base_failed", failed)
            .withColumn("kept", F.when(F.col("base_failed"), F.lit(False)).otherwise(~_first_rejection(order)))
            .drop("text", "words"))


def good_texts(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``judged`` keeps, with their own columns.

    The verdict passes through ``inline``, below which Spark can't push the filter. It would otherwise put the measures into
    the filter's condition and work them out again for every word.
    """
    verdicts = judged(docs, text_column).select(F.inline(F.array(F.struct("document", "kept"))))
    return verdicts.where("kept").select("document.*")
