"""Quality rules for documents, run as a short-circuit cascade.

Each rule is a boolean SQL expression that is true for documents to reject. On a
sample, every rule is timed and its rejections are counted; the rules then run in
order of rejections per second, and a document's later rules are not evaluated
once one has rejected it. All of it is DataFrame functions.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"
WINDOW = 5


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is evaluated once however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words(text: Column) -> Column:
    """The runs of anything but space, tab, line feed, vertical tab, form feed and carriage return."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), f"{SPACE}+"), lambda w: w != "")


def repeated_words(tokens: Column) -> Column:
    """How many words stand in a window of five words that the text has twice or more.

    Windows are compared by 64-bit hashes. The places of repeated windows are only
    looked for in texts that have any.
    """

    def covered(places: Column) -> Column:
        # Each repeated window adds the words up to the next one, five at most.
        steps = F.zip_with(places, F.slice(places, 2, F.size(places)), lambda a, b: F.coalesce(F.least(b - a, F.lit(WINDOW)), F.lit(WINDOW)))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def places(hashes: Column) -> Column:
        ranked = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))
        return bind(
            ranked,
            lambda r: F.sort_array(
                F.transform(
                    F.filter(
                        F.transform(
                            r,
                            lambda x, i: F.struct(
                                x["place"].alias("place"),
                                (
                                    F.get(r, i - 1)["hash"].eqNullSafe(x["hash"])
                                    | F.get(r, i + 1)["hash"].eqNullSafe(x["hash"])
                                ).alias("again"),
                            ),
                        ),
                        lambda x: x["again"],
                    ),
                    lambda x: x["place"],
                )
            ),
        )

    def count(hashes: Column) -> Column:
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(bind(places(hashes), covered))

    def windows(h: Column) -> Column:
        return F.transform(
            F.slice(h, 1, F.size(h) - (WINDOW - 1)), lambda x, i: F.xxhash64(x, *(F.get(h, i + k) for k in range(1, WINDOW)))
        )

    hashed = F.transform(tokens, lambda w: F.xxhash64(w))
    return bind(hashed, lambda h: F.when(F.size(h) < WINDOW, F.lit(0)).otherwise(bind(windows(h), count)))


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line of the text."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return bind(lines, lambda own: F.size(own) - F.size(F.array_distinct(own)))


def statistics(text: Column) -> dict[str, Column]:
    """Counts that quality rules use, each from the text alone; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    return {
        "word_chars": F.char_length(text) - F.regexp_count(text, F.lit(SPACE)),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_dup_lines": repeated_lines(text),
    }


#: Rules for web text, each true for a document to reject. The limits leave room: prose
#: has about one symbol or exclamation mark in a hundred words and few capitals.
WEB_RULES = {
    "symbols": r"regexp_count(text, '[#*$%&|<>]') > 0.3 * (1 + regexp_count(text, '[ \\n]'))",
    "exclamations": r"regexp_count(text, '!') > 0.3 * (1 + regexp_count(text, '[ \\n]'))",
    "capitals": r"regexp_count(text, '\\p{Lu}') > regexp_count(text, '\\p{Ll}')",
    "long_words": r"char_length(text) > 40 * (1 + regexp_count(text, '[ \\n]'))",
    "repeated_lines": r"2 * size(array_distinct(split(text, '\\n'))) < size(split(text, '\\n'))",
}


def order_rules(docs: DataFrame, rules: dict[str, str], sample_rows: int = 1000, runs: int = 3) -> list[str]:
    """The rules' names by rejections per second, measured on ``sample_rows`` rows.

    A rule's time is the shortest of ``runs``, less that of a query without any rule.
    The order changes how fast the cascade is, never which documents it rejects.
    """
    sample = docs.select("text").where("text IS NOT NULL").limit(sample_rows).persist()
    try:
        sample.count()

        def measure(rule: str) -> tuple[int, float]:
            seconds = []
            for _ in range(runs):
                began = time.perf_counter()
                rejected = sample.agg(F.count_if(F.expr(rule))).first()[0]
                seconds.append(time.perf_counter() - began)
            return rejected, min(seconds)

        idle = measure("text IS NULL")[1]
        gain = {}
        for name, rule in rules.items():
            rejected, seconds = measure(rule)
            gain[name] = rejected / max(seconds - idle, 0.001)
    finally:
        sample.unpersist()
    return sorted(rules, key=lambda name: -gain[name])


def rejecting_rule(rules: dict[str, str], order: list[str]) -> Column:
    """The first rule, in ``order``, that rejects a document (text); null if none does.

    A rule whose value is null, as on a null text, does not reject.
    """
    first = F.lit(None).cast("string")
    for name in reversed(order):
        first = F.when(F.expr(rules[name]), F.lit(name)).otherwise(first)
    return first
