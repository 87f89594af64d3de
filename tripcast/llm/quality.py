"""Quality rules for texts: each is evaluated once, policies are applied to the stored outcome.

``ledger`` measures every text and keeps one bit per failed rule beside the
measurements. A policy is a set of rules, so judging the same texts by another
version, or asking what a rule alone removes, reads the bits and no text.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANK = " \t\n\x0b\x0c\r"
NOT_BLANK = r"[^\x20\x09-\x0D]"
SYMBOLS = "#*$%&|<>"
# A word's place takes the low bits of a sort key, its window's hash the others.
PLACE_BITS = 26

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_letters")

# Rule: when a text fails it. The order fixes each rule's bit, so new rules go to the end.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "short_words": "word_chars < 3 * n_words",
    "long_words": "word_chars > 12 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "3 * n_dup_lines > n_lines",
    "few_letters": "10 * n_letters < 6 * word_chars",
}


@dataclass(frozen=True)
class Policy:
    """A version of the quality filter: a text that fails one of its rules goes."""

    version: str
    rules: tuple[str, ...]

    def mask(self) -> int:
        return sum(1 << list(RULES).index(rule) for rule in self.rules)


BASE = Policy("base", ("few_words", "repeated_words"))
STANDARD = Policy("standard", tuple(RULES))


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` and its lambdas read it."""
    return F.transform(F.array(value), use)[0]


def without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def repeat_starts(words: Column) -> Column:
    """Places, in order, of the three-word windows that occur at least twice in ``words``.

    Windows are sorted as numbers, a hash above their place, and neighbours with
    equal hashes are compared by their words. Where two different windows share
    a hash, or places exceed their bits, the windows are sorted as texts instead.
    """
    most = (1 << PLACE_BITS) - 1
    last = F.size(words) - 3
    window = lambda i: F.array(words[i], words[i + 1], words[i + 2])
    places = F.sequence(F.lit(0), last)
    place = lambda key: key.bitwiseAND(F.lit(most)).cast("int")
    hashed = F.transform(places, lambda i: F.shiftleft(F.xxhash64(words[i], words[i + 1], words[i + 2]), PLACE_BITS).bitwiseOR(i.cast("long")))
    by_text = F.transform(places, lambda i: F.struct(window(i).alias("window"), i.alias("place")))

    def pairs(keys: Column, part: Callable[[Column], Column], at: Callable[[Column], Column]) -> Column:
        """Places of sorted neighbours whose keys agree in ``part``."""
        same = F.filter(F.sequence(F.lit(1), last), lambda i: part(keys[i - 1]) == part(keys[i]))
        return F.transform(same, lambda i: F.array(at(keys[i - 1]), at(keys[i])))

    quick = bound(F.sort_array(hashed), lambda keys: pairs(keys, lambda key: F.shiftright(key, PLACE_BITS), place))
    sound = bound(quick, lambda found: F.when(~F.exists(found, lambda p: window(p[0]) != window(p[1])), found))
    slow = bound(F.sort_array(by_text), lambda keys: pairs(keys, lambda key: key["window"], lambda key: key["place"]))
    found = F.coalesce(F.when(last <= most, sound), slow)
    return F.when(last < 1, F.array().cast("array<int>")).otherwise(F.sort_array(F.array_distinct(F.flatten(found))))


def covered(starts: Column) -> Column:
    """How many words the three-word windows from ``starts`` cover together."""
    reach = F.transform(starts, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - p, F.lit(3))))
    return F.aggregate(reach, F.lit(0).cast("long"), lambda total, n: total + n)


def measurements(text: Column) -> Column:
    """The measurements of a text as one struct; each of its words and lines is read once."""
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda word: word != "")
    of_words = bound(words, lambda w: F.struct(F.size(w).cast("long").alias("n_words"), bound(repeat_starts(w), covered).alias("n_repeat_words")))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(NOT_BLANK))
    of_lines = bound(lines, lambda x: F.struct(F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    solid = without(text, BLANK)
    return bound(of_words, lambda w: bound(of_lines, lambda x: F.struct(
        w["n_words"].alias("n_words"), F.char_length(solid).cast("long").alias("word_chars"),
        (F.char_length(text) - F.char_length(without(text, SYMBOLS))).cast("long").alias("n_symbols"),
        x["n_lines"].alias("n_lines"), x["n_dup_lines"].alias("n_dup_lines"), w["n_repeat_words"].alias("n_repeat_words"),
        F.char_length(F.regexp_replace(text, r"[^\p{L}\p{M}]+", "")).cast("long").alias("n_letters"),
    )))


def ledger(docs: DataFrame) -> DataFrame:
    """Measure every text of ``docs`` (``doc_id``, ``text``) and mark the rules that it fails.

    Returns ``doc_id``, the measurements (long) and ``failures`` (long, one bit
    per rule of ``RULES``) for each row. Words are runs without white space.
    ``n_repeat_words`` are words within a three-word window that occurs at
    least twice in the text, ``n_dup_lines`` lines with a word that equal an
    earlier one. A null text is empty and has no words; repeated rows are
    measured each; an empty table gives no rows; other columns aren't read.
    """
    measured = docs.select(F.col("doc_id"), measurements(F.coalesce(F.col("text"), F.lit(""))).alias("m")).select("doc_id", "m.*")
    bits = [F.when(F.expr(broken), F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, broken in enumerate(RULES.values())]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measured.withColumn("failures", failures)


def fails(policy: Policy) -> Column:
    """Whether a row of the ledger fails a rule of ``policy``."""
    return F.col("failures").bitwiseAND(F.lit(policy.mask())) != 0


def ablations(marked: DataFrame, policy: Policy) -> DataFrame:
    """What each rule of ``policy`` does: one row per rule from the bits of a ledger.

    ``failed`` texts fail the rule, ``only`` it removes: they would stay without
    it. Rows are counted by their combination of bits first, so at most one row
    per combination is unfolded into rules. An empty ledger gives zeros.
    """
    combinations = marked.groupBy(F.col("failures").bitwiseAND(F.lit(policy.mask())).alias("bits")).agg(F.count("*").alias("rows"))
    total = lambda which: F.coalesce(F.sum(F.when(which, F.col("rows"))), F.lit(0))
    bit = {rule: F.lit(1 << list(RULES).index(rule)) for rule in policy.rules}
    counts = combinations.agg(F.array(*(
        F.struct(F.lit(rule).alias("rule"), total(F.col("bits").bitwiseAND(b) != 0).alias("failed"), total(F.col("bits") == b).alias("only"))
        for rule, b in bit.items()
    )).alias("rules"))
    return counts.select(F.inline("rules"))
