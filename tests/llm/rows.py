"""Small tables made up for the tests, odd rows among them."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, size string, doc string"
SYLLABLES = {"en": "the ing and tion er of", "fr": "le eau ment que é oui", "de": "der sch keit ung ö ein"}


def prose(rng: random.Random, lang: str, words: int) -> str:
    parts = SYLLABLES[lang].split()
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(words))


def documents(spark, number: int = 120, seed: int = 3):
    """Texts of three languages, with copies, ties, nulls, empty and one very long text, and columns of common names."""
    rng = random.Random(seed)
    rows = []
    for i in range(number):
        lang = rng.choice(list(SYLLABLES))
        rows.append((i, prose(rng, lang, rng.randint(1, 150)), lang, rng.choice(["a", "b", "c", "é"]), "x", "y"))
    rows += [(1000 + i, f" {rows[i][1]}\n", rows[i][2], "a", None, None) for i in range(0, 40, 2)]
    rows += [(2000, None, None, None, None, None), (2001, "", "en", None, None, None), (2002, "12 %% 34", "en", "b", None, None)]
    rows += [(2003, prose(rng, "en", 30_000), "en", "c", None, None), rows[5], rows[5]]
    rng.shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def pairs(df) -> list:
    """(doc_id, text) of every row."""
    return [(r["doc_id"], r["text"]) for r in df.collect()]
