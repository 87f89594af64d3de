"""Token alignment, quality rules and fixed phrases against plain versions of what they return."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.rows import SCHEMA, documents
from tripcast.llm.alignment import Aligner, align_tokens, byte_of_character, tokenizer_files
from tripcast.llm.collocations import added_up, collocations, gram_counts, packed
from tripcast.llm.quality import BASE, PLACE_BITS, RULES, STANDARD, Policy, ablations, fails, ledger, repeat_starts

# Made up for the tests: spaces of several kinds, characters of two to four bytes, texts that look like tokens.
ODD_TEXTS = [
    None, "", " ", "  ", "\n", "a", "a▁b", "x ▁ y", "<|endoftext|> a", "a  b\t c\n", "é ü 𐍈𐍈 漢字 かな", " lead", "don't  stop\n\n  go ", "\x00\x1c a\x1c b",
    "　 a　b", "ÿ" * 50, "a" * 3000, "<s> </s> <0x41>", "\r\n \r\n", "  x \xa0 y", "ﬁ ①",
]


@pytest.fixture(scope="module")
def odd_rows():
    rng = random.Random(5)
    parts = [*" \n\t ab'sé漢𐍈0.9\x1c\xa0　", "  ", " ", "the ", " and"]
    return ODD_TEXTS + ["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(400)]


# Token alignment


def aligned_plainly(texts: list) -> list[tuple]:
    """Whole texts through both tokenizers; groups and overlaps found token by token."""
    import sentencepiece
    import tokenizers

    files = tokenizer_files()
    a, b = tokenizers.Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    token, byte = {i: t for t, i in a.get_vocab().items()}, byte_of_character()

    def spans(ids: list, data: list) -> list[tuple[int, int, int]]:
        out, at = [], 0
        for i, d in zip(ids, data):
            out.append((at, at + len(d), i))
            at += len(d)
        return out

    found, counts = [], Counter()
    for text in texts:
        whole = (" " + (text or "")).encode()
        a_ids, b_ids = a.encode(whole.decode(), add_special_tokens=False).ids, b.encode(text or "")
        a_data, b_data = [bytes(byte[c] for c in token[i]) for i in a_ids], [Aligner.piece_bytes(b.id_to_piece(i)) for i in b_ids]
        if not text or b"".join(a_data) != whole or b"".join(b_data) != whole:
            found.append(None)
            continue
        in_a, in_b = spans(a_ids, a_data), spans(b_ids, b_data)
        links = [(i, j) for s, e, i in in_a for t, f, j in in_b if s < f and t < e] if len(whole) < 5000 else None
        ends = sorted({e for _, e, _ in in_a} & {e for _, e, _ in in_b})
        groups = ";".join("|".join(",".join(str(i) for _, e, i in of if start < e <= end) for of in (in_a, in_b)) for start, end in zip([0, *ends], ends))
        found.append((len(a_ids), len(b_ids), len(ends), links, hashlib.sha256(groups.encode()).hexdigest()))
        counts.update(links)
    best = defaultdict(int)
    for (_, j), n in counts.items():
        best[j] = max(best[j], n)
    return [
        (0,) * 6 + ("",) if f is None else (*f[:3], len(f[3]), sum(counts[p] == best[p[1]] for p in f[3]), sum(counts[p] for p in f[3]), f[4])
        for f in found
    ]


def test_tokens_align_as_in_whole_texts(spark, odd_rows):
    texts = odd_rows + odd_rows[:40]
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_a string").repartition(3)
    found = {r["doc_id"]: tuple(r)[1:] for r in align_tokens(table).collect()}
    assert [found[i] for i in range(len(texts))] == aligned_plainly(texts)


def test_alignment_takes_only_ids_from_the_tokenizers():
    """Spans are slow to hand over, and the tokens' bytes tell where each one ends."""
    tool = Aligner(*tokenizer_files())
    a, b = tool.a, tool.b
    tool.a = SimpleNamespace(encode=lambda text, **how: SimpleNamespace(ids=a.encode(text, **how).ids))
    tool.b = SimpleNamespace(encode=lambda text: b.encode(text))
    stretches = [" the", " unlikeliest", " 漢字", " é𐍈"]
    tool.prepare({*stretches})
    for stretch in stretches:
        groups = [group.split("|") for group in tool.groups[tool.known[stretch]].split(";")]
        assert [int(i) for ids, _ in groups for i in ids.split(",")] == a.encode(stretch, add_special_tokens=False).ids
        assert [int(i) for _, ids in groups for i in ids.split(",")] == b.encode(stretch[1:])


def test_alignment_of_null_ids_and_empty_tables(spark):
    table = spark.createDataFrame([(None, "a b"), (None, "a b"), (1, None)], "doc_id long, text string")
    assert sorted(r["n_groups"] for r in align_tokens(table).collect()) == [0, 2, 2]
    assert align_tokens(table.limit(0)).count() == 0


# Quality rules


def measured_plainly(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated)


def test_measurements_equal_a_plain_count(spark, odd_rows):
    rng = random.Random(8)
    texts = odd_rows + [" ".join(rng.choices("a b c d & # \n x\ny".split(" "), k=rng.randint(0, 90))) for _ in range(200)] + ["a b c " * 20_000]
    found = ledger(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, failures string")).orderBy("doc_id").collect()
    assert [(r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) for r in found] == list(map(measured_plainly, texts))


def test_repeats_stay_exact_when_hashes_clash(spark, monkeypatch):
    monkeypatch.setattr("tripcast.llm.quality.PLACE_BITS", 62)  # leaves two bits of each hash
    assert PLACE_BITS == 26
    from pyspark.sql import functions as F

    words = "a b c d a b c e f g h a b i f g h".split()
    row = spark.createDataFrame([(words,)], "words array<string>").select(repeat_starts(F.col("words"))).first()
    assert row[0] == [0, 4, 8, 14]


def test_policies_and_ablations_read_the_bits(spark):
    marked = ledger(documents(spark)).cache()
    held = [(r["failures"], r["n"]) for r in marked.groupBy("failures").agg({"*": "count"}).withColumnRenamed("count(1)", "n").collect()]
    for policy in (BASE, STANDARD, Policy("symbols", ("symbols",))):
        mask = policy.mask()
        assert marked.where(fails(policy)).count() == sum(n for bits, n in held if bits & mask)
        bit = {rule: 1 << list(RULES).index(rule) for rule in policy.rules}
        expected = {rule: (sum(n for bits, n in held if bits & b), sum(n for bits, n in held if bits & mask == b)) for rule, b in bit.items()}
        assert {r["rule"]: (r["failed"], r["only"]) for r in ablations(marked, policy).collect()} == expected
    nothing = ledger(spark.createDataFrame([], SCHEMA))
    assert nothing.count() == 0 and {r["failed"] for r in ablations(nothing, BASE).collect()} == {0}


# Fixed phrases


def phrases_plainly(rows: list, longest: int, top: int) -> list[tuple]:
    counts, words_of = defaultdict(Counter), Counter()
    for text, lang in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            words_of[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= 10}
        parts = lambda q: {q[i:j] for i in range(len(q)) for j in range(i + 2, len(q) + 1)} - {q}
        dropped = {p for q, b in candidates.items() for p in parts(q) if 100 * b >= 50 * candidates[p]}
        scored = []
        for p, a in candidates.items():
            if p not in dropped:
                score, _, left, right = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i + 1, p.decode(), -a, left, right, words_of[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:top])]
    return sorted(out)


@pytest.mark.parametrize(("longest", "top"), [(3, 2000), (4, 15)])
def test_phrases_equal_a_plain_count(spark, longest, top):
    rng = random.Random(1)
    parts = ["a", "b", "c", "D", "é", "x,", "y\n", "\tz", "w  ", "漢"]
    rows = [(" ".join(rng.choices(parts, k=rng.randint(0, 60))), rng.choice(["en", None, "fr"])) for _ in range(300)]
    rows += [(None, "en"), ("", None), ("p q r s t u v w " * 20, "en"), (" ".join("same" for _ in range(500)), "fr")]
    found = collocations(spark.createDataFrame(rows, "text string, lang string"), longest=longest, top=top)
    assert sorted(tuple(r)[:8] for r in found.collect()) == phrases_plainly(rows, longest, top)


def test_unbranched_paths_and_rings(spark):
    rows = [("one two three four five six seven. seven eight", "xx")] * 12 + [("o p o p o p o p o p", "yy")] * 12
    table = spark.createDataFrame(rows, "text string, lang string")
    found = {(r["lang"], r["phrase"]): r["passage_words"] for r in collocations(table).collect()}
    assert found[("xx", "two three four")] == 7 and found[("xx", "seven eight")] == 2 and found[("yy", "o p o")] == 3
    assert collocations(table.limit(0)).count() == 0


def test_phrases_are_added_up_over_buckets_and_stretches(spark):
    """Equal sequences meet whichever task and stretch of text counted them, in rows that several sequences share."""
    texts = ["the red car stops. the red car", "a red car stops, the RED car", None, "", "\tred  car\n"] * 12
    docs = spark.createDataFrame([(t, "en") for t in texts], "text string, lang string").repartition(3)
    blocks = gram_counts(docs, 3, buckets=5, words_at_once=20).collect()
    heads, total = {}, Counter()
    for block in blocks:
        for row in pa.ipc.open_stream(block["grams"]).read_all().to_pylist():
            assert heads.setdefault((row["w0"], row["w1"]), block["bucket"]) == block["bucket"]
            total[row["w0"], row["w1"], row["w2"]] += row["count"]
    assert len(blocks) > 3 * 5 and len(set(heads.values())) > 1
    assert total[b"the", b"red", b"car"] == 36 and total[b"red", b"car", b"stops"] == 24 and total[b"red", b"car", None] == 36
    assert sum(total.values()) == 12 * (7 + 7 + 2)


def test_adding_up_phrases_takes_less_memory_than_their_words():
    """A bucket's sequences repeat few words, which are held once."""
    words = np.array([f"a-rather-long-word-number-{i:04d}".encode() for i in range(300)], object)
    rng = np.random.default_rng(3)
    tables = [pa.table({"lang": ["en"] * 20_000} | {w: pa.array(rng.choice(words, 20_000), pa.large_binary()) for w in ("w0", "w1", "w2")} | {"count": [1] * 20_000}) for _ in range(10)]
    blocks, before = pa.chunked_array([[packed(t) for t in tables]], pa.binary()), pa.default_memory_pool()
    pool = pa.proxy_memory_pool(before)
    pa.set_memory_pool(pool)
    try:
        total = sum(r["count"] for r in added_up(blocks, longest=3, least=2).to_pylist() if b" " not in r["phrase"])
    finally:
        pa.set_memory_pool(before)
    assert total == 200_000
    assert pool.max_memory() < 0.75 * sum(t.nbytes for t in tables)
