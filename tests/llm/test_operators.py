"""Each operator against a plain version of what it returns, over small tables with odd rows."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.rows import SCHEMA, documents, pairs, prose
from tripcast.llm.digest_index import DigestIndex, find_copies, without_copies
from tripcast.llm.language import fit_languages, identify_languages
from tripcast.llm.licences import scan_licences
from tripcast.llm.mixing import mix_sources, mixed_documents
from tripcast.llm.packing import Tokens, pack, plan_sequences, tokenizer_file
from tripcast.llm.repeats import COVER, PERIOD, distinct_spans, equal_strings, least_within, remove_repeats
from tripcast.llm.simhash import near_copies, simhash, without_near_copies
from tripcast.llm.toxicity import fit_toxicity, score_toxicity
from tripcast.llm.vector_search import top_matches
from tripcast.llm.warc import archive_round_trip, fresh_dir, members, parse, read_archives, record, write_archives

SPACE = "\t\n\x0b\x0c\r "


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def rows(df) -> list:
    return sorted(map(tuple, df.collect()), key=repr)


# Mixing


def level_by_rounds(sizes: dict, budget: float, most: float) -> dict:
    """Share by weight, cut what is above its limit, and share the rest again."""
    order = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    full: set = set()
    while True:
        rest = budget * sum(sizes.values()) - sum(most * sizes[s] for s in full)
        free = sum(weight[s] for s in order if s not in full)
        target = {s: most * sizes[s] if s in full else rest * weight[s] / free for s in order}
        above = {s for s in order if target[s] > most * sizes[s] + 1e-9}
        if not above:
            return target
        full |= above


def test_mix_meets_targets(docs):
    found = mix_sources(docs, keep=["doc_id", "source"]).select("doc.*", "size", "source_size", "target", "copies").collect()
    assert len(found) == docs.count()
    size = {r["doc_id"]: len(re.findall(r"[^\x20\x09-\x0D]+", r["text"] or "")) for r in docs.collect()}
    assert all(r["size"] == size[r["doc_id"]] and 0 <= r["copies"] <= 2 for r in found)
    sizes, taken, longest = Counter(), Counter(), Counter()
    for r in found:
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["size"] * r["copies"]
        longest[r["source"]] = max(longest[r["source"]], r["size"])
    target = level_by_rounds(dict(sizes), 1.5, 2.0)
    for r in found:
        assert r["source_size"] == sizes[r["source"]]
        assert r["target"] == pytest.approx(target[r["source"]])
    assert all(abs(taken[s] - target[s]) <= longest[s] for s in sizes)


def test_mix_is_stable_and_keeps_columns(docs, nothing):
    again = lambda: rows(mix_sources(docs).select("doc.*", "copies"))
    assert again() == again()
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    copies = {r["doc_id"]: r["c"] for r in mix_sources(docs).groupBy("doc.doc_id").agg(F.sum("copies").alias("c")).collect()}
    assert Counter(r["doc_id"] for r in mixed.collect()) == {k: v for k, v in copies.items() if v}
    assert mix_sources(nothing).count() == 0


# Licences


def test_licence_names_at_every_place(spark, docs, nothing):
    rng_rows = pairs(docs) + [
        (1, "MIT License, mit  license! mit licenses"), (2, "GNU General Public\nLicense v3; the Apache-License"),
        (3, "mit"), (4, "general public"), (5, "x " * 50_000 + "apache license"), (6, "émit license mit license"),
    ]
    expected = []
    for doc, text in rng_rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
        places = [(i, label) for phrase, label in (("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl")) for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
        at = [i for i, _ in places]
        expected.append((doc, len(words), len(at), min(at, default=None), max(at, default=None), ",".join(sorted({x for _, x in places}))))
    found = scan_licences(spark.createDataFrame(rng_rows, "doc_id long, text string"))
    assert rows(found.select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels")) == sorted(expected, key=repr)
    assert scan_licences(nothing).count() == 0


def test_licence_notices_add_labels(spark):
    notice = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and documentation"
    found = scan_licences(spark.createDataFrame([(1, notice), (2, "Licensed under CC BY-NC 4.0."), (3, "permission to go")], "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r["base_labels"], r["labels"]) for r in found] == [("", "mit"), ("", "cc-by-nc"), ("", "")]
    assert 0.5 < found[0]["score"] < 1 and found[2]["score"] == 0


# Vector search


@pytest.mark.parametrize("block_rows", [7, 256])
def test_top_matches_equal_a_full_scan(spark, block_rows):
    rng = np.random.default_rng(2)
    vectors = {i: rng.normal(size=6).tolist() for i in range(400)}
    vectors |= {i: vectors[200] for i in range(210, 260)}  # many ties
    sound = dict(vectors)
    odd = {500: None, 600: [1.0, None, 0, 0, 0, 0], 700: [float("nan")] * 6, 701: [float("inf")] * 6, 800: [1.0, 2.0], 900: []}
    sound |= {800: odd[800], 900: odd[900]}
    table = spark.createDataFrame([(k, [x if x is None else float(x) for x in v] if v is not None else None, "x") for k, v in (vectors | odd).items()], "vec_id long, embedding array<double>, score string")
    whole = {k: np.floor(np.array([*v, *[0.0] * (6 - len(v))]) * 1024).astype(int) for k, v in sound.items()}
    expected = []
    for q in (k for k in sound if k % 100 == 0):
        best = sorted((-int(whole[q] @ v), k) for k, v in whole.items() if k != q)[:10]
        expected += [(q, i + 1, k, -s) for i, (s, k) in enumerate(best)]
    assert rows(top_matches(table, range_rows=90, query_rows=3, block_rows=block_rows)) == sorted(expected, key=repr)
    assert top_matches(table.limit(0)).count() == 0
    assert top_matches(table.where("vec_id in (0, 3)")).count() == 1


# Packing


def test_pieces_hold_the_tokens_and_fill_sequences(spark, docs, nothing):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer_file())
    end = "<|endoftext|>"
    marked = ["a <|endoftext|> b", end, f"{end}{end} x", f"two  spaces {end}\n\n{end}  c ", f"<|{end}|> <|endoftext |>", "é" + end + "'s"]
    docs = docs.union(spark.createDataFrame([(4000 + i, t, None, None, None, None) for i, t in enumerate(marked)], SCHEMA))
    expected = []
    for doc, text in pairs(docs):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        first = (len(ids) - 1) % 256 + 1
        cuts = [0, *range(first, len(ids) + 1, 256)]
        expected += [(doc, i, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes())) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    found = pack(docs, capacity=256).collect()
    assert sorted(tuple(r)[:5] for r in found) == sorted(expected)
    held = defaultdict(list)
    for r in found:
        held[r["sequence_id"]].append((r["offset"], r["length"]))
    for parts in held.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 256
    assert len(held) <= 1.02 * sum(r["length"] for r in found) / 256 + 1
    assert pack(nothing).count() == 0


def test_plan_places_every_piece_once():
    counts = {700: 3, 400: 5, 350: 4, 341: 2, 100: 17, 3: 900, 1024: 2}
    placed = Counter()
    for length, first, number, *_ in plan_sequences(counts, 1024):
        assert first == placed[length]
        placed[length] += number
    assert placed == counts


# Language and toxicity


def test_languages_of_held_out_texts(docs, nothing):
    model = fit_languages(docs.where("doc_id % 4 <> 2"), per_language=30)
    found = identify_languages(docs, model).where("doc_id % 4 = 2").collect()
    long = [r for r in found if r["text"] and len(r["text"]) > 60]
    assert sum(r["lang"] == r["lang_pred"] for r in long) >= 0.95 * len(long)
    unlettered = identify_languages(docs, model).where("doc_id IN (2000, 2001, 2002)").collect()
    assert [(r["lang_pred"], r["score"], r["rejected"]) for r in unlettered] == [("und", 0.0, True)] * 3
    assert identify_languages(docs, model).where("rejected").count() == 3
    assert identify_languages(nothing, fit_languages(nothing)).count() == 0
    assert {r["lang_pred"] for r in identify_languages(docs, fit_languages(nothing)).collect()} == {"und"}


def test_texts_in_unlearned_languages_are_rejected(spark, docs):
    import random

    rng, table = random.Random(5), []
    alphabets = ["αβγδεζηθικλμνξοπρστυφχψως", "абвгдежзийклмнопрстуфхцчшщыьэюя", "".join(map(chr, range(0x4E00, 0x5200)))]
    for i in range(240):  # words made up for the test
        table.append((i, " ".join("".join(rng.choices(alphabets[i % 3], k=rng.randint(2, 8))) for _ in range(rng.randint(5, 400)))))
    short = [(1000 + i, prose(rng, lang, 1 + i % 6)) for i in range(60) for lang in ("en", "fr", "de")]
    found = identify_languages(spark.createDataFrame(table + short, "doc_id long, text string"), fit_languages(docs)).collect()
    assert sum(r["rejected"] for r in found if r["doc_id"] < 1000) >= 0.98 * len(table)
    assert not any(r["rejected"] for r in found if r["doc_id"] >= 1000)


def test_toxicity_of_held_out_texts(spark, nothing):
    import random

    rng, table = random.Random(4), []
    for i in range(400):
        words = prose(rng, rng.choice(["en", "de"]), rng.randint(20, 200)).split()
        toxic = i % 3 == 0
        for j in range(0, len(words), 15) if toxic else ():
            words[j] = rng.choice(["idiot", "idiotic", "moron"])  # insults made up for the test
        table.append((i, " ".join(words), "en", int(toxic)))
    labelled = spark.createDataFrame(table, "doc_id long, text string, lang string, toxic int")
    model = fit_toxicity(labelled.where("doc_id % 5 <> 0"), labelled.where("doc_id % 5 <> 0"))
    held_out = score_toxicity(labelled.where("doc_id % 5 = 0"), model).collect()
    assert sum(r["toxic"] == r["predicted"] for r in held_out) >= 0.95 * len(held_out)
    odd = score_toxicity(spark.createDataFrame([(1, None), (2, ""), (3, "idiot " * 100_000)], "doc_id long, text string"), model).orderBy("doc_id").collect()
    assert odd[0]["score"] == odd[1]["score"] and [r["predicted"] for r in odd] == [0, 0, 1]
    assert score_toxicity(nothing, model).count() == 0
    unlabelled = fit_toxicity(labelled, labelled.where("toxic = 0"))
    assert score_toxicity(labelled, unlabelled).where("predicted = 1").count() == 0


def test_words_that_begin_alike_keep_weights_of_their_own(spark):
    import random

    rng, table = random.Random(7), []
    for i in range(400):
        words, toxic = prose(rng, "en", rng.randint(20, 200)).split(), i % 2
        for j in range(0, len(words), 15):
            words[j] = rng.choice(["worthless", "disgusting"] if toxic else ["worth", "disguise"])  # made up for the test
        table.append((i, " ".join(words), "en", toxic))
    labelled = spark.createDataFrame(table, "doc_id long, text string, lang string, toxic int")
    model = fit_toxicity(labelled.where("doc_id % 5 <> 0"), labelled.where("doc_id % 5 <> 0"))
    held_out = score_toxicity(labelled.where("doc_id % 5 = 0"), model).collect()
    assert sum(r["toxic"] == r["predicted"] for r in held_out) >= 0.95 * len(held_out)


def test_every_labelled_text_trains_the_toxicity_model(spark):
    import random

    rng, table = random.Random(9), []
    insults = ["".join(rng.choices("bdfgklmnprst", k=7)) for _ in range(60)]  # made up for the test
    for i in range(1200):
        words = prose(rng, "en", rng.randint(20, 60)).split()
        for j in range(0, len(words), 10) if i % 2 else ():
            words[j] = insults[i // 2 % len(insults)]
        table.append((i, " ".join(words), "en", i % 2))
    labelled = spark.createDataFrame(table, "doc_id long, text string, lang string, toxic int").repartition(2, "doc_id")
    training = labelled.where("doc_id < 960")
    held_out = score_toxicity(labelled.where("doc_id >= 960"), fit_toxicity(training, training, per_label=15)).collect()
    assert sum(r["toxic"] == r["predicted"] for r in held_out) >= 0.95 * len(held_out)


def test_every_text_of_a_language_counts(docs):
    import numpy as np

    from tripcast.llm.language import gram_counts

    texts = [r["text"] for r in docs.where("lang IS NOT NULL AND text IS NOT NULL").collect()]
    expected = np.log((1 + len(texts)) / (1 + (gram_counts(texts) > 0).sum(axis=0))) + 0.1
    assert np.allclose(fit_languages(docs, per_language=3).idf, expected, atol=1e-5)


# Web archives


def test_archives_give_back_every_page(spark):
    pages = [(i, f"http://a.example/{i}", f"<p>page é {i % 7}</p>" * (i % 7)) for i in range(60)] + [(70, None, None), (71, "bad\r\naddress", ""), (80, "http://b.example", "x" * 3_000_000), (None, "http://c.example", "only")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    first = {}
    for i, _, html in pages:
        if i is not None:
            first[html or ""] = min(i, first.get(html or "", i))
    expected = []
    for i, url, html in pages:
        data = (html or "").encode()
        other = first.get(html or "", i)
        revisit = other != i
        sha1 = __import__("base64").b32encode(hashlib.sha1(data).digest()).decode()
        expected.append((i, url and " ".join(url.split()), "revisit" if revisit else "response", other if revisit else None, len(data), sha1, b"" if revisit else data))
    folder = fresh_dir(spark, "warc-test")
    found = [tuple(bytes(x) if isinstance(x, bytearray) else x for x in r) for r in read_archives(write_archives(table, folder, most_bytes=2000), folder).collect()]
    assert sorted(found, key=repr) == sorted(expected, key=repr)
    assert archive_round_trip(table.limit(0)).count() == 0


def test_damaged_records_are_refused():
    import io

    whole = record(1, "http://a.example", b"payload", None, "2031-01-01T00:00:00Z")
    content = next(members(io.BytesIO(whole)))
    assert parse(content)["payload"] == b"payload"
    with pytest.raises(ValueError, match="digest"):
        parse(content.replace(b"payload\r\n", b"pay-oad\r\n"))  # deliberately corrupted
    with pytest.raises(ValueError, match="ends within"):
        list(members(io.BytesIO(whole[:-9])))


# Exact copies


def test_copies_and_the_one_that_stays(spark, docs, nothing):
    groups = defaultdict(list)
    for doc, text in pairs(docs):
        groups[(text or "").translate(dict.fromkeys(map(ord, SPACE)))].append((-len(text or ""), doc))
    index = DigestIndex(spark)
    found = find_copies(docs, index).collect()
    expected = [(doc, min(g)[1], len(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for _, doc in g]
    assert sorted((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in found) == sorted(expected)
    assert sorted(r["doc_id"] for r in found if r["kept"]) == sorted(min(g)[1] for g in groups.values())
    again = find_copies(docs.union(spark.createDataFrame([(5000, "new text", None, None, None, None)], SCHEMA)), index)
    assert [r["doc_id"] for r in again.where("kept").collect()] == [5000]
    assert find_copies(nothing, index).count() == 0


def test_index_is_found_again_in_its_folder(spark, docs):
    folder = fresh_dir(spark, "index-test")
    kept = without_copies(docs, DigestIndex(spark, folder, buckets=8))
    assert kept.columns == docs.columns and kept.count() == len({"".join((t or "").split()) for _, t in pairs(docs)})
    reopened = DigestIndex(spark, folder, buckets=8)
    assert without_copies(docs, reopened).count() == 0
    plan = docs.select(F.sha2("text", 256).cast("binary").alias("digest")).join(reopened.table().hint("merge"), "digest", "left_anti")
    assert plan._jdf.queryExecution().executedPlan().toString().count("ENSURE_REQUIREMENTS") == 1


def test_texts_are_shuffled_once_to_drop_copies(spark, docs):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        plan = without_copies(docs, DigestIndex(spark))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(threshold, before)
    # One deals out the texts; the others the ids to keep and, before them, digests.
    assert plan.count("Exchange hashpartitioning(key#") == 2
    assert not re.search(r"Exchange hashpartitioning\((id#|coalesce\(id#)", plan)


def test_frequent_stretches_stay_in_a_full_token_memory():
    memory = Tokens(tokenizer_file())
    memory.MOST = 2
    ids = memory.ids("one two three four five two")
    assert list(memory) == ["two", "three"]
    assert ids == memory.plain("one two three four five two")


def test_a_named_batch_runs_again_and_buckets_are_noted(spark, docs):
    folder = fresh_dir(spark, "index-test")
    whole = rows(find_copies(docs, DigestIndex(spark, folder, buckets=8), "monday"))
    again = DigestIndex(spark, folder)
    assert again.buckets == 8 and rows(find_copies(docs, again, "monday")) == whole
    assert again.table().count() == again.table().select("digest").distinct().count()
    assert find_copies(docs, again, "tuesday").where("kept").count() == 0
    with pytest.raises(ValueError, match="8 buckets"):
        DigestIndex(spark, folder, buckets=16)


# Repeated passages


def test_alternating_texts_are_told_apart(spark):
    """Made up so that sums of single bytes' numbers agree though the texts differ."""
    swap = lambda n, a, b: "".join(b if i.bit_count() % 2 else a for i in range(n))
    x = swap(128, "]", "B") + "-" * 6 + swap(256, "4", "(") + "." * 10
    y = swap(128, "B", "]") + "-" * 6 + swap(256, "(", "4") + "." * 10
    table = spark.createDataFrame(list(enumerate([x, y, x[:218], y[:218]])), "doc_id long, text string")
    assert [r["n_removed"] for r in remove_repeats(table).collect()] == [0] * 4
    assert sum(r["n_removed"] for r in remove_repeats(table.union(table.where("doc_id = 0"))).collect()) == 800


def test_strings_with_equal_fingerprints_are_compared_by_their_bytes():
    import random

    data = "".join(random.Random(4).choices("ab", k=3_000)).encode()
    places = np.arange(len(data) - 11)
    seen = Counter(data[p : p + 12] for p in places)
    expected = [seen[data[p : p + 12]] > 1 for p in places]
    right = np.array([hash(data[p : p + 12]) for p in places])
    for prints in (right, right % 7, right * 0):  # the fewer there are, the more different strings share one
        assert equal_strings(data, places, prints, 12).tolist() == expected


def test_equal_strings_meet_in_one_bucket():
    import random

    rng = random.Random(5)
    shared = prose(rng, "en", 300).encode()
    buckets = []
    for before in (0, 7, 500):
        data = prose(rng, "de", 300).encode()[:before] + shared + b"ab" * 300
        spans, bucket, begins, which, _ = distinct_spans(data, np.arange(len(data) - 399), 400, 64)
        where = {int(b) + k: int(bucket[w]) for b, w in zip(begins, which) for k in range(len(spans[w]) - 399)}
        assert sorted(where) == list(range(len(data) - 399))
        buckets.append([where[before + k] for k in range(len(shared) - 399)])
    assert buckets[0] == buckets[1] == buckets[2]
    values = np.array([5, 3, 9, 1, 4, 4, 8])
    assert [least_within(values, w).tolist() for w in (1, 3, 7, 8)] == [values.tolist(), [3, 1, 1, 1, 4], [1], []]


def brute_repeats(table: list, length: int) -> list:
    coded = [(doc, (text or "").encode()) for doc, text in table]
    seen = Counter(t[k : k + length] for _, t in coded for k in range(len(t) - length + 1))
    out = []
    for doc, t in coded:
        gone = bytearray(len(t))
        for k in range(len(t) - length + 1):
            if seen[t[k : k + length]] > 1:
                gone[k : k + length] = b"\1" * length
        kept = bytes(b for b, g in zip(t, gone) if not g)
        out.append((doc, len(t), sum(gone), sum(map(bool, bytes(gone).split(b"\0"))), hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=repr)


def test_every_distance_is_covered():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


def test_repeats_equal_a_count_of_every_string(spark, nothing):
    import random

    rng = random.Random(8)
    shared = [prose(rng, "fr", 130) for _ in range(3)]
    table = [(i, prose(rng, "en", rng.randrange(1, 90)) + rng.choice(shared)[rng.randrange(90) :] + prose(rng, "de", 40)) for i in range(40)]
    table += [(50, None), (51, ""), (52, "a" * 399), (53, "b" * 400), (54, "c" * 401), (55, shared[0] * 3), (56, shared[1]), (56, shared[1]), (None, shared[2][:400])]
    found = remove_repeats(spark.createDataFrame(table, "doc_id long, text string").repartition(3))
    assert rows(found) == brute_repeats(table, 400)
    assert remove_repeats(nothing).count() == 0


# Near copies


def test_fingerprints_and_groups(spark, docs, nothing):
    import random

    rng, table = random.Random(6), pairs(docs)
    for i, (_, text) in enumerate(sorted((x for x in table if x[1]), key=repr)[:60]):
        words = text.split()
        words[rng.randrange(len(words))] = "changed"
        table.append((3000 + i, " ".join(words)))
    prints = []
    for _, text in table:
        words = re.findall(r"[^\x20\x09-\x0D]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))] if words else [0]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    name = list(range(len(table)))
    for i, a in enumerate(prints):  # every pair, one by one
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= 4 and name[i] != name[j]:
                old, new = name[i], name[j]
                name = [new if n == old else n for n in name]
    least = {n: min(d for (d, _), m in zip(table, name) if m == n) for n in set(name)}
    expected = [(d, f"{p:016x}", least[n]) for (d, _), p, n in zip(table, prints, name)]
    assert rows(near_copies(spark.createDataFrame(table, "doc_id long, text string"))) == sorted(expected, key=repr)
    assert near_copies(nothing).count() == 0
    kept = without_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({r["component_id"] for r in near_copies(docs).collect()})


def test_different_texts_stay_without_ids_of_their_own(spark):
    import random

    rng = random.Random(9)
    texts = [prose(rng, "en", 80) for _ in range(12)]
    table = [(None if i < 6 else 7, t) for i, t in enumerate(texts)] + [(None, texts[8]), (3, texts[0]), (7, texts[9]), (None, texts[1])]
    kept = without_near_copies(spark.createDataFrame(table, "doc_id long, text string").repartition(3))
    assert rows(kept) == sorted([(3, texts[0]), *((None, t) for t in texts[1:6]), *((7, t) for t in texts[6:])], key=repr)


def test_anchors_bring_every_close_pair_together():
    from tripcast.llm.simhash import anchors, components, link_segment

    rng = np.random.default_rng(1)
    base = rng.integers(-(1 << 63), (1 << 63) - 1, 500)
    near = [base]
    for changes in range(1, 7):
        other = base.copy()
        for _ in range(changes):
            other ^= np.left_shift(np.int64(1), rng.integers(0, 64, len(other)))
        near.append(other)
    prints = np.unique(np.concatenate(near))
    number = {int(p): i for i, p in enumerate(prints)}
    links = link_segment(anchors(prints), 4)
    found = components(len(prints), *(np.array([number[int(p)] for p in links[c]]) for c in "ab"))
    a, b = np.nonzero(np.bitwise_count((prints[:, None] ^ prints[None]).view(np.uint64)) <= 4)
    assert (found == components(len(prints), a, b)).all()


def test_long_chains_become_one_group(spark):
    from tripcast.llm.simhash import connected

    chain = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 99), (100, 101)], "a long, b long")
    assert {tuple(r) for r in connected(chain).collect()} == {(i, 0) for i in range(1, 61)} | {(100, 99), (101, 99)}
    assert simhash(None) == simhash(" \n") == 0
