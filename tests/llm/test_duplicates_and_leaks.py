"""Near duplicates against all pairs; benchmark leaks with replaced words; texts made up for the test."""

from __future__ import annotations

import itertools
import random

import pytest
import xxhash

from servicelens.llm import decontamination, simhash


def _fingerprint(text):
    words = (text or "").lower().split()
    if not words:
        return 0
    n = min(3, len(words))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + n]), 42) for i in range(len(words) - n + 1)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_follow_their_definition(odd_docs):
    rows = simhash.fingerprints(odd_docs.select("text", "doc_id", odd_docs.text.alias("again"))).collect()
    assert len(rows) == 12
    assert all(r.fingerprint % 2 ** 64 == _fingerprint(r.again) for r in rows)


@pytest.mark.parametrize("crowded", [0, 3, 1000])
def test_links_connect_what_all_pairs_connect(spark, crowded):
    rng = random.Random(5)
    codes = {rng.getrandbits(64) for _ in range(40)}
    for code in list(codes):
        for _ in range(4):
            code ^= 1 << rng.randrange(64) | 1 << rng.randrange(64)
            codes.add(code)
    signed = {c: c - 2 ** 64 if c >> 63 else c for c in codes}
    df = spark.createDataFrame([(c,) for c in signed.values()], "fingerprint long")
    found = {(r.a, r.b) for r in simhash.fingerprint_links(df, crowded=crowded).collect()}

    def groups(links):
        parent = {c: c for c in signed.values()}

        def find(x):
            while parent[x] != x:
                x = parent[x]
            return x
        for a, b in links:
            parent[find(a)] = find(b)
        return {frozenset(c for c in parent if find(c) == r) for r in {find(c) for c in parent}}

    exact = {(signed[a], signed[b]) for a, b in itertools.combinations(codes, 2) if (a ^ b).bit_count() <= 2}
    assert groups(found) == groups(exact)
    assert all(((a ^ b) % 2 ** 64).bit_count() <= 2 for a, b in found)


def test_one_document_of_each_group_stays(odd_docs, no_docs):
    kept = simhash.keep_one_per_group(odd_docs)
    assert kept.columns == odd_docs.columns
    ids = [r.doc_id for r in kept.collect()]
    # Empty texts form one group; repeated rows and equal texts keep one row.
    assert sorted(ids, key=str) == sorted([1, 4, None, 7, 8, 9, 10], key=str)
    assert simhash.keep_one_per_group(no_docs).count() == 0


def test_leaks_are_found_with_a_fifth_of_the_words_replaced(spark):
    rng = random.Random(3)
    items = [(i, " ".join(f"w{rng.randrange(5000)}" for _ in range(n))) for i, n in enumerate((10, 15, 24, 40, 5, 3))]
    docs = []
    for i, text in items:
        for copy in range(12):
            words = text.split()
            for at in rng.sample(range(len(words)), len(words) // 5 if len(words) >= 10 else 0):
                words[at] = "other"
            around = [f"v{rng.randrange(5000)}" for _ in range(30)]
            docs.append((100 * i + copy, " ".join([*around, *words, *around])))
    docs.append((9999, " ".join(items[3][1].split()[:20])))  # half of an item
    leaks = decontamination.contaminated(spark.createDataFrame(docs, "doc_id long, text string"),
                                         spark.createDataFrame(items, "item_id long, text string"))
    found = {(r.doc_id, int(r.item_id)): r for r in leaks.collect()}
    assert set(found) == {(100 * i + c, i) for i, text in items for c in range(12)}
    assert all(r.start == 30 for r in found.values())


def test_leaks_in_odd_rows(spark, odd_docs, no_docs):
    items = spark.createDataFrame([(1, "SOME plain words\nin a row"), (2, None), (3, ""), (1, "SOME plain words\nin a row")],
                                  "item_id long, text string")
    assert {r.doc_id for r in decontamination.contaminated(odd_docs, items).collect()} == {10, 11}
    clean = decontamination.without_contaminated(odd_docs, items)
    assert clean.columns == odd_docs.columns and clean.count() == 10
    assert decontamination.contaminated(no_docs, items).count() == 0
    assert decontamination.without_contaminated(odd_docs, items.where("false")).count() == 12


def test_leaks_of_items_of_any_length_match_all_alignments(spark):
    # So few different words that many items are nearly found.
    rng = random.Random(9)

    def words(n, kinds):
        return [f"w{rng.randrange(kinds)}" for _ in range(n)]

    items = [(n * 10 + k, " ".join(words(n, 9 if n > 2 else 40))) for n in range(1, 14) for k in range(4)]
    docs = []
    for i, (_, item) in enumerate(items * 3):
        own = item.split()
        if len(own) >= 5:
            own[rng.randrange(len(own))] = "other"
        docs.append((i, " ".join([*words(rng.randrange(12), 9), *own, *words(rng.randrange(12), 9)])))

    def holds(text, item):
        text, item = text.split(), item.split()
        return any(sum(0 <= at + j < len(text) and text[at + j] == w for j, w in enumerate(item)) >= 0.8 * len(item)
                   for at in range(-len(item), len(text)))

    found = {(r.doc_id, int(r.item_id)) for r in decontamination.contaminated(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert found == {(d, i) for d, text in docs for i, item in items if holds(text, item)}
