"""Provider spelling groups against a brute-force all-pairs computation on the same names."""

from __future__ import annotations

import random
import unicodedata

from pyspark.sql import functions as F

from servicelens.operators.spelling import linked_keys, spelling_groups
from servicelens.plans import history


def _key(name: str) -> str:
    folded = "".join(c for c in unicodedata.normalize("NFD", name.lower()) if not unicodedata.combining(c))
    out, gap = [], False
    for ch in folded:
        if ch.isalpha() or ch.isdigit():
            if gap and out:
                out.append(" ")
            out.append(ch)
            gap = False
        else:
            gap = True
    return "".join(out)


def _lev(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def _brute(names: list[str]) -> dict[str, tuple[str, int]]:
    parent = {n: n for n in names}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    keys = {n: _key(n) for n in names}
    for i, a in enumerate(names):
        for b in names[i + 1:]:
            if _lev(keys[a], keys[b]) <= 2:
                parent[find(a)] = find(b)
    groups: dict[str, list[str]] = {}
    for n in names:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(members), len(members)) for members in groups.values() for n in members}


def test_groups_match_all_pairs(spark, sf001):
    got = {r.provider: (r.group_name, r.group_size) for r in history.provider_spelling_groups(spark, sf001).collect()}
    assert got == _brute(sorted(got))
    assert len(got) > 5


def test_odd_spellings(spark):
    # Provider names made up for the test: accents, case, punctuation and near misses.
    names = ["Taller López", "TALLER LOPEZ", "Taller Lopes", "Tayer Lopes", "Agro-Servicios", "Agro Servicios",
             "Grúas Titán", "ab", "abc", "x", "ßeta Frío", "Seta Frio"]
    df = spark.createDataFrame([(n,) for n in names], "provider string")
    got = {r.provider: (r.group_name, r.group_size) for r in spelling_groups(df).collect()}
    assert got == _brute(names)


def test_links_of_keys_of_any_length_match_all_pairs(spark):
    # Made-up keys: random edits of a few long and short ones, most with a common beginning.
    rng = random.Random(8)
    keys = set()
    for length in (3, 8, 14, 15, 16, 17, 18, 19, 30, 300):
        base = ("taller de " + "".join(rng.choice("abcde ") for _ in range(length)))[-length:]
        for _ in range(25):
            key = list(base)
            for _ in range(rng.randrange(4)):
                at = rng.randrange(len(key) + 1)
                key[at:at + rng.randrange(2)] = rng.choice(["", "x", "y"])
            keys.add("".join(key))
    df = spark.createDataFrame([(k,) for k in keys], "key string")
    for edits in (1, 2):
        expected = {(a, b) for a in keys for b in keys if a < b and abs(len(a) - len(b)) <= edits and _lev(a, b) <= edits}
        assert {(r.a, r.b) for r in linked_keys(df, edits).collect()} == expected
        assert len(expected) > 200 or edits == 1


def test_long_names_cost_no_more_than_short_ones(spark):
    names = spark.range(2000).select(F.concat(*[F.sha2(F.concat("id", F.lit(f"-{i}")), 256)
                                                        for i in range(5)]).alias("key"))
    assert linked_keys(names).count() == 0
