"""Failure-category discovery: the properties any grouping must have, on real and odd descriptions."""

from __future__ import annotations

import re
import unicodedata

from servicelens.operators.discover import discover_failures
from servicelens.plans import diagnosis


def _norm(text: str) -> str:
    t = unicodedata.normalize("NFD", text.strip().lower())
    return "".join(c for c in t if not unicodedata.combining(c))


def test_discovered_categories(spark, sf001):
    from servicelens.operators.clean import clean_requests
    from servicelens.sources.tables import read_tables

    rows = {r.request_id: r.category for r in diagnosis.discover_failures(spark, sf001).collect()}
    clean = clean_requests(read_tables(spark, sf001), ()).select("request_id", "description").collect()
    kept = {r.request_id: r.description for r in clean if r.description is not None and r.description.strip()}
    assert set(rows) == set(kept)
    assert 1 <= len(set(rows.values())) <= 5
    by_text: dict[str, set[str]] = {}
    for rid, text in kept.items():
        by_text.setdefault(_norm(text), set()).add(rows[rid])
    assert all(len(c) == 1 for c in by_text.values())
    words_by_cat: dict[str, set[str]] = {}
    for rid, cat in rows.items():
        words_by_cat.setdefault(cat, set()).update(re.split(r"[^\w]+", kept[rid].lower()))
    for cat, words in words_by_cat.items():
        assert 1 <= len(cat.split()) <= 3
        assert all(w in words for w in cat.split()), cat


def test_case_and_accents_do_not_change_the_group(spark):
    # Descriptions made up for the test, with case, accent and padding variants of the same text.
    texts = ["Fuga hidráulica en manguera", "FUGA HIDRAULICA EN MANGUERA", "  fuga hidraulica en manguera\t",
             "motor no arranca", "Motor no arranca 🔧", "llanta ponchada", "LLANTA PONCHADA", "",
             None, "batería descargada", "bateria descargada", "techo con gotera", "gotera en el techo"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "request_id bigint, description string")
    got = {r.request_id: r.category for r in discover_failures(df, k=3).collect()}
    assert set(got) == {i for i, t in enumerate(texts) if t is not None and t.strip()}
    assert got[0] == got[1] == got[2]
    assert got[5] == got[6]
    assert got[9] == got[10]
    assert len(set(got.values())) <= 3
