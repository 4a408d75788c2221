"""The quality network against plain loops and difference quotients, and its accuracy on held-out texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from servicelens.llm import quality

TEXTS = ["", "short", "The pump leaks oil. " * 9, "é漢 " * 200, "x" * 1100, "a\n" * 64]


def _plain_odds(net, text):
    """Filters at every place, the strongest answer in each chunk, and the layers above, one value at a time."""
    data = text.encode()
    blocks = (len(data) + quality.WIDTH) // quality.BLOCK + 1
    data += bytes(blocks * quality.BLOCK + quality.WIDTH - len(data))
    answers = [[sum(float(net.bytes[data[at + k]] @ net.filters[k][:, f]) for k in range(quality.WIDTH)) + net.floor[f]
                for f in range(len(net.floor))] for at in range(0, blocks * quality.BLOCK, quality.STRIDE)]
    each = quality.BLOCK // quality.STRIDE
    units = []
    for i in range(blocks):
        chunk = np.max(answers[i * each:(i + 2) * each], axis=0)
        units.append(np.maximum(np.maximum(chunk, 0) @ net.hidden + net.hidden_floor, 0))
    return np.concatenate([np.mean(units, axis=0), np.max(units, axis=0)]) @ net.last


def test_scores_follow_their_definition():
    net = quality.QualityNetwork.start(np.random.default_rng(1), filters=4, hidden=3)
    expected = [1 / (1 + np.exp(-_plain_odds(net, t))) for t in TEXTS]
    assert net.scores(TEXTS) == pytest.approx(expected, rel=1e-3)
    assert net.scores([None]) == pytest.approx(expected[:1], rel=1e-3)
    assert len(net.scores([])) == 0


def test_a_long_text_is_scored_in_slices(monkeypatch):
    net = quality.QualityNetwork.start(np.random.default_rng(2))
    whole = net.scores(TEXTS)
    monkeypatch.setattr(quality, "_SLICE", 256)
    assert net.scores(TEXTS) == pytest.approx(whole, rel=1e-4)


def test_gradients():
    net = quality.QualityNetwork.start(np.random.default_rng(3), filters=4, hidden=3)
    for name, value in vars(net).items():
        setattr(net, name, value.astype(np.float64))
    group, good = [t.encode() for t in TEXTS], np.array([0, 1, 1, 0, 1, 0])

    def loss():
        data, counts = quality._blocks(group)
        odds = net.judge(net.answers(data, quality._last_blocks(counts)).max(axis=1), counts)[-1]
        return np.mean(np.log(1 + np.exp(odds)) - good * odds)

    for value, found in zip(vars(net).values(), quality._gradients(net, group, good)):
        at = np.unravel_index(np.abs(found).argmax(), found.shape)
        before = value[at]
        value[at] = before + 1e-5
        more = loss()
        value[at] = before - 1e-5
        assert found[at] == pytest.approx((more - loss()) / 2e-5, rel=1e-2, abs=1e-6)
        value[at] = before


def test_held_out_texts_are_told_apart(spark, odd_docs, no_docs):
    # Made-up texts: sentences are good; shouting, menus and one repeated word aren't.
    rng = random.Random(4)

    def words(n):
        return ["".join(rng.choice(["ka", "lo", "mi", "ter", "san", "ov"]) for _ in range(rng.randrange(1, 4))) for _ in range(n)]

    def text(kind):
        return [lambda: " ".join(words(60)) + ".", lambda: " ".join(words(60)).upper() + "!!", lambda: " | ".join(words(60)),
                lambda: (words(1)[0] + " ") * 80][kind]()

    rows = [(i, text(kind), int(kind == 0)) for i in range(700) for kind in [rng.choice([0, 0, 0, 1, 2, 3])]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    net = quality.fit(docs.where("doc_id < 500"), docs.select("doc_id", "quality"), sample_chars=400)
    found = quality.score(docs.where("doc_id >= 500"), net).collect()
    assert len(found) == 200 and np.mean([(r.score >= 0.5) == r.quality for r in found]) > 0.95
    assert quality.score(odd_docs, net).where("score BETWEEN 0 AND 1").count() == 12
    assert quality.score(no_docs, net).count() == 0
    nothing = quality.fit(no_docs, docs)
    assert {r.score for r in quality.score(odd_docs, nothing).collect()} == {0.5}
