"""Source mixing, token files, token totals and vector search against plain computations."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from servicelens.llm import encoding, mixing, token_files, token_totals, vector_search


@pytest.fixture(scope="module")
def definition():
    return encoding.tokenizer_definition(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def _ids(definition, text, plain=False):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = plain
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_targets_share_the_excess(spark):
    rows = [("a", 10), ("b", 100), (None, 500), ("c", 0)]
    found = {r.source: r.target for r in mixing.source_targets(
        spark.createDataFrame(rows, "source string, source_size long")).collect()}
    # Weights a 5, b 2, c 1, null 5: a stops at 30 and c at 0, so b and null share 580 by 2 and 5.
    assert found["a"] == 30 and found["c"] == 0
    assert found["b"] == pytest.approx(580 * 2 / 7) and found[None] == pytest.approx(580 * 5 / 7)


def test_mix_takes_what_the_counts_say(spark, odd_docs, no_docs):
    docs = spark.createDataFrame([(i, "w " * (i % 50 + 1), "abc"[i % 3] if i % 7 else None) for i in range(3000)],
                                 "doc_id long, text string, source string")
    counts = mixing.mixed_counts(docs).collect()
    for source in {r.source for r in counts}:
        own = [r for r in counts if r.source == source]
        assert abs(sum(r.copies * r.size for r in own) - own[0].target) <= 50
        assert own[0].source_size == sum(r.size for r in own) and max(r.copies for r in own) <= 3
    assert sorted(mixing.mixed_counts(docs.repartition(7)).collect(), key=lambda r: r.id) == sorted(counts, key=lambda r: r.id)
    taken = {r.doc_id: r["count"] for r in mixing.mix(docs).groupBy("doc_id").count().collect()}
    assert taken == {r.id: r.copies for r in counts if r.copies}
    assert mixing.mixed_counts(odd_docs).count() == 12
    assert mixing.mix(odd_docs).columns == odd_docs.columns
    assert mixing.mix(no_docs).count() == 0


def test_encoder_gives_the_tokenizers_ids(definition):
    texts = ["", None, " a", "a  b", "a \n b", "x\n y", "don't it's 12 34 a1b2", "a ", "  ", "a <|endoftext|> b", "日本 語 x",
             "a​ b 　c", "é è  ê", "a\x85 b", "a b\tc d", "x.\nTh y, z;\n\nq r", "a |b| c?! ü÷é × b", "A\nb\nc d", "<|endoftext|>", "x\0y \1 z\0", "q.\n\nw 3.14,5$$$ a_b ²³ ½ x's", "f\n    g h\n\ti j"]
    for plain in (False, True):
        encoder = encoding.TextEncoder(definition, plain, remembered=5)
        for _ in range(2):
            assert [x.tolist() for x in encoder.encode(pa.array(texts))] == [_ids(definition, t, plain) for t in texts]
            assert [x.tolist() for x in encoder.encode(pa.array(texts), " ")] == [
                _ids(definition, t and " " + t, plain) for t in texts]


def test_token_files_round_trip(spark, odd_docs, no_docs, definition, scratch_dir):
    path = f"{scratch_dir}/tokens"
    token_files.write_token_files(odd_docs, path, definition, file_bytes=64)
    expected = sorted((str(r.doc_id), [*_ids(definition, r.text), 0]) for r in odd_docs.collect())
    assert sorted((str(r.doc_id), r.tokens) for r in token_files.read_token_files(spark, path).collect()) == expected
    rows = token_files.token_file_summary(spark, path).orderBy("start").collect()
    assert [r.doc_id for r in rows] == [None, None, 1, 2, 3, 4, 4, 7, 8, 9, 10, 11]
    assert [r.start for r in rows] == np.cumsum([0, *[r.n_tokens for r in rows[:-1]]]).tolist()
    assert [r.doc_id for r in token_files.read_token_files(spark, path, [10]).collect()] == [10]
    token_files.write_token_files(no_docs, f"{scratch_dir}/none", definition)
    content = next(r.content for r in spark.read.format("binaryFile").load(path).collect())
    damaged = bytearray(content)
    damaged[int(token_files.TokenFile(content).offsets[1]) - 1] ^= 1
    with pytest.raises(Exception):
        token_files.TokenFile(bytes(damaged)).tokens(0)


def test_totals_follow_changes(spark, definition, scratch_dir):
    schema = "doc_id long, text string, source string, lang string, deleted boolean"
    path = f"{scratch_dir}/totals"
    assert token_totals.totals(spark, path).count() == 0
    batches = [[(1, "one two", "a", "en", None), (2, "three", "a", "en", False), (3, None, None, "es", False), (None, "x", "a", "en", None)],
               [(1, "one two three four", "b", "en", False), (2, "three", "a", "en", True), (9, "gone", "a", "en", True)]]
    for number, rows in enumerate(batches):
        changes = spark.createDataFrame(rows, schema)
        assert token_totals.apply_changes(changes, path, number, definition, "v1")
        assert not token_totals.apply_changes(changes, path, number, definition, "v1")
    found = {(r.source, r.lang): (r.documents, r.tokens) for r in token_totals.totals(spark, path).collect()}
    assert found == {("a", "en"): (1, 1), ("b", "en"): (1, 4), (None, "es"): (1, 0)}


def test_the_latest_of_several_changes_counts(spark, odd_docs, definition, scratch_dir):
    path = f"{scratch_dir}/totals"
    changes = spark.createDataFrame([(1, "one two three" if v == 4 else "one", "a", "en", v == 7, v) for v in range(5)] + [
        (2, "one", "a", "en", v == 9, v) for v in range(10)], "doc_id long, text string, source string, lang string, "
        "deleted boolean, version int")
    assert token_totals.apply_changes(changes.withColumn("tokens", F.lit("x")), path, 0, definition, "v1")
    assert token_totals.apply_changes(changes.where("false"), path, 1, definition, "v1")
    assert [(r.documents, r.tokens) for r in token_totals.totals(spark, path).collect()] == [(1, 3)]
    # Every change undone again: the totals are those of a fresh count.
    docs = odd_docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]).withColumn("deleted", F.lit(False))
    steps = [docs, docs.withColumn("deleted", F.lit(True)), docs.withColumn("text", F.lit("revised")), docs]
    for number, step in enumerate(steps):
        token_totals.apply_changes(step, f"{path}-all", number, definition, "v1")
    token_totals.apply_changes(docs, f"{path}-fresh", 0, definition, "v1")
    assert sorted(map(str, token_totals.totals(spark, f"{path}-all").collect())) == sorted(
        map(str, token_totals.totals(spark, f"{path}-fresh").collect()))


def test_index_finds_every_code_within_the_radius():
    rng = np.random.default_rng(1)
    codes = rng.integers(0, 1 << 16, (500, 4), dtype=np.uint16)
    index = vector_search.BlockIndex(codes)
    for radius in (0, 7, 25, 64):
        exact = np.flatnonzero(np.bitwise_count(codes ^ codes[3]).sum(axis=1) <= radius)
        assert index.within(codes[3], radius).tolist() == exact.tolist()


def test_nearest_vectors(spark):
    rng = np.random.default_rng(2)
    data = rng.normal(size=(2000, 20))
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    odd = [(3000, None), (3001, [0.0] * 20), (3002, [float("nan")] * 20), (3003, [1.0, None] * 10), (3004, [1.0]), (None, rows[0][1]),
           (3100, [float("inf")] * 20)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = vector_search.nearest(df, F.col("vec_id") % 100 == 0, block_rows=700).orderBy("query_id", "rank").collect()
    assert len(found) == 200 and {r.vec_id for r in found} <= set(range(2000))
    hits = 0
    for q in range(0, 2000, 100):
        apart = np.sqrt(((data - data[q]) ** 2).sum(axis=1))
        apart[q] = np.inf
        own = [r for r in found if r.query_id == q]
        assert [r.rank for r in own] == list(range(1, 11)) and all(abs(r.score - apart[r.vec_id]) < 1e-12 for r in own)
        hits += len({r.vec_id for r in own} & set(np.argsort(apart)[:10].tolist()))
    assert hits >= 180
    assert vector_search.nearest(df.where("vec_id > 2999"), F.lit(True)).count() == 0
    assert vector_search.nearest(df.where("vec_id < 3"), F.lit(True)).count() == 6
