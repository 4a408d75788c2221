"""Token alignment against a plain version that compares every pair of tokens."""

from __future__ import annotations

import collections
import os

import pytest
from pyspark.sql import functions as F

from servicelens.llm import encoding, token_alignment


@pytest.fixture(scope="module")
def tokenizers_read():
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        return encoding.tokenizer_definition(os.path.join(folder, "byte_bpe_50k.json")), file.read()


def _plain(texts, definition, model):
    """For each text its tokens, groups and links, by the libraries alone."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    from tokenizers.decoders import ByteLevel

    a, b = Tokenizer.from_str(definition), SentencePieceProcessor(model_proto=model)
    a.encode_special_tokens = True
    assert isinstance(a.decoder, ByteLevel)
    a_bytes, b_bytes = encoding.TextEncoder(definition, True).token_bytes(), encoding.PieceEncoder(model).token_bytes()
    found = []
    for text in texts:
        ids = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        if any(b"".join(table[i] for i in own) != (" " + text).encode() for own, table in zip(ids, (a_bytes, b_bytes)) if text):
            ids = [], []
        ends = []
        for own, table in zip(ids, (a_bytes, b_bytes)):
            at, places = 0, []
            for i in own:
                at += len(table[i])
                places.append((at, i))
            ends.append(places)
        links = [(i, j) for x, i in ends[0] for y, j in ends[1] if x == y]
        cuts, groups = sorted({x for x, _ in ends[0]} & {y for y, _ in ends[1]}), []
        for lo, hi in zip([0, *cuts], cuts):
            groups.append("|".join(",".join(str(i) for x, i in places if lo < x <= hi) for places in ends))
        found.append((len(ids[0]), len(ids[1]), len(cuts), len(links), ";".join(groups), links))
    return found


def test_alignment_of_odd_texts(spark, tokenizers_read):
    texts = ["The pump's engine leaks oil, again!", "", None, " two  spaces\n\nand lines ", "a ▁ b", "漢字 and ñandú 🔧 x", "<s> a </s>",
             "a <|endoftext|> b", "The pump's engine leaks oil, again!", "é́ ﬁ ½", "tab\there", "x" * 5000, " "]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, n_best int")
    aligned = token_alignment.align(docs, *tokenizers_read)
    rows = token_alignment.count_links(aligned).orderBy("doc_id").collect()
    plain = _plain(texts, *tokenizers_read)
    counts = collections.Counter(link for *_, links in plain for link in links)
    highest = collections.Counter()
    for (_, j), n in counts.items():
        highest[j] = max(highest[j], n)
    assert len(rows) == len(texts)
    for row, (n_a, n_b, cuts, n_links, groups, links) in zip(rows, plain):
        assert (row.n_a, row.n_b, row.n_groups, row.n_links, row.groups) == (n_a, n_b, cuts, n_links, groups)
        assert row.count_sum == sum(counts[x] for x in links)
        assert row.n_best == sum(counts[x] == highest[x[1]] for x in links)
    assert rows[4].n_a == 0 < rows[7].n_a


def test_alignment_of_tables(spark, odd_docs, no_docs, tokenizers_read):
    rows = token_alignment.count_links(token_alignment.align(odd_docs, *tokenizers_read))
    assert rows.count() == 12 and rows.where("n_links > 0 AND count_sum >= n_links").count() == 9
    assert token_alignment.count_links(token_alignment.align(no_docs, *tokenizers_read)).count() == 0
    assert token_alignment.align(odd_docs.where(F.lit(False)), *tokenizers_read).count() == 0
