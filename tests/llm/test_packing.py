"""Packed sequences against the tokenizers library, put together again."""

import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from scorebook.llm import packing, pieces


@pytest.fixture(scope="module")
def ranks():
    return pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_pieces_put_together_give_the_ids_of_every_text(spark, ranks, scratch):
    texts = {1: "Hello  world, it's 1999!\n\n end ", 2: None, 3: "", 4: "ß字😀 <|endoftext|> x", 5: "word " * 5000, 6: "a" + " \n" * 700_000 + " b  c" + " " * 1_100_000 + "!" + "\n" * 1_100_000, 7: "ab" * 50_000, 8: "é"}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()] + [(8, "é", None)], "doc_id long, text string, ids string")
    packing.write_buckets(packing.pack_documents(docs, ranks), f"{scratch}/buckets")
    rows = spark.read.parquet(f"{scratch}/buckets").collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    held = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.sequence_id)):
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert r.length == len(ids) <= packing.LONGEST and r.length & (r.length - 1) == 0 and r.offset == 0
        assert r.start == len(held[r.doc_id]) % r.doc_tokens
        held[r.doc_id] += ids
    expected = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, packing.END_ID] for i, t in texts.items()}
    expected[8] *= 2
    assert held == expected and len({r.sequence_id for r in rows}) == len(rows)


def test_lengths_are_cut_at_their_binary_digits():
    owner, length = packing.binary_pieces(np.array([1, 11, 16, 37]), 8)
    assert list(zip(owner.tolist(), length.tolist(), strict=True)) == [(0, 1), (1, 8), (1, 2), (1, 1), (2, 8), (2, 8), (3, 8), (3, 8), (3, 8), (3, 8), (3, 4), (3, 1)]


def test_no_documents_and_a_wrong_length(spark, ranks):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(none, ranks).count() == 0
    with pytest.raises(ValueError, match="power of two"):
        packing.pack_documents(none, ranks, longest=1000)
