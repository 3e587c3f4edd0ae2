"""Encoding, decoding and token shards, compared with published tokenizers."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from shoplens.llm import bpe, shards

# Made-up texts with unusual characters, special tokens and odd white space.
TEXTS = [None, "", "  \n", "Hello hello's WORLD!!", "a<|endoftext|>b", "ΣΑΣ İstanbul ½ ²3\x1cx",
         "été été", "th" * 3000, "the the the　一二"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def documents(spark, texts):
    # A column named like a result must not disturb it.
    return spark.createDataFrame([(i, t, -1) for i, t in enumerate(texts)],
                                 "doc_id bigint, text string, ids int")


def test_round_trip_equals_the_tokenizer(spark, path):
    tokenizer = Tokenizer.from_file(path)
    encoded = bpe.encode(documents(spark, TEXTS), path)
    ids = {r.id: r.ids for r in encoded.collect()}
    texts = {r.id: r.text for r in bpe.decode(encoded, path).collect()}
    for i, text in enumerate(TEXTS):
        want = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert ids[i] == want
        assert texts[i] == tokenizer.decode(want, skip_special_tokens=False)


def test_digests_of_no_documents_and_of_repeated_rows(spark, path):
    docs = documents(spark, ["x y", "x y"]).union(documents(spark, ["x y"]))
    rows = bpe.round_trip_digests(docs, path).collect()
    assert len(rows) == 3 and len({r.ids_sha256 for r in rows}) == 1
    assert bpe.round_trip_digests(docs.limit(0), path).count() == 0


@pytest.mark.parametrize("size", [1, 2, 5, 1000, 4097])
def test_permutation_is_one_to_one(size):
    assert sorted(shards.permute(np.arange(size), size, key=7)) == list(range(size))


def test_shards_hold_every_token_once(spark, tmp_path):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    texts = [None, "", *[f"document number {i} " * (i % 7) for i in range(60)]]
    docs = documents(spark, texts).repartition(3)
    manifest = shards.write_shards(docs, ranks, str(tmp_path), shards=4, length=16).collect()
    total = sum(r.n_sequences for r in manifest)
    slots = shards.read_slots(str(tmp_path), manifest, 0, total, length=16)
    assert slots.shape == (total, 16)
    assert (shards.read_slots(str(tmp_path), manifest, 5, 9, length=16) == slots[5:14]).all()
    with open(ranks, "rb") as file:
        encoding = shards.tokenizer(file.read())
    want = np.bincount([t for text in texts for t in encoding.encode_ordinary(text or "")],
                       minlength=50257)
    end = encoding.max_token_value + 1
    got = np.bincount(slots.ravel(), minlength=end + 1)
    assert (got[:end] == want[:end]).all()
    assert sum(r.n_tokens for r in manifest) == want.sum() + len(texts)


def test_order_does_not_depend_on_the_input_split(spark, tmp_path):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = documents(spark, [None, "one " * 900, *[f"text {i} " * (i % 9) for i in range(80)]])
    docs = docs.union(docs.where("doc_id < 5"))
    files = [{(r.file, r.sha256, r.first_slot) for r in shards.write_shards(
        docs.repartition(n), ranks, str(tmp_path / str(n)), shards=3, length=16).collect()}
        for n in (1, 2, 7)]
    assert len(files[0]) == 3 and files[0] == files[1] == files[2]
    assert shards.write_shards(docs.limit(0), ranks, str(tmp_path / "none")).count() == 0
