"""Token operators against the tokenizer libraries, on text made up for the tests."""

import os
import random

import numpy as np
import pandas as pd
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerflow.llm import byte_bpe, token_counts, token_store
from ledgerflow.llm.chunks import vocabulary_file
from ledgerflow.llm.files import new_folder

ALPHABET = "aabcdeeehilnorsttu  \n\t\x1c\x85 éßÉİΣς漢字🙂́0123!!--=='s.,"
ODD = [None, "", " ", "\n\n  x", "a" * 5_000, " " * 3_000, "don't  STOP", "<|endoftext|>ab<|startoftext|> x", "same", "same"]


def made_up_texts(n: int) -> list[str | None]:
    rnd = random.Random(5)
    return ODD + ["".join(rnd.choice(ALPHABET) for _ in range(rnd.randint(0, 60))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts(spark):
    rows = [(i, t, "kept") for i, t in enumerate(made_up_texts(2_000))]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)


def word_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_byte_bpe_equals_the_library_and_decodes_back(spark, texts):
    rows, df = texts
    ranks = vocabulary_file("byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(ranks), special_tokens={})
    encoded = df.select("doc_id", byte_bpe.encode_column(spark, "text", ranks).alias("packed"))
    found = {r.doc_id: r for r in encoded.select("*", byte_bpe.decode_column(spark, "packed", ranks).alias("back")).collect()}
    for i, text, _ in rows:
        assert np.frombuffer(found[i].packed, "<u4").tolist() == library.encode_ordinary(text or "")
        assert found[i].back == (text or "")
    both = df.select("doc_id", byte_bpe.round_trip_column(spark, "text", ranks).alias("both")).collect()
    assert {r.doc_id: (r.both.ids, r.both.text) for r in both} == {i: (r.packed, r.back) for i, r in found.items()}


def test_large_batches_are_encoded_in_parts():
    texts = pd.Series([str(i) for i in range(2_500)])
    found = list(byte_bpe.parts([texts, texts[:0], texts[:3]]))
    assert [len(p) for p in found] == [1_000, 1_000, 500, 3]
    assert pd.concat(found).tolist() == [*texts, *texts[:3]]


def test_few_states_give_the_same_ids():
    ranks = byte_bpe.read_ranks(vocabulary_file("byte_bpe_50k.tiktoken"))
    small, large = byte_bpe.Transducer(ranks, max_states=5), byte_bpe.Transducer(ranks)
    for text in ("interoperability", "xqzjk" * 40, "aaaaaaaaab" * 9):
        assert small.encode(text.encode()) == large.encode(text.encode())


def test_new_words_need_no_new_states_and_get_the_same_ids(monkeypatch):
    ranks, rnd = byte_bpe.read_ranks(vocabulary_file("byte_bpe_50k.tiktoken")), random.Random(8)
    words = ["".join(rnd.choice("aaeehinorstußé'! ") for _ in range(rnd.randint(1, 30))).encode() for _ in range(3_000)]
    machine = byte_bpe.Transducer(ranks)
    found = [machine.encode(w) for w in words]
    assert len(machine._states) == 1
    monkeypatch.setattr(byte_bpe, "_SHORT", 0)
    assert [machine.encode(w) for w in words] == found


def test_a_word_is_encoded_once_whatever_marks_follow_it(monkeypatch):
    encoder, seen = byte_bpe.Encoder(byte_bpe.read_ranks(vocabulary_file("byte_bpe_50k.tiktoken"))), []
    plain = encoder.chunks.transducer.encode
    monkeypatch.setattr(encoder.chunks.transducer, "encode", lambda piece: seen.append(piece) or plain(piece))
    encoder.encode("a zqword zqword*** zqword%. zqword, zqword'.")
    assert seen.count(b" zqword") == 2  # alone, and before the apostrophe


@pytest.mark.parametrize("order", ["as made", "shuffled"])
def test_neighbours_are_those_that_plain_merging_gives_back(order):
    rnd = random.Random(3)
    tokens = [b"a", b"b", b"c"]
    while len(tokens) < 40:
        token = rnd.choice(tokens) + rnd.choice(tokens)
        if len(token) < 9 and token not in tokens:
            tokens.append(token)
    if order == "shuffled":
        tokens[3:] = rnd.sample(tokens[3:], 37)
    machine = byte_bpe.Transducer({token: rank for rank, token in enumerate(tokens)})
    for left in range(40):
        for right in range(40):
            if machine._merged(tokens[left]) == [left]:
                assert machine._may_follow(left, right) == (machine._merged(tokens[left] + tokens[right]) == [left, right])


def test_stream_decoder_holds_back_open_characters():
    decoder = byte_bpe.StreamDecoder({0: "é".encode()[:1], 1: "é".encode()[1:], 2: b"x"})
    assert [decoder.feed([0]), decoder.feed([1, 2]), decoder.feed([0]), decoder.finish()] == ["", "éx", "", "�"]


def test_token_counts_equal_the_library(spark, texts):
    rows, df = texts
    counted = df.select("doc_id", token_counts.count_column(spark, "text", vocabulary_file("word_bpe_49k.json")).alias("n"))
    expected = word_tokenizer().encode_batch([t or "" for _, t, _ in rows], add_special_tokens=False)
    assert {r.doc_id: r.n for r in counted.collect()} == {i: len(e.ids) for (i, _, _), e in zip(rows, expected, strict=True)}


def test_store_returns_every_document_by_key(spark, texts):
    rows, df = texts
    shards = token_store.write_store(df, new_folder(spark, "ids"), vocabulary_file("word_bpe_49k.json"))
    wanted = df.select("doc_id").unionByName(spark.createDataFrame([(10**9,), (-1,), (None,)], "doc_id long"))
    found = {r.key: r for r in token_store.look_up(shards, wanted).collect()}
    assert len(found) == len(rows) == sum(s["documents"] for s in shards)
    start = 0
    for (i, _, _), encoding in zip(rows, word_tokenizer().encode_batch([t or "" for _, t, _ in rows], add_special_tokens=False), strict=True):
        ids = [*encoding.ids, 1]
        assert (found[i].start, found[i].n_tokens, np.frombuffer(found[i].ids, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)


def test_store_joins_documents_of_one_key_and_refuses_missing_keys(spark):
    vocabulary = vocabulary_file("word_bpe_49k.json")
    twice = spark.createDataFrame([(3, "b"), (3, "a"), (4, None)], "doc_id long, text string")
    shards = token_store.write_store(twice, new_folder(spark, "ids"), vocabulary)
    assert {r.key: r.n_tokens for r in token_store.look_up(shards, twice.distinct()).select("key", "n_tokens").distinct().collect()} == {3: 4, 4: 1}
    nothing = twice.filter(F.lit(False))
    assert token_store.look_up(token_store.write_store(nothing, new_folder(spark, "ids"), vocabulary), twice).count() == 0
    with pytest.raises(Exception, match="no key"):
        token_store.write_store(spark.createDataFrame([(None, "a")], "doc_id long, text string"), new_folder(spark, "ids"), vocabulary)


def test_perfect_hash_is_minimal():
    keys = np.random.default_rng(1).choice(10**12, 20_000, replace=False)
    table = token_store.PerfectHash.build(keys)
    assert sorted(table.slots(keys).tolist()) == list(range(len(keys)))
