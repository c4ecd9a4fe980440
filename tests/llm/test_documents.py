"""Deduplication, decontamination and quality operators against brute force, on text made up for the tests."""

import collections
import random
import re

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from ledgerflow.llm import decontamination, quality_model, quality_rules, repeated_text, simhash
from ledgerflow.llm.components import connected_components
from ledgerflow.llm.suffixes import repeated_starts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_documents(n: int) -> list[tuple[int, str | None]]:
    rnd = random.Random(3)
    words = ["the", "of", "é", "and", "to", "x", "löng", "word", "A,", "#b"]
    rows: list[tuple[int, str | None]] = [(10_000, None), (10_001, ""), (10_002, " \n"), (10_003, "a" * 700), (10_004, "ab c " * 90)]
    for i in range(n):
        text = " ".join(rnd.choice(words) + (str(rnd.randint(0, 30)) if rnd.random() < 0.5 else "") for _ in range(rnd.randint(0, 120)))
        other = rnd.choice(rows)[1] or ""
        if rnd.random() < 0.4:
            at = rnd.randint(0, len(other))
            text = text[: len(text) // 2] + other[at : at + rnd.randint(10, 300)] + "\n" + text[len(text) // 2 :]
        rows.append((i, other if rnd.random() < 0.1 else text))
    return rows


@pytest.fixture(scope="module")
def documents(spark):
    rows = made_up_documents(150)
    return dict(rows), spark.createDataFrame([(k, t, t, 1) for k, t in rows], "doc_id long, text string, key string, start int").repartition(4)


@pytest.mark.parametrize("length", [16, 33, 57, 200])
def test_suffix_sorting_finds_each_repeated_string(length):
    rng = np.random.default_rng(length)
    data = rng.integers(97, 99, 3_000).astype(np.uint8)
    data[2_000 : 2_000 + 2 * length] = data[: 2 * length]
    buffer, starts = data.tobytes(), np.arange(0, 3_000 - length + 1)
    counts = collections.Counter(buffer[s : s + length] for s in starts)
    assert repeated_starts(buffer, starts, length, bucket=100).tolist() == [counts[buffer[s : s + length]] > 1 for s in starts]


@pytest.mark.parametrize("small", [False, True])
def test_repeated_strings_are_cut(documents, monkeypatch, small):
    texts, df = documents
    if small:  # texts cut into parts, and buckets split by distance
        monkeypatch.setattr(repeated_text, "BLOCK", 300)
        monkeypatch.setattr(repeated_text, "BUCKET_ROWS", 2)
    length = 40
    data = {k: (t or "").encode() for k, t in texts.items()}
    counts = collections.Counter(t[i : i + length] for t in data.values() for i in range(len(t) - length + 1))
    found = {r.doc_id: r for r in repeated_text.remove_repeats(df, length=length, carry=("start",)).collect()}
    assert len(found) == len(data)
    for k, t in data.items():
        cut = np.zeros(len(t), bool)
        for i in range(len(t) - length + 1):
            cut[i : i + length] |= counts[t[i : i + length]] > 1
        runs = int((np.diff(np.append(0, cut.astype(int))) == 1).sum())
        assert (found[k].kept, found[k].n_bytes, found[k].n_removed, found[k].n_spans) == (
            bytes(np.frombuffer(t, np.uint8)[~cut]),
            len(t),
            cut.sum(),
            runs,
        )
        assert found[k].start == 1


def test_a_frequent_line_makes_no_large_bucket(spark, monkeypatch):
    def bounded(buffer, starts, length):
        assert len(buffer) < 4_000
        return repeated_starts(buffer, starts, length)

    monkeypatch.setattr(repeated_text, "BLOCK", 1_000)
    monkeypatch.setattr(repeated_text, "BUCKET_ROWS", 2)
    monkeypatch.setattr(repeated_text, "repeated_starts", bounded)
    rnd = random.Random(5)
    rows = [(i, f"{rnd.getrandbits(200):050x} all rights are reserved here {rnd.getrandbits(200):050x}") for i in range(400)]
    rows.append((400, "#" + rows[7][1][20:90] + "#"))
    found = repeated_text.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), length=40).filter("n_removed > 0").collect()
    assert {(r.doc_id, r.n_removed) for r in found} == {(7, 70), (400, 70)}


def test_near_duplicates_link_close_fingerprints(documents):
    texts, df = documents
    found = {r.doc_id: r for r in simhash.near_duplicates(df).collect()}
    bits, parent = {}, {k: k for k in texts}
    for k, t in texts.items():
        words = WORD.findall((t or "").translate(str.maketrans(simhash.UPPER, simhash.LOWER)))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
        bits[k] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert found[k].fingerprint % 2**64 == bits[k]

    def root(k):
        while parent[k] != k:
            k = parent[k]
        return k

    for a in texts:
        for b in texts:
            if (bits[a] ^ bits[b]).bit_count() <= 4:
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    assert {k: r.component_id for k, r in found.items()} == {k: root(k) for k in texts}


@pytest.mark.parametrize("distance", [1, 3, 4, 6])
def test_close_pairs_are_found_once(spark, distance):
    rng = random.Random(distance)
    values = {rng.getrandbits(64) for _ in range(20)}
    for _ in range(200):
        values.add(rng.choice(sorted(values)) ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 8)) if b >= 0))
    rows = list(enumerate(sorted(values)))
    df = spark.createDataFrame([(i, v - 2**64 if v >= 2**63 else v) for i, v in rows], "key long, fingerprint long")
    pairs = [(r.a, r.b) for r in simhash.close_pairs(df, distance).collect()]
    assert sorted(pairs) == [(i, j) for i, v in rows for j, w in rows if i < j and (v ^ w).bit_count() <= distance]


def test_a_repeated_row_is_kept_once(spark):
    text = "A row that the table holds twice keeps its text, however long it is. " * 5
    docs = spark.createDataFrame([(1, text), (1, text), (2, text), (3, "something else")], "doc_id long, text string")
    assert sorted(map(tuple, corpus_pipeline.keep_one_of_each(spark, docs, "").collect())) == [(1, text), (3, "something else")]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3), (1, 2)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 1 for i in range(2, 61)} | {i: 100 for i in range(101, 140)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_leaks_with_other_values_are_found(spark):
    item = "Anna buys 12 kg of apples and 5 pears at the market, then eats 12 apples and gives the rest to her friend Ben"
    changed = item.replace("12", "30").replace("Anna", "Clara").replace("Ben", "Tom")
    rows = [(1, "x y z " * 9 + item), (2, changed), (3, item.replace("12 kg", "30 kg")), (4, None), (5, "the market then eats well " * 20), (6, "")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, item int")
    items = spark.createDataFrame([(7, item), (8, None), (9, "of"), (7, item)], "item_id long, text string")
    found = decontamination.contaminated(docs, items).distinct().collect()
    assert {(r.doc_id, r.item_id, r.verbatim) for r in found} == {(1, 7, True), (2, 7, False)}
    assert decontamination.contaminated(docs, items.limit(0)).count() == 0
    assert decontamination.contaminated(docs.limit(0), items).count() == 0


def test_leaks_in_capitals_and_lists_of_names_are_found(spark):
    item = "Which of the rivers that flow through Anna's town carries the most water in a dry summer"
    names = "Ann Bob Carl Dora Emil Fritz Gerd Hans Ida Jan Karl Lea"
    rows = [(1, f"SOME MORE WORDS {item.upper()} AND OTHERS"), (2, item.title()), (3, f"so {names} came"), (4, "Zoe Yan Xia Will Vera Udo Tim Sam Rita Quin Paul Olga")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, names)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in decontamination.contaminated(docs, items).collect()}
    assert set(found) == {(1, 7), (2, 7), (3, 8)}
    assert all(r.matched_share == 1 and r.verbatim for r in found.values())


def test_leaks_with_other_names_at_sentence_starts_are_found(spark):
    item = "Tom has 5 apples. Tom gives Ann 2 apples. Ann eats 1 apple. Tom buys 3 more apples. How many apples does Tom have?"
    renamed = "Bob has 7 apples. Bob gives Eve 4 apples. Eve eats 6 apple. Bob buys 8 more apples. How many apples does Bob have?"
    mixed_up = "Bob has 7 apples. Jim gives Eve 4 apples. Sue eats 6 apple. Kim buys 8 more apples. How many apples does Lea have?"
    reworded = "The mill by the old bridge is closed today. The miller went to town with a cart full of flour"
    rows = [(1, renamed), (2, mixed_up), (3, reworded.replace("today. The", "today. Our"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, reworded)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in decontamination.contaminated(docs, items).collect()}
    assert set(found) == {(1, 7), (3, 8)}
    assert found[1, 7].matched_share > 0.9 and not found[1, 7].verbatim


def test_leaks_of_short_items_and_of_passages_are_found(spark):
    long = " ".join(f"w{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(200))
    around = "these words stand before {} and those after it"
    passage = " ".join(long.split()[70:120])
    rows = [(1, around.format("Who wrote Faust?")), (2, around.format("What is the capital of Peru?")), (3, around.format(passage)), (4, "Yes"), (5, "yes it is")]
    docs = spark.createDataFrame([*rows, (6, around.format(" ".join(long.split()[70:90])))], "doc_id long, text string")
    items = spark.createDataFrame([(1, "Who wrote Faust?"), (2, "What is the capital of Chile?"), (3, long), (4, "yes")], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.verbatim) for r in decontamination.contaminated(docs, items).collect()}
    assert found == {(1, 1, True), (2, 2, False), (3, 3, True), (4, 4, True)}


def test_quality_measurements_and_policies(documents):
    texts, df = documents
    rows = quality_rules.ledger(df)
    found = {r.doc_id: r for r in rows.collect()}
    for k, t in texts.items():
        words = WORD.findall(t or "")
        windows = collections.Counter(zip(words, words[1:], words[2:], strict=False))
        inside = {i + j for i in range(len(words) - 2) for j in range(3) if windows[tuple(words[i : i + 3])] > 1}
        lines = [line for line in (t or "").split("\n") if WORD.search(line)]
        m = found[k].measured
        assert (m.n_words, m.word_chars, m.n_repeat_words) == (len(words), sum(map(len, words)), len(inside))
        assert (m.n_lines, m.n_dup_lines) == (len(lines), len(lines) - len(set(lines)))
        assert m.n_symbols == len(re.findall(r"[#*$%&|<>]", t or ""))
        assert bool(found[k].failures & quality_rules.policy_mask("base")) == (len(words) < 50 or 100 * len(inside) > 50 * len(words))
    mask = quality_rules.policy_mask("v1")
    for r in quality_rules.ablation(rows, "v1").collect():
        bit = 1 << list(quality_rules.RULES).index(r.rule)
        assert r.failing == sum(bool(x.failures & bit) for x in found.values())
        assert r.rejected_by_it_alone == sum(x.failures & mask == bit for x in found.values())


def test_quality_model_learns_an_interaction():
    rng = np.random.default_rng(0)
    x = rng.random((4_000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = quality_model.fit(x[:3_000], y[:3_000])
    assert np.mean((model.score(x[3_000:]) > 0.5) == y[3_000:]) > 0.95


def test_quality_scores_of_labelled_documents(spark):
    good = [(i, f"The report of day {i} says that the harvest in valley {i * 7} was better than in the year before.", 1) for i in range(80)]
    poor = [(100 + i, f"$$$ BUY {i} ### NOW *** {i * 3} %%% " * 5, 0) for i in range(80)]
    df = spark.createDataFrame([*good, *poor, (900, None, 1), (901, "", None)], "doc_id long, text string, quality int")
    model = quality_model.train(df, df.filter("doc_id % 4 <> 2"))
    scores = {r.doc_id: r.s for r in df.select("doc_id", quality_model.score_column(df, model).alias("s")).collect()}
    assert all((scores[i] > 0.5) == bool(label) for i, _, label in [*good, *poor] if i % 4 == 2)
    assert scores[900] == scores[901]
    assert quality_model.train(df, df.limit(0)).score(np.zeros((1, len(quality_model.FEATURES))))[0] == pytest.approx(0.5)
