"""Vector searches and the source audit against SQL that compares everything, on given tables and on rows made up for the tests."""

import math
import random
from pathlib import Path

import duckdb
import pytest

from ledgerflow.llm import hard_negatives, queries, source_divergence, top_k, vectors

from ..conftest import data_dir


def expected(folder: str, name: str) -> list[tuple]:
    con = duckdb.connect()
    for table in ("embeddings", "documents"):
        if (path := Path(folder, f"{table}.parquet")).exists():
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}{'/*.parquet' if path.is_dir() else ''}')")
    return sorted(con.execute(queries.reference_sql(name)).fetchall())


def found(spark, folder: str, name: str) -> list[tuple]:
    return sorted(tuple(row) for row in getattr(queries, name)(spark, folder).collect())


@pytest.mark.parametrize("name", ["nearest_vectors", "mined_negatives", "source_word_use"])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_given_tables(spark, name, folder):
    assert found(spark, data_dir(folder), name) == expected(data_dir(folder), name)


def small_vectors(seed: int, n: int = 700) -> list[tuple]:
    """Few distinct components, so that most scores tie; a third of the rows is one vector, some are broken."""
    rnd = random.Random(seed)
    rows: list[tuple] = []
    for i in range(n):
        vector = [1 / 64, -1 / 64, 0.0] if i % 3 == 0 else [rnd.randint(-3, 3) / 64 for _ in range(3)]
        rows.append((i - 50, vector, rnd.choice([0, 1, 1, 2])))
    rows[7] = (rows[7][0], None, 1)
    rows[8] = (rows[8][0], [1.0, None, 1.0], 1)
    rows[9] = (rows[9][0], [math.inf, 1.0, 1.0], 1)
    rows[10] = (rows[10][0], [math.nan, 1.0, 1.0], 1)
    rows[50] = (0, [2.0, 0.0, 1.0], None)
    return rows


@pytest.mark.parametrize("cell", [100, 65_536])
def test_ties_copies_and_broken_vectors(spark, tmp_path, monkeypatch, cell):
    monkeypatch.setattr(vectors, "CELL_ROWS", cell)
    monkeypatch.setattr(top_k, "BLOCK", 8)
    monkeypatch.setattr(top_k, "HELD", 50)
    monkeypatch.setattr(hard_negatives, "SCORES", 100)
    spark.createDataFrame(small_vectors(cell), "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    for name in ("nearest_vectors", "mined_negatives"):
        want = expected(str(tmp_path), name)
        assert want and found(spark, str(tmp_path), name) == want


def test_positives_that_score_zero_take_negatives_that_score_zero(spark):
    rows = [(50, [1.0, 0.0], 1), (60, [0.0, 1.0], 1), (3, [0.0, 2.0], 2), (70, [0.0, 3.0], 2), (71, [0.0, 3.0], 2), (72, [0.0, 3.0], 2)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    mined = hard_negatives.hard_negatives(df, df.vec_id == 50).collect()
    assert [(r.positive_id, r.rank, r.negative_id, r.negative_score) for r in mined] == [(60, 1, 3, 0), (60, 2, 70, 0), (60, 3, 71, 0)]


def test_large_components_are_exact(spark):
    rows = [(0, [2.0**25, 1.0]), (1, [2.0**25, 0.0]), (2, [2.0**25, 1.0]), (3, [-(2.0**25), 1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    scores = top_k.nearest(df, df.vec_id == 0, scale=8).collect()
    assert [(r.vec_id, r.score) for r in scores] == [(2, 2**56 + 64), (1, 2**56), (3, 64 - 2**56)]


def test_repeated_rows_and_vectors_of_other_lengths(spark):
    rows = [(0, [1.0, 1.0], "x"), (0, [1.0, 1.0], "x"), (1, [1.0], "x"), (1, [1.0], "x"), (2, [1.0, 1.0, 5.0], "x"), (3, [], "x")]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, id string")
    assert [tuple(r) for r in top_k.nearest(df, df.vec_id == 0, scale=1).orderBy("rank").collect()] == [(0, 1, 2, 2), (0, 2, 1, 1), (0, 3, 3, 0)]


def test_only_promising_blocks_are_scored(monkeypatch):
    import numpy as np

    rng = np.random.default_rng(1)
    centres = rng.integers(-60, 60, (40, 16)).astype(float)
    rows = np.repeat(centres, 200, axis=0) + rng.integers(-2, 3, (8_000, 16))
    scored = []
    monkeypatch.setattr(top_k.Best, "add", lambda self, q, s, i, add=top_k.Best.add: (scored.append(s.size), add(self, q, s, i)))
    query, ids, score = top_k.search(rows[::400], np.arange(0, 8_000, 400), rows, np.arange(8_000), 10)
    assert sum(scored) < 0.2 * 20 * 8_000
    for q in range(20):
        all_scores = rows @ rows[400 * q]
        order = [i for i in np.lexsort((np.arange(8_000), -all_scores)) if i != 400 * q][:10]
        assert ids[query == q].tolist()[:10] == order


def test_empty_tables(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert top_k.nearest(none, none.vec_id == 0).count() == hard_negatives.hard_negatives(none, none.vec_id == 0).count() == 0
    texts = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    assert source_divergence.source_divergence(texts).count() == 0


@pytest.mark.parametrize("held", [5, 500_000])
def test_sources_with_odd_texts(spark, tmp_path, monkeypatch, held):
    monkeypatch.setattr(source_divergence, "HELD", held)
    rnd = random.Random(held)
    words = ["The", "the", "É", "é", "naïve", "x-y", "a1b", "日本", "co_op", "[", "zzz"] + [f"w{chr(97 + i)}" for i in range(20)]
    rows: list[tuple] = [
        (None, None, None),
        ("alone alone", "xx", "only"),
        ("", "en", "silent"),
        (None, "en", None),
        ("the " * 5_000 + "q" * 70_000, "en", "long"),
        ("no term is kept", "yy", "a"),
        ("here either", "yy", "b"),
    ]
    for i in range(200):
        text = " ".join(rnd.choice(words[: rnd.randint(2, len(words))]) for _ in range(rnd.randint(0, 30)))
        rows.append((text, rnd.choice(["en", "en", "fr"]), f"s{min(rnd.randint(0, 9), rnd.randint(0, 9))}"))
    rows += rows[-5:]
    df = spark.createDataFrame(rows, "text string, lang string, source string").selectExpr("*", "1 AS found", "'x' AS term")
    df.repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    want = expected(str(tmp_path), "source_word_use")
    assert ("yy", "a", "pair", "b", 0, 1) in want
    assert found(spark, str(tmp_path), "source_word_use") == want
