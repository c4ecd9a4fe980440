"""How differently the sources of a language use its words.

Within a language, every source gives each kept term a smoothed share of its
words. Two sources diverge by the sum over terms of (p - q)^2 / q. Most terms
are absent from most sources, and an absent term has the same share everywhere
in a source, so that sum has four parts:

    all terms as if absent from both
    + what changes for a term that the first source has
    + what changes for a term that the second source has
    + a correction for a term that both have

Only the last needs pairs of sources term by term. The shares of a term, in
the order of their sources, form a row; rows inserted into a prefix tree share
the nodes of a common start, with the number of terms that pass through. A
node meets each of its ancestors once, however many terms share both.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .components import checkpointed

#: Shares are whole numbers of this part of a source's words.
PARTS = 1_000_000_000
#: Terms, or pair corrections, held in a task at a time.
HELD = 500_000
#: Maps every byte that can't stand in a term to a space, and A-Z to a-z.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)).lower()


def term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term, and documents with it, by language and source; an empty term marks every group."""
    names = ("lang", "source", "term", "found", "documents")

    def passed_on(groups: dict) -> pa.RecordBatch:
        rows = [(*group, term.decode(), n, docs[term]) for group, (found, docs) in groups.items() for term, n in found.items()]
        types = (pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64())
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    groups: dict = defaultdict(lambda: (Counter({b"": 0}), Counter()))
    held = 0
    for batch in batches:
        for lang, source, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            found, docs = groups[lang, source]
            before = len(found)
            terms = text.translate(TERM_BYTES).split()
            found.update(terms)
            docs.update(set(terms))
            held += len(found) - before
            if held > HELD:
                yield passed_on(groups)
                groups.clear()
                held = 0
    if groups:
        yield passed_on(groups)


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


def shared_corrections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Corrections for terms that two sources share, from rows sorted by language and path."""
    for batch in batches:
        table = pa.table(batch)
        depths = pc.list_value_length(table["path"]).to_numpy()
        rows = max(1, HELD // max(1, int(depths.max(initial=1))) ** 2)
        for at in range(0, len(table), rows):
            yield from tree_corrections(table.slice(at, rows), depths[at : at + rows])


def tree_corrections(rows: pa.Table, depths: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The same for a few rows, as one tree; corrections add up over any split of the rows.

    The tree is a matrix with a row for each path and a column for each depth.
    A cell is a node of its own where the path leaves the one above it, and
    else stands for the same node as the cell above.
    """
    nodes = rows["path"].combine_chunks().flatten()
    on_path = np.arange(depths.max(initial=0)) < depths[:, None]
    groups = pd.MultiIndex.from_arrays([np.repeat(rows["lang"].to_numpy(), depths), nodes.field("source").to_numpy(zero_copy_only=False)])
    codes, names = groups.factorize()
    group, share, absent = (np.full(on_path.shape, -1, np.int64) for _ in range(3))
    group[on_path], share[on_path], absent[on_path] = codes, nodes.field("share").to_numpy(), nodes.field("absent").to_numpy()

    own = on_path.copy()
    own[1:] &= ~np.logical_and.accumulate((group[1:] == group[:-1]) & (share[1:] == share[:-1]), axis=1)
    node = np.maximum.accumulate(np.where(own, np.arange(len(own))[:, None], 0), axis=0)
    terms = np.zeros(on_path.shape, np.int64)
    path, depth = np.nonzero(on_path)
    np.add.at(terms, (node[path, depth], depth), rows["terms"].to_numpy()[path])

    path, depth = np.nonzero(own)
    above = np.arange(depth.sum()) - np.repeat(np.cumsum(depth) - depth, depth)
    path, depth = np.repeat(path, depth), np.repeat(depth, depth)
    lower, upper = (path, depth), (path, above)
    for a, b in ((lower, upper), (upper, lower)):
        value = distance(share[a], share[b]) - distance(share[a], absent[b]) - distance(absent[a], share[b]) + distance(absent[a], absent[b])
        place, pairs = group[a] * len(names) + group[b], np.arange(len(names) ** 2 if len(names) ** 2 <= HELD else 0)
        if not len(pairs):
            pairs, place = np.unique(place, return_inverse=True)
        total = np.zeros(len(pairs), np.int64)
        np.add.at(total, place, terms[lower] * value)
        pairs, total = pairs[total != 0], total[total != 0]
        first, second = names[pairs // len(names)], names[pairs % len(names)]
        columns = [first.get_level_values(0), first.get_level_values(1), second.get_level_values(1)]
        yield pa.record_batch([*(pa.array(c, pa.string()) for c in columns), pa.array(total)], ["lang", "source", "item", "value"])


def share(found: str, words: str) -> Column:
    """Smoothed share of a term found so often among so many kept words; null where no term is kept."""
    return F.expr(f"1 + {PARTS}BD * ({found} + 1) div nullif({words} + kept, 0)")


def divergence(p: str, q: str) -> str:
    """What one term with these shares adds to the distance of the first from the second."""
    return f"(({p} - {q}) * ({p} - {q}) div {q})"


def source_divergence(documents: DataFrame, least_documents: int = 3, terms: int = 200) -> DataFrame:
    """Compares each source of a language with the other sources, and with the language as a whole.

    Terms are runs of letters and characters beyond ASCII, with A-Z in lower
    case; those in fewer than ``least_documents`` documents of the language are
    left out. Returns lang, source, part, item, value, rank. Part ``pair`` has
    every other source of the language as item, with the summed distance from
    it (0 where no term is kept). Part ``term`` has the ``terms`` words that
    the source uses most above the language's share. Ranks go by descending
    value, then by item. A null text, lang or source counts as empty, and a
    repeated row as one more document. An empty table gives no rows.
    """
    texts = documents.select(*(F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source")), F.coalesce("text", F.lit("")).cast("binary"))
    counts = texts.mapInArrow(term_counts, "lang string, source string, term string, found long, documents long")
    by_source = counts.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("found").alias("found"), F.sum("documents").alias("documents"))
    by_term = by_source.groupBy("lang", "term").agg(
        F.sum("documents").alias("documents"), F.sum("found").alias("total"), F.collect_list(F.struct("source", "found")).alias("sources")
    )
    kept = checkpointed(by_term.filter((F.col("documents") >= least_documents) | (F.col("term") == "")))

    langs = kept.groupBy("lang").agg(F.count_if(F.col("term") != "").alias("kept"), F.sum("total").alias("lang_words"))
    words = kept.select("lang", F.inline("sources")).groupBy("lang", "source").agg(F.sum("found").alias("words"))
    groups = checkpointed(words.join(langs, "lang").select("*", share("0", "words").alias("absent")))
    uses = (
        kept.filter("term <> ''")
        .select("lang", "term", "total", F.inline("sources"))
        .join(groups, ["lang", "source"])
        .select("lang", "source", "term", "absent", share("found", "words").alias("share"), share("total", "lang_words").alias("usual"))
    )

    found = uses.filter("share > usual").select("lang", "source", F.col("term").alias("item"), F.expr(divergence("share", "usual")).alias("value"))
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    top = found.select("lang", "source", F.lit("term").alias("part"), "item", "value", F.row_number().over(by_value).alias("rank")).filter(F.col("rank") <= terms)
    pairs = source_pairs(uses, groups).select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(by_value).alias("rank"))
    return pairs.unionByName(top)


def source_pairs(uses: DataFrame, groups: DataFrame) -> DataFrame:
    """Summed distance of each source from each other source of its language."""
    others = groups.select("lang", F.col("source").alias("item"), F.col("absent").alias("item_absent"))
    neither = groups.join(others, "lang").filter("source <> item")
    neither = neither.select("lang", "source", "item", F.expr(f"coalesce(kept * {divergence('absent', 'item_absent')}, 0)").alias("value"))

    alike = uses.groupBy("lang", "source", "absent", "share").agg(F.count("*").alias("terms"))
    changes = F.expr(
        f"""inline(array(
            struct(source AS a, item AS b, terms * ({divergence("share", "item_absent")} - {divergence("absent", "item_absent")}) AS value),
            struct(item AS a, source AS b, terms * ({divergence("item_absent", "share")} - {divergence("item_absent", "absent")}) AS value)))"""
    )
    one = alike.join(others, "lang").filter("source <> item").select("lang", changes).toDF("lang", "source", "item", "value")

    nodes = F.sort_array(F.collect_list(F.struct("source", "share", "absent")))
    paths = uses.groupBy("lang", "term").agg(nodes.alias("path")).groupBy("lang", "path").agg(F.count("*").alias("terms"))
    in_order = paths.repartition("lang", F.slice("path", 1, 3)).sortWithinPartitions("lang", "path")
    both = in_order.mapInArrow(shared_corrections, "lang string, source string, item string, value long")

    value = F.sum(F.col("value").cast("decimal(20,0)")).cast("long").alias("value")
    return neither.unionByName(one).unionByName(both).groupBy("lang", "source", "item").agg(value)
