"""Benchmark items that leaked into documents, also with other numbers, names or units.

Words are made canonical first: a number, a name and the unit after a number
become placeholders, so a question and its re-parameterised copy read alike.
Documents and items then meet in an equality join of word windows. What lies
behind the placeholders must agree as well: wherever an item repeats a value,
the copy has to repeat its own.

All of it is Spark SQL: no Python runs on the executors.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import checkpointed

#: Units that count as such after a number.
UNITS = (
    "mm cm m km in ft yd mi inch inches foot feet yard yards mile miles meter meters metre metres kilometer kilometers kilometre kilometres "
    "mg g kg t lb lbs oz gram grams kilogram kilograms ton tons tonne tonnes pound pounds ounce ounces "
    "ml cl l liter liters litre litres gallon gallons "
    "s sec min h hr second seconds minute minutes hour hours day days week weeks month months year years "
    "percent cent cents dollar dollars euro euros usd eur gbp degree degrees"
).split()
#: Item windows that are broadcast at most; more are joined through a shuffle.
BROADCAST_WINDOWS = 1_000_000
#: Slots of the table that tells which pairs of words begin an item's window.
PAIR_SLOTS = 1 << 17
_MARKS = ".,;:!?()[]{}\"'*#"
_SPACE = r"[\x20\x09-\x0D]++"
#: White space with the marks around it. A run of marks is tried from its start only.
_OUTER = r"(?:(?<![{0}])[{0}]++)?{1}[{0}]*+".format(re.escape(_MARKS), _SPACE)


def _let(value: Column, use) -> Column:
    """``use(value)``, where the value is computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _record(**fields: Column) -> Column:
    """A struct whose names also last beside an explode, where those given with alias() are lost."""
    return F.named_struct(*(part for name, value in fields.items() for part in (F.lit(name), value)))


def _split(text: Column, between: str) -> Column:
    parts = F.split(F.concat(F.lit(" "), F.coalesce(text, F.lit("")), F.lit(" ")), between)
    return F.slice(parts, 2, F.size(parts) - 2)


def words_of(text: Column | str) -> Column:
    """Words between ASCII white space; a null text has none."""
    return _split(F.col(text) if isinstance(text, str) else text, _SPACE)


def _opens(words: Column, i: Column) -> Column:
    """Whether a word starts a sentence."""
    return (i == 0) | F.right(F.get(words, i - 1), F.lit(1)).isin(".", "!", "?", ":")


def canonical(text: Column) -> Column:
    """Three arrays with an entry for each word: ``plain``, ``kind`` and ``loose``.

    ``plain`` is the hash of the word in lower case without outer marks, with
    <num> and <unit> for numbers and the units after them. A word with a
    capital letter is a name (kind 1) or, at the start of a sentence, may be
    one (2); others have kind 0. ``loose`` is ``plain`` without the names.
    """
    number, unit = F.xxhash64(F.lit("<num>")), F.xxhash64(F.lit("<unit>"))

    def is_number(w: Column) -> Column:
        return (F.ascii(w) < 58) & F.ascii(F.ltrim(w, F.lit("($+-"))).between(48, 57)

    def plain(bare: Column) -> Column:
        def one(w: Column, i: Column) -> Column:
            is_unit = (i > 0) & is_number(F.get(bare, i - 1)) & w.isin(*UNITS)
            return F.when(is_number(w), number).when(is_unit, unit).otherwise(F.xxhash64(w))

        return F.transform(bare, one)

    def with_kind(both: Column) -> Column:
        def one(w: Column, i: Column) -> Column:
            hashed = F.get(both["plain"], i)
            return F.when((F.lower(w) == w) | (hashed == number) | (hashed == unit), 0).when(_opens(both["words"], i), 2).otherwise(1)

        return _record(plain=both["plain"], kind=F.transform(both["words"], one))

    def with_loose(both: Column) -> Column:
        loose = F.transform(both["plain"], lambda p, i: F.when(F.get(both["kind"], i) == 0, p).otherwise(F.lit(0)))
        return _record(plain=both["plain"], kind=both["kind"], loose=loose)

    words = _record(plain=_let(_split(F.lower(text), _OUTER), plain), words=words_of(text))
    return _let(_let(words, with_kind), with_loose)


def _pair_slot(hashes: Column, at: Column) -> Column:
    """Slot of the pair of words that starts at a place, counted from 1."""
    return F.pmod(F.xxhash64(F.get(hashes, at - 1), F.get(hashes, at)), F.lit(PAIR_SLOTS)).cast("int")


def template_windows(text: Column, *sizes: int | Column, begins: bytes | None = None) -> Column:
    """Every window of as many words as one of ``sizes`` says, as (at, plain, loose, slots).

    A single word is a window only where it is the whole text. ``slots`` are
    those of the window's first two words. Given ``begins``, with a 1 for each
    slot that matters, the other windows are left out.

    ``plain`` is the hash of the words in lower case, so text in capitals or in
    title case reads like any other. In ``loose`` names may be exchanged, also
    at the start of a sentence. Where half of the words or more are names, or
    a quarter or less are surely none, the others say too little about where
    the window comes from, and it is null.
    """

    def windows(by: Column, size: Column) -> Column:
        n_words = F.size(by["plain"])

        def one(at: Column) -> Column:
            no_names = F.array_remove(F.slice(by["kind"], at, size), 1)
            telling = (2 * F.size(no_names) > size) & (4 * F.size(F.array_remove(no_names, 2)) > size)
            loose = F.when(telling, F.xxhash64(F.slice(by["loose"], at, size)))
            slots = {} if begins else {"slots": F.array(_pair_slot(by["plain"], at), _pair_slot(by["loose"], at))}
            return _record(at=at - 1, plain=F.xxhash64(F.slice(by["plain"], at, size)), loose=loose, **slots)

        def matters(at: Column) -> Column:
            marked = [F.substring(F.lit(begins), _pair_slot(by[kind], at) + 1, F.lit(1)) == F.lit(b"\x01") for kind in ("plain", "loose")]
            return marked[0] | marked[1]

        places = F.sequence(F.lit(1), F.greatest(n_words - size + 1, F.lit(1)))
        places = F.filter(places, matters) if begins else places
        return F.when((n_words >= size) & ((size > 1) | (n_words == 1)), F.transform(places, one))

    def all_windows(by: Column) -> Column:
        found = [windows(by, size if isinstance(size, Column) else F.lit(size)) for size in sizes]
        return found[0] if len(found) == 1 else F.flatten(F.array_compact(F.array(*found)))

    return _let(canonical(text), all_windows)


def _hashes() -> Column:
    """One row for each different hash of a window."""
    return F.explode(F.when(F.col("loose") != F.col("plain"), F.array("plain", "loose")).otherwise(F.array("plain"))).alias("hash")


def contaminated(
    documents: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text", window: int = 8, share: float = 0.3, passage: int = 30
) -> DataFrame:
    """Documents that hold a benchmark item: columns ``key``, ``item``, ``matched_share`` and ``verbatim``.

    ``matched_share`` is the part of the item's windows that the document has
    with consistent values. It is at least ``share``, or the document has as
    many windows as a copied passage of ``passage`` words; ``verbatim`` says
    that no value was exchanged. An item shorter than a window is one window of
    its own length. Up to half a window it matches only with its own values,
    and a single word only a document of that word. Null and empty texts match
    nothing.
    """
    asked = items.select(F.col(item).alias("item"), F.col(item_text).alias("text"), words_of(item_text).alias("item_words")).filter(F.size("item_words") > 0)
    asked = checkpointed(asked.withColumn("spots", template_windows(F.col("text"), F.least(F.size("item_words"), F.lit(window)))).drop("text"))
    sizes = _record(words=F.least(F.size("item_words"), F.lit(window)), all=F.size("spots"), loose=F.size(F.filter("spots", lambda s: s["loose"].isNotNull())))
    wanted = asked.select("item", sizes.alias("windows"), F.inline("spots")).drop("slots")
    wanted = wanted.select("item", "windows", _record(at=F.col("at"), loose=F.col("loose").isNotNull()).alias("item_at"), _hashes())
    n_wanted, lengths = wanted.agg(F.count("*"), F.collect_set("windows.words")).first()
    if n_wanted <= BROADCAST_WINDOWS:
        wanted = F.broadcast(wanted)
    # Most windows of a document begin with words that begin no item's window; only the others are hashed whole.
    begins = bytearray(PAIR_SLOTS)
    for (slot,) in asked.select(F.explode(F.flatten("spots.slots"))).distinct().collect():
        begins[slot] = 1
    texts = documents.select(F.col(key).alias("doc"), F.col(text).alias("text"))
    held = texts.select("doc", F.inline(template_windows(F.col("text"), *sorted(lengths or [window]), begins=bytes(begins))))
    held = held.select("doc", F.col("at").alias("doc_at"), _hashes())
    # One row for each place where an item lies over a document.
    placed = (
        held.join(wanted, "hash")
        .groupBy("doc", "item", "windows", (F.col("doc_at") - F.col("item_at.at")).alias("shift"))
        .agg(F.collect_set("item_at").alias("at"))
    )
    placed = checkpointed(placed)
    if (placed.agg(F.sum(F.size("at"))).first()[0] or 0) <= BROADCAST_WINDOWS:
        placed = F.broadcast(placed)
    # Values are compared in the few documents that matched.
    matched = texts.join(placed, "doc").withColumn("words", words_of("text")).join(asked.select(F.col("item").alias("asked"), "item_words"), F.col("item") == F.col("asked"))

    def value(words: Column, at: Column) -> Column:
        return F.btrim(F.lower(F.get(words, at)), F.lit(_MARKS))

    covered = F.array_distinct(F.flatten(F.transform("at.at", lambda a: F.sequence(a, a + F.col("windows.words") - 1))))
    pairs = F.transform(
        covered,
        lambda i: _record(
            at=i, opens=_opens(F.col("item_words"), i), item=value(F.col("item_words"), i), doc=value(F.col("words"), i + F.col("shift"))
        ),
    )
    compared = checkpointed(matched.select("doc", "item", "windows", "at", pairs.alias("pairs")))
    # The first word of a sentence may be no name; where it disagrees with the rest, only the windows over it are no match.
    firm = F.array_distinct(F.transform(F.filter("pairs", lambda p: ~p["opens"]), lambda p: _record(item=p["item"], doc=p["doc"])))
    astray = F.filter("pairs", lambda p: p["opens"] & F.exists("pairs", lambda q: (q["item"] == p["item"]) & (q["doc"] != p["doc"])))
    compared = compared.withColumns({"firm": firm, "astray": F.transform(astray, lambda p: p["at"])})
    compared = compared.withColumn("at", F.filter("at", lambda a: ~F.exists("astray", lambda i: i.between(a["at"], a["at"] + F.col("windows.words") - 1))))
    consistent = F.size(F.array_distinct("firm.item")) == F.size("firm")
    exchanged = F.exists("pairs", lambda p: (p["item"] != p["doc"]) & ~F.array_contains("astray", p["at"]))
    found = (
        compared.filter(consistent & (~exchanged | (2 * F.col("windows.words") > window)))
        .select("doc", "item", "windows", F.explode("at").alias("at"), exchanged.alias("exchanged"))
        .groupBy("doc", "item", "windows")
        .agg(
            F.count_distinct("at").alias("all"),
            F.count_distinct(F.when(F.col("at.loose"), F.col("at.at"))).alias("loose"),
            F.max("exchanged").alias("exchanged"),
        )
    )
    # A copy with other names can only have the windows that are not mostly names.
    matched_share = F.greatest(F.col("all") / F.col("windows.all"), F.try_divide("loose", "windows.loose"))
    return found.filter((matched_share >= share) | (F.col("all") > passage - window)).select(
        F.col("doc").alias(key), F.col("item").alias(item), matched_share.alias("matched_share"), (~F.col("exchanged")).alias("verbatim")
    )
