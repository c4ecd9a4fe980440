"""Companies that are recorded under several customer ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.store import work_root
from .staging import SUM_MONEY


def folded(text: Column) -> Column:
    """Text in lower case, without outer spaces and with single inner ones; NULL if nothing is left."""
    return F.nullif(F.lower(F.regexp_replace(F.trim(text), " +", " ")), F.lit(""))


def smallest_linked(links: DataFrame) -> DataFrame:
    """Each id of ``links`` (``a``, ``b``) with the smallest id that any chain of links leads to.

    Links are pointed at ever smaller ids in two alternating steps: the larger
    neighbours of an id are tied to its smallest neighbour, then the smaller
    ones are. The links stay as many as they were, and long chains halve in
    every round. The rounds end when nothing changes.
    """
    work_root(links.sparkSession)  # rounds are cut at the shared checkpoint folder

    def tie(edges: DataFrame, larger: bool) -> DataFrame:
        if larger:
            edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        tied = edges.join(least, "a")
        if larger:
            moved = tied.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        else:
            moved = tied.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
                tied.select("a", F.col("least").alias("b"))
            )
        return moved.filter("a <> b").distinct()

    def state(edges: DataFrame):
        return edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    edges = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while (now := state(edges)) != before:
        before = now
        edges = tie(tie(edges, larger=True), larger=False).checkpoint()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("smallest"))


def customer_groups(customers: DataFrame, balances: DataFrame) -> DataFrame:
    """Customers that share a name or an email, directly or through others, and what each group owes.

    Every name and email ties its customers to the smallest id among them, so
    links are no more than customers have names and emails.
    """
    values = F.array(F.struct(F.lit("name"), folded(F.col("display_name")).alias("text")), F.struct(F.lit("email"), folded(F.col("email")).alias("text")))
    named = customers.select("customer_id", F.explode(values).alias("value")).filter("value.text IS NOT NULL")
    first = named.groupBy("value").agg(F.min("customer_id").alias("b"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    links = named.join(first, "value").select(F.col("customer_id").alias("a"), "b")
    smallest = smallest_linked(links).withColumnRenamed("id", "customer_id")
    grouped = balances.join(smallest, "customer_id", "left").select(
        "customer_id", F.coalesce("smallest", "customer_id").alias("group_id"), "balance"
    )
    totals = grouped.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"), F.sum("balance").cast(SUM_MONEY).alias("group_balance"))
    return grouped.join(totals, "group_id").select("customer_id", "group_id", "group_size", "group_balance")
