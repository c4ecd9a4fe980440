"""Overdue-risk outputs: predictions, the linked invoice facts and work lists.

The prediction rules (tier, delay, financing cost) take a probability column,
so they apply alike to classifier scores and to deterministic stand-in scores
used to check the rules exactly.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.rules import estimated_delay_days, risk_tier
from ..sources.store import work_root
from .measures import SUM_MONEY, Slicers

PROBABILITY = "decimal(5,4)"


def stand_in_probability(invoice_id: Column) -> Column:
    """Deterministic stand-in score ((id x 37) mod 100) / 100, for exact rule checks."""
    k = invoice_id.try_cast("bigint")
    return (F.pmod(k * F.lit(37), F.lit(100)).cast("decimal(5,0)") / F.lit(100)).cast(PROBABILITY)


def financing_cost(balance: Column, annual_rate: Column) -> Column:
    """Daily cost of carrying ``balance`` at ``annual_rate``, half-even to cents.

    Decimal arithmetic keeps the half-cent cases exact before rounding.
    """
    rate = annual_rate.cast("decimal(12,8)")
    return F.bround(balance.cast("decimal(18,2)") * rate / F.lit(365).cast("decimal(3,0)"), 2).cast("decimal(10,2)")


def predictions(scored: DataFrame, current_rate: Column, probability: str = "p") -> DataFrame:
    """Prediction rows from scored candidates.

    ``scored`` has invoice_id, customer_id, balance and a probability
    column; ``current_rate`` is the latest annual bank rate (a scalar).
    """
    p = F.col(probability).cast(PROBABILITY)
    return scored.select(
        "invoice_id",
        "customer_id",
        p.alias("overdue_probability"),
        risk_tier(p).alias("risk_tier"),
        estimated_delay_days(p).alias("estimated_delay_days"),
        financing_cost(F.col("balance"), current_rate).alias("implicit_cost_at_current_rate"),
        *[c for c in scored.columns if c == "top_risk_factor"],
    )


def invoice_facts(detail: DataFrame, preds: DataFrame) -> DataFrame:
    """Invoice detail linked one-to-one with its prediction (NULL when unscored)."""
    p = preds.select(
        "invoice_id",
        "overdue_probability",
        "risk_tier",
        "estimated_delay_days",
        "implicit_cost_at_current_rate",
        *[c for c in preds.columns if c == "top_risk_factor"],
    )
    return detail.select(
        "invoice_id", "customer_id", "customer_name", "invoice_date", "status", "balance", "aging_bucket"
    ).join(p, "invoice_id", "left")


def apply_slicers(df: DataFrame, slicers: Slicers, date_col: str = "invoice_date") -> DataFrame:
    """Rows meeting the report slicers.

    The date slicer reaches every table through its own date column (invoice
    date for invoices, the month for cash, sales and forecast tables).
    Status, risk-tier and scenario slicers reach only tables that carry those columns;
    a tier slicer drops unscored rows.
    """
    cond = slicers.date_filter(date_col)
    if "status" in df.columns:
        cond = cond & slicers.status_mask()
    if "risk_tier" in df.columns:
        cond = cond & slicers.tier_mask()
    if "scenario" in df.columns and slicers.scenarios is not None:
        cond = cond & F.col("scenario").isin(*slicers.scenarios)
    return df.filter(cond)


def sliced_tables(facts: DataFrame, by_invoice: dict[str, DataFrame], by_month: dict[str, tuple[DataFrame, str, str]], slicers: Slicers) -> DataFrame:
    """Rows and totals that remain of every report table under the same slicers.

    Tables with an ``invoice_id`` are linked to the invoice facts: a row stays
    if its invoice does, and counts with that invoice's balance. The others
    are given with their month and amount columns and obey only the slicers
    that they have a column for.
    """
    left = apply_slicers(facts, slicers).select("invoice_id", "balance")
    parts = {name: (table.select("invoice_id").join(left, "invoice_id"), "balance") for name, table in by_invoice.items()}
    parts |= {name: (apply_slicers(table, slicers, month), amount) for name, (table, month, amount) in by_month.items()}
    counted = [
        rows.agg(F.count(F.lit(1)).alias("row_count"), F.sum(amount).cast(SUM_MONEY).alias("total")).select(F.lit(name).alias("table_name"), "*")
        for name, (rows, amount) in parts.items()
    ]
    return reduce(DataFrame.unionByName, counted)


def global_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Exact 1-based position of every row in a total order, computed distributed.

    The rows are range-partitioned on the order and sorted within each
    partition, so partition i holds the i-th slice of the order. Positions
    inside a partition come from ``monotonically_increasing_id``; partition
    sizes (one small row per partition) give each partition's offset. The
    sorted rows are checkpointed first so both passes see the same layout.
    """
    work_root(df.sparkSession)  # checkpoints go to the session's shared folder
    laid_out = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_id", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = laid_out.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"), F.min("_id").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", "_first", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    # One row per partition: bounded by the partition count, safe to broadcast.
    return (
        laid_out.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_id") - F.col("_first") + 1).cast("bigint"))
        .drop("_part", "_id", "_first", "_offset")
    )


def collections_priority(facts: DataFrame) -> DataFrame:
    """Scored invoices still owing money, ranked by probability then invoice id."""
    work = facts.filter((F.col("balance") > 0) & F.col("overdue_probability").isNotNull())
    ranked = global_rank(
        work.select(
            "invoice_id",
            "customer_id",
            "balance",
            "overdue_probability",
            "risk_tier",
            *[c for c in facts.columns if c == "top_risk_factor"],
        ),
        [F.col("overdue_probability").desc(), F.col("invoice_id").asc()],
        "priority_rank",
    )
    cols = ["priority_rank", "invoice_id", "customer_id", "balance", "overdue_probability", "risk_tier"]
    return ranked.select(*cols, *[c for c in ranked.columns if c == "top_risk_factor"])


def threshold_metrics(scored: DataFrame, score: str = "p", label: str = "label", threshold: float = 0.5) -> DataFrame:
    """AUC (ties count half) and accuracy at a threshold, without a global sort.

    Rows are counted per distinct score and class; the area is a sum over
    score groups of (negatives below + half the tied negatives) per
    positive, which needs one running count over the distinct scores. Use it
    for discrete scores such as 4-place probabilities (at most 10,001
    groups); continuous scores go through MLlib's distributed evaluator.
    """
    per_score = scored.groupBy(F.col(score).alias("_s")).agg(
        F.count_if(F.col(label) == 1).alias("_pos"),
        F.count_if(F.col(label) != 1).alias("_neg"),
        F.count_if((F.col(score) >= threshold) == (F.col(label) == 1)).alias("_correct"),
    )
    below = Window.orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    area = per_score.withColumn("_neg_below", F.coalesce(F.sum("_neg").over(below), F.lit(0)))
    agg = area.agg(
        F.sum(F.col("_pos") * (F.col("_neg_below") + F.col("_neg") * 0.5)).alias("_hits"),
        F.sum("_pos").alias("_p"),
        F.sum("_neg").alias("_n"),
        F.sum("_correct").alias("_correct"),
    )
    total = F.col("_p") + F.col("_n")
    return agg.select(
        F.when((F.col("_p") > 0) & (F.col("_n") > 0), F.col("_hits") / (F.col("_p") * F.col("_n")))
        .cast("double")
        .alias("auc_roc"),
        F.when(total > 0, F.col("_correct") / total).cast("double").alias("accuracy"),
        F.coalesce(total, F.lit(0)).cast("bigint").alias("evaluated_rows"),
    )
