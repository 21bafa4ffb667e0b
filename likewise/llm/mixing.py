"""Mixing sources to target weights by weighted fair queueing.

Each source is a queue of its documents in a shuffled order.  A document's
virtual finish time is the number of words its source has served by then,
divided by the source's target: time 1 is when the source has reached it.
Taking all queues in order of that time and stopping when the whole budget is
used serves every source in proportion to its target at any moment.  A source
whose target exceeds its size is served again from the start.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from likewise.llm.running import running_total

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[float, ...], budget: float, most: float) -> DataFrame:
    """Targets of sources given as ``source`` and ``source_size``.

    ``weights`` are dealt to the sources in order of their names (null last),
    again and again.  The sources share ``budget`` times the size of all by
    weight, but none gets more than ``most`` times its own size; what is over
    is shared among the others by weight.  The capped sources are the first in
    order of ``size / weight``, so one running sum finds them.
    """
    order = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    dealt = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                         ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    weighed = sizes.withColumn("weight", dealt)
    limit = F.lit(float(most)) * F.col("source_size")
    everything = Window.partitionBy()
    by_limit = Window.orderBy(limit / F.col("weight"), F.col("source").isNull(), "source")
    upto = by_limit.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.lit(float(budget)) * F.sum("source_size").over(everything)
    weight_left = F.sum("weight").over(everything) - F.sum("weight").over(upto) + F.col("weight")
    budget_left = total - F.sum(limit).over(upto) + limit
    level = (weighed.withColumn("_limit", limit)
             .withColumn("_level", budget_left / weight_left)  # words per weight if this and later sources share
             .withColumn("_capped", F.col("_limit") <= F.col("_level") * F.col("weight")))
    # The level falls after the first source that is not capped, so the highest such level is the true one.
    share = F.max(F.when(~F.col("_capped"), F.col("_level"))).over(everything)
    return (level.withColumn("_share", share)
            .withColumn("target", F.when(F.col("_capped"), F.col("_limit")).otherwise(F.col("_share") * F.col("weight")))
            .select("source", "source_size", "target"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), budget: float = 1.5, most: int = 2, *,
                id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
                size: Column | None = None, order_by: list[str] | None = None) -> DataFrame:
    """Words that a mix takes from each document.

    Returns one row per input row: the id, ``size`` (words, or the given
    expression), ``source_size``, ``target`` (of its source) and ``taken``, the
    words the mix takes with repeats counted, and ``finish_time``, when the
    document's first pass ends.  Rows come in that order.  Targets add up to the
    budget, so it is used up at time 1, when every source has reached its own;
    the document that a source is then at is cut there.  A null text has no words;
    null is a source of its own.  The order depends on ids alone, or on the
    columns ``order_by``, so reruns agree; repeated rows count as documents of
    their own.
    """
    words = F.coalesce(F.regexp_count(F.col(text_column), F.lit(WORD)), F.lit(0)).cast("long") if size is None else size
    order = [F.col(c).cast("string") for c in order_by or [id_column]]
    rows = docs.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"), words.alias("size"),
                       F.xxhash64(F.lit("mix"), *order).alias("_shuffled"))
    # One small row per document is kept, so the texts are read once.
    rows = rows.checkpoint()
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, budget, most)
    queued = running_total(rows, ["source"], "_shuffled", F.col("size"), "_served")
    joined = (queued.withColumnRenamed("source", "_source")
              .join(targets, F.col("_source").eqNullSafe(F.col("source"))))
    # Pass k serves a document from k source sizes on; its part before the target is taken.
    taken = F.lit(0).cast("long")
    for k in range(most):
        served = F.col("_served") + k * F.col("source_size")
        taken = taken + F.greatest(F.lit(0), F.least(F.col("size"), F.floor("target") - served))
    finish = F.coalesce((F.col("_served") + F.col("size")) / F.expr("nullif(target, 0)"), F.lit(0.0))
    return (joined.select(F.col("id").alias(id_column), "size", "source_size", "target",
                          taken.cast("long").alias("taken"), finish.alias("finish_time"))
            .repartitionByRange("finish_time").sortWithinPartitions("finish_time"))


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), budget: float = 1.5, most: int = 2, *,
                    id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
                    order_by: list[str] | None = None) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, cut where the mix stops in it.

    Returns the input's columns; the words of a cut text are joined by single
    spaces.  Documents of which nothing is taken go; a document without words
    costs nothing and stays once.  Ids must be unique.
    """
    plan = mix_sources(docs, weights, budget, most, id_column=id_column, text_column=text_column,
                       source_column=source_column, order_by=order_by)
    plan = plan.select(F.col(id_column).alias("mixed"), "size", "taken")
    # The input's own columns travel in one struct, where their names can't clash with others.
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    copies = (rows.join(plan, F.col("doc")[id_column].eqNullSafe(F.col("mixed"))).where("taken > 0 OR size = 0")
              .withColumn("repeat", F.explode(F.sequence(F.lit(0), F.greatest(
                  F.lit(0), F.ceil(F.col("taken") / F.expr("nullif(size, 0)")).cast("int") - 1)))))
    left = F.least(F.col("size"), F.col("taken") - F.col("repeat") * F.col("size"))
    whole = F.col("doc")[text_column]
    cut = F.array_join(F.slice(F.regexp_extract_all(whole, F.lit(WORD), F.lit(0)), 1, left.cast("int")), " ")
    text = F.when(left < F.col("size"), cut).otherwise(whole)
    return copies.select(*[(text if c == text_column else F.col("doc")[c]).alias(c) for c in docs.columns])
