"""Mixing sources to target weights by weighted sampling without replacement.

Each source gets a token budget. As many complete epochs as fit into it come first;
the rest is filled with a weighted sample after Efraimidis and Spirakis: every
document draws an exponential key divided by its quality weight, and the smallest
keys enter until the budget is spent. Keys come from a hash, so reruns agree.

No source is sorted in one task. Keys fall into ordered bins, bins are summed, and
only the bin in which a budget runs out is sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.llm.common import column, fresh_name
from tillcast.session import ensure_checkpoint_dir

#: About so many documents fall into a bin.
BIN_ROWS = 10_000


def word_count(text: Column) -> Column:
    """Words of a text, parted by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def text_quality(text: Column) -> Column:
    """Quality weight from 0.1 to 1: lower the more characters are signs rather than prose."""
    signs = F.regexp_count(text.cast("string"), F.lit("[#*$%&|<>]"))
    return F.coalesce(F.greatest(F.lit(0.1), 1 - 5 * signs / F.greatest(F.length(text), F.lit(1))), F.lit(0.1))


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), epochs: float = 1.5,
                   most_epochs: float = 2.0) -> DataFrame:
    """Word budget of each source: adds ``target`` to (source, source_size).

    Sources, ordered by code point with null last, take the ``weights`` in turn and share
    ``epochs`` times all words. No target exceeds ``most_epochs`` times its source's size;
    what a capped source leaves is shared anew by weight. With r the cap per weight, the
    capped sources are the first in order of r, and the level at which the others stand
    follows from running sums, without repeated rounds.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    ranked = sizes.withColumn("weight", weight).withColumn("cap", most_epochs * F.col("source_size"))
    by_level = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    ranked = ranked.withColumns({
        "caps_before": F.coalesce(F.sum("cap").over(before), F.lit(0.0)),
        "weights_left": F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing)),
        "budget": epochs * F.sum("source_size").over(everything)})
    level = (F.col("budget") - F.col("caps_before")) / F.col("weights_left")
    # The level is right at the first source that it doesn't fill to its cap, and lower at later ones.
    open_level = F.max(F.when(level * F.col("weight") <= F.col("cap"), level)).over(everything)
    return ranked.withColumn("target", F.least("cap", F.coalesce(open_level * F.col("weight"), F.col("cap")))).select(
        "source", "source_size", "target")


def mix(docs: DataFrame, text_col: str = "text", source_col: str = "source", id_col: str = "doc_id",
        weights: Sequence[float] = (5, 2, 1), epochs: float = 1.5, most_epochs: float = 2.0,
        quality: Column | None = None, seed: int = 7) -> DataFrame:
    """What the mix takes of every document: (doc_id, size, source, source_size, target, taken).

    Sizes count words. ``taken`` counts words with repeats: complete epochs give each
    document its size once per epoch; the sample adds it once more, and the one document
    at which the budget runs out gives just the words that are missing. Every row counts,
    repeated ones too; documents without words take nothing. ``quality`` is the weight of
    a document in the sample, by default ``text_quality``.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    text = column(docs, text_col)
    # The row's own hash tells repeated ids apart; equal rows may swap places without any effect.
    draw = F.xxhash64(column(docs, id_col), column(docs, source_col), F.lit(seed))
    rows = docs.select(column(docs, id_col).alias("doc_id"), column(docs, source_col).cast("string").alias("source"),
                       word_count(text).alias("size"),
                       (quality if quality is not None else text_quality(text)).cast("double").alias("quality"),
                       ((F.shiftrightunsigned(draw, 11) + 0.5) / float(1 << 53)).alias("draw"))
    rows = rows.withColumn("quality", F.greatest("quality", F.lit(1e-9)))
    rows = rows.withColumn("key", -F.log("draw") / F.col("quality")).drop("draw").checkpoint()
    sizes = rows.groupBy("source").agg(F.sum("size").cast("double").alias("source_size"), F.count("*").alias("n"),
                                       F.avg("quality").alias("pace"))
    targets = source_targets(sizes.select("source", "source_size"), weights, epochs, most_epochs)
    targets = targets.join(sizes.select(F.col("source").alias("s"), "n", "pace"), F.expr("source <=> s")).drop("s")
    # Whole epochs, and what the sample has to add.
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0)
    targets = targets.withColumn("full", F.floor(ratio)).withColumn(
        "rest", F.round(F.col("target") - F.col("full") * F.col("source_size"))).withColumn(
        "bins", F.ceil(F.col("n") / BIN_ROWS)).withColumnRenamed("source", "s").checkpoint()

    # 1 - exp(-key) rises with the key and stays below 1, so equal steps of it are ordered bins;
    # the source's mean weight spreads them evenly.
    binned = rows.drop("quality").join(targets, F.expr("source <=> s")).drop("s", "n").withColumn(
        "bin", F.floor((1 - F.exp(-F.col("key") * F.col("pace"))) * F.col("bins"))).drop("pace")
    sums = binned.groupBy("source", "bin", "rest").agg(F.sum("size").alias("bin_size"))
    until = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    edges = sums.withColumn("reached", F.sum("bin_size").over(until)).where("reached > rest").groupBy("source").agg(
        F.min(F.struct("bin", (F.col("reached") - F.col("bin_size")).alias("before"))).alias("edge")).select(
        F.col("source").alias("s"), F.col("edge.bin").alias("edge"), F.col("edge.before").alias("before"))
    placed = binned.join(edges, F.expr("source <=> s"), "left").drop("s").withColumn(
        "place", F.when(F.col("edge").isNull() | (F.col("bin") < F.col("edge")), 0).when(
            F.col("bin") == F.col("edge"), 1).otherwise(2)).drop("bins")

    in_bin = Window.partitionBy("source").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    edge_rows = placed.where("place = 1").withColumn(
        "left", F.col("rest") - F.col("before") - F.coalesce(F.sum("size").over(in_bin), F.lit(0)))
    edge_rows = edge_rows.withColumn("extra", F.greatest(F.lit(0), F.least("left", "size")))
    others = placed.where("place != 1").withColumn(
        "extra", F.when(F.col("place") == 0, F.col("size")).otherwise(0).cast("double"))
    both = others.unionByName(edge_rows.drop("left"))
    return both.select("doc_id", "size", "source", F.col("source_size").cast("long").alias("source_size"), "target",
                       (F.col("full") * F.col("size") + F.col("extra")).cast("long").alias("taken"))


def first_words(text: Column, words: Column) -> Column:
    """The text up to the end of its given number of words."""

    @F.pandas_udf("binary")
    def cut(texts: pd.Series, counts: pd.Series) -> pd.Series:
        out = []
        for t, n in zip(texts, counts):
            parts = t.split(None, n)
            out.append(t[:len(t) - len(parts[n])].rstrip() if len(parts) > n else t)
        return pd.Series(out, dtype="object")

    return cut(F.coalesce(text.cast("string"), F.lit("")).cast("binary"), words).cast("string")


def apply_mix(docs: DataFrame, text_col: str = "text", source_col: str = "source", id_col: str = "doc_id",
              **options) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, with all its columns.

    A document that is taken in part comes once more with its first words only. Equal rows
    all come as often as the most taken of them.
    """
    taken = mix(docs, text_col, source_col, id_col, **options)
    names = {n: fresh_name(docs, n) for n in ("mix_id", "mix_source", "mix_size", "taken", "copy")}
    taken = taken.where("taken > 0").groupBy("doc_id", "source", "size").agg(F.max("taken").alias("taken"))
    taken = taken.toDF(names["mix_id"], names["mix_source"], names["mix_size"], names["taken"])
    size, copy = F.col(names["mix_size"]), names["copy"]
    rows = docs.join(taken, column(docs, id_col).eqNullSafe(F.col(names["mix_id"]))
                     & column(docs, source_col).cast("string").eqNullSafe(F.col(names["mix_source"]))
                     & (word_count(column(docs, text_col)) == size))
    left = F.col(names["taken"]) - size * F.col(copy)
    rows = rows.withColumn(copy, F.explode(F.sequence(F.lit(0), F.ceil(F.col(names["taken"]) / size).cast("int") - 1)))
    text = column(rows, text_col)
    whole, part = rows.where(left >= size), rows.where(left < size)
    cut = part.withColumn(text_col, first_words(column(part, text_col), left.cast("int")))
    return whole.select(*[column(whole, c) for c in docs.columns]).unionAll(
        cut.select(*[column(cut, c) for c in docs.columns]))
