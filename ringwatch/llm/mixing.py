"""Mix documents of several sources so that each source gives its share of words.

A source that must give more words than it holds is read whole as many times
as fit (complete epochs); the words still missing come from a weighted sample
of it. The sample follows Efraimidis and Spirakis: every document gets an
exponential key divided by its weight, and documents enter in order of their
keys until the words are reached. All of it is DataFrame work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ringwatch.session import materialize

BLANK = " \t\n\x0b\x0c\r"
MOST_WEIGHT = 100.0


def word_count(text: str | Column) -> Column:
    """Words of a text (null: 0): each word and the blanks after it become one character."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANK))
    marks = F.regexp_replace(trimmed, r"[^\x20\x09-\x0D]++[\x20\x09-\x0D]*+", "x")
    return F.length(marks).cast("bigint")


def letter_weight(text: str | Column) -> Column:
    """A plain quality weight from 1 to 10: the share of letters and blanks in a text, squared.

    Prose lies near 10; tables, markup and symbol noise are drawn later.
    """
    whole = F.coalesce(text, F.lit(""))
    clean = F.length(F.regexp_replace(whole, r"[^\p{L}\p{M}\s]++", ""))
    return 1 + 9 * F.pow(F.coalesce(F.try_divide(clean, F.length(whole)), F.lit(0.0)), F.lit(2))


def source_targets(sizes: DataFrame, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Add ``target`` to ``sizes`` (source_size, weight): how many words each source gives.

    ``share`` times all words are dealt by weight, no source giving more than
    ``most`` times its size; what is cut off goes to the others by weight. With
    sources sorted by size over weight, the first k are capped for some k, and
    the words per weight left for the others are largest at that very k. One
    row per source, so a single ordered window is enough.
    """
    by_room = Window.orderBy(F.col("source_size") / F.col("weight"), "source").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    before = lambda c: F.coalesce(F.sum(c).over(by_room), F.lit(0))
    words = F.sum("source_size").over(everything) * share - before("source_size") * most
    level = words / (F.sum("weight").over(everything) - before("weight"))
    levels = sizes.withColumn("level", level).withColumn("level", F.max("level").over(everything))
    target = F.least(F.col("source_size") * F.lit(most), F.col("level") * F.col("weight"))
    return levels.withColumn("target", target.cast("double")).drop("level")


def mixed_documents(
    docs: DataFrame,
    weights: tuple[float, ...] = (3.0, 1.0, 2.0),
    share: float = 1.5,
    most: float = 2.0,
    quality: Column | None = None,
    seed: int = 13,
) -> DataFrame:
    """How many words the mix takes of every document of ``docs`` (doc_id, text, source).

    Sources in code-point order, null last, weigh ``weights``, repeated as often
    as needed. ``quality`` is each document's weight in the draw, moved into 1
    to 100 (null: 1; default ``letter_weight``). Returns ``doc_id``, ``source``,
    ``size`` (words), ``source_size``, ``target`` and ``taken``. The last
    document drawn gives only the words still missing, from its start, so each
    source meets its target to the word. A null or empty text has no words and
    gives none. Repeated rows count one by one; rows without an id are drawn by
    their text. Other columns are ignored, and the draw depends on ``seed`` and
    the documents alone.

    To place a document, the keys of a source of n documents are cut into about
    sqrt(n) ranges of sqrt(n) documents. Sums per range tell which range the
    sample ends in, and only that range is put in order, so no source is ever
    sorted whole.
    """
    chosen = letter_weight("text") if quality is None else quality
    weight = F.least(F.greatest(F.coalesce(chosen.cast("double"), F.lit(1.0)), F.lit(1.0)), F.lit(MOST_WEIGHT))
    even = (F.xxhash64(F.lit(seed), F.coalesce(F.col("doc_id").cast("string"), F.col("text"))).bitwiseAND((1 << 52) - 1) + 0.5) / float(1 << 52)
    rows = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size"), (-F.ln(even) / weight).alias("key"))
    )

    totals = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    numbered = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    sources = materialize(
        source_targets(numbered, share, most)
        .withColumn("epochs", epochs)
        .withColumn("missing", F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("bigint"))
        .withColumn("ranges", F.ceil(F.sqrt("documents")))
        .drop("documents", "weight")
    )

    # 1 - exp(-key) spreads the keys of documents of weight 1 evenly over 0 to 1.
    part = F.floor((1 - F.exp(-F.col("key"))) * F.col("ranges")).alias("range")
    with_source = lambda table: rows.join(table.withColumnRenamed("source", "from"), F.col("source").eqNullSafe(F.col("from"))).drop("from")
    by_range = with_source(sources).groupBy("source", part).agg(F.sum("size").alias("words"), F.first("missing").alias("missing"))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    filled = by_range.withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
    ends = (F.col("before") < F.col("missing")) & (F.col("before") + F.col("words") >= F.col("missing"))
    last = filled.where(ends).select(F.col("source").alias("from"), F.col("range").alias("last_range"), "before")
    # One row per source in a table of known size, so documents need no shuffle to meet it.
    cuts = materialize(sources.join(last, F.col("source").eqNullSafe(F.col("from")), "left").drop("from"))
    found = with_source(cuts).withColumn("range", part)

    in_last = F.col("range") == F.col("last_range")
    order = Window.partitionBy("source").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("missing") - F.col("before") - F.coalesce(F.sum("size").over(order), F.lit(0))
    cut = found.where(in_last).withColumn("drawn", F.greatest(F.least(left, F.col("size")), F.lit(0)))
    whole = found.where(~F.coalesce(in_last, F.lit(False))).withColumn(
        "drawn", F.when(F.col("range") < F.col("last_range"), F.col("size")).otherwise(0)
    )
    taken = (F.col("epochs") * F.col("size") + F.col("drawn")).cast("bigint").alias("taken")
    return whole.unionByName(cut).select("doc_id", "source", "size", "source_size", "target", taken)
