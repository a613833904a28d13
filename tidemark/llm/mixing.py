"""Mixing sources to target weights by dependent rounding.

Every source gets a target number of words; its documents then all have the
same expected number of copies, target / size, which is rarely a whole number.
The fractional parts are rounded by the pivotal method: two documents meet, and
a random amount of words moves from one to the other until one of them has a
whole number of copies. Each document keeps its expected number, and the words
of a source stay at its target but for the last document left over.

Documents meet in groups of bounded size. Each group leaves one document with a
fraction, and these meet again in the next level of a reduction tree, so a
source of any size is rounded in parallel, in a few levels.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import WORD, free_name, stored
from tidemark.operators.ordinal import number_rows
from tidemark.sources.tables import read_table

MOST_COPIES = 3
#: Documents that meet in one task of a level.
FAN_IN = 256


def source_targets(sizes: DataFrame, weights: int = 3, most_copies: int = MOST_COPIES) -> DataFrame:
    """(source, source_size, target): how many words each source should give.

    The sources, in code point order with null last, weigh 1, 2, ... ``weights``
    and again from 1. All words together are shared out by weight. No source
    gives more than ``most_copies`` times its words; what it can't give is
    shared out among the others until none is above its limit. Only sums reach
    the driver, so there may be any number of sources.
    """
    totals = stored(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "mixing")
    order = [F.col("source").asc_nulls_last()]
    weighed = stored(
        number_rows(totals, order, name="place").select(
            "source", "source_size", (F.col("place") % weights + 1).alias("weight")
        ),
        "mixing",
    )
    limit = F.col("source_size") * most_copies
    words, rate, full = weighed.agg(F.sum("source_size")).first()[0] or 0, 0.0, -1
    while True:
        at_limit = limit <= F.col("weight") * rate
        now, given, weight = weighed.agg(
            F.count_if(at_limit),
            F.sum(F.when(at_limit, limit).otherwise(0)),
            F.sum(F.when(at_limit, 0).otherwise(F.col("weight"))),
        ).first()
        if now == full or not weight:
            break
        rate, full = (words - given) / weight, now
    target = F.least(limit.cast("double"), F.col("weight") * F.lit(rate))
    return weighed.select("source", "source_size", target.alias("target"))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` applied to ``value``, which is evaluated once."""
    return F.transform(F.array(value), use)[0]


def _moved(doc: Column, words: Column, whole: Column) -> Column:
    """``doc`` with ``words`` more expected words; ``whole`` is its share if it became whole."""
    return doc.withField("share", F.coalesce(whole, doc["share"] + words / doc["size"]))


def _meet(state: Column, new: Column) -> Column:
    """Let the document that still has a fraction meet a new one.

    Words move one way or the other, with chances that leave both expectations
    as they were, until one of the two has share 0 or 1; that one is done.
    """
    kept = state["kept"]
    room, held = (1 - kept["share"]) * kept["size"], kept["share"] * kept["size"]
    new_room, new_held = (1 - new["share"]) * new["size"], new["share"] * new["size"]
    draw = F.pmod(F.xxhash64(kept["order"], new["order"]), F.lit(1 << 40)) / float(1 << 40)
    up, down = F.least(room, new_held), F.least(held, new_room)
    none = F.lit(None).cast("double")

    def pair(move: Column) -> Column:
        rises = move["draw"] * (move["up"] + move["down"]) < move["down"]
        gains = F.struct(
            _moved(kept, move["up"], F.when(room <= new_held, 1.0)).alias("kept"),
            _moved(new, -move["up"], F.when(new_held <= room, 0.0)).alias("new"),
        )
        gives = F.struct(
            _moved(kept, -move["down"], F.when(held <= new_room, 0.0)).alias("kept"),
            _moved(new, move["down"], F.when(new_room <= held, 1.0)).alias("new"),
        )
        return F.when(rises, gains).otherwise(gives)

    def sorted_out(both: Column) -> Column:
        first = both["kept"]["share"].isin(0.0, 1.0)
        return F.struct(
            F.when(first, both["new"]).otherwise(both["kept"]).alias("kept"),
            F.concat(state["done"], F.array(F.when(first, both["kept"]).otherwise(both["new"]))).alias("done"),
        )

    unmoved = F.struct(_moved(kept, F.lit(0.0), none).alias("kept"), _moved(new, F.lit(0.0), none).alias("new"))
    met = _let(F.struct(draw.alias("draw"), up.alias("up"), down.alias("down")), pair)
    return _let(F.when(kept["share"].isin(0.0, 1.0), unmoved).otherwise(met), sorted_out)


def _round_level(items: DataFrame, keys: list[str]) -> DataFrame:
    """Let the documents of each group meet one after the other."""
    groups = items.groupBy(keys).agg(F.array_sort(F.collect_list("item")).alias("items"))
    start = F.struct(F.col("items")[0].alias("kept"), F.slice("items", 1, 0).alias("done"))
    rest = F.slice("items", F.lit(2), F.size("items"))
    return groups.select(*keys, F.aggregate(rest, start, _meet).alias("state"))


def mix_sources(docs: DataFrame, weights: int = 3, most_copies: int = MOST_COPIES, seed: int = 0) -> DataFrame:
    """How often each document of ``docs`` (doc_id, source, size) goes into the mix.

    Returns doc_id, source, size, source_size, target and copies, from 0 to
    ``most_copies``. Rows equal in doc_id and source count as one document, with
    the sum of their sizes. Null sizes count as 0; documents without words are
    rounded on their own, and once each if their whole source has no words. The
    same input gives the same result on every run.
    """
    units = docs.groupBy("doc_id", "source").agg(F.coalesce(F.sum("size"), F.lit(0)).alias("size"))
    units = stored(units, "mixing")
    targets = source_targets(units, weights, most_copies).withColumnRenamed("source", "_source")
    order = F.xxhash64(F.lit(seed), "doc_id", "source")
    expected = F.coalesce(F.try_divide("target", "source_size"), F.lit(1.0))
    planned = units.join(targets, F.col("source").eqNullSafe(F.col("_source"))).select(
        "doc_id", "source", "size", "source_size", "target", order.alias("order"), expected.alias("expected")
    )
    whole = F.floor("expected").cast("int")
    share = F.col("expected") - whole
    alone = (F.col("size") == 0) | (share == 0)
    by_draw = F.pmod("order", F.lit(1 << 40)) / float(1 << 40) < share
    source = ["source", "source_size", "target"]
    result = ["doc_id", *source, "size", "copies"]
    finished = [planned.where(alone).withColumn("copies", whole + by_draw.cast("int")).select(result)]

    buckets = -(-units.count() // FAN_IN)
    item = F.struct("order", "doc_id", "size", whole.alias("copies"), share.alias("share"))
    items = planned.where(~alone).select(*source, F.pmod("order", F.lit(max(1, buckets))).alias("bucket"), item.alias("item"))
    while True:
        level = stored(_round_level(items, [*source, "bucket"]), "mixing")
        last = buckets <= 1
        done = F.col("state.done")
        if last:  # the one document left of a source is rounded by its own chance
            kept = F.col("state.kept")
            draw = F.pmod(F.xxhash64(kept["order"]), F.lit(1 << 40)) / float(1 << 40)
            done = F.concat(done, F.array(kept.withField("share", (draw < kept["share"]).cast("double"))))
        rounded = level.select(*source, F.explode(done).alias("d")).select(
            "d.doc_id", *source, "d.size", (F.col("d.copies") + F.col("d.share").cast("int")).alias("copies")
        )
        finished.append(rounded)
        if last:
            return reduce(DataFrame.unionByName, finished)
        buckets = -(-buckets // FAN_IN)
        items = level.select(*source, F.pmod("bucket", F.lit(buckets)).alias("bucket"), F.col("state.kept").alias("item"))


def _sized(docs: DataFrame) -> DataFrame:
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return docs.select("doc_id", "source", words.alias("size"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words each document gives to a mix of its source's weight."""
    mix = mix_sources(_sized(read_table(spark, folder, "documents")))
    taken = F.col("size") * F.col("copies")
    return mix.select("doc_id", "size", "source_size", "target", taken.alias("taken"), "source", "copies")


def repeat_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents of the mix: each row as often as its number of copies."""
    own_id, source, copies, copy = (free_name(docs, name) for name in ("mixed_id", "mixed_source", "copies", "copy"))
    mix = mix_sources(_sized(docs)).where("copies > 0").select(
        F.col("doc_id").alias(own_id), F.col("source").alias(source), F.col("copies").alias(copies)
    )
    joined = docs.join(mix, F.col("doc_id").eqNullSafe(F.col(own_id)) & F.col("source").eqNullSafe(F.col(source)))
    return joined.select(*docs.columns, F.explode(F.sequence(F.lit(1), F.col(copies))).alias(copy)).select(docs.columns)
