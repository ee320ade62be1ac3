"""Mix sources to target weights by Sainte-Lague apportionment of equal blocks of words.

Every source gets a target of words. The target is dealt in equal blocks: first to sources,
then within each source to its shards, each time to the highest quotients
``weight / (2 * blocks + 1)``, so all quotas are whole numbers and add up. A shard holds a
bounded number of words in an order drawn from the seed; its blocks are taken from the front
of that order, and once more from the front when the quota exceeds the shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_REPEATS = 2
BLOCK_WORDS = 20
SHARD_WORDS = 1_000_000


def words(text: str | Column) -> Column:
    """The number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def apportion(parties: DataFrame, group: list[str], party: str, weight: str, seats: Column) -> DataFrame:
    """``parties`` with ``quota``: the seats of its group that each party gets when every seat
    goes to the highest quotient ``weight / (2 * quota + 1)``, ties to the first party.

    Rounding ``weight / divisor`` gives each party the seats it is sure of; only the few
    seats around that border are ranked.
    """
    whole = Window.partitionBy(*group) if group else Window.partitionBy(F.lit(0))
    total, count = F.sum(weight).over(whole), F.count("*").over(whole)
    share = F.when(total > 0, F.col(weight) / total).otherwise(0.0)
    parties = (parties.withColumns({"seats_": seats, "share_": share, "count_": count})
               .withColumn("sure_", F.greatest(F.lit(0), F.floor(F.col("share_") * (F.col("seats_") - F.col("count_") / 2) - 0.5)))
               .withColumn("most_", F.ceil(F.col("share_") * (F.col("seats_") + F.col("count_") / 2) + 1.5)))
    ranked = whole.orderBy(F.desc("quotient_"), F.col(party), "seat_")
    won = (parties.withColumn("left_", F.col("seats_") - F.sum("sure_").over(whole))
           .withColumn("seat_", F.explode(F.expr("sequence(sure_ + 1, most_)")))
           .withColumn("quotient_", F.col("share_") / (2 * F.col("seat_") - 1))
           .withColumn("won_", (F.row_number().over(ranked) <= F.col("left_")) & (F.col("share_") > 0)))
    kept = [c for c in parties.columns if c not in ("seats_", "share_", "count_", "sure_", "most_")]
    return (won.groupBy(*kept).agg((F.first("sure_") + F.sum(F.col("won_").cast("long"))).alias("quota")))


def source_targets(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                   most_repeats: float = MOST_REPEATS) -> DataFrame:
    """``sources`` (``source``, ``source_size``) with ``target``: ``share`` of all words, dealt by
    ``weights``, which repeat over the sources in code point order with null last. No target
    exceeds ``most_repeats`` times its source; the excess goes to the others by weight."""
    every = Window.partitionBy(F.lit(0))
    place = F.row_number().over(every.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (place % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * float(most_repeats)
    full_first = every.orderBy(F.col("limit_") / F.col("weight_"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("limit_").over(full_first.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    after = F.sum("weight_").over(full_first.rowsBetween(0, Window.unboundedFollowing))
    return (sources.withColumns({"weight_": weight, "limit_": limit})
            .withColumn("level_", (F.sum("source_size").over(every) * float(share) - before) / after)
            .withColumn("target", F.least("limit_", F.max("level_").over(every) * F.col("weight_")))
            .select("source", "source_size", "target"))


def mix(docs: DataFrame, seed: int = 0, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
        most_repeats: float = MOST_REPEATS, block_words: int = BLOCK_WORDS, shard_words: int = SHARD_WORDS) -> DataFrame:
    """``doc_id``, ``size``, ``source_size``, ``target`` (of the source) and ``taken`` (words the
    mix takes of the document, repeats counted) of every document. Texts without words, and
    null texts, have size 0 and give nothing."""
    return _deal(docs, seed, weights, share, most_repeats, block_words, shard_words).drop("text_hash_")


def _deal(docs: DataFrame, seed: int = 0, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
          most_repeats: float = MOST_REPEATS, block_words: int = BLOCK_WORDS, shard_words: int = SHARD_WORDS) -> DataFrame:
    """``mix`` with ``text_hash_``, which tells rows of one ``doc_id`` apart."""
    sized = stored(docs.select("doc_id", "source", words("text").alias("size"), F.xxhash64("text").alias("text_hash_")))
    sources = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most_repeats)
    total = F.sum("target").over(Window.partitionBy(F.lit(0)))
    sources = stored(apportion(sources, [], "source", "target", F.round(total / block_words))
                          .withColumn("shards", F.ceil((F.col("source_size") + 1) / shard_words)))
    dealt = (sized.alias("d").join(sources.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")))
             .select("d.*", "s.source_size", "s.target", "s.quota", "s.shards")
             .withColumn("shard", F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text_hash_"), F.col("shards"))))
    shards = dealt.groupBy("source", "shard").agg(F.sum("size").alias("shard_size"), F.first("quota").alias("blocks"))
    shards = apportion(shards, ["source"], "shard", "shard_size", F.col("blocks")).select(
        F.col("source").alias("source_"), F.col("shard").alias("shard_"), "shard_size",
        F.least(F.col("quota") * block_words, F.col("shard_size") * most_repeats).cast("long").alias("due"))
    order = (Window.partitionBy("source", "shard")
             .orderBy(F.xxhash64(F.lit(seed + 1), "doc_id", "text_hash_"), "doc_id", "text_hash_", "size")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rounds = F.floor(F.col("due") / F.greatest("shard_size", F.lit(1)))
    rest = F.col("due") - rounds * F.col("shard_size") - (F.col("end") - F.col("size"))
    return (dealt.withColumn("end", F.sum("size").over(order))
            .join(shards, F.col("source").eqNullSafe(F.col("source_")) & (F.col("shard") == F.col("shard_")))
            .select("doc_id", "text_hash_", "size", "source_size", "target",
                    (rounds * F.col("size") + F.greatest(F.lit(0), F.least(rest, F.col("size")))).cast("long").alias("taken")))


def take_mix(docs: DataFrame, **parameters) -> DataFrame:
    """The documents of which ``mix`` takes words, with all their columns and ``taken``, which
    replaces a column of that name. Copies that share a ``doc_id`` get equal parts of what the mix
    takes of them; rows without a ``doc_id`` are left out."""
    taken = (_deal(docs, **parameters).groupBy("doc_id", "text_hash_")
             .agg(F.ceil(F.avg("taken")).alias("taken")).where(F.col("taken") > 0))
    columns = [c for c in docs.columns if c.lower() != "taken"]
    return (docs.select(*columns, F.xxhash64("text").alias("text_hash_")).join(taken, ["doc_id", "text_hash_"])
            .select(*columns, "taken"))
