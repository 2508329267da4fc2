"""Mixing sources to target weights in blocks of equal size.

Every source gets a number of 256-word blocks by Sainte-Lague apportionment: seats
go to the highest quotients ``target / (2 * seats + 1)``, first between sources, then
between the shards of each source.  In a shard the documents stand in seeded order
and are cut into blocks; every block is taken as often as the quota covers the whole
shard, and the rest of the quota picks blocks at even steps from a seeded start.
What a document contributes follows from its position, so blocks never become rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from questlog.llm.staging import Scratch

WEIGHTS = (5, 2, 1)      # of the sources in order of their names, repeating
BUDGET = 1.5             # words of the mix per word of all documents
MAX_REPEATS = 2
BLOCK_WORDS = 256
SHARD_WORDS = 100_000
SEED = 17


def source_targets(sizes: DataFrame, budget: float = BUDGET) -> DataFrame:
    """Words to take from each source: shares by weight, at most twice its size.

    What a source cannot take is shared among the others by weight again, until no
    source is above its limit.  In order of limit per weight, a source is at its
    limit if an equal share of what is left, per weight, reaches it.
    """
    named = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = F.array(*map(F.lit, WEIGHTS))
    weighed = named.withColumn("weight", F.get(weights, place % len(WEIGHTS)))
    limit = MAX_REPEATS * F.col("source_size")
    order = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    weighed = weighed.withColumns({
        "left": budget * F.sum("source_size").over(everything)
        - F.sum(limit).over(order.rowsBetween(Window.unboundedPreceding, 0)) + limit,
        "weight_left": F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)),
    }).withColumn("full", F.col("left") * F.col("weight") >= limit * F.col("weight_left"))
    level = F.min(F.when(~F.col("full"), F.struct(F.col("weight_left") * -1, F.col("left") / F.col("weight_left"))))
    weighed = weighed.withColumn("level", level.over(everything)["col2"])
    return weighed.select("source", "source_size", F.when(F.col("full"), limit.cast("double"))
                          .otherwise(F.col("level") * F.col("weight")).alias("target"))


def apportion(parties: DataFrame, keys: list[str], groups: list[str], share: Column, seats: Column) -> DataFrame:
    """Sainte-Lague seats of every party: ``keys`` and ``quota``.

    ``share`` is a party's exact part of the ``seats`` of its group.  Its rounding to
    seats can differ from that by its part of half a seat for every party, so only
    quotients within that reach compete; all higher ones have won and all lower ones lost.
    """
    group = Window.partitionBy(*groups)
    ranked = parties.withColumns({"share": share.cast("double"), "seats": seats.cast("long")})
    reach = F.ceil(F.col("share") / F.greatest("seats", F.lit(1)) * F.count("*").over(group) / 2) + 1
    ranked = ranked.withColumn("sure", F.greatest(F.floor("share") - reach, F.lit(0)).cast("long")).withColumn(
        "open", F.col("seats") - F.sum("sure").over(group)).withColumn("last", (F.ceil("share") + reach).cast("long"))
    seat = ranked.withColumn("seat", F.explode(F.expr("sequence(sure, last)")))
    best = Window.partitionBy(*groups).orderBy((F.col("share") / (2 * F.col("seat") + 1)).desc(), *keys)
    won = (F.row_number().over(best) <= F.col("open")) & (F.col("share") > 0)
    return seat.withColumn("won", won.cast("long")).groupBy(*keys).agg(
        (F.min("sure") + F.sum("won")).alias("quota"))


def _taken_before(x: Column) -> Column:
    """Words taken from the first ``x`` words of a shard."""
    block = F.floor(x / BLOCK_WORDS)
    picked = lambda k: F.floor((k * F.col("extra") + F.col("start")) / F.col("blocks"))
    return (F.col("copies") * x + picked(block) * BLOCK_WORDS
            + (picked(block + 1) - picked(block)) * (x - block * BLOCK_WORDS)).cast("long")


def mix_sources(documents: DataFrame, budget: float = BUDGET, seed: int = SEED) -> DataFrame:
    """How many words of each document the mix takes, repeats counted.

    Reads ``doc_id``, ``text`` and ``source``.  Returns a row per row of
    ``documents``: ``doc_id``, ``size`` in words, ``source_size``, ``target`` of its
    source, and ``taken``, at most twice the size.  Null and empty texts have size 0
    and give nothing; documents without a source form one source, ordered last.
    The result depends on the documents and the seed only.
    """
    scratch = Scratch(documents.sparkSession, "source-mix")
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    sizes = scratch.stage(documents.select("doc_id", "source", size.alias("size")), "sizes")
    sources = scratch.stage(source_targets(sizes, budget).withColumn(
        "source_no", F.xxhash64(F.coalesce("source", F.lit("")), F.col("source").isNull())), "sources")

    shards = F.greatest(F.ceil(F.col("source_size") / SHARD_WORDS), F.lit(1))
    placed = sizes.alias("d").join(sources.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source"))).select(
        "doc_id", "size", "source_size", "target", "source_no",
        F.pmod(F.xxhash64(F.lit(seed), "doc_id", F.lit("shard")), shards).alias("shard"))
    shard_sizes = placed.groupBy("source_no", "shard").agg(F.sum("size").alias("shard_size"))

    totals = sources.agg(F.round(F.sum("target") / BLOCK_WORDS).alias("seats"))
    seats = apportion(sources.crossJoin(F.broadcast(totals)), ["source_no"], [],
                      F.col("target") / BLOCK_WORDS, F.col("seats"))
    by_shard = shard_sizes.join(seats, "source_no").join(sources.select("source_no", "source_size"), "source_no")
    quotas = apportion(by_shard, ["source_no", "shard"], ["source_no"],
                       F.col("quota") * F.col("shard_size") / F.greatest("source_size", F.lit(1)), F.col("quota"))
    plan = shard_sizes.join(quotas, ["source_no", "shard"]).withColumns({
        "blocks": F.greatest(F.ceil(F.col("shard_size") / BLOCK_WORDS), F.lit(1)),
        "limit": MAX_REPEATS * F.col("shard_size") / BLOCK_WORDS}).withColumns({
            # within a block of the limit, the whole shard is taken so often
            "copies": F.when(F.col("quota") + 1 > F.col("limit"), MAX_REPEATS)
            .otherwise(F.floor(F.col("quota") / F.col("blocks"))),
            "extra": F.when(F.col("quota") + 1 > F.col("limit"), 0).otherwise(F.col("quota") % F.col("blocks")),
            "start": F.pmod(F.xxhash64(F.lit(seed), "source_no", "shard"), F.col("blocks"))})

    order = Window.partitionBy("source_no", "shard").orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id", "size")
    end = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0))
    lined = placed.withColumn("end", end).join(plan.drop("quota", "shard_size", "limit"), ["source_no", "shard"])
    return lined.select("doc_id", "size", "source_size", "target",
                        (_taken_before(F.col("end")) - _taken_before(F.col("end") - F.col("size"))).alias("taken"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The mix over the whole ``documents`` table."""
    return mix_sources(spark.read.parquet(f"{folder}/documents.parquet"))


def document_key(documents: DataFrame) -> Column:
    """The id of a document, or for one without an id a high number made from its text."""
    kind = documents.schema["doc_id"].dataType
    made = F.shiftrightunsigned(F.xxhash64("text"), 2) + F.lit(1 << 62)
    return F.coalesce("doc_id", made.cast(kind))


def take_documents(documents: DataFrame, budget: float = BUDGET, seed: int = SEED) -> DataFrame:
    """The mix as rows: each document as often as its taken words cover it.

    Returns the columns of ``documents``; rows appear up to twice or not at all.  A part
    of a document counts as a whole one with that chance, by a seeded hash of its id,
    so every source stays near its target.  Documents without an id are told apart by
    their text.  Documents without words are left out.
    """
    keyed = documents.withColumn("mix_key", document_key(documents))
    mixed = Scratch(documents.sparkSession, "mix-repeats").stage(
        mix_sources(keyed.withColumn("doc_id", F.col("mix_key")), budget, seed).where("taken > 0").groupBy("doc_id").agg(
            F.max(F.col("taken") / F.col("size")).alias("part")), "parts")
    chance = F.pmod(F.xxhash64(F.lit(seed), F.lit("repeat"), "doc_id"), F.lit(1 << 20)) / (1 << 20)
    repeats = mixed.select(F.col("doc_id").alias("mix_key"), F.floor(F.col("part") + chance).cast("int").alias("mix_repeats")).where("mix_repeats > 0")
    # merged, not broadcast: the list of documents grows with the corpus
    return keyed.join(repeats.hint("merge"), "mix_key").withColumn(
        "mix_repeat", F.explode(F.sequence(F.lit(1), "mix_repeats"))).select(*documents.columns)
