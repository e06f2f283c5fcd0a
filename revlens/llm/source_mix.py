"""Mix sources to target weights, dealt out to shards by a splitting tree.

Every source's documents are put in a fixed pseudo-random order and cut into
blocks of about equal size. A source that should take more words than it has
passes through that order several times; the last pass stops at the document
where the target is reached. The blocks a source gives are then divided among
the output shards: at each node of a binary tree a multivariate hypergeometric
draw says how many of each source's blocks go left, so every shard gets its
exact number of blocks and, on average, every source's share of them.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.llm.text import read_table, stored

MOST_PASSES = 3
WEIGHTS = (1, 2, 3)
SHARD_WORDS = 5_000_000
BLOCKS_PER_SHARD = 64


def size_in_words(text: Column) -> Column:
    """Number of words; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_PASSES) -> DataFrame:
    """``source, source_size, target`` from one row per source.

    Sources in code-point order, NULL last, take the weights in turn. They
    share the size of the whole table; a target stops at ``most`` times the
    source's size and what is over goes to the others by weight. That settles
    where every open source has the same target per weight, so one pass in the
    order of (limit per weight) finds which sources are full.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(by_name) - 1) % len(weights) + 1))
    full_first = Window.orderBy("_level", F.col("source").asc_nulls_last())
    before = full_first.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rated = sizes.withColumn("_weight", weight.cast("double")).withColumn(
        "_level", F.col("source_size") * most / F.col("_weight")
    )
    # Target per weight if this source and all with a higher limit are open.
    left = F.sum("source_size").over(everything) - most * F.coalesce(F.sum("source_size").over(before), F.lit(0))
    open_weight = F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0))
    shared = rated.withColumn("_share", left / open_weight)
    # It rises while the next source is full and falls from the first open one on.
    price = F.max("_share").over(everything)
    return shared.select(
        "source",
        "source_size",
        F.least(price * F.col("_weight"), (F.col("source_size") * most).cast("double")).alias("target"),
    )


def split_blocks(counts: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """(source, shard) block numbers: exact totals for each source, equal totals (within 1) for each shard."""
    if shards == 1:
        return counts[:, None]
    left, total = shards // 2, int(counts.sum())
    # Shards fill up evenly: the first ones take the odd blocks.
    room = left * (total // shards) + min(left, total % shards)
    to_left = rng.multivariate_hypergeometric(counts, room, method="marginals")
    return np.hstack([split_blocks(to_left, left, rng), split_blocks(counts - to_left, shards - left, rng)])


def deal_blocks(blocks: DataFrame, shards: int, seed: int) -> DataFrame:
    """Give each row of (source, place) a shard; ``place`` numbers a source's blocks from 0.

    The driver sees one number for each source, how many blocks it gives.
    """
    counts = blocks.groupBy("source").agg(F.count(F.lit(1)).alias("n")).orderBy(F.col("source").asc_nulls_last()).collect()
    if not counts:
        return blocks.withColumn("shard", F.lit(0))
    ends = split_blocks(np.array([r.n for r in counts]), shards, np.random.default_rng(seed)).cumsum(axis=1)
    table = blocks.sparkSession.createDataFrame(
        [(r.source, e.tolist()) for r, e in zip(counts, ends)], "_name string, _ends array<long>"
    )
    return blocks.join(table, F.col("source").eqNullSafe(F.col("_name"))).select(
        *blocks.columns, F.size(F.filter("_ends", lambda e: e <= F.col("place"))).alias("shard")
    )


def _in_block(rows: DataFrame, table: DataFrame, how: str = "inner") -> DataFrame:
    """Join on source, which may be NULL, and block where ``table`` has one."""
    named = table.withColumnRenamed("source", "_name")
    on = F.col("source").eqNullSafe(F.col("_name"))
    if "block" in table.columns:
        named = named.withColumnRenamed("block", "_block")
        on = on & (F.col("block") == F.col("_block"))
    return rows.join(named, on, how).drop("_name", "_block")


def plan_mix(sized: DataFrame, weights: tuple[int, ...], shard_words: int, seed: int) -> tuple[DataFrame, DataFrame]:
    """What to take, from rows of (source, size, spot): one row per source, one row per block.

    ``spot`` is a document's place, 0 to 1, in its source's order. A block's
    documents up to spot ``cut`` are taken ``low`` times and the others
    ``high`` times; ``homes`` has the shard of each copy.
    """
    block_words = max(1, shard_words // BLOCKS_PER_SHARD)
    sources = stored(
        source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights)
        .withColumn("passes", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
        .withColumn("blocks", F.ceil((F.col("source_size") + 1) / block_words)),
        "mix-sources",
    )
    placed = _in_block(sized, sources).withColumn("block", F.floor(F.col("spot") * F.col("blocks")))
    words = placed.groupBy("source", "block").agg(F.sum("size").alias("words"))
    in_source = Window.partitionBy("source").orderBy("block")
    # Words of the last pass that are still to come when a block begins.
    rest = F.col("target") - F.col("passes") * F.col("source_size") - (F.sum("words").over(in_source) - F.col("words"))
    plan = stored(_in_block(words, sources).select("source", "block", "words", "passes", rest.alias("rest")), "mix-blocks")
    # Only a block in which a source's last pass ends is looked at document by document.
    ending = (F.col("rest") > 0) & (F.col("rest") < F.col("words"))
    so_far = F.sum("size").over(Window.partitionBy("source", "block").orderBy("spot"))
    # The document that crosses the target is taken if most of it fits.
    cuts = (
        _in_block(placed.select("source", "block", "spot", "size"), plan.where(ending).select("source", "block", "rest"))
        .withColumn("fits", so_far - F.col("size") / 2 <= F.col("rest"))
        .groupBy("source", "block")
        .agg(F.coalesce(F.max(F.when(F.col("fits"), F.col("spot"))), F.lit(-1.0)).alias("cut"))
    )
    low = (F.col("passes") + (F.col("rest") > 0).cast("int")).cast("int")
    high = F.when(ending, F.col("passes")).otherwise(low).cast("int")
    plan = _in_block(plan, cuts, "left").select(
        "source", "block", low.alias("low"), high.alias("high"), F.coalesce("cut", F.lit(1.0)).alias("cut")
    )
    copies = plan.where("low > 0").select("source", "block", F.explode(F.sequence(F.lit(1), F.col("low"))).alias("copy"))
    # A source's blocks stand in an order of their own before the shards draw from them.
    mixed = Window.partitionBy("source").orderBy(F.xxhash64(F.lit(seed), "block", "copy"), "block", "copy")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    dealt = deal_blocks(copies.withColumn("place", F.row_number().over(mixed) - 1), max(1, -(-total // shard_words)), seed)
    homes = dealt.groupBy("source", "block").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("copy", "shard"))), lambda x: x["shard"]).alias("homes")
    )
    return sources.select("source", "source_size", "target", "blocks"), stored(_in_block(plan, homes, "left"), "mix-plan")


def _spot(id_column: str, source_column: str, seed: int) -> Column:
    """A document's place, from 0 up to 1, in the order of its source."""
    return (F.shiftright(F.xxhash64(F.lit(seed), id_column, source_column), 11) + F.lit(2**52)) / F.lit(float(2**53))


def _taken(rows: DataFrame, sources: DataFrame, plan: DataFrame) -> DataFrame:
    """Rows with ``n``, the copies to take, and the shard of each in ``homes``."""
    placed = _in_block(rows, sources).withColumn("block", F.floor(F.col("spot") * F.col("blocks")))
    n = F.when(F.col("spot") <= F.col("cut"), F.col("low")).otherwise(F.col("high"))
    homes = F.coalesce(F.col("homes"), F.array().cast("array<int>"))
    return _in_block(placed, plan).withColumn("n", n).withColumn("homes", F.slice(homes, F.lit(1), F.col("n")))


def _sized(docs: DataFrame, id_column: str, text_column: str, source_column: str, seed: int) -> DataFrame:
    return stored(
        docs.select(
            F.col(id_column).alias("id"),
            F.col(source_column).alias("source"),
            size_in_words(F.col(text_column)).alias("size"),
            _spot(id_column, source_column, seed).alias("spot"),
        ),
        "mix-sizes",
    )


def mix_sources(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    weights: tuple[int, ...] = WEIGHTS,
    shard_words: int = SHARD_WORDS,
    seed: int = 0,
) -> DataFrame:
    """What the mix takes of each document, one row per document.

    Columns: id, ``size`` in words, ``source_size``, ``target`` and ``taken``
    words, and ``shards``, the output shard of each copy taken. A NULL text has
    no words, NULL is a source of its own, and rows that repeat an id are taken
    alike. Equal seeds give equal results.
    """
    sized = _sized(docs, id_column, text_column, source_column, seed)
    return _taken(sized, *plan_mix(sized, weights, shard_words, seed)).select(
        F.col("id").alias(id_column),
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("n")).alias("taken"),
        F.col("homes").alias("shards"),
    )


def draw_mix(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    weights: tuple[int, ...] = WEIGHTS,
    shard_words: int = SHARD_WORDS,
    seed: int = 0,
) -> DataFrame:
    """The mix itself: a row for each copy taken, with the documents' columns.

    A shard's rows stand together in one partition, in shuffled order.
    """
    sized = _sized(docs, id_column, text_column, source_column, seed)
    sources, plan = plan_mix(sized, weights, shard_words, seed)
    rows = docs.select(
        F.struct(*docs.columns).alias("row"),
        F.col(source_column).alias("source"),
        _spot(id_column, source_column, seed).alias("spot"),
    )
    copies = _taken(rows, sources, plan).select("row", "spot", F.posexplode("homes").alias("copy", "shard"))
    order = F.xxhash64(F.lit(seed + 1), "spot", "copy")
    return copies.repartition("shard").sortWithinPartitions("shard", order).select("row.*")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document of the folder the default mix takes."""
    return mix_sources(read_table(spark, folder, "documents"))
