"""Graph operators on edge DataFrames: components, stationary rank, triangles.

Graphs are a node DataFrame (``id``) and an undirected edge DataFrame with
both directions present (``src``, ``dst``). Iterative operators keep each
round's state persisted and cut the lineage with a reliable ``checkpoint``
into the session's checkpoint folder every few rounds, so a lost executor
costs at most those rounds, not the whole history.
"""

from __future__ import annotations

from itertools import count

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.session import ensure_checkpoint_dir

CHECKPOINT_EVERY = 5


def _keep(df: DataFrame, round_no: int) -> DataFrame:
    """A round's state: checkpointed every few rounds, else persisted.

    A persisted state is materialised by the round's own convergence
    aggregate; only then is the previous round's state released.
    """
    if round_no % CHECKPOINT_EVERY == 0:
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def undirected_edges(nodes: DataFrame, pairs: DataFrame) -> DataFrame:
    """Both directions of each (a, b) pair whose ends are nodes; self-links dropped."""
    ids = nodes.select(F.col("id"))
    both = pairs.select(F.col("a").alias("src"), F.col("b").alias("dst")).unionByName(
        pairs.select(F.col("b").alias("src"), F.col("a").alias("dst"))
    )
    both = both.where(F.col("src") != F.col("dst")).distinct()
    return (
        both.join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
        .join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi")
        .select("src", "dst")
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Hook every larger neighbour of a node onto the node's smallest neighbour."""
    both = links.unionByName(links.select(F.col("low").alias("node"), F.col("node").alias("low")))
    least = both.groupBy("node").agg(F.min("low").alias("_least"))
    return (
        both.where(F.col("low") > F.col("node"))
        .join(least, "node")
        .select(F.col("low").alias("node"), F.least("node", "_least").alias("low"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Hook a node and its smaller neighbours onto the smallest of them."""
    least = links.groupBy("node").agg(F.min("low").alias("_least"))
    moved = links.join(least, "node").where(F.col("low") > F.col("_least"))
    return (
        moved.select(F.col("low").alias("node"), F.col("_least").alias("low"))
        .unionByName(least.select("node", F.col("_least").alias("low")))
        .distinct()
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``id, component`` where ``component`` is the smallest id of the node's component.

    Alternates two local steps that rewire links towards each node's smallest
    neighbour until every component is a star around its smallest id. The
    number of rounds grows with the logarithm of the graph's size, not with
    its diameter, so long chains settle quickly. An edge may be given in one
    direction or both.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    links = (
        edges.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("low"))
        .distinct()
        .checkpoint(eager=True)
    )
    mark = F.struct(F.count(F.lit(1)), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)")))
    before, after = None, links.select(mark).first()[0]
    while before != after:
        links = _small_star(_large_star(links)).checkpoint(eager=True)
        before, after = after, links.select(mark).first()[0]
    return nodes.select("id").join(links.withColumnRenamed("node", "id"), "id", "left").select(
        "id", F.coalesce("low", "id").alias("component")
    )


def stationary_rank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-4,
) -> DataFrame:
    """``id, score``: the random-walk rank with uniform teleport and dangling mass.

    Solves s(v) = (1 - d)/N + d * (sum over neighbours u of s(u)/deg(u) + D/N),
    D the score held by nodes without edges. These all score the same, which
    gives D at once. As every edge is walked both ways, the rest is solved by
    Chebyshev iteration: each round adds what the one before had moved, and
    the number of rounds depends on ``damping`` and ``tolerance``, not on the
    graph's size. Iteration stops once no node's relative error can exceed
    ``tolerance``.
    """
    spark = nodes.sparkSession
    ensure_checkpoint_dir(spark)
    # Rounds join and sum up by short numbers instead of ids.
    degree = edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("_deg"))
    known = nodes.select("id").join(degree, "id", "left").withColumn("_v", F.monotonically_increasing_id()).checkpoint()
    n, alone = known.agg(F.count(F.lit(1)), F.count_if(F.col("_deg").isNull())).first()
    if n == 0:
        return nodes.select("id", F.lit(None).cast("double").alias("score"))
    base = (1.0 - damping) / (n - damping * alone)
    if alone == n:
        return known.select("id", F.lit(base).alias("score"))
    source, target = (known.select(F.col("id").alias(x), F.col("_v").alias(f"_{x}")) for x in ("src", "dst"))
    links = edges.join(source, "src").join(target, "dst").select("_src", "_dst").repartition("_src").checkpoint()
    # Scores divided by degrees. With equal scores at the start, every component holds its full share from then on.
    state = known.where("_deg IS NOT NULL").select(
        "_v", "_deg", (F.lit(base / (1.0 - damping)) / F.col("_deg")).alias("_y"), F.lit(0.0).alias("_before")
    )
    held = state = state.repartition("_v").checkpoint()
    step = 1.0
    for round_no in count(1):
        received = (
            links.join(state.select(F.col("_v").alias("_src"), "_y"), "_src")
            .groupBy(F.col("_dst").alias("_v"))
            .agg(F.sum("_y").alias("_in"))
        )
        walked = (F.lit(base) + F.lit(damping) * F.col("_in")) / F.col("_deg")
        nxt = _keep(
            state.join(received, "_v").select(
                "_v",
                "_deg",
                (F.lit(step) * (walked - F.col("_before")) + F.col("_before")).alias("_y"),
                F.col("_y").alias("_before"),
                F.abs(walked - F.col("_y")).alias("_off"),
            ),
            round_no,
        )
        # No value is further from the solution than the largest step of a plain walk divided by 1 - d.
        off, least = nxt.agg(F.max("_off"), F.min("_before")).first()
        held.unpersist()
        held = state = nxt
        step = 1.0 / (1.0 - damping**2 / 2.0) if round_no == 1 else 1.0 / (1.0 - damping**2 * step / 4.0)
        if off <= tolerance * (1.0 - damping) * least:
            scores = state.select("_v", (F.col("_before") * F.col("_deg")).alias("score"))
            return known.join(scores, "_v", "left").select("id", F.coalesce("score", F.lit(base)).alias("score"))


def triangle_counts(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``id, degree, triangles`` for every node.

    Each edge is oriented from the endpoint of lower (degree, id) to the
    higher one; a node then pairs only its higher neighbours, of which it has
    at most sqrt(2m). Every triangle is found once, at its lowest corner, and
    no node's work exceeds the edge count even for the most connected member.
    """
    degree = edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("degree"))
    ranked = edges.join(degree.select(F.col("id").alias("src"), F.col("degree").alias("_ds")), "src").join(
        degree.select(F.col("id").alias("dst"), F.col("degree").alias("_dd")), "dst"
    )
    forward = ranked.where(
        (F.col("_ds") < F.col("_dd")) | ((F.col("_ds") == F.col("_dd")) & (F.col("src") < F.col("dst")))
    ).select("src", "dst")
    a = forward.select(F.col("src").alias("u"), F.col("dst").alias("v"))
    b = forward.select(F.col("src").alias("u"), F.col("dst").alias("w"))
    wedges = a.join(b, "u").where(F.col("v") < F.col("w"))
    closed = wedges.join(
        edges.select(F.col("src").alias("v"), F.col("dst").alias("w")), ["v", "w"], "left_semi"
    )
    corners = closed.select(F.explode(F.array("u", "v", "w")).alias("id")).groupBy("id").agg(
        F.count(F.lit(1)).alias("triangles")
    )
    return (
        nodes.select("id")
        .join(degree, "id", "left")
        .join(corners, "id", "left")
        .select(
            "id",
            F.coalesce("degree", F.lit(0)).cast("long").alias("degree"),
            F.coalesce("triangles", F.lit(0)).cast("long").alias("triangles"),
        )
    )
