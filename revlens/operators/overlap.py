"""How many members the groups they belong to have in common, counted block by block.

A member of d groups adds one to d * d pairs of groups. Those pairs are never
rows of a table: every block of groups receives the whole group lists of its
members, as numbers, and counts them up in arrays. Only pairs that are wanted
leave the block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.operators.ranking import top_k_per_group
from revlens.session import ensure_checkpoint_dir

BLOCK = 400_000  # memberships of the groups in one block
BIG = 20_000  # members of a group that is shared out over several blocks
AT_ONCE = 4_000_000  # numbers handled together
ASIDE = 4  # longest lists of a block that are looked up instead of counted up


def numbered_groups(members: DataFrame, group: str) -> DataFrame:
    """Each group with its number of members ``n`` and its place ``number`` by (``n``, name), from 0 without gaps."""
    ensure_checkpoint_dir(members.sparkSession)
    sizes = members.where(F.col(group).isNotNull()).groupBy(group).agg(F.count(F.lit(1)).alias("n"))
    # The generated ids rise along the sorted partitions, but leave gaps between them.
    ordered = sizes.orderBy("n", group).withColumn("_id", F.monotonically_increasing_id()).checkpoint()
    ordered = ordered.withColumn("_part", F.shiftright("_id", 33))
    parts = ordered.groupBy("_part").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_size"))
    before = F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("_part", (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_shift"))
    # One row for each partition.
    numbered = ordered.join(F.broadcast(parts), "_part")
    return numbered.select(group, "n", (F.col("_id") + F.col("_shift")).cast("int").alias("number")).checkpoint()


def spans(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The stretches of ``flat`` with these starts and sizes, one after the other."""
    shifts = np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
    return flat[shifts + np.arange(len(shifts))]


def portions(sizes: np.ndarray) -> list[slice]:
    """Slices of neighbours whose sizes add up to about ``AT_ONCE``; a larger one stands alone."""
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // AT_ONCE, prepend=0)).tolist()
    return [slice(x, y) for x, y in zip([0, *cuts], [*cuts, len(sizes)]) if x < y]


def firsts(a: np.ndarray, b: np.ndarray, shared: np.ndarray, k: int) -> np.ndarray:
    """Places of each ``a``'s ``k`` best ``b``: most shared first, then the smaller number. ``a`` must be sorted."""
    heads = np.flatnonzero(np.diff(a, prepend=-1))
    own = np.repeat(np.arange(len(heads)), np.diff(heads, append=len(a)))
    if len(a) and len(heads) * (int(shared.max()) + 1) < 2**31:
        # Rank within (a, shared) follows from the order of b, which a stable sort keeps.
        order = np.argsort(own * (int(shared.max()) + 1) + shared.max() - shared, kind="stable")
    else:
        order = np.lexsort((b, -shared, own))
    return order[np.arange(len(a)) - heads[own] < k]


def shared_members(
    members: DataFrame, groups: DataFrame, member: str, group: str, least: int = 1, k: int | None = None, busy: int = 5_000
) -> DataFrame:
    """Pairs of groups and how many members they share: ``a``, ``b`` (numbers of ``groups``) and ``shared``.

    ``members`` has distinct (member, group) rows and ``groups`` comes from
    ``numbered_groups``. Without ``k``: every pair a < b that shares ``least`` or
    more. With ``k``: for every a the ``k`` groups b that share most, ties to the
    smaller number.

    A few members in very many groups (more than ``busy``) don't add up their
    pairs: a block only looks up whether they belong to both groups of a pair
    found otherwise. Pairs that share such members alone are either too few to
    reach ``least``, or the first groups of those members' lists. Groups of over
    ``BIG`` members are counted in parts. Neither changes the result.
    """
    total, n, big, in_big = groups.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1)), F.count_if(F.col("n") <= BIG), F.coalesce(F.sum(F.when(F.col("n") > BIG, F.col("n"))), F.lit(0))
    ).first()
    blocks, parts = max(16, -(-total // BLOCK)), 1 + in_big // BLOCK
    aside = ASIDE if k else min(ASIDE, least - 1)
    listed = members.where(F.col(member).isNotNull()).join(groups.select(group, "number"), group)
    listed = listed.groupBy(member).agg(F.sort_array(F.collect_list("number")).alias("list")).where(F.size("list") > 1)

    def deal(batches):
        """Each list once to every block that has one of its groups; without ``k`` from that group on."""
        for batch in batches:
            lists = batch.column(0)
            flat, sizes = lists.flatten().to_numpy(), np.diff(lists.offsets.to_numpy())
            ends, row = np.cumsum(sizes), np.repeat(np.arange(len(sizes)), sizes)
            block = np.where(flat < big, flat % blocks, blocks + row % parts)
            starts = np.unique(row * (blocks + parts) + block, return_index=True)[1]
            rows, block = row[starts], block[starts]
            starts = ends[rows] - sizes[rows] if k else starts
            lengths = ends[rows] - starts
            for some in portions(lengths):
                offsets = np.concatenate(([0], np.cumsum(lengths[some]))).astype(np.int32)
                numbers = pa.array(spans(flat, starts[some], lengths[some]))
                dealt = [pa.array(block[some].astype(np.int32)), pa.ListArray.from_arrays(pa.array(offsets), numbers)]
                yield pa.RecordBatch.from_arrays(dealt, ["block", "list"])

    def count(table: pa.Table) -> pa.Table:
        block, lists = table.column("block")[0].as_py(), table.column("list")
        flat = np.concatenate([x.flatten().to_numpy() for x in lists.chunks])
        sizes = np.concatenate([np.diff(x.offsets.to_numpy()) for x in lists.chunks]).astype(np.int64)
        ends = np.cumsum(sizes)
        places = np.flatnonzero((flat < big) & (flat % blocks == block) if block < blocks else flat >= big)
        places = places[np.argsort(flat[places], kind="stable")]
        rows = np.searchsorted(ends, places, side="right")
        longest = np.argsort(-sizes, kind="stable")[: aside if block < blocks else 0]
        longest = longest[sizes[longest] > busy]
        within = np.zeros((len(longest), n), bool)
        for mark, x in zip(within, longest):
            mark[flat[ends[x] - sizes[x] : ends[x]]] = True
        owners = np.unique(flat[places])
        counted = ~np.isin(rows, longest)
        places, rows = places[counted], rows[counted]
        starts = ends[rows] - sizes[rows] if k else places + 1
        lengths, found = ends[rows] - starts, []
        # All lists of a group are counted together.
        heads = np.flatnonzero(np.diff(flat[places], prepend=-1))
        for some in portions(np.add.reduceat(lengths, heads)) if len(heads) else []:
            some = slice(heads[some.start], heads[some.stop] if some.stop < len(heads) else len(places))
            pairs = np.repeat(flat[places[some]].astype(np.int64) * n, lengths[some]) + spans(flat, starts[some], lengths[some])
            pairs.sort()
            first = np.flatnonzero(np.diff(pairs, prepend=-1))
            shared = np.diff(first, append=len(pairs))
            a, b = np.divmod(pairs[first], n)
            for mark in within:
                shared += mark[a] & mark[b]
            wanted = np.flatnonzero(a != b)
            if block < blocks:
                wanted = wanted[shared[wanted] >= least]
                if k:
                    wanted = wanted[firsts(a[wanted], b[wanted], shared[wanted], k)]
            found.append((a[wanted], b[wanted], shared[wanted]))
        if k and len(longest):
            found += first_of_lists(owners, within, k)
        a, b, shared = map(np.concatenate, zip(*found)) if found else (np.zeros(0, np.int64),) * 3
        if k and len(longest):
            # A pair found both ways has its full count in the larger one.
            order = np.lexsort((-shared, b, a))
            a, b, shared = a[order], b[order], shared[order]
            once = np.flatnonzero((np.diff(a, prepend=-1) != 0) | (np.diff(b, prepend=-1) != 0))
            once = once[firsts(a[once], b[once], shared[once], k)]
            a, b, shared = a[once], b[once], shared[once]
        return pa.table([a.astype(np.int32), b.astype(np.int32), shared.astype(np.int64)], ["a", "b", "shared"])

    dealt = listed.select("list").mapInArrow(deal, "block int, list array<int>")
    pairs = dealt.groupBy("block").applyInArrow(count, "a int, b int, shared long")
    if in_big:
        pairs = pairs.groupBy("a", "b").agg(F.sum("shared").alias("shared")).where(F.col("shared") >= least)
    return top_k_per_group(pairs, ["a"], [F.desc("shared"), F.asc("b")], k) if k else pairs.where(F.col("shared") >= least)


def first_of_lists(owners: np.ndarray, within: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each owner the ``k`` groups that share most of the members whose groups ``within`` marks, and how many.

    Owners with the same of these members differ in themselves alone, so each set of members is looked up once.
    """
    found, sets = [], within[:, owners].T @ (1 << np.arange(len(within)))
    for one in np.unique(sets[sets > 0]).tolist():
        chosen = [x for x in range(len(within)) if one >> x & 1]
        shared, best = within[chosen].sum(axis=0), np.zeros(0, np.int64)
        for level in range(len(chosen), 0, -1):
            best = np.append(best, np.flatnonzero(shared == level)[: k + 1 - len(best)])
        own = owners[sets == one].astype(np.int64)
        a, b = np.repeat(own, len(best)), np.tile(best, len(own))
        found.append((a[a != b], b[a != b], shared[b[a != b]]))
    return found
