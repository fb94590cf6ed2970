"""Traversal of drainage networks: graphs in which each node has at most one link, pointing downstream.

Every operator takes a table of *links* with the columns

* ``node`` (bigint): unique;
* ``target`` (bigint): the node that it drains into, or itself where its path ends;
* ``ending`` (string): null if the path goes on, else the caller's word for why it ends here;
* ``tile_x``, ``tile_y`` (bigint): a coarse map tile, never null.

A join per link would cost as many shuffles as the longest river has reaches. Instead, nodes are
shuffled by tile and each task shortcuts the links within a bounded block of rows. Only the *portals*,
where a path enters another block, go on to the next level, which uses coarser tiles. Tiles are just a
hint: each level also doubles every link by a join, so the number of levels is at most logarithmic in
the longest path even if the tiles say nothing. There is no depth limit, and loops are no error.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riverflow.functions.numeric import coalesce_zero
from riverflow.runtime import materialise, materialise_with_metric

LOOP = "loop"
BLOCK_ROWS = 1_000_000
TILE_KEY = ("tile_x", "tile_y")

_TILE_BITS_PER_LEVEL = 3
# A block of this size takes in no further tile. Tiles share few links, so that would only cost memory.
_TARGET_BLOCK_ROWS = 50_000


class _Aggregator(NamedTuple):
    """One way to combine weights: in NumPy, as an aggregate, and of a value with another that may be null."""

    in_task: np.ufunc
    of_rows: Callable[[str], Column]
    of_two: Callable[[Column, Column], Column]


_SUM = _Aggregator(np.add, F.sum, lambda own, extra: own + coalesce_zero(extra))
_MAXIMUM = _Aggregator(np.maximum, F.max, F.greatest)
_WeightAggregators = dict[str, _Aggregator]


def terminate_paths(links: DataFrame, ending: Column) -> DataFrame:
    """Make paths end at exactly the nodes for which ``ending`` is not null."""
    target = F.when(ending.isNull(), F.col("target")).otherwise(F.col("node"))
    return links.withColumns({"ending": ending, "target": target})


def _iter_blocks(
    batches: Iterable[pd.DataFrame], block_rows: int
) -> Iterator[pd.DataFrame]:
    """Regroup rows in order of ``_tile`` into blocks whose size follows the tiles, not the task's whole input."""
    held, n_held, last_tile = [], 0, None
    for batch in batches:
        tiles = batch.pop("_tile").to_numpy()
        cuts = {
            *range(0, len(batch), block_rows),
            *np.searchsorted(tiles, tiles[::-_TARGET_BLOCK_ROWS]),
            len(batch),
        }
        for start, stop in pairwise(sorted(cuts)):
            if n_held + stop - start > block_rows or (
                n_held >= _TARGET_BLOCK_ROWS and tiles[start] != last_tile
            ):
                block = pd.concat(held, ignore_index=True)
                held = []
                n_held = 0
                yield block
            held.append(batch.iloc[start:stop])
            n_held = n_held + stop - start
            last_tile = tiles[stop - 1]
    if held:
        yield pd.concat(held, ignore_index=True)


def _apply_per_block(
    nodes: DataFrame,
    work: Callable[[pd.DataFrame], Iterable[pd.DataFrame]],
    schema: StructType | str,
    level: int,
    block_rows: int,
) -> DataFrame:
    """Apply ``work`` to blocks of at most ``block_rows`` nearby nodes. A crowded tile is split."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in _iter_blocks(batches, block_rows):
            yield from work(block)

    tile = F.xxhash64(
        *(
            F.shiftright(name, min(level * _TILE_BITS_PER_LEVEL, 63))
            for name in TILE_KEY
        )
    )
    nearby = (
        nodes.withColumn("_tile", tile)
        .hint("rebalance", "_tile")
        .sortWithinPartitions("_tile")
    )
    return nearby.mapInPandas(run, schema)


def _local_target_indices(block: pd.DataFrame) -> np.ndarray:
    """The row of each node's target; -1 where the path ends or leaves the block."""
    rows = pd.Index(block["node"]).get_indexer(block["target"])
    return np.where(block["ending"].isna(), rows, -1)


def _find_path_ends(link: np.ndarray) -> np.ndarray:
    """The last row on each row's path within a block; some row of the loop if the path has one."""
    reached = np.where(link < 0, np.arange(len(link)), link)
    for _ in range(len(link).bit_length()):
        reached = reached[reached]
    return reached


def _compress_block_paths(
    block: pd.DataFrame, sums: Sequence[str]
) -> Iterator[pd.DataFrame]:
    """Extend every path to its end or to the first node outside the block, as :func:`_extend` does."""
    link = _local_target_indices(block)
    state = {
        name: block[name].to_numpy(copy=True)
        for name in ("target", "ending", "lowest", *sums)
    }
    target = state["target"]
    ending = state["ending"]
    lowest = state["lowest"]
    while (here := np.flatnonzero(link >= 0)).size:
        there = link[here]
        lapped = lowest[here] == lowest[there]
        target[here] = np.where(lapped, lowest[here], target[there])
        ending[here] = np.where(lapped, LOOP, ending[there])
        link[here] = np.where(lapped, -1, link[there])
        lowest[here] = np.minimum(lowest[here], lowest[there])
        for name in sums:
            state[name][here] += state[name][there]
    yield block.assign(**state)


def _extend_paths(
    paths: DataFrame, onward: DataFrame, sums: Sequence[str]
) -> DataFrame:
    """Append to each unfinished path the path in ``onward`` that starts at its target.

    ``lowest`` is the lowest node that a path has passed. If both parts have the same one, the path has
    come back to it, which reveals a loop and names it.
    """
    there = onward.select(
        F.col("node").alias("target"),
        F.struct("target", "ending", "lowest", *sums).alias("there"),
    )
    lapped = F.col("lowest") == F.col("there.lowest")
    extended = (
        paths.where(F.isnull("ending"))
        .join(there, "target")
        .withColumns(
            {
                "target": F.when(lapped, F.col("lowest")).otherwise(
                    F.col("there.target")
                ),
                "ending": F.when(lapped, LOOP).otherwise(F.col("there.ending")),
                "lowest": F.least("lowest", "there.lowest"),
                **{name: F.col(name) + F.col("there")[name] for name in sums},
            }
        )
    )
    return paths.where(F.isnotnull("ending")).unionByName(extended.drop("there"))


def _resolve_paths(
    paths: DataFrame, sums: Sequence[str], level: int, block_rows: int
) -> DataFrame:
    """Shortcut within blocks, finish the portals' paths on the next level, and append those."""
    shortcut = _apply_per_block(
        paths,
        lambda block: _compress_block_paths(block, sums),
        paths.schema,
        level,
        block_rows,
    )
    paths, n_unfinished = materialise_with_metric(
        shortcut, "paths", F.count_if(F.isnull("ending"))
    )
    if not n_unfinished:
        return paths
    entered = paths.where(F.isnull("ending")).select(F.col("target").alias("node"))
    portals = paths.join(entered.distinct(), "node", "left_semi")
    return _extend_paths(
        paths,
        _resolve_paths(
            _extend_paths(portals, portals, sums), sums, level + 1, block_rows
        ),
        sums,
    )


def trace_paths(
    links: DataFrame, sums: Sequence[str] = (), block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Follow every node's path to its end.

    Returns ``node``; ``end`` and its ``ending``; ``hops``, the links followed; and each column of
    ``sums`` added up over the path, both ends included. A path that never ends has the ending
    :data:`LOOP`, the loop's lowest node as its end, and null hops and sums.
    """
    start = links.select(
        "node",
        "target",
        "ending",
        *TILE_KEY,
        *sums,
        F.col("node").alias("lowest"),
        F.lit(1.0).alias("n_nodes"),
    )
    ends = F.col("ending") != LOOP
    return _resolve_paths(start, ["n_nodes", *sums], 0, block_rows).select(
        "node",
        F.col("target").alias("end"),
        "ending",
        F.when(ends, F.col("n_nodes") - 1).cast("int").alias("hops"),
        *(F.when(ends, F.col(name)).alias(name) for name in sums),
    )


def _traverse_block(block: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Walk all paths of a block in step. A path that leaves the block ends in an ``open`` row."""
    link = _local_target_indices(block)
    node, target, length = (
        block[name].to_numpy() for name in ("node", "target", "hops")
    )
    leaves = block["ending"].isna().to_numpy() & (link < 0)
    last = _find_path_ends(link)
    on_loop = np.zeros(len(block), bool)
    on_loop[last[link[last] >= 0]] = True

    origin = here = np.arange(len(block))
    hops = np.zeros(len(block), np.int64)
    loop_entry = np.full(len(block), -1)
    while origin.size:
        out = leaves[here]
        yield pd.DataFrame(
            {
                "node": np.r_[node[origin], node[origin[out]]],
                "reached": np.r_[node[here], target[here[out]]],
                "hops": np.r_[hops, hops[out] + length[here[out]]],
                "open": np.arange(origin.size + out.sum()) >= origin.size,
            }
        )
        loop_entry = np.where((loop_entry < 0) & on_loop[here], here, loop_entry)
        hops, here = hops + length[here], link[here]
        going = (here >= 0) & (here != loop_entry)
        origin = origin[going]
        here = here[going]
        hops = hops[going]
        loop_entry = loop_entry[going]


def downstream_nodes(links: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """List every node on every node's path: ``node``, ``reached`` and the fewest ``hops`` between them.

    Each link states its own length in a ``hops`` column. A node reaches itself in 0 hops. The result
    grows with the depth of the network, so reduce it to the nodes of interest first.
    """
    walked = _apply_per_block(
        links,
        _traverse_block,
        "node long, reached long, hops long, open boolean",
        0,
        block_rows,
    )
    paths, n_open = materialise_with_metric(walked, "walks", F.count_if("open"))
    while n_open:
        heads = paths.where("open").select(
            "node", F.col("reached").alias("via"), F.col("hops").alias("so_far")
        )
        extended = heads.join(paths.withColumnRenamed("node", "via"), "via").select(
            "node", "reached", (F.col("so_far") + F.col("hops")).alias("hops"), "open"
        )
        # An open row closes when the path has already been there, which stops it going round a loop.
        merged = (
            paths.where(~F.col("open")).unionByName(extended).groupBy("node", "reached")
        )
        shortest = merged.agg(
            F.min("hops").alias("hops"), F.every("open").alias("open")
        )
        paths, n_open = materialise_with_metric(shortest, "walks", F.count_if("open"))
    return paths.drop("open")


def _find_block_exits(block: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Name the block after its lowest node and note where each node's path leaves it, if it does."""
    last = _find_path_ends(_local_target_indices(block))
    leaves = block["ending"].isna().to_numpy()[last]
    portal = block["target"].to_numpy()[last]
    yield block.assign(block=block["node"].min(), portal=portal, leaves=leaves)


def _accumulate_block(block: pd.DataFrame, weights: _WeightAggregators) -> pd.DataFrame:
    """Gather weights down the links within a block by repeating the step of :func:`_double`."""
    link = _local_target_indices(block)
    totals = {name: block[name].to_numpy(copy=True) for name in weights}
    while (here := np.flatnonzero(link >= 0)).size:
        there = link[here]
        for name, values in totals.items():
            weights[name].in_task.at(values, there, values[here])
        link[here] = link[there]
    return pd.DataFrame({"node": block["node"], **totals})


def _aggregate_by_node(
    rows: DataFrame, node: str, weights: _WeightAggregators
) -> DataFrame:
    combined = (way.of_rows(name).alias(name) for name, way in weights.items())
    return rows.groupBy(F.col(node).alias("node")).agg(*combined)


def _add_weights(
    nodes: DataFrame, extra: DataFrame, weights: _WeightAggregators
) -> DataFrame:
    joined = nodes.join(
        extra.select("node", F.struct(*weights).alias("extra")), "node", "left"
    )
    added = {
        name: way.of_two(F.col(name), F.col("extra")[name])
        for name, way in weights.items()
    }
    return joined.withColumns(added).drop("extra")


def _pointer_jump(forest: DataFrame, weights: _WeightAggregators) -> DataFrame:
    """A forest of half the depth with the same totals: each node hands its weight on, then skips a link."""
    handed = _aggregate_by_node(forest.where(F.isnull("ending")), "target", weights)
    onward = forest.select(F.col("node").alias("via"), "target", "ending")
    heavier = (
        _add_weights(forest, handed, weights)
        .withColumnRenamed("target", "via")
        .drop("ending")
    )
    return heavier.join(onward, "via").drop("via")


def _accumulate_forest(
    forest: DataFrame, weights: _WeightAggregators, level: int, block_rows: int
) -> DataFrame:
    """Find on the next level what flows into each portal, add it there, and sum within blocks."""
    schema = StructType(
        [*forest.schema, *StructType.fromDDL("block long, portal long, leaves boolean")]
    )
    exits = _apply_per_block(forest, _find_block_exits, schema, level, block_rows)
    nodes, n_leaving = materialise_with_metric(exits, "blocks", F.count_if("leaves"))
    if n_leaving:
        arriving = _aggregate_by_node(nodes.where("leaves"), "portal", weights)
        shortcuts = terminate_paths(
            nodes.withColumn("target", F.col("portal")),
            F.when(~F.col("leaves"), "root"),
        )
        portals = shortcuts.select("node", "target", "ending", *TILE_KEY).join(
            arriving, "node"
        )
        inflow = _accumulate_forest(
            _pointer_jump(portals, weights), weights, level + 1, block_rows
        )
        nodes = _add_weights(nodes, inflow, weights)
    return nodes.groupBy("block").applyInPandas(
        lambda block: _accumulate_block(block, weights),
        nodes.select("node", *weights).schema,
    )


def accumulate(
    links: DataFrame,
    weights: Sequence[str],
    block_rows: int = BLOCK_ROWS,
    greatest: Sequence[str] = (),
) -> DataFrame:
    """Sum the non-null ``weights`` over each ``node`` and all nodes that drain to it, each counted once.

    The columns in ``greatest`` take their maximum over the same nodes, and must not be null either.

    A loop is cut open below its lowest node, where everything that drains into the loop then arrives.
    All nodes of the loop get that node's totals.
    """
    links = materialise(
        links.select("node", "target", "ending", *TILE_KEY, *weights, *greatest),
        "links",
    )
    looping = (
        trace_paths(links, block_rows=block_rows)
        .where(F.col("ending") == LOOP)
        .select("node", "end")
    )
    cuts = links.join(looping.where(F.col("node") == F.col("end")), "node", "left_semi")
    # A tracer put in just below each cut flows through exactly the nodes of that loop.
    tracers = cuts.select(
        F.col("target").alias("node"), F.lit(1).cast("long").alias("tracer")
    )
    forest = (
        links.join(cuts.select("node", F.lit(LOOP).alias("cut")), "node", "left")
        .join(tracers, "node", "left")
        .withColumns(
            {
                "target": F.when(F.isnull("cut"), F.col("target")).otherwise(
                    F.col("node")
                ),
                "ending": F.coalesce("ending", "cut"),
                "tracer": coalesce_zero("tracer"),
            }
        )
        .drop("cut")
    )
    ways = dict.fromkeys([*weights, "tracer"], _SUM) | dict.fromkeys(greatest, _MAXIMUM)
    totals = materialise(_accumulate_forest(forest, ways, 0, block_rows), "totals")
    on_loop = totals.where(F.col("tracer") > 0)
    shared = looping.join(on_loop, "node", "left_semi").join(
        on_loop.withColumnRenamed("node", "end"), "end"
    )
    return (
        totals.where(F.col("tracer") == 0)
        .unionByName(shared.drop("end"))
        .drop("tracer")
    )
