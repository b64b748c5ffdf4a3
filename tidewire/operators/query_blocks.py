"""Boosting rounds over blocks of whole queries.

Training rows are packed once into blocks of whole queries. Every block carries its rows'
scores from round to round, so a round applies only the newest tree, computes the
gradients of all queries in the block at once, and sums them by feature and bin. Only
these sums reach the driver, which grows the next tree from them.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tidewire.session import ensure_checkpoint_dir, ship_package

#: Sums that the driver adds up itself, over all tasks; more are first merged in other tasks.
DIRECT_SUMS = 1 << 22

#: Bins that a feature can have.
RADIX = 256

#: Arrays of a block: rows by query and tie, those of training queries first.
BLOCK = {"bins": np.uint8, "label": np.float64, "start": np.int64, "train": np.bool_}


#: Rows from which a block is cut off, so that a round has few blocks to step through.
BLOCK_ROWS = 200_000


def _gathered(batches):
    """The batches as fewer, larger tables."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += len(batch)
        if rows >= BLOCK_ROWS:
            yield pa.Table.from_batches(held).to_pandas()
            held, rows = [], 0
    if held:
        yield pa.Table.from_batches(held).to_pandas()


def leaf_of(tree: dict[str, np.ndarray], bins: np.ndarray) -> np.ndarray:
    """The node where each row ends."""
    node, open_rows = np.zeros(len(bins), np.int64), np.arange(len(bins))
    while len(open_rows):
        at = node[open_rows]
        inner = tree["feature"][at] >= 0
        open_rows, at = open_rows[inner], at[inner]
        low = bins[open_rows, tree["feature"][at]] <= tree["bin"][at]
        node[open_rows] = np.where(low, tree["left"][at], tree["right"][at])
    return node


def tree_arrays(tree) -> dict[str, np.ndarray]:
    return {name: np.array(getattr(tree, name)) for name in ("feature", "bin", "left", "right", "value")}


def _decided(block: dict) -> dict:
    """The block's queries whose labels differ, with bins by feature.

    The other queries have no pairs to learn from, and an NDCG of 1 in any order. So
    only the bins of their training rows are kept, and the number of those that validate.
    """
    sides, differing = [], []
    for label, start, ideals in block["sides"]:
        length = np.diff(np.append(start, len(label)))
        differ = np.maximum.reduceat(label, start) > np.minimum.reduceat(label, start) if len(start) else np.zeros(0, bool)
        kept = length[differ]
        differing.append(np.repeat(differ, length))
        sides.append((label[differing[-1]], np.cumsum(kept) - kept, [ideal[differ] for ideal in ideals]))
    bins, train = block["bins"], len(differing[0])
    own = np.concatenate(differing)
    return {
        "bins": np.ascontiguousarray(bins[own].T), "alike": np.ascontiguousarray(bins[:train][~own[:train]].T),
        "score": np.zeros(own.sum()), "sides": sides, "settled": len(block["sides"][1][1]) - len(sides[1][1]),
    }


def rows_at(tree: dict[str, np.ndarray], bins: np.ndarray, nodes: list[int]):
    """Each of ``nodes`` with the numbers of the rows that pass it; ``bins`` are by feature. No node lies below another."""
    needed = np.zeros(len(tree["feature"]), bool)
    needed[nodes] = True
    for node in np.flatnonzero(tree["feature"] >= 0)[::-1]:  # children come after their parents
        needed[node] |= needed[tree["left"][node]] | needed[tree["right"][node]]
    wanted, todo = set(nodes), [(0, np.arange(bins.shape[1]))]
    while todo:
        node, rows = todo.pop()
        if node in wanted:
            yield node, rows
            continue
        low = bins[tree["feature"][node]][rows] <= tree["bin"][node]
        todo += [(child, rows[side]) for child, side in ((tree["left"][node], low), (tree["right"][node], ~low)) if needed[child]]


def _merged(one: tuple, other: tuple) -> tuple:
    cells, place = np.unique(np.concatenate([one[0], other[0]]), return_inverse=True)
    values = np.concatenate([one[1], other[1]], axis=1)
    return cells, np.stack([np.bincount(place, row, len(cells)) for row in values])


def _sum_task(blocks, tree: dict[str, np.ndarray], nodes: list[int], width: int):
    """This task's sums of gradient, hessian and rows by node, feature and bin, without empty ones; and its NDCG sums."""
    sums, ndcg = np.zeros((3, len(nodes), width, RADIX)), 0
    place = {node: i for i, node in enumerate(nodes)}
    for block in blocks:
        gradient, hessian = block["gradients"]
        for node, rows in rows_at(tree, block["bins"][:, :len(gradient)], nodes):
            weights = gradient[rows], hessian[rows], None
            for feature, bins in enumerate(block["bins"]):
                own = bins[rows].astype(np.intp)
                for total, values in zip(sums, weights):
                    total[place[node], feature] += np.bincount(own, values, RADIX)
        for node, rows in rows_at(tree, block["alike"], nodes):
            for feature, bins in enumerate(block["alike"]):
                sums[2, place[node], feature] += np.bincount(bins[rows], minlength=RADIX)
        ndcg = ndcg + block["ndcg"]
    sums = sums.reshape(3, -1)
    filled = np.flatnonzero(sums[2])
    yield (filled, sums[:, filled]), ndcg


def sum_by_node(graded: RDD, tree: dict[str, np.ndarray], nodes: list[int], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sums of gradient, hessian and rows for each of ``nodes``, by feature and bin, and the sums behind the validation NDCG."""
    sums, ndcg = merge_sums(graded.mapPartitions(partial(_sum_task, tree=tree, nodes=nodes, width=width)), len(nodes) * width * RADIX)
    return sums.reshape(3, len(nodes), width, RADIX).swapaxes(0, 1), ndcg


def merge_sums(found: RDD, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Totals of the sums by cell, and of the NDCG sums, that each task found."""
    if found.getNumPartitions() * size > DIRECT_SUMS:
        parts = [found.treeReduce(lambda a, b: (_merged(a[0], b[0]), a[1] + b[1]))]
    else:
        parts = found.collect()
    sums = np.zeros((3, size))
    for (cells, values), _ in parts:
        sums[:, cells] += values
    return sums, np.atleast_1d(sum(ndcg for _, ndcg in parts))


def rounds(p, measure: Callable, grow: Callable) -> tuple[list, list[tuple], int, int]:
    """Trees, validation NDCG by round, the number of trees to keep and the round where training stopped.

    ``measure`` adds a tree to the scores (None at first) and returns the sums by cell and those
    behind the validation NDCG; ``grow`` makes the next tree from the sums by cell.
    """
    trees, history, best = [], [], {k: (-np.inf, 0) for k in p.ks}
    for done in range(p.num_rounds + 1):
        sums, ndcg = measure(trees[-1] if trees else None)
        if done and ndcg[-1] > 0:
            means = (ndcg[:-1] / ndcg[-1]).tolist()
            history.append((done, *means))
            best = {k: max(best[k], (mean, done), key=lambda found: found[0]) for k, mean in zip(p.ks, means)}
            stalled = [k for k in p.ks if done - best[k][1] >= p.early_stopping_rounds]
            if stalled:
                return trees, history, best[stalled[0]][1], done
        if done < p.num_rounds:
            trees.append(grow(sums))
    return trees, history, best[p.ks[0]][1] if history else len(trees), len(trees)
