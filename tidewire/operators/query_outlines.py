"""Boosting rounds over outlines of queries, for few combinations of inputs.

Rows of a query that fall into the same cell (combination of bins) always have equal
scores. So the weight of a query's pairs, and its NDCG, depend only on how its cells
are ordered. Both are computed once for every possible order, if the query has up to
``MAX_SHARED`` cells. A round then looks up each cell's score and picks the order that
holds, whatever the number of rows. Queries with more cells keep their rows.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from itertools import combinations, product

import numpy as np
from pyspark import RDD, StorageLevel
from tidewire.operators.query_blocks import leaf_of, merge_sums, rounds, tree_arrays

#: Cells up to which a query's orders are listed: 1, 3 and 13 of them, with ties.
MAX_SHARED = 3


def _order_code(scores: np.ndarray) -> np.ndarray:
    """A number for the order of each row's scores, ties included."""
    code = np.zeros(len(scores), np.int64)
    for a, b in combinations(range(scores.shape[1]), 2):
        code = 3 * code + 1 + np.sign(scores[:, a] - scores[:, b]).astype(np.int64)
    return code


def _orders(cells: int) -> tuple[np.ndarray, np.ndarray]:
    """Every order of so many cells as example scores, and the place of each code among them."""
    levels = np.array(list(product(range(cells), repeat=cells)), dtype=float)
    codes, first = np.unique(_order_code(levels), return_index=True)
    place = np.zeros(3 ** (cells * (cells - 1) // 2), np.int64)
    place[codes] = np.arange(len(codes))
    return levels[first], place


ORDERS = {cells: _orders(cells) for cells in range(1, MAX_SHARED + 1)}


def _outline(cells: np.ndarray, label: np.ndarray, start: np.ndarray, best: list[np.ndarray], num_cells: int, measure: Callable):
    """(cells, measures by order) of queries with equally many cells; and (cells, label, start, best) of the rest.

    ``measure`` takes scores, labels, starts, best DCGs, and each row's place among its query's cells.
    """
    length = np.diff(np.append(start, len(label)))
    query = np.repeat(np.arange(len(start)), length)
    pairs, pair = np.unique(query * num_cells + cells, return_inverse=True)
    own = pairs // num_cells
    counts = np.bincount(own, minlength=len(start))
    place = (np.arange(len(pairs)) - (np.cumsum(counts) - counts)[own])[pair]
    outlines, rest = [], None
    for number in np.unique(np.minimum(counts, MAX_SHARED + 1)).tolist():
        chosen = counts == number if number <= MAX_SHARED else counts > MAX_SHARED
        rows, lengths = chosen[query], length[chosen]
        part = label[rows], np.cumsum(lengths) - lengths, [ideal[chosen] for ideal in best]
        if number > MAX_SHARED:
            rest = cells[rows], *part
            continue
        by_order = [measure(levels[place[rows]], *part, place[rows], number) for levels in ORDERS[number][0]]
        outlines.append(((pairs % num_cells)[chosen[own]].reshape(-1, number), np.stack(by_order, axis=1)))
    return outlines, rest


def _in_order(scores: np.ndarray, by_order: np.ndarray) -> np.ndarray:
    """Each query's measures under the order that its cells' scores have."""
    return by_order[np.arange(len(scores)), ORDERS[scores.shape[1]][1][_order_code(scores)]]
