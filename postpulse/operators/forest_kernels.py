"""NumPy kernels of the isolation forest that run inside Spark tasks.

They depend only on NumPy and pandas, so this module is shipped with the
tasks by value and needs no installation on the workers.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

EULER_GAMMA = 0.5772156649


def average_path_length(n: np.ndarray | float) -> np.ndarray:
    """c(n): mean path length of an unsuccessful search in a binary tree of n
    points; c(1) = 0, c(2) = 1, c(n) = 2 (ln(n - 1) + gamma) - 2 (n - 1) / n."""
    n = np.asarray(n, dtype="float64")
    out = np.zeros_like(n)
    two = n == 2
    big = n > 2
    out[two] = 1.0
    nb = n[big]
    out[big] = 2.0 * (np.log(nb - 1.0) + EULER_GAMMA) - 2.0 * (nb - 1.0) / nb
    return out


def tree_depth_limit(psi: int) -> int:
    return int(math.ceil(math.log2(max(psi, 2))))


NODE_COLUMNS = ["tree", "node", "feature", "threshold", "left", "right", "value"]


def grow_tree(x: np.ndarray, tree: int, seed: int, max_depth: int) -> pd.DataFrame:
    """Grow one isolation tree on the rows of ``x`` (already in a fixed order).

    A node splits on a random feature that is not constant within it, at a
    threshold uniform in [min, max); rows ``<= threshold`` go left, so both
    children are non-empty. Growth stops at ``max_depth``, at one row or at
    identical rows. A leaf's value is its depth plus c(rows in the leaf).
    """
    rng = np.random.default_rng([seed, tree])
    feature, threshold, left, right, value = [], [], [], [], []

    def new_node() -> int:
        feature.append(-1)
        threshold.append(0.0)
        left.append(-1)
        right.append(-1)
        value.append(0.0)
        return len(feature) - 1

    stack = [(new_node(), np.arange(x.shape[0]), 0)]
    while stack:
        node, rows, depth = stack.pop()
        size = rows.shape[0]
        candidates = np.empty(0, dtype=int)
        if depth < max_depth and size > 1:
            sub = x[rows]
            lo, hi = sub.min(axis=0), sub.max(axis=0)
            candidates = np.flatnonzero(hi > lo)
        if candidates.size == 0:
            value[node] = depth + float(average_path_length(size))
            continue
        f = int(candidates[rng.integers(candidates.size)])
        t = float(rng.uniform(lo[f], hi[f]))
        go_left = x[rows, f] <= t
        l_node, r_node = new_node(), new_node()
        feature[node], threshold[node], left[node], right[node] = f, t, l_node, r_node
        stack.append((r_node, rows[~go_left], depth + 1))
        stack.append((l_node, rows[go_left], depth + 1))
    n = len(feature)
    return pd.DataFrame(
        {
            "tree": np.full(n, tree, dtype="int64"),
            "node": np.arange(n, dtype="int64"),
            "feature": np.asarray(feature, dtype="int64"),
            "threshold": np.asarray(threshold, dtype="float64"),
            "left": np.asarray(left, dtype="int64"),
            "right": np.asarray(right, dtype="int64"),
            "value": np.asarray(value, dtype="float64"),
        }
    )


def make_fitter(feature_cols: list[str], seed: int, max_depth: int, n_trees: int,
                n_groups: int, psi: int):
    """A grouped-map function: the whole pool in, the nodes of the trees
    ``t`` with ``t % n_groups == group`` out.

    The pool is put in its fixed order (pool draw, then tie-break), and tree
    ``t`` takes ``psi`` pool rows without replacement from a generator seeded
    with ``(seed, t)``, so the sample of every tree is independent of how the
    pool reached the task.
    """

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        group = int(pdf["group"].iloc[0])
        pdf = pdf.sort_values(["pool_draw", "tiebreak"], kind="mergesort")
        x = pdf[feature_cols].to_numpy(dtype="float64")
        trees = []
        for tree in range(group, n_trees, n_groups):
            rows = np.random.default_rng([seed, tree, 1]).choice(x.shape[0], size=psi, replace=False)
            trees.append(grow_tree(x[np.sort(rows)], tree, seed, max_depth))
        if not trees:
            return pd.DataFrame({c: pd.Series(dtype="float64") for c in NODE_COLUMNS})
        return pd.concat(trees, ignore_index=True)

    return fit


def pack_model(nodes: pd.DataFrame, n_trees: int) -> dict[str, np.ndarray]:
    """Node table as padded per-tree arrays for vectorised traversal."""
    width = int(nodes["node"].max()) + 1
    arrays = {
        "feature": np.full((n_trees, width), -1, dtype="int64"),
        "threshold": np.zeros((n_trees, width)),
        "left": np.zeros((n_trees, width), dtype="int64"),
        "right": np.zeros((n_trees, width), dtype="int64"),
        "value": np.zeros((n_trees, width)),
    }
    t = nodes["tree"].to_numpy()
    k = nodes["node"].to_numpy()
    for name in arrays:
        arrays[name][t, k] = nodes[name].to_numpy()
    return arrays


#: Path lengths are summed in units of 2^-32.
PATH_STEPS = 2.0**32


def mean_path_length(model: dict[str, np.ndarray], x: np.ndarray, max_depth: int) -> np.ndarray:
    """Mean over trees of each row's path length, all trees at once."""
    n_trees = model["feature"].shape[0]
    n = x.shape[0]
    node = np.zeros((n_trees, n), dtype="int64")
    tree_idx = np.arange(n_trees)[:, None]
    row_idx = np.broadcast_to(np.arange(n)[None, :], (n_trees, n))
    for _ in range(max_depth):
        f = model["feature"][tree_idx, node]
        leaf = f < 0
        if leaf.all():
            break
        vals = x[row_idx, np.where(leaf, 0, f)]
        go_left = vals <= model["threshold"][tree_idx, node]
        nxt = np.where(go_left, model["left"][tree_idx, node], model["right"][tree_idx, node])
        node = np.where(leaf, node, nxt)
    # Whole numbers add up to the same sum in any order, whatever the batch size.
    steps = np.rint(model["value"] * PATH_STEPS).astype("int64")
    return steps[tree_idx, node].sum(axis=0) / (PATH_STEPS * n_trees)


def raw_scores(mean_h: np.ndarray, psi: int) -> np.ndarray:
    """-2^(-E[h] / c(psi)); the exponent is -1 when c(psi) is 0."""
    denom = float(average_path_length(psi))
    ratio = mean_h / denom if denom > 0 else np.ones_like(mean_h)
    return -np.power(2.0, -ratio)


def make_scorer(model_bc, psi: int, max_depth: int):
    """A scalar pandas function: feature columns in, raw scores out."""

    def score(*cols: pd.Series) -> pd.Series:
        x = np.column_stack([c.to_numpy(dtype="float64") for c in cols])
        return pd.Series(raw_scores(mean_path_length(model_bc.value, x, max_depth), psi))

    return score
