"""Hard negatives for contrastive training: rows of other labels that score almost like the right ones.

Anchors are compared with all rows, by inner product.  They come in blocks, and each block is
joined into a tree of least total length.  If a row's score at one anchor is known, its score at
the next one along an edge differs by at most the edge's length times the row's norm.  So a row
whose possible scores lie outside the wanted window is left out there, and only the others are
scored.  Anchors at the end of an edge too long to leave out anything are scored at once.

Rows stay where they are: blocks of anchors of a bounded size are sent to them, one lot after
another, and each task keeps only the best few rows for each anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundsift.session import checkpointed

# Anchors in a tree, bytes of anchors sent to the tasks at a time, and rows scored at a time.
ANCHORS_IN_TREE = 1_000
BYTES_AT_ONCE = 64_000_000
ROWS_AT_ONCE = 4_096

TREE_SCHEMA = "block int, place int, anchor bigint, label bigint, vector array<double>, parent int, edge double"
FOUND_SCHEMA = "anchor bigint, positive bigint, positive_score bigint, id bigint, score bigint"


def as_matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Lists of numbers as rows of a matrix; short ones end in zeros, long ones are cut to ``width``."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    width = int(lengths.max(initial=0)) if width is None else width
    if (lengths == width).all():
        return values.reshape(len(lengths), width)
    matrix = np.zeros((len(lengths), width))
    row = np.repeat(np.arange(len(lengths)), lengths)
    column = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    matrix[row[column < width], column[column < width]] = values[column < width]
    return matrix


def plant_tree(block: pa.Table) -> pa.Table:
    """A block's anchors in the order in which a tree of least total length reaches them, each with its parent."""
    block = block.combine_chunks().sort_by([("anchor", "ascending"), ("label", "ascending")])
    ids = block["anchor"].to_numpy()
    block = block.take(np.flatnonzero(np.append(True, ids[1:] != ids[:-1])))
    x = as_matrix(block["vector"].combine_chunks())
    order, parent, edge = [0], np.zeros(len(x), np.int32), np.full(len(x), np.inf)
    place = np.zeros(len(x), np.int32)
    left = np.ones(len(x), bool)
    left[0] = False
    while left.any():
        distance = np.linalg.norm(x - x[order[-1]], axis=1)
        nearer = left & (distance < edge)
        edge[nearer], parent[nearer] = distance[nearer], len(order) - 1
        order.append(int(np.where(left, edge, np.inf).argmin()) if np.isfinite(edge[left]).any() else int(left.argmax()))
        left[order[-1]] = False
    place[order] = np.arange(len(order))
    tree = block.append_column("place", pa.array(place)).append_column("parent", pa.array(parent)).append_column("edge", pa.array(edge))
    return tree.select(["block", "place", "anchor", "label", "vector", "parent", "edge"])


def bounded_scores(x: np.ndarray, tree: dict[str, np.ndarray], low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Scores of the rows of ``x`` at each anchor: exact within ``low`` to ``high``, somewhere outside that otherwise."""
    norms = np.linalg.norm(x, axis=1)
    # Where even a row without any score at the parent could reach the window, the edge tells nothing.
    direct = ~(tree["edge"] * norms.max(initial=0.0) < low)
    scores = np.empty((len(low), len(x)))
    scores[direct] = tree["vector"][direct] @ x.T
    slack: dict[int, np.ndarray] = {}
    for a in np.flatnonzero(~direct):
        parent = tree["parent"][a]
        reach = slack.get(parent, 0.0) + tree["edge"][a] * norms + 0.5
        scores[a] = scores[parent]
        open_to = (scores[a] + reach >= low[a]) & (scores[a] - reach <= high[a])
        scores[a, open_to] = x[open_to] @ tree["vector"][a]
        slack[a] = np.where(open_to, 0.0, reach)
    return scores


def best_of(window: np.ndarray, ids: np.ndarray, scores: np.ndarray, most: int) -> np.ndarray:
    """Places of the ``most`` best entries of each window: high scores first, then small ids, each id once."""
    order = np.lexsort((-scores, ids, window))
    w, i = window[order], ids[order]
    order = order[np.append(True, (w[1:] != w[:-1]) | (i[1:] != i[:-1]))[: len(order)]]
    order = order[np.lexsort((ids[order], -scores[order], window[order]))]
    w = window[order]
    starts = np.flatnonzero(np.append(True, w[1:] != w[:-1])[: len(w)])
    rank = np.arange(len(w)) - np.repeat(starts, np.diff(np.append(starts, len(w))))
    return order[rank < most]


def search(rows: DataFrame, trees: DataFrame, windows: DataFrame, same_label: bool, most: int) -> DataFrame:
    """The ``most`` best rows of each window: rows of the anchor's label, or of other labels, that score within it.

    ``windows`` has ``block``, ``anchor``, ``positive``, ``low`` and ``high``; an anchor may have several.
    """
    context = rows.sparkSession.sparkContext
    size = trees.agg(F.max(F.size("vector")), F.max("block")).first()
    width, last = size[0] or 0, -1 if size[1] is None else size[1]
    blocks = max(1, BYTES_AT_ONCE // (ANCHORS_IN_TREE * (8 * width + 200)))
    found = []
    for start in range(0, last + 1, blocks):
        lot = F.col("block").between(start, start + blocks - 1)
        sent = context.broadcast((trees.filter(lot).toArrow(), windows.filter(lot).toArrow()))
        found.append(rows.mapInArrow(scan_for(sent, width, same_label, most), FOUND_SCHEMA))
    if not found:
        return rows.sparkSession.createDataFrame([], FOUND_SCHEMA + ", rank int")
    best = reduce(DataFrame.unionByName, found).groupBy("anchor", "positive", "positive_score", "id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "id")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)


def scan_for(sent, width: int, same_label: bool, most: int):
    """The function that scans a partition's rows for the anchors and windows of ``sent``."""

    def prepared() -> Iterator[tuple[dict[str, np.ndarray], dict[str, np.ndarray]]]:
        trees, windows = sent.value
        for block in np.unique(trees["block"].to_numpy()):
            part = trees.filter(pc.equal(trees["block"], block)).combine_chunks().sort_by("place")
            tree = {name: part[name].to_numpy() for name in ("anchor", "label", "parent", "edge")}
            tree["vector"] = as_matrix(part["vector"].combine_chunks(), width)
            own = windows.filter(pc.equal(windows["block"], block))
            wanted = {name: own[name].to_numpy() for name in ("anchor", "positive", "low", "high")}
            by_id = np.argsort(tree["anchor"])
            wanted["at"] = by_id[np.searchsorted(tree["anchor"][by_id], wanted["anchor"])]
            by_place = np.argsort(wanted["at"], kind="stable")
            wanted = {name: values[by_place] for name, values in wanted.items()}
            wanted["least"] = wanted["low"].astype(np.float64)  # rises as better rows turn up
            yield tree, wanted

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = list(prepared())
        best = [tuple(np.empty(0, kind) for kind in (np.int64, np.int64, np.float64)) for _ in blocks]
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                x = as_matrix(part["vector"], width)
                ids, labels = part["id"].to_numpy(), part["label"].to_numpy()
                for k, (tree, wanted) in enumerate(blocks):
                    best[k] = merged(x, ids, labels, tree, wanted, best[k])
        for (_, wanted), (window, ids, scores) in zip(blocks, best):
            if len(window):
                yield pa.record_batch({
                    "anchor": pa.array(wanted["anchor"][window]), "positive": pa.array(wanted["positive"][window]),
                    "positive_score": pa.array(wanted["high"][window]), "id": pa.array(ids), "score": pa.array(scores.astype(np.int64)),
                })

    def merged(x, ids, labels, tree, wanted, best):
        low, high = np.full(len(tree["anchor"]), np.inf), np.full(len(tree["anchor"]), -np.inf)
        np.minimum.at(low, wanted["at"], wanted["least"])
        np.maximum.at(high, wanted["at"], wanted["high"])
        scores = bounded_scores(x, tree, low, high)
        fits = (scores >= low[:, None]) & (scores <= high[:, None]) & ((tree["label"][:, None] == labels) == same_label)
        fits &= tree["anchor"][:, None] != ids
        anchor, row = np.nonzero(fits)
        score = scores[anchor, row]
        # Every find goes to those windows of its anchor that it lies in.
        first, end = (np.searchsorted(wanted["at"], anchor, side) for side in ("left", "right"))
        find = np.repeat(np.arange(len(anchor)), end - first)
        window = np.arange(len(find)) - np.repeat(np.cumsum(end - first) - (end - first), end - first) + first[find]
        inside = (score[find] >= wanted["least"][window]) & (score[find] <= wanted["high"][window])
        find, window = find[inside], window[inside]
        entries = [np.concatenate(pair) for pair in zip(best, (window, ids[row[find]], score[find]))]
        entries = tuple(e[best_of(*entries, most)] for e in entries)
        full = np.flatnonzero(np.bincount(entries[0], minlength=len(wanted["at"])) == most)
        last = np.searchsorted(entries[0], full, "right") - 1
        wanted["least"][full] = np.maximum(wanted["least"][full], entries[2][last])
        return entries

    return scan


def hard_negatives(
    rows: DataFrame, is_anchor: Column, row_id: str = "vec_id", label: str = "label", vector: str = "embedding",
    steps: int = 256, positives: int = 5, negatives: int = 5, least_percent: int = 80,
) -> DataFrame:
    """For each anchor and each of its best rows of the same label, the best rows of other labels that score
    at most as high, and at least ``least_percent`` of that.

    Components are counted in whole ``steps`` of one, rounded down, so that scores are whole numbers; they are
    exact up to 2^53.  Equal scores go by id.  Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows with a null id, label or vector, or with a component that is null or not finite, take no part.
    Vectors of unequal lengths are compared as if the shorter one ended in zeros.  An id that comes repeatedly
    counts once for an anchor, with its best score.  An empty table gives an empty result.
    """
    broken = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform(vector, lambda x: F.floor(F.lit(steps) * x.cast("double")).cast("double"))
    usable = rows.filter(F.col(row_id).isNotNull() & F.col(label).isNotNull() & F.coalesce(~broken, F.lit(False)))
    usable = usable.select(
        F.col(row_id).cast("bigint").alias("id"), F.col(label).cast("bigint").alias("label"), whole.alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    )
    anchors = usable.filter("is_anchor")
    blocks = -(-anchors.count() // ANCHORS_IN_TREE)
    block = F.pmod(F.xxhash64("id"), F.lit(max(1, blocks))).cast("int").alias("block")
    trees = checkpointed(anchors.select(block, F.col("id").alias("anchor"), "label", "vector").groupBy("block").applyInArrow(plant_tree, TREE_SCHEMA))
    compared = usable.select("id", "label", "vector")

    least, most = -(1 << 62), 1 << 62
    everywhere = trees.select("block", "anchor", F.col("anchor").alias("positive"), F.lit(least).alias("low"), F.lit(most).alias("high"))
    right = search(compared, trees, everywhere, True, positives).select("anchor", F.col("id").alias("positive"), F.col("score").alias("high"))
    low = F.call_function("div", F.col("high") * least_percent + 99, F.lit(100).cast("bigint")).alias("low")
    windows = checkpointed(right.join(trees.select("block", "anchor"), "anchor").select("block", "anchor", "positive", low, "high").filter("low <= high"))
    return search(compared, trees, windows, False, negatives).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank", F.col("id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"),
    )
