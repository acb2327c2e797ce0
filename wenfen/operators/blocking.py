"""Bounded candidate-pair work inside groups, and connected components.

Candidate groups (an LSH bucket, a vector cell) can be hot, and most are
singletons. `block_pairs` drops singleton groups, splits every group into
hash blocks of at most about `block_rows` members, and packs many groups
into hash shards sized from the data, so one Python call handles about
`block_rows` rows whatever the group sizes are. A row of block b meets
every block of its own group through one shuffle keyed by (shard, lower
block, higher block); one task therefore only ever holds two blocks. The
caller's NumPy function receives the candidate positions and returns only
the pairs it keeps, so candidate pairs are never materialised as rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored


def block_pairs(
    df: DataFrame,
    group: str,
    item: str,
    block_rows: int,
    fn,
    schema,
) -> DataFrame:
    """Apply `fn(left_pdf, right_pdf, li, ri)` to the candidate pairs of every group.

    `li`/`ri` are row positions into the two frames: each pair shares a
    group, and within one block only pairs with left item < right item are
    offered, so every unordered pair of distinct items is offered once.
    """
    sizes = df.groupBy(group).agg(F.count(F.lit(1)).alias("_size")).filter(F.col("_size") >= 2)
    total = sizes.agg(F.sum("_size")).first()[0] or 0
    shards = max(1, -(-int(total) // block_rows))
    nb = F.greatest(F.lit(1), F.ceil(F.col("_size") / F.lit(block_rows))).cast("long")
    blocked = (
        df.join(sizes, group)
        .withColumn("_nb", nb)
        .withColumn("_blk", F.pmod(F.xxhash64(F.col(item)), F.col("_nb")))
        .withColumn("_shard", F.pmod(F.xxhash64(F.col(group)), F.lit(shards)))
    )
    cols = list(df.columns)
    keyed = blocked.select(
        *cols, "_blk", "_shard", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_nb") - 1)).alias("_other")
    ).select(*cols, "_blk", "_shard", F.least("_blk", "_other").alias("_i"), F.greatest("_blk", "_other").alias("_j"))

    empty = {f.name: [] for f in schema.fields}

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        i, j = int(pdf["_i"].iloc[0]), int(pdf["_j"].iloc[0])
        left = pdf[pdf["_blk"] == i].reset_index(drop=True)
        right = left if i == j else pdf[pdf["_blk"] == j].reset_index(drop=True)
        m = pd.merge(
            pd.DataFrame({group: left[group], "li": np.arange(len(left))}),
            pd.DataFrame({group: right[group], "ri": np.arange(len(right))}),
            on=group,
        )
        li, ri = m["li"].to_numpy(), m["ri"].to_numpy()
        if i == j:
            keep = left[item].to_numpy()[li] < right[item].to_numpy()[ri]
            li, ri = li[keep], ri[keep]
        if len(li) == 0:
            return pd.DataFrame(empty)
        return fn(left[cols], right[cols], li, ri)

    return keyed.groupBy("_shard", "_i", "_j").applyInPandas(run, schema)


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) with component = the smallest node id reachable, from (src, dst) edges.

    Contraction: each round every node moves onto whichever of itself and its
    neighbours a fresh random order puts first, and the edges are rewritten
    between the nodes moved to. That leaves a fraction of the nodes, so the
    number of rounds follows the logarithm of their count, chains included.
    Rounds end when no edge is left. Self-links and links with a null end are
    ignored. Each round is a written table, so lineage stays one round deep.
    """
    both = F.array(F.struct("src", "dst"), F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")))
    live = stored(edges.filter(F.col("src") != F.col("dst")).select(F.inline(both)).distinct(), "components")
    labels = live.select(F.col("src").alias("node"), F.col("src").alias("at")).distinct()
    turn = 0
    while not live.isEmpty():
        turn += 1

        def rank(c: str, turn: int = turn):
            return F.struct(F.xxhash64(F.lit(turn), F.col(c)).alias("rank"), F.col(c).alias("to"))

        nearest = live.groupBy("src").agg(F.min(rank("dst")).alias("near"))
        moves = stored(nearest.select("src", F.least("near", rank("src"))["to"].alias("to")), "components")
        moved = labels.join(moves.withColumnRenamed("src", "at"), "at", "left")
        labels = stored(moved.select("node", F.coalesce("to", "at").alias("at")), "components")
        rewritten = (
            live.join(moves, "src")
            .select(F.col("to").alias("src"), "dst")
            .distinct()
            .join(moves.select(F.col("src").alias("dst"), F.col("to").alias("end")), "dst")
            .select("src", F.col("end").alias("dst"))
            .filter(F.col("src") != F.col("dst"))
            .distinct()
        )
        live = stored(rewritten, "components")
    smallest = labels.groupBy("at").agg(F.min("node").alias("component"))
    return labels.join(smallest, "at").select("node", "component")
