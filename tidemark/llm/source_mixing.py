"""Mix sources to target weights by fitting a subset of documents to each word budget.

A source whose target exceeds its size repeats all its documents; what remains of the
target is a subset-sum problem over document lengths. Only the number of documents of each
length matters for it, so it is solved on that small table, and the documents are then
chosen by length and a seeded hash.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.llm.storage import RunTables
from tidemark.llm.text_arrays import WORD_PATTERN

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
#: The dynamic programme covers this many words; longer budgets are first filled from above.
EXACT_WORDS = 1 << 16
#: Documents of one source and length that are ranked together.
SLOT = 4096


def share_targets(sizes: list[int], weights: list[float], most: float = MAX_REPEATS) -> list[float]:
    """Share the sum of sizes by weight, none above ``most`` times its size.

    What a full source can't take goes to the others by weight, until none is above.
    """
    targets, open_, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if unit * weights[i] >= most * sizes[i]}
        for i in full or open_:
            targets[i] = float(most * sizes[i]) if full else unit * weights[i]
        left -= sum(targets[i] for i in full)
        open_ = open_ - full if full else set()
    return targets


def fit_budget(lengths: list[int], counts: list[int], budget: int) -> list[int]:
    """How many documents of each length to take so that their words sum to ``budget``.

    Every length first gives its proportional share, rounded down, so the mix of lengths is
    kept. Longest first, documents then fill the gap down to ``EXACT_WORDS``, and a bounded
    knapsack finds the largest sum that fits in the rest.
    """
    total = sum(n * c for n, c in zip(lengths, counts))
    if not total or budget <= 0:
        return [0] * len(lengths)
    taken = [c * min(budget, total) // total for c in counts]
    left = min(budget, total) - sum(n * t for n, t in zip(lengths, taken))
    order = sorted(range(len(lengths)), key=lambda i: -lengths[i])
    for i in order:
        if left > EXACT_WORDS and lengths[i]:
            more = min(counts[i] - taken[i], -(-(left - EXACT_WORDS) // lengths[i]), left // lengths[i])
            taken[i] += more
            left -= more * lengths[i]
    reach, within, steps = 1, (1 << left + 1) - 1, []  # bit s of reach: the sum s is possible
    for i in order:
        spare, step = min(counts[i] - taken[i], left // lengths[i] if lengths[i] else 0), 1
        while spare > 0 and not reach >> left & 1:
            step = min(step, spare)
            steps.append((i, step, reach))
            reach |= reach << step * lengths[i] & within
            spare, step = spare - step, step * 2
    rest = reach.bit_length() - 1
    for i, step, before in reversed(steps):
        if not before >> rest & 1:
            taken[i] += step
            rest -= step * lengths[i]
    return taken


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, seed: int = 0) -> DataFrame:
    """Decide how many words of each document (doc_id, source, text) a mix takes.

    Sources in code-point order, null last, have ``weights`` in turn. Returns doc_id, size
    (words), source_size, target and taken, a multiple of size. A null text has size 0. The
    result depends only on the rows and the seed. Rows that repeat a doc_id are ranked alike
    and may be taken in either order. An empty table gives no rows; other columns are ignored.
    """
    stored = RunTables(docs.sparkSession, "source-mixing").store
    sizes = stored(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long").alias("size")), "sizes")
    # one row per source
    sources = sorted(((r.source, r.words) for r in sizes.groupBy("source").agg(F.sum("size").alias("words")).collect()),
                     key=lambda r: (r[0] is None, r[0] or ""))
    targets = share_targets([words for _, words in sources], [weights[i % len(weights)] for i in range(len(sources))])
    plans = docs.sparkSession.createDataFrame(
        [(i, source, words, target, int(target // words) if words else 0) for i, ((source, words), target) in enumerate(zip(sources, targets))],
        "number int, named string, source_size long, target double, copies long")
    sizes = sizes.join(F.broadcast(plans), F.col("source").eqNullSafe(F.col("named"))).drop("source", "named")

    def fit(lengths: pd.DataFrame) -> pd.DataFrame:
        lengths = lengths.sort_values("size")
        first = lengths.iloc[0]
        budget = round(first["target"] - first["copies"] * first["source_size"])
        lengths["take"] = fit_budget(lengths["size"].tolist(), lengths["count"].tolist(), budget)
        return lengths[["number", "size", "count", "take"]]

    chosen = (sizes.groupBy("number", "size", "source_size", "target", "copies").count()
              .groupBy("number").applyInPandas(fit, "number int, size long, count long, take long"))
    dealt = stored(sizes.join(chosen, ["number", "size"]).withColumn("order", F.xxhash64("doc_id", F.lit(seed)))
                   .withColumn("slot", F.expr(f"pmod(order, ceil(count / {SLOT}))")), "dealt")
    by_length = Window.partitionBy("number", "size").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = (dealt.groupBy("number", "size", "slot").agg(F.count("*").alias("here"), F.first("take").alias("take"))
             .withColumn("quota", F.col("take") - F.coalesce(F.sum("here").over(by_length), F.lit(0))).select("number", "size", "slot", "quota"))
    rank = F.row_number().over(Window.partitionBy("number", "size", "slot").orderBy("order", "doc_id"))
    return (dealt.withColumn("rank", rank).join(slots, ["number", "size", "slot"])
            .select("doc_id", "size", "source_size", "target",
                    (F.col("size") * (F.col("copies") + (F.col("rank") <= F.col("quota")).cast("long"))).alias("taken")))
