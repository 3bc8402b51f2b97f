"""Mixing document sources to target weights by a temperature.

A source with the share ``p`` of all tokens gets the weight ``p ** t`` over the
sum of all such powers.  At ``t = 1`` sources keep their shares, at ``t = 0`` all
weigh the same.  The exponent is found by bisection: the flattest mix in which no
source is repeated more than ``max_repeats`` times as often as the least repeated
one, or the mix whose entropy meets a target.

The weights are then realised.  The budget of tokens defaults to the smallest one
that uses every document at least once, so mixing drops nothing.  Each source
passes through as many random permutations of its documents as its part of the
budget needs, the last one cut short, and these are dealt evenly over
``blocks``.  Every block so holds the sources at their weights, in random order.

All of it follows from the document's id and the seed.  No step sorts a source or
puts it in one task.

Defined cases: a null source is a source of its own; a text without words counts
one token, so that it has a place; rows that repeat are placed together.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelserve.llm.storage import stored
from modelserve.llm.text import words

BISECTIONS = 50
LARGEST_EXPONENT = 1024.0
SHARE_STEPS = 256
CUT_STEPS = 4096


@dataclass(frozen=True)
class Mix:
    """What to aim for; give one of ``max_repeats`` and ``target_entropy`` (in bits)."""

    max_repeats: float | None = 2.0
    target_entropy: float | None = None
    budget_tokens: int | None = None
    blocks: int = 64
    seed: int = 0


def _bisect(is_low: callable, low: float = 0.0, high: float = 1.0) -> float:
    for _ in range(BISECTIONS):
        middle = (low + high) / 2
        low, high = (middle, high) if is_low(middle) else (low, middle)
    return high


def exponent(shares: list[tuple[float, int]], mix: Mix) -> float:
    """The exponent for groups of (token share, number of sources with that share).

    A target entropy that no exponent reaches gives the nearest one.
    """
    if not shares:
        return 1.0
    if mix.target_entropy is None:
        most, least = max(shares)[0], min(shares)[0]
        # A source is repeated weight / share = share ** (t - 1) times, up to a factor.
        return _bisect(lambda t: (least / most) ** (t - 1) > mix.max_repeats)

    largest = max(shares)[0]

    def entropy(t: float) -> float:
        raised = [((p / largest) ** t, n) for p, n in shares]
        total = sum(n * p for p, n in raised)
        return -sum(n * p / total * math.log2(p / total) for p, n in raised if p > 0)

    # Below the entropy of the sources as they are, the exponent exceeds 1.
    high = 1.0
    while entropy(high) > mix.target_entropy and high < LARGEST_EXPONENT:
        high *= 2
    return _bisect(lambda t: entropy(t) > mix.target_entropy, high=high)


def _place(seed: int, epoch: Column | int) -> Column:
    """A document's place in a permutation of its source, from 0 to below 1."""
    hashed = F.xxhash64(F.lit(seed), F.lit(epoch) if isinstance(epoch, int) else epoch, "doc_id")
    return F.pmod(hashed, F.lit(1 << 52)) / float(1 << 52)


def source_weights(tokens: DataFrame, mix: Mix) -> DataFrame:
    """Per source: tokens, share, weight, and the repeats that realise the weight.

    ``tokens`` has the columns source and n_tokens.  The exponent is found from
    how many sources have about the same share, which is a short list however
    many sources there are.
    """
    sizes = stored(tokens.groupBy("source").agg(F.sum("n_tokens").alias("tokens")), "source-sizes")
    total = sizes.agg(F.sum("tokens")).first()[0] or 1
    share = F.col("tokens") / F.lit(float(total))
    alike = (
        sizes.groupBy(F.round(F.log2(share) * SHARE_STEPS).alias("step"))
        .agg(F.count("*").alias("n"), F.avg(share).alias("share"))
        .collect()
    )
    power = exponent([(row.share, row.n) for row in alike], mix)
    raised = sizes.withColumn("share", share).withColumn("raised", F.pow("share", F.lit(power)))
    sums = raised.agg(F.sum("raised"), F.max(F.col("share") / F.col("raised"))).first()
    norm, most = sums[0] or 1.0, sums[1] or 1.0
    budget = float(mix.budget_tokens or total * most * norm)
    return raised.select(
        "source",
        "tokens",
        "share",
        (F.col("raised") / norm).alias("weight"),
        # Rounded, so that a whole number of repeats stays whole.
        F.round(F.col("raised") / norm * budget / F.col("tokens"), 9).alias("repeats"),
    )


def mixed(docs: DataFrame, mix: Mix = Mix()) -> DataFrame:
    """The documents of the mix: all columns in ``document``, then where it stands.

    Adds ``n_tokens``, ``weight``, ``epoch`` (which permutation of its source),
    ``block`` and ``position`` (its order inside the block).
    """
    n_tokens = F.greatest(F.size(words(F.col("text"))), F.lit(1)).cast("long")
    counted = stored(docs.select("doc_id", "source", n_tokens.alias("n_tokens")), "source-tokens")
    weights = source_weights(counted, mix)
    plan = stored(_with_cut(counted, weights, mix.seed), "source-plan")
    rows = docs.select(
        F.struct("*").alias("document"), "doc_id", "source", n_tokens.alias("n_tokens")
    ).alias("d")
    epochs = F.sequence(F.lit(0), F.ceil("repeats").cast("int") - 1)
    placed = (
        rows.join(plan.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")))
        .select("document", "doc_id", "n_tokens", "weight", "repeats", "cut",
                F.explode(epochs).alias("epoch"))
        .withColumn("place", _place(mix.seed, F.col("epoch")))
        .where((F.col("epoch") < F.floor("repeats")) | (F.col("place") < F.col("cut")))
    )
    # A last permutation that is cut short is spread over its part of the blocks.
    last = F.col("epoch") >= F.floor("repeats")
    within = F.when(last, F.col("place") / F.col("cut") * (F.col("repeats") - F.col("epoch")))
    along = (F.col("epoch") + F.coalesce(within, F.col("place"))) / F.col("repeats")
    block = F.least(F.floor(along * mix.blocks), F.lit(mix.blocks - 1)).cast("int")
    return placed.select(
        "document",
        "n_tokens",
        "weight",
        "epoch",
        block.alias("block"),
        F.xxhash64(F.lit(mix.seed), F.lit("order"), "epoch", "doc_id").alias("position"),
    )


def in_mix_order(mix: DataFrame) -> DataFrame:
    """The documents of a mix block by block, each in the order inside it."""
    order = ("block", "position")
    return mix.repartitionByRange(*order).sortWithinPartitions(*order).select("document.*")


def _with_cut(counted: DataFrame, weights: DataFrame, seed: int) -> DataFrame:
    """Add ``cut``: how far into the last permutation the source's budget reaches.

    Found from the tokens in each of ``CUT_STEPS`` steps of that permutation.
    """
    c, w = counted.alias("c"), weights.alias("w")
    steps = (
        c.join(w, F.col("c.source").eqNullSafe(F.col("w.source")))
        .where(F.col("repeats") > F.floor("repeats"))
        .select(
            F.col("w.source").alias("source"),
            F.floor(_place(seed, F.floor("repeats").cast("int")) * CUT_STEPS).alias("step"),
            "n_tokens",
            ((F.col("repeats") - F.floor("repeats")) * F.col("tokens")).alias("wanted"),
        )
        .groupBy("source", "step")
        .agg(F.sum("n_tokens").alias("n"), F.first("wanted").alias("wanted"))
        .withColumn("n", F.expr("sum(n) over (partition by source order by step)"))
        .groupBy("source")
        .agg(F.coalesce(F.min(F.when(F.col("n") >= F.col("wanted"), F.col("step") + 1)),
                        F.lit(CUT_STEPS)).alias("steps"))
        .alias("s")
    )
    return w.join(steps, F.col("w.source").eqNullSafe(F.col("s.source")), "left").select(
        "w.source", "weight", "repeats",
        (F.coalesce(F.col("steps"), F.lit(0)) / float(CUT_STEPS)).alias("cut"),
    )
