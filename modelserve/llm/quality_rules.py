"""Quality rules whose cutoffs carry a guarantee against false rejection.

Each document is measured once: word counts and four shares that grow with
noise.  A rule rejects a document when a share reaches its cutoff.  Cutoffs are
chosen from labelled documents, per stratum (by default the language):

* a cutoff is *certified* when the exact binomial test rejects the hypothesis
  that it turns away more than ``risk / number of rules`` of good documents;
* the level of each test is ``error / (labelled strata * rules)``, so all certified
  cutoffs hold together with probability ``1 - error``.  Along one share the
  tests go from the laxest cutoff to the strictest and stop at the first that
  fails, which needs no further correction;
* among certified cutoffs the one that separates labelled bad from good
  documents best is used.  Where none helps, the rule stays off.

Each stratum is judged by its own labels alone.  One with too few labelled documents
certifies nothing, so it rejects nothing beyond the base rule.

Defined cases: a null or empty text has no words and fails the base rule.  A
document with contradicting labels, or a null one, is not used for cutoffs.  A
null stratum is a stratum of its own.  Repeated rows are judged one by one.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from modelserve.llm.storage import stored
from modelserve.llm.text import WHITE_SPACE, bind, words
from modelserve.operators.joins import join_small

SHARES = ("symbol_share", "repeat_share", "line_share", "capital_share")
CUTOFF_STEPS = 200
MIN_WORDS = 50
SYMBOLS = "#*$%&|<>"


def _repeat_words(hashes: Column) -> Column:
    """Words inside a three-word window that occurs twice or more in the text.

    Windows are compared by 64-bit hashes within one text.
    """

    def covered(windows: Column) -> Column:
        ordered = F.sort_array(
            F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
        )

        def places(rows: Column) -> Column:
            repeated = F.filter(
                rows,
                lambda r, i: F.coalesce(F.get(rows, i - 1)["h"] == r["h"], F.lit(False))
                | F.coalesce(F.get(rows, i + 1)["h"] == r["h"], F.lit(False)),
            )
            spread = F.transform(repeated, lambda r: F.array(r["i"], r["i"] + 1, r["i"] + 2))
            return F.size(F.array_distinct(F.flatten(spread)))

        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(
            bind(ordered, places)
        )

    def windows_of(h: Column) -> Column:
        starts = F.slice(h, F.lit(1), F.greatest(F.size(h) - 2, F.lit(0)))
        return F.transform(
            starts, lambda first, i: F.xxhash64(first, F.get(h, i + 1), F.get(h, i + 2))
        )

    return bind(hashes, lambda h: bind(windows_of(h), covered))


def measures(text: Column) -> Column:
    """A struct of the counts and shares of one text."""
    text = F.coalesce(text, F.lit(""))

    def removed(characters: str) -> Column:
        return F.length(text) - F.length(F.translate(text, characters, ""))

    def counts(of_words: Column) -> Column:
        return F.struct(
            F.size(of_words).cast("long").alias("n_words"),
            _repeat_words(F.transform(of_words, lambda w: F.xxhash64(w)))
            .cast("long")
            .alias("n_repeat_words"),
        )

    with_word = F.filter(
        F.split(text, "\n", -1), lambda line: F.trim(line, F.lit(WHITE_SPACE)) != ""
    )
    lines = bind(
        with_word,
        lambda kept: F.struct(
            F.size(kept).alias("n"), F.size(F.array_distinct(kept)).alias("distinct")
        ),
    )
    return F.struct(
        bind(words(text), counts).alias("words"),
        lines.alias("lines"),
        F.length(F.translate(text, WHITE_SPACE, "")).cast("long").alias("word_chars"),
        removed(SYMBOLS).cast("long").alias("n_symbols"),
        removed(string.ascii_uppercase).cast("long").alias("n_capitals"),
    )


def measured(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """One row of counts and shares per document."""
    raw = docs.select(
        F.col("doc_id"), F.col(stratum).alias("stratum"), measures(F.col("text")).alias("m")
    )
    return raw.select("doc_id", "stratum", *_columns(F.col("m")))


def _columns(m: Column) -> list[Column]:
    def share(part: Column, whole: Column) -> Column:
        return F.least(F.coalesce(F.try_divide(part, whole), F.lit(0.0)), F.lit(1.0))

    n_words, repeats = m["words"]["n_words"], m["words"]["n_repeat_words"]
    dup_lines = (m["lines"]["n"] - m["lines"]["distinct"]).cast("long")
    return [
        n_words.alias("n_words"),
        m["word_chars"].alias("word_chars"),
        m["n_symbols"].alias("n_symbols"),
        dup_lines.alias("n_dup_lines"),
        repeats.alias("n_repeat_words"),
        ((n_words < MIN_WORDS) | (100 * repeats > 50 * n_words)).alias("base_failed"),
        F.array(
            share(m["n_symbols"], m["word_chars"]),
            share(repeats, n_words),
            share(dup_lines, m["lines"]["n"]),
            share(m["n_capitals"], m["word_chars"]),
        ).alias("shares"),
    ]


def _log_binomial_tail(successes: Column, trials: Column, risk: float) -> Column:
    """log P(X <= successes) for X ~ Binomial(trials, risk), summed term by term."""
    odds = math.log(risk / (1 - risk))
    first = trials.cast("double") * math.log1p(-risk)

    def add(state: Column, i: Column) -> Column:
        term = state["term"] + F.log((trials - i + 1) / i) + F.lit(odds)
        return F.struct(
            term.alias("term"),
            (F.greatest(state["total"], term)
             + F.log1p(F.exp(-F.abs(state["total"] - term)))).alias("total"),
        )

    return F.aggregate(
        F.when(successes > 0, F.sequence(F.lit(1).cast("long"), successes)).otherwise(
            F.array().cast("array<bigint>")
        ),
        F.struct(first.alias("term"), first.alias("total")),
        add,
        lambda state: state["total"],
    )


def _step(share: Column) -> Column:
    """The step of the scale of cutoffs that a share reaches."""
    return F.floor(share * CUTOFF_STEPS)


def learn_cutoffs(
    measured_docs: DataFrame, labels: DataFrame, risk: float = 0.02, error: float = 0.05
) -> DataFrame:
    """A row (grp, cutoffs) per stratum with cutoffs: the step at which each rule rejects."""
    verdicts = (
        labels.groupBy("doc_id")
        .agg(F.min("quality").alias("quality"), F.max("quality").alias("top"))
        .where(F.col("quality") == F.col("top"))
        .select("doc_id", "quality")
    )
    labelled = (
        measured_docs.where(~F.col("base_failed"))
        .select("doc_id", "stratum", "shares")
        .join(verdicts, "doc_id")
    )
    histogram = stored(
        labelled.select("stratum", "quality", F.posexplode("shares").alias("rule", "share"))
        .groupBy("stratum", "rule", _step(F.col("share")).alias("step"))
        .agg(
            F.count_if(F.col("quality") == 1).alias("good"),
            F.count_if(F.col("quality") == 0).alias("bad"),
        ),
        "quality-histogram",
    )
    strata = histogram.select("stratum").distinct().count()
    along = Window.partitionBy("grp", "rule")
    strictest_last = along.orderBy(F.desc("step")).rowsBetween(Window.unboundedPreceding, 0)
    level = math.log(error / (max(strata, 1) * len(SHARES)))
    rule_risk = risk / len(SHARES)
    rejected = (
        histogram.groupBy(F.col("stratum").alias("grp"), "rule", "step")
        .agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
        .select(
            "grp",
            "rule",
            "step",
            F.sum("good").over(along).alias("all_good"),
            F.sum("bad").over(along).alias("all_bad"),
            F.sum("good").over(strictest_last).alias("good"),
            F.sum("bad").over(strictest_last).alias("bad"),
        )
        # Beyond the mean the tail is at least about a half, so no test can pass.
        .where((F.col("step") > 0) & (F.col("good") <= F.col("all_good") * rule_risk))
    )
    certified = rejected.where(
        _log_binomial_tail(F.col("good"), F.col("all_good"), rule_risk) <= level
    ).withColumn(
        "gain",
        F.try_divide("bad", "all_bad") - F.try_divide("good", "all_good"),
    )
    best = (
        certified.where("gain > 0")
        .groupBy("grp", "rule")
        .agg(F.max_by("step", F.struct("gain", "step")).alias("step"))
    )
    cutoffs = best.groupBy("grp").agg(
        F.map_from_entries(
            F.collect_list(F.struct("rule", F.col("step").alias("cutoff")))
        ).alias("cutoffs")
    )
    return stored(cutoffs, "quality-cutoffs")


def _judged(rows: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add ``kept`` to rows with ``stratum``, ``base_failed`` and ``shares``."""
    joined = join_small(rows, cutoffs, F.col("stratum").eqNullSafe(F.col("grp")), "left")
    broken = F.exists(
        F.map_entries("cutoffs"),
        lambda rule: _step(F.get(F.col("shares"), rule["key"])) >= rule["value"],
    )
    kept = ~F.col("base_failed") & ~F.coalesce(broken, F.lit(False))
    return joined.withColumn("kept", kept).drop("grp", "cutoffs")


def judge(docs: DataFrame, labels: DataFrame, stratum: str = "lang", risk: float = 0.02,
          error: float = 0.05) -> DataFrame:
    """Counts, base verdict and ``kept`` per document."""
    rows = stored(measured(docs, stratum), "quality-measures")
    return _judged(rows, learn_cutoffs(rows, labels, risk, error)).drop("stratum", "shares")


def keep_good(docs: DataFrame, labels: DataFrame, stratum: str = "lang", risk: float = 0.02,
              error: float = 0.05) -> DataFrame:
    """The documents that pass, with all their columns.

    They are stored with their measures, so that each text is measured once.
    """
    whole = docs.select(
        F.struct("*").alias("document"), "doc_id", F.col(stratum).alias("stratum"), measures(F.col("text")).alias("m")
    )
    rows = stored(whole.select("document", "doc_id", "stratum", *_columns(F.col("m"))), "measured-documents")
    judged = _judged(rows, learn_cutoffs(rows, labels, risk, error))
    return judged.where("kept").select("document.*")
