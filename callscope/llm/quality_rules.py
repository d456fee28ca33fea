"""Quality rules whose cutoffs rarely reject a good text, with a guarantee.

Each rule is a share of a text that is high in poor ones: marks, repeated lines,
repeated passages, words that follow themselves. How high is too high is learned
from texts labelled good, separately for each stratum (by default each
language). Cutoffs are tried from the highest down. A cutoff is safe as long as
an exact binomial test on the labelled texts shows that it rejects at most the
allowed share of good texts of its stratum; the first that fails ends the
descent. The tests of one rule and stratum run in a fixed order, so they need no
correction among themselves; the allowed error and the allowed share are divided
among the rules, and the error among the strata too. So, with the stated
confidence, the rules together reject no more than the allowed share of good
texts in any stratum. Where labels are too few to show this, nothing is rejected.

Everything is built from Spark's own functions. A text is measured within its row.
"""

from __future__ import annotations

import functools
import math
import operator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callscope.functions.joins import join_small

WHITE_SPACE = r"\x20\x09-\x0D"
SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 8

#: Texts with fewer words, or with more of every 100 words in repeated windows, are never kept.
LEAST_WORDS, MOST_REPEATED = 20, 30

#: Of the good texts of a stratum, at most this share is rejected, with this probability of an error.
ALLOWED, ERROR = 0.02, 0.05

#: Cutoffs tried for each rule: fractions of one, each by the same factor below the one before.
CUTOFFS, FACTOR = 60, 0.9

RULES = {
    "symbols": "n_symbols / greatest(n_words, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "echoes": "n_echoes / greatest(n_words, 1)",
}


def _let(value: Column, use) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _repeated_words(words: Column) -> Column:
    """How many words lie in windows that occur more than once. Windows are compared by 64-bit hashes."""
    last = F.size(words) - (WINDOW_WORDS - 1)

    def covered(windows: Column) -> Column:
        """Words in windows whose neighbour in the sorted list is equal."""
        def repeats(window: Column, i: Column) -> Column:
            hash_at = lambda j: F.get(windows, j)["hash"]
            return F.coalesce(hash_at(i - 1) == window["hash"], F.lit(False)) | F.coalesce(
                hash_at(i + 1) == window["hash"], F.lit(False))

        places = F.sort_array(F.transform(F.filter(windows, repeats), lambda w: w["at"]))
        # Each window adds the words up to the next one, at most its own.
        return _let(places, lambda p: F.aggregate(
            F.transform(p, lambda at, i: F.least(F.coalesce(F.get(p, i + 1) - at, F.lit(WINDOW_WORDS)), F.lit(WINDOW_WORDS))),
            F.lit(0).cast("long"), lambda total, n: total + n))

    hashes = F.transform(F.sequence(F.lit(1), last), lambda i: F.xxhash64(F.slice(words, i, WINDOW_WORDS)))
    counted = _let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long")).otherwise(
        _let(F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("hash"), i.alias("at")))), covered)))
    return F.when(last < 2, F.lit(0).cast("long")).otherwise(counted)


def measure_texts(docs: DataFrame) -> DataFrame:
    """Add what the rules measure to every row; columns of these names are replaced.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_lines`` (lines with a word), ``n_dup_lines`` (those equal to an earlier
    one), ``n_repeat_words`` (words in windows of eight words that occur more
    than once) and ``n_echoes`` (words equal to the one before). A null text
    has none of these.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    without = lambda characters: F.length(F.regexp_replace(text, f"[{characters}]+", ""))
    words = F.filter(F.split(text, f"[{WHITE_SPACE}]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]"))
    measured = _let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        _repeated_words(w).alias("n_repeat_words"),
        F.size(F.filter(F.transform(w, lambda x, i: x == F.get(w, i - 1)), lambda same: same)).cast("long").alias("n_echoes")))
    own_lines = _let(lines, lambda x: F.struct(
        F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    return docs.withColumns({
        "word_chars": without(WHITE_SPACE).cast("long"),
        "n_symbols": (F.length(text) - without(SYMBOLS)).cast("long"),
        "_words": measured, "_lines": own_lines,
    }).withColumns({
        **{name: F.col("_words")[name] for name in ("n_words", "n_repeat_words", "n_echoes")},
        **{name: F.col("_lines")[name] for name in ("n_lines", "n_dup_lines")},
    }).drop("_words", "_lines")


def at_most(rejected: Column, texts: Column, share: float) -> Column:
    """The probability of at most ``rejected`` of ``texts``, each being rejected with probability ``share``.

    Exact: the binomial terms are added, each from the one before, in logarithms.
    """
    odds = math.log(share) - math.log1p(-share)
    start = texts * math.log1p(-share)
    step = F.struct(start.alias("term"), start.alias("total"))

    def add(so_far: Column, k: Column) -> Column:
        term = so_far["term"] + F.log((texts - k + 1) / k) + odds
        above = F.greatest(term, so_far["total"])
        total = above + F.log1p(F.exp(F.least(term, so_far["total"]) - above))
        return F.struct(term.alias("term"), total.alias("total"))

    terms = F.when(rejected > 0, F.sequence(F.lit(1).cast("long"), rejected)).otherwise(F.array().cast("array<bigint>"))
    return F.exp(F.aggregate(terms, step, add, lambda end: end["total"]))


def base_failed() -> Column:
    """Whether a measured text is never kept, whatever the cutoffs."""
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))


def learn_cutoffs(measured: DataFrame, labels: DataFrame, stratum: str = "lang", allowed: float = ALLOWED,
                  error: float = ERROR) -> DataFrame:
    """The lowest safe cutoff of each rule in each stratum: ``stratum, rule, cutoff``.

    ``measured`` comes from ``measure_texts``. All texts with a quality label of
    1 count, but for those that are never kept anyway. A stratum or rule without
    a safe cutoff has no row; a null stratum is one of its own.
    """
    good = labels.where("quality = 1").select(F.col("doc_id").alias("_good")).distinct()
    rules = F.array(*(F.struct(F.lit(name).alias("rule"), F.expr(share).alias("share")) for name, share in RULES.items()))
    known = measured.where(~base_failed()).join(good, F.col("doc_id") == F.col("_good")).select(
        F.col(stratum).alias("stratum"), F.explode(rules).alias("found")).select("stratum", "found.*")
    # The first cutoff that a share exceeds; a share of zero exceeds none.
    place = F.when(F.col("share") > 0, F.greatest(F.lit(0), F.floor(F.log("share") / math.log(FACTOR) + 1e-9) + 1))
    counts = known.groupBy("stratum", "rule", place.cast("int").alias("place")).agg(F.count(F.lit(1)).alias("n"))
    # From here on, rows are as many as strata, rules and cutoffs, however many texts there are.
    found = counts.groupBy("stratum", "rule").agg(
        F.sum("n").alias("texts"), F.collect_list(F.struct("place", "n")).alias("places")).checkpoint()
    tests = len(RULES) * max(1, found.select("stratum").distinct().count())
    tried = found.select("*", F.explode(F.sequence(F.lit(1), F.lit(CUTOFFS))).alias("cutoff"))
    rejected = F.aggregate(F.filter("places", lambda p: p["place"] <= F.col("cutoff")), F.lit(0).cast("long"),
                           lambda total, p: total + p["n"])
    safe = at_most(rejected, F.col("texts"), allowed / len(RULES)) <= error / tests
    descent = Window.partitionBy("stratum", "rule").orderBy("cutoff")
    return tried.withColumn("safe", F.min(safe).over(descent)).where("safe").groupBy("stratum", "rule").agg(
        F.pow(F.lit(FACTOR), F.max("cutoff")).alias("cutoff"))


def apply_rules(measured: DataFrame, cutoffs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Add ``base_failed`` and ``kept`` to measured texts; columns of these names are replaced."""
    known = cutoffs.groupBy(F.col("stratum").alias("_stratum")).agg(
        F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("_cutoffs"))
    # A share that has no cutoff, or is null, does not exceed it.
    exceeded = [F.coalesce(F.expr(share) > F.col("_cutoffs")[name], F.lit(False)) for name, share in RULES.items()]
    judged = join_small(measured, known, measured[stratum].eqNullSafe(known["_stratum"]), "left")
    return judged.withColumn("base_failed", base_failed()).withColumn(
        "kept", ~F.col("base_failed") & ~functools.reduce(operator.or_, exceeded)).drop("_stratum", "_cutoffs")


def judge_texts(docs: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """Measure all texts, learn cutoffs from the labelled ones and decide which to keep.

    Returns ``doc_id``, the stratum, the columns of ``measure_texts``,
    ``base_failed`` and ``kept``. Null texts count as empty and are not kept.
    Repeated rows are judged each for itself; an empty table gives an empty
    result. Without labels only ``base_failed`` decides.
    """
    # The measures are small, so texts are read once and the measures twice.
    measured = measure_texts(docs.select("doc_id", F.col(stratum), "text")).drop("text").checkpoint()
    return apply_rules(measured, learn_cutoffs(measured, labels, stratum), stratum)
