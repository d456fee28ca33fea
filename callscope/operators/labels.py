"""Outcome labels of each call, derived from its disposition text.

Dispositions are compared in three ways: the distinct-count uses the raw
text, distributions use the stripped text with case kept, and the flags use
the stripped, upper-cased text (accents matter, case does not).

The positive label ``y`` is only meaningful when the labelled calls hold both
classes among valid dispositions; otherwise it is null on every row and every
rate report comes out empty. That test is one global aggregate, planned as a
scalar subquery: it runs once, and its single value is inlined into the row
expression without any join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callscope.functions.expressions import contains_any, isin_or_false, strip_ws
from callscope.functions.vocabulary import Vocabulary

LABEL_COLUMNS = (
    "file_id", "line_no", "campanha", "ddd", "operador", "data_ligacao_data",
    "hora_ligacao", "tabulacao", "y", "nao_classificada", "follow_up",
)


def stripped(c: str = "tabulacao") -> Column:
    return strip_ws(F.col(c))


def normalized(c: str = "tabulacao") -> Column:
    return F.upper(strip_ws(F.col(c)))


def is_valid(t: Column) -> Column:
    """A real disposition: neither blank nor a bare '-' once stripped."""
    return ~t.isin("", "-")


def positive_flag(vocab: Vocabulary, c: str = "tabulacao") -> Column:
    """Valid and containing a positive term (so 'Improdutiva' counts)."""
    return is_valid(stripped(c)) & contains_any(normalized(c), vocab.positive)


def unclassified_flag(vocab: Vocabulary, c: str = "tabulacao") -> Column:
    return (stripped(c) == "") | isin_or_false(normalized(c), vocab.unclassified)


def follow_up_flag(vocab: Vocabulary, c: str = "tabulacao") -> Column:
    return isin_or_false(normalized(c), vocab.follow_up)


def dated(calls: DataFrame) -> DataFrame:
    """The calls of the default period: every call with a call date."""
    return calls.where(F.col("data_ligacao_data").isNotNull())


def label_defined(calls: DataFrame, vocab: Vocabulary) -> Column:
    """Scalar: some valid call is positive and some valid call is not."""
    t = stripped()
    valid = is_valid(t)
    pos = valid & contains_any(F.upper(t), vocab.positive)
    agg = calls.agg(
        (F.count_if(pos) > 0) & (F.count_if(valid & ~pos) > 0)
    )
    return agg.scalar()


def with_labels(calls: DataFrame, vocab: Vocabulary, keep: tuple[str, ...] | None = None,
                defined: bool | None = None) -> DataFrame:
    """Add ``y``, ``nao_classificada`` and ``follow_up`` to ``calls``.

    ``calls`` must already be the population over which the label is decided
    (e.g. the dated calls, or a filtered period). ``defined`` may pass a
    definedness already known for exactly that population; otherwise it is
    planned as a scalar subquery.
    """
    cond = label_defined(calls, vocab) if defined is None else F.lit(bool(defined))
    y = F.when(cond, positive_flag(vocab).cast("int"))
    out = (
        calls.withColumn("y", y.cast("int"))
        .withColumn("nao_classificada", unclassified_flag(vocab))
        .withColumn("follow_up", follow_up_flag(vocab))
    )
    return out.select(*keep) if keep else out


def label_calls(calls: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Every dated call with its positive, unclassified and follow-up flags."""
    return with_labels(dated(calls), vocab, LABEL_COLUMNS)


def label_definedness(calls: DataFrame, vocab: Vocabulary) -> DataFrame:
    """One row: calls, valid calls, positive calls and whether the label is defined."""
    t = stripped()
    valid = is_valid(t)
    pos = valid & contains_any(F.upper(t), vocab.positive)
    return dated(calls).agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.count_if(valid).alias("n_valid"),
        F.count_if(pos).alias("n_positive"),
    ).select(
        "n_calls", "n_valid", "n_positive",
        ((F.col("n_positive") > 0) & (F.col("n_positive") < F.col("n_valid"))).alias("defined"),
    )
