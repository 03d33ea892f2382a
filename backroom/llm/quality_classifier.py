"""Document quality by regularised quadratic discriminant analysis of text statistics."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backroom.llm.common import small_side, text_key
from backroom.session import materialize

STATISTICS = ("length", "word_length", "distinct_words", "top_word", "capitals", "symbols", "marks", "digits", "spread")
_CLASSES = {"upper": range(65, 91), "lower": range(97, 123), "digit": range(48, 58),
            "symbol": b"#*$%&|<>", "mark": b"!?;:"}
_MEMBERS = np.array([[b in chars for b in range(256)] for chars in _CLASSES.values()], float)


def _share(part: float, whole: float) -> float:
    """A share on a log-odds scale, drawn towards 1 % while `whole` is small."""
    return float(np.log((part + 0.02) / (max(whole - part, 0) + 1.98)))


def statistics(text: str | None) -> list[float]:
    """Transformed statistics of a whole text, in the order of STATISTICS."""
    text = text or ""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    upper, lower, digit, symbol, mark = _MEMBERS @ np.bincount(data, minlength=256)
    words = text.split()
    counts = Counter(words)
    n = len(words)
    # Distinct words against what a text of this length has: n^0.8 or so.
    return [
        float(np.log1p(n)),
        float(np.log((len(text) + 6) / (n + 1))),
        float(np.log((len(counts) + 1) / (n + 1) ** 0.85)),
        _share(max(counts.values(), default=0), n),
        _share(upper, upper + lower),
        _share(symbol, n + symbol),
        _share(mark, n + mark),
        _share(digit, len(data)),
        float(np.log1p(np.std([len(w) for w in words]) if n else 0)),
    ]


@dataclass
class Classifier:
    """Class means, Cholesky factors of their covariances and the log odds of the labels."""

    means: np.ndarray
    factors: np.ndarray
    log_odds: float

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 from the difference of the two Gaussian log densities."""
        if not len(self.means):
            return np.full(len(x), 1 / (1 + np.exp(-self.log_odds)))
        density = []
        for mean, factor in zip(self.means, self.factors):
            z = np.linalg.solve(factor, (x - mean).T)
            density.append(-0.5 * (z**2).sum(axis=0) - np.log(np.diag(factor)).sum())
        return 1 / (1 + np.exp(-np.clip(density[1] - density[0] + self.log_odds, -50, 50)))


def fit(labelled: DataFrame, shrinkage: float = 0.3) -> Classifier:
    """Fit on rows with `x` (array of statistics) and `label` (0 or 1).

    Spark sums counts, values and products per class, so all rows take part and
    only these sums reach the driver. Each class covariance is shrunk by
    `shrinkage` towards the pooled one and the latter's diagonal. Unless both
    classes have more rows than statistics, every score is the share of label 1
    (1 without any label).
    """
    d = len(STATISTICS)
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    sums = labelled.where("label in (0, 1)").groupBy("label").agg(
        F.count("*").alias("n"), *(F.sum(F.col("x")[i]) for i in range(d)),
        *(F.sum(F.col("x")[i] * F.col("x")[j]) for i, j in pairs)).collect()
    count = {r[0]: r[1] for r in sums}
    if min(count.get(0, 0), count.get(1, 0)) <= d:
        share = (count.get(1, 0) + 1e-9) / (sum(count.values()) + 1e-9)
        return Classifier(np.empty(0), np.empty(0), float(np.log(share / max(1 - share, 1e-9))))
    means, spread = np.zeros((2, d)), np.zeros((2, d, d))
    for r in sums:
        k, n = r[0], r[1]
        means[k] = np.array(r[2:2 + d]) / n
        for (i, j), value in zip(pairs, r[2 + d:]):
            spread[k, i, j] = spread[k, j, i] = value / n - means[k, i] * means[k, j]
    pooled = (count[0] * spread[0] + count[1] * spread[1]) / (count[0] + count[1])
    aim = 0.5 * (pooled + np.diag(np.diag(pooled))) + 1e-3 * np.eye(d)
    factors = np.linalg.cholesky((1 - shrinkage) * spread + shrinkage * aim)
    return Classifier(means, factors, float(np.log(count[1] / count[0])))


def held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of the documents, chosen by id, whose labels are never learnt."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def _measured(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        yield pd.DataFrame({"doc_id": frame["doc_id"], "key": frame["key"], "x": [statistics(t) for t in frame["text"]]})


def quality_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Quality score of every document.

    `docs` has doc_id and text, `labels` has doc_id and quality (0 or 1); other
    columns are ignored. The model learns from the labelled documents that
    `held_out` leaves, and sees text statistics only.

    Returns one row per document: doc_id, key (hash of the text), held_out,
    score (0 to 1, higher for label 1) and predicted (1 if score >= `threshold`).
    Null counts as the empty text and is scored like any other. Labels that are
    null or repeated are skipped or counted as often as they occur.
    """
    measured = materialize(
        docs.select("doc_id", text_key().alias("key"), "text")
        .mapInPandas(_measured, "doc_id long, key long, x array<double>"), "text-statistics")
    known = labels.select("doc_id", F.col("quality").alias("label")).where("label is not null").where(~held_out())
    model = fit(measured.join(known, "doc_id"))

    @F.pandas_udf("double")
    def score(x: pd.Series) -> pd.Series:
        return pd.Series(model.scores(np.stack(x)) if len(x) else [], dtype=float)

    return (
        measured.select("doc_id", "key", held_out().alias("held_out"), score("x").alias("score"))
        .withColumn("predicted", (F.col("score") >= threshold).cast("int"))
    )


def good_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """The documents whose quality score reaches `threshold`, with all their columns."""
    rejected = small_side(materialize(
        quality_scores(docs, labels, threshold).where("predicted = 0")
        .select(F.struct("doc_id", "key").alias("row")).distinct(), "rejected-documents"))
    row = F.struct("doc_id", text_key().alias("key"))
    return (docs.withColumn("_row", row).alias("d")
            .join(rejected.alias("r"), F.col("d._row").eqNullSafe(F.col("r.row")), "left_anti").drop("_row"))
