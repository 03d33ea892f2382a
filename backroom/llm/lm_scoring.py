"""Cross-entropy difference between a target and a background language model."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backroom.llm.common import small_side
from backroom.session import materialize

TOKENS = 256          # the shared vocabulary: every byte value, so no token is unknown
TRIGRAMS = TOKENS**3
START = b"\n\n"       # what stands before a text


def codes(text: str) -> np.ndarray:
    """One number per byte of the text: the byte and the two before it."""
    data = np.frombuffer(START + text.encode("utf-8", "surrogatepass"), np.uint8).astype(np.int32)
    return (data[:-2] << 16) | (data[1:-1] << 8) | data[2:]


def _count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Trigram counts of this partition's texts, all and those of the target."""
    counts = np.zeros((2, TRIGRAMS), np.uint32)
    pending: list[list[np.ndarray]] = [[], []]
    size = 0

    def flush() -> None:
        for side in (0, 1):
            if pending[side]:
                counts[side] += np.bincount(np.concatenate(pending[side]), minlength=TRIGRAMS).astype(np.uint32)
                pending[side].clear()

    for frame in frames:
        for text, target in zip(frame["text"], frame["target"]):
            if text:
                found = codes(text)
                pending[int(target)].append(found)
                size += len(found)
                if size > 1 << 22:
                    flush()
                    size = 0
    flush()
    seen = np.flatnonzero(counts.any(axis=0))
    for part in np.array_split(seen, len(seen) // 100_000 + 1):
        yield pd.DataFrame({"code": part.astype(np.int32), "background": counts[:, part].sum(axis=0, dtype=np.int64),
                            "target": counts[1, part].astype(np.int64)})


def losses(code: np.ndarray, count: np.ndarray, scale: float, prior: float) -> np.ndarray:
    """Loss in nats of every trigram: counts smoothed with bigrams, those with single bytes, those evenly.

    Each order adds `prior` pseudo-counts spread like the next lower order.
    """
    three = np.zeros(TRIGRAMS, np.float32)
    three[code] = count * scale
    three = three.reshape(TOKENS, TOKENS, TOKENS)
    two = three.sum(axis=0, dtype=np.float64)
    one = two.sum(axis=0)
    p = (one + prior / TOKENS) / (one.sum() + prior)
    p = (two + prior * p) / (two.sum(axis=1, keepdims=True) + prior)
    for first in range(TOKENS):        # in place, one slice at a time
        total = three[first].sum(axis=1, keepdims=True, dtype=np.float64)
        three[first] = -np.log((three[first] + prior * p) / (total + prior))
    return three.reshape(-1)


def cross_entropy_difference(docs: DataFrame, target_ids: DataFrame, prior: float = 20.0) -> DataFrame:
    """Score every document by how much better a target model predicts it than a background model.

    `docs` has doc_id and text; `target_ids` lists the doc_ids of the target
    corpus, and all documents together are the background. Both corpora are
    counted in full. The two trigram models are matched: same vocabulary (the
    256 byte values), same order and smoothing, and background counts scaled to
    the target's size, so that smoothing weighs the same in both.

    Counts are summed per partition before the shuffle. The summed table has at
    most 256^3 rows whatever the corpus, and as two arrays of at most 64 MB it
    is sent to all executors.

    Returns doc_id, n_tokens (long), target_loss, background_loss (nats a token)
    and score, their difference target - background: negative for documents
    resembling the target. Null and empty texts have no tokens and score 0.
    Without a target document all scores are 0. Repeated rows are counted and
    returned as often as they occur.
    """
    ids = small_side(materialize(
        target_ids.select(F.col("doc_id").alias("target_id")).where("target_id is not null").distinct(), "target-ids"))
    marked = docs.select("doc_id", "text").join(ids, F.col("doc_id") == F.col("target_id"), "left").select(
        "text", F.col("target_id").isNotNull().alias("target"))
    table = (
        marked.mapInPandas(_count, "code int, background long, target long")
        .groupBy("code").agg(F.sum("background").alias("background"), F.sum("target").alias("target"))
        .toPandas()
    )
    everything, wanted = int(table["background"].sum()), int(table["target"].sum())
    code = table["code"].to_numpy(np.int64)
    background = losses(code, table["background"].to_numpy(), (wanted or everything) / max(everything, 1), prior)
    target = losses(code, table["target"].to_numpy(), 1.0, prior) if wanted else background
    models = docs.sparkSession.sparkContext.broadcast((target, background))

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        wanted_loss, other_loss = models.value
        for frame in frames:
            rows = []
            for text in frame["text"]:
                found = codes(text or "")
                n = max(len(found), 1)
                a, b = wanted_loss[found].sum(dtype=np.float64) / n, other_loss[found].sum(dtype=np.float64) / n
                rows.append((len(found), a, b, a - b))
            scores = pd.DataFrame(rows, columns=["n_tokens", "target_loss", "background_loss", "score"])
            yield pd.concat([frame["doc_id"], scores], axis=1)

    return docs.select("doc_id", "text").mapInPandas(
        score, "doc_id long, n_tokens long, target_loss double, background_loss double, score double")
