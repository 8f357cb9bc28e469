"""Score documents for quality with a kernel classifier learnt from labelled rows.

A Gaussian kernel over document statistics tells clean texts from poor ones along
curved boundaries.  Random Fourier features stand in for it: cosines of random
projections, whose inner products approximate the kernel.  A ridge regression on
them needs only sums over rows (the normal equations), which every partition adds
up for itself, so the labelled rows are never gathered.

Sums are kept per fold.  Taking one fold's sums away gives a model that has not
seen the fold, and the fold's scores under it show what a score is worth: isotonic
regression turns them into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from billscope.llm.isolation import FEATURES, text_statistics
from billscope.llm.words import runs
from billscope.sinks.tables import store_table

#: Statistics that the kernel compares.
STATISTICS = [*FEATURES, "log_words", "repeated_line_share"]
#: Steps of a raw score that calibration tells apart, and the range it covers.
STEP, LOWEST, HIGHEST = 0.002, -1.0, 2.0


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch["text"].to_pylist()
        for low, high in runs(texts):
            found = text_statistics(texts[low:high])
            found["log_words"] = np.log1p(found["n_words"])
            found["repeated_line_share"] = found["n_dup_lines"] / (found["n_dup_lines"] + 5)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"][low:high], *(pa.array(found[s].astype(float)) for s in STATISTICS)], ["doc_id", *STATISTICS])


class FourierFeatures:
    """Random cosines whose inner products approximate a Gaussian kernel."""

    def __init__(self, centre: np.ndarray, scale: np.ndarray, size: int, width: float, seed: int) -> None:
        rng = np.random.default_rng(seed)
        self.centre, self.scale = centre, scale
        self.directions = rng.normal(0, 1 / width, (len(centre), size))
        self.phases = rng.uniform(0, 2 * np.pi, size)

    def of(self, rows: np.ndarray) -> np.ndarray:
        """The features of each row, and a 1 for the intercept."""
        waves = np.cos((rows - self.centre) / self.scale @ self.directions + self.phases)
        return np.column_stack([waves * np.sqrt(2 / len(self.phases)), np.ones(len(rows))])


def isotonic(weight: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Means of consecutive groups (``total / weight``), pooled where they fall,
    so that they never do."""
    blocks: list[list[float]] = []
    for w, t in zip(weight, total):
        blocks.append([w, t, 1])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][0] >= blocks[-1][1] * blocks[-2][0]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    return np.repeat([t / w for w, t, _ in blocks], [n for *_, n in blocks])


def _normal_sums(learning: DataFrame, features: FourierFeatures, folds: int) -> np.ndarray:
    """Per fold, the products of all features with each other and the label,
    summed over rows: (folds, size, size + 1)."""
    size = len(features.phases) + 1

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((folds, size, size + 1))
        for batch in batches:
            waves, fold = features.of(batch[STATISTICS].to_numpy()), batch["fold"].to_numpy()
            both = np.column_stack([waves, batch["quality"].to_numpy()])
            for k in np.unique(fold):
                sums[k] += waves[fold == k].T @ both[fold == k]
        if sums.any():
            yield pd.DataFrame([(k, i, sums[k, i].tobytes()) for k in range(folds) for i in range(size)],
                               columns=["fold", "line", "sums"])

    def add(lines: pd.DataFrame) -> pd.DataFrame:
        total = np.sum([np.frombuffer(x) for x in lines["sums"]], axis=0)
        return lines.iloc[:1].assign(sums=[total.tobytes()])

    schema, sums = "fold int, line int, sums binary", np.zeros((folds, size, size + 1))
    for row in learning.mapInPandas(partial, schema).groupBy("fold", "line").applyInPandas(add, schema).collect():
        sums[row.fold, row.line] = np.frombuffer(row.sums)
    return sums


def quality_scores(documents: DataFrame, labels: DataFrame, size: int = 256, width: float = 2.0, ridge: float = 1e-5,
                   folds: int = 4, seed: int = 11) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` of every document.

    ``score`` is the probability (0 to 1) that the document is clean;
    ``predicted`` is 1 from 0.5 on.  ``labels`` has ``doc_id`` and ``quality`` (1
    clean, 0 not; others are ignored, and 0 wins if an id has both).  Rows are held
    out from learning if the CRC-32 of the id as text leaves 1 when divided by 3.

    The kernel has ``size`` features and spans ``width`` standard deviations.  Null,
    empty and blank texts have the statistics of no words and are scored by them.
    Without labelled rows every score is 0.5; with one kind only, that kind is
    certain.  Rows with a null or repeated id are scored on their own.
    """
    schema = ", ".join([f"doc_id {documents.schema['doc_id'].dataType.simpleString()}", *(f"{s} double" for s in STATISTICS)])
    table = store_table(documents.select("doc_id", "text").mapInArrow(_statistics, schema), "statistics").withColumn(
        "held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False)))
    known = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").cast("double").alias("quality"))
    learning = store_table(table.where("not held_out").join(known, "doc_id").withColumn(
        "fold", F.pmod(F.xxhash64("doc_id"), F.lit(folds)).cast("int")), "learning")
    spread = learning.agg(*(F.avg(s) for s in STATISTICS), *(F.stddev_pop(s) for s in STATISTICS)).first()
    centre, scale = np.array([x or 0.0 for x in spread]).reshape(2, -1)
    features = FourierFeatures(centre, np.where(scale > 0, scale, 1.0), size, width, seed)

    sums = _normal_sums(learning, features, folds)
    rows = sums[:, -1, -2].sum()

    def fit(part: np.ndarray) -> np.ndarray:
        return np.linalg.solve(part[:, :-1] + (ridge * rows + 1e-9) * np.eye(size + 1), part[:, -1])

    model = fit(sums.sum(axis=0))
    without = np.array([fit(sums.sum(axis=0) - sums[k]) for k in range(folds)])

    def step(raw: np.ndarray) -> np.ndarray:
        return np.rint(np.clip(raw, LOWEST, HIGHEST) / STEP).astype(int)

    def unseen(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            raw = np.einsum("ij,ij->i", features.of(batch[STATISTICS].to_numpy()), without[batch["fold"]])
            yield pd.DataFrame({"step": step(raw), "quality": batch["quality"]})

    seen = learning.mapInPandas(unseen, "step int, quality double").groupBy("step").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("quality").alias("clean")).orderBy("step").toPandas()
    steps, worth = seen["step"].to_numpy(), isotonic(seen["rows"].to_numpy(float), seen["clean"].to_numpy(float))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = features.of(np.column_stack([batch[s].to_numpy() for s in STATISTICS])) @ model
            score = np.interp(np.clip(raw, LOWEST, HIGHEST) / STEP, steps, worth) if len(steps) else np.full(len(raw), 0.5)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["held_out"], pa.array(score),
                                              pa.array((score >= 0.5).astype(np.int32))], ["doc_id", "held_out", "score", "predicted"])

    return table.mapInArrow(judge, f"{schema.split(',')[0]}, held_out boolean, score double, predicted int")
