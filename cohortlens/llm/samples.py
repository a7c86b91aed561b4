"""Bounded samples of labelled documents, and the calibration fitted on them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int) -> DataFrame:
    """Texts with their ``label``, about ``per_label`` documents of each label.

    ``weight`` says how many labelled documents each one stands for.

    ``labels`` has ``doc_id`` and ``label``; rows with a null in either are left
    out.  Documents are chosen by a hash of their id, so the sample is the same
    in every run.  It is chosen from the labels alone; only its documents' texts
    are read, by a broadcast of at most the sampled ids.
    """
    labels = labels.select("doc_id", "label").dropna()
    counts = {row["label"]: row["count"] for row in labels.groupBy("label").count().collect()}
    if not counts:
        return docs.select("doc_id", "text", F.lit(None).cast(labels.schema["label"].dataType).alias("label"), F.lit(1.0).alias("weight")).limit(0)
    share = F.create_map(*(F.lit(x) for label, n in counts.items() for x in (label, min(1.0, per_label / n))))
    fraction = F.shiftrightunsigned(F.xxhash64(F.col("doc_id"), F.lit("sample")), 11) / F.lit(float(1 << 53))
    chosen = labels.where(fraction < share[F.col("label")]).withColumn("weight", 1 / share[F.col("label")])
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def fit_logistic(features: np.ndarray, labels: np.ndarray, weights: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights of a logistic model by Newton's method; the first feature is the constant."""
    penalty = ridge * np.eye(features.shape[1])
    penalty[0, 0] = 1e-3
    fitted = np.zeros(features.shape[1])
    for _ in range(30):
        chance = logistic(features @ fitted)
        slope = features.T @ (weights * (labels - chance)) - penalty @ fitted
        bend = (features * (weights * chance * (1 - chance))[:, None]).T @ features + penalty
        step = np.linalg.solve(bend, slope)
        fitted = fitted + step / max(1.0, np.abs(step).max() / 5)
    return fitted


def logistic(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
