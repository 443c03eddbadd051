"""Severity of toxic language by cumulative-link ordinal regression.

Grades 0, 1, 2, ... share one weight per feature; only the thresholds between
them differ: P(grade > k) = sigmoid(w.x - threshold_k).  Features say which
words, and which four-letter beginnings of longer words, a text holds.  The
model is fitted on a bounded sample of labelled documents and scores whole
texts where they lie.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from latentspark.llm.tokens import begin_use

MAX_LABELLED = 20_000  # documents that the fit takes, by hash of their id
MAX_FEATURES = 5_000  # of those that tell toxic from clean documents best
REJECT_AT = 0.5  # expected severity from which a document is toxic
STEM = 4
WORD = re.compile(r"[^\W\d_]+")


def text_features(text: str | None) -> set[str]:
    words = set(WORD.findall((text or "").lower()))
    return words | {w[:STEM] + "*" for w in words if len(w) > STEM}


@dataclass
class SeverityModel:
    """Weights by feature and ascending thresholds; without thresholds all severity is 0."""

    weights: dict[str, float]
    thresholds: np.ndarray

    def expected(self, text: str | None) -> float:
        """The expected grade of a text."""
        score = sum(map(self.weights.get, text_features(text) & self.weights.keys()))
        return float((1 / (1 + np.exp(np.clip(self.thresholds - score, -50, 50)))).sum())


def fit_cumulative_link(rows: list[np.ndarray], grades: np.ndarray, n_features: int,
                        steps: int = 400, rate: float = 0.05,
                        ridge: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
    """(weights, thresholds) of largest likelihood, by adaptive gradient steps."""
    levels = int(grades.max())
    at = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    feature = np.concatenate(rows).astype(np.int64)
    above = grades[:, None] > np.arange(levels)[None, :]
    share = np.clip(above.mean(axis=0), 1e-6, 1 - 1e-6)
    params = np.concatenate([np.zeros(n_features), -np.log(share / (1 - share))])
    mean, square = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, steps + 1):
        weights, cuts = params[:n_features], params[n_features:]
        score = np.bincount(at, weights[feature], minlength=len(rows))
        tail = 1 / (1 + np.exp(np.clip(cuts - score[:, None], -50, 50)))  # P(grade > k)
        upper = np.hstack([np.ones((len(rows), 1)), tail, np.zeros((len(rows), 1))])
        chance = np.maximum(upper[np.arange(len(rows)), grades]
                            - upper[np.arange(len(rows)), grades + 1], 1e-9)
        slope = tail * (1 - tail) / chance[:, None]
        # A threshold bounds its grade from above and the next one from below.
        push = slope * ((grades[:, None] == np.arange(levels) + 1) * 1.0
                        - (grades[:, None] == np.arange(levels)))
        pull = np.bincount(feature, push.sum(axis=1)[at], minlength=n_features)
        grad = np.concatenate([-pull / len(rows) + ridge * weights, push.mean(axis=0)])
        mean = 0.9 * mean + 0.1 * grad
        square = 0.999 * square + 0.001 * grad ** 2
        params = params - rate * (mean / (1 - 0.9 ** step)) / (
            np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
        params[n_features:] = np.sort(params[n_features:])
    return params[:n_features], params[n_features:]


def fit_severity(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED,
                 max_features: int = MAX_FEATURES) -> SeverityModel:
    """Fit on documents with a ``toxic`` flag (doc_id, toxic).

    Toxic documents with more telltale features than the median one are
    grade 2, the others grade 1, clean ones 0.  Flags other than 0 and 1 and
    documents without a text are left out; without both kinds every severity is 0.
    """
    sample = (labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))

    @F.udf("array<string>")
    def listed(text):
        begin_use("toxicity")
        return list(text_features(text))

    # At most ``max_labelled`` ids travel to the documents.
    rows = (docs.where(F.col("text").isNotNull()).select("doc_id", "text")
            .join(F.broadcast(sample), "doc_id")
            .select(F.col("toxic").cast("int").alias("toxic"), listed("text").alias("features"))
            .persist())
    sizes = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        rows.unpersist()
        return SeverityModel({}, np.zeros(0))
    toxic, clean = F.col("toxic_docs") / sizes[1], F.col("clean_docs") / sizes[0]
    found = (rows.select("toxic", F.explode("features").alias("feature")).groupBy("feature")
             .agg(F.sum("toxic").alias("toxic_docs"), F.sum(1 - F.col("toxic")).alias("clean_docs"))
             .where(F.col("toxic_docs") + F.col("clean_docs") > 2)
             .withColumn("telling", (toxic - clean) / F.sqrt(
                 toxic / sizes[1] + clean / sizes[0] + 1e-12))
             .where(F.abs("telling") > 2)
             .orderBy(F.abs("telling").desc(), "feature").limit(max_features)
             .select("feature", "telling").collect())
    number = {r["feature"]: i for i, r in enumerate(found)}

    @F.udf("array<int>")
    def numbered(features):
        return [number[f] for f in features if f in number]

    data = rows.select("toxic", numbered("features").alias("features")).collect()
    rows.unpersist()
    if not number:
        return SeverityModel({}, np.zeros(0))
    features = [np.array(r["features"], dtype=np.int64) for r in data]
    grades = np.array([r["toxic"] for r in data])
    telltale = np.array([r["telling"] > 0 for r in found])
    marks = np.array([telltale[f].sum() for f in features])
    grades[(grades == 1) & (marks > np.median(marks[grades == 1]))] = 2
    weights, thresholds = fit_cumulative_link(features, grades, len(number))
    return SeverityModel({f: float(weights[i]) for f, i in number.items()}, thresholds)


def severity_of(model: SeverityModel):
    """A column function: the expected severity of a text column's whole texts."""

    @F.pandas_udf("double")
    def severity(texts: pd.Series) -> pd.Series:
        begin_use("toxicity")
        return texts.map(model.expected).astype(float)

    return severity


def toxic_documents(docs: DataFrame, labels: DataFrame,
                    reject_at: float = REJECT_AT) -> DataFrame:
    """(doc_id, severity, toxic) of every document; a null or empty text has no features."""
    severity = severity_of(fit_severity(docs, labels))
    return (docs.select("doc_id", severity(F.coalesce("text", F.lit(""))).alias("severity"))
            .withColumn("toxic", F.col("severity") >= reject_at))
