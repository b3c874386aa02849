"""Toxicity as ordered severity grades, by cumulative-link regression.

A text is a set of sparse features: words, and word stems that catch inflected
and joined forms.  Each word counts as its shortest stem that is typical of toxic
texts, so the forms of a word share one weight.  The weights give a text its
score s, shared by all grades, and ordered thresholds t1 < t2 < ... cut
the score into grades: P(grade >= k) = 1 / (1 + exp(tk - s)).  The sum of these
probabilities is the expected severity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.llm.common import put_back, set_aside, stored
from martlake.llm.words import span_hashes, text_slices, word_spans

SAMPLE_ROWS = 12_000
STEMS = (4, 5, 6, 7, 8)
MIN_TOXIC_DOCS = 4
MIN_LIFT = 20.0
PENALTY = 2e-5
STEPS = 60


@dataclass
class SeverityModel:
    """Sorted feature hashes with their weights, the increasing thresholds of the grades, and the least toxic chance."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray
    cut: float = 0.5

    def severity(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Expected grade, and the probability of any grade above 0."""
        above = 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - scores[:, None], -500, 500)))
        return above.sum(1), above[:, 0]


def text_features(raw: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features of each word, shortest stem first and the whole word last, and the text of each word.

    Words are runs of letters; A-Z and the accented Latin capitals count as
    small letters.  Stems are counted in bytes; one as long as its word is 0.
    """
    letters = np.zeros(256, bool)
    letters[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
    capital = np.zeros(len(raw), bool)
    capital[1:] = (raw[:-1] == 0xC3) & (raw[1:] >= 0x80) & (raw[1:] <= 0x9E) & (raw[1:] != 0x97)
    folded = np.where(capital, raw + np.uint8(0x20), raw).astype(np.uint8)
    begins, stops = word_spans(letters[folded], ends)
    out = np.zeros((len(begins), len(STEMS) + 1), np.uint64)
    for level, k in enumerate(STEMS):
        long = np.flatnonzero(stops - begins > k)
        out[long, level] = span_hashes(folded, begins[long], begins[long] + k, fold=True)
    out[:, -1] = span_hashes(folded, begins, stops, fold=True)
    return out, np.searchsorted(ends, begins, side="right") - 1


def _typical(raw: np.ndarray, ends: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Distinct (text, number of the feature) pairs for the words that have one of these sorted features."""
    found, owner = text_features(raw, ends)
    at = np.minimum(np.searchsorted(features, found), len(features) - 1)
    hit = features[at] == found
    words = np.flatnonzero(hit.any(1))
    return np.unique(np.stack([owner[words], at[words, hit[words].argmax(1)]], 1), axis=0)


def _distinct_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, stop, raw, ends in text_slices(batch["text"]):
            features, owner = text_features(raw, ends)
            pairs = np.unique(np.stack([np.repeat(owner, features.shape[1]).astype(np.uint64), features.ravel()], 1),
                              axis=0)
            pairs = pairs[pairs[:, 1] > 0]
            toxic = batch["toxic"].slice(row, stop - row).take(pa.array(pairs[:, 0].astype(np.int64)))
            yield pa.RecordBatch.from_arrays([toxic, pa.array(pairs[:, 1].view(np.int64))], names=["toxic", "feature"])


def _design_rows(features: np.ndarray):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, stop, raw, ends in text_slices(batch["text"]):
                pairs = _typical(raw, ends, features)
                cuts = np.searchsorted(pairs[:, 0], np.arange(stop - row + 1))
                yield pa.RecordBatch.from_arrays(
                    [batch["toxic"].slice(row, stop - row),
                     pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(pairs[:, 1], pa.int32()))],
                    names=["toxic", "held"])
    return rows


def fit_grades(design: np.ndarray, grades: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds of the cumulative-link model, by penalised Newton steps.

    A text of grade k lies between the thresholds k and k + 1, so its likelihood
    is the difference of two logistic functions of (threshold - score).
    """
    rows, width = design.shape
    top = int(grades.max())
    found = np.concatenate([np.zeros(width), np.arange(1, top + 1, dtype=float)])
    sides = []
    for k in (1, 0):
        cut = np.zeros((rows, top))
        real = np.flatnonzero((grades + k >= 1) & (grades + k <= top))
        cut[real, grades[real] + k - 1] = 1
        sides.append(np.hstack([-design, cut]))
    penalty = np.concatenate([np.full(width, PENALTY * rows), np.full(top, 1e-6)])
    for _ in range(STEPS):
        high, low = (1 / (1 + np.exp(-np.clip(side @ found, -30, 30))) for side in sides)
        high, low = np.where(grades == top, 1, high), np.where(grades == 0, 0, low)
        chance = np.maximum(high - low, 1e-9)
        up, down = high * (1 - high) / chance, -low * (1 - low) / chance
        slope = sides[0].T @ up + sides[1].T @ down - penalty * found
        cross = sides[0].T @ ((-up * down)[:, None] * sides[1])
        curve = (sides[0].T @ ((up * (1 - 2 * high) - up ** 2)[:, None] * sides[0])
                 + sides[1].T @ ((down * (1 - 2 * low) - down ** 2)[:, None] * sides[1]) + cross + cross.T)
        step = np.linalg.solve(np.diag(penalty + 1e-6) - curve, slope)
        found = found + step * min(1.0, 2.0 / max(np.abs(step).max(), 1e-12))
        found[width:] = np.sort(found[width:])
        if np.abs(step).max() < 1e-6:
            break
    return found[:width], found[width:]


def fit_severity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> SeverityModel:
    """Fit the model on at most ``sample_rows`` labelled texts, chosen by a hash of doc_id.

    labels has doc_id and toxic (0 or 1).  Toxic texts are graded by how many
    different typical features they hold: 1 up to the median, 2 above it.  Rows
    without a label or text are left out.  Without typical features, every text
    gets severity 0.
    """
    chosen = (labels.where("doc_id is not null and toxic is not null")
              .select("doc_id", (F.col("toxic") > 0).cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    sample = stored(docs.select("doc_id", F.col("text").cast("string").alias("text")).where("text is not null")
                    .join(F.broadcast(chosen), "doc_id").select("toxic", "text")).repartition(12)
    bad, good = sample.agg(F.coalesce(F.sum("toxic"), F.lit(0)),
                           F.coalesce(F.sum(1 - F.col("toxic")), F.lit(0))).first()
    nothing = SeverityModel(np.zeros(0, np.uint64), np.zeros(0), np.full(1, np.inf))
    features = (sample.mapInArrow(_distinct_features, "toxic int, feature long").groupBy("feature")
                .agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
                .where((F.col("bad") >= MIN_TOXIC_DOCS)
                       & (F.col("bad") * max(good, 1) >= MIN_LIFT * (F.col("good") + 0.5) * bad))
                .select("feature").toArrow()["feature"].to_numpy().astype(np.int64))
    if not len(features):
        return nothing
    features = np.sort(features.view(np.uint64))
    rows = sample.mapInArrow(_design_rows(features), "toxic int, held array<int>").toArrow()
    toxic, lists = rows["toxic"].to_numpy() > 0, rows["held"].combine_chunks()
    used, column = np.unique(lists.flatten().to_numpy(), return_inverse=True)
    design = np.zeros((len(toxic), len(used)), np.float32)
    design[np.repeat(np.arange(len(toxic)), lists.value_lengths().to_numpy()), column] = 1
    held = design.sum(1)
    grades = np.where(toxic, np.where(held > np.median(held[toxic]), 2, 1), 0)
    weights, thresholds = fit_grades(design, grades)
    model = SeverityModel(features[used], weights, thresholds)
    model.cut = best_cut(model.severity(design @ weights)[1], toxic)
    return model


def best_cut(chance: np.ndarray, toxic: np.ndarray) -> float:
    """The chance from which on a text counts as toxic, with the fewest errors on these texts."""
    values = np.unique(chance)
    missed = np.searchsorted(np.sort(chance[toxic]), values)
    accused = (~toxic).sum() - np.searchsorted(np.sort(chance[~toxic]), values)
    k = int(np.argmin(missed + accused))
    return float((values[k] + values[k - 1]) / 2) if k else float(values[0])


def rate_toxicity(docs: DataFrame, model: SeverityModel, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Add severity (expected grade, 0 to 2), toxic_chance and toxic (the chance reaches the model's cut) to each row.

    All columns of docs stay (the text only with ``keep_text``), except that those
    named like an added one are replaced.  The whole text counts, and a feature counts once however often it
    occurs.  A null or empty text scores as a text without any typical feature;
    repeated rows are rated alike, and an empty table gives an empty result.
    """
    added = ["severity", "toxic_chance", "toxic"]
    docs, names = set_aside(docs, text)
    kept = [c for c in docs.columns if keep_text or c != text]

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, stop, raw, ends in text_slices(batch["_scored"]):
                scores = np.zeros(stop - row)
                if len(model.features):
                    pairs = _typical(raw, ends, model.features)
                    scores = np.bincount(pairs[:, 0], model.weights[pairs[:, 1]], stop - row)
                severity, chance = model.severity(scores)
                part = batch.slice(row, stop - row)
                yield pa.RecordBatch.from_arrays(
                    [*(part[c] for c in kept), pa.array(severity), pa.array(chance), pa.array(chance >= model.cut)],
                    names=[*kept, *added])

    inputs = docs.select(*kept, F.col(text).cast("string").alias("_scored"))
    schema = docs.select(*kept, F.lit(None).cast("double").alias("severity"),
                         F.lit(None).cast("double").alias("toxic_chance"),
                         F.lit(None).cast("boolean").alias("toxic")).schema
    return put_back(inputs.mapInArrow(rate, schema), names, *added)
