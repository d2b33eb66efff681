"""Grade the toxicity of texts with a cumulative-link ordinal regression.

``P(grade > k) = sigmoid(weights . x - threshold_k)``: the ordered thresholds share one weight vector.
Features are the words and stems that separate the grades of the training rows, by how often they occur.  The
score of a text is its expected grade, ``sum_k P(grade > k)``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairscope.llm.common import encoded, hash_sample, split_words, text_slices, word_hashes

TRAINING_ROWS = 6000
PUNCTUATION = ".,;:!?\"'()[]{}*_-#%&$|<>/"
#: Lengths of the word beginnings that are features besides the word.
STEMS = (3, 5, 7)
#: A word is a feature if its document frequency differs between clean and graded rows by so many standard errors.
MIN_Z = 3.0
STEPS = 600
L2 = 1e-4


@dataclass(frozen=True)
class OrdinalModel:
    words: np.ndarray  # sorted hashes of the feature words
    weights: np.ndarray
    thresholds: np.ndarray  # ascending, one for each step between grades

    def exceed(self, score: np.ndarray) -> np.ndarray:
        """P(grade > k) for each row and k."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - score[:, None], -50, 50)))


def word_features(distinct: pa.Array) -> np.ndarray:
    """Feature hashes of each word: itself and its first letters, without punctuation around it.

    The first letters stand for the stem, so that inflected and compound forms are found as well.
    """
    bare = pc.utf8_trim(distinct, characters=PUNCTUATION)
    return np.stack([word_hashes(bare)] + [
        word_hashes(pc.if_else(pc.greater(pc.utf8_length(bare), size), pc.binary_join_element_wise("^", pc.utf8_slice_codeunits(bare, 0, size), ""), ""))
        for size in STEMS], 1)


EMPTY = word_hashes(pa.array([""]))[0]


def feature_counts(texts: pa.Array, only: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, hash and count of each distinct feature of each text (those in ``only``, if given)."""
    words, bounds = split_words(texts, lower=True)
    index, distinct = encoded(words)
    hashes = word_features(distinct)
    use = hashes != EMPTY
    if only is not None:
        use &= np.isin(hashes, only)
    doc = np.repeat(np.arange(len(texts)), np.diff(bounds))
    hit = use.any(1)[index]
    doc, index = doc[hit], index[hit]
    use, hashes = use[index], hashes[index]
    doc, hashes = np.repeat(doc, use.sum(1)), hashes[use]
    order = np.lexsort((hashes, doc))
    doc, hashes = doc[order], hashes[order]
    first = np.flatnonzero(np.concatenate([np.ones(min(len(doc), 1), bool), (np.diff(doc) != 0) | (hashes[1:] != hashes[:-1])]))
    return doc[first], hashes[first], np.diff(np.append(first, len(doc)))


def fit_ordinal(doc: np.ndarray, words: np.ndarray, counts: np.ndarray, grades: np.ndarray) -> OrdinalModel:
    """Fit weights and thresholds on sparse counts; ``grades`` are 0, 1, ...

    With yes/no grades, the marked rows that hold more of the telling features than the median marked row
    become grade 2, severe.
    """
    n, levels = len(grades), int(grades.max(initial=0))
    if not levels or not (grades == 0).any():  # nothing to tell apart
        return OrdinalModel(np.zeros(0, np.uint64), np.zeros(0), np.full(max(levels, 1), np.inf if not levels else -np.inf))
    distinct, column = np.unique(words, return_inverse=True)
    marked = grades > 0
    with_mark = np.bincount(column, marked[doc], len(distinct)) / marked.sum()
    without = np.bincount(column, ~marked[doc], len(distinct)) / (~marked).sum()
    both = np.bincount(column, minlength=len(distinct)) / n
    error = np.sqrt(both * (1 - both) * (1 / marked.sum() + 1 / (~marked).sum()) + 1 / n**2)
    kept = np.flatnonzero(np.abs(with_mark - without) / error >= MIN_Z)
    at = np.full(len(distinct), -1)
    at[kept] = np.arange(len(kept))
    use = at[column] >= 0
    doc, column, value = doc[use], at[column[use]], np.log2(1 + counts[use])
    if levels == 1:
        amount = np.bincount(doc, value * (with_mark > without)[kept][column], n)
        grades = marked.astype(int) + (marked & (amount > np.median(amount[marked])))
        levels = int(grades.max())
    weights, base, gaps = np.zeros(len(kept)), 0.0, np.zeros(levels - 1)
    state = [np.zeros(len(kept) + levels), np.zeros(len(kept) + levels)]
    for step in range(1, STEPS + 1):
        thresholds = base + np.concatenate([[0], np.cumsum(np.exp(gaps))])
        score = np.bincount(doc, weights[column] * value, n)
        p = 1 / (1 + np.exp(np.clip(thresholds[None, :] - score[:, None], -50, 50)))
        # Likelihood of a grade: the difference of neighbouring exceedance probabilities.
        padded = np.concatenate([np.ones((n, 1)), p, np.zeros((n, 1))], 1)
        row = np.arange(n)
        mass = np.maximum(padded[row, grades] - padded[row, grades + 1], 1e-12)
        slope = padded * (1 - padded)
        by_score = (slope[row, grades] - slope[row, grades + 1]) / mass
        by_threshold = np.zeros((n, levels + 2))
        by_threshold[row, grades] -= slope[row, grades] / mass
        by_threshold[row, grades + 1] += slope[row, grades + 1] / mass
        down = by_threshold[:, 1:-1].sum(0)
        gradient = np.concatenate([
            np.bincount(column, by_score[doc] * value, len(kept)) / n - L2 * weights,
            [down.sum() / n],
            [down[k + 1:].sum() * np.exp(gaps[k]) / n for k in range(levels - 1)],
        ])
        state[0] = 0.9 * state[0] + 0.1 * gradient
        state[1] = 0.99 * state[1] + 0.01 * gradient**2
        move = 0.1 * (state[0] / (1 - 0.9**step)) / (np.sqrt(state[1] / (1 - 0.99**step)) + 1e-8)
        weights, base, gaps = weights + move[:len(kept)], base + move[len(kept)], gaps + move[len(kept) + 1:]
    return OrdinalModel(distinct[kept], weights, base + np.concatenate([[0], np.cumsum(np.exp(gaps))]))


def train(docs: DataFrame, grades: DataFrame, rows: int = TRAINING_ROWS) -> OrdinalModel:
    """Fit on about ``rows`` graded documents (``doc_id``, ``grade``), chosen by a hash of their id.

    Rows without id or grade take no part; of several grades for one id the highest counts.
    """
    chosen = hash_sample(grades.where("doc_id is not null and grade is not null"), "doc_id", rows)
    chosen = chosen.groupBy("doc_id").agg(F.max("grade").cast("int").alias("grade"))

    def count(batches):
        for part in text_slices(batches, "text"):
            doc, words, counts = feature_counts(part.column("text"))
            ends = np.append(0, np.cumsum(np.bincount(doc, minlength=part.num_rows))).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                part.column("grade"), pa.ListArray.from_arrays(pa.array(ends), pa.array(words.view(np.int64))),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(counts.astype(np.int32)))], names=["grade", "words", "counts"])

    # At most `rows` ids of 12 bytes, by construction of the sample.
    found = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
             .select("grade", "text").mapInArrow(count, "grade int, words array<bigint>, counts array<int>").toArrow().combine_chunks())
    lists = found.column("words").combine_chunks() if found.num_rows else pa.array([], pa.list_(pa.int64()))
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(int)
    flat = lambda name: found.column(name).combine_chunks().flatten().to_numpy() if found.num_rows else np.zeros(0, np.int64)
    return fit_ordinal(np.repeat(np.arange(len(sizes)), sizes), flat("words").view(np.uint64), flat("counts"),
                       found.column("grade").to_numpy().astype(int))


def grade_texts(docs: DataFrame, model: OrdinalModel, keep: bool = False) -> DataFrame:
    """``doc_id``, ``severity`` (expected grade), ``grade`` (the likeliest cut: steps exceeded with P >= 0.5)
    and ``is_toxic`` (grade above 0) of each row; with ``keep``, the untouched rows whose grade is 0.

    A null or empty text has no feature words and so the score of a clean text.
    """
    def scores(texts: pa.Array) -> np.ndarray:
        doc, words, counts = feature_counts(texts, model.words)
        at = np.searchsorted(model.words, words)
        return model.exceed(np.bincount(doc, model.weights[at] * np.log2(1 + counts), len(texts)))

    def grade(batches):
        for part in text_slices(batches, "text"):
            p = scores(part.column("text"))
            level = (p >= 0.5).sum(1)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(p.sum(1)), pa.array(level.astype(np.int32)), pa.array(level > 0)],
                                             names=["doc_id", "severity", "grade", "is_toxic"])

    def clean(batches):
        for part in text_slices(batches, "text"):
            yield part.filter(pa.array((scores(part.column("text")) < 0.5).all(1)))

    if keep:
        return docs.mapInArrow(clean, docs.schema)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(grade, "doc_id bigint, severity double, grade int, is_toxic boolean")


def toxicity_grades(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected toxicity grade of every document, from a model fitted on the labelled ones."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return grade_texts(docs, train(docs, spark.read.parquet(f"{base_dir}/labels.parquet").withColumnRenamed("toxic", "grade")))
