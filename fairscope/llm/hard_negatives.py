"""Mine hard negatives: rows of another label that score close to, but below, an anchor's positives.

Each block of vectors is rotated at random and stored as one-bit codes: the signs of a vector, then, rotated
again, the signs of what those leave, and so on, each with its alignment (how far the vector goes along it).  An
anchor's inner product with a code comes from counting bits.  What the codes leave of a vector adds at most
its length times the anchor's (Cauchy-Schwarz), so every score has a sure interval.  Only vectors whose
interval can reach the answer are scored, in integers.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fairscope.llm.search import usable

POSITIVES = 5
NEGATIVES = 10
#: Percent of a positive's score that a hard negative's score must reach and may not exceed.
RANGE = (30, 90)
SCALE = 256
#: One-bit codes per vector, and bits per component of an anchor.
CODES = 6
BITS = 8
#: Most vectors of a block, and fewest for which another block is opened.
BLOCK = 1 << 17
SMALL_BLOCK = 1 << 11
#: Score intervals held at once.
PAIRS = 1 << 21

FOUND = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"


def matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Lists of integers as rows of ``width``; shorter ones are padded with zeros, longer ones cut."""
    sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    row = np.repeat(np.arange(len(lists)), sizes)
    column = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out = np.zeros((len(lists), width), np.int64)
    inside = column < width
    out[row[inside], column[inside]] = lists.flatten().to_numpy()[inside]
    return out


@lru_cache(2)
def rotation(width: int) -> np.ndarray:
    """A fixed random rotation of ``width`` dimensions."""
    return np.linalg.qr(np.random.default_rng(11).standard_normal((width, width)))[0]


def packed(bits: np.ndarray) -> np.ndarray:
    """Rows of bits (a multiple of 64) as 64-bit words."""
    return np.packbits(bits, axis=1).view(np.uint64)


class CodedBlock:
    """Vectors with their codes, alignments and the length of what the codes leave."""

    def __init__(self, rows: pa.Table):
        self.ids, self.labels = (rows.column(c).to_numpy() for c in ("vec_id", "label"))
        lists = rows.column("vector").combine_chunks()
        self.vectors = matrix(lists, max(1, pc.max(pc.list_value_length(lists)).as_py()))
        self.width = -(-self.vectors.shape[1] // 64) * 64
        self.lengths = np.linalg.norm(self.vectors, axis=1)
        left = np.pad(self.vectors.astype(float), ((0, 0), (0, self.width - self.vectors.shape[1])))
        self.codes, self.alignments = [], []
        for _ in range(CODES):
            left = left @ rotation(self.width)
            up = left >= 0
            along = np.abs(left).mean(1)
            left -= np.where(up, along[:, None], -along[:, None])
            self.codes.append(packed(up))
            self.alignments.append(along)
        self.left = np.linalg.norm(left, axis=1)

    def intervals(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest possible score of each query (a row) with each vector (a column)."""
        turned = np.pad(queries.astype(float), ((0, 0), (0, self.width - queries.shape[1])))
        length, top = np.linalg.norm(turned, axis=1)[:, None], (1 << BITS) - 1
        middle, reach = np.zeros((len(queries), len(self.ids))), length * (self.left + 1e-9 * self.lengths)  # with rounding
        for code, along in zip(self.codes, self.alignments, strict=True):
            turned = turned @ rotation(self.width)
            unit = np.maximum(np.abs(turned).max(1, keepdims=True), 1e-300) * 2 / top
            levels = np.rint(turned / unit + top / 2).clip(0, top).astype(np.int64)
            lost = np.linalg.norm(turned - (levels - top / 2) * unit, axis=1, keepdims=True)
            under = np.zeros(middle.shape, np.int32)  # sum of the query's levels where the code is up
            for j in range(BITS):
                plane = packed((levels >> j & 1).astype(bool))
                for word in range(code.shape[1]):
                    under += np.bitwise_count(plane[:, word, None] & code[None, :, word]).astype(np.int32) << j
            signs = 2 * np.bitwise_count(code).sum(1, dtype=np.int64) - self.width
            middle += along * unit * (2 * under - levels.sum(1, keepdims=True) - top / 2 * signs)
            reach += lost * along * self.width**0.5
        return middle - reach, middle + reach

    def best(self, queries: np.ndarray, bounds: tuple[np.ndarray, np.ndarray], allowed: np.ndarray,
             least: np.ndarray, most: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Per query, ids and scores of its ``k`` best allowed vectors that score from ``least`` to ``most``."""
        low, high = bounds
        least, most = least[:, None], most[:, None]
        open_ = allowed & (high >= least) & (low <= most)
        if len(self.ids) > k:  # whatever stays below k sure members is out
            sure = np.where(open_ & (low >= least) & (high <= most), low, -np.inf)
            open_ &= high >= np.partition(sure, -k, 1)[:, -k, None]
        for query, row, a, b in zip(queries, open_, least[:, 0], most[:, 0], strict=True):
            at = np.flatnonzero(row)
            score = self.vectors[at] @ query
            at, score = at[(score >= a) & (score <= b)], score[(score >= a) & (score <= b)]
            order = np.lexsort((self.ids[at], -score))[:k]
            yield self.ids[at][order], score[order]

    def answers(self, anchors: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """The block's best rows for each anchor: of its own label, or of others for each of its positives."""
        size = max(1, PAIRS // len(self.ids))
        for start in range(0, anchors.num_rows, size):
            part = anchors.slice(start, size)
            ids, labels = (part.column(c).to_numpy(zero_copy_only=False) for c in ("vec_id", "label"))
            queries = matrix(part.column("vector"), self.vectors.shape[1])
            bounds, alike = self.intervals(queries), labels[:, None] == self.labels
            out = []
            if part.column("positives").null_count:
                anywhere = np.full(len(ids), np.inf)
                found = self.best(queries, bounds, alike & (ids[:, None] != self.ids), -anywhere, anywhere, POSITIVES)
                out += [(own, None, None, *x) for own, x in zip(ids, found, strict=True)]
            else:
                positives = part.column("positives").to_pylist()
                for nth in range(max(map(len, positives), default=0)):
                    has = np.array([len(p) > nth for p in positives])
                    chosen = [p[nth] for p in positives if len(p) > nth]
                    score = np.array([p["score"] for p in chosen], np.int64)
                    found = self.best(queries[has], (bounds[0][has], bounds[1][has]), ~alike[has],
                                      -(-RANGE[0] * score // 100), RANGE[1] * score // 100, NEGATIVES)
                    out += [(own, p["vec_id"], p["score"], *x) for own, p, x in zip(ids[has], chosen, found, strict=True)]
            sizes = [len(x[3]) for x in out]
            columns = [pa.array([x[i] for x in out], pa.int64()).take(pa.array(np.repeat(np.arange(len(out)), sizes))) for i in range(3)]
            columns += [pa.array(np.concatenate([np.zeros(0, np.int64), *(x[i] for x in out)])) for i in (3, 4)]
            yield pa.RecordBatch.from_arrays(columns, ["anchor_id", "positive_id", "positive_score", "vec_id", "score"])


def answered(vectors: DataFrame, anchors: DataFrame, blocks: int) -> DataFrame:
    """Every block's answers to every anchor.  Vectors move once; anchors go to each block and stream past it."""
    stored = vectors.select(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"), F.lit(False).alias("asks"),
                            "vec_id", "label", "vector", F.lit(None).cast("array<struct<vec_id: long, score: long>>").alias("positives"))
    asking = anchors.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(True).alias("asks"),
                            "vec_id", "label", "vector", "positives")

    def run(batches):
        held, block = [], None
        for batch in batches:
            stored = pc.sum(pc.invert(batch.column("asks"))).as_py() or 0
            if stored:
                held.append(batch.slice(0, stored))
            if stored < batch.num_rows and (held or block):
                if held:
                    block, held = CodedBlock(pa.Table.from_batches(held)), []
                yield from block.answers(batch.slice(stored))

    return stored.union(asking).repartitionById(blocks, "block").sortWithinPartitions("asks").mapInArrow(run, FOUND)


def hard_negatives(vectors: DataFrame, anchors: DataFrame) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score``.

    Both tables have ``vec_id``, ``label`` and ``vector`` (integers; a shorter vector counts as padded with
    zeros); a score is an inner product.  An anchor's positives are its five best other rows of the same
    label.  For each, the ten best rows of other labels are returned whose score is 30 to 90 percent of the
    positive's; equal scores go by the smaller id.  Rows with a null take no part; of rows that share an id
    one counts, the one with the smallest label and vector.
    """
    once = lambda df: (df.where("vec_id is not null and label is not null and vector is not null")
                       .groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(F.struct(F.col("label").cast("long").alias("label"), "vector")).alias("row"))
                       .select("vec_id", "row.label", "row.vector"))
    rows, cores = vectors.count(), vectors.sparkSession.sparkContext.defaultParallelism
    blocks = max(1, -(-rows // BLOCK), min(cores, rows // SMALL_BLOCK))
    vectors, anchors = once(vectors), once(anchors)
    rank = lambda *key: F.row_number().over(Window.partitionBy(*key).orderBy(F.desc("score"), "vec_id"))
    near = answered(vectors, anchors.withColumn("positives", F.lit(None).cast("array<struct<vec_id: long, score: long>>")), blocks)
    positives = (near.withColumn("rank", rank("anchor_id")).where(F.col("rank") <= POSITIVES)
                 .groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("vec_id", "score")).alias("positives")))
    found = answered(vectors, anchors.join(positives, "vec_id"), blocks)
    return (found.withColumn("rank", rank("anchor_id", "positive_id")).where(F.col("rank") <= NEGATIVES)
            .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))


def embedding_negatives(embeddings: DataFrame) -> DataFrame:
    """Hard negatives of every hundredth embedding among all, on components in steps of 1/256.

    ``embeddings`` has ``vec_id``, ``label`` and ``embedding``; vectors with null or non-finite components take no part.
    """
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("long"))
    scaled = embeddings.where(usable("embedding")).select("vec_id", "label", steps.alias("vector"))
    return hard_negatives(scaled, scaled.where(F.col("vec_id") % 100 == 0))
