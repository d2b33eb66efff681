"""Pack tokenised documents into fixed training windows with little padding.

A document becomes its token ids plus an end id.  Full windows are cut off first; the remainders are
binned by length.  Shallow combinations of bins that fill a window are enumerated, a non-negative least
squares fit tells how often to repeat each so that together they use up the length histogram, the
counts are rounded down, and what is left is packed greedily, cut at window ends.

Packing runs inside each scan task over bounded chunks of documents: no shuffle, and no key can be hot.
"""

from __future__ import annotations

import os
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fairscope.llm.common import encoded, split_words, text_slices

WINDOW = 4096
END_ID = 2
#: Stands between words that are tokenised together; a control character with a token of its own.
MARK = "\x01"
BINS = 128
CHUNK_TOKENS = 4_000_000
CACHED_WORDS = 1_000_000

PIECES = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("start", T.LongType()),
    T.StructField("length", T.LongType()),
    T.StructField("ids_crc32", T.LongType()),
    T.StructField("doc_tokens", T.LongType()),
    T.StructField("sequence_id", T.LongType()),
    T.StructField("offset", T.LongType()),
])
TOKENS = T.StructField("tokens", T.ArrayType(T.IntegerType()))


class WordTokenizer:
    """Token ids of whole texts from a vocabulary whose tokens never cross white space.

    Each distinct word is tokenised once and remembered (up to ``CACHED_WORDS`` words).
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.mark, = self.tokenizer.encode(MARK, add_special_tokens=False).ids
        self.clear()

    def clear(self) -> None:
        """Forget all words; entry 0 of the ids is the end id."""
        self.known = pa.array([], pa.string())
        self.ids = np.array([END_ID], np.uint32)
        self.ends = np.array([0, 1], np.int64)

    def learn(self, new: pa.Array) -> None:
        """Tokenise new words together, with a mark of its own token between them."""
        odd = pc.match_substring(new, MARK)
        found, sizes = [self.ids], [np.zeros(0, np.int64)]
        plain = new.filter(pc.invert(odd))
        for i in range(0, len(plain), 5000):
            text = f" {MARK} ".join([*plain.slice(i, 5000).to_pylist(), ""])
            ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)
            marks = ids == self.mark
            sizes.append(np.diff(np.flatnonzero(marks), prepend=-1) - 1)
            found.append(ids[~marks])
        for word in new.filter(odd).to_pylist():
            found.append(np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, np.uint32))
            sizes.append(np.array([len(found[-1])]))
        self.known = pa.concat_arrays([self.known, plain, new.filter(odd)])
        self.ids = np.concatenate(found)
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(np.concatenate(sizes))])

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, each text's followed by the end id, and the texts' offsets."""
        words, bounds = split_words(texts)
        index, distinct = encoded(words)
        if len(self.known) > CACHED_WORDS:
            self.clear()
        # The few words of these texts are the lookup table, not the many known ones: it takes far less memory.
        place = pc.fill_null(pc.index_in(self.known, value_set=distinct), -1).to_numpy()
        seen = np.flatnonzero(place >= 0)
        at = np.full(len(distinct), -1, np.int32)
        at[place[seen]] = seen
        missing = at < 0
        if missing.any():
            start, new = len(self.known), distinct.filter(pa.array(missing))
            self.learn(new)
            at[missing] = start + pc.index_in(new, value_set=self.known.slice(start)).to_numpy()
        at = at[index] + 1
        at = np.insert(at, bounds[1:], 0)
        sizes = np.diff(self.ends)[at]
        placed = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.repeat((self.ends[at] - placed[:-1]).astype(np.int32), sizes) + np.arange(placed[-1], dtype=np.int32)]
        return ids, placed[bounds + np.arange(len(bounds))]


@lru_cache(1)
def tokenizer_of(path: str) -> WordTokenizer:
    """One tokenizer for each Python worker, so that its tasks share the words learned."""
    return WordTokenizer(path)


@lru_cache(1)
def combinations(bins: int) -> np.ndarray:
    """All ways to fill a window with two or three pieces, as bin numbers (0: no third piece)."""
    return np.array([(a, b, bins - a - b) for a in range(1, bins) for b in range(a, bins)
                     if bins - a - b == 0 or bins - a - b >= b])


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``x >= 0`` with the least ``|a x - b|`` (active-set method of Lawson and Hanson)."""
    x, active = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    right = a.T @ b
    for _ in range(3 * a.shape[0]):
        gain = np.where(active, -np.inf, a.T @ (b - a @ x))
        if gain.max() <= 1e-6 * max(1.0, b.max()):
            break
        active[gain.argmax()] = True
        while True:
            solved = np.zeros_like(x)
            used = a[:, active]
            solved[active] = np.linalg.solve(used.T @ used + 1e-9 * np.eye(used.shape[1]), right[active])
            bad = active & (solved <= 0)
            if not bad.any():
                x = solved
                break
            step = np.min(x[bad] / (x[bad] - solved[bad] + 1e-300))
            x = x + step * (solved - x)
            active &= x > 1e-9
            x[~active] = 0
            if not active.any():
                break
    return x


def pack_lengths(lengths: np.ndarray, window: int = WINDOW, bins: int = BINS) -> np.ndarray:
    """Pieces (document, start, length, sequence, offset) that cover documents of these lengths.

    Only the last tokens of the greedily packed rest may fall short of a window; they are cut into
    sequences whose lengths are powers of two, which need no padding.
    """
    out, used = [], 0
    full = lengths // window
    doc = np.repeat(np.arange(len(lengths)), full)
    nth = np.arange(len(doc)) - np.repeat(np.cumsum(full) - full, full)
    out.append(np.stack([doc, nth * window, np.full(len(doc), window), np.arange(len(doc)), np.zeros(len(doc), int)], 1))
    used += len(doc)
    rest = lengths % window
    order = np.flatnonzero(rest)
    order = order[np.argsort(rest[order], kind="stable")]
    piece_bin = -(-rest[order] * bins // window)
    have = np.bincount(piece_bin, minlength=bins + 1)
    # Pieces of the last bin fill a window alone.
    free = {b: order[piece_bin == b] for b in np.flatnonzero(have)}
    alone = free.pop(bins, np.zeros(0, int))
    out.append(np.stack([alone, full[alone] * window, rest[alone], used + np.arange(len(alone)), np.zeros(len(alone), int)], 1))
    used += len(alone)
    have[bins] = 0
    combos = combinations(bins)
    combos = combos[((have[combos] > 0) | (combos == 0)).all(1)]
    if len(combos):
        matrix = np.zeros((bins, len(combos)))
        for k in range(3):
            np.add.at(matrix, (combos[:, k] % bins, np.arange(len(combos))), combos[:, k] > 0)
        wanted = nonnegative_least_squares(matrix, have[:bins].astype(float))
        taken = np.zeros(bins + 1, int)
        for j in np.argsort(-wanted, kind="stable"):
            parts = combos[j][combos[j] > 0]
            need = np.bincount(parts, minlength=bins + 1)
            times = int(min(wanted[j] + 1e-6, *((have - taken)[parts] // need[parts])))
            if times <= 0:
                continue
            offset = np.zeros(times, int)
            for b in parts:
                docs = free[b][taken[b]:taken[b] + times]
                taken[b] += times
                out.append(np.stack([docs, full[docs] * window, rest[docs], used + np.arange(times), offset], 1))
                offset = offset + rest[docs]
            used += times
        free = {b: docs[taken[b]:] for b, docs in free.items()}
    # Pour the rest, long pieces first, into windows; only pieces at a window's end are cut.
    left = np.concatenate([np.zeros(0, int), *(free[b][::-1] for b in sorted(free, reverse=True))])
    if len(left):
        ends = np.cumsum(rest[left])
        total = int(ends[-1])
        edges = list(range(0, total, window)) + [total]
        tail = total % window
        while tail & (tail - 1):
            edges.insert(-1, edges[-2] + (1 << (tail.bit_length() - 1)))
            tail = edges[-1] - edges[-2]
        edges = np.array(edges)
        cuts = np.union1d(edges, np.concatenate([[0], ends]))
        begin, size = cuts[:-1], np.diff(cuts)
        which = np.searchsorted(ends, begin, side="right")
        seq = np.searchsorted(edges, begin, side="right") - 1
        docs = left[which]
        out.append(np.stack([docs, full[docs] * window + begin - (ends - rest[left])[which], size, used + seq, begin - edges[seq]], 1))
    return np.concatenate(out)


def pack_documents(docs: DataFrame, tokenizer_file: str, with_tokens: bool = True) -> DataFrame:
    """One row per piece: its place in the document and in its sequence, a checksum and its tokens.

    ``docs`` needs ``doc_id`` and ``text``; other columns are not read.  A null or empty text has just
    the end id.  A null ``doc_id`` stays null and repeated rows are packed each on their own.  Sequence
    ids are unique in the result and hold the task's number.
    """
    schema = T.StructType([*PIECES.fields, *([TOKENS] if with_tokens else [])])

    def run(batches):
        tokenizer = tokenizer_of(tokenizer_file)
        next_id = TaskContext.get().partitionId() << 32
        held: list[tuple] = []

        def flush():
            nonlocal next_id
            ids = np.concatenate([x[1] for x in held])
            lengths = np.concatenate([np.diff(x[2]) for x in held])
            doc_ids = pa.concat_arrays([x[0] for x in held])
            held.clear()
            pieces = pack_lengths(lengths)
            pieces = pieces[np.lexsort((pieces[:, 1], pieces[:, 0]))]
            doc, start, size, sequence, offset = pieces.T
            begin = (np.cumsum(lengths) - lengths)[doc] + start
            raw = memoryview(ids.astype("<u4", copy=False)).cast("B")
            sums = np.fromiter((zlib.crc32(raw[4 * a:4 * (a + n)]) for a, n in zip(begin.tolist(), size.tolist(), strict=True)), np.int64, len(doc))
            columns = [doc_ids.take(pa.array(doc)), *map(pa.array, (start, size, sums, lengths[doc], sequence + next_id, offset))]
            next_id += int(sequence.max()) + 1
            if with_tokens:  # pieces cover the ids in their order
                columns.append(pa.ListArray.from_arrays(pa.array(np.append(begin, len(ids)).astype(np.int32)), pa.array(ids.view(np.int32))))
            table = pa.Table.from_arrays(columns, names=schema.names)
            return table.to_batches(max_chunksize=2000)

        for part in text_slices(batches, "text", 4 << 20):
            held.append((part.column("doc_id").cast(pa.int64()), *tokenizer(part.column("text"))))
            if sum(len(x[1]) for x in held) >= CHUNK_TOKENS:
                yield from flush()
        if held:
            yield from flush()

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, schema)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The pieces of every document, packed into windows of 4096 tokens."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), with_tokens=False)
