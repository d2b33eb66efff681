"""Find stretches of words that repeat with a fixed period, and cut each down to its first period.

A run is a stretch of at least ``LEAST`` words and two periods that no neighbouring word extends.  Periods
are searched an octave at a time (``p`` to ``2 p - 1``).  For each octave a document is laid out in
overlapping tiles of at least sixteen such periods, so that a tile sees any two periods of a run whole.
Inside a tile, boundaries stand ``p`` words apart, and every run crosses one.  The Z-function of a boundary
says how many words from there on equal those a period later; with the same backwards, a run's piece inside
the tile is known.  Pieces then meet by document and period, and those of one run are stitched together.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fairscope.llm.common import split_words, text_slices, word_hashes

#: Fewest words of a run.
LEAST = 12
#: Fewest words of a tile; neighbouring tiles share a quarter.
TILE = 4096
#: Boundary and period pairs that are compared at once.
STRIP = 1 << 20
#: Odd multiplier of the running hash, and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)

PIECES = "doc_id long, text_hash long, period long, start long, end long"
RUNS = "array<struct<start: long, length: long, period: long>>"


class Windows:
    """Hashes of any stretch of a row of words, from running sums."""

    def __init__(self, words: np.ndarray):
        self.words = words
        power = np.cumprod(np.full(len(words), BASE, np.uint64))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * power)])
        self.inverse = np.cumprod(np.full(len(words) + 1, INVERSE, np.uint64))

    def __call__(self, start: np.ndarray, size) -> np.ndarray:
        return (self.sums[start + size] - self.sums[start]) * self.inverse[start]

    def all_of(self, size: int) -> np.ndarray:
        """The hash from every word on; zero where fewer than ``size`` words are left."""
        out = np.zeros(len(self.words), np.uint64)
        n = max(0, len(self.words) - size + 1)
        out[:n] = (self.sums[size:size + n] - self.sums[:n]) * self.inverse[:n]
        return out

    def alike(self, a: np.ndarray, b: np.ndarray, room: np.ndarray, back: bool = False) -> np.ndarray:
        """How many words from ``a`` on equal those from ``b`` on, or before them; ``room`` at most."""
        found = np.zeros(len(a), np.int64)
        size = 1 << int(room.max(initial=0)).bit_length()
        while size := size >> 1:
            i = np.flatnonzero(found + size <= room)
            shift = -found[i] - size if back else found[i]
            found[i[self(a[i] + shift, size) == self(b[i] + shift, size)]] += size
        return found


@lru_cache(1 << 16)
def prime_factors(n: int) -> tuple[int, ...]:
    found, d = [], 2
    while d * d <= n:
        if n % d == 0:
            found.append(d)
            while n % d == 0:
                n //= d
        d += 1
    return (*found, n) if n > 1 else tuple(found)


def smallest_periods(windows: Windows, pieces: np.ndarray) -> np.ndarray:
    """The pieces (start, end, period, ...) that have no smaller period.

    A piece holds two periods, so a smaller one divides its period.
    """
    tried = [(i, p // f) for i, p in enumerate(pieces[:, 2].tolist()) for f in prime_factors(p)]
    if not tried:
        return pieces
    i, period = np.array(tried).T
    start, size = pieces[i, 0], pieces[i, 1] - pieces[i, 0] - period
    smaller = windows(start, size) == windows(start + period, size)
    return np.delete(pieces, i[smaller], 0)


def compared(words: np.ndarray, pieces: np.ndarray) -> np.ndarray:
    """The pieces (start, end, period, tile's start and end) after a comparison word by word.

    Where hashes of unlike words agreed, the runs of that tile and period are taken from the words.
    """
    out = []
    for row in pieces.tolist():
        start, end, period, first, last = row
        if np.array_equal(words[start:end - period], words[start + period:end]):
            out.append(row)
            continue
        same = np.concatenate([[False], words[first:last - period] == words[first + period:last], [False]])
        edges = np.flatnonzero(same[1:] != same[:-1])
        for a, b in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
            if b - a >= max(period, LEAST - period):
                out.append([first + a, first + b + period, period, first, last])
    return np.unique(np.array(out, np.int64).reshape(-1, 5), axis=0)


def octave_pieces(windows: Windows, offsets: np.ndarray, octave: int) -> np.ndarray:
    """Pieces (start, end, period, tile's start and end) of runs with periods from ``octave`` to twice that."""
    sizes = np.diff(offsets)
    docs = np.flatnonzero(sizes >= max(LEAST, 2 * octave))
    tile = max(TILE, 16 * octave)
    step = tile - tile // 4
    tiles = 1 + -(-np.maximum(sizes[docs] - tile, 0) // step)
    doc = np.repeat(docs, tiles)
    first = offsets[doc] + step * (np.arange(len(doc)) - np.repeat(np.cumsum(tiles) - tiles, tiles))
    last = np.minimum(first + tile, offsets[doc + 1])
    # Of the words that a piece repeats, half lie before or behind its boundary.
    half = -(-min(max(p, LEAST - p) for p in range(octave, min(2 * octave, octave + LEAST))) // 2)
    hashes = windows.all_of(half)
    begins = np.concatenate([[0], np.cumsum(np.maximum(last - first - octave, 0))])
    out = [np.zeros((0, 5), np.int64)]
    for low in range(0, int(begins[-1]), STRIP):
        high = min(low + STRIP, int(begins[-1]))
        a, b = np.searchsorted(begins, [low, high - 1], side="right")
        of = np.repeat(np.arange(a - 1, b), np.diff(np.clip(begins[a - 1:b + 1], low, high)))
        nth = np.arange(low, high) - begins[of]
        later = first[of] + octave + nth
        period = octave + nth % octave
        boundary = later - period
        ahead = (hashes[later] == hashes[boundary]) & (later + half <= last[of])
        behind = (hashes[later - half] == hashes[boundary - half]) & (boundary - half >= first[of])
        hit = np.flatnonzero(ahead | behind)
        of, later, period, boundary = of[hit], later[hit], period[hit], boundary[hit]
        ahead = windows.alike(boundary, later, last[of] - later)
        behind = windows.alike(boundary, later, boundary - first[of], back=True)
        whole = ahead + behind >= np.maximum(period, LEAST - period)
        found = np.stack([boundary - behind, later + ahead, period, first[of], last[of]], 1)[whole]
        out.append(np.unique(found, axis=0))
    return compared(windows.words, smallest_periods(windows, np.unique(np.concatenate(out), axis=0)))


def run_pieces(words: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Document numbers and pieces (period, start, end; counted from the document's first word) of all runs."""
    windows, octave, out = Windows(words), 1, [np.zeros((0, 5), np.int64)]
    while 2 * octave <= np.diff(offsets).max(initial=0):
        out.append(octave_pieces(windows, offsets, octave))
        octave *= 2
    start, end, period = np.concatenate(out)[:, :3].T
    doc = np.searchsorted(offsets, start, side="right") - 1
    return doc, np.stack([period, start - offsets[doc], end - offsets[doc]])


def keyed(docs: DataFrame) -> DataFrame:
    """Documents with a hash of their text, which tells rows with the same id apart."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")


def find_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash``, ``start``, ``length``, ``period`` of every run, in words.

    ``docs`` needs ``doc_id`` and ``text``; other columns are not read.  Null and short texts have no runs.
    Rows that agree in id and text give their runs once; a null id is kept like any other.
    """
    def solve(batches):
        for part in text_slices(batches, "text"):
            words, offsets = split_words(part.column("text"))
            doc, (period, start, end) = run_pieces(word_hashes(words), offsets)
            keys = [part.column(c).take(pa.array(doc)) for c in ("doc_id", "text_hash")]
            yield pa.RecordBatch.from_arrays([*keys, *map(pa.array, (period, start, end))],
                                             ["doc_id", "text_hash", "period", "start", "end"])

    run = ["doc_id", "text_hash", "period"]
    order = Window.partitionBy(*run).orderBy("start", "end")
    before = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    # Pieces of one run share at least a period; two runs of the same period share less.
    opens = F.coalesce(before < F.col("start") + F.col("period"), F.lit(True)).cast("int")
    return (keyed(docs).mapInArrow(solve, PIECES)
            .withColumn("opens", opens).withColumn("nth", F.sum("opens").over(order))
            .groupBy(*run, "nth").agg(F.min("start").alias("start"), F.max("end").alias("end"))
            .select("doc_id", "text_hash", "start", (F.col("end") - F.col("start")).alias("length"), "period"))


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``runs`` (by start, then period) and ``text``: the words left, joined by one space.

    Every run keeps its first period; a word that any run repeats goes.  One row per row of ``docs``; a null
    text becomes an empty one.
    """
    run = F.struct("start", "length", "period")
    runs = (find_runs(docs).groupBy("doc_id", "text_hash").agg(F.array_sort(F.collect_list(run)).alias("runs"))
            .withColumnsRenamed({"doc_id": "run_doc", "text_hash": "run_hash"}))
    same = F.col("doc_id").eqNullSafe(F.col("run_doc")) & (F.col("text_hash") == F.col("run_hash"))
    joined = keyed(docs).join(runs, same, "left").select("doc_id", F.coalesce("runs", F.array().cast(RUNS)).alias("runs"), "text")

    def cut(batches):
        for part in text_slices(batches, "text"):
            words, offsets = split_words(part.column("text"))
            runs = part.column("runs")
            doc = pc.list_parent_indices(runs).to_numpy()
            start, length, period = (x.to_numpy() for x in runs.flatten().flatten())
            change = np.zeros(len(words) + 1, np.int64)
            np.add.at(change, offsets[doc] + start + period, 1)
            np.add.at(change, offsets[doc] + start + length, -1)
            left = np.cumsum(change)[:-1] == 0
            ends = np.concatenate([[0], np.cumsum(left)])[offsets].astype(np.int32)
            text = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends), words.filter(pa.array(left))), " ")
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), runs, text], ["doc_id", "runs", "text"])

    return joined.mapInArrow(cut, f"doc_id long, runs {RUNS}, text string")


def run_report(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest one, and digests of all runs and of the text left.

    Of equally long runs the first counts, then that of the smaller period; without runs its columns are null.
    """
    longest = F.array_min(F.transform("runs", lambda r: F.struct(-r.length, r.start, r.period)))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return (collapse_runs(docs).withColumn("longest", longest)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("longest.start").alias("start"),
                    (-F.col("longest.col1")).alias("length"), F.col("longest.period").alias("period"),
                    F.floor(F.expr("-1000 * longest.col1 div longest.period")).alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256")))
