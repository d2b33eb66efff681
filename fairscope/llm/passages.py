"""Remove passages of 50 or more words that repeat an earlier document.

1. Each window of 50 words names one short phrase in it, the one with the smallest hash, by its content
   alone; phrases that several documents name are confirmed as recurring.
2. Documents are dealt into shards.  Each shard is sent the recurring phrases that its documents name, compiles
   them into an Aho-Corasick automaton and streams its documents through it to locate every occurrence.
3. Only windows around located phrases are looked at.  They are compared across shards: one that also starts in
   a document with a smaller id is a repeat, and the words it covers are removed.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairscope.llm.common import key_runs, split_words, text_slices, window_hashes, word_hashes

WINDOW = 50
PHRASE = 8
SHARD_BYTES = 8 << 20
REACH = WINDOW - PHRASE + 1  # phrases in a window
NO_PHRASE = np.uint64(2**64 - 1)


def sliding(x: np.ndarray, width: int, best) -> np.ndarray:
    """``best`` (np.minimum or np.maximum) of each ``width`` neighbours."""
    done = 1
    while done < width:
        step = min(done, width - done)
        x, done = best(x[:-step], x[step:]), done + step
    return x


def window_starts(bounds: np.ndarray) -> np.ndarray:
    """First word of each window that lies in one text."""
    counts = np.maximum(np.diff(bounds) - WINDOW + 1, 0)
    return np.arange(counts.sum()) + np.repeat(bounds[:-1] - (np.cumsum(counts) - counts), counts)


def least_phrases(phrases: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The smallest of the phrases in each window."""
    return sliding(phrases, REACH, np.minimum)[starts] if len(starts) else np.zeros(0, np.uint64)


def second_phrases(phrases: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The second smallest distinct phrase in each window (NO_PHRASE, if all are equal)."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    least, second, done = phrases, np.full(len(phrases), NO_PHRASE), 1
    while done < REACH:
        step = min(done, REACH - done)
        a, b = least[:-step], least[step:]
        second = np.minimum(np.minimum(second[:-step], second[step:]), np.where(a == b, NO_PHRASE, np.maximum(a, b)))
        least, done = np.minimum(a, b), done + step
    return second[starts]


def runs_of(*columns: np.ndarray, follows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and end index of stretches over which ``columns`` stay equal and ``follows`` grows by one."""
    if not len(follows):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    cut = np.diff(follows) != 1
    for c in columns:
        cut |= c[1:] != c[:-1]
    first = np.concatenate([[0], np.flatnonzero(cut) + 1])
    return first, np.append(first[1:], len(follows))


def later_copies(windows: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Whether each window also stands in a document with a smaller id."""
    order = np.argsort(windows, kind="stable")
    sorted_ = windows[order]
    new = np.ones(len(order), bool)
    new[1:] = sorted_[1:] != sorted_[:-1]
    least = np.minimum.reduceat(doc_ids[order], np.flatnonzero(new)) if len(order) else doc_ids
    out = np.zeros(len(order), bool)
    out[order] = doc_ids[order] > least[np.cumsum(new) - 1] if len(order) else out
    return out


ROW = ["phrase", "doc_id", "text_id", "start", "length", "windows"]
ROW_TYPE = "phrase bigint, doc_id bigint, text_id bigint, start bigint, length bigint, windows binary"


def row_batch(phrase, doc_id, text_id, start, length, windows=None) -> pa.RecordBatch:
    numbers = [pa.array(np.asarray(x, np.int64)) for x in (phrase, doc_id, text_id, start, length)]
    return pa.RecordBatch.from_arrays([*numbers, pa.nulls(len(start), pa.binary()) if windows is None else windows], names=ROW)


def locate(phrases: dict[str, int], words: pa.Array, bounds: np.ndarray) -> np.ndarray:
    """For each word of the texts, the number of the phrase that starts there, or NO_PHRASE."""
    found = np.full(len(words), NO_PHRASE)
    if not phrases:
        return found
    automaton = ahocorasick.Automaton()
    for phrase, number in phrases.items():
        automaton.add_word(f" {phrase} ", number)
    automaton.make_automaton()
    ends = np.cumsum(pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
    texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), words), " ")
    for a, b, text in zip(bounds, bounds[1:], texts, strict=False):
        if b - a >= WINDOW:
            hits = np.fromiter(automaton.iter(f" {text.as_py()} "), np.dtype([("end", np.int64), ("number", np.uint64)]))
            found[np.searchsorted(ends, hits["end"] + (ends[a - 1] if a else 0)) - PHRASE + 1] = hits["number"]
    return found


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the text that is left: its words joined by single spaces.

    Words stand between ASCII white space.  Null texts have none.  A row without ``doc_id`` is neither
    earlier nor later than others and keeps all its words; rows that share an id don't repeat each other.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(1, -(-size // SHARD_BYTES))
    shard = F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int")

    def name(batches):
        for part in text_slices(batches, "text"):
            words, bounds = split_words(part.column("text"))
            phrases, starts = window_hashes(word_hashes(words), PHRASE), window_starts(bounds)
            named = least_phrases(phrases, starts)
            doc = np.searchsorted(bounds, starts, "right") - 1
            first, _ = runs_of(doc, named, follows=starts)
            numbers, at = np.unique(phrases, return_index=True)
            at = at[np.searchsorted(numbers, named[first])]
            spelled = pc.binary_join_element_wise(*(words.take(pa.array(at + k)) for k in range(PHRASE)), " ")
            yield pa.RecordBatch.from_arrays([pa.array(named[first].view(np.int64)), part.column("doc_id").take(pa.array(doc[first])), spelled],
                                             names=["phrase", "doc_id", "spelled"])

    recurring = (docs.where("doc_id is not null").mapInArrow(name, "phrase bigint, doc_id bigint, spelled string").withColumn("shard", shard)
                 .groupBy("phrase").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"), F.first("spelled").alias("spelled"),
                                        F.collect_set("shard").alias("shards"))
                 .where("a < b").select(F.explode("shards").alias("shard"), "phrase", "spelled"))

    def windows(texts: pa.Table, known: pa.Table) -> pa.Table:
        texts = texts.filter(pc.is_valid(texts.column("doc_id"))).combine_chunks()
        if not texts.num_rows or not known.num_rows:
            return pa.Table.from_batches([row_batch([], [], [], [], [])])
        words, bounds = split_words(texts.column("text").chunk(0))
        phrases = dict(zip(known.column("spelled").to_pylist(), known.column("phrase").to_numpy().view(np.uint64).tolist(), strict=True))
        hashes, starts = word_hashes(words), window_starts(bounds)
        every = window_hashes(hashes, PHRASE)
        # A window that recurs names a recurring phrase, so the smallest phrase located in it is its smallest of all.
        named = least_phrases(locate(phrases, words, bounds), starts)
        use = named == least_phrases(every, starts)
        # Copies of a window share their second phrase too; it deals out windows around a phrase that is very common.
        named = (named ^ (second_phrases(every, starts) << np.uint64(1)))[use]
        starts = starts[use]
        doc = np.searchsorted(bounds, starts, "right") - 1
        ids, text_ids = texts.column("doc_id").to_numpy(), word_hashes(texts.column("text").chunk(0).fill_null("")).view(np.int64)
        window = window_hashes(hashes, WINDOW)[starts]
        inner = starts - bounds[doc]
        # Repeats within the shard are settled here, so that a window leaves the shard for one document only.
        settled = later_copies(window, ids[doc])
        first, end = runs_of(doc[settled], follows=inner[settled])
        own = doc[settled][first]
        done = row_batch(named[settled][first].view(np.int64) ^ ids[own], ids[own], text_ids[own], inner[settled][first], end - first)
        doc, named, window, inner = (x[~settled] for x in (doc, named, window, inner))
        first, end = runs_of(doc, named, follows=inner)
        own = doc[first]
        packed = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer((np.append(first, len(doc)) * 8).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(window))])
        return pa.Table.from_batches([done, row_batch(named[first].view(np.int64), ids[own], text_ids[own], inner[first], end - first, packed)])

    def compare(batches):
        for table in key_runs(batches, "phrase", 50_000):
            table = table.combine_chunks()
            open_ = table.column("windows").is_valid()
            yield from table.filter(pc.invert(open_)).drop_columns(["phrase", "windows"]).to_batches()
            table = table.filter(open_).combine_chunks()
            if not table.num_rows:
                continue
            length = table.column("length").to_numpy()
            row = np.repeat(np.arange(len(length)), length)
            window = np.frombuffer(b"".join(table.column("windows").to_pylist()), np.uint64)
            ids, text_ids, start = (table.column(c).to_numpy() for c in ("doc_id", "text_id", "start"))
            place = start[row] + np.arange(len(row)) - np.repeat(np.cumsum(length) - length, length)
            again = later_copies(window, ids[row])
            first, end = runs_of(row[again], follows=place[again])
            own = row[again][first]
            yield pa.RecordBatch.from_arrays([pa.array(ids[own]), pa.array(text_ids[own]), pa.array(place[again][first]), pa.array(end - first)], names=ROW[1:5])

    def keep(texts: pa.Table, repeats: pa.Table) -> pa.Table:
        texts = texts.combine_chunks()
        column = texts.column("text").chunk(0) if texts.num_rows else pa.array([], pa.string())
        words, bounds = split_words(column)
        covered = np.zeros(len(words) + 1, np.int64)
        if repeats.num_rows:
            key = lambda t, ids: t.column("doc_id").to_numpy() ^ ids
            ids = texts.column("doc_id").fill_null(0).to_numpy() ^ word_hashes(column.fill_null("")).view(np.int64)
            order = np.argsort(ids, kind="stable")
            wanted = key(repeats, repeats.column("text_id").to_numpy())
            # A repeated row is there several times; each gets its repeats.
            low, high = np.searchsorted(ids[order], wanted), np.searchsorted(ids[order], wanted, "right")
            row = order[np.repeat(low - (np.cumsum(high - low) - (high - low)), high - low) + np.arange((high - low).sum())]
            start = bounds[row] + np.repeat(repeats.column("start").to_numpy(), high - low)
            np.add.at(covered, start, 1)
            np.add.at(covered, start + np.repeat(repeats.column("length").to_numpy(), high - low) + WINDOW - 1, -1)
        kept = np.cumsum(covered)[:-1] == 0
        left = np.concatenate([[0], np.cumsum(kept)])[bounds]
        joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(left.astype(np.int32)), words.filter(pa.array(kept))), " ")
        total = np.diff(bounds)
        return pa.table({"doc_id": texts.column("doc_id"), "n_words": pa.array(total), "n_removed": pa.array(total - np.diff(left)),
                         "kept": joined})

    dealt = docs.withColumn("shard", F.coalesce(shard, F.pmod(F.xxhash64("text"), F.lit(shards)).cast("int"))).groupBy("shard")
    repeats = (dealt.cogroup(recurring.groupBy("shard")).applyInArrow(windows, ROW_TYPE)
               .repartition("phrase").sortWithinPartitions("phrase").mapInArrow(compare, "doc_id bigint, text_id bigint, start bigint, length bigint")
               .withColumn("shard", shard))
    return dealt.cogroup(repeats.groupBy("shard")).applyInArrow(keep, "doc_id bigint, n_words bigint, n_removed bigint, kept string")


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without passages that an earlier one holds."""
    left = remove_repeats(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
