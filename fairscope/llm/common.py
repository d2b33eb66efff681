"""Helpers shared by the corpus operators: words, shingles, bounded batches, shared tables."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairscope.session import output_path

# Odd 64-bit multipliers of the hash finaliser (MurmurHash3's fmix64).
MIX_1 = np.uint64(0xFF51AFD7ED558CCD)
MIX_2 = np.uint64(0xC4CEB9FE1A85EC53)
POSITION = np.uint64(0x9E3779B97F4A7C15)


def text_slices(batches, column: str, max_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that a slice holds about ``max_bytes`` of text (or one longer text).

    Of a column of lists, ``max_bytes`` counts their items.
    """
    for batch in batches:
        length = pc.list_value_length if pa.types.is_list(batch.schema.field(column).type) else pc.binary_length
        sizes = pc.fill_null(length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        block = np.cumsum(sizes, dtype=np.int64) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1), batch.num_rows]
        for start, end in zip(cuts, cuts[1:], strict=False):
            if end > start:
                yield batch.slice(start, end - start)
        pa.default_memory_pool().release_unused()  # workers live on between tasks


def split_words(texts: pa.Array, lower: bool = False) -> tuple[pa.Array, np.ndarray]:
    """Words between ASCII white space, of all texts in a row, and the offsets of each text's words.

    A null or blank text has no words.
    """
    texts = pc.ascii_trim_whitespace(pc.fill_null(texts, ""))
    if lower:
        texts = pc.ascii_lower(texts)
    lists = pc.ascii_split_whitespace(texts)
    counts = np.where(pc.equal(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), 0,
                      pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    flat = pc.list_flatten(lists)
    if len(flat) != counts.sum():  # a blank text gives one empty string
        flat = flat.filter(pc.greater(pc.binary_length(flat), 0))
    return flat, np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def encoded(words: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Index of each word among the distinct words, and those."""
    coded = pc.dictionary_encode(words)
    return coded.indices.to_numpy(zero_copy_only=False), coded.dictionary


def mixed(x: np.ndarray) -> np.ndarray:
    """Finalise 64-bit hashes so that every bit depends on all others."""
    x = x ^ (x >> np.uint64(33))
    x *= MIX_1
    x ^= x >> np.uint64(33)
    x *= MIX_2
    return x ^ (x >> np.uint64(33))


def word_hashes(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    index, distinct = encoded(words)
    if not len(distinct):
        return np.zeros(0, np.uint64)
    return pd.util.hash_array(distinct.to_numpy(zero_copy_only=False).astype(object), categorize=False)[index]


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` consecutive words from each word on; the last ``size - 1`` words start none."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total, width = hashes.copy(), 1  # total[i] covers `width` words from i on
    out, covered, factor = np.zeros(n, np.uint64), 0, POSITION
    with np.errstate(over="ignore"):
        while True:
            if size & width:
                out = out * factor + total[covered:covered + n]
                covered += width
            if width * 2 > size:
                return mixed(out)
            total = total[:-width] * factor + total[width:]
            factor = factor * factor
            width *= 2


def key_runs(batches, key: str, rows: int) -> Iterator[pa.Table]:
    """Tables of whole key groups from batches sorted by ``key``, each of about ``rows`` rows."""
    held: list[pa.RecordBatch] = []
    count = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        count += batch.num_rows
        if count < rows:
            continue
        table = pa.Table.from_batches(held)
        keys = table.column(key)
        last = keys[-1]
        same = pc.equal(keys, last) if last.is_valid else pc.is_null(keys)
        cut = pc.index(same, True).as_py()
        if cut:
            yield table.slice(0, cut)
            held = table.slice(cut).combine_chunks().to_batches()
            count = table.num_rows - cut
    if held:
        yield pa.Table.from_batches(held)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back, which cuts its lineage."""
    path = output_path(df.sparkSession, "llm", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hash_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df`` (all, if it has fewer), chosen by a hash of ``key``."""
    share = min(1.0, rows / max(df.count(), 1))
    return df.where(F.pmod(F.xxhash64(F.col(key)), F.lit(1 << 53)) < int(share * (1 << 53)))
