"""Find benchmark passages in training documents, also where some words were replaced.

Spaced seeds: a fixed mask over consecutive words says which of them are hashed; the others may differ.
Equal hashes of a document and a benchmark item are joined, and each hit is kept if its own words all agree
(a short quote) or the words around it agree well enough.  Everything runs in SQL functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fairscope.llm.common import written

#: Positions hashed (1) and ignored (0).  The last four ignore every fifth word, whichever is the first.
MASKS = ("110110011011", "101101110101", "110011100111", "111101111011", "011110111101", "101111011110")
SPAN = 12
#: Words compared on either side of a hit, and the share of compared words that must agree.
MARGIN = 6
MIN_SHARE = 0.75
#: Seeds of one piece of a text; every seed carries its piece's words, so that long texts need no more memory than short ones.
PIECE = 256
#: Benchmark seeds joined by broadcast in one pass over the documents (under 100 bytes each); more seeds take more passes, one after another.
SEEDS_PER_PASS = 1_000_000


def words(text: Column) -> Column:
    """Lower-case words between white space."""
    return F.filter(F.split(F.lower(text), r"[\x20\x09-\x0D]+"), lambda w: w != "")


def pieces(texts: DataFrame, *carried: str) -> DataFrame:
    """Texts cut into pieces of ``PIECE`` seeds: ``carried`` columns, ``lead`` (words before the first seed), ``words`` (also those around the seeds)."""
    split = texts.select(*carried, words(F.col("text")).alias("words")).where(F.size("words") >= SPAN)
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - SPAN, F.lit(0)), F.lit(PIECE))
    split = split.select(*carried, F.explode(F.transform(starts, lambda start: F.struct(
        F.least(start, F.lit(MARGIN)).alias("lead"),
        F.slice("words", F.greatest(start - MARGIN, F.lit(0)) + 1, PIECE + SPAN + 2 * MARGIN).alias("words")))).alias("piece"))
    return split.select(*carried, "piece.lead", "piece.words")


def seeds(texts: DataFrame, *carried: str) -> DataFrame:
    """One row per text position and mask: ``carried`` columns, ``words`` of the piece around it, ``pos`` (from 0, in the piece), ``seed``."""
    hashed = pieces(texts, *carried).select(*carried, "lead", "words", F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    placed = hashed.select(*carried, "lead", "words", "hashes", F.posexplode("hashes").alias("pos", "first")).where(
        (F.col("pos") >= F.col("lead")) & (F.col("pos") < F.col("lead") + PIECE) & (F.col("pos") <= F.size("hashes") - SPAN))
    masked = [F.xxhash64(F.lit(m), *(F.get("hashes", F.col("pos") + k) for k, bit in enumerate(mask) if bit == "1"))
              for m, mask in enumerate(MASKS)]
    return placed.select(*carried, "words", "pos", F.explode(F.array(*masked)).alias("seed"))


def around(text: str, pos: str) -> Column:
    """The words from MARGIN before a seed to MARGIN after it, null where the text ends."""
    return F.transform(F.sequence(F.lit(-MARGIN), F.lit(SPAN + MARGIN - 1)),
                       lambda k: F.when(F.col(pos) + k >= 0, F.get(text, F.greatest(F.col(pos) + k, F.lit(0)))))


def best_hits(hits: DataFrame) -> DataFrame:
    """The most words matched and the largest share by ``doc_id`` and ``item_id``, of the hits that hold."""
    return hits.groupBy("doc_id", "item_id").agg(F.max("words_matched").alias("words_matched"), F.max("share").alias("share"))


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id``, ``words_matched``, ``share`` (of the words compared, at the best hit).

    Reads ``doc_id`` and ``text`` of ``docs``, ``item_id`` and ``text`` of ``benchmark``.  Texts that are
    null or shorter than a seed match nothing; an item text given several times counts under its smallest
    id.  Rows sharing a ``doc_id`` are one document; rows without one are reported under null.

    Every task holds the seeds of one pass, as numbers, and the benchmark texts they come from once.  If
    the benchmark takes several passes, each is written before the next one starts.
    """
    items = benchmark.groupBy("text").agg(F.min("item_id").alias("item_id"))
    known = seeds(items).select("seed", F.xxhash64("words").alias("piece"), F.col("pos").alias("place")).distinct()
    quoted = pieces(items, "item_id").select(F.xxhash64("words").alias("piece"), "item_id", F.col("words").alias("item_words"))
    passes = -(-known.count() // SEEDS_PER_PASS) or 1
    pairs = F.zip_with(around("words", "pos"), around("item_words", "place"), lambda a, b: F.when(a.isNotNull() & b.isNotNull(), (a == b).cast("int")))
    found = []
    for k in range(passes):
        part = F.pmod("piece", F.lit(passes)) == k
        hits = seeds(docs, "doc_id").join(F.broadcast(known.where(part)), "seed").join(F.broadcast(quoted.where(part)), "piece")
        checked = (hits.select("doc_id", "item_id", pairs.alias("same"))
                   .select("doc_id", "item_id", F.forall(F.slice("same", MARGIN + 1, SPAN), lambda x: x == 1).alias("quoted"),
                           F.size(F.filter("same", lambda x: x.isNotNull())).alias("compared"), F.size(F.filter("same", lambda x: x == 1)).alias("words_matched"))
                   .select("doc_id", "item_id", "quoted", "words_matched", (F.col("words_matched") / F.col("compared")).alias("share")))
        best = best_hits(checked.where(F.col("quoted") | (F.col("share") >= MIN_SHARE)))
        found.append(best if passes == 1 else written(best, "passages"))
    return found[0] if passes == 1 else best_hits(reduce(DataFrame.unionByName, found))


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold a benchmark passage, with the item."""
    return find_passages(spark.read.parquet(f"{base_dir}/documents.parquet"), spark.read.parquet(f"{base_dir}/benchmark.parquet"))
