"""Byte-pair encoding and decoding of whole texts, by an index from pairs to the places where they stand.

All new words of a slice of texts lie in one row of symbols.  The index lists, for each pair that the
vocabulary merges, every place where it stands.  Ranks are applied from the lowest on; each merge takes all
places of its pair at once and enters the pairs it made.  Words are remembered, so each is encoded once.
"""

from __future__ import annotations

import heapq
import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from fairscope.llm.common import encoded, split_words, text_slices

#: Stands between words that are cut into pieces together; words that hold it are cut alone.
MARK = "\x01"
#: Words that are merged together, and words that are remembered.
TOGETHER = 200_000
KNOWN = 500_000


def stretches(values: np.ndarray, ends: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chosen stretches of ``values`` (the i-th goes from ``ends[i]`` to the next) in a row, and their offsets."""
    sizes = np.diff(ends)[chosen]
    placed = np.concatenate([[0], np.cumsum(sizes)])
    return values[np.repeat(ends[chosen] - placed[:-1], sizes) + np.arange(placed[-1])], placed


class PairMerger:
    """Token ids of texts, for byte-level vocabularies of lower-case pieces that a pattern cuts and white space parts."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        told = json.loads(self.tokenizer.to_str())
        split, _ = told["pre_tokenizer"]["pretokenizers"]
        pattern = regex.compile(split["pattern"]["Regex"])
        self.plain_pieces = lambda text: pattern.findall(text.lower())
        model, suffix = told["model"], told["model"]["end_of_word_suffix"] or ""
        vocabulary = model["vocab"]
        self.special = {t["content"]: t["id"] for t in told["added_tokens"]}
        self.none = 1 + max([*vocabulary.values(), *self.special.values()])
        self.tokens = np.full(self.none, "", object)
        for token, number in [*vocabulary.items(), *self.special.items()]:
            self.tokens[number] = token
        pairs = np.array([(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in model["merges"]])
        self.left, self.right, self.made = pairs.T
        keys = self.left * (self.none + 1) + self.right
        self.ranks = np.argsort(keys)
        self.keys = keys[self.ranks]
        single = [(ord(t), i) for t, i in vocabulary.items() if len(t) == 1]
        self.inner = np.full(1 + max(c for c, _ in single), self.none)
        self.last = self.inner.copy()
        for char, number in single:
            self.inner[char], self.last[char] = number, vocabulary[chr(char) + suffix]
        self.mark, = self.pieces_of(MARK)
        self.clear()

    def clear(self) -> None:
        """Forget all words but the special tokens."""
        self.known = pa.array(list(self.special), pa.string())
        self.ids = np.array(list(self.special.values()), np.int32)
        self.ends = np.arange(len(self.special) + 1)

    def pieces_of(self, text: str) -> list[str]:
        """The text's pieces, within which symbols merge."""
        return [p for p, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(text))]

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair; -1 where the vocabulary doesn't merge it."""
        key = left * (self.none + 1) + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], -1)

    def merged(self, symbols: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """The symbols after all merges; ``none`` where one was merged into an earlier one.

        ``begins`` says where pieces begin; no pair crosses that.
        """
        n = len(symbols)
        symbol = np.append(symbols, self.none)
        before, after = np.arange(-1, n), np.arange(1, n + 2)
        before[begins], after[begins[1:] - 1], after[n - 1:] = n, n, n
        rank = self.rank_of(symbol[:n], symbol[after[:n]])
        order = np.argsort(rank, kind="stable")[np.count_nonzero(rank < 0):]
        places = {int(rank[part[0]]): part.tolist() for part in np.split(order, np.flatnonzero(np.diff(rank[order])) + 1) if len(part)}
        active = sorted(places)
        while active:
            now = heapq.heappop(active)
            left, right, made = self.left[now], self.right[now], self.made[now]
            at = np.sort(places.pop(now))
            at = at[np.append(True, at[1:] != at[:-1])]
            partner = after[at]
            stands = (symbol[at] == left) & (symbol[partner] == right)  # earlier merges may have changed a place
            at, partner = at[stands], partner[stands]
            if left == right and len(at):  # of overlapping pairs, every other one from the left
                nth = np.arange(len(at))
                opens = np.append(True, partner[:-1] != at[1:])
                free = (nth - np.maximum.accumulate(np.where(opens, nth, 0))) % 2 == 0
                at, partner = at[free], partner[free]
            symbol[at], symbol[partner] = made, self.none
            follows = after[partner]
            after[at], before[follows] = follows, at
            precedes = before[at]
            where = np.concatenate([precedes, at])
            rank = np.concatenate([self.rank_of(symbol[precedes], symbol[at]), self.rank_of(symbol[at], symbol[follows])])
            new = rank >= 0
            for r, place in zip(rank[new].tolist(), where[new].tolist(), strict=True):
                if r in places:
                    places[r].append(place)
                else:
                    places[r] = [place]
                    heapq.heappush(active, r)
        return symbol[:n]

    def cut(self, words: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """The pieces of all words, the order in which the words were cut, and where each one's pieces end.

        Printable ASCII needs no more than the vocabulary's own pattern; other words go through its normaliser.
        """
        simple = pc.match_substring_regex(words, "^[!-~]*$").to_numpy(zero_copy_only=False)
        odd = pc.match_substring(words, MARK).to_numpy(zero_copy_only=False)
        order = [np.flatnonzero(x) for x in (simple, ~simple & ~odd, odd)]
        pieces, ends = [], []
        for part, size, cut, mark in zip(order, (5000, 100, 1), (self.plain_pieces, self.pieces_of, self.pieces_of),
                                         (MARK, self.mark, None), strict=True):
            for i in range(0, len(part), size):
                text = f" {MARK} ".join([*words.take(pa.array(part[i:i + size])).to_pylist(), *([""] if mark else [])])
                for piece in cut(text):
                    if piece == mark:
                        ends.append(len(pieces))
                    else:
                        pieces.append(piece)
                if not mark:
                    ends.append(len(pieces))
        return pieces, np.concatenate(order), np.array(ends, np.int64)

    def learn(self, new: pa.Array) -> None:
        """Encode and remember words."""
        pieces, order, word_ends = self.cut(new)
        which, distinct = encoded(pa.array(pieces, pa.string()))
        begins = np.concatenate([[0], np.cumsum(pc.utf8_length(distinct).to_numpy())])
        chars = np.frombuffer("".join(distinct.to_pylist()).encode("utf-32-le"), np.uint32)
        symbols = self.inner[chars]
        symbols[begins[1:] - 1] = self.last[chars[begins[1:] - 1]]
        if len(symbols):
            symbols = self.merged(symbols, begins[:-1])
        stays = symbols != self.none
        ids, ends = symbols[stays].astype(np.int32), np.concatenate([[0], np.cumsum(stays)])[begins]
        ids, piece_ends = stretches(ids, ends, which)
        self.known = pa.concat_arrays([self.known, new.take(pa.array(order))])
        self.ids = np.concatenate([self.ids, ids])
        self.ends = np.concatenate([self.ends, self.ends[-1] + piece_ends[word_ends]])

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The token ids of each text; none for a null one."""
        for token in self.special:
            texts = pc.replace_substring(texts, token, f" {token} ")
        words, bounds = split_words(texts)
        index, distinct = encoded(words)
        if len(self.known) > KNOWN:
            self.clear()
        at = pc.index_in(distinct, value_set=self.known)
        missing = distinct.filter(pc.is_null(at))
        start = len(self.known)
        for i in range(0, len(missing), TOGETHER):
            self.learn(missing.slice(i, TOGETHER))
        if len(missing):
            late = pc.index_in(distinct, value_set=self.known.slice(start))
            at = pc.coalesce(at, pc.add(late, start))
        at = at.to_numpy(zero_copy_only=False).astype(np.int64)[index]
        ids, placed = stretches(self.ids, self.ends, at)
        return pa.ListArray.from_arrays(pa.array(placed[bounds].astype(np.int32)), pa.array(ids))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of each list of ids; an unknown id adds nothing."""
        flat = ids.flatten().to_numpy(zero_copy_only=False)
        known = (flat >= 0) & (flat < self.none)
        ends = np.concatenate([[0], np.cumsum(known)])
        sizes = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
        offsets = ends[np.concatenate([[0], np.cumsum(sizes)])].astype(np.int32)
        tokens = pa.ListArray.from_arrays(pa.array(offsets), pa.array(self.tokens, pa.string()).take(pa.array(flat[known])))
        if self.tokenizer.decoder is None:
            return pc.binary_join(tokens, " ")
        return pa.array([self.tokenizer.decoder.decode(t) for t in tokens.to_pylist()], pa.string())


@lru_cache(1)
def merger_of(path: str) -> PairMerger:
    """One merger for each Python worker, so that its tasks share the words learned."""
    return PairMerger(path)


def replaced(df: DataFrame, old: str, new: T.StructField, change, size: int) -> DataFrame:
    """``df`` with column ``old`` given way to ``new``, which ``change`` makes of it."""
    others = [f for f in df.schema.fields if f.name != old]

    def run(batches):
        for part in text_slices(batches, old, size):
            yield pa.RecordBatch.from_arrays([*(part.column(f.name) for f in others), change(part.column(old))],
                                             [*(f.name for f in others), new.name])

    return df.select(*(f.name for f in others), old).mapInArrow(run, T.StructType([*others, new]))


def encode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``docs`` with the token ids of ``text`` as ``ids`` in its place; a null text has none."""
    field = T.StructField("ids", T.ArrayType(T.IntegerType()))
    return replaced(docs, "text", field, lambda texts: merger_of(tokenizer_file).encode(texts), 8 << 20)


def decode(tokens: DataFrame, tokenizer_file: str) -> DataFrame:
    """``tokens`` with the text of ``ids`` as ``text`` in their place; null ids give an empty text."""
    return replaced(tokens, "ids", T.StructField("text", T.StringType()), lambda ids: merger_of(tokenizer_file).decode(ids), 2 << 20)


def round_trip_report(spark: SparkSession, base_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Per document its number of tokens and digests of their ids and of the text they decode to."""
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ids = encode(docs, file).select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                                    F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"), "ids")
    return decode(ids, file).select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))
