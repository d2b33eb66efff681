"""Find secrets in texts: fixed patterns, and a linear-chain conditional random field for the rest.

The field tags each word as outside a secret, its begin or its inside, from the word's shape, its
neighbours' shapes and how much of the text looks like code or keys.  It learns from the spans that the
patterns find in a sample, so it also tags secrets that no pattern covers but that look and stand alike.
Viterbi decoding picks the best tags.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairscope.llm.common import encoded, hash_sample, text_slices

# Kinds of pattern spans: name, pattern, group whose length counts, its least length.
PATTERNS = [
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 8),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile(r"[0-9a-f]{32,}"), 0, 32),
]
ORDER = {"assign": 0, "access": 1, "hex": 2, "model": 3}
#: A text without any of these holds no pattern span.
MAY_MATCH = r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]|AKIA[A-Z0-9]{12}|[0-9a-f]{32}"

# Shape features of a word; each is one bit.
SHAPES = [
    r"^.{8,}$", r"^.{16,}$", r"^.{24,}$", r"[0-9]", r"[0-9].*[A-Za-z].*[0-9]|[A-Za-z].*[0-9].*[A-Za-z]", r"[A-Z].*[a-z].*[A-Z].*[a-z]",
    r"^[\"']?[0-9a-f]{12,}[\"'.,;]?$", r"^[\"']?[A-Za-z0-9+/_.=-]{12,}[\"'.,;]?$", r"[0-9].*[0-9].*[0-9].*[0-9]",
    r"(?i)pass(word|wd|phrase)?\b|secret|token|key|credential|bearer|auth", r"[:=][\"']?$", r"[:=].{8,}$",
    r"^[\"'].*[\"']", r"://", r"^[A-Z0-9]{12,}$", r"^[^A-Za-z0-9]+$",
]
STATES = 3  # outside, begin, inside
SIDE = 4  # words on either side of a training window's centre
#: Texts that the field learns from: such as the patterns may match, and others; and training spans of one text.
SAMPLE_MATCHING, SAMPLE_OTHERS = 500, 3000
SPANS_OF_TEXT = 10
SLICE_BYTES = 4 << 20


def shapes(distinct: pa.Array) -> np.ndarray:
    """0/1 shape features of each word."""
    bits = [pc.match_substring_regex(distinct, p).to_numpy(zero_copy_only=False) for p in SHAPES]
    return np.stack(bits, 1).astype(np.float32) if len(distinct) else np.zeros((0, len(SHAPES)), np.float32)


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """Leftmost matches of each pattern that don't overlap others of their kind, if long enough."""
    return sorted(((m.start(), m.end(), kind) for kind, pattern, group, least in PATTERNS
                   for m in pattern.finditer(text) if len(m[group]) >= least), key=lambda x: (x[0], ORDER[x[2]]))


def word_places(text: str) -> np.ndarray:
    """Start and end of each word between ASCII white space."""
    return np.array([m.span() for m in re.finditer(r"[^\x20\x09-\x0D]+", text)], int).reshape(-1, 2)


def code_share(shape: np.ndarray) -> float:
    """A feature of the whole text: the share of its words that mix letters and digits."""
    return float(min(1.0, 5 * shape[:, 4].mean())) if len(shape) else 0.0


@dataclass(frozen=True)
class ChainModel:
    own: np.ndarray  # shape features x states
    before: np.ndarray  # the same of the previous word
    after: np.ndarray
    text: np.ndarray  # states, times the text feature
    bias: np.ndarray
    moves: np.ndarray  # state x next state


def log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis))


def fit_chain(windows: np.ndarray, tags: np.ndarray, steps: int = 150, l2: float = 1e-4) -> ChainModel:
    """Maximise the likelihood of ``tags`` (windows x words) given features (windows x words x features)."""
    n, length, width = windows.shape
    weights, moves = np.zeros((width, STATES)), np.zeros((STATES, STATES))
    told = np.eye(STATES)[tags]
    seen = np.einsum("nlf,nls->fs", windows, told)
    steps_seen = np.einsum("nls,nlt->st", told[:, :-1], told[:, 1:])
    flat = windows.reshape(-1, width)
    mean, square = [np.zeros_like(weights), np.zeros_like(moves)], [np.zeros_like(weights), np.zeros_like(moves)]
    for step in range(1, steps + 1):
        scores = (flat @ weights).reshape(n, length, STATES)
        forward, backward = [scores[:, 0]], [np.zeros((n, STATES))]
        for k in range(1, length):
            forward.append(scores[:, k] + log_sum(forward[-1][:, :, None] + moves, 1))
            backward.append(log_sum(moves + (scores[:, -k] + backward[-1])[:, None, :], 2))
        backward.reverse()
        total = log_sum(forward[-1], 1)
        p = np.exp(np.stack(forward, 1) + np.stack(backward, 1) - total[:, None, None])
        pairs = sum(np.exp(forward[k][:, :, None] + moves + (scores[:, k + 1] + backward[k + 1])[:, None, :] - total[:, None, None]).sum(0)
                    for k in range(length - 1))
        for i, (w, g) in enumerate(((weights, (seen - flat.T @ p.reshape(-1, STATES)) / n - l2 * weights), (moves, (steps_seen - pairs) / n - l2 * moves))):
            mean[i] = 0.9 * mean[i] + 0.1 * g
            square[i] = 0.99 * square[i] + 0.01 * g**2
            w += 0.1 * (mean[i] / (1 - 0.9**step)) / (np.sqrt(square[i] / (1 - 0.99**step)) + 1e-8)
    f = len(SHAPES)
    return ChainModel(weights[:f], weights[f:2 * f], weights[2 * f:3 * f], weights[3 * f], weights[3 * f + 1], moves)


def windowed(shape: np.ndarray, feature: float, centre: int) -> np.ndarray:
    """Features of the words around ``centre``; places beyond the text have only the bias."""
    at = np.arange(centre - SIDE, centre + SIDE + 1)
    padded = np.vstack([shape, np.zeros((1, shape.shape[1]), np.float32)])
    pick = lambda k: padded[np.where((k >= 0) & (k < len(shape)), k, len(shape))]
    inside = ((at >= 0) & (at < len(shape)))[:, None]
    return np.hstack([pick(at), pick(at - 1), pick(at + 1), inside * feature, np.ones_like(at)[:, None]]).astype(np.float32)


def train(docs: DataFrame, matching: int = SAMPLE_MATCHING, others: int = SAMPLE_OTHERS) -> ChainModel | None:
    """Fit on windows around pattern spans, and in the middle, of sampled texts.

    Texts that may hold a pattern span are sampled apart from the rest, so that secrets are learned from however
    rare they are.  Of a text with many spans ``SPANS_OF_TEXT``, evenly spread, are taken.  None if no text has a
    pattern span.  Rows without ``doc_id`` or text aren't sampled.
    """
    texts = docs.select("doc_id", "text").where("doc_id is not null and text is not null")
    may = F.col("text").rlike(MAY_MATCH)
    sample = hash_sample(texts.where(may), "doc_id", matching).unionByName(hash_sample(texts, "doc_id", others).where(~may))

    def cut(batches):
        for part in text_slices(batches, "text", SLICE_BYTES):
            rows, tags = [], []
            for text in part.column("text").to_pylist():
                places = word_places(text)
                if not len(places):
                    continue
                shape = shapes(pa.array([text[a:b] for a, b in places]))
                tag = np.zeros(len(places) + 2 * SIDE, int)
                centres = [len(places) // 2]
                spans = pattern_spans(text)
                for i, (start, end, _) in reversed(list(enumerate(spans))):
                    first, last = np.searchsorted(places[:, 1], start, "right"), np.searchsorted(places[:, 0], end) - 1
                    tag[first + SIDE], tag[first + SIDE + 1:last + SIDE + 1] = 1, 2
                    if i % -(-len(spans) // SPANS_OF_TEXT) == 0:
                        centres += [first, last]
                for c in centres:
                    rows.append(windowed(shape, code_share(shape), c).tobytes())
                    tags.append(tag[c:c + 2 * SIDE + 1].astype(np.int8).tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), pa.array(tags, pa.binary())], names=["features", "tags"])

    found = sample.select("text").mapInArrow(cut, "features binary, tags binary").toPandas()
    length = 2 * SIDE + 1
    tags = np.frombuffer(b"".join(found["tags"]), np.int8).reshape(-1, length).astype(int)
    if not tags.any():
        return None
    return fit_chain(np.frombuffer(b"".join(found["features"]), np.float32).reshape(-1, length, 3 * len(SHAPES) + 2), tags)


def decode(scores: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """The best states of one chain (Viterbi)."""
    best, came = scores[0], []
    for row in scores[1:]:
        paths = best[:, None] + moves
        came.append(paths.argmax(0))
        best = paths.max(0) + row
    out = [int(best.argmax())]
    for back in reversed(came):
        out.append(int(back[out[-1]]))
    return np.array(out[::-1])


def tag_words(model: ChainModel, scores: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """States of the words of several texts.

    A word whose lead for "outside" exceeds all that the transitions around it could gain is outside in
    every best path, so only the stretches between such words need decoding.
    """
    states = np.zeros(len(scores), np.int8)
    padded = np.pad(model.moves, ((0, 1), (0, 1)))  # before the first and after the last word there is no transition
    through = padded[:, 1:STATES, None] + padded[1:STATES, :].T[None].transpose(0, 2, 1)
    slack = (through - padded[:, :1, None] - padded[:1, :][None]).max()
    open_ = scores[:, 0] - scores[:, 1:].max(1) <= slack
    edge = np.zeros(len(scores) + 1, bool)
    edge[bounds] = True
    flags = np.concatenate([[False], open_, [False]])
    starts = np.flatnonzero(open_ & (~flags[:-2] | edge[:-1]))
    ends = np.flatnonzero(open_ & (~flags[2:] | edge[1:])) + 1
    for a, b in zip(starts.tolist(), ends.tolist(), strict=True):
        chain = scores[a:b].copy()
        chain[0] += 0 if edge[a] else model.moves[0]
        chain[-1] += 0 if edge[b] else model.moves[:, 0]
        states[a:b] = decode(chain, model.moves)
    return states


def spans_of_batch(texts: pa.Array, model: ChainModel | None) -> list[list[tuple[int, int, str]]]:
    """Sorted spans (start, end in code points, kind) of each text."""
    texts = pc.fill_null(texts, "")
    may = pc.match_substring_regex(texts, MAY_MATCH).to_pylist()
    found = [pattern_spans(texts[i].as_py()) if hit else [] for i, hit in enumerate(may)]
    if model is None:
        return found
    lists = pc.split_pattern_regex(texts, r"[\x20\x09-\x0D]+")  # a text with white space at an end has an empty word there
    bounds = lists.offsets.to_numpy().astype(np.int64)
    index, distinct = encoded(pc.list_flatten(lists))
    bounds = bounds - bounds[0]
    shape = shapes(distinct)
    filled = pc.greater(pc.binary_length(distinct), 0).to_numpy(zero_copy_only=False)
    own, before, after = (shape @ w for w in (model.own, model.before, model.after))
    counts = np.diff(bounds)
    mixed = np.add.reduceat(np.append(shape[index, 4], 0), bounds[:-1]) / np.maximum(1, np.add.reduceat(np.append(filled[index], 0), bounds[:-1]))
    scores = own[index] + model.bias + np.repeat(np.minimum(1, 5 * mixed), counts)[:, None] * model.text
    inner = np.ones(len(index), bool)
    inner[bounds[:-1]] = False
    follows = np.flatnonzero(inner)
    scores[follows] += before[index[follows - 1]]
    scores[follows - 1] += after[index[follows]]
    scores[~filled[index], 1:] = -1e6
    states = tag_words(model, scores, bounds)
    tagged = np.flatnonzero(states)
    for doc in np.unique(np.searchsorted(bounds, tagged, "right") - 1):
        text, base = texts[int(doc)].as_py(), found[doc]
        places = [m.span() for m in re.finditer(r"[^\x20\x09-\x0D]+", text)]
        lead = int(not filled[index[bounds[doc]]])
        extra: list[list[int]] = []
        for k in tagged[(tagged >= bounds[doc]) & (tagged < bounds[doc + 1])] - bounds[doc] - lead:
            if extra and states[bounds[doc] + lead + k] == 2 and extra[-1][2] == k - 1:
                extra[-1][1:] = [places[k][1], k]
            else:
                extra.append([*places[k], k])
        found[doc] = sorted(base + [(a, b, "model") for a, b, _ in extra if all(b <= x or a >= y for x, y, _ in base)],
                            key=lambda x: (x[0], ORDER[x[2]]))
    return found


def find_secrets(docs: DataFrame, model: ChainModel | None) -> DataFrame:
    """``doc_id`` and ``spans`` (array of start, end, kind) of every row; end exclusive, in code points.

    Kinds: the names of ``PATTERNS``, and ``model`` for what the field adds where no pattern matched.  A
    null or empty text has no spans; repeated rows and null ids are kept.
    """
    def run(batches):
        for part in text_slices(batches, "text", SLICE_BYTES):
            spans = [[{"start": a, "end": b, "kind": k} for a, b, k in x] for x in spans_of_batch(part.column("text"), model)]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())])))],
                                             names=["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id bigint, spans array<struct<start int, end int, kind string>>")


def redact_secrets(docs: DataFrame, model: ChainModel | None, mask: str = "[secret]") -> DataFrame:
    """The same rows and columns with each secret in ``text`` replaced by ``mask``."""
    def run(batches):
        for part in text_slices(batches, "text", SLICE_BYTES):
            texts = part.column("text").to_pylist()
            for i, spans in enumerate(spans_of_batch(part.column("text"), model)):
                kept, at = [], 0
                for start, end, _ in spans:
                    if start >= at:
                        kept += [texts[i][at:start], mask]
                    at = max(at, end)
                if kept:
                    texts[i] = "".join([*kept, texts[i][at:]])
            yield part.set_column(part.schema.get_field_index("text"), part.schema.field("text"), pa.array(texts, part.schema.field("text").type))

    return docs.mapInArrow(run, docs.schema)


def secret_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the pattern spans, and all spans."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    found = find_secrets(docs, train(docs))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long")
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
                        F.sha2(listed(F.filter("spans", lambda s: s.kind != "model")), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
