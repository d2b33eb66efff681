"""Bring chat records of differing layouts into canonical turns and format them for training.

A record's layout is recognised by a fingerprint: a hash of its nested field paths.  It selects a
declarative mapping to turns (role and text).  The template marks turns and escapes its control strings
inside texts, so that formatted text can be read back exactly; the loss mask covers assistant texts.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Known layouts: field paths ([] for list items), then where turns come from.
#   list, role, text: the list holding turns and the fields of a turn (list "": the record is one turn)
#   parts: (role, fields whose texts are joined by blank lines) for each turn of a flat record
LAYOUTS = [
    {"paths": ["messages[].content", "messages[].role"], "list": "messages", "role": "role", "text": "content"},
    {"paths": ["conversations[].from", "conversations[].value"], "list": "conversations", "role": "from", "text": "value"},
    {"paths": ["role", "text"], "list": "", "role": "role", "text": "text"},
    {"paths": ["content", "role"], "list": "", "role": "role", "text": "content"},
    {"paths": ["prompt"], "parts": [("user", ["prompt"])]},
    {"paths": ["response"], "parts": [("assistant", ["response"])]},
    {"paths": ["prompt", "response"], "parts": [("user", ["prompt"]), ("assistant", ["response"])]},
    {"paths": ["completion", "prompt"], "parts": [("user", ["prompt"]), ("assistant", ["completion"])]},
    {"paths": ["prompt", "response", "system"], "parts": [("system", ["system"]), ("user", ["prompt"]), ("assistant", ["response"])]},
    {"paths": ["instruction", "output"], "parts": [("user", ["instruction"]), ("assistant", ["output"])]},
    {"paths": ["input", "instruction", "output"], "parts": [("user", ["instruction", "input"]), ("assistant", ["output"])]},
]
# Other names of roles.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}

# Template: "### role: text </turn>\n".  A backslash in a role or text escapes what follows it.
TURN = "### {}: {} </turn>\n"
CONTROL = re.compile(r"\\|###|</turn>|: ")
ESCAPED = re.compile(r"\\(.)", re.S)
#: What ends a role or text, or, being escaped, doesn't.
MARK = re.compile(r"\\.|: | </turn>\n", re.S)
PART_CHARS = 1 << 20


def field_paths(value, path: str = "") -> set[str]:
    """Paths of all leaves: dots between nested fields, [] for the items of a list."""
    if isinstance(value, dict):
        return set().union(*(field_paths(v, f"{path}.{k}" if path else k) for k, v in value.items()))
    if isinstance(value, list):
        return set().union(*(field_paths(v, f"{path}[]") for v in value)) or {f"{path}[]"}
    return {path}


def fingerprint(paths) -> str:
    return hashlib.sha1("\n".join(sorted(paths)).encode()).hexdigest()


def turns_of(record: dict, layout: dict) -> list[tuple[str, str]]:
    """Role and text of each turn; nulls are empty."""
    word = lambda x: "" if x is None else x if isinstance(x, str) else json.dumps(x, ensure_ascii=False)
    if "parts" in layout:
        return [(role, "\n\n".join(t for f in fields if (t := word(record[f])) or len(fields) == 1)) for role, fields in layout["parts"]]
    items = record[layout["list"]] if layout["list"] else [record]
    return [(ROLES.get(role := word(x.get(layout["role"])), role), word(x.get(layout["text"]))) for x in items]


def canonical_turns(records: DataFrame, layouts: list[dict] = LAYOUTS) -> DataFrame:
    """``conv_id``, ``position``, ``item``, ``role``, ``text`` and ``fingerprint`` of each turn.

    ``records`` has ``conv_id``, ``position`` (order of records in a conversation) and ``record``, a JSON
    object.  A record of unknown layout, or none at all, gives one row whose role and text are null.
    """
    by_print = {fingerprint(x["paths"]): x for x in layouts}

    def run(batches):
        for batch in batches:
            rows = []
            for conv, position, raw in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "position", "record")), strict=True):
                try:
                    record = json.loads(raw or "null")
                except ValueError:
                    record = None
                mark = fingerprint(field_paths(record)) if isinstance(record, dict) else None
                turns = turns_of(record, by_print[mark]) if mark in by_print else [(None, None)]
                rows += [(conv, position, i, role, text, mark) for i, (role, text) in enumerate(turns)]
            columns = zip(*rows, strict=True) if rows else [[]] * 6
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.string(), pa.string(), pa.string()), strict=True)],
                                             names=["conv_id", "position", "item", "role", "text", "fingerprint"])

    return (records.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("position").cast("long").alias("position"), "record")
            .mapInArrow(run, "conv_id bigint, position bigint, item int, role string, text string, fingerprint string"))


def escape(text: str) -> str:
    return CONTROL.sub(lambda m: m[0].replace("\\", "\\\\") if m[0] == "\\" else "\\" + m[0], text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1", text)


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Role and text of each turn of a formatted text."""
    start, role = 4, None
    for mark in MARK.finditer(formatted):
        if role is None and mark[0] == ": ":
            role, start = unescape(formatted[start:mark.start()]), mark.end()
        elif role is not None and mark[0] == " </turn>\n":
            yield role, unescape(formatted[start:mark.start()])
            start, role = mark.end() + 4, None  # the next turn begins with "### "


def format_turns(turns: DataFrame, part_chars: int = PART_CHARS) -> DataFrame:
    """Formatted conversations: ``conv_id``, ``part``, ``formatted``, ``loss`` (start, end of trained text).

    A conversation longer than ``part_chars`` goes on in further parts, cut between turns, so that none has
    to fit into memory.  Parts of a conversation follow each other in one task.  Turns without role and
    text (records of unknown layout) are left out; equal positions are ordered by role, then text.
    """
    order = ["conv_id", "position", "item", "role", "text"]

    def run(batches):
        conv, part, pieces, loss, size, started = None, 0, [], [], 0, False
        rows = []

        def close():
            rows.append((conv, part, "".join(pieces), [{"start": a, "end": b} for a, b in loss]))

        def batch_of():
            out = pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), (
                pa.int64(), pa.int32(), pa.string(), pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))), strict=True)],
                names=["conv_id", "part", "formatted", "loss"])
            rows.clear()
            return out

        for batch in batches:
            for key, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text")), strict=True):
                if not started or key != conv or size >= part_chars:
                    if started:
                        close()
                        if len(rows) >= 500 or size >= part_chars:
                            yield batch_of()
                    part = part + 1 if started and key == conv else 0
                    conv, started, size = key, True, 0
                    pieces, loss = [], []
                escaped = escape(text or "")
                piece = TURN.format(escape(role or ""), escaped)
                if role == "assistant":
                    end = size + len(piece) - len(" </turn>\n")
                    loss.append((end - len(escaped), end))
                pieces.append(piece)
                size += len(piece)
        if started:
            close()
            yield batch_of()

    return (turns.where("role is not null or text is not null").select(*order).repartition("conv_id").sortWithinPartitions(*order)
            .mapInArrow(run, "conv_id bigint, part int, formatted string, loss array<struct<start int, end int>>"))


def read_back(formatted: DataFrame) -> DataFrame:
    """Per conversation: turns, digests of all turns and of the trained texts, and the formatted length.

    Expects the parts of a conversation in order within a task, as ``format_turns`` leaves them.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def run(batches):
        conv, started, rows = None, False, []
        turns, trained = hashlib.sha256(), hashlib.sha256()
        count = chars = length = 0

        def table():
            return pa.RecordBatch.from_arrays([pa.array(x, pa.string() if "sha" in n else pa.int64()) for n, x in zip(names, zip(*rows, strict=True), strict=True)], names=names)

        for batch in batches:
            for key, part, text, loss in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "part", "formatted", "loss")), strict=True):
                if not part:
                    if started:
                        rows.append((conv, count, turns.hexdigest(), chars, trained.hexdigest(), length))
                    conv, started, count, chars, length = key, True, 0, 0, 0
                    turns, trained = hashlib.sha256(), hashlib.sha256()
                for role, said in parse_turns(text):
                    turns.update(f"{role}\n{said}\n".encode())
                    count += 1
                for span in loss:
                    plain = unescape(text[span["start"]:span["end"]])
                    trained.update(plain.encode())
                    chars += len(plain)
                length += len(text)
            if len(rows) >= 1000:
                yield table()
                rows = []
        if started:
            rows.append((conv, count, turns.hexdigest(), chars, trained.hexdigest(), length))
        if rows:
            yield table()

    return formatted.mapInArrow(run, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint")
