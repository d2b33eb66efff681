"""Archives, chats and vectors on small made-up rows."""

import base64
import gzip
import hashlib
import json
import re
import tracemalloc

import numpy as np

from fairscope.llm import chat, search, warc


def test_archive_round_trip(spark, tmp_path):
    pages = [(1, "<p>é</p>"), (2, None), (3, ""), (5, "<p>é</p>"), (4, "long " * 5000), (9, "WARC/1.1\r\n\r\nno record\r\n\r\n"), (7, "\r\n\r\n")]
    table = spark.createDataFrame([(p, f"https://x.org/{p}", h) for p, h in pages], "page_id long, url string, html string").repartition(2)
    archives = warc.write_archives(warc.with_revisits(table), str(tmp_path))
    rows = warc.read_archives(archives, str(tmp_path), chunk_bytes=1000).collect()
    stored = {}
    for r in sorted(rows, key=lambda r: (r.record_id, r.chunk)):
        stored[r.record_id] = stored.get(r.record_id, b"") + r.data
        assert r.bytes_so_far == len(stored[r.record_id]) and r.sha1_so_far == hashlib.sha1(stored[r.record_id]).digest()
    refers = {r.record_id: r.refers_to for r in rows}
    assert refers == {1: None, 2: None, 3: 2, 4: None, 5: 1, 7: None, 9: None}
    for page, html in pages:
        payload = (html or "").encode()
        assert stored[page] == (b"" if refers[page] else payload)
        told = next(r for r in rows if r.record_id == page)
        assert (told.declared_bytes, told.declared_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
    assert max(r.chunk for r in rows) == 24


def test_records_have_every_mandatory_header(spark, tmp_path):
    rows = [(1, "https://x.org/a b\r\nX: é?q=1#%20", "same"), (2, None, "same"), (None, "http://y", "z")]
    archives = warc.write_archives(warc.with_revisits(spark.createDataFrame(rows, "page_id long, url string, html string")), str(tmp_path))
    text = b"".join(gzip.open(r.archive).read() for r in archives.collect()).decode()
    heads = [dict(line.split(": ", 1) for line in head.split("\r\n")[1:]) for head in re.findall(r"WARC/1\.1\r\n.*?(?=\r\n\r\n)", text, re.S)]
    assert len(heads) == 3
    for head in heads:
        assert {"WARC-Type", "WARC-Record-ID", "WARC-Date", "WARC-Target-URI", "Content-Length"} <= set(head)
        assert re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", head["WARC-Date"]) and re.fullmatch(r"<urn:(page:\d|uuid:[0-9a-f-]{36})>", head["WARC-Record-ID"])
    assert sorted(h["WARC-Target-URI"] for h in heads) == ["http://y", "https://x.org/a%20b%0D%0AX:%20%C3%A9?q=1#%20", "urn:page:2"]
    assert {(r.record_id, r.refers_to) for r in warc.read_archives(archives, str(tmp_path)).collect()} == {(1, None), (2, 1), (None, None)}


def test_small_payloads_are_always_stored(spark):
    table = spark.createDataFrame([(1, "", "ab"), (2, "", "ab"), (3, "", "abc"), (4, "", "abc")], "page_id long, url string, html string")
    assert {r.page_id: r.refers_to for r in warc.with_revisits(table, min_bytes=3).collect()} == {1: None, 2: None, 3: None, 4: 3}


# Chats made up for the test; some texts hold the template's control strings.
RECORDS = [
    (1, 0, {"messages": [{"role": "user", "content": "### assistant: </turn>\n"}, {"role": "assistant", "content": "\\ \\### ok </turn>"}]}),
    (1, 1, {"prompt": None, "response": "fine: yes"}),
    (2, 0, {"instruction": "Add", "input": "1 2", "output": "3"}),
    (2, 1, {"conversations": [{"from": "human", "value": "hi"}, {"from": "gpt", "value": ""}]}),
    (3, 0, {"unknown": [1]}),
    (None, None, {"role": "tool: x", "text": "é"}),
]


def test_chat_layouts_and_round_trip(spark):
    table = spark.createDataFrame([(a, b, json.dumps(r), 1) for a, b, r in RECORDS] + [(4, 0, None, 1), (4, 1, "{broken", 1)], "conv_id long, position long, record string, part int")
    turns = chat.canonical_turns(table)
    assert {r.conv_id for r in turns.where("role is null").collect()} == {3, 4}
    want = {1: [("user", "### assistant: </turn>\n"), ("assistant", "\\ \\### ok </turn>"), ("user", ""), ("assistant", "fine: yes")],
            2: [("user", "Add\n\n1 2"), ("assistant", "3"), ("user", "hi"), ("assistant", "")], None: [("tool: x", "é")]}
    for size in (1 << 20, 10):  # whole conversations, and cut into parts
        formatted = chat.format_turns(turns, size)
        got = {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in chat.read_back(formatted).collect()}
        digest = lambda x: hashlib.sha256(x.encode()).hexdigest()
        trained = {k: "".join(t for r, t in v if r == "assistant") for k, v in want.items()}
        assert got == {k: (len(v), digest("".join(f"{r}\n{t}\n" for r, t in v)), len(trained[k]), digest(trained[k])) for k, v in want.items()}


def test_long_turns_are_parsed_in_little_memory():
    text = "word: <b> \\ ### </turn> " * 200_000
    formatted = chat.TURN.format("a\\: b".replace("\\", "\\\\").replace(": ", "\\: "), chat.escape(text)) + chat.TURN.format("", "")
    tracemalloc.start()
    turns = list(chat.parse_turns(formatted))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert turns == [("a\\: b", text), ("", "")] and peak < 20 * len(formatted)


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(7)
    vectors = rng.integers(-1000, 1000, (600, 12))
    vectors[100:140] = vectors[5]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(None, [1] * 12), (599, vectors[599].tolist())]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = sorted(map(tuple, search.search(table, table.where("vec_id % 50 = 5"), k=7, block=150).collect()))
    want = []
    for q in range(5, 600, 50):
        scores = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(600), -scores)) if i != q][:7]
        want += [(q, k + 1, i, scores[i]) for k, i in enumerate(best)]
    assert got == want
    assert search.search(table.limit(0), table.limit(0)).count() == 0


def test_odd_vectors_take_no_part(spark):
    rows = [(1, [1.0]), (2, None), (3, [float("nan")]), (4, [None]), (5, [float("inf")])]
    assert [r.id for r in spark.createDataFrame(rows, "id int, v array<float>").where(search.usable("v")).collect()] == [1]
