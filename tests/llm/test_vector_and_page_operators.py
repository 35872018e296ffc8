"""Vector search, vector links, the web archive and tool chats on small made-up rows."""

from __future__ import annotations

import hashlib
import json
import os
import uuid

import numpy as np

from claimwise.llm import archive, collisions, one_bit_search, tool_chats
from claimwise.sources.writers import job_folder

ODD = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15]


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, n string")


def test_links_match_all_pairs(spark):
    r = np.random.default_rng(1)
    x = r.standard_normal((300, 16))
    x = np.vstack([x, x[:60] + 0.02 * r.standard_normal((60, 16)), x[:5], 2 * x[:5], x[:1] * np.ones((40, 1))])
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    parent = np.arange(len(x))
    for _ in range(20):
        parent = np.array([parent[near[i]].min() for i in range(len(x))])
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(1000 + i, v) for i, v in enumerate(ODD)]
    found = {r.vec_id: r for r in collisions.near_copies(vectors(spark, rows)).collect()}
    assert len(found) == len(rows)
    assert np.mean([found[i].n_links == near[i].sum() - 1 for i in range(len(x))]) > 0.97
    assert np.mean([found[i].component_id == parent[i] for i in range(len(x))]) > 0.97
    assert all(found[i].n_links == 0 and found[i].kept for i in range(1000, 1006))
    assert collisions.near_copies(vectors(spark, [])).count() == 0


def test_plan_reaches_its_recall():
    r = np.random.default_rng(2)
    how = collisions.plan(5000)
    a = r.standard_normal((how.projections, 400))
    b = 0.95 * a + np.sqrt(1 - 0.95**2) * r.standard_normal(a.shape)
    hits = ((a >= how.edge) & (b >= how.edge) & (abs(a - b) <= how.window)).sum(0)
    assert (hits >= collisions.COUNT).mean() > 0.97


def test_search_matches_all_distances(spark):
    r = np.random.default_rng(3)
    x = r.standard_normal((1500, 16)) + 1
    x[700:720] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(2000 + i, v) for i, v in enumerate(ODD)]
    table = vectors(spark, rows)
    found = {}
    for row in one_bit_search.search(table, table.filter("vec_id % 100 = 0")).collect():
        found.setdefault(row.query_id, {})[row.rank] = (row.vec_id, row.score)
    assert sorted(found) == list(range(0, 1500, 100))
    same = 0
    for q, got in found.items():
        far = np.sqrt(((x - x[q]) ** 2).sum(1))
        far[q] = np.inf
        want = np.lexsort((np.arange(len(x)), far))[:10]
        assert sorted(got) == list(range(1, 11))
        assert all(abs(far[i] - s) < 1e-12 for i, s in got.values())
        same += len({i for i, _ in got.values()} & set(want.tolist()))
    assert same / (10 * len(found)) > 0.95
    assert [found[0][k][0] for k in range(1, 11)] == list(range(700, 710))
    few = vectors(spark, rows[:3])
    assert one_bit_search.search(few, few).count() == 6
    assert one_bit_search.search(vectors(spark, []), few).count() == 0


def test_archive_gives_every_record_back(spark):
    long, odd = "<p>é</p>" * 30, "a\r\n\r\nWARC-Type: revisit\r\n" * 9
    html = [long, "short", None, long, "short", odd, "", odd, "x" * 200_000]
    pages = spark.createDataFrame([(i, None if i == 3 else f"http://x/{i}\r\nWARC-Type: x", h, "k") for i, h in
                                   enumerate(html)], "page_id long, url string, html string, digest string")
    path = job_folder(spark, "archive-test")
    archive.write_archive(pages, path)
    index = {r.page_id: r for r in archive.read_index(spark, path).collect()}
    first = {0: None, 3: 0, 5: None, 7: 5}
    for i, h in enumerate(html):
        body = (h or "").encode()
        assert index[i][1:3] == (len(body), hashlib.sha256(body).hexdigest())
        assert index[i].refers_to == first.get(i) and index[i].record_type == ("revisit" if i in (3, 7) else "response")
    for r in archive.read_records(spark, path).collect():
        head, rest = bytes(r.record).split(b"\r\n\r\n", 1)
        length = int(head.split(b"Content-Length: ")[1].split(b"\r\n")[0])
        assert rest[length:] == b"\r\n\r\n" and head.count(b"\r\nWARC-Type: ") == 1
        body = rest[:length].split(b"\r\n\r\n", 1)[1]
        assert body == (b"" if r.page_id in (3, 7) else (html[r.page_id] or "").encode())
    assert spark.read.parquet(os.path.join(path, "payloads")).count() == 5
    empty = os.path.join(job_folder(spark, "archive-test"), uuid.uuid4().hex)
    archive.write_archive(pages.limit(0), empty)
    assert archive.read_index(spark, empty).count() == 0


CALLS = "array<struct<id:string,name:string,arguments:string>>"


def test_tool_chats(spark):
    # Made-up chats: calls out of order, early and missing results, bad arguments.
    use = lambda i: json.dumps({"of": {"$result": i}})
    rows = [
        (1, 0, "user", "hi", None, None),
        (1, 1, "tool", '{"b": 1, "a": [2]}', None, "c1"),
        (1, 2, "assistant", None, [("c3", "use", use("c2")), ("c1", "find", '{ "n":1, "q" : "x"}'), ("c2", "use", use("c1"))], None),
        (1, 3, "tool", "plain", None, "c2"),
        (2, 0, "assistant", "", [("a", "use", use("b")), ("b", "use", use("a")), ("c", "none", "{}"), ("d", "find", "[1]"),
                                 ("e", "find", '{"q": 1, "z": 2}'), ("f", "find", None), (None, None, None)], None),
        (2, 1, "tool", "late", None, "zz"),
        (None, None, None, None, None, None),
    ]
    messages = spark.createDataFrame([(*r, 0) for r in rows], f"conv_id long, turn long, role string, text string, "
                                     f"tool_calls {CALLS}, tool_call_id string, step int")
    tools = spark.createDataFrame([("find", [("q", "string", True), ("n", "integer", False)]), ("use", [("of", "object", True)])],
                                  "name string, parameters array<struct<name:string,type:string,required:boolean>>")
    found = tool_chats.format_chats(messages, tools).orderBy("conv_id", "turn", "step", "part").collect()
    one = [json.loads(r.line) for r in found if r.conv_id == 1]
    assert [m.get("id") or m.get("tool_call_id") or m["role"] for m in one] == [
        "user", "assistant", "c1", "c1", "c2", "c2", "c3"]
    assert one[2]["arguments"] == '{"n":1,"q":"x"}' and one[3]["content"] == '{"a":[2],"b":1}'
    errors = {json.loads(r.line).get("id") or json.loads(r.line).get("tool_call_id"): r.errors for r in found if r.errors}
    assert errors["c3"] == ["no result"] and "c1" not in errors and "c2" not in errors
    assert errors["a"] == ["circle of references", "no result"] == errors["b"]
    assert errors["c"] == ["unknown tool", "no result"]
    assert errors["d"] == ["arguments are no JSON object", "no result"] == errors["f"]
    assert errors["e"] == ["not in the schema: z", "wrong type: q", "no result"]
    assert errors["zz"] == ["no call"]
    assert tool_chats.format_chats(messages.limit(0), tools).count() == 0


def test_tool_calls_that_share_an_id_all_stay(spark):
    # Made-up chat: ids start again in each turn, and two calls have none.
    use = json.dumps({"of": {"$result": "c0"}})
    rows = [(1, 2 * t, "assistant", None, [("c1", "use", use), ("c0", "find", json.dumps({"q": str(t)}))], None)
            for t in range(12)]
    rows += [(1, 2 * t + 1, "tool", f"{i} of {t}", None, i) for t in range(12) for i in ("c0", "c1")]
    rows += [(2, 0, "assistant", None, [(None, "find", '{"q":"x"}'), (None, "find", '{"q":"y"}')], None)]
    messages = spark.createDataFrame(rows, f"conv_id long, turn long, role string, text string, tool_calls {CALLS}, "
                                     "tool_call_id string")
    tools = spark.createDataFrame([("find", [("q", "string", True)]), ("use", [("of", "object", True)])],
                                  "name string, parameters array<struct<name:string,type:string,required:boolean>>")
    found = tool_chats.format_chats(messages, tools).orderBy("conv_id", "turn", "step", "part").collect()
    lines = [(r.turn, json.loads(r.line), r.errors) for r in found if r.conv_id == 1]
    told = [(turn, m.get("id") or m["content"]) for turn, m, _ in lines if m["role"] in ("call", "tool")]
    assert told == [(2 * t, x) for t in range(12) for x in ("c0", f"c0 of {t}", "c1", f"c1 of {t}")]
    assert all(errors == ["id used twice"] for _, m, errors in lines if m["role"] == "call")
    other = [json.loads(r.line) for r in found if r.conv_id == 2]
    assert [m["arguments"] for m in other if m["role"] == "call"] == ['{"q":"x"}', '{"q":"y"}']
