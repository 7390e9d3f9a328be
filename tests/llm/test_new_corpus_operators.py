"""Archives, phrases and the conversation trie against brute force, on small rows made up for the tests."""

from __future__ import annotations

import gzip
import hashlib
import itertools
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tidemark.llm import conversation_trie, phrases, queries, warc
from tidemark.session import new_job_dir


def plain_archive(pages):
    """Expected (payload_bytes, digest, type, refers_to) of each page."""
    digests = {i: hashlib.sha1((html or "").encode()).hexdigest() for i, html in pages}
    sizes = {i: len((html or "").encode()) for i, html in pages}
    newest = {}
    for i, _ in pages:
        newest[digests[i]] = max(i, newest.get(digests[i], i))
    out = {}
    for i, _ in pages:
        original = newest[digests[i]]
        out[i] = (sizes[i], digests[i], "response", None) if sizes[i] < 1000 or original == i else (sizes[i], digests[i], "revisit", original)
    return out


LONG_PAGE = "<p>" + "é\r\n\r\nWARC/1.1\r\n" * 90
PAGES = [(1, LONG_PAGE), (2, LONG_PAGE), (3, None), (4, ""), (5, "short"), (6, "short"), (7, LONG_PAGE), (8, "x" * 999), (9, "x" * 999), (10, "x" * 1000), (11, "x" * 1000), (12, "y" * 3_000_000)]


def test_archives_store_equal_payloads_once(spark):
    rows = [(i, None if i == 4 else f"http://example.org/ä b\r\nX: {i}", html, "own") for i, html in PAGES]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, payload_digest string").repartition(4)
    manifest = warc.write_archives(pages, new_job_dir(spark, "test"))
    records = warc.resolve_revisits(warc.read_archives(manifest))
    got = {r.page_id: r for r in records.collect()}
    assert {i: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for i, r in got.items()} == plain_archive(PAGES)
    assert {i: r.html for i, r in got.items()} == {i: html or "" for i, html in PAGES}
    assert got[4].url is None and got[5].url == "http://example.org/ä%20b%0D%0AX:%205"

    stored = 0
    for r in manifest.collect():
        whole = gzip.decompress(open(r.file.removeprefix("file:"), "rb").read())
        stored += whole.count("é\r\n\r\nWARC/1.1\r\n".encode() * 90)
    assert stored == 1

    # Archives can be read and written again, whatever their records were before.
    again = warc.write_archives(records, new_job_dir(spark, "test"))
    assert sorted(map(str, warc.resolve_revisits(warc.read_archives(again)).drop("url").collect())) == sorted(map(str, records.drop("url").collect()))


def test_archives_of_no_pages_and_of_pages_without_id(spark):
    schema = "page_id long, url string, html string"
    assert warc.read_archives(warc.write_archives(spark.createDataFrame([], schema), new_job_dir(spark, "test"))).count() == 0
    rows = spark.createDataFrame([(None, "u", "z" * 1000), (5, "u", "z" * 1000), (5, "u", "z" * 1000), (None, None, None)], schema)
    got = warc.read_archives(warc.write_archives(rows, new_job_dir(spark, "test"))).collect()
    assert Counter((r.page_id, r.record_type, r.refers_to) for r in got) == {(None, "revisit", 5): 1, (5, "response", None): 2, (None, "response", None): 1}


def test_damaged_archives_raise(spark):
    folder = new_job_dir(spark, "test")
    manifest = warc.write_archives(spark.createDataFrame([(1, "u", "some text")], "page_id long, url string, html string"), folder)
    path = manifest.first().file.removeprefix("file:")
    whole = gzip.decompress(open(path, "rb").read())
    with open(path, "wb") as out:
        out.write(gzip.compress(whole.replace(b"some text", b"same text")))
    with pytest.raises(Exception, match="does not match its digest"):
        warc.read_archives(manifest).collect()


def plain_phrases(docs, longest=5, fewest=100, best=2000):
    counts, out = defaultdict(Counter), []
    for lang, text in docs:
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            words = re.findall("[^\x20\x09]+", piece)
            for k in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        n = sum(c for gram, c in f.items() if len(gram) == 1)
        candidates = {g: a for g, a in f.items() if len(g) > 1 and a >= fewest}
        inside = set()
        for h, b in candidates.items():
            for i, j in itertools.combinations(range(len(h) + 1), 2):
                if 1 < j - i < len(h) and 100 * b >= 100 * candidates[h[i:j]]:
                    inside.add(h[i:j])
        rows = []
        for g, a in candidates.items():
            if g not in inside:
                score, k = min((1000 * a * n // (f[g[:k]] * f[g[k:]]), k) for k in range(1, len(g)))
                rows.append((-score, -a, " ".join(g).encode(), f[g[:k]], f[g[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:best], start=1):
            out.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(out)


def test_phrases_match_plain_counting(spark):
    draw = np.random.default_rng(5)
    words = ["New", "york", "city", "the", "of", "ÉTÉ", "a b", "\x00", "x"]
    docs = [(["en", "fr", None, "und"][i % 4], "".join(draw.choice(words, p=[0.2, 0.2, 0.1, 0.2, 0.1, 0.05, 0.05, 0.05, 0.05]) + draw.choice([" ", "  ", "\t", ". ", "\r\n", "?"], p=[0.7, 0.1, 0.1, 0.04, 0.03, 0.03]) for _ in range(300))) for i in range(60)]
    docs += [("en", None), ("en", ""), ("fr", " \t.;"), ("en", "in the middle of it all " * 40), ("de", "once only")]
    df = spark.createDataFrame([(*row, "own", 1) for row in docs], "lang string, text string, phrase string, n int").repartition(5)
    for settings in ({}, {"longest": 3, "fewest": 7, "best": 20}):
        got = sorted(map(tuple, phrases.collocations(df, **settings).collect()))
        assert got == plain_phrases(docs, **settings) and got
    assert phrases.collocations(df.limit(0)).count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    wide = "1000 * CAST(9000000000001 AS DECIMAL(19,0)) * CAST(9000000000000007 AS DECIMAL(19,0))"
    assert spark.sql(f"SELECT ({wide}) div CAST(9000000000001 AS DECIMAL(19,0)) AS x").first().x == 9000000000000007000


def plain_trie(rows):
    """Every node of the rebuilt conversations, by listing all prefixes."""
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    original = {conv: [(role, text) for *_, role, text in sorted(own)] for conv, own in turns.items()}
    rebuilt = {}
    for conv, own in original.items():
        h = zlib.crc32(str(conv).encode()) % 9
        rebuilt[conv] = tuple(original.get(conv - conv % 5, [])[:h] + own[h:])
    members = defaultdict(list)
    for conv, path in rebuilt.items():
        for d in range(len(path) + 1):
            members[path[:d]].append(conv)
    children, leaves, saved = Counter(), Counter(), Counter()
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, convs in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(convs) - 1) * len(node[-1][1].encode()) if node else 0
    out = []
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(rebuilt[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        out.append((min(convs), len(node), parent, len(convs), children[node], leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def _trie(spark, df):
    turns = conversation_trie.turn_table(df)
    return sorted(map(tuple, conversation_trie.prefix_trie(conversation_trie.lead_in(turns)).collect()), key=str)


def test_trie_matches_listing_all_prefixes(spark):
    draw = np.random.default_rng(8)
    rows = []
    for conv in [*range(150), 10**12]:  # few different turns, so that conversations share much
        length = 70 if conv % 40 == 7 else int(draw.integers(1, 12))
        rows += [(conv, None if t == 0 else t, ["user", None][int(draw.integers(2))] if t % 3 == 0 else "user", None if t % 5 == 4 else "é" * int(draw.integers(1, 3))) for t in range(length)]
    df = spark.createDataFrame([(*row, "own") for row in rows], "conv_id long, turn long, role string, text string, path string").repartition(4)
    assert _trie(spark, df) == plain_trie(rows)
    assert _trie(spark, df.limit(0)) == []


def test_handles_lie_at_the_two_fattest_depth(spark):
    pairs = [(a, b) for a in range(40) for b in range(a + 1, 41)]
    df = spark.createDataFrame(pairs, "a int, b int")
    got = {(r.a, r.b): r.f for r in df.select("a", "b", conversation_trie.two_fattest(F.col("a"), F.col("b")).alias("f")).collect()}
    assert got == {(a, b): max(range(a + 1, b + 1), key=lambda f: f & -f) for a, b in pairs}


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_whole_tables_match_brute_force(spark, data_dir, tables):
    root = f"{data_dir}/{tables}"
    read = lambda name, columns: [tuple(r.values()) for r in pq.read_table(f"{root}/{name}.parquet", columns=columns).to_pylist()]
    got = {r.page_id: tuple(r)[1:] for r in queries.archived_pages(spark, root).collect()}
    assert got == plain_archive(read("pages", ["page_id", "html"]))
    assert sorted(map(tuple, queries.collocations(spark, root).collect())) == plain_phrases(read("documents", ["lang", "text"]))
    trie = sorted(map(tuple, queries.shared_prefixes(spark, root).collect()), key=str)
    assert trie == plain_trie(read("conversations", ["conv_id", "turn", "role", "text"]))
