"""The corpus operators against brute force, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import os
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tidemark.llm import embedding_duplicates, fingerprints, html_text, mixing, near_duplicates, packing, repeated_spans, token_files, toxicity, url_reputation
from tidemark.llm.components import connected_components
from tidemark.llm.tokens import WordEncoder, default_vocabulary
from tidemark.session import new_job_dir

SYLLABLES = ["ka", "to", "mi", "ren", "sol", "vu", "é", "ñor", "pel", "dra"]


def invented(seed: int, words: int) -> str:
    """Invented words; the same seed gives the same text."""
    draw = np.random.default_rng(seed)
    return " ".join("".join(draw.choice(SYLLABLES, draw.integers(1, 5))) for _ in range(words)) + "."


SHARED = invented(99, 60)
TEXTS = [invented(1, 120), invented(1, 120), invented(2, 90) + "\n" + SHARED, SHARED + " " + invented(3, 80), None, "", "  ", "one two", "one two", invented(4, 3000), "a" * 700, "<|endoftext|> it's\tok\u00a0É", invented(1, 119) + " other", "<|ENDOFTEXT|> ΣΑΣ. J\u030c, a_. 3, 4. ², !. İx.\nend."]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, f"s{i % 3}" if i % 4 else None, len(text or ""), "own") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long, score string").repartition(3)


@pytest.fixture(scope="module")
def token_ids():
    tokenizer = Tokenizer.from_file(default_vocabulary())
    return [np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4") for text in TEXTS]


def test_word_encoder_equals_whole_text_encoding(token_ids):
    encoder = WordEncoder(default_vocabulary())
    for _ in range(2):  # unknown words, then known ones
        assert [np.frombuffer(x, encoder.dtype).tolist() for x in encoder.encode(TEXTS)] == [x[:-1].tolist() for x in token_ids]


@pytest.mark.parametrize("text", ["İ. Σ", "İ, Σ x", "aİ. <|x", "İ. e\u0301", "İx. Σ", "İ. x"])
def test_words_after_a_dotted_capital_i_are_encoded_alike(text):
    encoder, tokenizer = WordEncoder(default_vocabulary()), Tokenizer.from_file(default_vocabulary())
    assert np.frombuffer(encoder.encode([text])[0], encoder.dtype).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_token_files_round_trip(spark, docs, token_ids):
    manifest = token_files.write_token_files(docs, new_job_dir(spark, "test"), default_vocabulary(), length=16)
    got = sorted(map(tuple, token_files.read_token_files(spark, manifest).collect()))
    starts = np.cumsum([0, *map(len, token_ids)])
    assert got == [(i, starts[i], len(x), zlib.crc32(x.tobytes())) for i, x in enumerate(token_ids)]


def test_packing_covers_every_token_without_padding(docs, token_ids):
    pieces = packing.pack(docs, default_vocabulary(), length=64, with_ids=True).toPandas()
    for doc_id, own in pieces.sort_values("start").groupby("doc_id"):
        assert b"".join(own.ids) == token_ids[doc_id].tobytes()
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert (sequence.offset == sequence.length.cumsum() - sequence.length).all()
        assert sequence.length.sum() <= 64 and sequence.length.sum().bit_count() == 1


def test_hilbert_neighbours_touch():
    cells = np.array(list(itertools.product(range(8), repeat=3)))
    keys = packing.hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1) == 1).all()


@pytest.mark.parametrize("keep_first", [False, True])
@pytest.mark.parametrize("busy", [1, 20_000])
def test_repeated_spans_match_brute_force(docs, monkeypatch, keep_first, busy):
    monkeypatch.setattr(repeated_spans, "ANCHOR_STRETCHES", busy)
    data, places = [(t or "").encode() for t in TEXTS], {}
    for i, text in enumerate(data):
        for k in range(len(text) - 199):
            places.setdefault(text[k : k + 200], []).append((i, k))
    gone = [bytearray(len(text)) for text in data]
    for found in places.values():
        for i, k in found[keep_first:] if len(found) > 1 else ():
            gone[i][k : k + 200] = b"\1" * 200
    want = [(i, len(t), sum(g), bytes(g).replace(b"\0", b" ").split().__len__(), hashlib.sha256(bytes(b for b, x in zip(t, g, strict=True) if not x)).hexdigest()) for i, (t, g) in enumerate(zip(data, gone, strict=True))]
    assert sorted(map(tuple, repeated_spans.removal_report(docs, keep_first).collect())) == want


@pytest.mark.parametrize("leaders", [(), (2, 3)])  # without leaders, buckets are compared member by member
@pytest.mark.parametrize("busy", [1, 1000])
def test_near_duplicates_match_brute_force(docs, monkeypatch, leaders, busy):
    monkeypatch.setattr(near_duplicates, "LEADERS", leaders)
    monkeypatch.setattr(near_duplicates, "BUSY_BUCKET", busy)
    bags = []
    for text in TEXTS:
        words = (text or "").lower().split()
        bags.append(Counter(tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))) if words else Counter())
    group = list(range(len(TEXTS)))
    for i, j in itertools.combinations(range(len(TEXTS)), 2):
        union = (bags[i] | bags[j]).total()
        if (TEXTS[i] or "") == (TEXTS[j] or "") or union and (bags[i] & bags[j]).total() >= 0.8 * union:
            group = [group[i] if g == group[j] else g for g in group]
    got = {r.doc_id: r.group_id for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == dict(enumerate(group))


@pytest.mark.parametrize("bits", [64, 1 << 25])
def test_few_texts_are_sent_that_are_not_compared(spark, monkeypatch, bits):
    monkeypatch.setattr(near_duplicates, "SENT_BITS", bits)
    docs = spark.range(-500, 500).select(F.col("id").alias("doc_id"), F.lit("text").alias("text"))
    wanted = spark.createDataFrame([(i,) for i in [-499, -7, 0, 7, 7, 499, 5000]], "doc_id long")
    sent = [r.doc_id for r in near_duplicates._mostly(docs, wanted).collect()]
    assert {-499, -7, 0, 7, 499} <= set(sent) and len(sent) == len(set(sent)) <= (5 if bits > 64 else 250)


def test_signing_many_words_takes_little_memory(spark):
    class Rows:  # hands out the function that tasks run
        select = lambda self, *columns: self
        mapInArrow = lambda self, function, schema: function

    # 4 MB of made-up words, no two alike
    texts = [" ".join(f"{i:x}-{k:x}" for k in range(1000)) for i in range(500)]
    batch = pa.RecordBatch.from_pydict({"doc_id": range(500), "text": texts})
    tracemalloc.start()
    try:
        assert sum(x.num_rows for x in near_duplicates.signatures(Rows())(iter([batch]))) == 500
        assert tracemalloc.get_traced_memory()[1] < 100e6
    finally:
        tracemalloc.stop()


def test_signature_estimates_weighted_similarity():
    shingle = near_duplicates._mixed(np.arange(300, dtype=np.uint64))
    counts = np.array([1, 5, 2] * 100), np.array([4, 3, 2] * 100)
    doc = np.repeat([0, 1], 300)
    estimates = []
    for k in range(20):
        rows = near_duplicates.bag_minhash(doc, np.tile(shingle + np.uint64(1000 * k), 2), np.concatenate(counts), 2)
        estimates.append((rows[0] == rows[1]).mean())
    assert abs(np.mean(estimates) - 6 / 11) < 0.04


def test_embedding_links_match_brute_force(spark):
    draw = np.random.default_rng(3)
    vectors = draw.standard_normal((60, 16))
    vectors = [*vectors.tolist(), *(vectors[:20] + 0.05 * draw.standard_normal((20, 16))).tolist(), (3 * vectors[0]).tolist(), vectors[1].tolist()]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0] * 3]
    rows = spark.createDataFrame(list(enumerate([*vectors, *odd])), "vec_id long, embedding array<double>")
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    got = embedding_duplicates.link_embeddings(rows).orderBy("vec_id").collect()
    assert [r.n_links for r in got] == [*(near.sum(1) - 1).tolist(), *[0] * len(odd)]
    assert [r.component_id for r in got[60:80]] == list(range(20))


@pytest.mark.parametrize("dims", [64, 768])
def test_codes_stay_balanced_when_vectors_share_a_direction(spark, dims):
    draw = np.random.default_rng(5)
    unit = lambda x: x / np.linalg.norm(x, axis=-1, keepdims=True)
    shared = unit(draw.standard_normal(dims))
    cloud = lambda n: unit(0.7**0.5 * shared + 0.3**0.5 * unit(draw.standard_normal((n, dims))))
    one, other = cloud(1000), cloud(1000)
    turn = other - (one * other).sum(1, keepdims=True) * one
    two = 0.951 * one + (1 - 0.951**2) ** 0.5 * unit(turn)
    rotation = embedding_duplicates.learn_rotation(one - one.mean(0), 64, 0)
    bits = lambda x: (x - one.mean(0)) @ rotation >= 0
    assert ((bits(one)[:, :16] != bits(other)[:, :16]).sum(1) <= 1).mean() < 0.01
    assert np.abs(bits(other).mean(0) - 0.5).max() < 0.15
    rows = spark.createDataFrame(list(enumerate(np.vstack([one, two]).tolist())), "vec_id long, embedding array<double>")
    got = embedding_duplicates.link_embeddings(rows)
    assert got.where("vec_id >= 1000 AND component_id = vec_id - 1000 AND n_links = 1").count() >= 990
    assert embedding_duplicates.link_embeddings(rows.limit(0)).count() == 0


@pytest.mark.parametrize("dims", [16, 64])
def test_embedding_links_are_found_in_long_substrings(spark, monkeypatch, dims):
    monkeypatch.setattr(embedding_duplicates, "LEAST_PART_BITS", 22)  # as with millions of vectors
    draw = np.random.default_rng(4)
    one, turn = draw.standard_normal((2, 500, dims))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    turn -= (one * turn).sum(1, keepdims=True) * one
    two = 0.951 * one + (1 - 0.951**2) ** 0.5 * turn / np.linalg.norm(turn, axis=1, keepdims=True)
    rows = spark.createDataFrame(list(enumerate(np.vstack([one, two]).tolist())), "vec_id long, embedding array<double>")
    linked = embedding_duplicates.link_embeddings(rows).where("vec_id >= 500 AND component_id = vec_id - 500").count()
    assert linked >= 490


def test_components_of_a_chain_and_a_ring(spark):
    links = [(i, i + 1) for i in range(20)] + [(30, 31), (31, 32), (32, 30), (40, 40)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(21)} | {30: 30, 31: 30, 32: 30}


def test_fingerprints_recover_shared_paragraphs(docs):
    rows = {r.doc_id: r for r in fingerprints.compare_versions(fingerprints.with_next(docs.select("doc_id", "text"))).collect()}
    split = lambda text: {x for x in __import__("re").split(r"[.!?\n]+\s*", text) if x}
    for i, text in enumerate(TEXTS):
        text, after = text or "", TEXTS[i - 1] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        assert (rows[i].n_chars, rows[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        for other, got in ((edited, rows[i].near_edited), (after, rows[i].near_next)):
            a, b = split(text), split(other)
            assert got == pytest.approx(2 * len(a & b) / (len(a) + len(b)) if a or b else 1.0)
    assert rows[0].fingerprint == rows[1].fingerprint != rows[2].fingerprint


@pytest.mark.parametrize("ids", ["hashed", "outlying", "few"])
def test_next_text_is_found_for_any_spread_of_ids(spark, monkeypatch, ids):
    monkeypatch.setattr(fingerprints, "BUCKET_DOCS", 2)
    draw = np.random.default_rng(8)
    spread = {
        "hashed": [-(2**63), 2**63 - 1, *draw.integers(-(2**63), 2**63 - 1, 3000).tolist()],
        "outlying": [*range(3000), 2**62],
        "few": [5, -7],
    }[ids]
    rows = spark.createDataFrame([(i, f"text {i}") for i in spread], "doc_id long, text string")
    got = {r.doc_id: r.next_text for r in fingerprints.with_next(rows).collect()}
    order = sorted(spread, reverse=True)
    assert got == {i: f"text {after}" for i, after in zip(order, order[1:] + order[:1], strict=True)}
    largest = rows.groupBy(fingerprints._range_of(rows, len(spread))).count().agg({"count": "max"}).first()[0]
    assert largest <= 60


def test_mixture_deviates_by_less_than_a_block():
    slots = mixing.slots_per_period({"a": 0.5, "b": 0.3, "c": 0.19, "d": 0.01}, 97)
    served, seen = mixing.earliest_deadline_first(slots), Counter()
    for now, (source, block) in enumerate(served, 1):
        assert block == seen[source]
        seen[source] += 1
        assert all(abs(seen[s] - n * now / 97) < 1 for s, n in slots.items())


def test_mixture_keeps_all_rows(docs):
    mixed = mixing.mix(docs, {"s0": 3, None: 1}, period=8, block_docs=1)
    assert mixed.columns == [*docs.columns, "mix_slot", "mix_rank", "on_target"]
    assert sorted(r.doc_id for r in mixed.collect()) == list(range(len(TEXTS)))
    assert mixed.select("mix_slot").distinct().count() == len(TEXTS)


def test_mixture_takes_more_sources_than_slots(spark):
    rows = spark.range(3000).selectExpr("id AS doc_id", "concat('site', id % 2500) AS source")
    mixed = mixing.mix(rows)
    assert mixed.select("doc_id").distinct().count() == mixed.select("mix_slot", "mix_rank").distinct().count() == 3000


def test_url_rules_and_reputation(spark):
    urls = ["http://a.EXAMPLE.net/en/x?q#f", "http://b.net", "http://b.net/", "x://h.org/fr/", "//none", None, "http://notexample.com/de/", "http://y.example.com/de/1"]
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    pages = [*enumerate(urls), *((100 + i, f"http://casino.example.com/{i}") for i in range(20)), *((200 + i, f"http://good.example.com/{i}") for i in range(20))]
    judged = url_reputation.judge_urls(spark.createDataFrame(pages, "page_id long, url string"), rules, F.col("host").contains("casino"))
    got = {r.page_id: r for r in judged.collect()}
    assert [got[i].rule for i in range(8)] == ["example.net/en/", None, "net/", "org/fr/", None, None, None, "example.com/de/"]
    assert (got[0].host, got[0].path, got[1].path, got[4].host, got[5].host) == ("a.example.net", "/en/x", "", "", "")
    assert {got[i].verdict for i in range(100, 120)} == {"block"}
    assert {got[i].verdict for i in range(200, 220)} == {"allow"}


def test_visible_text_is_laid_out():
    page = """<head><title>t</title></head><p>One<p>Two &amp; <b>three<div hidden>no</div><ul><li>a<li>b<ol><li>c</ol></ul>
    <table><tr><td>x<td>long cell<tr><td>wider<td>y</table><script>var a = "</p>";</script><span style="display: none">no</span>end<br>last"""
    assert html_text.visible_text(page) == "One\n\nTwo & three\n\n- a\n- b\n  1. c\n\nx      long cell\nwider  y\n\nend\nlast"
    assert html_text.visible_text(None) == html_text.visible_text("<!-- <p>") == ""


def test_an_open_head_ends_where_the_page_begins():
    head = "<html><head>\n<meta charset=utf-8><title>t</title><script>var a</script><noscript><p>no</p></noscript>\n"
    assert html_text.visible_text(head + "<p>Hello<p>you") == "Hello\n\nyou"
    assert html_text.visible_text(head + "Hello <b>you") == "Hello you"
    assert html_text.visible_text(head + "</head><body>Hello") == "Hello"


def test_only_the_attribute_hides():
    shown = """<p title="the hidden valley">a<p class='hidden md:block'>b<p title="style=display:none">c<p data-x=/hidden/ >d"""
    assert html_text.visible_text(shown) == "a\n\nb\n\nc\n\nd"
    assert html_text.visible_text("""<p class="x"hidden>a</p><p HIDDEN="">b</p><p style="font: 'x'; display:none">c</p><p hidden/>d""") == ""


def test_cells_keep_their_columns_beside_tall_and_wide_ones():
    rows = ["<td rowspan=2>tall<td>b<td>c", "<td>d<td>e", "<td colspan=2>wide<td>f", "<td rowspan=0>g<td>h"]
    assert html_text.visible_text("<table><tr>" + "<tr>".join(rows)) == "tall  b  c\n      d  e\nwide     f\ng     h"


def test_long_cells_and_open_tags_stay_cheap():
    long = "<table><tr><td>" + "x" * 50_000 + "<td>y" + "<tr><td>a<td>b" * 2000 + "</table>"
    assert len(html_text.visible_text(long)) < 5 * len(long)
    # Far too slow if every tag looked through all open ones.
    deep = "<p>a<table><tr><td>" + "<div>" * 200_000 + "b" + "</i>" * 200_000
    assert html_text.visible_text(deep) == "a\n\nb"


def test_stems_are_found_within_one_edit():
    matcher = toxicity.StemMatcher(["grumph", "zorb"])
    found = {w: matcher.find(w) for w in ("grumph", "grumphs", "grunph", "gruph", "grrumph", "umph", "zorbs", "zarb", "")}
    assert found == {"grumph": ("grumph", 0), "grumphs": ("grumph", 0), "grunph": ("grumph", 1), "gruph": ("grumph", 1), "grrumph": ("grumph", 1), "umph": None, "zorbs": ("zorb", 0), "zarb": None, "": None}


def test_toxicity_learns_stems_and_scores_held_out_texts(spark):
    # Invented insults in invented texts, for this test only.
    insults = ["grumphel", "zorbnik"]
    texts = [(i, invented(i, 30) + (f" {insults[i % 2]} " if i % 4 < 2 else " ") + invented(i + 1000, 30)) for i in range(240)]
    rows = spark.createDataFrame([*texts, (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 < 2)) for i in range(160)] + [(900, 0), (5000, 1), (161, None)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score(rows, toxicity.fit(rows, labels)).collect()}
    assert all((scores[i] >= 0.5) == (i % 4 < 2) for i in range(160, 240))
    assert 0 <= scores[900] == scores[901] < 0.5


def test_stems_are_found_within_one_edit_of_a_beginning():
    stems = ["abca", "bcabc", "cabbac"]

    def edits(a: str, b: str) -> int:
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    matcher, draw = toxicity.StemMatcher(stems), np.random.default_rng(6)
    for _ in range(3000):
        word = "".join(draw.choice(list("abc"), draw.integers(1, 10)))
        least = {s: min(edits(word[:n], s) for n in range(len(word) + 1)) for s in stems}
        fits = {s: n for s, n in least.items() if n == 0 or n == 1 and len(s) >= toxicity.FUZZY_LETTERS}
        found = matcher.find(word)
        assert (found is None) == (not fits)
        assert found is None or found[1] == fits[found[0]] == min(fits.values())


def test_quoted_words_are_told_from_the_writers_own():
    # An invented insult in invented sentences, for this test only.
    known = toxicity._Hits(toxicity.StemMatcher(["grumphel"]))
    quoted = lambda text: [hit[2] for hit in toxicity.hits(text, known)]
    assert quoted('She wrote that "you are a grumphel" and was banned.') == [True]
    assert quoted("You are a grumphel and nobody wants you here.") == [False]
    assert quoted('He said "good morning" and then, you grumphel , he left.') == [False]
    assert toxicity.hits("a grumphle , and grumphels again", known)[0][3]


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.where("false")
    for result in (repeated_spans.removal_report(none), near_duplicates.near_duplicates(none), packing.pack(none, default_vocabulary()), mixing.mix(none), fingerprints.compare_versions(fingerprints.with_next(none)), repeated_spans.without_repeats(none)):
        assert result.count() == 0


def test_pipeline_keeps_clean_documents(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns, n = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        folder = new_job_dir(spark, "test")
        stage(spark, docs, root).write.parquet(folder)
        docs = spark.read.parquet(folder)
        assert docs.columns == columns, name
        assert 0.6 * n < docs.count() <= n
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, root)
    assert packed.select("doc_id").distinct().count() == docs.count()
