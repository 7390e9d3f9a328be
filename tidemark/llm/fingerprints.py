"""Document fingerprints whose difference tells which paragraphs changed.

A document is a set of paragraph digests (lines, cut at sentence ends). They are
added into the cells of an invertible Bloom lookup table: each cell holds a
count, the xor of its digests and the xor of their checksums. Subtracting two
tables leaves only the digests of paragraphs that one version has and the other
lacks, and peeling cells that hold a single digest recovers them. Digests are
dealt into small groups, as many as the two versions need, each with a table of
its own; a group that cannot be peeled is tried again with a larger table.

Everything is an SQL expression over one row, so comparing versions takes no
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import materialize

#: Cells in each of a table's three parts: the fingerprint's own, then the sizes tried in turn.
FINGERPRINT_CELLS = 2
TRIED_CELLS = (4, 16)
GROUP_DIGESTS = 6
ROUNDS = 8
#: Documents that find their successor in one task, about.
BUCKET_DOCS = 1024
#: Quantiles at which document ids are cut first.
QUANTILES = 256


def paragraphs(text: str) -> str:
    """Digests of the distinct paragraphs of a text column; none for NULL or blank text."""
    return f"array_distinct(transform(filter(split({text}, '[.!?\\n]+\\\\s*'), x -> x != ''), x -> xxhash64(x)))"


def _lies_in(digest: str, size: int) -> str:
    # Twenty bits for each third of the table; sizes are powers of two.
    return f"(shiftrightunsigned({digest}, i.third) & {size - 1}L) = i.place"


def _places(size: int) -> str:
    return f"array({', '.join(f'named_struct("third", {20 * (i // size)}, "place", {i % size}L, "cell", {i})' for i in range(3 * size))})"


def table(digests: str, size: int) -> str:
    """The cells of an array of digests; every digest lies in one cell of each third."""
    return (
        f"transform({_places(size)}, i -> aggregate(filter({digests}, u -> {_lies_in('u', size)}), "
        "named_struct('n', 0, 'k', 0L, 'c', 0L), (a, u) -> named_struct('n', a.n + 1, 'k', a.k ^ u, 'c', a.c ^ xxhash64(u))))"
    )


def difference(ours: str, theirs: str, size: int) -> str:
    """How many digests two arrays do not share, by subtracting and peeling; NULL if that fails."""
    cells = f"zip_with({table(ours, size)}, {table(theirs, size)}, (a, b) -> named_struct('n', a.n - b.n, 'k', a.k ^ b.k, 'c', a.c ^ b.c))"
    single = "array_distinct(transform(filter(s.cells, c -> abs(c.n) = 1 AND xxhash64(c.k) = c.c), c -> named_struct('k', c.k, 'n', c.n)))"
    without = (
        f"transform({_places(size)}, i -> aggregate(filter(p, d -> {_lies_in('d.k', size)}), s.cells[i.cell], "
        "(x, d) -> named_struct('n', x.n - d.n, 'k', x.k ^ d.k, 'c', x.c ^ xxhash64(d.k))))"
    )
    peeled = f"transform(array({single}), p -> if(size(p) = 0, s, named_struct('cells', {without}, 'found', s.found + size(p))))[0]"
    return (
        f"aggregate(sequence(1, {ROUNDS}), named_struct('cells', {cells}, 'found', 0), (s, r) -> {peeled}, "
        "s -> if(exists(s.cells, c -> c.n != 0 OR c.k != 0), NULL, s.found))"
    )


def likeness(ours: str, theirs: str) -> Column:
    """Share of paragraphs that two arrays of digests have in common, 0 to 1; 1 if both are empty."""
    total = f"(size({ours}) + size({theirs}))"
    # Dealt twice, into as many parts each time, so no digest is looked at once for every group.
    parts = f"CAST(ceil(sqrt({total} / {GROUP_DIGESTS})) AS INT)"
    part = lambda digests, bits, number: f"filter({digests}, u -> (shiftrightunsigned(u, {bits}) & 1023L) % r.n = {number})"
    tries = ", ".join(difference("q.a", "q.b", size) for size in TRIED_CELLS)
    exact = "size(array_except(q.a, q.b)) + size(array_except(q.b, q.a))"
    changed = f"if(size(q.a) + size(q.b) = 0, 0, coalesce({tries}, {exact}))"

    def over(digests: tuple[str, str], bits: int, inner: str) -> str:
        pair = f"named_struct('n', r.n, 'a', {part(digests[0], bits, 'g')}, 'b', {part(digests[1], bits, 'g')})"
        return f"aggregate(sequence(0, r.n - 1), 0, (d, g) -> d + transform(array({pair}), q -> {inner})[0])"

    inner = over(("r.a", "r.b"), 54, changed)
    outer = over((ours, theirs), 44, f"transform(array(q), r -> {inner})[0]")
    summed = f"transform(array(named_struct('n', {parts})), r -> {outer})[0]"
    return F.expr(f"CASE WHEN {total} = 0 OR {ours} = {theirs} THEN 1D ELSE ({total} - {summed}) / CAST({total} AS DOUBLE) END")


def fingerprint(digests: str) -> Column:
    """The number of paragraphs and a small table of them, as text."""
    cells = f"transform({table(digests, FINGERPRINT_CELLS)}, c -> concat(hex(c.n), '-', lower(hex(c.k))))"
    return F.expr(f"concat(size({digests}), ':', array_join({cells}, '.'))")


def _range_of(docs: DataFrame, n: int) -> Column:
    """An ascending number for the range that a doc_id lies in; NULL ids come first, in one of their own.

    Ids are cut at quantiles, so a few outlying ones do not press the others into
    one range, and between two quantiles into equal widths.
    """
    shares = [i / QUANTILES for i in range(QUANTILES + 1)]
    found = docs.agg(F.percentile_approx(F.col("doc_id").cast("long"), shares, 20 * QUANTILES)).first()[0] or [0]
    cuts = F.array(*map(F.lit, sorted(set(found)))).cast("array<bigint>")
    above = F.size(F.filter(cuts, lambda cut: cut < F.col("doc_id")))
    low, high = (F.get(cuts, i).cast("double") for i in (above - 1, above))
    widths = max(1, -(-n // (QUANTILES * BUCKET_DOCS)))
    # Doubles keep the order of ids, and the difference of two ids may not fit into 64 bits.
    place = F.floor((F.col("doc_id").cast("double") - low) / F.nullif(high - low, F.lit(0.0)) * widths)
    return F.coalesce(above * widths + F.coalesce(F.least(place, F.lit(widths - 1)), F.lit(0)), F.lit(-1)).cast("long")


def with_next(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) with ``next_text``, the text of the next lower doc_id.

    The lowest is followed by the highest. Ids, which may be spread over all of 64 bits,
    are cut into ranges that hold a few thousand documents each; only a range's last
    document looks into another one.
    """
    ranged = docs.select("doc_id", "text", _range_of(docs, docs.count()).alias("range"))
    firsts = materialize(ranged.groupBy("range").agg(F.max_by("text", F.struct("doc_id", "text")).alias("first_text")))
    order = Window.orderBy(F.desc("range"))  # one row per range
    after = firsts.select("range").select("range", F.coalesce(F.lead("range").over(order), F.first("range").over(order)).alias("next_range"))
    after = after.join(firsts.select(F.col("range").alias("next_range"), "first_text"), "next_range").drop("next_range")
    within = Window.partitionBy("range").orderBy(F.desc("doc_id"), F.desc("text"))
    led = ranged.withColumns({"led": F.lead("text").over(within), "is_last": F.lead(F.lit(1)).over(within).isNull()})
    last = led.where("is_last").join(after, "range").select("doc_id", "text", F.col("first_text").alias("next_text"))
    return led.where("NOT is_last").select("doc_id", "text", F.col("led").alias("next_text")).unionByName(last)


def compare_versions(docs: DataFrame) -> DataFrame:
    """Fingerprint ``docs`` (doc_id, text, next_text) and an edited version of each.

    The edited text keeps the first half and continues with the beginning of the
    next document. NULL texts count as empty. Returns doc_id, n_chars,
    edited_sha256, both fingerprints, and the likeness of the document to its
    edited version and to the next document.
    """
    texts = docs.selectExpr("doc_id", "coalesce(text, '') AS text", "coalesce(next_text, '') AS next_text")
    texts = texts.withColumn("n_chars", F.length("text").cast("long"))
    half = "CAST(n_chars div 2 AS INT)"
    texts = texts.withColumn("edited", F.expr(f"concat(left(text, CAST(n_chars AS INT) - {half}), left(next_text, {half}))"))
    digests = texts.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), *(F.expr(paragraphs(c)).alias(d) for c, d in (("text", "own"), ("edited", "other"), ("next_text", "following"))))
    return digests.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        fingerprint("own").alias("fingerprint"),
        fingerprint("other").alias("edited_fingerprint"),
        likeness("own", "other").alias("near_edited"),
        likeness("own", "following").alias("near_next"),
    )
