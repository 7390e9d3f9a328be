"""Near-duplicate embeddings by learnt binary codes.

Iterative quantisation turns the principal axes of the vectors, seen from their
mean, until the signs of the coordinates lose as little as possible, which gives
balanced codes whose Hamming distance follows the angle there. Vectors that share a
direction lie at wider angles when seen from their mean, so the threshold's angle
is worked out anew for the index. Codes are cut into substrings, one table for
each; close vectors agree in some substring up to one bit. More vectors need longer
substrings, which agree less often, so there are as many codes as it takes to miss
few pairs. Pairs found that way are filtered by whole codes and decided by the cosine
of the vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.session import materialize

COSINE = 0.95
#: Vectors the rotations are fitted on, at most; every vector is coded and indexed.
TRAINING_VECTORS = 10_000
CODE_BITS = 64
#: Bits of a substring, at least; a table has about as many places as there are vectors.
LEAST_PART_BITS = 16
#: Share of the pairs at the threshold that may agree in no substring.
MISSED = 0.005
#: Codes that are compared as a whole.
COMPARED_CODES = 2
#: Share of the vectors that may lie so near the mean that the index misses more of their pairs.
NEAR_MEAN = 0.01
#: Widest angle the index is sized for, as a cosine; wider ones need too many codes.
LEAST_CENTRED_COSINE = 0.7


def rotations_needed(part_bits: int, cosine: float) -> int:
    """Codes whose substrings together miss at most ``MISSED`` of the pairs at ``cosine``."""
    differs = np.arccos(np.clip(cosine, -1, 1)) / np.pi  # a bit is the side of a plane
    found = (1 - differs) ** part_bits + part_bits * differs * (1 - differs) ** (part_bits - 1)
    tables = np.log(MISSED) / np.log1p(-found) if found < 1 else 1
    return max(COMPARED_CODES, int(np.ceil(tables / (CODE_BITS // part_bits))))


def centred_cosine(sample: np.ndarray, mean: np.ndarray, cosine: float) -> float:
    """Cosine, seen from ``mean``, of unit vectors at ``cosine``, for all but those nearest to the mean."""
    if not len(sample):
        return cosine
    # The distance of two vectors stays, while their lengths change.
    square = np.quantile(((sample - mean) ** 2).sum(1), NEAR_MEAN)
    return max(LEAST_CENTRED_COSINE, min(cosine, 1 - (1 - cosine) / max(square, 1e-9)))


def code_distance(cosine: float) -> int:
    """Bits by which codes of linked vectors may differ: five deviations above the mean at ``cosine``."""
    differs = np.arccos(np.clip(cosine, -1, 1)) / np.pi
    return int(np.ceil(CODE_BITS * differs + 5 * np.sqrt(CODE_BITS * differs * (1 - differs))))


def learn_rotation(sample: np.ndarray, bits: int, seed: int, rounds: int = 50) -> np.ndarray:
    """Projection whose signs are the code: principal axes, then iterative quantisation."""
    dims = sample.shape[1]
    random = np.random.default_rng(seed)
    if bits > dims:  # short vectors: more directions than axes, all different so that no substring repeats another
        return np.hstack([np.linalg.qr(random.standard_normal((dims, dims)))[0] for _ in range(-(-bits // dims))])[:, :bits]
    _, axes = np.linalg.eigh(sample.T @ sample)
    axes = axes[:, ::-1][:, :bits]
    turned = sample @ axes
    rotation, _ = np.linalg.qr(random.standard_normal((bits, bits)))
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.where(turned @ rotation >= 0, 1.0, -1.0).T @ turned)
        rotation = (left @ right).T
    return axes @ rotation


def _unit(vectors: list, dims: int) -> np.ndarray:
    """Unit vectors in double precision; rows that can't be compared are zero."""
    out = np.zeros((len(vectors), dims))
    for i, v in enumerate(vectors):
        if v is not None and len(v) == dims and None not in v:
            out[i] = v
    out[~np.isfinite(out).all(1)] = 0
    top = np.abs(out).max(1, initial=0)
    out[top > 0] /= top[top > 0, None]  # so that squares of tiny or huge numbers stay in range
    norm = np.linalg.norm(out, axis=1)
    out[norm > 0] /= norm[norm > 0, None]
    return out


def link_embeddings(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Links between ``vectors`` (vec_id, embedding) of at least ``cosine``, one row per vector.

    Returns vec_id, n_links (other vectors linked directly), component_id (the smallest
    vec_id reachable by links) and kept (vec_id = component_id). Vectors that are NULL,
    zero, of another length than most, or hold NULL or non-finite numbers link with
    nothing. Equal vectors are compared once and counted as often as they occur.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding"))
    usual = rows.where("embedding IS NOT NULL").groupBy(F.size("embedding").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    dims = usual.dims if usual else 0
    usable = F.expr(f"size(embedding) = {dims} AND {dims} > 0 AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity')) AND exists(embedding, x -> x != 0)")
    rows = rows.withColumn("usable", F.coalesce(usable, F.lit(False)))
    # + 0.0 turns negative zeros into zeros, so equal vectors have equal keys.
    keyed = rows.withColumn("key", F.when(F.col("usable"), F.sha2(F.expr("array_join(transform(embedding, x -> string(x + 0D)), ',')"), 256)))
    classes = materialize(keyed.where("usable").groupBy("key").agg(F.min("vec_id").alias("id"), F.min_by("embedding", "vec_id").alias("embedding"), F.count("*").alias("n")))

    sample = [r[0] for r in classes.orderBy(F.xxhash64("id")).limit(TRAINING_VECTORS).select("embedding").collect()]
    n_classes = classes.count()
    part_bits = min(32, max(LEAST_PART_BITS, int(np.ceil(np.log2(n_classes + 1)))))
    trained = _unit(sample, dims)
    mean = trained.mean(0) if len(sample) else np.zeros(dims)
    angle = centred_cosine(trained, mean, cosine)
    rotations = [learn_rotation(trained - mean, CODE_BITS, seed) for seed in range(rotations_needed(part_bits, angle))] if len(sample) > 1 else []

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit = _unit(batch["embedding"].to_pylist(), dims)
            codes = [np.packbits((unit - mean) @ r >= 0, axis=1).view(">i8")[:, 0].astype(np.int64) for r in rotations]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(unit.tolist(), pa.list_(pa.float64())), *map(pa.array, codes)], names=["id", "unit", *(f"code{i}" for i in range(len(codes)))])

    names = [f"code{i}" for i in range(len(rotations))]
    if names:
        coded = materialize(classes.select("id", "embedding").mapInArrow(code, ", ".join(["id long", "unit array<double>", *(f"{c} long" for c in names)])))
        tables = CODE_BITS // part_bits
        part = lambda c, t: f"shiftrightunsigned({c}, {t * part_bits}) & {(1 << part_bits) - 1}L"
        entries = ", ".join(f"named_struct('t', {i * tables + t}, 'part', {part(c, t)})" for i, c in enumerate(names) for t in range(tables))
        compared = names[:COMPARED_CODES]
        index = coded.select("id", *compared, F.expr(f"inline(array({entries}))"))
        flips = ", ".join(["0L", *(f"{1 << b}L" for b in range(part_bits))])
        probes = index.select(F.col("id").alias("other"), *(F.col(c).alias(f"o_{c}") for c in compared), "t", F.expr(f"explode(transform(array({flips}), f -> part ^ f))").alias("part"))
        distance = " + ".join(f"bit_count({c} ^ o_{c})" for c in compared)
        near = index.join(probes, ["t", "part"]).where(f"id < other AND {distance} <= {code_distance(angle) * len(compared)}").select(F.col("id").alias("a"), F.col("other").alias("b")).distinct()
        for side in "ab":
            near = near.join(coded.select(F.col("id").alias(side), F.col("unit").alias(f"unit_{side}")), side)
        product = F.expr("aggregate(zip_with(unit_a, unit_b, (x, y) -> x * y), 0D, (s, x) -> s + x)")
        links = materialize(near.where(product >= cosine).select("a", "b"))
    else:
        links = spark.createDataFrame([], "a long, b long")

    sizes = classes.select(F.col("id").alias("b"), "n")
    both = links.union(links.select("b", "a"))
    linked = both.join(sizes, "b").groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("others"))
    groups = connected_components(links).select(F.col("node").alias("id"), "component")
    named = classes.select("key", "id", "n").join(linked, "id", "left").join(groups, "id", "left")
    joined = keyed.select("vec_id", "key").join(named, "key", "left")
    component = F.coalesce("component", "id", "vec_id")
    return joined.select("vec_id", F.coalesce(F.col("n") - 1 + F.coalesce("others", F.lit(0)), F.lit(0)).alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))
