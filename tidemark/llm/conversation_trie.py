"""A prefix trie of conversations, built by distributed z-fast search.

A node is a distinct sequence of first turns. Runs of nodes without a branch are
compacted into edges. Each edge is stored under a handle: the hash of its
sequence at the two-fattest depth, that is the depth in its run which is
divisible by the highest power of two. A conversation finds the edge where it
leaves the trie by looking up few handles: a binary search over depths whose
steps hit the handles.

Conversations are inserted in batches. All that are still outside look up where
they leave the trie; of those that go on from there with the same turn, the one
of smallest conv_id is inserted as a new chain of nodes, and the others look on
from there in the next batch. So every chain belongs to the smallest member of
its nodes. In the end edges are expanded into nodes, and counts run up the
chains, the last batch first.

Turns are ordered by turn (NULL first), ties by role and a hash of the text; a
NULL role or text is empty. Equal conversations are one sequence, so copies cost nothing further.
A conversation's turns are held together, as a hash and a length each. An empty
table gives an empty trie. Rows without a conv_id are left out. Only conv_id,
turn, role and text are read; other columns may have any name.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.batches import stored

#: Every conversation is led by turns of the first of its block of this many.
LED = 5
LEAD_TURNS = 9
TURN = "struct<hash: binary, bytes: bigint>"
NODES = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"


def _stored(df: DataFrame) -> DataFrame:
    return stored(df, "conversation-trie")


def turn_table(rows: DataFrame) -> DataFrame:
    """``(conv_id, turns)``: each conversation's turns in order, as a hash of role and text and the text's bytes."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    # The role's length keeps "a" + "bc" apart from "ab" + "c".
    content = F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)
    turn = F.struct(F.col("turn"), role.alias("role"), F.unhex(F.sha2(content, 256)).alias("hash"), F.octet_length(text).cast("long").alias("bytes"))
    listed = rows.where(F.col("conv_id").isNotNull()).groupBy(F.col("conv_id").cast("long")).agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    return listed.select("conv_id", F.transform("turns", lambda t: F.struct(t.hash.alias("hash"), t.bytes.alias("bytes"))).alias("turns"))


def lead_in(conversations: DataFrame) -> DataFrame:
    """Each conversation with its first turns taken from the first one of its block of ``LED``.

    How many turns are replaced follows from the conv_id. If the first
    conversation has fewer, all of them are taken; if it is absent, none.
    """
    leads = conversations.select(F.col("conv_id").alias("leader"), F.slice("turns", 1, LEAD_TURNS).alias("lead"))
    replaced = (F.crc32(F.col("conv_id").cast("string").cast("binary")) % LEAD_TURNS).cast("int")
    joined = conversations.withColumn("leader", F.col("conv_id") - F.col("conv_id") % LED).join(leads, "leader", "left")
    none = F.array().cast(f"array<{TURN}>")
    lead = F.slice(F.coalesce("lead", none), F.lit(1), replaced)
    own = F.slice("turns", replaced + 1, F.greatest(F.size("turns"), F.lit(0)))
    return joined.select("conv_id", F.concat(lead, own).alias("turns"))


def _sequences(conversations: DataFrame) -> DataFrame:
    """``(conv_id, path, bytes)``: ``path[d]`` is a hash of the first d + 1 turns."""

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths, sizes = [], []
            for turns in batch["turns"].to_pylist():
                path, last = [], b""
                for turn in turns:
                    last = hashlib.blake2b(last + turn["hash"], digest_size=16).digest()
                    path.append(last)
                paths.append(path)
                sizes.append([turn["bytes"] for turn in turns])
            columns = [batch["conv_id"], pa.array(paths, pa.list_(pa.binary())), pa.array(sizes, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["conv_id", "path", "bytes"])

    return conversations.select("conv_id", "turns").mapInArrow(chain, "conv_id long, path array<binary>, bytes array<long>")


def two_fattest(low: Column, high: Column) -> Column:
    """The number in ``(low, high]`` that is divisible by the highest power of two."""
    drop = F.length(F.bin(low.bitwiseXOR(high))) - 1
    return F.call_function("shiftleft", F.call_function("shiftright", high, drop), drop)


def _edges(chains: DataFrame, joints: DataFrame) -> DataFrame:
    """The compacted edges of all chains, cut where others branch off.

    ``(owner, low, high, labels, handle, head)``: the owner's nodes of depth
    low + 1 to high, their hashes, the one at the two-fattest depth and the first.
    """
    cuts = joints.groupBy("owner").agg(F.collect_set("at").alias("cuts"))
    joined = chains.join(cuts, "owner", "left")
    inner = F.coalesce("cuts", F.array().cast("array<int>"))
    ends = F.array_sort(F.array_union(inner, F.array(F.col("start"), F.size("path"))))
    spans = joined.select("owner", "path", F.explode(F.arrays_zip(F.slice(ends, F.lit(1), F.size(ends) - 1).alias("low"), F.slice(ends, 2, F.size(ends)).alias("high"))).alias("span"))
    low, high = F.col("span.low"), F.col("span.high")
    return spans.select(
        "owner", low.alias("low"), high.alias("high"), F.slice("path", low + 1, high - low).alias("labels"),
        F.element_at("path", two_fattest(low, high)).alias("handle"), F.element_at("path", low + 1).alias("head"),
    )


def _leave(outside: DataFrame, edges: DataFrame, longest: int) -> DataFrame:
    """Where each sequence leaves the trie: ``(conv_id, path, owner, at)``.

    ``at`` is the depth of the last node it shares, which lies in the chain of
    ``owner`` (NULL for the root). The range ``(low, high]`` of depths that are
    in question halves with every handle looked up.
    """
    found = edges.select("handle", F.struct("owner", "low", "high", "labels").alias("hit"))
    nowhere = F.lit(None).cast(found.schema["hit"].dataType)
    size = F.size("path")
    state = outside.select("conv_id", "path", F.lit(0).alias("low"), size.alias("high"), F.lit(None).cast("long").alias("owner"), nowhere.alias("exit"))
    for _ in range(longest.bit_length() + 1):
        searching = F.col("exit").isNull() & (F.col("low") < F.col("high"))
        probe = F.when(searching, two_fattest(F.col("low"), F.col("high")))
        looked = state.withColumn("probe", probe).withColumn("handle", F.element_at("path", F.col("probe"))).join(found, "handle", "left")
        hit = F.col("hit")
        through = hit.isNotNull() & (hit.high <= size) & (F.try_element_at("path", hit.high) == F.element_at(hit.labels, -1))
        state = looked.select(
            "conv_id", "path",
            F.when(through, hit.high).otherwise(F.col("low")).alias("low"),
            F.when(F.col("probe").isNotNull() & hit.isNull(), F.col("probe") - 1).otherwise(F.col("high")).alias("high"),
            F.when(through, hit.owner).otherwise(F.col("owner")).alias("owner"),
            F.when(hit.isNotNull() & ~through, hit).otherwise(F.col("exit")).alias("exit"),
        )
    # A sequence that leaves an edge before its handle is found by the edge's first turn.
    heads = edges.select(F.col("head").alias("next"), F.struct("owner", "low", "high", "labels").alias("branch"))
    state = state.withColumn("next", F.when(F.col("exit").isNull(), F.try_element_at("path", F.col("low") + 1))).join(heads, "next", "left")
    exit_edge = F.coalesce("exit", "branch")
    shared = F.size(F.array_intersect(exit_edge.labels, F.slice("path", exit_edge.low + 1, F.size(exit_edge.labels))))
    return state.select(
        "conv_id", "path", F.when(exit_edge.isNotNull(), exit_edge.owner).otherwise(F.col("owner")).alias("owner"),
        F.when(exit_edge.isNotNull(), exit_edge.low + shared).otherwise(F.col("low")).alias("at"),
    )


def _build(sequences: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """Insert all distinct sequences (conv_id, path).

    Returns the chains ``(owner, path, start, parent, batch)``, which hold the
    owner's nodes below depth ``start`` and hang from the parent's chain there;
    ``(conv_id, owner, at)``, the node at which each sequence ends; and the
    number of batches.
    """
    longest = sequences.agg(F.max(F.size("path"))).first()[0] or 0
    at_root = F.lit(None).cast("long").alias("owner")
    left = _stored(sequences.select("conv_id", "path", at_root, F.lit(0).alias("at")))
    chains = ends = None
    batch = 0
    while True:
        inside = left.where(F.col("at") == F.size("path")).select("conv_id", "owner", "at")
        ends = inside if ends is None else ends.unionByName(inside)
        onward = left.where(F.col("at") < F.size("path")).withColumn("next", F.element_at("path", F.col("at") + 1))
        chosen = onward.groupBy("next").agg(F.min("conv_id").alias("first"))
        new = onward.join(chosen, "next")
        added = _stored(
            new.where("conv_id = first").select(F.col("conv_id").alias("owner"), "path", F.col("at").alias("start"), F.col("owner").alias("parent"), F.lit(batch).alias("batch"))
        )
        if added.isEmpty():
            return chains if chains is not None else added, ends, batch
        ends = ends.unionByName(added.select(F.col("owner").alias("conv_id"), "owner", F.size("path").alias("at")))
        chains = added if chains is None else chains.unionByName(added)
        waiting = new.where("conv_id != first").select("conv_id", "path")
        joints = chains.where("parent IS NOT NULL").select(F.col("parent").alias("owner"), F.col("start").alias("at"))
        left = _stored(_leave(waiting, _stored(_edges(chains, joints)), longest))
        batch += 1


def _hash_ends(members: DataFrame) -> DataFrame:
    """SHA-256 of the conv_ids that end at each node, ascending and comma-joined: ``(owner, at, ends_sha256)``.

    One hash has to see all of a node's ids in order; they are streamed through it, never held.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node = running = None
        for batch in batches:
            done = []
            keys = zip(batch["owner"].to_pylist(), batch["at"].to_pylist(), batch["conv_id"].to_pylist(), strict=True)
            for key, rows in groupby(keys, key=lambda row: row[:2]):
                ids = ",".join(str(row[2]) for row in rows).encode()
                if key == node:
                    running.update(b"," + ids)
                    continue
                if node is not None:
                    done.append((*node, running.hexdigest()))
                node, running = key, hashlib.sha256(ids)
            yield _digests(done)
        if node is not None:
            yield _digests([(*node, running.hexdigest())])

    def _digests(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows, strict=True)) if rows else [[], [], []]
        types = [pa.int64(), pa.int32(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["owner", "at", "ends_sha256"])

    ordered = members.select("owner", "at", "conv_id").repartition("owner", "at").sortWithinPartitions("owner", "at", "conv_id")
    return ordered.mapInArrow(digest, "owner long, at int, ends_sha256 string")


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """Every node of the trie of ``conversations`` (conv_id, turns).

    ``(conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves,
    saved_tokens, ends_sha256)``: the node's smallest member and that of its
    parent, how many conversations start with it, its children, the childless
    nodes below it, the bytes of text that are stored once instead of once per
    member from here on, and a hash of the conversations that end here.
    """
    spark = conversations.sparkSession
    paths = _stored(_sequences(conversations))
    last = F.coalesce(F.try_element_at("path", F.lit(-1)), F.lit(b""))
    whole = paths.withColumn("whole", last)
    distinct = whole.groupBy("whole").agg(F.min("conv_id").alias("first"), F.count(F.lit(1)).alias("copies"))
    distinct = _stored(distinct)
    if distinct.isEmpty():
        return spark.createDataFrame([], NODES + ", ends_sha256 string")
    one_each = paths.join(distinct.select(F.col("first").alias("conv_id"), "whole", "copies"), "conv_id")
    chains, ends, batches = _build(one_each.select("conv_id", "path"))

    smallest = distinct.agg(F.min("first")).first()[0]
    ends = _stored(ends.join(one_each.select("conv_id", "whole", "copies"), "conv_id"))
    members = whole.select("conv_id", "whole").join(ends.select("whole", "owner", "at"), "whole")
    hashes = _hash_ends(members)
    # What each node gets from outside its chain: conversations that end there and chains that hang from it.
    given = ends.groupBy("owner", "at").agg(F.sum("copies").alias("n"), F.lit(0).cast("long").alias("children"), F.lit(0).cast("long").alias("leaves"), F.lit(0).cast("long").alias("saved"))
    given, levels = _stored(given), []
    sizes = paths.select(F.col("conv_id").alias("owner"), "bytes")
    upward = Window.partitionBy("owner").orderBy(F.col("at").desc()).rowsBetween(Window.unboundedPreceding, 0)
    for batch in reversed(range(batches)):
        chain = chains.where(F.col("batch") == batch).join(sizes, "owner")
        nodes = chain.select("owner", "start", "parent", F.size("path").alias("end"), F.posexplode("bytes").alias("pos", "size")).where("pos >= start")
        nodes = nodes.withColumn("at", F.col("pos") + 1).join(_added(given), ["owner", "at"], "left").fillna(0, ["n", "children", "leaves", "saved"])
        nodes = nodes.withColumn("children", F.col("children") + (F.col("at") < F.col("end")).cast("long"))
        nodes = nodes.withColumn("n", F.sum("n").over(upward))
        nodes = nodes.withColumn("leaves", F.sum(F.col("leaves") + (F.col("children") == 0).cast("long")).over(upward))
        nodes = _stored(nodes.withColumn("saved", F.sum(F.col("saved") + (F.col("n") - 1) * F.col("size")).over(upward)))
        levels.append(nodes)
        tops = nodes.where("at = start + 1").select(F.col("parent").alias("owner"), F.col("start").alias("at"), "n", F.lit(1).cast("long").alias("children"), "leaves", "saved")
        given = given.unionByName(tops)

    below = [F.col(c).alias(c) for c in ("n", "children", "leaves", "saved")]
    root = given.where("owner IS NULL").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n", "children", "leaves", "saved")])
    nothing = F.lit(None).cast("long")
    childless = F.when(F.col("children") == 0, F.lit(1)).otherwise(F.col("leaves")).cast("long").alias("leaves")
    result = root.select(nothing.alias("owner"), F.lit(0).alias("at"), nothing.alias("parent_conv_id"), "n", "children", childless, "saved")
    for nodes in levels:
        parent = F.when(F.col("at") == F.col("start") + 1, F.coalesce("parent", F.lit(smallest))).otherwise(F.col("owner"))
        result = result.unionByName(nodes.select("owner", "at", parent.alias("parent_conv_id"), *below))
    ended = hashes.select(F.col("owner").alias("_owner"), F.col("at").alias("_at"), "ends_sha256")
    matched = result.join(ended, F.col("owner").eqNullSafe(F.col("_owner")) & (F.col("at") == F.col("_at")), "left")
    return matched.select(
        F.coalesce("owner", F.lit(smallest)).alias("conv_id"), F.col("at").cast("long").alias("depth"), "parent_conv_id", F.col("n").alias("n_convs"),
        F.col("children").alias("n_children"), F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256"),
    )


def _added(given: DataFrame) -> DataFrame:
    return given.groupBy("owner", "at").agg(*[F.sum(c).alias(c) for c in ("n", "children", "leaves", "saved")])
