"""Toxicity of whole texts from a learnt lexicon, misspellings included.

The lexicon holds word stems that labelled toxic texts use and clean ones do
not. A trie of the stems is walked together with a Levenshtein automaton, so one
pass over a word finds every stem within one edit of its beginning. Each hit is
then judged in its window of words: hits within quotation marks are told from
hits in the writer's own voice, and hits close to others weigh more.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import text_slices
from tidemark.session import materialize

#: Labelled rows the model is fitted on, at most; taken by hash, so they are the same in every run.
TRAINING_ROWS = 20_000
STEM_LETTERS = range(4, 13)
FUZZY_LETTERS = 5  # shorter stems are matched as they are
MIN_DOCS = 3
#: A stem's chance of being a coincidence, over all stems tried together.
COINCIDENCE = 0.01
WINDOW = 10
EDGES = "\"'“”„«»‘’‹›()[]{}<>.,;:!?*_-~#@"
OPENING, CLOSING = "\"“„«‹‘", "\"”“»›’"
CACHED_WORDS = 100_000


class StemMatcher:
    """Finds the stem that a word begins with, allowing one edit.

    A state is the set of trie nodes reachable with the edits spent so far. States
    and their transitions are built when first met and kept, so most words are
    settled after two or three letters.
    """

    def __init__(self, stems: Iterable[str]):
        self._next, self._end = [{}], [None]
        for stem in stems:
            node = 0
            for letter in stem:
                if letter not in self._next[node]:
                    self._next[node][letter] = len(self._next)
                    self._next.append({})
                    self._end.append(None)
                node = self._next[node][letter]
            self._end[node] = stem
        self._moves: dict[frozenset, dict[str, tuple]] = {}
        self._start = self._closed({(0, 0)})

    def _closed(self, state: set) -> frozenset:
        skipped = {(child, 1) for node, edits in state if not edits for child in self._next[node].values()}
        state |= skipped - {(node, 1) for node, edits in state if not edits}
        return frozenset(state)

    def _step(self, state: frozenset, letter: str) -> tuple:
        reached = set()
        for node, edits in state:
            if letter in self._next[node]:
                reached.add((self._next[node][letter], edits))
            if not edits:
                reached.add((node, 1))
                reached.update((child, 1) for child in self._next[node].values())
        reached = self._closed(reached)
        ends = [(edits, self._end[node]) for node, edits in reached if self._end[node] and (not edits or len(self._end[node]) >= FUZZY_LETTERS)]
        return reached, min(ends, default=None)

    def find(self, word: str) -> tuple[str, int] | None:
        """The stem and the number of edits, fewest edits first; None if no stem fits."""
        state, best = self._start, None
        for letter in word:
            moves = self._moves.setdefault(state, {})
            if letter not in moves:
                moves[letter] = self._step(state, letter)
            state, end = moves[letter]
            if end and (best is None or end < best):
                best = end
                if not best[0]:
                    break
            if not state:
                break
        return best and (best[1], best[0])


class _Hits(dict):
    """Remembers for each written word whether it matches a stem."""

    def __init__(self, matcher: StemMatcher):
        self._matcher = matcher

    def __missing__(self, word: str):
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = found = self._matcher.find(word.strip(EDGES).lower()[:64])
        return found


def hits(text: str, known: _Hits) -> list[tuple[str, int, bool, bool]]:
    """Stem, edits, quoted and company (another hit in its window) of each hit in ``text``."""
    words = text.split()
    at = [i for i, word in enumerate(words) if known[word]]
    found = []
    for k, i in enumerate(at):
        before = " " + " ".join(words[max(0, i - WINDOW) : i + 1])
        after = " ".join(words[i : i + WINDOW + 1]) + " "
        opened = max(before.rfind(f" {mark}") for mark in OPENING)
        closed = max(before.rfind(f"{mark} ") for mark in CLOSING)
        quoted = opened > closed and any(f"{mark}{end}" in after for mark in CLOSING for end in " .,;:!?")
        company = k > 0 and i - at[k - 1] <= WINDOW or k + 1 < len(at) and at[k + 1] - i <= WINDOW
        found.append((*known[words[i]], quoted, company))
    return found


@dataclass
class ToxicityModel:
    """Stems, how telling each is, and the weights of a document's context scores."""

    stems: list[str]
    telling: dict[tuple[str, int], float] = field(default_factory=dict)
    weights: list[float] = field(default_factory=lambda: [0.0] * 6)

    def features(self, found: list[tuple[str, int, bool, bool]]) -> tuple[int, ...]:
        """Small whole numbers: strongest own-voice and quoted hit in steps of the log-odds, counts, company."""
        own = [self.telling.get(x[:2], 0.0) for x in found if not x[2]]
        quoted = [self.telling.get(x[:2], 0.0) for x in found if x[2]]
        step = lambda values: max(0, min(6, round(max(values, default=0))))
        strong = sum(x > 0 for x in own)
        return 1, step(own), min(3, strong), step(quoted), int(any(x[3] for x in found) and strong > 0)

    def score(self, found: list[tuple[str, int, bool, bool]]) -> float:
        z = sum(w * x for w, x in zip(self.weights, self.features(found), strict=False))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, z))))


def _stems_of(text: str) -> set[str]:
    words = {w.strip(EDGES).lower() for w in text.split()}
    return {w[:n] for w in words if w.isalpha() for n in STEM_LETTERS if n <= len(w)}


def _counted(rows: DataFrame, terms) -> DataFrame:
    """Documents that hold each term, by label; counts are summed in each task before the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        toxic, clean = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist(), strict=True):
                (toxic if label else clean).update(terms(text or ""))
        both = list(toxic.keys() | clean.keys())
        yield pa.RecordBatch.from_pydict({"term": pa.array(both, pa.string()), "toxic": pa.array([toxic[t] for t in both], pa.int64()), "clean": pa.array([clean[t] for t in both], pa.int64())})

    counts = rows.select("text", "toxic").mapInArrow(count, "term string, toxic long, clean long")
    return counts.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def _evidence(toxic: int, clean: int, share: float) -> float:
    """Log-likelihood ratio of a stem that is used mostly in toxic texts against one used alike in all."""
    n, rate = toxic + clean, toxic / (toxic + clean)
    if not 0.5 < rate or not 0 < share < rate:
        return 0.0
    return toxic * math.log(rate / share) + (clean * math.log((1 - rate) / (1 - share)) if clean else 0.0) if n else 0.0


def _choose(found: list) -> list[str]:
    """The shortest telling stems, each as long as its documents agree on."""
    docs = {r.term: r.toxic for r in found}
    longer = defaultdict(list)
    for stem in docs:
        longer[stem[:-1]].append(stem)
    chosen: list[str] = []
    for stem in sorted(docs, key=lambda s: (len(s), s)):
        if any(stem[:n] in docs for n in range(STEM_LETTERS[0], len(stem))):
            continue
        while same := [s for s in longer[stem] if docs[s] >= 0.95 * docs[stem]]:
            stem = same[0]
        chosen.append(stem)
    return sorted(chosen, key=lambda s: (-docs[s], s))


def fit(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learn the lexicon and the weights from labelled documents.

    ``docs`` has doc_id and text, ``labels`` doc_id and toxic (0 or 1). At most
    ``rows`` labels are used. Rows without a label or text teach nothing; without
    any toxic example every document gets the share of toxic labels as its score.
    """
    sample = labels.where("toxic IS NOT NULL").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    chosen = docs.select("doc_id", "text").join(F.broadcast(sample.select("doc_id", "toxic")), "doc_id")
    # Copies and near copies, which share their longest line, are one example.
    longest = F.expr("array_max(transform(split(text, '\n'), x -> struct(length(x), x)))")
    chosen = chosen.withColumn("longest", F.xxhash64(longest)).dropDuplicates(["longest", "toxic"])
    chosen = materialize(chosen.select("text", "toxic"))  # bounded by ``rows``
    n_clean, n_toxic = (chosen.where(F.col("toxic") == k).count() for k in (0, 1))

    likely = _counted(chosen.where("toxic = 1"), _stems_of).where(F.col("toxic") >= MIN_DOCS)
    likely = {r.term for r in likely.select("term").collect()}  # of ``rows`` texts at most
    counts = _counted(chosen, lambda text: _stems_of(text) & likely)
    share, enough = n_toxic / max(1, n_toxic + n_clean), math.log((len(likely) + 1) / COINCIDENCE)
    found = [r for r in counts.collect() if _evidence(r.toxic, r.clean, share) > enough]
    stems, clean = _choose(found), {r.term: r.clean for r in found}
    # A word of a passage that toxic texts happen to share always has the same neighbours; only others count.
    places = _counted(chosen.where("toxic = 1"), _per_worker(stems, _places)).groupBy(F.substring_index("term", " ", 1).alias("stem")).count()
    model = ToxicityModel(sorted(r.stem for r in places.collect() if _evidence(r["count"], clean[r.stem], share) > enough))

    matched = _per_worker(model.stems, lambda text, known: {f"{x[1]}{x[0]}" for x in hits(text, known)})
    base = math.log((n_toxic + 1) / (n_clean + 1))
    for r in _counted(chosen, matched).collect():  # two rows per stem at most
        model.telling[r.term[1:], int(r.term[0])] = math.log((r.toxic + 0.5) / (r.clean + 0.5)) - base
    for stem in model.stems:  # a misspelling never seen tells half as much as the word itself
        model.telling.setdefault((stem, 1), model.telling.get((stem, 0), 0.0) / 2)
    table = _counted(chosen, _per_worker(model.stems, lambda text, known: {" ".join(map(str, model.features(hits(text, known))))})).collect()  # few values per feature
    model.weights = _logistic([tuple(map(int, r.term.split())) for r in table], [r.toxic for r in table], [r.clean for r in table])
    return model


def _per_worker(stems: list[str], terms):
    """``terms`` of a text and the known words; the matcher is built when a worker first needs it."""
    known: list[_Hits] = []

    def of(text: str) -> set[str]:
        if not known:
            known.append(_Hits(StemMatcher(stems)))
        return terms(text, known[0])

    return of


def _places(text: str, known: _Hits) -> set[str]:
    """Each stem spelt right, with the words beside it."""
    words = ["", *text.lower().split(), ""]
    return {f"{known[w][0]} {words[i]} {words[i + 2]}" for i, w in enumerate(words[1:-1]) if known[w] and not known[w][1]}


def _logistic(rows: list[tuple[int, ...]], toxic: list[int], clean: list[int], penalty: float = 0.1) -> list[float]:
    """Newton's method over distinct feature rows with their counts."""
    if not rows:
        return [0.0]
    x, n, y = np.array(rows, float), np.add(toxic, clean).astype(float), np.array(toxic, float)
    w, ridge = np.zeros(x.shape[1]), np.diag([1e-3] + [penalty] * (x.shape[1] - 1))
    loss = lambda w: (n * np.logaddexp(0, x @ w) - y * (x @ w)).sum() + w @ ridge @ w / 2
    for _ in range(100):
        p = 1 / (1 + np.exp(-x @ w))
        move = np.linalg.solve((x.T * (n * p * (1 - p))) @ x + ridge, x.T @ (y - n * p) - ridge @ w)
        while loss(w + move) > loss(w) and np.abs(move).max() > 1e-9:
            move /= 2
        w += move
        if np.abs(move).max() < 1e-6:
            break
    return w.tolist()


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` (doc_id, text) with ``score`` from 0 to 1 and ``n_hits``; NULL counts as empty text."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Hits(StemMatcher(model.stems))
        for batch in batches:
            found = [hits(text.as_py() or "", known) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array([model.score(x) for x in found], pa.float64()), pa.array(map(len, found), pa.int64())], names=["doc_id", "score", "n_hits"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(judge, "doc_id long, score double, n_hits long")


def reject(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, all columns kept."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Hits(StemMatcher(model.stems))
        for batch in text_slices(batches, "text"):
            yield batch.filter(pa.array([model.score(hits(text.as_py() or "", known)) < threshold for text in batch["text"]], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
