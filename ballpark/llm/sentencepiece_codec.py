"""Encoding texts into SentencePiece ids and back, with the N best segmentations.

Each text is a lattice of pieces.  A forward Viterbi pass gives the best score
from the start to every position; a backward A* search from the end uses those
scores as its heuristic.  They are exact, so segmentations leave the queue in
order of their total score and nothing else is expanded.

No piece spans a word's end, so the lattice falls apart into words.  The
Viterbi passes run over the words of a batch that are new to the task, all at
once in numpy.  They also give the loss of each word's second choice, so the A*
search is only needed for the few words that can differ in the N best texts.

Encoding loses nothing: characters without a piece become byte pieces, and
decoding returns the text exactly.
"""

from __future__ import annotations

import heapq
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: A task forgets its words when it has this many, which bounds its memory; results do not change.
REMEMBERED_WORDS = 800_000


@dataclass(frozen=True)
class Pieces:
    """A vocabulary: text of each piece (a space for the word mark) to id and log-probability, and the byte pieces."""

    scores: dict[str, tuple[int, float]]
    bytes_: tuple[int, ...]
    byte_score: float

    @classmethod
    def load(cls, model_file: str) -> Pieces:
        """Read a SentencePiece model.

        Scores of a unigram model are log-probabilities.  A BPE model stores
        minus the merge order, which is turned into one by Zipf's law.
        """
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.vocab_size())
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        merge_order = all(model.get_score(i) <= 0 and model.get_score(i) % 1 == 0 for i in plain)
        score = (lambda i: -float(np.log(10 - min(0.0, model.get_score(i))))) if merge_order else model.get_score
        bytes_ = [i for i in ids if model.is_byte(i)]
        if len(bytes_) != 256:
            raise ValueError("the model needs byte pieces to encode every text without loss")
        pieces = {model.id_to_piece(i).replace("▁", " "): (i, score(i)) for i in plain}
        return cls(pieces, tuple(bytes_), min(s for _, s in pieces.values()) - 1)


class Lattices:
    """Viterbi passes over the piece lattices of many words at once."""

    _FACTOR, _SPREAD = np.uint64(0x100000001B3), np.uint64(0x9E3779B97F4A7C15)

    def __init__(self, pieces: Pieces):
        whole = {p.encode(): v for p, v in pieces.scores.items()}
        starts = {p[:k] for p in whole for k in range(1, len(p) + 1)}
        self._bytes, self._byte_score = np.array(pieces.bytes_, np.int32), pieces.byte_score
        bits = len(starts).bit_length() + 2
        self._shift, self._mask = np.uint64(64 - bits), (1 << bits) - 1
        self._slots = np.zeros(1 << bits, np.uint64)  # hash of each beginning of a piece, by open addressing
        self._id, self._score = np.full(1 << bits, -1, np.int32), np.zeros(1 << bits)
        for start in starts:
            h = 1
            for byte in start:
                h = (h * int(self._FACTOR) + byte + 1) & (1 << 64) - 1
            at = (h * int(self._SPREAD) & (1 << 64) - 1) >> int(self._shift)
            while self._slots[at]:
                at = (at + 1) & self._mask
            self._slots[at] = h
            if start in whole:
                self._id[at], self._score[at] = whole[start]

    def _find(self, h: np.ndarray) -> np.ndarray:
        """Slots of the hashes, -1 where no piece begins like that."""
        at = (h * self._SPREAD >> self._shift).astype(np.int64)
        found = self._slots[at]
        out = np.where(found == h, at, -1)
        open_ = np.flatnonzero((found != h) & (found != 0))
        while len(open_):
            at[open_] = (at[open_] + 1) & self._mask
            found = self._slots[at[open_]]
            hit = found == h[open_]
            out[open_[hit]] = at[open_[hit]]
            open_ = open_[~hit & (found != 0)]
        return out

    def _edges(self, text: np.ndarray, left: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """(length, start bytes, ids, scores) of the pieces; ``left`` is how many bytes of the word follow from each."""
        size = np.select([text < 0x80, text < 0xC0, text < 0xE0, text < 0xF0], [1, 0, 2, 3], 4)
        alone = size > 0  # characters that are no piece
        at = np.flatnonzero(alone)
        h = np.ones(len(at), np.uint64)
        length = 0
        while len(at):
            h = h * self._FACTOR + text[at + length] + np.uint64(1)
            length += 1
            slot = self._find(h)
            at, h, slot = at[slot >= 0], h[slot >= 0], slot[slot >= 0]
            piece = self._id[slot] >= 0
            start = at[piece]
            alone[start[size[start] == length]] = False
            if len(start):
                yield length, start, self._id[slot[piece]], self._score[slot[piece]]
            more = left[at] > length
            at, h = at[more], h[more]
        start = np.flatnonzero(alone)
        start = np.unique(np.concatenate([start[size[start] > k] + k for k in range(4)]))
        yield 1, start, self._bytes[text[start]], np.full(len(start), self._byte_score)

    def solve(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Best ids of non-empty words one after the other, their numbers, and what each second choice loses (infinite without one)."""
        sizes = np.array([*map(len, words)])
        text = np.frombuffer(b"".join(words), np.uint8)
        first = np.cumsum(sizes) - sizes
        word = np.repeat(np.arange(len(words)), sizes)
        place = np.arange(len(text)) - first[word]
        groups, starts, ends, ids, scores, count = [], [], [], [], [], 0
        for length, start, id_, score in self._edges(text, sizes[word] - place):
            order = np.argsort(place[start], kind="stable")
            start = start[order]
            cuts = np.flatnonzero(np.diff(place[start])) + 1
            for a, b in zip([0, *cuts], [*cuts, len(start)]):
                if b > a:
                    groups.append((place[start[a]], count + a, count + b))
            node = start + word[start]  # a word has one node more than bytes
            starts.append(node), ends.append(node + length), ids.append(id_[order]), scores.append(score[order])
            count += len(start)
        starts, ends, ids, scores = map(np.concatenate, (starts, ends, ids, scores))
        groups.sort()
        source, sink = first + np.arange(len(words)), first + np.arange(len(words)) + sizes
        ahead, back = np.full((2, len(text) + len(words)), -np.inf)
        ahead[source], back[sink] = 0, 0
        via = np.zeros(len(ahead), np.int64)
        for _, a, b in groups:  # the ends within a group differ
            total, end = ahead[starts[a:b]] + scores[a:b], ends[a:b]
            better = total > ahead[end]
            ahead[end[better]] = total[better]
            via[end[better]] = np.flatnonzero(better) + a
        for _, a, b in reversed(groups):
            back[starts[a:b]] = np.maximum(back[starts[a:b]], back[ends[a:b]] + scores[a:b])
        # Walk back along the best pieces of all words together.
        at, live, steps, used = sink.copy(), np.arange(len(words)), [], np.zeros(count, bool)
        while len(live):
            edge = via[at[live]]
            used[edge] = True
            steps.append((live, ids[edge]))
            at[live] = starts[edge]
            live = live[at[live] != source[live]]
        owner = np.concatenate([w for w, _ in steps][::-1])
        flat = np.concatenate([i for _, i in steps][::-1])[np.argsort(owner, kind="stable")]
        counts = np.bincount(owner, minlength=len(words))
        second = np.full(len(words), -np.inf)
        other = ~used
        owner = np.repeat(np.arange(len(words)), sizes + 1)
        np.maximum.at(second, owner[starts[other]], (ahead[starts] + scores + back[ends])[other])
        return flat, counts, ahead[sink] - second


def spans(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Indices of the items of several spans of a flat array, one span after the other."""
    before = np.cumsum(counts) - counts
    return np.repeat(starts - before, counts) + np.arange(counts.sum())


class Words(dict):
    """Numbers words as they are met; ``new`` lists those without a segmentation yet."""

    def __init__(self):
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self.new.append(word)
        self[word] = number = len(self)
        return number


@dataclass
class Encoded:
    """Texts of a batch: ids one text after the other, where each text ends, its score and the runners-up."""

    ids: np.ndarray
    ends: np.ndarray
    scores: np.ndarray
    runners_up: list[list[tuple[float, np.ndarray]]]


class Codec:
    """Encodes and decodes texts, remembering words."""

    def __init__(self, pieces: Pieces, n_best: int = 1):
        self.n_best = n_best
        self._bytes, self._byte_score = pieces.bytes_, pieces.byte_score
        self._splits = not any(re.search(r"[^ ] |.\n|\n.", p, re.S) for p in pieces.scores)
        self._units = re.compile(r"\n| *[^ \n]+| +" if self._splits else r"[\s\S]+")
        self._text_of = {i: p.encode() for p, (i, _) in pieces.scores.items()} | {i: bytes([b]) for b, i in enumerate(self._bytes)}
        self._lattices = Lattices(pieces)
        # Every beginning of a piece; the whole ones with (ids, score).
        self._starts: dict[str, tuple[tuple[int, ...], float] | None] = {p[:k]: None for p in pieces.scores for k in range(1, len(p))}
        self._starts |= {p: ((i,), score) for p, (i, score) in pieces.scores.items()}
        self._id_score = np.zeros(max(self._text_of) + 1)
        for i, score in pieces.scores.values():
            self._id_score[i] = score
        self._id_score[list(self._bytes)] = self._byte_score
        self._id_bytes = np.frombuffer(b"".join(self._text_of.get(i, b"") for i in range(len(self._id_score))), np.uint8)
        self._id_size = np.array([len(self._text_of.get(i, b"")) for i in range(len(self._id_score))])
        self._id_start = np.cumsum(self._id_size) - self._id_size
        self._forget()

    def _forget(self) -> None:
        self._known = Words()
        self._flat, self._count, self._gap = np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0)

    def _words(self, text: str) -> list[str]:
        """Words with the space before them, lines' ends alone."""
        text = " " + text
        if self._splits and "  " not in text and "\0" not in text:
            return [*filter(None, text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0"))]
        return self._units.findall(text)

    def _learn(self) -> None:
        """Segment the words met since the last call."""
        words, self._known.new = self._known.new, []
        parts = [self._lattices.solve([w.encode("utf-8", "surrogatepass") for w in words[at : at + 20_000]]) for at in range(0, len(words), 20_000)]
        if parts:
            flat, count, gap = zip(*parts)
            self._flat, self._count, self._gap = (np.concatenate([a, *b]) for a, b in ((self._flat, flat), (self._count, count), (self._gap, gap)))
            self._start = np.cumsum(self._count) - self._count

    def segment(self, unit: str, n_best: int) -> list[tuple[float, tuple[int, ...]]]:
        """The ``n_best`` segmentations of a string, best first, as (score, ids)."""
        n, starts = len(unit), self._starts
        best = [0.0] + [-np.inf] * n
        ending = [[] for _ in range(n + 1)]
        for i in range(n):
            so_far, single = best[i], False
            for j in range(i + 1, n + 1):
                piece = starts.get(unit[i:j], False)
                if piece is False:  # no piece begins like this
                    break
                if piece is not None:
                    single |= j == i + 1
                    ids, score = piece
                    ending[j].append((i, score, ids))
                    if so_far + score > best[j]:
                        best[j] = so_far + score
            if not single:
                raw = unit[i].encode("utf-8", "surrogatepass")
                score = self._byte_score * len(raw)
                ending[i + 1].append((i, score, tuple(self._bytes[b] for b in raw)))
                best[i + 1] = max(best[i + 1], so_far + score)
        # Entries: minus the exact best total, rounded so that equal ones tie and the most advanced goes first; position; order; score and ids so far.
        queue, count, found = [(round(-best[n], 6), n, 0, 0.0, None)], 0, []
        while queue and len(found) < n_best:
            _, at, _, done, tail = heapq.heappop(queue)
            if at == 0:
                ids = []
                while tail is not None:
                    ids.extend(tail[0])
                    tail = tail[1]
                found.append((done, tuple(ids)))
                continue
            for start, score, ids in ending[at]:
                count += 1
                heapq.heappush(queue, (round(-(best[start] + score + done), 6), start, count, score + done, (ids, tail)))
        return found

    def encode(self, texts: list[str]) -> Encoded:
        """Segment whole texts; an empty one has no ids, score 0 and no runner-up."""
        if len(self._known) > REMEMBERED_WORDS:
            self._forget()
        split = [self._words(t) if t else [] for t in texts]
        sizes = np.array([*map(len, split)], np.int64)
        words = np.fromiter(map(self._known.__getitem__, chain.from_iterable(split)), np.int64, sizes.sum())
        self._learn()
        if not len(words):
            return Encoded(np.empty(0, np.int32), sizes, np.zeros(len(texts)), [[] for _ in texts])
        counts = self._count[words]
        ids = self._flat[spans(self._start[words], counts)]
        word_ends, id_ends = np.cumsum(sizes), np.r_[0, np.cumsum(counts)]
        ends = id_ends[word_ends]
        totals = np.r_[0.0, np.cumsum(self._id_score[ids])]
        scores = totals[ends] - totals[np.r_[0, ends[:-1]]]
        others = [[] for _ in texts]
        if self.n_best > 1:
            for k, (end, units) in enumerate(zip(word_ends, split)):
                if units:
                    own = slice(end - len(units), end)
                    others[k] = self._runners_up(units, self._gap[words[own]], scores[k], ids, id_ends[own.start : end + 1])
        return Encoded(ids, ends, scores, others)

    def _runners_up(self, units: list[str], gaps: np.ndarray, score: float, ids: np.ndarray, at: np.ndarray) -> list[tuple[float, np.ndarray]]:
        """The next best texts; only the words with the closest second choices can differ in them."""
        close = np.argpartition(gaps, self.n_best - 2)[: self.n_best - 1] if len(gaps) >= self.n_best else np.arange(len(gaps))
        close = np.sort(close)
        choices: list[tuple[float, tuple[tuple[int, ...], ...]]] = [(0.0, ())]
        for k in close:
            options = self.segment(units[k], self.n_best)
            choices = heapq.nsmallest(self.n_best, ((loss + options[0][0] - s, (*c, i)) for loss, c in choices for s, i in options))
        out = []
        for loss, picked in choices[1:]:
            parts, done = [], at[0]
            for k, i in zip(close, picked):
                parts += [ids[done : at[k]], np.array(i, np.int32)]
                done = at[k + 1]
            out.append((score - loss, np.concatenate([*parts, ids[done : at[-1]]])))
        return out

    def decode(self, ids: np.ndarray) -> bytes:
        """UTF-8 bytes of ids, with the space that encoding puts before a text; control and unknown ids have no text."""
        ids = ids[(ids >= 0) & (ids < len(self._id_size))]
        return self._id_bytes[spans(self._id_start[ids], self._id_size[ids])].tobytes()


def _lists(values: pa.Array, ends: np.ndarray | list[int]) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.r_[0, ends].astype(np.int32)), values)


def encode(docs: DataFrame, pieces: Pieces, n_best: int = 1) -> DataFrame:
    """``doc_id, ids, score, runners_up, round_trip`` for every row of ``docs`` (doc_id, text).

    ``ids`` is the best segmentation and ``score`` its log-probability;
    ``runners_up`` lists the scores and ids of the next ``n_best - 1``.
    ``round_trip`` says that decoding ``ids`` gave the text back.  Null and
    empty texts have no ids and score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pieces)
    others = "array<struct<score: double, ids: array<int>>>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(shared.value, n_best)
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.slice(at, 200)
                texts = [t or "" for t in part.column(1).to_pylist()]
                found = codec.encode(texts)
                rest = [r for f in found.runners_up for r in f]
                rest_ids = pa.array(np.concatenate([np.empty(0, np.int32), *(i for _, i in rest)]))
                rest = pa.StructArray.from_arrays(
                    [pa.array([s for s, _ in rest], pa.float64()), _lists(rest_ids, np.cumsum([len(i) for _, i in rest], dtype=np.int64))], ["score", "ids"]
                )
                back = [codec.decode(i) for i in np.split(found.ids, found.ends[:-1])]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        _lists(pa.array(found.ids), found.ends),
                        pa.array(found.scores),
                        _lists(rest, np.cumsum([*map(len, found.runners_up)])),
                        pa.array([b[1:] == t.encode("utf-8", "surrogatepass") for b, t in zip(back, texts)]),
                    ],
                    ["doc_id", "ids", "score", "runners_up", "round_trip"],
                )

    rows = docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text")
    return rows.mapInArrow(run, f"doc_id long, ids array<int>, score double, runners_up {others}, round_trip boolean")


def decode(encoded: DataFrame, pieces: Pieces) -> DataFrame:
    """``doc_id, text`` from ``doc_id, ids``; null ids give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(pieces)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(shared.value)
        for batch in batches:
            text = [codec.decode(np.array(i or [], np.int32))[1:].decode("utf-8", "replace") for i in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(text, pa.string())], ["doc_id", "text"])

    return encoded.selectExpr("cast(doc_id as long) doc_id", "cast(ids as array<int>) ids").mapInArrow(run, "doc_id long, text string")
