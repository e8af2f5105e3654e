"""Masked pseudo-likelihood: how well each word of a document fits between its neighbours.

Every word is masked in turn and predicted from the two words before and the
two after it, by a small neural network with two levels of output.  The first
level is a softmax over classes: the most frequent words are classes of their
own, all others share a class with words of equal ending.  The second level
divides a class among its words by their frequency.  The network is trained on
all partitions side by side; after each round their weights are averaged.

A network of fixed size cannot remember which rare words go together, so its
prediction is the prior for what the corpus shows about the two words next to
the masked one:

    P(word | neighbour, window) = (pairs + PRIOR * network(word | window)) / (neighbour + PRIOR)

The chance of the word is the mean over both neighbours.  The masked occurrence
itself is left out of all counts, so a word seen nowhere else stays unlikely.
The sum of the logarithms over a text is its pseudo-log-likelihood.

All words and pairs are counted, so the counts grow with the corpus and no
process holds them all.  Texts are coded into chunks.  Each chunk sends its
distinct words and pairs, as hashes with their counts, to the shards that they
fall into; a shard adds up the counts of all chunks and sends back the sums
that each chunk asked for.
"""

from __future__ import annotations

import hashlib
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballpark.llm.shared import texts, written

#: Weight of the network's prediction against the pairs of a neighbour, in occurrences.
PRIOR = 30.0
#: Classes of frequent words, and of endings; the classes of the two edges are seen but never predicted.
FREQUENT, ENDINGS = 128, 128
CLASSES = FREQUENT + ENDINGS
HIDDEN = 24
#: Places of the neighbours; each has its own input weights.
WINDOW = (-2, -1, 1, 2)
#: Each round of training takes one word in ``ROUNDS``, other ones than the rounds before, so that all rounds take in every word.
ROUNDS, BATCH, RATE = 4, 1024, 0.1
#: Words of a chunk, and most hashes of a shard; both fit into a task's memory several times.
CHUNK_WORDS, SHARD_KEYS = 1 << 20, 1 << 22
#: Stand before each text and after the last; no word has a space.
EDGES = (b" 0", b" 1")


def _packed(values: np.ndarray) -> bytes:
    """Number of values and of bytes for each; then, compressed, the lowest bytes of all values, the next ones, and so on."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()
    return (len(values) << 8 | width).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _unpacked(data: bytes) -> np.ndarray:
    size, width = divmod(int.from_bytes(data[:8], "little"), 256)
    values = np.zeros((size, 8), np.uint8)
    if size:
        values[:, :width] = np.frombuffer(pa.decompress(data[8:], size * width, "zstd"), np.uint8).reshape(width, size).T
    return values.view("<i8").ravel()


def _code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunks of texts: ids and sizes of the documents, the words as numbers, and the hash and ending of each number."""
    numbers: defaultdict[bytes, int] = defaultdict()

    def start() -> None:
        numbers.clear()
        numbers.default_factory = numbers.__len__
        for edge in EDGES:
            numbers[edge]

    def out() -> pa.RecordBatch:
        hashes = np.frombuffer(b"".join(hashlib.blake2b(w, digest_size=8).digest() for w in numbers), "<u8")
        endings = bytes(zlib.crc32(w[-2:]) % ENDINGS for w in numbers)
        coded = np.concatenate([*parts, np.arange(2)])
        columns = [pa.array([ids], pa.list_(pa.int64())), pa.array([sizes], pa.list_(pa.int64())), *(pa.array([x], pa.binary()) for x in (_packed(coded), hashes.tobytes(), endings))]
        return pa.RecordBatch.from_arrays(columns, ["ids", "sizes", "words", "hashes", "endings"])

    ids, sizes, parts, length = [], [], [], 0
    start()
    for b in (b.slice(at, 256) for b in batches for at in range(0, b.num_rows, 256)):
        for doc_id, text in zip(b.column(0).to_pylist(), texts(b.column(1))):
            words = text.lower().split()
            ids.append(doc_id), sizes.append(len(words))
            if words:
                parts.append(np.fromiter(map(numbers.__getitem__, [*EDGES, *words]), np.int32, len(words) + 2))
            length += len(words) + 1
            if length >= CHUNK_WORDS:
                yield out()
                ids, sizes, parts, length = [], [], [], 0
                start()
    if ids:
        yield out()


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Words, hashes and endings of each chunk."""
    for b in batches:
        for words, hashes, endings in zip(*(b.column(c).to_pylist() for c in ("words", "hashes", "endings"))):
            yield _unpacked(words), np.frombuffer(hashes, "<u8"), np.frombuffer(endings, np.uint8)


def _classes(hashes: np.ndarray, endings: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Class of each number of a chunk; ``frequent`` has the hashes of frequent words in ascending order."""
    place = np.searchsorted(frequent, hashes)
    own = np.append(frequent, np.uint64(0))[place] == hashes
    classes = np.where(own & (place < len(frequent)), place, FREQUENT + endings.astype(np.int64))
    classes[: len(EDGES)] = CLASSES + np.arange(len(EDGES))
    return classes


class WindowNetwork:
    """Chance of each class between its four neighbours; ``weights`` is one vector with views of its parts."""

    INPUTS = CLASSES + len(EDGES)
    SHAPES = ((len(WINDOW) * INPUTS, HIDDEN), (HIDDEN,), (HIDDEN, CLASSES), (CLASSES,))

    def __init__(self, weights: np.ndarray):
        self.weights = weights
        #: Holds the scores of one batch; a new array for each would take longer than the arithmetic.
        self.scratch = np.empty((0, CLASSES), weights.dtype)
        self.inputs, self.hidden_bias, self.outputs, self.output_bias = self._parts(weights)

    @classmethod
    def _parts(cls, vector: np.ndarray) -> list[np.ndarray]:
        ends = np.cumsum([int(np.prod(s)) for s in cls.SHAPES])
        return [part.reshape(s) for part, s in zip(np.split(vector, ends[:-1]), cls.SHAPES)]

    @classmethod
    def untrained(cls, class_counts: np.ndarray) -> WindowNetwork:
        """Predicts the frequency of each class, whatever stands around it."""
        net = cls(np.zeros(sum(int(np.prod(s)) for s in cls.SHAPES), np.float32))
        net.inputs[:] = np.random.default_rng(0).normal(0, 0.3, net.inputs.shape)
        net.output_bias[:] = np.log((class_counts + 0.01) / (class_counts + 0.01).sum())
        return net

    @classmethod
    def windows(cls, classes: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Rows of the input weights for the neighbours of each place."""
        return np.stack([classes[at + step] + k * cls.INPUTS for k, step in enumerate(WINDOW)])

    def _run(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hidden values; the chance of each class times the total of its row, valid until the next call; the totals."""
        hidden = self.inputs[windows[0]]
        for w in windows[1:]:
            hidden += self.inputs[w]
        hidden += self.hidden_bias
        np.tanh(hidden, out=hidden)
        if len(self.scratch) < len(hidden):
            self.scratch = np.empty((len(hidden), CLASSES), hidden.dtype)
        scores = np.matmul(hidden, self.outputs, out=self.scratch[: len(hidden)])
        scores += self.output_bias
        scores -= scores.max(1, keepdims=True)
        np.exp(scores, out=scores)
        return hidden, scores, scores @ np.ones(CLASSES, scores.dtype)

    def chances(self, windows: np.ndarray, classes: np.ndarray) -> np.ndarray:
        _, parts, total = self._run(windows)
        return parts[np.arange(len(classes)), classes] / total

    def gradient(self, windows: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """Of the mean negative log-chance of ``classes``, for all weights."""
        hidden, error, total = self._run(windows)
        error *= (1 / (total * len(classes)))[:, None]
        error[np.arange(len(classes)), classes] -= 1 / len(classes)
        back = (error @ self.outputs.T) * (1 - hidden * hidden)
        cells = (windows[:, :, None] * HIDDEN + np.arange(HIDDEN)).ravel()
        inputs = np.bincount(cells, np.broadcast_to(back, (len(WINDOW), *back.shape)).ravel(), self.inputs.size)
        return np.concatenate([inputs, back.sum(0), (hidden.T @ error).ravel(), np.ones(len(error), error.dtype) @ error]).astype(self.weights.dtype)


def _turn(words: np.ndarray, turn: int) -> np.ndarray:
    """Places of a chunk whose words a round trains on; every word has its turn in one round."""
    return np.flatnonzero(words >= len(EDGES))[turn::ROUNDS]


def _train(coded: DataFrame, frequent: np.ndarray, net: WindowNetwork) -> WindowNetwork:
    """Every task trains on its own chunks; the mean of all weights, by words trained on, starts the next round."""
    for turn in range(ROUNDS):
        start = net.weights

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            mine, squares, n = WindowNetwork(start.copy()), np.full(len(start), 1e-6, np.float32), 0
            for words, hashes, endings in _chunks(batches):
                classes = _classes(hashes, endings, frequent)[words]
                places = _turn(words, turn)
                steps = -(-len(places) // BATCH)
                for k in range(steps):
                    at = places[k::steps]
                    slope = mine.gradient(mine.windows(classes, at), classes[at])
                    squares += slope * slope
                    mine.weights -= RATE * slope / np.sqrt(squares)
                n += len(places)
            if n:
                yield pa.RecordBatch.from_arrays([pa.array([mine.weights], pa.list_(pa.float32())), pa.array([n], pa.int64())], ["weights", "n"])

        trained = coded.select("words", "hashes", "endings").mapInArrow(run, "weights array<float>, n long")
        mean = trained.select("n", F.posexplode("weights")).groupBy("pos").agg((F.sum(F.col("col") * F.col("n")) / F.sum("n")).alias("mean")).toPandas()
        if len(mean):
            net = WindowNetwork(mean.sort_values("pos")["mean"].to_numpy(np.float32))
    return net


def _keys(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Hashes of 56 bits: of each number of a chunk, and of each two words next to each other."""
    hashed = hashes[words]
    keys = np.concatenate([hashes, hashed[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashed[1:] * np.uint64(0xC2B2AE3D27D4EB4F)])
    pairs = keys[len(hashes) :]
    pairs ^= pairs >> np.uint64(31)
    pairs *= np.uint64(0xBF58476D1CE4E5B9)
    pairs ^= pairs >> np.uint64(29)
    keys >>= np.uint64(8)
    keys &= ~np.uint64(1)
    keys[len(EDGES) : len(hashes)] |= np.uint64(1)  # odd hashes are words
    return keys


def _add_up(asked: pa.Table) -> pa.Table:
    """The sums over all chunks of what each chunk asked of a shard."""
    keys = [np.cumsum(_unpacked(k)) for k in asked["steps"].to_pylist()]
    distinct, places = np.unique(np.concatenate(keys), return_inverse=True)
    sums = np.bincount(places, np.concatenate([_unpacked(n) for n in asked["counts"].to_pylist()]), len(distinct)).astype(np.int64)
    found = [_packed(sums[p]) for p in np.split(places, np.cumsum([*map(len, keys)])[:-1])]
    return pa.table({"chunk": asked["chunk"], "shard": asked["shard"], "counts": pa.array(found, pa.binary())})


def _log_chances(words: np.ndarray, classes: np.ndarray, counts: np.ndarray, pairs: np.ndarray, net: WindowNetwork, class_sizes: np.ndarray) -> np.ndarray:
    """Log-probability of each word of a chunk between its neighbours; 0 for edges.

    ``class_sizes`` has, for each class, its occurrences and its distinct words.
    """
    # What depends on a word alone is worked out once for each distinct word.
    first = len(EDGES)
    occurrences, distinct = class_sizes[:, classes[first:]]
    within = np.concatenate([np.zeros(first), PRIOR * (counts[first:] - 0.5) / (occurrences - 1 + distinct / 2)])
    weight = counts - 1 + PRIOR
    logs, classes = np.zeros(len(words)), classes[words]
    places = np.flatnonzero(words >= len(EDGES))
    for start in range(0, len(places), BATCH):
        at = places[start : start + BATCH]
        prior = within[words[at]] * net.chances(net.windows(classes, at), classes[at])
        before, after = ((pairs[pair] - 1 + prior) / weight[words[neighbour]] for pair, neighbour in ((at - 1, at - 1), (at, at + 1)))
        logs[at] = np.log((before + after) / 2)
    return logs


def _frequent_words(coded: DataFrame) -> np.ndarray:
    """Hashes of the most frequent words, ascending, from the most frequent ones of each chunk."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, hashes, _ in _chunks(batches):
            counts = np.bincount(words, minlength=len(hashes))[len(EDGES) :]
            top = np.argsort(-counts, kind="stable")[: 8 * FREQUENT]
            yield pa.RecordBatch.from_arrays([pa.array(hashes[len(EDGES) :][top].view(np.int64)), pa.array(counts[top])], ["word", "n"])

    found = coded.select("words", "hashes", "endings").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return np.sort(np.array([r.word for r in found.orderBy(F.desc("n"), "word").limit(FREQUENT).collect()], np.int64).view(np.uint64))


def _class_sizes(coded: DataFrame, frequent: np.ndarray) -> np.ndarray:
    """Occurrences and (to about 2 %) distinct words of each class in the corpus."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, hashes, endings in _chunks(batches):
            columns = _classes(hashes, endings, frequent), hashes.view(np.int64), np.bincount(words, minlength=len(hashes))
            yield pa.RecordBatch.from_arrays([pa.array(c[len(EDGES) :]) for c in columns], ["class", "word", "n"])

    sizes = np.zeros((2, CLASSES))
    found = coded.select("words", "hashes", "endings").mapInArrow(run, "class long, word long, n long")
    for r in found.groupBy("class").agg(F.sum("n").alias("n"), F.approx_count_distinct("word", 0.02).alias("words")).collect():
        sizes[:, r["class"]] = r.n, r.words
    return sizes


def score_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, log_likelihood, n_words, mean_log_likelihood`` for every row, from whole texts and a model of all texts.

    Null texts and texts without words have 0 words and score 0.  Repeated rows
    are documents of their own, and make their words likelier.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    coded = rows.mapInArrow(_code, "ids array<long>, sizes array<long>, words binary, hashes binary, endings binary")
    coded = written(coded.withColumn("chunk", F.monotonically_increasing_id()), "coded-texts")
    frequent = _frequent_words(coded)
    class_sizes = _class_sizes(coded, frequent)
    net = _train(coded, frequent, WindowNetwork.untrained(class_sizes[0]))
    shards = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), int(class_sizes[0].sum()) // SHARD_KEYS)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for chunk, words, hashes in zip(*(c.to_pylist() for c in b.columns)):
                words, hashes = _unpacked(words), np.frombuffer(hashes, "<u8")
                each = _keys(words, hashes)
                keys, counts = np.unique(each, return_counts=True)
                counts[np.searchsorted(keys, each[: len(hashes)])] = np.bincount(words[: -len(EDGES)], minlength=len(hashes))
                asked, first = np.unique((keys >> np.uint64(24)) * np.uint64(shards) >> np.uint64(32), return_index=True)
                parts = [*zip(first, [*first[1:], len(keys)])]
                columns = [
                    pa.array([chunk] * len(asked), pa.int64()), pa.array(asked.astype(np.int32)),
                    pa.array([_packed(np.diff(keys[a:z], prepend=np.uint64(0))) for a, z in parts], pa.binary()), pa.array([_packed(counts[a:z]) for a, z in parts], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["chunk", "shard", "steps", "counts"])

    asked = coded.select("chunk", "words", "hashes").mapInArrow(ask, "chunk long, shard int, steps binary, counts binary")
    sums = asked.groupBy("shard").applyInArrow(_add_up, "chunk long, shard int, counts binary")

    def score(chunk: pa.Table, found: pa.Table) -> pa.Table:
        ids, sizes = chunk["ids"][0], np.array(chunk["sizes"][0].as_py(), np.int64)
        words, hashes, endings = next(_chunks(iter(chunk.to_batches())))
        places = np.unique(_keys(words, hashes), return_inverse=True)[1]
        counts = np.concatenate([_unpacked(n) for n in found.sort_by("shard")["counts"].to_pylist()])[places]
        logs = _log_chances(words, _classes(hashes, endings, frequent), counts[: len(hashes)], counts[len(hashes) :], net, class_sizes)
        scores, full = np.zeros(len(sizes)), sizes > 0
        if full.any():
            lengths = sizes[full] + len(EDGES)
            scores[full] = np.add.reduceat(logs, np.cumsum(lengths) - lengths)
        return pa.table({"doc_id": ids.values, "log_likelihood": scores, "n_words": sizes})

    scored = coded.groupBy("chunk").cogroup(sums.groupBy("chunk")).applyInArrow(score, "doc_id long, log_likelihood double, n_words long")
    return scored.withColumn("mean_log_likelihood", F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words")).otherwise(F.lit(0.0)))
