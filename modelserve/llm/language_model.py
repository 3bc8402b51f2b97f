"""A gated recurrent language model that scores whole documents.

Words are counted over the whole training corpus.  The most frequent words are
classes of their own, all others share a class with words of the same ending and a
similar rank.  A small gated recurrent network reads the classes of a document.  Its
state predicts the next class by a softmax, and the word by a second softmax over the
words of that class.  Only words beyond the ``MODELLED_WORDS`` most frequent ones, too
rare to learn weights for, are weighed by their smoothed share of the counts in their
class.

Training is truncated backpropagation through time in numpy.  A bounded sample of
``WARM_DOCUMENTS`` gives all tasks the same start; then every task passes over all
its training documents, and the weights are averaged by the tokens seen.  State is
carried from window to window to the end of each document, in training and scoring.

The ``FREQUENT_WORDS`` most frequent words at most are sent to the tasks.  The counts
of the others are joined, so a vocabulary may have any size.

Defined cases: a null or empty text is an end token alone.  Without any training
document all words are unknown and classes are equally likely at first.  Otherwise
training starts from the counts of classes and words.
"""

from __future__ import annotations

import heapq
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelserve.llm.storage import stored
from modelserve.llm.text import lower_words

END = b"\n"  # never a word, as words hold no white space
SMOOTHING = 0.1
FREQUENT_WORDS = 300_000
OWN_CLASSES = 48
ENDINGS = 32
BANDS = (2_048, 8_192, 18_432, 32_768)  # ranks; common words get the small classes
MODELLED_WORDS = BANDS[-1]
RARE_CLASSES = OWN_CLASSES + ENDINGS * len(BANDS)  # the first of the classes of rare words
CLASSES = RARE_CLASSES + ENDINGS
HIDDEN = 16
LANES = 256
WINDOW = 16
WARM_DOCUMENTS = 400
WARM_STEPS = 300
RATE = 0.004
WORD_RATE = 0.1
WORD_ROWS = 4096
WEIGHTS_AT_ONCE = 8192
WINDOWS_AT_ONCE = 16
WORDS_AT_ONCE = 1_000_000
TOKENS_AT_ONCE = 4_000_000  # enough to fill all lanes beside a long document


def _ending(word: bytes) -> int:
    return zlib.crc32(word[-2:]) % ENDINGS


class WordNetwork:
    """A gated recurrent unit over word classes with softmaxes on the next class and word.

    Words are given by codes that number them class by class; ``counts`` has the
    smoothed count of each code and ``classes`` its class, in ascending order.
    """

    def __init__(self, counts: np.ndarray, classes: np.ndarray) -> None:
        random = np.random.default_rng(0)
        totals = np.bincount(classes, counts, CLASSES)
        self.classes = np.append(classes, CLASSES)  # the last one is for the code -1
        self.starts = np.searchsorted(classes, np.arange(CLASSES + 1))
        words = np.zeros((len(counts), HIDDEN + 1))
        words[:, HIDDEN] = np.log(counts / totals[classes])
        weights = {
            # The last row is the input before the first word.
            "read": random.normal(0, 0.1, (CLASSES + 1, 3 * HIDDEN)),
            "turn": random.normal(0, HIDDEN**-0.5, (HIDDEN, 3 * HIDDEN)),
            "tell": np.zeros((HIDDEN, CLASSES)),
            "bias": np.log(np.maximum(totals, SMOOTHING))[None],
        }
        self.moments = {name: [np.zeros(v.shape, np.float32) for _ in range(2)] for name, v in weights.items()}
        self.w = {name: value.astype(np.float32) for name, value in (weights | {"words": words}).items()}
        self.squares = np.ones((len(counts), 1), np.float32)
        self.steps = 0

    def flat(self) -> np.ndarray:
        return np.concatenate([value.ravel() for value in self.w.values()])

    def set_flat(self, flat: np.ndarray) -> None:
        at = 0
        for name, value in self.w.items():
            self.w[name] = flat[at : at + value.size].reshape(value.shape).astype(np.float32)
            at += value.size

    def forward(self, inputs: np.ndarray, state: np.ndarray, trace: list | None = None) -> tuple:
        """States after each step of a window of inputs (steps, lanes), and the last one."""
        states = np.empty((*inputs.shape, HIDDEN), np.float32)
        read, turn = self.w["read"], self.w["turn"]
        for t, now in enumerate(inputs):
            state = state * (now != CLASSES)[:, None]  # a document starts afresh
            x, u = read[now], state @ turn
            gates = 1 / (1 + np.exp(-(x[:, : 2 * HIDDEN] + u[:, : 2 * HIDDEN])))
            keep, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
            new = np.tanh(x[:, 2 * HIDDEN :] + reset * u[:, 2 * HIDDEN :])
            if trace is not None:
                trace.append((state, keep, reset, new, u[:, 2 * HIDDEN :]))
            state = new + keep * (state - new)
            states[t] = state
        return states, state

    def log_probabilities(self, states: np.ndarray, targets: np.ndarray) -> tuple:
        """Natural log probability of each target class, and the softmax itself."""
        logits = states.reshape(-1, HIDDEN) @ self.w["tell"] + self.w["bias"]
        logits -= logits.max(1, keepdims=True)
        chosen = logits[np.arange(len(logits)), np.maximum(targets.ravel(), 0)]
        np.exp(logits, out=logits)
        total = logits.sum(1)
        return chosen - np.log(total), logits, total

    def _by_class(self, states: np.ndarray, codes: np.ndarray) -> Iterator[tuple]:
        """For each class of several words: its codes, the rows with a word of it, their
        states with a one for the bias, the places of their words in the class, and logits."""
        order = np.argsort(codes, kind="stable")
        bounds = np.searchsorted(codes[order], self.starts)
        several = (np.diff(self.starts) > 1) & (np.diff(bounds) > 0)
        padded = np.ones((len(states), HIDDEN + 1), np.float32)
        padded[:, :HIDDEN] = states
        for c in np.flatnonzero(several).tolist():
            own = slice(self.starts[c], self.starts[c + 1])
            for at in range(bounds[c], bounds[c + 1], WORD_ROWS):
                rows = order[at : min(at + WORD_ROWS, bounds[c + 1])]
                told = padded[rows]
                logits = told @ self.w["words"][own].T
                logits -= logits.max(1, keepdims=True)
                yield own, rows, told, codes[rows] - own.start, logits

    def log_in_class(self, states: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Natural log probability of each word among those of its class."""
        found = np.zeros(len(codes))
        for _, rows, _, places, logits in self._by_class(states, codes):
            chosen = logits[np.arange(len(rows)), places]
            found[rows] = chosen - np.log(np.exp(logits, out=logits).sum(1))
        return found

    def _learn_words(self, states: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """A step of the words' weights; returns the gradient of the states."""
        back = np.zeros_like(states)
        for own, rows, told, places, wrong in self._by_class(states, codes):
            np.exp(wrong, out=wrong)
            wrong /= wrong.sum(1, keepdims=True)
            wrong[np.arange(len(rows)), places] -= 1
            words, squares = self.w["words"][own], self.squares[own]
            back[rows] = wrong @ words[:, :HIDDEN]
            grad = wrong.T @ told
            squares += np.einsum("ij,ij->i", grad, grad)[:, None] / (HIDDEN + 1)
            grad *= WORD_RATE / np.sqrt(squares)
            words -= grad
        return back

    def learn(self, read_codes: np.ndarray, codes: np.ndarray, state: np.ndarray) -> np.ndarray:
        """One window of truncated backpropagation; returns the state to carry on."""
        trace: list = []
        inputs, targets = self.classes[read_codes], np.where(codes < 0, -1, self.classes[codes])
        states, last = self.forward(inputs, state, trace)
        _, wrong, total = self.log_probabilities(states, targets)
        wrong /= total[:, None]
        real = targets.ravel() >= 0
        wrong[np.arange(len(wrong)), np.maximum(targets.ravel(), 0)] -= 1
        wrong *= (real / max(1, real.sum()))[:, None]
        wrong = wrong.astype(np.float32)
        grads = {name: np.zeros_like(self.w[name]) for name in self.moments}
        grads["tell"] = states.reshape(-1, HIDDEN).T @ wrong
        grads["bias"] = wrong.sum(0, keepdims=True)
        told = wrong @ self.w["tell"].T
        told += self._learn_words(states.reshape(-1, HIDDEN), codes.ravel()) / np.float32(max(1, real.sum()))
        told = told.reshape(states.shape)
        back = np.zeros_like(state)
        changes = np.empty((*inputs.shape, 3 * HIDDEN), np.float32)
        for t in range(len(inputs) - 1, -1, -1):
            before, keep, reset, new, u_new = trace[t]
            back = back + told[t]
            d_new = back * (1 - keep) * (1 - new * new)
            d_keep = back * (before - new) * keep * (1 - keep)
            d_reset = d_new * u_new * reset * (1 - reset)
            changes[t] = np.concatenate([d_keep, d_reset, d_new], 1)
            d_u = np.concatenate([d_keep, d_reset, d_new * reset], 1)
            grads["turn"] += before.T @ d_u
            back = (back * keep + d_u @ self.w["turn"].T) * (inputs[t] != CLASSES)[:, None]
        order = np.argsort(inputs, axis=None, kind="stable")
        read = inputs.ravel()[order]
        starts = np.flatnonzero(np.diff(read, prepend=-1))
        grads["read"][read[starts]] = np.add.reduceat(changes.reshape(-1, 3 * HIDDEN)[order], starts)
        self._step(grads)
        return last

    def _step(self, grads: dict[str, np.ndarray]) -> None:
        """An Adam step."""
        self.steps += 1
        for name, grad in grads.items():
            mean, square = self.moments[name]
            mean += 0.1 * (grad - mean)
            square += 0.01 * (grad * grad - square)
            step = mean / (1 - 0.9**self.steps)
            self.w[name] -= RATE * step / (np.sqrt(square / (1 - 0.99**self.steps)) + 1e-8)


def _in_lanes(sequences: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Windows of (inputs, targets, owners), documents laid end to end in even lanes.

    An input of -1 starts a document, a target of -1 is padding; owners are positions
    in ``sequences``.
    """
    total, longest = sum(map(len, sequences)), max(map(len, sequences))
    lanes = [(0, lane, []) for lane in range(max(1, min(LANES, total // longest)))]
    for i in sorted(range(len(sequences)), key=lambda i: -len(sequences[i])):
        length, lane, members = lanes[0]
        members.append(i)
        heapq.heapreplace(lanes, (length + len(sequences[i]), lane, members))
    steps = max(length for length, _, _ in lanes)
    inputs = np.full((steps, len(lanes)), -1, np.int32)
    targets = np.full((steps, len(lanes)), -1, np.int32)
    owners = np.zeros((steps, len(lanes)), np.int32)
    for column, (_, _, members) in enumerate(lanes):
        at = 0
        for i in members:
            end = at + len(sequences[i])
            targets[at:end, column] = sequences[i]
            inputs[at + 1 : end, column] = sequences[i][:-1]
            owners[at:end, column] = i
            at = end
    for at in range(0, steps, WINDOW):
        yield inputs[at : at + WINDOW], targets[at : at + WINDOW], owners[at : at + WINDOW]


def _large_groups(read: Iterable[tuple[np.ndarray, tuple]]) -> Iterator[tuple[list, list]]:
    """Lists of code sequences, and of what belongs to each, of bounded size."""
    sequences, others, size = [], [], 0
    for codes, other in read:
        sequences.append(codes)
        others.append(other)
        size += len(codes)
        if size >= TOKENS_AT_ONCE:
            yield sequences, others
            sequences, others, size = [], [], 0
    if sequences:
        yield sequences, others


def train(network: WordNetwork, read: Iterable[tuple[np.ndarray, tuple]]) -> int:
    """Pass over code sequences once; returns the tokens seen."""
    tokens = 0
    for sequences, _ in _large_groups(read):
        state = None
        for inputs, targets, _ in _in_lanes(sequences):
            if state is None:
                state = np.zeros((inputs.shape[1], HIDDEN), np.float32)
            state = network.learn(inputs, targets, state)
        tokens += sum(map(len, sequences))
    return tokens


def log10_of(network: WordNetwork, sequences: list[np.ndarray]) -> np.ndarray:
    """For each code sequence, log10 of its whole probability."""
    found, state, waiting = np.zeros(len(sequences)), None, []

    def add_words() -> None:
        states, codes, owners = map(np.concatenate, zip(*waiting, strict=True))
        found[:] += np.bincount(owners, network.log_in_class(states, codes), len(sequences))
        waiting.clear()

    for inputs, codes, owners in _in_lanes(sequences):
        if state is None:
            state = np.zeros((inputs.shape[1], HIDDEN), np.float32)
        states, state = network.forward(network.classes[inputs], state)
        logs = network.log_probabilities(states, network.classes[codes] % CLASSES)[0]
        real = codes.ravel() >= 0
        found += np.bincount(owners.ravel()[real], logs[real], len(sequences))
        waiting.append((states.reshape(-1, HIDDEN)[real], codes.ravel()[real], owners.ravel()[real]))
        if len(waiting) == WINDOWS_AT_ONCE:
            add_words()
    if waiting:
        add_words()
    return found / np.log(10)


class Vocabulary:
    """Codes and counts of the frequent words.

    ``rare`` has the smoothed counts of the words that are not modelled, by ending.
    Each of these endings has one code, the last ones of all.
    """

    def __init__(self, frequent: list[tuple[bytes, int]], rare: np.ndarray) -> None:
        self.place = {word: i for i, (word, _) in enumerate(frequent)}
        self.counts = np.array([count for _, count in frequent] + [0]) + SMOOTHING
        self.logs = np.log10(self.counts)
        self.rare_logs = np.log10(rare)
        modelled = min(len(frequent), MODELLED_WORDS)
        endings = np.array([_ending(word) for word, _ in frequent] + [0])
        ranks = np.arange(modelled)
        classes = OWN_CLASSES + np.searchsorted(BANDS, ranks, "right") * ENDINGS + endings[:modelled]
        classes[:OWN_CLASSES] = ranks[:OWN_CLASSES]
        order = np.argsort(classes, kind="stable")
        self.first_rare = modelled
        self.codes = (modelled + endings).astype(np.int32)
        self.codes[order] = ranks
        self.code_counts = np.append(self.counts[order], rare)
        self.code_classes = np.append(classes[order], RARE_CLASSES + np.arange(ENDINGS))

    def network(self) -> WordNetwork:
        return WordNetwork(self.code_counts, self.code_classes)

    def read(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """Places of the words, -1 where not frequent, their codes, and the words without a place."""
        places = np.fromiter(map(self.place.get, words, repeat(-1)), np.int32, len(words))
        codes, others = self.codes[places], []
        for i in np.flatnonzero(places < 0):
            others.append(words[i])
            codes[i] = self.first_rare + _ending(words[i])
        return places, codes, others

    def log10_of_counts(self, places: np.ndarray, codes: np.ndarray) -> float:
        """The part of the words' summed log counts that the network's softmaxes replace."""
        rare = codes >= self.first_rare
        return self.logs[places[~rare]].sum() + self.rare_logs[codes[rare] - self.first_rare].sum()


def _groups(batches: Iterable[pa.RecordBatch], name: str = "text") -> Iterator[tuple[pa.RecordBatch, list]]:
    """Slices of the batches with the words of their texts, of bounded size."""
    for batch in batches:
        first, texts, size = 0, [], 0
        for i, text in enumerate(batch[name]):
            texts.append([*lower_words(text.as_py()), END])
            size += len(texts[-1])
            if size >= WORDS_AT_ONCE or i + 1 == batch.num_rows:
                yield batch.slice(first, i + 1 - first), texts
                first, texts, size = i + 1, [], 0


def _codes(batches: Iterable[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[tuple[np.ndarray, tuple]]:
    return ((vocabulary.read(words)[1], ()) for _, texts in _groups(batches) for words in texts)


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, count) over all documents; words are binary, the end of a text included."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for _, texts in _groups(batches):
            for words in texts:
                counts.update(words)
            if len(counts) > WORDS_AT_ONCE:
                yield from _count_batches(counts)
                counts.clear()
        yield from _count_batches(counts)

    counted = docs.select("text").mapInArrow(count, "word binary, count bigint")
    return counted.groupBy("word").agg(F.sum("count").alias("count"))


def _count_batches(counts: Counter) -> Iterator[pa.RecordBatch]:
    table = pa.table({"word": pa.array(counts.keys(), pa.binary()), "count": pa.array(counts.values(), pa.int64())})
    yield from table.to_batches(100_000)


def _frequent(vocabulary: DataFrame) -> list[tuple[bytes, int]]:
    """The words above the lowest count that at most ``FREQUENT_WORDS`` words reach."""
    width = F.floor(F.log2("count") * 8).cast("int")
    reached, least = 0, None
    for step, n in sorted(vocabulary.groupBy(width.alias("step")).count().collect(), reverse=True):
        reached += n
        if reached > FREQUENT_WORDS:
            break
        least = step
    if least is None:
        return []
    rows = vocabulary.where(width >= least).collect()
    return sorted(((bytes(r["word"]), r["count"]) for r in rows), key=lambda x: (-x[1], x[0]))


def _rare_counts(vocabulary: DataFrame, frequent: list[tuple[bytes, int]]) -> np.ndarray:
    """Smoothed counts of the words not modelled, by ending, with room for one unknown word."""
    totals = np.full(ENDINGS, SMOOTHING)
    ending = (F.crc32(F.substring("word", -2, 2)) % ENDINGS).cast("int")
    sums = vocabulary.groupBy(ending.alias("ending")).agg(F.sum("count"), F.count("*"))
    for ending, count, words in sums.collect():
        totals[ending] += count + SMOOTHING * words
    for word, count in frequent[:MODELLED_WORDS]:
        totals[_ending(word)] -= count + SMOOTHING
    return np.maximum(totals, SMOOTHING)


def _averaged(weights: DataFrame) -> np.ndarray | None:
    """The mean of the tasks' weights by tokens, from rows (part, tokens, weights)."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict = {}
        for batch in batches:
            for part, tokens, own in zip(*batch.columns, strict=True):
                n, total = sums.get(part.as_py(), (0, 0))
                sums[part.as_py()] = n + tokens.as_py(), total + own.values.to_numpy().astype(np.float64) * tokens.as_py()
        for part, (n, total) in sums.items():
            yield pa.record_batch([pa.array([part], pa.int32()), pa.array([total / n])], ["part", "weights"])

    table = weights.repartition("part").mapInArrow(add, "part int, weights array<double>").toArrow()
    parts = table.sort_by("part")["weights"].combine_chunks()
    return parts.flatten().to_numpy() if len(parts) else None


def trained(docs: DataFrame, frequent: list[tuple[bytes, int]], rare: np.ndarray) -> np.ndarray:
    """The weights of a network trained on all ``docs``, one pass in every task."""
    spark = docs.sparkSession
    vocabulary = Vocabulary(frequent, rare)
    network = vocabulary.network()
    sample = docs.select("text").limit(WARM_DOCUMENTS).toArrow().to_batches()
    known = list(_codes(sample, vocabulary))
    while known and network.steps < WARM_STEPS:
        train(network, known)
    shared = spark.sparkContext.broadcast((frequent, rare, network.flat()))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, rare, start = shared.value
        vocabulary = Vocabulary(frequent, rare)
        network = vocabulary.network()
        network.set_flat(start)
        tokens = train(network, _codes(batches, vocabulary))
        flat = network.flat()
        for part, at in enumerate(range(0, len(flat) if tokens else 0, WEIGHTS_AT_ONCE)):
            own = pa.array([flat[at : at + WEIGHTS_AT_ONCE]], pa.list_(pa.float32()))
            yield pa.record_batch(
                [pa.array([part], pa.int32()), pa.array([tokens], pa.int64()), own], ["part", "tokens", "weights"]
            )

    weights = _averaged(docs.select("text").mapInArrow(learn, "part int, tokens bigint, weights array<float>"))
    return network.flat() if weights is None else weights.astype(np.float32)


def score(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score every document by a model of those that are not held out.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``,
    ``base_score`` (smoothed word frequencies alone) and ``score``, both log10
    probabilities of the whole text.
    """
    spark = docs.sparkSession
    training = docs.where(~held_out)
    vocabulary = stored(word_counts(training), "vocabulary")
    n_words, n_tokens = vocabulary.agg(F.count("*"), F.coalesce(F.sum("count"), F.lit(0))).first()
    frequent = _frequent(vocabulary)
    rare_counts = _rare_counts(vocabulary, frequent)
    weights = trained(training, frequent, rare_counts)
    shared = spark.sparkContext.broadcast((frequent, rare_counts, weights))

    names = ["doc_id", "held_out", "n_tokens", "n_frequent", "frequent_logs", "context_logs", "rare"]
    rare_words = pa.list_(pa.struct([("word", pa.binary()), ("n", pa.int64())]))
    kinds = [pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), rare_words]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, rare_counts, weights = shared.value
        vocabulary = Vocabulary(frequent, rare_counts)
        network = vocabulary.network()
        network.set_flat(weights)

        def read() -> Iterator[tuple[np.ndarray, tuple]]:
            for batch, texts in _groups(batches):
                ids, held_out = batch["doc_id"].to_pylist(), batch["held_out"].to_pylist()
                for doc_id, out, words in zip(ids, held_out, texts, strict=True):
                    places, codes, rare = vocabulary.read(words)
                    logs = vocabulary.logs[places[places >= 0]].sum()
                    counts = list(Counter(rare).items())
                    yield codes, (doc_id, out, len(words), len(words) - len(rare), logs,
                                  vocabulary.log10_of_counts(places, codes), counts)

        for sequences, rows in _large_groups(read()):
            *columns, replaced, rare = zip(*rows, strict=True)
            logs = log10_of(network, sequences) - np.array(replaced)
            columns = [pa.array(c, k) for c, k in zip((*columns, logs, rare), kinds, strict=True)]
            yield pa.record_batch(columns, names)

    read = docs.select(F.col("doc_id").cast("bigint"), held_out.alias("held_out"), "text").mapInArrow(
        judge,
        "doc_id bigint, held_out boolean, n_tokens bigint, n_frequent bigint, frequent_logs double,"
        " context_logs double, rare array<struct<word: binary, n: bigint>>",
    )
    scored = stored(read.withColumn("row", F.monotonically_increasing_id()), "scored-documents")
    count = F.coalesce("count", F.lit(0))
    rare = (
        scored.select("row", F.inline("rare"))
        .join(vocabulary, "word", "left")
        .groupBy("row")
        .agg(F.sum(F.col("n") * F.log10(count + SMOOTHING)).alias("rare_logs"),
             F.sum(F.when(count > 0, F.col("n")).otherwise(0)).alias("n_rare"))
    )
    logs = F.col("frequent_logs") + F.coalesce("rare_logs", F.lit(0.0))
    norm = F.log10(F.lit(float(n_tokens + SMOOTHING * (n_words + 1))))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(n_tokens).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * norm).alias("base_score"),
        (logs + F.col("context_logs")).alias("score"),
    )
