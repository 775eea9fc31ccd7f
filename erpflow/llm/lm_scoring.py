"""Probabilities of texts under a causal self-attention model of subwords.

Every word is split into the subwords of a public vocabulary.  The model
predicts one subword after another, together with whether it ends its word:
the most frequent of these events each by itself, all others in groups that
follow and precede the same events, with fixed shares in their group.  It has
one attention layer, written in numpy.

The model learns from every text.  Spark splits the texts into parts; in each
round tasks train on their share of a part, and the mean of their models starts
the next round.  A corpus too small for that many steps is gone through again.

A text is scored in windows of 32 subwords that move on by 16.  A window's
second half is predicted from all that precedes it in the window, so each
subword is scored once.

Word counts over the whole corpus complete the model: a word's probability is
a weighted mean of the attention model's and of the word's share in the corpus,
with one added to each count.  All words that the corpus lacks are one outcome
with a count of 0.  The weight is the most likely one
on the last part, before the attention model has learned from it.  The shares alone
give a base score of every text.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erpflow.llm.language_id import fold
from erpflow.llm.tables import stored
from erpflow.llm.words import TextBlock, blocks
from erpflow.sources.store import work_dir

#: Parts of the texts, told apart by their hash so that copies stay together.
PARTS = 8
#: Most frequent words whose counts every task holds.
HEAD_WORDS = 200_000
SINGLE_EVENTS = 112
EVENT_GROUPS = 32
#: Words whose subwords a task remembers.
REMEMBERED_WORDS = 500_000
WIDTH = 32
STRIDE = 16
#: Windows in a training step, steps that any training has at least, and steps of a task in a round.
STEP_WINDOWS = 128
LEAST_STEPS = 1200
TASK_STEPS = 100
#: Bins for each power of ten of the ratio between a word's two probabilities.
RATIO_BINS = 50
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def load_subwords(path: str) -> tiktoken.Encoding:
    """A byte-pair vocabulary from a file of ranks."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("subwords", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def word_events(words: list[str], subwords: tiktoken.Encoding) -> tuple[np.ndarray, np.ndarray]:
    """Events of each word (2 * subword, one more for the last) and the words' bounds."""
    ids = [subwords.encode_ordinary(w) for w in words]
    bounds = np.cumsum([0, *map(len, ids)])
    events = 2 * np.fromiter(chain.from_iterable(ids), np.int64, bounds[-1])
    events[bounds[1:][np.diff(bounds) > 0] - 1] += 1
    return events, bounds


class Speller:
    """Events of the words of text blocks; remembers the words it has split."""

    def __init__(self, subwords: tiktoken.Encoding):
        self.subwords = subwords
        self._forget()

    def _forget(self) -> None:
        self.place: dict[int, int] = {}
        self.events, self.bounds = np.zeros(0, np.int64), np.zeros(1, np.int64)

    def find(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """Where each word's events begin in ``events``, and their number."""
        if len(self.place) > REMEMBERED_WORDS:
            self._forget()
        unique, first, inverse = np.unique(block.hash, return_index=True, return_inverse=True)
        place = np.fromiter(map(self.place.get, unique.tolist(), repeat(-1)), np.int64, len(unique))
        new = np.flatnonzero(place < 0)
        if len(new):
            events, bounds = word_events(_lower(block, first[new]), self.subwords)
            place[new] = len(self.place) + np.arange(len(new))
            self.place.update(zip(unique[new].tolist(), place[new].tolist()))
            self.bounds = np.concatenate([self.bounds, self.bounds[-1] + bounds[1:]])
            self.events = np.concatenate([self.events, events])
        place = place[inverse]
        return self.bounds[place], self.bounds[place + 1] - self.bounds[place]

    def texts(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Events of each row with an end (-1) after them, the rows' bounds, and the bounds of the words without ends."""
        begin, size = self.find(block)
        starts = np.concatenate([[0], np.cumsum(size)])
        rows = np.repeat(np.arange(len(block)), np.diff(block.bounds))
        bounds = starts[block.bounds] + np.arange(len(block) + 1)
        events = np.full(bounds[-1], -1)
        events[np.arange(starts[-1]) + np.repeat(rows, size)] = self.events[np.arange(starts[-1]) + np.repeat(begin - starts[:-1], size)]
        return events, bounds, starts


@dataclass
class AttentionModel:
    """``state``, ``query``, ``key`` and ``value`` hold a row for each class as
    input (and the begin of a text, last); ``near`` is added to attention by
    distance; ``out`` and ``bias`` give the next class."""

    state: np.ndarray
    query: np.ndarray
    key: np.ndarray
    value: np.ndarray
    near: np.ndarray
    out: np.ndarray
    bias: np.ndarray

    @classmethod
    def new(cls, classes: int, width: int = WIDTH, seed: int = 5) -> AttentionModel:
        rng = np.random.Generator(np.random.PCG64(seed))
        tables = [rng.standard_normal((classes + 1, width)).astype(np.float32) * s for s in (0.5, 0.2, 0.2, 0.3)]
        return cls(*tables, np.zeros(2 * STRIDE, np.float32), rng.standard_normal((width, classes)).astype(np.float32) * 0.2, np.zeros(classes, np.float32))

    def arrays(self) -> list[np.ndarray]:
        return [self.state, self.query, self.key, self.value, self.near, self.out, self.bias]

    def with_values(self, values: np.ndarray) -> AttentionModel:
        """A model of the same shape whose arrays are parts of ``values``."""
        parts = np.split(values, np.cumsum([a.size for a in self.arrays()])[:-1])
        return AttentionModel(*[p.reshape(a.shape) for p, a in zip(parts, self.arrays())])


_BACK = STRIDE + np.arange(STRIDE)[:, None] - np.arange(2 * STRIDE)[None, :]


def _attended(model: AttentionModel, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Attention of the windows' second halves to all their inputs, before it is made to add up to one.

    ``windows`` holds 32 inputs each; -1 is before the text and never seen.
    Inputs are few classes, so their products are taken from a table.
    Exponentials are taken without shifting them; scores and logits are small.
    """
    classes = len(model.key)
    seen = np.maximum(windows, 0)
    pairs = windows[:, STRIDE:, None] * classes + seen[:, None, :]
    # All pairs are in the table; without "clip" they would be checked one by one.
    attention = np.exp(model.query @ model.key.T).take(pairs, mode="clip")
    attention *= np.where(_BACK >= 0, np.exp(model.near)[np.maximum(_BACK, 0)], 0)
    if windows[:, 0].min(initial=0) < 0:
        attention *= (windows >= 0)[:, None, :]
    return attention, pairs, seen


def _logits(model: AttentionModel, hidden: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What is above zero in ``hidden``, with a last column of ones for the bias, and the logits that follow from it."""
    flat = np.ones((hidden.shape[0] * hidden.shape[1], hidden.shape[2] + 1), hidden.dtype)
    np.maximum(hidden.reshape(len(flat), -1), 0, out=flat[:, :-1])
    return flat, flat @ np.vstack([model.out, model.bias])


def target_logs(model: AttentionModel, windows: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Log probability of one target for each window and place in its second half."""
    attention, _, seen = _attended(model, windows)
    hidden = np.matmul(attention, model.value.take(seen, axis=0))
    hidden /= attention.sum(axis=2, keepdims=True)
    hidden += model.state.take(windows[:, STRIDE:], axis=0)
    logits = _logits(model, hidden)[1]
    wanted = logits[np.arange(len(logits)), targets.ravel()]
    np.exp(logits, out=logits)
    return (wanted - np.log(logits @ np.ones(logits.shape[1], logits.dtype))).reshape(targets.shape)


def _summed_rows(rows: np.ndarray, classes: np.ndarray, like: np.ndarray) -> np.ndarray:
    """Sums of rows by class, in the shape of ``like``."""
    # Short integers are sorted in linear time.
    order = np.argsort(classes.astype(np.uint16), kind="stable")
    sizes = np.bincount(classes, minlength=len(like))
    present = np.flatnonzero(sizes)
    out = np.zeros_like(like)
    out[present] = np.add.reduceat(rows.take(order, axis=0), (np.cumsum(sizes) - sizes)[present])
    return out


def gradients(model: AttentionModel, windows: np.ndarray, targets: np.ndarray) -> tuple[float, list[np.ndarray]]:
    """Mean negative log probability of ``targets`` (-1: none) and its slopes."""
    kind, classes, asked = model.value.dtype, len(model.key), windows[:, STRIDE:]
    attention, pairs, seen = _attended(model, windows)
    attention /= attention.sum(axis=2, keepdims=True)
    value = model.value.take(seen, axis=0)
    hidden = np.matmul(attention, value)
    hidden += model.state.take(asked, axis=0)
    flat, chances = _logits(model, hidden)
    real = np.flatnonzero(targets.ravel() >= 0)
    wanted, n = targets.ravel()[real], max(1, len(real))
    loss = -chances[real, wanted].sum()
    np.exp(chances, out=chances)
    sums = chances @ np.ones(chances.shape[1], kind)
    loss += np.log(sums[real]).sum()
    share = np.zeros((len(flat), 1), kind)
    share[real, 0] = 1 / (n * sums[real])
    chances *= share
    chances[real, wanted] -= kind.type(1 / n)
    d_flat = chances @ model.out.T
    d_flat *= flat[:, :-1] > 0
    d_hidden = d_flat.reshape(hidden.shape)
    d_value = np.matmul(attention.transpose(0, 2, 1), d_hidden).reshape(-1, hidden.shape[2])
    d_attention = np.matmul(d_hidden, value.transpose(0, 2, 1))
    d_attention -= (attention * d_attention).sum(axis=2, keepdims=True)
    d_attention *= attention
    d_pairs = np.bincount(pairs.ravel(), d_attention.ravel(), classes * classes).astype(kind).reshape(classes, classes)
    d_near = np.bincount(np.maximum(_BACK, 0).ravel(), d_attention.sum(axis=0).ravel(), len(model.near)).astype(kind)
    d_state, d_value = _summed_rows(d_flat, asked.ravel(), model.state), _summed_rows(d_value, seen.ravel(), model.value)
    return float(loss / n), [d_state, d_pairs @ model.key, d_pairs.T @ model.query, d_value, d_near, flat[:, :-1].T @ chances, chances.sum(axis=0)]


def make_windows(classes: np.ndarray, bounds: np.ndarray, begin: int) -> tuple[np.ndarray, np.ndarray]:
    """Inputs and targets of all windows of some texts, and where targets lie.

    Returns (windows, positions): a target's position in ``classes``, or -1.
    """
    sizes = np.diff(bounds)
    strides = -(-sizes // STRIDE)
    text = np.repeat(np.arange(len(sizes)), strides)
    first = (np.arange(len(text)) - np.repeat(np.cumsum(strides) - strides, strides)) * STRIDE
    place = first[:, None] + np.arange(-STRIDE, STRIDE)[None, :]
    size = sizes[text][:, None]
    at = np.clip(bounds[text][:, None] + place, 0, max(0, len(classes) - 1))
    # The input at each place is what precedes it; the first one is the begin of the text.
    windows = np.where(place > 0, classes[np.maximum(at - 1, 0)], np.where(place == 0, begin, -1))
    windows = np.where(place <= size, windows, begin)
    positions = np.where(place < size, at, -1)[:, STRIDE:]
    return windows, positions


class Trainer:
    """Trains a copy of an attention model by Adam steps at one rate.

    ``values`` holds all its parameters in a row, so that a step changes them at once."""

    def __init__(self, model: AttentionModel, rate: float):
        self.rate, self.steps, self.windows = rate, 0, 0
        self.values = np.concatenate([a.ravel() for a in model.arrays()])
        self.model = model.with_values(self.values)
        self.mean, self.square = np.zeros_like(self.values), np.zeros_like(self.values)
        self.rng = np.random.Generator(np.random.PCG64(9))

    def learn(self, classes: np.ndarray, bounds: np.ndarray) -> None:
        """Go once through all windows of some texts, in random order."""
        windows, positions = make_windows(classes, bounds, len(self.model.bias))
        targets = np.where(positions >= 0, classes[np.maximum(positions, 0)], -1)
        order = self.rng.permutation(len(windows))
        for i in range(0, len(order), STEP_WINDOWS):
            chosen = order[i : i + STEP_WINDOWS]
            self._step(gradients(self.model, windows[chosen], targets[chosen])[1])
        self.windows += len(windows)

    def _step(self, slopes: list[np.ndarray]) -> None:
        self.steps += 1
        slope = np.concatenate([s.ravel() for s in slopes])
        self.mean += 0.1 * (slope - self.mean)
        self.square += 0.01 * (slope**2 - self.square)
        self.values -= self.rate * (self.mean / (1 - 0.9**self.steps)) / (np.sqrt(self.square / (1 - 0.99**self.steps)) + 1e-8)


def single_events(counts: np.ndarray, n_single: int) -> np.ndarray:
    """Class of each of the most frequent events, -1 for all others."""
    order = np.argsort(-counts, kind="stable")[:n_single]
    order = order[counts[order] > 0]
    classes = np.full(len(counts), -1)
    classes[order] = np.arange(len(order))
    return classes


def group_events(classes: np.ndarray, counts: np.ndarray, near: np.ndarray, near_counts: np.ndarray, n_single: int, n_groups: int) -> tuple[np.ndarray, np.ndarray]:
    """Class of every possible event, and the log10 of its share in the class.

    ``classes`` are those of ``single_events``; the others are grouped by k-means
    over what precedes and follows them, ``near_counts`` of the cells ``near``
    (event by neighbour, as in ``_neighbours``).
    """
    classes, wide = classes.copy(), 2 * (n_single + 2)
    others = np.flatnonzero((classes < 0) & (counts > 0))
    if len(others) > n_groups:
        row = np.full(len(classes), -1)
        row[others] = np.arange(len(others))
        profile = np.zeros((len(others), wide), np.float32)
        profile[row[near // wide], near % wide] = near_counts
        weight = profile.sum(axis=1) + np.float32(1e-3)
        profile += 4 * profile.sum(axis=0) / profile.sum()
        profile /= (weight + 8)[:, None]
        np.sqrt(profile, out=profile)
        chances = weight.astype(float) / weight.sum(dtype=float)
        centres = profile[np.random.Generator(np.random.PCG64(1)).choice(len(others), n_groups, replace=False, p=chances)]
        for _ in range(15):
            group = ((centres**2).sum(axis=1) - 2 * profile @ centres.T).argmin(axis=1)
            for g in np.unique(group):
                mine = group == g
                centres[g] = weight[mine] @ profile[mine] / weight[mine].sum()
        classes[others] = n_single + group
    classes[classes < 0] = n_single + n_groups - 1
    # A small count for each event that could occur.
    smoothed = counts + 0.02
    return classes, np.log10(smoothed / np.bincount(classes, smoothed)[classes])


@dataclass
class TextModel:
    """The attention model, the classes and shares of its events, and the
    frequent words with their counts.
    ``share_weight`` is the weight of a word's share in the corpus.

    ``tokens``, ``kinds`` and ``texts`` count the training texts; the end of a
    text is the last class."""

    attention: AttentionModel
    event_class: np.ndarray
    event_log: np.ndarray
    words: np.ndarray
    counts: np.ndarray
    tokens: int
    kinds: int
    texts: int
    share_weight: float = 0.5

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each word is among the frequent ones, and whether it is one."""
        where = np.minimum(np.searchsorted(self.words, hashes), max(0, len(self.words) - 1))
        return where, self.words[where] == hashes if len(self.words) else np.zeros(len(where), dtype=bool)

    @property
    def outcomes(self) -> int:
        """What all counts add up to, with one added for each known word and one for all others."""
        return self.tokens + self.kinds + 1

    def mixed(self, by_subwords: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Log10 of the weighted mean of both probabilities."""
        share = np.log(self.share_weight * (counts + 1.0) / self.outcomes)
        return np.logaddexp(by_subwords * np.log(10) + np.log(1 - self.share_weight), share) / np.log(10)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes = np.concatenate([np.zeros(0, np.uint64), *(b.hash for b in blocks(batch.column(0)))])
        values, counts = np.unique(hashes, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(counts)], ["word", "count"])


def _lower(block: TextBlock, words: np.ndarray) -> list[str]:
    data = block.data.tobytes().lower()
    return [data[start:end].decode("utf-8", "replace") for start, end in zip(block.start[words].tolist(), block.end[words].tolist())]


def _subwords(vocabulary_ranks) -> tiktoken.Encoding:
    return tiktoken.Encoding("subwords", pat_str=PATTERN, mergeable_ranks=vocabulary_ranks.value, special_tokens={})


def _encoded(vocabulary_ranks):
    """(part, events) of texts, which come with their part."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        speller = Speller(_subwords(vocabulary_ranks))
        for batch in batches:
            for block in blocks(batch.column("text")):
                events, bounds, _ = speller.texts(block)
                lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(events.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([lists, batch.column("part").slice(block.first, len(block))], ["events", "part"])

    return run


def _lists(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """All events of a batch, and the bounds of its texts."""
    bounds = column.offsets.to_numpy().astype(np.int64)
    return column.flatten().to_numpy().astype(np.int64), bounds - bounds[0]


def _event_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(cell, count): how often each event and, as -1, the end occurs, and as -2 the number of windows."""
    for batch in batches:
        events, bounds = _lists(batch.column("events"))
        counts = np.bincount(events + 1)
        cells = np.flatnonzero(counts)
        windows = int((-(-np.diff(bounds) // STRIDE)).sum())
        yield pa.RecordBatch.from_arrays([pa.array([-2, *(cells - 1)], pa.int64()), pa.array([windows, *counts[cells]], pa.int64())], ["cell", "count"])


def _neighbours(sent, n_single: int):
    """(cell, count): what precedes and follows each event that is not a class of its own.

    A cell is the event times twice the number of possible neighbours, plus the neighbour's number.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes, wide = sent.value, n_single + 2
        for batch in batches:
            events = np.concatenate([[-1], _lists(batch.column("events"))[0]])
            own = np.where(events >= 0, classes[events], n_single)
            at = np.flatnonzero(own < 0)
            own[at] = n_single + 1
            cells = np.concatenate([events[at] * 2 * wide + own[at - 1], events[at] * 2 * wide + wide + own[at + 1]]).astype(np.int32)
            cells, counts = np.unique(cells, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(cells.astype(np.int64)), pa.array(counts)], ["cell", "count"])

    return run


def _summed(df: DataFrame, run) -> tuple[np.ndarray, np.ndarray]:
    found = df.mapInArrow(run, "cell long, count long").groupBy("cell").agg(F.sum("count").alias("count")).orderBy("cell").toPandas()
    return found["cell"].to_numpy(np.int64), found["count"].to_numpy(np.int64)


def _trained(sent, rate: float, repeats: int):
    """The parameters of a model trained on the partition's texts, times the number of its windows; that number has place -1."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, event_class = sent.value
        trainer = Trainer(model, rate)
        end = len(model.bias) - 1
        for batch in batches:
            events, bounds = _lists(batch.column("events"))
            classes = np.where(events >= 0, event_class[events], end)
            for _ in range(repeats):
                order = trainer.rng.permutation(len(bounds) - 1)
                # As many texts at once as make some thousand windows.
                sizes = np.diff(bounds)[order]
                for texts in np.split(order, np.flatnonzero(np.diff(np.cumsum(sizes) // (1 << 17))) + 1):
                    own = [classes[bounds[t] : bounds[t + 1]] for t in texts]
                    if own:
                        trainer.learn(np.concatenate(own), np.cumsum([0, *map(len, own)]))
        values = trainer.values.astype(float) * trainer.windows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, len(values))), pa.array(np.append(float(trainer.windows), values))], ["place", "value"])

    return run


def train_round(texts: DataFrame, model: AttentionModel, event_class: np.ndarray, rate: float, repeats: int = 1) -> AttentionModel:
    """The mean of the models that the tasks train on ``texts(events)``, weighted by their windows."""
    sent = texts.sparkSession.sparkContext.broadcast((model, event_class))
    # Decimals add up to the same sum in any order.
    value = F.sum(F.col("value").cast("decimal(38,12)")).cast("double").alias("value")
    found = texts.mapInArrow(_trained(sent, rate, repeats), "place long, value double").groupBy("place").agg(value).orderBy("place").toPandas()
    windows, values = found["value"].iloc[0] if len(found) else 0, found["value"].to_numpy()[1:]
    if not windows:
        return model
    return model.with_values((values / windows).astype(np.float32))


def train_text_model(texts: DataFrame, counts: DataFrame, subwords: tiktoken.Encoding) -> TextModel | None:
    """Train on all ``texts(text)``, with their word ``counts(word, count)``; None if there are no texts."""
    total = texts.count()
    if not total:
        return None
    spark = texts.sparkSession
    ranks = spark.sparkContext.broadcast(subwords._mergeable_ranks)
    tokens, kinds = counts.agg(F.sum("count"), F.count("*")).first()
    texts = texts.withColumn("part", F.pmod(F.xxhash64("text"), F.lit(PARTS)).cast("int"))
    folder, schema = work_dir(spark, "events"), "events array<int>, part int"
    texts.mapInArrow(_encoded(ranks), schema).write.partitionBy("part").parquet(folder)
    encoded = spark.read.schema(schema).parquet(folder)

    cells, seen = _summed(encoded, _event_counts)
    windows, events = int(seen[0]), np.zeros(2 * subwords.n_vocab, np.int64)
    events[cells[2:]] = seen[2:]
    single = single_events(events, SINGLE_EVENTS)
    near = _summed(encoded, _neighbours(spark.sparkContext.broadcast(single), SINGLE_EVENTS))
    event_class, event_log = group_events(single, events, *near, SINGLE_EVENTS, EVENT_GROUPS)
    end = SINGLE_EVENTS + EVENT_GROUPS
    attention = AttentionModel.new(end + 1)
    frequency = np.append(np.bincount(event_class, events, end), total) + 1.0
    attention.bias[:] = np.log(frequency / frequency.sum())

    head = counts.orderBy(F.desc("count"), "word").limit(HEAD_WORDS).toPandas().sort_values("word", key=lambda w: w.to_numpy().view(np.uint64))
    words = head.word.to_numpy().view(np.uint64)
    model = TextModel(attention, event_class, event_log, words, head["count"].to_numpy(), int(tokens or 0) + total, int(kinds) + 1, total)

    steps = windows / STEP_WINDOWS
    repeats = max(1, round(LEAST_STEPS / max(1.0, steps)))
    # The last part is new to the model until the weight is set; few texts are then gone through together.
    rounds = [[p] for p in range(1, PARTS)] + [[0]] if steps > LEAST_STEPS else [list(range(1, PARTS)), list(range(PARTS))]
    for i, parts in enumerate(rounds):
        last = i == len(rounds) - 1
        if last:
            model.share_weight = likeliest_share_weight(texts.where("part = 0"), model, ranks)
        tasks = max(1, int(steps * len(parts) / PARTS / TASK_STEPS))
        again = max(1, repeats // PARTS) if last else repeats
        rate = 0.01 * (1 - 0.95 * (i + 0.5) / len(rounds)) if len(rounds) > 2 else 0.001 if last else 0.005
        model.attention = train_round(encoded.where(F.col("part").isin(parts)).coalesce(tasks), model.attention, event_class, rate, again)
    return model


def _share_ratios(sent, vocabulary_ranks):
    """(cell, count): words by the log10 of their share over their probability under the attention model.

    A text is part of the word counts, so its own words are taken off.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model: TextModel = sent.value
        speller = Speller(_subwords(vocabulary_ranks))
        for batch in batches:
            for block in blocks(batch.column("text")):
                where, frequent = model.find(block.hash)
                spelled, rows = _spelled_words(block, model, speller)[0], block.rows_of_words()
                sizes = np.diff(block.bounds)[rows]
                _, same, own = np.unique(rows * (len(model.words) + 1) + where, return_inverse=True, return_counts=True)
                others = np.where(frequent, np.maximum(model.counts[where] - own[same], 0), 0)
                ratio = np.log10((others + 1.0) / np.maximum(model.outcomes - sizes, 1)) - spelled
                cells, counts = np.unique(np.round(ratio * RATIO_BINS).astype(np.int64), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(counts)], ["cell", "count"])

    return run


def likeliest_share_weight(texts: DataFrame, model: TextModel, vocabulary_ranks) -> float:
    """Weight of word shares that makes ``texts(text)`` most likely."""
    if not len(model.words):
        return 0.5
    cells, counts = _summed(texts.select("text"), _share_ratios(texts.sparkSession.sparkContext.broadcast(model), vocabulary_ranks))
    ratio, weight = 10.0 ** np.clip(cells / RATIO_BINS, -300, 300), 0.5
    for _ in range(50 if len(cells) else 0):
        weight = float(np.average(weight * ratio / (weight * ratio + 1 - weight), weights=counts))
    return float(np.clip(weight, 0.01, 0.99))


def _spelled_words(block: TextBlock, model: TextModel, speller: Speller) -> tuple[np.ndarray, np.ndarray]:
    """Log10 probability of each word, and of each row's end, under the attention model."""
    events, bounds, starts = speller.texts(block)
    end, inner = len(model.attention.bias) - 1, events >= 0
    sequence = np.where(inner, model.event_class[events], end)
    logs = np.where(inner, model.event_log[events], 0)
    windows, positions = make_windows(sequence, bounds, end + 1)
    for i in range(0, len(windows), STEP_WINDOWS):
        places = positions[i : i + STEP_WINDOWS]
        found = target_logs(model.attention, windows[i : i + STEP_WINDOWS], sequence[np.maximum(places, 0)])
        logs[places[places >= 0]] += found[places >= 0] / np.log(10)
    sums = np.concatenate([[0], np.cumsum(logs[inner])])
    return sums[starts[1:]] - sums[starts[:-1]], logs[bounds[1:] - 1]


def _scored(sent, vocabulary_ranks):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model: TextModel | None = sent.value
        speller = Speller(_subwords(vocabulary_ranks))
        for batch in batches:
            parts: list[list] = [[], [], [], [], [], [], []]
            for block in blocks(batch.column("text")):
                where, frequent = model.find(block.hash)
                rows = block.rows_of_words()
                counts = model.counts[where[frequent]]
                spelled, ends = _spelled_words(block, model, speller)
                parts[0].append(np.diff(block.bounds) + 1)
                parts[1].append(np.bincount(rows[frequent], minlength=len(block)) + 1)
                parts[2].append(np.bincount(rows[frequent], np.log10((counts + 1.0) / model.outcomes), len(block)) + np.log10((model.texts + 1.0) / model.outcomes))
                parts[3].append(np.bincount(rows[frequent], model.mixed(spelled[frequent], counts), len(block)) + model.mixed(ends, np.array(model.texts)))
                parts[4].append(block.hash[~frequent].view(np.int64))
                parts[5].append(np.bincount(rows[~frequent], minlength=len(block)))
                parts[6].append(spelled[~frequent])
            joined = [np.concatenate(p) if p else np.zeros(0) for p in parts]
            offsets = np.concatenate([[0], np.cumsum(joined[5])]).astype(np.int32)
            others = pa.StructArray.from_arrays([pa.array(joined[4].astype(np.int64)), pa.array(joined[6])], ["word", "spelled"])
            others = pa.ListArray.from_arrays(pa.array(offsets), others)
            columns = [pa.array(joined[0].astype(np.int64)), pa.array(joined[1].astype(np.int64)), pa.array(joined[2]), pa.array(joined[3]), others]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *columns], ["id", "n_tokens", "n_known", "base_score", "score", "others"])

    return run


def score_texts(docs: DataFrame, training: DataFrame, subwords: tiktoken.Encoding, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every row of ``docs``, learned from ``training``.

    A text's tokens are its words, with A-Z in lower case, and one end.
    Returns the id column, ``n_tokens``, ``n_known`` (tokens that occur in
    ``training``), ``train_tokens`` (all of those), ``base_score`` and ``score``.

    A null text is an empty one, whose only token is the end.  Repeated rows
    stay; other columns are ignored.  Without training texts nothing is known
    and both scores are 0.
    """
    context = docs.sparkSession.sparkContext
    learned = training.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    counts = learned.mapInArrow(_word_counts, "word long, count long").groupBy("word").agg(F.sum("count").alias("count"))
    counts = stored(counts, "word-counts")
    model = train_text_model(learned, counts, subwords)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    if model is None:
        tokens = F.size(F.expr(r"regexp_extract_all(coalesce(text, ''), '[^\\x20\\x09-\\x0D]+', 0)")).cast("long") + 1
        return rows.select(
            F.col("id").alias(id_col), tokens.alias("n_tokens"), F.lit(0).cast("long").alias("n_known"), F.lit(0).cast("long").alias("train_tokens"),
            F.lit(0.0).alias("base_score"), F.lit(0.0).alias("score"),
        )
    run = _scored(context.broadcast(model), context.broadcast(subwords._mergeable_ranks))
    schema = "id long, n_tokens long, n_known long, base_score double, score double, others array<struct<word: long, spelled: double>>"
    scored = stored(rows.mapInArrow(run, schema).withColumn("row", F.monotonically_increasing_id()), "scores")

    # Words that are too rare for every task to hold their counts meet them here.
    others = scored.select("row", F.inline("others")).join(counts, "word", "left")
    share = (F.coalesce("count", F.lit(0)) + 1) / float(model.outcomes)
    mixed = F.pow(F.lit(10.0), "spelled") * (1 - model.share_weight) + share * model.share_weight
    rest = others.groupBy("row").agg(
        F.count("count").alias("more_known"), F.sum(F.log10(share)).alias("more_base"), F.sum(F.log10(mixed)).alias("more_score")
    )
    return scored.join(rest, "row", "left").select(
        F.col("id").alias(id_col),
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("more_base", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("more_score", F.lit(0.0))).alias("score"),
    )


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores of all documents; fold 2 of seven is held out from training."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    held_out = F.coalesce(fold("doc_id", 7) == 2, F.lit(False))
    subwords = load_subwords(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    scores = score_texts(docs, docs.where(~held_out), subwords)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
