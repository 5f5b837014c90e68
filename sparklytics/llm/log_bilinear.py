"""Language-model scores from a log-bilinear neural model.

The model predicts a word's vector as a weighted sum of the vectors of the
words before it and scores each candidate by a dot product. It has two parts.

The first predicts frequent words and groups of the others. Its size grows with
the square root of the vocabulary. Tasks train copies of it on their own
documents by noise-contrastive estimation, and Spark averages the copies after
each round.

The second predicts a word within its group. Spark brings the tokens of each
group together, and one task learns and applies the vectors of the group's
words. So every word of the corpus has a vector of its own, while no task and
not the Spark driver ever holds all of them. The log-probability of a text is
exact and normalised.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from sparklytics.llm.shingles import folded_word_hashes
from sparklytics.llm.text_map import ROWS_AT_ONCE
from sparklytics.session import reliable_checkpoint

END = np.uint64(1)
# A word with at least this share of all tokens is an outcome of the first part, so
# that there are at most 250,000 of them and no group is much larger than the others.
FREQUENT_SHARE = 1 / 250_000
GROUPS_PER_ROOT = 4  # groups for each unit of the square root of the vocabulary
DIMENSIONS = 16
CONTEXT = 2
ROUNDS = 2
BATCH = 2048
TRAINED_AT_ONCE = 16_384
NOISE = 64
NOISE_WORDS = 16
LEARNING_RATE = 0.1
FIRST_STEP = 0.01
COUNTED_AT_ONCE = 2_000_000
BLOCK_ROWS = 10_000
# A changed row of the model as tasks send it.
CHANGE = np.dtype([("row", "i4"), ("amount", "f4"), ("change", "f2", (DIMENSIONS + 1,))])
GROUP_BATCH = 256
GROUP_RATE = 0.1
TOKENS_AT_ONCE = 1_000_000
# A token of a group: its document, word and context, and whether it is only scored.
GROUPED = np.dtype([("row", "i8"), ("key", "u8"), ("context", "i4", (CONTEXT,)), ("held", "?")])
DOCUMENTS_A_BLOCK = 10_000
# What the tokens of some groups add to a document.
ADDED = np.dtype([("row", "i8"), ("sums", "f8", (3,))])
SMOOTHING = 0.1


def token_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit key for each lower-cased word and each end of a text, and the tokens of each text."""
    return folded_word_hashes(texts.to_pylist(), END)


def held_out(doc_id: Column) -> Column:
    """A stable tenth of all documents that no count and no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 10 == 0, F.lit(True))


def count_tokens(docs: DataFrame, text_col: str) -> DataFrame:
    """How often each token occurs (``key``, ``n``); tasks add up before the shuffle."""
    schema = pa.schema([("key", pa.int64()), ("n", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def flush() -> pa.RecordBatch:
            keys, counts = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(keys.view("i8")), pa.array(counts)],
                                              schema=schema)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                held.append(token_keys(batch.column(0).slice(start, ROWS_AT_ONCE))[0])
                size += len(held[-1])
                if size >= COUNTED_AT_ONCE:
                    yield flush()
                    held, size = [], 0
        if held:
            yield flush()

    return (docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"))
            .mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")))


@dataclass
class Model:
    """Frequent words and groups of other words, by falling share and cut into classes."""

    keys: np.ndarray     # sorted keys of the frequent words
    places: np.ndarray   # outcome of each key, then that of each group
    starts: np.ndarray   # first outcome of each class, then the number of outcomes
    shares: np.ndarray   # share of each class
    weights: np.ndarray  # rows of the four tables below, each a vector and a bias
    _index: pd.Index | None = field(default=None, init=False, repr=False)

    @classmethod
    def start(cls, keys: np.ndarray, unigram: np.ndarray) -> Model:
        """A model that predicts ``unigram``: the shares of ``keys``, then those of the groups."""
        order, size = np.argsort(-unigram, kind="stable"), len(unigram)
        places = np.empty(size, "i4")
        places[order] = np.arange(size)
        unigram = unigram[order]
        # Classes of equal sums of roots need the fewest comparisons for an average token.
        roots = np.cumsum(np.sqrt(unigram))
        number = (roots / roots[-1] * np.ceil(np.sqrt(size) / 2) * (1 - 1e-9)).astype("i8")
        starts = np.append(np.flatnonzero(np.diff(number, prepend=-1)), size)
        shares = np.add.reduceat(unigram, starts[:-1])
        weights = np.zeros((2 * size + len(shares) + CONTEXT, DIMENSIONS + 1), "f4")
        model = cls(keys, places, starts, shares, weights)
        model.inputs[:, :-1] = np.random.default_rng(0).normal(0, 0.3, (size, DIMENSIONS))
        model.outputs[:, -1] = np.log(unigram / np.repeat(shares, np.diff(starts)))
        model.classes[:, -1] = np.log(shares)
        model.mixing[:, :-1] = 1
        return model

    @property
    def inputs(self) -> np.ndarray:
        return self.weights[:self.starts[-1]]

    @property
    def outputs(self) -> np.ndarray:
        return self.weights[self.starts[-1]:2 * self.starts[-1]]

    @property
    def classes(self) -> np.ndarray:
        return self.weights[2 * self.starts[-1]:-CONTEXT]

    @property
    def mixing(self) -> np.ndarray:
        return self.weights[-CONTEXT:]

    def entries(self, tokens: np.ndarray) -> np.ndarray:
        """The place of each token among ``keys``, or behind them that of its group."""
        if self._index is None:
            self._index = pd.Index(self.keys)
        place = self._index.get_indexer(tokens)
        others = np.flatnonzero(place < 0)
        groups = len(self.places) - len(self.keys)
        place[others] = len(self.keys) + tokens[others].view("i8") % groups
        return place

    def outcomes(self, tokens: np.ndarray) -> np.ndarray:
        return self.places[self.entries(tokens)]

    def contexts(self, outcomes: np.ndarray, starts: np.ndarray | int = 0) -> np.ndarray:
        """The outcomes before each token; before each text stands its end sign.

        ``starts`` has the first token of each text; all texts end alike.
        """
        found = np.empty((CONTEXT, len(outcomes)), outcomes.dtype)
        for j, before in enumerate(found, 1):
            before[j:] = outcomes[:-j]
            for i in range(j):
                before[np.minimum(starts + i, len(outcomes) - 1)] = outcomes[-1]
        return found

    def edges(self, outcomes: np.ndarray) -> np.ndarray:
        """Where each class starts among sorted outcomes, and where the last one ends."""
        return np.searchsorted(outcomes, self.starts.astype(outcomes.dtype))

    def predicted(self, contexts: np.ndarray) -> np.ndarray:
        """The predicted vectors, with a one for the bias."""
        vectors = sum(self.inputs.take(c, axis=0) * m for c, m in zip(contexts, self.mixing))
        vectors[:, -1] = 1
        return vectors

    def log_probabilities(self, outcomes: np.ndarray, contexts: np.ndarray | None = None
                          ) -> np.ndarray:
        """The natural log-probability of each token's outcome, normalised over all outcomes.

        Many texts at once are faster; ``contexts`` then joins those of each text.
        """
        contexts = self.contexts(outcomes) if contexts is None else contexts
        order = np.argsort(outcomes)
        outcomes, contexts = outcomes[order], contexts[:, order]
        edges, logs = self.edges(outcomes), np.empty(len(outcomes))
        own = np.repeat(np.arange(len(self.classes)), np.diff(edges))
        for at in range(0, len(outcomes), BATCH):
            part = slice(at, at + BATCH)
            vectors = self.predicted(contexts[:, part])
            logs[part] = _log_softmax(vectors, self.classes, own[part])
            for k in range(own[at], own[part][-1] + 1):
                start, end = max(edges[k], at), min(edges[k + 1], at + BATCH)
                first, last = self.starts[k:k + 2]
                if start < end and last - first > 1:
                    logs[start:end] += _log_softmax(vectors[start - at:end - at],
                                                    self.outputs[first:last],
                                                    outcomes[start:end] - first)
        out = np.empty(len(outcomes))
        out[order] = logs
        return out


def _largest(vectors: np.ndarray) -> float:
    """The length of the longest vector."""
    return np.einsum("ij,ij->i", vectors, vectors).max(initial=0) ** 0.5


def _log_softmax(vectors: np.ndarray, table: np.ndarray, own: np.ndarray) -> np.ndarray:
    """The log-probability of row ``own`` of the table for each vector."""
    scores = vectors @ table.T
    # No score exceeds the product of the lengths; up to 60 no exponential leaves the range of 32 bits.
    if not _largest(vectors) * _largest(table) <= 60:
        scores -= scores.max(axis=1, keepdims=True)
    chosen = scores[np.arange(len(scores)), own]
    return chosen - np.log(np.exp(scores, out=scores) @ np.ones(scores.shape[1], scores.dtype))


def _sums(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different ``rows`` and the sum of the values of each."""
    order = np.argsort(rows)
    rows = rows[order]
    starts = np.flatnonzero(np.diff(rows, prepend=rows[:1] - 1))
    return rows[starts], np.add.reduceat(values.take(order, axis=0), starts, axis=0)


def _sums_of_rows(rows: np.ndarray, values: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """As ``_sums``, for rows of a table of ``size`` rows; it needs no sorting."""
    used = np.zeros(size, bool)
    used[rows] = True
    different, width = np.flatnonzero(used), values.shape[1]
    places = np.empty(size, "i8")
    places[different] = np.arange(0, len(different) * width, width)
    entries = places.take(rows)[:, None] + np.arange(width)
    sums = np.bincount(entries.ravel(), values.ravel(), len(different) * width)
    return different, sums.astype(values.dtype).reshape(-1, width)


def _halved(table: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """Rows whose product with a prediction is half of the score less ``expected``.

    The hyperbolic tangent of it, plus one, is twice the probability that a row is not noise.
    """
    rows = table / 2
    rows[..., -1] -= expected / 2
    return rows


def _noise(random: np.random.Generator, words: int) -> np.ndarray:
    """Different words, each equally likely."""
    size = min(words, NOISE_WORDS)
    return (random.integers(words) + np.arange(size) * (words // size)) % words


class Trainer:
    """Noise-contrastive estimation of classes and of words within their class.

    Each class counts as noise as often as it is expected among ``NOISE`` draws. The
    tokens of a class share noise words, drawn evenly from the class, whose words are
    about equally frequent.
    """

    def __init__(self, model: Model, seed: int):
        self.model, self.random = model, np.random.default_rng(seed)
        self.expected = (NOISE * model.shares).astype("f4")
        self.noise_classes = np.log(self.expected)
        self.widths = np.diff(model.starts)
        self.several = self.widths > 1
        self.noise = np.log(np.minimum(self.widths, NOISE_WORDS) / self.widths).astype("f4")
        self.steps = np.full(len(model.weights), FIRST_STEP, "f4")

    def _move(self, rows: np.ndarray | slice, gradient: np.ndarray) -> None:
        self.steps[rows] += np.einsum("ij,ij->i", gradient, gradient) / gradient.shape[1]
        self.model.weights[rows] -= gradient * (LEARNING_RATE / np.sqrt(self.steps[rows]))[:, None]

    def step(self, contexts: np.ndarray, targets: np.ndarray) -> None:
        m, size = self.model, self.model.starts[-1]
        order = np.argsort(targets)
        contexts, targets = contexts[:, order], targets[order]
        predicted, edges = m.predicted(contexts), m.edges(targets)
        own = np.repeat(np.arange(len(m.classes)), np.diff(edges))

        half = self.expected[:, None] / 2
        halved, weighted = _halved(m.classes, self.noise_classes), m.classes * half
        back, classes = np.empty_like(predicted), np.zeros_like(m.classes)
        for at in range(0, len(own), BATCH // 2):  # so many scores stay in a processor's cache
            part = slice(at, at + BATCH // 2)
            error = predicted[part] @ halved.T
            np.tanh(error, out=error)
            error += 1
            each = np.arange(len(error)), own[part]
            error[each] += (error[each] - 2) / self.expected[own[part]]
            np.matmul(error, weighted, out=back[part])
            classes += error.T @ predicted[part]
        classes *= half

        # The words of a class: predictions are drawn to their own and driven from noise.
        rows = m.outputs.take(targets, axis=0)
        pull = np.tanh((np.einsum("ij,ij->i", predicted, rows) - self.noise[own]) / 2) / 2 - 0.5
        pull *= self.several[own]
        rows *= pull[:, None]
        back += rows
        words = np.zeros_like(m.outputs)
        rows, sums = _sums_of_rows(targets, predicted * pull[:, None], size)
        words[rows] = sums
        for k in np.flatnonzero((np.diff(edges) > 0) & self.several):
            part, noise = slice(*edges[k:k + 2]), m.starts[k] + _noise(self.random, self.widths[k])
            rows = m.outputs[noise]
            error = np.tanh(predicted[part] @ _halved(rows, self.noise[k]).T)
            error += 1
            back[part] += error @ (rows / 2)
            words[noise] += error.T @ predicted[part] / 2

        back[:, -1] = 0
        mixing = np.stack([np.einsum("ij,ij->j", back, m.inputs.take(c, axis=0)) / len(own)
                           for c in contexts])
        inputs = np.concatenate([back * weight for weight in m.mixing])
        self._move(*_sums_of_rows(contexts.ravel(), inputs, size))
        self._move(slice(size, 2 * size), words)
        self._move(slice(2 * size, 2 * size + len(classes)), classes / len(own))
        self._move(slice(len(m.weights) - CONTEXT, None), mixing)


def _blocks(rows: np.ndarray, amounts: np.ndarray, changes: np.ndarray) -> pa.RecordBatch:
    """Changed rows in ascending order, packed by blocks of the model."""
    packed = np.empty(len(rows), CHANGE)
    packed["row"], packed["amount"], packed["change"] = rows, amounts, changes
    edges = np.flatnonzero(np.diff(rows // BLOCK_ROWS, prepend=-1, append=-1))
    return pa.RecordBatch.from_arrays(
        [pa.array(rows[edges[:-1]] // BLOCK_ROWS, pa.int64()),
         pa.array([packed[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:])], pa.binary())],
        names=["block", "changes"])


def _average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Average the changes of each row by how much was learned for it."""
    read = b"".join(part for batch in batches for part in batch.column(1).to_pylist())
    if read:
        found = np.frombuffer(read, CHANGE)
        amounts = found["amount"][:, None].astype("f8")
        rows, sums = _sums(found["row"], np.hstack([amounts, found["change"] * amounts]))
        yield _blocks(rows, sums[:, 0], sums[:, 1:] / sums[:, :1])


def train_round(docs: DataFrame, text_col: str, model: Model) -> Model:
    """Every task trains on all of its texts from ``model`` on; the copies are averaged."""
    schema = "block long, changes binary"

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = replace(model, weights=model.weights.copy())
        trainer = Trainer(own, 1)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                tokens, lengths = token_keys(batch.column(0).slice(start, ROWS_AT_ONCE))
                targets = own.outcomes(tokens)
                contexts = own.contexts(targets, np.cumsum(lengths) - lengths)
                order = trainer.random.permutation(len(targets))
                for part in np.array_split(order, max(1, len(order) // TRAINED_AT_ONCE)):
                    trainer.step(contexts[:, part], targets[part])
        learned = trainer.steps - np.float32(FIRST_STEP)
        rows = np.flatnonzero(learned > 0)
        if len(rows):
            yield _blocks(rows, learned[rows], own.weights[rows] - model.weights[rows])

    texts = docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    averaged = texts.mapInArrow(train, schema).repartition("block").mapInArrow(_average, schema)
    weights = model.weights.copy()
    for part in averaged.toArrow().column(1).to_pylist():  # the parameters of one model
        found = np.frombuffer(part, CHANGE)
        weights[found["row"]] += found["change"]
    return replace(model, weights=weights)


def _batch(schema: pa.Schema, size: int, **columns) -> pa.RecordBatch:
    """A batch with the given columns; all others are null."""
    return pa.RecordBatch.from_arrays(
        [columns[f.name].cast(f.type) if isinstance(columns.get(f.name), pa.Array)
         else pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(size, f.type)
         for f in schema], schema=schema)


def _score_group(model: Model, tokens: np.ndarray, total: int, distinct: int
                 ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Learn the words of one group, then score all of its tokens.

    Returns how often each token's word occurs in training, its log10 share, and
    the log10 probability of the word within the group. Words that do not occur in
    training share one outcome.
    """
    learned = np.flatnonzero(~tokens["held"])
    keys, counts = np.unique(tokens["key"][learned], return_counts=True)
    own = np.searchsorted(keys, tokens["key"])
    if len(keys):
        own[keys[np.minimum(own, len(keys) - 1)] != tokens["key"]] = len(keys)
    counts = np.append(counts, 0)
    shares = (counts + SMOOTHING) / (counts + SMOOTHING).sum()
    table = np.zeros((len(counts), DIMENSIONS + 1), "f4")
    table[:, -1] = np.log(shares)
    steps, random = np.full(len(table), FIRST_STEP, "f4"), np.random.default_rng(len(tokens))
    expected = np.float32(np.log(min(len(table), NOISE_WORDS) / len(table)))
    learned = random.permutation(learned)
    contexts, owned = np.ascontiguousarray(tokens["context"].T), own[learned]
    for at in range(0, len(learned), BATCH):
        vectors = model.predicted(contexts[:, learned[at:at + BATCH]])
        for start in range(0, len(vectors), GROUP_BATCH):
            predicted = vectors[start:start + GROUP_BATCH]
            words, noise = owned[at + start:at + start + len(predicted)], _noise(random, len(table))
            halved = _halved(table, expected)
            pull = np.tanh(np.einsum("ij,ij->i", predicted, halved.take(words, axis=0))) / 2 - 0.5
            error = np.tanh(predicted @ halved[noise].T)
            error += 1
            rows, gradient = np.append(words, noise), np.concatenate(
                [predicted * pull[:, None], error.T @ predicted / 2])
            rows, gradient = _sums_of_rows(rows, gradient, len(table))
            steps[rows] += np.einsum("ij,ij->i", gradient, gradient) / gradient.shape[1]
            table[rows] -= gradient * (GROUP_RATE / np.sqrt(steps[rows]))[:, None]
    logs = np.empty(len(tokens))
    for at in range(0, len(tokens), BATCH):
        part = slice(at, at + BATCH)
        logs[part] = _log_softmax(model.predicted(contexts[:, part]), table, own[part])
    base = np.log10((counts + SMOOTHING) / (total + SMOOTHING * (distinct + 1)))
    return counts[own], base[own], logs / np.log(10)


def _packed(entries: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
    """The different numbers in ``own``, and the entries of each as one value."""
    order = np.argsort(own, kind="stable")
    entries, own = entries[order], own[order]
    edges = np.flatnonzero(np.diff(own, prepend=-1, append=-1))
    return own[edges[:-1]], [entries[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:])]


def _add_up(added: list[np.ndarray]) -> np.ndarray:
    """One entry for each document."""
    added = np.concatenate(added)
    rows, sums = _sums(added["row"], added["sums"])
    total = np.empty(len(rows), ADDED)
    total["row"], total["sums"] = rows, sums
    return total


def score_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Unigram and neural log10 probabilities of every text.

    ``held_out`` documents are scored but not learned from. ``n_tokens`` counts
    words and the end; ``n_known`` those that occur in training;
    ``train_tokens`` all training tokens. ``base_score`` sums smoothed unigram
    log-probabilities and ``score`` those of the model. Null texts count as
    empty; a null id is held out. Repeated rows each have a result.
    """
    docs = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("__text"))
    training = docs.where(~held_out(F.col(id_col)))
    counts = reliable_checkpoint(count_tokens(training, "__text"))
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    log_all = float(np.log10(total + SMOOTHING * (distinct + 1)))

    frequent = F.col("n") >= FREQUENT_SHARE * total
    often = counts.where(frequent).toArrow()  # at most 1 / FREQUENT_SHARE rows
    keys, n = often.column("key").to_numpy().view("u8"), often.column("n").to_numpy()
    order = np.argsort(keys)
    keys, n = keys[order], n[order]
    groups = 1 + int(GROUPS_PER_ROOT * distinct ** 0.5)
    sizes = (counts.where(~frequent).groupBy(F.pmod("key", F.lit(groups)).alias("group"))
             .agg(F.sum(F.col("n") + SMOOTHING).alias("n")).toArrow())
    mass = np.full(groups, SMOOTHING)
    mass[sizes.column("group").to_numpy()] += sizes.column("n").to_numpy()
    unigram = np.concatenate([n + SMOOTHING, mass])
    model = Model.start(keys, unigram / unigram.sum())
    for k in range(ROUNDS):
        turn = F.pmod(F.xxhash64(id_col), F.lit(ROUNDS)) == k
        model = train_round(training.where(turn), "__text", model)

    known_log = np.append(np.log10(n + SMOOTHING) - log_all, 0)
    sums = "row long, copies long, n_tokens long, n_known long, base double, model double"
    id_type = docs.schema[0].dataType
    partial = T.StructType([T.StructField("id", id_type), *T.StructType.fromDDL(sums)])
    mixed = T.StructType([*partial, *T.StructType.fromDDL("group long, packed binary")])
    partial_arrow, mixed_arrow = to_arrow_schema(partial), to_arrow_schema(mixed)

    def pack(entries: np.ndarray, own: np.ndarray) -> pa.RecordBatch:
        group, parts = _packed(entries, own)
        return _batch(mixed_arrow, len(parts), group=group, packed=parts)

    def pack_tokens(held: list[np.ndarray]) -> pa.RecordBatch:
        tokens = np.concatenate(held)
        return pack(tokens, tokens["key"].view("i8") % groups)

    def score_frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row for each document, and the tokens that their groups will score."""
        held, size = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                tokens, lengths = token_keys(part.column(1))
                entries = model.entries(tokens)
                outcomes, starts = model.places[entries], np.cumsum(lengths) - lengths
                contexts = model.contexts(outcomes, starts)
                logs = model.log_probabilities(outcomes, contexts) / np.log(10)
                grouped, rows = entries >= len(keys), part.column(2).to_numpy()
                yield _batch(
                    mixed_arrow, len(rows), id=part.column(0), row=rows,
                    copies=np.ones(len(rows), "i8"), n_tokens=lengths,
                    n_known=np.add.reduceat(~grouped, starts, dtype="i8"),
                    base=np.add.reduceat(known_log[np.minimum(entries, len(keys))], starts),
                    model=np.add.reduceat(logs, starts),
                    group=-1 - rows % groups)  # documents are spread beside the groups
                found = np.empty(grouped.sum(), GROUPED)
                found["row"] = np.repeat(rows, lengths)[grouped]
                found["key"], found["context"] = tokens[grouped], contexts[:, grouped].T
                found["held"] = np.repeat(part.column(3).to_numpy(zero_copy_only=False),
                                          lengths)[grouped]
                held.append(found)
                size += len(found)
                if size >= TOKENS_AT_ONCE:
                    yield pack_tokens(held)
                    held, size = [], 0
        if size:
            yield pack_tokens(held)

    def score_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pass the rows of documents on, and score the tokens of one group after the other.

        What they add to the documents of a block is packed into one row.
        """
        group, parts, scored, size = None, [], [], 0

        def finish() -> None:
            tokens = np.frombuffer(b"".join(parts), GROUPED)
            known, base, logs = _score_group(model, tokens, total, distinct)
            added = np.empty(len(tokens), ADDED)
            added["row"], added["sums"] = tokens["row"], np.stack([known > 0, base, logs], axis=1)
            scored.append(added)

        def flush() -> pa.RecordBatch:
            added = _add_up(scored)
            return pack(added, added["row"] % blocks)

        for batch in batches:
            whole = batch.filter(pc.less(batch.column("group"), 0))
            if whole.num_rows:
                yield whole
            rest = batch.filter(pc.greater_equal(batch.column("group"), 0))
            for own, tokens in zip(rest.column("group").to_pylist(), rest.column("packed")):
                if parts and own != group:
                    finish()
                    size, parts = size + len(scored[-1]), []
                    if size >= TOKENS_AT_ONCE:
                        yield flush()
                        scored, size = [], 0
                group = own
                parts.append(tokens.as_py())
        if parts:
            finish()
        if scored:
            yield flush()

    def add_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pass the rows of documents on, and one more for each with what its groups add."""
        held, size, least = [], 0, TOKENS_AT_ONCE
        for batch in batches:
            whole = batch.filter(pc.less(batch.column("group"), 0))
            if whole.num_rows:
                yield whole.select(partial_arrow.names)
            for packed in batch.column("packed").drop_null():
                held.append(np.frombuffer(packed.as_py(), ADDED))
                size += len(held[-1])
                if size >= least:
                    held = [_add_up(held)]
                    size = len(held[0])
                    least = size + TOKENS_AT_ONCE
        if held:
            added = _add_up(held)
            nothing, sums = np.zeros(len(added), "i8"), added["sums"].T
            yield _batch(partial_arrow, len(added), row=added["row"], copies=nothing,
                         n_tokens=nothing, n_known=sums[0].astype("i8"), base=sums[1], model=sums[2])

    workers = docs.sparkSession.sparkContext.defaultParallelism
    tasks = max(workers, int(mass.sum()) // TOKENS_AT_ONCE + 1)
    blocks = max(workers, docs.count() // DOCUMENTS_A_BLOCK + 1)
    summed = (docs.withColumn("row", F.xxhash64(id_col, "__text"))
              .withColumn("held", held_out(F.col(id_col)))
              .mapInArrow(score_frequent, mixed)
              .repartition(tasks, "group").sortWithinPartitions("group")
              .mapInArrow(score_groups, mixed)
              .repartition(blocks, "group").mapInArrow(add_blocks, partial)
              .groupBy("row").agg(F.max("id").alias("id"), *[
                  F.sum(c).alias(c) for c in ("copies", "n_tokens", "n_known", "base", "model")]))
    each = F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int")))
    return summed.select("*", each.alias("__copy")).select(
        F.col("id").alias(id_col), held_out(F.col("id")).alias("held_out"),
        (F.col("n_tokens") / F.col("copies")).cast("long").alias("n_tokens"),
        (F.col("n_known") / F.col("copies")).cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") / F.col("copies")).alias("base_score"),
        (F.col("model") / F.col("copies")).alias("score"))
