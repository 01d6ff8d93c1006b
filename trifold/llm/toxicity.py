"""Toxicity scores by a small recurrent network over word and character inputs.

A bidirectional gated recurrent network reads overlapping windows of a text
and pools its states by attention.  Each word enters with how much the word,
and the character runs in it, lean towards toxic documents in the training
rows, so unseen forms of known insults count too.  The network is trained in
numpy on a bounded sample of labelled rows; Spark tasks score whole texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trifold.llm import arrays

TRAINING_ROWS = 3_000  # labelled documents that the driver trains on, half of each label where there are enough
WINDOW, STEP = 32, 24  # words
HIDDEN = 8
WORD = r"[^\x20\x09-\x0D]"  # what every text with a word has
BATCH = 128
BITS = 20  # of the tables of word and character leanings
RUNS = (4, 6)  # bytes of the character runs
TOXIC = 0.7


def _slots(values: np.ndarray) -> np.ndarray:
    return (values >> np.uint64(64 - BITS)).astype(np.int64)


class Words:
    """The words of some texts with the table slots of their hashes and character runs."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        data = arrays._LOWER[np.where(arrays._SPACE[data], 32, data)]
        offsets = offsets + np.arange(len(offsets))
        data = np.append(np.insert(data, offsets[:-1] - np.arange(len(offsets) - 1), 32), np.full(max(RUNS), 32, np.uint8))
        starts, ends, hashes, self.first = arrays.words(data, np.append(offsets, len(data)), lower=False)
        self.first = self.first[: len(offsets)]
        self.word = _slots(hashes)
        self.runs = []
        for k in RUNS:
            value = np.full(len(data) - k + 1, k, np.uint64)
            for i in range(k):
                value = value * np.uint64(0x100000001B3) + data[i : len(data) - k + 1 + i]
            n = np.maximum(ends - starts + 3 - k, 1)  # with the space on each side
            begin = np.cumsum(n) - n
            at = np.repeat(starts - 1 - begin, n) + np.arange(n.sum())
            self.runs.append((_slots(arrays.mix(value[at], k)), begin, n))

    def inputs(self, tables: list[np.ndarray]) -> np.ndarray:
        """One row of network inputs for each word: its own leaning, and the highest and mean one of its runs of each size."""
        if not len(self.word):
            return np.zeros((0, 1 + 2 * len(RUNS)), np.float32)
        columns = [tables[0][self.word]]
        for table, (slots, begin, n) in zip(tables[1:], self.runs):
            leaning = table[slots]
            columns += [np.maximum.reduceat(leaning, begin), np.add.reduceat(leaning, begin) / n]
        return np.stack(columns, 1).astype(np.float32)

    def windows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(first word, words, text)`` of all overlapping windows."""
        n = np.diff(self.first)
        count = np.where(n > 0, np.maximum(-(-(n - WINDOW) // STEP), 0) + 1, 0)
        text = np.repeat(np.arange(len(n)), count)
        start = (np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)) * STEP
        return self.first[text] + start, np.minimum(n[text] - start, WINDOW), text


def leanings(docs: list[Words], labels: np.ndarray) -> list[np.ndarray]:
    """Log odds of the toxic label for each slot of the word table and the run tables, by documents; 0 where unseen."""
    tables = []
    for pick in [lambda d: d.word, *[lambda d, i=i: d.runs[i][0] for i in range(len(RUNS))]]:
        seen = np.zeros((2, 1 << BITS), np.float32)
        for doc, label in zip(docs, labels):
            seen[int(label), np.unique(pick(doc))] += 1
        rate = (seen + 0.5) / (np.array([(labels == 0).sum(), (labels == 1).sum()])[:, None] + 1)
        total = seen.sum(0)
        tables.append(np.where(total > 0, np.log(rate[1] / rate[0]) * total / (total + 2), 0).astype(np.float32))
    return tables


class Network:
    """Two gated recurrent layers, one for each direction, with attention pooling and one output."""

    def __init__(self, inputs: int, hidden: int = HIDDEN, seed: int = 5):
        draw = np.random.default_rng(seed)
        rand = lambda *shape: (draw.standard_normal(shape) * 0.3).astype(np.float32)
        self.p = {"attend": rand(2 * hidden), "out": rand(2 * hidden), "bias": np.zeros(1, np.float32)}
        for d in "fb":
            self.p |= {f"w{d}": rand(inputs, 3 * hidden), f"u{d}": rand(hidden, 3 * hidden), f"c{d}": np.zeros(3 * hidden, np.float32)}
        self.hidden = hidden

    def run(self, x: np.ndarray, start: np.ndarray, size: np.ndarray, keep: bool = False):
        """Logits of the windows of ``size`` rows of ``x`` from ``start``; with ``keep``, also what ``gradients`` needs."""
        h, n = self.hidden, len(start)
        if n:
            low, high = int(start.min()), int((start + size).max())
            x, start = x[low:high], start - low
        at = np.minimum(start[None, :] + np.arange(WINDOW)[:, None], max(len(x) - 1, 0))
        mask = (np.arange(WINDOW)[:, None] < size[None, :]).astype(np.float32)[:, :, None]
        states, steps = np.empty((WINDOW, n, 2 * h), np.float32), {}
        for i, d in enumerate("fb"):
            given, u = x @ self.p[f"w{d}"] + self.p[f"c{d}"], self.p[f"u{d}"]
            state = np.zeros((n, h), np.float32)
            for t in range(WINDOW) if d == "f" else range(WINDOW - 1, -1, -1):
                g = given[at[t]]
                gates = 0.5 + 0.5 * np.tanh(0.5 * (g[:, : 2 * h] + state @ u[:, : 2 * h]))
                reset, update = gates[:, :h], gates[:, h:]
                fresh = np.tanh(g[:, 2 * h :] + (reset * state) @ u[:, 2 * h :])
                if keep:
                    steps[d, t] = state, reset, update, fresh
                state = (state + update * (fresh - state)) * mask[t]
                states[t, :, i * h : (i + 1) * h] = state
        scores = np.where(mask[:, :, 0] > 0, states @ self.p["attend"], -1e9)
        weight = np.exp(scores - scores.max(0))
        weight /= weight.sum(0)
        pooled = np.einsum("tn,tnh->nh", weight, states)
        logits = pooled @ self.p["out"] + self.p["bias"]
        return (logits, (x, at, mask, states, steps, weight, pooled)) if keep else logits

    def gradients(self, slope: np.ndarray, kept) -> dict[str, np.ndarray]:
        """Gradients of all parameters, given the loss's slope at each logit."""
        x, at, mask, states, steps, weight, pooled = kept
        h, g = self.hidden, {k: np.zeros_like(v) for k, v in self.p.items()}
        g["out"], g["bias"] = slope @ pooled, slope.sum(keepdims=True)
        d_pooled = slope[:, None] * self.p["out"]
        d_score = weight * ((states * d_pooled).sum(2) - (pooled * d_pooled).sum(1))
        g["attend"] = np.einsum("tn,tnh->h", d_score, states)
        d_states = weight[:, :, None] * d_pooled + d_score[:, :, None] * self.p["attend"]
        for i, d in enumerate("fb"):
            u, carry = self.p[f"u{d}"], np.zeros((len(slope), h), np.float32)
            for t in range(WINDOW - 1, -1, -1) if d == "f" else range(WINDOW):
                state, reset, update, fresh = steps[d, t]
                d_new = (carry + d_states[t, :, i * h : (i + 1) * h]) * mask[t]
                d_fresh = d_new * update * (1 - fresh**2)
                d_mixed = d_fresh @ u[:, 2 * h :].T
                d_gates = np.concatenate([d_mixed * state * reset * (1 - reset), d_new * (fresh - state) * update * (1 - update)], 1)
                carry = d_new * (1 - update) + d_mixed * reset + d_gates @ u[:, : 2 * h].T
                d_given = np.concatenate([d_gates, d_fresh], 1)
                g[f"w{d}"] += x[at[t]].T @ d_given
                g[f"c{d}"] += d_given.sum(0)
                g[f"u{d}"] += np.concatenate([state.T @ d_gates, (reset * state).T @ d_fresh], 1)
        return g


class Model:
    """Tables of leanings and a trained network."""

    def __init__(self, tables: list[np.ndarray], network: Network):
        self.tables, self.network = tables, network

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Score of each text: that of its most toxic window, 0 without words."""
        words = Words(data, offsets)
        start, size, text = words.windows()
        out, x = np.full(len(offsets) - 1, -np.inf), words.inputs(self.tables)
        for a in range(0, len(start), 4096):
            np.maximum.at(out, text[a : a + 4096], self.network.run(x, start[a : a + 4096], size[a : a + 4096]))
        return 1 / (1 + np.exp(-out))


def train(texts: list[str], labels: np.ndarray, steps: int = 800, seed: int = 5) -> Model:
    """Fit a model on whole texts.

    Inputs of the training rows come from tables of the other half of the
    rows, so the network learns how far leanings carry over to new texts.  A
    document teaches by its most toxic window so far, as it is scored later.
    """
    docs = [Words(data, offsets) for t in texts for _, data, offsets in arrays.text_slices(pa.array([t], pa.string()))]
    half = np.random.default_rng(seed).permutation(len(docs)) % 2
    other = [leanings([d for d, k in zip(docs, half) if k != side], labels[half != side]) for side in (0, 1)]
    xs = [d.inputs(other[k]) for d, k in zip(docs, half)]
    first = np.cumsum([0, *[len(x) for x in xs]])
    x = np.concatenate([*xs, np.zeros((1, 1 + 2 * len(RUNS)), np.float32)])
    spans = [d.windows() for d in docs]
    start = np.concatenate([s + at for (s, _, _), at in zip(spans, first)]).astype(np.int64)
    size = np.concatenate([n for _, n, _ in spans]).astype(np.int64)
    owner = np.repeat(np.arange(len(docs)), [len(s) for s, _, _ in spans])
    network, draw = Network(x.shape[1], seed=seed), np.random.default_rng(seed)
    speed = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in network.p.items()}
    peak = np.array([x[s : s + n].max(0).sum() for s, n in zip(start, size)])
    clean = np.flatnonzero(labels[owner] == 0)
    rows = np.arange(BATCH) * WINDOW
    for step in range(1, steps + 1):
        if step % 100 == 1:
            if step > 1:
                peak = np.concatenate([network.run(x, start[a : a + 4096], size[a : a + 4096]) for a in range(0, len(start), 4096)])
            order = np.lexsort((-peak, owner))
            top = order[np.unique(owner[order], return_index=True)[1]]
            pools = [top[labels[owner[top]] == 1], top[labels[owner[top]] == 0], clean]
        part = np.concatenate([draw.choice(pool, n) for pool, n in zip(pools, (BATCH // 2, BATCH // 4, BATCH // 4))])
        near = x[np.minimum(start[part][:, None] + np.arange(WINDOW), len(x) - 1)].reshape(-1, x.shape[1])
        logits, kept = network.run(near, rows, size[part], keep=True)
        slope = ((1 / (1 + np.exp(-logits)) - labels[owner[part]]) / BATCH).astype(np.float32)
        for k, g in network.gradients(slope, kept).items():
            mean, square = speed[k]
            mean += 0.1 * (g - mean)
            square += 0.001 * (g * g - square)
            network.p[k] -= (0.01 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
    return Model(leanings(docs, labels), network)


def held_out(doc_id="doc_id"):
    """Whether a document is kept from training, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Model | None:
    """Train on at most ``rows`` labelled documents that are not held out; null when one label is missing.

    The sample takes up to half of ``rows`` of each label, in the order of a
    hash of the id.  Rows with a null id or label and texts without a word do not teach.
    """
    usable = labels.where("toxic in (0, 1) and doc_id is not null").where(~held_out()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    parts = [usable.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows // 2) for label in (0, 1)]
    sample = F.broadcast(parts[0].union(parts[1]))  # at most ``rows`` ids
    found = docs.select("doc_id", "text").join(sample, "doc_id").where(F.col("text").rlike(WORD)).orderBy("doc_id", "text").toArrow()
    marks = found.column("toxic").to_numpy()
    if len(set(marks.tolist())) < 2:
        return None
    return train(found.column("text").to_pylist(), marks)


def toxicity_scores(docs: DataFrame, model: Model | None) -> DataFrame:
    """``docs`` with a column ``toxicity`` from 0 to 1, by whole texts; it replaces a column of that name.

    Null, empty and blank texts score 0, and so does everything without a model.
    """
    from pyspark.sql.types import DoubleType, StructField, StructType

    shared = docs.sparkSession.sparkContext.broadcast(model)
    plain = docs.drop("toxicity")
    schema = StructType([*plain.schema.fields, StructField("toxicity", DoubleType())])

    def run(batches):
        for batch in batches:
            scores = [np.zeros(0)]
            for _, data, offsets in arrays.text_slices(batch.column("text")):
                scores.append(shared.value.scores(data, offsets) if shared.value else np.zeros(len(offsets) - 1))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(scores))], [*batch.schema.names, "toxicity"])

    return plain.mapInArrow(run, schema)


def without_toxic(docs: DataFrame, model: Model | None, threshold: float = TOXIC) -> DataFrame:
    """``docs`` without those that score ``threshold`` or more."""
    return toxicity_scores(docs, model).where(F.col("toxicity") < threshold).select(docs.columns)
