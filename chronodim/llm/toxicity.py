"""Toxicity scores from a small bidirectional gated recurrent network.

Each word enters the network twice: as a whole (a hashed word embedding) and
as the sum of the embeddings of its character trigrams, so spellings never seen
in training still carry a signal.  The network reads windows of ``WINDOW``
words that overlap by half, so that a short passage lies whole in some window
wherever it stands, pools each window's states by attention and gives one logit per window.  A document is as toxic as its worst window: the
largest logit, turned into a probability by a calibration learnt on labelled
documents that took no part in the fit.

Training runs in numpy on a bounded sample of labelled documents; scoring
reads every word of every document.

Odd input: a null or word-free text scores like a window without evidence; very long texts
only add windows, which are evaluated in blocks of fixed size.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronodim.llm.labels import collected, even_sample

WINDOW = 48
STRIDE = 24
STATE = 8
EMBEDDING = 8
TABLE_BITS = 14
# Most labelled documents the fit reads (shared evenly between the labels).
TRAINING_DOCUMENTS = 6000
TOXIC_FROM = 0.3
BLOCK = 1024
SIDES = ("forward", "backward")

# Every byte that is neither an ASCII letter nor part of a multi-byte character separates words.
_SEPARATE = bytes(b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
# Distinct words whose inputs a scoring task keeps at hand.
KNOWN_WORDS = 1 << 16


def words_of(text: str | None) -> list[bytes]:
    return (text or "").lower().encode("utf-8", "replace").translate(_SEPARATE).split()


def window_starts(n_words: int) -> np.ndarray:
    """First words of overlapping windows that together cover all ``n_words`` words."""
    if n_words <= WINDOW:
        return np.zeros(1, np.int64)
    return np.append(np.arange(0, n_words - WINDOW, STRIDE), n_words - WINDOW)


@dataclass
class Spelling:
    """Table rows of distinct words: one for the whole word, one for each character trigram."""

    whole: np.ndarray
    trigrams: np.ndarray
    begins: np.ndarray

    @classmethod
    def of(cls, words: list[bytes]) -> Spelling:
        data = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8).astype(np.uint32)
        codes = (data[:-2] << 16) | (data[1:-1] << 8) | data[2:]
        codes *= np.uint32(2654435761)
        codes ^= codes >> 15
        inside = data[1:-1] != 32
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        begins = np.cumsum(sizes) - sizes
        codes = codes[inside]
        whole = np.add.reduceat(codes, begins, dtype=np.uint32) * np.uint32(2246822519)
        shift = np.uint32(32 - TABLE_BITS)
        return cls((whole >> shift).astype(np.int64), (codes >> shift).astype(np.int64), begins)

    def sizes(self) -> np.ndarray:
        return np.diff(np.append(self.begins, len(self.trigrams)))

    def take(self, rows: np.ndarray) -> Spelling:
        sizes = self.sizes()[rows]
        begins = np.cumsum(sizes) - sizes
        at = np.repeat(self.begins[rows] - begins, sizes) + np.arange(sizes.sum())
        return Spelling(self.whole[rows], self.trigrams[at], begins)

    def embed(self, weights: dict) -> np.ndarray:
        return weights["words"][self.whole] + np.add.reduceat(weights["trigrams"][self.trigrams], self.begins, axis=0)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def initial_weights(seed: int = 7) -> dict[str, np.ndarray]:
    draw = np.random.default_rng(seed)
    normal = lambda *shape, scale: (draw.standard_normal(shape) * scale).astype(np.float32)
    weights = {"words": normal(1 << TABLE_BITS, EMBEDDING, scale=0.1),
               "trigrams": normal(1 << TABLE_BITS, EMBEDDING, scale=0.1),
               "bias": np.zeros(1, np.float32)}
    for side in SIDES:
        weights[f"{side}_in"] = normal(EMBEDDING, 3 * STATE, scale=0.4)
        weights[f"{side}_in_bias"] = np.zeros(3 * STATE, np.float32)
        weights[f"{side}_state"] = normal(3 * STATE, STATE, scale=0.3)
        weights[f"{side}_attention"] = normal(STATE, scale=0.3)
        weights[f"{side}_out"] = normal(STATE, scale=0.3)
    return weights


def gate_inputs(weights: dict, embedded: np.ndarray) -> np.ndarray:
    """What each word adds to the gates of both directions, side by side."""
    return np.concatenate([embedded @ weights[f"{side}_in"] + weights[f"{side}_in_bias"] for side in SIDES], axis=1)


def _read(inputs: np.ndarray, valid: np.ndarray | None, recurrent: np.ndarray, order: range,
          trace: list | None) -> np.ndarray:
    """Gated recurrent states by word and window; words past a window's end keep the state.

    ``inputs`` is laid out (word, gate, window), so that each step works on
    long rows of memory.
    """
    state = np.zeros((STATE, inputs.shape[2]), np.float32)
    states = np.empty((len(inputs), *state.shape), np.float32)
    for t in order:
        mixed = recurrent @ state
        gates = mixed[:2 * STATE] + inputs[t, :2 * STATE]
        gates *= 0.5
        np.tanh(gates, out=gates)
        gates *= 0.5
        gates += 0.5
        keep, reset = gates[:STATE], gates[STATE:]
        new = reset * mixed[2 * STATE:]
        new += inputs[t, 2 * STATE:]
        np.tanh(new, out=new)
        if trace is not None:
            trace.append((t, state, keep, reset, new, mixed[2 * STATE:]))
        after = np.subtract(state, new, out=states[t])
        after *= keep
        after += new
        if valid is not None:
            np.copyto(after, state, where=~valid[t])
        state = after
    return states


def _forward(weights: dict, inputs: np.ndarray, valid: np.ndarray | None, traces: dict | None = None):
    """Logits of windows, with what the gradient needs."""
    states, focus = {}, 0
    for k, side in enumerate(SIDES):
        order = range(len(inputs)) if side == "forward" else range(len(inputs) - 1, -1, -1)
        own = inputs[:, 3 * STATE * k:3 * STATE * (k + 1)]
        states[side] = _read(own, valid, weights[f"{side}_state"], order,
                             None if traces is None else traces.setdefault(side, []))
        focus = focus + weights[f"{side}_attention"] @ states[side]
    if valid is not None:
        focus = np.where(valid, focus, np.float32(-1e9))
    focus = np.exp(focus - focus.max(axis=0))
    focus /= focus.sum(axis=0)
    pooled = {side: np.einsum("tb,thb->hb", focus, states[side]) for side in SIDES}
    logits = sum(weights[f"{side}_out"] @ pooled[side] for side in SIDES) + weights["bias"][0]
    return logits, states, focus, pooled


def _windows(tokens: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray | None]:
    """Token rows (word, window), and which of them lie inside their window."""
    steps = np.arange(max(1, int(sizes.max())))[:, None]
    valid = steps < sizes
    at = np.minimum(starts + steps, len(tokens) - 1)
    return tokens[at], None if valid.all() else valid


def window_logits(weights: dict, table: np.ndarray, tokens: np.ndarray, starts: np.ndarray,
                  sizes: np.ndarray) -> np.ndarray:
    """One logit per window; ``tokens`` are rows of ``table``, the gate inputs of distinct words."""
    out = np.empty(len(starts), np.float32)
    for at in range(0, len(starts), BLOCK):
        rows, valid = _windows(tokens, starts[at:at + BLOCK], sizes[at:at + BLOCK])
        inputs = np.ascontiguousarray(table[rows].transpose(0, 2, 1))
        out[at:at + BLOCK] = _forward(weights, inputs, valid)[0]
    return out


def _layout(counts: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows over documents laid end to end: starts, sizes, and each document's first window."""
    starts, sizes, firsts, at, n = [], [], [], 0, 0
    for count in counts:
        own = window_starts(count)
        starts.append(own + at)
        sizes.append(np.full(len(own), min(WINDOW, count)))
        firsts.append(n)
        at, n = at + count, n + len(own)
    return np.concatenate(starts), np.concatenate(sizes), np.array(firsts)


@dataclass
class ToxicityModel:
    """Weights and calibration; ``known`` holds the inputs of words met so far, up to a limit."""

    weights: dict
    slope: float
    offset: float
    known: dict = field(default_factory=dict, repr=False)
    table: np.ndarray | None = field(default=None, repr=False)

    def __getstate__(self):
        return {**self.__dict__, "known": {}, "table": None}

    def _rows(self, words: list[bytes]) -> np.ndarray:
        new = list(set(words).difference(self.known))
        if self.table is None or len(self.known) + len(new) > len(self.table):
            self.known, new = {}, list(set(words))
            self.table = np.zeros((max(KNOWN_WORDS, len(new)), 6 * STATE), np.float32)
        if new:
            at = len(self.known)
            self.table[at:at + len(new)] = gate_inputs(self.weights, Spelling.of(new).embed(self.weights))
            self.known.update(zip(new, range(at, at + len(new))))
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))

    def logits(self, texts) -> np.ndarray:
        """The largest window logit of each text."""
        out, words, counts = [], [], []

        def evaluate():
            if counts:
                starts, sizes, firsts = _layout(counts)
                tokens = self._rows(words) if words else np.zeros(1, np.int64)
                table = self.table if words else np.zeros((1, 6 * STATE), np.float32)
                found = window_logits(self.weights, table, tokens, starts, sizes)
                out.append(np.maximum.reduceat(found, firsts))
                words.clear()
                counts.clear()

        for text in texts:
            own = words_of(text)
            words.extend(own)
            counts.append(len(own))
            if len(words) > BLOCK * STRIDE:
                evaluate()
        evaluate()
        return np.concatenate(out).astype(np.float64) if out else np.zeros(0)

    def scores(self, texts) -> np.ndarray:
        return _sigmoid(self.slope * self.logits(texts) + self.offset)


def _scatter(rows: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sum ``values`` by row number."""
    return np.stack([np.bincount(rows, v, size) for v in values.T], axis=1).astype(np.float32)


def gradients(weights: dict, spelling: Spelling, tokens: np.ndarray, valid: np.ndarray | None,
              labels: np.ndarray) -> tuple[float, dict]:
    """Mean log loss of windows (``tokens``: word by window, rows of ``spelling``) and its gradient."""
    embedded, traces = spelling.embed(weights), {}
    inputs = np.ascontiguousarray(gate_inputs(weights, embedded)[tokens].transpose(0, 2, 1))
    logits, states, focus, pooled = _forward(weights, inputs, valid, traces)
    loss = float(np.mean(np.logaddexp(0, logits) - labels * logits))
    error = ((_sigmoid(logits) - labels) / len(labels)).astype(np.float32)
    grad = {"bias": np.array([error.sum()], np.float32)}
    by_pooled = {side: weights[f"{side}_out"][:, None] * error for side in SIDES}
    by_focus = sum(np.einsum("hb,thb->tb", by_pooled[side], states[side]) for side in SIDES)
    by_focus = focus * (by_focus - (focus * by_focus).sum(axis=0))
    by_embedded = 0
    for side in SIDES:
        recurrent = weights[f"{side}_state"]
        grad[f"{side}_out"] = pooled[side] @ error
        grad[f"{side}_attention"] = np.einsum("tb,thb->h", by_focus, states[side])
        by_states = (focus[:, None] * by_pooled[side]
                     + by_focus[:, None] * weights[f"{side}_attention"][:, None])
        by_inputs = np.empty((len(tokens), 3 * STATE, len(labels)), np.float32)
        by_recurrent, by_state = np.zeros_like(recurrent), np.zeros((STATE, len(labels)), np.float32)
        for t, before, keep, reset, new, mixed in reversed(traces[side]):
            by_state = by_state + by_states[t]
            here = by_state if valid is None else by_state * valid[t]
            by_new = here * (1 - keep) * (1 - new * new)
            by_keep = here * (before - new) * keep * (1 - keep)
            by_reset = by_new * mixed * reset * (1 - reset)
            by_inputs[t] = np.concatenate([by_keep, by_reset, by_new])
            by_mixed = np.concatenate([by_keep, by_reset, by_new * reset])
            by_recurrent += by_mixed @ before.T
            by_state = by_state - here + here * keep + recurrent.T @ by_mixed
        by_words = _scatter(tokens.ravel(), by_inputs.transpose(0, 2, 1).reshape(-1, 3 * STATE), len(embedded))
        grad[f"{side}_state"], grad[f"{side}_in_bias"] = by_recurrent, by_words.sum(axis=0)
        grad[f"{side}_in"] = embedded.T @ by_words
        by_embedded = by_embedded + by_words @ weights[f"{side}_in"].T
    grad["words"] = _scatter(spelling.whole, by_embedded, len(weights["words"]))
    grad["trigrams"] = _scatter(spelling.trigrams, np.repeat(by_embedded, spelling.sizes(), axis=0),
                                len(weights["trigrams"]))
    return loss, grad


def fit(texts: list, labels: np.ndarray, base_rate: float, steps: int = 300, batch: int = 64,
        rate: float = 0.01, seed: int = 7, left_out: float = 0.5,
        decay: float = 0.5) -> ToxicityModel:
    """Train on whole documents: each step follows the gradient of every document's worst window.

    A fifth of the documents of each label is set aside for the calibration, whose intercept
    also corrects for the sample's share of toxic documents (``base_rate`` is
    the share among all labelled documents).  With fewer than five documents of a label
    none can be spared, and only the share is corrected.  Against learning documents by heart,
    each step leaves out the share ``left_out`` of their words, and weights decay.
    """
    draw = np.random.default_rng(seed)
    labels = np.asarray(labels, np.float32)
    vocabulary: dict[bytes, int] = {}
    documents = [np.array([vocabulary.setdefault(w, len(vocabulary)) for w in words_of(t)], np.int64) for t in texts]
    usable = np.array([i for i, words in enumerate(documents) if len(words)], np.int64)
    weights = initial_weights(seed)
    chance = min(max(base_rate, 1e-4), 1 - 1e-4)
    usual = float(np.log(chance / (1 - chance)))
    if len(set(labels[usable].tolist())) < 2:
        return ToxicityModel(weights, 0.0, usual)
    spelling = Spelling.of(list(vocabulary))
    rated = [usable[labels[usable] == y] for y in (0, 1)]
    aside = [rows[4::5] for rows in rated]
    by_label = [np.setdiff1d(rows, own) for rows, own in zip(rated, aside)]
    first, second = ({k: np.zeros_like(v) for k, v in weights.items()} for _ in range(2))
    for step in range(1, steps + 1):
        picked = np.concatenate([draw.choice(rows, batch // 2) for rows in by_label])
        # Words left out at random keep the network from learning documents by heart.
        parts = [documents[i][np.append(True, draw.random(len(documents[i]) - 1) >= left_out)] for i in picked]
        distinct, tokens = np.unique(np.concatenate(parts), return_inverse=True)
        own = spelling.take(distinct)
        starts, sizes, firsts = _layout(list(map(len, parts)))
        found = window_logits(weights, gate_inputs(weights, own.embed(weights)), tokens, starts, sizes)
        worst = [a + int(np.argmax(found[a:b])) for a, b in zip(firsts, np.append(firsts[1:], len(found)))]
        _, grad = gradients(weights, own, *_windows(tokens, starts[worst], sizes[worst]), labels[picked])
        speed = rate * min(1.0, 2 * (1 - (step - 1) / steps))
        for k, g in grad.items():
            weights[k] *= 1 - speed * decay
            first[k] += 0.1 * (g - first[k])
            second[k] += 0.01 * (g * g - second[k])
            weights[k] -= speed * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-6)
    # Steps see as many toxic documents as others, so the usual share is all that is missing here.
    model = ToxicityModel(weights, 1.0, usual)
    if all(map(len, aside)):
        held = np.concatenate(aside)
        model.slope, model.offset = calibrate(model.logits([texts[i] for i in held]), labels[held], base_rate)
    return model


def calibrate(logits: np.ndarray, labels: np.ndarray, base_rate: float) -> tuple[float, float]:
    """Slope and intercept of a logistic curve, each label weighted to its share in the corpus."""
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    importance = np.where(labels == 1, base_rate / share, (1 - base_rate) / (1 - share))
    x = np.stack([logits, np.ones_like(logits)], axis=1)

    def loss(coef: np.ndarray) -> float:
        z = x @ coef
        return importance @ (np.logaddexp(0, z) - labels * z) + 0.025 * ((coef - [1.0, 0.0]) ** 2).sum()

    coef = np.array([0.5, 0.0])
    for _ in range(50):
        chance = _sigmoid(x @ coef)
        slope = (importance * (chance - labels)) @ x + 0.05 * (coef - [1.0, 0.0])
        curve = (x * (importance * chance * (1 - chance))[:, None]).T @ x + 0.05 * np.eye(2)
        change = np.linalg.solve(curve, slope)
        # Where the curve is flat a full step overshoots.
        while np.abs(change).max() > 1e-6 and loss(coef - change) > loss(coef):
            change /= 2
        coef -= change
        if np.abs(change).max() < 1e-6:
            break
    return float(max(coef[0], 1e-3)), float(coef[1])


def train(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Fit on about ``documents`` rows of ``docs`` (``doc_id``, ``text``) at most.

    ``labels`` has a ``label`` (0 or 1) for some of the ids.  The sample is drawn
    from the labels alone and sent to the documents, whose texts stay in place.
    """
    sample, counts = even_sample(labels.select("doc_id", "label"), documents, "doc_id")
    rows = collected(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"))
    return fit(rows["text"].tolist(), rows["label"].to_numpy(), counts.get(1, 0) / max(1, sum(counts.values())))


def toxicity(model: ToxicityModel, text: Column) -> Column:
    """The chance, 0 to 1, that ``text`` is toxic."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(texts))

    return score(text)
