"""Document quality from a conditional random field over lines.

A linear-chain field labels every line good or bad from its own features and
those of its neighbours. The marginal probability of "good", from the
forward-backward recursion, is averaged over the document with the lines' lengths
as weights, and a calibrated table turns that share into a probability that the
document is good.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storecast.llm.sampling import labelled_sample, rising

LOWER, UPPER, DIGIT, MARK = 1, 2, 3, 4
#: Punctuation of ordinary prose; every other character that is no letter, digit or space is a mark.
PROSE = ".,;:?'\"()-"
LEVELS = 40
#: Lines of one training sequence; longer documents are several sequences.
SEQUENCE = 64

_kinds: list[np.ndarray] = []


def _kind_table() -> np.ndarray:
    """The kind of every code point."""
    if not _kinds:
        table = np.zeros(0x110000, np.uint8)
        for code in range(0x110000):
            char = chr(code)
            if char.isalpha():
                table[code] = UPPER if char.isupper() else LOWER
            elif char.isdigit():
                table[code] = DIGIT
            elif not char.isspace() and char not in PROSE:
                table[code] = MARK
        _kinds.append(table)
    return _kinds[0]


def line_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Features and lengths of the lines that hold a word; neighbours' features stand beside a line's own."""
    lines = [line for line in text.split("\n") if line and not line.isspace()]
    if not lines:
        return np.zeros((0, 13)), np.zeros(0)
    sizes = np.array([len(line) for line in lines])
    codes = np.frombuffer("".join(lines).encode("utf-32-le", "replace"), np.uint32)
    kinds = _kind_table()[codes]
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    lower, upper, digit, mark = (np.add.reduceat(kinds == k, starts, dtype=np.int64) for k in (LOWER, UPPER, DIGIT, MARK))
    words = [line.split() for line in lines]
    count = np.array([len(w) for w in words])
    kinds_of_word = np.array([len(set(w)) for w in words])
    own = np.stack(
        [
            upper / np.maximum(lower + upper, 1),
            np.minimum(1, 4 * mark / np.maximum(sizes, 1)),
            1 - kinds_of_word / count,
            np.minimum(1, 4 * digit / np.maximum(sizes, 1)),
            1 / count,
            np.minimum(1, sizes / count / 30),
        ],
        axis=1,
    )
    beside = np.zeros_like(own)
    beside[1:] += own[:-1] / 2
    beside[:-1] += own[1:] / 2
    return np.concatenate([np.ones((len(lines), 1)), own, beside], axis=1), sizes


@dataclass
class LineModel:
    """Weights of the field and the calibrated table."""

    weights: np.ndarray = field(default_factory=lambda: np.zeros(13))
    #: Log-odds that a line keeps the label of the line before it.
    stay: float = 0.0
    table: list[float] = field(default_factory=lambda: [0.5] * LEVELS)

    def marginals(self, features: np.ndarray) -> np.ndarray:
        """Probability of "good" for each line, by forward-backward in log-odds."""
        own = (features @ self.weights).tolist()
        forth, back = self._pass(own), self._pass(own[::-1])[::-1]
        odds = np.clip(np.array(own) + forth + back, -50, 50)
        return 1 / (1 + np.exp(-odds))

    def _pass(self, own: list[float]) -> np.ndarray:
        """What the lines before each line say about it, as log-odds."""
        keep, out, said = math.exp(self.stay), [], 0.0
        for value in own:
            out.append(said)
            odds = math.exp(min(50.0, max(-50.0, said + value)))
            said = math.log((keep * odds + 1) / (odds + keep))
        return np.array(out)

    def good_share(self, text: str | None) -> float | None:
        """Share of the text, by length, that is good; None if no line holds a word."""
        features, sizes = line_features(text or "")
        return float(self.marginals(features) @ sizes / sizes.sum()) if len(sizes) else None

    def score(self, text: str | None) -> float:
        share = self.good_share(text)
        return 0.0 if share is None else self.table[min(LEVELS - 1, int(share * LEVELS))]


def _batch_pass(own: np.ndarray, stay: float) -> np.ndarray:
    """``LineModel._pass`` for many sequences at once: sequences by row, lines by column."""
    keep, said, out = math.exp(stay), np.zeros(len(own)), np.zeros_like(own)
    for i in range(own.shape[1]):
        out[:, i] = said
        odds = np.exp(np.clip(said + own[:, i], -50, 50))
        said = np.log((keep * odds + 1) / (odds + keep))
    return out


def _climb(grid: np.ndarray, held: np.ndarray, label: np.ndarray, weights: np.ndarray, stay: float, steps: int):
    """Gradient ascent (Adam) on the field's log-likelihood of the line labels."""
    pairs = held[:, 1:] & held[:, :-1]
    same = ((label[:, 1:] == label[:, :-1]) & pairs).sum()
    total, moment, spread = held.sum(), np.zeros(len(weights) + 1), np.zeros(len(weights) + 1)
    for step in range(1, steps + 1):
        own = np.where(held, grid @ weights, 0.0)
        forth, back = _batch_pass(own, stay), _batch_pass(own[:, ::-1], stay)[:, ::-1]
        good = 1 / (1 + np.exp(-np.clip(own + forth + back, -50, 50)))
        # Probability that two neighbours agree: the odds of each pair from what stands outside it.
        left, right = (own + forth)[:, :-1], (own + back)[:, 1:]
        keep = math.exp(stay)
        agree = keep * (np.exp(np.clip(left + right, -60, 60)) + 1)
        agree = agree / (agree + np.exp(np.clip(left, -60, 60)) + np.exp(np.clip(right, -60, 60)))
        slope = np.append(
            np.einsum("sl,slf->f", np.where(held, label - good, 0.0), grid), same - np.where(pairs, agree, 0.0).sum()
        ) / total
        slope -= 0.001 * np.append(weights, stay)
        moment, spread = 0.9 * moment + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        change = 0.2 * (moment / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
        weights, stay = weights + change[:-1], float(np.clip(stay + change[-1], 0.0, 4.0))
    return weights, stay


def fit_quality(sample: list[tuple[str, int]], sizes: dict[int, int] | None = None, rounds: int = 4) -> LineModel:
    """Learn line labels from document labels, then calibrate on a third of the sample.

    Lines of good documents are good. Lines of bad documents start as bad; after
    each round those that the field finds good become good, but for the worst
    line, so that a clean paragraph in a bad document is not held against it.
    Without documents of both classes every text scores 0.5.
    """
    classes = {label for _, label in sample}
    if classes != {0, 1}:
        return LineModel()
    by_class = {k: [text for text, label in sample if label == k] for k in (0, 1)}
    learn = [(t, k) for k, texts in by_class.items() for i, t in enumerate(texts) if i % 3 or len(texts) < 3]
    rows, labels, held = [], [], []
    for text, label in learn:
        features, _ = line_features(text)
        for start in range(0, len(features), SEQUENCE):
            part = features[start : start + SEQUENCE]
            short = SEQUENCE - len(part)
            rows.append(np.pad(part, ((0, short), (0, 0))))
            held.append(np.arange(SEQUENCE) < len(part))
            labels.append(label)
    if not rows:
        return LineModel()
    grid, held, labels = np.stack(rows), np.stack(held), np.array(labels)
    label = np.repeat(labels[:, None], SEQUENCE, axis=1)
    weights, stay = np.zeros(grid.shape[2]), 0.0
    for _ in range(rounds):
        weights, stay = _climb(grid, held, label, weights, stay, steps=60)
        own = np.where(held, grid @ weights, np.inf)
        label = np.where((own > 0) & (own > own.min(axis=1, keepdims=True)), 1, 0)
        label[labels == 1] = 1
    model = LineModel(weights, stay)
    counts = [[0.0, 0.0] for _ in range(LEVELS)]
    for k, texts in by_class.items():
        held_back = texts[::3]
        for text in held_back:
            share = model.good_share(text)
            if share is not None:
                counts[min(LEVELS - 1, int(share * LEVELS))][1 - k] += (sizes or {k: len(held_back)})[k] / len(held_back)
    model.table = rising([(a, b) for a, b in counts])
    return model


def train_quality(docs: DataFrame, labels: DataFrame, per_class: int = 2000) -> LineModel:
    """Fit on a sample of at most about ``per_class`` labelled documents of each class."""
    return fit_quality(*labelled_sample(docs, labels.where("quality IN (0, 1)"), "quality", per_class))


def quality(text: Column, model: LineModel) -> Column:
    """Probability, 0 to 1, that a text is good; 0 for null texts and texts without a word."""

    @F.arrow_udf("double")
    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([model.score(value.as_py()) for value in batch], pa.float64())

    return scores(text)
