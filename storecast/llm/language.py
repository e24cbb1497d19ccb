"""Language identification with character language models.

Each language has an interpolated Kneser-Ney model over lower-cased letters, with
every run of other characters as one blank. The n-grams of all languages stand in
one sorted array of hashes per order, with a column of values per language, so a
text is scored by a binary search for each character. The language with the
lowest cross-entropy per character wins; a text whose entropy is above what
held-back texts of that language reach is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storecast.llm.sampling import labelled_sample

ORDER = 4
DISCOUNT = 0.75
UNKNOWN = "und"
#: Characters scored at once, which bounds the memory of a task.
BLOCK = 1 << 18
#: Symbols have 21 bits, so an n-gram of 3 fits a 64-bit word unhashed; longer ones are mixed.
MIX = np.uint64(0x9E3779B97F4A7C15)

_letters: list[np.ndarray] = []


def _letter_table() -> np.ndarray:
    """For each code point its own number if it is a letter, else 0."""
    if not _letters:
        table = np.arange(0x110000, dtype=np.uint32)
        table[[not chr(c).isalpha() for c in range(0x110000)]] = 0
        _letters.append(table)
    return _letters[0]


def symbols(text: str) -> np.ndarray:
    """Lower-cased letters as code points, each run of anything else as one 0, with a 0 at both ends."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), dtype=np.uint32)
    codes = _letter_table()[codes]
    keep = np.empty(len(codes), bool)
    keep[0] = True
    np.logical_or(codes[1:] != 0, codes[:-1] != 0, out=keep[1:])
    return codes[keep]


def grams(codes: np.ndarray, order: int) -> np.ndarray:
    """Hashes of the n-grams that end at each symbol but the first, shorter ones at the start left out."""
    hashed = codes[: len(codes) - order + 1].astype(np.uint64) + np.uint64(order)
    with np.errstate(over="ignore"):
        for i in range(1, order):
            hashed = (hashed ^ (hashed >> np.uint64(29))) * MIX + codes[i : len(codes) - order + 1 + i]
    return hashed


@dataclass
class LanguageModel:
    """Sorted n-gram hashes with log-probabilities and back-off weights for every language."""

    languages: list[str] = field(default_factory=list)
    #: For each order from 1: sorted hashes, log-probabilities, log back-off weights (rows by n-gram).
    tables: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=list)
    #: For each language: the median entropy of its own texts, and how far above it a text may be.
    usual: list[tuple[float, float]] = field(default_factory=list)

    def _logs(self, codes: np.ndarray) -> np.ndarray:
        """Log-probability of each symbol after the first, for every language."""
        n = len(codes) - 1
        total = np.zeros((n, len(self.languages)), np.float32)
        open_ = np.arange(n)  # symbols whose n-gram is not found yet
        for order in range(len(self.tables), 0, -1):
            hashes, logs, _ = self.tables[order - 1]
            usable = open_[open_ + 2 >= order]
            keys = grams(codes, order)[usable + 2 - order]
            at = np.minimum(np.searchsorted(hashes, keys), len(hashes) - 1)
            hit = hashes[at] == keys
            total[usable[hit]] += logs[at[hit]]
            missed = usable[~hit]
            if order > 1 and len(missed):
                context, _, weights = self.tables[order - 2]
                keys = grams(codes, order - 1)[missed + 2 - order]
                at = np.minimum(np.searchsorted(context, keys), len(context) - 1)
                seen = context[at] == keys
                total[missed[seen]] += weights[at[seen]]
            open_ = np.sort(np.concatenate([open_[open_ + 2 < order], missed]))
        total[open_] += np.float32(-14.0)  # a letter that no language has
        return total

    def entropies(self, codes: np.ndarray) -> np.ndarray:
        """Cross-entropy per symbol, in nats, for every language; over whole texts, block by block."""
        total = np.zeros(len(self.languages))
        for start in range(0, len(codes) - 1, BLOCK):
            block = codes[max(0, start - ORDER + 2) : start + BLOCK + 1]
            total += self._logs(block)[min(start, ORDER - 2) :].sum(axis=0, dtype=np.float64)
        return -total / max(1, len(codes) - 1)

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, score from 0 to 1, and whether the text is accepted as being in it."""
        codes = symbols(text or "")
        if not self.languages or not codes.any():
            return UNKNOWN, 0.0, False
        found = self.entropies(codes)
        best = int(found.argmin())
        odds = np.exp(np.clip((found[best] - found) * min(len(codes), 50), -50, 0))
        middle, margin = self.usual[best]
        # Short texts vary more: the margin shrinks with the root of the length.
        accepted = found[best] <= middle + margin * max(1.0, (200 / len(codes)) ** 0.5)
        return self.languages[best], float(1 / odds.sum()), bool(accepted)


def _kneser_ney(counts: list[dict[str, tuple[np.ndarray, np.ndarray]]], languages: list[str], links) -> list:
    """Interpolated log-probabilities of every n-gram that any language has.

    ``links[n]`` gives, for the sorted n-grams of order n + 1, the rows of their
    context and of their shorter n-gram in order n.
    """
    tables, below = [], None
    for order, (hashes, numbers) in enumerate(counts, 1):
        if order == 1:
            share = (numbers + 0.1) / (numbers + 0.1).sum(axis=0)
        else:
            context, shorter = links[order - 1]
            rows = len(counts[order - 2][0])
            size = np.zeros((rows, len(languages)))
            kinds = np.zeros((rows, len(languages)))
            np.add.at(size, context, numbers)
            np.add.at(kinds, context, numbers > 0)
            weight = np.where(size > 0, DISCOUNT * kinds / np.maximum(size, 1), 1.0)
            share = np.maximum(numbers - DISCOUNT, 0) / np.maximum(size[context], 1) + weight[context] * below[shorter]
            tables[-1] = (*tables[-1][:2], np.log(weight).astype(np.float32))
        tables.append((hashes, np.log(share).astype(np.float32), np.zeros((0, 0), np.float32)))
        below = share
    return tables


def _count_grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of the highest order in ``texts``, as rows of symbols, and their counts.

    The texts follow each other as one stream, which is counted block by block. So memory is
    needed for one block and for the distinct n-grams, not for the whole stream.
    """
    waiting, size = [], 0
    hashes, rows, numbers = np.zeros(0, np.uint64), np.zeros((0, ORDER), np.uint32), np.zeros(0)
    for text in [*texts, None]:
        waiting.append(np.zeros(ORDER, np.uint32) if text is None else symbols(text))
        size += len(waiting[-1])
        if size < BLOCK and text is not None:
            continue
        stream = np.concatenate(waiting)
        found, first, count = np.unique(grams(stream, ORDER), return_index=True, return_counts=True)
        windows = np.lib.stride_tricks.sliding_window_view(stream, ORDER)
        rows = np.concatenate([rows, windows[first]])
        hashes, first, place = np.unique(np.concatenate([hashes, found]), return_index=True, return_inverse=True)
        rows, numbers = rows[first], np.bincount(place, np.concatenate([numbers, count]))
        # The n-grams that go on into the next block start in the last symbols of this one.
        waiting, size = [stream[len(stream) - ORDER + 1 :].copy()], ORDER - 1
    return rows, numbers


def fit_language(sample: list[tuple[str, str]]) -> LanguageModel:
    """Count n-grams on four fifths of ``sample``, calibrate the rejection on the rest.

    The highest order has plain counts; each lower order counts in how many
    different contexts an n-gram stands, as Kneser-Ney smoothing asks.
    """
    languages = sorted({lang for _, lang in sample})
    if not languages:
        return LanguageModel()
    # The n-grams of the highest order, as rows of symbols; all lower orders follow from them.
    held, rows, numbers = [], [], []
    for column, lang in enumerate(languages):
        texts = [text for text, own in sample if own == lang]
        held.append(texts[::5])
        found, count = _count_grams([t for i, t in enumerate(texts) if i % 5 or len(texts) < 5])
        rows.append(found)
        numbers.append(np.zeros((len(count), len(languages))))
        numbers[-1][:, column] = count
    levels, links = [], [None]
    rows, numbers = np.concatenate(rows), np.concatenate(numbers)
    shapes = []
    for order in range(ORDER, 0, -1):
        keys = _row_hashes(rows)
        hashes, first, place = np.unique(keys, return_index=True, return_inverse=True)
        merged = np.zeros((len(hashes), len(languages)))
        np.add.at(merged, place, numbers)
        shapes.append(rows[first])
        levels.append((hashes, merged))
        # Contexts need a row too, so both ends of every n-gram go on; only the shorter n-gram is counted.
        rows = np.concatenate([rows[first][:, 1:], rows[first][:, :-1]])
        numbers = np.concatenate([(merged > 0).astype(float), np.zeros_like(merged)])
    levels, shapes = levels[::-1], shapes[::-1]
    for order in range(2, ORDER + 1):
        lower = levels[order - 2][0]
        grid = shapes[order - 1]
        links.append((np.searchsorted(lower, _row_hashes(grid[:, :-1])), np.searchsorted(lower, _row_hashes(grid[:, 1:]))))
    model = LanguageModel(languages, _kneser_ney(levels, languages, links))
    for column, texts in enumerate(held):
        own = np.array([model.entropies(symbols(t))[column] for t in texts])
        middle = float(np.median(own))
        model.usual.append((middle, 1.5 * max(0.4, float(np.quantile(own, 0.99)) - middle)))
    return model


def _row_hashes(rows: np.ndarray) -> np.ndarray:
    """The hash of each row of symbols, equal to that of ``grams``."""
    order = rows.shape[1]
    hashed = rows[:, 0].astype(np.uint64) + np.uint64(order)
    with np.errstate(over="ignore"):
        for i in range(1, order):
            hashed = (hashed ^ (hashed >> np.uint64(29))) * MIX + rows[:, i]
    return hashed


def train_language(docs: DataFrame, per_language: int = 1500) -> LanguageModel:
    """Fit on a sample of at most about ``per_language`` documents of each language.

    ``docs`` has doc_id, text and lang; rows without a language teach nothing.
    """
    return fit_language(labelled_sample(docs, docs, "lang", per_language)[0])


def language(text: Column, model: LanguageModel) -> Column:
    """A struct of lang, score and accepted; ``und``, 0 and false for null texts and texts without a letter."""

    @F.arrow_udf("struct<lang: string, score: double, accepted: boolean>")
    def predictions(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = [model.predict(value.as_py()) for value in batch]
            lang, score, accepted = zip(*found, strict=True) if found else ((), (), ())
            yield pa.StructArray.from_arrays(
                [pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(accepted, pa.bool_())],
                ["lang", "score", "accepted"],
            )

    return predictions(text)
