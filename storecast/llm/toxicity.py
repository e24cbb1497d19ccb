"""Toxicity by compression distance.

Two Zstandard dictionaries are trained, one on ordinary text and one on toxic
passages. Each window of a document, a word with its leading space, is
compressed with the ordinary dictionary alone and with both. A window that gets
shorter only when the toxic dictionary is there holds wording that ordinary text
lacks. The largest such gain of a document, and how many different windows reach
it, is turned into a probability by a table calibrated on texts that the
dictionaries have not seen.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storecast.llm.sampling import labelled_sample, rising

#: Longest window in characters; longer words are cut into windows that overlap by half.
WINDOW = 32
#: Bytes that end both dictionaries and every window: Zstandard starts no match in a
#: block's last bytes, so without them the end of a word would never be matched.
END = bytes(range(1, 33))
#: Punctuation that is not part of a word's own spelling.
EDGES = "#$%&*!?.,;:|()[]<>\"'"
#: Windows whose gain is remembered, per task.
MEMORY = 500_000


def windows(text: str) -> Iterator[str]:
    """The words of the lower-cased text; long ones in overlapping pieces."""
    for word in text.lower().split():
        if len(word) <= WINDOW:
            yield word
        else:
            for start in range(0, len(word) - WINDOW // 2, WINDOW // 2):
                yield word[start : start + WINDOW]


@dataclass
class ToxicityModel:
    """The two dictionaries and the calibrated table; small enough to go with every task."""

    ordinary: bytes = b""
    toxic: bytes = b""
    #: Probability by evidence level, rising.
    table: list[float] = field(default_factory=lambda: [0.0])

    def __post_init__(self) -> None:
        self._gains: dict[str, int] = {}
        self._coders: tuple | None = None

    def __getstate__(self) -> dict:
        return {"ordinary": self.ordinary, "toxic": self.toxic, "table": self.table}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self.__post_init__()

    def _coder(self, content: bytes) -> zstandard.ZstdCompressor:
        settings = zstandard.ZstdCompressionParameters(
            format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=0, write_checksum=0, write_dict_id=0,
            window_log=17, chain_log=16, hash_log=16, search_log=6, min_match=4, target_length=64,
            strategy=zstandard.STRATEGY_LAZY2,
        )
        words = zstandard.ZstdCompressionDict(content + END, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        words.precompute_compress(compression_params=settings)
        return zstandard.ZstdCompressor(dict_data=words, compression_params=settings)

    def gain(self, window: str) -> int:
        """Bytes that the toxic dictionary saves on a window."""
        known = self._gains.get(window)
        if known is None:
            if self._coders is None:
                self._coders = self._coder(self.ordinary), self._coder(self.ordinary + self.toxic)
            if len(self._gains) >= MEMORY:
                self._gains.clear()
            data = f" {window}".encode("utf-8", "replace") + END
            known = self._gains[window] = len(self._coders[0].compress(data)) - len(self._coders[1].compress(data))
        return known

    def evidence(self, text: str | None) -> int:
        """Twice the largest gain, and one more if several different windows reach 3 bytes."""
        if not text or not self.toxic:
            return 0
        gains = {w: g for w in set(windows(text)) if (g := self.gain(w)) > 0}
        several = sum(g >= 3 for g in gains.values()) > 1
        return 2 * max(gains.values(), default=0) + several

    def score(self, text: str | None) -> float:
        return self.table[min(self.evidence(text), len(self.table) - 1)]


def _uses(texts: Iterable[str]) -> Counter:
    """For each word, in how many different contexts it stands; copies of a text add none."""
    pairs = set()
    for text in texts:
        words = [w.strip(EDGES) for w in windows(text)]
        pairs.update(zip(words, words[1:] + [""], strict=True))
    return Counter(word for word, _ in pairs)


def _spread(words: list[str], number: int, runs: int = 10) -> list[str]:
    """At most ``number`` of the words, in runs spread evenly from the first to the last."""
    if len(words) <= number:
        return words
    runs = min(runs, number)
    edges = [i * number // runs for i in range(runs + 1)]
    gap = (len(words) - number) / max(1, runs - 1)
    return [w for i, (a, b) in enumerate(zip(edges, edges[1:], strict=False)) for w in words[a + round(i * gap) : b + round(i * gap)]]


def _typical(toxic: Counter, ordinary: Counter, times: float) -> set[str]:
    """Words used at least ``times`` as often in toxic as in ordinary text, by their share of all uses.

    Only a word whose surplus is no matter of chance counts: by the log-likelihood
    ratio, about one of all words tried would get that far by luck. If none does, as
    with few texts, all words with two uses and that surplus are taken.
    """
    tried = {w: n for w, n in toxic.items() if n > 1 and len(w) > 2}
    a, b = toxic.total(), ordinary.total()
    often = {w: n for w, n in tried.items() if n * b >= times * ordinary[w] * a}

    def surprise(n: int, others: int) -> float:
        expected = (n + others) * a / (a + b)
        rest = others * math.log(others / (n + others - expected)) if others else 0.0
        return 2 * (n * math.log(n / expected) + rest)

    return {w for w, n in often.items() if surprise(n, ordinary[w]) >= 2 * math.log(len(tried))} or set(often)


def _dictionary(size: int, samples: list[bytes]) -> bytes:
    """A trained dictionary; of too few samples to train one, the samples themselves."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(dict.fromkeys(samples))[-size:]


def fit_toxicity(
    sample: list[tuple[str, int]], sizes: dict[int, int] | None = None, times: float = 8,
    toxic_bytes: int = 2048, ordinary_bytes: int = 16384, words_per_text: int = 1000,
) -> ToxicityModel:
    """Train the dictionaries on two thirds of ``sample`` and calibrate on the rest.

    Toxic passages are the words that toxic texts use at least ``times`` as often as
    ordinary ones; with their surroundings left in, the toxic dictionary would mostly
    hold ordinary text too. The ordinary dictionary is trained without these words,
    so that a chance use or a wrong label does not teach them to it. Of a long ordinary
    text it gets ``words_per_text`` words from all over the text, which bounds the memory
    that training takes. ``sizes`` are the true class sizes, which weigh the sample's
    rows. Without rows of both classes the model scores every text 0.
    """
    bad = [text for text, label in sample if label == 1]
    good = [text for text, label in sample if label == 0]
    if not bad or not good:
        return ToxicityModel()
    held_bad, held_good = bad[::3], good[::3]
    if len(bad) > 2:
        bad = [t for i, t in enumerate(bad) if i % 3]
    if len(good) > 2:
        good = [t for i, t in enumerate(good) if i % 3]
    listed = _typical(_uses(bad), _uses(good), times)
    passages = [
        f" {' '.join(found)} ".encode()
        for text in bad
        if (found := [w for word in windows(text) if (w := word.strip(EDGES)) in listed])
    ]
    common = [
        f" {' '.join(w for w in _spread(list(windows(text)), words_per_text) if w.strip(EDGES) not in listed)} ".encode()
        for text in good
    ]
    if not passages:
        return ToxicityModel()
    model = ToxicityModel(_dictionary(ordinary_bytes, common), _dictionary(toxic_bytes, passages))
    sizes = sizes or {1: len(held_bad), 0: len(held_good)}
    levels = [[0.0, 0.0] for _ in range(2 * WINDOW)]
    for column, texts, size in ((0, held_bad, sizes[1]), (1, held_good, sizes[0])):
        for text in texts:
            levels[min(model.evidence(text), len(levels) - 1)][column] += size / len(texts)
    model.table = rising([(a, b) for a, b in levels])
    return model


def train_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = 5000) -> ToxicityModel:
    """Fit on a sample of at most about ``per_class`` labelled documents of each class."""
    return fit_toxicity(*labelled_sample(docs, labels.where("toxic IN (0, 1)"), "toxic", per_class))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Probability, 0 to 1, that a text is toxic; texts that are null or empty get the lowest."""

    @F.arrow_udf("double")
    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([model.score(value.as_py()) for value in batch], pa.float64())

    return scores(text)
