"""SentencePiece encoding and decoding by a streaming Viterbi search.

The search runs over the pieces that end at each character. Two neighbouring pieces
are allowed only if merging their joined text gives back just these two; of a BPE
model's vocabulary exactly one path then reaches each character, and it is the
model's own encoding. Only the last characters, as many as the longest piece has,
can still begin a new piece, so wherever the paths that lead to them meet, all ids
before that boundary are final and leave the window.

Most words are short, and each distinct one is searched once: many of them together,
one character of all words at a time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

BLANK = "▁"
#: Words whose ids are remembered, and pairs of pieces, each per task.
MEMORY = 400_000
#: Longest word, in characters, that is remembered.
SHORT = 32
#: Characters of text whose words are looked up together.
TOGETHER = 300_000
#: Slots for the pairs of pieces that were judged last.
PAIR_SLOTS = 1 << 20
MIX = 0x9E3779B97F4A7C15 - (1 << 64)


class PieceCodec:
    """Encodes and decodes with the vocabulary of a SentencePiece BPE model with byte fallback.

    The model's normaliser must be the identity with a blank put before each text.
    """

    def __init__(self, content: bytes) -> None:
        self.content = content
        self._scores: dict[str, float] = {}

    @classmethod
    def from_file(cls, path: str) -> PieceCodec:
        with open(path, "rb") as file:
            return cls(file.read())

    def __getstate__(self) -> dict:
        return {"content": self.content, "_scores": {}}

    def _load(self) -> None:
        model = SentencePieceProcessor(model_proto=self.content)
        size = model.vocab_size()
        self._pieces = model.id_to_piece(list(range(size)))
        plain = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self._ids = {self._pieces[i]: i for i in plain}
        self._bytes = {int(self._pieces[i][3:5], 16): i for i in range(size) if model.is_byte(i)}
        self._byte_of = {i: b for b, i in self._bytes.items()}
        self._scores = {self._pieces[i]: model.get_score(i) for i in plain}
        self._longest = max(map(len, self._ids))
        # By its last two characters, how long a piece can be.
        self._reach: dict[str, int] = {}
        for piece in self._ids:
            self._reach[piece[-2:]] = max(len(piece), self._reach.get(piece[-2:], 1))
        # Where no piece holds a blank after another character, nothing crosses the start of a word.
        crossing = any(BLANK in p.lstrip(BLANK) for p in self._ids)
        # Nor is there a piece with a line feed, which stands as a byte.
        one_line = not any("\n" in p for p in self._ids)
        words = f"{BLANK}+[^{BLANK}\n]*|\n[^{BLANK}\n]*" if one_line else f"{BLANK}+[^{BLANK}]*"
        self._words = re.compile("(?s).+" if crossing else words)
        self._known: dict[str, bytes] = {}  # 32-bit ids
        self._pairs: dict[tuple[str, str], bool] = {}
        self._made: dict[str, tuple[float, str, str]] = {}
        self._text_of = [p.replace(BLANK, " ") for p in self._pieces]
        for byte, number in self._bytes.items():
            if byte < 128:  # a character by itself; the others only make one together
                self._text_of[number] = chr(byte)
                del self._byte_of[number]
        self._load_endings()

    def _load_endings(self) -> None:
        """The pieces as a tree read from their last characters, for the search of many words at once."""
        # An ASCII character without a piece of its own is written as one byte, which then stands for it.
        names = {chr(b): i for b, i in self._bytes.items() if b < 128} | self._ids
        self._names = [*self._pieces, ""]  # the last one is what precedes a word
        for name, number in names.items():
            self._names[number] = name
        self._widths = np.array([len(name) for name in self._names])
        nodes: dict[int, int] = {}  # by the node before and the character: the node after
        ends = {}
        for name, number in names.items():
            node = 0
            for code in map(ord, reversed(name)):
                node = nodes.setdefault(node << 21 | code, len(nodes) + 1)
            ends[node] = number
        self._steps = pd.Index(np.fromiter(nodes, np.int64, len(nodes)))  # step i leads to node i + 1
        self._piece_at = np.full(len(nodes) + 1, -1)
        self._piece_at[list(ends)] = list(ends.values())
        self._judged = np.full(PAIR_SLOTS, -1)  # 2 * pair + whether it fits

    def _merged(self, text: str, until: int) -> list[str]:
        """A text's characters merged, best score first, the leftmost of equals, down to ``until`` parts."""
        parts = list(text)
        while len(parts) > until:
            scores = [self._scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:], strict=False)]
            best = max(scores)
            if best == -np.inf:
                break
            at = scores.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _halves(self, piece: str) -> tuple[float, str, str]:
        """When a piece comes about, as minus its score, and the two parts that it is merged from.

        Single characters are there from the start. So that it can't stand anywhere, a
        piece that merging never makes has no parts.
        """
        known = self._made.get(piece)
        if known is None:
            known = (-np.inf, piece, piece)
            if len(piece) > 1:
                parts = self._merged(piece, until=2)
                known = (-self._scores[piece], *parts) if len(parts) == 2 else (np.inf, "", "")
            self._made[piece] = known
        return known

    def _fit(self, left: str, right: str) -> bool:
        """Whether merging leaves the two pieces side by side.

        Seen backwards in time, the later of the two parts at the seam falls into its
        halves. Had the parts at the seam been merged before that, the pieces would not
        be there; of equal merges the left one comes first.
        """
        if len(self._pairs) >= MEMORY:
            self._pairs.clear()
        a, b, parted, left_parted = left, right, np.inf, True
        (made_a, _, tail), (made_b, head, _) = self._halves(a), self._halves(b)
        fits = made_a < np.inf and made_b < np.inf
        while fits and a:
            joined = -self._scores.get(a + b, -np.inf)
            if joined < parted or (joined == parted < np.inf and not left_parted):
                fits = False
            elif made_a == made_b == -np.inf:
                break
            elif made_a > made_b:
                a, parted, left_parted = tail, made_a, True
                made_a, _, tail = self._halves(a)
            else:
                b, parted, left_parted = head, made_b, False
                made_b, head, _ = self._halves(b)
        self._pairs[left, right] = fits
        return fits

    def _emit(self, out: list[int], piece: str) -> None:
        number = self._ids.get(piece)
        if number is None:  # a character without a piece of its own
            out.extend(self._bytes[b] for b in piece.encode("utf-8", "replace"))
        else:
            out.append(number)

    def search(self, text: str) -> list[int]:
        """Ids of a text that starts with a blank, by the streaming search."""
        out: list[int] = []
        base, last = 0, [""]  # last[i]: the piece that ends i characters after base
        ids, pairs, reach = self._ids, self._pairs, self._reach
        for end in range(1, len(text) + 1):
            for begin in range(max(base, end - reach.get(text[end - 2 : end], 1)), end):
                piece = text[begin:end]
                if piece in ids or end - begin == 1:
                    left = last[begin - base]
                    fits = pairs.get((left, piece))
                    if self._fit(left, piece) if fits is None else fits:
                        break
            last.append(piece)
            if len(last) > 4 * self._longest:
                base, last = self._commit(out, base, last)
        path = []
        at = len(last) - 1
        while at > 0:
            path.append(last[at])
            at -= len(last[at])
        for piece in reversed(path):
            self._emit(out, piece)
        return out

    def _commit(self, out: list[int], base: int, last: list[str]) -> tuple[int, list[str]]:
        """Emit what all surviving paths share and begin the window at the boundary where they meet."""
        alive = set(range(len(last) - self._longest, len(last)))
        while len(alive) > 1:
            at = max(alive)
            alive.remove(at)
            alive.add(at - len(last[at]))
        meet = at = alive.pop()
        path = []
        while at > 0:
            path.append(last[at])
            at -= len(last[at])
        for piece in reversed(path):
            self._emit(out, piece)
        return base + meet, last[meet:]

    def _fit_all(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """``_fit`` of many pairs of pieces, given by their ids."""
        pairs = left.astype(np.int64) * len(self._names) + right
        slots = (pairs * MIX >> 40) & (PAIR_SLOTS - 1)
        judged = self._judged[slots]
        new = np.flatnonzero(judged >> 1 != pairs)
        if len(new):
            distinct, which = np.unique(pairs[new], return_inverse=True)
            names = self._names
            fits = [self._fit(names[a], names[b]) for a, b in zip(*(x.tolist() for x in np.divmod(distinct, len(names))), strict=True)]
            judged[new] = (2 * distinct + fits)[which]
            self._judged[slots[new]] = judged[new]
        return (judged & 1).astype(bool)

    def _search_all(self, words: list[str]) -> None:
        """Remember the ids of short words, found by the same search as in ``search``."""
        words.sort(key=len, reverse=True)
        codes = np.array(words, f"<U{SHORT}").view(np.int32).reshape(len(words), SHORT).T
        lengths = np.array([len(word) for word in words])
        last = np.full((lengths[0] + 1, len(words)), len(self._names) - 1, np.int32)  # last[i]: the piece that ends after i characters
        plain = np.ones(len(words), bool)
        for end in range(1, lengths[0] + 1):
            rows = np.arange(np.count_nonzero(lengths >= end))
            nodes, found = np.zeros(len(rows), np.int64), []
            for begin in range(end - 1, -1, -1):
                nodes = self._steps.get_indexer(nodes << 21 | codes[begin, rows]) + 1
                if begin == end - 1:
                    plain[rows[nodes == 0]] = False
                rows, nodes = rows[nodes > 0], nodes[nodes > 0]
                if not len(rows):
                    break
                pieces = self._piece_at[nodes]
                found.append((begin, rows[pieces >= 0], pieces[pieces >= 0]))
            # The longest piece that fits; a single character if none does.
            ends = last[end]
            for begin, rows, pieces in reversed(found):
                open_ = ends[rows] == len(self._names) - 1
                rows, pieces = rows[open_], pieces[open_]
                fits = self._fit_all(last[begin, rows], pieces) if begin < end - 1 else slice(None)
                ends[rows[fits]] = pieces[fits]
        # The way back, from each word's end.
        path, rows, at = [], np.arange(len(words)), lengths
        while len(rows):
            pieces = last[at, rows]
            path.append((rows, pieces))
            at = at - np.maximum(self._widths[pieces], 1)
            rows, at = rows[at > 0], at[at > 0]
        rows, pieces = (np.concatenate(x[::-1]) for x in zip(*path, strict=True))
        ids = pieces[np.argsort(rows, kind="stable")].astype(np.int32).tobytes()
        edges = (4 * np.cumsum(np.bincount(rows))).tolist()
        for word, known, begin, end in zip(words, plain.tolist(), [0, *edges], edges, strict=False):
            # Characters of several bytes without a piece of their own are left to the search of one text.
            self._known[word] = ids[begin:end] if known else self._found(word)

    def _found(self, word: str) -> bytes:
        return np.array(self.search(word), np.int32).tobytes()

    def encode_all(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of whole texts, without begin and end tokens; none for null and empty ones."""
        if not self._scores:
            self._load()
        split = [self._words.findall(BLANK + text.replace(" ", BLANK)) if text else [] for text in texts]
        if len(self._known) >= MEMORY:
            self._known.clear()
        known = self._known
        new = [word for word in set().union(*split) if len(word) <= SHORT and word not in known]
        if new:
            self._search_all(new)
        return [np.frombuffer(b"".join([known.get(w) or self._found(w) for w in words]), np.int32) for words in split]

    def decode(self, ids) -> str:
        """The text of a list of ids; bytes that are no UTF-8 become the replacement character."""
        if not self._scores:
            self._load()
        text_of = self._text_of
        if self._byte_of.keys().isdisjoint(ids):
            return "".join([text_of[number] for number in ids]).removeprefix(" ")
        parts: list[str] = []
        run = bytearray()
        for number in ids:
            byte = self._byte_of.get(number)
            if byte is not None:
                run.append(byte)
                continue
            if run:
                parts.append(run.decode("utf-8", "replace"))
                run.clear()
            parts.append(text_of[number])
        parts.append(run.decode("utf-8", "replace"))
        return "".join(parts).removeprefix(" ")

    def decode_all(self, lists: pa.ListArray) -> pa.Array:
        """The texts of many lists of ids; null for null.

        Pieces are looked up and joined for all lists at once. Only lists with bytes that
        make a character together are decoded one by one.
        """
        if not self._scores:
            self._load()
        offsets, ids = lists.offsets, lists.values
        texts = pc.binary_join(pa.ListArray.from_arrays(offsets, pa.array(self._text_of).take(ids)), "")
        texts = pc.if_else(pc.starts_with(texts, " "), pc.utf8_slice_codeunits(texts, 1), texts)
        parts = np.isin(ids.to_numpy(), list(self._byte_of))
        if not (parts.any() or lists.null_count):
            return texts
        places = offsets.to_numpy()
        odd = np.diff(np.concatenate([[0], np.cumsum(parts)])[places]) > 0
        one_by_one = [self.decode(lists[int(i)].values.to_numpy().tolist()) for i in np.flatnonzero(odd)]
        texts = pc.replace_with_mask(texts, pa.array(odd), pa.array(one_by_one, pa.string()))
        return pc.if_else(lists.is_valid(), texts, None)


def _together(batch: pa.Array) -> Iterator[list[str | None]]:
    """The texts of a batch in groups of about ``TOGETHER`` characters."""
    group, size = [], 0
    for value in batch:
        group.append(value.as_py())
        size += len(group[-1] or "")
        if size >= TOGETHER:
            yield group
            group, size = [], 0
    if group:
        yield group


def encode_pieces(text: Column, codec: PieceCodec) -> Column:
    """The ids of a text as an array; empty for null."""

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = [np.zeros(0, np.int32)]
            for texts in _together(batch):
                found += codec.encode_all(texts)
            edges = np.cumsum([len(f) for f in found], dtype=np.int32)
            yield pa.ListArray.from_arrays(pa.array(edges), pa.array(np.concatenate(found)))

    return ids(text)


def decode_pieces(ids: Column, codec: PieceCodec) -> Column:
    """The text of an array of ids; null for null."""

    @F.arrow_udf("string")
    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield codec.decode_all(batch)

    return texts(ids)
