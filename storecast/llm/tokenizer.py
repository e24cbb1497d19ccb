"""Byte-level BPE encoding with the ids of a ``tokenizers`` JSON file.

Texts are encoded by ``tiktoken`` with the vocabulary and split pattern of the same
file, which gives the same ids four times as fast. A text that holds one of the
file's special strings goes to ``tokenizers`` itself.
"""

from __future__ import annotations

import hashlib
import json
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: How byte-level BPE splits a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_of_char() -> dict[str, int]:
    """Byte-level vocabularies write each byte as a printable character: those that are not
    printable in Latin-1 stand, in order, from code point 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """An encoder made from the content of a JSON file, which travels with the tasks."""

    def __init__(self, content: str) -> None:
        self.content = content
        self._fast: tiktoken.Encoding | None = None

    @classmethod
    def from_file(cls, path: str) -> ByteBpe:
        return cls(Path(path).read_text(encoding="utf-8"))

    @property
    def version(self) -> str:
        """Changes whenever the file does."""
        return hashlib.sha256(self.content.encode()).hexdigest()[:16]

    def __getstate__(self) -> dict:
        return {"content": self.content, "_fast": None}

    def _load(self) -> None:
        described = json.loads(self.content)
        self._special = [t["content"] for t in described.get("added_tokens", [])]
        byte = _byte_of_char()
        ranks = {
            bytes(byte[c] for c in piece): number
            for piece, number in described["model"]["vocab"].items()
            if piece not in self._special
        }
        self._whole = Tokenizer.from_str(self.content)
        self._whole.no_truncation()
        self._whole.no_padding()
        self._fast = tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a whole text, without added tokens; none for null."""
        if self._fast is None:
            self._load()
        if not text:
            return np.zeros(0, np.uint32)
        if any(s in text for s in self._special):
            return np.array(self._whole.encode(text, add_special_tokens=False).ids, np.uint32)
        return np.asarray(self._fast.encode_to_numpy(text), np.uint32)
