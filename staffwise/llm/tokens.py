"""Token ids of whole text batches, encoding each distinct word once."""

from __future__ import annotations

import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from staffwise.llm.wordscan import SPACES, Scanner, byte_table, spans

# Known words are forgotten beyond this many, which bounds memory and changes no result.
CACHED_WORDS = 500_000


def tokenizer_path(folder: str | None = None) -> str:
    """The word-level BPE vocabulary in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


# ASCII letters are 1, ASCII punctuation is 2.  The vocabulary never joins the two, but for the
# apostrophe, which takes letters after it ("'s").
_LETTERS = byte_table((0x41, 0x5A), (0x61, 0x7A))
_KINDS = _LETTERS + 2 * byte_table((0x21, 0x26), (0x28, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7E)).astype(np.uint8)


class WordTokens:
    """Encodes texts with a tokenizer that ignores case and white space, so that words are independent.

    Texts that may hold the names of special tokens (``<|...|>``) are encoded whole.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.scan = Scanner(SPACES, lower=True, kinds=_KINDS)
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.first = self.size = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def _encode(self, words: list[str]) -> list[list[int]]:
        # Plain letters need no normalisation or splitting and go straight to the merges.
        plain, merge = [w.isascii() and w.isalpha() for w in words], self.tokenizer.model.tokenize
        rest = iter(self.tokenizer.encode_batch_fast([w for w, p in zip(words, plain, strict=True) if not p], add_special_tokens=False))
        return [[t.id for t in merge(w)] if p else next(rest).ids for w, p in zip(words, plain, strict=True)]

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after another, and each text's id count; null is empty."""
        special = pc.fill_null(pc.match_substring(texts, "<|"), False)
        if pc.any(special).as_py():
            out = [self._words(texts[i : i + 1]) if not s else self._whole(texts[i].as_py()) for i, s in enumerate(special.to_pylist())]
            return np.concatenate([ids for ids, _ in out]), np.concatenate([size for _, size in out])
        return self._words(texts)

    def _whole(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, np.int32), np.array([len(ids)])

    def _words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = self.scan(texts)
        distinct, example, which = np.unique(words.hash, return_index=True, return_inverse=True)
        if len(self.known) > CACHED_WORDS:
            self._forget()
        at = np.searchsorted(self.known, distinct)
        new = np.ones(len(distinct), bool)
        inside = at < len(self.known)
        new[inside] = self.known[at[inside]] != distinct[inside]
        if new.any():
            held = words.data.tobytes()
            places = example[new]
            encoded = self._encode([held[a:b].decode() for a, b in zip(words.start[places].tolist(), words.end[places].tolist(), strict=True)])
            size = np.fromiter(map(len, encoded), np.int64, len(encoded))
            first = len(self.ids) + np.cumsum(size) - size
            self.ids = np.concatenate([self.ids, np.array(list(chain.from_iterable(encoded)), np.int32)])
            self.known = np.insert(self.known, at[new], distinct[new])
            self.first = np.insert(self.first, at[new], first)
            self.size = np.insert(self.size, at[new], size)
            at = np.searchsorted(self.known, distinct)
        word = at[which]
        size = self.size[word]
        before = np.concatenate([[0], np.cumsum(size)])
        return self.ids[spans(self.first[word], size)], np.diff(before[words.first])
