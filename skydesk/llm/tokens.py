"""Token ids of whole texts by the tokenizers library."""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skydesk.llm.storage import value_bytes
from skydesk.llm.words import mixed, powers

#: Distinct words whose ids a task keeps, about 30 bytes each; beyond it starts afresh.
KNOWN_WORDS = 3_000_000
#: A random odd number for each byte.
_BYTE = np.random.default_rng(99).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _hashes(words: pa.Array) -> np.ndarray:
    """64-bit hashes of strings; two of some million strings agree with a chance below one in a million."""
    data, bounds = value_bytes(words)
    power, inverse = powers(1 << max(16, len(data).bit_length()))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * power[: len(data)], out=total[1:])
    return mixed((total[bounds[1:]] - total[bounds[:-1]]) * inverse[bounds[:-1]])


class Encoder:
    """Encodes texts with a byte-level tokenizer file; words met before are looked up.

    Strings of special tokens within a text get those tokens' ids if ``special``
    is set, as the tokenizers library does by default; else they are ordinary text.
    """

    def __init__(self, path: str, special: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = not special
        # Any of these may span the words that a text is cut into.
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values() if special or not t.special]
        self.width = np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        self.line_end = self._direct(["\n"])[0][0]
        self._forget()

    def _direct(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _forget(self) -> None:
        # Sorted hashes, and for each where ``bounds`` has its word.
        self.keys, self.place = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self.bounds, self.ids = np.zeros(1, np.int64), np.zeros(0, self.width)

    def _places(self, words: pa.Array, used: np.ndarray) -> np.ndarray:
        """Where ``bounds`` has each word, after encoding the new ones.

        ``used`` is twice the word's place in ``words``, and one more if a
        space stands before it.
        """
        keys = mixed(_hashes(words)[used >> 1] + (used & 1).astype(np.uint64))
        if len(self.keys) > KNOWN_WORDS:
            self._forget()
        at = np.searchsorted(self.keys, keys)
        new = np.flatnonzero(np.append(self.keys, np.uint64(0))[at] != keys)
        if len(new):
            texts = words.take(pa.array(used[new] >> 1)).to_pylist()
            texts = [" " * space + text for text, space in zip(texts, (used[new] & 1).tolist())]
            # One word a line: few calls for many words, and only line ends have their id.
            found = self._direct(["\n".join([*texts[i : i + 500], ""]) for i in range(0, len(texts), 500)])
            ids = np.concatenate([np.array(x, self.width) for x in found])
            stop = ids == self.line_end
            place = np.arange(len(new), dtype=np.int32) + np.int32(len(self.bounds) - 1)
            self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(~stop)[stop]])
            self.ids = np.concatenate([self.ids, ids[~stop]])
            order = np.argsort(keys[new])
            self.place = np.insert(self.place, at[new][order], place[order])
            self.keys = np.insert(self.keys, at[new][order], keys[new][order])
            at = np.searchsorted(self.keys, keys)
        return self.place[at]

    def encode(self, texts: pa.Array, end: int, before: str = "") -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, ``end`` after each, and each text's bounds in them.

        ``before``, a space or nothing, is put before each text. Null counts as empty. A byte-level pre-tokenizer cuts before a single
        space and around a single line feed between other characters than
        white space, so the ids of the words between, in turn, are those of
        the text. Texts with other white space or with special tokens are
        encoded as a whole.
        """
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        if not len(texts):
            return np.zeros(0, self.width), np.zeros(1, np.int64)
        lines = pc.split_pattern(texts, "\n")
        words = pc.split_pattern(lines.flatten(), " ")
        coded = words.flatten().dictionary_encode()
        known, code = coded.dictionary, coded.indices.to_numpy()
        line_bounds = _bounds(lines)
        word_bounds = _bounds(words)
        text_bounds = word_bounds[line_bounds]

        odd = pc.or_(pc.equal(known, ""), pc.not_equal(known, pc.utf8_trim_whitespace(known))).to_numpy(zero_copy_only=False)
        whole = np.add.reduceat(odd[code], text_bounds[:-1]) > 0
        for token in self.special:
            whole |= pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
        spaced = np.ones(len(code), np.int64)
        spaced[word_bounds[:-1]] = 0
        spaced[text_bounds[:-1]] = len(before)
        code = (2 * code.astype(np.int64) + spaced)[np.repeat(~whole, np.diff(text_bounds))]
        used, code = np.unique(code, return_inverse=True)
        at = self._places(known, used)[code]

        plain = np.flatnonzero(~whole)
        lines_of = np.diff(line_bounds)
        sizes = np.diff(self.bounds)[at]
        filled = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.arange(filled[-1]) + np.repeat(self.bounds[at] - filled[:-1], sizes)]
        per_line = np.diff(word_bounds)[np.repeat(~whole, lines_of)]
        last = np.cumsum(lines_of[plain]) - 1
        closing = np.full(len(per_line), self.line_end, self.width)
        closing[last] = end
        line_ends = filled[np.cumsum(per_line)]
        ids = np.insert(ids, line_ends, closing)
        bounds = np.concatenate([[0], (line_ends + np.arange(1, len(per_line) + 1))[last]])
        if not whole.any():
            return ids, bounds
        out: list[np.ndarray] = [None] * len(texts)
        for row, text in enumerate(plain.tolist()):
            out[text] = ids[bounds[row] : bounds[row + 1]]
        rest = np.flatnonzero(whole)
        for text, found in zip(rest.tolist(), self._direct([before + text for text in texts.take(rest).to_pylist()])):
            out[text] = np.array([*found, end], self.width)
        return np.concatenate(out), np.concatenate([[0], np.cumsum([len(x) for x in out])])


def _bounds(lists: pa.Array) -> np.ndarray:
    bounds = lists.offsets.to_numpy().astype(np.int64)
    return bounds - bounds[0]


@lru_cache(maxsize=1)
def encoder(path: str, special: bool = False) -> Encoder:
    """One encoder for each Python worker."""
    return Encoder(path, special)
