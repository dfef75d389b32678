"""Token ids of whole texts, encoded word by word through a bounded cache.

Both tokenizer kinds used here split a text at white space before merging
anything, so the ids of a text are the ids of its words in order. A corpus
repeats its words far more often than it adds new ones, and a lookup is much
cheaper than an encoding. Arrow splits a group of texts and numbers its
distinct words, so that only these are looked up one by one.
"""

from __future__ import annotations

import os
import re
import unicodedata
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

CACHE_BYTES = 110_000_000
ENTRY_BYTES = 150

# ASCII punctuation other than an apostrophe: after a letter it is a pre-token of its own.
_MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
# A line break between two words.
_LINE_BREAK = re.compile(r"\n(?<=\S\n)(?=\S)")
# A space before more white space or at the end: runs that byte-level tokenizers keep together.
_SPACE_RUN = re.compile(r" (?:\s|\Z)")
# The space that belongs to the word after it.
_WORD_SPACE = re.compile(r" (?=\S)")


class WordEncoder:
    """Encodes texts to little-endian unsigned ids, equal to encoding each whole text.

    ``keep_spaces`` is for byte-level vocabularies, whose tokens carry the
    space before a word; otherwise white space only separates words.
    ``plain_specials`` reads the strings of special tokens in a text as
    ordinary text.
    """

    def __init__(self, path: str, keep_spaces: bool, plain_specials: bool, dtype: str = "<u4"):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = plain_specials
        self.keep_spaces = keep_spaces
        self.dtype = dtype
        # Words with the space before them, if the vocabulary keeps spaces, and punctuation right after a word.
        self.ids: dict[str, bytes] = {}
        self.marks: dict[str, bytes] = {"": b""}
        self.used = 0
        # Some vocabularies join punctuation and the line break after it.
        self.splits_lines = keep_spaces and self._ids(["x.\nX"]) == [b"".join(self._ids(["x.", "\nX"]))]
        self.specials = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        # How many bytes of text each id of a byte-level vocabulary stands for.
        vocabulary = self.tokenizer.get_vocab()
        ending = getattr(self.tokenizer.model, "end_of_word_suffix", None) or ""
        self.lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, i in vocabulary.items():
            self.lengths[i] = len(token.removesuffix(ending))

    def _ids(self, texts: list[str]) -> list[bytes]:
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, self.dtype).tobytes() for e in encoded]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as bytes of ``dtype``."""
        if not texts:
            return []
        texts = [text if text.isascii() else text.encode("utf-8", "replace").decode() for text in texts]
        firsts, words = self._split(texts)
        numbered = words.flatten().dictionary_encode()
        ids = pa.array(self._look_up(numbered.dictionary), pa.large_binary()).take(numbered.indices)
        ends = np.frombuffer(ids.buffers()[1], np.int64, len(ids) + 1)[words.offsets.to_numpy()].tolist()
        joined = memoryview(ids.buffers()[2] or b"")
        return [first + joined[a:b] for first, a, b in zip(firsts, ends, ends[1:])]

    def _split(self, texts: list[str]) -> tuple[list[bytes], pa.ListArray]:
        """The ids of what each text begins with, and the words after that."""
        if not self.keep_spaces:  # these vocabularies know lower case only
            whole = pa.array(texts, pa.large_string())
            lower = pc.ascii_lower(whole)
            for special in self.specials:
                lower = pc.if_else(pc.match_substring(lower, special), whole, lower)
            return [b""] * len(texts), pc.ascii_split_whitespace(lower)
        firsts, others = [], []
        for text in texts:
            if "\0" in text:  # it separates the words below
                first, other = text, None
            else:
                if _SPACE_RUN.search(text):  # a run stays with the word before it
                    text = _WORD_SPACE.sub("\0", text)
                else:
                    if self.splits_lines and "\n" in text:  # a line break goes with the word after it, in place of a space
                        text = _LINE_BREAK.sub(" \n", text)
                    text = text.replace(" ", "\0")
                first, found, other = text.partition("\0")
                other = other if found else None
            firsts.append(first)
            others.append(other)
        return self._ids(firsts), pc.split_pattern(pa.array(others, pa.large_string()), "\0")

    def _look_up(self, words: pa.LargeStringArray) -> list[bytes]:
        """The ids of distinct words, each kept as its letters and the punctuation after them."""
        stems = pc.utf8_rtrim(words, _MARKS)
        letters = pc.utf8_ltrim(stems, "\n")
        # Lower-casing this letter adds an accent, which joins the punctuation.
        parted = pc.and_not(pc.utf8_is_alpha(letters), pc.match_substring(letters, "\u0130"))
        stems = pc.if_else(parted, stems, words).to_numpy(False).tolist()  # much faster than to_pylist
        marks = [word[len(stem):] for word, stem in zip(words.to_numpy(False).tolist(), stems)]
        if self.used > CACHE_BYTES:
            self.ids, self.marks, self.used = {}, {"": b""}, 0
        self._learn(self.marks, list(set(marks).difference(self.marks)), self._ids)
        self._learn(self.ids, list(set(stems).difference(self.ids)), self._ids_of_words)
        return [self.ids[stem] + self.marks[mark] for stem, mark in zip(stems, marks)]

    def _learn(self, known: dict[str, bytes], new: list[str], encode: Callable[[list[str]], list[bytes]]) -> None:
        ids = encode(new)
        known.update(zip(new, ids))
        self.used += sum(map(len, new)) + sum(map(len, ids)) + ENTRY_BYTES * len(new)

    def _ids_of_words(self, words: list[str], per_call: int = 200) -> list[bytes]:
        """The ids of each word: many are encoded as one text, which is cut where the bytes of each word end."""
        if self.keep_spaces:
            words = [word if word[:1] == "\n" and self.splits_lines else " " + word for word in words]
        rows = [words[i:i + per_call] for i in range(0, len(words), per_call)]
        texts = [("" if self.keep_spaces else " ").join(row) for row in rows]
        out = []
        for row, encoded in zip(rows, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            ids = np.array(encoded.ids, self.dtype)
            ends = np.cumsum([len(word) if word.isascii() else self._bytes(word) for word in row])
            reached = np.concatenate([[0], np.cumsum(self.lengths[ids])])
            cuts = np.searchsorted(reached, ends)
            if reached[-1] == ends[-1] and (reached[cuts] == ends).all():
                raw, at = ids.tobytes(), (cuts * ids.itemsize).tolist()
                out += [raw[a:b] for a, b in zip([0, *at], at)]
            else:  # the vocabulary changes the length of some word
                out += self._ids(row)
        return out

    def _bytes(self, word: str) -> int:
        return len((word if self.keep_spaces else unicodedata.normalize("NFC", word).lower()).encode())


@lru_cache(maxsize=2)
def encoder(path: str, keep_spaces: bool, plain_specials: bool, dtype: str = "<u4") -> WordEncoder:
    """The encoder of this worker process, kept from task to task."""
    return WordEncoder(path, keep_spaces, plain_specials, dtype)


def tokenizer_path(path: str | None, name: str) -> str:
    """``path``, or the file ``name`` in the folder that TOKENIZER_DIR gives on the machine that asks."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


def groups_of(texts: list[str], chars: int = 2_000_000):
    """Index ranges of consecutive texts that hold about ``chars`` characters together."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= chars:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)
