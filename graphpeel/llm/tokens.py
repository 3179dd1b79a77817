"""Token ids of whole texts, one word at a time.

For vocabularies that drop white space (``word_bpe_49k.json`` is one) the ids
of a text are those of its words, one after another.  A word is therefore
encoded once per worker process and looked up from then on, which is many
times faster than encoding texts, since most words of a corpus are repeats.
"""

from __future__ import annotations

import os
import re
import string
from collections.abc import Iterable, Iterator

import numpy as np
from tokenizers import Tokenizer

from graphpeel.llm.words import Words, in_groups, new_seed

#: Words a worker remembers; it starts anew beyond that.
MAX_WORDS = 300_000
#: Punctuation that is always cut from the letters before it.
TAIL = string.punctuation.replace("'", "").encode()
LETTERS = re.compile("[a-zß-öø-ÿ]+")
WORD_END = "</w>"
_encoders: dict[str, WordEncoder] = {}


class Ragged:
    """Growing list of short integer arrays, stored end to end."""

    def __init__(self):
        self.count = 0
        self.flat = np.empty(1 << 16, np.uint32)
        self.starts = np.zeros(1 << 14, np.int64)

    def append(self, flat: np.ndarray, lengths: np.ndarray) -> None:
        first, self.count = self.count, self.count + len(lengths)
        ends = self.starts[first] + np.cumsum(lengths, dtype=np.int64)
        if self.count >= len(self.starts):
            self.starts = np.resize(self.starts, 2 * self.count)
        if len(lengths) and ends[-1] > len(self.flat):
            self.flat = np.resize(self.flat, 2 * ends[-1])
        self.flat[self.starts[first] : self.starts[first] + len(flat)] = flat
        self.starts[first + 1 : self.count + 1] = ends

    def take(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The arrays at ``places``, end to end, and their lengths."""
        starts = self.starts[places]
        lengths = self.starts[places + 1] - starts
        ends = np.cumsum(lengths)
        shift = np.repeat(starts - ends + lengths, lengths)
        return self.flat[shift + np.arange(len(shift))], lengths


class Places:
    """Map from 64-bit hashes to 0, 1, 2, … in the order they were added (open addressing)."""

    def __init__(self):
        self.count = 0
        self._clear(1 << 16)

    def _clear(self, slots: int) -> None:
        self.mask = np.uint64(slots - 1)
        self.keys = np.zeros(slots, np.uint64)
        self.values = np.full(slots, -1, np.int32)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Place of each hash, -1 where it is unknown."""
        slots = hashes & self.mask
        found = self.values[slots]
        open_ = np.flatnonzero((found >= 0) & (self.keys[slots] != hashes))
        while len(open_):
            slots[open_] = (slots[open_] + np.uint64(1)) & self.mask
            found[open_] = self.values[slots[open_]]
            open_ = open_[(found[open_] >= 0) & (self.keys[slots[open_]] != hashes[open_])]
        return found

    def add(self, hashes: np.ndarray) -> None:
        """Add hashes that are distinct and unknown; at most half of the slots are ever taken."""
        places = np.arange(self.count, self.count + len(hashes), dtype=np.int32)
        self.count += len(hashes)
        if 2 * self.count > len(self.keys):
            taken = self.values >= 0
            known, at = self.keys[taken], self.values[taken]
            self._clear(1 << (2 * self.count - 1).bit_length())
            self._put(known, at)
        self._put(hashes, places)

    def _put(self, hashes: np.ndarray, places: np.ndarray) -> None:
        slots = hashes & self.mask
        while len(hashes):
            free = np.flatnonzero(self.values[slots] < 0)
            self.values[slots[free]] = places[free]  # of several for one slot, the last stays
            self.keys[slots[free]] = hashes[free]
            left = self.values[slots] != places
            hashes, places, slots = hashes[left], places[left], (slots[left] + np.uint64(1)) & self.mask


class WordEncoder:
    """Ids of words, remembered; ``of`` shares one encoder per file in a process."""

    def __init__(self, tokenizer_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith(WORD_END)]] = True
        #: Words must be hashed with this seed.
        self.seed = new_seed()
        self._forget()

    @staticmethod
    def of(tokenizer_file: str) -> WordEncoder:
        if tokenizer_file not in _encoders:
            _encoders[tokenizer_file] = WordEncoder(tokenizer_file)
        return _encoders[tokenizer_file]

    def _forget(self) -> None:
        # Parts are letters, or what else a word holds: encoding a word's parts
        # is encoding the word.
        self.places, self.words, self.parts = Places(), Ragged(), Ragged()
        self.part_places: dict[bytes, int] = {b"": 0}
        self.parts.append(np.empty(0, np.uint32), np.zeros(1, np.int64))

    def _learn_parts(self, parts: set[bytes]) -> None:
        texts = {part: part.decode("utf-8", "replace") for part in parts}
        plain = [part for part, text in texts.items() if LETTERS.fullmatch(text)]
        for at in range(0, len(plain), 256):
            some = plain[at : at + 256]
            joined = " ".join([texts.pop(part) for part in some])
            ids = np.array(self.tokenizer.encode(joined, add_special_tokens=False).ids, np.uint32)
            # Letters alone are one piece each, which ends with a word-end token.
            ends = np.flatnonzero(self.ends[ids]) + 1
            self.part_places.update(zip(some, range(self.parts.count, self.parts.count + len(some)), strict=True))
            self.parts.append(ids, np.diff(ends, prepend=0))
        encoded = self.tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
        for part, found in zip(texts, encoded, strict=True):
            self.part_places[part] = self.parts.count
            self.parts.append(np.array(found.ids, np.uint32), np.array([len(found.ids)]))

    def _learn(self, words: Words, which: np.ndarray) -> None:
        cut = []
        for start, end in zip(words.starts[which].tolist(), words.ends[which].tolist(), strict=True):
            word = words.data[start:end]
            letters = word.rstrip(TAIL)
            # Only plain letters are sure to end where the punctuation begins.
            if len(letters) < len(word) and LETTERS.fullmatch(letters.decode("utf-8", "replace")):
                cut += (letters, word[len(letters) :])
            else:
                cut += (word, b"")
        self._learn_parts(set(cut).difference(self.part_places))
        ids, lengths = self.parts.take(np.fromiter(map(self.part_places.__getitem__, cut), np.int64, len(cut)))
        self.words.append(ids, lengths[::2] + lengths[1::2])
        self.places.add(words.hashes[which])

    def encode(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words, end to end, and the number of ids of each."""
        steps = range(0, len(words.hashes), MAX_WORDS // 2)
        found = [self._encode(words, at, at + MAX_WORDS // 2) for at in steps]
        if len(found) == 1:
            return found[0]
        return tuple(map(np.concatenate, zip((np.empty(0, np.uint32), np.empty(0, np.int64)), *found, strict=True)))

    def _encode(self, words: Words, first: int, last: int) -> tuple[np.ndarray, np.ndarray]:
        hashes = words.hashes[first:last]
        places = self.places.find(hashes)
        unknown = np.flatnonzero(places < 0)
        if len(unknown):
            _, at = np.unique(hashes[unknown], return_index=True)
            if self.words.count + len(at) > MAX_WORDS:
                self._forget()
                _, at = np.unique(hashes, return_index=True)
                unknown = np.arange(len(hashes))
            self._learn(words, first + unknown[at])
            places = self.places.find(hashes)
        return self.words.take(places)


def encode_texts(encoder: WordEncoder, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
    """All ids of each text, in order, as unsigned 32-bit integers; none for null."""
    for words in in_groups(texts, seed=encoder.seed):
        ids, lengths = encoder.encode(words)
        ends = np.concatenate([[0], np.cumsum(lengths)])[words.bounds]
        yield from np.split(ids, ends[1:-1])
