"""Token ids of many texts at once, for byte-pair tokenizers that mark the ends of words.

Such a tokenizer drops white space and never joins tokens over it, so each distinct word between
spaces is tokenized once and remembered. New words of common Latin letters, digits and punctuation
are merged side by side in arrays; all others go through the tokenizer library itself.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

#: Words remembered by a process, characters of a long text split at once, and the longest word merged in arrays.
MEMORY_WORDS, SPLIT_CHARS, ARRAY_BYTES = 400_000, 1 << 20, 48
#: Words in these characters are the same under Unicode composition, and each character has one lower-case form.
COMMON = re.compile(r"[!-~À-ÖØ-öø-ÿ]+")
#: The tokenizer's own split of such words, and the space put between words.
SPLIT = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ ]+| ")
SPLIT_RULE = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
NO_MERGE = 1 << 30


def byte_letters() -> list[str]:
    """The character that stands for each byte: printable ones themselves, the others from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class PairMerges:
    """Merges byte pairs of many words at once, in the order of a tokenizer's merge list."""

    def __init__(self, vocabulary: dict[str, int], merges: list, suffix: str):
        letters = byte_letters()
        self.inner = np.array([vocabulary.get(c, -1) for c in letters])
        self.final = np.array([vocabulary.get(c + suffix, -1) for c in letters])
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in merges]
        keys = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in pairs], np.int64)
        self.made = np.array([vocabulary[a + b] for a, b in pairs], np.int64)
        # Open addressing; an earlier merge of a repeated pair counts.
        self.mask = (1 << int(8 * len(keys)).bit_length()) - 1
        self.keys, self.ranks = np.full(self.mask + 1, -1, np.int64), np.full(self.mask + 1, NO_MERGE)
        keys, ranks = np.unique(keys, return_index=True)
        while len(keys):
            slots = self._slots(keys)
            self.keys[slots] = keys
            placed = self.keys[slots] == keys
            self.ranks[slots[placed]] = ranks[placed]
            keys, ranks = keys[~placed], ranks[~placed]

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        slots = ((keys * -7046029254386353131) >> 30) & self.mask
        left = np.flatnonzero((self.keys[slots] != keys) & (self.keys[slots] != -1))
        while len(left):
            slots[left] = (slots[left] + 1) & self.mask
            found = self.keys[slots[left]]
            left = left[(found != keys[left]) & (found != -1)]
        return slots

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.ranks[self._slots(left << 32 | right)]

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and how many each word has. Words of similar length go together."""
        lengths = np.array([len(w) for w in words])
        order, sizes, parts = np.argsort(lengths, kind="stable"), np.zeros(len(words), np.int64), []
        for at in range(0, len(order), 20_000):
            rows = order[at:at + 20_000]
            ids, kept = self._merge([words[i] for i in rows], lengths[rows])
            sizes[rows] = kept.sum(axis=1)
            parts.append(ids[kept])
        flat, starts = np.concatenate([np.empty(0, np.int64), *parts]), np.empty(len(words), np.int64)
        starts[order] = np.cumsum(sizes[order]) - sizes[order]
        return flat[np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(len(flat))], sizes

    def _merge(self, words: list[bytes], lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        width = int(lengths.max())
        text = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(-1, width)
        # One spare column on the right stands for "no neighbour".
        ids = np.pad(self.inner[text], ((0, 0), (0, 1)))
        every, columns = np.arange(len(words)), np.arange(width + 1)
        ids[every, lengths - 1] = self.final[text[every, lengths - 1]]
        kept = columns < lengths[:, None]
        after, before = np.tile(columns + 1, (len(words), 1)), np.tile(columns - 1, (len(words), 1))
        ranks = np.full(ids.shape, NO_MERGE)
        pairs = kept[:, 1:]
        ranks[:, :-1][pairs] = self._rank(ids[:, :-1][pairs], ids[:, 1:][pairs])
        rows = every
        while len(rows):
            at = ranks[rows].argmin(axis=1)
            best = ranks[rows, at]
            going = best < NO_MERGE
            rows, at, best = rows[going], at[going], best[going]
            gone = after[rows, at]
            ids[rows, at], kept[rows, gone], ranks[rows, gone] = self.made[best], False, NO_MERGE
            right, left = after[rows, gone], before[rows, at]
            after[rows, at] = right
            has_right, has_left = right < lengths[rows], left >= 0
            ranks[rows, at] = NO_MERGE
            r, a, b = rows[has_right], at[has_right], right[has_right]
            before[r, b], ranks[r, a] = a, self._rank(ids[r, a], ids[r, b])
            r, a, b = rows[has_left], left[has_left], at[has_left]
            ranks[r, a] = self._rank(ids[r, a], ids[r, b])
        return ids, kept


class WordTokenizer:
    """Tokenizes texts by a definition in the tokenizer library's JSON format."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        model = json.loads(definition)["model"]
        # Only this split of words is known here; a tokenizer with another one goes through the library.
        known = json.dumps(SPLIT_RULE) in definition and not model.get("dropout") and not model.get("ignore_merges")
        self.merges = PairMerges(model["vocab"], model["merges"], model.get("end_of_word_suffix") or "") if known else None
        self.known: dict[str, int] = {}
        self.ids, self.starts = np.empty(0, "<u4"), np.zeros(1, np.int64)

    def _keep_only(self, words: list[str]) -> None:
        """Forget all other words. Those that are in use again are likely to come up often."""
        at = np.array([self.known[word] for word in words], np.int64)
        ids, sizes = self._look_up(words) if words else self.ids[:0], self.starts[at + 1] - self.starts[at]
        self.known, self.ids, self.starts = dict(zip(words, range(len(words)))), ids, np.append(0, np.cumsum(sizes))

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Little-endian unsigned 32-bit ids of each text, without special tokens around it."""
        parts = [[part.replace("\n", " ").split(" ") for part in split_text(text or "")] for text in texts]
        used = set().union(*(part for words in parts for part in words))
        new = used.difference(self.known)
        if len(self.known) + len(new) > MEMORY_WORDS:
            self._keep_only(list(used - new))
        if new:
            self._learn(list(new))
        return [np.concatenate([np.empty(0, "<u4"), *map(self._look_up, words)]) for words in parts]

    def _look_up(self, words: list[str]) -> np.ndarray:
        at = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        sizes = self.starts[at + 1] - self.starts[at]
        ends = np.cumsum(sizes)
        return self.ids[np.repeat(self.starts[at] - ends + sizes, sizes) + np.arange(ends[-1])]

    def _learn(self, words: list[str]) -> None:
        common, others = [], []
        for word in words:
            (common if self._is_common(word) else others).append(word)
        alone = [np.array(found.ids, "<u4") for found in self.tokenizer.encode_batch(others, add_special_tokens=False)]
        ids, sizes = self._merge_common(common)
        self.known.update(zip([*common, *others], range(len(self.known), len(self.known) + len(words))))
        self.ids = np.concatenate([self.ids, ids.astype("<u4"), *alone])
        self.starts = np.append(self.starts, self.starts[-1] + np.cumsum([*sizes, *map(len, alone)]))

    def _is_common(self, word: str) -> bool:
        return bool(self.merges and len(word) <= ARRAY_BYTES // 2 and COMMON.fullmatch(word)
                    and not ("<" in word and any(mark in word for mark in self.special)))

    def _merge_common(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if not words:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        parts = SPLIT.findall(" ".join(words).lower())
        numbers = {part: number for number, part in enumerate(dict.fromkeys([" ", *parts]))}
        at = np.fromiter(map(numbers.__getitem__, parts), np.int64, len(parts))
        ids, sizes = self.merges.encode([p.encode() for p in numbers])
        starts, word = np.cumsum(sizes) - sizes, np.cumsum(at == 0)[at > 0]
        at = at[at > 0]
        ends = np.cumsum(sizes[at])
        return (ids[np.repeat(starts[at] - ends + sizes[at], sizes[at]) + np.arange(ends[-1])],
                np.bincount(word, sizes[at], minlength=len(words)).astype(np.int64))


@lru_cache(maxsize=1)
def shared_tokenizer(definition: str) -> WordTokenizer:
    """The tokenizer of this Python process; tasks that run in it one after another share its memory."""
    return WordTokenizer(definition)


def split_text(text: str) -> Iterator[str]:
    """A long text in parts that end before a space."""
    at = 0
    while at < len(text):
        end = text.find(" ", at + SPLIT_CHARS)
        end = len(text) if end < 0 else end
        yield text[at:end]
        at = end
