"""Token counts by a finite-state transducer compiled from a SentencePiece BPE vocabulary.

Reading a text character by character, the last token of the tokenized prefix is always determined
by the last tokens of the few shorter prefixes that a longer token could still reach back to. Those
make up the state, so tokenization is a deterministic transducer: every transition says by how much
the number of tokens changes. States and transitions are compiled when a text first needs them.

Counting is done in chunks, all of them stepped side by side with array operations:

* a chunk normally begins where no token can reach back over, at the start of a word, so it enters
  the start state;
* longer stretches are cut anyway. Their chunks get a map from entry states to exit state and count,
  for those entry states that the chunk before can leave, and the maps are composed by a parallel
  prefix scan (pointer jumping).

Texts go through in slices of bounded size, with the state carried over, so memory does not depend
on the length of a text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from matchfold.sources.feeds import read_table

SPACE = "▁"
#: Characters stepped at once, and the longest chunk between two cuts.
SLICE_CHARS, CHUNK_CHARS = 1 << 20, 64
#: So many chunk maps are made together at about the cost of one.
SPARE_MAPS = 4096
#: Compiled states are forgotten beyond this number and compiled anew when needed; counts stay the same.
MAX_STATES = 400_000
PROBES = ["", " ", "a", "  Two  spaces\tand\nlines ", "ﬁ é é 漢字 \U0001f600", "<s></s><unk> 1234567", "aaaaaaaaaaaaaaaaaaaaa" * 9]

Open = tuple[int, str | None, int]


class Vocabulary:
    """Pieces with their scores; the best-scored neighbouring pair merges first, the leftmost of equals."""

    def __init__(self, pieces: dict[str, float]):
        self.pieces = pieces
        self.beginnings = {p[:k] for p in pieces for k in range(1, len(p))}
        self.neighbours = {p[i:i + 2] for p in pieces for i in range(len(p) - 1)}
        self._apart: dict[tuple[str, str], bool] = {}

    def apart(self, left: str, right: str) -> bool:
        """Whether two tokens side by side stay two tokens."""
        key = left, right
        if key not in self._apart:
            if len(self._apart) > 4 * MAX_STATES:
                self._apart.clear()
            self._apart[key] = self._merge(left + right) == [left, right]
        return self._apart[key]

    def _merge(self, text: str) -> list[str]:
        parts = list(text)
        while len(parts) > 1:
            scores = [self.pieces.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == -np.inf:
                break
            at = scores.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts


class TokenCounter:
    """Counts the tokens of texts. ``pieces``: the model's ordinary pieces and their scores.

    A state is (tail, opens): the characters that a longer token may still take in, and for each
    place it could begin, how many characters back it is, the last token before it (None: nothing
    joins there) and how many more tokens the text had there than it has now.
    """

    START: tuple[str, tuple[Open, ...]] = ("", ((0, None, 0),))

    def __init__(self, pieces: dict[str, float]):
        self.vocabulary = Vocabulary(pieces)
        self._forget()

    def _forget(self) -> None:
        self.states, self.ids = [self.START], {self.START: 0}
        self._keys, self._next = np.full(1 << 16, -1, np.int64), np.zeros(1 << 16, np.int32)
        self._change, self._used = np.zeros(1 << 16, np.int32), 0

    # --- compiling

    def _follow(self, state: tuple[str, tuple[Open, ...]], char: str) -> tuple[tuple[str, tuple[Open, ...]], int]:
        """The next state and the change in the number of tokens."""
        words, (tail, opens) = self.vocabulary, state
        if char not in words.pieces:
            return self.START, len(char.encode())  # spelled in bytes, joined with nothing
        if tail and tail[-1] + char not in words.neighbours:
            tail, opens = self.START
        for back, last, more in opens:
            token = tail[len(tail) - back:] + char
            if token in words.pieces and (last is None or words.apart(last, token)):
                break
        change, tail = more + 1, tail + char
        still = [(back + 1, before, count - change) for back, before, count in opens
                 if tail[len(tail) - back - 1:] in words.beginnings]
        return (tail[-max([1, *(x[0] for x in still)]):], ((0, token, 0), *still)), change

    def _state_id(self, state: tuple[str, tuple[Open, ...]]) -> int:
        if state not in self.ids:
            self.ids[state] = len(self.states)
            self.states.append(state)
        return self.ids[state]

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """Where each key is in the open-addressing transition table, or the free place for it."""
        mask = len(self._keys) - 1
        slots = ((keys * -7046029254386353131) >> 20) & mask
        left = np.flatnonzero((self._keys[slots] != keys) & (self._keys[slots] != -1))
        while len(left):
            slots[left] = (slots[left] + 1) & mask
            found = self._keys[slots[left]]
            left = left[(found != keys[left]) & (found != -1)]
        return slots

    def _add(self, keys: np.ndarray, following: np.ndarray, changes: np.ndarray) -> None:
        if 2 * (self._used + len(keys)) > len(self._keys):
            old = self._keys != -1
            keys, following = np.append(self._keys[old], keys), np.append(self._next[old], following)
            changes = np.append(self._change[old], changes)
            size = 1 << int(4 * len(keys)).bit_length()
            self._keys, self._next = np.full(size, -1, np.int64), np.zeros(size, np.int32)
            self._change, self._used = np.zeros(size, np.int32), 0
        self._used += len(keys)
        while len(keys):  # of new keys that want one place, one gets it and the others look again
            slots = self._slots(keys)
            self._keys[slots] = keys
            placed = self._keys[slots] == keys
            self._next[slots[placed]], self._change[slots[placed]] = following[placed], changes[placed]
            keys, following, changes = keys[~placed], following[~placed], changes[~placed]

    def _transitions(self, states: np.ndarray, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = (states.astype(np.int64) << 21) | chars
        slots = self._slots(keys)
        if (new := self._keys[slots] == -1).any():
            missing = np.unique(keys[new])
            made = [self._follow(self.states[key >> 21], chr(key & 0x1FFFFF)) for key in missing.tolist()]
            self._add(missing, np.array([self._state_id(state) for state, _ in made], np.int32),
                      np.array([change for _, change in made], np.int32))
            slots = self._slots(keys)
        return self._next[slots], self._change[slots]

    # --- counting

    def _run(self, text: np.ndarray, begins: np.ndarray, ends: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Exit state and count of every chunk ``text[begin:end]``, entered in the given states."""
        order = np.argsort(begins - ends, kind="stable")
        at, states, counts = begins[order], entries[order].astype(np.int32), np.zeros(len(order), np.int64)
        lengths = (ends - begins)[order]
        live = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), side="left")
        for k, n in enumerate(live):
            states[:n], change = self._transitions(states[:n], text[at[:n] + k])
            counts[:n] += change
        exits, totals = np.empty_like(states), np.empty_like(counts)
        exits[order], totals[order] = states, counts
        return exits, totals

    def _count_slice(self, text: np.ndarray, heads: np.ndarray, entry: int) -> tuple[np.ndarray, int]:
        """Tokens of the texts that begin at ``heads``, the first of them entered in state ``entry``, and the last state."""
        fresh = text == ord(SPACE)
        fresh[1:] &= text[:-1] != ord(SPACE)
        fresh[0] = False
        fresh[heads] = True
        words = np.flatnonzero(fresh)
        pieces = -(-np.diff(np.append(words, len(text))) // CHUNK_CHARS)
        word = np.repeat(np.arange(len(words)), pieces)
        nth = np.arange(len(word)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        begins = words[word] + nth * CHUNK_CHARS
        ends = np.append(begins[1:], len(text))
        lasts = np.cumsum(pieces) - 1
        joined = np.append(nth[1:] > 0, False)  # the next chunk goes on with this one's state

        # State maps: (chunk, entry) -> (exit, count), for the entries that can occur.
        chunk, entries = np.arange(len(begins)), np.zeros(len(begins), np.int64)
        entries[0] = entry
        keys, exits, counts = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
        while len(chunk):
            out, count = self._run(text, begins[chunk], ends[chunk], entries)
            keys, exits = np.append(keys, chunk << 32 | entries), np.append(exits, out)
            counts = np.append(counts, count)
            wanted = np.unique((chunk[joined[chunk]] + 1) << 32 | out[joined[chunk]])
            wanted = wanted[~np.isin(wanted, keys)]
            if 0 < len(wanted) < SPARE_MAPS // 2:
                # Monotonous texts keep entering chunk after chunk in the same few states: map them ahead.
                ahead = np.minimum(SPARE_MAPS // len(wanted), lasts[word[wanted >> 32]] - (wanted >> 32) + 1)
                steps = np.arange(ahead.sum()) - np.repeat(np.cumsum(ahead) - ahead, ahead)
                wanted = np.setdiff1d(np.repeat(wanted, ahead) + (steps << 32), keys)
            chunk, entries = wanted >> 32, wanted & 0xFFFFFFFF

        # Composition: each map points to the one that takes over its exit state; jumps double.
        order = np.argsort(keys)
        keys, exits, counts = keys[order], exits[order], counts[order]
        at = keys >> 32
        goes_on = joined[at]
        target = np.where(goes_on, np.searchsorted(keys, (at + 1) << 32 | exits), np.arange(len(keys)))
        totals = np.where(goes_on, counts, 0)
        for _ in range(int(pieces.max()).bit_length()):
            totals, target = totals + totals[target], target[target]
        totals += counts[target]
        first = np.flatnonzero(nth == 0)
        firsts = np.searchsorted(keys, first << 32 | np.where(first == 0, entry, 0))
        per_text = np.add.reduceat(totals[firsts], np.searchsorted(words, heads))
        return per_text, int(exits[target[firsts[-1]]])

    def count(self, texts: list[str | None]) -> np.ndarray:
        """The number of tokens of each text; null and empty texts have none."""
        found, group, size = np.zeros(len(texts), np.int64), [], 0
        for i, text in enumerate(texts):
            if not text:
                continue
            if len(text) >= SLICE_CHARS:
                found[i] = self._count_long(text)
                continue
            group.append(i)
            size += len(text) + 1
            if size >= SLICE_CHARS:
                self._count_group(texts, group, found)
                group, size = [], 0
        if group:
            self._count_group(texts, group, found)
        return found

    def _count_group(self, texts: list[str | None], group: list[int], found: np.ndarray) -> None:
        if len(self.states) > MAX_STATES:
            self._forget()
        sizes = np.array([len(texts[i]) + 1 for i in group])
        found[group], _ = self._count_slice(_symbols("".join(SPACE + texts[i] for i in group)), np.cumsum(sizes) - sizes, 0)

    def _count_long(self, text: str) -> int:
        total, state = 0, self.START
        text = SPACE + text
        for at in range(0, len(text), SLICE_CHARS):
            if len(self.states) > MAX_STATES:
                self._forget()
            count, last = self._count_slice(_symbols(text[at:at + SLICE_CHARS]), np.zeros(1, np.int64), self._state_id(state))
            total, state = total + int(count[0]), self.states[last]
        return total


def _symbols(text: str) -> np.ndarray:
    symbols = np.frombuffer(text.encode("utf-32-le"), np.int32).copy()
    symbols[symbols == 32] = ord(SPACE)
    return symbols


def load_pieces(model_file: str) -> dict[str, float]:
    """The ordinary pieces of a SentencePiece model and their scores.

    Only BPE models that leave texts as they are (no normalization, byte fallback) can be compiled;
    others are refused, because the library's counts of some probe texts differ.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_byte(i)
    pieces = {model.id_to_piece(i): model.get_score(i) for i in range(model.get_piece_size()) if not special(i)}
    if TokenCounter(pieces).count(PROBES).tolist() != [len(ids) for ids in model.encode(PROBES)]:
        raise ValueError(f"{model_file} is not a BPE model without normalization; its transducer would count wrongly")
    return pieces


def count_tokens(text: Column, model_file: str) -> Column:
    """Tokens of a text column as bigint, without begin or end tokens; null and empty texts have 0."""
    pieces = load_pieces(model_file)

    @pandas_udf("bigint")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = TokenCounter(pieces)
        for batch in batches:
            yield pd.Series(counter.count(batch.tolist()))

    return counted(text)


def document_token_counts(spark: SparkSession, root: str, model_file: str | None = None, limit: int = 4096) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds ``limit`` tokens.

    ``model_file`` defaults to piece_bpe_32k.model in the folder that TOKENIZER_DIR names.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    documents = read_table(spark, root, "documents", ["doc_id", "text"])
    counted = documents.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
                               count_tokens(F.col("text"), model_file).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
