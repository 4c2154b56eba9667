"""Byte-pair encoding and decoding of whole texts by forced boundaries.

No merge ever crosses a pair of bytes that stands inside no vocabulary token,
so such a pair marks a certain cut.  Texts are cut there, equal fragments are
encoded once, and the ids are joined again.  The result equals that of running
all merges over the whole text, while long texts without spaces cost no more
than short ones.

Vocabularies are read from JSON files of the ``tokenizers`` library: byte-level
BPE, with or without a suffix that marks the last byte of a word.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: The rank of a pair that has no merge.
_NEVER = np.int64(1 << 22)
#: White space of Unicode; str.split() also breaks at the separators 1C to 1F.
_SPACE = re.compile("[\t-\r \x85\xa0  -     　]+")
_SEPARATORS = re.compile("[\x1c-\x1f]")
#: A space between two words: no token of a byte-level vocabulary has it inside.
_GAP = re.compile(r"(?<=\S) (?=\S)")
BYTE_LEVEL = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Texts are encoded so many characters at a time, and so many fragments are remembered.
CHARS_AT_ONCE = 1_000_000
REMEMBERED = 300_000


def byte_letters() -> dict[str, int]:
    """The printable letter that vocabulary files write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Merger:
    """Vocabulary, merges and certain cuts of one tokenizer file."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model, letters = spec["model"], byte_letters()
        vocab, suffix = model["vocab"], model.get("end_of_word_suffix") or ""
        self.by_word = bool(suffix)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_text = re.compile("(" + ("|".join(map(re.escape, self.special)) or "(?!)") + ")")
        self.token_bytes = {i: t.encode() for t, i in self.special.items()}
        split = spec["pre_tokenizer"].get("pretokenizers", [{}])[0].get("pattern", {}).get("Regex", BYTE_LEVEL)
        self.words = regex.compile(split)
        # A symbol is a byte, or 256 + the last byte of a word where a suffix marks it.
        self.first_id = np.full(512, -1, np.int64)
        self.inside = np.zeros((512, 512), bool)
        for token, i in vocab.items():
            last = bool(suffix) and token.endswith(suffix)
            s = [letters[c] for c in (token[:-len(suffix)] if last else token)]
            self.token_bytes[i] = bytes(s) + b" " * last
            if last:
                s[-1] += 256
            if len(s) == 1:
                self.first_id[s[0]] = i
            self.inside[s[:-1], s[1:]] = True
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        pairs = np.array([vocab[a] << 20 | vocab[b] for a, b in merges], np.int64)
        self.order = np.argsort(pairs, kind="stable")
        self.pairs = pairs[self.order]
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        # Where a token is always made before it is merged on, equal pairs of a fragment can merge together.
        made = {int(i): rank for rank, i in enumerate(self.merged)}
        self.together = all(max(made.get(vocab[a], -1), made.get(vocab[b], -1)) < rank for rank, (a, b) in enumerate(merges))

    def _rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        key = a << 20 | b
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.order[at], _NEVER)

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and where each word's end.

        Words are cut at the certain cuts; in each round every fragment merges its
        pairs of the lowest rank, from left to right.  So a long run of one letter halves in each round.
        """
        sizes = np.array([len(w) for w in words], np.int64)
        ends = np.cumsum(sizes)
        symbol = np.frombuffer(b"".join(words), np.uint8).astype(np.int64)
        if self.by_word:
            symbol[ends[sizes > 0] - 1] += 256
        n = len(symbol)
        first = np.zeros(n + 1, bool)
        first[0] = first[ends] = True
        first[1:n] |= ~self.inside[symbol[:-1], symbol[1:]]
        ids, place = self.first_id[symbol], np.arange(n)
        first = first[:n]
        rank = np.full(n, _NEVER)
        joined = np.flatnonzero(~first)
        rank[joined - 1] = self._rank(ids[joined - 1], ids[joined])
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(ids):
            starts = np.flatnonzero(first)
            lengths = np.diff(np.append(starts, len(ids)))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), lengths)
            keep = lowest < _NEVER
            done.append((place[~keep], ids[~keep]))
            at = np.flatnonzero(keep & (rank == lowest))
            if self.together:  # of pairs that overlap, as in a run of one letter, every other one
                turn = np.arange(len(at))
                at = at[(turn - np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, turn, 0))) % 2 == 0]
            else:
                at = at[np.unique(np.searchsorted(starts, at, "right"), return_index=True)[1]]
            ids[at] = self.merged[rank[at]]
            keep[at + 1] = False
            new = np.cumsum(keep)[at] - 1
            ids, place, first = ids[keep], place[keep], first[keep]
            rank = rank[keep]
            follows = new[new + 1 < len(ids)]
            follows = follows[~first[follows + 1]]
            rank[new] = _NEVER
            rank[follows] = self._rank(ids[follows], ids[follows + 1])
            before = new[~first[new]] - 1
            rank[before] = self._rank(ids[before], ids[before + 1])
        place, ids = (np.concatenate([np.empty(0, np.int64), *(d[i] for d in done)]) for i in (0, 1))
        order = np.argsort(place)
        return ids[order].astype("<u4"), np.searchsorted(place[order], ends)

    def fragments(self, text: str) -> list[str]:
        """Parts of a text that are encoded on their own; equal parts have equal ids."""
        if self.by_word:
            return _SPACE.split(text) if _SEPARATORS.search(text) else text.split()
        head, *rest = _GAP.split(text)
        return [head, *(" " + r for r in rest)]

    def encode_fragments(self, fragments: list[str]) -> list[bytes]:
        """Ids of each fragment as little-endian 32-bit numbers."""
        # A word of letters only is the most frequent fragment, and needs no splitting.
        by_word, find, words, counts = self.by_word, self.words.findall, [], []
        special = self.special_text.search("\n".join(fragments)) is not None
        for f in fragments:
            if special and self.special_text.search(f):
                counts.append(0)
                continue
            if by_word:
                if not f.isascii():  # letters are lowered one by one, so a final sigma stays a plain one
                    f = unicodedata.normalize("NFC", f).replace("Σ", "σ")
                f = f.lower()
            if f.isalpha() or not by_word and f[:1] == " " and f[1:].isalpha():
                words.append(f.encode("utf-8", "surrogatepass"))
                counts.append(1)
            else:
                own = find(f)
                words += [w.encode("utf-8", "surrogatepass") for w in own]
                counts.append(len(own))
        ids, ends = self.encode_words(words)
        raw = ids.tobytes()
        at = (4 * np.append(0, ends)[np.cumsum([0, *counts])]).tolist()
        found = [raw[i:j] for i, j in zip(at, at[1:])]
        for i, f in enumerate(fragments if special else []):
            if not counts[i] and (parts := self.special_text.split(f))[1:]:
                found[i] = b"".join(self.special[p].to_bytes(4, "little") if p in self.special
                                    else self.encode_fragments([p])[0] for p in parts)
        return found

    def encode(self, texts: Iterable[str | None], known: dict[str, bytes]) -> Iterator[bytes]:
        """Ids of each text; a null counts as empty.  ``known`` remembers fragments."""
        waiting: list[list[str]] = []
        chars = 0
        for text in texts:
            waiting.append(self.fragments(text or ""))
            chars += len(text or "")
            if chars > CHARS_AT_ONCE:
                yield from self._flush(waiting, known)
                waiting, chars = [], 0
        yield from self._flush(waiting, known)

    def _flush(self, texts: list[list[str]], known: dict[str, bytes]) -> Iterator[bytes]:
        if len(known) > REMEMBERED:
            known.clear()
        new = list(set().union(*texts) - known.keys())
        for i in range(0, len(new), 50_000):
            known.update(zip(new[i:i + 50_000], self.encode_fragments(new[i:i + 50_000])))
        for t in texts:
            yield b"".join(map(known.__getitem__, t))


def encode(text: Column, path: str) -> Column:
    """Token ids of whole texts as an array of ints; nulls and empty texts have none.

    Special tokens written out in a text get their id; none are added.
    """
    @F.arrow_udf("array<int>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        merger, known = Merger(path), {}
        for batch in batches:
            parts = list(merger.encode(batch.to_pylist(), known))
            ends = np.cumsum([0, *(len(p) // 4 for p in parts)]).astype(np.int32)
            yield pa.ListArray.from_arrays(ends, pa.array(np.frombuffer(b"".join(parts), "<i4")))
    return run(text)


def decode(ids: Column, path: str) -> Column:
    """The text that token ids stand for; broken UTF-8 is replaced, null gives null."""
    @F.arrow_udf("string")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = Merger(path).token_bytes
        for batch in batches:
            flat, at, there = batch.values.to_numpy(), batch.offsets.to_numpy(), batch.is_valid().to_pylist()
            yield pa.array([b"".join(map(table.__getitem__, flat[i:j].tolist())).decode("utf-8", "replace")
                            if ok else None for i, j, ok in zip(at, at[1:], there)], pa.string())
    return run(ids)
