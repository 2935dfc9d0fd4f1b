"""Byte-pair encoding and decoding with a given vocabulary file.

The vocabulary is a ``tokenizers`` JSON file whose merges work on bytes, with a suffix marking
the end of a word. Texts are composed (NFC), lower-cased and split into words; white space is
dropped. Each word starts as one token per byte. An array holds its token boundaries and the
merge rank of every adjacent pair; the lowest rank is merged, its boundary deleted and the ranks
beside it refreshed, until no pair has a rank. Many words are worked on at once as the rows of
one matrix, and finished words are remembered within a task.
"""

from __future__ import annotations

import functools
import heapq
import json
import re
import unicodedata
from collections.abc import Iterable, Sequence

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.frames import with_text_results

#: words of more bytes are merged with a heap instead of repeated scans
SHORT_WORD = 96
#: words remembered by one task before it starts anew
REMEMBERED_WORDS = 400_000

_NO_RANK = np.iinfo(np.int64).max
_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
# The standard library finds the same words several times faster, but only where its classes
# agree with the Unicode ones above: not beside such separators, fractions or other scripts.
_LATIN_WORDS = re.compile(r"[^\W\d_]+|'(?:s|t|re|ve|m|ll|d)|\d|(?:[^\w\s]|_)+")
_BEYOND_LATIN = re.compile("[\x1c-\x1f²³¹¼½¾\u0250-\U0010ffff]")
_ENCODED = T.StructType(
    [
        T.StructField("n_tokens", T.LongType()),
        T.StructField("ids", T.StringType()),
        T.StructField("decoded", T.StringType()),
    ]
)


def _byte_characters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes in turn for the
    characters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return [chr(b) if b in plain else chr(0x100 + others.index(b)) for b in range(256)]


class Vocabulary:
    """Tokens, merge ranks and special tokens of a vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        ids: dict[str, int] = content["model"]["vocab"]
        suffix = content["model"]["end_of_word_suffix"] or ""
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.tokens = {i: token for token, i in {**ids, **self.special}.items()}
        letters = _byte_characters()
        self.inner = np.array([ids[c] for c in letters], np.int64)
        self.final = np.array([ids[c + suffix] for c in letters], np.int64)
        merges = [m.split(" ") if isinstance(m, str) else m for m in content["model"]["merges"]]
        self.merged = np.array([ids[a + b] for a, b in merges], np.int64)
        pairs = np.array([ids[a] << 32 | ids[b] for a, b in merges], np.int64)
        self._order = np.argsort(pairs)
        self._pairs = pairs[self._order]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of tokens; the largest integer where there is none."""
        pairs = left << 32 | right
        at = np.minimum(np.searchsorted(self._pairs, pairs), len(self._pairs) - 1)
        return np.where(self._pairs[at] == pairs, self._order[at], _NO_RANK)

    def encode_short(self, words: Sequence[bytes]) -> list[list[int]]:
        """Token ids of words of similar length, all merged side by side."""
        sizes = np.array([len(w) for w in words])
        width = int(sizes.max())
        columns = np.arange(width)
        raw = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8)
        raw = raw.reshape(len(words), width)
        parts = np.where(columns == sizes[:, None] - 1, self.final[raw], self.inner[raw])
        parts[columns >= sizes[:, None]] = -1
        ranks = np.full((len(words), width), _NO_RANK)
        ranks[:, :-1] = self.ranks(parts[:, :-1], parts[:, 1:])
        done: list[list[int]] = [[]] * len(words)
        rows = np.arange(len(words))
        while len(rows):
            each = np.arange(len(rows))
            at = ranks.argmin(axis=1)
            best = ranks[each, at]
            going = best != _NO_RANK
            for row, ids in zip(rows[~going].tolist(), parts[~going].tolist()):
                done[row] = [i for i in ids if i >= 0]
            rows, parts, ranks, at, best = (x[going] for x in (rows, parts, ranks, at, best))
            each = np.arange(len(rows))
            moved = np.minimum(columns + (columns > at[:, None]), width - 1)
            parts = np.take_along_axis(parts, moved, axis=1)
            ranks = np.take_along_axis(ranks, moved, axis=1)
            parts[:, -1], ranks[:, -1] = -1, _NO_RANK
            parts[each, at] = self.merged[best]
            after = np.minimum(at + 1, width - 1)
            ranks[each, at] = self.ranks(parts[each, at], parts[each, after])
            inner = at > 0
            each, at = each[inner], at[inner]
            ranks[each, at - 1] = self.ranks(parts[each, at - 1], parts[each, at])
        return done

    def encode_long(self, word: bytes) -> list[int]:
        """Token ids of one long word, merged in the same order with a heap of ranks."""
        parts = [*self.inner[list(word[:-1])].tolist(), int(self.final[word[-1]])]
        after = [*range(1, len(parts)), -1]
        before = list(range(-1, len(parts) - 1))
        rank_of = functools.cache(
            lambda a, b: int(self.ranks(np.array([a]), np.array([b]))[0])
        )
        heap = [(rank_of(a, b), i, a, b) for i, (a, b) in enumerate(zip(parts, parts[1:]))]
        heap = [x for x in heap if x[0] != _NO_RANK]
        heapq.heapify(heap)
        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i]
            if parts[i] != left or j < 0 or parts[j] != right:
                continue
            parts[i], parts[j], after[i] = int(self.merged[rank]), -1, after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b >= 0 and (new := rank_of(parts[a], parts[b])) != _NO_RANK:
                    heapq.heappush(heap, (new, a, parts[a], parts[b]))
        return [p for p in parts if p >= 0]

    def encode_words(self, words: Iterable[str]) -> dict[str, list[int]]:
        """Token ids of each distinct word."""
        by_size: dict[int, list[str]] = {}
        done: dict[str, list[int]] = {}
        for word in words:
            size = len(word.encode())
            if size > SHORT_WORD:
                done[word] = self.encode_long(word.encode())
            else:
                by_size.setdefault((size - 1) // 4, []).append(word)
        for similar in by_size.values():
            for i in range(0, len(similar), 20_000):
                some = similar[i : i + 20_000]
                done.update(zip(some, self.encode_short([w.encode() for w in some])))
        return done

    def split(self, text: str) -> list[str]:
        """The words of ``text`` in order, special tokens among them in their own spelling."""
        words: list[str] = []
        pattern = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        at = 0
        for found in [*pattern.finditer(text), None] if "<|" in text else [None]:
            plain = text[at : found.start() if found else len(text)]
            # lower-cased letter by letter: a sigma at the end of a word stays an inner sigma
            plain = unicodedata.normalize("NFC", plain).replace("Σ", "σ").lower()
            words += (_WORDS if _BEYOND_LATIN.search(plain) else _LATIN_WORDS).findall(plain)
            if found:
                words.append(found.group())
                at = found.end()
        return words

    def decode(self, ids: Iterable[int]) -> str:
        """The tokens of ``ids`` joined by spaces, end-of-word suffixes included."""
        return " ".join([self.tokens[i] for i in ids])


@functools.lru_cache(maxsize=2)
def load_vocabulary(path: str) -> Vocabulary:
    """The vocabulary file at ``path``, read once per process."""
    return Vocabulary(path)


def encode(
    documents: DataFrame,
    vocabulary: str,
    text: str = "text",
    into: str = "encoded",
    keep_text: bool = True,
) -> DataFrame:
    """``documents`` plus a struct ``into`` of ``n_tokens``, ``ids`` and ``decoded``.

    ``vocabulary`` is a path that every executor can read. ``ids`` are decimal numbers joined by
    one space, ``decoded`` is the text that the ids give back. A null or blank text has no token
    and empty strings.
    """

    def start():
        words = load_vocabulary(vocabulary)
        known: dict[str, tuple[str, str]] = {}

        def work(texts: list[bytes | None]) -> list[list]:
            split = [words.split((t or b"").decode("utf-8", "replace")) for t in texts]
            if len(known) > REMEMBERED_WORDS:
                known.clear()
            new = {w for ws in split for w in ws if w not in known}
            known.update({w: (str(i), w) for w, i in words.special.items()})
            for word, ids in words.encode_words(new - words.special.keys()).items():
                known[word] = (" ".join(map(str, ids)), words.decode(ids))
            ids, decoded = [], []
            for ws in split:
                found = [known[w] for w in ws]
                ids.append(" ".join([f[0] for f in found]))
                decoded.append(" ".join([f[1] for f in found]))
            return [[i.count(" ") + 1 if i else 0 for i in ids], ids, decoded]

        return work

    return with_text_results(documents, text, into, _ENCODED, start, keep_text)


def encoding_digests(encoded: DataFrame, key: str = "doc_id", into: str = "encoded") -> DataFrame:
    """Token counts and checksums of encoded documents, to compare two runs or two encoders."""
    return encoded.select(
        key,
        F.col(f"{into}.n_tokens").alias("n_tokens"),
        F.sha2(f"{into}.ids", 256).alias("ids_sha256"),
        F.sha2(f"{into}.decoded", 256).alias("decoded_sha256"),
    )
