"""Cut texts into pieces that a tokenizer never merges across, and remember their ids.

Most words of a corpus occur again and again, so a text is cut at spaces
where the tokenizer has a border anyway, and only pieces not met before are
encoded. Whatever happens inside a piece (special tokens, further splitting,
merging) is left to the tokenizer, so the ids equal those of the whole text.
"""

from __future__ import annotations

import functools
import itertools
import os
import re
from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from logtide.llm.text_batches import segments

# A byte-level tokenizer takes a space together with the word behind it.
_BEFORE_SPACE_AND_WORD = re.compile(r"(?= \S)")
_SPACE_BEFORE_SPACE = re.compile(r" \s| $")
# Texts that are not just words with one space between them; every white space of Unicode counts.
_WHITE = r"\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
_IRREGULAR = rf"^$|^ | [{_WHITE}]| $"
# Pieces that are encoded as one text.
JOINED = 50
# A sentence-piece tokenizer has a border in front of each run of spaces.
_FIRST_SPACE_OF_RUN = re.compile(r"(?<=[^ ]) ")


def byte_level_pieces(text: str) -> list[str]:
    """Pieces for a byte-level BPE tokenizer; joined, they give the text."""
    if _SPACE_BEFORE_SPACE.search(text) or text[:1] == " ":
        return [p for p in _BEFORE_SPACE_AND_WORD.split(text) if p]
    if not text:
        return []
    first, *rest = text.split(" ")
    return [first, *[" " + p for p in rest]]


def space_mark_pieces(text: str) -> list[str]:
    """Pieces for a sentence-piece tokenizer, each without the one space before it."""
    if not text:
        return []
    if "  " in text or text[0] == " ":
        return _FIRST_SPACE_OF_RUN.split(text)
    return text.split(" ")


class PieceIds:
    """Ids of pieces, each encoded once while there is room to remember it.

    ``encode`` turns a list of pieces into (flat ids, ids per piece). At most
    ``capacity`` pieces are kept between calls; others are encoded per call.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], capacity: int = 1_000_000):
        self._encode = encode
        self._capacity = capacity
        self._index: dict[str, int] = {}
        self._ids = np.zeros(1 << 16, dtype=np.int32)
        self._starts = np.zeros(1 << 14, dtype=np.int64)
        self._lengths = np.zeros(1 << 14, dtype=np.int64)
        self._used = 0

    def _store(self, pieces: list[str]) -> None:
        ids, lengths = self._encode(pieces)
        known, end = len(self._index) - len(pieces), self._used + len(ids)
        while end > len(self._ids):
            self._ids = np.concatenate([self._ids, np.zeros_like(self._ids)])
        while len(self._index) > len(self._starts):
            self._starts = np.concatenate([self._starts, np.zeros_like(self._starts)])
            self._lengths = np.concatenate([self._lengths, np.zeros_like(self._lengths)])
        self._ids[self._used : end] = ids
        self._starts[known : len(self._index)] = self._used + np.cumsum(lengths) - lengths
        self._lengths[known : len(self._index)] = lengths
        self._used = end

    def _trim(self, kept: int) -> None:
        """Forget the pieces beyond the first ``kept``."""
        while len(self._index) > kept:
            self._index.popitem()
        self._used = int(self._starts[kept - 1] + self._lengths[kept - 1]) if kept else 0

    def encode(self, documents: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """(flat ids, ids per document) of documents given as lists of pieces."""
        before = len(self._index)
        return self._encoded(self._numbers(p for d in documents for p in d), [len(d) for d in documents], before)

    def encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(flat ids, ids per document) of texts, cut as ``byte_level_pieces`` does; null counts as empty.

        Arrow cuts the texts and finds their different words, so only these are looked up.
        """
        before, texts = len(self._index), pc.fill_null(texts, "")
        irregular = pc.match_substring_regex(texts, _IRREGULAR).to_numpy(zero_copy_only=False)
        others = [byte_level_pieces(t) for t in texts.filter(pa.array(irregular)).to_pylist()]
        split = pc.split_pattern(texts.filter(pa.array(~irregular)), " ")
        words, sizes = split.flatten().dictionary_encode(), pc.list_value_length(split).to_numpy().astype(np.int64)
        # Each word is a piece with the space before it, but the first one of a text has none.
        kinds = words.indices.to_numpy().astype(np.int64) * 2 + 1
        kinds[np.cumsum(sizes) - sizes] -= 1
        used = np.zeros(2 * len(words.dictionary), dtype=bool)
        used[kinds] = True
        names, used = words.dictionary.to_pylist(), np.flatnonzero(used)
        numbers = np.zeros(2 * len(names), dtype=np.int64)
        numbers[used] = self._numbers(" " + names[k >> 1] if k & 1 else names[k >> 1] for k in used.tolist())
        codes = np.concatenate([numbers[kinds], self._numbers(p for d in others for p in d)])
        lengths = np.concatenate([sizes, np.array([len(d) for d in others], dtype=np.int64)])
        order = np.argsort(np.concatenate([np.flatnonzero(~irregular), np.flatnonzero(irregular)]))
        codes = segments(codes, (np.cumsum(lengths) - lengths)[order], lengths[order])
        return self._encoded(codes, lengths[order], before)

    def _numbers(self, pieces: Iterable[str]) -> np.ndarray:
        """The number of each piece; new ones get the next numbers."""
        index = self._index
        return np.array([index.setdefault(p, len(index)) for p in pieces], dtype=np.int64)

    def _encoded(self, codes: np.ndarray, sizes: Sequence[int], before: int) -> tuple[np.ndarray, np.ndarray]:
        """(flat ids, ids per document) of numbered pieces; the first ``before`` are known already."""
        index = self._index
        if len(index) > before:
            self._store(list(index)[before:] if before == 0 else _tail(index, len(index) - before))
        lengths = self._lengths[codes]
        ids = segments(self._ids, self._starts[codes], lengths)
        ends = np.concatenate([[0], np.cumsum(lengths)])
        borders = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
        if len(index) > self._capacity:
            self._trim(max(before, self._capacity))
        return ids, np.diff(ends[borders])


def _tail(index: dict[str, int], count: int) -> list[str]:
    newest = [k for k, _ in zip(reversed(index), range(count), strict=False)]
    return newest[::-1]


@functools.cache
def byte_level_tokenizer(path: str):
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a Spark task has one core
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


@functools.cache
def _token_bytes(path: str) -> np.ndarray:
    """The number of text bytes that each id stands for."""
    tokenizer = byte_level_tokenizer(path)
    # Byte-level vocabularies write each byte as one character, added tokens as they are.
    sizes = {i: len(t) for t, i in tokenizer.get_vocab().items()}
    sizes |= {i: len(t.content.encode()) for i, t in tokenizer.get_added_tokens_decoder().items()}
    out = np.zeros(max(sizes) + 1, dtype=np.int64)
    out[list(sizes)] = list(sizes.values())
    return out


def encode_byte_level(path: str, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(flat ids, ids per piece), without added special tokens, truncation or padding.

    A piece that begins with a space and a word has a border before it, so such
    pieces are joined and encoded ``JOINED`` at a time. The bytes of the ids
    tell where each piece ends.
    """
    tokenizer = byte_level_tokenizer(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        lengths = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
        return np.fromiter(itertools.chain.from_iterable(found), dtype=np.int32, count=int(lengths.sum())), lengths

    free = [p[:1] != " " or p[1:2].isspace() or len(p) == 1 for p in pieces]
    starts = np.flatnonzero(free).tolist()
    edges = [k for lo, hi in zip([0, *starts], [*starts, len(pieces)], strict=True) for k in range(lo, hi, JOINED)]
    ids, _ = encode(["".join(pieces[lo:hi]) for lo, hi in zip(edges, [*edges[1:], len(pieces)], strict=True)])
    ends = np.cumsum(pc.binary_length(pa.array(pieces, pa.string())).to_numpy(zero_copy_only=False), dtype=np.int64)
    covered = np.cumsum(_token_bytes(path)[ids])
    last = np.searchsorted(covered, ends, side="right")
    if len(pieces) and (len(ids) == 0 or not np.array_equal(covered[last - 1], ends)):
        return encode(pieces)  # ids that do not stand for the bytes of the text
    return ids, np.diff(last, prepend=0)


@functools.cache
def byte_level_ids(path: str) -> PieceIds:
    """The piece memory of this Python worker for a tokenizer file."""
    return PieceIds(functools.partial(encode_byte_level, path))
