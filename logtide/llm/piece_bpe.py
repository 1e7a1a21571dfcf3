"""SentencePiece BPE encoding by vectorised merge rounds, and decoding.

The words of a batch lie in one flat numpy array of symbols. Each round finds
the best-ranked pair of neighbours in every word, merges it at its leftmost
places in all words at once and compacts the array, until no pair remains.
The result equals the sequential algorithm, which always merges the best pair
of the whole text, leftmost first:

* No piece of the vocabulary reaches over a border between a letter and a
  space mark, so words are independent (checked when a model is loaded).
* All places of a pair in a word are merged in one round only if no piece
  that the merge makes possible ranks better than the pair itself. Otherwise
  just the leftmost place is merged.

Characters outside the vocabulary become byte pieces, or the unknown piece if
the model has none. Null texts count as empty: no ids, an empty decoded text.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtide.llm import pieces
from logtide.llm.text_batches import lists, slices, texts

SPACE = "▁"
_NONE = np.int32(2**31 - 1)


class MergeTable:
    """Symbols, ranked pairs and byte pieces of a SentencePiece BPE model file."""

    def __init__(self, model_file: str):
        import sentencepiece

        self.library = model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        plain = [
            i
            for i in range(size)
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
        ]
        ids = {model.id_to_piece(i): i for i in plain}
        if any(SPACE in p.lstrip(SPACE) for p in ids):
            raise ValueError("the model has pieces of several words")
        rank = {p: r for r, p in enumerate(sorted(ids, key=lambda p: (-model.get_score(ids[p]), ids[p])))}
        # Symbols are piece ids; characters that occur only inside pieces get numbers of their own.
        loose = sorted({c for p in ids for c in p} - ids.keys())
        symbols = ids | {c: size + n for n, c in enumerate(loose)}
        self.size, self.base = size, size + len(loose)
        self.of_char = np.full(0x110000, -1, dtype=np.int32)
        for c in (s for s in symbols if len(s) == 1):
            self.of_char[ord(c)] = symbols[c]
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.unknown = model.unk_id()
        self.has_bytes = all(model.is_byte(i) for i in self.bytes)
        self.of_rank = np.array(sorted(ids.values(), key=lambda i: rank[model.id_to_piece(i)]) + [0], dtype=np.int32)
        pairs = []
        self.alone = np.zeros(len(ids) + 1, dtype=bool)  # by rank: merge only the leftmost place
        for piece in ids:
            for cut in range(1, len(piece)):
                left, right = symbols.get(piece[:cut]), symbols.get(piece[cut:])
                if left is not None and right is not None:
                    pairs.append((left * self.base + right, rank[piece]))
                    for part in (piece[:cut], piece[cut:]):
                        if len(part) > 1 and rank[part] > rank[piece]:
                            self.alone[rank[part]] = True
        pairs.sort()
        self.keys = np.array([p[0] for p in pairs] + [2**62], dtype=np.int64)
        self.ranks = np.array([p[1] for p in pairs] + [_NONE], dtype=np.int32)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the piece that two symbols make, ``_NONE`` if they make none."""
        keys = left.astype(np.int64) * self.base + right
        keys[(left < 0) | (right < 0)] = 2**61
        at = np.searchsorted(self.keys, keys)
        return np.where(self.keys[at] == keys, self.ranks[at], _NONE)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(flat ids, ids per word) of words given without their leading space mark."""
        joined = SPACE + SPACE.join(w.replace(" ", SPACE) for w in words)
        points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1
        word = np.repeat(np.arange(len(words)), lengths)
        symbols = self.of_char[points]
        lost = symbols < 0
        symbols[lost] = -1 - points[lost].astype(np.int32)
        finished: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            ranks = np.full(len(symbols), _NONE, dtype=np.int32)
            ranks[:-1] = self.pair_ranks(symbols[:-1], symbols[1:])
            ranks[:-1][word[:-1] != word[1:]] = _NONE
            starts = np.concatenate([[0], np.flatnonzero(np.diff(word)) + 1])
            best = np.minimum.reduceat(ranks, starts)
            sizes = np.diff(np.concatenate([starts, [len(word)]]))
            done = np.repeat(best == _NONE, sizes)
            if done.any():
                finished.append((word[done], symbols[done]))
                hit = (ranks == np.repeat(best, sizes)) & ~done
            else:
                hit = ranks == np.repeat(best, sizes)
            places = np.flatnonzero(hit)
            if not len(places):
                break
            same_word = np.concatenate([[False], word[places[1:]] == word[places[:-1]]])
            # Of places that overlap (the same symbol several times), every second one is merged.
            fresh = np.concatenate([[True], np.diff(places) > 1]) | ~same_word
            run = np.maximum.accumulate(np.where(fresh, np.arange(len(places)), 0))
            take = (np.arange(len(places)) - run) % 2 == 0
            take &= ~(same_word & self.alone[ranks[places]])
            places = places[take]
            symbols[places] = self.of_rank[ranks[places]]
            stay = ~done
            stay[places + 1] = False
            symbols, word = symbols[stay], word[stay]
        owner = np.concatenate([f[0] for f in finished])
        ids = np.concatenate([f[1] for f in finished])
        order = np.argsort(owner, kind="stable")
        return self._fill_unknown(ids[order], owner[order], len(words))

    def _fill_unknown(self, ids: np.ndarray, owner: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Replace characters outside the vocabulary by byte pieces or the unknown piece."""
        lost = np.flatnonzero((ids < 0) | (ids >= self.size))
        if len(lost):
            chars = {int(i): chr(-1 - i) if i < 0 else self._loose_char(int(i)) for i in np.unique(ids[lost])}
            fill = {i: [self.bytes[b] for b in c.encode()] if self.has_bytes else [self.unknown] for i, c in chars.items()}
            counts = np.ones(len(ids), dtype=np.int64)
            counts[lost] = [len(fill[int(i)]) for i in ids[lost]]
            out = np.repeat(ids, counts)
            out[np.repeat((ids < 0) | (ids >= self.size), counts)] = [b for i in ids[lost] for b in fill[int(i)]]
            ids, owner = out, np.repeat(owner, counts)
        return ids, np.bincount(owner, minlength=n)

    def _loose_char(self, symbol: int) -> str:
        return chr(int(np.flatnonzero(self.of_char == symbol)[0]))


@functools.cache
def merge_table(model_file: str) -> MergeTable:
    return MergeTable(model_file)


@functools.cache
def _word_ids(model_file: str) -> pieces.PieceIds:
    """The word memory of this Python worker for a model file."""
    return pieces.PieceIds(merge_table(model_file).encode_words)


def encode_texts(model_file: str, documents: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(flat ids, ids per document), without begin or end ids."""
    normalise = merge_table(model_file).library.normalize
    # The normalised text starts with a space mark and has one for each space.
    words = [pieces.space_mark_pieces(normalise(t)[1:].replace(SPACE, " ")) if t else [] for t in documents]
    return _word_ids(model_file).encode(words)


def _encode(batches, model_file: str, id_column: str, decoded_column: str) -> Iterator[pa.RecordBatch]:
    decode = merge_table(model_file).library.decode
    for batch in slices(batches, "text", 2 << 20):
        ids, lengths = encode_texts(model_file, texts(batch.column("text")))
        column, flat, ends = lists(ids, lengths, pa.int32()), ids.tolist(), np.cumsum(lengths).tolist()
        back = pa.array(decode([flat[i:j] for i, j in zip([0, *ends], ends, strict=False)]), pa.string())
        yield pa.RecordBatch.from_arrays([*batch.columns, column, back], names=[*batch.schema.names, id_column, decoded_column])


def encode_documents(docs: DataFrame, model_file: str, id_column: str = "ids", decoded_column: str = "decoded") -> DataFrame:
    """``docs`` with the ids of ``text`` and the text that decoding them gives.

    Needs no shuffle: each row is encoded where it is read. All other columns
    stay; earlier columns named like the new ones are replaced.
    """
    kept = docs.drop(id_column, decoded_column).withColumn("text", F.col("text").cast("string"))
    schema = T.StructType(
        [*kept.schema.fields, T.StructField(id_column, T.ArrayType(T.IntegerType())), T.StructField(decoded_column, T.StringType())]
    )
    convert = functools.partial(_encode, model_file=model_file, id_column=id_column, decoded_column=decoded_column)
    return kept.mapInArrow(convert, schema)
