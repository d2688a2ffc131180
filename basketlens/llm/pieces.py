"""SentencePiece merge vocabularies with seeded merge-dropout.

Encoding keeps an agenda of neighbouring symbols that join to a known piece, best score first and
leftmost among equals. A hash keyed by the text and the word's place in it skips some of these
merges, so a word is cut anew each time it occurs, and always the same way on a rerun. Whatever the
cuts, the pieces put together give back the text.

Workers remember the merges that cut a word when none is skipped. Where the hash skips none of them,
the word is cut like that. Elsewhere it goes on to the way to cut it without the skipped merge, which
is remembered too if it is asked for again; otherwise the word goes through the agenda anew.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator
from itertools import chain, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.byte_words import mix, stretches

MARK = "▁"  # stands for a space in pieces
#: Longer runs without a space go through the agenda one by one.
LONG = 64
#: Words and ways to cut them that a worker remembers.
REMEMBERED = 600_000
#: Skipped merges of a way that is remembered.
BARRED = 3
#: Characters of the texts that are encoded together; a longer text goes alone.
CHARACTERS = 1 << 20
#: Words looked at together, and words that go through the agenda side by side.
TOGETHER, ABREAST = 200_000, 16_000

_MASK = (1 << 64) - 1
_NONE, _GONE = np.iinfo(np.int64).max, -2


def split_words(text: str) -> list[str]:
    """Parts that no piece crosses. Each stands for a space and itself, or for itself if it starts a line.

    So a text gets a space in front, which makes its first word like the others.
    """
    if not text:
        return []
    if "  " in text or text[0] == " ":
        return [space[1:] or line for space, line in re.findall(r"( +[^ \n]*)|(\n[^ \n]*)", " " + text)]
    return text.replace("\n", " \n").split(" ")


class Vocabulary:
    """The pieces of a model file as arrays: small enough to send to every task."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        pieces = [model.id_to_piece(i) for i in range(size)]
        plain = [not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i)) for i in range(size)]
        ids = {p: i for i, p in enumerate(pieces) if plain[i]}
        self.bytes = [i for i in range(size) if model.is_byte(i)]  # in byte order
        self.output = [p.replace(MARK, " ").encode() if ok else b"" for p, ok in zip(pieces, plain)]
        for value, i in enumerate(self.bytes):
            self.output[i] = bytes([value])
        self.chars = {ord(" ") if p == MARK else ord(p): i for p, i in ids.items() if len(p) == 1}
        scores = sorted({model.get_score(i) for i in ids.values()}, reverse=True)
        rank = {s: r for r, s in enumerate(scores)}
        joins = sorted(
            (ids[p[:k]] * size + ids[p[k:]], i, rank[model.get_score(i)])
            for p, i in ids.items() for k in range(1, len(p)) if p[:k] in ids and p[k:] in ids
        )
        self.size = size
        keys, merged, ranks = (np.array(x, np.int64) for x in zip(*joins))
        # A hash table: a pair stands at its own slot or, if that is taken, at the next free one.
        self.bits = len(keys).bit_length() + 2
        self.keys = np.full((1 << self.bits) + len(keys), -1)
        self.merged, self.ranks = np.zeros(len(self.keys), np.int32), np.full(len(self.keys), -1, np.int32)
        rest, slot = np.arange(len(keys)), self._slot(keys)
        while len(rest):
            free = np.flatnonzero(self.keys[slot] < 0)
            free = free[np.unique(slot[free], return_index=True)[1]]
            at, now = slot[free], rest[free]
            self.keys[at], self.merged[at], self.ranks[at] = keys[now], merged[now], ranks[now]
            rest, slot = np.delete(rest, free), np.delete(slot, free) + 1
        if any("\n" in p or MARK in p.lstrip(MARK) for p in ids):
            raise ValueError(f"{path} has pieces across spaces or lines")

    def join(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The piece that two symbols make, and its rank; the rank is -1 if there is none."""
        key = left * self.size + right
        at = self._slot(key)
        found = self.keys[at]
        rest = np.flatnonzero((found != key) & (found >= 0))
        while len(rest):
            at[rest] += 1
            found = self.keys[at[rest]]
            rest = rest[(found != key[rest]) & (found >= 0)]
        known = (self.keys[at] == key) & (left >= 0) & (right >= 0)
        return self.merged[at], np.where(known, self.ranks[at], -1)

    def _slot(self, key: np.ndarray) -> np.ndarray:
        return (key.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).astype(np.int64)


class Rows:
    """An array that grows at its end."""

    def __init__(self, rows: np.ndarray):
        self.rows, self.count = rows, len(rows)

    def add(self, more: np.ndarray) -> None:
        end = self.count + len(more)
        if end > len(self.rows):
            self.rows = np.concatenate([self.rows[: self.count], more, np.zeros((end // 2, *more.shape[1:]), more.dtype)])
        self.rows[self.count : end] = more
        self.count = end


class Encoder:
    def __init__(self, vocabulary: Vocabulary, dropout: float, seed: int):
        self.v, self.seed = vocabulary, seed
        self.skipped_below = np.uint64(min(int(dropout * 2**64), _MASK))
        self.chars = np.full(0x110000, -1, np.int64)
        self.chars[:128] = vocabulary.bytes[:128]
        self.chars[list(vocabulary.chars)] = list(vocabulary.chars.values())
        self._forget()

    def encode(self, texts: list[str], keys: np.ndarray, copies: np.ndarray | int = 0) -> list[bytes]:
        """Piece ids of each text as 32-bit integers; ``keys`` and ``copies`` vary the cuts between texts."""
        units = [split_words(t) for t in texts]
        words = list(chain.from_iterable(units))
        count = np.fromiter(map(len, units), np.int64, len(units))
        end = np.cumsum(count)
        text = mix(mix(keys.astype(np.uint64) ^ np.uint64(self.seed)) + np.asarray(copies).astype(np.uint64))
        key = mix(np.repeat(text, count) + (np.arange(len(words)) - np.repeat(end - count, count)).astype(np.uint64))
        cut: list[bytes] = []
        for at in range(0, len(words), TOGETHER):
            cut += self._cut_all(words[at : at + TOGETHER], key[at : at + TOGETHER])
        return [b"".join(cut[e - n : e]) for n, e in zip(count.tolist(), end.tolist())]

    def _cut_all(self, words: list[str], key: np.ndarray) -> list[bytes]:
        """Piece ids of words, each with its own hash key."""
        each = pa.array(words, pa.string()).dictionary_encode()
        at = each.indices.to_numpy()
        way = self._ways(each.dictionary.to_numpy(zero_copy_only=False).tolist(), np.bincount(at, minlength=len(each.dictionary)))[at]
        left = np.arange(len(words))
        while len(left):
            now = way[left]
            size = self.size.rows[now]
            word = np.repeat(np.arange(len(left)), size)
            merge = np.arange(len(word)) + np.repeat(self.first.rows[now] - np.cumsum(size) + size, size)
            skipped = np.flatnonzero(mix(key[left][word] ^ self.merges.rows[merge]) < self.skipped_below)
            skipped = skipped[np.diff(word[skipped], prepend=-1) > 0]  # each word's first
            left = left[word[skipped]]
            way[left] = self._without(way[left], merge[skipped])
        cut = list(map(self.pieces.__getitem__, way.tolist()))
        again = np.flatnonzero(way == 0).tolist()
        short = [i for i in again if len(words[i]) <= LONG]
        for start in range(0, len(short), ABREAST):
            places = short[start : start + ABREAST]
            units = list(zip(key[places].tolist(), map(words.__getitem__, places)))
            for i, ids in zip(places, self._packed(units, *self._cut(units))):
                cut[i] = ids
        for i in again:
            if len(words[i]) > LONG:
                cut[i] = self._with_bytes(words[i], self._cut_one(int(key[i]), words[i]))
        return cut

    def _forget(self) -> None:
        """Empty the memory. Way 0 stands for words that go through the agenda with their own key."""
        self.known: dict[str, int] = {}  # the way of a word without dropout; 0 after it was met once
        self.pieces, self.words = [b""], [""]  # of each way
        self.first, self.size = Rows(np.zeros(1, np.int64)), Rows(np.zeros(1, np.int64))  # where its merges stand
        self.barred = Rows(np.zeros((1, BARRED), np.uint64))  # the merges it does without
        self.merges = Rows(np.zeros(0, np.uint64))
        self.after = Rows(np.zeros(0, np.int64))  # the way on which that merge is barred too; -1 after it was asked for once

    def _ways(self, words: list[str], count: np.ndarray) -> np.ndarray:
        """The ways of distinct words without dropout. One is remembered when its word is met again."""
        if len(self.pieces) + len(self.known) > REMEMBERED:
            self._forget()
        way = np.fromiter(map(self.known.get, words, repeat(-1)), np.int64, len(words))
        short = np.fromiter(map(len, words), np.int64, len(words)) <= LONG
        self.known.update((words[i], 0) for i in np.flatnonzero(short & (way < 0) & (count == 1)).tolist())
        new = np.flatnonzero(short & ((way == 0) | (way < 0) & (count > 1)))
        some = list(map(words.__getitem__, new.tolist()))
        way[new] = self._learn(some, np.zeros((len(new), BARRED), np.uint64))
        self.known.update(zip(some, way[new].tolist()))
        return np.maximum(way, 0)

    def _without(self, way: np.ndarray, merge: np.ndarray) -> np.ndarray:
        """The ways that leave the given ones where these do ``merge``. One is remembered when it is asked for again."""
        after = self.after.rows[merge]
        self.after.rows[merge[after == 0]] = -1
        new, at = np.unique(merge[after < 0], return_index=True)
        way = way[after < 0][at]
        barred = self.barred.rows[way]
        room = barred[:, -1] == 0
        new, way, barred = new[room], way[room], barred[room]
        barred[np.arange(len(new)), np.count_nonzero(barred, 1)] = self.merges.rows[new]
        made = self._learn(list(map(self.words.__getitem__, way.tolist())), barred)
        self.after.rows[new] = made
        return np.maximum(self.after.rows[merge], 0)

    def _learn(self, words: list[str], barred: np.ndarray) -> np.ndarray:
        """Remember how words are cut if only the ``barred`` merges are skipped; gives the numbers of these ways."""
        number = len(self.pieces) + np.arange(len(words))
        for at in range(0, len(words), ABREAST):
            some, made = [(0, w) for w in words[at : at + ABREAST]], [(np.zeros(0, np.int64), np.zeros(0, np.uint64))]
            self.pieces += self._packed(some, *self._cut(some, made, barred[at : at + ABREAST]))
            word, merge = map(np.concatenate, zip(*made))
            size = np.bincount(word, minlength=len(some))
            self.first.add(self.merges.count + np.cumsum(size) - size)
            self.size.add(size)
            self.merges.add(merge[np.argsort(word, kind="stable")])
            self.after.add(np.zeros(len(merge), np.int64))
        self.words += words
        self.barred.add(barred)
        return number

    def _packed(self, units: list[tuple[int, str]], symbols: np.ndarray, starts: np.ndarray) -> list[bytes]:
        """The piece ids of each word, given the symbols of all and where each word's start."""
        strange = (np.minimum.reduceat(symbols, starts) < 0).tolist()
        packed, ends = symbols.astype("<i4").tobytes(), [*(4 * starts[1:]).tolist(), 4 * len(symbols)]
        return [
            self._with_bytes(unit, symbols[at // 4 : end // 4].tolist()) if odd else packed[at:end]
            for (_, unit), at, end, odd in zip(units, [0, *ends], ends, strange)
        ]

    def _with_bytes(self, unit: str, symbols: list[int]) -> bytes:
        """Ids packed, with byte pieces for the characters that have no piece."""
        rest = iter([c for c in unit if self.chars[ord(c)] < 0])
        ids: list[int] = []
        for s in symbols:
            ids.extend([s] if s >= 0 else [self.v.bytes[b] for b in next(rest).encode()])
        return np.array(ids, "<i4").tobytes()

    @staticmethod
    def _merge(start: np.ndarray, middle: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Stands for joining the symbols at start ... middle and middle ... end of a word."""
        place = (start.astype(np.uint64) << np.uint64(42)) ^ (middle.astype(np.uint64) << np.uint64(21)) ^ end.astype(np.uint64)
        return mix(place + np.uint64(1))

    def _skipped(self, key: np.ndarray, start: np.ndarray, middle: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Whether the hash skips a merge."""
        return mix(key ^ self._merge(start, middle, end)) < self.skipped_below

    def _start(self, units: list[tuple[int, str]]):
        """Symbols, lengths and hash keys of words before any merge."""
        words = [u if u[:1] == "\n" else " " + u for _, u in units]
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        length = np.fromiter(map(len, words), np.int64, len(words))
        return self.chars[codes], length, np.fromiter((k for k, _ in units), np.uint64, len(units))

    def _cut(self, units: list[tuple[int, str]], made: list | None = None, barred: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The agenda for many words side by side: each turn does every word's best merge.

        With a list ``made``, only the ``barred`` merges of each word are skipped, and the words' numbers and merges are added to it.
        """
        if not units:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        symbols, length, key = self._start(units)
        first = np.cumsum(length) - length
        done_symbol, done_word = [], []
        for low, high in pairwise([0, 8, 16, 32, LONG + 1]):  # words of about one length make a table with little room to spare
            some = np.flatnonzero((low < length) & (length <= high))
            if len(some):
                at = np.arange(high + 1)[:, None]
                table = np.where(at < length[some], symbols[np.minimum(first[some] + at, len(symbols) - 1)], -1)
                left = self._merge_all(table, some, key[some], made, barred if made is None else barred[some])
                left[at >= length[some]] = _GONE
                done_symbol.append(left.T[left.T != _GONE])
                done_word.append(np.repeat(some, np.count_nonzero(left != _GONE, 0)))
        symbol, word = np.concatenate(done_symbol), np.concatenate(done_word)
        by_word = np.argsort(word, kind="stable")
        return symbol[by_word], np.searchsorted(word[by_word], np.arange(len(units)))

    def _merge_all(self, table: np.ndarray, number: np.ndarray, key: np.ndarray, made: list | None, barred: np.ndarray | None) -> np.ndarray:
        """Do the merges of words that stand in the columns of ``table``, which ends in a row of -1. Merged symbols leave a gap."""
        rows, n = table.shape
        symbol = table.ravel()
        place, word = np.divmod(np.arange(rows * n), n)
        before, to = place - 1, np.minimum(place + 1, rows - 1)  # where the neighbours of each symbol start
        before[:n] = rows - 1
        merged, order = np.zeros(rows * n, np.int64), np.full(rows * n, _NONE)

        def look(word, start, middle, end):
            """Note what the symbols at start and middle make, and the turn of that merge."""
            at = start * n + word
            piece, rank = self.v.join(symbol[at], symbol[middle * n + word])
            order[at] = _NONE
            good = np.flatnonzero(rank >= 0)
            at, word, start, middle, end = (x[good] for x in (at, word, start, middle, end))
            turn = (rank[good].astype(np.int64) << 24) | start
            if made is None:
                turn[self._skipped(key[word], start, middle, end)] = _NONE
            elif barred.any():
                turn[(barred[word] == self._merge(start, middle, end)[:, None]).any(1)] = _NONE
            merged[at], order[at] = piece[good], turn

        pair = np.flatnonzero(symbol[:-n] >= 0)
        look(word[pair], place[pair], to[pair], to[pair + n])
        while True:
            least = order.reshape(rows, n).min(0)
            word = np.flatnonzero(least != _NONE)
            if not len(word):
                return symbol.reshape(rows, n)
            start = least[word] & 0xFFFFFF
            at = start * n + word
            middle = to[at]
            gone = middle * n + word
            end = to[gone]
            if made is not None:
                made.append((number[word], self._merge(start, middle, end)))
            symbol[at], to[at], symbol[gone], order[gone] = merged[at], end, _GONE, _NONE
            before[end * n + word] = start
            last = before[at]
            look(np.tile(word, 2), np.concatenate([last, start]), np.concatenate([start, end]), np.concatenate([end, to[end * n + word]]))

    def _cut_one(self, key: int, unit: str) -> list[int]:
        """The agenda as a heap, for one long word."""
        symbols, _, keys = self._start([(key, unit)])
        symbol = symbols.tolist()
        n = len(symbol)
        left, to = list(range(-1, n - 1)), list(range(1, n + 1))

        def candidates(starts: np.ndarray):
            starts = np.array([i for i in starts if 0 <= i and to[i] < n], np.int64)
            if not len(starts):
                return []
            middle = np.array([to[i] for i in starts])
            end = np.array([to[i] for i in middle])
            merged, rank = self.v.join(np.array([symbol[i] for i in starts]), np.array([symbol[i] for i in middle]))
            good = (rank >= 0) & ~self._skipped(keys[0], starts, middle, end)
            return list(zip(*(x[good].tolist() for x in (rank, starts, middle, end, merged))))

        agenda = candidates(np.arange(n))
        heapq.heapify(agenda)
        while agenda:
            _, start, middle, end, merged = heapq.heappop(agenda)
            if symbol[start] is None or to[start] != middle or symbol[middle] is None or to[middle] != end:
                continue
            symbol[start], symbol[middle], to[start] = merged, None, end
            if end < n:
                left[end] = start
            for x in candidates([left[start], start]):
                heapq.heappush(agenda, x)
        return [s for s in symbol if s is not None]


def _lists(parts: list[bytes]) -> pa.Array:
    bounds = np.concatenate([[0], np.cumsum([len(p) // 4 for p in parts])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.frombuffer(b"".join(parts), "<i4")))


def model_path(path: str | None = None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_pieces(docs: DataFrame, model: str | None = None, dropout: float = 0.1, seed: int = 5, copy: Column | None = None) -> DataFrame:
    """Add ``pieces``: the piece ids of ``text``, with merges skipped at the rate ``dropout``.

    ``docs`` needs ``doc_id`` (long) and ``text``. ``model`` is a SentencePiece file of the
    merge type, on the machine that calls this (default: piece_bpe_32k.model in TOKENIZER_DIR).
    The cuts depend on ``seed``, ``doc_id`` (without one, on the text), the word and its place in the
    text, and ``copy``, which numbers rows that repeat a document. A null text gives null, an empty one no pieces. An input column named ``pieces`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary(model_path(model)))

    @F.arrow_udf("array<int>")
    def encode(columns: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        encoder = Encoder(shared.value, dropout, seed)
        for text, key, number in columns:
            keys, copies = key.to_numpy(zero_copy_only=False), number.to_numpy(zero_copy_only=False)
            parts = [_lists([])]
            for at, to in stretches(text, CHARACTERS):
                parts.append(_lists(encoder.encode([t or "" for t in text.slice(at, to - at).to_pylist()], keys[at:to], copies[at:to])))
            yield pa.concat_arrays(parts)

    key = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))
    number = F.coalesce((F.lit(0) if copy is None else copy).cast("long"), F.lit(0).cast("long"))
    return docs.withColumn("pieces", F.when(F.col("text").isNotNull(), encode(F.col("text"), key, number)))


def decode_pieces(encoded: DataFrame, model: str | None = None, into: str = "text") -> DataFrame:
    """Add the text that ``pieces`` spell, as a column named ``into``; null pieces give null."""
    shared = encoded.sparkSession.sparkContext.broadcast(Vocabulary(model_path(model)).output)

    @F.arrow_udf("string")
    def decode(pieces: pa.Array) -> pa.Array:
        piece = shared.value.__getitem__
        rows = (b"".join(map(piece, ids.values.to_numpy().tolist()))[1:] if ids.is_valid else None for ids in pieces)
        return pa.array(rows, pa.binary()).cast(pa.string())

    return encoded.withColumn(into, decode("pieces"))


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Piece ids of every document with merge-dropout, and whether they decode to its very text."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    both = decode_pieces(encode_pieces(docs), into="decoded")
    return both.select("doc_id", F.size("pieces").cast("long").alias("n_pieces"), F.col("decoded").eqNullSafe(F.col("text")).alias("lossless"), "pieces")
