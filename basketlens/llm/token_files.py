"""Token ids in ORC files: run-length encoded integers, row indexes, Bloom filters on document ids.

Files hold ascending, disjoint ranges of ``doc_id``, so readers take stripes side by side and
skip those whose statistics or Bloom filter rule out the documents they look for.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import filterfalse
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from basketlens.llm.byte_words import stretches
from basketlens.llm.storage import new_folder

END_ID = 1
#: Marks after a word that the tokenizer takes as one part of their own.
MARKS = ".,;:!?#$%&*|"
#: How byte-level vocabularies write bytes: printable ones as themselves, the others as the characters from 256 on.
_HIDDEN = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
BYTE_CHARS = {b: chr(256 + i) for i, b in enumerate(_HIDDEN)}
#: Words whose ids a worker remembers.
REMEMBERED = 400_000
#: Bytes of the texts that are encoded together; a longer text goes alone.
TOGETHER = 1 << 20

SCHEMA = "doc_id long, part int, part_start long, n_tokens int, ids array<int>"
ORC = {"compression": "zstd", "orc.row.index.stride": "1000", "orc.bloom.filter.columns": "doc_id", "orc.bloom.filter.fpp": "0.01"}


class WordTokenizer:
    """A tokenizer whose vocabulary drops white space, applied word by word with a memory.

    Such a tokenizer never looks across a blank, so a text's ids are those of its words in turn.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}
        self.letters: dict[str, bytes] = {}
        self.packed = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]
        self.marks = {"": b""}
        if b"".join(map(self._ids_of_letters, ["übergrößen", "word"])) != next(self._each(["Übergrößen WORD"])):
            raise ValueError("the tokenizer is not one of byte-level merges that ignores case")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after the other, and how many each text has."""
        split = pc.ascii_split_whitespace(texts)
        each = split.flatten().dictionary_encode()  # so every word is looked up once, however often it occurs here
        words = each.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > REMEMBERED:  # words not seen again until the next time are forgotten
            self.older, self.known = self.known, {}
        new = list(filterfalse(self.known.__contains__, words))
        self.known.update((w, self.older[w]) for w in new if w in self.older)
        self._learn([w for w in new if w not in self.known])
        parts = list(map(self.known.__getitem__, words))
        size = np.fromiter(map(len, parts), np.int64, len(parts)) // 4
        at = each.indices.to_numpy()
        count, first = size[at], (np.cumsum(size) - size)[at]
        upto = np.concatenate([[0], np.cumsum(count)])
        ids = np.frombuffer(b"".join(parts), "<i4")[np.arange(upto[-1]) + np.repeat(first - upto[:-1], count)]
        bounds = split.offsets.to_numpy()
        return ids, np.diff(upto[bounds - bounds[0]])

    def _learn(self, words: list[bytes]) -> None:
        """Remember the ids of new words. Those of letters with marks after them are put together from ids of the two."""
        plain, other = [], []
        for word in words:
            text = word.decode()
            letters = text.rstrip(MARKS)
            small = letters.lower()  # the tokenizer ignores case
            if letters.isalpha() and (letters.isascii() or small.isalpha() and is_normalized("NFC", small) and "Σ" not in letters):  # small sigma depends on its place
                plain.append((word, small, text[len(letters) :]))
            else:
                other.append((word, text))
        if len(self.letters) > REMEMBERED:
            self.letters = {}
        self.letters.update((w, self._ids_of_letters(w)) for w in {small for _, small, _ in plain}.difference(self.letters))
        new = list({marks for _, _, marks in plain}.difference(self.marks))
        self.marks.update(zip(new, self._each(new)))
        letters, marks = self.letters, self.marks
        self.known.update([(word, letters[small] + marks[end]) for word, small, end in plain])
        self.known.update(zip((word for word, _ in other), self._each([text for _, text in other])))

    def _ids_of_letters(self, word: str) -> bytes:
        """Ids of a lower-case word of letters only, which needs no normalizing and splitting."""
        spelt = word if word.isascii() else word.encode().decode("latin-1").translate(BYTE_CHARS)
        return b"".join([self.packed[token.id] for token in self.tokenizer.model.tokenize(spelt)])

    def _each(self, texts: list[str]) -> Iterator[bytes]:
        for at in range(0, len(texts), 1000):
            for e in self.tokenizer.encode_batch(texts[at : at + 1000], add_special_tokens=False):
                yield np.array(e.ids, "<i4").tobytes()


@lru_cache(1)
def _tokenizer(definition: str) -> WordTokenizer:
    """One per worker process, kept from task to task."""
    return WordTokenizer(definition)


def definition_path(path: str | None = None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def write_tokens(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = END_ID) -> None:
    """Tokenize ``text`` and write the ids to ORC files in ascending order of ``doc_id``.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored. ``tokenizer``
    is a definition file for the tokenizers library, of byte-level merges that ignore case and white
    space (default: word_bpe_49k.json in TOKENIZER_DIR). Every document ends in ``end_id``; a null text is
    taken as empty. Rows without ``doc_id`` come first, and rows that share one stand side by side. Only texts are
    shuffled, not their ids.
    """
    with open(definition_path(tokenizer), encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part, start = _tokenizer(shared.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            texts = batch.column(1).fill_null("")
            for at, to in stretches(texts, TOGETHER):
                ids, n = words.encode(texts.slice(at, to - at))
                ids, n = np.insert(ids, np.cumsum(n), end_id), n + 1
                bounds = np.concatenate([[0], np.cumsum(n)])
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(at, to - at), pa.array(np.full(len(n), part, np.int32)), pa.array(start + bounds[:-1]), pa.array(n.astype(np.int32)),
                    pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids)),
                ], ["doc_id", "part", "part_start", "n_tokens", "ids"])
                start += int(bounds[-1])

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encoded, SCHEMA).write.options(**ORC).orc(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Documents of token files: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``."""
    rows = spark.read.schema(SCHEMA).orc(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    # One row per write task, a few bytes each.
    return rows.join(F.broadcast(parts), "part").select("doc_id", (F.col("before") + F.col("part_start")).alias("start"), F.col("n_tokens").cast("long").alias("n_tokens"), "ids")


@F.arrow_udf(LongType())
def ids_crc32(ids: pa.Array) -> pa.Array:
    """CRC-32 of each list's ids as little-endian unsigned 32-bit integers."""
    data, at = memoryview(ids.values.to_numpy().astype("<i4", copy=False)).cast("B"), 4 * ids.offsets.to_numpy()
    return pa.array([zlib.crc32(data[i:j]) for i, j in zip(at[:-1].tolist(), at[1:].tolist())], pa.int64())


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Write every document's token ids to files and read back where each stands, its length and checksum."""
    path = new_folder(spark, "tokens")
    write_tokens(spark.read.parquet(f"{root}/documents.parquet"), path)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", ids_crc32("ids").alias("ids_crc32"))
