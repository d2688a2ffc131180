"""A Brown class-based language model.

The probability of a word is that of its class after the class before it, times that of the word
within its class. Exchange clustering forms the classes from the most frequent words, moved one at a time. Then all other frequent
words are exchanged at once, in passes over the corpus: each goes to the class that makes its neighbours most likely, or stays with
words as frequent as itself. Every word of the corpus is counted, and every word keeps its own count.

Broadcast are only the counts of at most ``FREQUENT`` words; rarer ones are looked up by a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.byte_words import Chunk, chunks, words
from basketlens.llm.storage import stored

#: Words that form the classes, moved one at a time, and the number of classes.
CLUSTERED, CLASSES = 1024, 32
#: Most words whose counts are sent to every task.
FREQUENT = 1 << 17
#: Words counted less often are rare, like those never seen, and share their class.
LEAST_COUNT = 4
#: Classes that the other words start in: by frequency, and the last for all rare and unseen ones.
BANDS = 5
SWEEPS = 12
#: Passes over the corpus that exchange all other frequent words.
PASSES = 1
#: Added to each word's count, with one unseen word provided for.
ADDED = 0.1
#: Weight of a class's overall share in the chance that it follows another.
PRIOR = 20.0
#: Stands for the end of a text, which is a word like any other.
END = -1
#: Words gathered before their counts are passed on.
GATHERED = 4_000_000


class Lexicon(NamedTuple):
    """The frequent words by ascending key: their counts and symbols, and the symbol of a text's end.

    At first, a symbol is a clustered word's own number or, after those, its band's. Later it is the word's class.
    """

    key: np.ndarray
    count: np.ndarray
    symbol: np.ndarray
    symbols: int
    end: int

    def look_up(self, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Symbols of words and their places here; a rare word has the last symbol and place -1."""
        at = np.minimum(np.searchsorted(self.key, key), len(self.key) - 1)
        known = self.key[at] == key
        return np.where(known, self.symbol[at], self.symbols - 1), np.where(known, at, -1)


class ClassModel(NamedTuple):
    lexicon: Lexicon
    step: np.ndarray  # log10 of the chance of symbol j's class after i's, over the size of that class
    log_count: np.ndarray  # of each frequent word
    end_log_count: float
    tokens: int
    distinct: int


def _word_counts() -> callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def counted() -> pa.RecordBatch:
            key, n = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(key), pa.array(n)], ["key", "n"])

        for batch in batches:
            for chunk in chunks(batch.column(0)):
                held += [words(chunk, fold=True).key.view(np.int64), np.full(len(chunk.bounds) - 1, END)]
                size += len(held[-1]) + len(held[-2])
                if size > GATHERED:
                    yield counted()
                    held, size = [], 0
        if held:
            yield counted()

    return run


def _steps(chunk: Chunk, lexicon: Lexicon):
    """Words of a chunk with symbols, and every (text, symbol before, symbol) including the texts' ends."""
    found = words(chunk, fold=True)
    symbol, place = lexicon.look_up(found.key.view(np.int64))
    n = len(chunk.bounds) - 1
    count = np.bincount(found.text, minlength=n)
    last = np.cumsum(count) - 1
    before = np.concatenate([[lexicon.end], symbol[:-1]])[: len(symbol)]
    before[(last - count + 1)[count > 0]] = lexicon.end
    final = np.where(count > 0, np.append(symbol, lexicon.end)[last], lexicon.end)
    text = np.concatenate([found.text, np.arange(n)])
    return found, place, count, text, np.concatenate([before, final]), np.concatenate([symbol, np.full(n, lexicon.end)])


def _pair_counts(lexicon: Lexicon):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(lexicon.symbols**2, np.int64)
        for batch in batches:
            for chunk in chunks(batch.column(0)):
                *_, before, symbol = _steps(chunk, lexicon)
                total += np.bincount(before * lexicon.symbols + symbol, minlength=len(total))
        pair = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(total[pair])], ["pair", "n"])

    return run


def _neighbours(lexicon: Lexicon, settled: np.ndarray):
    """How often each frequent word that isn't ``settled`` stands next to a class: the class before it, or after it plus their number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, kinds = [], 0, 2 * lexicon.symbols

        def counted() -> pa.RecordBatch:
            code, n = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(code // kinds), pa.array(code % kinds), pa.array(n)], ["place", "near", "n"])

        for batch in batches:
            for chunk in chunks(batch.column(0)):
                found, place, count, _, before, symbol = _steps(chunk, lexicon)
                words_here = len(found.text)
                after = np.append(symbol[1:words_here], lexicon.end)[:words_here]
                after[(np.cumsum(count) - 1)[count > 0]] = lexicon.end
                free = (place >= 0) & ~settled[place]
                at = place[free] * kinds
                held += [at + before[:words_here][free], at + lexicon.symbols + after[free]]
                size += 2 * len(at)
                if size > GATHERED:
                    yield counted()
                    held, size = [], 0
        if size:
            yield counted()

    return run


def _exchange_all(texts: DataFrame, lexicon: Lexicon, step: np.ndarray, settled: np.ndarray) -> Lexicon:
    """Every frequent word that isn't ``settled`` in the class that makes the words around it most likely."""
    gain = np.concatenate([step, step.T])  # of each class, per neighbour before and after
    classes = [k for k in range(lexicon.symbols - 1) if k != lexicon.end]
    near = texts.mapInArrow(_neighbours(lexicon, settled), "place long, near long, n long")
    sums = [F.sum(F.col("n") * F.get(F.lit(gain[:, k].tolist()), F.col("near").cast("int"))).alias(f"gain{k}") for k in classes]
    best = F.array_max(F.array(*(F.struct(F.col(f"gain{k}").alias("gain"), F.lit(k).alias("symbol")) for k in classes)))["symbol"]
    chosen = near.groupBy("place").agg(*sums).select("place", best.alias("symbol")).toArrow()  # at most one row per frequent word
    symbol = lexicon.symbol.copy()
    symbol[chosen["place"].to_numpy()] = chosen["symbol"].to_numpy()
    return lexicon._replace(symbol=symbol)


def exchange(pairs: np.ndarray, clustered: int, classes: int = CLASSES, sweeps: int = SWEEPS) -> np.ndarray:
    """The class of each symbol, given how often symbol j follows symbol i.

    The first ``clustered`` symbols are moved one by one to the class that gives the pairs their
    highest likelihood, until a sweep moves none. Each other symbol is a class of its own.
    """
    size = len(pairs)
    total = classes + size - clustered
    home = np.concatenate([np.arange(clustered) % classes, np.arange(classes, total)])
    pairs = pairs.astype(float)
    member = np.eye(total)[home]
    joint = member.T @ pairs @ member

    def gain(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1))

    for _ in range(sweeps):
        moved = 0
        for w in range(clustered):
            after, before = pairs[w] @ member, pairs[:, w] @ member
            own, old = pairs[w, w], home[w]
            after[old] -= own
            before[old] -= own
            joint[old] -= after
            joint[:, old] -= before
            joint[old, old] -= own
            row, column = joint[:classes], joint[:, :classes].T
            both = np.arange(classes)
            # What changes if w joins a class: that class's row, its column, their crossing and its two margins.
            new = (gain(row + after) - gain(row)).sum(1) + (gain(column + before) - gain(column)).sum(1)
            cross, plus = joint[both, both], after[:classes] + before[:classes] + own
            new -= gain(cross + after[:classes]) + gain(cross + before[:classes]) - 2 * gain(cross)
            new += gain(cross + plus) - gain(cross)
            new -= gain(row.sum(1) + after.sum() + own) - gain(row.sum(1)) + gain(column.sum(1) + before.sum() + own) - gain(column.sum(1))
            best = int(new.argmax())
            if new[best] <= new[old] + 1e-9:
                best = old
            moved += best != old
            member[w, old], home[w] = 0, best
            member[w, best] = 1
            joint[best] += after
            joint[:, best] += before
            joint[best, best] += own
        if not moved:
            break
    return home


def _lexicon(counts: DataFrame, most: int) -> Lexicon:
    """The frequent words, by a count that at most ``most`` words reach."""
    size = F.floor(F.log2("n") * 4).cast("int")
    held, least = 0, None
    common = counts.where(F.col("n") >= LEAST_COUNT)
    for row in common.groupBy(size.alias("size")).count().orderBy(F.desc("size")).collect():  # a few hundred at most
        held += row["count"]
        if held > most:
            break
        least = row["size"]
    frequent = (F.col("n") >= LEAST_COUNT) & (size >= least) if least is not None else F.lit(False)
    chosen = counts.where((F.col("key") == END) | frequent).toArrow()
    key, count = chosen["key"].to_numpy(), chosen["n"].to_numpy()
    if END not in key:
        key, count = np.append(key, END), np.append(count, 0)
    order = np.lexsort((key, -count, key != END))  # the end first, then by count
    clustered = min(CLUSTERED, len(order) - 1)
    symbol = np.zeros(len(order), np.int64)
    symbol[order[1 : clustered + 1]] = np.arange(clustered)
    rest = order[clustered + 1 :]
    symbol[rest] = clustered + 1 + np.arange(len(rest)) * (BANDS - 1) // max(1, len(rest))
    symbol[order[0]] = clustered
    by_key = np.argsort(key)
    return Lexicon(key[by_key], count[by_key], symbol[by_key], clustered + 1 + BANDS, clustered)


def _all_pairs(texts: DataFrame, lexicon: Lexicon) -> np.ndarray:
    """How often symbol j follows symbol i: at most the square of the number of symbols, whatever the corpus."""
    rows = texts.mapInArrow(_pair_counts(lexicon), "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    pairs = np.zeros(lexicon.symbols**2)
    pairs[rows["pair"].to_numpy()] = rows["n"].to_numpy()
    return pairs.reshape(lexicon.symbols, -1)


def _steps_between(joint: np.ndarray, lexicon: Lexicon, tokens: int, distinct: int) -> np.ndarray:
    """log10 of the chance that class j follows class i, over the size of j, given how often it does."""
    held = np.bincount(lexicon.symbol, lexicon.count, len(joint))
    kinds = np.bincount(lexicon.symbol, (lexicon.count > 0) | (lexicon.key == END), len(joint))
    held[-1] += tokens - lexicon.count.sum()  # all rare words are in the last class, and so is one unseen word
    kinds[-1] += distinct - (lexicon.count > 0).sum() + 1
    share = (held + 1) * (kinds > 0)
    share /= share.sum()
    follows = (joint + PRIOR * share) / (joint.sum(1, keepdims=True) + PRIOR)
    return np.log10(np.maximum(follows, 1e-300)) - np.log10(np.maximum(held + ADDED * kinds, ADDED))


def train(texts: DataFrame, most: int = FREQUENT) -> tuple[ClassModel, DataFrame]:
    """Learn a model from all of ``texts`` (one column); also returns the counts of all words, stored."""
    counts = stored(texts.mapInArrow(_word_counts(), "key long, n long").groupBy("key").agg(F.sum("n").alias("n")), "counts")
    distinct, tokens = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    lexicon = _lexicon(counts, most)
    pairs = _all_pairs(texts, lexicon)
    home = exchange(pairs, lexicon.end)
    # From here on, a word's symbol is its class.
    member = np.eye(int(home.max()) + 1)[home]
    joint = member.T @ pairs @ member
    settled = lexicon.symbol <= lexicon.end
    lexicon = lexicon._replace(symbol=home[lexicon.symbol], symbols=len(joint), end=int(home[lexicon.end]))
    step = _steps_between(joint, lexicon, tokens, distinct)
    for _ in range(PASSES if not settled.all() else 0):
        lexicon = _exchange_all(texts, lexicon, step, settled)
        step = _steps_between(_all_pairs(texts, lexicon), lexicon, tokens, distinct)
    end = lexicon.count[lexicon.key == END][0]
    return ClassModel(lexicon, step, np.log10(lexicon.count + ADDED), float(np.log10(end + ADDED)), tokens, distinct), counts


def _scored(model: ClassModel):
    """Each text's tokens, what its frequent words give to its scores, and the keys of its rare words."""
    ended = int(model.lexicon.count[model.lexicon.key == END][0] > 0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(1)):
                found, place, count, text, before, symbol = _steps(chunk, model.lexicon)
                n, known = len(count), place >= 0
                rare = np.concatenate([[0], np.cumsum(np.bincount(found.text[~known], minlength=n))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(chunk.first, n), pa.array(count + 1),
                    pa.array(np.bincount(found.text[known], minlength=n) + ended),
                    pa.array(np.bincount(found.text[known], model.log_count[place[known]], n) + model.end_log_count),
                    pa.array(np.bincount(text, model.step[before, symbol], n)),
                    pa.ListArray.from_arrays(pa.array(rare), pa.array(found.key[~known].view(np.int64))),
                ], ["row", "n_tokens", "n_known", "log_counts", "steps", "rare"])

    return run


def perplexity_scores(docs: DataFrame, model: ClassModel, counts: DataFrame) -> DataFrame:
    """Add log10 probabilities of each text to ``docs``.

    Added are ``n_tokens`` (words and one end), ``n_known`` (those seen in training),
    ``train_tokens``, ``base_score`` (by word counts alone) and ``score`` (by the class model); an
    input column of the same name is replaced. A null text counts as empty.
    """
    added = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    rows = docs.drop(*added).withColumn("_row", F.monotonically_increasing_id())
    plain = [c for c in rows.columns if c not in ("text", "_row")]
    whole = rows.select(F.struct(F.col("_row").alias("_row"), *(F.col(c) for c in plain)).alias("row"), "text")
    shape = f"row {whole.schema['row'].dataType.simpleString()}, n_tokens long, n_known long, log_counts double, steps double, rare array<long>"
    local = stored(whole.mapInArrow(_scored(model), shape), "scored")
    rare = (
        local.select(F.col("row._row").alias("_row"), F.explode("rare").alias("key"))
        .join(counts, "key").groupBy("_row").agg(F.count("*").alias("_known"), F.sum(F.log10(F.col("n") + ADDED)).alias("_logs"))
    )
    found = local.withColumn("_row", F.col("row._row")).join(rare, "_row", "left")
    known = F.coalesce(F.col("_known"), F.lit(0))
    unseen = F.size("rare") - known
    logs = F.col("log_counts") + F.coalesce(F.col("_logs"), F.lit(0.0)) + unseen * float(np.log10(ADDED))
    return found.select(
        *(F.col("row")[c].alias(c) for c in plain), "n_tokens", (F.col("n_known") + known).alias("n_known"), F.lit(model.tokens).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * float(np.log10(model.tokens + ADDED * (model.distinct + 1)))).alias("base_score"),
        (logs + F.col("steps")).alias("score"),
    )


def held_out(doc_id: Column, of: int = 10) -> Column:
    """True for about one in ``of`` documents, chosen by the CRC-32 of the id's text."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % of == 0, F.lit(False))


def document_perplexity(spark: SparkSession, root: str) -> DataFrame:
    """Log probabilities of every document under a class model of nine tenths of them."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    model, counts = train(docs.where(~held_out(F.col("doc_id"))).select("text"))
    return perplexity_scores(docs, model, counts).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
