"""A class-based bigram language model, trained on counts of a whole corpus.

The probability of a word is that of its class after the class of the word
before, times that of the word within its class. Classes come from exchange
clustering: words move to the class that makes the corpus most probable. Every
frequent word moves by itself, rare ones together with those of the same ending.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ..tables import read_table
from .words import word_blocks
from .workspace import new_folder, settled

#: The token after the last word of a text; no word is empty.
END = b""
#: A word is common if it is at least this share of all tokens, so there are at
#: most as many common words; every process knows their counts. Longer words
#: than COMMON_BYTES never are, which bounds the size of that table.
COMMON, COMMON_BYTES = 1 << 18, 64
#: A word seen so often, or of at least the share SINGLE in a small corpus, is
#: clustered by itself; any other together with the rare words of the same
#: ending, which fall into ENDINGS groups.
FREQUENT, SINGLE, ENDINGS = 20, 1 << 10, 256
#: So many of the most frequent words found the classes, one move at a time.
FOUNDERS = 512
CLASSES, ROUNDS = 64, 8
#: Rounds end when they gain less than this log likelihood a token.
STEADY = 0.001
#: Added to the count of each word, and of a word not seen.
EXTRA = 0.5
#: Distinct words or pairs counted before they are sent on.
FLUSH = 400_000
#: Neighbours held before they are counted.
HELD = 1 << 22


@dataclass
class Units:
    """What is clustered: first the ``alone`` frequent words, then the endings.

    ``common`` words have numbers, and ``own`` holds the unit of each. The other
    frequent words, whose number grows with the corpus, are known by their
    sorted hashes ``others`` only, which takes eight bytes a word."""

    common: dict[bytes, int]
    own: np.ndarray
    others: np.ndarray
    alone: int

    @property
    def size(self) -> int:
        return self.alone + ENDINGS


@dataclass
class Model:
    """What scoring needs in every process: the units, the log of the counts of
    common words, the class of each unit, and tables of log10 probabilities by
    class."""

    units: Units
    counts: np.ndarray
    classes: np.ndarray
    totals: np.ndarray
    steps: np.ndarray
    tokens: int
    words: int


def count_words(docs: DataFrame) -> DataFrame:
    """How often each word and the end occur in all texts: ``word``, ``n``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts[END] += 1
                for words in word_blocks(text.as_py()):
                    counts.update(words)
                if len(counts) > FLUSH:
                    yield _counted(counts)
                    counts.clear()
        yield _counted(counts)

    return docs.select("text").mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _counted(counts: Counter) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])


#: Pairs of units as rows of many pairs each: the pair (the first unit times the
#: number of units, plus the second), in order, as differences, and its count.
PACKED = "pairs binary, counts binary"


def count_pairs(docs: DataFrame, units: Units) -> DataFrame:
    """How often each unit follows each other one, over all texts, in rows as in
    ``PACKED``, kept in the shared folder. An end comes before every text.

    Tasks send each other counts in large pieces, one for each of ``parts`` groups
    of pairs, so that Spark handles few rows."""
    spark, size = docs.sparkSession, units.size
    known = spark.sparkContext.broadcast(units)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held = [], 0
        for batch in batches:
            for text in batch.column(0):
                for _, _, own in _units(text.as_py(), known.value):
                    waiting.append(own[:-1] * size + own[1:])
                    held += len(own)
                    if held > HELD // 2:
                        yield dealt(*np.unique(np.concatenate(waiting), return_counts=True))
                        waiting, held = [], 0
        if waiting:
            yield dealt(*np.unique(np.concatenate(waiting), return_counts=True))

    def dealt(pairs: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        # The upper bits of the product depend on all bits of the pair.
        part = ((pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)) % np.uint64(parts)
        order = np.argsort(part.astype(np.int32), kind="stable")
        ends = np.searchsorted(part[order], np.arange(1, parts))
        rows = [(number, *_packed(*own)) for number, own in enumerate(
            zip(np.split(pairs[order], ends), np.split(counts[order], ends))) if len(own[0])]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, kind) for c, kind in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary()))], ["part", "pairs", "counts"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held = [], 0
        for pairs, counts in _unpacked(batches):
            waiting.append((pairs, counts))
            held += len(pairs)
            if held > HELD:
                waiting = [_summed(waiting)]
                # What is left stays, so wait for as much again.
                held = 0
        if waiting:
            pairs, counts = _summed(waiting)
            for at in range(0, len(pairs), FLUSH):
                row = _packed(pairs[at:at + FLUSH], counts[at:at + FLUSH])
                yield pa.RecordBatch.from_arrays([pa.array([value]) for value in row], ["pairs", "counts"])

    path = new_folder(spark, "pairs")
    rows = docs.select("text").mapInArrow(count, f"part int, {PACKED}").repartitionById(parts, F.col("part")).select("pairs", "counts")
    rows.mapInArrow(merge, PACKED).write.parquet(path)
    return spark.read.schema(PACKED).parquet(path)


def _packed(pairs: np.ndarray, counts: np.ndarray) -> tuple[bytes, bytes]:
    return np.diff(pairs, prepend=0).astype("<i8").tobytes(), counts.astype("<i8").tobytes()


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for pairs, counts in zip(batch.column(0), batch.column(1)):
            yield np.cumsum(np.frombuffer(pairs.as_buffer(), "<i8")), np.frombuffer(counts.as_buffer(), "<i8")


def _summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """All pairs in order, each once."""
    pairs, counts = (np.concatenate(column) for column in zip(*parts))
    order = np.argsort(pairs)
    pairs = pairs[order]
    starts = np.flatnonzero(np.diff(pairs, prepend=-1))
    return pairs[starts], np.add.reduceat(counts[order], starts)


def _rows(pairs: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    for at in range(0, len(pairs), FLUSH):
        yield pa.RecordBatch.from_arrays(
            [pa.array(pairs[at:at + FLUSH]), pa.array(counts[at:at + FLUSH].astype(np.int64))], ["pair", "n"])


def _units(text: bytes, units: Units) -> Iterator[tuple[np.ndarray, list[int], np.ndarray]]:
    """For each block of a text: the common numbers of its words (-1 if not
    common), the hashes of those not common, and the units of the word before
    the block and of its words."""
    before = units.own[units.common[END]]
    for words in _with_end(word_blocks(text)):
        numbers = np.fromiter(map(units.common.get, words, repeat(-1)), np.int64, len(words))
        own = np.empty(len(words) + 1, np.int64)
        own[0], own[1:] = before, units.own[numbers]
        rare = np.flatnonzero(numbers < 0)
        hashes = [xxh64_intdigest(words[i], 42) for i in rare.tolist()]
        if hashes:
            wanted = np.array(hashes, np.uint64)
            places = np.searchsorted(units.others, wanted)
            found = np.zeros(len(rare), bool)
            if len(units.others):
                found = units.others[np.minimum(places, len(units.others) - 1)] == wanted
            own[rare[found] + 1] = units.alone - len(units.others) + places[found]
            for i in rare[~found].tolist():
                own[i + 1] = units.alone + crc32(words[i][-3:]) % ENDINGS
        before = own[-1]
        yield numbers, hashes, own


def _with_end(blocks: Iterator[list[bytes]]) -> Iterator[list[bytes]]:
    yield from blocks
    yield [END]


def exchange(pairs: np.ndarray, classes: int = CLASSES, rounds: int = ROUNDS) -> np.ndarray:
    """The class of each unit, by exchange clustering of a table of pair counts.

    The most frequent units start a class each. Each round takes every unit, by
    frequency, out of its class, if it has one yet, and puts it where the
    likelihood of the class pairs is greatest, until none moves. The end (unit
    0) keeps class 0 to itself.
    """
    plus = lambda x: x * np.log(np.maximum(x, 1))
    weight = pairs.sum(axis=1) + pairs.sum(axis=0)
    order = [unit for unit in np.argsort(-weight, kind="stable") if unit and weight[unit]]
    own = np.full(len(pairs), -1)
    own[[0, *order[:classes - 1]]] = range(min(classes, len(order) + 1))
    member = np.zeros((len(pairs), classes))
    member[own >= 0, own[own >= 0]] = 1
    table = member.T @ pairs @ member
    for _ in range(rounds):
        moved = 0
        for unit in order:
            after, before = pairs[unit] @ member, pairs[:, unit] @ member
            same, old = pairs[unit, unit], own[unit]
            if old >= 0:
                after[old] -= same
                before[old] -= same
                table[old] -= after
                table[:, old] -= before
                table[old, old] -= same
            rows, columns = plus(table + after) - plus(table), plus(table + before[:, None]) - plus(table)
            cell = np.diag(table)
            gain = (rows.sum(axis=1) - np.diag(rows) + columns.sum(axis=0) - np.diag(columns)
                    + plus(cell + after + before + same) - plus(cell))
            for margin, more in ((table.sum(axis=1) + before, after), (table.sum(axis=0) + after, before)):
                gain -= plus(margin + more.sum() + same) - plus(margin)
            new = 1 + int(np.argmax(gain[1:]))
            if old >= 0 and gain[new] <= gain[old] + 1e-9:
                new = old
            table[new] += after
            table[:, new] += before
            table[new, new] += same
            member[unit], moved, own[unit] = 0, moved + (new != old), new
            member[unit, new] = 1
        if not moved:
            break
    return np.maximum(own, 1) * (np.arange(len(own)) > 0)


def group_table(pairs: DataFrame, groups: np.ndarray, size: int) -> np.ndarray:
    """How often each group of units follows each other one, given the group of
    each unit."""
    known = pairs.sparkSession.sparkContext.broadcast(groups)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups, total = known.value, np.zeros(size * size, np.int64)
        for pairs, counts in _unpacked(batches):
            first, second = np.divmod(pairs, len(groups))
            np.add.at(total, groups[first].astype(np.int64) * size + groups[second], counts)
        found = np.flatnonzero(total)
        yield from _rows(found, total[found])

    rows = pairs.mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(size * size)
    table[rows["pair"].to_numpy()] = rows["n"].to_numpy()
    return table.reshape(size, size)


def _steps(table: np.ndarray) -> np.ndarray:
    """The probability of each class after each other one."""
    share = (table.sum(axis=0) + EXTRA) / (table.sum() + EXTRA * len(table))
    return (table + 20 * share) / (table.sum(axis=1, keepdims=True) + 20)


def best_classes(pairs: DataFrame, own: np.ndarray, table: np.ndarray) -> np.ndarray:
    """For each unit the class that makes its neighbours most probable, while
    these keep their classes ``own`` and the classes their ``table``.

    The neighbours of a unit are summed by class before they are sent to the
    task that chooses for it, so a unit with very many neighbours is no larger
    there than others.
    """
    classes = len(table)
    steps = np.log(_steps(table))
    gains = np.vstack([steps.T, steps - np.log(table.sum(axis=0) + EXTRA)])
    known = pairs.sparkSession.sparkContext.broadcast(own)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held = [], 0
        for part in _unpacked(batches):
            waiting.append(part)
            held += len(part[0])
            if held > HELD // 2:
                yield from _neighbours(waiting, known.value, classes)
                waiting, held = [], 0
        if waiting:
            yield from _neighbours(waiting, known.value, classes)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(np.repeat(b.column(0).to_numpy(), np.diff(b.column(1).offsets.to_numpy())),
                  b.column(1).flatten().to_numpy()) for b in batches if b.num_rows]
        if not parts:
            return
        units, places = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
        counts, cells = np.divmod(np.concatenate([p[1] for p in parts]), 2 * classes)
        near = np.bincount(places * 2 * classes + cells, counts, len(units) * 2 * classes)
        best = 1 + np.argmax((near.reshape(-1, 2 * classes) @ gains)[:, 1:], axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(units), pa.array(best)], ["unit", "best"])

    rows = (pairs.mapInArrow(sums, "unit long, near array<long>").repartition("unit")
            .mapInArrow(choose, "unit long, best long").toArrow())
    new = own.copy()
    new[rows["unit"].to_numpy()] = rows["best"].to_numpy()
    new[0] = 0
    return new


def _neighbours(parts: list[tuple[np.ndarray, np.ndarray]], own: np.ndarray, classes: int) -> Iterator[pa.RecordBatch]:
    """Each unit with how often each class comes after and before it: the count
    times twice the number of classes, plus the class, or that and ``classes``."""
    pairs, counts = (np.concatenate(column) for column in zip(*parts))
    first, second = np.divmod(pairs, len(own))
    keys = np.concatenate([first * 2 * classes + own[second], second * 2 * classes + classes + own[first]])
    order = np.argsort(keys)
    keys, counts = keys[order], np.concatenate([counts, counts])[order]
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    units, cells = np.divmod(keys[starts], 2 * classes)
    near = np.add.reduceat(counts, starts) * 2 * classes + cells
    ends = np.append(np.flatnonzero(np.diff(units, prepend=-1)), len(units))
    for at in range(0, len(ends) - 1, 10_000):
        part = ends[at:at + 10_001]
        lists = pa.ListArray.from_arrays(pa.array(part - part[0], pa.int32()), pa.array(near[part[0]:part[-1]]))
        yield pa.RecordBatch.from_arrays([pa.array(units[part[:-1]]), lists], ["unit", "near"])


def likelihood(table: np.ndarray) -> float:
    """The log likelihood of a table of class pairs, but for a constant."""
    plus = lambda x: (x * np.log(np.maximum(x, 1))).sum()
    return plus(table) - plus(table.sum(axis=0)) - plus(table.sum(axis=1))


def cluster(pairs: DataFrame, start: np.ndarray, classes: int) -> tuple[np.ndarray, np.ndarray]:
    """Move all units to their best classes, in rounds, from ``start`` on, as long
    as the corpus gets more probable. Returns the classes and their table."""
    own, table = start, group_table(pairs, start, classes)
    for _ in range(ROUNDS):
        new = best_classes(pairs, own, table)
        moved = group_table(pairs, new, classes)
        gain = likelihood(moved) - likelihood(table)
        if gain > 0:
            own, table = new, moved
        if gain <= STEADY * table.sum():
            break
    return own, table


def train(docs: DataFrame, counts: DataFrame, classes: int = CLASSES) -> Model:
    """Fit the model to texts, given their word counts."""
    tokens, words = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    rows = [(bytes(r.word), r.n) for r in counts.where(_common(tokens)).collect()]
    rows.sort(key=lambda row: (row[0] != END, -row[1], row[0]))
    if not rows:
        rows = [(END, 0)]
    least = min(FREQUENT, tokens / SINGLE)
    ending = (F.crc32(F.substring("word", -3, 3)) % ENDINGS).alias("ending")
    others = counts.where((F.col("n") >= least) & ~_common(tokens)).select(
        F.xxhash64("word").alias("hash"), ending).toArrow()
    hashes = others["hash"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    first = 1 + sum(n >= least for _, n in rows[1:])
    alone = first + len(hashes)
    endings = np.array([crc32(word[-3:]) % ENDINGS for word, _ in rows])
    own = np.where(np.arange(len(rows)) < first, np.arange(len(rows)), alone + endings)
    units = Units({word: number for number, (word, _) in enumerate(rows)}, own, hashes[order], alone)
    pairs = count_pairs(docs, units)

    founders = min(first, FOUNDERS)
    groups = founders + np.concatenate([endings[:first], others["ending"].to_numpy()[order], np.arange(ENDINGS)])
    groups[:founders] = range(founders)
    start = exchange(group_table(pairs, groups, founders + ENDINGS), classes)[groups]
    classed, table = cluster(pairs, start.astype(np.int16), classes)

    kinds = np.ones(units.size)
    kinds[alone:] = 0
    rare = counts.where((F.col("n") < least) & (F.octet_length("word") > 0))
    for row in rare.groupBy(ending).agg(F.count("*").alias("n")).collect():
        kinds[alone + row.ending] = row.n
    totals = table.sum(axis=0) + EXTRA * (np.bincount(classed, kinds, classes) + 1)
    return Model(units, np.log10(np.array([n for _, n in rows]) + EXTRA), classed,
                 np.log10(totals), np.log10(_steps(table)), tokens, words)


def _common(tokens: int) -> Column:
    return (F.col("n") * COMMON >= tokens) & (F.octet_length("word") <= COMMON_BYTES) | (F.octet_length("word") == 0)


SCORED = "struct<n_tokens: bigint, n_known: bigint, base_score: double, score: double>"


def score_texts(docs: DataFrame, training: Column, classes: int = CLASSES, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Learn from the rows where ``training`` holds, and score every row.

    Returns the id, ``training``, ``n_tokens`` (words and one end), ``n_known``
    (tokens that occur in training), ``train_tokens``, and two log10
    probabilities of the text: ``base_score`` by smoothed word frequency and
    ``score`` by the class model.

    A null or empty text has the end alone. Where ``training`` is null, a row is
    scored only. Repeated rows count each time, other columns are ignored, and
    without any training row all words are unknown.

    The counts of common words go to every process, with the classes of all
    frequent ones (ten bytes a word); the counts of all others, which grow without
    bound, are joined to the words of the texts by hash.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary").alias("text")
    docs = docs.select(F.col(id_col).alias("id"), F.coalesce(training, F.lit(False)).alias("training"), text)
    seen = docs.where("training")
    counts = settled(count_words(seen))
    model = train(seen, counts, classes)
    known = docs.sparkSession.sparkContext.broadcast(model)
    result = pa.struct([("n_tokens", pa.int64()), ("n_known", pa.int64()),
                        ("base_score", pa.float64()), ("score", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                yield _scored(batch.slice(at, 500), known.value, result)

    rows = docs.select(F.monotonically_increasing_id().alias("row"), "id", "training", "text").mapInArrow(
        run, f"row long, id {docs.schema['id'].dataType.simpleString()}, training boolean, sums {SCORED}, "
             "words array<struct<word: bigint, times: bigint>>")
    # The first entry of a text's words stands for the text and carries its sums.
    parts = rows.select("row", "id", "training", "sums", F.posexplode("words").alias("at", "entry")).select(
        "row", F.when(F.col("at") == 0, F.struct("id", "training", "sums")).alias("text"), "entry.*")
    rare = counts.where(~_common(model.tokens)).select(F.xxhash64("word").alias("word"), "n")
    times, n = F.col("times"), F.coalesce("n", F.lit(0))
    found = parts.join(rare, "word", "left").groupBy("row").agg(
        F.max("text").alias("text"), F.sum(times * F.log10(n + EXTRA)).alias("logs"),
        F.sum(F.when(n > 0, times).otherwise(0)).alias("known"))
    sums = F.col("text.sums")
    return found.select(
        F.col("text.id").alias(id_col), F.col("text.training").alias("training"), sums.n_tokens.alias("n_tokens"),
        (sums.n_known + F.col("known")).alias("n_known"), F.lit(model.tokens).cast("long").alias("train_tokens"),
        (sums.base_score + F.col("logs")).alias("base_score"), (sums.score + F.col("logs")).alias("score"))


def _scored(batch: pa.RecordBatch, model: Model, result: pa.DataType) -> pa.RecordBatch:
    """For each text, all of its log probabilities but the logs of the counts of
    its rare words, and those words by hash with the times they occur."""
    sums, hashes, times, ends = [], [], [], [0]
    below = np.log10(model.tokens + EXTRA * (model.words + 1))
    for row, text in zip(batch.column(0), batch.column(3)):
        tokens, logs, score, rare = 0, 0.0, 0.0, Counter()
        for numbers, others, own in _units(text.as_py(), model.units):
            tokens += len(numbers)
            logs += model.counts[numbers[numbers >= 0]].sum()
            kinds = model.classes[own]
            score += model.steps[kinds[:-1], kinds[1:]].sum() - model.totals[kinds[1:]].sum()
            rare.update(others)
        unknown = sum(rare.values())
        ended = model.tokens > 0
        sums.append((tokens, tokens - unknown - (not ended), logs - tokens * below, logs + score))
        hashes += [xxh64_intdigest(row.as_py().to_bytes(8, "little")), *rare]
        times += [0, *rare.values()]
        ends.append(len(hashes))
    entries = pa.StructArray.from_arrays(
        [pa.array(np.array(hashes, np.uint64).view(np.int64)), pa.array(times, pa.int64())], ["word", "times"])
    return pa.RecordBatch.from_arrays(
        [*batch.columns[:3], pa.array(sums, result), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), entries)],
        ["row", "id", "training", "sums", "words"])


def text_probability_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability of every document under a model of four fifths of them,
    chosen by a checksum of their id; the others are held out."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    scored = score_texts(docs, ~held_out)
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")
