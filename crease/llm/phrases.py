"""Phrases that occur together more often than their parts, mined relation by relation.

1. Words are counted per language.  The occurrences of frequent ones are
   written as a relation, sorted by piece and position.
2. Joining a relation with itself on the next position gives the occurrences
   of phrases one word longer.  They are counted in groups, and only those of
   frequent phrases are written as the next relation.
3. Every frequent phrase is scored by its weakest cut, from the counts of the
   phrases that it is made of.

A relation's row holds the phrases that start at successive positions, with 0
where a piece ends or a phrase is not frequent, so the join needs no shuffle.
What is shuffled are counts, added up over millions of occurrences before.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from crease.llm.shingles import WEIGHTS, mix
from crease.llm.support import IdSet, released, stored, text_chunks, text_of

WORD, BLANK, BREAK = 0, 1, 2
KIND = np.full(256, WORD, np.uint8)
KIND[list(b" \t")] = BLANK
KIND[list(b".,;:!?\n\v\f\r")] = BREAK
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
BLOCK_BYTES = 1 << 20  # of text read at a time
BLOCK_WORDS = 1 << 20  # counted at a time
ROW_WORDS = 1 << 16  # in a row of a relation, but a piece is never cut

Words = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def text_blocks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, bool]]:
    """Blocks of about a megabyte: first text, bytes, where texts begin, whether the last piece goes on.

    A longer text is cut after white space or a mark that ends a piece.
    """
    going_on = False
    for first, _, data, ends in text_chunks(texts):
        cuts = [len(data)]
        if len(data) > 2 * BLOCK_BYTES:  # one text
            between = np.flatnonzero(KIND[data] != WORD) + 1
            cuts = np.unique(between[np.searchsorted(between, range(BLOCK_BYTES, len(data), BLOCK_BYTES))]).tolist()
            cuts += [len(data)] * (cuts[-1] < len(data))
        start = 0
        for end in cuts:
            yield first, data[start:end], ends[:-1], going_on
            going_on = end < len(data) and KIND[data[end - 1]] == BLANK
            start = end


def read_words(data: np.ndarray) -> Words:
    """Where each word begins and ends, its hash, and whether it begins a piece (but the first)."""
    kinds, data = KIND[data], LOWER[data]
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = kinds == WORD
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return starts, ends, np.zeros(0, np.uint64), np.zeros(0, bool)
    sizes = ends - starts
    before = np.cumsum(sizes) - sizes
    letters = data[inside[1:-1].view(bool)].astype(np.uint64) + np.uint64(1)
    letters *= WEIGHTS[(np.arange(len(letters)) - np.repeat(before, sizes)) & 1023]
    hashes = mix(np.add.reduceat(letters, before) ^ sizes.astype(np.uint64))
    for long in np.flatnonzero(sizes > 1024):
        hashes[long] = text_hash(data[starts[long] : ends[long]].tobytes())
    breaks = np.cumsum(kinds == BREAK)[starts]
    return starts, ends, hashes, np.diff(breaks, prepend=0) > 0


def text_hash(text: bytes) -> np.uint64:
    return np.frombuffer(hashlib.blake2b(text, digest_size=8).digest(), np.uint64)[0]


def words_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, Words, np.ndarray, list[str]]]:
    """Blocks of words of the columns ``lang`` and ``text``, hashed by language and word.

    Yields the text's lower-cased bytes, its words, for each word the place of
    its language, and the languages.
    """
    for batch in batches:
        names = batch.column(0).dictionary_encode()
        places, names = names.indices.to_numpy(zero_copy_only=False), names.dictionary.to_pylist()
        seeds = np.array([text_hash(name.encode()) for name in names], np.uint64)
        for first, data, begins, going_on in text_blocks(batch.column(1)):
            starts, ends, hashes, new = read_words(data)
            if len(starts):
                of = places[first + np.searchsorted(begins, starts, "right") - 1] if len(begins) > 1 else np.full(len(starts), places[first])
                new[0] |= not going_on
                hashes = mix(hashes ^ seeds[of]) | np.uint64(1)  # 0 means none
                yield LOWER[data], (starts, ends, hashes, new), of, names


def dealt(counts: DataFrame, *key: str) -> GroupedData:
    """Groups of counts that were added up before, so doing it again ahead of the shuffle would only take memory."""
    return counts.repartition(*key).groupBy(*key)


def count_words(texts: DataFrame) -> DataFrame:
    """``lang``, ``word``, its ``id`` and number ``a`` of occurrences; a row without a word has those of all."""

    def counted(parts: list[tuple]) -> Iterator[pa.RecordBatch]:
        for lang in {part[0] for part in parts}:
            own = [part for part in parts if part[0] == lang]
            ids, index, place = np.unique(np.concatenate([part[1] for part in own]), return_index=True, return_inverse=True)
            counts = np.bincount(place, np.concatenate([part[2] for part in own])).astype(np.int64)
            words = [word for part in own for word in part[3]]
            columns = [[lang] * (len(ids) + 1), [*(words[at] for at in index.tolist()), None], np.append(ids, np.uint64(0)).view(np.int64), np.append(counts, counts.sum())]
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, (pa.string(), pa.binary(), pa.int64(), pa.int64()))], ["lang", "word", "id", "a"])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for data, (starts, ends, hashes, _), of, names in words_of(batches):
            text = data.tobytes()
            for place in np.unique(of).tolist():
                own = np.flatnonzero(of == place)
                ids, index, counts = np.unique(hashes[own], return_index=True, return_counts=True)
                chosen = own[index]
                parts.append((names[place], ids, counts, [text[start:end] for start, end in zip(starts[chosen].tolist(), ends[chosen].tolist())]))
                size += len(ids)
            if size >= BLOCK_WORDS // 4:  # distinct ones, as text
                yield from counted(parts)
                parts, size = [], 0
        yield from counted(parts)

    found = texts.mapInArrow(released(count), "lang string, word binary, id long, a long")
    return dealt(found, "lang", "id", "word").agg(F.sum("a").alias("a")).withColumn("word", F.col("word").cast("string"))


def without_gaps(ids: np.ndarray) -> np.ndarray:
    """Successive zeros as one: only neighbours are ever joined."""
    return ids[np.append(True, (ids[1:] != 0) | (ids[:-1] != 0))] if len(ids) else ids


def relation_rows(parts: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Rows of a relation from successive ids, cut only where a piece has ended."""
    waiting: list[np.ndarray] = []
    for part in parts:
        waiting.append(part)
        if sum(map(len, waiting)) >= ROW_WORDS:
            ids = np.concatenate(waiting)
            ended = np.flatnonzero(ids == 0)
            if len(ended):
                yield relation_row(ids[: ended[-1]])
                ids = ids[ended[-1] :]
            waiting = [ids]
    if waiting:
        yield relation_row(np.concatenate(waiting))


def relation_row(ids: np.ndarray) -> pa.RecordBatch:
    ids = without_gaps(ids)
    return pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(np.array([0, len(ids)], np.int32), ids.view(np.int64))], ["ids"])


def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        column = batch.column(0)
        values, ends = column.values.to_numpy(zero_copy_only=False).view(np.uint64), column.offsets.to_numpy()
        for start, end in zip(ends[:-1].tolist(), ends[1:].tolist()):
            yield values[start:end]


def word_occurrences(texts: DataFrame, frequent: IdSet) -> DataFrame:
    """The first relation: frequent words in the order of their texts."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parts() -> Iterator[np.ndarray]:
            for _, (_, _, hashes, new), _, _ in words_of(batches):
                ids = np.zeros(len(hashes) + np.count_nonzero(new), np.uint64)
                ids[np.arange(len(hashes)) + np.cumsum(new)] = frequent.keep(hashes)
                yield ids

        yield from relation_rows(parts())

    return texts.mapInArrow(released(read), "ids array<long>")


def next_ids(ids: np.ndarray) -> np.ndarray:
    """Join a relation's row with itself on the next position."""
    found = phrase_ids(ids[:-1], ids[1:])
    found[(ids[:-1] == 0) | (ids[1:] == 0)] = 0
    return found


def phrase_ids(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The id of a phrase, from those of the phrases that lack its last and its first word."""
    found = mix(last * WEIGHTS[8])
    found += first * WEIGHTS[7]
    return mix(found) | np.uint64(1)


def longer_occurrences(relation: DataFrame, frequent: IdSet) -> DataFrame:
    """The relation of phrases one word longer that are frequent."""

    def join(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from relation_rows(np.append(frequent.keep(next_ids(ids)), np.uint64(0)) for ids in rows_of(batches) if len(ids) > 1)

    return relation.mapInArrow(released(join), "ids array<long>")


def count_longer(relation: DataFrame) -> DataFrame:
    """Phrases one word longer: ``first`` and ``last``, the phrases that they join, and the number ``a`` of occurrences."""

    def counted(rows: list[np.ndarray]) -> pa.RecordBatch:
        ids = np.concatenate(rows) if rows else np.zeros(0, np.uint64)
        found = next_ids(ids) if len(ids) else ids
        found, at, counts = np.unique(found, return_index=True, return_counts=True)
        at, counts = at[found != 0], counts[found != 0]
        return pa.RecordBatch.from_arrays([pa.array(ids[at].view(np.int64)), pa.array(ids[at + 1].view(np.int64)), pa.array(counts.astype(np.int64))], ["first", "last", "a"])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for ids in rows_of(batches):
            rows += [ids, np.zeros(1, np.uint64)]
            size += len(ids)
            if size >= BLOCK_WORDS:
                yield counted(rows)
                rows, size = [], 0
        yield counted(rows)

    found = relation.mapInArrow(released(count), "first long, last long, a long")
    return dealt(found, "first", "last").agg(F.sum("a").alias("a"))


def with_ids(phrases: DataFrame) -> DataFrame:
    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, last = (batch.column(at).to_numpy(zero_copy_only=False).view(np.uint64) for at in (0, 1))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(phrase_ids(first, last).view(np.int64))], ["first", "last", "a", "id"])

    return phrases.mapInArrow(add, "first long, last long, a long, id long")


def described(longer: DataFrame, phrases: DataFrame) -> DataFrame:
    """Add words and the counts of all beginnings and ends to phrases, from those one word shorter."""
    parts = {side: phrases.select(F.col("id").alias(side), F.struct("lang", "words", "a", "heads", "tails").alias(f"of_{side}")) for side in ("first", "last")}
    return longer.join(parts["first"], "first").join(parts["last"], "last").select(
        "id",
        "of_first.lang",
        F.concat("of_first.words", F.slice("of_last.words", -1, 1)).alias("words"),
        "a",
        F.concat("of_first.heads", F.array("of_first.a")).alias("heads"),
        F.concat("of_last.tails", F.array("of_last.a")).alias("tails"),
    )


def weakest_cut(words: int) -> Column:
    """The cut with the lowest score of a phrase of so many words; of several, the first.

    ``heads`` and ``tails`` have the counts of the first and last 1, 2, ...
    words.  Decimals keep the products exact.
    """
    exact = lambda count: count.cast("decimal(19,0)")

    def cut(after: int) -> Column:
        left, right = F.col("heads")[after - 1], F.col("tails")[words - after - 1]
        score = F.call_function("div", exact(F.col("a")) * F.lit(2_000_000).cast("decimal(7,0)"), exact(left) + exact(right))
        return F.struct(score.cast("long").alias("score"), F.lit(after).alias("after"), left.alias("l"), right.alias("r"))

    cuts = [cut(after) for after in range(1, words)]
    return F.least(*cuts) if len(cuts) > 1 else cuts[0]


def collocations(
    docs: DataFrame, text_column: str = "text", lang_column: str = "lang", longest: int = 4, least: int = 30, covered_percent: int = 80, top: int = 2000
) -> DataFrame:
    """The best phrases of two to ``longest`` words of each language.

    Texts are read in lower case (A-Z only) and cut into pieces at ``.,;:!?``
    and line ends; words are what blanks and tabs separate.  A phrase counts
    each time it occurs within a piece, at least ``least`` times in all.  Its
    score is 2,000,000 times its count ``a`` by the sum of the counts ``l`` and
    ``r`` of its two parts, rounded down, at the cut where that is lowest.
    Phrases are left out if one that contains them occurs at least
    ``covered_percent`` percent as often.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of
    the language) and ``score``; the first ``top`` of each language.  NULL is
    the empty text and the language ``und``.  Rows count each time they occur,
    and other columns are ignored.
    """
    texts = docs.select(F.coalesce(F.col(lang_column).cast("string"), F.lit("und")).alias("lang"), F.concat(text_of(text_column), F.lit("\n")).alias("text"))
    words = stored(count_words(texts).where((F.col("a") >= least) | F.col("word").isNull()), "phrase-words")
    totals = words.where("word is null").select("lang", F.col("a").alias("n"))
    phrases = words.where("word is not null").select("id", "lang", F.array("word").alias("words"), "a", *(F.array().cast("array<long>").alias(side) for side in ("heads", "tails")))
    relation = stored(word_occurrences(texts, IdSet(phrases, phrases.count())), "phrase-occurrences")
    levels, longer = [], None
    for size in range(2, longest + 1):
        if longer is not None:
            relation = stored(longer_occurrences(relation, IdSet(longer, longer.count())), "phrase-occurrences")
        longer = stored(with_ids(count_longer(relation).where(F.col("a") >= least)), "phrase-counts")
        ends = longer.select(F.explode(F.array("first", "last")).alias("id"), "a").groupBy("id").agg(F.max("a").alias("covered"))
        if levels:
            levels[-1] = uncovered(levels[-1], ends, covered_percent)
        phrases = stored(described(longer, phrases), "phrases")
        levels.append(phrases.withColumn("cut", weakest_cut(size)))
    found = reduce(DataFrame.unionByName, (level.select("lang", F.array_join("words", " ").alias("phrase"), "a", "cut.l", "cut.r", "cut.score") for level in levels))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def uncovered(phrases: DataFrame, ends: DataFrame, percent: int) -> DataFrame:
    """Phrases that no longer one covers; ``ends`` has the highest count of those one word longer.

    A phrase longer by two words contains one longer by one that occurs at
    least as often, so those need no look.
    """
    covered = F.coalesce(F.col("covered").cast("decimal(19,0)") * 100 >= F.col("a").cast("decimal(19,0)") * percent, F.lit(False))
    return phrases.join(ends, "id", "left").where(~covered).drop("covered")
