"""Spelling variants: words one edit apart, found by composing automata.

Two words of similar length that are one edit apart share either the first or
the last half.  Words are dealt into groups by each half, so a group holds
the words that lead to the same state of the vocabulary's automaton, or of
that of its reversed words.  A task minimises the automaton of what follows
in one group, composes it with a transducer that makes one edit and with
itself, and lists the pairs that the composition accepts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.llm.support import released, stored

State = tuple[bool, tuple[tuple[str, int], ...]]


def minimal_automaton(words: list[str]) -> tuple[list[State], int]:
    """States (whether a word ends there, moves by character) and the first one.

    ``words`` are ascending and distinct.  States that accept the same ends
    are one.
    """
    states: list[State] = []
    known: dict[State, int] = {}
    path: list[list] = [[False, []]]  # the open states of the word before
    before = ""

    def close(depth: int) -> None:
        while len(path) > depth + 1:
            ends, moves = path.pop()
            state = (ends, tuple(moves))
            if state not in known:
                known[state] = len(states)
                states.append(state)
            path[-1][1].append((before[len(path) - 1], known[state]))

    for word in words:
        shared = 0
        while shared < len(before) and shared < len(word) and before[shared] == word[shared]:
            shared += 1
        close(shared)
        path += [[False, []] for _ in word[shared:]]
        path[-1][0] = True
        before = word
    close(0)
    states.append((path[0][0], tuple(path[0][1])))
    return states, len(states) - 1


def one_edit_pairs(words: list[str]) -> Iterator[tuple[str, str]]:
    """Pairs of the ascending, distinct ``words`` that differ by one replaced or one more character.

    Of the latter, the shorter word comes first.  Each pair comes once: a
    character added to a run of its like counts as the run's last.
    """
    states, first = minimal_automaton(words)
    moves = [dict(state[1]) for state in states]
    shared: dict[tuple[int, int], list[str]] = {}

    def common(one: int, other: int) -> list[str]:
        """What leads to an end from both states."""
        key = (one, other) if one < other else (other, one)
        if key not in shared:
            found = [""] if states[one][0] and states[other][0] else []
            there = moves[other]
            for letter, after in states[one][1]:
                if letter in there:
                    found += [letter + rest for rest in common(after, there[letter])]
            shared[key] = found
        return shared[key]

    ahead = [("", first)]
    while ahead:
        start, state = ahead.pop()
        onward = states[state][1]
        for at, (letter, after) in enumerate(onward):
            for other, after_other in onward[at + 1 :]:
                for rest in common(after, after_other):
                    yield start + letter + rest, start + other + rest
            for rest in common(state, after):
                if not rest.startswith(letter):
                    yield start + rest, start + letter + rest
            ahead.append((start + letter, after))


def halves(word: Column) -> Column:
    """The groups of a word: ``shorter`` (length of the group's shorter words), ``side``, ``shared`` half and ``rest``.

    A group holds words of two successive lengths; each word is in groups as
    the shorter and as the longer one.
    """

    def of(shorter: Column) -> list[Column]:
        first = F.floor(shorter / 2).cast("int")
        last = shorter - first
        length = F.length(word)
        sides = (
            (0, F.substr(word, F.lit(1), first), F.substr(word, first + 1, length)),
            (1, F.substr(word, length - last + 1, last), F.substr(word, F.lit(1), length - last)),
        )
        return [F.struct(shorter.alias("shorter"), F.lit(side).alias("side"), shared.alias("shared"), rest.alias("rest")) for side, shared, rest in sides]

    return F.array(*of(F.length(word)), *of(F.length(word) - 1))


def near_words(vocabulary: DataFrame, least_length: int) -> DataFrame:
    """For each ``word`` with words one edit away: their number ``n_near``, and ``form``, which occurs most (``form_n`` times).

    ``vocabulary`` has distinct words of at least ``least_length`` characters, two
    or more, and how often each occurs, ``n``.
    """

    def pairs(key: tuple, rows: list[tuple[str, int]]) -> Iterator[tuple[str, int, int, str]]:
        if len(rows) < 2:
            return
        shorter, side, shared = key
        counts = dict(rows)
        least = shorter - len(shared)
        near: dict[str, list] = {}
        for one, other in one_edit_pairs(sorted(counts)):
            # Two longer words meet in another group, and so do words with the same first half.
            if len(one) > least or side and other.startswith(one):
                continue
            for word, found in ((one, other), (other, one)):
                better = (-counts[found], found)
                known = near.setdefault(word, [0, better])
                known[0] += 1
                known[1] = min(known[1], better)
        whole = (lambda rest: rest + shared) if side else (lambda rest: shared + rest)
        for word, (count, (n, found)) in near.items():
            yield whole(word), count, -n, whole(found)

    def batch_of(found: list[tuple]) -> pa.RecordBatch:
        columns = zip(*found) if found else ((), (), (), ())
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, (pa.string(), pa.int64(), pa.int64(), pa.string()))], ["word", "n_near", "form_n", "form"])

    def compose(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, rows = None, []
        for batch in batches:
            found: list[tuple] = []
            for *group, rest, n in zip(*(column.to_pylist() for column in batch.columns)):
                if group != key:
                    found += pairs(key, rows)
                    key, rows = group, []
                rows.append((rest, n))
            yield batch_of(found)
        yield batch_of(list(pairs(key, rows)))

    group = ("shorter", "side", "shared")
    rows = vocabulary.select(F.explode(halves(F.col("word"))).alias("half"), "n").select("half.*", "n").where(F.col("shorter") >= least_length)
    found = rows.repartition(*group).sortWithinPartitions(*group).mapInArrow(released(compose), "word string, n_near long, form_n long, form string")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select("word", "n_near", (-F.col("best.less")).alias("form_n"), "best.form")


def variant_groups(words: DataFrame, word_column: str = "word", least_length: int = 7, least_count: int = 2, times: int = 10) -> DataFrame:
    """Find the usual form of each word among those one edit away.

    ``words`` has one row per occurrence; NULL is no word, and other columns
    are ignored.  Words count that have at least ``least_length`` characters and
    occur at least ``least_count`` times.  A word's ``form`` is the most frequent
    word one edit away, of several the first in order, if it occurs at least
    ``times`` as often; else NULL.

    Returns ``word``, ``form``, ``root`` (reached by following forms to the last;
    the word itself if it has none), ``n``, ``n_near`` (how many words are one edit
    away) and ``form_n``, one row per word.
    """
    counted = words.where(F.length(word_column) >= least_length).groupBy(F.col(word_column).alias("word")).agg(F.count(F.lit(1)).alias("n"))
    vocabulary = stored(counted.where(F.col("n") >= least_count), "vocabulary")
    usual = F.col("form_n") >= times * F.col("n")
    found = vocabulary.join(near_words(vocabulary, least_length), "word", "left")
    found = stored(found.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), *(F.when(usual, F.col(name)).alias(name) for name in ("form", "form_n"))), "spelling-forms")
    roots = follow(found.where("form is not null").select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def follow(links: DataFrame) -> DataFrame:
    """Replace every ``root`` by the last one that it leads to.

    Each round doubles the way gone.  It ends, as a form is always more
    frequent than its word.
    """
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = stored(links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        links = further.select("word", "root")
        if further.where("moved").isEmpty():
            return links
