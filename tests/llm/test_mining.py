"""Phrases, spelling variants and source mixes against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from crease.llm import mixing, phrases, spelling

SCHEMA = "doc_id long, text string, lang string, source string, id long, a long, word string"  # with clashing names


def frame(spark, rows):
    return spark.createDataFrame([(*row, 1, 2, "x") for row in rows], SCHEMA)


# ---- phrases --------------------------------------------------------------


def brute_force_phrases(rows, least, top):
    """Straight from the definition: every phrase of every piece is counted."""
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang, _ in rows:
        lowered = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\v\f\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 5):
                counts[lang or "und"].update(tuple(words[at : at + size]) for at in range(len(words) - size + 1))
    found = []
    for lang, own in counts.items():
        chosen = {phrase: a for phrase, a in own.items() if len(phrase) > 1 and a >= least}
        inside = lambda short, long: any(long[at : at + len(short)] == short for at in range(len(long) - len(short) + 1))
        scored = []
        for phrase, a in chosen.items():
            if any(len(other) > len(phrase) and 100 * times >= 80 * a and inside(phrase, other) for other, times in chosen.items()):
                continue
            cuts = [(2_000_000 * a // (own[phrase[:k]] + own[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            scored.append((-score, -a, " ".join(phrase).encode(), own[phrase[:k]], own[phrase[k:]]))
        found += [(lang, rank, phrase.decode(), -a, l, r, totals[lang], -score) for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(found)


def made_up_texts(seed=3):
    random.seed(seed)
    words = ["la", "Éa", "éa", "to", "KO", "ko", "mi", "x" * 1500, "x" * 1499 + "y", "ru"]
    rows = []
    for i in range(60):
        text = "".join(random.choice(words[: random.choice((3, 10))]) + random.choice((" ", " ", "  ", "\t", ", ", ".", "\r\n")) for _ in range(60))
        rows.append((i, text, random.choice(("aa", "bb", None, "und")), "s"))
    return [*rows, rows[0], (None, None, "aa", None), (100, "", "bb", "s"), (101, " .,", "cc", "s")]


@pytest.mark.parametrize("sizes", [{}, {"BLOCK_BYTES": 300, "BLOCK_WORDS": 40, "ROW_WORDS": 7}])
def test_phrases_match_brute_force(spark, monkeypatch, sizes):
    """Also when texts, counts and relations are cut into small blocks."""
    rows = made_up_texts()
    if sizes:  # one long text, so that it is cut
        rows = [(0, "\n".join(text or "" for _, text, *_ in rows), "aa", "s"), (1, "to ko mi " * 50, "aa", "s")]
    for name, size in sizes.items():
        monkeypatch.setattr(phrases, name, size)
    found = phrases.collocations(frame(spark, rows), least=5, top=40).collect()
    assert sorted(map(tuple, found)) == brute_force_phrases(rows, 5, 40)


def test_blocks_keep_pieces_together():
    import pyarrow as pa

    text = "one two three. four five six seven\n" * 200_000
    blocks = list(phrases.text_blocks(pa.array([text, "a b\n"])))
    assert len(blocks) > 3 and b"".join(data.tobytes() for _, data, _, _ in blocks).decode() == text + "a b\n"
    pieces = sum(int(phrases.read_words(data)[3][1:].sum()) + (not going_on) for _, data, _, going_on in blocks)
    assert pieces == 400_001


def test_relations_are_cut_between_pieces(monkeypatch):
    monkeypatch.setattr(phrases, "ROW_WORDS", 7)
    ids = np.array([0, 1, 2, 3, 0, 4, 5, 0, 0, 6, 7, 8, 9, 10, 11, 12, 13, 0, 14], np.uint64)
    rows = list(phrases.rows_of(phrases.relation_rows(np.array_split(ids, 6))))
    pieces = lambda arrays: [piece.split() for each in arrays for piece in " ".join(map(str, each)).replace(" 0", " |").removeprefix("0").split("|") if piece.strip()]
    assert len(rows) > 1 and pieces(rows) == pieces([ids]) and len(pieces(rows)) == 4


def test_no_phrases(spark):
    assert phrases.collocations(frame(spark, made_up_texts()).where("false")).count() == 0


# ---- spelling variants ----------------------------------------------------


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:at] + b[at + 1 :] == a for at in range(len(b)))


def test_composition_lists_every_pair_once():
    random.seed(8)
    words = sorted({"".join(random.choices("abé", k=random.choice((3, 4)))) for _ in range(70)})
    found = [tuple(sorted(pair)) for pair in spelling.one_edit_pairs(words)]
    assert sorted(found) == sorted((a, b) for a in words for b in words if a < b and one_edit(a, b))


def test_automaton_is_minimal():
    states, first = spelling.minimal_automaton(["tap", "taps", "top", "tops"])
    assert len(states) == 5 and [letter for letter, _ in states[first][1]] == ["t"]


def test_variant_groups_match_brute_force(spark):
    random.seed(6)
    counts = {"".join(random.choices("ab", k=random.choice((6, 7, 8, 9)))): random.choice((1, 2, 3, 30, 400)) for _ in range(300)}
    rows = [(word,) for word, times in counts.items() for _ in range(times)] + [(None,), ("",)]
    found = {row.word: row for row in spelling.variant_groups(spark.createDataFrame(rows, "word string")).collect()}
    counts = {word: n for word, n in counts.items() if len(word) >= 7 and n >= 2}
    near = {word: [other for other in counts if one_edit(word, other)] for word in counts}
    best = {word: min(near[word], key=lambda other: (-counts[other], other), default=None) for word in counts}
    forms = {word: other if other and counts[other] >= 10 * counts[word] else None for word, other in best.items()}

    def root(word):
        return root(forms[word]) if forms[word] else word

    assert {word: tuple(row) for word, row in found.items()} == {
        word: (word, forms[word], root(word), n, len(near[word]), counts.get(forms[word])) for word, n in counts.items()
    }
    assert any(root(word) != forms[word] for word in forms if forms[word])


def test_no_words(spark):
    assert spelling.variant_groups(spark.createDataFrame([], "word string")).count() == 0


# ---- source mixes ---------------------------------------------------------

WEIGHTS = lambda place: F.get(F.array(F.lit(3), F.lit(1), F.lit(2)), place % 3)


def expected_targets(sizes):
    """Share by weight, cap, and share the excess again until nothing is above."""
    order = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[at % 3] for at, source in enumerate(order)}
    found, free, wanted = {}, set(order), 1.5 * sum(sizes.values())
    while True:
        left, total = wanted - sum(found.values()), sum(weights[source] for source in free)
        above = {source for source in free if left * weights[source] / total > 2 * sizes[source]}
        if not above:
            return found | {source: left * weights[source] / total for source in free}
        found |= {source: 2.0 * sizes[source] for source in above}
        free -= above


def test_mix_reaches_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "LARGE", 200)
    monkeypatch.setattr(mixing, "BLOCK_ROWS", 50)
    random.seed(12)
    rows = [(i, " ".join(["w"] * min(4000, int(random.paretovariate(0.8) * 3))), "aa", random.choice(("a", "b", "b", "b", "b", "c", "é", None))) for i in range(4000)]
    rows += [(None, "one\ttwo three\x0bfour", "aa", "tiny"), (9000, None, "aa", "tiny"), (9001, "", "aa", "empty"), (9001, "", "aa", "empty")]
    docs = frame(spark, rows)
    found = mixing.mix_sources(docs, WEIGHTS)
    result = found.collect()
    assert len(result) == len(rows)
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(re.findall("[^\x20\x09-\x0D]+", text or ""))
    targets = expected_targets(sizes)
    source_of = {i: source for i, _, _, source in rows}
    taken = Counter()
    for row in result:
        source = source_of[row.doc_id]
        assert row.source_size == sizes[source] and row.target == pytest.approx(targets[source])
        assert row.taken == row.size * row.copies and 0 <= row.copies <= 2
        taken[source] += row.taken
    for source in sizes.keys() - {"tiny"}:
        assert abs(taken[source] - targets[source]) <= 0.01 * targets[source] + 1
    again = mixing.mix_sources(docs.repartition(3).orderBy("text"), WEIGHTS).collect()
    assert sorted(map(str, again)) == sorted(map(str, result))


def test_mix_of_nothing(spark):
    assert mixing.mix_sources(frame(spark, []), WEIGHTS).count() == 0
