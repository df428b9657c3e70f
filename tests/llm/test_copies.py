"""Exact and near copies and edit fingerprints against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from crease.llm import candidates, edit_fingerprints, exact_copies, near_copies

SCHEMA = "doc_id long, text string, kept string, node long"  # with clashing names


def made_up_docs(seed: int = 4) -> list[tuple]:
    """Random texts with exact copies, edited copies, short, empty and missing texts."""
    random.seed(seed)
    words = [a + b for a in "kltmr" for b in ("a", "eo", "in", "us", "ort")]
    texts = [" ".join(random.choices(words, k=random.choice((3, 40, 200)))) for _ in range(30)]
    for text in texts[:15]:
        for edits in (0, 1, 2, 6):
            changed = text.split()
            for _ in range(edits):
                changed[random.randrange(len(changed))] = random.choice(("Zz,", "q."))
            texts.append(" ".join(changed))
    texts += ["", None, "", "!!!", "a"]
    return [(i, text, "x", 1) for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_docs(), SCHEMA)


def test_copy_groups(docs):
    rows = {row.doc_id: row for row in exact_copies.copy_groups(docs).collect()}
    texts = {i: text or "" for i, text, *_ in made_up_docs()}
    for i, text in texts.items():
        same = [j for j, other in texts.items() if other == text]
        assert (rows[i].keep_id, rows[i].group_size, rows[i].kept) == (max(same), len(same), i == max(same))


def test_drop_copies_keeps_one_of_repeated_rows(spark):
    rows = [(1, "a", "x", 1), (1, "a", "x", 1), (None, "a", "x", 1), (None, "b", "x", 1), (2, None, "x", 1), (3, "", "x", 1), (4, "c", "x", 1)]
    found = exact_copies.drop_copies(spark.createDataFrame(rows, SCHEMA))
    assert found.columns == ["doc_id", "text", "kept", "node"]
    assert sorted(((row.doc_id, row.text) for row in found.collect()), key=str) == sorted([(1, "a"), (None, "b"), (3, ""), (4, "c")], key=str)


def test_filters_merge_without_loss():
    random.seed(1)
    values = np.array([random.choice((5, 1 << 40, 1 << 63, random.getrandbits(64))) for _ in range(500)], np.uint64)
    parts = [exact_copies.build_filter(part, np.ones(len(part), np.int64)) for part in np.array_split(values, 7)]
    found, counts = exact_copies.read_filter(*exact_copies.merge_filters(parts))
    expected, times = np.unique(values, return_counts=True)
    assert (found == expected).all() and (counts == times).all()


def shingles(text: str | None) -> set:
    words = [word for word in re.sub(r"[!-/:-@\[-`{-~]", "", (text or "").lower()).split() if word]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else {text or ""}


def brute_force_groups(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    sets = {i: shingles(text) for i, text in texts.items()}
    near = {i: [j for j in sets if j != i and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])] for i in sets}
    group = {i: i for i in sets}
    while any(group[i] > (low := min(group[j] for j in (i, *near[i]))) and not group.update({i: low}) for i in sets):
        pass
    return {i: (group[i], len(near[i])) for i in sets}


def test_near_copies_match_brute_force(docs):
    found = {row.doc_id: (row.class_id, row.n_links) for row in near_copies.near_copies(docs).collect()}
    assert found == brute_force_groups({i: text for i, text, *_ in made_up_docs()})


def test_large_groups_are_compared_in_blocks(docs, monkeypatch):
    monkeypatch.setattr("crease.llm.candidates.BLOCK", 3)
    monkeypatch.setattr("crease.llm.candidates.PAIRS", 4)
    found = {row.doc_id: (row.class_id, row.n_links) for row in near_copies.near_copies(docs).collect()}
    assert found == brute_force_groups({i: text for i, text, *_ in made_up_docs()})


def test_near_copies_without_ids(spark):
    text = "one two three four five six seven"
    docs = spark.createDataFrame([(None, text, "x", 1), (None, text + "!", "x", 1), (7, text, "x", 1), (8, "other", "x", 1)], SCHEMA)
    assert sorted(near_copies.near_copies(docs).select("class_id", "n_links").collect()) == [(7, 2)] * 3 + [(8, 0)]
    assert near_copies.drop_near_copies(docs).columns == docs.columns
    assert near_copies.near_copies(docs.where("false")).count() == 0


def test_pruning_keeps_likely_pairs():
    least = near_copies.least_matches(0.8, 1e-5)
    generator = np.random.default_rng(2)
    matches = np.cumsum(generator.random((20_000, near_copies.ROWS * near_copies.BANDS)) < 0.8, axis=1)
    kept = (matches[:, near_copies.STEP - 1 :: near_copies.STEP] >= least).all(axis=1)
    assert kept.mean() > 0.999


def test_walker_reads_every_character_in_turn():
    random.seed(2)
    for length in (1, 2, 3, 7, 500):
        kinds = np.array([random.randrange(edit_fingerprints.KINDS) for _ in range(length)], np.uint16)
        time, on = 0, []
        for place, kind in enumerate(kinds):
            left = int(edit_fingerprints.NEXT[kind][time])
            on += [place] * ((left - time) % edit_fingerprints.PERIOD)
            time = left
        assert edit_fingerprints.walker(kinds)(np.arange(len(on))).tolist() == on


def test_few_edits_change_few_symbols():
    random.seed(3)
    text = "".join(random.choices("abcdefgh ", k=4000))
    share = lambda other: (edit_fingerprints.symbols_of([edit_fingerprints.fingerprint(text)]) == edit_fingerprints.symbols_of([edit_fingerprints.fingerprint(other)])).mean()
    assert share(text) == 1
    assert share(text[:2000] + "x" + text[2000:]) > 0.85
    assert 0.35 < share(text[:2000] + text[:2000][::-1]) < 0.65
    assert share(text[::-1]) < 0.1


def test_similar_texts_groups_edited_copies(spark):
    random.seed(5)
    texts = ["".join(random.choices("abcdefgh ", k=3000)) for _ in range(5)]
    rows = [(i, text) for i, text in enumerate(texts)] + [(i + 10, text[:2500] + "y" + text[2500:]) for i, text in enumerate(texts)] + [(20, None), (21, ""), (None, "z")]
    found = edit_fingerprints.add_fingerprints(spark.createDataFrame(rows, "doc_id long, text string"), {"text": "fingerprint"})
    groups = {row.doc_id: row.class_id for row in edit_fingerprints.similar_texts(found).collect()}
    assert groups == {**{i: i for i in range(5)}, **{i + 10: i for i in range(5)}, 20: 20, 21: 20, None: None}


def test_similar_texts_are_verified_on_whole_walks(spark):
    """Pairs on both sides of the threshold, where samples alone often err."""
    random.seed(9)
    rows = []
    for pair in range(150):
        text = "".join(random.choices("abcdefgh ", k=600))
        kept = random.randrange(420, 540)
        rows += [(2 * pair, text), (2 * pair + 1, text[:kept] + "".join(random.choices("stuvwxyz", k=600 - kept)))]
    docs = spark.createDataFrame([*rows, (None, None), (1000, "")], "doc_id long, text string")
    hashed = docs.withColumn("text_hash", F.xxhash64(F.coalesce("text", F.lit(""))))
    found = edit_fingerprints.add_fingerprints(hashed, {"text": "fingerprint"})
    links = {row.doc_id: row.n_links for row in edit_fingerprints.similar_texts(found, texts=docs).collect()}
    walks = {i: edit_fingerprints.walk(text) for i, text in rows}
    near = {i: int(edit_fingerprints.whole_likeness(walks[i], walks[i ^ 1]) >= 0.8) for i in walks}
    assert 50 < sum(near.values()) < 250
    assert links == {**near, None: 1, 1000: 1}


def test_filters_are_built_per_task(spark):
    """With small batches too, a shard gets one filter from each task."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    try:
        rows = spark.range(0, 4000, 1, 2).select(F.xxhash64(F.col("id") % 3900).alias("fingerprint"))
        assert exact_copies.task_filters(rows, bits=4).count() == 2 * 16
        assert exact_copies.task_filters(rows, bits=4, task_rows=1000).count() == 4 * 16
        assert exact_copies.repeated_fingerprints(rows).count() == 100
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.mark.parametrize("drop", [near_copies.drop_near_copies, exact_copies.drop_copies])
def test_dropping_keeps_columns_with_clashing_names(spark, drop):
    rows = [(1, "one two three four five six", 1, 2, 3), (2, "one two three four five six", 1, 2, 3), (3, None, 4, 5, 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, dropped long, rejected long, fingerprint long")
    found = drop(docs)
    assert found.columns == docs.columns and found.count() == 2


def test_fingerprints_replace_a_column_of_that_name(spark):
    docs = spark.createDataFrame([(1, "some text", "old")], "doc_id long, text string, fingerprint string")
    row = edit_fingerprints.add_fingerprints(docs, {"text": "fingerprint"}).first()
    assert row.asDict() == {"doc_id": 1, "fingerprint": edit_fingerprints.fingerprint("some text")}


def test_long_texts_are_walked_in_pieces(monkeypatch):
    random.seed(6)
    text = "".join(random.choices("abcdef ", k=5000))
    whole = edit_fingerprints.walk(text)
    monkeypatch.setattr(edit_fingerprints, "TIMES_AT_ONCE", 77)
    assert (edit_fingerprints.walk(text) == whole).all()


def test_large_groups_take_linear_work(spark):
    """Pairs never become rows, yet no link is lost; texts apart stay apart."""
    random.seed(13)
    base = "".join(random.choices("abcdefgh ", k=1500))
    rows = []
    for i in range(400):
        at = random.randrange(1400)
        rows.append((i, base[:at] + "".join(random.choices("xyz", k=20)) + base[at + 20 :]))
    rows += [(1000 + i, "".join(random.choices("abcdefgh ", k=1500))) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("text_hash", F.xxhash64("text"))
    found = edit_fingerprints.add_fingerprints(docs.select("*", F.col("text").alias("whole")), {"whole": "fingerprint"})
    links = edit_fingerprints.candidate_links(found.select(F.col("text_hash").alias("node"), F.lit(1).alias("copies"), F.unhex("fingerprint").alias("fingerprint")), 0.66)
    assert links.count() <= len(rows)
    groups = {row.doc_id: (row.class_id, row.n_links) for row in edit_fingerprints.similar_texts(found, texts=docs).collect()}
    walks = {i: edit_fingerprints.walk(text) for i, text in rows}
    near = [(a, b) for a in walks for b in walks if a < b and edit_fingerprints.whole_likeness(walks[a], walks[b]) >= 0.8]
    assert len(near) > 10_000 and all(groups[a][0] == groups[b][0] for a, b in near)
    counts = Counter(i for pair in near for i in pair)
    assert {i: links for i, (_, links) in groups.items()} == {i: counts[i] for i in walks}
    assert all(groups[1000 + i] == (1000 + i, 0) for i in range(20))


def test_long_chains_connect_in_few_rounds(spark, monkeypatch):
    random.seed(3)
    rounds = []
    monkeypatch.setattr(candidates, "stored", lambda df, name: rounds.append(name) or df.checkpoint())
    chains = [list(range(600)), random.sample(range(1000, 1600), 600), [2000]]
    parts = [(node, 10_000 * chain + at + side) for chain, nodes in enumerate(chains) for at, node in enumerate(nodes) for side in (0, 1)]
    found = {row.node: row.label for row in candidates.connect(spark.createDataFrame(parts, "node long, part long")).collect()}
    assert found == {node: min(nodes) for nodes in chains for node in nodes}
    assert rounds.count("labels") <= 12
