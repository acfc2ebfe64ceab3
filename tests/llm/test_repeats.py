"""Periodic runs, repeated passages and hard negatives against brute force.

Every text and vector is made up for the test.
"""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from partnerlens.llm import hard_negatives, periodic_runs, repeated_passages


def every_run(words):
    """Runs by comparing the words with themselves at every lag."""
    found = {}
    for lag in range(1, len(words) // 2 + 1):
        start = None
        for i in range(len(words) - lag + 1):
            if i + lag < len(words) and words[i] == words[i + lag]:
                start = i if start is None else start
            elif start is not None:
                if i - start >= lag and i - start + lag >= 12:
                    found.setdefault((start, i - start + lag), lag)
                start = None
    return sorted(((start, length, lag) for (start, length), lag in found.items()), key=lambda run: (run[0], run[2]))


def test_runs_equal_brute_force():
    draw = random.Random(1)
    for _ in range(1500):
        words = [b"%d" % draw.randrange(draw.choice([1, 2, 3, 40])) for _ in range(draw.randint(0, 90))]
        for _ in range(draw.randint(0, 3) if len(words) > 4 else 0):
            start = draw.randrange(len(words))
            period = draw.randint(1, max(1, (len(words) - start) // 2))
            for j in range(start + period, draw.randint(start, len(words))):
                words[j] = words[j - period]
        assert periodic_runs.find_runs(words) == every_run(words)


def test_long_repetitive_texts_take_no_square_time():
    page = [b"%d" % k for k in range(30_000)]
    assert periodic_runs.find_runs([b"a"] * 100_000) == [(0, 100_000, 1)]
    assert periodic_runs.find_runs([b"x", *page * 3]) == [(1, 90_000, 30_000)]


def without_repeats(texts, window):
    split = [(text or "").encode().split() for text in texts]
    count = Counter(tuple(words[i:i + window]) for words in split for i in range(len(words) - window + 1))
    for words in split:
        gone = {i + k for i in range(len(words) - window + 1) if count[tuple(words[i:i + window])] > 1 for k in range(window)}
        yield len(words), len(gone), b" ".join(word for i, word in enumerate(words) if i not in gone).decode()


def test_a_subtree_spread_over_batches_is_told_once():
    words = {k: [b"%d" % (j % 50) for j in range(50)] for k in range(3)}
    batches = [repeated_passages.local_suffixes({k: text}, set()) for k, text in words.items()]
    whole = batches[0].schema
    rows = sorted((row for batch in batches for row in batch.to_pylist()), key=lambda row: row["subtree"])
    told = [(row["text_id"], row["start"] + k) for batch in repeated_passages.deep_nodes(
        whole.empty_table().from_pylist([row], whole).to_batches()[0] for row in rows)
        for row in batch.to_pylist() for k in range(row["suffixes"])]
    assert sorted(told) == [(k, start) for k in range(3) for start in range(16)]


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "SHARD_ROWS", 200)
    monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", 20)
    draw = np.random.default_rng(3)
    vectors = (draw.standard_normal((600, 20)) * 20).astype(int) + 15
    vectors[100:110] = vectors[90:100]
    labels = draw.integers(0, 4, 600)
    rows = [(k, int(label), vector.tolist()) for k, (label, vector) in enumerate(zip(labels, vectors))]
    odd = [(600, None, [1] * 20), (610, 1, None), (620, 1, [None] * 20), (630, 9, [1] * 20)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<long>")
    stored = {k: (label, np.array(vector)) for k, label, vector in rows + odd[3:]}
    wanted = set()
    for a in (k for k in stored if k % 10 == 0):
        label, anchor = stored[a]
        scored = sorted((-int(vector @ anchor), k, other) for k, (other, vector) in stored.items() if k != a)
        for positive, p, _ in [row for row in scored if row[2] == label][:5]:
            fits = [(n, k) for n, k, other in scored if other != label and 80 * -positive <= 100 * -n <= 100 * -positive]
            wanted |= {(a, p, rank + 1, k, -positive, -n) for rank, (n, k) in enumerate(fits[:5])}
    found = hard_negatives.mine(frame.where("vec_id % 10 = 0"), frame).collect()
    assert len(found) == len(wanted) > 500 and {tuple(row) for row in found} == wanted
    assert hard_negatives.mine(frame.limit(0), frame.limit(0)).count() == 0
