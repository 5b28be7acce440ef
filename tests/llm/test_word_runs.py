import hashlib
import random

import numpy as np
import pytest

from corpora import documents, odd_texts
from seatlens.llm.word_runs import documents_with_runs, find_runs, run_summary


def runs_by_trying(words):
    """Every run as (start, length, period), by comparing the words with themselves at every distance."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if end > start and length >= max(12, 2 * period):
                found.setdefault((start, length), period)
            start = max(end, start + 1)
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda run: (run[0], run[2]))


def made_up(seed):
    """Words of a small vocabulary in which some stretches repeat themselves."""
    rng = random.Random(seed)
    words = [str(rng.randrange(rng.choice([1, 2, 3, 40]))) for _ in range(rng.randint(0, 120))]
    for _ in range(rng.randint(0, 3) if len(words) > 4 else 0):
        start = rng.randrange(len(words))
        period = rng.randint(1, (len(words) - start) // 2 + 1)
        for place in range(start, rng.randint(start, len(words))):
            words[place] = words[start + (place - start) % period]
    return words


def test_all_runs_are_found(spark):
    texts = [" ".join(made_up(seed)) for seed in range(600)] + odd_texts()
    texts += ["a\tb\n" * 9, "x " * 11, "x " * 12, "the end. " * 500, "", None, " \n ", "é ü " * 12]
    found = {row.doc_id: row for row in documents_with_runs(documents(spark, texts)).collect()}
    assert len(found) == len(texts)
    for doc_id, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = runs_by_trying(words)
        assert [tuple(run) for run in found[doc_id].runs] == runs
        repeated = {place for start, length, period in runs for place in range(start + period, start + length)}
        assert found[doc_id].collapsed == b" ".join(word for place, word in enumerate(words) if place not in repeated).decode()


@pytest.mark.parametrize("period", [1, 7, 30_000, 149_999])
def test_long_texts_take_little_time(period):
    words = np.random.default_rng(1).integers(1, 2**63, period, dtype=np.uint64)[np.arange(300_000) % period]
    assert [part.tolist() for part in find_runs(words, np.zeros(len(words), np.int64))] == [[0], [300_000], [period]]


def test_a_line_between_different_ones_is_no_run():
    """30,000 copies of a line with a different word between each two."""
    line, between = np.arange(1, 10, dtype=np.uint64), np.arange(100, 30_100, dtype=np.uint64)
    words = np.column_stack([np.tile(line, (len(between), 1)), between]).ravel() * np.uint64(0x9E3779B97F4A7C15)
    assert not len(find_runs(words, np.zeros(len(words), np.int64))[0])


def test_summary(spark):
    """Two runs of the same length; repeated rows, a missing id and a column with a clashing name."""
    text = "a b " * 8 + "- " + "c " * 16
    docs = spark.createDataFrame([(1, text, 0), (1, text, 0), (None, "x", 0), (2, None, 0)], "doc_id long, text string, runs int")
    rows = sorted((tuple(row) for row in run_summary(docs).collect()), key=str)
    digest = lambda value: hashlib.sha256(value.encode()).hexdigest()
    assert rows == sorted([
        *[(1, 2, 0, 16, 2, 8000, digest("0,16,2\n17,16,1\n"), digest("a b - c"))] * 2,
        (None, 0, None, None, None, None, digest(""), digest("x")), (2, 0, None, None, None, None, digest(""), digest("")),
    ], key=str)
    assert run_summary(docs.limit(0)).count() == 0
