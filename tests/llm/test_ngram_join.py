import random
import re

import numpy as np
import pytest

from corpora import documents, odd_texts, sentences
from seatlens.llm import components, ngram_join
from seatlens.llm.components import connected_components


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def roots(n, links):
    root = list(range(n))
    for a, b in links:
        low, high = sorted((root[a], root[b]))
        root = [low if x == high else x for x in root]
    return root


def near_copies(count, seed):
    """Made-up texts, most of them edits of a few others, so that links form chains."""
    rng, texts = random.Random(seed), [" ".join(sentences(1, i, 80, (2, 60))) for i in range(12)]
    while len(texts) < count:
        words = rng.choice(texts).split()
        for _ in range(rng.randint(0, 2)):
            words[rng.randrange(len(words))] = f"new{rng.randrange(99)}"
        texts.append(" ".join(words).title() if rng.random() < 0.2 else " ".join(words))
    return texts


@pytest.mark.parametrize("block", [7, 512])
def test_components_are_those_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(ngram_join, "BLOCK_DOCUMENTS", block)
    texts = odd_texts() + near_copies(150, 1)
    random.Random(2).shuffle(texts)
    for size, percent in ((3, 90), (5, 80), (2, 60)):
        sets = [shingles(t, size) for t in texts]
        pairs = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if a and b and 100 * len(a & b) >= percent * len(a | b)]
        rows = ngram_join.similar_documents(documents(spark, texts), size, percent).orderBy("doc_id").collect()
        assert [tuple(r) for r in rows] == [(i, len(x), root) for i, (x, root) in enumerate(zip(sets, roots(len(texts), pairs)))]


def test_unlike_texts_with_a_shared_passage_are_not_compared(spark):
    """Made-up texts of random words, a tenth of each the same; and two that are alike."""
    rng = random.Random(4)
    passage = " ".join(f"common{i}" for i in range(30))
    texts = [" ".join([passage, *(f"w{rng.randrange(10**6)}" for _ in range(270))]) for _ in range(200)]
    texts.append(texts[0] + " end")
    groups = ngram_join.candidate_groups(ngram_join.text_parts(documents(spark, texts), 3, 90))
    assert groups.count() == 2


def test_links_of_a_large_group_grow_with_its_size_only(spark, monkeypatch):
    """Sets that are all alike, in blocks of about ten: every pair of blocks would find links."""
    monkeypatch.setattr(ngram_join, "BLOCK_DOCUMENTS", 10)
    shared = np.arange(100, dtype=np.uint64)
    rows = [(bytes([i]), i, 101, np.append(shared, np.uint64(1000 + i)).tobytes(), 7) for i in range(200)]
    sets = spark.createDataFrame(rows, "set_id binary, short_key long, n_shingles long, shingles binary, group long")
    links = ngram_join.similar_links(sets.drop("group"), sets.select("short_key", "group"), 90)
    assert links.count() < 2 * len(rows)
    assert {r.root for r in connected_components(links).collect()} == {bytes([0])}


@pytest.mark.parametrize("percent", [60, 80, 90])
def test_sets_that_are_alike_agree_in_a_part(percent):
    rng = np.random.default_rng(percent)
    for _ in range(2000):
        size = int(rng.integers(2, 150))
        changed = size * (100 - percent) // (100 + percent)
        hashes = rng.integers(0, 2**64, size + changed + 1, dtype=np.uint64)
        one, other = np.sort(hashes[:size]), np.sort(hashes[changed : size + rng.integers(0, changed + 2)])
        shared = len(np.intersect1d(one, other))
        if 100 * shared >= percent * (len(one) + len(other) - shared) and shared < max(len(one), len(other)):
            sets, parts = ngram_join.part_hashes(np.array([0, len(one), len(one) + len(other)]), np.append(one, other), percent)
            assert np.intersect1d(parts[sets == 0], parts[sets == 1]).size


def test_repeated_rows_missing_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(5, "a b c d"), (5, "e f g h"), (5, "a b c d"), (None, "A b c d"), (None, "x"), (9, "E f g h"), (7, None)], "doc_id long, text string")
    rows = sorted((tuple(r) for r in ngram_join.similar_documents(docs).collect()), key=str)
    assert rows == sorted([(5, 1, 5), (5, 1, 5), (5, 1, 5), (None, 1, 5), (None, 1, None), (9, 1, 5), (7, 0, 7)], key=str)
    assert ngram_join.similar_documents(docs.limit(0)).count() == 0


def test_components_of_long_chains(spark):
    rng = random.Random(3)
    edges = [(i, i + 1) for i in range(99)] + [(200 + rng.randrange(60), 200 + rng.randrange(60)) for _ in range(40)]
    expected = roots(300, edges)
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.root for r in got} == {n: expected[n] for a, b in edges for n in (a, b) if a != b}
    assert len(got) == len({r.node for r in got})


@pytest.mark.parametrize("few", [2000, 1 << 18])
def test_a_dense_group_shrinks_to_few_edges_however_it_is_spread(spark, monkeypatch, few):
    """300 nodes, linked in twenty random orders, in fifty partitions."""
    original, made = components.as_stars, []
    monkeypatch.setattr(components, "FEW_EDGES", few)
    monkeypatch.setattr(components, "as_stars", lambda *args: made.append(original(*args)) or made[-1])
    orders = [random.Random(i).sample(range(300), 300) for i in range(20)]
    edges = [pair for order in orders for pair in zip(order, order[1:])]
    got = components.connected_components(spark.createDataFrame(edges, "a long, b long").repartition(50)).collect()
    assert sorted(tuple(r) for r in got) == [(i, 0) for i in range(300)]
    assert sum(stars.count() for stars in made) < 5 * 300
