import re
from collections import defaultdict

import pytest

from corpora import documents, odd_texts, sentences
from seatlens.llm import window_dedup


def expected(texts, size):
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    first = defaultdict(lambda: len(texts))
    for i, words in enumerate(split):
        for at in range(len(words) - size + 1):
            window = tuple(words[at : at + size])
            first[window] = min(first[window], i)
    out = []
    for i, words in enumerate(split):
        gone = {at + k for at in range(len(words) - size + 1) if first[tuple(words[at : at + size])] < i for k in range(size)}
        out.append((" ".join(w for k, w in enumerate(words) if k not in gone), len(words), len(gone)))
    return out


@pytest.mark.parametrize("held", [50, 1 << 20])
def test_words_left_are_those_of_a_full_search(spark, monkeypatch, held):
    monkeypatch.setattr(window_dedup, "HELD_WINDOWS", held)
    pool = sentences(50, 4, 30, (4, 30))
    texts = odd_texts() + ["\n".join(pool[(i * j + i) % 50] for j in range(i % 9)) for i in range(70)] + odd_texts()
    for size in (5, 13):
        rows = window_dedup.drop_repeated_passages(documents(spark, texts), size).orderBy("doc_id").collect()
        assert [tuple(r)[1:] for r in rows] == expected(texts, size)


def test_repeated_rows_missing_ids_and_empty_table(spark):
    text = " ".join(map(str, range(20)))
    docs = documents(spark, [text, None])
    nameless = spark.createDataFrame([(None, text)], "doc_id long, text string")
    rows = window_dedup.drop_repeated_passages(docs.select("doc_id", "text").unionAll(docs.select("doc_id", "text")).unionAll(nameless)).collect()
    assert sorted((r.doc_id is None, r.n_words, r.n_removed) for r in rows) == [(False, 0, 0)] * 2 + [(False, 20, 0)] * 2 + [(True, 20, 20)]
    assert window_dedup.drop_repeated_passages(docs.limit(0)).count() == 0
