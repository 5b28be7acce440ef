import itertools
import os

import pyarrow as pa

from corpora import documents, odd_texts
from seatlens.llm import toxicity


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[j - 1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_automaton_finds_what_edit_distance_finds():
    stems = ["abcab", "abb", "bcabca"]
    table, near, reach = toxicity.automaton(stems)
    words = ["".join(w) for n in range(1, 8) for w in itertools.product("abcx", repeat=n) if n < 6 or "x" not in w]
    counts = toxicity.count_matches(pa.array(words), table, near, reach)
    for word, (exact, _, close, _) in zip(words, counts):
        starts = any(word.startswith(stem) for stem in stems)
        assert (exact, close) == (starts, not starts and any(len(s) >= toxicity.FUZZY_BYTES and edits(word, s) <= 1 for s in stems)), word


def test_quotations_are_counted_apart():
    table, near, reach = toxicity.automaton(["rotten"])
    texts = ["Rotten, roten", 'he said "so rotten" twice', "« rottenly » x", 'a "b" ' + "c " * 60 + "rotten", None, ""]
    assert toxicity.count_matches(pa.array(texts), table, near, reach).tolist() == [[1, 0, 1, 0], [0, 1, 0, 0], [0, 1, 0, 0], [1, 0, 0, 0], [0] * 4, [0] * 4]


def test_accuracy_on_documents_it_never_saw(spark, data_root):
    location = os.path.join(data_root, "sf0.1")
    rows = toxicity.document_toxicity(spark, location).where("held_out").join(spark.read.parquet(f"{location}/labels.parquet"), "doc_id").collect()
    right = sum(r.predicted == r.toxic for r in rows) / len(rows)
    caught = sum(r.predicted and r.toxic for r in rows) / sum(r.toxic for r in rows)
    assert len(rows) > 500 and right > 0.95 and caught > 0.8, (right, caught)


def test_odd_rows_and_no_labels(spark):
    docs = documents(spark, odd_texts())
    model = toxicity.fit(docs, spark.createDataFrame([(0, 1), (1, None), (None, 1)], "doc_id long, toxic int").limit(0))
    assert {r.score <= 0.5 for r in toxicity.score(docs, model).collect()} == {True}
    assert toxicity.score(docs.limit(0), model).count() == 0
