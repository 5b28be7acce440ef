import re

from corpora import documents, odd_texts, sentences
from seatlens.llm.contamination import find_items


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items, size):
    doc, hit, found = words(text), set(), set()
    for item_id, item in items:
        item = words(item)
        for start in range(max(1, len(item) - size + 1) if item else 0):
            window = item[start : start + size]
            for at in range(len(doc) - len(window) + 1):
                if doc[at : at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    found.add(str(item_id))
    return len(doc), len(hit), sorted(found)


def test_hits_are_those_of_a_full_search(spark):
    items = [(i, t) for i, t in enumerate(sentences(30, 1, 300, (1, 20)) + ["Été 字 ÉTÉ", None, "", "?!", "the the the the the the"])] + [(2, "w1 w2")]
    lines = sentences(60, 2, 300, (5, 40))
    texts = odd_texts() + lines + [f"{lines[i]}, {(items[i][1] or '').upper()}. {lines[i + 1]}" for i in range(35)] + ["the " * 9, "été 字 ÉtÉ"]
    docs = documents(spark, texts)
    bench = spark.createDataFrame(items, "item_id long, text string").crossJoin(spark.createDataFrame([("clash",)], "window string"))
    for size in (5, 13):
        got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in find_items(docs, bench, size).collect()}
        assert got == {i: expected(t, items, size) for i, t in enumerate(texts)}


def test_repeated_rows_and_empty_tables(spark):
    docs, bench = documents(spark, ["a b c", None]), spark.createDataFrame([(1, "b c")], "item_id long, text string")
    assert find_items(docs.unionAll(docs), bench).count() == 2
    assert find_items(docs.limit(0), bench).count() == 0
    assert {r.n_hit for r in find_items(docs, bench.limit(0)).collect()} == {0}
