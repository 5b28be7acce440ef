import time

from pyspark.sql import functions as F

from corpora import documents, odd_texts, sentences
from seatlens.llm import line_dedup
from seatlens.llm.line_dedup import drop_repeated_lines


def expected(texts, run, long, words=50):
    """Delete each line of a run that begins earlier too, judged on the whole input."""
    seen, out = set(), []
    for text in texts:
        if text is None:
            out.append(None)
            continue
        lines = text.split("\n")
        full = [i for i, line in enumerate(lines) if line.strip(" ")]
        runs = [full[k : k + run] for k in range(len(full) - run + 1)] + [[i] for i in full if len(lines[i]) >= long]
        runs += [full[k : k + n] for n in (1, 2) for k in range(len(full) - n + 1) if sum(len(lines[i].split()) for i in full[k : k + n]) >= words]
        gone = set()
        for places in sorted(set(map(tuple, runs))):
            content = tuple(lines[i].strip(" ") for i in places)
            if content in seen:
                gone.update(places)
            seen.add(content)
        out.append("\n".join(line for i, line in enumerate(lines) if i not in gone))
    return out


def test_lines_are_those_of_a_full_search(spark):
    pool = sentences(40, 3, 10, (1, 9))
    texts = odd_texts() + ["\n".join(pool[(i * j) % 40] for j in range(i % 17)) for i in range(60)] + ["\n".join(["a"] * 9), " " + pool[0] + "\n\n" + "\n".join(pool[1:5])]
    for run, long, words in ((3, 30, 50), (2, 1000, 50), (1, 1000, 50), (3, 1000, 12)):
        rows = drop_repeated_lines(documents(spark, texts), run, long, words).orderBy("doc_id").collect()
        assert [r.text for r in rows] == expected(texts, run, long, words)
        assert all(r.n_removed == (r.n_lines - len(r.text.split("\n")) if r.text else r.n_removed) for r in rows)


def test_short_passages_of_many_words_are_found(spark):
    """Made-up passages: two lines below 200 characters, and one of short words, between other neighbours."""
    two, one = "\n".join(" ".join(f"{c}{i:04}" for i in range(26)) for c in "ab"), " ".join("abcdefghij" * 5)
    texts = [f"first\n{two}\nsecond", f"third\n{two}\nfourth", f"fifth\n{one}", f"{one}\nsixth", two, two.split("\n")[0]]
    rows = drop_repeated_lines(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in rows] == [texts[0], "third\nfourth", texts[2], "sixth", "", texts[5]]


def test_repeated_rows_clashing_columns_and_empty_table(spark):
    docs = documents(spark, ["a\nb\nc", "a\nb\nc", None]).withColumnRenamed("lang", "lines").withColumnRenamed("source", "h")
    rows = drop_repeated_lines(docs.unionAll(docs)).orderBy("doc_id").collect()
    assert [r.text for r in rows] == ["a\nb\nc"] * 2 + [""] * 2 + [None] * 2
    assert drop_repeated_lines(docs.limit(0)).collect() == []


def test_different_texts_with_one_id_leave_one_copy(spark):
    """Also where the id is missing, and where the passage begins at the same line in both."""
    passage = "one line\nand another\nand a third"
    for doc_id in (7, None):
        docs = spark.createDataFrame([(doc_id, f"{passage}\nfirst"), (doc_id, f"{passage}\nsecond")], "doc_id long, text string")
        texts = [row.text for row in drop_repeated_lines(docs).collect()]
        assert sum(passage in text for text in texts) == 1 and sum(text in ("first", "second") for text in texts) == 1


def test_many_lines_take_little_time(spark):
    docs = documents(spark, ["\n".join(f"line {i % 90_000}" for i in range(100_000))])
    begin = time.time()
    (row,) = drop_repeated_lines(docs).collect()
    assert row.n_removed == 10_000 and time.time() - begin < 60


def test_texts_without_repeated_lines_are_not_shuffled(spark, monkeypatch):
    docs = documents(spark, [f"only {i}\nhere {i}\nand {i}\n" + "x" * 500 for i in range(400)] + ["one\ntwo\nthree", "one\ntwo\nthree"])
    monkeypatch.setattr(line_dedup, "repeated_lines", lambda docs, *_: docs.where("doc_id = 401").select("doc_id", F.xxhash64("text").alias("text_key"), F.array(F.lit(0)).alias("repeated")))
    rows = drop_repeated_lines(docs)
    joined = rows._jdf.queryExecution().optimizedPlan().toString().split("Join LeftOuter, ((doc_id")[1]
    assert "getbit" in joined and {row.doc_id: row.text for row in rows.where("n_removed > 0").collect()} == {401: "two\nthree"}
