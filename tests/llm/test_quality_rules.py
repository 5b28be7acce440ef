import re

from corpora import documents, odd_texts, sentences
from seatlens.llm import quality_rules
from seatlens.llm.tokens import vocabulary

WORDS = """the of and a river was in to house with morning that people from garden old when bread they had market window before children
under evening letter found water every street their summer after teacher carried small village because mountain between winter
through brother table along quiet station where paper over doctor never forest against music about yellow bridge until""".split()


def prose(seed):
    """Made-up text of English words."""
    return re.sub(r"w(\d+)", lambda m: WORDS[int(m[1])], " ".join(sentences(9, seed, len(WORDS), (5, 9))))


def expected(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    hit = {i + k for i, window in enumerate(windows) if windows.count(window) > 1 for k in range(8)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    again = sum(line in lines[:i] for i, line in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), again, len(hit)


def test_counts_are_those_of_a_plain_count(spark):
    pool = sentences(30, 5, 6)
    texts = odd_texts()[:-1] + ["\n".join(pool[i : i + 9] + pool[i // 2 : i // 2 + 2]) + "#*|" for i in range(20)] + [" ".join(["a b"] * 30)]
    rows = quality_rules.measure(documents(spark, texts), vocabulary("piece_bpe_32k.model")).orderBy("doc_id").collect()
    assert [(r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows] == [expected(t) for t in texts]
    assert [r.n_tokens == 0 for r in rows[:2]] == [True, True]


def test_texts_unlike_their_language_are_out_of_band(spark):
    texts = [prose(i) for i in range(200)] + ["q%%% z&&& " * 3 + " ".join(f"{i}~{i * i}^" for i in range(30))]
    path = vocabulary("piece_bpe_32k.model")
    rows = {r.doc_id: r for r in quality_rules.judge(quality_rules.measure(documents(spark, texts), path)).collect()}
    assert sum(rows[i].kept for i in range(200)) == 200 and not rows[200].kept
    assert quality_rules.judge(quality_rules.measure(documents(spark, texts).limit(0), path)).count() == 0


def test_verdict_is_the_same_in_any_table(spark):
    """Made-up prose and noise: a lone text, or one among many of its kind, is judged like any other."""
    good, noise = prose(1), " ".join(f"{i}~{i * i}^" for i in range(90))
    path = vocabulary("piece_bpe_32k.model")
    for texts in ([good, noise], [good] + [noise] * 70, [good] * 70 + [noise]):
        rows = quality_rules.judge(quality_rules.measure(documents(spark, texts), path)).orderBy("doc_id").collect()
        assert [r.kept for r in rows] == [text == good for text in texts]


def test_bands_by_language(spark):
    """Made-up measures: 0.9 characters per token are usual in Korean and unknown languages, but not in English or Portuguese."""
    rows = [(lang, 100, 0, 500, 0.9, 0.1, 6.5) for lang in ("en", "PT_br", "ko", "xx", None)] + [(None, 100, 0, 500, 0.9, 0.1, 1.0)]
    measures = spark.createDataFrame(rows, "lang string, n_words long, n_repeat_words long, n_tokens long, chars_per_token double, byte_share double, token_entropy double")
    assert [r.out_of_band for r in quality_rules.judge(measures).collect()] == [["chars_per_token"]] * 2 + [[]] * 3 + [["token_entropy"]]
