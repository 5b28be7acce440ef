import hashlib
from collections import Counter, defaultdict

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from corpora import documents, odd_texts, sentences
from seatlens.llm.alignment import aligned_documents, byte_letters
from seatlens.llm.tokens import vocabulary

A, B = "byte_bpe_50k.json", "piece_bpe_32k.model"


def aligned_token_by_token(texts):
    """The expected rows: every token compared with every other, counts kept in plain dictionaries."""
    first, second, letters = Tokenizer.from_file(vocabulary(A)), SentencePieceProcessor(model_file=vocabulary(B)), byte_letters()
    first.encode_special_tokens = True

    def spans(tokens):
        ends = [0]
        for _, data in tokens:
            ends.append(ends[-1] + len(data))
        return list(zip([number for number, _ in tokens], ends, ends[1:]))

    rows = []
    for text in texts:
        a = [(n, bytes(letters[c] for c in first.id_to_token(n))) for n in first.encode(" " + (text or ""), add_special_tokens=False).ids]
        pieces = [(n, second.id_to_piece(n)) for n in second.encode(text or "")]
        b = [(n, bytes([int(p[3:5], 16)]) if second.is_byte(n) else p.replace("▁", " ").encode()) for n, p in pieces]
        whole = (" " + (text or "")).encode()
        if not text or any(b"".join(data for _, data in side) != whole for side in (a, b)):
            a, b = [], []
        a, b = spans(a), spans(b)
        cuts = sorted({end for _, _, end in a} & {end for _, _, end in b})
        groups = [tuple([n for n, _, end in side if low < end <= high] for side in (a, b)) for low, high in zip([0, *cuts], cuts)]
        links = [(n, m) for n, low, high in a for m, start, end in b if low < end and start < high]
        rows.append((len(a), len(b), groups, links))
    counts = Counter(pair for _, _, _, links in rows for pair in set(links))
    best = defaultdict(int)
    for (n, _), count in counts.items():
        best[n] = max(best[n], count)
    for doc_id, (n_a, n_b, groups, links) in enumerate(rows):
        shown = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        yield (
            doc_id, n_a, n_b, len(groups), len(links), sum(counts[pair] == best[pair[0]] for pair in links), sum(counts[pair] for pair in links),
            hashlib.sha256(shown.encode()).hexdigest() if shown else "",
        )


def test_alignment_equals_a_comparison_of_all_tokens(spark, tmp_path):
    """Texts with odd white space, special tokens, characters that a vocabulary doesn't give back, and copies."""
    texts = [" ".join(sentences(seed, 3)) for seed in range(60)] * 2 + odd_texts()
    texts += ["", None, " ", "  two  blanks ", "\ttab\nline\r\n", "▁low line▁ ", "a ▁b", "x  y　 z", "<|endoftext|> <s> </s>", "😀字é ", "12,345.67", "\x00", "é" * 40]
    documents(spark, texts).repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    found = sorted(tuple(row) for row in aligned_documents(spark, str(tmp_path)).collect())
    assert found == list(aligned_token_by_token(texts))


def test_missing_ids_repeated_rows_and_no_rows(spark, tmp_path):
    rows = [(1, "Made up.", "x"), (1, "Made up.", "x"), (None, "Made up.", "y"), (2, None, "z")]
    for name, table in (("some", rows), ("none", [])):
        docs = spark.createDataFrame(table, "doc_id long, text string, groups string")
        docs.write.parquet(str(tmp_path / name / "documents.parquet"))
    found = [tuple(row) for row in aligned_documents(spark, str(tmp_path / "some")).collect()]
    assert sorted(row[0] or 0 for row in found) == [0, 1, 1, 2]
    assert {row[6] for row in found} == {0, 3 * next(row[4] for row in found if row[0] == 1)}
    assert aligned_documents(spark, str(tmp_path / "none")).count() == 0
