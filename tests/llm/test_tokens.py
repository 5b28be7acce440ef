import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from corpora import documents, odd_texts, sentences
from seatlens.llm import packing, token_files
from seatlens.llm.byte_pairs import decode_documents, encode_documents, encoded_documents, trie_encoder
from seatlens.llm.tokens import encoder, vocabulary

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
#: Made-up bits of text around which tokenizers cut.
BITS = ["a", "The", "été", "É", "́", " ", "  ", "\n", "\t", " ", "\x1c", ".", ",", "'s", "'", "1", "²", "_", "<|endoftext|>", "<|", "😀", "字", "Σ", "İ", "don't", "!!", "‍", "\u00a0", "\u2003", "\u3000", "(", "b2", "-", "’", "\r", "\x85"]


@pytest.mark.parametrize("encoder", [encoder, trie_encoder])
@pytest.mark.parametrize("name", FILES)
def test_pieces_give_the_ids_of_the_whole_text(name, encoder):
    plain = Tokenizer.from_file(vocabulary(name))

    @settings(max_examples=4000, deadline=None)
    @given(st.lists(st.sampled_from(BITS), max_size=12).map("".join) | st.text(max_size=20))
    def check(text):
        assert encoder(vocabulary(name)).encode(text).tolist() == plain.encode(text, add_special_tokens=False).ids

    check()


def texts():
    return odd_texts() + ["\n".join(sentences(i, i)) for i in range(40)] + ["", None]


def test_packing_holds_every_token_once(spark):
    path, rows = vocabulary(FILES[0]), texts()
    plain = Tokenizer.from_file(path)
    ids = {i: np.array([*plain.encode(t or "", add_special_tokens=False).ids, 1], "<u4") for i, t in enumerate(rows)}
    for size in (64, 2048):
        pieces = packing.pack_documents(documents(spark, rows), path, 1, size).collect()
        back, sequences = {}, {}
        for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
            assert p.start == len(back.setdefault(p.doc_id, b"")) // 4 and p.length == len(p.token_ids) // 4 and p.doc_tokens == len(ids[p.doc_id])
            back[p.doc_id] += p.token_ids
            sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
        assert back == {i: x.tobytes() for i, x in ids.items()}
        for parts in sequences.values():
            ends = np.cumsum([length for _, length in sorted(parts)])
            assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]]
            assert ends[-1] <= size and ends[-1] & (ends[-1] - 1) == 0
    assert packing.pack_documents(documents(spark, rows).limit(0), path, 1).count() == 0


def test_costs_are_balanced():
    pieces = [(i, 0, n) for i, n in enumerate([1024] * 4 + [32] * 128 + [512] * 8)]
    placed, left = packing.deal(pieces, [2048] * 6)
    costs = np.zeros(6)
    for where, _, (_, _, n) in placed:
        costs[where] += n * (1 + packing.ATTENTION_COST * n)
    assert not left and costs.max() - costs.min() < 0.2 * costs.mean()


def test_token_files_round_trip(spark, tmp_path):
    path, rows = vocabulary(FILES[1]), texts()
    plain = Tokenizer.from_file(path)
    ids = [[*plain.encode(t or "", add_special_tokens=False).ids, 2] for t in rows]
    folder = os.path.join(tmp_path, "ids")
    token_files.write_token_files(documents(spark, rows), path, 2, folder)
    files = token_files.read_token_files(spark, folder)
    assert [r.ids for r in files.orderBy("doc_id").collect()] == ids
    offsets = {r.shard: r.shard_offset for r in token_files.shard_offsets(files).collect()}
    sums = token_files.id_checksums(files).orderBy("doc_id").collect()
    assert [offsets[r.shard] + r.shard_start for r in sums] == [0, *np.cumsum([len(x) for x in ids])[:-1]]
    assert [r.ids_crc32 for r in sums] == [zlib.crc32(np.array(x, "<u4").tobytes()) for x in ids]
    token_files.write_token_files(documents(spark, rows).limit(0), path, 2, folder + "-none")
    assert token_files.read_token_files(spark, folder + "-none").count() == 0


@pytest.mark.parametrize("name", FILES)
def test_every_token_and_made_up_words_are_merged_alike(name):
    """The tokens themselves, and words put together from letters that often merge, runs of one letter included."""
    plain, rng = Tokenizer.from_file(vocabulary(name)), random.Random(3)
    words = [text.replace("</w>", "") for text in plain.get_vocab() if text.replace("</w>", "").isascii() and text.isalpha()]
    words += ["".join(rng.choices("aabeeinorstth", k=rng.randint(1, 25))) for _ in range(20_000)] + ["a" * n for n in range(1, 60)]
    ids, lengths = trie_encoder(vocabulary(name)).encode_pieces(words)
    found = np.split(ids, np.cumsum(lengths)[:-1])
    expected = plain.encode_batch(words, add_special_tokens=False)
    assert [word for word, row, whole in zip(words, found, expected) if row.tolist() != whole.ids] == []


@pytest.mark.parametrize("name", FILES)
def test_encoding_and_decoding(spark, name):
    path, rows = vocabulary(name), texts() + ["<|startoftext|> a<|endoftext|>", "x"]
    plain = Tokenizer.from_file(path)
    docs = documents(spark, rows)
    found = {row.doc_id: row for row in decode_documents(encode_documents(docs.unionAll(docs), path), path).collect()}
    for number, text in enumerate(rows):
        ids = plain.encode(text or "", add_special_tokens=False).ids
        assert (found[number].ids, found[number].text) == (ids, plain.decode(ids, skip_special_tokens=False))
    assert encode_documents(docs.limit(0), path).count() == 0


def test_digests_of_encoded_documents(spark, tmp_path):
    rows = ["Made up text, twice.", None, ""]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    plain = Tokenizer.from_file(vocabulary(FILES[1]))
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for row in encoded_documents(spark, str(tmp_path)).collect():
        ids = plain.encode(rows[row.doc_id] or "", add_special_tokens=False).ids
        assert tuple(row)[1:] == (len(ids), digest(" ".join(map(str, ids))), digest(plain.decode(ids, skip_special_tokens=False)))
