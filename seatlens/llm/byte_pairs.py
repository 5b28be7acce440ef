"""Byte-pair encoding and decoding of whole texts, with the beginnings that words share encoded once.

Merging the letters of a word pair by pair ends in the one row of tokens whose neighbours all stay apart. So the encoding
of a word is its last token behind the encoding of what comes before it, and the last token of every beginning follows
from those of shorter ones. New words are put in a trie; a walk through it, depth first, finds the last token at each node.
"""

from __future__ import annotations

import functools
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from seatlens.llm.tokens import Encoder, vocabulary

NEVER = 1 << 60


class Merges:
    """The merge list of a tokenizer file for bytes, in which each token is made by one merge."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.word_end: str = model["end_of_word_suffix"] or ""
        self.longest = max(map(len, self.ids))
        #: When a pair merges, and of each merged token when it was made and from what.
        self.merge_rank: dict[tuple[int, int], int] = {}
        self.made: dict[int, tuple[int, int, int]] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            token = self.ids[left + right]
            if token in self.made:
                raise ValueError(f"two merges make the token {left + right!r}")
            self.merge_rank[self.ids[left], self.ids[right]] = rank
            self.made[token] = rank, self.ids[left], self.ids[right]
        self.apart: dict[tuple[int, int], bool] = {}
        self.stable: dict[int, bool] = {}

    def stays_apart(self, left: int, right: int, until: int = NEVER) -> bool:
        """Whether no merge before `until` joins the ends of two neighbouring tokens while the tokens are being made.

        Goes back in time: takes the token made last apart and looks at the pair that then touched. Of equal merges the
        left one comes first.
        """
        left_gone, right_gone = until, NEVER
        while True:
            joined = self.merge_rank.get((left, right), NEVER)
            if joined < left_gone and joined <= right_gone:
                return False
            left_made, right_made = self.made.get(left), self.made.get(right)
            if left_made is None and right_made is None:
                return True
            if right_made is None or left_made is not None and left_made[0] > right_made[0]:
                left_gone, _, left = left_made
            else:
                right_gone, right, _ = right_made

    def is_stable(self, token: int) -> bool:
        """Whether merging the letters of a token gives that token."""
        if token not in self.stable:
            made = self.made.get(token)
            self.stable[token] = made is None or (
                self.is_stable(made[1]) and self.is_stable(made[2]) and self.stays_apart(made[1], made[2], made[0])
            )
        return self.stable[token]

    def last_token(self, text: str, last: list[int], word_end: str = "") -> tuple[int, int]:
        """The last token of a text and where it begins, from those of all its beginnings."""
        for start in range(max(0, len(text) - self.longest), len(text)):
            token = self.ids.get(text[start:] + word_end)
            if token is None or not self.is_stable(token):
                continue
            if not start:
                return token, start
            pair = last[start], token
            apart = self.apart.get(pair)
            if apart is None:
                apart = self.apart[pair] = self.stays_apart(*pair)
            if apart:
                return token, start
        raise ValueError(f"the vocabulary has no token for the end of {text!r}")

    def encode_words(self, words: set[str]) -> dict[str, list[int]]:
        """Token ids of each word. In sorted order the words follow each other as in a walk through their trie."""
        last, starts, before, encoded = [-1], [0], "", {}
        for word in sorted(words):
            shared, most = 0, min(len(before), len(word)) - 1
            while shared < most and before[shared] == word[shared]:
                shared += 1
            del last[shared + 1 :], starts[shared + 1 :]
            for end in range(shared + 1, len(word)):
                token, start = self.last_token(word[:end], last)
                last.append(token)
                starts.append(start)
            token, end = self.last_token(word, last, self.word_end)
            ids = [token]
            while end:
                ids.append(last[end])
                end = starts[end]
            encoded[word], before = ids[::-1], word
        return encoded


class TrieEncoder(Encoder):
    """An Encoder that takes only the rules for cutting a text into words from the tokenizers library."""

    def __init__(self, path: str):
        self.merges = Merges(path)
        self.special = {str(token): number for number, token in Tokenizer.from_file(path).get_added_tokens_decoder().items()}
        self.special_text = re.compile("|".join(f"({re.escape(text)})" for text in self.special))
        super().__init__(path)
        self.normalize = self.tokenizer.normalizer.normalize_str if self.tokenizer.normalizer else str
        self.cut = self.tokenizer.pre_tokenizer.pre_tokenize_str

    def encode_pieces(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        cut = [[word for word, _ in self.cut(self.normalize(part))] for part in parts]
        known = self.merges.encode_words({word for words in cut for word in words})
        ids = [[token for word in words for token in known[word]] for words in cut]
        return np.array([token for row in ids for token in row], np.uint32), np.array(list(map(len, ids)), np.int64)

    def encode_whole(self, text: str) -> np.ndarray:
        parts = [part for part in self.special_text.split(text) if part]
        ids, lengths = self.encode_pieces(["" if part in self.special else part for part in parts])
        rows = np.split(ids, np.cumsum(lengths)[:-1])
        return np.concatenate([[self.special[part]] if part in self.special else row for part, row in zip(parts, rows)]).astype(np.uint32)


@functools.cache
def trie_encoder(path: str) -> TrieEncoder:
    """This process's encoder for a tokenizer file."""
    return TrieEncoder(path)


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id and ids, the token ids of each text without special tokens around it.

    docs: doc_id and text; other columns are ignored. A NULL text counts as empty, and repeated rows and NULL ids stay.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, ids, edges in trie_encoder(tokenizer).encode_column(batch.column("text")):
                lists = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(ids.view(np.int32)))
                yield pa.record_batch([batch.column("doc_id").slice(first, last - first), lists], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encoded, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """The rows of encode_documents with the text that their ids stand for, special tokens included."""

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Tokenizer.from_file(tokenizer)
        tokens = pa.array([model.id_to_token(number) for number in range(model.get_vocab_size())])
        for batch in batches:
            lists = batch.column("ids")
            if model.decoder is None:  # then the tokens are joined as they are
                texts = pc.binary_join(pa.ListArray.from_arrays(lists.offsets, tokens.take(lists.values)), " ")
            else:
                texts = pa.array(model.decode_batch(lists.to_pylist(), skip_special_tokens=False), pa.string())
            yield pa.record_batch([*batch.columns, texts], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decoded, "doc_id long, ids array<int>, text string")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the text decoded from them."""
    path = vocabulary("word_bpe_49k.json")
    rows = decode_documents(encode_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), path), path)
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return rows.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"),
    )
