"""Alignment of two tokenizers' tokens over a corpus.

Both tokenizers encode the whole text. Where a token of each ends and a blank follows, the text is cut, which leaves
windows of about a word. Windows with the same token ids align alike, so each is worked out once for all texts.

How often two tokens meet is counted over the whole corpus. The links of some thousand documents are then turned round,
into one row for each pair of tokens with the documents that hold it, so that few rows meet the counts.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from seatlens.llm.tokens import GROUP_BYTES, OTHER, SPACE, Encoder, Lists, Numbers, vocabulary
from seatlens.llm.words import mixed, pieces, range_hashes, text_bytes
from seatlens.session import written

#: A pair of tokens is one number: the first id times this plus the second.
PAIR = 1 << 21
#: A worker forgets its windows beyond this number, which bounds its memory.
MOST_WINDOWS = 1 << 18
#: Links of documents that are turned round together.
BLOCK_LINKS = 1 << 21


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: itself where it is visible, else the next from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {chr(256 + place): byte for place, byte in enumerate(hidden)}


class ByteLevelTokens(Encoder):
    """Encodes with a byte-level tokenizer file; special tokens in a text are ordinary text."""

    def __init__(self, path: str):
        super().__init__(path)
        self.literal, letters = Tokenizer.from_file(path), byte_letters()
        self.literal.encode_special_tokens = True
        tokens = [self.tokenizer.id_to_token(number) for number in range(self.tokenizer.get_vocab_size())]
        self.token_bytes = [bytes(map(letters.get, token)) for token in tokens]

    def encode_whole(self, text: str) -> np.ndarray:
        return np.array(self.literal.encode(text, add_special_tokens=False).ids, np.uint32)


class SentencePieces(Encoder):
    """Encodes texts that begin with a blank, which stands for the one that the model puts before a text.

    No piece has a blank behind another character, so a text can be cut before its blanks.
    """

    kinds = np.where(np.arange(256) == 32, SPACE, OTHER)
    folds = False

    def __init__(self, path: str):
        self.model = SentencePieceProcessor(model_file=path)
        self.numbers, self.known = Numbers(), Lists()
        size = self.model.get_piece_size()
        if any(" " in self._shown(number).lstrip(" ") for number in range(size)):
            raise ValueError("a piece of the vocabulary goes on behind a blank")
        self.token_bytes = [bytes([int(self.model.id_to_piece(n)[1:-1], 16)]) if self.model.is_byte(n) else self._shown(n).encode() for n in range(size)]

    def _shown(self, number: int) -> str:
        return self.model.id_to_piece(number).replace("▁", " ")

    def whole_only(self, data: np.ndarray, kinds: np.ndarray) -> np.ndarray:
        return np.zeros(0, np.int64)

    def encode_pieces(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = self.model.encode([part[1:] for part in parts], num_threads=1)
        if " " in parts:  # the last blank of a text; the model puts none before nothing
            ids[parts.index(" ")] = [self.model.piece_to_id("▁")]
        return np.array([token for row in ids for token in row], np.uint32), np.array(list(map(len, ids)), np.int64)


class Aligner:
    """Aligns the tokens of texts; knows the windows of earlier texts."""

    def __init__(self, tokenizer: str, model: str):
        self.encoders = ByteLevelTokens(tokenizer), SentencePieces(model)
        self.bytes = [Lists(np.uint8), Lists(np.uint8)]
        for table, encoder in zip(self.bytes, self.encoders):
            table.extend(np.frombuffer(b"".join(encoder.token_bytes), np.uint8), np.array(list(map(len, encoder.token_bytes))))
        self.forget()

    def forget(self) -> None:
        #: Of each window: its groups as text, each with a semicolon behind it, and its links.
        self.windows, self.groups, self.links = Numbers(), Lists(np.uint8), Lists(np.int64)

    def align_window(self, first: tuple[int, ...], second: tuple[int, ...]) -> tuple[str, list[int]]:
        """Groups and links of two rows of tokens with the same bytes."""
        groups, links, a, b, group_a, group_b = [], [], 0, 0, 0, 0
        lengths = [len(self.encoders[0].token_bytes[first[0]]), len(self.encoders[1].token_bytes[second[0]])]
        while True:
            links.append(first[a] * PAIR + second[b])
            ahead = lengths[0] - lengths[1]
            if not ahead:
                groups.append(f"{','.join(map(str, first[group_a : a + 1]))}|{','.join(map(str, second[group_b : b + 1]))};")
                group_a, group_b = a + 1, b + 1
                if group_a == len(first):
                    return "".join(groups), links
            if ahead <= 0:
                a += 1
                lengths[0] += len(self.encoders[0].token_bytes[first[a]])
            if ahead >= 0:
                b += 1
                lengths[1] += len(self.encoders[1].token_bytes[second[b]])

    def faithful(self, data: np.ndarray, edges: np.ndarray, side: int, ids: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Whether each text's tokens stand for exactly its bytes."""
        shown, places = self.bytes[side].take(ids)
        places = places[ends]
        if np.array_equal(places, edges) and np.array_equal(shown, data):
            return np.ones(len(edges) - 1, bool)
        rows = zip(edges, edges[1:], places, places[1:])
        return np.array([np.array_equal(data[low:high], shown[begin:end]) for low, high, begin, end in rows])

    def align(self, data: np.ndarray, edges: np.ndarray) -> dict[str, np.ndarray]:
        """Columns for the texts between the edges, each empty or with a blank in front; lists as (items, edges)."""
        encoded = [encoder.encode_rows(data, edges) for encoder in self.encoders]
        good = np.logical_and(*[self.faithful(data, edges, side, *encoded[side]) for side in (0, 1)])
        if not good.all():  # the other texts have no tokens
            lengths = np.where(good, np.diff(edges), 0)
            return self.align(data[np.repeat(good, np.diff(edges))], np.append(0, np.cumsum(lengths)))
        ends = [np.cumsum(np.diff(self.bytes[side].ends[: self.bytes[side].count + 1])[ids]) for side, (ids, _) in enumerate(encoded)]
        is_end = np.zeros(len(data) + 1, bool)
        is_end[ends[0]] = True
        shared = ends[1][is_end[ends[1]]]
        is_cut = np.append(data == 32, True)
        is_cut[edges] = True
        anchors = np.append(0, shared[is_cut[shared]]) if len(data) else np.zeros(1, np.int64)
        cuts = [np.searchsorted(side, anchors, "right") for side in ends]
        windows = self._numbered([ids for ids, _ in encoded], cuts)
        first_window = np.searchsorted(anchors[1:], edges, "right")
        groups, group_edges = self.groups.take(windows)
        links, link_edges = self.links.take(windows)
        row = np.repeat(np.arange(len(edges) - 1), np.diff(link_edges[first_window]))
        pairs, uses = np.unique(row * PAIR * PAIR + links, return_counts=True)
        row_groups = group_edges[first_window]
        filled = np.diff(row_groups) > 0
        return {
            "n_a": np.diff(encoded[0][1]), "n_b": np.diff(encoded[1][1]), "n_groups": np.diff(np.searchsorted(shared, edges, "right")),
            "n_links": np.diff(link_edges[first_window]),
            "groups": (np.delete(groups, row_groups[1:][filled] - 1), row_groups - np.append(0, np.cumsum(filled))),
            "pairs": (pairs % (PAIR * PAIR), np.searchsorted(pairs, np.arange(len(edges)) * PAIR * PAIR)), "uses": uses,
        }

    def _numbered(self, ids: list[np.ndarray], cuts: list[np.ndarray]) -> np.ndarray:
        """Numbers of the windows between the cuts; those that are new are aligned."""
        if self.windows.count > MOST_WINDOWS:
            self.forget()
        first, second = [range_hashes(mixed(row.astype(np.uint64) + np.uint64(1)), cut[:-1], cut[1:]) for row, cut in zip(ids, cuts)]
        keys = mixed(first + mixed(second))
        found = self.windows.find(keys)
        if len(missing := np.flatnonzero(found < 0)):
            new, shown = np.unique(keys[missing], return_index=True)
            places = missing[shown]
            sides = [[tuple(row[a:b].tolist()) for a, b in zip(cut[places], cut[places + 1])] for row, cut in zip(ids, cuts)]
            texts, links = zip(*map(self.align_window, *sides))
            self.groups.extend(np.frombuffer("".join(texts).encode(), np.uint8), np.array(list(map(len, texts))))
            self.links.extend(np.array([link for row in links for link in row], np.int64), np.array(list(map(len, links))))
            self.windows.add(new)
            found[missing] = self.windows.find(keys[missing])
        return found


@functools.cache
def aligner(tokenizer: str, model: str) -> Aligner:
    """This process's aligner for two vocabulary files."""
    return Aligner(tokenizer, model)


COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


def align_documents(docs: DataFrame, tokenizer: str, model: str) -> DataFrame:
    """How the tokens of a byte-level tokenizer file (A) and a sentencepiece model (B) cover each text, with a blank in front.

    docs: doc_id and text; other columns are ignored. Returns doc_id, n_a and n_b (tokens), groups (ids between places where
    both end, like `a1,a2|b1;a3|b2,b3`), n_groups, n_links (pairs of tokens that share a byte), and the different pairs as
    pairs (A id * PAIR + B id) with their uses. A text that is NULL or empty, or that a vocabulary can't give back byte for
    byte, has no tokens. Repeated rows and NULL ids stay.
    """

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").fill_null("")
            for first, last in pieces(text_bytes(texts)[1], GROUP_BYTES):
                part = texts.slice(first, last - first)
                data, edges = text_bytes(pc.if_else(pc.equal(part, ""), part, pc.binary_join_element_wise(" ", part, "")))
                found = aligner(tokenizer, model).align(data[edges[0] : edges[-1]], edges - edges[0])
                letters, ends = found["groups"]
                pairs, pair_edges = (found["pairs"][0], pa.array(found["pairs"][1], pa.int32()))
                groups = pa.LargeStringArray.from_buffers(last - first, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(letters))
                yield pa.record_batch(
                    [batch.column("doc_id").slice(first, last - first), *[pa.array(found[name]) for name in COUNTS], groups.cast(pa.string()),
                     pa.ListArray.from_arrays(pair_edges, pa.array(pairs)), pa.ListArray.from_arrays(pair_edges, pa.array(found["uses"], pa.int32()))],
                    ["doc_id", *COUNTS, "groups", "pairs", "uses"],
                )

    schema = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, uses array<int>"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(aligned, schema)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """For each pair of tokens that meet: pair, documents (that hold it) and is_best (no B token meets its A token in more)."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("documents"))
    best = F.max("documents").over(Window.partitionBy(F.floor(F.col("pair") / PAIR)))
    return counts.withColumn("is_best", F.col("documents") == best)


def turned_round(aligned: DataFrame) -> DataFrame:
    """Blocks of documents by pair: block, pair, numbers (of documents in the block) and uses; for pair -1, places of the documents."""

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 33
        for batch in batches:
            lists, first = batch.column("pairs"), 0
            ends = lists.offsets.to_numpy()
            while first < len(batch):
                last = max(first + 1, int(np.searchsorted(ends, ends[first] + BLOCK_LINKS, "right")) - 1)
                part = slice(ends[first], ends[last])
                pairs = lists.values.to_numpy()[part]
                uses = batch.column("uses").values.to_numpy()[part]
                numbers = np.repeat(np.arange(last - first, dtype=np.int32), np.diff(ends[first : last + 1]))
                order = np.argsort(pairs, kind="stable")
                shown, starts = np.unique(pairs[order], return_index=True)
                edges = pa.array(np.concatenate([[0], starts, [len(pairs)]]), pa.int32())
                none = pa.array(np.zeros(len(shown) + 1, np.int32))
                places = pa.ListArray.from_arrays(pa.array([0, last - first], pa.int32()), batch.column("place").slice(first, last - first))
                yield pa.record_batch(
                    [pa.array(np.full(len(shown) + 1, block)), pa.array(np.append(-1, shown)),
                     pa.ListArray.from_arrays(edges, pa.array(numbers[order])), pa.ListArray.from_arrays(edges, pa.array(uses[order])),
                     pa.concat_arrays([places, pa.ListArray.from_arrays(none, pa.array([], pa.int64()))])],
                    ["block", "pair", "numbers", "uses", "places"],
                )
                first, block = last, block + 1

    return aligned.select("place", "pairs", "uses").mapInArrow(turn, "block long, pair long, numbers array<int>, uses array<int>, places array<long>")


def link_sums(aligned: DataFrame) -> DataFrame:
    """For each place of aligned rows: n_best (links of best pairs) and count_sum (of the documents of each link's pair)."""

    def add_up(block: pa.Table) -> pa.Table:
        block = block.combine_chunks()
        places = pc.list_flatten(block["places"]).to_numpy()
        sizes = pc.list_value_length(block["numbers"]).to_numpy()
        numbers, uses = [pc.list_flatten(block[name]).to_numpy() for name in ("numbers", "uses")]
        best = np.repeat(block["is_best"].fill_null(False).to_numpy(), sizes)
        documents = np.repeat(block["documents"].fill_null(0).to_numpy(), sizes)
        count_sum = np.zeros(len(places), np.int64)
        np.add.at(count_sum, numbers, uses * documents)
        n_best = np.bincount(numbers[best], uses[best], len(places)).astype(np.int64)
        return pa.table({"place": places, "n_best": n_best, "count_sum": count_sum})

    met = turned_round(aligned).join(pair_counts(aligned), "pair", "left")
    return met.groupBy("block").applyInArrow(add_up, "place long, n_best long, count_sum long")


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's alignment: counts, how usual its links are in the corpus, and a digest of its groups."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = align_documents(docs, vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    rows = written(found.select("doc_id", *COUNTS, digest, "pairs", "uses", F.monotonically_increasing_id().alias("place")), "aligned")
    return rows.join(link_sums(rows), "place").select("doc_id", *COUNTS, "n_best", "count_sum", "groups_sha256")
