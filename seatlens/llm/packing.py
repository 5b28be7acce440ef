"""Packing of tokenized documents into training sequences of equal cost.

The work for a document grows with its length (matrix products) and with the square of it (attention), so sequences of
equal length may cost very different amounts. Documents are therefore dealt out in descending order of length, each to
the sequence that costs least so far and still has room for it. What fits nowhere whole is cut to fill the gaps.
Each task packs its own documents, one group of sequences after the other: nothing is shuffled and memory is bounded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatlens.llm.columns import small_batches
from seatlens.llm.tokens import encoder, vocabulary

SEQUENCE_TOKENS = 2048
#: Sequences that are filled together.
GROUP_SEQUENCES = 256
#: Cost of n consecutive tokens of one document: n + ATTENTION_COST * n * n.
ATTENTION_COST = 1 / 4096

SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary"

Piece = tuple[int, int, int]  # document, first token, tokens


def deal(pieces: list[Piece], sizes: list[int]) -> tuple[list[tuple[int, int, Piece]], list[Piece]]:
    """Fill sequences of the given sizes, which the pieces suffice to fill: (sequence, offset, piece), and what is left."""
    free, cost = np.array(sizes), np.zeros(len(sizes))
    placed, unplaced = [], []

    def put(where: int, piece: Piece) -> None:
        placed.append((where, sizes[where] - int(free[where]), piece))
        free[where] -= piece[2]
        cost[where] += piece[2] * (1 + ATTENTION_COST * piece[2])

    for piece in sorted(pieces, key=lambda piece: -piece[2]):
        where = int(np.where(free >= piece[2], cost, np.inf).argmin())
        put(where, piece) if free[where] >= piece[2] else unplaced.append(piece)
    gaps = iter(np.argsort(cost, kind="stable").tolist())
    where = next(gaps, None)
    for at, (doc, start, length) in enumerate(unplaced):
        while length:
            while where is not None and not free[where]:
                where = next(gaps, None)
            if where is None:
                return placed, [(doc, start, length), *unplaced[at + 1 :]]
            taken = min(length, int(free[where]))
            put(where, (doc, start, taken))
            start, length = start + taken, length - taken
    return placed, []


def powers_of_two(tokens: int) -> list[int]:
    """Sizes of full sequences for the last tokens of a task, longest first."""
    return [1 << bit for bit in range(tokens.bit_length() - 1, -1, -1) if tokens >> bit & 1]


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of documents, each with its place in a training sequence.

    docs: doc_id and text; other columns are ignored. A document is its ids by the tokenizer file and end_id behind
    them; a NULL text counts as empty, a NULL doc_id stays NULL, and repeated rows are packed as often as they occur.
    Sequences hold exactly `sequence_tokens` tokens; the last of each task are shorter, each a power of two long, so that
    none needs padding. Returns, for each piece: doc_id, start (tokens of the document before it), length, doc_tokens,
    sequence_id, offset (its place in the sequence) and token_ids (little-endian unsigned 32-bit integers).
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_column = encoder(tokenizer).encode_column
        sequence = TaskContext.get().partitionId() << 33
        docs: dict[int, tuple[int | None, np.ndarray]] = {}
        waiting: list[Piece] = []
        tokens = seen = 0

        def filled(sizes: list[int], pieces: list[Piece]) -> pa.RecordBatch:
            nonlocal sequence, waiting, tokens, docs
            placed, waiting = deal(pieces, sizes)
            ids = [docs[doc][1][start : start + length].tobytes() for _, _, (doc, start, length) in placed]
            rows = [(docs[doc][0], start, length, len(docs[doc][1]), sequence + where, offset) for where, offset, (doc, start, length) in placed]
            columns = [pa.array(column, pa.int64()) for column in zip(*rows)]
            sequence += len(sizes)
            tokens -= sum(sizes)
            docs = {doc: docs[doc] for doc, _, _ in waiting}
            return pa.record_batch([*columns, pa.array(ids, pa.binary())], ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "token_ids"])

        for batch in batches:
            doc_ids = batch.column("doc_id").to_pylist()
            for first, last, all_ids, edges in encode_column(batch.column("text"), end_id):
                for doc_id, low, high in zip(doc_ids[first:last], edges, edges[1:]):
                    ids = all_ids[low:high].copy()
                    docs[seen] = doc_id, ids
                    waiting += [(seen, start, min(sequence_tokens, len(ids) - start)) for start in range(0, len(ids), sequence_tokens)]
                    tokens, seen = tokens + len(ids), seen + 1
                    if tokens >= GROUP_SEQUENCES * sequence_tokens:
                        yield filled([sequence_tokens] * (tokens // sequence_tokens), waiting)
        if tokens:
            yield filled([sequence_tokens] * (tokens // sequence_tokens) + powers_of_two(tokens % sequence_tokens), waiting)

    small_batches(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pack, SCHEMA)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, with a checksum of each piece's ids."""
    pieces = pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), vocabulary("byte_bpe_50k.json"), end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
