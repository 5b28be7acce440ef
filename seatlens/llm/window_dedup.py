"""Removal of passages that an earlier document holds too, found with a count-min sketch.

Every window of consecutive words is a candidate, but nearly all occur once. A first pass counts windows in a count-min
sketch: each task sends the cells that its windows fall into, and the merged sketch tells, for each cell, whether it was hit
more than once. A window that occurs twice has hit all its cells twice, so none is lost; a window that occurs once is
let through only by chance. The second pass groups exactly the windows let through. Before they are shuffled, each task
keeps only the first document for each window and settles its later ones, so that a passage found everywhere
arrives once per task. A third pass brings together what was found for each document, so that it meets its text as one row.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatlens.llm.words import hashed_words, mixed, shingle_hashes

WINDOW_WORDS = 13
#: Rows of the sketch, and the most cells in each. A cell takes one bit when the sketch is sent out, so at most 64 MB are
#: broadcast. Beyond about this number of windows more of them get through by chance, and the result stays the same.
DEPTH, MOST_CELLS = 2, 1 << 28
#: Parts of a sketch row that are merged separately.
PARTS = 64
#: Windows that a task holds before it passes them on, and windows of the corpus that share a bucket of the exact pass.
HELD_WINDOWS, BUCKET_WINDOWS = 1 << 20, 1 << 21


def _cells(hashes: np.ndarray, row: int, cells: int) -> np.ndarray:
    return (hashes >> np.uint64(32 * row)).astype(np.uint32) & np.uint32(cells - 1)


def _packed(ascending: np.ndarray) -> bytes:
    """Ascending numbers as byte planes of their distances, which compress well."""
    return np.diff(ascending, prepend=ascending.dtype.type(0)).astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(packed, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel().astype(np.int64))


def repeated_cells(docs: DataFrame, window_words: int, cells: int) -> np.ndarray:
    """The merged sketch: a bit for each cell of each row, set if more than one window hit it."""
    width = cells // PARTS

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def sent() -> pa.RecordBatch:
            hashes, rows = np.concatenate(held), []
            held.clear()
            for row in range(DEPTH):
                hit = _cells(hashes, row, cells)
                hit.sort()
                same = np.insert(hit[1:] == hit[:-1], 0, False)[: len(hit)]
                again, hit = np.unique(hit[same]), hit[~same]
                for part in range(PARTS):
                    inside = [x[slice(*np.searchsorted(x, np.array([part, part + 1], np.uint32) * np.uint32(width)))] - np.uint32(part * width) for x in (hit, again)]
                    rows.append((row * PARTS + part, *map(_packed, inside)))
            return pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary()))], ["part", "hit", "again"])

        for batch in batches:
            for words in hashed_words(batch.column("text")):
                windows = shingle_hashes(words.hashes, window_words)
                held.append(windows[words.rows[: len(windows)] == words.rows[len(words.rows) - len(windows) :]])
                if sum(map(len, held)) >= 4 * HELD_WINDOWS:
                    yield sent()
        if held:
            yield sent()

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by part, so one part is in memory at a time."""
        part, once, more = None, np.zeros(width, bool), np.zeros(width, bool)
        done = lambda: pa.record_batch([pa.array([part], pa.int32()), pa.array([np.packbits(more).tobytes()], pa.binary())], ["part", "bits"])
        for batch in batches:
            for row in batch.to_pylist():
                if row["part"] != part:
                    if part is not None:
                        yield done()
                    part, once[:], more[:] = row["part"], False, False
                hit = _unpacked(row["hit"])
                more[hit[once[hit]]] = True
                more[_unpacked(row["again"])] = True
                once[hit] = True
        if part is not None:
            yield done()

    parts = docs.select("text").mapInArrow(counted, "part int, hit binary, again binary").repartition("part").sortWithinPartitions("part")
    bits = np.zeros((DEPTH * PARTS, width // 8), np.uint8)
    for row in parts.mapInArrow(merged, "part int, bits binary").toLocalIterator():
        bits[row.part] = np.frombuffer(row.bits, np.uint8)
    return bits.reshape(DEPTH, -1)


def _in_later_documents(first: np.ndarray, second: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Which windows (two hashes each) also occur in a document with a smaller id."""
    order = np.lexsort((docs, second, first))
    first, second, docs = first[order], second[order], docs[order]
    begins = np.insert((first[1:] != first[:-1]) | (second[1:] != second[:-1]), 0, True)[: len(docs)]
    later = np.zeros(len(docs), bool)
    later[order] = docs > docs[np.flatnonzero(begins)][np.cumsum(begins) - 1]
    return later


def _runs(*columns: np.ndarray) -> np.ndarray:
    """Where a row differs from the one before it in any column."""
    new = np.zeros(len(columns[0]), bool)
    new[:1] = True
    for column in columns:
        new[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(new)


def _by_document(doc: np.ndarray, key: np.ndarray, place: np.ndarray) -> tuple[bytes, ...]:
    """docs, keys, counts and places of windows; ids are given once for a run of the same document."""
    begins = _runs(doc, key)
    counts = np.diff(np.append(begins, len(doc))).astype(np.int32)
    return doc[begins].tobytes(), key[begins].astype(np.int32).tobytes(), counts.tobytes(), place.astype(np.int32).tobytes()


def _windows(rows: list[dict]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """doc, key and place of each window in rows of _by_document."""
    joined = lambda name, kind: np.concatenate([np.frombuffer(row[name], kind) for row in rows])
    counts = joined("counts", np.int32)
    return np.repeat(joined("docs", np.int64), counts), np.repeat(joined("keys", np.int32), counts), joined("places", np.int32)


def _groups(batches: Iterator[pa.RecordBatch], name: str) -> Iterator[list[dict]]:
    """Rows with the same value in the column by which they come sorted, one group in memory at a time."""
    rows: list[dict] = []
    for batch in batches:
        for row in batch.to_pylist():
            if rows and row[name] != rows[0][name]:
                yield rows
                rows = []
            rows.append(row)
    if rows:
        yield rows


def repeated_spans(docs: DataFrame, window_words: int) -> DataFrame:
    """Words covered by windows that a document with a smaller id holds too: doc, text_key, spans (binary).

    spans holds pairs of 32-bit integers, the first word of a span and the one after its last. docs: doc (an id without
    NULLs), text_key and text. A document may have several rows; equal ones give one row.
    """
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    windows = n_bytes // 6 + 1
    cells = min(MOST_CELLS, max(1 << 16, 1 << (2 * windows - 1).bit_length()))
    buckets = windows // BUCKET_WINDOWS + 8
    sketch = docs.sparkSession.sparkContext.broadcast(repeated_cells(docs, window_words, cells))
    names = ["bucket", "first", "second", "docs", "keys", "counts", "places"]

    def grouped(bucket: int, first, second, *windows: np.ndarray) -> tuple:
        return bucket, first.tobytes(), second.astype(np.uint32).tobytes(), *_by_document(*windows)

    def let_through(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []

        def sent() -> pa.RecordBatch:
            first, second, doc, key, place = map(np.concatenate, zip(*held))
            held.clear()
            later = _in_later_documents(first, second, doc)
            none = np.zeros(0, np.uint64)
            rows = [grouped(TaskContext.get().partitionId() % buckets, none, none, doc[later], key[later], place[later])]
            columns = [x[~later] for x in (first, second, doc, key, place)]
            bucket = (columns[0] >> np.uint64(40)).astype(np.int64) % buckets
            order = np.argsort(bucket, kind="stable")
            edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
            rows += [grouped(b, *(x[order[edges[b] : edges[b + 1]]] for x in columns)) for b in range(buckets) if edges[b] < edges[b + 1]]
            return pa.record_batch([pa.array(x, pa.binary() if i else pa.int32()) for i, x in enumerate(zip(*rows))], names)

        for batch in batches:
            ids, keys = (batch.column(name).to_numpy() for name in ("doc", "text_key"))
            for words in hashed_words(batch.column("text")):
                hashes = shingle_hashes(words.hashes, window_words)
                inside = words.rows[: len(hashes)] == words.rows[len(words.rows) - len(hashes) :]
                for row, bits in enumerate(sketch.value):
                    cell = _cells(hashes, row, cells)
                    inside &= (bits[cell >> 3] >> (7 - (cell & 7)).astype(np.uint8) & 1).astype(bool)
                at = np.flatnonzero(inside)
                rows = words.rows[at]
                second = shingle_hashes(words.hashes, window_words, 0x9FB21C651E98DF25)[at] >> np.uint64(32)
                held.append((hashes[at], second, ids[rows], keys[rows], at - words.starts()[rows - words.first]))
                if sum(len(x[0]) for x in held) >= HELD_WINDOWS:
                    yield sent()
        if held:
            yield sent()

    def settled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The repeated windows of a bucket, in one row for each home (a share of the documents)."""
        for rows in _groups(batches, "bucket"):
            doc, key, place = _windows(rows)
            asked = np.repeat([len(row["first"]) > 0 for row in rows], [len(row["places"]) // 4 for row in rows])
            first, second = (np.concatenate([np.frombuffer(row[name], kind) for row in rows]) for name, kind in (("first", np.uint64), ("second", np.uint32)))
            later = ~asked
            later[asked] = _in_later_documents(first, second, doc[asked])
            doc, key, place = doc[later], key[later], place[later]
            home = (mixed(doc.astype(np.uint64) ^ mixed(key.astype(np.uint64))) % np.uint64(buckets)).astype(np.int32)
            order = np.lexsort((place, key, doc, home))
            doc, key, place, home = doc[order], key[order], place[order], home[order]
            edges = np.append(_runs(home), len(home))
            found = [(home[a], *_by_document(doc[a:b], key[a:b], place[a:b])) for a, b in zip(edges, edges[1:])]
            if found:
                yield pa.record_batch([pa.array(x, pa.binary() if i else pa.int32()) for i, x in enumerate(zip(*found))], ["home", *names[3:]])

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _groups(batches, "home"):
            doc, key, place = _windows(rows)
            order = np.lexsort((place, key, doc))
            doc, key, place = doc[order], key[order], place[order]
            owners = _runs(doc, key)
            apart = np.insert(np.diff(place) > window_words, 0, True)
            apart[owners] = True
            begins = np.flatnonzero(apart)
            spans = np.column_stack([place[begins], place[np.append(begins[1:], len(place)) - 1] + window_words]).astype(np.int32)
            parts = np.split(spans, np.searchsorted(begins, owners[1:]))
            yield pa.record_batch([pa.array(doc[owners]), pa.array(key[owners]), pa.array([x.tobytes() for x in parts], pa.binary())], ["doc", "text_key", "spans"])

    windows_type = "docs binary, keys binary, counts binary, places binary"
    passed = docs.mapInArrow(let_through, f"bucket int, first binary, second binary, {windows_type}")
    later = passed.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(settled, f"home int, {windows_type}")
    return later.repartition("home").sortWithinPartitions("home").mapInArrow(joined, "doc long, text_key int, spans binary")


def drop_repeated_passages(docs: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Each document without the words covered by a window that a document with a smaller doc_id holds too.

    docs: doc_id and text; other columns are ignored. Windows are judged on the input, not on what is left of it. Returns
    doc_id, text (the kept words joined by blanks), n_words and n_removed, one row for each row. A NULL text counts as
    empty, a NULL doc_id as larger than any other. Rows that repeat a doc_id are the same document: they don't count as earlier.
    """
    texts = docs.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("doc"), F.hash("text").alias("text_key"), F.col("text").cast("string"))
    spans = repeated_spans(texts.drop("doc_id"), window_words)

    def shortened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column("text"), batch.column("spans")):
                words = (text.as_py() or "").encode().split()
                keep = np.ones(len(words), bool)
                for start, end in np.frombuffer(spans.as_py() or b"", np.int32).reshape(-1, 2):
                    keep[start:end] = False
                rows.append((b" ".join(compress(words, keep)).decode(), len(words), len(words) - int(keep.sum())))
            columns = [pa.array(x, kind) for x, kind in zip(zip(*rows) if rows else [()] * 3, (pa.string(), pa.int64(), pa.int64()))]
            yield pa.record_batch([batch.column("doc_id"), *columns], ["doc_id", "text", "n_words", "n_removed"])

    joined = texts.join(spans, ["doc", "text_key"], "left").select(F.col("doc_id").cast("long"), "text", "spans")
    return joined.mapInArrow(shortened, "doc_id long, text string, n_words long, n_removed long")


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document, as a digest."""
    kept = drop_repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
