"""Documents whose sets of word shingles are alike, joined exactly by T-occurrence search.

A set is cut into more parts than two similar sets can have differences, so such sets agree in a whole part. Sets that do
form candidate groups, most of them tiny. Large ones are cut again in other ways, which parts sets that agreed by chance.
Within a group, an inverted index lists the sets that hold each
shingle. A similar set must occur in at least T of a query's lists; DivideSkip merges only the short lists, where few sets
reach what T leaves for them, and looks these up in the long lists by binary search. Large groups are dealt into blocks. Sets are first
compared within their blocks, twice with other blocks, which joins most of a group of near copies. Then separate tasks search pairs of blocks,
save those that are joined already. Equal sets are joined beforehand, and once two sets are linked by a chain of
others, they aren't compared again: components, not all pairs, are the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatlens.llm.columns import small_batches, with_possible_match
from seatlens.llm.components import connected_components
from seatlens.llm.words import Words, hashed_words, mixed, shingle_hashes
from seatlens.session import written

#: Largest set of each size class. Each class has its own number of parts.
CLASS_SIZES = [1]
while CLASS_SIZES[-1] < 1 << 40:
    CLASS_SIZES.append(max(CLASS_SIZES[-1] + 1, CLASS_SIZES[-1] * 17 // 10))
CLASS_SIZES = np.array(CLASS_SIZES)
#: Shares by hash in which equal parts are looked for, and parts that a task holds before it passes them on.
BINS, HELD_PARTS = 512, 1 << 16
#: How often large groups are cut anew at most.
MOST_CUTS = 6
#: Documents in a block of a large group, and shingles from which on a document counts for several.
BLOCK_DOCUMENTS, USUAL_SHINGLES = 512, 2048
#: Weight of a merged entry against a binary search, for the number of long lists.
MERGE_COST = 0.01


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Edges and hashes of each row's distinct shingles, ascending. A row with fewer words has one shingle of all of them."""
    hashes = shingle_hashes(words.hashes, size)
    inside = words.rows[: len(hashes)] == words.rows[len(words.rows) - len(hashes) :]
    hashes, rows = hashes[inside], words.rows[: len(inside)][inside]
    starts = words.starts()
    for length in range(1, size):
        short = np.flatnonzero(np.diff(starts) == length)
        if len(short):
            hashes = np.append(hashes, shingle_hashes(words.hashes, length)[starts[short]])
            rows = np.append(rows, short + words.first)
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    new = np.insert((hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1]), 0, True)[: len(rows)]
    return np.searchsorted(rows[new], np.arange(words.first, words.last + 1)), hashes[new]


def set_keys(edges: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    """128 bits of each set's content, as two columns."""
    sums = [np.insert(np.cumsum(mixed(shingles ^ np.uint64(salt))), 0, 0)[edges] for salt in (0, 0x5851F42D4C957F2D)]
    return np.column_stack([np.diff(x) for x in sums])


def short_keys(keys: np.ndarray) -> np.ndarray:
    """40 bits of each set's content. Where two sets share them, both are candidates."""
    return keys[:, 0] & np.uint64((1 << 40) - 1)


def part_hashes(edges: np.ndarray, hashes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Set and content of parts, such that two different sets that are `percent` % alike have an equal one.

    hashes: those of each set's shingles, ascending. Sets of a and b shingles that are alike differ in at most (a + b) * (100 - percent) /
    (100 + percent) shingles, and each spoils one part. Of each set only the largest parts are kept, down to a size that more
    of them reach than there can be differences. Of two sets that are alike, take the one with the larger least size: one of its
    parts is equal in the other set, which keeps it too. Small parts would often agree by chance.
    """
    sizes = np.diff(edges)
    values, sets = mixed(hashes), np.repeat(np.arange(len(sizes)), sizes)
    found = [(np.zeros(0, np.int64), np.zeros(0, np.uint64))]
    kind = np.searchsorted(CLASS_SIZES, sizes)  # the size class of the larger set of a pair: a set's own, then those above it
    used = sizes > 0
    while used.any():
        most = CLASS_SIZES[kind]
        differences = lambda total: total * (100 - percent) // (100 + percent)
        parts = differences(2 * most) * 6 // 5 + 4
        own_differences = differences(sizes + np.minimum(most, sizes * 100 // percent))
        cut = used & (differences(2 * most) > 0)
        inside = cut[sets]
        owner = sets[inside]
        part = ((hashes[inside] >> np.uint64(32)) * parts[owner].astype(np.uint64)) >> np.uint64(32)
        if len(owner):
            begin = np.flatnonzero(np.insert((owner[1:] != owner[:-1]) | (part[1:] != part[:-1]), 0, True))
            length = np.diff(np.append(begin, len(owner)))
            first, salt = owner[begin], mixed(kind.astype(np.uint64))
            filled = np.bincount(first, minlength=len(sizes))
            enough = np.flatnonzero(filled > own_differences)
            least = np.zeros(len(sizes), np.int64)
            least[enough] = length[np.lexsort((-length, first))][(np.cumsum(filled) - filled + own_differences)[enough]]
            kept = length >= least[first]
            found.append((first[kept], mixed(np.add.reduceat(values[inside], begin) ^ salt[first])[kept]))
            for one in np.flatnonzero(cut & (filled <= own_differences)):
                empty = np.setdiff1d(np.arange(parts[one], dtype=np.uint64), part[begin][first == one])
                found.append((np.full(len(empty), one), mixed(empty + salt[one])))
        kind = kind + 1
        used = used & ((most + 1) * percent <= 100 * sizes)
    return tuple(np.concatenate(column) for column in zip(*found))


def packed_parts(found: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """(bin, entries) of (short keys of sets, hashes of their parts): ten bytes an entry, each entry once."""
    held, count = [], 0

    def packed() -> pa.RecordBatch:
        keys, parts = (np.concatenate(column) for column in zip(*held))
        order = np.lexsort((keys, parts))
        keys, parts = keys[order], parts[order]
        new = np.insert((keys[1:] != keys[:-1]) | (parts[1:] != parts[:-1]), 0, True)
        keys, parts = keys[new], parts[new]
        entries = np.hstack([x.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5] for x in (parts, keys)])
        bins = (parts >> np.uint64(40)) % np.uint64(BINS)
        order = np.argsort(bins, kind="stable")
        entries, (names, begin) = entries[order], np.unique(bins[order], return_index=True)
        return pa.record_batch([pa.array(names.astype(np.int32)), pa.array([x.tobytes() for x in np.split(entries, begin[1:])], pa.binary())], ["bin", "entries"])

    for keys, parts in found:
        if len(keys):
            held.append((keys, parts))
            count += len(keys)
        if count >= HELD_PARTS:
            yield packed()
            held, count = [], 0
    if held:
        yield packed()


def agreeing_sets(table: pa.Table) -> pa.Table:
    """Links (a, b) that join the short keys of all sets with an equal part."""
    entries = np.concatenate([np.frombuffer(x.as_buffer(), np.uint8) for x in table.column("entries")]).reshape(-1, 10)
    wide = np.zeros((2, len(entries), 8), np.uint8)
    wide[0, :, :5], wide[1, :, :5] = entries[:, :5], entries[:, 5:]
    parts, keys = wide.view("<u8")[:, :, 0]
    order = np.lexsort((keys, parts))
    parts, keys = parts[order], keys[order].astype(np.int64)
    links = np.flatnonzero((parts[1:] == parts[:-1]) & (keys[1:] != keys[:-1]))
    return pa.table({"a": keys[links], "b": keys[links + 1]})


def candidate_groups(parts: DataFrame) -> DataFrame:
    """(short_key, group) of the sets that agree in a part (bin, entries) with another, directly or by others."""
    links = parts.groupBy("bin").applyInArrow(agreeing_sets, "a long, b long")
    return written(connected_components(links).withColumnsRenamed({"node": "short_key", "root": "group"}), "candidate-groups")


def described_sets(docs: DataFrame, size: int) -> DataFrame:
    """For each row (doc, text_key, text): doc, text_key, n_shingles, set_id (128 bits of the set's content) and short_key."""

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in hashed_words(batch.column("text"), caseless=True):
                edges, shingles = shingle_sets(words, size)
                keys = set_keys(edges, shingles)
                columns = [pa.array(np.diff(edges).astype(np.int64)), pa.array([key.tobytes() for key in keys], pa.binary()), pa.array(short_keys(keys).astype(np.int64))]
                ids = [batch.column(name).slice(words.first, words.last - words.first) for name in ("doc", "text_key")]
                yield pa.record_batch([*ids, *columns], ["doc", "text_key", "n_shingles", "set_id", "short_key"])

    return docs.mapInArrow(described, "doc long, text_key long, n_shingles long, set_id binary, short_key long")


def text_parts(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Packed parts of the shingle sets of all texts."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in batches:
            for words in hashed_words(batch.column("text"), caseless=True):
                edges, shingles = shingle_sets(words, size)
                sets, parts = part_hashes(edges, shingles, percent)
                yield short_keys(set_keys(edges, shingles))[sets], parts

    return docs.select("text").mapInArrow(lambda batches: packed_parts(found(batches)), "bin int, entries binary")


def other_parts(sets: DataFrame, percent: int, cut: int) -> DataFrame:
    """Packed parts of sets (short_key, group, shingles) that are cut in another way, equal only within a group."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in batches:
            for key, group, shingles in zip(*(batch.column(name) for name in ("short_key", "group", "shingles"))):
                hashes = np.sort(mixed(np.frombuffer(shingles.as_buffer(), np.uint64) + mixed(np.array([cut], np.uint64))))
                parts = part_hashes(np.array([0, len(hashes)]), hashes, percent)[1]
                yield np.full(len(parts), key.as_py(), np.uint64), mixed(parts ^ mixed(np.array([group.as_py()], np.uint64)))

    return sets.select("short_key", "group", "shingles").mapInArrow(lambda batches: packed_parts(found(batches)), "bin int, entries binary")


def without_chance(sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """The groups, the large ones cut anew as long as that makes them smaller by a tenth. sets: short_key and shingles."""
    before = math.inf
    for cut in range(1, MOST_CUTS + 1):
        large = groups.groupBy("group").count().where(F.col("count") > BLOCK_DOCUMENTS).select("group")
        inside = written(groups.join(large, "group"), "large-groups")
        now = inside.count()
        if not now or now > 0.9 * before:
            break
        before = now
        smaller = candidate_groups(other_parts(sets.join(inside, "short_key"), percent, cut))
        groups = written(groups.join(large, "group", "left_anti").select("short_key", "group").unionByName(smaller), "candidate-groups")
    return groups


def similar_sets(sets: list[np.ndarray], percent: int, group: np.ndarray, upper: np.ndarray) -> list[tuple[int, int]]:
    """Links (places in the list) that join all sets that are alike, directly or by others.

    group: equal numbers for sets that are joined already. upper: where some sets are marked, only the others are compared with these.
    """
    sizes = np.array([len(x) for x in sets])
    tokens, docs = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(tokens, kind="stable")
    tokens, docs = tokens[order], docs[order]
    group, links = group.copy(), []
    others = upper if upper.any() else ~upper
    for query in np.argsort(sizes, kind="stable"):
        if upper[query] or not (others & (group != group[query])).any():
            continue
        own = sets[query]
        least = -(-len(own) * percent // 100)
        begin, end = np.searchsorted(tokens, own), np.searchsorted(tokens, own, "right")
        lengths = end - begin
        by_length = np.argsort(lengths, kind="stable")
        long_lists = min(least - 1, int(least / (MERGE_COST * math.log(lengths.max()) + 1)))
        short, long = by_length[: len(own) - long_lists], by_length[len(own) - long_lists :]
        merged = np.bincount(np.concatenate([docs[begin[i] : end[i]] for i in short]), minlength=len(sets))
        candidates = np.flatnonzero(others & (merged >= least - long_lists) & (sizes >= least) & (sizes * percent <= 100 * len(own)) & (group != group[query]))
        for other in candidates:
            if group[other] == group[query]:
                continue
            places = np.searchsorted(sets[other], own[long])
            shared = int(merged[other]) + int((sets[other][np.minimum(places, sizes[other] - 1)] == own[long]).sum())
            if 100 * shared >= percent * (len(own) + int(sizes[other]) - shared):
                links.append((int(query), int(other)))
                group[group == group[other]] = group[query]
    return links


def compared(sets: DataFrame, tasks: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join the sets (set_id, shingles) of each task that are alike.

    tasks: set_id, task, root (equal for sets that are joined already) and upper (see similar_sets).
    """

    def linked(table: pa.Table) -> pa.Table:
        ids, upper = table.column("set_id").to_pylist(), table.column("upper").to_numpy()
        joined = np.unique(np.array(table.column("root").to_pylist(), object), return_inverse=True)[1]
        links = similar_sets([np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("shingles")], percent, joined, upper)
        return pa.table({"a": pa.array([ids[i] for i, _ in links], pa.binary()), "b": pa.array([ids[j] for _, j in links], pa.binary())})

    found = sets.select("set_id", "shingles").join(tasks, "set_id").groupBy("task").applyInArrow(linked, "a binary, b binary")
    return written(found, "links")


def dealt(members: DataFrame, within: list[str], salt: int) -> DataFrame:
    """members with block: a number by hash, such that the blocks of equal columns `within` have about BLOCK_DOCUMENTS documents."""
    weight = F.greatest(F.lit(1.0), F.col("n_shingles") / USUAL_SHINGLES)
    blocks = members.groupBy(*within).agg(F.ceil(F.sum(weight) / BLOCK_DOCUMENTS).alias("blocks"))
    return members.join(blocks, within).withColumn("block", F.when(F.col("blocks") > 1, F.pmod(F.xxhash64("set_id", F.lit(salt)), "blocks")).otherwise(0))


def block_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Tasks for compared() that bring together all sets of a group that may be alike and aren't joined yet.

    members: set_id, n_shingles, group and root. Sets of a large component have blocks of their own, so that pairs of these are left out.
    """
    sizes = members.groupBy("root").agg((F.count("*") > BLOCK_DOCUMENTS).alias("is_large"))
    kinds = members.join(sizes, "root").withColumn("component", F.when(F.col("is_large"), F.col("root")).otherwise(F.lit(b"")))
    kinds = kinds.withColumn("size_class", F.floor(F.log("n_shingles") / math.log(100 / min(percent, 99))))
    kind = ["group", "component", "size_class"]
    placed = written(dealt(kinds, kind, 2).select("set_id", "root", "n_shingles", "group", F.struct("component", "size_class", "block").alias("block")), "blocks")
    lower = placed.groupBy("group", F.col("block").alias("low")).agg(F.min("n_shingles").alias("low_least"), F.max("n_shingles").alias("low_most"))
    upper = lower.toDF("group", "high", "high_least", "high_most")
    near = (F.col("low_most") * 100 >= F.col("high_least") * percent) & (F.col("high_most") * 100 >= F.col("low_least") * percent)
    open_pair = (F.col("low.component") != F.col("high.component")) | (F.col("low.component") == F.lit(b""))
    pairs = lower.join(upper, "group").where((F.col("low") <= F.col("high")) & near & open_pair)
    sides = F.when(F.col("low") == F.col("high"), F.array(F.struct(F.col("low").alias("block"), F.lit(False).alias("upper")))).otherwise(
        F.array(F.struct(F.col("low").alias("block"), F.lit(False).alias("upper")), F.struct(F.col("high").alias("block"), F.lit(True).alias("upper")))
    )
    wanted = pairs.select("group", F.struct("group", "low", "high").alias("task"), F.inline(sides))
    return placed.join(wanted, ["group", "block"]).select("set_id", "task", "root", "upper")


def similar_links(sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join all sets (set_id, short_key, n_shingles, shingles) that are alike, directly or by others. groups: short_key and group."""
    members = written(sets.select("set_id", "short_key", "n_shingles").join(groups, "short_key"), "set-groups")
    within = lambda rows, salt: dealt(rows, ["group"], salt).select("set_id", F.struct("group", "block").alias("task"), F.col("set_id").alias("root"), F.lit(False).alias("upper"))
    links = compared(sets, within(members, 0), percent)
    large = written(dealt(members, ["group"], 0).where("blocks > 1").select("set_id", "n_shingles", "group"), "large-groups")
    if large.isEmpty():
        return links
    links = links.unionAll(compared(sets, within(large, 1), percent))
    roots = connected_components(links).withColumnRenamed("node", "set_id")
    joined = large.join(roots, "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    return links.unionAll(compared(sets, block_pairs(joined, percent), percent))


def grouped_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The component of each document among those with similar shingles, and the text that comes first in it.

    docs: doc_id and text; other columns are ignored. Words are separated by ASCII white space, and A-Z count as a-z. A
    document's set holds its distinct shingles of `size` words; with fewer words, all of them as one. Two
    documents are linked if the shared part of their sets is at least `percent` % of the union. Returns, for each row, doc_id,
    text_key (xxhash64 of the text), n_shingles, component_id, the smallest doc_id that links lead to (itself included), and
    component_key, the smallest text_key that a text of the component has with this doc_id. Without words a document is
    linked with nothing. A NULL doc_id counts only where a component has no other.
    """
    small_batches(docs.sparkSession)
    nameless = 2**63 - 1
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(nameless)).alias("doc"), F.xxhash64("text").alias("text_key"), F.col("text").cast("string"))
    rows = written(described_sets(texts, size), "shingle-sets")
    sets = rows.where("n_shingles > 0").groupBy("set_id").agg(F.min(F.struct("doc", "text_key")).alias("first"), F.max("n_shingles").alias("n_shingles"), F.min("short_key").alias("short_key"))
    sets = written(sets.select("set_id", "first.*", "n_shingles", "short_key"), "distinct-sets")
    groups = candidate_groups(text_parts(texts, size, percent))

    def to_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in hashed_words(batch.column("text"), caseless=True):
                edges, shingles = shingle_sets(words, size)
                kept = [batch.column(name).slice(words.first, words.last - words.first) for name in ("set_id", "short_key")]
                contents = pa.array([shingles[a:b].tobytes() for a, b in zip(edges, edges[1:])], pa.binary())
                yield pa.record_batch([*kept, pa.array(np.diff(edges).astype(np.int64)), contents], ["set_id", "short_key", "n_shingles", "shingles"])

    wanted = written(sets.join(groups, "short_key").select("set_id", "short_key", "doc", "text_key"), "candidates")
    possible = with_possible_match(texts, wanted, "text_key").where("possible_match").drop("possible_match")
    candidates = possible.join(wanted, ["doc", "text_key"]).select("set_id", "short_key", "text")
    candidates = written(candidates.mapInArrow(to_sets, "set_id binary, short_key long, n_shingles long, shingles binary"), "candidate-sets")
    links = similar_links(candidates, without_chance(candidates, groups, percent), percent)
    roots = connected_components(links).withColumnsRenamed({"node": "set_id"})
    placed = sets.select("set_id", "doc", "text_key").join(roots, "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    components = placed.groupBy("root").agg(F.min(F.struct("doc", "text_key")).alias("component"))
    by_set = placed.join(components, "root").select("set_id", "component")
    found = rows.select("doc", "text_key", "n_shingles", "set_id").join(by_set, "set_id", "left")
    named = lambda doc: F.when(doc != nameless, doc)
    component = lambda name: F.when(F.col("n_shingles") > 0, F.col("component")[name]).otherwise(F.col(name))
    return found.select(
        named(F.col("doc")).alias("doc_id"), "text_key", "n_shingles", named(component("doc")).alias("component_id"), component("text_key").alias("component_key")
    )


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id of grouped_documents()."""
    return grouped_documents(docs, size, percent).select("doc_id", "n_shingles", "component_id")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of all documents that share 90 % of their three-word shingles."""
    return similar_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), size=3, percent=90)
