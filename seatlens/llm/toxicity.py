"""Toxicity scores from a learned lexicon, matched with spelling mistakes and weighed by context.

The lexicon holds beginnings of words that labelled toxic documents use and others don't. All its entries form a trie. A
Levenshtein automaton runs over the trie: its state is the set of trie nodes that the letters read so far may have
reached, with the edits spent. The states are computed once, as a table; a whole column of texts then goes through it
word by word, in a few numpy steps. Matches inside quotation marks are counted apart from the others, and a logistic
regression turns the counts into a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatlens.llm.columns import small_batches
from seatlens.llm.words import pieces, text_bytes, word_bounds

#: The lexicon and the weights are learned from at most so many labelled documents.
LABELLED_DOCUMENTS = 10_000
STEM_CHARS = (4, 10)
#: Size of the model: the lexicon has at most so many stems, those with the most evidence.
MOST_STEMS = 1000
COPY_WORDS = 8
#: Evidence (half the likelihood-ratio statistic) that a stem must have, given the number of stems tried.
EVIDENCE = 14.0
LEAST_TOXIC_SHARE = 0.8
#: Stems of at least so many bytes also match whole words one edit away.
FUZZY_BYTES = 5
#: Bytes on either side of a match in which quotation marks make it a quotation.
CONTEXT_BYTES = 60
#: Texts are searched in groups of about so many bytes.
GROUP_BYTES = 1 << 18
FEATURES = ("n_exact", "n_exact_quoted", "n_near", "n_near_quoted")

_LETTER = np.zeros(256, bool)
_LETTER[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
DEAD, EXACT = 0, 1


def automaton(stems: list[str]) -> tuple[np.ndarray, np.ndarray, int]:
    """Transition table [state, byte], which states end a near match, and the most bytes worth reading. State 2 is the start."""
    children: list[dict[int, int]] = [{}]
    ends: dict[int, int] = {}
    for stem in stems:
        node = 0
        for byte in stem.encode():
            if byte not in children[node]:
                children.append({})
                children[node][byte] = len(children) - 1
            node = children[node][byte]
        ends[node] = len(stem.encode())

    def closed(nodes: set[tuple[int, int]]) -> frozenset:
        """With letters of the stem left out; a node reached without edits makes the one with edits needless."""
        nodes = nodes | {(child, 1) for node, edits in nodes if not edits for child in children[node].values()}
        return frozenset((node, edits) for node, edits in nodes if not edits or (node, 0) not in nodes)

    def step(state: frozenset, byte: int | None) -> frozenset | int:
        after = set()
        for node, edits in state:
            child = children[node].get(byte)
            if child is not None:
                if not edits and child in ends:
                    return EXACT
                after.add((child, edits))
            if not edits:
                after.add((node, 1))
                after.update((other, 1) for other in children[node].values())
        return closed(after) if after else DEAD

    letters = sorted({byte for stem in stems for byte in stem.encode()})
    start = closed({(0, 0)})
    numbers, rows = {start: 2}, [np.full(256, DEAD), np.full(256, EXACT)]
    waiting = [start]
    for state in waiting:
        row = np.empty(256, np.int64)
        for byte in (None, *letters):
            after = step(state, byte)
            if isinstance(after, frozenset):
                if after not in numbers:
                    numbers[after] = len(numbers) + 2
                    waiting.append(after)
                after = numbers[after]
            row[slice(None) if byte is None else byte] = after
        rows.append(row)
    near = [False, False, *(any(ends.get(node, 0) >= FUZZY_BYTES for node, _ in state) for state in waiting)]
    return np.array(rows, np.int32), np.array(near), max(map(len, (stem.encode() for stem in stems)), default=0) + 1


def count_matches(column: pa.Array, table: np.ndarray, near: np.ndarray, reach: int) -> np.ndarray:
    """FEATURES of each text."""
    data, edges = text_bytes(column)
    counts = np.zeros((len(column), len(FEATURES)), np.int64)
    for first, last in pieces(edges, GROUP_BYTES):
        low = int(edges[first])
        text = _LOWER[data[low : int(edges[last])]]
        begin, end = word_bounds(_LETTER[text], edges[first + 1 : last] - low)
        state, alive = np.full(len(begin), 2, np.int32), np.arange(len(begin))
        for place in range(reach):
            alive = alive[(begin[alive] + place < end[alive]) & (state[alive] > EXACT)]
            state[alive] = table[state[alive], text[begin[alive] + place]]
        state[(state > EXACT) & (end - begin > reach)] = DEAD
        kind = np.where(state == EXACT, 0, np.where(near[state], 1, -1))
        found = np.flatnonzero(kind >= 0)
        if not len(found):
            continue
        before = np.insert(text[:-1], 0, 0)
        marks = (text == 0x22) | ((before == 0xC2) & np.isin(text, (0xAB, 0xBB))) | ((before == 0x80) & np.isin(text, (0x9C, 0x9D)))
        sums = np.insert(np.cumsum(marks), 0, 0)
        rows = np.searchsorted(edges[first : last + 1], begin[found] + low, "right") - 1 + first
        left = np.maximum(begin[found] - CONTEXT_BYTES, edges[rows] - low)
        right = np.minimum(end[found] + CONTEXT_BYTES, edges[rows + 1] - low)
        quoted = (sums[begin[found]] > sums[left]) & (sums[right] > sums[end[found]])
        np.add.at(counts, (rows, kind[found] * 2 + quoted), 1)
    return counts


@dataclass(frozen=True)
class ToxicityModel:
    stems: tuple[str, ...]
    bias: float
    weights: tuple[float, ...]


def with_matches(docs: DataFrame, stems: list[str], *keep: str) -> DataFrame:
    """doc_id, the columns to keep, and FEATURES of each row's text."""
    table, near, reach = automaton(stems)

    def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = count_matches(batch.column("text"), table, near, reach)
            kept = [batch.column(name) for name in ("doc_id", *keep)]
            yield pa.record_batch([*kept, *map(pa.array, counts.T)], ["doc_id", *keep, *FEATURES])

    texts = docs.select(F.col("doc_id").cast("long"), *(F.col(name).cast("int") for name in keep), F.col("text").cast("string"))
    fields = [f"{name} int" for name in keep] + [f"{name} long" for name in FEATURES]
    return texts.mapInArrow(matched, ", ".join(["doc_id long", *fields]))


def learn_stems(labelled: DataFrame) -> list[str]:
    """Beginnings of words that speak for toxic = 1.

    Near copies of a document count once: texts with one label whose COPY_WORDS smallest word hashes are the same.
    """
    words = F.filter(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}]+")), lambda word: word != "")
    signature = F.slice(F.array_sort(F.transform("words", lambda word: F.xxhash64(word))), 1, COPY_WORDS)
    texts = labelled.where("text is not null").select("toxic", words.alias("words"))
    texts = texts.groupBy("toxic", signature.alias("signature")).agg(F.min("words").alias("words"))
    stems = F.array_distinct(F.flatten(F.transform("words", lambda word: F.transform(
        F.filter(F.sequence(F.lit(STEM_CHARS[0]), F.lit(STEM_CHARS[1])), lambda n: n <= F.length(word)), lambda n: F.substring(word, F.lit(1), n)
    ))))
    totals = texts.agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n")).first()
    if not totals.toxic or totals.toxic == totals.n:
        return []
    uses = texts.select("toxic", F.explode(stems).alias("stem")).groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n"))
    share, rate = F.col("toxic") / F.col("n"), totals.toxic / totals.n
    surprise = F.col("toxic") * F.log(share / rate) + F.when(share < 1, (F.col("n") - F.col("toxic")) * F.log((1 - share) / (1 - rate))).otherwise(0)
    best = uses.where((share >= LEAST_TOXIC_SHARE) & (surprise >= EVIDENCE)).select("stem", "toxic", surprise.alias("surprise")).collect()
    toxic, surprises = {row.stem: row.toxic for row in best}, {row.stem: row.surprise for row in best}
    chosen: dict[str, int] = {}
    for stem in sorted(toxic, key=lambda stem: (len(stem), stem)):  # the longest beginning that still covers nearly all uses
        shorter = next((known for known in chosen if stem.startswith(known)), None)
        if shorter is None or toxic[stem] >= 0.9 * chosen[shorter]:
            chosen.pop(shorter, None)
            chosen[stem] = toxic[stem]
    return sorted(sorted(chosen, key=lambda stem: (-surprises[stem], stem))[:MOST_STEMS])


def fit(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from documents with a label (columns doc_id and toxic, 0 or 1; NULLs are ignored).

    At most LABELLED_DOCUMENTS labels are used, chosen by a hash of doc_id. Without any, every score is 0.5 or less.
    """
    chosen = labels.where("doc_id is not null and toxic is not null").select("doc_id", "toxic").dropDuplicates(["doc_id"])
    chosen = chosen.orderBy(F.xxhash64("doc_id")).limit(LABELLED_DOCUMENTS)
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    stems = learn_stems(labelled)
    rows = np.array([tuple(row)[1:] for row in with_matches(labelled, stems, "toxic").collect()], float).reshape(-1, 1 + len(FEATURES))
    inputs = np.column_stack([np.ones(len(rows)), np.log1p(rows[:, 1:])])
    weights = np.zeros(inputs.shape[1])
    for _ in range(30):  # Newton's method with a small penalty
        odds = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (rows[:, 0] - odds) - 0.1 * weights
        weights = weights + np.linalg.solve((inputs * (odds * (1 - odds))[:, None]).T @ inputs + 0.1 * np.eye(len(weights)), slope)
    return ToxicityModel(tuple(stems), float(weights[0]), tuple(map(float, weights[1:])))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, score (0 to 1, higher: likelier toxic) and FEATURES for each row of docs (doc_id and text; others are ignored).

    NULL and empty texts have no matches and get the score of a document without any.
    """
    matched = with_matches(docs, list(model.stems))
    total = F.lit(model.bias)
    for name, weight in zip(FEATURES, model.weights):
        total = total + F.log1p(name) * F.lit(weight)
    return matched.select("doc_id", (1 / (1 + F.exp(-total))).alias("score"), *FEATURES)


def without_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of docs, with all their columns, whose text scores below one half. Only the texts go through Python."""
    small_batches(docs.sparkSession)
    table, near, reach = automaton(list(model.stems))

    def passes(texts: pa.Array) -> pa.Array:
        counts = np.log1p(count_matches(texts, table, near, reach))
        return pa.array(model.bias + counts @ np.array(model.weights) < 0)

    passes.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return docs.where(F.arrow_udf(passes, "boolean")("text"))


def is_held_out(doc_id: Column) -> Column:
    """One document in five is never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def learned_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """A model from the labels table, without the held-out documents."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~is_held_out(F.col("doc_id")))
    return fit(spark.read.parquet(f"{data_dir}/documents.parquet"), labels)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document."""
    scores = score(spark.read.parquet(f"{data_dir}/documents.parquet"), learned_model(spark, data_dir))
    held_out = F.coalesce(is_held_out(F.col("doc_id")), F.lit(False)).alias("held_out")
    return scores.select("doc_id", held_out, "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), *FEATURES)
