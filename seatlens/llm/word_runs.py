"""Periodic runs of words, such as a phrase or list that a broken page repeats over and over.

A run is a stretch of words with smallest period q (words q apart are the same), at least 2 q and RUN_WORDS long, that
can't be made longer on either side.

Only words in passages of six that their document repeats can belong to a run. These are compressed with a grammar: pairs
of neighbours that occur again are replaced by one symbol, the most frequent first, until no pair is left that does; what
remains is paired up as it stands. A run lies across the middle of exactly one of the phrases that this gives, so each
phrase is searched for runs across its middle once, however often it occurs, and what is found holds at all its places.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatlens.llm.words import hashed_words, mixed, powers, shingle_hashes, text_bytes

RUN_WORDS = 12
#: The words that are the same q further on form a stretch of at least half a run.
REPEATED_WORDS = RUN_WORDS // 2
#: Periods that are looked at together, which bounds the memory.
MOST_PERIODS = 1 << 20
_BASE = 0x9E3779B97F4A7C15


class Phrases(NamedTuple):
    """Places of phrases made of two neighbours: begin, middle, end, and a label that equal phrases share."""

    label: np.ndarray
    begin: np.ndarray
    middle: np.ndarray
    end: np.ndarray


def repeated_words(words: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Whether each word lies in a passage of REPEATED_WORDS that its row holds twice or more."""
    covered = np.zeros(len(words) + 1, np.int64)
    passages = shingle_hashes(words, REPEATED_WORDS)
    inside = np.flatnonzero(rows[: len(passages)] == rows[len(words) - len(passages) :])
    keys = mixed(passages[inside] + rows[inside].astype(np.uint64) * np.uint64(_BASE))
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    found = inside[np.unique(np.concatenate([order[1:][same], order[:-1][same]]))]
    np.add.at(covered, found, 1)
    np.add.at(covered, found + REPEATED_WORDS, -1)
    return np.cumsum(covered[:-1]) > 0


def frequent_pairs(symbols: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (symbol left[i] and the next) to replace together: those that occur again and are more frequent than the pairs they overlap."""
    _, label, count = np.unique(symbols[left] * (symbols.max() + 1) + symbols[left + 1], return_inverse=True, return_counts=True)
    order = np.lexsort((mixed(np.arange(len(count), dtype=np.uint64)), count))
    rank = np.zeros(len(count), np.int64)
    rank[order] = np.arange(1, len(count) + 1)
    rank[count == 1] = 0
    weight = np.zeros(len(symbols) + 1, np.int64)
    weight[left + 1] = rank[label]
    here = weight[left + 1]
    after = np.append(weight, 0)[left + 2]
    best = np.flatnonzero((here > 0) & (here >= weight[left]) & (here >= after))
    # Only pairs of equal symbols tie with a neighbour; of those in a row, every second one is taken.
    begins = np.append(True, np.diff(left[best]) != 1)[: len(best)]
    first = np.maximum.accumulate(np.where(begins, np.arange(len(best)), 0))
    best = best[(np.arange(len(best)) - first) % 2 == 0]
    return left[best], label[best]


def phrases(words: np.ndarray, segments: np.ndarray) -> Iterator[Phrases]:
    """All phrases of the grammar, level by level, until each segment (numbered in order) is one phrase."""
    symbols = np.unique(words, return_inverse=True)[1].astype(np.int64)
    begin, end, again = np.arange(len(words)), np.arange(1, len(words) + 1), True
    while len(left := np.flatnonzero(segments[1:] == segments[:-1])):
        chosen, label = frequent_pairs(symbols, left) if again else (left[:0], left[:0])
        if len(chosen) * 16 < len(left):  # hardly any pair occurs again
            again = False
            place = np.arange(len(segments)) - np.searchsorted(segments, segments)
            chosen = left[place[left] % 2 == 0]
            label = np.arange(len(chosen))
        yield Phrases(label, begin[chosen], begin[chosen + 1], end[chosen + 1])
        symbols[chosen] = symbols.max() + 1 + label
        end[chosen] = end[chosen + 1]
        kept = np.ones(len(symbols), bool)
        kept[chosen + 1] = False
        symbols, begin, end, segments = symbols[kept], begin[kept], end[kept], segments[kept]


class Repeats:
    """Compares stretches of a word sequence with each other."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.powers = powers(_BASE, len(words) + 1)
        self.sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(words * self.powers[: len(words)], out=self.sums[1:])
        threes = shingle_hashes(words, 3)
        self.threes = np.concatenate([threes, np.zeros(len(words) - len(threes), np.uint64)])

    def alike(self, at: np.ndarray, period: np.ndarray) -> np.ndarray:
        """Whether three words that begin or end at a place are the same a period later; five in a row around it always have such."""
        later, before = np.minimum(at + period, len(self.words) - 1), np.maximum(at - 2, 0)
        return (self.threes[at] == self.threes[later]) | (self.threes[before] == self.threes[np.minimum(before + period, len(self.words) - 1)])

    def common(self, at: np.ndarray, period: np.ndarray, most: np.ndarray, sign: int) -> np.ndarray:
        """How many words from a place on (sign 1) or before it (sign -1), at most `most`, are the same a period later."""
        length = np.zeros(len(at), np.int64)
        for bit in range(int(most.max(initial=0)).bit_length() - 1, -1, -1):
            todo = np.flatnonzero(length + (1 << bit) <= most)
            low = at[todo] + sign * length[todo] - (1 << bit) * (sign < 0)
            high, shift = low + (1 << bit), period[todo]
            here, there = self.sums[high] - self.sums[low], self.sums[high + shift] - self.sums[low + shift]
            length[todo[here * self.powers[shift] == there]] += 1 << bit
        return length

    def across(self, begin: np.ndarray, middle: np.ndarray, end: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Runs across the middle of phrases, cut off at their ends: phrase, begin, end, period.

        The words of such a run that are the same a period later include the last before the middle or the one a period
        before the middle.
        """
        for from_left in (True, False):
            counts = np.minimum(end - middle if from_left else middle - begin, (end - begin) // 2)
            edges = np.append(0, np.cumsum(counts))
            for low in range(0, int(edges[-1]), MOST_PERIODS):
                number = np.arange(low, min(low + MOST_PERIODS, int(edges[-1])))
                phrase = np.searchsorted(edges, number, "right") - 1
                period = number - edges[phrase] + 1
                at = middle[phrase] - (1 if from_left else period)
                found = self.alike(at, period)
                phrase, period, at = phrase[found], period[found], at[found]
                back = self.common(at, period, at - begin[phrase], -1)
                ahead = self.common(at, period, end[phrase] - period - at, 1)
                long = back + ahead >= np.maximum(period, RUN_WORDS - period)
                long &= ahead > 0
                yield phrase[long], (at - back)[long], (at + ahead + period)[long], period[long]


def find_runs(words: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin, end and period of each run in the word hashes of consecutive rows, by begin and period."""
    places = np.flatnonzero(repeated_words(words, rows))
    none = np.zeros(0, np.int64)
    if not len(places):
        return none, none, none
    breaks = (np.diff(places) > 1) | (np.diff(rows[places]) > 0)
    segments = np.append(0, np.cumsum(breaks))
    long = np.bincount(segments)[segments] >= RUN_WORDS
    places, segments = places[long], segments[long]
    if not len(places):
        return none, none, none
    text = words[places]
    repeats = Repeats(text)
    first, last = np.searchsorted(segments, segments), np.searchsorted(segments, segments, "right")
    runs = [(none, none, none)]
    for level in phrases(text, segments):
        level = Phrases(*[column[level.end - level.begin >= RUN_WORDS] for column in level])
        order = np.argsort(level.label, kind="stable")
        _, one, copies = np.unique(level.label[order], return_index=True, return_counts=True)
        shown = order[one]
        for phrase, begin, end, period in repeats.across(level.begin[shown], level.middle[shown], level.end[shown]):
            number = np.repeat(np.arange(len(phrase)), copies[phrase])
            copy = np.arange(len(number)) - np.repeat(np.cumsum(copies[phrase]) - copies[phrase], copies[phrase])
            shift = level.begin[order[one[phrase[number]] + copy]] - level.begin[shown[phrase[number]]]
            begin, end, period = begin[number] + shift, end[number] + shift, period[number]
            # A run that goes on beyond the phrase is found whole in the phrase around it.
            whole = (begin == first[begin]) | (text[begin - 1] != text[begin - 1 + period])
            whole &= (end == last[begin]) | (text[np.minimum(end, len(text) - 1)] != text[end - period])
            runs.append((begin[whole], end[whole], period[whole]))
    begin, end, period = map(np.concatenate, zip(*runs))
    order = np.lexsort((period, end, begin))  # the smallest period of each stretch comes first
    begin, end, period = begin[order], end[order], period[order]
    fresh = np.append(True, (np.diff(begin) != 0) | (np.diff(end) != 0))[: len(begin)]
    begin, end, period = begin[fresh], end[fresh], period[fresh]
    order = np.lexsort((period, begin))
    return places[begin[order]], places[end[order] - 1] + 1, period[order]


RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def documents_with_runs(docs: DataFrame) -> DataFrame:
    """doc_id, runs and collapsed for every row of docs (doc_id and text; other columns are ignored).

    runs: start (number of the first word), length and period of each run, by start and period. collapsed: the text's
    words joined by one space, without those that a run repeats (all but its first `period` words). Words are parted by
    ASCII white space. A NULL or empty text has no runs and an empty collapsed text; repeated rows and NULL ids stay.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, edges = text_bytes(batch.column("text"))
            for piece in hashed_words(batch.column("text")):
                begin, end, period = find_runs(piece.hashes, piece.rows)
                starts = piece.starts()
                row = piece.rows[begin] - piece.first
                repeated = np.zeros(len(piece.hashes) + 1, np.int64)
                np.add.at(repeated, begin + period, 1)
                np.add.at(repeated, end, -1)
                kept, shortened = np.cumsum(repeated[:-1]) == 0, set(row.tolist())
                texts = []
                for number, (low, high) in enumerate(zip(edges[piece.first : piece.last], edges[piece.first + 1 : piece.last + 1])):
                    words = data[low:high].tobytes().split()
                    if number in shortened:
                        words = [words[place] for place in np.flatnonzero(kept[starts[number] : starts[number + 1]]).tolist()]
                    texts.append(b" ".join(words))
                runs = pa.StructArray.from_arrays([pa.array(begin - starts[row]), pa.array(end - begin), pa.array(period)], fields=list(RUN))
                lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(len(starts))), pa.int32()), runs)
                ids = batch.column("doc_id").slice(piece.first, piece.last - piece.first)
                yield pa.record_batch([ids, lists, pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "runs", "collapsed"])

    schema = "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(search, schema)


def run_summary(docs: DataFrame) -> DataFrame:
    """Per document: the number of runs, its longest one (the first of several) and digests of all runs and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda run: F.struct(run["length"].alias("length"), (-run["start"]).alias("start"), (-run["period"]).alias("period"))))
    lines = F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    found = documents_with_runs(docs).withColumn("longest", longest)
    length, period = F.col("longest.length"), -F.col("longest.period")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), length.alias("length"),
        period.alias("period"), F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
