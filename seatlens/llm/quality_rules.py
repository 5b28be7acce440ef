"""Quality rules for documents: repetition rules, and how well a public vocabulary fits the text.

Text of the kind a vocabulary was made for is cut into few, varied tokens. Noise, tables, shouting or boilerplate
change the characters per token, the share of tokens that stand for single bytes, and the entropy of the tokens. What is
usual depends on the language and, for the entropy, on the length of a text. The bands outside which a document is
rejected are fixed, so the verdict on a document doesn't depend on the others in its table.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from seatlens.llm.tokens import vocabulary
from seatlens.llm.words import hashed_words, mixed, shingle_hashes

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
REPEAT_WORDS = 8
#: Longer texts are encoded in parts of so many characters.
PART_CHARS = 100_000


class Band(NamedTuple):
    """What is usual: least characters per token, largest share of byte tokens, and the entropy that long texts reach at least."""

    chars_per_token: float
    byte_share: float
    entropy: float


#: Bands by language, for the vocabulary piece_bpe_32k. Set from samples of manual pages and program messages (150 to
#: 40,000 characters) in the languages named. OTHER_BAND also suits scripts that the vocabulary spells in bytes.
BANDS = {
    ("da", "de", "en", "es", "fr", "it", "nl", "pt", "sv"): Band(1.5, 0.3, 6.3),
    ("cs", "fi", "hu", "id", "pl", "ro", "ru", "tr", "uk"): Band(1.3, 0.3, 6.3),
    ("ja", "ko", "vi"): Band(0.6, 0.3, 4.7),
}
OTHER_BAND = Band(0.3, 1.0, 3.2)
#: Prose of any language has fewer characters per token, and less entropy.
MOST_CHARS_PER_TOKEN, MOST_ENTROPY = 5.5, 10.5
#: A text of n tokens needs an entropy of ENTROPY_SLOPE * log2(n) + ENTROPY_START, up to that of its band.
ENTROPY_SLOPE, ENTROPY_START = 0.6, 0.7
MEASURES = ("chars_per_token", "byte_share", "token_entropy")

SCHEMA = (
    "doc_id long, lang string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_tokens long, chars_per_token double, byte_share double, token_entropy double"
)


@functools.cache
def _model(path: str) -> tuple[SentencePieceProcessor, np.ndarray]:
    model = SentencePieceProcessor(model_file=path)
    return model, np.array([model.is_byte(i) for i in range(model.get_piece_size())])


def token_measures(text: str, path: str) -> tuple[int, float | None, float | None, float | None]:
    """Tokens, characters per token, share of byte tokens, and entropy of the tokens in bits; None without tokens."""
    model, is_byte = _model(path)
    uses = np.zeros(len(is_byte), np.int64)
    for start in range(0, len(text), PART_CHARS):
        uses += np.bincount(model.encode(text[start : start + PART_CHARS]), minlength=len(uses))
    total = int(uses.sum())
    if not total:
        return 0, None, None, None
    share = uses[uses > 0] / total
    return total, sum(map(len, text.split())) / total, float(uses[is_byte].sum() / total), float(-(share * np.log2(share)).sum())


def repeated_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each text: its words, and those inside windows of REPEAT_WORDS words that it holds more than once."""
    n_words, n_repeated = np.zeros(len(column), np.int64), np.zeros(len(column), np.int64)
    for words in hashed_words(column):
        n_words[words.first : words.last] = np.diff(words.starts())
        windows = shingle_hashes(words.hashes, REPEAT_WORDS)
        inside = np.flatnonzero(words.rows[: len(windows)] == words.rows[REPEAT_WORDS - 1 :][: len(windows)])
        keys = windows[inside] ^ mixed(words.rows[inside].astype(np.uint64) + np.uint64(1))
        order = np.argsort(keys)
        same = keys[order][1:] == keys[order][:-1]
        again = np.append(same, False) | np.insert(same, 0, False) if len(keys) else np.zeros(0, bool)
        change = np.zeros(len(words.hashes) + 1, np.int64)
        change[inside[order[again]]] += 1
        change[inside[order[again]] + REPEAT_WORDS] -= 1
        covered = words.rows[np.cumsum(change[:-1]) > 0]
        n_repeated[words.first : words.last] = np.bincount(covered - words.first, minlength=words.last - words.first)
    return n_words, n_repeated


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return len(lines) - len(set(lines))


def measure(docs: DataFrame, model: str) -> DataFrame:
    """Counts and vocabulary measures of each document.

    docs: doc_id, text and lang; other columns are ignored. One row comes back for each row. A NULL text counts as empty and
    has no vocabulary measures (NULL). model: path of a sentencepiece file.
    """

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_repeated = repeated_words(batch.column("text"))
            rows = []
            for value in batch.column("text"):
                text = value.as_py() or ""
                symbols = sum(map(text.count, SYMBOLS))
                rows.append((len(text) - sum(map(text.count, SPACES)), symbols, repeated_lines(text), *token_measures(text, model)))
            chars, symbols, lines, *tokens = zip(*rows) if rows else [()] * 7
            kinds = [pa.int64()] * 5 + [pa.int64()] + [pa.float64()] * 3
            columns = [n_words, chars, symbols, lines, n_repeated, *tokens]
            yield pa.record_batch(
                [batch.column("doc_id"), batch.column("lang"), *(pa.array(c, kind) for c, kind in zip(columns, kinds))],
                ["doc_id", "lang", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_tokens", *MEASURES],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"), F.col("text").cast("string")).mapInArrow(measured, SCHEMA)


def fails_repetition(n_words: Column, n_repeat_words: Column) -> Column:
    """Fewer than 20 words, or more than 30 % of them in repeated windows."""
    return (n_words < 20) | (n_repeat_words * 100 > n_words * 30)


def judge(measures: DataFrame) -> DataFrame:
    """Adds base_failed, out_of_band (names of the measures that are) and kept to the rows of measure().

    A document is kept if it passes the repetition rules and no vocabulary measure is out of the band of its language. Of a
    code like pt-BR the first part counts; NULL and languages not in BANDS have OTHER_BAND.
    """
    language = F.lower(F.regexp_extract("lang", "^[A-Za-z]+", 0))

    def limit(name: str) -> Column:
        value = F.lit(getattr(OTHER_BAND, name))
        for languages, band in BANDS.items():
            value = F.when(language.isin(*languages), getattr(band, name)).otherwise(value)
        return value

    least_entropy = F.least(F.log2("n_tokens") * ENTROPY_SLOPE + ENTROPY_START, limit("entropy"))
    outside = {
        "chars_per_token": ~F.col("chars_per_token").between(limit("chars_per_token"), MOST_CHARS_PER_TOKEN),
        "byte_share": F.col("byte_share") > limit("byte_share"),
        "token_entropy": ~F.col("token_entropy").between(least_entropy, MOST_ENTROPY),
    }
    return measures.withColumns({
        "base_failed": fails_repetition(F.col("n_words"), F.col("n_repeat_words")),
        "out_of_band": F.array_compact(F.array(*(F.when(outside[name], F.lit(name)) for name in MEASURES))),
    }).withColumn("kept", ~F.col("base_failed") & (F.size("out_of_band") == 0))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict for every document."""
    judged = judge(measure(spark.read.parquet(f"{data_dir}/documents.parquet"), vocabulary("piece_bpe_32k.model")))
    counts = ["word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", "n_words", *counts, "base_failed", "kept", "out_of_band", *MEASURES)
