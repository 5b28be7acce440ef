"""Secrets in documents: fixed patterns, and literals that source or configuration text assigns to sensitive names.

Texts that mention a sensitive name are read as a sequence of assignments (``name = "literal"``, ``name: literal``,
``name => 'a' + 'b'``). A name that stands for an earlier literal passes it on, so a key kept in a constant with a
harmless name is found when it is assigned to ``auth_token``. A literal counts as a secret by the name it reaches and by its form.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Patterns, each with the group whose length counts and its least length.
PATTERNS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
LITERAL = "literal"
KINDS = (*PATTERNS, LITERAL)

#: How surely a name means a secret, by the words in it.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 0.9, "secret": 1.0, "token": 0.8, "apikey": 1.0, "api_key": 1.0,
    "access_key": 1.0, "private_key": 1.0, "credential": 0.9, "auth": 0.6, "bearer": 0.8, "connection_string": 0.7,
}
SENSITIVE_NAME = re.compile("|".join(name.replace("_", "[_-]?") for name in SENSITIVE), re.I | re.A)
#: Values that stand in for a secret.
PLACEHOLDER = re.compile(r"(?i)change_?me|example|placeholder|your[_-]|<.*>|\$\{|\{\{|x{4,}|\*{3,}|(none|null|true|false|todo)$")
_VALUE = r"""(?:"(?:[^"\\\n]|\\.)*+"|'(?:[^'\\\n]|\\.)*+'|[A-Za-z0-9_./-][A-Za-z0-9_.+/=-]*)"""
#: A name is read from its beginning only and never given back, so a long text without breaks is passed once.
ASSIGNMENT = re.compile(rf"""(?<![\w.-])[0-9.-]*+([A-Za-z_][\w.-]*+)["']?[ \t]*(?::=|=>|[:=])[ \t]*({_VALUE}(?:[ \t]*\+[ \t]*{_VALUE})*)""", re.A)
VALUE = re.compile(_VALUE)
#: A literal is reported from this score on, which is 0 to 1.
LEAST_SCORE = 0.5

Span = tuple[str, int, int]


def name_score(name: str) -> float:
    return max((SENSITIVE.get(m[0].lower().replace("-", "_"), 0.8) for m in SENSITIVE_NAME.finditer(name)), default=0.0)


def literal_score(value: str) -> float:
    """Near 1 for long, varied literals with digits; 0 for short ones, placeholders and plain words."""
    if len(value) < 8 or PLACEHOLDER.search(value) or " " in value or value.isalpha() and value in (value.lower(), value.capitalize()):
        return 0.0
    entropy = -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values())
    kinds = sum(bool(re.search(kind, value)) for kind in ("[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9]"))
    return min(1.0, entropy / 3.5) * (0.5 + 0.25 * min(kinds, 3) - 0.25)


def assigned_literals(text: str) -> Iterator[tuple[str, str, list[tuple[int, int]]]]:
    """Names with the literal each receives, directly or from constants, and the places that it is written at."""
    constants: dict[str, tuple[str, list[tuple[int, int]]]] = {}
    for found in ASSIGNMENT.finditer(text):
        value, places = "", []
        for part in VALUE.finditer(text, *found.span(2)):
            quoted = part[0][0] in "\"'"
            known = None if quoted else constants.get(part[0])
            literal = part[0][1:-1] if quoted else part[0]
            value += known[0] if known else literal
            places += known[1] if known else [(part.start() + quoted, part.end() - quoted)]
        constants[found[1]] = value, places
        yield found[1], value, places


def find_secrets(text: str) -> list[Span]:
    """(kind, start, end) by start, then kind as in KINDS; a literal that overlaps a pattern's span isn't added."""
    spans = [(kind, *m.span()) for kind, (pattern, group, least) in PATTERNS.items() for m in pattern.finditer(text) if len(m[group]) >= least]
    if SENSITIVE_NAME.search(text):
        literals = {place for name, value, places in assigned_literals(text) if name_score(name) * literal_score(value) >= LEAST_SCORE for place in places}
        taken = sorted(span[1:] for span in spans)
        spans += [(LITERAL, *place) for place in literals if place[0] < place[1] and not any(a < place[1] and place[0] < b for a, b in taken)]
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def scan_secrets(docs: DataFrame) -> DataFrame:
    """doc_id and the spans (kind, start, end in code points, end exclusive) of the secrets in each row's text.

    docs: doc_id and text; other columns are ignored. NULL and empty texts have none.
    """

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "end"), span)) for span in find_secrets(text.as_py() or "")] for text in batch.column("text")]
            yield pa.record_batch([batch.column("doc_id"), pa.array(spans, kind)], ["doc_id", "spans"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(scanned, "doc_id long, spans array<struct<kind: string, start: long, end: long>>")


def spans_text(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, digest and places of the secrets in every document."""
    found = scan_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"))
    count = lambda kind: F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda span: span["kind"] != LITERAL)
    return found.select(
        "doc_id", *map(count, PATTERNS), F.sha2(spans_text(base).cast("binary"), 256).alias("base_sha256"), spans_text(F.col("spans")).alias("spans"), count(LITERAL)
    )
