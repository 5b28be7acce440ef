"""Small made-up corpora with the odd rows that every corpus operator must stand."""

import random

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def sentences(count, seed, vocabulary=40, words=(1, 12)):
    """Made-up lines of random words, so that some words, pairs and lines are frequent."""
    rng = random.Random(seed)
    pick = lambda: f"w{min(rng.randrange(vocabulary), rng.randrange(vocabulary))}"
    return [" ".join(pick() for _ in range(rng.randint(*words))) for _ in range(count)]


def odd_texts():
    """NULL, empty, blank, non-ASCII, many kinds of white space, no separator at all, and a very long text."""
    return [None, "", " ", "\n\n", "é", "a\tb\x0bc\rd\u00a0e\u2003f\x1cg", "x" * 5000, "Ünï CÖDE ſ K 字 字字 😀 'S don't", "a  b \n c\n\n", " ".join(sentences(400, 9))]


def as_rows(texts, first_id=0):
    return [(first_id + i, text, "en", f"src{i % 3}", None if text is None else len(text)) for i, text in enumerate(texts)]


def documents(spark, texts, first_id=0):
    return spark.createDataFrame(as_rows(texts, first_id), DOCUMENTS).repartition(3)
