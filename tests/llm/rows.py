"""Small document tables for the tests of the corpus operators; all texts are made up."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, source=None):
    """A documents table with ids from 0 in the order of `texts`."""
    rows = [(i, t, "en", source[i] if source else f"s{i % 3}", None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts():
    """Null, empty, blank, very short, very long, non-ASCII and repeated texts."""
    rnd = random.Random(5)
    long = " ".join(rnd.choice(["alpha", "Beta,", "gamma", "délta.", "42", "it's"]) for _ in range(30_000))
    return [None, "", "  \n ", "x", "Grüße, ÉCOLE № 5!", "a b c \U0001F600 d\te", "same text here", "same text here", long]
