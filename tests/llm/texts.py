"""Data generators for the corpus tests. All text, including abusive and junk text, is synthetic."""

import random
import re
import string

from pyspark.sql.functions import create_map, lit

SCHEMA = "doc_id long, text string, source string"
SYLLABLES = "ba ke li mo nu ré sa ti vo zu the an".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "  Two   WORDS\n",
    "no break and　other\x1cspaces   x  y\u0085 z",
    "Ünïcödé İß 漢字 \U0001f600\U0001f600 é nul\x00here",
    "same line\n\n \nsame line\r\nsame line\n#*$%&|<> it's 3.5, ok.",
]
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = """
    doc row_key row key range run content score kept keep_id size start spans tokens ids decoded
    fingerprint keeper words n_words count label draw copy _salt a.b
""".split()


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text):
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def generate_words(seed, count):
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def prose(seed, count=60):
    words = generate_words(seed, count)
    return "\n".join(
        " ".join(words[n : n + 12]).capitalize() + "." for n in range(0, count, 12)
    )


def abusive(seed, count=80):
    """Generate text with three insults, either English words or variants of a synthetic stem."""
    rng = random.Random(seed)
    words = generate_words(seed, count)
    insults = (
        ["idiot", "moron", "scum"]
        if seed % 2
        else [f"grolk{suffix}" for suffix in SYLLABLES]
    )
    for index in rng.sample(range(count), 3):
        words[index] = rng.choice(insults)
    return " ".join(words)


def junk(seed, count=60):
    words = generate_words(seed, count)
    styles = (
        " | ".join(words),
        " ".join(f"{word.upper()}!!" for word in words),
        " ".join(f"{word}###" for word in words),
        " ".join(f"{word} {word}" for word in words),
    )
    return styles[seed % len(styles)]


def make_edge_case_rows():
    """Build rows with unusual and very long texts, nulls in each column, duplicate IDs and rows."""
    shared_text = prose(1)
    texts = [*EDGE_CASE_TEXTS, prose(2, 30_000), "x" * 5_000, shared_text]
    rows = [
        (doc_id, text, ["a", "b", None][doc_id % 3])
        for doc_id, text in enumerate(texts)
    ]
    rows += [(None, shared_text, "a"), (None, None, None), (None, prose(3), "b")]
    return [*rows, (50, prose(4), "a"), (50, prose(5), "a"), *[(-7, prose(6), "b")] * 2]


def make_docs_df(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def make_numbered_docs_df(spark, texts):
    return make_docs_df(
        spark, [(doc_id, text, "a") for doc_id, text in enumerate(texts)]
    )


def labels(spark, values):
    return spark.createDataFrame(list(enumerate(values)), "doc_id long, label int")


def add_conflicting_columns(docs):
    return docs.withColumns(
        {name: create_map(lit("k"), lit(1)) for name in CONFLICTING_COLUMN_NAMES}
    )
