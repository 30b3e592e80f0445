"""Synthetic documents for testing the corpus operators."""

import random
import re
import string

from pyspark.sql.functions import create_map, lit

from trackpulse.sources.inputs import create_small_dataframe

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two  Words ",
    "ÉTÉ été İstanbul\u00a0no\u2003break \x1c \x00 😀😀 e\u0301 日本語のテキスト",
    "it's <|endoftext|> they'll  12345\r\n\r\n\tend\n",
    "same " * 40,
]

# Column names that the operators use internally.
_INTERNAL_COLUMN_NAMES = (
    "row rank text_hash number place range start count group words lines position spans edit "
    "found parsed fingerprint key_0 length digest size root parent"
).split()
_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed, num_words, vocabulary=5_000, line_words=None):
    """Generate text from random synthetic words, so that different seeds share no word spans."""
    rng = random.Random(seed)
    words = [_make_word(rng.randrange(vocabulary)) for _ in range(num_words)]
    step = line_words or max(num_words, 1)
    return "\n".join(" ".join(words[i : i + step]) for i in range(0, num_words, step))


def words_of(text, lower=False):
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").translate(_ASCII_LOWER_TABLE if lower else {}),
    )


def documents(spark, texts, ids=None, groups=None):
    """Build a documents DataFrame, by default with IDs from 0 and a single language and source."""
    ids, groups = ids or range(len(texts)), groups or [("en", "web")] * len(texts)
    rows = [
        (doc_id, text, *group, None if text is None else len(text))
        for doc_id, text, group in zip(ids, texts, groups, strict=True)
    ]
    return create_small_dataframe(spark, rows, DOCUMENTS_SCHEMA)


def with_conflicting_columns(df, *extra_names):
    """Add columns that collide with internal names, a dotted column and an unhashable map column."""
    conflicting_columns = dict.fromkeys(
        [*_INTERNAL_COLUMN_NAMES, "a.b", *extra_names], lit("mine")
    )
    return df.withColumns({**conflicting_columns, "tags": create_map(lit("k"), lit(1))})


def _make_word(word_id):
    return "".join(
        "ka to mi re su na lo pe di vu".split()[int(digit)] for digit in str(word_id)
    )
