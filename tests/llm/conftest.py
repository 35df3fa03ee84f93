import os

import pytest

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, kept boolean, row string, print int"

# Made-up texts: white-space variants, repeats, marks, other scripts and a very long one.
TEXTS = [
    "One  two\tthree four", "One two three four", "one two three FOUR", None, "", " \n ", "a", "a", "word " * 40,
    "Straße naïve café 東京 Привет мир", "line one\nline one\n\nline two\nline one", "<|endoftext|> inside text",
    " ".join(f"w{i} x{i * 7 % 13}" for i in range(6000)), "no-break space and \x1c separator", "0123 4567 !!! ### $$$",
]


@pytest.fixture(scope="session")
def odd_rows():
    """Rows with nulls in every column, repeated rows, equal texts and columns that operators use inside."""
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 2}" if i % 5 else None, i, bool(i % 2), "r", i) for i, t in enumerate(TEXTS)]
    return [*rows, rows[0], rows[8], (None, "no id", None, None, None, None, None, None), (None, "no id", "fr", "s1", 1, True, "r", 2),
            (90, "One two three four", "en", "s1", 1, True, "r", 1)]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, DOCUMENT).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCUMENT)


@pytest.fixture(scope="session")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
