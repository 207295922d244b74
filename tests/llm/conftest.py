import os

import pytest

# Rows made up for the tests: copies, near copies, blanks, nulls and odd signs.
PROSE = "the quick brown fox jumps over the lazy dog while seven small birds watch it from a tall green tree near the river"
TEXTS = [
    PROSE,
    PROSE.upper(),
    PROSE.replace(" ", "\n"),
    PROSE + " today",
    " ".join(reversed(PROSE.split())),
    None,
    "",
    " \t\n",
    "word",
    "two words",
    "It's 2024, isn't it?  They'll say \"'s\" ''s 's\n's don'ts; we've won 100%\r\n\r\n  end  ",
    "Été été ΟΣ İstanbul 한국어 日本語 \U0001f600\U0001f600 ไทย",
    "stop<|endoftext|>go <|startoftext|> <|endoftext|>",
    "a" * 5000,
    "\x00\x01\x1c\x85 control\x7f signs \U0010ffff here's",
    "12345 678 ½ ٣",
]


@pytest.fixture(scope="session")
def docs(spark):
    """``TEXTS`` twice over in three sources, with columns whose names an
    operator might use itself."""
    rows = [
        (i, text, "en" if i % 2 else None, [None, "b", "a"][i % 3], i, "x", i)
        for i, text in enumerate([*TEXTS, *TEXTS])
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, copies string, size long").repartition(3)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.where("false")


@pytest.fixture(scope="session")
def tokenizers_dir() -> str:
    return os.environ["TOKENIZER_DIR"]
