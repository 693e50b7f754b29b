import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_file():
    """Path of a tokenizer file by name."""
    return lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up rows: null, empty, blank, marked, repeated, mixed-script and very long texts, with clashing extra columns."""
    texts = [
        None, "", "   ", "a  b   c \n\n d", "end<|endoftext|> and on", "aaaaaaaaaaaaaaa bananananana", "héllo wörld, it's 42!",
        "日本語のテキスト ՘ 😀 é İSTANBUL ΣΑΣ", "x \t y z  \x1c q", "token " * 40_000, "same text here", "same text here",
    ]
    rows = [(number, text, "clash", -1, b"clash", 0) for number, text in enumerate(texts)]
    rows += [(None, "a row without an id", None, None, None, None), (3, "another row with an id seen before", "", 1, b"", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, n_tokens int, ids binary, part int").repartition(3)
