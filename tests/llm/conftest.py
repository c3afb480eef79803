from __future__ import annotations

import os
import random

import pytest

SCHEMA = "doc_id long, text string, lang string, rank int, start string"


@pytest.fixture(scope="session")
def vocabulary():
    """Path of a tokenizer file by name."""
    return lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)


def invented_text(seed: int, words: int) -> str:
    """Made-up prose for the tests."""
    pick = random.Random(seed)
    parts = ["lo", "ra", "mi", "ten", "sol", "vé", "ka"]
    return " ".join("".join(pick.choices(parts, k=pick.randint(1, 4))) + pick.choice(["", "", "", ",", ".\nThen"]) for _ in range(words))


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    """Made-up texts with unusual content: null, empty, blank, long, repeated, signs and rare white space."""
    return [None, "", " \n\t ", "x", "a  b\n\n c", "\t\n\n b", "don't, I'll. 's", "é́ ΣΑΣ İi", "<|endoftext|> 12,345.6",
            "\x1c x\x1dy z", "漢字かな,。 end", "same text twice here now", "same text twice here now",
            "y" * 3000, invented_text(1, 9000), *(invented_text(i, 20 * i) for i in range(2, 30))]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """The odd texts as a table with further columns whose names the operators use themselves."""
    rows = [(i, t, None, 1, "s") for i, t in enumerate(odd_texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
