"""Made-up documents with everything that may go wrong in a table."""

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, ids string, digest string, n long, start int, gram string"


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("ab cd ef gh ij kl mno pqr stu".split()) for _ in range(pick.randint(1, 5))) for _ in range(words))


def with_columns(rows):
    return [(k, text, None, "s", None, "x", "y", 1, 2, "z") for k, text in rows]


@pytest.fixture(scope="session")
def texts():
    """Texts by id: null, empty, blank, tiny, very long, equal, near and odd ones."""
    base = prose(1, 200)
    near = base.split()
    near[100] = "changed"
    return {0: None, 1: "", 2: " \n\t ", 3: "one", 4: base, 5: base, 6: " ".join(near), 7: prose(2, 20_000), 8: "naïve 漢字  😀\x00 end\n\n",
            9: prose(3, 60) + " " + base[:300], 10: "same line here\n" * 30, 11: prose(4, 80), 12: 'made-up Token = "0123456789abcdef01234567" ' + prose(5, 50)}


@pytest.fixture(scope="session")
def docs(spark, texts):
    return spark.createDataFrame(with_columns(texts.items()), SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def odd_docs(spark, texts):
    """The same documents with a repeated row and a row without an id."""
    return spark.createDataFrame(with_columns([*texts.items(), (4, texts[4]), (None, "no id " * 40), (None, None)]), SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
