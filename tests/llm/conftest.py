import pytest


@pytest.fixture(scope="session")
def texts():
    """Odd texts made up for the tests, by id; a null, an empty one, repeats,
    white space of every kind, and words that occur only in part."""
    long = " ".join(f"w{i % 977}x{i // 977}" for i in range(30_000))
    near = " ".join(f"word{i}" for i in range(400))
    return [
        (1, None), (2, ""), (3, " \t\n\r\x0b\x0c "), (4, "one"), (5, "One TWO"), (6, "one two"),
        (7, near), (8, near + " end"), (9, near), (10, near.upper()), (11, "a b c " * 60),
        (12, "Über   café x \U0001f600 İ"), (13, long), (14, long + " more"),
        (15, "x\ny\nx\n\n \nx y z x y z x\ny"), (9, near), (None, "no id here"),
    ]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The odd texts with extra columns named like results."""
    rows = [(i, t, "en", f"src{n % 3}", 7, 8, 9) for n, (i, t) in enumerate(texts)]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_words int, quality int, bits int")


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.where("false")
