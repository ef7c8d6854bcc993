"""Small documents that the tests share; all of their text is made up."""

import random

import pytest

SCHEMA = "doc_id bigint, text string, source string, kept string, digest int"


def made_up_texts() -> list[str | None]:
    """Short, long, empty, null and repeated texts, near copies, and shared lines."""
    rng = random.Random(7)
    words = [f"w{n}" for n in range(400)]

    def prose(n):
        return " ".join(rng.choice(words) for _ in range(n))

    notice = "This notice stands in many documents, word for word, always."
    texts = [None, "", " \t\n", "one", "One  TWO", "one two", "a b c d e", "A b c\nd e", "é" * 50, "x" * 5000]
    for size in (6, 9, 30, 120, 170, 300, 900):
        base = prose(size)
        texts += [base, base, base.upper(), base + " ", base.replace(" ", "\n", 1)]
        for changes in (1, 2, 5, 9):
            near = base.split()
            for _ in range(changes):
                near[rng.randrange(size)] = rng.choice(words)
            texts.append(" ".join(near))
    texts += [f"{prose(20)}\n  {notice}\t\n{prose(5)}\n{notice.upper()}" for _ in range(7)]
    texts.append(prose(20_000))
    return texts


@pytest.fixture(scope="session")
def docs(spark):
    """The texts with columns whose names operators use inside."""
    texts = made_up_texts()
    rows = [(3 * n % len(texts) if len(texts) % 3 else n, t, f"s{n % 3}" if n % 4 else None, "x", n) for n, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Repeated rows, repeated ids with other texts, and nulls in every column."""
    rows = [(1, "a b c d e f", "s", None, 1), (1, "a b c d e f", "s", None, 1), (1, "other", None, None, None),
            (2, None, None, None, None), (2, None, None, None, None), (None, "a b c d e f", None, None, None),
            (None, None, None, None, None), (3, "A b c\td e  f", "s", "x", 0)]
    return spark.createDataFrame(rows, SCHEMA)
