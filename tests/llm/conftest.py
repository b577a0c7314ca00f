import random

import pytest

WORDS = "stone river light under green seven maple quiet north early sugar table window paper cloud engine market forest bridge copper".split()


def prose(seed: int, n: int) -> str:
    """Made-up text of ``n`` words in lines of ten."""
    rng = random.Random(seed)
    words = [rng.choice(WORDS) + rng.choice(["", "", "s", "er"]) + str(rng.randrange(50)) for _ in range(n)]
    return "\n".join(" ".join(words[i : i + 10]) for i in range(0, n, 10))


def odd_texts() -> list[str | None]:
    """Null, empty, blank, very long, repeated, copied, nearly copied and self-repeating texts."""
    base = prose(1, 200)
    near = base.split(" ")
    near[100] = "changed"
    return [
        None, "", " \t\n", "one", "two words", base, base, " ".join(near), prose(2, 400), prose(3, 60) + "\n" + base, prose(2, 6000),
        "again " * 90, "a b " * 40, "x" * 5000, "é ü 😀 " * 30, prose(5, 60) + "\r\n\x0b\f" + prose(6, 60), base.upper(),
    ]


@pytest.fixture(scope="session")
def texts():
    return dict(enumerate(odd_texts()))


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts as documents, with extra columns whose names the operators use themselves."""
    rows = [(i, t, None if i % 3 else "host", "mine", 7) for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, pairs string, n_words int")
