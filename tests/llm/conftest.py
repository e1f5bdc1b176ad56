import random

import pytest

SCHEMA = "text string, doc_id long, score double, bucket string, pack string"


def made_up_texts() -> list[str | None]:
    """Invented texts: copies, near copies, shared passages, blanks, odd characters and one long text."""
    rng = random.Random(5)
    words = ["".join(rng.choice("aeionrstl") for _ in range(rng.randint(2, 8))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    passage = prose(40)
    texts = [prose(rng.randint(5, 200)) for _ in range(60)]
    texts += [f"{prose(20)} {passage} {prose(20)}" for _ in range(8)]
    texts += [texts[3], texts[3].replace(" ", "\t\n", 4), texts[4], texts[4] + " extra", texts[5].upper()]
    texts += [None, "", "   ", "\n", "a", "a", "é́ ñ 漢字 😀", "don't \x1c stop <|endoftext|> x", "a" * 300, "a" * 120]
    return [*texts, prose(20_000)]


@pytest.fixture(scope="session")
def texts():
    return made_up_texts()


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with ids that leave gaps, and with columns named like the operators' own."""
    rows = [(text, i * 3, 0.5, "x", "y") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
