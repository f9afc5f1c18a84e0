import pytest

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, score string, "
          "words string, digest string, label string")


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a documents table from texts or (id, text) pairs, with further columns whose names
    operators use themselves."""
    def made(texts):
        pairs = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
        rows = [(i, t, "en" if i is None or i % 2 else None, "web", len(t) if t else None, "s", "w", "d", "l")
                for i, t in pairs]
        return spark.createDataFrame(rows, SCHEMA)
    return made


@pytest.fixture(scope="session")
def prose():
    """Texts of made-up words, the same for the same seed."""
    import random

    def made(seed, count):
        rng = random.Random(seed)
        return " ".join("".join(rng.choice(["an", "er", "tho", "li", "ue", "ó", "mar"])
                                for _ in range(rng.randint(1, 4))) for _ in range(count))
    return made
