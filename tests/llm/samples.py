"""Small made-up documents for the tests, odd rows included."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, score string, part long"


def words(seed, n, vocabulary=400):
    pick = random.Random(seed)
    return [f"w{pick.randrange(vocabulary)}" for _ in range(n)]


def documents(spark):
    """Near and exact copies, ties, a repeated row, nulls, texts without words, a very long text, and extra
    columns whose names operators use themselves."""
    base = words(1, 120)
    near = [base[:i] + ["changed"] + base[i + 1:] for i in (0, 50, 119)]
    texts = [" ".join(base), "\n".join(base), *(" ".join(n) for n in near), None, "", " \t\n", "two words", "Two  WORDS",
             " ".join(words(2, 60_000)), "12 34 !!", "é ß 中文 text", " ".join(words(3, 90)), " ".join(words(4, 90) + words(3, 40))]
    rows = [(i, t, "en" if i % 2 else None, ["b", "a", None][i % 3], "x", i) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0]], SCHEMA)
