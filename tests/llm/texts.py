"""Small document tables for the tests; all texts are made up."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, id string, row int, content string"


def odd_documents(spark, seed=1):
    """Nulls in every column, empty and long texts, copies, repeated rows and ids, clashing column names."""
    rng = random.Random(seed)
    words = [f"{a}{b}" for a in ("al", "bor", "cén", "DU", "er") for b in ("ta", "mi", "x,", "no.", "p", "ß")]
    base = [" ".join(rng.choices(words, k=rng.randint(5, 90))) for _ in range(20)]
    texts = [None, "", " \n\t", "one", "two words", "x" * 3000, " ".join(rng.choices(words, k=5000)), *base, *base[:5]]
    for text in base[:12]:
        edited = text.split()
        edited[rng.randrange(len(edited))] = "edited"
        texts += [" ".join(edited), text.replace(" ", "  "), text + " " + base[-1]]
    rows = [(i * 3 % 101, t, "en", rng.choice(["a", "b", None]), "x", i, "y") for i, t in enumerate(texts)]
    rows += [rows[9], rows[9], (None, base[0], None, None, None, None, None), (5, base[1], "en", "a", "x", 1, "y")]
    rows += [(5, base[2], "en", "a", "x", 1, "y"), (None, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
