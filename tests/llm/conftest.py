import random

import pytest

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT, kept STRING"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents: prose, near copies, repeated rows, nulls, odd characters, a long text.

    The extra column ``kept`` clashes with a name that operators use.
    """
    rnd = random.Random(3)
    words = [f"{a}{b}" for a in ("ba", "ko", "mi", "tu", "re", "so") for b in ("lan", "der", "mos", "tik", "ven", "")]
    rows = []
    for i in range(60):
        text = " ".join(rnd.choice(words) for _ in range(rnd.choice((3, 40, 120))))
        rows.append((i, text, rnd.choice(("en", "de", None)), rnd.choice(("a", "a", "b", None)), len(text), "x"))
    base = rows[5][1].split() + "one two three four five six seven eight nine ten".split() * 3
    for i in range(60, 70):
        changed = list(base)
        changed[rnd.randrange(len(changed))] = f"new{i}"
        rows.append((i, " ".join(changed), "en", "a", 0, "x"))
    long_text = " ".join(rnd.choice(words) for _ in range(30_000))
    odd = [None, "", "  \n\t ", "Équipe naïve — 日本語 😀 can't ½ <|endoftext|> x", "\x1c\x1d a  b", long_text, long_text, "A", "a"]
    rows += [(100 + i, t, None, None, None, None) for i, t in enumerate(odd)]
    rows += [rows[0], rows[60], (None, rows[1][1], "en", "a", 1, "x"), (None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
