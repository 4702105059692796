"""Small made-up tables for the tests, with odd rows: nulls, empty and long texts, ties, repeats and clashing column names."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, block int, node long"
WORDS = "the river runs past an old mill and nobody minds its slow wheel turning under tall grey stones while rain falls over ñandú Äpfel 42 7".split()


def prose(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + r.choice(["", "", "", ",", ".", ".\n"]) for _ in range(n))


def documents(spark, texts):
    """One row for each text, or for each (doc_id, text)."""
    rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
    return spark.createDataFrame([(i, t, "en", None, len(t or ""), 1, None) for i, t in rows], SCHEMA)


def odd_texts():
    long = prose(1, 60)
    edited = long.split(" ")
    edited[30] = "changed"
    return [
        long, long, " ".join(edited), None, "", " ", "\n\n", "one", "one two", "ONE  two", prose(2, 4000), prose(3, 4000) + " " + long,
        "x" * 70_000, "a b " * 3000, prose(4, 9), prose(5, 10), "Ünïcode — “quotes” … 日本語 テキスト nbsp line", long.upper(), "\t" + long.split("\n")[0] + "  \nown line of text number one\n", "0 0 0 0",
    ]
