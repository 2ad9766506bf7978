"""Small made-up documents for the tests, odd ones among them."""

import random
import re

from pyspark.sql import Row

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, lang string, source string, n_lines string, size string, score string"


def words(text, fold=True):
    text = text or ""
    return WORD.findall(text.translate(LOWER) if fold else text)


def documents():
    """Texts by id: prose with copies, near copies and shared lines, and odd texts."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choice(["ba", "ko", "é", "Li", "tu", "ß", "ne", "x1"]) for _ in range(rng.randint(1, 4))) for _ in range(300)]
    texts = [" ".join(rng.choice(vocabulary) for _ in range(rng.randint(5, 120))) for _ in range(60)]
    shared = "All rights reserved by the owners of this page"
    texts += [f"{texts[k]}\n  {shared.upper()} \t\n{texts[k + 1]}" for k in range(8)]
    texts += [texts[3]] * 5 + [texts[4] + " end", "New " + texts[4]]
    texts += ["", None, " \t\n\v\f\r ", "one", "two words", "no\x1cbreak\x85here\xa0or there", "\n\n\n", "=== *** ===", "12 34 56",
              "same line of more than twenty\n" * 40, "loop " * 3000, "a" * 70_000, "𝒳 wide 😀 letters 😀", "É É É É é é"]
    return dict(enumerate(texts))


def table(spark, texts, source=lambda i: f"s{i % 3}" if i % 7 else None):
    """Documents as a table with columns that operators might want for themselves."""
    return spark.createDataFrame([Row(i, t, "en", source(i), "x", "y", "z") for i, t in texts.items()], SCHEMA).repartition(3)


def by_id(frame, *columns):
    rows = frame.select("doc_id", *columns).collect()
    found = {r[0]: tuple(r[1:]) for r in rows}
    assert len(found) == len(rows)
    return found
