"""Made-up documents for the corpus operators' tests, odd rows included."""

from __future__ import annotations

import random
import re

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, keys string, spans string"


def prose(seed: int, words: int, letters: str = "aeioutnrsl") -> str:
    draw = random.Random(seed)
    found = ["".join(draw.choice(letters) for _ in range(draw.randint(2, 9))) for _ in range(words)]
    return " ".join(x.capitalize() + "." if draw.random() < 0.1 else x for x in found)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def documents(spark, texts: list[str | None], first: int = 0):
    """A table of documents whose extra columns have names that operators use themselves."""
    rows = [(first + i, x, None, None, None, "own", None, "own") for i, x in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


ODD = [None, "", " \n\t ", "\n\n", "x", "é", "a" * 5000, "one two three\none two three\n", "日本語 テキスト 😀", "<|endoftext|> it's 'LL"]
