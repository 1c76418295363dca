"""Small documents made up for the tests, and odd rows that every operator must take."""

import random

SYLLABLES = "ka lo mi ne tu ra so vi den gar pol est qui ber".split()


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words))


def documents() -> list[tuple]:
    """Rows of doc_id, text and two columns named like those of operators."""
    base = prose(1, 120)
    texts = [base, base, base.upper(), base.replace(" ", "  "), base + " lo", prose(2, 60), prose(3, 3), prose(4, 4),
             "", None, " \n\t ", "é ü ß ñ İ 漢字 \U0001F600", "x" * 30_000, prose(5, 5000), "a\0b", "one", "one", "ONE"]
    rows = [(i, text, i % 3, "row") for i, text in enumerate(texts)]
    return [*rows, rows[5], rows[5], (None, prose(6, 70), 1, None), (None, base, None, "x")]


SCHEMA = "doc_id long, text string, row_id int, blob string"
EMPTY: list[tuple] = []
