"""Texts of random words, made up for the tests."""

import random


def words(n: int, seed: int, vocabulary: int = 5000) -> list[str]:
    r = random.Random(seed)
    return [f"w{r.randrange(vocabulary)}" for _ in range(n)]


def text(n: int, seed: int, vocabulary: int = 5000) -> str:
    return " ".join(words(n, seed, vocabulary))
