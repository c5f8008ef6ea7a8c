"""Synthetic text generators for the corpus tests."""

import random
import string

_FUNCTION_WORDS = ["the", "of", "and", "to", "in", "is", "that"]


def words(n: int, seed: object) -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))
        for _ in range(n)
    ]


def generate_prose(n_words: int, seed: object) -> str:
    """Generate ten-word sentences, three per line, in which every third word is a function word."""
    rng = random.Random(f"{seed} prose")
    tokens = [
        rng.choice(_FUNCTION_WORDS) if i % 3 == 1 else word
        for i, word in enumerate(words(n_words, seed))
    ]
    sentences = [
        " ".join(tokens[i : i + 10]).capitalize() + "." for i in range(0, n_words, 10)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )
