"""Small texts with odd rows, made up for the tests."""

import random

ODD = [None, "", " \t\n", "one", "É", "a\x00b c", "x" * 300_000 + " end", "same text twice", "same text twice", "日本 語  ☃ 😀 z"]


def sentences(seed: int, count: int, vocabulary: int = 40, longest: int = 60) -> list[str]:
    """Random word sequences that often share passages."""
    rng = random.Random(seed)
    names = [f"w{i}" if i % 3 else f"Ü{i}ß" for i in range(vocabulary)]
    out: list[str] = []
    for _ in range(count):
        words = [rng.choice(names) for _ in range(rng.randint(1, longest))]
        if out and rng.random() < 0.6:
            source = rng.choice(out).split()
            at = rng.randrange(len(source))
            words[rng.randrange(len(words)) :] = source[at : at + rng.randint(3, 40)]
        out.append(rng.choice([" ", "  ", "\n"]).join(words) + rng.choice(["", ".", "! "]))
    return out
