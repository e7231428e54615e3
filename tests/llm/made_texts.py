"""Made-up texts for the tests: random words with copies, shared passages and odd rows."""

import random


def prose(rng: random.Random, n: int, letters: str = "abcdefgh") -> list[str]:
    return ["".join(rng.choices(letters, k=rng.randint(1, 7))) for _ in range(n)]


def odd_corpus(seed: int = 1) -> list[tuple[int, str | None]]:
    """Texts by doc_id: prose with exact and near copies, shared passages, repeated parts, long and empty texts."""
    rng = random.Random(seed)
    shared = prose(rng, 40)
    texts: list[str | None] = []
    for i in range(60):
        own = prose(rng, rng.choice([1, 4, 5, 12, 13, 60, 200]))
        if i % 4 == 1:
            own[len(own) // 2:len(own) // 2] = shared
        texts.append(" ".join(own))
    original = prose(rng, 150)
    for i in range(12):  # near copies with ever more words changed
        copy = list(original)
        for k in rng.sample(range(150), i):
            copy[k] = "changed"
        texts.append(" ".join(copy))
    texts += [None, "", " \n\t ", "word", texts[5], texts[5], "é" * 150, "é" * 150 + "x", "ab " * 400, "Ab\tAB\n\naB  é ß 漢字 " * 30,
              " ".join(prose(rng, 20_000)), "x" * 30_000]
    order = list(range(len(texts)))
    rng.shuffle(order)
    return [(10 * i - 50, texts[k]) for i, k in enumerate(order)]
