"""Small tables that the tests build: invented words, with odd rows among them."""

from __future__ import annotations

import random


def sentence(rng: random.Random, n: int) -> list[str]:
    """n invented words from a vocabulary large enough that runs of words rarely repeat."""
    return ["".join(rng.choice("abdeiklmnorstu") for _ in range(rng.randint(2, 7))) for _ in range(n)]
