"""Made-up texts for the tests."""

DOCUMENT = "doc_id long, text string"
_WORDS = [a + b + c for a in ("ba", "ko", "mi", "tu", "se") for b in ("ra", "lo", "ne", "") for c in ("s", "m", "da", "ti")]


def prose(rng, n):
    return " ".join(rng.choice(_WORDS) for _ in range(n))
