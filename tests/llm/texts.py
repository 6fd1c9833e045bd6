"""Small synthetic test corpora. Malformed texts are intentional."""

from __future__ import annotations

import random
import re
import string

SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstv" for vowel in "aeioué"]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "ONE\n",
    "Two\twords ",
    "É é \N{NO-BREAK SPACE} stays\N{IDEOGRAPHIC SPACE}one\x1cword\x00",
    "😀 中文没有空格 👩‍👩‍👧 e\N{COMBINING ACUTE ACCENT}",
    "it's  they'll\n\n\n  x   \n<|endoftext|> 12,345.6",
    "same line\nsame line\n \n \nsame line\r\nsame line",
    "a b c a b c a b c # * $ % & | < >",
    "z" * 5_000,
]


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def generate_vocabulary(seed: int, size: int = 2_000) -> list[str]:
    """Generate synthetic words of one to four syllables."""
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(size)]


WORDS = generate_vocabulary(0)


def generate_text(
    rng: random.Random, num_words: int, vocabulary: list[str] = WORDS
) -> str:
    """Generate text with Zipf-like word frequencies to mimic natural language."""
    return " ".join(
        vocabulary[int(len(vocabulary) ** rng.random()) - 1] for _ in range(num_words)
    )


def generate_edge_case_corpus() -> list[str | None]:
    """Return the edge-case texts, some typical texts, and one text longer than a batch slice."""
    rng = random.Random(1)
    return [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, rng.randint(5, 300)) for _ in range(30)),
        generate_text(rng, 190_000),
    ]
