"""Text quality features that separate prose from junk in any whitespace-delimited language."""

import operator
import string
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np

# Measure repetition per block so that it does not grow with text length.
_BLOCK_BYTES = 4096
_SHORT_WORD_LENGTH = 3
_BYTE_CLASSES = [
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" ",
    b"\n",
    bytes(range(128, 256)),
    bytes(set(range(32)) - set(b"\n")),
    string.punctuation.encode().translate(None, b".,"),
    *[char.encode() for char in string.punctuation],
]
_BYTE_CLASS_MATRIX = np.array(
    [[byte in members for byte in range(256)] for members in _BYTE_CLASSES], float
)


def _compute_block_counts(block: bytes) -> list[int]:
    words = block.lower().split()
    frequencies = Counter(words)
    lines = block.split(b"\n")
    return [
        len(words),
        len(words) - len(frequencies),
        max(frequencies.values(), default=1) - 1,
        sum(map(operator.eq, words, words[1:])),
        max(len(words) - 1, 0) - len(set(pairwise(words))),
        sum(
            [
                n
                for word, n in frequencies.items()
                if len(word) <= _SHORT_WORD_LENGTH and word.isalpha()
            ]
        ),
        sum(map(len, lines)) - sum(map(len, set(lines))),
        max(len(block) - len(zlib.compress(block, 1, -12)), 0),
    ]


def extract_text_features(text: bytes) -> np.ndarray:
    """Return a feature vector with values in [0, 1] for a whole UTF-8 text, which may be empty.

    Each feature is the square root of a ratio. Byte ratios cover each character class, duplicate
    lines and compression savings. Word ratios cover duplicate words, repeats of the most frequent
    word, consecutive repeats, duplicate bigrams and short words. The last is the inverse word count.
    """
    byte_histogram, counts = np.zeros(256), 0
    for start in range(0, max(len(text), 1), _BLOCK_BYTES):
        block = text[start : start + _BLOCK_BYTES]
        byte_histogram += np.bincount(np.frombuffer(block, np.uint8), minlength=256)
        counts += np.array(_compute_block_counts(block))
    n_words = max(counts[0], 1)
    word_counts = counts[1:-2]
    byte_counts = counts[-2:]
    byte_counts = np.concatenate([_BYTE_CLASS_MATRIX @ byte_histogram, byte_counts])
    ratios = [byte_counts / max(len(text), 1), word_counts / n_words, [1 / n_words]]
    return np.sqrt(np.concatenate(ratios))
