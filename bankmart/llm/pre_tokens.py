"""Pre-tokenization: split texts into the units within which byte-pair encoding applies merges."""

from __future__ import annotations

import sys
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from bankmart.llm.batches import sizes_to_offsets, get_value_sizes

# GPT-2 style pre-tokenization: contractions, then runs of letters, digits, other symbols or whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Letters and digits added after Unicode 16. tiktoken splits using that version and treats them as symbols,
# whereas ``regex`` classifies them as letters and digits.
NEWER_CHARACTERS = regex.compile(
    "[\u0558\u058b\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2\ua7f1\uab6c\uab6d"
    "\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a"
    "\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f\U00012475-\U0001247f"
    "\U00012550-\U00012686\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff"
    "\U00018cd6-\U00018cda\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2"
    "\U0001b123-\U0001b128\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81"
    "\U0001df90-\U0001df96\U0001dfcd-\U0001dfff\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4-\U0001e6e5"
    "\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4\U0001e6fe-\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e"
    "\U0002cea2-\U0002cead\U000323b0-\U00033479\U0003d000-\U0003fc3f]"
)
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
SIGN, LETTER, DIGIT, WHITE_SPACE = range(4)


def split(texts: pa.Array, pattern: str = SPLIT_PATTERN) -> pa.ListArray:
    """Return the matches of ``pattern`` in each text. ``NEWER_CHARACTERS`` count as neither letters nor digits."""
    if pattern == SPLIT_PATTERN:
        return _split_by_runs(texts)

    def find_matches(text: str) -> list[str]:
        masked = NEWER_CHARACTERS.sub("\N{REPLACEMENT CHARACTER}", text)
        return [
            text[match.start() : match.end()]
            for match in regex.finditer(pattern, masked)
        ]

    return pa.array(
        [find_matches(text) for text in texts.to_pylist()], pa.list_(pa.string())
    )


def _split_by_runs(texts: pa.Array) -> pa.ListArray:
    """Return the matches of ``SPLIT_PATTERN``, vectorized over all texts to avoid a Python object per match."""
    data = b"".join(texts.cast(pa.large_binary()).to_pylist())
    char_offsets = sizes_to_offsets(pc.utf8_length(texts).to_numpy())
    is_start = _find_token_starts(
        np.frombuffer(data.decode().encode("utf-32-le"), "<u4"), char_offsets
    )
    is_start_byte = np.zeros(len(data) + 1, bool)
    is_start_byte[np.append((np.frombuffer(data, np.uint8) & 0xC0) != 0x80, True)] = (
        is_start
    )
    token_offsets = np.flatnonzero(is_start_byte).astype(np.int32)
    tokens = pa.StringArray.from_buffers(
        len(token_offsets) - 1, pa.py_buffer(token_offsets), pa.py_buffer(data)
    )
    return pa.ListArray.from_arrays(
        pa.array(
            np.searchsorted(token_offsets, sizes_to_offsets(get_value_sizes(texts))),
            pa.int32(),
        ),
        tokens,
    )


def _find_token_starts(code_points: np.ndarray, char_offsets: np.ndarray) -> np.ndarray:
    """Return a mask of pre-token starts with a trailing True sentinel. ``char_offsets`` holds the text boundaries."""
    char_classes = _build_char_class_table()[code_points]
    is_boundary = np.zeros(len(code_points) + 1, bool)
    is_boundary[char_offsets] = True
    is_start = is_boundary.copy()
    is_class_change = (char_classes[1:] != char_classes[:-1]) & ~is_boundary[1:-1]
    # Split off the last whitespace character before a run of another class. A plain space attaches to that run.
    is_start[:-2] |= is_class_change & (char_classes[:-1] == WHITE_SPACE)
    is_start[1:-1] |= is_class_change & (code_points[:-1] != ord(" "))
    apostrophes = np.flatnonzero(is_start[:-1] & (code_points == ord("'")))
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
    return is_start


@cache
def _build_char_class_table() -> np.ndarray:
    """Build a lookup table from code point to character class."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    char_classes = np.full(len(all_chars), SIGN, np.uint8)
    class_patterns = {
        LETTER: r"\p{L}",
        DIGIT: r"\p{N}",
        WHITE_SPACE: r"\s",
        SIGN: NEWER_CHARACTERS.pattern,
    }
    for char_class, pattern in class_patterns.items():
        for run in regex.finditer(f"{pattern}+", all_chars):
            char_classes[run.start() : run.end()] = char_class
    return char_classes
