"""Detect Unicode version mismatches between ``regex`` and tiktoken's regex engine."""

from __future__ import annotations

import sys
from functools import cache

import regex
import tiktoken

# A noncharacter, which no version of Unicode will ever assign.
NONCHARACTER = chr(0xFFFF)


@cache
def unknown_to_tiktoken() -> str:
    """Return the characters assigned in ``regex`` but unassigned in tiktoken's pre-tokenizer.

    tiktoken does not expose its Unicode version. With a single-byte vocabulary, however, it
    returns only the text that its pattern matches, which lets us probe its Unicode tables.
    """
    code_points = "".join(map(chr, range(sys.maxunicode + 1)))
    assigned_chars = regex.sub(r"[\p{Cn}\p{Co}\p{Cs}]+", "", code_points)
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    probe = tiktoken.Encoding(
        "unassigned", pat_str=r"\p{Cn}", mergeable_ranks=byte_ranks, special_tokens={}
    )
    return bytes(probe.encode_ordinary(assigned_chars)).decode()
