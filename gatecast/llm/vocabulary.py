"""Byte-level BPE vocabularies in the JSON format of the `tokenizers` library."""

import json
import os
import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache
from itertools import count
from pathlib import Path
from typing import Any, Self

from tokenizers import Regex, Tokenizer, pre_tokenizers
from tokenizers.normalizers import Normalizer

# The byte-level pre-tokenizer's split pattern. Merges never cross pre-token boundaries.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Bytes that map to their own code point in a vocabulary. The rest map to code points from 256 up.
_PRINTABLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}

_LAST_BMP_CHAR = "\uffff"
# Beyond the first four Unicode planes there are only tags, variation selectors and private use.
_LAST_CLASSIFIED = "\U0003ffff"
_NON_BMP_PATTERN = re.compile("[\U00010000-\U0010ffff]")
_CLASS_ESCAPE = r"\\p\{\w+\}|\\s"


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class Vocabulary:
    """A parsed tokenizer file, represented as token IDs and bytes."""

    token_bytes: list[bytes]
    """The bytes of each token, indexed by ID, including special tokens."""
    byte_ids: list[int]
    """The token ID of each byte value."""
    final_byte_ids: list[int]
    """Like `byte_ids`, for a pre-token's last byte, which may have an end-of-word suffix."""
    merges: list[tuple[int, int, int]]
    """The (left, right, merged) token IDs of each merge rule, ordered by rank."""
    specials: dict[str, int]
    pattern: str
    normalizer: Normalizer | None

    @classmethod
    def load(cls, path: str) -> Self:
        """Load a tokenizer file. Raise ValueError for unsupported features that affect results."""
        content = Path(path).read_text(encoding="utf-8")
        spec = json.loads(content)
        model = spec["model"]
        added_tokens = spec["added_tokens"]
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "byte_fallback",
            "ignore_merges",
        )
        if model["type"] != "BPE" or any(
            model.get(option) for option in unsupported_options
        ):
            raise ValueError(f"{path} is not a plain BPE vocabulary")
        match_options = ("single_word", "lstrip", "rstrip", "normalized")
        if any(token[option] for token in added_tokens for option in match_options):
            raise ValueError(
                f"{path} has special tokens that are not matched literally"
            )

        token_to_id = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        extra_code_points = count(256)
        alphabet = [
            chr(b if b in _PRINTABLE_BYTES else next(extra_code_points))
            for b in range(256)
        ]
        byte_decoder = {ord(char): byte for byte, char in enumerate(alphabet)}
        special_tokens = {token["content"]: token["id"] for token in added_tokens}
        id_to_bytes = {
            id_: token.translate(byte_decoder).encode("latin-1")
            for token, id_ in token_to_id.items()
        }
        id_to_bytes |= {id_: token.encode() for token, id_ in special_tokens.items()}
        merge_pairs = (
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        )
        return cls(
            token_bytes=[
                id_to_bytes.get(id_, b"") for id_ in range(max(id_to_bytes) + 1)
            ],
            byte_ids=[token_to_id[char] for char in alphabet],
            final_byte_ids=[token_to_id[char + word_suffix] for char in alphabet],
            merges=[
                (token_to_id[left], token_to_id[right], token_to_id[left + right])
                for left, right in merge_pairs
            ],
            specials=special_tokens,
            pattern=_split_pattern(spec["pre_tokenizer"]),
            normalizer=(
                Tokenizer.from_str(content).normalizer if spec["normalizer"] else None
            ),
        )

    def require_lossless(self) -> Self:
        """Raise ValueError unless tokens decode to exactly the bytes of the input text."""
        is_plain_byte_level = (
            self.pattern == BYTE_LEVEL_PATTERN and self.byte_ids == self.final_byte_ids
        )
        if self.normalizer is not None or not is_plain_byte_level:
            raise ValueError(
                "this needs a byte-level vocabulary that leaves the text unchanged"
            )
        return self

    def ranks(self) -> list[dict[int, int]]:
        """Return the merge ranks, indexed by left token ID and then right token ID."""
        table = [{} for _ in self.token_bytes]
        for rank, (left, right, _) in enumerate(self.merges):
            table[left][right] = rank
        return table

    def special_pattern(self) -> re.Pattern:
        """Return a regex that matches special tokens, longest first."""
        special_tokens = sorted(self.specials, key=len, reverse=True)
        return re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")


class PreTokenizer:
    """Splits text into pre-tokens exactly as the `tokenizers` library does.

    Regex engines differ in Unicode version, so character classes are expanded to the explicit
    ranges that library uses. Most texts only need the much faster pattern restricted to the Basic
    Multilingual Plane (BMP).
    """

    def __init__(self, pattern: str):
        self._basic = re.compile(_expand_char_classes(pattern, _LAST_BMP_CHAR))
        self._full = re.compile(_expand_char_classes(pattern, _LAST_CLASSIFIED))

    def __call__(self, text: str) -> list[str]:
        is_bmp = text.isascii() or not _NON_BMP_PATTERN.search(text)
        return (self._basic if is_bmp else self._full).findall(text)


class BoundedCache(dict):
    """Memoizes a function for keys of up to `longest` characters. Evicts all entries when full."""

    def __init__(
        self, func: Callable[[str], Any], capacity: int = 600_000, longest: int = 48
    ):
        super().__init__()
        self._function = func
        self._capacity = capacity
        self._longest = longest

    def __missing__(self, key: str) -> Any:
        value = self._function(key)
        if len(key) <= self._longest:
            if len(self) >= self._capacity:
                self.clear()
            self[key] = value
        return value


def _split_pattern(pre_tokenizer: dict | None) -> str:
    match pre_tokenizer:
        case {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}:
            return BYTE_LEVEL_PATTERN
        case {
            "pretokenizers": [
                {"pattern": {"Regex": pattern}, "behavior": "Removed", "invert": True},
                {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
            ]
        }:
            return pattern
    raise ValueError(f"unsupported pre-tokenizer: {pre_tokenizer}")


def _expand_char_classes(pattern: str, max_char: str) -> str:
    def expand_escape(escape: re.Match) -> str:
        char_ranges = (
            bounds for bounds in _class_ranges(escape[0]) if bounds[0] <= max_char
        )
        return "".join(
            f"{re.escape(low)}-{re.escape(high)}" for low, high in char_ranges
        )

    def ensure_brackets(match: re.Match) -> str:
        return match[0] if match[0].startswith("[") else f"[{match[0]}]"

    pattern = re.sub(
        rf"\[.*?\]|{_CLASS_ESCAPE}", ensure_brackets, pattern.replace(r"\S", r"[^\s]")
    )
    return re.sub(_CLASS_ESCAPE, expand_escape, pattern)


@cache
def _class_ranges(escape: str) -> list[tuple[str, str]]:
    code_points = (*range(0xD800), *range(0xE000, ord(_LAST_CLASSIFIED) + 1))
    splitter = pre_tokenizers.Split(Regex(f"{escape}+"), "removed", invert=True)
    return [
        (run[0], run[-1])
        for run, _ in splitter.pre_tokenize_str("".join(map(chr, code_points)))
    ]
