"""Load a byte-level BPE vocabulary from a ``tokenizer.json`` file."""

from __future__ import annotations

import json
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Regex, Tokenizer, pre_tokenizers

from docketlake.llm.batches import as_list
from docketlake.llm.merge_tree import Merges

# The ByteLevel pre-tokenizer's default split pattern, used unless the file defines its own.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# The only supported normalizer sequence: apply NFC, collapse whitespace, lowercase.
LOWERCASE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]

_NON_LATIN_PATTERN = r"[^\t\n\r -~\xa1-ſ]"
# Terminates each Latin text in a concatenated batch. It cannot occur in those texts.
_END_MARKER = "\0"
_WORD_LISTS = pa.list_(pa.string())


class Vocabulary:
    """A tokenizer's tokens, merges and pre-tokenization rules. Raises ``ValueError`` for unsupported files."""

    def __init__(self, path: str):
        raw_json = Path(path).read_text(encoding="utf-8")
        config = json.loads(raw_json)
        _require_supported(config)
        model = config["model"]
        alphabet = _byte_alphabet()
        ids = model["vocab"]
        word_suffix = model["end_of_word_suffix"] or ""
        merge_pairs = (
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        )
        self.merges = Merges(
            (ids[left], ids[right], ids[left + right]) for left, right in merge_pairs
        )
        self.byte_ids = np.array([ids[char] for char in alphabet])
        self.last_byte_ids = np.array([ids[char + word_suffix] for char in alphabet])
        self.special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }

        # Without a decoder, the format decodes to the raw token strings joined by spaces.
        self.separator = b"" if config["decoder"] else b" "
        char_to_byte = {char: byte for byte, char in enumerate(alphabet)}
        id_to_bytes = {
            i: (
                bytes(map(char_to_byte.get, token))
                if config["decoder"]
                else token.encode()
            )
            for token, i in ids.items()
        }
        id_to_bytes |= {i: token.encode() for token, i in self.special_ids.items()}
        self.spellings = pa.array(
            [id_to_bytes.get(i) for i in range(max(id_to_bytes) + 1)], pa.binary()
        )

        pattern = _word_pattern(config["pre_tokenizer"])
        special_pattern = (
            "|".join(map(re.escape, sorted(self.special_ids, key=len, reverse=True)))
            or "(?!)"
        )
        self._word = regex.compile(pattern)
        self._special = re.compile(f"({special_pattern})")
        self._needs_care = "|".join(
            [_NON_LATIN_PATTERN, *map(re.escape, self.special_ids)]
        )
        self._sets_mark_apart = self._word.findall(f"! {_END_MARKER} !") == [
            "!",
            _END_MARKER,
            "!",
        ]
        self._normalizer = Tokenizer.from_str(raw_json).normalizer
        self._cutter = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)
        if any(
            self._word.fullmatch(token) or len(token.split()) > 1
            for token in self.special_ids
        ):
            raise ValueError(
                "Added tokens that look like ordinary words are not supported."
            )

    def words(self, texts: pa.Array) -> pa.ListArray:
        """Pre-tokenize each text into normalized words and special tokens, preserving order.

        Outside the Latin alphabet, case mappings and character classes differ between Unicode versions, so such
        text is normalized and split by the ``tokenizers`` library, which defines the format.
        """
        needs_fallback = pc.match_substring_regex(texts, self._needs_care)
        latin_words = self._latin_words(
            as_list(texts.filter(pc.invert(needs_fallback)))
        )
        fallback_words = pa.array(
            map(self._careful_words, as_list(texts.filter(needs_fallback))), _WORD_LISTS
        )
        return pa.concat_arrays([latin_words, fallback_words]).take(
            pc.rank(needs_fallback, tiebreaker="first").to_numpy() - 1
        )

    def _latin_words(self, texts: list[str]) -> pa.ListArray:
        """Split all texts in one regex pass if the pattern isolates the end marker; much faster than one per text."""
        normalize = str.lower if self._normalizer else str
        if not self._sets_mark_apart:
            return pa.array(map(self._word.findall, map(normalize, texts)), _WORD_LISTS)
        concatenated = normalize(f" {_END_MARKER} ".join([*texts, ""]))
        matches = pa.array(
            self._word.findall(concatenated, concurrent=False), pa.string()
        )
        is_word = pc.not_equal(matches, _END_MARKER)
        marker_idx = np.flatnonzero(pc.invert(is_word))
        return pa.ListArray.from_arrays(
            np.append(0, marker_idx - np.arange(len(marker_idx))),
            matches.filter(is_word),
        )

    def _careful_words(self, text: str) -> list[str]:
        words = []
        for part in self._special.split(text):
            if part in self.special_ids:
                words.append(part)
            else:
                normalized = (
                    self._normalizer.normalize_str(part) if self._normalizer else part
                )
                words += [word for word, _ in self._cutter.pre_tokenize_str(normalized)]
        return words


def _byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if printable and not a space, otherwise the next unused one from U+0100."""
    substitutes = map(chr, range(256, 512))
    return [
        chr(byte) if chr(byte).isprintable() and byte != 32 else next(substitutes)
        for byte in range(256)
    ]


def _word_pattern(pre_tokenizer: dict | None) -> str:
    match (pre_tokenizer or {}).get("pretokenizers", [pre_tokenizer]):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if not any(
            char in "".join(regex.findall(pattern, " a  1 .\n\nb ")) for char in " \n"
        ):
            return pattern
    raise ValueError(
        "Only byte-level tokenizers that cut words at blanks are supported."
    )


def _require_supported(config: dict) -> None:
    model = config["model"]
    normalizer = config["normalizer"]
    model_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    token_options = ("single_word", "lstrip", "rstrip", "normalized")
    preserves_whitespace = _word_pattern(config["pre_tokenizer"]) == BYTE_LEVEL_PATTERN
    is_unsupported = {
        "model": model["type"] != "BPE" or any(map(model.get, model_options)),
        "normalizer": normalizer
        and (
            preserves_whitespace
            or normalizer.get("normalizers") != LOWERCASE_NORMALIZERS
        ),
        "decoder": config["decoder"] and config["decoder"]["type"] != "ByteLevel",
        "added_tokens": any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        ),
    }
    if sections := [
        section for section, unsupported in is_unsupported.items() if unsupported
    ]:
        raise ValueError(
            f"The tokenizer's {' and '.join(sections)} settings are not supported."
        )
