"""What a byte-pair tokenizer file says about text: its pieces and its merge list.

Merges never cross from one piece to the next, and the same words and pieces come
up again and again. So texts are cut into words and these into pieces, and tasks
remember what they found for each.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import Any

import pyarrow.fs as pafs
import regex
from tokenizers import Tokenizer

#: Unicode's white space. The pattern library's own \s also has control characters.
SPACE = r"\t-\r \x85\xa0  -     　"
#: The cut that byte-level pre-tokenizers make when they name no other.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
STRETCH = 1 << 17

_SPACE_AFTER_WORD = regex.compile(rf"(?<=[^{SPACE}])[{SPACE}]")


def stretches(text: str) -> Iterator[str]:
    """Cut a long text before white space, some 130,000 characters apart.

    No piece and no normalisation reaches across such a place.
    """
    at = 0
    while at + STRETCH < len(text):
        found = _SPACE_AFTER_WORD.search(text, at + STRETCH)
        if not found:
            break
        yield text[at:found.start()]
        at = found.start()
    yield text[at:]


class Memo(dict):
    """Remembers results by key.

    When it holds ``most`` of them, they become the older generation, and what is asked
    for again moves back. So common keys stay, and memory is bounded.
    """

    def __init__(self, compute: Callable[[str], Any], most: int = 200_000):
        self.compute, self.most, self.older = compute, most, {}

    def __missing__(self, key: str) -> Any:
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        if len(key) < 60:
            if len(self) >= self.most:
                self.older = self.copy()
                self.clear()
            self[key] = value
        return value


def _byte_alphabet() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = iter(range(256, 512))
    return [chr(b if b in plain else next(rest)) for b in range(256)]


BYTE_ALPHABET = _byte_alphabet()
_SPELLING = dict(enumerate(BYTE_ALPHABET))


def _lowered(text: str) -> str:
    """Lower case, character by character: a sigma doesn't know that it ends a word."""
    return text.replace("Σ", "σ").lower()


class TokenizerFile:
    """A byte-pair tokenizer file in the JSON format of the tokenizers library.

    Supported are byte-level files, with or without a split pattern and word ends,
    whose normalizers are NFC, white space to single spaces, and lower case.
    """

    def __init__(self, content: str):
        self.content = content
        parts = json.loads(content)
        model = parts["model"]
        self.vocabulary: dict[str, int] = model["vocab"]
        self.word_end: str = model.get("end_of_word_suffix") or ""
        self.merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        self.ranks = {pair: rank for rank, pair in enumerate(self.merges)}
        self.added = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.byte_level_decoder = (parts.get("decoder") or {}).get("type") == "ByteLevel"
        self._added = regex.compile("(" + "|".join(map(regex.escape, self.added)) + ")")
        # A character that all names of added tokens share tells most texts apart from them.
        shared = set.intersection(*map(set, self.added)) if self.added else set()
        self._mark = min(shared, default="")
        self._normalizers = [self._normalizer(n) for n in _flat(parts["normalizer"], "normalizers")]
        self._plain = str.lower if _lowered in self._normalizers else str
        pattern = self._pattern(_flat(parts["pre_tokenizer"], "pretokenizers"))
        self._pieces = regex.compile(pattern)
        words = f"[^{SPACE}]+"
        self._words_only = rf"|[{SPACE}]+" not in pattern
        self._units = re.compile(words if self._words_only else f"[{SPACE}]*{words}|[{SPACE}]+")

    @staticmethod
    def _normalizer(part: dict) -> Callable[[str], str]:
        if part["type"] == "NFC":
            return lambda text: unicodedata.normalize("NFC", text)
        if part["type"] == "Lowercase":
            return _lowered
        if part["type"] == "Replace" and part["pattern"] == {"Regex": r"\s+"} and part["content"] == " ":
            return lambda text: text  # the split pattern drops white space anyway
        raise ValueError(f"unsupported normalizer: {part}")

    def _pattern(self, steps: list[dict]) -> str:
        split = [s for s in steps if s["type"] == "Split"]
        level = [s for s in steps if s["type"] == "ByteLevel"]
        if len(level) != 1 or level[0]["add_prefix_space"] or len(split) + 1 != len(steps):
            raise ValueError(f"unsupported pre-tokenizer: {steps}")
        if not split:
            pattern = BYTE_LEVEL_PATTERN
        elif len(split) == 1 and split[0]["invert"] and split[0]["behavior"] == "Removed":
            pattern = split[0]["pattern"]["Regex"]
        else:
            raise ValueError(f"unsupported split: {split}")
        if self._normalizers and r"|\s+" in pattern:
            raise ValueError("a pattern that keeps white space needs a file without normalizers")
        return (pattern.replace(r"[^\s", f"[^{SPACE}").replace(r"(?!\S)", f"(?![^{SPACE}])")
                .replace(r"\s", f"[{SPACE}]"))

    def tokenizer(self) -> Tokenizer:
        """The tokenizers library's own reading of the file, without truncation or padding."""
        out = Tokenizer.from_str(self.content)
        out.no_truncation()
        out.no_padding()
        return out

    def units(self, text: str) -> Iterator[list[str]]:
        """A text's words with the white space before them, where that matters.

        Each unit's pieces are the same wherever it stands.
        """
        for stretch in stretches(text):
            # Python's own split also takes the four ASCII separators for white space.
            plain = self._words_only and not any(map(stretch.__contains__, "\x1c\x1d\x1e\x1f"))
            yield stretch.split() if plain else self._units.findall(stretch)

    def pieces(self, unit: str) -> list[str]:
        """The normalised pieces of a unit; names of added tokens are pieces of their own."""
        if self.added and self._mark in unit and any(map(unit.__contains__, self.added)):
            return [piece for part in self._added.split(unit)
                    for piece in ([part] if part in self.added else self._pieces.findall(self._normalised(part)))]
        return self._pieces.findall(self._normalised(unit))

    def _normalised(self, text: str) -> str:
        if text.isascii():
            return self._plain(text)
        for normalize in self._normalizers:
            text = normalize(text)
        return text

    @staticmethod
    def spelled(piece: str) -> str:
        """A piece in the vocabulary's letters, one for each byte."""
        return piece.encode().decode("latin-1").translate(_SPELLING)

    def symbols(self, piece: str) -> list[str]:
        """The symbols that merging starts from: one for each byte."""
        symbols = [BYTE_ALPHABET[b] for b in piece.encode()]
        symbols[-1] += self.word_end
        return symbols


def _flat(part: dict | None, name: str) -> list[dict]:
    return [] if part is None else part[name] if part["type"] == "Sequence" else [part]


def read_tokenizer(path: str) -> str:
    """The content of a tokenizer file, from any path that Arrow's file systems read."""
    files, at = pafs.FileSystem.from_uri(path) if "://" in path else (pafs.LocalFileSystem(), path)
    with files.open_input_stream(at) as stream:
        return stream.read().decode()


@lru_cache(maxsize=4)
def tokenizer_file(content: str) -> TokenizerFile:
    """The parsed file, once for each Python process."""
    return TokenizerFile(content)
