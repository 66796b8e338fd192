"""Exact tokenizer encoding of whole texts inside Spark tasks.

A tokenizer file is read once where the program runs and travels with the
tasks (a few MB, fixed by the tokenizer, not by the data).  ``TextEncoder``
gives the ids the tokenizers library gives with ``add_special_tokens=False``,
but leaves plain byte-level texts to tiktoken, which is quicker.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array

# Split pattern of the byte-level tokenizers' built-in pre-tokenizer.
BYTE_LEVEL_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                      r"|\s+(?!\S)|\s+")

# A text may be cut before a space that is followed by a visible character:
# no byte-level token reaches across such a place.
WORD_CUT = re.compile(r" (?=\S)")

# Characters that are encoded at once, up to the next such place.  This bounds the memory for the ids of a long text.
STRETCH = 10_000


def byte_symbols() -> dict[str, int]:
    """The byte each symbol of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves; the other bytes, in
    order, are written as the characters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(rest)}


class TextEncoder:
    """Encodes texts with a ``tokenizers`` file, special strings read as the library does by default."""

    def __init__(self, content: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(content.decode("utf-8"))
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        spec = json.loads(content)
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = re.compile("|".join(map(re.escape, self.added))) if self.added else None
        self.quick = self._quick_encoder(spec) if self._cuts_at_words(spec) else None

    @staticmethod
    def _cuts_at_words(spec: dict) -> bool:
        """True for plain byte-level BPE, where words can be encoded on their own."""
        split = spec.get("pre_tokenizer") or {}
        return (spec["model"]["type"] == "BPE" and not spec.get("normalizer")
                and not spec.get("post_processor") and not spec["model"].get("dropout")
                and split.get("type") == "ByteLevel" and split.get("use_regex", True)
                and not split.get("add_prefix_space"))

    def _quick_encoder(self, spec: dict):
        """tiktoken's function from a text to its ids, or None where the ids could differ.

        tiktoken merges by vocabulary id.  That equals merging by the file's
        merge list only where merges are numbered in list order.
        """
        vocab, symbols = spec["model"]["vocab"], byte_symbols()
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        made = [vocab["".join(m)] for m in merges]
        if made != sorted(made) or len(set(made)) != len(made):
            return None
        import tiktoken

        ranks = {bytes(symbols[c] for c in piece): i for piece, i in vocab.items()
                 if piece not in self.added}
        return tiktoken.Encoding("words", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks,
                                 special_tokens={}).encode_ordinary

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers."""
        if self.quick is None or self.special and self.special.search(text):
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        ids, start = [], 0
        while start < len(text):
            cut = WORD_CUT.search(text, start + STRETCH)
            end = cut.start() if cut else len(text)
            ids.append(array("I", self.quick(text[start:end])).tobytes())
            start = end
        return b"".join(ids)

    def encode_word(self, word: str) -> bytes:
        """The ids of a single word."""
        if self.quick is None or word in self.added:
            return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        return array("I", self.quick(word)).tobytes()


def byte_pieces(content: bytes) -> dict[int, bytes]:
    """The bytes that each id of a byte-level tokenizer file decodes to."""
    spec, symbols = json.loads(content), byte_symbols()
    added = {t["id"]: t["content"].encode("utf-8") for t in spec["added_tokens"]}
    return {i: bytes(symbols[c] for c in piece) for piece, i in spec["model"]["vocab"].items() if i not in added} | added


class PieceCounter:
    """Counts tokens with a ``sentencepiece`` model file."""

    def __init__(self, content: bytes):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=content)

    def count(self, text: str) -> int:
        return len(self.model.encode(text))


class TokenizerFile:
    """A tokenizer file's content, ready to be sent to tasks."""

    _built: dict[str, object] = {}

    def __init__(self, path: str):
        with open(path, "rb") as f:
            self.content = f.read()
        self.is_pieces = path.endswith(".model")
        self.version = hashlib.sha256(self.content).hexdigest()

    def pieces(self) -> dict[int, bytes]:
        """Bytes for each id; built once per worker process."""
        key = f"pieces-{self.version}"
        if key not in self._built:
            self._built[key] = byte_pieces(self.content)
        return self._built[key]

    def encoder(self):
        """The encoder or counter; built once per worker process."""
        if self.version not in self._built:
            self._built[self.version] = (PieceCounter if self.is_pieces else TextEncoder)(self.content)
        return self._built[self.version]

    def count(self, text: str) -> int:
        """Tokens of ``text`` without begin, end or other added tokens."""
        tool = self.encoder()
        return tool.count(text) if self.is_pieces else len(tool.encode(text)) // 4
