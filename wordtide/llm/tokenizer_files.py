"""Tokenizer files, read once on the driver and sent to executors."""

import base64
import hashlib
import os
from collections.abc import Callable
from dataclasses import dataclass, field
from importlib.metadata import version
from pathlib import Path

import sentencepiece
import tiktoken
import tokenizers

# Tokenizer library for each supported file extension.
_LIBRARY_BY_SUFFIX = {
    ".model": "sentencepiece",
    ".json": "tokenizers",
    ".tiktoken": "tiktoken",
}

# Pre-tokenization regex applied before BPE merges; tiktoken rank files do not include one.
RANK_FILE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The symbol SentencePiece uses to represent a space.
SPACE_MARK = "▁"


@dataclass(frozen=True)
class TokenizerFile:
    """The bytes of a ``.model``, ``.json`` or ``.tiktoken`` file and the library that loads it."""

    library: str
    content: bytes = field(repr=False)
    pattern: str = RANK_FILE_PATTERN

    @classmethod
    def read(cls, path: str, pattern: str = RANK_FILE_PATTERN) -> "TokenizerFile":
        """Read a local file, resolving relative paths against ``TOKENIZER_DIR`` if it is set."""
        file_path = Path(os.environ.get("TOKENIZER_DIR", "."), path)
        if file_path.suffix not in _LIBRARY_BY_SUFFIX:
            raise ValueError(
                f"{path} must end in one of {', '.join(_LIBRARY_BY_SUFFIX)}"
            )
        return cls(
            _LIBRARY_BY_SUFFIX[file_path.suffix], file_path.read_bytes(), pattern
        )

    @property
    def digest(self) -> str:
        """SHA-256 of everything that affects tokenization: file, library, version and pattern."""
        settings = f"{self.library}\n{version(self.library)}\n{self.pattern}\n"
        return hashlib.sha256(settings.encode() + self.content).hexdigest()

    def processor(self) -> sentencepiece.SentencePieceProcessor:
        """Load the SentencePiece model from this file."""
        if self.library != "sentencepiece":
            raise ValueError("This needs a SentencePiece .model file")
        return sentencepiece.SentencePieceProcessor(model_proto=self.content)

    def encoder(self) -> Callable[[str], list[int]]:
        """Return a text-to-ids function with no special tokens, truncation or padding."""
        if self.library == "sentencepiece":
            return self.processor().encode
        if self.library == "tiktoken":
            lines = map(bytes.split, self.content.splitlines())
            ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
            return tiktoken.Encoding(
                "ranks", pat_str=self.pattern, mergeable_ranks=ranks, special_tokens={}
            ).encode_ordinary
        tokenizer = tokenizers.Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda text: tokenizer.encode(text, add_special_tokens=False).ids
