"""Tokenizers whose tokens spell out the bytes of a text, with a space put before it.

Their files are read where the job is planned, so executors do not need them.
"""

import os
from collections.abc import Callable
from pathlib import Path
from typing import Protocol

import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

Encode = Callable[[list[str]], list[list[int]]]

# A byte-level vocabulary writes these bytes as themselves, and the others as U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"


class ByteMappedTokenizer(Protocol):
    token_bytes: pa.BinaryArray

    def load(self) -> Encode:
        """A function from texts that start with the added space to ids, none of them special."""


class ByteLevelTokenizer:
    """A byte-level BPE in a JSON file of the ``tokenizers`` library."""

    def __init__(self, path: str | Path):
        tokenizer = Tokenizer.from_file(str(path))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._definition = tokenizer.to_str()
        hidden = sorted(set(range(0x100)).difference(_PRINTABLE_BYTES))
        to_latin = {0x100 + number: byte for number, byte in enumerate(hidden)}
        entries = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
        spelled = [
            one.translate(to_latin).encode("latin-1", "replace") for one in entries
        ]
        self.token_bytes = pa.array(spelled)

    def load(self) -> Encode:
        # The other cores belong to other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        return lambda texts: [
            one.ids
            for one in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]


class SentencePieceTokenizer:
    """A SentencePiece model that adds the leading space itself."""

    def __init__(self, path: str | Path):
        self._model = Path(path).read_bytes()
        pieces = SentencePieceProcessor(model_proto=self._model)
        spelled = [
            (
                bytes.fromhex(piece[3:-1])
                if pieces.is_byte(number)
                else piece.replace(_SPACE_MARKER, " ").encode()
            )
            for number, piece in enumerate(map(pieces.id_to_piece, range(len(pieces))))
        ]
        self.token_bytes = pa.array(spelled)

    def load(self) -> Encode:
        pieces = SentencePieceProcessor(model_proto=self._model)
        return lambda texts: pieces.encode([text[1:] for text in texts], num_threads=1)
