"""Fast encoders for public tokenizer definitions, and the bytes of their tokens."""

from __future__ import annotations

import functools
import json
import re

import sentencepiece
import tiktoken

#: How byte-level vocabularies with the merges of GPT-2 split a text before they merge bytes.
BYTE_LEVEL_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes that such a vocabulary writes as their own Latin-1 character; the others follow from U+0100 on.
SHOWN = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def byte_of_character() -> dict[str, int]:
    hidden = [b for b in range(256) if b not in SHOWN]
    return {chr(b): b for b in SHOWN} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


@functools.cache
def byte_level_encoder(definition: str) -> tiktoken.Encoding:
    """Encoder with the vocabulary of a byte-level ``tokenizer.json``, whose ids are in order of merging.

    It gives the ids that the tokenizers library gives, several times as fast.
    """
    parsed, byte = json.loads(definition), byte_of_character()
    special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
    ranks = {bytes(byte[c] for c in token): i for token, i in parsed["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens=special)


def encoder_bytes(encoder: tiktoken.Encoding) -> list[bytes]:
    """The bytes of every id."""
    return [encoder.decode_single_token_bytes(i) for i in range(encoder.n_vocab)]


def piece_bytes(processor: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """The bytes of every id of a SentencePiece model; a byte piece is its byte."""
    return [bytes([int(piece[3:5], 16)]) if processor.is_byte(i) else piece.replace("\u2581", " ").encode()
            for i, piece in enumerate(map(processor.id_to_piece, range(processor.get_piece_size())))]


_SPACES = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_NO_BLANK = _SPACES.replace(" ", "")
_WORD = re.compile(
    f"[{_SPACES}]*[^{_SPACES}]+(?:[{_NO_BLANK}][{_SPACES}]*[^{_SPACES}]*)*(?:[{_SPACES}]+\\Z)?|[{_SPACES}]+")


def split_at_blanks(text: str) -> list[str]:
    """Cut ``text`` before each run of white space that begins with a blank and isn't the end.

    No token of a byte-level vocabulary, or of a SentencePiece one without pieces across words,
    goes over such a place, so the parts can be encoded one by one.
    """
    return _WORD.findall(text)
