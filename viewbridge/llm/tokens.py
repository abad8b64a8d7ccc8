"""Token ids of whole texts, encoded piece by piece with a memo.

Byte-pair tokenizers spend most of their time on words that they have seen
before. Their pre-tokenizers never join text across a space that stands
before a non-space, so a text can be cut there and each distinct piece
encoded once per worker. The ids equal those of encoding the text whole.
"""

from __future__ import annotations

import functools
import re
import struct

from tokenizers import Tokenizer

#: A space before a non-space: no token spans the boundary in front of it.
PIECE_BREAK = re.compile(r" (?=\S)")
#: One Latin word, perhaps with a comma or full stop: always one or two pre-tokens.
LATIN_WORD = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]?)")
#: Packs the ids of one word: by number of ids.
PACK_FEW = [struct.Struct(f"<{n}I").pack for n in range(16)]
#: Pieces that a worker remembers before it starts afresh (about 200 bytes each).
MEMO_PIECES = 700_000

_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
#: The byte-level alphabet: bytes without a printable character stand from code point 256 on.
BYTE_ALPHABET = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


class StartsWithSpace(LookupError):
    """A piece that plain splitting at spaces cut out of a longer run of white space."""


def as_bytes(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return PACK_FEW[len(ids)](*ids) if len(ids) < len(PACK_FEW) else struct.pack(f"<{len(ids)}I", *ids)


class PieceMemo(dict):
    """Piece of text -> bytes of its ids; unknown pieces are encoded on first use."""

    def __init__(self, tokenizer: Tokenizer, before: str, after_break: PieceMemo | None = None):
        super().__init__()
        self.tokenizer, self.before = tokenizer, before
        self.after_break = self if after_break is None else after_break
        self.lowers = bool(tokenizer.normalizer) and tokenizer.normalizer.normalize_str("A") == "a"
        self.prefix = tokenizer.pre_tokenizer.pre_tokenize_str(f"{before}a")[0][0][:-1]  # a space of the word's own
        self.line_break = as_bytes(tokenizer.encode("\n", add_special_tokens=False).ids)
        self.model = tokenizer.model
        self.marks = {mark: [token.id for token in self.model.tokenize(mark)] for mark in ("", ".", ",")}

    def word(self, word: str) -> list[int]:
        letters = word.lower() if self.lowers else word
        if not letters.isascii():  # ASCII letters stand for their own bytes
            letters = letters.encode().decode("latin-1").translate(BYTE_ALPHABET)
        return [token.id for token in self.model.tokenize(self.prefix + letters)]

    def __missing__(self, piece: str) -> bytes:
        if piece.isascii() and piece.isalpha():  # most unknown pieces
            ids = self.word(piece)
        elif match := LATIN_WORD.fullmatch(piece):
            word, mark = match.groups()
            ids = self.word(word) + self.marks[mark]
        else:
            if self.before and (not piece or piece[0].isspace()):
                raise StartsWithSpace
            head, line_break, tail = piece.partition("\n")
            if line_break and head and tail and not head[-1].isspace() and not tail[0].isspace():
                return self[head] + self.line_break + self.after_break[tail]
            ids = self.tokenizer.encode(self.before + piece, add_special_tokens=False).ids
        if len(self) >= MEMO_PIECES:
            self.clear()
        found = self[piece] = as_bytes(ids)
        return found


class TextEncoder:
    """Encodes texts with a tokenizer file, to the ids that the tokenizer itself gives for the whole text."""

    def __init__(self, path: str):
        tokenizer = Tokenizer.from_file(path)
        added = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
        #: Found in every text that holds an added token (such as "<|endoftext|>"); those are encoded whole.
        self.added = re.compile("|".join(map(re.escape, added)), re.IGNORECASE) if added else None
        common = set.intersection(*map(set, added)) if added else set()
        self.sign = min((c for c in common if not c.isalnum()), default="")
        self.tokenizer = tokenizer
        self.first = PieceMemo(tokenizer, "")
        self.later = PieceMemo(tokenizer, " ", self.first)

    def __call__(self, text: str | None) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers (null: none)."""
        if not text:
            return b""
        if self.added and self.sign in text and self.added.search(text):
            return as_bytes(self.tokenizer.encode(text, add_special_tokens=False).ids)
        try:
            first, *later = text.split(" ")
            return self.first[first] + b"".join(map(self.later.__getitem__, later))
        except StartsWithSpace:
            first, *later = PIECE_BREAK.split(text)
            return self.first[first] + b"".join(map(self.later.__getitem__, later))


@functools.lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """One encoder per tokenizer file and worker process; its memo serves all tasks of the worker."""
    return TextEncoder(path)
