"""Byte-pair encoding by dynamic programming over prefixes.

A word's encoding is built left to right: for every prefix exactly one token
can stand last. It is a vocabulary token that ends there, found by an
automaton over the vocabulary, and that may follow the last token of the
prefix before it. Whether two tokens may stand side by side depends on the two
alone, so the answers are remembered. Nothing is merged or encoded again.
"""

from __future__ import annotations

import json
import re
import unicodedata

import regex
from tokenizers import Tokenizer

_NEVER = 1 << 60
_END = "\0"
#: Up to here lower-casing and composing are the same in Python and in the tokenizer library.
_LAST_LATIN = "ɏ"


class Vocabulary:
    """The tokens of a `tokenizers` JSON file with BPE merges and an end-of-word suffix.

    `pieces` splits text as that file asks, special tokens included; `last_tokens`
    and `encode` run the dynamic programme on one piece.
    """

    MEMORY = 400_000

    def __init__(self, definition: str):
        content = json.loads(definition)
        model = content["model"]
        if model["type"] != "BPE" or not model.get("end_of_word_suffix"):
            raise ValueError("a BPE vocabulary with an end-of-word suffix is needed")
        self.library = Tokenizer.from_str(definition)
        suffix = model["end_of_word_suffix"]
        self.ids = {_plain(token, suffix): number for token, number in model["vocab"].items()}
        self.tokens = {number: token for token, number in model["vocab"].items()}
        self.specials = {x["content"]: x["id"] for x in content.get("added_tokens", [])}
        self.tokens |= {number: token for token, number in self.specials.items()}
        self.ranks: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            pair = self.ids[_plain(left, suffix)], self.ids[_plain(right, suffix)]
            self.ranks[pair] = rank
            self.parts.setdefault(self.ids[_plain(left + right, suffix)], (*pair, rank))
        usable = [x for x, number in self.ids.items() if len(x) == 1 or x[1:] == _END or number in self.parts]
        self._usable = {x: self.ids[x] for x in usable}
        self._heads = {x[:end] for x in usable for end in range(len(x) + 1)}
        self._states: dict[str, dict] = {}
        self._root = self._state("")
        self._spines: dict[tuple[int, int], list[tuple[int, int]]] = {}
        self._fits: dict[int, bool] = {}
        self._known: dict[bytes, tuple[int, ...]] = {}
        self._words: dict[str, list[int]] = {}
        self._special = re.compile("|".join(map(re.escape, self.specials))) if self.specials else None
        self._split = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
        self._bytes = _byte_letters()

    def _spine(self, token: int, side: int) -> list[tuple[int, int]]:
        """The parts of a token along one edge, smallest first, each with the rank of the merge that takes it up."""
        found = self._spines.get((token, side))
        if found is None:
            found, inner, taken = [], token, _NEVER
            while True:
                found.append((inner, taken))
                if inner not in self.parts:
                    break
                taken = self.parts[inner][2]
                inner = self.parts[inner][side]
            found.reverse()
            self._spines[token, side] = found
        return found

    def may_follow(self, left: int, right: int) -> bool:
        """Whether merging leaves the border between two neighbouring tokens alone.

        The parts touching the border grow as merges of rising rank take them
        up. The border falls if the two parts on it merge before either is
        taken up; of equal ranks the leftmost merge comes first.
        """
        key = left << 32 | right
        fits = self._fits.get(key)
        if fits is None:
            before, after = self._spine(left, 1), self._spine(right, 0)
            i = j = 0
            while True:
                (x, x_taken), (y, y_taken) = before[i], after[j]
                rank = self.ranks.get((x, y), _NEVER)
                if rank < x_taken and rank <= y_taken and rank != _NEVER:
                    fits = False
                    break
                if x_taken == y_taken == _NEVER:
                    fits = True
                    break
                if x_taken <= y_taken:
                    i += 1
                else:
                    j += 1
            if len(self._fits) >= 4 * self.MEMORY:
                self._fits.clear()
            self._fits[key] = fits
        return fits

    def _state(self, tail: str) -> dict:
        """The automaton's state for the longest end of what was read that starts a token.

        Maps a next letter to the next state, and None to the tokens that end
        here with their lengths, longest first. States are made when first met.
        """
        state = self._states.get(tail)
        if state is None:
            ends = (tail[i:] for i in range(len(tail)))
            state = {"": tail, None: tuple((len(x), self._usable[x]) for x in ends if x in self._usable)}
            self._states[tail] = state
        return state

    def _advance(self, state: dict, letter: str) -> dict:
        tail = state[""] + letter
        while tail not in self._heads:
            tail = tail[1:]
        state[letter] = found = self._state(tail)
        return found

    def last_tokens(self, piece: str) -> tuple[list[int], list[int], list[int]]:
        """For every prefix of a piece: its last token, where that starts, and the number of tokens.

        The piece ends in the end-of-word mark, which belongs to its last letter.
        """
        last, start, count = [-1], [0], [0]
        fits, may_follow, state = self._fits, self.may_follow, self._root
        for end, letter in enumerate(piece, 1):
            state = state.get(letter) or self._advance(state, letter)
            for length, token in state[None]:
                before = end - length
                if before:
                    pair = last[before] << 32 | token
                    if not (fits[pair] if pair in fits else last[before] >= 0 and may_follow(last[before], token)):
                        continue
                last.append(token)
                start.append(before)
                count.append(count[before] + 1)
                break
            else:  # the end mark alone is no prefix
                last.append(-1)
                start.append(end - 1)
                count.append(count[-1])
        return last, start, count

    def encode_piece(self, piece: str) -> list[int]:
        found = self._words.get(piece)
        if found is None:
            last, start, _ = self.last_tokens(piece)
            found, end = [], len(piece)
            while end:
                found.append(last[end])
                end = start[end]
            found.reverse()
            if len(self._words) >= self.MEMORY:
                self._words.clear()
            if len(piece) < 64:
                self._words[piece] = found
        return found

    def pieces(self, text: str) -> list[str | int]:
        """Words as byte letters with the end mark; a special token as its id."""
        if self._special and "<" in text and self._special.search(text):
            found: list[str | int] = []
            at = 0
            for special in self._special.finditer(text):
                found += self.pieces_of_plain(text[at : special.start()])
                found.append(self.specials[special[0]])
                at = special.end()
            return found + self.pieces_of_plain(text[at:])
        return self.pieces_of_plain(text)

    def pieces_of_plain(self, text: str) -> list[str]:
        if not text:
            return []
        if text.isascii():
            return [x + _END for x in self._split.findall(text.lower())] if _PRINTABLE.fullmatch(text) else self._by_library(text)
        if max(text) <= _LAST_LATIN and _PRINTABLE.fullmatch(text):
            words = self._split.findall(unicodedata.normalize("NFC", text).lower())
            return [x.encode().decode("latin-1").translate(self._bytes) + _END for x in words]
        return self._by_library(text)

    def _by_library(self, text: str) -> list[str]:
        normal = self.library.normalizer.normalize_str(text) if self.library.normalizer else text
        return [piece + _END for piece, _ in self.library.pre_tokenizer.pre_tokenize_str(normal)]

    def encode(self, text: str) -> list[int]:
        found: list[int] = []
        for piece in self.pieces(text):
            found += (piece,) if isinstance(piece, int) else self.encode_piece(piece)
        return found

    def token_bytes(self) -> list[bytes]:
        """Each id's token as it appears in decoded text, in UTF-8; the tokens of a text are joined by spaces."""
        if self.library.decoder is not None:
            raise ValueError("only vocabularies without a decoder are joined by spaces")
        return [self.tokens.get(x, "").encode() for x in range(max(self.tokens) + 1)]

    def encode_chunk(self, chunk: bytes) -> tuple[int, ...]:
        """`encode` for a text without white space, remembered: such chunks repeat all over a corpus."""
        found = self._known.get(chunk)
        if found is None:
            if len(self._known) >= self.MEMORY:
                self._known.clear()
            found = tuple(self.encode(chunk.decode()))
            if len(chunk) < 64:
                self._known[chunk] = found
        return found


#: Visible characters up to the last Latin letter that the file's rules treat alike in both libraries.
_PRINTABLE = re.compile("[\x21-\x7e¡-¬®-ɏ]*")


def _plain(token: str, suffix: str) -> str:
    return token[: -len(suffix)] + _END if token.endswith(suffix) and token != suffix else token


def _byte_letters() -> dict[int, str]:
    """The visible letter that stands for each byte: itself where it prints, else the next from U+0100 on."""
    prints = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [x for x in range(256) if x not in prints]
    return {x: chr(x) for x in prints} | {x: chr(0x100 + i) for i, x in enumerate(others)}


_LOADED: dict[str, Vocabulary] = {}


def vocabulary(definition: str) -> Vocabulary:
    """The vocabulary of a JSON definition, built once per process."""
    if definition not in _LOADED:
        _LOADED.clear()
        _LOADED[definition] = Vocabulary(definition)
    return _LOADED[definition]
