"""Cut texts where byte-level BPE can never merge, so that results for recurring words are computed once."""

from __future__ import annotations

import re

import regex

#: How byte-level BPE vocabularies of this family split a text before merging.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_RUN = re.compile(r"\s\s")
_WORD_START = re.compile(r" (?=\S)")


def split_words(text: str) -> list[str]:
    """Parts of a text: the first as it is, each further one with a single space taken off its front.

    A space before a non-space always begins a new piece of PIECES, so the pieces of a text
    are those of its parts.  Where no white space touches other white space, every space is
    such a place or the end of the text, and the plain (much faster) split finds the same.
    """
    return _WORD_START.split(text) if _RUN.search(text) else text.split(" ")
