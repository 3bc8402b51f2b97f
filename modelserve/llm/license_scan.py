"""Search for short license notices, also where they are misspelt.

Texts are compared word by word: words are runs of letters and digits (and any
non-ASCII character), A to Z lower-cased, joined by single spaces.

A notice may differ by a few edits.  It is split into one piece more than it may
have edits, so at least one piece must occur unchanged.  One Aho-Corasick pass
finds all pieces of all notices; only around a found piece does the regex library
match the whole notice with a bounded number of errors.  Exact license names are
counted as well, at every place.

Defined cases: a null or empty text has no words, no place and score 0.  Texts of
any length are searched whole.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelserve.llm.text import LOWER_BYTES

# Names that always count, with their labels.
NAMES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Short notices as their owners word them, with their labels.
NOTICES = {
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "licensed under the apache license version 2 0": "apache",
    "licensed under the gnu general public license": "gpl",
    "redistribution and use in source and binary forms with or without modification": "bsd",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "subject to the terms of the mozilla public license": "mpl",
    "free and unencumbered software released into the public domain": "unlicense",
    "licensed under a creative commons attribution": "cc-by",
    "licensed under cc by 4 0": "cc-by",
    "licensed under cc by sa 4 0": "cc-by-sa",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under cc by nd 4 0": "cc-by-nd",
    "licensed under cc by nc sa 4 0": "cc-by-nc-sa",
    "licensed under cc by nc nd 4 0": "cc-by-nc-nd",
    "licensed under the gnu lesser general public license": "lgpl",
    "licensed under the gnu affero general public license": "agpl",
    "released under the bsd license": "bsd",
    "released under the mozilla public license": "mpl",
}
# Words that tell licenses apart; a misspelt notice must have just those of its model.
NAMING_WORDS = frozenset(
    ["mit", "bsd", "isc", "apache", "gnu", "lesser", "affero", "mozilla", "nc", "nd", "sa"]
)
CHARACTERS_PER_EDIT = 12

FOUND = (
    "struct<n_words: bigint, n_names: bigint, first_word: bigint, last_word: bigint,"
    " name_labels: array<string>,"
    " notices: array<struct<label: string, first_word: bigint, last_word: bigint, errors: int,"
    " similarity: double>>>"
)

_WORD_BYTES = bytes(
    b if b >= 128 or chr(b) in string.ascii_letters + string.digits else 32 for b in LOWER_BYTES
)


class NoticeFinder:
    """Finds notices with at most one edit in ``CHARACTERS_PER_EDIT`` characters."""

    def __init__(self, notices: dict[str, str]) -> None:
        self.notices = []
        pieces: dict[str, list[tuple[int, int]]] = {}
        for number, (notice, label) in enumerate(notices.items()):
            edits = len(notice) // CHARACTERS_PER_EDIT
            pattern = regex.compile(f"(?b)(?:{regex.escape(notice)}){{e<={edits}}}")
            self.notices.append((notice, label, edits, pattern))
            cuts = [len(notice) * i // (edits + 1) for i in range(edits + 2)]
            for first, last in zip(cuts[:-1], cuts[1:], strict=True):
                pieces.setdefault(notice[first:last], []).append((number, first))
        self.seeds = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.seeds.add_word(piece, (len(piece), places))
        self.seeds.make_automaton()

    def find(self, text: str) -> Iterator[tuple[str, int, int, int, float]]:
        """(label, start, end, errors, similarity) of each notice, in characters."""
        searched = [0] * len(self.notices)
        for end, (length, places) in self.seeds.iter(text):
            for number, offset in places:
                notice, label, edits, pattern = self.notices[number]
                start = max(searched[number], end + 1 - length - offset - edits)
                stop = end + 1 - length - offset + len(notice) + edits
                match = pattern.search(text, start, max(start, stop))
                if match and _naming_words(text, *match.span()) == NAMING_WORDS.intersection(notice.split()):
                    searched[number] = match.end()
                    errors = sum(match.fuzzy_counts)
                    yield label, match.start(), match.end(), errors, 1 - errors / len(notice)


def _naming_words(text: str, start: int, end: int) -> frozenset[str]:
    """The naming words among the words that a stretch of ``text`` touches."""
    first, last = text.rfind(" ", 0, start + 1), text.find(" ", end - 1)
    return NAMING_WORDS.intersection(text[first + 1 : last].split())


def _exact_places(text: str, names: dict[str, str]) -> tuple[list[int], set[str]]:
    """The word numbers where a name starts, and the labels of the names found."""
    places, labels = [], set()
    for name, label in names.items():
        at, word, counted = text.find(f" {name} "), 0, 0
        while at >= 0:
            word += text.count(" ", counted, at)
            counted = at
            places.append(word)
            labels.add(label)
            at = text.find(f" {name} ", at + 1)
    return places, labels


def _best(found: Iterator[tuple]) -> list[tuple]:
    """Where notices overlap, the one that matches best, in the order of the text."""
    kept: list[tuple] = []
    for notice in sorted(found, key=lambda n: (n[1], n[2])):
        if not kept or notice[1] >= kept[-1][2]:
            kept.append(notice)
        elif notice[4] > kept[-1][4]:
            kept[-1] = notice
    return kept


def scan(text: str | None, finder: NoticeFinder, names: dict[str, str]) -> dict:
    words = (text or "").encode().translate(_WORD_BYTES).split()
    joined = f" {b' '.join(words).decode()} "
    places, labels = _exact_places(joined, names)
    notices = []
    for label, start, end, errors, similarity in _best(finder.find(joined)):
        first, last = joined.count(" ", 0, start + 1) - 1, joined.count(" ", 0, end) - 1
        notices.append({"label": label, "first_word": first, "last_word": last,
                        "errors": errors, "similarity": similarity})
    return {
        "n_words": len(words),
        "n_names": len(places),
        "first_word": min(places, default=None),
        "last_word": max(places, default=None),
        "name_labels": sorted(labels),
        "notices": notices,
    }


def license_notices(
    docs: DataFrame, notices: dict[str, str] = NOTICES, names: dict[str, str] = NAMES
) -> DataFrame:
    """``doc_id`` and ``found``: the places of exact names and the spans of notices."""

    @F.arrow_udf(FOUND)
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        finder = NoticeFinder(notices)
        for batch in batches:
            yield pa.array([scan(t.as_py(), finder, names) for t in batch], _found_type())

    return docs.select("doc_id", found("text").alias("found"))


def _found_type() -> pa.DataType:
    whole, words = pa.int64(), [("first_word", pa.int64()), ("last_word", pa.int64())]
    notice = [("label", pa.string()), *words, ("errors", pa.int32()), ("similarity", pa.float64())]
    return pa.struct(
        [("n_words", whole), ("n_names", whole), *words, ("name_labels", pa.list_(pa.string())),
         ("notices", pa.list_(pa.struct(notice)))]
    )
