"""Plain Python versions of what the corpus operators compute, for small inputs."""

import hashlib
import re
from collections import Counter, defaultdict

import xxhash

SPACE = " \t\n\x0b\f\r"
UPPER = {c: c + 32 for c in range(65, 91)}


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def text_counts(text):
    """(words, characters in words, symbols, repeated lines, words in repeated windows)."""
    own = words(text)
    windows = [tuple(own[i : i + 3]) for i in range(len(own) - 2)]
    often = Counter(windows)
    covered = {i + j for i, window in enumerate(windows) if often[window] > 1 for j in range(3)}
    lines = [line for line in (text or "").split("\n") if words(line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(own), sum(map(len, own)), symbols, len(lines) - len(set(lines)), len(covered)


def without_common_lines(texts, least):
    """(lines, dropped, rest) of each text."""
    keys = [[line.strip(SPACE).translate(UPPER) for line in (text or "").split("\n")] for text in texts]
    found = Counter(key for own in keys for key in set(own) if key)
    result = []
    for text, own in zip(texts, keys, strict=True):
        lines = (text or "").split("\n")
        kept = [line for line, key in zip(lines, own, strict=True) if found[key] < least]
        result.append((len(lines), len(lines) - len(kept), "\n".join(kept)))
    return result


def fingerprint(text, n=3):
    own = words((text or "").translate(UPPER))
    if not own:
        return 0
    shingles = [" ".join(own[i : i + n]) for i in range(max(1, len(own) - n + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints, radius):
    """{id: smallest id that links lead to} for {id: fingerprint}."""
    root = {i: i for i in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(prints)
    for a in ids:
        for b in ids:
            if a < b and (prints[a] ^ prints[b]).bit_count() <= radius:
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: find(i) for i in ids}


def without_repeats(texts, length):
    """(bytes, removed, spans, rest) of each text."""
    data = [(text or "").encode() for text in texts]
    starts = defaultdict(list)
    for d, own in enumerate(data):
        for i in range(len(own) - length + 1):
            starts[hashlib.md5(own[i : i + length]).digest()].append((d, i))
    gone = [bytearray(len(own)) for own in data]
    for places in starts.values():
        if len(places) > 1:
            for d, i in places:
                gone[d][i : i + length] = b"\1" * length
    result = []
    for own, mask in zip(data, gone, strict=True):
        kept = bytes(b for b, m in zip(own, mask, strict=True) if not m)
        result.append((len(own), sum(mask), len(re.findall(b"\1+", bytes(mask))), kept))
    return result
