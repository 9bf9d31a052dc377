"""Brute-force reference implementations of the corpus operators, used as test oracles."""

from __future__ import annotations

import re
import string
from collections import Counter
from fractions import Fraction
from itertools import combinations, groupby

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def windows(items, length: int) -> list:
    return [items[start : start + length] for start in range(len(items) - length + 1)]


def shingles(text: str | None, length: int) -> set[tuple]:
    tokens = tuple(words((text or "").translate(_LOWER)))
    return set(windows(tokens, min(length, len(tokens)))) if tokens else set()


def connected_components(
    sets: list[set], threshold: Fraction = Fraction(4, 5)
) -> list[int]:
    """Label each set with the lowest index in its component of the Jaccard similarity graph."""
    labels = list(range(len(sets)))
    for (i, a), (j, b) in combinations(enumerate(sets), 2):
        if labels[i] != labels[j] and a and len(a & b) >= threshold * len(a | b):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return labels


def split_paragraphs(
    text: str | None, min_words: int, least_words: int
) -> list[tuple[int, int, str]]:
    """Return (first line, last line, text) for each line and each block of short lines."""
    lines = (text or "").split("\n")
    non_blank = [n for n, line in enumerate(lines) if words(line)]
    spans = {(n, n) for n in non_blank}
    for is_short, (*indices,) in groupby(
        non_blank, lambda n: len(words(lines[n])) < min_words
    ):
        if is_short:
            spans.add((indices[0], indices[-1]))
    paragraphs = [
        (first, last, "\n".join(lines[first : last + 1]))
        for first, last in sorted(spans)
    ]
    return [
        paragraph for paragraph in paragraphs if len(words(paragraph[2])) >= least_words
    ]


def without_repeated_paragraphs(
    texts: list[str | None], min_words: int, least_words: int | None = None
) -> list[str | None]:
    shingle_sets = {
        (doc, first, last): shingles(content, 5)
        for doc, text in enumerate(texts)
        for first, last, content in split_paragraphs(
            text, min_words, least_words or min_words
        )
    }
    spans, to_remove = list(shingle_sets), set()
    for (doc, first, last), label in zip(
        spans, connected_components(list(shingle_sets.values()))
    ):
        source_doc, _, source_last = spans[label]
        if (doc, first) > (source_doc, source_last):
            to_remove |= {(doc, n) for n in range(first, last + 1)}
    lines = [enumerate(re.split("(?<=\n)", text or "")) for text in texts]
    return [
        text and "".join(line for n, line in lines[doc] if (doc, n) not in to_remove)
        for doc, text in enumerate(texts)
    ]


def find_repeated_passages(
    texts: list[str | None], length: int
) -> list[list[tuple[int, int]]]:
    """Return each text's byte ranges covered by previously seen n-grams of `length` words."""
    seen, results = set(), []
    for text in texts:
        content = (text or "").encode().lower()
        mask = bytearray(len(content))
        for window in windows(list(re.finditer(rb"\S+", content)), length):
            ngram = tuple(word[0] for word in window)
            start = window[0].start()
            end = window[-1].end()
            if ngram in seen:
                mask[start:end] = b"x" * (end - start)
            seen.add(ngram)
        results.append([match.span() for match in re.finditer(b"x+", mask)])
    return results


def without_repeated_lines(
    texts: list[str | None],
    min_lines: int,
    min_words: int = 51,
    min_copies: int | None = None,
) -> list[str | None]:
    counts = Counter(
        x.strip(string.whitespace) for text in texts for x in (text or "").split("\n")
    )
    frequent = {
        (line,) for line, count in counts.items() if min_copies and count >= min_copies
    }
    seen, to_remove = set(), set()
    for doc, text in enumerate(texts):
        lines = [line.strip(string.whitespace) for line in (text or "").split("\n")]
        non_blank = [n for n, line in enumerate(lines) if line]
        for length in range(1, min_lines + 1):
            for indices in windows(non_blank, length):
                window = tuple(lines[n] for n in indices)
                is_long = (
                    length == min_lines or len(words(" ".join(window))) >= min_words
                )
                if window in seen and (is_long or window in frequent):
                    to_remove |= {(doc, n) for n in range(indices[0], indices[-1] + 1)}
                seen.add(window)
    return [
        text
        and "\n".join(
            x for n, x in enumerate(text.split("\n")) if (doc, n) not in to_remove
        )
        for doc, text in enumerate(texts)
    ]


def remove_repeated_bytes(
    texts: list[str | None], length: int, keep_first: bool
) -> list[tuple]:
    """Return the removed byte ranges and the remaining bytes for each text."""
    contents = [(text or "").encode() for text in texts]
    counts = Counter(
        window for content in contents for window in windows(content, length)
    )
    seen, results = set(), []
    for content in contents:
        mask = bytearray(len(content))
        for start, window in enumerate(windows(content, length)):
            if window in seen or (counts[window] > 1 and not keep_first):
                mask[start : start + length] = b"x" * length
            seen.add(window)
        remaining = bytes(byte for byte, masked in zip(content, mask) if not masked)
        results.append(
            ([match.span() for match in re.finditer(b"x+", mask)], remaining)
        )
    return results


def tiles(pattern: list, text: list, min_match: int) -> list[tuple[int, int, int]]:
    pattern, text, matches = list(pattern), list(text), []

    def match_length(pattern_pos: int, text_pos: int) -> int:
        pairs = zip([*pattern[pattern_pos:], None], [*text[text_pos:], None])
        return next(n for n, (a, b) in enumerate(pairs) if a is None or a != b)

    while True:
        starts = [(i, j) for i in range(len(pattern)) for j in range(len(text))]
        i, j = max(starts, key=lambda start: match_length(*start), default=(0, 0))
        if (length := match_length(i, j)) < min_match:
            return matches
        pattern[i : i + length] = text[j : j + length] = [None] * length
        matches.append((i, j, length))


def signals(text: str | None) -> dict[str, int]:
    tokens = tuple(words(text))
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = windows(tokens, 3)
    counts = Counter(trigrams)
    repeated = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
    }
