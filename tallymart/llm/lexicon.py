"""Weighted lexicon matching that handles obfuscated text, such as homoglyphs and leetspeak."""

import math
import re
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import ahocorasick

# Map Cyrillic and Greek homoglyphs to their Latin counterparts.
_HOMOGLYPHS = {
    **dict(zip("АВЕКМНОРСТУХЅІЈ", "ABEKMHOPCTYXSIJ")),
    **dict(zip("авекмнорстухѕіјһӏԁԛԝ", "abekmhopctyxsijhldqw")),
    **dict(zip("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "ABEZHIKMNOPTYX")),
    **dict(zip("αεικνορτυχ", "aeikvoptux")),
}
# Leetspeak substitutions. The digit 1 is ambiguous (i or l), so it is resolved at match time.
_LEETSPEAK_TABLE = str.maketrans("0345789@$", "oeastbgas")
_LEETSPEAK_PATTERN = re.compile(r"[0-9@$]+")

# Allowlist of benign phrases that contain otherwise insulting words.
EXCEPTION_PHRASES = (
    "circus clown*",
    "clown fish*",
    "idiot proof",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "trash bag*",
    "trash bin*",
    "trash can",
    "trash cans",
    "trash collect*",
)


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms, and exception phrases within which matches are ignored.

    A term or phrase is one or more whole words. A trailing ``*`` allows a suffix on the last word; ``+`` requires one.
    The weights of a text's matches are summed and divided by :func:`length_norm`. The score is the logistic function
    of that value plus ``bias``.
    """

    weights: Mapping[str, float]
    bias: float = -4.0
    exceptions: Sequence[str] = EXCEPTION_PHRASES

    def score(self, matches: Mapping[str, int], n_words: int) -> float:
        normalised_weight = sum(
            self.weights[term] * count for term, count in matches.items()
        ) / length_norm(n_words)
        return (1 + math.tanh((self.bias + normalised_weight) / 2)) / 2


def length_norm(n_words: int) -> float:
    """Return the length normalisation factor sqrt(n_words / 100), with ``n_words`` clamped to at least 25."""
    return math.sqrt(max(n_words, 25) / 100)


class _LazyTranslationTable(dict):
    """A ``str.translate`` table that computes and caches each character's mapping on first lookup."""

    def __missing__(self, code_point: int) -> str:
        character = chr(code_point)
        if character.isalnum() or character in "@$":
            normalised = _HOMOGLYPHS.get(character, character).lower()
        else:
            # Strip format characters and combining marks so they do not split words; anything else is a separator.
            normalised = (
                ""
                if unicodedata.category(character) in ("Cf", "Mn", "Mc", "Me")
                else " "
            )
        self[code_point] = normalised
        return normalised


_TRANSLATION_TABLE = _LazyTranslationTable()


def get_normalised_variants(text: str) -> list[list[str]]:
    """Tokenise text into lowercase words, replacing homoglyphs and word-internal leetspeak with plain letters.

    Digits and symbols at a word boundary may be noise or leetspeak. The first variant strips them; if there are any,
    a second variant decodes them as letters.
    """
    normalised = unicodedata.normalize("NFKC", text).translate(_TRANSLATION_TABLE)
    stripped, num_matches = _LEETSPEAK_PATTERN.subn(
        partial(_decode_leetspeak, at_edges=False), normalised
    )
    decoded = (
        _LEETSPEAK_PATTERN.sub(partial(_decode_leetspeak, at_edges=True), normalised)
        if num_matches
        else stripped
    )
    return (
        [stripped.split()]
        if stripped == decoded
        else [stripped.split(), decoded.split()]
    )


def _decode_leetspeak(run: re.Match, at_edges: bool) -> str:
    neighbours = (
        run.string[max(run.start() - 1, 0) : run.start()],
        run.string[run.end() : run.end() + 1],
    )
    num_adjacent_letters = sum(map(str.isalpha, neighbours))
    if not num_adjacent_letters:
        return run[0]
    return (
        run[0].translate(_LEETSPEAK_TABLE)
        if num_adjacent_letters == 2 or at_edges
        else ""
    )


def _normalise_confusables(text: str) -> str:
    return text.replace("l", "i").replace("1", "i")


class LexiconMatcher:
    """Finds all terms and exceptions of a lexicon in one pass over a text, with an Aho-Corasick automaton."""

    def __init__(self, lexicon: Lexicon):
        entries_by_skeleton = defaultdict(list)
        for phrase, term in [
            *zip(lexicon.weights, lexicon.weights),
            *[(exception, None) for exception in lexicon.exceptions],
        ]:
            if words := get_normalised_variants(phrase)[-1]:
                pattern = (
                    " " + " ".join(words) + ("" if phrase.endswith(("*", "+")) else " ")
                )
                entries_by_skeleton[_normalise_confusables(pattern)].append(
                    (pattern, phrase.endswith("+"), term)
                )
        self._automaton = ahocorasick.Automaton()
        for skeleton, entries in entries_by_skeleton.items():
            self._automaton.add_word(skeleton, entries)
        self._automaton.make_automaton()

    def match(self, text: str) -> tuple[Counter[str], int]:
        """Return each term's maximum count across text variants, excluding exception phrases, and the word count."""
        variants = get_normalised_variants(text)
        return reduce(Counter.__or__, map(self._count, variants)), len(variants[0])

    def _count(self, words: list[str]) -> Counter[str]:
        padded_text = f" {' '.join(words)} "
        hits = []
        exception_mask = bytearray(len(padded_text))
        for end_index, entries in (
            self._automaton.iter(_normalise_confusables(padded_text))
            if len(self._automaton)
            else ()
        ):
            for pattern, requires_suffix, term in entries:
                if requires_suffix and padded_text[end_index + 1] == " ":
                    continue
                span = slice(end_index + 1 - len(pattern), end_index + 1)
                if all(
                    actual in (expected, "1")
                    for actual, expected in zip(padded_text[span], pattern)
                ):
                    if term is None:
                        exception_mask[span] = b"\x01" * len(pattern)
                    else:
                        hits.append((term, span))
        return Counter(term for term, span in hits if not all(exception_mask[span]))
