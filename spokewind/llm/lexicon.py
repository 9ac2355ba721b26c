"""A weighted lexicon matched with Aho-Corasick after normalising obfuscated spellings."""

import math
import re
import string
import unicodedata
from collections.abc import Iterable, Mapping

import ahocorasick
import regex

# Lowercase Cyrillic, Greek and other homoglyphs, aligned with their Latin equivalents below.
HOMOGLYPHS = "авсԁеһніјкморԛѕтѵԝхуαβεικορτυνωχγɑɡı"
LATIN_EQUIVALENTS = "abcdehhijkmopqstvwxyabeikoptuvwxyagi"

# Leetspeak substitutions. Since 1 can mean either i or l, both letters are normalised to i.
DIGIT_LETTERS = {
    "0": "o",
    "1": "i",
    "l": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
}
SYMBOL_LETTERS = {"@": "a", "$": "s", "!": "i"}

STEM_WILDCARD = "*"

_HOMOGLYPH_TO_LATIN = dict(zip(HOMOGLYPHS, LATIN_EQUIVALENTS, strict=True))
_UNCOMMON_CHAR = re.compile(r"[^\x00-\x7Fß-öø-ÿ]")
_IGNORABLE = regex.compile(r"[\p{Cf}\p{Script=Inherited}]")
_WORD_CHAR = regex.compile(r"[\p{L}\p{M}\p{N}]")
_SYMBOLS_AS_LETTERS = re.compile(r"[@$!]{1,2}(?=\w)")
_WORD_DELIMITERS = string.punctuation + "".join(map(chr, range(32)))
_ASCII_FOLDS = bytes.maketrans(
    ("".join(DIGIT_LETTERS) + _WORD_DELIMITERS).encode(),
    ("".join(DIGIT_LETTERS.values()) + " " * len(_WORD_DELIMITERS)).encode(),
)


def normalise_words(text: str) -> list[str]:
    """Split text into words, normalising case, homoglyphs, leetspeak and invisible characters.

    Accents are preserved because they distinguish words in many languages.
    """
    text = _UNCOMMON_CHAR.sub(
        _normalise_char, unicodedata.normalize("NFKC", text).lower()
    )
    if any(symbol in text for symbol in SYMBOL_LETTERS):
        text = _SYMBOLS_AS_LETTERS.sub(
            lambda match: "".join(map(SYMBOL_LETTERS.get, match[0])), text
        )
    return text.encode().translate(_ASCII_FOLDS).decode().split()


class Lexicon:
    """Weighted words and phrases, with an allowlist of phrases that suppress matches inside them.

    Entries match whole words; a trailing ``*`` makes the last word a prefix match.
    """

    def __init__(self, weights: Mapping[str, float], exceptions: Iterable[str] = ()):
        self.weights = dict(weights)
        self.exceptions = tuple(exceptions)
        self._automaton = None

    def __getstate__(self) -> dict:
        return vars(self) | {"_automaton": None}

    def weigh(self, text: str) -> tuple[int, float, list[str]]:
        """Return the word count, the total weight of the matches, and the distinct matched entries.

        Matches contained in a longer match are ignored.
        """
        words = normalise_words(text)
        matches = sorted(
            (end - length, -length, weight, entry)
            for end, (length, weight, entry) in self._matcher().iter(
                f" {' '.join(words)} "
            )
        )
        total, entries, max_end = 0.0, set(), -math.inf
        for start, neg_length, weight, entry in matches:
            if start - neg_length > max_end:
                max_end = start - neg_length
                total += weight
                entries.add(entry)
        return len(words), total, sorted(entries - {""})

    def _matcher(self) -> ahocorasick.Automaton:
        if self._automaton is None:
            self._automaton = ahocorasick.Automaton()
            # The automaton needs at least one pattern; this one never occurs in normalised text.
            self._automaton.add_word("\n", (1, 0.0, ""))
            weighted = [
                (entry, weight, entry) for entry, weight in self.weights.items()
            ]
            for phrase, weight, entry in weighted + [
                (text, 0.0, "") for text in self.exceptions
            ]:
                if words := normalise_words(phrase):
                    pattern = f" {' '.join(words)}" + (
                        "" if phrase.endswith(STEM_WILDCARD) else " "
                    )
                    self._automaton.add_word(pattern, (len(pattern), weight, entry))
            self._automaton.make_automaton()
        return self._automaton


def _normalise_char(found: re.Match) -> str:
    character = found[0]
    if _IGNORABLE.match(character):
        return ""
    return (
        _HOMOGLYPH_TO_LATIN.get(character, character)
        if _WORD_CHAR.match(character)
        else " "
    )
