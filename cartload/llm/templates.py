"""Normalise texts to templates by replacing numbers, names and units with typed placeholders."""

from typing import NamedTuple

import numpy as np

from cartload.llm.arrays import sizes_to_offsets
from cartload.llm.text import span_hashes, token_spans

WORD, NUMBER, NAME, UNIT = range(4)

# English number words.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen half twice""".split()

# Units of length, mass, volume, time, speed, percentage and currency. Plurals are added below.
UNIT_WORDS = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile
    milligram gram kilogram ounce pound ton tonne
    milliliter millilitre liter litre cup pint gallon
    second minute hour day week month year
    degree cent dollar euro""".split()
UNIT_FORMS = """
    mm cm m km inch inches ft foot feet mg g kg oz lb lbs ml l sec min hr hrs mph kph
    percent usd eur gbp yen""".split()

# Common English sentence starters, which are not treated as names when capitalised.
SENTENCE_START_WORDS = """
    a after all an and are as at before but by calculate can compute did do does each every find
    for from given he her his how i if in is it its let of on she so solve suppose that the their
    then there these they this to we what when where which while who why with you""".split()

# Lookup tables indexed by UTF-16 code unit. Both halves of a surrogate pair count as letters.
_CODE_UNITS = [chr(code) for code in range(1 << 16)]
_LOWER = np.array([ord(char.lower()[0]) for char in _CODE_UNITS], np.uint16)
_IS_WORD_CHAR = np.array(
    [char.isalnum() or "\ud800" <= char <= "\udfff" for char in _CODE_UNITS]
)
_KIND_BY_INITIAL = np.array(
    [
        NUMBER if char.isnumeric() else NAME if char.isupper() else WORD
        for char in _CODE_UNITS
    ],
    np.uint8,
)
_IS_CONNECTOR = np.array([char in " \N{NO-BREAK SPACE}-'’" for char in _CODE_UNITS])
_ENDS_SENTENCE = np.array(
    [char in '\n\r\t.!?:;…"“”„«»。！？：' for char in _CODE_UNITS]
)


class Tokens(NamedTuple):
    """A batch of tokenised texts: lower-cased token ``hashes``, ``kinds`` and per-text ``offsets``.

    ``is_attached`` marks tokens separated from the previous token by a single space, hyphen or
    apostrophe. ``opens`` marks tokens that start a text, line, sentence or quotation, or that
    follow a colon, semicolon or tab.
    """

    hashes: np.ndarray
    kinds: np.ndarray
    is_attached: np.ndarray
    opens: np.ndarray
    offsets: np.ndarray

    def literal(self) -> "Tokens":
        """Return a copy with every token marked as a plain word, so none becomes a placeholder."""
        return self._replace(kinds=np.full_like(self.kinds, WORD))

    def slotted(self) -> "Tokens":
        """Return a copy with each multi-word number, name or unit merged into a single token.

        A name uses the hash of its last word, because earlier words may be capitalised only
        because they start the sentence.
        """
        is_continuation = (
            self.is_attached
            & (self.kinds != WORD)
            & (self.kinds == np.roll(self.kinds, 1))
        )
        first_idx = np.flatnonzero(~is_continuation)
        last_idx = np.flatnonzero(~np.roll(is_continuation, -1))
        kinds = self.kinds[first_idx]
        hash_sums = np.add.reduceat(self.hashes, first_idx)
        hashes = np.where(kinds == NAME, self.hashes[last_idx], hash_sums)
        offsets = np.searchsorted(first_idx, self.offsets)
        return Tokens(
            hashes, kinds, self.is_attached[first_idx], self.opens[first_idx], offsets
        )

    def template(self) -> np.ndarray:
        """Return the hashes with each number, name and unit replaced by its kind's placeholder."""
        return np.where(
            self.kinds == WORD, self.hashes, _PLACEHOLDER_HASHES[self.kinds]
        )


def tokenise(texts: list[bytes]) -> Tokens:
    """Split texts into alphanumeric tokens and classify each token.

    Classification ignores context, so a passage has the same template wherever it appears. A
    number is a number word, or starts with a digit and may contain points and commas. A name is
    any other capitalised word that is neither a unit nor a common sentence starter.
    """
    tokens = _split([text.decode(errors="replace") for text in texts])
    prefilter_idx = tokens.hashes.view(np.int64) & (len(_LEXICON_PREFILTER) - 1)
    candidate_idx = np.flatnonzero(_LEXICON_PREFILTER[prefilter_idx])
    lexicon_idx = np.searchsorted(_LISTED_HASHES[:-1], tokens.hashes[candidate_idx])
    in_lexicon = _LISTED_HASHES[lexicon_idx] == tokens.hashes[candidate_idx]
    tokens.kinds[candidate_idx[in_lexicon]] = _LISTED_KINDS[lexicon_idx[in_lexicon]]
    return tokens


def _split(texts: list[str]) -> Tokens:
    """Split texts into tokens, assigning each a provisional kind from its first character."""
    encoded = [f"{text}\n".encode("utf-16-le") for text in texts]
    code_units = np.frombuffer(b"".join(encoded), np.uint16)
    lookup_idx = code_units.astype(np.intp)
    in_word = _IS_WORD_CHAR[lookup_idx]
    separator_idx = np.flatnonzero((code_units == ord(".")) | (code_units == ord(",")))
    prev_kinds = _KIND_BY_INITIAL[code_units[separator_idx - 1]]
    next_kinds = _KIND_BY_INITIAL[code_units[separator_idx + 1]]
    in_word[separator_idx] = (prev_kinds == NUMBER) & (next_kinds == NUMBER)

    starts, lengths = token_spans(in_word)
    hashes = span_hashes(_LOWER[lookup_idx].tobytes(), 2 * starts, 2 * lengths)
    text_offsets = sizes_to_offsets(np.array([len(text) // 2 for text in encoded]))
    kinds = _KIND_BY_INITIAL[code_units[starts]]
    is_attached = _IS_CONNECTOR[code_units[starts - 1]] & in_word[starts - 2]
    sentence_ends = np.flatnonzero(_ENDS_SENTENCE[lookup_idx])
    is_sentence_start = np.zeros(len(starts) + 1, bool)
    is_sentence_start[0] = is_sentence_start[
        np.searchsorted(starts, sentence_ends[~in_word[sentence_ends]])
    ] = True
    return Tokens(
        hashes,
        kinds,
        is_attached,
        is_sentence_start[:-1],
        np.searchsorted(starts, text_offsets),
    )


def _build_lexicon() -> tuple[np.ndarray, np.ndarray]:
    units = [*UNIT_WORDS, *(f"{unit}s" for unit in UNIT_WORDS), *UNIT_FORMS]
    words_by_kind = {WORD: SENTENCE_START_WORDS, NUMBER: NUMBER_WORDS, UNIT: units}
    tokens = _split([" ".join(words) for words in words_by_kind.values()])
    order = np.argsort(tokens.hashes)
    return (
        tokens.hashes[order],
        np.repeat(list(words_by_kind), np.diff(tokens.offsets))[order],
    )


_PLACEHOLDER_HASHES = span_hashes(b"<w><n><p><u>", 3 * np.arange(4), np.full(4, 3))
_LISTED_HASHES, _LISTED_KINDS = _build_lexicon()
# Prefilter on the low bits of the lexicon hashes, which rejects most words without a binary search.
_LEXICON_PREFILTER = np.isin(np.arange(1 << 16), _LISTED_HASHES.astype(np.uint16))
