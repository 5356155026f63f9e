"""Tokenization of terms and titles, normalized for case, accents and punctuation."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from solemart.functions.columns import ColumnOrName, evaluate_once

# Differences in shorter words, or words with digits, are not typos: "Low" is not "Lot".
MIN_TYPO_LENGTH = 6

# Variants longer than this are hashed without being materialized as strings.
_MAX_MATERIALIZED_LENGTH = 32
_HASH_MODULUS = 2**60

# Maps accented Latin letters to their ASCII base letters.
_UNACCENTED_LETTERS = {
    letter: parts[0]
    for letter in map(chr, range(0xE0, 0x250))
    if letter.islower() and (parts := unicodedata.normalize("NFD", letter))[0].isascii()
}


def normalize_text(text: ColumnOrName) -> Column:
    """Lowercase text, strip accents and apostrophes, and separate words with single spaces.

    A decimal number remains a single token.
    """
    # translate() deletes characters that have no replacement, here the apostrophes.
    accented = "".join(_UNACCENTED_LETTERS) + "'’"
    unaccented = "".join(_UNACCENTED_LETTERS.values())
    letters = F.translate(F.lower(text), accented, unaccented)
    return F.trim(
        F.regexp_replace(letters, r"(?:(?!(?<=\d)\.\d)[^\p{L}\p{M}\p{N}])++", " ")
    )


def split_words(normalized_text: ColumnOrName) -> Column:
    """Split the output of ``normalize_text`` into an array of words."""
    return F.array_remove(F.split(normalized_text, " "), "")


def is_typo_candidate(word: Column) -> Column:
    """Check whether a word is alphabetic and long enough to treat a one-letter edit as a typo."""
    return word.rlike(rf"^\p{{L}}{{{MIN_TYPO_LENGTH},}}\z")


def deletion_variant_hashes(word: Column) -> Column:
    """Return the hashes of a word and each of its single-letter deletion variants.

    Two words share a hash when one letter was deleted, inserted, substituted or moved. The cost is
    linear in word length: a long variant is hashed as the sum of its trigram hashes, and a
    deletion changes only a few trigrams.
    """
    length = F.length(word)
    direct_hashes = F.transform(
        F.sequence(F.lit(1), length),
        lambda pos: F.xxhash64(F.overlay(word, F.lit(""), pos, 1)),
    )
    additive_hashes = evaluate_once(
        F.split(F.concat(F.lit("  "), word, F.lit("  ")), ""), _additive_variant_hashes
    )
    return (
        F.when(
            length <= _MAX_MATERIALIZED_LENGTH,
            F.array_prepend(direct_hashes, F.xxhash64(word)),
        )
        .when(
            length == _MAX_MATERIALIZED_LENGTH + 1,
            F.array_prepend(direct_hashes, additive_hashes[0]),
        )
        .otherwise(additive_hashes)
    )


def bag_hash(*values: Column) -> Column:
    """Return an element hash that can be added to or subtracted from a ``bag_sum``."""
    return F.pmod(F.xxhash64(*values), F.lit(_HASH_MODULUS))


def bag_sum(hashes: Column) -> Column:
    """Combine an array of ``bag_hash`` values into an order-independent hash."""
    return F.aggregate(
        hashes, F.lit(0).cast("long"), lambda acc, x: reduce_hash(acc + x)
    )


def reduce_hash(total: Column) -> Column:
    """Reduce a sum or difference of a few bag hashes back into the bag hash range."""
    return F.pmod(total, F.lit(_HASH_MODULUS))


def _additive_variant_hashes(letters: Column) -> Column:
    """Hash a word, then its deletion variants, given its letters padded with two spaces per side."""

    def trigram_hash(pos: Column, *offsets: int) -> Column:
        return bag_hash(*(letters[pos + offset] for offset in offsets))

    def variant_hashes(word_hash: Column) -> Column:
        def deletion_hash(pos: Column) -> Column:
            removed = (
                trigram_hash(pos, -2, -1, 0)
                + trigram_hash(pos, -1, 0, 1)
                + trigram_hash(pos, 0, 1, 2)
            )
            return reduce_hash(
                word_hash
                - removed
                + trigram_hash(pos, -2, -1, 1)
                + trigram_hash(pos, -1, 1, 2)
            )

        return F.array_prepend(
            F.transform(F.sequence(F.lit(2), last_pos), deletion_hash), word_hash
        )

    last_pos = F.size(letters) - 3
    trigram_hashes = F.transform(
        F.sequence(F.lit(0), last_pos), lambda pos: trigram_hash(pos, 0, 1, 2)
    )
    return evaluate_once(bag_sum(trigram_hashes), variant_hashes)
