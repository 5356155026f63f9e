"""Match free-text listing titles to shoes.

The model is a decision list. For each phrase (word or trigram), it stores how many shoes use it
and which uses it most. A title is assigned to the shoe of its most specific phrase. With one row
per phrase, matching costs one lookup per phrase regardless of the number of shoes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solemart.functions.columns import alias_columns
from solemart.matching.words import (
    is_typo_candidate,
    deletion_variant_hashes,
    normalize_text,
    split_words,
)
from solemart.operators.frames import with_pushdown_barrier, union_all
from solemart.operators.joins import join_lookup

# Minimum occurrences in a shoe's listings for a phrase that is not in its search term.
MIN_SUPPORT = 5


def learn_phrases(listings: DataFrame, shoes: DataFrame) -> DataFrame:
    """Train the phrase model on labeled listings (``title``, ``shoe_key``) and search terms."""
    title_phrases = _extract_phrases(listings, "shoe_key", "title", forgiving=False)
    term_phrases = _extract_phrases(shoes, "shoe_key", "search_term", forgiving=True)
    return (
        union_all([title_phrases, term_phrases.withColumn("in_term", F.lit(True))])
        .groupBy("phrase", "shoe_key")
        .agg(*alias_columns(in_term="count(in_term) > 0", support="count(*)"))
        .groupBy("phrase")
        .agg(
            *alias_columns(
                shoe_count="count(*)", usual="max(struct(in_term, support, shoe_key))"
            )
        )
        .filter(f"usual.in_term OR usual.support >= {MIN_SUPPORT}")
    )


def match_titles(listings: DataFrame, phrases: DataFrame) -> DataFrame:
    """Add ``predicted_shoe_key`` based only on the listing title; null if no phrase matches.

    Among equally specific phrases, prefer one from a shoe's search term, then the highest support.
    """
    title_phrases = _extract_phrases(listings, "sale_key", "title", forgiving=True)
    predictions = (
        join_lookup(title_phrases, phrases, ["phrase"], spread_by=["sale_key"])
        .groupBy("sale_key")
        .agg(
            *alias_columns(
                predicted_shoe_key="max(struct(-shoe_count, usual)).usual.shoe_key"
            )
        )
    )
    return listings.join(predictions, "sale_key", "left")


def _extract_phrases(
    df: DataFrame, key_col: str, text_col: str, forgiving: bool
) -> DataFrame:
    """Explode ``text_col`` into one hashed ``phrase`` per word and trigram, keeping ``key_col``.

    If ``forgiving`` is true, also emit deletion variants of long words to tolerate typos.
    """
    word = F.col("word")
    trigram_hash = "xxhash64(word, words[place + 1], words[place + 2])"
    phrases = F.array(
        F.xxhash64(word), F.expr(f"IF(place + 2 < size(words), {trigram_hash}, NULL)")
    )
    if forgiving:
        typo_hashes = deletion_variant_hashes(word)
        phrases = F.when(
            is_typo_candidate(word), F.concat(phrases, typo_hashes)
        ).otherwise(phrases)
    return (
        with_pushdown_barrier(df, words=split_words(normalize_text(text_col)))
        .selectExpr(key_col, "words", "posexplode(words) AS (place, word)")
        .select(key_col, F.explode(phrases).alias("phrase"))
        .filter("phrase IS NOT NULL")
    )
