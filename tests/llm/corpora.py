"""Synthetic documents for the tests."""

import random
from itertools import accumulate

import pyarrow as pa

# Synthetic texts that are null, blank, very short, very long or full of unusual characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "One",
    "two WORDS",
    "\0\0 nul\0 bytes \x1f\x7f",
    "東京の天気は晴れです。" * 30,
    "İstanbul ΣΊΣΥΦΟΣ e\N{COMBINING ACUTE ACCENT} \N{NO-BREAK SPACE} 🙂🙂 \N{LINE SEPARATOR} end",
    "x" * 70_000,
    "la " * 30_000,
    "12 34 !!! ### <|endoftext|>  <|endoftext|>\n\n<|startoftext|>",
]


class TextGenerator:
    """Generate synthetic prose from random syllables, with Zipf-like word frequencies."""

    def __init__(
        self, seed, syllables="ka lo mi ren tu sha or bel in ste wa thi gor ny ex pu"
    ):
        self.random = random.Random(seed)
        parts = syllables.split()
        self._words = [
            "".join(self.random.choices(parts, k=self.random.randint(1, 4)))
            for _ in range(3000)
        ]
        self._weights = list(
            accumulate(1 / rank for rank in range(5, len(self._words) + 5))
        )

    def words(self, num_words):
        return self.random.choices(self._words, cum_weights=self._weights, k=num_words)

    def text(self, num_words):
        """Generate sentences totaling ``num_words`` words."""
        words = self.words(num_words)
        sentences = (
            " ".join(words[start : start + 11]) for start in range(0, num_words, 11)
        )
        return " ".join(f"{sentence.capitalize()}." for sentence in sentences)

    def edited(self, text, num_edits):
        """Return the text with random word substitutions, insertions and deletions."""
        words = text.split(" ")
        for _ in range(num_edits):
            index = self.random.randrange(len(words) + 1)
            words[index : index + self.random.randint(0, 1)] = self.words(
                self.random.randint(0, 1)
            )
        return " ".join(words)


def documents(spark, texts, ids=None, partitions=3, **columns):
    """Build a corpus DataFrame with any extra columns. IDs start at 0 unless ``ids`` is given."""
    table = pa.table(
        {
            "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
            "text": pa.array(texts, pa.string()),
            **{name: pa.array(values, pa.string()) for name, values in columns.items()},
        }
    )
    return spark.createDataFrame(table).repartition(partitions)


def collect_sorted_by_id(df, id_col="doc_id"):
    """Collect the rows as dicts, sorted by ``id_col``."""
    return df.toArrow().sort_by(id_col).to_pylist()
