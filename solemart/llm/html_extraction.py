"""Extract the main text of web pages as the maximum-scoring run of word and tag tokens.

Based on Pasternack and Roth, "Extracting Article Text from the Web with Maximum Subsequence
Segmentation" (2009). A word's score is the fraction of tokens of its kind that are content on
labelled pages; a tag's score is the logarithm of that fraction, which is negative. Each token kind
has one weight per view: within semantic content markup, around it, and on pages without any.
"""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solemart.llm.batches import (
    Columns,
    map_batches,
    rebatch_by_text_size,
    sanitize_text,
    with_text_metrics,
)
from solemart.llm.html_tokens import (
    ARTICLE,
    INLINE_TAGS,
    LINK_WORDS,
    MAIN,
    TEXT_BLOCK_TAGS,
    WORDS,
    Token,
    tokenize_page,
)

_WITHIN = "within"
_AROUND = "around"
_UNMARKED = "unmarked"

# Pseudo-count for the prior, so it only dominates for token kinds that are rare in labelled pages.
_PRIOR_TOKENS = 20
# Floor the share so that no tag outweighs more than about seven words, whatever the training size.
_MIN_SHARE = 1e-3
# Content markup without an h1 is only trusted if it holds more than this share of the page's words.
_MARKED_SHARE = 0.25


@dataclass(frozen=True)
class ContentModel:
    """Learned weights keyed by view and token kind. Unseen kinds fall back to their prior."""

    weights: dict[tuple[str, str], float]

    def extract(self, pages: DataFrame) -> DataFrame:
        """Add the main ``text`` extracted from each full ``html`` page, without a shuffle.

        Menus, adverts, forms, comments and other boilerplate are removed from the top-scoring run.
        Character references are decoded, and block boundaries and whitespace collapse to single
        spaces. Ties go to the first run. Null, empty and boilerplate-only pages give the empty
        string. Rows are processed independently, so ids may be null or duplicated.
        """
        return with_text_metrics(
            pages,
            lambda htmls: [[self.main_text(html) for html in htmls.to_pylist()]],
            "text string",
            column="html",
        )

    def main_text(self, html: str) -> str:
        """Return the text of a page's top-scoring run of tokens."""
        tokens = tokenize_page(html)
        scores = [
            token.count
            * (
                self.weights.get((view, token.kind))
                or _compute_token_weight(view, token.kind, 0, 0)
            )
            for token, view in zip(tokens, _assign_token_views(tokens), strict=True)
        ]
        return " ".join(
            "".join(
                unescape(token.text) for token in tokens[find_max_subarray(scores)]
            ).split()
        )


def find_max_subarray(scores: list[float]) -> slice:
    """Return the maximum-sum slice using Kadane's algorithm; empty if no score is positive."""
    best_slice = slice(0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for index, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = index, 0.0
        running_sum += score
        if running_sum > best_sum:
            best_slice = slice(start, index + 1)
            best_sum = running_sum
    return best_slice


def label_by_markup(pages: DataFrame) -> DataFrame:
    """Add ``content_start`` and ``content_end`` of the longest article or main element, or nulls.

    Pages with this semantic markup serve as training examples for pages without it.
    """

    def find_content_span(html: str) -> tuple[int | None, int | None]:
        tokens = tokenize_page(html)
        scores = [
            len(token.text) + 1 if view == _WITHIN else -math.inf
            for token, view in zip(tokens, _assign_token_views(tokens), strict=True)
        ]
        run = tokens[find_max_subarray(scores)]
        return (
            (run[0].start, run[-1].start + (len(run[-1].text) or 1))
            if run
            else (None, None)
        )

    return with_text_metrics(
        pages,
        lambda htmls: [
            *map(list, zip(*map(find_content_span, htmls.to_pylist()), strict=True))
        ],
        "content_start int, content_end int",
        column="html",
    )


def fit_content_model(labelled: DataFrame) -> ContentModel:
    """Fit weights from token counts inside and outside ``content_start`` to ``content_end``.

    Both are character offsets into ``html``; pages where either is null are skipped. There are
    only a few hundred token kinds, and only their totals are collected to the driver.
    """
    pages = labelled.select(
        sanitize_text("html").alias("text"), "content_start", "content_end"
    )
    totals = (
        map_batches(
            pages, _count_tokens, "view string, kind string, inside long, total long"
        )
        .groupBy("view", "kind")
        .agg(F.sum("inside"), F.sum("total"))
    )
    return ContentModel(
        {(row.view, row.kind): _compute_token_weight(*row) for row in totals.collect()}
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    content_counts = Counter()
    total_counts = Counter()
    for rows in rebatch_by_text_size(batch.drop_null() for batch in batches):
        for html, start, end in zip(*rows.to_pydict().values(), strict=True):
            tokens = tokenize_page(html)
            for token, assigned_view in zip(
                tokens, _assign_token_views(tokens), strict=True
            ):
                for view in {assigned_view, _UNMARKED}:
                    total_counts[view, token.kind] += token.count
                    content_counts[view, token.kind] += token.count * (
                        start <= token.start < end
                    )
    yield (
        [view for view, _ in total_counts],
        [kind for _, kind in total_counts],
        [content_counts[key] for key in total_counts],
        list(total_counts.values()),
    )


def _assign_token_views(tokens: list[Token]) -> list[str]:
    """Assign each token the view (within, around or unmarked) that selects its weight."""
    words = [token for token in tokens if token.kind == WORDS]
    threshold = _MARKED_SHARE * sum(token.count for token in words)
    for level in (ARTICLE, MAIN):
        marked_words = sum(token.count for token in words if token.level >= level)
        if marked_words > threshold or any(
            token.kind == "h1" and token.level >= level for token in tokens
        ):
            return [_WITHIN if token.level >= level else _AROUND for token in tokens]
    return [_UNMARKED] * len(tokens)


def _compute_token_weight(
    view: str, kind: str, content_count: int, total_count: int
) -> float:
    share = (content_count + _PRIOR_TOKENS * _prior_share(view, kind)) / (
        total_count + _PRIOR_TOKENS
    )
    share = max(share, _MIN_SHARE)
    return share if kind in (WORDS, LINK_WORDS) else math.log(share)


def _prior_share(view: str, kind: str) -> float:
    if view != _UNMARKED:
        return 0.95 if view == _WITHIN else 0.01
    if kind in (WORDS, LINK_WORDS):
        return 0.9 if kind == WORDS else 0.1
    return 0.6 if kind.lstrip("/") in INLINE_TAGS | TEXT_BLOCK_TAGS else 0.02
