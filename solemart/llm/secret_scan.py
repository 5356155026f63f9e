"""Secret detection and redaction using only built-in Spark functions.

A permissive regex extracts candidates. A random forest trained on labelled findings then filters
out false positives such as checksums, identifiers, placeholders and long words. Its features
include candidate length, character class transitions, dictionary coverage, the document path and
the surrounding words.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from solemart.llm.forest import fit_forest
from solemart.llm.sampling import bounded_sample
from solemart.sources.scratch import materialize

REDACTION = "[SECRET]"

# Prefixes of published credential formats, matching just enough to identify the kind.
SECRET_FORMATS = {
    "private_key": r"-----BEGIN ",
    "aws_access_key": r"(?:AKIA|ASIA)[A-Z0-9]{16}",
    "github_token": r"(?:gh[oprsu]|github_pat)_",
    "gitlab_token": r"glpat-",
    "google_api_key": r"AIza",
    "slack_token": r"xox[abprs]-",
    "secret_key": r"[rs]k[-_]",
    "web_token": r"eyJ[\w-]+\.",
}

_TOKEN_CHAR_CLASS = "[A-Za-z0-9_+/-]"
_KEY_BODY = (
    r"(?:[^-]|-(?!----))*+-----END [A-Z ]{1,40}-----|(?:\s{1,4}[A-Za-z0-9+/=]{24,}+)*+"
)
_ASSIGNMENT = r"""[=:] {0,2}["']?"""
_CREDENTIAL_NAME = "password|passwd|passphrase|pwd|secret|token|key"
_CANDIDATE_FORMS = (
    rf"-----BEGIN [A-Z ]{{0,20}}PRIVATE KEY[A-Z ]{{0,8}}-----(?:{_KEY_BODY})",
    r"eyJ[\w-]{8,}+\.[\w-]{8,}+\.[\w-]*+",
    # Values assigned to credential-like names, and passwords in URLs.
    rf"""(?<={_ASSIGNMENT})(?<=(?i:{_CREDENTIAL_NAME})["']? {{0,2}}{_ASSIGNMENT})"""
    r"""(?!\[SECRET])[^\s"',;=][^\s"',;]{4,}[^\s"',;.]""",
    r"(?<=:)(?<=://[^\s:/@]{1,64}:)(?!\[SECRET])[^\s/@]{3,}+(?=@)",
    # Any long token that is not a plain word or number.
    rf"(?<!{_TOKEN_CHAR_CLASS})(?!(?:[A-Z]?[a-z]++|[0-9]++)(?!{_TOKEN_CHAR_CLASS})){_TOKEN_CHAR_CLASS}{{16,}}+(?:={{1,2}}(?![\w\"']))?",
)
# Candidates never start mid-word or at a short word that follows another word. Checking this first
# avoids trying every alternative at nearly every character of prose.
_NOT_PROSE = r"(?<![A-Za-z0-9])(?!(?<=[^=: ] )[a-z]{1,15}+[ ,.])"
CANDIDATE_PATTERN = f"{_NOT_PROSE}(?:{'|'.join(_CANDIDATE_FORMS)})"

# Preceding keywords that make a candidate more or less likely to be a credential.
_CREDENTIAL_WORDS = f"{_CREDENTIAL_NAME}|auth|bearer|credential"
_BENIGN_WORDS = (
    "build|checksum|commit|digest|etag|example|guid|hash|id|integrity|md5|order|public|revision|"
    "sha[0-9]*|uuid|version"
)
_CONTEXT_CHARS = 40

# Path patterns that indicate the file category.
_PATH_KINDS = {
    "in_sample": r"(?<![a-z])(?:docs?|examples?|fixtures?|mocks?|readme|samples?|tests?)(?![a-z])",
    "in_settings": r"(?<![a-z])(?:conf|config|credentials|env|ini|properties|settings)(?![a-z])",
    "in_generated": r"(?<![a-z])(?:lock|map|min|sum|svg)(?![a-z])",
}

_SHORTEST_WORD, _LONGEST_WORD = 3, 10

# Candidate offsets are computed from block sums because Spark SQL has no array prefix sum.
_BLOCK_SIZE = 128


@dataclass(frozen=True)
class SecretModel:
    """Secret classifier: a random ``forest`` and the lowercase ``dictionary`` used to train it."""

    dictionary: Sequence[str]
    forest: str

    def scan(
        self, docs: DataFrame, path: Column | None = None, min_score: float = 0.5
    ) -> DataFrame:
        """Scan for secrets, adding the ``n_candidates``, ``findings`` and ``redacted_text`` columns.

        Each finding has a ``start`` (zero-based character offset), ``length``, ``kind`` and model
        ``score``. ``path`` is the document's optional file name or source. Text without findings
        is unchanged; null text stays null and has no candidates. Each row is scanned in full and
        independently, without a shuffle, so ids may be null or duplicated.
        """
        text, path = (
            F.coalesce(column.cast("string"), F.lit(""))
            for column in (F.col("text"), F.lit(None) if path is None else path)
        )
        features = ", ".join(
            f"{sql} AS {name}"
            for name, sql in _build_feature_sql(self.dictionary).items()
        )
        scores = F.expr(
            f"transform(transform(findings, c -> struct({features})), {self.forest})"
        )
        scored_candidates = F.zip_with(
            "findings",
            scores,
            lambda candidate, score: candidate.withField("score", score),
        )
        is_secret_sql = f"c.score >= {min_score}D"
        # Until the last step, ``findings`` holds all candidates with their surrounding text.
        return (
            docs.withColumn("findings", _candidates(text, path))
            .withColumn("findings", scored_candidates)
            .withColumns(
                {
                    "n_candidates": F.size("findings"),
                    "redacted_text": _redact_secrets(is_secret_sql),
                    "findings": _locate_secrets(is_secret_sql),
                }
            )
        )


def fit_secret_model(
    findings: DataFrame,
    dictionary: Sequence[str],
    max_examples: int = 50_000,
    trees: int = 25,
    max_depth: int = 10,
) -> SecretModel:
    """Train on labelled findings with ``value``, ``before``, ``after`` and ``path`` columns.

    ``before`` and ``after`` hold the surrounding text, and ``is_secret`` is the label. Up to
    ``max_examples`` rows are sampled by hash. Rows with a null value or label are dropped, and
    other nulls become empty strings. With no training examples, the model classifies every
    candidate as a secret.
    """
    input_cols = ["value", "before", "after", "path"]
    valid_df = (
        findings.select(*input_cols, "is_secret")
        .dropna(subset=["value", "is_secret"])
        .fillna("")
    )
    features = _build_feature_sql(dictionary)
    train_df = materialize(
        bounded_sample(valid_df, valid_df.columns, max_examples)
        .select(
            F.struct(*input_cols).alias("c"),
            F.col("is_secret").cast("double").alias("label"),
        )
        .selectExpr("label", *(f"{sql} AS {name}" for name, sql in features.items())),
        "examples",
    )
    if train_df.isEmpty():
        return SecretModel(dictionary, "features -> 1D")
    return SecretModel(
        dictionary, fit_forest(train_df, list(features), trees, max_depth)
    )


def build_corpus_dictionary(docs: DataFrame, size: int = 2000) -> list[str]:
    """Return the ``size`` most frequent lowercase ASCII words across all documents."""
    counts_df = (
        docs.select(F.explode(F.split(F.col("text").cast("string"), " ")).alias("word"))
        .filter(F.octet_length("word").between(_SHORTEST_WORD, _LONGEST_WORD))
        .filter(F.col("word").rlike(r"^[a-z]++\z"))
        .groupBy("word")
        .count()
    )
    return [row.word for row in counts_df.orderBy(F.desc("count"), "word").take(size)]


def _candidates(text: Column, path: Column) -> Column:
    """Extract each candidate match with its surrounding text, up to the adjacent matches."""

    def build_structs(values: Column, gaps: Column) -> Column:
        return F.arrays_zip(
            values.alias("value"),
            F.slice(gaps, 1, F.size(values)).alias("before"),
            F.slice(gaps, 2, F.size(values)).alias("after"),
            F.array_repeat(path, F.size(values)).alias("path"),
        )

    def add_context(values: Column) -> Column:
        gaps = F.when(F.size(values) > 0, F.split(text, CANDIDATE_PATTERN)).otherwise(
            values
        )
        return _evaluate_once(gaps, lambda gaps: build_structs(values, gaps))

    return _evaluate_once(
        F.regexp_extract_all(text, F.lit(CANDIDATE_PATTERN), 0), add_context
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    return F.transform(F.array(value), func)[0]


def _redact_secrets(is_secret_sql: str) -> Column:
    """Rebuild the text from its candidates, replacing each secret with the redaction marker."""
    fragment_sql = f"""concat(c.before, IF({is_secret_sql}, '{REDACTION}', c.value),
        IF(i = size(findings) - 1, c.after, ''))"""
    redacted_sql = f"array_join(transform(findings, (c, i) -> {fragment_sql}), '')"
    return F.expr(
        f"IF(exists(findings, c -> {is_secret_sql}), {redacted_sql}, string(text))"
    )


def _locate_secrets(is_secret_sql: str) -> Column:
    """Return the offset, length, kind and score of each secret, omitting its value."""
    length_sum_args = "0, (n, c) -> n + length(c.before) + length(c.value)"
    block_sums_sql = f"""transform(sequence(0, size(findings) div {_BLOCK_SIZE}),
        block -> aggregate(slice(findings, int(block) * {_BLOCK_SIZE} + 1, {_BLOCK_SIZE}), {length_sum_args}))"""
    start_sql = f"""aggregate(slice(sums, 1, int(i div {_BLOCK_SIZE})), 0, (n, sum) -> n + sum)
        + aggregate(slice(findings, i - i % {_BLOCK_SIZE} + 1, i % {_BLOCK_SIZE}), {length_sum_args})
        + length(c.before)"""
    when_clauses = " ".join(
        f"WHEN {_starts_with_sql(pattern)} THEN '{kind}'"
        for kind, pattern in SECRET_FORMATS.items()
    )
    finding_sql = f"""struct({start_sql} AS start, length(c.value) AS length,
        CASE {when_clauses} ELSE 'generic' END AS kind, c.score AS score)"""
    secrets_sql = f"array_compact(transform(findings, (c, i) -> IF({is_secret_sql}, {finding_sql}, NULL)))"
    return F.expr(f"transform(array({block_sums_sql}), sums -> {secrets_sql})[0]")


def _build_feature_sql(dictionary: Sequence[str]) -> dict[str, str]:
    """Map each feature name to a SQL expression over the candidate struct ``c``."""

    def match_ratio_sql(pattern: str) -> str:
        return f"regexp_count(c.value, {_quote_sql_literal(pattern)}) / greatest(length(c.value), 1)"

    def has_match_sql(text: str, pattern: str) -> str:
        return f"double(lower({text}) RLIKE {_quote_sql_literal(pattern)})"

    left_context = f"right(c.before, {_CONTEXT_CHARS})"
    right_context = f"left(c.after, {_CONTEXT_CHARS})"
    within_two_words = r"s?(?![a-z])[\W_]*+[a-z0-9]*+[\W_]*+\z"
    return {
        "length": "double(length(c.value))",
        "transitions": match_ratio_sql(
            r"[a-z](?=[^a-z])|[A-Z](?=[^A-Z])|[0-9](?=[^0-9])"
        ),
        "case_changes": match_ratio_sql("[a-z](?=[A-Z])"),
        "repeats": match_ratio_sql(r"(.)(?=\1)"),
        "digits": match_ratio_sql("[0-9]"),
        "separators": match_ratio_sql("[-_/.]"),
        "brackets": match_ratio_sql(r"[<>{}()\[\]]"),
        "dictionary_coverage": _dictionary_coverage_sql(dictionary),
        "known_format": f"double({_starts_with_sql('|'.join(SECRET_FORMATS.values()))})",
        **{
            name: has_match_sql("c.path", pattern)
            for name, pattern in _PATH_KINDS.items()
        },
        "is_assigned": has_match_sql(left_context, rf"{_ASSIGNMENT}\z"),
        "after_credential_word": has_match_sql(
            left_context, f"(?:{_CREDENTIAL_WORDS}){within_two_words}"
        ),
        "after_harmless_word": has_match_sql(
            left_context, f"(?<![a-z])(?:{_BENIGN_WORDS}){within_two_words}"
        ),
        "before_host": has_match_sql(right_context, "^@"),
        "before_code": has_match_sql(right_context, r"^(?:\(|\.[a-z]| ?=)"),
    }


def _dictionary_coverage_sql(dictionary: Sequence[str]) -> str:
    """Build SQL for the fraction of a candidate's characters covered by dictionary words."""
    word_literals = ", ".join(_quote_sql_literal(word) for word in ["-", *dictionary])
    lookahead_pattern = f"(?s)(?=([a-z]{{0,{_LONGEST_WORD}}}))."
    lookaheads_sql = f"regexp_extract_all(lower(c.value), '{lookahead_pattern}', 1)"
    word_length_sql = f"""ahead -> IF(length(ahead) < {_SHORTEST_WORD}, 0, zeroifnull(array_max(
        filter(sequence({_SHORTEST_WORD}, length(ahead)), n -> left(ahead, n) IN ({word_literals})))))"""
    return f"""aggregate(transform({lookaheads_sql}, {word_length_sql}),
        struct(0 AS reach, 0 AS covered),
        (so_far, n) -> struct(greatest(so_far.reach - 1, n) AS reach,
            so_far.covered + int(greatest(so_far.reach - 1, n) > 0) AS covered),
        total -> total.covered / greatest(length(c.value), 1))"""


def _starts_with_sql(pattern: str) -> str:
    return f"c.value RLIKE {_quote_sql_literal(f'^(?:{pattern})')}"


def _quote_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
