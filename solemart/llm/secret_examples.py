"""Synthetic training data to bootstrap the secret scanner until reviewed findings are available.

Every value is generated from a hash of its row number, and none is a real credential.
"""

import string
from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from solemart.sources.scratch import materialize

# Common words in identifiers and placeholders.
CODE_WORDS = (
    "access account admin api application auth buffer cache change class client code config "
    "connection content context controller create data database default delete dummy element "
    "enter environ error event example factory fake file find format from get handler here index "
    "insert item key length list load local manager message method model name none null number "
    "object options parse password path placeholder private provider read redacted replace request "
    "required response result sample secret server service session set settings some source state "
    "string test text the this token type update user value view with write your"
).split()

_HEX = "0123456789abcdef"
_UPPER = string.ascii_uppercase + string.digits
_ALPHANUMERIC = string.ascii_letters + string.digits

# Context for generated values: the preceding text and the file path.
_ASSIGNMENT_PREFIXES = (
    'token = "',
    "password=",
    "api_key: ",
    'secret": "',
    "ACCESS_KEY=",
    "pwd = ",
)
_CREDENTIAL_PREFIXES = (
    *_ASSIGNMENT_PREFIXES,
    "Authorization: Bearer ",
    "the token is ",
    "api key ",
)
_BENIGN_PREFIXES = (
    "commit ",
    "sha256: ",
    "checksum=",
    'id = "',
    "md5 ",
    'etag: "',
    "build ",
    "hash is ",
)
_EMPTY_CONTEXT = ("",)
_ANY_PATH = (
    "",
    "",
    "",
    "web",
    "src/app.py",
    "config/settings.yml",
    ".env",
    "tests/test_api.py",
)
_PRODUCTION_PATHS = _ANY_PATH[:-1]
_SAMPLE_PATHS = (
    "tests/test_login.py",
    "docs/setup.md",
    "examples/client.js",
    "README.md",
)
_GENERATED_PATHS = (
    "package-lock.json",
    "go.sum",
    "static/app.min.js",
    "icons/logo.svg",
)


def generate_synthetic_findings(
    spark: SparkSession, dictionary: Sequence[str], num_rows: int = 4200
) -> DataFrame:
    """Generate labelled examples of common secrets and false positives for ``fit_secret_model``.

    Words and surrounding context are sampled from ``dictionary`` to resemble the target corpus.
    """
    rand = _RandomSqlBuilder(dictionary)
    digest = rand.text(_HEX, rand.one_of(["16", "32", "40", "40", "64"]))
    token = rand.one_of(
        [rand.text(_ALPHANUMERIC + extra, rand.number(20, 64)) for extra in ("", "+/")]
    )
    jwt_parts = ", ".join(rand.text(_ALPHANUMERIC, size) for size in (33, 60, 43))
    uuid = f"concat_ws('-', {', '.join(rand.text(_HEX, size) for size in (8, 4, 4, 4, 12))})"
    known_format_secret = rand.one_of(
        [
            f"'AKIA' || {rand.text(_UPPER, 16)}",
            f"'ASIA' || {rand.text(string.ascii_uppercase, 16)}",
            f"'ghp_' || {rand.text(_ALPHANUMERIC, 36)}",
            f"'glpat-' || {rand.text(_ALPHANUMERIC, 20)}",
            f"'AIza' || {rand.text(_ALPHANUMERIC + '-_', 35)}",
            f"'xoxb-' || {rand.text(string.digits, 12)} || '-' || {rand.text(_ALPHANUMERIC, 24)}",
            f"'sk_live_' || {rand.text(_ALPHANUMERIC, 24)}",
            f"'sk-' || {rand.text(_HEX, 32)}",
            f"'eyJ' || concat_ws('.', {jwt_parts})",
            f"'-----BEGIN PRIVATE KEY----- ' || {rand.text(_ALPHANUMERIC, rand.number(0, 200))}",
        ]
    )
    password = rand.one_of(
        [
            rand.text(_HEX, rand.number(8, 24)),
            rand.text(_HEX, rand.number(24, 64)),
            rand.text(_ALPHANUMERIC + "!#$%&*", rand.number(8, 24)),
            rand.text(string.ascii_lowercase + string.digits, rand.number(8, 40)),
        ]
    )
    weak_password = (
        f"initcap({rand.word()}) || {rand.text(string.digits, rand.number(3, 4))}"
    )
    phrase = rand.words(CODE_WORDS, rand.number(3, 6))
    identifier = rand.one_of(
        [
            f"replace(initcap({phrase}), ' ', '') || {rand.text(string.digits, rand.number(0, 2))}",
            f"replace({phrase}, ' ', {rand.literal(['_', '-', '/'])})",
            f"upper(replace({phrase}, ' ', '_'))",
        ]
    )
    placeholder = rand.one_of(
        [
            f"repeat({rand.literal(['x', 'X', '*', '0'])}, {rand.number(6, 40)})",
            f"format_string({rand.literal(['<%s>', '$%s', '{%s}', '%s()'])}, {identifier})",
            f"replace({rand.words(CODE_WORDS, 2)}, ' ', {rand.literal(['', '.', '_'])})",
            rand.word(),
            identifier,
        ]
    )
    masked_secret = f"{rand.literal(['AKIA', 'ghp_', 'sk_live_'])} || repeat('X', {rand.number(16, 36)})"
    compound_word = f"replace({rand.words(dictionary, rand.number(3, 6))}, ' ', '')"
    long_word = (
        f"{compound_word} || {rand.text(string.ascii_lowercase, rand.number(0, 8))}"
    )
    slug = f"replace({rand.words(dictionary, rand.number(3, 6))}, ' ', {rand.literal(['-', '/'])})"
    numeric_id = (
        f"concat_ws('-', {', '.join(rand.text(string.digits, 4) for _ in range(4))})"
    )
    benign_text = rand.one_of(
        [
            f"upper({long_word})",
            f"{long_word} || initcap({rand.word()})",
            rand.text(string.ascii_uppercase, rand.number(16, 30)),
            f"{slug} || '/' || {rand.number(1, 99999)}",
            numeric_id,
        ]
    )

    # Each template is (is_secret, value SQL, prefixes, suffixes, paths).
    templates = [
        (
            True,
            known_format_secret,
            _CREDENTIAL_PREFIXES + _BENIGN_PREFIXES,
            _EMPTY_CONTEXT,
            _ANY_PATH,
        ),
        (True, known_format_secret, _EMPTY_CONTEXT, _EMPTY_CONTEXT, _ANY_PATH),
        (
            True,
            token,
            _CREDENTIAL_PREFIXES + _EMPTY_CONTEXT * 4,
            _EMPTY_CONTEXT,
            _ANY_PATH,
        ),
        (
            True,
            rand.one_of([digest, digest, uuid]),
            _CREDENTIAL_PREFIXES,
            _EMPTY_CONTEXT,
            _ANY_PATH,
        ),
        (True, password, _ASSIGNMENT_PREFIXES, _EMPTY_CONTEXT, _ANY_PATH),
        (
            True,
            rand.one_of([password, weak_password]),
            ("db://admin:",),
            ("@host",),
            _PRODUCTION_PATHS,
        ),
        (True, weak_password, _ASSIGNMENT_PREFIXES, _EMPTY_CONTEXT, _PRODUCTION_PATHS),
        (False, weak_password, _ASSIGNMENT_PREFIXES, _EMPTY_CONTEXT, _SAMPLE_PATHS),
        (
            False,
            rand.one_of([digest, uuid]),
            _BENIGN_PREFIXES + _EMPTY_CONTEXT * 6,
            _EMPTY_CONTEXT,
            _ANY_PATH,
        ),
        (False, token, _BENIGN_PREFIXES, _EMPTY_CONTEXT, _ANY_PATH),
        (False, token, _EMPTY_CONTEXT, _EMPTY_CONTEXT, _GENERATED_PATHS),
        (
            False,
            rand.one_of([placeholder] * 4 + [masked_secret]),
            _ASSIGNMENT_PREFIXES,
            _EMPTY_CONTEXT,
            _ANY_PATH,
        ),
        (
            False,
            identifier,
            _CREDENTIAL_PREFIXES[-2:] + _EMPTY_CONTEXT * 6,
            ("", "(", " =", ".py"),
            _ANY_PATH,
        ),
        (False, benign_text, _EMPTY_CONTEXT, _EMPTY_CONTEXT, _ANY_PATH),
    ]
    when_clauses = " ".join(
        f"""WHEN {index} THEN struct({value} AS value, {rand.literal(prefixes)} AS lead,
            {rand.literal(suffixes)} AS trail, {rand.literal(paths)} AS path,
            {is_secret} AS is_secret)"""
        for index, (is_secret, value, prefixes, suffixes, paths) in enumerate(templates)
    )
    findings = (
        spark.range(num_rows, numPartitions=1)
        .selectExpr("id", f"CASE id % {len(templates)} {when_clauses} END AS finding")
        .selectExpr(
            "finding.value",
            f"concat({rand.words(dictionary, 3)}, ' ', finding.lead) AS before",
            f"concat(finding.trail, ' ', {rand.words(dictionary, 2)}) AS after",
            "finding.path",
            "finding.is_secret",
        )
    )
    return materialize(findings, "findings")


class _RandomSqlBuilder:
    """Builds SQL expressions for pseudo-random values that depend only on the ``id`` column."""

    # Vocabulary size limit: enough for varied examples while keeping the query plan small.
    _WORDS = 300

    def __init__(self, dictionary: Sequence[str]) -> None:
        self._dictionary = dictionary
        self._seeds = count()

    def number(self, min_value: int, max_value: int, salt_sql: str = "0") -> str:
        hash_sql = f"xxhash64(id, {next(self._seeds)}, {salt_sql})"
        return f"int(pmod({hash_sql}, {max_value - min_value + 1}) + {min_value})"

    def one_of(self, values: Sequence[str]) -> str:
        return f"elt({self.number(1, len(values))}, {', '.join(values)})"

    def literal(self, texts: Sequence[str]) -> str:
        return self.one_of([f"'{text}'" for text in texts])

    def text(self, alphabet: str, length: int | str) -> str:
        char_sql = f"substr('{alphabet}', {self.number(1, len(alphabet), 'n')}, 1)"
        return f"array_join(transform(array_repeat(0, int({length})), (_, n) -> {char_sql}), '')"

    def word(self) -> str:
        return self.words(self._dictionary, 1)

    def words(self, vocabulary: Sequence[str], length: int | str) -> str:
        vocabulary = vocabulary or CODE_WORDS
        vocabulary = vocabulary[:: -(-len(vocabulary) // self._WORDS)]
        word_sql = f"split('{' '.join(vocabulary)}', ' ')[{self.number(0, len(vocabulary) - 1, 'n')}]"
        return f"array_join(transform(sequence(1, {length}), n -> {word_sql}), ' ')"
