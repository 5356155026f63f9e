"""String helpers for trimming, product name normalization, slugs and shoe size extraction."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from solemart.functions.columns import ColumnOrName
from solemart.schemas import SIZE

# Unicode whitespace, as literal characters and as the body of a regex character class.
WHITE_SPACE = "".join(char for char in map(chr, range(0x3001)) if char.isspace())
SPACE_CLASS = r"\x09-\x0d\x1c-\x20\x85\p{Z}"

# A standalone one- or two-digit number with an optional "size" prefix and ".5" suffix.
_SIZE_IN_TITLE = r"(?:^|[^\p{L}\p{N}_])(?i:size)?([0-9]{1,2}(?:\.5)?)(?![\p{L}\p{N}_])"
SMALLEST_SIZE, LARGEST_SIZE = 3, 18


def trim_whitespace(text: str) -> Column:
    """Trim Unicode whitespace from both ends; Spark's ``trim`` removes only ASCII spaces."""
    # Trimming a character set is slow, so skip it in the common case of visible ASCII at both ends.
    is_trimmed = F.expr(
        f"ascii({text}) BETWEEN 33 AND 126 AND ascii(substr({text}, -1)) BETWEEN 33 AND 126"
    )
    return F.when(is_trimmed, F.expr(text)).otherwise(
        F.btrim(F.expr(text), F.lit(WHITE_SPACE))
    )


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def normalize_search_term(name: ColumnOrName) -> Column:
    """Build the join key for all sources by collapsing hyphens and whitespace to single spaces.

    Case, accents and other punctuation are preserved. Separator-only names become empty strings.
    """
    return F.trim(F.regexp_replace(name, f"[-{SPACE_CLASS}]+", " "))


def slugify(term: ColumnOrName) -> Column:
    """Convert a term to a lowercase, hyphenated ASCII slug that is safe for file names."""
    slug = F.btrim(F.regexp_replace(F.lower(term), "[^a-z0-9]+", "-"), F.lit("-"))
    return F.coalesce(null_if_empty(slug), F.lit("untitled"))


def decode_uri_path(path: str) -> Column:
    """Decode a percent-encoded file name or path as reported by Spark."""
    return F.expr(f"url_decode(replace({path}, '+', '%2B'))")


def extract_size_from_title(title: ColumnOrName) -> Column:
    """Extract the first standalone number in a listing title, if it is a plausible shoe size.

    Later numbers are ignored, so a model number can mask the size: "Ridge 4 size 10" gives 4.0.
    """
    size = null_if_empty(F.regexp_extract(title, _SIZE_IN_TITLE, 1)).cast(SIZE)
    return F.when(size.between(SMALLEST_SIZE, LARGEST_SIZE), size)
