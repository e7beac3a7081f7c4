"""Column expressions over headline text and URLs.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A named entity: a run of words that each start with an upper-case letter,
# joined by single spaces. It stands in for a trained chunker; see README.
# Possessive repeats keep the matcher's stack flat on runs of any length.
ENTITY_PATTERN = r"\p{Lu}[\p{L}\p{N}]*+(?: \p{Lu}[\p{L}\p{N}]*+)*+"

# The same, for names that also hold dots, ampersands, apostrophes and hyphens.
PUNCTUATED_PATTERN = r"\p{Lu}[\p{L}\p{N}.&'-]*+(?: \p{Lu}[\p{L}\p{N}.&'-]*+)*+"

# The collector's host rule: optional lower-case scheme, optional "www.",
# then everything up to the first "/" or ":".
HOST_PATTERN = r"^(?:https?://)?(?:www\.)?([^/:]+)"

# Host given to posts whose URL yields none (forum-relative links, empty URLs).
NO_HOST = "user"

# Key the producer sends when a record has no source.
DEFAULT_KEY = "key"

# A word token: a maximal run of Unicode letters and digits.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8_text(c: Column | str) -> Column:
    """Decode UTF-8 bytes to a string; invalid sequences become U+FFFD."""
    return F.call_function("make_valid_utf8", _col(c).cast("string"))


def utf8_bytes(c: Column | str) -> Column:
    """Encode a string as its UTF-8 bytes."""
    return _col(c).cast("binary")


def source_host(url: Column | str) -> Column:
    """Host of a URL by the collector's rule; 'user' when nothing matches."""
    u = _col(url)
    host = F.regexp_extract(u, HOST_PATTERN, 1)
    return F.when(u.isNull(), F.lit(None).cast("string")).when(host == "", F.lit(NO_HOST)).otherwise(host)


def entities(text: Column | str) -> Column:
    """Distinct entity mentions of a text, in order of first appearance."""
    return F.array_distinct(F.regexp_extract_all(_col(text), F.lit(ENTITY_PATTERN), 0))


def punctuated_entities(text: Column) -> Column:
    """Entity mentions such as 'U.S.' or 'K&M Freight', repeats included."""
    return F.regexp_extract_all(text, F.lit(PUNCTUATED_PATTERN), 0)


def normalize_entity_text(entity: Column) -> Column:
    """Lower-case an entity and delete everything but a-z, 0-9 and spaces.

    Accented letters and punctuation are deleted, not replaced, so 'U.S.'
    gives 'us' and 'Sao' loses its tilde letter.
    """
    return F.regexp_replace(F.lower(entity), r"[^a-z0-9 ]", "")


def entity_words(entity_list: Column) -> Column:
    """Words of each entity: normalised, split on spaces, empty pieces dropped."""
    def words_of(e: Column) -> Column:
        return F.filter(F.split(normalize_entity_text(e), " "), lambda w: w != "")
    return F.flatten(F.transform(entity_list, words_of))


def split_bucket(text: Column | str, seed: int, buckets: int = 100) -> Column:
    """Stable hash bucket: first 8 hex digits of md5('<seed>:' || text), mod buckets.

    Null text hashes as the empty string. The value depends only on the text,
    never on partitioning or row order.
    """
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(_col(text), F.lit("")))
    return (F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("bigint") % buckets).cast("int")


def seeded_sort_key(text: Column | str, seed: int) -> Column:
    """md5('<seed>:' || text) as lower-case hex; a repeatable random order key."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.coalesce(_col(text), F.lit(""))))


def word_tokens(text: Column | str) -> Column:
    """Maximal runs of letters and digits, lower-cased, in order."""
    return F.transform(F.regexp_extract_all(_col(text), F.lit(TOKEN_PATTERN), 0), lambda t: F.lower(t))
