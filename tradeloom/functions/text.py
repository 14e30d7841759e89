"""Column expressions for free-form text, user agents and category paths."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import btrim, coalesce, lit, split_part, substring, when

# Unicode whitespace as defined by Python. U+3000 is the highest such code point; the zero-width space is excluded.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# Case-sensitive placeholders that upstream tools write for missing values.
PLACEHOLDERS = ("nan", "None", "")

# (ILIKE pattern, platform) pairs for user agents, and the fallback platform when no pattern matches.
PLATFORM_PATTERNS = (("okhttp%", "android"), ("iphone", "iphone"))
DEFAULT_PLATFORM = "web"
PLATFORMS = (*(platform for _, platform in PLATFORM_PATTERNS), DEFAULT_PLATFORM)


def clean_text(value: Column) -> Column:
    """Trim surrounding whitespace, then replace placeholders with null."""
    text = value.cast("string")
    # Trimming by a character set is slow, so skip it for text that starts and ends with visible ASCII.
    is_trimmed = text.between("!", "~") & substring(text.cast("binary"), -1, 1).between(
        b"!", b"~"
    )
    trimmed = when(is_trimmed, text).otherwise(btrim(text, lit(WHITE_SPACE)))
    return when(~trimmed.isin(*PLACEHOLDERS), trimmed)


def classify_platform(
    user_agent: Column, patterns: Sequence[tuple[str, str]] = PLATFORM_PATTERNS
) -> Column:
    """Return the platform of the first matching pattern, or ``DEFAULT_PLATFORM``. Never returns null.

    The default ``iphone`` pattern has no wildcard: it matches the shop's app, while an iPhone browser maps to ``web``.
    """
    matches = [
        when(user_agent.ilike(pattern), platform) for pattern, platform in patterns
    ]
    return coalesce(*matches, lit(DEFAULT_PLATFORM))


def split_levels(path: Column, separator: str = "/", depth: int = 3) -> list[Column]:
    """Return the first ``depth`` path segments. Missing segments are empty strings; a null path yields nulls."""
    return [
        split_part(path, lit(separator), lit(level)) for level in range(1, depth + 1)
    ]
