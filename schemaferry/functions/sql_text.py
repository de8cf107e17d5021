"""Regex helpers for scanning SQL in the source dialect.

The contents of comments, string literals and quoted identifiers are not scanned as SQL.
Whichever opens first takes precedence until it is closed or the input ends.

The patterns are tuned for Java's regex engine. Possessive quantifiers prevent backtracking, so
input of any length is matched without recursion. Searches are anchored and consume runs of
characters with atomic groups, ``(?>[...]+)``, which is several times faster than trying every
position.
"""

import re
import string
from collections.abc import Callable, Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

# An enumerated character class compiles to one table lookup; ranges are tested sequentially.
WORD_CHARS = string.ascii_letters + string.digits + "_$#"
WHITE_SPACE = " \t\n\r\f\v"
_OPENING_CHARS = r"""'"/\-"""

WORD = f"(?>[{WORD_CHARS}]+)"
WORD_START = r"(?<![\w$#])"
WORD_END = r"(?![\w$#])"
COMMENT = r"(?:--(?>[^\r\n]*)|/\*(?:(?>[^*]+)|\*(?!/))*+(?:\*/)?+)"
LITERAL = "(?:'(?>[^']*)'?+)++"
QUOTED_NAME = '(?:"(?>[^"]*)"?+)++'

NAME = f"(?:{WORD}|{QUOTED_NAME})"
QUOTED_OR_COMMENT = f"(?:{LITERAL}|{QUOTED_NAME}|{COMMENT})"
WHITE_SPACE_OR_COMMENTS = rf"(?:(?>\s+)|{COMMENT})*+"

# Maximum parenthesis depth the patterns support. ``limit_nesting`` replaces deeper parentheses
# with two Unicode noncharacters, which are reserved for internal use.
_PATTERN_DEPTH = 5
_DEEP_OPENING, _DEEP_CLOSING = "\ufdd0", "\ufdd1"


def pattern_excluding(characters: str) -> str:
    """Build a regex for a span that contains ``characters`` only inside quotes or comments."""
    return f"(?>[^{characters}{_OPENING_CHARS}]+)|{QUOTED_OR_COMMENT}|[/-]"


def _balanced_parens_pattern(depth: int) -> str:
    inner = rf"\({_balanced_parens_pattern(depth - 1)}\)|" if depth else ""
    return f"(?:{inner}{pattern_excluding('()')})*+"


# Text with balanced parentheses, and the same wrapped in an outer pair.
BALANCED = _balanced_parens_pattern(_PATTERN_DEPTH)
PARENTHESISED = rf"\({BALANCED}\)"


def keywords(*words: str) -> str:
    """Build a case-insensitive regex for a keyword sequence. Apply it at the start of a word.

    Each keyword may be an alternation, such as ``CREATE|REPLACE``.
    """
    return WHITE_SPACE_OR_COMMENTS.join(f"(?i:{word}){WORD_END}" for word in words)


def any_keyword(words: Collection[str]) -> str:
    """Build a regex for any of ``words``. A two-letter lookahead rejects most others early."""

    def char_class_at(index: int) -> str:
        letters = "".join(sorted({word[index].upper() for word in words}))
        return f"[{letters}{letters.lower()}]"

    prefix = "".join(map(char_class_at, range(min(2, *map(len, words)))))
    return f"(?={prefix}){keywords('|'.join(map(re.escape, words)))}"


def skip_to_keywords_pattern(stop_pattern: str) -> str:
    """Build a regex that skips to ``stop_pattern`` outside comments, quotes and parentheses."""
    return f"(?:(?!{stop_pattern}){WORD}|{pattern_excluding(WORD_CHARS + '(')}|{PARENTHESISED})*+"


def occurs_at_top_level(text: Column, keyword_pattern: str) -> Column:
    """Check whether ``keyword_pattern`` matches outside comments, quotes and parentheses."""
    return text.rlike(
        rf"\A{skip_to_keywords_pattern(keyword_pattern)}(?:{keyword_pattern})"
    )


def first_match(text: Column, pattern: str) -> Column:
    """Return group 1 of the first match, or null (not an empty string) if there is no match."""
    return F.get(F.regexp_extract_all(text, F.lit(pattern), 1), 0)


def find_words(text: Column, pattern: str) -> Column:
    """Return the words matching ``pattern`` outside comments and quotes, preserving case."""
    skip = f"(?:(?!{pattern}){WORD}|{pattern_excluding(WORD_CHARS)})"
    separators = f"(?>[^{WORD_CHARS}{_OPENING_CHARS}]*)"
    return F.regexp_extract_all(
        text, F.lit(rf"\G(?:{skip}{separators})*+({pattern})"), 1
    )


def find_keywords(text: Column, words: Collection[str]) -> Column:
    """Return every occurrence of any of ``words``, preserving case."""
    return find_words(text, any_keyword(words))


def bind_value(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return F.transform(F.array(value), func)[0]


def strip_comments_and_literals(text: Column) -> Column:
    """Replace comments with spaces and string literals with ``''``, then apply ``limit_nesting``."""
    code = rf"""(?:(?>[^{_OPENING_CHARS}]+)|{QUOTED_NAME}|-(?!-)|/(?!\*))*+"""
    stripped = F.regexp_replace(
        text, rf"\G({code})(?=('?))(?:{LITERAL}|{COMMENT})", "$1 $2$2 "
    )
    return bind_value(stripped, limit_nesting)


def extract_dotted_names(text: Column) -> Column:
    """Extract the first two parts of each dotted name verbatim. No spaces may surround the dots."""
    pattern = rf"\G{_between_dotted_names_pattern()}({NAME}\.{NAME})(?:\.{NAME})*+"
    return F.regexp_extract_all(text, F.lit(pattern), 1)


def split_on_dotted_names(text: Column) -> Column:
    """Return the segments before, between and after the matches of ``extract_dotted_names``."""
    gap = _between_dotted_names_pattern()
    segment_pattern = F.lit(rf"\G(?:\A{gap})?+{NAME}\.{NAME}((?:\.{NAME})*+{gap})")
    first_segment = F.regexp_extract(text, rf"\A{gap}", 0)
    return F.concat(
        F.array(first_segment), F.regexp_extract_all(text, segment_pattern, 1)
    )


def _between_dotted_names_pattern() -> str:
    # Scan to the next dot, quote or comment, then backtrack to the start of the preceding word.
    skip = f"(?>[^.{_OPENING_CHARS}]*[^.{_OPENING_CHARS}{WORD_CHARS}])"
    return rf"""(?:{skip}|{NAME}(?!\.[\w$#"])|{LITERAL}|{COMMENT}|[./-])*+"""


def extract_name_after(text: Column, prefix: str) -> Column:
    """Extract and unquote the identifier that follows ``prefix`` at the start of ``text``."""
    content = f'"?+((?<=")(?:(?>[^"]+)|"")*+|{WORD})'
    return F.replace(
        F.regexp_extract(text, rf"\A{prefix}{content}", 1), F.lit('""'), F.lit('"')
    )


def normalize_name_parts(dotted_name: Column) -> tuple[Column, Column]:
    """Split a name from ``extract_dotted_names`` into two unquoted, lowercase parts.

    This matches how the source compares identifiers.
    """

    def extract_part(prefix: str, index: int) -> Column:
        part = F.substring_index(dotted_name, ".", index)
        has_quotes = dotted_name.contains('"')
        return F.lower(
            F.when(has_quotes, extract_name_after(dotted_name, prefix)).otherwise(part)
        )

    return extract_part("", 1), extract_part(rf"{NAME}\.", -1)


def limit_nesting(text: Column) -> Column:
    """Replace deeply nested parentheses with placeholders so the patterns work at any depth."""

    def append_token(acc: Column, token: Column) -> Column:
        depth = acc["depth"] + (token == "(").cast("int")
        masked_token = (
            F.when((token == "(") & (depth > _PATTERN_DEPTH), _DEEP_OPENING)
            .when((token == ")") & (depth > _PATTERN_DEPTH), _DEEP_CLOSING)
            .otherwise(token)
        )
        return F.struct(
            F.greatest(depth - (token == ")").cast("int"), F.lit(0)).alias("depth"),
            F.concat(acc["text"], masked_token).alias("text"),
        )

    # Fast path: nearly all input is within the depth limit, even if truncated inside parentheses.
    shallow_pattern = _balanced_parens_pattern(0)
    for _ in range(_PATTERN_DEPTH):
        shallow_pattern = (
            rf"(?:\({shallow_pattern}(?:\)|\z)|{pattern_excluding('()')})*+"
        )
    tokens = F.regexp_extract_all(text, F.lit(f"[()]|{_balanced_parens_pattern(0)}"), 0)
    initial_state = F.struct(F.lit(0).alias("depth"), F.lit("").alias("text"))
    return F.when(text.rlike(rf"\A{shallow_pattern}\z"), text).otherwise(
        F.aggregate(tokens, initial_state, append_token)["text"]
    )


def restore_nesting(text: Column) -> Column:
    """Restore the parentheses replaced by ``limit_nesting``."""
    partly_restored = F.replace(text, F.lit(_DEEP_OPENING), F.lit("("))
    return F.replace(partly_restored, F.lit(_DEEP_CLOSING), F.lit(")"))
