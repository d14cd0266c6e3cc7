"""String trimming, truncation and numeric parsing."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

# Unicode whitespace plus the ASCII separator control characters, as a regex and as SQL string escapes.
WHITESPACE_PATTERN = r"[\p{IsWhite_Space}\x1c-\x1f]"
_WHITESPACE_CHARACTERS = "".join(
    f"\\u{code:04x}" for code in range(0x3001) if chr(code).isspace()
)

_DECIMAL_PATTERN = r"[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?"


def quote_identifier(name: str) -> str:
    """Quote and escape ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quoted_text(value: str) -> str:
    """Quote and escape ``value`` as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def trim_whitespace(text: str) -> str:
    """Strip all leading and trailing whitespace; Spark's ``trim`` removes only spaces."""
    return f"btrim({text}, '{_WHITESPACE_CHARACTERS}')"


def cut(text: str, length: int) -> str:
    """Truncate a string to ``length`` characters for a non-nullable column; null becomes ''."""
    return f"substring(coalesce({text}, ''), 1, {length})"


def is_in_ignore_case(text: str, *values: str) -> str:
    """Check whether ``text`` is in ``values``, ignoring case. Values must contain only letters and spaces."""
    return rf"({text} RLIKE r'(?i)^(?:{'|'.join(values)})\z')"


def normalize_enum(text: str, allowed_values: Sequence[str], otherwise: str) -> str:
    """Map ``text`` to its case-insensitive match in ``allowed_values``, defaulting to ``otherwise``."""
    cases = " ".join(
        f"WHEN {is_in_ignore_case(text, value)} THEN '{value}'"
        for value in allowed_values
    )
    return f"CASE {cases} ELSE '{otherwise}' END"


def ascii_upper(text: str) -> str:
    """Convert only the ASCII letters a-z to uppercase."""
    return f"translate({text}, '{ascii_lowercase}', '{ascii_uppercase}')"


def parse_digits(text: str) -> str:
    """Parse a string of the digits 0-9 as a bigint; return null for other input or on overflow."""
    return rf"IF({text} RLIKE r'^\d+\z', try_cast({text} AS BIGINT), NULL)"


def parse_double(text: str) -> str:
    """Parse a decimal string as a double. Unlike a plain cast, this rejects '1d', 'NaN' and hexadecimal."""
    return rf"try_cast(regexp_extract({text}, r'^{WHITESPACE_PATTERN}*({_DECIMAL_PATTERN}){WHITESPACE_PATTERN}*\z', 1) AS DOUBLE)"
