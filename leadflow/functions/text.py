"""Text normalisation and match keys for record linkage."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Unicode whitespace. Spark's built-in trim only removes the ASCII space.
WHITESPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
MIN_PHONE_DIGITS = 7
# Common street type and direction abbreviations, followed by address unit designators.
STREET_ABBREVIATIONS = {
    "st": "street",
    "rd": "road",
    "av": "avenue",
    "ave": "avenue",
    "ln": "lane",
    "dr": "drive",
    "blvd": "boulevard",
    "ct": "court",
    "pl": "place",
    "sq": "square",
    "hwy": "highway",
    "n": "north",
    "e": "east",
    "s": "south",
    "w": "west",
}
UNIT_WORDS = ("unit", "apt", "apartment", "suite", "ste", "flat")

# Regex equivalent of WHITESPACE; listing the characters individually makes matching ten times slower.
_SPACE = r"\p{Z}\t-\r\x1c-\x1f\x85"
_WHITESPACE_RUN = f"[{_SPACE}]+"
_WELL_FORMED_EMAIL = rf"\A[^@{_SPACE}]++@([^@.{_SPACE}]++(?:\.[^@.{_SPACE}]++)++)\z"


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a column name for use in a Spark SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def strip(text: ColumnOrName) -> Column:
    """Trim leading and trailing whitespace."""
    return F.btrim(text, F.lit(WHITESPACE))


def clean(text: ColumnOrName) -> Column:
    """Lowercase and trim text to normalise emails and names for comparison."""
    return strip(F.lower(text))


def null_if_empty(text: ColumnOrName) -> Column:
    """Convert empty strings to null; whitespace-only strings are preserved."""
    return F.nullif(text, F.lit(""))


def is_not_blank(text: str) -> Column:
    """Check for a non-whitespace character; null for null input. Usually scans only one character."""
    return F.expr(f"TRIM(LEADING '{WHITESPACE}' FROM {text}) != ''")


def is_blank(text: str) -> Column:
    """Check whether the value is null, empty or whitespace-only. Never returns null."""
    return ~is_not_blank(text).eqNullSafe(True)


def null_if_blank(text: str) -> Column:
    """Convert blank values to null, leaving other values unchanged."""
    return F.when(is_not_blank(text), F.col(text))


def match_key(text: str) -> Column:
    """Build a normalised join key; blank values become null so they never match."""
    return F.when(is_not_blank(text), clean(text))


def phone_key(phone: ColumnOrName) -> Column:
    """Extract the digits of a phone number; null if there are fewer than ``MIN_PHONE_DIGITS``."""
    digits = F.regexp_replace(phone, "[^0-9]+", "")
    return F.when(F.length(digits) >= MIN_PHONE_DIGITS, digits)


def squeeze(text: ColumnOrName) -> Column:
    """Lowercase, trim and collapse consecutive whitespace to a single space."""
    return F.trim(F.regexp_replace(F.lower(text), _WHITESPACE_RUN, " "))


def street_key(street: ColumnOrName) -> Column:
    """Expand street abbreviations and drop any trailing unit, since sources store units in different fields."""
    line = squeeze(F.translate(street, ".,", "  "))
    words = F.split(
        F.regexp_replace(line, rf" ({'|'.join(UNIT_WORDS)}) #?(\w?\d+\w?|\w)\z", ""),
        " ",
    )
    expansions = F.create_map(
        *(F.lit(word) for pair in STREET_ABBREVIATIONS.items() for word in pair)
    )
    return null_if_empty(
        F.array_join(
            F.transform(words, lambda word: F.coalesce(expansions[word], word)), " "
        )
    )


def compact(text: ColumnOrName) -> Column:
    """Lowercase and remove all whitespace, including between words."""
    return F.regexp_replace(F.lower(text), _WHITESPACE_RUN, "")


def email_domain(email: ColumnOrName) -> Column:
    """Extract the domain of an email address; null if the address is malformed."""
    return null_if_empty(F.regexp_extract(email, _WELL_FORMED_EMAIL, 1))


def concat_null_safe(separator: str, *parts: ColumnOrName) -> Column:
    """Concatenate values, treating nulls as empty strings; ``concat_ws`` would skip them."""
    return F.array_join(F.array(*parts), separator, null_replacement="")
