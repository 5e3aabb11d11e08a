"""DuckDB SQL equivalents of the text and time expressions, used in each job's reference query."""

from leadflow.functions.text import WHITESPACE

_WHITESPACE_SQL = " || ".join(f"chr({ord(character)})" for character in WHITESPACE)
SPACE = "[" + "".join(f"\\x{{{ord(character):x}}}" for character in WHITESPACE) + "]"


def strip(text: str) -> str:
    return f"trim({text}, {_WHITESPACE_SQL})"


def clean(text: str) -> str:
    return strip(f"lower({text})")


def key(text: str) -> str:
    return f"nullif({clean(text)}, '')"


def filled(text: str) -> str:
    return f"coalesce({strip(text)} <> '', false)"


def phone_digits(text: str) -> str:
    digits = f"regexp_replace({text}, '[^0-9]', '', 'g')"
    return f"CASE WHEN length({digits}) >= 7 THEN {digits} END"


def normalize_whitespace(text: str) -> str:
    return (
        f"trim(regexp_replace(lower(coalesce({text}, '')), '{SPACE}+', ' ', 'g'), ' ')"
    )


def format_timestamp(timestamp: str) -> str:
    return f"strftime({timestamp}, '%Y-%m-%d %H:%M:%S')"


def render_for_each(
    template: str, names: tuple[str, ...], separator: str = ", "
) -> str:
    """Substitute each name for ``#`` in ``template`` and join the results."""
    return separator.join(template.replace("#", name) for name in names)


LAST_MODIFIED_TIMESTAMP = r"""CASE WHEN regexp_full_match(lastmodifieddate, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}[+-]\d{4}')
    THEN make_timestamp(epoch_us(try_strptime(lastmodifieddate, '%Y-%m-%dT%H:%M:%S.%g%z'))) END"""
SOURCE_RANK = "CASE source WHEN 'Both' THEN 0 WHEN 'Salesforce' THEN 1 ELSE 2 END"


def label(in_crm: str, in_erp: str) -> str:
    return f"CASE WHEN {in_crm} AND {in_erp} THEN 'Both' WHEN {in_crm} THEN 'Salesforce' WHEN {in_erp} THEN 'ERP' END"
