"""Linear-time detection of PII that can be identified by a regex and a validator alone."""

import re
from collections.abc import Iterator

# The email regex consumes a local part even without a domain, and the IP regex only matches from the start
# of a number. Neither changes the results; both avoid rescanning a long run from each character.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# A text must contain one of these characters to produce a valid match.
PREFILTER_PATTERN = "[0-9@]"


def _extract_digits(match: str) -> list[int]:
    return [int(char) for char in match if char.isdigit()]


def _is_ip_address(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(match: str) -> bool:
    digits = _extract_digits(match)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


_RULES = {
    "email": (_EMAIL, lambda match: "@" in match),
    "ip": (_IP, _is_ip_address),
    "card": (_CARD, _is_card_number),
    "phone": (_PHONE, lambda match: 9 <= len(_extract_digits(match)) <= 15),
}
PATTERN_KINDS = tuple(_RULES)


def find_pattern_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield the valid leftmost non-overlapping matches of each PII kind. Invalid matches are not rescanned."""
    for kind, (pattern, is_valid) in _RULES.items():
        if kind != "email" or "@" in text:
            yield from (
                (kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match.group())
            )
