"""Synthetic labelled examples for training the PII tagger until a team has its own labelled data.

All values are randomly generated from templates; none is taken from real personal data.
"""

import random
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
_EXAMPLE_SCHEMA = pa.schema({"text": pa.string(), "spans": pa.list_(_SPAN_TYPE)})

# Template placeholders: # is a digit, ^ a hexadecimal digit, ? a letter or digit, § any symbol and ~ a word.
_ALPHABETS = {
    "#": string.digits,
    "^": string.hexdigits[:16],
    "?": string.ascii_letters + string.digits,
    "§": string.punctuation.replace("@", "…語"),
}
_PII_FORMATS = {
    "email": (
        "~@~.com",
        "~.~@~.org",
        "~##@~.~.net",
        "~.##@~#.~.com",
        "~_~@~.~",
        "~ [at] ~ [dot] com",
        "~(at)~(dot)org",
        "~ at ~ dot com",
        "~.~ at ~ dot net",
        "~ [at] ~.com",
        "~ @ ~.com",
    ),
    "ip": (
        "1##.1##.#.##",
        "##.##.1##.1##",
        "1#.#.#.#",
        "2##.##.##.#",
        "2001:^^^^:^^^^:^^^^:^^^^:^^^^:^^^^:^^^^",
        "fe80::^^^^:^^^^:^^^^:^^^^",
    ),
    "card": (
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "#### ###### #####",
    ),
    "phone": (
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "+# (###) ###-####",
        "+## ## #### ####",
        "0## #### ####",
        "0# ## ## ## ##",
        "+###########",
        "#-###-###-####",
    ),
    "secret": ("^" * 40, "^" * 32, "?" * 24, "?" * 36, "~_" + "?" * 32),
    "ssn": ("###-##-####",),
}
_CONTEXT_TEMPLATES = {
    "email": ("{}", "{}", "email: {}", "contact {}", "<{}>"),
    "ip": ("{}", "{}", "IP {}", "host {}", "server at {}"),
    "card": ("{}", "{}", "card {}", "Visa: {}"),
    "phone": ("{}", "{}", "phone: {}", "call {}", "Tel. {}", "at {}"),
    "secret": (
        'token = "{}"',
        "api_key={}",
        "password: {}",
        "Bearer {}",
        "secret = '{}'",
        '"key": "{}"',
    ),
    "ssn": ("{}", "SSN {}", "ssn: {}"),
}
_NON_PII_FORMATS = (
    "#",
    "##",
    "###",
    "####",
    "#####",
    "#######",
    "#.#",
    "##.##",
    "#,###",
    "#,###,###",
    "$##.##",
    "##%",
    "####-##-##",
    "##/##/####",
    "##.##.####",
    "##:##",
    "##:##:##",
    "####-####",
    "##-##",
    "(####)",
    "[##]",
    "version #",
    "Version #.#",
    "v#.#.#",
    "release #.##.#",
    "section #.#.#",
    "ISBN ###-#-##-######-#",
    "order ########",
    "invoice ##########",
    "commit " + "^" * 40,
    "checksum " + "^" * 32,
    "~-~ #.#",
    "~#",
    "# ## ###",
    "at",
    "at ~",
    "at ~ ~ at",
    "at ##:##",
    "dot",
    "the dot ~",
    "www.~.com",
    "https://~.org/~/###",
    "~.~",
    "@~",
    "~-~",
    "~_~",
    "~'s",
    '"~"',
    "(~)",
    "~ = ~",
    '~ = "~"',
    "~: ~",
    "~ | ~ |",
    "~!!",
    "~***",
    "~&&&",
    "~%%%",
    "~$$$",
    "key",
    "token",
    "call",
    "card",
    "phone",
    "contact",
    "server",
    "net",
    "<~>",
    "</~>",
    "<§~§>",
    "[~]",
    "§§~§§",
    "~§~",
    "§ §§",
    "§~§ ~§§",
)
# Hard negatives: ordinary phrases that differ from an obfuscated email address by a word or two.
_HARD_NEGATIVE_FORMATS = (
    "~ at ~",
    "~ at ~ at ~",
    "~ at ~ ~ ~",
    "~ at ~ at at",
    "at at ~",
    "~ at ~ ~ net",
    "~ ~ ~ dot com",
    "~ at ~, ~",
    "~ at ~. ~",
    "~ at ~ at ~ at ~",
    "~.~ ~.~ ~.~ ~.~ ~.~ ~.~",
    "~.~ at ~.~.~ ~_~",
)
_SUFFIXES = ("",) * 12 + (",", ",", ".", ".", ".\n", "!!", ";", "###", "***")


def generate_labelled_sentences(
    count: int = 900, seed: int = 0
) -> list[tuple[str, list[tuple[str, int, int]]]]:
    """Generate sentences of random words, non-PII values and synthetic PII, each with its PII spans."""
    rng = random.Random(seed)
    return [_generate_sentence(rng) for _ in range(count)]


def build_synthetic_examples(spark: SparkSession) -> DataFrame:
    """Return the output of ``generate_labelled_sentences`` as a DataFrame."""
    return spark.createDataFrame(
        pa.table(list(zip(*generate_labelled_sentences())), schema=_EXAMPLE_SCHEMA)
    )


def _generate_sentence(rng: random.Random) -> tuple[str, list[tuple[str, int, int]]]:
    text, spans = "", []
    for _ in range(rng.randint(1, 14)):
        sample = rng.random()
        if sample < 0.12:
            kind = rng.choices(
                list(_PII_FORMATS),
                [3 + len(formats) for formats in _PII_FORMATS.values()],
            )[0]
            before, after = rng.choice(_CONTEXT_TEMPLATES[kind]).split("{}")
            value = _fill_template(rng.choice(_PII_FORMATS[kind]), rng)
            spans.append((kind, len(text + before), len(text + before + value)))
            text += before + value + after
        elif sample < 0.32:
            text += _fill_template(rng.choice(_NON_PII_FORMATS), rng)
        elif sample < 0.37:
            text += _fill_template(rng.choice(_HARD_NEGATIVE_FORMATS), rng)
        else:
            text += (
                _fill_template("~", rng).title()
                if sample < 0.5
                else _fill_template("~", rng)
            )
        suffix = rng.choice(_SUFFIXES)
        text += suffix if suffix.endswith("\n") else suffix + " "
    return text.upper() if rng.random() < 0.08 else text, spans


def _fill_template(template: str, rng: random.Random) -> str:
    def expand_placeholder(char: str) -> str:
        if char == "~":
            return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))
        return rng.choice(_ALPHABETS.get(char, char))

    return "".join(map(expand_placeholder, template))
