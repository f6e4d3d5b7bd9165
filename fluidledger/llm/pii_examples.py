"""Synthetic training data to bootstrap the PII tagger when no labelled data is available.

All names, numbers and credentials are randomly generated from the templates below; none are real.
"""

from __future__ import annotations

import string
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fluidledger.llm.pii import SPANS_ARROW_TYPE
from fluidledger.llm.pii_patterns import Span

# Template placeholders: # digit, % hex digit, ^ uppercase letter, & uppercase letter or digit,
# * letter or digit, ? punctuation, ~ word, $ capitalised word.
# Each entry is (kind, value templates, context prefixes).
_PII_TEMPLATES = (
    (
        "email",
        "~@~.com|~.~@~.org|~.##@~#.~.com|$_~@~.co.uk|~ [at] ~ [dot] com|~ (at) ~ (dot) org"
        "|~.~ [at] ~.com|~[at]~[dot]net|~(at)~.de",
        "||email:|write to|contact",
    ),
    (
        "ip",
        "##.###.##.###|###.##.#.##|###.###.###.###|%%%%:%%%:%%%%::%%%%|%%%%:%%%::%"
        "|%%%%:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%",
        "||from|address",
    ),
    (
        "card",
        "#### #### #### ####|####-####-####-####|#### ###### #####|"
        + "#" * 16
        + "|"
        + "#" * 15,
        "||card|Visa|card number",
    ),
    (
        "phone",
        "+# (###) ###-####|(###) ###-####|###-###-####|###.###.####|+## ## #### ####"
        "|+###########|#-###-###-####|+## # ## ## ## ##",
        "||call|phone:|Tel.",
    ),
    (
        "phone",
        "###-####|##########|### ### ####|##### ######|## ## ## ## ##|###/#######",
        "call|Phone:|Tel.|fax|mobile|telephone|phone is",
    ),
    ("national_id", "###-##-####", "|SSN|ssn:|number"),
    (
        "account",
        "^^## #### #### #### #### ##|^^" + "#" * 20 + "|^^##^^^^" + "#" * 14,
        "|IBAN",
    ),
    ("secret", "^^^^" + "&" * 16 + "|~_" + "*" * 36 + "|~-" + "*" * 40, "||key"),
    (
        "secret",
        "|".join(
            ["%" * 18, "%" * 32, "%" * 40, "*" * 11 + "#", "*" * 24, "$##**", "~####"]
        ),
        'password=|Password:|password is|token = "|token=|secret:|api_key=|pwd=|Bearer|passwd',
    ),
    (
        "name",
        "$|$ $|$ $|$ $-$",
        "Mr.|Mrs.|Ms.|Miss|Dr.|Prof.|Mme|Herr|Frau|Sra.|my name is|Name:",
    ),
    ("name", "$ $", "Dear|Regards,|Sincerely,"),
)
# Hard negatives: text that resembles the templates above but is not PII.
_NON_PII_TEMPLATES = (
    "#|##|###|####|#####|#.#|#.#.|#.##.#|##.##|#,###,###|####-##-##|##/##/####|##.##.####|##:##"
    "|##:##:##|####-####|###-###|##-##|(####)|(##)|+##|#### ####|## ## ##|### ###|##########"
    "|########|version #.#.##|order ##########|invoice ####-####|ISBN ###-#-##-######-#|^^-^^ #.#"
    "|^^^^^^|^^^^^^^^^^|^^^^^^^^^^^^^^^^^|^^^!! ^^^^^!!|~~~|$~~|$ $|$ $ $|is $|is $ $|$-$"
    "|^^^|~#|^#|@~|~_~|~-~"
    "|https://~.com/~/###|www.~.org|~.html|~=~|~=##|password is ~|the token ~|key ~|call ~|name ~"
    "|secret ~|card ~|miss ~|dear ~|phone ~|commit "
    + "%" * 40
    + "|checksum "
    + "%" * 32
)
_PROSE_TEMPLATES = "~|~|~|~|~|~|~|$|~,|~. $|~: $|is|~??|$???|?|???"
_ALPHABETS = {
    "?": string.punctuation,
    "#": string.digits,
    "%": "0123456789abcdef",
    "^": string.ascii_uppercase,
    "&": string.ascii_uppercase + string.digits,
    "*": string.ascii_letters + string.digits,
}


def generate_synthetic_examples(
    spark: SparkSession, count: int = 1200, seed: int = 0
) -> DataFrame:
    """Generate `count` synthetic sentences as `text`, each labelled with its PII `spans`."""
    rng = Random(seed)
    texts, spans = zip(*(_generate_sentence(rng) for _ in range(count)))
    return spark.createDataFrame(
        pa.table({"text": texts, "spans": pa.array(spans, SPANS_ARROW_TYPE)})
    )


def _generate_sentence(rng: Random) -> tuple[str, list[Span]]:
    text, spans = _generate_prose(rng), []
    for is_pii in rng.sample([True, True, False, False], 4):
        if is_pii:
            kind, templates, prefixes = rng.choice(_PII_TEMPLATES)
            prefix = rng.choice(prefixes.split("|"))
            text += prefix + " " * (prefix[-1:] not in '="')
            value = _fill_template(rng, templates)
            spans.append((kind, len(text), len(text) + len(value)))
            text += value + '"' * prefix.endswith('"')
        else:
            text += _fill_template(rng, _NON_PII_TEMPLATES)
        text += rng.choice([" ", " ", " ", ", ", ". "]) + _generate_prose(rng)
    return text.rstrip(), spans


def _generate_prose(rng: Random) -> str:
    return "".join(
        _fill_template(rng, _PROSE_TEMPLATES) + " " for _ in range(rng.randint(0, 4))
    )


def _fill_template(rng: Random, templates: str) -> str:
    def expand_placeholder(char: str) -> str:
        if char in "~$":
            word = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 10)))
            return word.capitalize() if char == "$" else word
        return rng.choice(_ALPHABETS.get(char, char))

    return "".join(map(expand_placeholder, rng.choice(templates.split("|"))))
