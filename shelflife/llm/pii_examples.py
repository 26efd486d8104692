"""Synthetic training data for the default PII tagger.

All values come from a seeded random generator. The data covers each PII kind in its typical
contexts, plus a similar number of hard negatives, embedded in filler text of varied casing. Add
labelled lines from your own corpus to adapt the tagger to its languages and formats.
"""

from __future__ import annotations

import re
from random import Random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import DataFrame, SparkSession

from shelflife.operators.frames import create_local_df

EXAMPLE_SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"

# "<kind:...>" is a labelled span and "(a|b)" a choice. "{w}" is a word and "{W}" a capitalised one;
# "{9:3}" is three characters from an alphabet below, and "{9:3-5}" is three to five.
_ALPHABETS = {
    "9": digits,
    "f": digits + "abcdef",
    "F": digits + "ABCDEF",
    "A": ascii_uppercase,
    "Z": ascii_uppercase + digits,
    "x": ascii_letters + digits,
}
_PII_TEMPLATES = (
    "(Mr|Mrs|Ms|Dr|Prof|Sra)(.|.|) <name:{W}( {W}|)>",
    "(Dear|Miss|Herr|Frau|Madame|Monsieur) <name:{W}( {W}| {W}|)>(,|)",
    "(my name is|My name is|Name:|name:|Regards,|signed by) <name:{W} ({A:1}. ||){W}>",
    "(lives at |address: ||)<address:{9:1-4} {W} ({W} ||)(Street|Road|Avenue|Lane|Drive)>",
    "(lives at |Address: ||)<address:{9:1-4} {W} (St|Rd|Ave|Blvd)>",
    "(call |phone: |Tel. |fax |||)<contact:({9:3}-{9:3}-|[{9:3}] {9:3}-|{9:3}.{9:3}.){9:4}>",
    "(call|phone|Phone:|tel:|Tel.|mobile|cell) <contact:({9:3-4} {9:3} {9:4}|{9:10-11})>",
    "<contact:+{9:1-2} ([{9:3}] {9:3}-{9:4}|{9:2-3} {9:3-4} {9:4})>",
    "<contact:{w}(|.{w}|.{9:2}|_{w})@{w}({9:1}|).({w}.|)(com|org|net)>",
    "<contact:{w}( at {w} dot | [at] {w} [dot] |[at]{w}.| AT {w} DOT )(com|org|net)>",
    "(SSN |ssn: ||)<account:{9:3}-{9:2}-{9:4}>",
    "(IBAN |iban: |)<account:{A:2}{9:2}({9:16-20}| {9:4} {9:4} {9:4} {9:4} {9:2})>",
    "(account|Account|acct|card|passport)(| number|:| no.) <account:({A:1}||){9:8-16}>",
    "(born|born on|Born|DOB|dob:) <birthdate:({9:4}-{9:2}-{9:2}|{9:2}/{9:2}/{9:4})>",
    '(token|secret|api_key|apikey|TOKEN|KEY)( = |=|: )"<secret:({f:32-64}|{F:32-64}|{x:20-40})>"',
    "(token|secret|key|SECRET)( = |=|: )<secret:({f:32-64}|{x:20-40}|{Z:20})>",
    "(password|Password|passwd|pwd)( = |=|: | is )<secret:{x:7-16}{9:1}>",
    "Bearer <secret:{x:24-48}>",
    "<secret:({A:4}{9:1}{Z:15}|{x:32-48})>",
)
_NON_PII_TEMPLATES = (
    "(the |){W} {W}( {W}| {W} {W}|)",
    "({W}|{A:1})(.|,|:) ({A:1}. |){W}( {W}|)",
    "{A:2-4} {W} {W}(, version {9:1}|)(.|)",
    "{A:2-3} {A:2}(-{A:2}|) {9:1}.{9:1}(.|)",
    "(version |Version |v|){9:1-2}.{9:1-2}(.{9:1-4}|)(.|)",
    "{9:1-4}.{9:1-3}.{9:1-3}.{9:1-4}",
    "(on |since ||)({9:4}-{9:2}-{9:2}|{9:2}/{9:2}/{9:4}|{9:2}:{9:2}|{9:4}-{9:4})",
    "{9:1-2} {W} {9:4}",
    "{9:1-6}( {w}| {W}|%|)",
    "($||){9:1-3}(,| ){9:3}(.{9:2}|,{9:3}|)",
    "(order |invoice |||){9:7-20}",
    "(order |||){9:4} {9:4} {9:4}( {9:4}|)",
    "(ISBN |){9:3}-{9:1}-{9:3}-{9:5}-{9:1}",
    "(commit |sha |checksum: |)({f:7}|{f:32-64})",
    '{w}( = |=|: )"({w}|{W} {w}|{9:1-5})"',
    "[({9:4}|{9:1-3}|{w} {w})]",
    "(https://|www.|){w}.(com|org|net)(/{w}|)",
    "(the|a|The|{w}) (name|key|token|secret|password|account|card|address|road|phone|dot) {w}",
    "(at|At|St|st|call|dear|drive|lives|miss|born|signed)(.|,||) ({w}|{W})",
    "{w} at {w}( at {w}| {w} at {w}|. {W}|)",
    "{w}(.|-|_|/|'){w}(.{w}||)",
)
# PII context keywords that are also common words, so they appear in the filler text too.
_COMMON_WORDS = (
    "at at at by call card dot drive is key name net rd road st street token".split()
)
_PLACEHOLDER = re.compile(r"\{(\w)(?::(\d+)(?:-(\d+))?)?\}")


def _random_word(rng: Random) -> str:
    length = rng.choice((1, 2, 2, 3, 3, 4, 5, 6, 7, 8, 10, 13, rng.randint(14, 34)))
    return "".join(rng.choices(ascii_lowercase, k=length))


def _fill_template(template: str, rng: Random) -> str:
    def generate_value(placeholder: re.Match) -> str:
        name, min_length, max_length = placeholder.groups()
        if name in "wW":
            return (
                _random_word(rng)
                if name == "w"
                else _random_word(rng)[:12].capitalize()
            )
        length = rng.randint(int(min_length), int(max_length or min_length))
        return "".join(rng.choices(_ALPHABETS[name], k=length))

    variant = re.sub(
        r"\((.*?)\)", lambda match: rng.choice(match[1].split("|")), template
    )
    # Parentheses are reserved for choices, so square brackets stand for either bracket type.
    variant = variant.translate(str.maketrans("[]", rng.choice(("()", "()", "[]"))))
    return _PLACEHOLDER.sub(generate_value, variant)


def _random_prose(rng: Random) -> str:
    """Generate filler text: mostly sentences, sometimes title case, all caps, symbols or repeats."""
    apply_case = rng.choices((str.lower, str.capitalize, str.upper), (8, 1, 1))[0]
    symbols = rng.choice("!#$%&*;?|~") * rng.randint(1, 3) if rng.random() < 0.2 else ""
    words, starts_sentence = [], rng.random() < 0.3
    for _ in range(rng.randint(0, 7)):
        word = apply_case(
            rng.choice(_COMMON_WORDS) if rng.random() < 0.1 else _random_word(rng)
        )
        punctuation = rng.choices(("", ",", "."), (8, 1, 1))[0]
        words.append(
            (word[0].upper() + word[1:] if starts_sentence else word)
            + punctuation
            + symbols
        )
        starts_sentence = punctuation == "."
    return " ".join(words[:1] * len(words) if rng.random() < 0.1 else words)


def labelled(annotated_text: str) -> tuple[str, list[dict]]:
    """Parse text with ``<kind:value>`` annotations into a ``(text, spans)`` training row."""
    text, *parts = re.split(r"<([a-z]+):(.*?)>", annotated_text)
    spans = []
    for kind, value, suffix in zip(parts[::3], parts[1::3], parts[2::3]):
        spans.append({"kind": kind, "start": len(text), "end": len(text) + len(value)})
        text += value + suffix
    return text, spans


def generate_synthetic_examples(
    spark: SparkSession, per_template: int = 100, seed: int = 0
) -> DataFrame:
    """Generate ``per_template`` rows of ``text`` and ``spans`` for each PII and non-PII template."""
    rng, rows = Random(seed), []
    for template in (*_PII_TEMPLATES, *_NON_PII_TEMPLATES) * per_template:
        snippet = _fill_template(template, rng) + rng.choice([""] * 12 + [*"..,,!?:;)"])
        rows.append(
            labelled(f"{_random_prose(rng)} {snippet} {_random_prose(rng)}".strip())
        )
    return create_local_df(spark, rows, EXAMPLE_SCHEMA)
