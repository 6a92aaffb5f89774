"""Generate synthetic training data for the PII span model by inserting random values among corpus words.

No real personal data is used. Non-PII look-alikes are inserted the same way, unannotated, as hard negatives.
"""

import re
from collections.abc import Iterator, Sequence
from random import Random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from answermill.llm.pii_patterns import Span, luhn_sum
from answermill.llm.pii_segments import WORD_CLASSES

# Templates by entity kind. «» delimits the entity. {word} is a corpus word, and any other lowercase name is a word
# from that class. A capitalised or uppercase placeholder gives the word the same casing. {9:2-4} is two to four
# characters from alphabet "9". ✓ is the valid Luhn check digit for the preceding digits, and ✗ is an invalid one.
TEMPLATES = {
    "name": [
        "{Title}. «{Word}»",
        "{Title} «{Word} {Word}»",
        "{Title}. «{Given} {Word}»",
        "{Title}. «{Word} {Word}»",
        "{Title} «{Word}»",
        "«{Given} {Word}»",
        "«{Given} {A:1}. {Word}»",
        "{Name}: «{Word} {Word}»",
        "{name} is «{Word} {Word}»",
        "{name} «{Given} {Word}»",
        "{Name} «{Word} {Word}»,",
        "{Title}. «{A:1}'{Word}»",
        "«{Given} {A:1}'{Word}»",
        "{Name}: «{GIVEN} {WORD}»",
        "{Title}. «{WORD} {WORD}»",
        "«{GIVEN} {WORD}»",
        "{Name}: «{WORD} {WORD}»",
    ],
    "address": [
        "«{9:1-4} {Word} {Street}»",
        "«{9:1-4} {Word} {Word} {Street}»",
        "«{9:1-3} {street} {Word} {Word}»",
        "«{9:1-4} {Word} {Street}, {Word}, {A:2} {9:5}»",
        "«{Word} {Street} {9:1-3}, {9:5} {Word}»",
        "«{Street} {Word} {9:1-3}»",
    ],
    "birthdate": [
        "{birth} «{9:4}-{9:2}-{9:2}»",
        "{Birth}: «{9:2}/{9:2}/{9:4}»",
        "{birth} on «{9:1-2} {Month} {9:4}»",
        "{birth} «{Month} {9:1-2}, {9:4}»",
        "{birth} {word} «{9:2}.{9:2}.{9:4}»",
    ],
    "contact": [
        "«{word}@{word}.{a:2-3}»",
        "«{word}.{9:2}@{word}{9:1}.{word}.{a:3}»",
        "«{word}.{word}@{word}.{a:3}»",
        "«{word} at {word} dot {a:3}»",
        "«{word} [at] {word} [dot] {a:3}»",
        "«{word}(at){word}(dot){a:3}»",
        "«{word} dot {word} at {word} dot {a:3}»",
        "«{word}.{word} [at] {word} [dot] {a:3}»",
        "«{word} @ {word}.{a:3}»",
        "«+{9:1-2} ({9:3}) {9:3}-{9:4}»",
        "«+{9:2} {9:2-3} {9:4} {9:4}»",
        "«+{9:10-12}»",
        "«({9:3}) {9:3}-{9:4}»",
        "«+{9:1}-{9:3}-{9:3}-{9:4}»",
        "«{9:3}-{9:3}-{9:4}»",
        "«{9:3}.{9:3}.{9:4}»",
        "{phone} «{9:3} {9:3} {9:4}»",
        "{Phone}: «{9:3-5} {9:6-8}»",
        "{phone} «{9:2} {9:2} {9:2} {9:2} {9:2}»",
        "{Phone}: «{9:9-11}»",
        "«{word} AT {word} DOT {a:3}»",
    ],
    "account": [
        "«{9:15}✓»",
        "«{9:14-15}✓»",
        "«{9:4} {9:4} {9:4} {9:3}✓»",
        "«{9:4}-{9:4}-{9:4}-{9:3}✓»",
        "«{9:4}.{9:4}.{9:4}.{9:3}✓»",
        "{account} «{9:16}»",
        "{Account}: «{9:4} {9:4} {9:4} {9:4}»",
        "«{9:3}-{9:2}-{9:4}»",
        "«{A:2}{9:2} {9:4} {9:4} {9:4} {9:4} {9:2}»",
        "«{A:2}{9:20}»",
        "«{A:2}{9:2} {A:4} {9:4} {9:4} {9:4} {9:2}»",
        "{account} «{9:8-14}»",
        "{Account}: «{A:1}{9:8}»",
    ],
    "host": [
        "«{9:1-3}.{9:1-3}.{9:1-3}.{9:1-3}»",
        "«{f:2}:{f:2}:{f:2}:{f:2}:{f:2}:{f:2}»",
        "«{9:4}:{f:3-4}:{f:4}:{f:1-4}:{f:1-4}:{f:4}:{f:3-4}:{f:4}»",
        "«{9:4}:{f:3-4}::{f:4}:{f:1-4}»",
    ],
    "secret": [
        '{secret} = "«{f:32-64}»"',
        "{secret}=«{z:16-40}»",
        "{Secret}: «{z:6-14}{9:2}»",
        "{secret} is «{word}{9:2-4}»",
        "{word}_{secret}: '«{z:20-44}»'",
        "{Secret} «{a:2-3}_{z:24-36}»",
        "{secret} «{f:32-40}»",
        "{secret}=«{f:12-24}»",
        "«{A:8}{9:1}{A:6}{9:1}{A:4}»",
        "«{a:2-3}_{z:32-40}»",
        "{secret}=«{a:16-28}»",
        "{Secret}: «{a:16-28}»",
    ],
    None: [
        "{9:15}✗",
        "{9:14-15}✗",
        "{9:4} {9:4} {9:4} {9:3}✗",
        "{9:4}-{9:4}-{9:4}-{9:3}✗",
        "{9:1-7}",
        "{9:1-4} {word}",
        "{9:4}-{9:2}-{9:2}",
        "{9:2}/{9:2}/{9:4}",
        "{9:2}.{9:2}.{9:4}",
        "{9:1}.{9:1-2}",
        "{9:1-2} {Month} {9:4}",
        "{Month} {9:1-2}, {9:4}",
        "{9:1}.{9:1-2}.{9:1-2}",
        "{9:2}:{9:2}:{9:2}",
        "{9:4}-{9:4}",
        "${9:1-3},{9:3}.{9:2}",
        "{9:1-3},{9:3},{9:3}",
        "{9:1-2}%",
        "{9:1}.{9:4-16}",
        "{9:8-13}",
        "{9:20-30}",
        "{9:1-3} {9:1-3} {9:1-3} {9:1-3} {9:1-3}",
        "{9:4}, {9:4}, {9:4}, {9:4}",
        "{word}{9:1-3}",
        "{A:2-4}-{9:2-5}",
        "{harmless} {9:3}-{9:1}-{9:2}-{9:6}-{9:1}",
        "{Harmless} {9:10-16}",
        "{harmless} {f:32-64}",
        "{f:7-40}",
        "{Harmless} {9:1}.{9:1}",
        "{word} = {9:1-5}",
        '{word} = "{z:4-12}"',
        "@{word}",
        "{word} dot {word}",
        "{Word} {Word}",
        "{Word} {Word} {Word}",
        "{A:2-3} {Word} {Word} {Word}, {word} {9:1}",
        "{Word} {9:1-4}",
        "{Word} {Word}, {Word} {9:1}.{9:1}",
        "{A:2} {A:2}-{A:2} {9:1}.{9:1}",
        "{Word} {Word} {Word} {Word} {Word}",
        "{Street} {Word}",
        "{Word} {Street}",
        "{Word} {A:1}. {Word}",
        "https://{word}.{a:3}/{word}/{9:1-6}",
        "{word}_{word}_{9:1-3}{a:1}",
        "{word}_{word}{9:1-2}",
        "{word}.{word}{9:1-2}.{word}",
        "{A:2-6}{9:1-3}_{A:3-8}",
        "{A:1}+{9:1-4}",
        "+{9:1-2}.{9:1-6}",
        "([({9:3-6}, {9:1-2}), ({9:3-6}, {9:1-2})])",
        "{secret} {a:1-2}{9:1}",
        "{word}([{9:4}, {9:2}, {9:2}, {9:1}, {9:2}.{9:3}])",
        "{f:8}-{f:4}-{f:4}-{f:4}-{f:12}",
        "{WORD} {WORD} {WORD}",
        "{A:1}'{Word}",
        "{word}={a:16-28}",
        "{word}({word}, {secret}={a:2-8})",
        "{secret} {word} {word}",
        "{secret} is {word}",
        "{name} {word} {word}",
        "{word} at {word} {word}",
    ],
}
KINDS = tuple(kind for kind in TEMPLATES if kind)

_ALPHABETS = {
    "9": digits,
    "f": digits + "abcdef",
    "a": ascii_lowercase,
    "A": ascii_uppercase,
    "z": ascii_letters + digits,
}
_PLACEHOLDER_RE = re.compile(r"\{(\w+)(?::(\d+)(?:-(\d+))?)?\}")
_TRAILING_PUNCTUATION = [""] * 12 + [
    ",",
    ",",
    ".",
    ".",
    ";",
    "!!",
    "***",
    "%%",
    "$$",
    " |",
]
_NON_PII_FRACTION = 0.4


def generate_synthetic_lines(
    words: Sequence[str], num_lines: int, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield short lines with their PII spans. Each line contains one or two generated values.

    Filler text is sampled from `words`, or built from random letters if `words` is empty.
    """
    rng = Random(seed)

    def sample_word() -> str:
        return (
            rng.choice(words)
            if words
            else "".join(rng.choices(ascii_lowercase, k=rng.randint(2, 9)))
        )

    def fill_placeholder(match: re.Match) -> str:
        name, min_len, max_len = match.groups()
        if min_len:
            return "".join(
                rng.choices(
                    _ALPHABETS[name],
                    k=rng.randint(int(min_len), int(max_len or min_len)),
                )
            )
        word = (
            sample_word()
            if name.lower() == "word"
            else rng.choice(WORD_CLASSES[name.lower()].split())
        )
        return (
            word
            if name.islower()
            else word.upper() if name.isupper() else word.capitalize()
        )

    def append_filler(line: str) -> str:
        for _ in range(rng.randint(0, 3)):
            starts_sentence = line.endswith(". ") or not line and rng.random() < 0.3
            line += f"{sample_word().capitalize() if starts_sentence else sample_word()}{rng.choice(_TRAILING_PUNCTUATION)} "
        return line

    entity_templates = [
        (kind, template) for kind in KINDS for template in TEMPLATES[kind]
    ]
    for _ in range(num_lines):
        line, spans = append_filler(""), []
        for _ in range(1 + (rng.random() < 0.2)):
            is_negative = rng.random() < _NON_PII_FRACTION
            kind, template = (
                (None, rng.choice(TEMPLATES[None]))
                if is_negative
                else rng.choice(entity_templates)
            )
            value = _with_check_digit(_PLACEHOLDER_RE.sub(fill_placeholder, template))
            if kind:
                spans.append(
                    Span(
                        kind,
                        len(line) + value.index("«"),
                        len(line) + value.index("»") - 1,
                    )
                )
            line = append_filler(
                f"{line}{re.sub('[«»]', '', value)}{rng.choice(_TRAILING_PUNCTUATION)} "
            )
        yield line.rstrip(), spans


def _with_check_digit(value: str) -> str:
    check_digit = -luhn_sum(re.sub("[^0-9]", "", value) + "0") % 10
    return value.replace("✓", str(check_digit)).replace(
        "✗", str((check_digit + 1) % 10)
    )
