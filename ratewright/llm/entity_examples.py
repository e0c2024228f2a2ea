"""Synthetic training data for the default tagger, used when no annotated documents are available.

All names, numbers and credentials are randomly generated. The surrounding text is nonsense words,
since the tagger only uses token shapes and cue words.
"""

from __future__ import annotations

import random
import re
import string

from ratewright.llm.entity_features import LEXICON
from ratewright.llm.identifiers import Span

# {label:placeholder} marks an entity, and {placeholder} is unlabelled text. Lexicon classes are also placeholders.
INTRODUCTION_TEMPLATES = (
    "{Words} {Title}. {name:last} {words}.",
    "{Title} {name:last} {words}.",
    "{Words} {Title}. {name:full} {words}.",
    "{Words} {Title} {name:full}.",
    "{Address} {name:full}, {words}.",
    "{Address} {name:first},\n{Words}.",
    "{Address},\n{name:full}\n",
    "{Address}, {name:full}.",
    "{Role}: {name:full}\n",
    "{Words} {role} {name:full} {words}.",
    "{Words} {role} {copula} {name:full}, {words}.",
    "{Words} {name:common_full} {words}.",
    "{name:common_full} {words}.",
    "{Words} {name:full} <{name:mailbox}@example.com> {words}.",
)
MENTION_TEMPLATES = (
    "{Words} {name:last} {words}.",
    "{name:last} {words}.",
    "{Words}, {words} {name:last}.",
)
DISCLOSURE_TEMPLATES = (
    "{Words} {secret}={secret:credential} {words}.",
    '{Words} {secret} = "{secret:credential}" {words}.',
    "{Secret}: {secret:credential}\n",
    "{Words} {secret} {copula} {secret:code}. {Words}. {Words} {secret:code} {words}.",
    "{Words} {secret} {secret:long_code} {words}.",
    '{Words} {key} = "{secret:long_code}" {words}. {Words} {secret:long_code}.',
    "{Words} {word}_{key}={secret:long_code} {words}.",
    "{Words} {key}: {secret:code}\n",
    "{Words} {key} {copula} {secret:long_code}.",
    "{Words} {secret:vendor_key} {words}.",
    "{secret:vendor_key} {Words}.",
    "{Words}, {secret:vendor_key}\n",
    "{Account}: {account:login}\n",
    "{Words} {account}={account:login} {words}.",
    "{Words} {account} {account:code} {words}. {Words} {account:code}.",
    "{Words} @{account:login} {words}.",
    "{Words} {number:personal_number} {words}.",
    "{number:personal_number} {Words}.",
    "{Words} {number} {copula} {number:digits}.",
    "{Words} {number} {number:digits} {words}.",
    "{Number}: {number:digits}\n",
)
PROSE_TEMPLATES = (
    "{Words}.",
    "{Words}.\n",
    "{Word}, {words}.",
    "{Word}.",
    "{Word}.\n",
    "{Letter}, {words}. {Letter}. {Letter} {words}.",
    "{Opener} {words}. {Opener}, {words}.\n{Opener} {words}. {Opener}.",
)
HARD_NEGATIVE_TEMPLATES = (
    "{Words} {Word}, {words} {Word}.",
    "{Words} {Word} {words}.",
    "{Words} {Place} {words}. {Place} {words}, {words} {Place}.",
    "{Words}, {Word} {words} {Word} {Word}.",
    "{Word} {Word} {Word} {Word}\n",
    "{Place} {Place} {Place} {Place} {words}.",
    "{Word} | {Word} | {word} | {Word}\n",
    "{Words} {copula}. {Place} {Place} {Place} {Place} {Place} {Place}.",
    "{WORD}! {COPULA}! {PLACE}, {WORD} {COPULA} {PLACE}, {WORD}.",
    "{WORD}!! {WORD} {WORD}. {Letter} {words} {Letter} {WORD} {words}.",
    "{Words} {Word} {Thing}, {Word} {small}.{small}.",
    "{Words} {Given_name} {Thing} {words}.",
    "{Role} {Thing} {words}.",
    "{Words} {copula} {Word} {words} {copula}. {Words}.",
    "{Words} {cue}. {Words} {cue} {words}.",
    "{Cue} {words} {cue} {copula} {words}.\n",
    "{Word}: {Words}.",
    "{Words} {key}: {words}.",
    "{Words} {small} {words} {date}, {small} {small} {words} {amount}.",
    "{Copula} {amount} {words} {copula} {small} {words} {copula} {amount}.",
    "{Words} {other_code} {words} {word}={other_code} {word}{Word}.",
    "{Words} {word}.{small}@example.org {words}.",
)
SEPARATORS = (
    " ",
    " ",
    " ",
    ", ",
    ". ",
    ".",
    "!! ",
    "** ",
    ": ",
    "; ",
    " | ",
    " (",
    ") ",
    ' "',
    " <",
    "'",
    "\n",
)


def generate_examples(
    n_examples: int = 600, seed: int = 0
) -> list[tuple[str, list[Span]]]:
    """Generate short documents with their entity spans, including repeat mentions of names without a cue word."""
    rng = random.Random(seed)
    examples = []
    for _ in range(n_examples):
        templates = [
            *rng.choices(PROSE_TEMPLATES, k=4),
            *rng.choices(HARD_NEGATIVE_TEMPLATES, k=2),
            rng.choice(DISCLOSURE_TEMPLATES),
            "{jumble}.",
        ]
        if rng.random() < 0.6:
            templates += [
                rng.choice(INTRODUCTION_TEMPLATES),
                *rng.choices(MENTION_TEMPLATES, k=rng.randint(0, 2)),
            ]
        rng.shuffle(templates)
        examples.append(_fill_template(" ".join(templates).replace("\n ", "\n"), rng))
    return examples


def _fill_template(template: str, rng: random.Random) -> tuple[str, list[Span]]:
    def random_string(alphabet: str, min_length: int, max_length: int = 0) -> str:
        return "".join(
            rng.choices(alphabet, k=rng.randint(min_length, max_length or min_length))
        )

    def random_word() -> str:
        return random_string(string.ascii_lowercase, 4, 8)

    def fill_digits(pattern: str) -> str:
        return re.sub("#", lambda _: rng.choice(string.digits), pattern)

    def random_noise() -> str:
        """Repeat a few words with random case and punctuation, so the tagger learns that neither alone marks an entity."""
        words = (
            random_word(),
            random_word(),
            random_word(),
            random_word(),
            rng.choice(LEXICON["copula"]),
        )
        case_transforms = (
            str.lower,
            str.title,
            str.upper,
            lambda word: word.title().swapcase(),
        )
        return "".join(
            rng.choices(case_transforms, (4, 4, 1, 1))[0](rng.choice(words))
            + rng.choice(SEPARATORS)
            for _ in range(10)
        )

    first_name, last_name, code, long_code = (
        random_word(),
        random_word(),
        random_word() + fill_digits("##"),
        random_string("0123456789abcdef", 18, 40),
    )
    # These values are sampled once and reused throughout the document.
    fixed_values = {
        "first": first_name.title(),
        "last": last_name.title(),
        "full": f"{first_name} {last_name}".title(),
        "common_full": f"{rng.choice(LEXICON['given_name'])} {last_name}".title(),
        "mailbox": f"{first_name}.{last_name}",
        "opener": random_word(),
        "place": random_word(),
        "code": code,
        "long_code": long_code,
        "credential": rng.choice(
            [
                random_word(),
                random_word() + random_word().title(),
                code,
                long_code,
                long_code,
                fill_digits("######"),
            ]
        ),
        "vendor_key": "AKIA"
        + random_string(string.ascii_uppercase, 15)
        + fill_digits("#"),
        "login": rng.choice([random_word(), code]),
        "personal_number": fill_digits(rng.choice(["###-##-####", "###-###-####"])),
        "digits": fill_digits(
            rng.choice(
                [
                    "#########",
                    "### ### ####",
                    "###-##-####",
                    "#### #######",
                    "X########",
                ]
            )
        ),
        "cue": rng.choice(
            LEXICON[rng.choice(["role", "secret", "key", "account", "number"])]
        ),
        **{name: rng.choice(entries) for name, entries in LEXICON.items()},
    }
    generators = {
        "word": random_word,
        "jumble": random_noise,
        "words": lambda: " ".join(random_word() for _ in range(rng.randint(2, 4))),
        "letter": lambda: random_string(string.ascii_lowercase, 1),
        "small": lambda: random_string(string.digits, 1, 4),
        "amount": lambda: random_string(string.digits, 5, 16),
        "date": lambda: fill_digits("20##-0#-1#"),
        "other_code": lambda: random_string("0123456789abcdef", 4, 40)
        + fill_digits("a#"),
    }

    text, spans = "", []
    for literal, field_name, format_spec, _ in string.Formatter().parse(template):
        text += literal
        if placeholder := format_spec or field_name:
            value = (
                fixed_values.get(placeholder.lower())
                or generators[placeholder.lower()]()
            )
            value = (
                value.upper()
                if placeholder.isupper()
                else value.capitalize() if placeholder[0].isupper() else value
            )
            if format_spec:
                spans.append(Span(field_name, len(text), len(text) + len(value)))
            text += value
    return text, spans
