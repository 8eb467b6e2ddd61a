"""Weak supervision for training the tagger on corpora without PII labels.

Synthetic names, identifiers and secrets are inserted into corpus excerpts, once after a context cue
and then repeated without one. Similar values that never have a cue are inserted as hard negatives.
The tagger therefore cannot rely on token shape alone and must propagate evidence along skip edges.
"""

import random
import string
from collections.abc import Sequence

from loadbay.llm.pii.patterns import Span

# English, German, French and Spanish templates with a context cue for each PII kind.
POSITIVE_TEMPLATES = {
    "name": (
        "Mr {}",
        "Mr. {}",
        "Mrs {}",
        "Mrs. {}",
        "Ms {}",
        "Ms. {}",
        "Dr {}",
        "Dr. {}",
        "Prof. {}",
        "Dear {},",
        "my name is {}",
        "Name: {}",
        "Regards, {}",
        "Sincerely, {}",
        "Herr {}",
        "Frau {}",
        "ich heiße {}",
        "mein Name ist {}",
        "Monsieur {}",
        "Madame {}",
        "Mme {}",
        "je m'appelle {}",
        "Sr. {}",
        "Sra. {}",
        "Señor {}",
        "Señora {}",
        "me llamo {}",
    ),
    "identifier": (
        "account number {}",
        "account no. {}",
        "customer number: {}",
        "passport {}",
        "passport number {}",
        "SSN {}",
        "SSN: {}",
        "social security number {}",
        "IBAN {}",
        "IBAN: {}",
        "Kontonummer {}",
        "Ausweisnummer: {}",
        "numéro de compte {}",
        "passeport {}",
        "DNI {}",
        "número de cuenta {}",
    ),
    "secret": (
        "password: {}",
        "password is {}",
        'password = "{}"',
        "token: {}",
        "token={}",
        'token = "{}"',
        "api_key={}",
        'api_key = "{}"',
        "secret: {}",
        'secret = "{}"',
        "Bearer {}",
        "Passwort: {}",
        "mot de passe : {}",
        "contraseña: {}",
    ),
}
# Templates for hard negatives: non-PII values that resemble each kind.
NEGATIVE_TEMPLATES = {
    "name": (
        "{}",
        "{}",
        ". {}",
        "the {}",
        "in {}",
        "it is {}",
        "Title: {}",
        "{}, Version 2.0",
    ),
    "identifier": (
        "{}",
        "{}",
        "ISBN {}",
        "part number {}",
        "about {}",
        "total: {}",
        "de {}",
    ),
    "secret": (
        "{}",
        "commit {}",
        "checksum: {}",
        "it is {}",
        'version = "{}"',
        "model={}",
    ),
}
# Phrases that contain a cue but no PII value.
CUES_WITHOUT_VALUES = (
    "Dear customer,",
    "Dear Sir,",
    "the name is",
    "my name",
    "a password is",
    "token",
    "secret",
    "passport",
    "account number",
    "the account",
    "kind regards,",
    "die Frau",
    "der Herr",
    "le monsieur",
    "la señora",
    "mot de passe",
    "IBAN",
    'token = ""',
    "password: required",
)
# Common given names, which identify a name without any cue.
GIVEN_NAMES = (
    "Alice",
    "Andrew",
    "Barbara",
    "Carlos",
    "Carmen",
    "Charles",
    "Claire",
    "Daniel",
    "David",
    "Elizabeth",
    "Emily",
    "Emma",
    "François",
    "Hans",
    "James",
    "Jane",
    "Javier",
    "Jennifer",
    "John",
    "José",
    "Juan",
    "Julia",
    "Jürgen",
    "Klaus",
    "Laura",
    "Linda",
    "Lukas",
    "Maria",
    "Marie",
    "Mary",
    "Michael",
    "Monika",
    "Paul",
    "Peter",
    "Pierre",
    "Richard",
    "Robert",
    "Sarah",
    "Sophie",
    "Stefan",
    "Susan",
    "Thomas",
    "William",
)
# Identifier format masks, where 9 is a digit and A is an uppercase letter.
IDENTIFIER_FORMATS = (
    "999-99-9999",
    "99999999",
    "9999999999",
    "A99999999",
    "99999999A",
    "9999 9999 9999",
    "9999999999999999",
    "AA99999999999999999999",
    "AA99 9999 9999 9999 9999 99",
)
# Formats that need no cue. The regex patterns miss them without a prefix or next to other digits.
UNAMBIGUOUS_FORMATS = ("+9 (999) 999-9999", "+99 99 99999999", "(999) 999-9999")
# Punctuation appended directly after a value.
TRAILING_PUNCTUATION = ("", "", "", "", "", "", ",", ".", ".", "!")
# Distribution of the number of times a value is repeated.
REPEAT_COUNTS = (0, 0, 0, 0, 0, 1, 1, 2, 4)
# Some examples repeat a non-PII word many times, to simulate menus and spam.
SPAM_RATE = 0.1
SPAM_REPEATS = 40
# Fraction of examples with upper- or title-cased context words, to simulate notices and headlines.
CAPITALISATION_RATE = 0.3

# (template, value, kind), where kind is None for non-PII values.
Mention = tuple[str, str, str | None]


def generate_synthetic_examples(
    excerpts: Sequence[str], count: int
) -> list[tuple[str, list[Span]]]:
    """Generate ``count`` deterministic ``(text, spans)`` examples, cycling through the excerpts."""
    rng = random.Random(0)
    shuffled_excerpts = rng.sample(excerpts, len(excerpts)) or [""]
    return [
        _generate_example(shuffled_excerpts[i % len(shuffled_excerpts)], rng)
        for i in range(count)
    ]


def _generate_example(excerpt: str, chance: random.Random) -> tuple[str, list[Span]]:
    # Drop words containing digits: they may be real identifiers and would be learned as non-PII.
    words = [word for word in excerpt.split() if not any(map(str.isdigit, word))]
    fillers = [_random_word(chance) for _ in range(max(4, 40 - len(words)))]
    if chance.random() < CAPITALISATION_RATE:
        convert_case = chance.choice([str.upper, str.title])
        words = list(map(convert_case, words)) * chance.randint(1, 3)
        fillers = list(map(convert_case, fillers))
    parts: list[Mention] = [("{}", word, None) for word in words]
    fillers += [
        str(chance.randrange(10 ** chance.randint(1, 6))),
        chance.choice(CUES_WITHOUT_VALUES),
    ]
    mentions: list[Mention] = [("{}", filler, None) for filler in fillers]
    for is_pii in (True, True, True, True, False, False):
        mentions += _mentions(
            chance.choice(["name", *POSITIVE_TEMPLATES]), is_pii, chance
        )
    if chance.random() < SPAM_RATE:
        mentions += [("{}", _random_word(chance).title(), None)] * SPAM_REPEATS
        for word in (
            _random_word(chance).title(),
            *chance.choices(words or fillers, k=2),
        ):
            mentions.append(("{}", " ".join([word] * SPAM_REPEATS), None))
    for template, value, kind in mentions:
        suffix = chance.choice(TRAILING_PUNCTUATION) if template.endswith("{}") else ""
        parts.insert(chance.randint(0, len(parts)), (template + suffix, value, kind))

    text, spans = "", []
    for template, value, kind in parts:
        start = len(text) + template.index("{}")
        if kind:
            spans.append(Span(kind, start, start + len(value)))
        text += template.replace("{}", value) + " "
    return text, spans


def _mentions(kind: str, is_pii: bool, chance: random.Random) -> list[Mention]:
    """Generate a templated value and its uncued repeats; names may repeat as the surname alone."""
    value = _VALUE_GENERATORS[kind](chance)
    template = chance.choice(
        (POSITIVE_TEMPLATES if is_pii else NEGATIVE_TEMPLATES)[kind]
    )
    if kind == "name" and is_pii and chance.random() < 0.5:
        value = f"{chance.choice(GIVEN_NAMES)} {value.split()[-1]}"
        template = chance.choice([template, "{}", "{}", ". {}"])
    if kind == "identifier" and is_pii and chance.random() < 0.2:
        return [("{}", _random_identifier(chance, UNAMBIGUOUS_FORMATS), kind)]
    last_word = value.split()[-1]
    variants = (
        [value, last_word, last_word, last_word.upper()] if kind == "name" else [value]
    )
    label = kind if is_pii else None
    repeats = chance.choices(variants, k=chance.choice(REPEAT_COUNTS))
    return [(template, value, label), *[("{}", repeat, label) for repeat in repeats]]


def _random_word(chance: random.Random) -> str:
    return "".join(chance.choices(string.ascii_lowercase, k=chance.randint(3, 12)))


def _random_name(chance: random.Random) -> str:
    return " ".join(_random_word(chance).title() for _ in range(chance.randint(1, 2)))


def _random_identifier(
    chance: random.Random, forms: Sequence[str] = IDENTIFIER_FORMATS
) -> str:
    alphabets = {"9": string.digits, "A": string.ascii_uppercase}
    return "".join(
        chance.choice(alphabets.get(symbol, symbol)) for symbol in chance.choice(forms)
    )


def _random_secret(chance: random.Random) -> str:
    alphabet = chance.choice(
        [string.hexdigits.lower(), string.ascii_letters + string.digits * 2]
    )
    return "".join(
        chance.choices(alphabet, k=chance.choice([8, 10, 12, 16, 24, 32, 40, 64]))
    )


_VALUE_GENERATORS = {
    "name": _random_name,
    "identifier": _random_identifier,
    "secret": _random_secret,
}
