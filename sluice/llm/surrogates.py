"""Keyed surrogates for personal data and secrets.

Each detected entity is replaced by one of the same kind and format: an address by an
address, a name by a name of the same script, length and ending. The replacement is
a keyed permutation of all values of that format. So the same entity gets the same
surrogate in every document, two entities never share one, and none keeps its own,
without any table of entities. What a permutation can't promise is checked: see
``surrogate``."""

from __future__ import annotations

import hashlib
import re
import unicodedata
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOUND = "text string, entities array<struct<kind:string,start:int,length:int,surrogate:string>>"
DIGITS = "0123456789"
#: Longer values are permuted in parts of this many characters, so the work grows with their length.
PART = 64
ALPHABETS = [
    "aeiouy", "bcdfghjklmnpqrstvwxz", "àáâãäåèéêëìíîïòóôõöùúûü", "çñß",
    "аеиоуыэюя", "бвгджзйклмнпрстфхцчшщ", "αεηιουω", "βγδζθκλμνξπρστφχψ",
]
#: Titles before a name.
TITLES = [
    "Mr", "Mrs", "Ms", "Miss", "Dr", "Doctor", "Prof", "Professor", "Herr", "Herrn", "Frau", "Monsieur", "Madame", "Mme", "Mademoiselle", "Mlle",
    "Señor", "Señora", "Signor", "Signora", "Господин", "Госпожа", "Κύριος", "Κυρία",
]
#: Words inside a name that stay as they are in lower case, and name nobody alone.
PARTICLES = "al bin da de del della den der di dos du el ibn la las le los van von y zu zur".split()
#: Words that begin a sentence or follow a name, but don't go on with it.
NO_NAMES = (
    "A An And As At But By For From He Her His I If In Is It Not Of On Or She That The Then They This To Was We When Who With You "
    "Aber Am Auch Das Die Ein Eine Er Es Ich Im Ist Mit Sie Und Wir Elle En Et Il Ils Les Mais Un Une Vous Con Ella Que Una "
    "А В И Мы На Не Но Он Она Они С У Я Η Και Ο Οι Το").split()
LETTER = r"[^\W\d_]"
WORDS = re.compile(f"{LETTER}+")
CAPITAL = rf"[^\W\d_{''.join(filter(str.islower, map(chr, range(0x2000))))}]"
#: One word of a name, with inner hyphens and apostrophes but without a possessive s.
NAME = rf"{CAPITAL}(?:(?:-|['’](?!s\b))?{LETTER})*+"
BLANK = r"[^\S\r\n]"
#: What joins the words of a name: blanks, particles, and full stops after initials.
JOINT = rf"(?:(?<=\b\w)\.{BLANK}*|{BLANK}+)(?:(?:{'|'.join(PARTICLES)}){BLANK}+)*"
#: A digit of a phone number with what may stand around it.
DIAL = r"(?:[ ./\u00a0\u202f-]?\(?\d\)?)"
PHONE = "|".join([
    # With a country code. Digits that follow are left alone where the number's length or a long last group tells its end.
    rf"(?:\+|00(?=[ 1-9])) ?(?:[17]\)?{DIAL}{{10}}|3[34]\)?{DIAL}{{9}}|\d{{10,15}}|\d{{1,3}}\)? \(?\d{{2,5}}\)?[ ./-]\d{{7,8}}|\d{{1,3}}\)?[ ]?\(0\){DIAL}{{6,11}}|\d\)?{DIAL}{{8,12}})(?!\d)",
    r"(?:" + "|".join([
        r"(?:\(\d{2,5}\)[ .-]?|\d{2,4}[ .-])(?:\d{3}[ .-]\d\d[ .-]\d\d|\d{3,4}[ .-]\d{3,4})",
        r"\(\d{3}\)[ .-]?\d{7}",
        rf"(?:\(0\d{{1,4}}\)|0[1-9]\d{{1,3}})[ ./-]\d{{7,8}}",
        r"0[1-9]\d{7,10}",
        rf"(?:\(0\d{{1,4}}\)|0[1-9]\d){DIAL}{{6,9}}",
        r"0[1-9](?P<gap>[ .\u00a0\u202f-])\d\d(?:(?P=gap)\d\d){3}",
        r"[2-9]\d\d[ .-]?[2-9]\d{6}",
    ]) + r")(?!\w|[.:-]\d)",
])
#: What stays of a phone number: its country code or the zero that stands for it.
DIAL_CODE = re.compile(
    r"(?:\+|00) ?(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{1,3})(?:\)?[ ]?\(0\))?|\(?0")
#: A hexadecimal number that can't be taken for a decimal one.
HEX = re.compile("(?=[0-9]*[a-fA-F])[0-9a-fA-F]+")
#: Digits that start with a zero are a card number only in groups of four, else a phone number.
ENTITY = re.compile("|".join([
    r"(?<![\w.+-])(?P<email>[\w.+-]++@(?:[\w-]++\.)++[^\W\d_]{2,})",
    # Parts with a leading zero are no address: two ways to write one value would need the same surrogate.
    r"(?<![\w.])(?P<ip>(?:(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.){3}(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9]))(?![\w]|\.\d)",
    r"(?<![\w.])(?P<card>(?!00[1-9]\d{8,12}(?!\d)|0(?!\d{3}(?:[ -]?\d{4}){2}))\d(?:[ -]?\d){12,18})(?![\w]|\.\d)",
    rf"(?=[+(\d])(?<![\w+])(?<!\d[.,])(?P<phone>{PHONE})",
    r"""(?i:\b(?:api[_-]?key|access[_-]?key|token|secret|password)["']?\s*[=:]\s*["']?)(?P<secret>[^\s"',;]{8,})""",
    r"(?<!\w)(?P<hex>(?=[0-9a-fA-F]*\d)[0-9a-fA-F]{32,})(?!\w)",
    rf"\b(?:(?:{'|'.join(TITLES)})(?:\.\s*|\s+)){{1,4}}+(?P<name>(?:(?:{'|'.join(PARTICLES)}){BLANK}+)*{NAME}(?:{JOINT}(?!(?:{'|'.join(NO_NAMES)})\b){NAME})*)",
]))


def shuffled(value: int, size: int, key: bytes, back: bool = False) -> int:
    """A keyed permutation of 0 to ``size`` - 1, or its inverse: a balanced Feistel network
    on enough bits, walked until the value falls within the range again."""
    half = max(1, -(-(size - 1).bit_length() // 2))
    mask = (1 << half) - 1
    while True:
        left, right = value >> half, value & mask
        for turn in (reversed(range(6)) if back else range(6)):
            known = left if back else right
            digest = hashlib.blake2b(b"%d %d" % (turn, known), key=key, digest_size=min(64, half // 8 + 9)).digest()
            mixed = int.from_bytes(digest, "little") & mask
            left, right = (right ^ mixed, left) if back else (right, left ^ mixed)
        value = left << half | right
        if value < size:
            return value


@lru_cache(1 << 12)
def neighbours(low: str) -> str | None:
    """The letters of a script without an alphabet of its own that may stand in for each other: those of one
    kind that lie in the same 64 characters of Unicode, where cases convert one to one."""
    first, kind = ord(low) & ~63, unicodedata.category(low)
    letters = "".join(c for c in map(chr, range(first, first + 64)) if unicodedata.category(c) == kind
                      and c.lower() == c == c.upper().lower() and not any(c in a for a in ALPHABETS))
    return letters if low in letters else None


def alphabet_of(char: str) -> str | None:
    """The characters that may stand in for ``char``: the digits of its script, or letters of its kind."""
    if char.isdecimal():
        zero = ord(char) - int(char)
        return DIGITS if char in DIGITS else "".join(map(chr, range(zero, zero + 10)))
    low = char.lower()
    return next((a for a in ALPHABETS if low in a), None) or (neighbours(low) if len(low) == 1 and low.isalpha() else None)


def replaced_by_format(value: str, kind: str, key: bytes, fixed: frozenset[int] = frozenset()) -> str:
    """Another string with the same kind of character in each place. Characters outside
    the alphabets and at ``fixed`` places stay. No string maps to itself unless its format
    has no other, and different strings of a format map to different ones."""
    if len(value) > PART:
        return "".join(replaced_by_format(value[i:i + PART], f"{kind} {i}", key, frozenset(at - i for at in fixed))
                       for i in range(0, len(value), PART))
    places = []
    for i, char in enumerate(value):
        alphabet = None if i in fixed else alphabet_of(char)
        if alphabet:
            places.append((i, char.lower(), alphabet))
    size, number = 1, 0
    for _, low, alphabet in places:
        size, number = size * len(alphabet), number * len(alphabet) + alphabet.index(low)
    if size < 2:
        return value
    form = f"{kind} {[(i, a[0]) for i, _, a in places]}"
    own = hashlib.blake2b(form.encode(), key=key, digest_size=32).digest()
    # One step along a keyed cycle through all values: nothing stays where it was.
    number = shuffled((shuffled(number, size, own) + 1) % size, size, own, back=True)
    out = list(value)
    for i, _, alphabet in reversed(places):
        number, digit = divmod(number, len(alphabet))
        new = alphabet[digit]
        out[i] = new.upper() if value[i].isupper() and len(new.upper()) == 1 else new
    return "".join(out)


def check_digit(digits: str) -> int:
    """The digit that completes a card number by the Luhn rule."""
    doubled = [int(d) * (1 + (i % 2 == 0)) for i, d in enumerate(reversed(digits))]
    return -sum(d - 9 if d > 9 else d for d in doubled) % 10


def replaced_hex(value: str, key: bytes) -> str:
    """Another hexadecimal number of the same length, in capitals if ``value`` is."""
    parts = []
    for i in range(0, len(value), PART):
        part = value[i:i + PART]
        size, own = 16 ** len(part), hashlib.blake2b(b"hex%d %d" % (i, len(part)), key=key, digest_size=32).digest()
        number = shuffled((shuffled(int(part, 16), size, own) + 1) % size, size, own, back=True)
        parts.append(f"{number:0{len(part)}x}")
    new = "".join(parts)
    return new.upper() if value.isupper() else new


def replaced_secret(value: str, key: bytes) -> str:
    """Another secret. Hexadecimal ones stay so and others never become so: steps are
    repeated until the kind is right again, which keeps different secrets different."""
    is_hex = bool(HEX.fullmatch(value))
    while True:
        value = replaced_hex(value, key) if is_hex else replaced_by_format(value, "secret", key)
        if bool(HEX.fullmatch(value)) == is_hex:
            return value


def replaced_phone(value: str, key: bytes) -> str:
    """Another phone number of the same country. Only the digits after the country code
    count, so a number gets the same ones however it is grouped, with or without the code."""
    plain = re.sub(r"\d", lambda digit: str(int(digit[0])), value)
    code = DIAL_CODE.match(plain)
    kept = code.end() if code else 0
    digits = re.sub(r"\D", "", value[kept:])
    new = replaced_by_format(digits, "phone", key)
    # A leading zero may be a code, so none comes or goes.
    while (int(new[0]) == 0) != (int(digits[0]) == 0):
        new = replaced_by_format(new, "phone", key)
    left = iter(new)
    return value[:kept] + "".join(next(left) if c.isdecimal() else c for c in value[kept:])


def replaced_name(value: str, key: bytes) -> str:
    """Another name, word by word, so that each word alone gets the same surrogate."""
    def word(match: re.Match) -> str:
        part = match[0]
        if part in PARTICLES or len(part) == 1 and value[match.end():match.end() + 1] in ("'", "’"):
            return part
        return replaced_by_format(part, "name", key, frozenset([len(part) - 1] if len(part) > 1 else []))

    return WORDS.sub(word, value)


def surrogate(value: str, kind: str, key: bytes) -> str:
    """The replacement of an entity.

    Addresses keep their top-level domain; local part and domain are replaced apart, so
    colleagues still share one. Cards keep whether their check digit is right, phone
    numbers their country code, networks stay valid, and names keep their endings, which
    carry the gender in the languages that mark it."""
    if kind == "email":
        local, _, domain = value.partition("@")
        name, dot, top = domain.rpartition(".")
        return replaced_by_format(local, "local", key) + "@" + replaced_by_format(name, "domain", key) + dot + top
    if kind == "ip":
        number = 0
        for part in value.split("."):
            number = number * 256 + int(part)
        own = hashlib.blake2b(b"ip", key=key, digest_size=32).digest()
        number = shuffled((shuffled(number, 1 << 32, own) + 1) % (1 << 32), 1 << 32, own, back=True)
        return ".".join(str(number >> s & 255) for s in (24, 16, 8, 0))
    if kind == "card":
        digits = re.sub(r"\D", "", value)
        off = (int(digits[-1]) - check_digit(digits[:-1])) % 10
        new = replaced_by_format(digits[:-1], kind, key)
        new = iter(new + alphabet_of(digits[-1])[(check_digit(new) + off) % 10])
        return "".join(next(new) if c.isdigit() else c for c in value)
    if kind == "phone":
        return replaced_phone(value, key)
    if kind == "hex":
        return replaced_hex(value, key)
    if kind == "name":
        return replaced_name(value, key)
    return replaced_secret(value, key)


def entities_in(text: str) -> list[tuple[str, int, int]]:
    """``kind, start, stop`` of each entity in order. Words of a name that follows a title
    are found wherever else they stand in the text, before it too."""
    found = [(m.lastgroup, *m.span(m.lastgroup)) for m in ENTITY.finditer(text)]
    words = {w for kind, start, stop in found if kind == "name" for w in WORDS.findall(text[start:stop])}
    names = {w.casefold() for w in words if len(w) > 1 and not w[0].islower() and w not in NO_NAMES} - set(PARTICLES)
    if not names:
        return found
    every, end = [], 0
    for entity in [*found, ("", len(text), len(text))]:
        for match in WORDS.finditer(text, end, entity[1]):
            word = match[0].casefold()
            # The s of a genitive or plural is not part of the name.
            more = word not in names and word.endswith("s") and word[:-1] in names
            if (more or word in names) and not match[0][0].islower():
                every.append(("name", match.start(), match.end() - more))
        every.append(entity)
        end = entity[2]
    return every[:-1]


def replace_entities(text: str, key: bytes) -> tuple[str, list[tuple[str, int, int, str]]]:
    """The text with its entities replaced, and ``kind, start, length, surrogate`` of each,
    by code point in the original text. One entity may be written in several cases."""
    parts, found, end = [], [], 0
    originals: dict[tuple[str, str], str] = {}
    for kind, start, stop in entities_in(text):
        value = text[start:stop]
        new = surrogate(value, kind, key)
        # Should two entities ever share a surrogate, the later one takes the next that is free.
        while originals.setdefault((kind, new), value.casefold()) != value.casefold():
            new, last = surrogate(new, kind, key), new
            if new == last:
                break
        parts += [text[end:start], new]
        found.append((kind, start, stop - start, new))
        end = stop
    return "".join(parts) + text[end:], found


def replaced(text: Column, key: str) -> Column:
    """``text, entities``: the text with surrogates and where the originals stood. A null
    text stays null without entities."""
    secret = hashlib.blake2b(key.encode(), digest_size=32).digest()

    def batch(texts: pd.Series) -> pd.DataFrame:
        rows = [replace_entities(t, secret) if t is not None else (None, []) for t in texts]
        return pd.DataFrame(rows, columns=["text", "entities"])

    return F.pandas_udf(batch, FOUND)(text)


def collisions(found: DataFrame) -> DataFrame:
    """Surrogates that stand for more than one original across all documents.

    ``found``: ``original`` text and ``entities``. Originals are compared without case and
    separators, as one entity is written in several ways. The result should be empty."""
    each = found.select("original", F.explode("entities").alias("e")).select(
        F.lower(F.expr("substring(original, e.start + 1, e.length)")).alias("value"), "e.kind",
        F.lower("e.surrogate").alias("surrogate"))
    bare = [F.regexp_replace(c, r"[ ().-]", "") for c in ("value", "surrogate")]
    each = each.select("kind", bare[0].alias("value"), bare[1].alias("surrogate")).distinct()
    return each.groupBy("kind", "surrogate").count().where("count > 1")
