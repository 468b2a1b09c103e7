"""Replaces personal data and secrets in texts by surrogates of the same kind and form.

Each letter or digit of an entity may become any other of its own class: digits stay
digits, Greek capitals stay Greek capitals, vowels of a name stay vowels, and the last
letter of a given name stays, as it often tells the gender. All strings of one form
are numbered, and a keyed permutation of these numbers picks the surrogate. So equal
entities get equal surrogates in every document, different ones never collide, and no
entity is its own surrogate, without a table of entities that would grow with the data.

Bare numbers count as cards only with a card's first digit and check digit, and groups of
three digits as phone numbers only after a word such as Tel., as amounts look the same.
Names are found after a title, and addresses and birth dates by the words they stand with.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
import string
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Set this session setting to a secret of your own; the default only keeps results reproducible.
KEY_SETTING, DEFAULT_KEY = "spark.barflow.surrogateKey", "barflow"
ROUNDS = 8
#: Titles that come before a person's name, in English, German, French and Spanish.
TITLES = "Mr|Mrs|Ms|Miss|Dr|Prof|Herr|Frau|Monsieur|Madame|Mme|Se\u00f1or|Se\u00f1ora|Sr|Sra"
#: A word of a name, such as Berg, McDonald or O'Neill.
NAME = r"[^\W\d_a-z](?:['\u2019]?[^\W\d_])+"
#: Phone numbers without a country code, as written in France, Germany, Britain and Spain.
NATIONAL_PHONE = (r"(?<![\w.,+/-])(?:0[1-9](?:[ .-]?\d{2}){4}|01[567]\d{8,9}|(?=0(?:[ /-]?\d){8})0\d{2,4}[ /-]\d{3,8}(?:[ -]\d{1,5}){0,2}|"
                  r"[6-9]\d{2}(?:(?P<amount>(?:[ .-]\d{3}){2})|(?:[ .-]\d{2}){3}))(?![\w-]|[.,]\d)")
#: What stands shortly before a phone number that could be an amount.
PHONE_WORDS = re.compile(r"(?i)\b(?:tel|t[e\u00e9]l[e\u00e9]\w*|phone|call|mobile?|m[o\u00f3]vil|handy|fax|llam\w+|appel\w+)\b\W*(?:\w+\W+)?\Z")
#: Streets with their house numbers, in English, German, French and Spanish.
ADDRESS = (r"\b\d{1,5} (?P<value5>[A-Z][a-z]+(?: [A-Z][a-z]+)?) (?:Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Boulevard|Blvd)\b|"
           r"\b(?P<value6>[A-Z\u00c4\u00d6\u00dc][a-z\u00e4\u00f6\u00fc]{2,30})(?:stra\u00dfe|strasse|gasse|allee) \d{1,4}\b|"
           r"\b\d{1,4},? rue (?:de la |de |du |des )?(?P<value7>[A-Z\u00c9]\w+)|\bCalle (?:de la |de |del )?(?P<value8>[A-Z]\w+),? \d{1,4}\b")
BIRTH_DATE = (r"\b(?:born|geboren|geb\.|n\u00e9e?|nacid[oa]|date of birth|DOB)(?::| on| am| le| el)? "
              r"(?P<value9>\d{4}-\d\d-\d\d|\d\d?[./]\d\d?[./]\d{4})(?!\d)")
#: Names that are common words too. Alone, they are replaced only after a title.
COMMON_WORDS = set("""art baker bill black blanc blanco braun brown chase cook day faith field frank grace grand grant gray green grey
    gross hill hope house hunter joy jung king klein kurz lange long mark may price rich rose schwarz short stone white will wood
    young""".split())
#: What is looked for, the first that fits at a place wins. The group `value` is replaced, or else the whole match.
ENTITIES = {
    "email": r"(?<![\w.+-])[\w.+-]+@\w[\w-]*(?:\.[\w-]+)*\.[A-Za-z]{2,}",
    "secret": r"(?i:\b(?:password|passwd|pwd|secret|token|api[_-]?key|access[_-]?key)\b[\"']?\s*[:=]\s*[\"']?)"
              r"(?P<value>[A-Za-z0-9+/_.=-]{6,})",
    "access_key": r"\b(?:AKIA|ASIA)(?P<value2>[A-Z0-9]{16})\b",
    "service_token": r"\b(?:gh[pousr]_|sk-|xox[abp]-)(?P<value3>[A-Za-z0-9-]{16,})",
    "iban": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
    "ip_address": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d)",
    "social_security": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "card": r"(?<![\w.-])(?:\d{4}(?:[ -]?\d{4}){3}|\d{4}[ -]?\d{6}[ -]?\d{5}|\d{13,19})(?![\w-])",
    "phone": r"(?<![\w.+])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})|\(\d{2,4}\)|\d{3}(?=[ .-]\d{3}[ .-]\d{4}))"
             rf"(?:[ .-]?\d{{2,4}}){{2,4}}(?!\w|\.\d)|{NATIONAL_PHONE}",
    "address": ADDRESS,
    "birth_date": BIRTH_DATE,
    "person": rf"\b(?:{TITLES})\b\.? (?P<value4>{NAME}(?:[ -]{NAME})?)",
}
PATTERN = re.compile("|".join(f"(?P<{name}>{found})" for name, found in ENTITIES.items()))
VALUES = [x for x in PATTERN.groupindex if x.startswith("value")]
#: Letters that take each other's place in names. Any other letter is replaced within its block of 32 code points.
SMALL_CLASSES = [
    "aeiou", "bcdfghjklmnpqrstvwxz",
    "\u03b1\u03b5\u03b7\u03b9\u03bf\u03c5\u03c9", "\u03b2\u03b3\u03b4\u03b6\u03b8\u03ba\u03bb\u03bc\u03bd\u03c0\u03c1\u03c3\u03c4\u03c6\u03c7",
    "\u0430\u0435\u0438\u043e\u0443\u044f", "\u0431\u0432\u0433\u0434\u0436\u0437\u043a\u043b\u043c\u043d\u043f\u0440\u0441\u0442\u0444\u0445\u0447\u0448"]
NAME_CLASSES = [*SMALL_CLASSES, *(x.upper() for x in SMALL_CLASSES)]
#: Longer values are replaced piece by piece, each with a permutation of its own, so that time grows with their length.
PIECE = 256
CODE_CLASSES = [string.digits, string.ascii_lowercase, string.ascii_uppercase]
HEX_CLASSES = [string.digits, "abcdef", "ABCDEF"]


class Permutation:
    """A keyed permutation of the numbers below ``size`` (a Feistel network, walked until it is back below)."""

    def __init__(self, key: bytes, size: int):
        self.key, self.size = key, size
        self.half = max(1, -(-(size - 1).bit_length() // 2))
        self.low = (1 << self.half) - 1

    def _mix(self, step: int, x: int) -> int:
        digest = hashlib.blake2b(b"%d:%d" % (step, x), key=self.key, digest_size=64).digest()
        return int.from_bytes(digest * (1 + self.half // 512), "little") & self.low

    def _walk(self, x: int, steps: range) -> int:
        while True:
            a, b = x >> self.half, x & self.low
            if steps.step > 0:
                for k in steps:
                    a, b = b, a ^ self._mix(k, b)
            else:
                for k in steps:
                    a, b = b ^ self._mix(k, a), a
            x = a << self.half | b
            if x < self.size:
                return x

    def other(self, x: int) -> int:
        """A number that isn't ``x``, a different one for each."""
        y = (self._walk(x, range(ROUNDS)) + 1) % self.size
        return self._walk(y, range(ROUNDS - 1, -1, -1))


def replaced_letters(text: str, kind: str, key: bytes, classes: list[str], fixed: Callable[[int], bool] = lambda i: False) -> str:
    """``text`` with each letter or digit replaced by one of its class, the rest as it is."""
    if len(text) > PIECE:
        return "".join(replaced_letters(text[k:k + PIECE], f"{kind}:{k}", key, classes, lambda i, k=k: fixed(k + i))
                       for k in range(0, len(text), PIECE))
    number, size, form, places = 0, 1, [], []
    for i, x in enumerate(text):
        own = next((c for c in classes if x in c), None)
        if own is None and x.isalpha() and x not in string.ascii_letters:
            own = "".join(y for y in map(chr, range(ord(x) // 32 * 32, ord(x) // 32 * 32 + 32))
                          if y.isalpha() and y.isupper() == x.isupper())
        if own is None or len(own) < 2 or fixed(i):
            continue
        number, size = number * len(own) + own.index(x), size * len(own)
        form.append(own)
        places.append(i)
    if size < 2:
        return text
    number = Permutation(hashlib.blake2b("|".join([kind, *form]).encode(), key=key).digest(), size).other(number)
    out = list(text)
    for i, own in zip(reversed(places), reversed(form)):
        number, x = divmod(number, len(own))
        out[i] = own[x]
    return "".join(out)


def check_digit(digits: str) -> int:
    """The last digit of a valid card number that begins with ``digits`` (Luhn)."""
    doubled = [int(x) * (2 if k % 2 == 0 else 1) for k, x in enumerate(reversed(digits))]
    return -sum(x // 10 + x % 10 for x in doubled) % 10


def iban_check(country: str, account: str) -> int:
    """The two check digits of an account number, spaces aside."""
    return 98 - int("".join(str(int(x, 36)) for x in f"{account}{country}00" if x != " ")) % 97


def is_card(digits: str) -> bool:
    return digits[0] in "23456" and check_digit(digits[:-1]) == int(digits[-1])


def other_date(value: str, key: bytes) -> str:
    """Another day of the same decade in the same form; what is no date of the calendar gets other digits."""
    order = (0, 1, 2) if value[4] == "-" else (2, 1, 0)
    parts = re.split(r"(\D)", value)
    try:
        day = dt.date(*(int(parts[2 * k]) for k in order))
        first = dt.date(day.year // 10 * 10, 1, 1)
        days = (dt.date(first.year + 10, 1, 1) - first).days
    except ValueError:
        return replaced_letters(value, "no date", key, CODE_CLASSES)
    number = Permutation(hashlib.blake2b(b"date%d" % first.year, key=key).digest(), days).other((day - first).days)
    new = first + dt.timedelta(number)
    for k, x in zip(order, (new.year, new.month, new.day)):
        parts[2 * k] = f"{x:0{4 if k == order[0] else 2}d}"
    return "".join(parts)


@lru_cache(1 << 14)
def surrogate(kind: str, value: str, key: bytes) -> str:
    """The surrogate of an entity. Spaces and signs are left in place and don't tell entities apart."""
    if kind == "person":
        words = re.split(r"([ -])", value)
        given = len(words) > 1
        for k in range(0, len(words), 2):
            ending = len(words[k]) - 1 if given and k == 0 else -1
            words[k] = replaced_letters(words[k], "given" if ending > 0 else "family", key, NAME_CLASSES,
                                        lambda i: i == ending)
        return "".join(words)
    if kind == "email":
        name, domain = value.split("@")
        host, _, top = domain.rpartition(".")
        new = "@".join(replaced_letters(x.lower(), kind, key, CODE_CLASSES) for x in (name, host))
        return "".join(y.upper() if x.isupper() else y for x, y in zip(value, new)) + "." + top
    if kind == "ip_address":
        parts = [int(x) for x in value.split(".")]
        number = 0
        for x in parts:
            number = number << 8 | x
        number = Permutation(hashlib.blake2b(b"ip", key=key).digest(), 1 << 32).other(number)
        return ".".join(str(number >> s & 255) for s in (24, 16, 8, 0))
    digits = "".join(x for x in value if x.isdigit())
    if kind in ("card", "phone", "social_security"):
        # a card keeps its first digit and stays as valid as it was, a phone number keeps its country code
        kept = 1 if kind == "card" else max(0, len(digits) - 10)
        head, body = digits[:kept], digits[kept:]
        if kind == "card":
            new = head + replaced_letters(body[:-1], kind + head, key, CODE_CLASSES)
            new += str((check_digit(new) + int(digits[-1]) - check_digit(digits[:-1])) % 10)
        else:
            new = head + replaced_letters(body, kind, key, CODE_CLASSES)
        rest = iter(new)
        return "".join(next(rest) if x.isdigit() else x for x in value)
    if kind == "iban":
        # as valid as it was, like a card
        country, account = value[:2], replaced_letters(value[4:], kind + value[:2], key, CODE_CLASSES)
        checked = (int(value[2:4]) + iban_check(country, account) - iban_check(country, value[4:])) % 100
        return f"{country}{checked:02d}{account}"
    if kind == "birth_date":
        return other_date(value, key)
    if kind == "address":
        return replaced_letters(value, kind, key, NAME_CLASSES)
    return replaced_letters(value, kind, key, HEX_CLASSES if re.fullmatch(r"[0-9a-f]+|[0-9A-F]+", value) else CODE_CLASSES)


def with_surrogates(text: str, key: bytes) -> tuple[str, list[dict]]:
    """The text with all entities replaced, and where each stands in the new text.

    A name that follows a title anywhere in the text is replaced wherever it stands, also in part.
    """
    spans, names = [], {}
    for match in PATTERN.finditer(text):
        kind = next(name for name in ENTITIES if match[name] is not None)
        group = next((x for x in VALUES if match[x] is not None), kind)
        start, value = match.start(group), match[group]
        if kind == "card" and not is_card("".join(filter(str.isdigit, value))):
            continue
        if match["amount"] and not PHONE_WORDS.search(text[max(0, start - 30):start]):
            continue
        if kind == "person":
            first, *more = re.split(r"(?=[ -])", value)
            if not first[0].isupper():
                continue
            value = first + "".join(x for x in more if x[1].isupper())
        new = surrogate(kind, value, key)
        spans.append((start, start + len(value), kind, new))
        if kind == "person":
            alone = [x for x in zip(re.split("[ -]", value), re.split("[ -]", new)) if x[0].lower() not in COMMON_WORDS]
            for old, other in [(value, new)] * (value.lower() not in COMMON_WORDS) + alone:
                names.setdefault(old, other)
                names.setdefault(old.upper(), other.upper())
    if names:
        mention = re.compile(rf"(?<!\w)(?:{'|'.join(map(re.escape, sorted(names, key=len, reverse=True)))})(?!\w)")
        edges = [0, *(x for span in spans for x in span[:2]), len(text)]
        spans += [(*x.span(), "person", names[x[0]]) for start, end in zip(edges[::2], edges[1::2])
                  for x in mention.finditer(text, start, end)]
    out, found, at, length = [], [], 0, 0
    for start, end, kind, new in sorted(spans):
        out += [text[at:start], new]
        length += start - at + len(new)
        at = end
        found.append({"kind": kind, "start": length - len(new), "length": len(new)})
    return "".join([*out, text[at:]]), found


def replace_private_data(docs: DataFrame, key: str | None = None) -> DataFrame:
    """All columns of the input as ``row`` but ``text``, the new ``text``, and its ``entities``.

    An entity is given by kind, start and length in the new text. Null stays null and
    an empty text empty; equal rows get equal results.
    """
    spark = docs.sparkSession
    secret = hashlib.blake2b((key or spark.conf.get(KEY_SETTING, DEFAULT_KEY)).encode()).digest()

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(x, []) if x is None else with_surrogates(x, secret)
                    for x in batch.column(1).to_pylist()]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("length", pa.int32())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([x for x, _ in rows], pa.string()), pa.array([x for _, x in rows], kind)],
                ["row", "text", "entities"])

    others = [F.col(f"`{x}`") for x in docs.columns if x != "text"]
    rows = docs.select(F.struct(F.lit(0).alias("none") if not others else others[0], *others[1:]).alias("row"), "text")
    return rows.mapInArrow(replace, f"row {rows.schema['row'].dataType.simpleString()}, text string, "
                                    "entities array<struct<kind:string,start:int,length:int>>")


def documents_with_surrogates(spark: SparkSession, tables: str) -> DataFrame:
    """The text of every document with surrogates for personal data and secrets, and where they stand."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return replace_private_data(docs).select("row.doc_id", "text", "entities")
