"""Surrogates for personal data: every detected entity gets a keyed replacement of its own kind.

The same entity gets the same replacement in all documents, different entities get different ones, and
script, gender, case, length and punctuation stay as they were. Digits are replaced by a keyed
permutation, which cannot make two equal; replacements drawn from hashes are checked for collisions
over all documents and drawn again.
"""

from __future__ import annotations

import hashlib
import hmac
import re

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gigspark.session import checkpoint_root

#: Titles before a name, by the script and gender of the name that follows.
TITLES = {
    ("latin", "male"): ["Mr", "Herr", "Monsieur", "Señor", "Don"],
    ("latin", "female"): ["Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Doña"],
    ("cyrillic", "male"): ["Господин", "Г-н"],
    ("cyrillic", "female"): ["Госпожа", "Г-жа"],
}
#: Sixteen syllables a script, and endings by gender; names are built from them.
SYLLABLES = {"latin": "ba de fi go ka le mi no pa re si to va we zi lu".split(),
             "cyrillic": "ба де фи го ка ле ми но па ре си то ва ве зи лу".split()}
ENDINGS = {("latin", "male"): "n", ("latin", "female"): "a", ("cyrillic", "male"): "н", ("cyrillic", "female"): "я"}

_TITLE_OF = {t: k for k, titles in TITLES.items() for t in titles}
_NAME = r"[^\W\d_]+(?:[-'’][^\W\d_]+)*"
ENTITY = re.compile(
    r"(?P<email>(?<![\w.+%-])[\w.+%-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,})"
    r"|(?P<ip>(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d))"
    r"|(?P<phone>(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{2,4}[ .-])\d{3}[ .-]?\d{3,4}(?!\w))"
    r"|(?P<card>(?<!\w)\d(?:[ -]?\d){12,18}(?!\w))"
    r"|(?P<secret>(?<![0-9A-Za-z])(?:[0-9a-f]{32,}|[0-9A-F]{32,})(?![0-9A-Za-z]))"
    rf"|(?:\b(?P<title>{'|'.join(sorted(_TITLE_OF, key=len, reverse=True))})\.? )(?P<name>(?=[A-ZÀ-ÞА-Я]){_NAME}(?: (?=[A-ZÀ-ÞА-Я]){_NAME})?)")
_CAPITALISED = re.compile(rf"(?<![^\W\d_])(?=[A-ZÀ-ÞА-Я]){_NAME}")
#: What every entity has; texts without it are not searched.
HINT = (r"\p{Nd}{3}|@|\p{Nd}\.\p{Nd}|\p{Nd}(?:[ -]?\p{Nd}){12}|[0-9a-f]{32}|[0-9A-F]{32}|"
        + "|".join(sorted(_TITLE_OF)))


def _number(key: bytes, *parts: object) -> int:
    return int.from_bytes(hmac.digest(key, "\x1f".join(map(str, parts)).encode(), hashlib.sha256), "big")


def permuted(key: bytes, kind: str, value: int, size: int) -> int:
    """A keyed permutation of the numbers below ``size``, which has no fixed point in practice:
    a Feistel network over two halves, walked until the result is in range."""
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1
    while True:
        left, right = value >> half, value & mask
        for turn in range(6):
            left, right = right, left ^ (_number(key, kind, size, turn, right) & mask)
        value = left << half | right
        if value < size:
            return value


def _luhn(digits: str) -> int:
    """The check digit of a card number without its last digit."""
    doubled = [int(d) * 2 if i % 2 == 0 else int(d) for i, d in enumerate(reversed(digits))]
    return -sum(d - 9 if d > 9 else d for d in doubled) % 10


def _refilled(shape: str, digits: str) -> str:
    rest = iter(digits)
    return "".join(next(rest) if c.isdigit() else c for c in shape)


def _letters(number: int, length: int) -> str:
    return "".join(chr(97 + number // 26 ** i % 26) for i in range(length))


def _titled(match: re.Match) -> tuple[str, str]:
    return _TITLE_OF[match["title"]]


def entities_of(match: re.Match) -> list[tuple[str, str]]:
    """Kind and canonical form: spellings of one entity agree in it. Each word of a name is an entity, so
    that a person keeps their surname whether the first name is given or not."""
    kind = match.lastgroup
    if kind == "name":
        return [("name-" + "-".join(_titled(match)), word) for word in match["name"].casefold().split(" ")]
    if kind in ("phone", "card"):
        return [(kind, re.sub(r"\D", "", match[kind]))]
    return [(kind, match[kind].lower())]


def surrogate(key: bytes, kind: str, value: str, attempt: int = 0) -> str:
    """The canonical replacement of a canonical entity."""
    if kind == "ip":
        parts = [int(p) for p in value.split(".")]
        if max(parts) > 255:
            return ".".join(str(permuted(key, kind, p, 1000)) for p in parts)
        new = permuted(key, kind, int.from_bytes(bytes(parts), "big"), 1 << 32)
        return ".".join(map(str, new.to_bytes(4, "big")))
    if kind == "phone":
        return str(permuted(key, kind, int(value), 10 ** len(value))).zfill(len(value))
    if kind == "card":  # the distance to the right check digit stays, so valid numbers stay valid
        body = str(permuted(key, kind, int(value[:-1]), 10 ** (len(value) - 1))).zfill(len(value) - 1)
        return body + str((_luhn(body) + int(value[-1]) - _luhn(value[:-1])) % 10)
    number = _number(key, kind, value, attempt)
    if kind == "email":
        domain = _number(key, "domain", value.rpartition("@")[2])
        return f"{_letters(number, 12)}@{_letters(domain, 8)}.example"
    if kind == "secret":
        return "".join(f"{_number(key, kind, number, i):064x}" for i in range(len(value) // 64 + 1))[:len(value)]
    _, script, gender = kind.split("-")
    return "".join(SYLLABLES[script][number >> 4 * j & 15] for j in range(8)) + ENDINGS[script, gender]


def _cased(text: str, like: str) -> str:
    return text.upper() if like.isupper() and len(like) > 1 else text.title() if like[:1].isupper() else text


def replaced(text: str, key: bytes, again: dict[tuple[str, str], int]) -> tuple[str, int]:
    """The text with surrogates, and how many entities were replaced. A name that stands after a title once
    is also replaced where the text has it without."""
    names: dict[str, str] = {}

    def swap(match: re.Match) -> str:
        group, old = match.lastgroup, match[match.lastgroup]
        new = [surrogate(key, kind, value, again.get((kind, value), 0)) for kind, value in entities_of(match)]
        if group == "name":
            new = [_cased(n, o) for n, o in zip(new, old.split(" "), strict=True)]
            for o, n in zip(old.split(" "), new, strict=True):
                names.setdefault(o, n)
        elif group in ("phone", "card"):
            new = [_refilled(old, new[0])]
        elif group in ("email", "secret") and old.isupper():
            new = [new[0].upper()]
        return match[0][:match.start(group) - match.start()] + " ".join(new)

    def swap_name(match: re.Match) -> str:
        nonlocal count
        word, end = match[0], ""
        if word not in names:  # a genitive
            word, end = re.fullmatch(r"(.*?)(['’]\w)?", word).groups("")
        count += word in names
        return names.get(word, word) + end

    out, count = ENTITY.subn(swap, text)
    return (_CAPITALISED.sub(swap_name, out) if names else out), count


def _likely(texts: pa.Array) -> list[bool]:
    return pc.fill_null(pc.match_substring_regex(texts, HINT), False).to_pylist()


def collisions(docs: DataFrame, key: bytes, text_col: str = "text") -> dict[tuple[str, str], int]:
    """Entities that need a later attempt to get a replacement of their own.

    All different entities are compared on their replacements. Of those that share one, the first in
    order keeps it and the others draw again, until no two agree. Replacements have 32 bits or more, so
    these are few.
    """
    @F.arrow_udf("array<struct<kind:string,value:string>>")
    def entities(texts: pa.Array) -> pa.Array:
        rows = [sorted({e for m in ENTITY.finditer(t.as_py()) for e in entities_of(m)}) if likely else []
                for t, likely in zip(texts, _likely(texts), strict=True)]
        kind = pa.list_(pa.struct([("kind", pa.string()), ("value", pa.string())]))
        return pa.array([[{"kind": k, "value": v} for k, v in r if k in ("email", "secret") or k[:4] == "name"] for r in rows], kind)

    checkpoint_root(docs.sparkSession)
    found = docs.select(F.inline(entities(F.col(text_col)))).distinct().checkpoint()
    again: dict[tuple[str, str], int] = {}
    while True:
        tried = dict(again)

        @F.arrow_udf("string")
        def drawn(kinds: pa.Array, values: pa.Array) -> pa.Array:
            return pa.array([surrogate(key, k, v, tried.get((k, v), 0))
                             for k, v in zip(kinds.to_pylist(), values.to_pylist(), strict=True)], pa.string())

        new = found.withColumn("new", drawn("kind", "value"))
        shared = new.groupBy("kind", "new").agg(F.count("*").alias("n"), F.min("value").alias("first")).filter("n > 1")
        late = new.join(shared, ["kind", "new"]).filter("value != first").select("kind", "value").collect()
        if not late:
            return again
        for row in late:
            again[row["kind"], row["value"]] = again.get((row["kind"], row["value"]), 0) + 1


def with_surrogates(docs: DataFrame, key: str, text_col: str = "text", count_col: str | None = None) -> DataFrame:
    """``docs`` with the entities in its texts replaced; all else stays.

    E-mail addresses, IPv4 addresses, phone and card numbers, hexadecimal secrets of 32 digits or more
    and names are entities. Names are found by a title (Mrs. Anna Smith), and then without it in the same
    text (Smith, Anna); people who are never named with a title are not found. Null texts stay null. ``count_col`` gets the number of
    replacements, 0 for null; a column of that name is replaced.
    """
    secret = key.encode()
    again = collisions(docs, secret, text_col)

    @F.arrow_udf("text string, n int")
    def swap(texts: pa.Array) -> pa.Array:
        out = [replaced(t.as_py(), secret, again) if likely else (t.as_py(), 0)
               for t, likely in zip(texts, _likely(texts), strict=True)]
        return pa.StructArray.from_arrays([pa.array([t for t, _ in out], pa.string()), pa.array([n for _, n in out], pa.int32())], ["text", "n"])

    swapped = docs.withColumn(text_col, swap(F.col(text_col)))
    if count_col:
        swapped = swapped.withColumn(count_col, F.col(text_col)["n"])
    return swapped.withColumn(text_col, F.col(text_col)["text"])
