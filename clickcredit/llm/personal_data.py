"""Personal data in whole texts, found from anchors.

One Aho-Corasick pass over a text reports its anchors: at-signs, plus signs and dots next
to digits, neighbouring digits, URL schemes, and words that announce an identifier. A small
parser per kind then works outward from the anchor to the boundaries of the value and
validates it. Text without an anchor is never looked at again.

=======  ================================================================================
kind     what is found
=======  ================================================================================
email    local part, at-sign and a domain of at least two labels
ip       four dotted numbers of at most 255
card     12 to 19 digits, singly spaced or hyphenated, with a valid Luhn checksum
phone    a plus sign and 9 to 15 digits, spaced, hyphenated, dotted or in brackets
link     an URL that carries a user name or a password
account  the identifier after a word such as ``iban`` or ``passport``, and the whole secret
         after one such as ``password`` or ``token``
=======  ================================================================================

Values of one kind never overlap: a parser starts after the end of the value before it.
"""

from __future__ import annotations

import re
from functools import lru_cache
from hashlib import sha256

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from clickcredit.llm.texts import bounded, strings

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "link", "account")
#: Words that announce an identifier; found in lower case, capitalised and in upper case.
CUES = ("iban", "passport", "ssn", "account", "password", "secret", "token", "api_key", "apikey")
#: Those followed by a secret, which may hold any character.
SECRET_CUES = ("password", "secret", "token", "api_key", "apikey")

_DIGITS = "0123456789"
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DOTTED = re.compile(r"([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_NUMBER = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LINK = re.compile(r"://[^\s/?#@]++@[^\s\"'<>]++")
_IDENTIFIER = re.compile(r"[ \t]*+(?:(?:is|no|number)\b[ \t]*+)?[.:=#]*+[ \t]*+[\"']?+([A-Za-z0-9_-]{6,}+)")
_IBAN = re.compile(r"[ \t]*+(?:(?:is|no|number)\b[ \t]*+)?[.:=#]*+[ \t]*+[\"']?+([A-Z]{2}[0-9]{2}(?:[ \u00a0-]?[A-Z0-9]{4}){2,7}(?:[ \u00a0-]?[A-Z0-9]{1,3})?)")
_GROUP_END = re.compile(r"[A-Z0-9](?![A-Za-z0-9])")
#: A secret that is assigned or quoted, and one that only follows its cue.
_ASSIGNED = re.compile(
    r"(?:[_-]?key)?+s?+(?:[\"']?+[ \t]*+(?:is[ \t]*+)?[:=]++>?+[ \t]*+|[ \t]++(?:is[ \t]++)?(?=[\"']))(?:(?:Bearer|Basic)[ \t]++)?+"
    r"(?:\"((?:[^\"\\\n]|\\.)++)\"|'((?:[^'\\\n]|\\.)++)'|[\"']?+([^\s\"']\S*+))"
)
_FOLLOWING = re.compile(r"s?+(?![A-Za-z])[ \t]*+(?:(?:is|no|number)\b[ \t]*+)?[.#]*+[ \t]*+(?:(?:Bearer|Basic)[ \t]++)?+(\S{6,256}+)")
_RUN = re.compile(r"\S*+")
_AFTER_SECRET = ".,;)]}>\"'"

Span = tuple[str, int, int]


@lru_cache(maxsize=1)
def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    found.add_word("@", ("email", 1))
    found.add_word("://", ("link", 3))
    for a in _DIGITS:
        found.add_word(f"+{a}", ("phone", 2))
        for b in _DIGITS:
            found.add_word(f"{a}.{b}", ("ip", 3))
            for gap in ("", " ", "-"):
                found.add_word(f"{a}{gap}{b}", ("card", 2 + len(gap)))
    for cue in CUES:
        for word in {cue, cue.capitalize(), cue.upper()}:
            found.add_word(word, ("account", len(word)))
    found.make_automaton()
    return found


def find_personal_data(text: str) -> list[Span]:
    """Every value as ``(kind, start, end)`` in code points, by start and then in the order of ``KINDS``."""
    spans: list[Span] = []
    done = dict.fromkeys(KINDS, 0)
    for last, (kind, size) in _anchors().iter(text):
        anchor = last + 1 - size
        if anchor >= done[kind] and (span := _PARSERS[kind](text, anchor, last + 1, done[kind])):
            start, end, valid = span
            done[kind] = end
            if valid:
                spans.append((kind, start, end))
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


# Parsers take the text, the anchor's start and end, and the end of the value before it.
# They return start and end of the value and whether it is valid, or None if there is none.


def _email(text: str, at: int, end: int, done: int):
    start = at
    while start > done and text[start - 1] in _LOCAL:
        start -= 1
    domain = _DOMAIN.match(text, end) if start < at else None
    return (start, domain.end(), True) if domain else None


def _ip(text: str, at: int, end: int, done: int):
    start = at
    while start > done and text[start - 1] in _DIGITS:
        start -= 1
    found = _DOTTED.match(text, start)
    return (start, found.end(), all(_at_most_255(part) for part in found.groups())) if found else None


def _at_most_255(digits: str) -> bool:
    short = digits.lstrip("0")
    return len(short) < 3 or (len(short) == 3 and int(short) <= 255)


def _card(text: str, at: int, end: int, done: int):
    found = _NUMBER.match(text, at)
    digits = found[0].replace(" ", "").replace("-", "")
    return at, found.end(), 12 <= len(digits) <= 19 and _luhn(digits)


def _luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _phone(text: str, at: int, end: int, done: int):
    found = _PHONE.match(text, at)
    return (at, found.end(), 9 <= sum(c in _DIGITS for c in found[0]) <= 15) if found else None


def _link(text: str, at: int, end: int, done: int):
    found = _LINK.match(text, at)
    start = at
    while start > done and text[start - 1].isalnum():
        start -= 1
    return (start, found.end(), start < at) if found else None


def _account(text: str, at: int, end: int, done: int):
    if at and text[at - 1].isalnum():
        return None
    cue = text[at:end].lower()
    if cue in SECRET_CUES:
        return _secret(text, end)
    if cue == "iban" and (span := _grouped_iban(text, end)):
        return span
    found = _IDENTIFIER.match(text, end)
    if not found:
        return None
    return found.start(1), found.end(1), sum(c in _DIGITS for c in found[1]) >= 4


def _grouped_iban(text: str, end: int):
    found = _IBAN.match(text, end)
    # the next word may look like one more group: the longest part with a valid checksum counts
    for last in reversed([last.end() for last in _GROUP_END.finditer(text, *found.span(1))] if found else []):
        letters = re.sub("[^A-Z0-9]", "", text[found.start(1) : last])
        if len(letters) >= 15 and int("".join(str(int(c, 36)) for c in letters[4:] + letters[:4])) % 97 == 1:
            return found.start(1), last, True
    return None


def _secret(text: str, end: int):
    if found := _ASSIGNED.match(text, end):
        start, last = found.span(found.lastindex)
        if found.lastindex < 3:
            return start, last, True
    elif (found := _FOLLOWING.match(text, end)) and sum(c in _DIGITS for c in found[1]) >= 4:
        start = found.start(1)
        last = _RUN.match(text, start).end()
    else:
        return None
    while last > start + 1 and text[last - 1] in _AFTER_SECRET:
        last -= 1
    return start, last, True


_PARSERS = {"email": _email, "ip": _ip, "card": _card, "phone": _phone, "link": _link, "account": _account}


def mask(text: str) -> str:
    """The text with each value replaced by its kind, as in ``[EMAIL]``; of overlapping values, one mark stays."""
    parts, done = [], 0
    for kind, start, end in find_personal_data(text):
        if start >= done:
            parts += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]]) if parts else text


def masked(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data masked in ``text`` and ``n_chars`` to match; NULL texts stay NULL."""

    def run(batches):
        for batch in bounded(batches):
            texts = [text and mask(text) for text in batch.column("text").to_pylist()]
            for name, values in (("text", texts), ("n_chars", [None if t is None else len(t) for t in texts])):
                if (at := batch.schema.get_field_index(name)) >= 0:
                    field = batch.schema.field(at)
                    batch = batch.set_column(at, field, pa.array(values, field.type))
            yield batch

    return docs.mapInArrow(run, docs.schema)


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def personal_data(docs: DataFrame) -> DataFrame:
    """Per document the number of values of each base kind, a digest of them, and all spans.

    ``spans`` lists ``kind:start:end`` with the end exclusive, joined by commas.
    ``base_sha256`` is the SHA-256 of that list for ``BASE_KINDS`` alone. A NULL text is
    read as an empty one.
    """

    def run(batches):
        for batch in bounded(batches):
            found = [find_personal_data(text) for text in strings(batch)]
            base = [[span for span in spans if span[0] in BASE_KINDS] for spans in found]
            counts = [pa.array([sum(span[0] == kind for span in spans) for spans in base], pa.int64()) for kind in BASE_KINDS]
            digests = pa.array([sha256(_listed(spans).encode()).hexdigest() for spans in base], pa.string())
            columns = [batch.column("doc_id"), *counts, digests, pa.array(map(_listed, found), pa.string())]
            yield pa.record_batch(columns, ["doc_id", *(f"n_{kind}" for kind in BASE_KINDS), "base_sha256", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    counts = ", ".join(f"n_{name} long" for name in BASE_KINDS)
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, {counts}, base_sha256 string, spans string")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every row of ``documents``."""
    return personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))
