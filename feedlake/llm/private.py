"""Finding personal data in texts, also where it is disguised.

Plain identifiers are matched in the text itself.  A chain of transducers then
rewrites a copy: look-alike characters become ASCII, spelled digits become
digits, and words for "at" and "dot" become the signs.  Each one keeps, for
every character, the span of the source it stands for.  Identifiers found in
the copy are mapped back, so their spans point into the original text.
"""

from __future__ import annotations

import re
import unicodedata
from array import array
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.batches import field, read_table, with_text_columns

KINDS = ("email", "ip", "card", "phone")
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
#: Starts only at the beginning of a run of digits, so that long runs are read once; the matches are the same.
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
LOCAL_CHARACTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")

#: Cyrillic and Greek letters and other signs that look like an ASCII character.
LOOKALIKES = str.maketrans(
    "АВЕЅІЈКМНОРСТУХаеіјорсухѕԁһԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧοινρ‐‑‒–—−․",
    "ABESIJKMHOPCTYXaeijopcyxsdhqwABEZHIKMNOPTYXoivp------.")
INVISIBLE = "\u00ad\u200b\u200c\u200d\u2060\ufeff"

DIGIT_WORDS = {"zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6",
               "seven": "7", "eight": "8", "nine": "9"}
_DIGIT = "(?:" + "|".join(DIGIT_WORDS) + ")"
SPELLED = re.compile(rf"(?i)(?:\bplus[ -]+)?\b{_DIGIT}(?:[ ,.-]+{_DIGIT}){{2,}}\b")
#: White space before a bracket, taken as a whole from its start, so that long runs are read once.
_GAP = r"(?:(?<!\s)\s++)?+"
_BRACKETED = _GAP + r"[\[({{<]\s*+(?:{0})\s*+[\])}}>]\s*+|(?<=[A-Za-z0-9])_{1}_(?=[A-Za-z0-9])"
_DOT_WORD = r"(?:\s+dot\s+|\s*[\[({<]\s*(?:dot|\.)\s*[\])}>]\s*)"
AT = re.compile("(?i)" + _BRACKETED.format("at|@", "at"))
#: "name at host dot com": a plain "at" counts only before a host whose dots are disguised too.
SPOKEN_AT = re.compile(rf"(?i)(?<=[A-Za-z0-9])\s+at\s+(?=[A-Za-z0-9-]++(?:{_DOT_WORD}[A-Za-z0-9-]++)++(?!\s*@))")
DOT = re.compile("(?i)" + _BRACKETED.format(r"dot|\.", "dot") + r"|(?<=[A-Za-z0-9])\s+dot\s+(?=[A-Za-z0-9])")
SPACED_AT = re.compile(r"(?<=[A-Za-z0-9]) @ (?=[A-Za-z0-9])")

#: A text, and where in the source each of its characters starts and ends.
Rewritten = tuple[str, array, array]


def passes_luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost non-overlapping matches of EMAIL, looked for only around each at sign."""
    end = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL_CHARACTERS:
            start -= 1
        found = EMAIL.match(text, start) if start < at else None
        if found:
            end = found.end()
            yield found.span()
        at = text.find("@", max(at + 1, end))


def identifiers(text: str) -> Iterator[tuple[str, int, int]]:
    """Plain identifiers as (kind, start, end); a match that fails its check is dropped, not shortened."""
    for start, end in emails(text):
        yield "email", start, end
    for m in IP.finditer(text):
        if all(len(n) <= 3 and int(n or 0) <= 255 for n in (part.lstrip("0") for part in m[0].split("."))):
            yield "ip", *m.span()
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            yield "card", *m.span()
    for m in PHONE.finditer(text):
        if 10 <= sum(map(str.isdigit, m[0])) <= 15:
            yield "phone", *m.span()


def rewrite(source: Rewritten, pattern: re.Pattern, to: Callable[[re.Match], str]) -> Rewritten:
    """Replace every match; each new character stands for the whole source span of its match."""
    text, starts, ends = source
    out, first, last, at = [], array("l"), array("l"), 0
    for m in pattern.finditer(text):
        new = to(m)
        out += [text[at:m.start()], new]
        first += starts[at:m.start()] + starts[m.start():m.start() + 1] * len(new)
        last += ends[at:m.start()] + ends[m.end() - 1:m.end()] * len(new)
        at = m.end()
    return (text, starts, ends) if not at else ("".join([*out, text[at:]]), first + starts[at:], last + ends[at:])


def as_digits(m: re.Match) -> str:
    words = re.findall("[a-z]+", m[0].lower())
    return "".join("+" if w == "plus" else DIGIT_WORDS[w] for w in words)


def plain_character(m: re.Match) -> str:
    c = m[0]
    if c in INVISIBLE:
        return ""
    new = c.translate(LOOKALIKES)
    if new == c and (0xFF00 <= ord(c) < 0xFFF0 or 0x1D400 <= ord(c) < 0x1D800 or unicodedata.category(c) in ("Nd", "No")):
        new = unicodedata.normalize("NFKC", c)
        new = str(unicodedata.digit(c)) if not new.isascii() and unicodedata.category(c) == "Nd" else new
    return new if new.isascii() else c


#: Digits of any script and other numbers, such as raised and circled ones.
NUMBERS = "".join(c for c in map(chr, range(0x80, 0x10000)) if unicodedata.category(c) in ("Nd", "No"))
#: Everything that ``plain_character`` may rewrite.  Beyond the first 65,536 characters whole ranges stand in for
#: the scattered digits, as each range slows the search; they leave out emoji.
UNUSUAL = re.compile("[" + "".join(map(chr, LOOKALIKES)).replace("-", "") + INVISIBLE + NUMBERS
                     + "\uff00-\uffef\U00010000-\U0001efff\U0001f100-\U0001f10a\U0001fbf0-\U0001fbf9]")
DISGUISED = re.compile(rf"(?i)\bdot\b|_dot_|_at_|[\[({{<]\s*(?:at|@|\.)\s*[\])}}>]|\w @ \w|\b{_DIGIT}[ ,.-]+{_DIGIT}[ ,.-]+{_DIGIT}\b")


def disguised(text: str) -> Iterator[tuple[str, int, int]]:
    """Identifiers that appear only once the disguises are undone, with their spans in ``text``."""
    unusual = not text.isascii() and UNUSUAL.search(text)
    if not unusual and not DISGUISED.search(text):
        return
    undone: Rewritten = (text, array("l", range(len(text))), array("l", range(1, len(text) + 1)))
    if unusual:
        undone = rewrite(undone, UNUSUAL, plain_character)
    for pattern, to in ((SPELLED, as_digits), (AT, lambda m: "@"), (SPOKEN_AT, lambda m: "@"), (DOT, lambda m: "."),
                        (SPACED_AT, lambda m: "@")):
        undone = rewrite(undone, pattern, to)
    for kind, start, end in identifiers(undone[0]):
        yield kind, undone[1][start], undone[2][end - 1]


def personal_spans(text: str) -> tuple[list[tuple], list[tuple]]:
    """(plain, all): spans (kind, start, end) in code points; a disguised one counts unless a plain one of its kind covers it."""
    plain = list(identifiers(text))
    covered = lambda s: any(kind == s[0] and start <= s[1] and s[2] <= end for kind, start, end in plain)
    added = [s for s in set(disguised(text)).difference(plain) if not covered(s)]
    order = lambda s: (s[1], KINDS.index(s[0]), s[2])
    return sorted(plain, key=order), sorted({*plain, *added}, key=order)


SPANS = "array<struct<kind:string,start:int,end:int>>"


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` plus ``plain_spans`` and ``all_spans`` of emails, IP addresses, card and phone numbers.

    Spans count code points of the whole text, end exclusive, and are ordered
    by start, then kind.  Null and empty texts have none.
    """

    def make():
        rows = lambda spans: [{"kind": k, "start": a, "end": b} for k, a, b in spans]

        def compute(texts, batch):
            found = [personal_spans(t.decode()) for t in texts]
            return [rows(a) for a, _ in found], [rows(b) for _, b in found]

        return compute

    return with_text_columns(docs, make, [field("plain_spans", SPANS), field("all_spans", SPANS)], text)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: plain identifiers by kind, a hash of their spans, and all spans with the disguised ones."""
    found = find_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    joined = lambda c: F.array_join(F.transform(c, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    number = lambda kind: F.size(F.filter("plain_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(number, KINDS), F.sha2(joined("plain_spans"), 256).alias("base_sha256"),
                        joined("all_spans").alias("spans"))
