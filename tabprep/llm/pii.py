"""Personal data in texts, also where it is disguised.

Plain identifiers are found in the text as it stands.  Disguised ones
(``name [at] host dot com``, spelled-out digits, look-alike letters) are found
in a rewritten text: a chain of small transducers replaces disguises and keeps
for every character of its output the place in the source it came from, so
that each find is reported as a span of the source.
"""

from __future__ import annotations

import re
import sys
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.llm.common import read

KINDS = ("email", "ip", "card", "phone")

DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# Possessive runs that start at their first digit: the same matches as plain
# greedy ones, in linear time on long runs of digits.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")

# Letters of other scripts that look like Latin ones.
LOOK_ALIKES = {
    "а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x", "і": "i", "ј": "j", "ѕ": "s",
    "А": "A", "В": "B", "Е": "E", "К": "K", "М": "M", "Н": "H", "О": "O", "Р": "P", "С": "C", "Т": "T", "Х": "X",
    "α": "a", "ο": "o", "ν": "v", "ι": "i", "Α": "A", "Β": "B", "Ε": "E", "Ο": "O", "Ρ": "P", "Τ": "T",
    "‐": "-", "‑": "-", "‒": "-", "–": "-", "—": "-", " ": " ", " ": " ", " ": " ",
    "․": ".", "。": ".", "﹫": "@",
}
NUMBERS = "zero one two three four five six seven eight nine".split()
NUMBER = "|".join(NUMBERS)
TOP_DOMAINS = "com|org|net|edu|gov|io|info"
COUNTRIES = (
    "ac ad ae af ag ai al am ao aq ar as at au aw ax az ba bb bd be bf bg bh bi bj bm bn bo br bs bt bw by bz ca cc cd cf cg ch ci ck "
    "cl cm cn co cr cu cv cw cx cy cz de dj dk dm do dz ec ee eg er es et eu fi fj fk fm fo fr ga gb gd ge gf gg gh gi gl gm gn gp gq "
    "gr gs gt gu gw gy hk hm hn hr ht hu id ie il im in iq ir is it je jm jo jp ke kg kh ki km kn kp kr kw ky kz la lb lc li lk lr ls "
    "lt lu lv ly ma mc md me mg mh mk ml mm mn mo mp mq mr ms mt mu mv mw mx my mz na nc ne nf ng ni nl no np nr nu nz om pa pe pf pg "
    "ph pk pl pm pn pr ps pt pw py qa re ro rs ru rw sa sb sc sd se sg sh si sk sl sm sn so sr ss st su sv sx sy sz tc td tf tg th tj "
    "tk tl tm tn to tr tt tv tw tz ua ug uk us uy uz va vc ve vg vi vn vu wf ws ye yt za zm zw"
).split()
# Many of them are words too: "at home.It rained" and "at the dot in the middle" hold no address.
COUNTRY = "(?-i:" + "|".join(COUNTRIES + [c.upper() for c in COUNTRIES]) + ")"
NO_HOST = "(?:the|a|an|this|that|each|every|my|your|his|her|its|our|their) "
HOST = r"[a-z0-9-]{1,63}(?:(?: dot |\.)[a-z0-9-]{1,63}){0,4}(?: dot |\.)"

#: What stands before "at" and a web address in ordinary sentences; it is no mailbox name.
NO_MAILBOX = (
    "i me you he him she her it we us they them this that these those one ones who what which someone everyone "
    "is are was were be been look looks see go visit find buy read learn try start sign up out here there now today soon more also only "
    "available online live free based found hosted listed posted published located released registered stored described documented "
    "site website page pages web blog shop store code source docs documentation project demo version details home news photos pictures"
).split()
ADDRESS = rf"(?:{HOST}(?:{TOP_DOMAINS})\b|(?!{NO_HOST}){HOST}{COUNTRY}\b)"



def _mailbox_before(at: re.Match) -> bool:
    """Whether the word before a match can be the name of a mailbox."""
    start = at.start()
    while start > 0 and at.string[start - 1] in LOCAL:
        start -= 1
    word = at.string[start : at.start()].lower()
    return bool(word) and word not in NO_MAILBOX and not (len(word) > 5 and word.endswith("ing"))


#: Each transducer: a pattern and what a match is replaced by.
REWRITES = [
    (re.compile(r"(?i) ?[(\[{<] ?(?:at|@) ?[)\]}>] ?"), lambda m: "@"),
    (re.compile(r"(?i) ?[(\[{<] ?(?:dot|\.) ?[)\]}>] ?"), lambda m: "."),
    # Whoever spells the dot hides an address; a plain one may be that of a web site.
    (re.compile(rf"(?i) at (?=[a-z0-9.-]{{1,99}} dot )(?={ADDRESS})"), lambda m: "@"),
    (re.compile(rf"(?i) at (?!www\.|[0-9]+\.)(?={ADDRESS})"), lambda m: "@" if _mailbox_before(m) else m[0]),
    (re.compile(r"(?i) dot (?=[a-z0-9])"), lambda m: "."),
    (re.compile(r"(?i)\bplus (?=[0-9]|(?:" + NUMBER + r")\b)"), lambda m: "+"),
    (re.compile(rf"(?i)\b({NUMBER})\b(?:[ -](?=(?:{NUMBER})\b))?"), lambda m: str(NUMBERS.index(m[1].lower()))),
]


def _plain_table() -> dict[int, str]:
    """One character for one: look-alikes, full-width forms, digits of any script."""
    table = {ord(k): v for k, v in LOOK_ALIKES.items()}
    table |= {c: chr(c - 0xFEE0) for c in range(0xFF01, 0xFF5F)}
    for c in range(0x80, sys.maxunicode + 1):
        if unicodedata.category(chr(c)) == "Nd":
            table[c] = str(unicodedata.decimal(chr(c)))
    return table


PLAIN = _plain_table()


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        x = int(d) * (1 + i % 2)
        total += x - 9 * (x > 9)
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """An address is found from its ``@``: the characters before it back to the
    last match, then a domain."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (m := DOMAIN.match(text, at + 1)):
            end = m.end()
            yield start, end
        at = text.find("@", at + 1)


def find_plain(text: str) -> list[tuple[str, int, int]]:
    """Identifiers as they stand: kind, start and end in code points."""
    found = [("email", a, b) for a, b in _emails(text)]
    if DIGIT.search(text):
        for m in IP.finditer(text):
            if all(len(p) <= 3 and int(p or 0) <= 255 for p in (x.lstrip("0") for x in m[0].split("."))):
                found.append(("ip", *m.span()))
        for m in CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and luhn(digits):
                found.append(("card", *m.span()))
        if "+" in text:
            for m in PHONE.finditer(text):
                if 9 <= len(DIGIT.findall(m[0])) <= 15:
                    found.append(("phone", *m.span()))
    return found


class Rewritten:
    """A rewritten text and, for each piece of it, where the piece came from."""

    def __init__(self, text: str):
        self.text = text.translate(PLAIN)
        self.changed = [i for i, (a, b) in enumerate(zip(text, self.text, strict=True)) if a != b] if self.text != text else []
        #: Pieces: start in the text, start in the source, length in the source; a
        #: replaced piece has length > 0 and stands for all of it.
        self.layers: list[tuple[list[int], list[tuple[int, int, int]]]] = []

    def apply(self, pattern: re.Pattern, replace) -> None:
        out, starts, pieces, at, size = [], [], [], 0, 0

        def add(piece: str, source: int, length: int) -> None:
            nonlocal size
            if piece:
                starts.append(size)
                pieces.append((size, source, length))
                out.append(piece)
                size += len(piece)

        for m in pattern.finditer(self.text):
            add(self.text[at : m.start()], at, 0)
            add(replace(m), m.start(), m.end() - m.start())
            at = m.end()
        if pieces:
            add(self.text[at:], at, 0)
            self.text = "".join(out)
            self.layers.append((starts, pieces))

    def source(self, start: int, end: int) -> tuple[int, int, bool]:
        """The source span of a span of the text, and whether it was rewritten."""
        rewritten = False
        for starts, pieces in reversed(self.layers):
            i, j = bisect_right(starts, start) - 1, bisect_right(starts, end - 1) - 1
            rewritten |= any(p[2] for p in pieces[i : j + 1])
            (a, source_a, size_a), (b, source_b, size_b) = pieces[i], pieces[j]
            start = source_a if size_a else source_a + start - a
            end = source_b + size_b if size_b else source_b + end - b
        k = bisect_right(self.changed, start - 1)
        return start, end, rewritten or k < len(self.changed) and self.changed[k] < end


def find_all(text: str | None) -> list[tuple[str, int, int, bool]]:
    """All spans of a text by start, then kind; the last item tells a disguised one.

    A disguised find within a plain one is left out; one that reaches further is kept beside it.
    """
    text = text or ""
    plain = find_plain(text)
    found = [(*x, False) for x in plain]
    new = Rewritten(text)
    for pattern, replace in REWRITES:
        new.apply(pattern, replace)
    if new.changed or new.layers:
        for kind, start, end in find_plain(new.text):
            a, b, rewritten = new.source(start, end)
            if rewritten and not any(x <= a and b <= y for _, x, y in plain):
                found.append((kind, a, b, True))
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0]), x[2]))


SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("disguised", pa.bool_())]))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, spans`` for each row of ``docs``.

    ``spans`` has ``kind`` (email, ip, card or phone), ``start`` and ``end`` in
    code points (end exclusive) and ``disguised``.  A null text has none.
    """

    def scan(batches):
        for b in batches:
            spans = [
                [dict(zip(("kind", "start", "end", "disguised"), s, strict=True)) for s in find_all(t)]
                for t in b.column("text").to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(spans, SPANS)], ["doc_id", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {kind}, spans array<struct<kind:string,start:bigint,end:bigint,disguised:boolean>>"
    )


def documents_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of plain finds per document, a digest of their spans, and all spans as text."""
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    plain = F.filter("spans", lambda s: ~s["disguised"])
    count = lambda kind: F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return find_personal_data(read(spark, data_dir, "documents")).select(
        "doc_id",
        *[count(k) for k in KINDS],
        F.sha2(text(plain), 256).alias("base_sha256"),
        text(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: s["disguised"])).cast("long").alias("n_disguised"),
    )
