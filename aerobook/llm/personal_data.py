"""Find personal data in texts, also when it is written to hide from plain patterns.

Identifiers are first matched in the text as it stands. Then chained transducers
rewrite lookalike letters, spelled digits and "at"/"dot" disguises, each output
character remembering the source characters it came from. Identifiers that only
show up in the rewritten text are mapped back to spans of the source.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import text_parts, texts_of

KINDS = ("email", "ip", "card", "phone")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Letters of other scripts that look like Latin ones, and signs that look like ASCII signs.
LOOKALIKES = dict(zip("АВЕКМНОРСТУХІЈЅаеорсухіјѕԁһΑΒΕΖΗΙΚΜΝΟΡΤΥΧονρ", "ABEKMHOPCTYXIJSaeopcyxijsdhABEZHIKMNOPTYXovp", strict=True))
LOOKALIKES |= dict.fromkeys("‐‑‒–—−", "-") | dict.fromkeys("      ", " ") | {"․": ".", "。": "."}
LOOKALIKES |= {chr(0xFF01 + i): chr(0x21 + i) for i in range(94)} | {chr(0x1D7CE + i): str(i % 10) for i in range(50)}
LOOKALIKES |= {chr(first + i): str(i) for first in (0x660, 0x6F0, 0x966, 0x2080) for i in range(10)}
LOOKALIKE = str.maketrans(LOOKALIKES)
FOREIGN = re.compile(f"[{re.escape(''.join(LOOKALIKES))}]")

DIGIT_WORDS = {
    "zero": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9",
}
DIGIT_WORD = re.compile(rf"\b(?:{'|'.join(DIGIT_WORDS)})\b|\bplus\b[\s-]*(?=(?:[0-9]|{'|'.join(DIGIT_WORDS)}))", re.I)
SPELLED = re.compile(rf"\b(?:{'|'.join(DIGIT_WORDS)})[\s-]+(?:{'|'.join(DIGIT_WORDS)}|[0-9])", re.I)
DOT = r"(?:\s*[\[({<]\s*(?:dot|\.)\s*[\])}>]\s*|\s+dot\s+)"
# White space is looked at from its beginning only, or a long stretch of it would take the square of its length.
AT_OR_DOT = re.compile(rf"(?<!\s)\s*[\[({{<]\s*(?:at|@)\s*[\])}}>]\s*|(?<=\w)\s+at\s+(?=[\w-]+{DOT}\w)|(?<=\w){DOT}(?=\w)", re.I)
DISGUISE = re.compile(r"[\[({<]\s*(?:at|@|dot|\.)\s*[\])}>]|\sdot\s", re.I)


def luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of the others."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Address spans from left to right; each starts with the longest run of address characters before its @ sign."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(LOCAL))
        found = DOMAIN.match(text, at + 1) if start < at else None
        if found:
            yield start, found.end()
        free = found.end() if found else at + 1
        at = text.find("@", free)


def identifiers(text: str) -> dict[str, list[tuple[int, int]]]:
    """Spans (start, end) of each kind in code points, leftmost first and without overlaps within a kind."""
    found: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS}
    found["email"] = list(emails(text))
    found["ip"] = [m.span() for m in ADDRESS.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m.group().split("."))]
    for m in CARD.finditer(text):
        if 16 <= m.end() - m.start() <= 37:
            digits = m.group().replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and luhn(digits):
                found["card"].append(m.span())
    if "+" in text:
        found["phone"] = [m.span() for m in PHONE.finditer(text) if 8 <= sum(map(str.isdigit, m.group())) <= 15]
    return found


class Rewritten:
    """A text with the source span of each of its characters."""

    def __init__(self, text: str):
        self.text, self.start, self.end = text, range(len(text)), range(1, len(text) + 1)

    def replace(self, pattern: re.Pattern, new) -> Rewritten:
        parts, start, end, last = [], [], [], 0
        for m in pattern.finditer(self.text):
            parts += [self.text[last : m.start()], new(m.group())]
            start += [*self.start[last : m.start()], self.start[m.start()]]
            end += [*self.end[last : m.start()], self.end[m.end() - 1]]
            last = m.end()
        if last:
            self.text = "".join(parts) + self.text[last:]
            self.start, self.end = [*start, *self.start[last:]], [*end, *self.end[last:]]
        return self


def hidden_identifiers(text: str, plain: dict[str, list[tuple[int, int]]]) -> dict[str, list[tuple[int, int]]]:
    """Source spans of identifiers that show only after rewriting and overlap none of ``plain`` of their kind."""
    foreign = not text.isascii() and FOREIGN.search(text) is not None
    clear = text.translate(LOOKALIKE) if foreign else text
    spelled, disguised = SPELLED.search(clear), DISGUISE.search(clear)
    if not (foreign or spelled or disguised):
        return {}
    rewritten = Rewritten(clear)
    if spelled:
        rewritten.replace(DIGIT_WORD, lambda word: DIGIT_WORDS.get(word.lower(), "+"))
    if disguised:
        rewritten.replace(AT_OR_DOT, lambda sign: "@" if "@" in sign or "at" in sign.lower() else ".")
    out = {}
    for kind, spans in identifiers(rewritten.text).items():
        mapped = ((rewritten.start[a], rewritten.end[b - 1]) for a, b in spans)
        out[kind] = [(a, b) for a, b in mapped if not any(a < y and x < b for x, y in plain[kind])]
    return out


def written(spans: dict[str, list[tuple[int, int]]]) -> str:
    """All spans as kind:start:end, by kind and start, joined with commas."""
    return ",".join(f"{kind}:{a}:{b}" for kind in KINDS for a, b in sorted(spans[kind]))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, counts of plain finds, their digest, and the spans of all finds.

    ``n_email``, ``n_ip``, ``n_card`` and ``n_phone`` count identifiers in plain
    writing, and ``base_sha256`` is the SHA-256 of their spans as text.
    ``n_hidden`` counts those found only by rewriting; ``spans`` lists both.
    Ends are exclusive. Null counts as an empty text.
    """
    columns = ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans", "n_hidden"]

    def search(batches):
        for part in text_parts(batches):
            rows = []
            for text in texts_of(part):
                plain = identifiers(text)
                base = written(plain)
                hidden = hidden_identifiers(text, plain)
                every = written({k: plain[k] + hidden.get(k, []) for k in KINDS}) if hidden else base
                rows.append((*(len(plain[k]) for k in KINDS), sha256(base.encode()).hexdigest(), every, sum(map(len, hidden.values()))))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, zip(*rows))], columns)

    counts = ", ".join(f"n_{k} long" for k in KINDS)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, f"doc_id long, {counts}, base_sha256 string, spans string, n_hidden long")
