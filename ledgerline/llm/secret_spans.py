"""Find secrets in texts: known shapes, and strings too random to be words.

Besides assignments, access keys and long hexadecimal strings, every long
unbroken string is measured through a sliding window: the Shannon entropy of the
window's characters, kept up to date by counting one character in and one out.
The threshold depends on the characters the string is made of, and an allow-list
clears random-looking strings that are no secrets.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import log2

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

ASSIGN = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
LONG = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random")
LEAST_LENGTH = {"assign": 6, "access": 20, "hex": 24}

WINDOW = 20
#: Bits a character of a window must carry, by what the string is made of (20 different characters carry 4.3).
#: Words reach 3.6, so strings of letters alone need more than strings in which digits take part.
ENTROPY = ((re.compile(r"[0-9]+"), 9.0), (re.compile(r"[0-9a-f]+|[0-9A-F]+"), 3.0), (re.compile(r"[^0-9]+"), 4.1), (re.compile(r".+"), 3.7))
#: Random-looking strings that are no secrets: UUIDs, dates and times.
ALLOWED = re.compile(
    r"\A[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}\Z"
    r"|\A[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[T_-]?[0-9]{2}(?:[:_-]?[0-9]{2}){1,2}(?:[.]?[0-9]{1,9})?(?:Z|[+-][0-9:]{2,6})?)?\Z"
)
#: A part of a string that says it is a placeholder; what is beside it may be a secret all the same.
PLACEHOLDER = re.compile(r"EXAMPLE|example|xxxx|XXXX")
#: The secret key that public cloud documentation prints as its example.
SAMPLE_KEY = re.compile(r"wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY")
#: Paths and names of several parts are none either if each part is a word, with a short number at most.
JOINT = re.compile(r"[/_=-]+")
BETWEEN_JOINTS = re.compile(r"[^/_=-]+")
PART = re.compile(r"[A-Za-z]*[0-9]{0,4}")
SPAN = ArrayType(StructType().add("kind", StringType()).add("start", IntegerType()).add("end", IntegerType()))
#: c * log2(c) for every count a window can hold.
_WEIGHT = [0.0] + [count * log2(count) for count in range(1, WINDOW + 1)]


def is_allowed(string: str) -> bool:
    """Whether the allow-list clears the string."""
    parts = JOINT.split(string)
    return bool(ALLOWED.search(string)) or len(parts) > 2 and all(map(PART.fullmatch, parts))


def is_random(string: str) -> bool:
    """Whether any window of the string carries the entropy that its kind of characters asks for."""
    if is_allowed(string):
        return False
    needed = next(bits for made_of, bits in ENTROPY if made_of.fullmatch(string))
    # Entropy is log2(WINDOW) - sum(c * log2(c)) / WINDOW, so the sum must stay below a limit.
    limit = (log2(WINDOW) - needed) * WINDOW
    counts: dict[str, int] = {}
    total = 0.0
    for place, entering in enumerate(string):
        count = counts.get(entering, 0)
        counts[entering] = count + 1
        total += _WEIGHT[count + 1] - _WEIGHT[count]
        if place >= WINDOW - 1:
            if total <= limit:
                return True
            leaving = string[place - WINDOW + 1]
            count = counts[leaving]
            counts[leaving] = count - 1
            total += _WEIGHT[count - 1] - _WEIGHT[count]
    return False


def _between(text: str, start: int, end: int, known: list[tuple[int, int, str]]) -> Iterator[tuple[int, int]]:
    """The long pieces of a string that known spans leave, without the signs that join them to the rest."""
    for known_start, known_end, _ in [*sorted(known), (end, end, "")]:
        piece = text[start : max(start, known_start)]
        first = start + len(piece) - len(piece.lstrip("/_=-"))
        last = first + len(piece.strip("/_=-"))
        if last - first >= WINDOW:
            yield first, last
        start = max(start, known_end)


def _placeholders(text: str, start: int, end: int) -> list[tuple[int, int, str]]:
    """The parts of a string that are placeholders."""
    if not PLACEHOLDER.search(text, start, end):
        return []
    parts = [part for part in BETWEEN_JOINTS.finditer(text, start, end) if PLACEHOLDER.search(text, *part.span())]
    return [(*part.span(), "") for part in [*SAMPLE_KEY.finditer(text, start, end), *parts]]


def find_secrets(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of every secret, in order; of a string that holds a known shape, only the rest can be random."""
    found = []
    if ":" in text or "=" in text:
        found += [(*match.span(), "assign") for match in ASSIGN.finditer(text) if len(match[1]) >= LEAST_LENGTH["assign"]]
    # Access keys and hexadecimal strings lie within long strings, as all their characters may be part of one.
    for long in LONG.finditer(text):
        known = [
            (*match.span(), kind)
            for kind, shape in (("access", ACCESS), ("hex", HEX))
            for match in shape.finditer(text, *long.span())
            if match.end() - match.start() >= LEAST_LENGTH[kind]
        ]
        within = known + [one for one in found if one[0] < long.end() and one[1] > long.start()]
        if within := within + _placeholders(text, *long.span()):
            known += [(*piece, "random") for piece in _between(text, *long.span(), within) if is_random(text[slice(*piece)])]
        elif is_random(long[0]):
            known = [(*long.span(), "random")]
        found += known
    return sorted(found, key=lambda span: (span[0], KINDS.index(span[2])))


def _texts(texts: pa.Array) -> Iterator[str]:
    return (text.as_py() or "" for text in texts)


@F.arrow_udf(SPAN)
def secret_spans(texts: pa.Array) -> pa.Array:
    """Spans of all secrets in a text, counted in characters, end exclusive; none for null."""
    spans = [[{"kind": kind, "start": start, "end": end} for start, end, kind in find_secrets(text)] for text in _texts(texts)]
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
    return pa.array(spans, pa.list_(span))


@F.arrow_udf(StringType())
def without_secrets(texts: pa.Array) -> pa.Array:
    """The text with each secret replaced by ``[secret]``; null stays null."""
    return pa.array([None if (text := one.as_py()) is None else _cleared(text) for one in texts], pa.string())


def _cleared(text: str) -> str:
    parts, at = [], 0
    for start, end, _ in find_secrets(text):
        if start >= at:
            parts += [text[at:start], "[secret]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])
