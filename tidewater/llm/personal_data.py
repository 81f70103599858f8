"""Personal data in whole texts by candidate gradient boosting.

High-recall patterns propose overlapping spans.  Spans in a strict format that
pass its checks (octet range, Luhn digit, digit count) are always selected.
For the others, such as a masked address or a phone number without country
code, boosted trees weigh format and context, and a threshold per kind,
calibrated on held-out examples, decides.
"""

from __future__ import annotations

import hashlib
import random
import re
from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm import boosted_trees
from tidewater.llm.boosted_trees import BoostedTrees
from tidewater.llm.text import utf8

KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Starting only where a run of digits starts finds the same spans in linear time.
# The look-behinds follow the first character, so that the search can skip to it.
_IP = re.compile(r"[0-9](?<![0-9].)[0-9]*\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Proposals beyond the strict formats: kind, pattern, and what a text must hold at all.
_LOOSE = (
    ("email", re.compile(r"[A-Za-z0-9._%+-]{1,64} ?[\[({](?:at|AT)[\])}] ?[A-Za-z0-9-]{1,63}"
                         r"(?: ?(?:\.|[\[({](?:dot|DOT)[\])}]) ?[A-Za-z0-9-]{1,63}){1,4}"),
     re.compile(r"[\[({](?:at|AT)[\])}]")),
    ("ip", re.compile(r"[0-9A-Fa-f](?<![0-9A-Fa-f:].)[0-9A-Fa-f]{0,3}(?::[0-9A-Fa-f]{1,4}){7}"
                      r"(?![0-9A-Fa-f:])"), re.compile(r":[0-9A-Fa-f]{1,4}:")),
    ("ip", re.compile(r"(?<![0-9A-Za-z:])(?:[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){0,6}::|::(?=[0-9A-Fa-f]))"
                      r"(?:[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){0,6})?(?![0-9A-Za-z:])"), re.compile("::")),
    ("card", re.compile(r"[0-9](?<![0-9.].)[0-9]{3}(?:[./][0-9]{4}){3}(?![0-9.])"), None),
    ("phone", re.compile(r"[(0-9](?<![0-9+(.-].)(?:(?<=\()[0-9]{2,4}\)|(?<=[0-9])[0-9]{2})"
                         r" ?[ .-]?[0-9]{3}[ .-][0-9]{4}(?![0-9.-])"), None),
    ("phone", re.compile(r"[6-9](?<![0-9A-Za-z+(.,/:-].)[0-9](?:[0-9] [0-9]{3} [0-9]{3}|[0-9](?: [0-9]{2}){3}"
                         r"| [0-9]{3} [0-9]{2} [0-9]{2})(?! ?[0-9])"), None),
)
# Cards within a longer run of digits, such as one before its expiry date.
_CARD_PARTS = tuple(re.compile(rf"(?<![0-9])(?=({form})(?![0-9]))") for form in (
    r"[0-9]{4}([ -]?)[0-9]{4}\2[0-9]{4}\2[0-9]{4}", r"[0-9]{4}([ -]?)[0-9]{4}\2[0-9]{4}\2[0-9]{4}\2[0-9]{3}",
    r"[0-9]{4}([ -]?)[0-9]{6}\2[0-9]{4,5}"))
# Numbers with a trunk zero, by groups of digits.
_TRUNK = re.compile(r"[(0](?<![0-9A-Za-z+(.,/:-].)(?:(?<=\()0[0-9]{1,4}\) ?|(?<=0)0?[1-9][0-9]{0,3}(?: ?[ /.-] ?)?)"
                    r"[0-9]{2,8}(?:[ .-][0-9]{2,5}){0,5}(?![0-9:])")
_ENDING = re.compile(r"\.(?:[a-z]{2}|com|org|net|edu|gov|mil|int|info|biz|name|pro|xyz|app|dev|mobi|coop|aero|jobs|museum"
                     r"|online|shop|store|tech|site|cloud|email|blog|agency|academy)$", re.I)

_FOR = {"email": ("mail", "contact", "write", "reach"), "ip": ("ip", "host", "address", "from"),
        "card": ("card", "visa", "pay", "credit"), "phone": ("phone", "tel", "call", "mobile", "fax", "tél", "appel", "ruf", "handy", "móvil")}
_AGAINST = ("order", "invoice", "isbn", "version", "ref", "part", "total", "serial", "build", "page")


@dataclass(frozen=True)
class Span:
    start: int
    end: int
    kind: str


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> Iterator[Span]:
    """Leftmost addresses, found from their ``@`` outwards: each character is
    looked at once, however long the runs are."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL_PART:
            start -= 1
        host = _HOST.match(text, at + 1) if start < at else None
        if host:
            free = host.end()
            yield Span(start, free, "email")
        at = text.find("@", max(at + 1, free))


def strict_spans(text: str) -> list[Span]:
    """Leftmost non-overlapping spans of each kind that pass the kind's check,
    ordered by start and kind."""
    spans = list(_emails(text))
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            spans.append(Span(*m.span(), "ip"))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = _digits(m[0])
            if 14 <= len(digits) <= 19 and luhn(digits):
                spans.append(Span(*m.span(), "card"))
    if "+" in text:
        spans += [Span(*m.span(), "phone") for m in _PHONE.finditer(text)
                  if 10 <= len(_digits(m[0])) <= 15]
    return in_order(spans)


def in_order(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind), s.end))


def loose_spans(text: str) -> list[Span]:
    """Proposals of the high-recall patterns; they may overlap one another."""
    spans = [Span(*m.span(), kind) for kind, pattern, needs in _LOOSE
             if not needs or needs.search(text) for m in pattern.finditer(text)]
    for run in _CARD.finditer(text):
        if run.end() - run.start() >= 14:
            spans += [Span(*m.span(1), "card") for part in _CARD_PARTS for m in part.finditer(text, *run.span())]
    for m in _TRUNK.finditer(text):
        value = m[0]
        while len(_digits(value)) > 14:  # numbers that follow
            value = value[:max(map(value.rfind, " .-"))]
        if len(_digits(value)) >= 9:
            spans.append(Span(m.start(), m.start() + len(value), "phone"))
    return spans


def span_features(text: str, span: Span) -> list[float]:
    """Format of the span and of what stands around it."""
    value = text[span.start:span.end]
    before = text[max(0, span.start - 40):span.start].lower()
    after = text[span.end:span.end + 1]
    digits = _digits(value)
    return [float(span.kind == k) for k in KINDS] + [
        len(value), len(digits), len(digits) / len(value), len(set(digits)),
        float(len(digits) > 1 and luhn(digits)), float(value[0] == "("),
        sum(value.count(c) for c in " .-/:"),
        float(any(w in before for w in _FOR[span.kind])), float(any(w in before for w in _AGAINST)),
        float(before[-1:] in ("#", "$", "=", "/")), float(after.isalnum() or after in ("%", "/", "=")),
        float(bool(_ENDING.search(value)) or "dot" in value.lower()), float("::" in value)]


def labelled_examples(count: int = 3000, seed: int = 11) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of ``count`` made-up proposals.

    Names, numbers and hosts are random.  Personal ones mostly follow a word
    that announces them; the others are part, order and version numbers of the
    same shape.  Masked addresses and IPv6 ones are told by their own form: the
    others are sentences without a space, key fingerprints and qualified names.
    """
    r = random.Random(seed)
    number = lambda n: "".join(r.choice("0123456789") for _ in range(n))
    word = lambda n: "".join(r.choice("abcdefghijklmnoprstuvw") for _ in range(n))

    def card(valid: bool) -> str:
        while True:
            digits = number(16)
            if luhn(digits) == valid:
                return r.choice("./ -").join(digits[i:i + 4] for i in range(0, 16, 4))

    def address(personal: bool) -> str:
        group = lambda: f"{r.randrange(65536):x}"
        if r.random() < 0.5:
            return ":".join(group() if personal else f"{r.randrange(256):02x}" for _ in range(8))
        if not personal:
            return "::".join("".join(r.choice("abcdef") for _ in range(r.randint(1, 4))) for _ in range(2))
        start = r.choice(["", "fe80", "2001:db8", f"2a0{r.randrange(10)}:{group()}:{group()}"])
        return f"{start}::{':'.join([*(group() for _ in range(r.randint(0, 3))), str(r.randint(1, 99))])}"

    rows, labels = [], []
    while len(rows) < count:
        kind, personal = r.choice(KINDS), r.random() < 0.5
        if kind == "email":
            value = f"{word(r.randint(2, 9))} [at] {word(r.randint(3, 9))}" \
                    + (r.choice([" [dot] ", "."]) + r.choice(["com", "org", "net", "de", "fr"]) if personal
                       else f".{word(r.randint(3, 9))}")
            personal = bool(_ENDING.search(value)) or "dot" in value
        elif kind == "ip":
            value = address(personal)
        elif kind == "card":
            value = card(personal)
        else:
            shape = r.choice(["(###) ###-####", "###-###-####", "###.###.####", "### ### ####", "0## #######",
                              "0### ######", "0##/#######", "(0##) #######", "0# ## ## ## ##", "0#########",
                              "6## ### ###", "6## ## ## ##", "9# ### ## ##"])
            value = "".join(number(1) if c == "#" else c for c in shape)
        # The form of masked and IPv6 addresses decides, whatever stands before them.
        announced = personal if kind in ("card", "phone") else r.random() < 0.5
        lead = r.choice(_FOR[kind] if announced else _AGAINST) if r.random() < 0.9 else word(5)
        text = f"{word(6)} {lead}{r.choice([' ', ': '] if announced else [' ', ' #', ': ', '='])}"
        start = len(text)
        text += f"{value}{r.choice(['. ', ' ', ', '])}{word(4)}"
        rows.append(span_features(text, Span(start, start + len(value), kind)))
        labels.append(float(personal))
    return np.array(rows), np.array(labels)


@dataclass
class SpanModel:
    trees: BoostedTrees
    thresholds: dict[str, float]


def fit_span_model(examples: tuple[np.ndarray, np.ndarray] | None = None,
                   precision: float = 0.99) -> SpanModel:
    """Fit on two thirds of the examples and calibrate each kind's threshold to
    ``precision`` on the rest."""
    x, y = examples or labelled_examples()
    held_out = np.arange(len(y)) % 3 == 2
    trees = boosted_trees.fit(x[~held_out], y[~held_out])
    p = trees.probability(x[held_out])
    thresholds = {}
    for i, kind in enumerate(KINDS):
        own = x[held_out][:, i] > 0
        thresholds[kind] = boosted_trees.threshold_for_precision(p[own], y[held_out][own], precision)
    return SpanModel(trees, thresholds)


def find_spans(text: str, model: SpanModel) -> tuple[list[Span], list[Span]]:
    """The strict spans, and all selected ones.  A proposal that overlaps a
    strict span or a better proposal is dropped."""
    strict = strict_spans(text)
    proposals = loose_spans(text)
    if not proposals:
        return strict, strict
    p = model.trees.probability(np.array([span_features(text, s) for s in proposals]))
    chosen: list[Span] = []
    taken = _merged(strict)
    for i in np.argsort(-p, kind="stable"):
        span = proposals[i]
        if p[i] >= model.thresholds[span.kind] and _free(taken, span):
            insort(taken, (span.start, span.end))
            chosen.append(span)
    return strict, in_order(strict + chosen)


def _merged(spans: list[Span]) -> list[tuple[int, int]]:
    """The places that the spans cover, in order and without overlaps."""
    places: list[tuple[int, int]] = []
    for start, end in sorted((s.start, s.end) for s in spans):
        if places and start < places[-1][1]:
            places[-1] = places[-1][0], max(end, places[-1][1])
        else:
            places.append((start, end))
    return places


def _free(taken: list[tuple[int, int]], span: Span) -> bool:
    """Whether the span overlaps none of the places, which are in order."""
    after = bisect_left(taken, (span.end,))
    return after == 0 or taken[after - 1][1] <= span.start


def as_text(spans: list[Span]) -> str:
    """``kind:start:end`` of each span, comma-joined; code points, end exclusive."""
    return ",".join(f"{s.kind}:{s.start}:{s.end}" for s in spans)


def redact(text: str, spans: list[Span]) -> str:
    """The text with every span replaced by its kind in brackets."""
    parts, position = [], 0
    for s in in_order(spans):
        if s.start >= position:
            parts += [text[position:s.start], f"[{s.kind}]"]
        position = max(position, s.end)
    return "".join(parts) + text[position:]


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  model: SpanModel | None = None, with_text: bool = False) -> DataFrame:
    """One row per row of ``docs``: ``<id_col>, n_email, n_ip, n_card, n_phone``
    (strict spans), ``base_sha256`` (digest of the strict spans' text form) and
    ``spans`` (all selected spans).

    ``with_text`` adds ``redacted``.  Missing texts count as empty and have no
    spans; bytes that are not UTF-8 are read as replacement characters.  Other columns are not read.
    """
    model = model or fit_span_model()
    names = [id_col, *(f"n_{k}" for k in KINDS), "base_sha256", "spans", *["redacted"] * with_text]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: list[list[int]] = [[] for _ in KINDS]
            digests, found, redacted = [], [], []
            for value in batch.column(1):
                text = value.as_py().decode("utf-8", "replace")
                strict, spans = find_spans(text, model)
                for kind, column in zip(KINDS, counts):
                    column.append(sum(s.kind == kind for s in strict))
                digests.append(hashlib.sha256(as_text(strict).encode()).hexdigest())
                found.append(as_text(spans))
                if with_text:
                    redacted.append(redact(text, spans))
            columns = [pa.array(c, pa.int64()) for c in counts]
            columns += [pa.array(c, pa.string()) for c in (digests, found, *[redacted] * with_text)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=names)

    kind = docs.schema[id_col].dataType.simpleString()
    schema = ", ".join([f"`{id_col}` {kind}", *(f"n_{k} long" for k in KINDS),
                        *(f"{n} string" for n in names[5:])])
    return docs.select(F.col(id_col), utf8(text_col).alias("_text")) \
               .mapInArrow(run, schema)
