"""Personal data in texts: fixed rules, and a learned tagger for what the rules' patterns run past.

The rules find e-mail and IP addresses, card and phone numbers by pattern and check digits. Where such
items stand side by side, a pattern swallows its neighbour and fails. The tagger, which has learned from
the rules' own finds, sees where one item ends and the next begins. What it adds has to pass the same
checks and never touches what a rule found.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnmart.llm.tagger import Tagger, symbols
from learnmart.llm.text import blocks

KINDS = ("email", "ip", "card", "phone")
WINDOW = 96        # characters the tagger sees at once; windows overlap by half
MARGIN = 24        # how far around a digit or @ it looks
MOST_WINDOWS = 1_200  # labelled windows with personal data to learn from, and half as many without
BATCH = 512

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NUMBERS = re.compile(r"[0-9]+(?:\.[0-9]+)*")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_EVIDENCE = re.compile(r"[0-9@]+")
_MARKS = np.zeros(256, dtype=bool)
_MARKS[[*b"0123456789@"]] = True

_LABELS = 1 + 2 * len(KINDS)  # 0 is plain text; each kind has a label for its first character and one for the others
_FORBIDDEN = np.array([[b > 0 and b % 2 == 0 and a not in (b - 1, b) for b in range(_LABELS)] for a in range(_LABELS)])

Span = tuple[int, int, int]  # kind, start, end


def _digits(text: str) -> list[int]:
    return [int(c) for c in text if "0" <= c <= "9"]


def passes_luhn(digits: list[int]) -> bool:
    doubled = [2 * d - 9 * (d > 4) for d in digits[-2::-2]]
    return (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0


def is_valid(kind: int, text: str) -> bool:
    """Whether a whole text has the form of its kind and passes its checks."""
    if KINDS[kind] == "email":
        local, _, domain = text.partition("@")
        return bool(local) and set(local) <= _LOCAL and _DOMAIN.fullmatch(domain) is not None
    if KINDS[kind] == "ip":
        parts = text.split(".")
        return len(parts) == 4 and all(re.fullmatch("0*[0-9]{1,3}", p) and int(p[-3:]) <= 255 for p in parts)
    digits = _digits(text)
    if KINDS[kind] == "card":
        return _CARD.fullmatch(text) is not None and 13 <= len(digits) <= 19 and passes_luhn(digits)
    return _PHONE.fullmatch(text) is not None and 9 <= len(digits) <= 15


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches that do not overlap; no character is looked at twice, however long the text."""
    least, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > least and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        least = domain.end() if domain else at + 1
        at = text.find("@", at + 1)


def _addresses(text: str) -> Iterator[tuple[int, int]]:
    for run in _NUMBERS.finditer(text):
        ends = [m.end() for m in re.finditer("[0-9]+", run[0])]
        starts = [0, *(e + 1 for e in ends[:-1])]
        for i in range(0, len(ends) - 3, 4):
            yield run.start() + starts[i], run.start() + ends[i + 3]


def rule_spans(text: str) -> list[Span]:
    """What the fixed rules find, by kind and place."""
    found = (_emails(text), _addresses(text), (m.span() for m in _CARD.finditer(text)), (m.span() for m in _PHONE.finditer(text)))
    return [(kind, start, end) for kind, spans in enumerate(found) for start, end in spans if is_valid(kind, text[start:end])]


def windows(text: str) -> list[list[int]]:
    """Starts of overlapping windows over each stretch of text around digits and @."""
    stretches: list[list[int]] = []
    for m in _EVIDENCE.finditer(text):
        low, high = max(0, m.start() - MARGIN), min(len(text), m.end() + MARGIN)
        if stretches and low <= stretches[-1][1]:
            stretches[-1][1] = high
        else:
            stretches.append([low, high])
    return [list(range(low, max(low + 1, high - WINDOW // 2), WINDOW // 2)) for low, high in stretches]


def span_labels(spans: list[Span], start: int) -> np.ndarray:
    """The labels of the WINDOW characters from ``start`` on."""
    out = np.zeros(WINDOW, dtype=np.int64)
    for kind, low, high in spans:
        out[max(low - start, 0):max(high - start, 0)] = 2 * kind + 2
        if 0 <= low - start < WINDOW:
            out[low - start] = 2 * kind + 1
    return out


def labelled_spans(labels: np.ndarray, start: int) -> list[Span]:
    """The spans that a row of labels describes."""
    edges = np.flatnonzero(np.concatenate([[True], (labels[1:] % 2 == 1) | ((labels[1:] == 0) != (labels[:-1] == 0)), [True]]))
    return [((int(labels[a]) - 1) // 2, start + int(a), start + int(b)) for a, b in zip(edges[:-1], edges[1:], strict=True) if labels[a]]


def fit_tagger(texts: list[str], spans: list[list[Span]], rounds: int = 8) -> Tagger | None:
    """Learn from texts of at most WINDOW characters and the spans in them; None without any span.

    Every text with a span is used a second time with another text's item right behind its own, as that
    is what the rules cannot part.
    """
    own = [(t, s[0]) for t, s in zip(texts, spans, strict=True) if s and s[0][2] <= len(t)]
    if not own:
        return None
    chars, labels = list(texts), [span_labels(s, 0) for s in spans]
    for (text, (kind, low, high)), (other, (second, a, b)) in zip(own, own[1:] + own[:1], strict=True):
        left = max(0, high + 1 + b - a - WINDOW)  # cut at the left, so that both items stay whole
        joined = f"{text[:high]} {other[a:b]}{text[high:]}"[left:left + WINDOW]
        chars.append(joined)
        labels.append(span_labels([(kind, low - left, high - left), (second, high + 1 - left, high + 1 + b - a - left)], 0))
    tagger = Tagger(_LABELS)
    tagger.fit(symbols(chars, WINDOW), np.stack(labels), rounds)
    return tagger


def tagged_spans(texts: list[str], tagger: Tagger) -> list[list[Span]]:
    """What the tagger finds in each text.

    Each window is decoded on its own; then every character takes its label from the window in which it
    lies farthest from the edge, so that an item on an edge is judged where it is seen whole.
    """
    places = [(i, starts) for i, text in enumerate(texts) for starts in windows(text)]
    every = [(i, start) for i, starts in places for start in starts]
    decoded = [labels for at in range(0, len(every), BATCH) for labels in tagger.label(
        symbols([texts[i][start:start + WINDOW] for i, start in every[at:at + BATCH]], WINDOW), _FORBIDDEN)]
    out: list[list[Span]] = [[] for _ in texts]
    done, quarter = 0, WINDOW // 4
    for i, starts in places:
        parts = decoded[done:done + len(starts)]
        done += len(starts)
        labels = np.concatenate([part[0 if k == 0 else quarter:WINDOW if k == len(parts) - 1 else WINDOW - quarter]
                                 for k, part in enumerate(parts)])[:len(texts[i]) - starts[0]]
        out[i] += labelled_spans(labels, starts[0])
    return out


def labelled_windows(docs: DataFrame, most: int = MOST_WINDOWS) -> tuple[list[str], list[list[Span]]]:
    """At most ``most`` windows with personal data by the rules, and half as many without, from all texts.

    They are chosen by a hash of their text; equal windows count once.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in _texts_with_evidence(batch["text"]).values():
                spans = rule_spans(text)
                for starts in windows(text):
                    for start in starts:
                        inside = [[k, a - start, b - start] for k, a, b in spans if start <= a and b <= start + WINDOW]
                        if inside or not any(a < start + WINDOW and b > start for _, a, b in spans):
                            found.append((text[start:start + WINDOW], inside))
            yield pa.RecordBatch.from_arrays([pa.array([t for t, _ in found], pa.string()),
                                              pa.array([s for _, s in found], pa.list_(pa.list_(pa.int32())))], names=["text", "spans"])

    found = docs.select("text").mapInArrow(cut, "text string, spans array<array<int>>").groupBy("text").agg(F.min("spans").alias("spans"))
    has, share = F.size("spans") > 0, F.xxhash64("text")
    rows = [r for part, size in ((found.where(has), most), (found.where(~has), most // 2))
            for r in part.orderBy(share, "text").limit(size).collect()]
    return [r.text for r in rows], [[tuple(s) for s in r.spans] for r in rows]


def _texts_with_evidence(texts: pa.Array) -> dict[int, str]:
    """The texts that hold a digit or @, by their place; all others have no personal data of these kinds."""
    places = [block.first + i for block in blocks(texts) for i in np.flatnonzero(block.count_bytes(_MARKS)).tolist()]
    return dict(zip(places, texts.take(pa.array(places, pa.int64())).to_pylist(), strict=True))


def personal_data(docs: DataFrame, tagger: Tagger | None) -> DataFrame:
    """``doc_id`` and ``spans`` of every row of ``docs``, in order of kind and place.

    A span has ``kind``, ``start``, ``end`` (in characters, the end not included) and ``by_rule``. NULL and
    empty texts have none; repeated rows get equal answers. Without a tagger, only the rules decide.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    struct = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("by_rule", pa.bool_())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans: list[list[dict]] = [[] for _ in range(len(batch))]
            texts = _texts_with_evidence(batch["text"])
            learned = tagged_spans(list(texts.values()), tagger) if tagger else [[]] * len(texts)
            for (i, text), more in zip(texts.items(), learned, strict=True):
                sure = rule_spans(text)
                taken = sorted((a, b) for _, a, b in sure)
                ends, starts = np.array([b for _, b in taken]), np.array([a for a, _ in taken])
                longest = np.maximum.accumulate(ends) if len(ends) else ends
                free = lambda a, b: not len(starts) or (p := int(np.searchsorted(starts, b))) == 0 or longest[p - 1] <= a
                added = [(k, a, b) for k, a, b in more if is_valid(k, text[a:b]) and free(a, b)]
                spans[i] = [{"kind": KINDS[k], "start": a, "end": b, "by_rule": by_rule} for k, a, b, by_rule in
                            sorted([(*s, True) for s in sure] + [(*s, False) for s in added])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(spans, pa.list_(struct))], names=["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(
        find, f"doc_id {kind}, spans array<struct<kind:string,start:int,end:int,by_rule:boolean>>")


def document_personal_data(spark, tables: str) -> DataFrame:
    """How much personal data of each kind every document holds, and where."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    found = personal_data(docs, fit_tagger(*labelled_windows(docs)))
    sure = F.filter("spans", lambda s: s["by_rule"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter(sure, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS),
                        F.sha2(listed(sure), 256).alias("base_sha256"), listed("spans").alias("spans"))
