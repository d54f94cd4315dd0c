"""Finding personal data with patterns and a skip-chain conditional random field.

Patterns find addresses and numbers that are written in full. The same value is
often repeated in another form that no pattern accepts, such as a phone number
without its country code. A random field over the digit- or @-bearing tokens of
each document finds those: every token has a potential for each label from its
shape and the word before it, neighbours share one, and so do distant tokens
with the same key (their last digits, or the name before the @). Loopy message
passing then makes equal tokens agree. Its weights are learned from the tokens
that patterns find in a sample of the documents.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
#: Documents that the field's weights are learned from, at most.
TRAINING_DOCS = 20_000
#: Features are hashed into this many buckets, so any number of them fits; the
#: row after the last bucket counts the labels themselves.
BUCKETS = 1 << 15

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_TOKEN = re.compile(r"[^\x20\x09-\x0D]*[0-9@][^\x20\x09-\x0D]*")
#: Groups of digits with single blanks, brackets or hyphens between them, as in
#: (555) 010-4477; not a part of a longer word, date with time or decimal number.
_GROUPS = re.compile(r"(?<![\w.@/+-])(?:\+?[0-9]++|\+?\((?=[0-9]++\))[0-9]++)(?:(?:\)?[\x20-]\(?|[()])[0-9]{2,}+)+(?![\w@/]|[.,:-][0-9])")
#: Numbers that have a phone number's length: dates with or without a time, and book numbers.
_NO_PHONE = re.compile(r"(?:19|20)[0-9]{2}-?[01][0-9]-?[0-3][0-9](?![0-9])|97[89][\x20-]?[0-9]")
_DIGITS = re.compile(r"[0-9]+")

Span = tuple[int, int, int]


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = (int(x) * 2 for x in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(x - 9 * (x > 9) for x in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and _LOCAL.match(text[start - 1]):
            start -= 1
        if start < at and (found := _DOMAIN.match(text, at + 1)):
            done = found.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def patterns(text: str) -> list[Span]:
    """(start, kind, end) of all pattern matches, in code points, in order;
    kinds are numbered as in ``KINDS``."""
    spans = [(a, 0, b) for a, b in _emails(text)]
    if _DIGITS.search(text):
        spans += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(len(x) < 4 and int(x or 0) <= 255 for x in (part.lstrip("0") for part in m[0].split(".")))]
        for m in _CARD.finditer(text):
            if m.end() - m.start() >= 14 and 14 <= len(digits := "".join(_DIGITS.findall(m[0]))) <= 19 and luhn(digits):
                spans.append((m.start(), 2, m.end()))
        spans += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= sum(map(len, _DIGITS.findall(m[0]))) <= 15]
    return sorted(spans)


def _tokens(text: str, start: int, end: int) -> Iterator[tuple[int, int]]:
    """The tokens between two places: numbers of 7 to 19 digits written in
    groups, and what blanks separate around them."""
    for m in _GROUPS.finditer(text, start, end):
        if 7 <= sum(map(len, _DIGITS.findall(m[0]))) <= 19:
            yield from (x.span() for x in _TOKEN.finditer(text, start, m.start()))
            yield m.span()
            start = m.end()
    yield from (x.span() for x in _TOKEN.finditer(text, start, end))


def _possible(token: str, digits: str) -> tuple[bool, ...]:
    """For no label and each kind, whether the token can be a form of it."""
    phone = 7 <= len(digits) <= 15 and not any(x.isalpha() or x in "@_/" for x in token) and not _NO_PHONE.match(token)
    return True, "@" in token, token.count(".") >= 3, 14 <= len(digits) <= 19 and luhn(digits), phone


def _bucket(feature: str) -> int:
    return zlib.crc32(feature.encode()) % BUCKETS


class Tokens:
    """The digit- or @-bearing tokens of a text, with their features and keys.
    Tokens inside one pattern match count as one, and so do the groups of digits
    of one number."""

    def __init__(self, text: str, base: list[Span]) -> None:
        spans, labels, done = [], [], 0
        for start, kind, end in base:
            if start >= done:
                spans += _tokens(text, done, start)
                labels += [0] * (len(spans) - len(labels))
                spans.append((start, end))
                labels.append(kind + 1)
                done = end
        spans += _tokens(text, done, len(text))
        self.spans, self.labels = spans, np.array(labels + [0] * (len(spans) - len(labels)))
        self.features, self.keys, self.possible = [], [], []
        for start, end in spans:
            token = text[start:end]
            digits = "".join(_DIGITS.findall(token))
            before = text[max(0, start - 30) : start].split()
            shape = (f"digits {min(len(digits), 20)}", f"marks {'@' in token:d} {min(token.count('.'), 4)} {'(' in token:d} {'-' in token:d} {token[:1] == '+':d}", f"after {before[-1].lower().strip(':=(') if before else ''}")
            self.features.append([_bucket(x) for x in shape])
            self.possible.append(_possible(token, digits))
            self.keys.append(token.partition("@")[0].lower() if "@" in token else digits[-7:] if len(digits) >= 7 else "")

    def repeat(self) -> bool:
        """Whether two tokens have the same key."""
        keys = [key for key in self.keys if key]
        return len(set(keys)) < len(keys)


def _weights(counts: np.ndarray) -> np.ndarray:
    """Log odds of each label for each bucket, from how often the two meet; the
    last row holds the labels' own."""
    prior = (counts[-1] + 1) / (counts[-1] + 1).sum()
    odds = np.log((counts + 10 * prior) / (counts.sum(axis=1, keepdims=True) + 10)) - np.log(prior)
    odds[-1] = np.log(prior)
    return odds


def consistent_labels(tokens: Tokens, weights: np.ndarray, repeat: float = 4.0, neighbour: float = 0.1, rounds: int = 10) -> np.ndarray:
    """The likeliest label of each token after loopy message passing. Tokens
    that patterns found keep theirs, and tokens without a like elsewhere in the
    text get none. ``repeat`` and ``neighbour`` are the potentials for equal
    labels on the two kinds of links."""
    n, k = len(tokens.spans), len(KINDS) + 1
    own = weights[-1] + weights[np.array(tokens.features)].sum(axis=1)
    own = np.clip(own - own.max(axis=1, keepdims=True), -12, 0)
    own[~np.array(tokens.possible)] = -50.0
    fixed = tokens.labels > 0
    own[fixed] = -50.0
    own[fixed, tokens.labels[fixed]] = 0
    last: dict[str, int] = {}
    skips = []
    for i, key in enumerate(tokens.keys):
        if key:
            if key in last:
                skips.append((last[key], i))
            last[key] = i
    links = np.array([*pairwise(range(n)), *skips], dtype=np.int64).reshape(-1, 2)
    strength = np.exp(np.array([neighbour] * (n - 1) + [repeat] * len(skips)))[:, None]
    source, target = np.concatenate([links, links[:, ::-1]]).T
    strength, back = np.concatenate([strength, strength]), np.roll(np.arange(len(source)), len(links))
    messages = np.zeros((len(source), k))
    for _ in range(rounds):
        belief = own.copy()
        np.add.at(belief, target, messages)
        sent = belief[source] - messages[back]
        sent = np.exp(sent - sent.max(axis=1, keepdims=True))
        sent = np.log(sent.sum(axis=1, keepdims=True) + (strength - 1) * sent)
        messages = sent - sent.max(axis=1, keepdims=True)
    belief = own.copy()
    np.add.at(belief, target, messages)
    linked = np.isin(np.arange(n), np.array(skips, dtype=np.int64))
    return np.where(fixed | linked, belief.argmax(axis=1), 0)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((BUCKETS + 1, len(KINDS) + 1), dtype=np.int64)
    for batch in batches:
        for text in batch.column("text").to_pylist():
            tokens = Tokens(text, patterns(text))
            for features, label in zip(tokens.features, tokens.labels.tolist(), strict=True):
                for bucket in (*features, BUCKETS):
                    counts[bucket, label] += 1
    bucket, label = np.nonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(bucket, pa.int32()), pa.array(label, pa.int32()), pa.array(counts[bucket, label])], ["bucket", "label", "n"])


def learn_weights(docs: DataFrame, most_docs: int = TRAINING_DOCS) -> np.ndarray:
    """Weights from about ``most_docs`` documents, chosen by a hash of the text."""
    docs = docs.filter("text IS NOT NULL")
    share = min(1.0, most_docs / max(1, docs.count()))
    sample = docs.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_000_000)) < round(share * 1_000_000_000)).select("text")
    counts = np.zeros((BUCKETS + 1, len(KINDS) + 1))
    for bucket, label, n in sample.mapInArrow(_count, "bucket int, label int, n long").groupBy("bucket", "label").sum("n").collect():
        counts[bucket, label] = n
    return _weights(counts)


def _find(weights: np.ndarray):
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("base", pa.bool_())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text").to_pylist():
                text = text or ""
                base = patterns(text)
                found = [(a, k, b, True) for a, k, b in base]
                if "@" in text or _DIGITS.search(text):
                    tokens = Tokens(text, base)
                    if tokens.repeat():
                        labels = consistent_labels(tokens, weights)
                        found += [(a, x - 1, b, False) for (a, b), x, old in zip(tokens.spans, labels.tolist(), tokens.labels.tolist(), strict=True) if x and not old]
                rows.append([{"kind": KINDS[k], "start": a, "end": b, "base": own} for a, k, b, own in sorted(found)])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, pa.list_(span))], ["doc_id", "spans"])

    return run


def personal_data(docs: DataFrame, weights: np.ndarray | None = None) -> DataFrame:
    """One row for each row of ``docs`` (``doc_id``, ``text``): ``doc_id`` and
    ``spans``, an array of (``kind``, ``start``, ``end``, ``base``) ordered by
    start, then kind. Offsets count code points, the end is exclusive, and
    ``base`` tells pattern matches from spans that the random field adds.

    Kinds are email addresses, IPv4 addresses, card numbers with a right check
    digit and phone numbers with a country code. The field adds repeated values in
    other forms, also where no pattern matches. A null or empty text has no spans."""
    weights = learn_weights(docs) if weights is None else weights
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_find(weights), "doc_id long, spans array<struct<kind:string,start:long,end:long,base:boolean>>")
