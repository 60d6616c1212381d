"""Find e-mail addresses, IP addresses, card numbers and phone numbers in whole texts.

Well-formed ones are found by their patterns. A character tagger (bidirectional LSTM with label transitions) adds
others: ``name (at) host.org``, a phone number without its plus sign or run together with what follows. It is trained
on what the patterns find in a sample, in half of the texts rewritten to such forms. It reads overlapping windows
around digits and at-signs; each character takes its label from the window that has it in the middle, and labels are
joined to spans over the whole text.
"""

from __future__ import annotations

import pickle
import random
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermalake.llm import tagger
from thermalake.llm.words import text_of

KINDS = ("email", "ip", "card", "phone")
# The mailbox of an address; its host is the pattern below.
_MAILBOX = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_HOST = re.compile(r"[A-Za-z0-9-]++(\.[A-Za-z0-9-]++)+")
# A match of an address starts where its digits do, so starts inside a long number need not be tried.
_PATTERNS = {
    "ip": (".", re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")),
    "card": ("", re.compile(r"[0-9]([\x20-]?[0-9])+")),
    "phone": ("+", re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")),
}
TELLING = r"[0-9@]|[(\[]at[)\]]"
_TELLING = re.compile(TELLING)
BLOCK, MARGIN = 32, 16

Span = tuple[int, int, int]  # number of the kind, start, end


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def well_formed(kind: str, match: str) -> bool:
    digits = re.sub(r"[^0-9]", "", match)
    if kind == "ip":
        return all(len(part) <= 3 and int(part or "0") <= 255 for part in (p.lstrip("0") for p in match.split(".")))
    if kind == "card":
        return 13 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 9 <= len(digits) <= 15


def email_spans(text: str) -> list[Span]:
    """The leftmost addresses ``mailbox@host.domain``, found from their at-signs outwards in one pass."""
    spans, free, at = [], 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(_MAILBOX))
        host = _HOST.match(text, at + 1) if start < at else None
        if host:
            spans.append((0, start, host.end()))
        free = host.end() if host else at + 1
        at = text.find("@", at + 1)
    return spans


def pattern_spans(text: str) -> list[Span]:
    """What the patterns find, by kind and start; the time taken grows with the text's length alone."""
    others = ((k, kind, *_PATTERNS[kind]) for k, kind in enumerate(KINDS) if kind in _PATTERNS)
    return email_spans(text) + [(k, m.start(), m.end()) for k, kind, sign, pattern in others if sign in text for m in pattern.finditer(text) if well_formed(kind, m[0])]


def _blocks(text: str) -> np.ndarray:
    """Starts of the blocks of 32 characters that hold a digit or at-sign, and of their neighbours."""
    found = {m.start() // BLOCK for m in _TELLING.finditer(text)}
    return np.array(sorted({b + d for b in found for d in (-1, 0, 1) if 0 <= (b + d) * BLOCK < len(text)}), np.int64) * BLOCK


def _windows(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The window around each block, 16 characters wider on both sides, padded with zeros."""
    padded = np.pad(values, (MARGIN, BLOCK + MARGIN))
    return padded[starts[:, None] + np.arange(BLOCK + 2 * MARGIN)]


def _signs(text: str) -> np.ndarray:
    return np.minimum(np.frombuffer(text.encode("utf-32-le"), np.uint32), tagger.SIGNS - 1).astype(np.int64)


def labelled(text: str, varied: bool) -> tuple[str, np.ndarray]:
    """The text and each character's label (0, or 1 and the number of its kind).

    When ``varied``, what was found is rewritten to forms that no pattern takes.
    """
    rng, parts, labels, at = random.Random(zlib.crc32(text.encode())), [], [], 0
    for kind, start, end in sorted(pattern_spans(text), key=lambda s: s[1:]):
        if start < at:
            continue  # inside a span that is already there
        found, more = text[start:end], ""
        if varied and KINDS[kind] == "email":
            found = found.replace("@", rng.choice([" (at) ", "(at)", " [at] ", "[at]"]))
        if varied and KINDS[kind] == "phone":
            found, more = found[1:], rng.choice(["", "", " " + ".".join(str(rng.randrange(256)) for _ in range(4))])
        for part, label in ((text[at:start], 0), (found, kind + 1), (more[:1], 0), (more[1:], KINDS.index("ip") + 1)):
            parts.append(part)
            labels.append(np.full(len(part), label))
        at = end
    return "".join([*parts, text[at:]]), np.concatenate([*labels, np.zeros(len(text) - at)]).astype(np.int64)


def train_tagger(texts: DataFrame, most_windows: int = 6000, windows_a_text: int = 40) -> bytes:
    """Train on a bounded sample of texts (one column ``text``), labelled by the patterns; one task trains.

    A text gives up to ``windows_a_text`` windows from anywhere in it. Every second text is varied (see ``labelled``).
    """

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, labels, number = [], [], 0
        for batch in batches:
            for text in batch["text"].to_pylist():
                number += 1
                text, truth = labelled(text, varied=number % 2 == 1)
                blocks = _blocks(text)
                if len(blocks) > windows_a_text:
                    blocks = blocks[np.random.default_rng(len(text)).choice(len(blocks), windows_a_text, replace=False)]
                seen.append(_windows(_signs(text), blocks))
                labels.append(_windows(truth, blocks))
        width = BLOCK + 2 * MARGIN
        x, y = (np.concatenate([np.zeros((0, width), np.int64), *a])[:most_windows] for a in (seen, labels))
        yield pa.RecordBatch.from_pydict({"model": [pickle.dumps(tagger.train(x, y, len(KINDS) + 1))]})

    trained = texts.coalesce(1).mapInArrow(fit, "model binary").first()
    return bytes(trained.model) if trained else pickle.dumps(tagger.new_weights(len(KINDS) + 1))


def _joined(text: str, starts: np.ndarray, labels: np.ndarray, base: list[Span]) -> list[Span]:
    """Spans of equal labels over the whole text that stand alone, are well formed and touch no known span."""
    whole = np.zeros(len(text) + 2, np.int8)
    for start, found in zip(starts, labels):
        end = min(start + BLOCK, len(text))
        whole[start + 1 : end + 1] = found[: end - start]
    cuts = np.flatnonzero(whole[1:] != whole[:-1])
    known = np.zeros(len(text) + 1, bool)
    for _, start, end in base:
        known[start:end] = True
    spans = []
    for start, end in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        kind = int(whole[start + 1]) - 1
        if kind < 0:
            continue
        part = text[start:end]
        start, end = start + len(part) - len(part.lstrip(" ")), end - (len(part) - len(part.rstrip(" .-")))
        alone = not (text[start - 1 : start].isalnum() or text[end : end + 1].isalnum())
        clear = not known[start:end].any()
        shape = {"email": r"[A-Za-z0-9._%+-]+ ?(@|\(at\)|\[at\]) ?[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+([. ]+[0-9]+){3}", "card": r"[0-9][0-9 .-]+", "phone": r"\(?[0-9][0-9 ().-]+[0-9]"}[KINDS[kind]]
        if alone and clear and re.fullmatch(shape, text[start:end]) and well_formed(KINDS[kind], re.sub(r"[. ]+", ".", text[start:end])):
            spans.append((kind, start, end))
    return spans


def find_personal_data(docs: DataFrame, sample_docs: int = 2000, train_on: DataFrame | None = None) -> DataFrame:
    """``doc_id``, ``base`` (found by pattern) and ``added`` (found by the tagger only) for every document.

    Both are arrays of ``kind_no``, ``start`` and ``end`` (code points, end exclusive), by kind and start. The
    tagger is trained on up to ``sample_docs`` documents of ``train_on`` (of ``docs`` without it) that hold a digit or
    at-sign, of any length; all texts are searched whole. Null texts hold nothing; repeated rows keep a row each.
    """
    known = docs if train_on is None else train_on
    one_in = max(1, known.count() // (10 * sample_docs))  # about one text in ten holds such a sign
    picked = known.where(F.pmod(F.xxhash64("doc_id", text_of()), F.lit(one_in)) == 0)
    telling = picked.select(text_of().alias("text")).where(F.regexp_like("text", F.lit(TELLING)))
    model = train_tagger(telling.limit(sample_docs))
    spans = pa.list_(pa.struct({"kind_no": pa.int32(), "start": pa.int64(), "end": pa.int64()}))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = pickle.loads(model)
        for batch in batches:
            base: list[list[Span]] = [[] for _ in range(len(batch))]
            added: list[list[Span]] = [[] for _ in range(len(batch))]
            waiting: list[tuple[int, str, np.ndarray, np.ndarray]] = []

            def read() -> None:
                """Tag the windows that wait, in one go."""
                if waiting:
                    found = tagger.decode(weights, np.concatenate([w[3] for w in waiting]))[:, MARGIN : MARGIN + BLOCK]
                    at = 0
                    for i, text, starts, windows in waiting:
                        added[i] += _joined(text, starts, found[at : at + len(windows)], base[i])
                        at += len(windows)
                    waiting.clear()

            for i, text in enumerate(batch["text"]):
                text = text.as_py()
                if not _TELLING.search(text):
                    continue
                base[i] = pattern_spans(text)
                starts = _blocks(text)
                waiting.append((i, text, starts, _windows(_signs(text), starts)))
                if sum(len(w[2]) for w in waiting[-1:]) > 2000 or len(waiting) >= 200:
                    read()
            read()
            as_rows = lambda lists: pa.array([[dict(zip(("kind_no", "start", "end"), s)) for s in sorted(x)] for x in lists], spans)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], as_rows(base), as_rows(added)], ["doc_id", "base", "added"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = "array<struct<kind_no:int,start:long,end:long>>"
    return docs.select("doc_id", text_of().alias("text")).mapInArrow(find, f"doc_id {kind}, base {rows}, added {rows}")


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind_no"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
