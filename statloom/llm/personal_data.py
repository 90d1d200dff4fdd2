"""Find e-mail addresses, IP addresses, card and phone numbers in texts.

Patterns find what is written the usual way. A character tagger (a bidirectional LSTM with CRF
transitions) adds what is not: ``jo (at) mail.example``, or a phone number without its ``+``. It learns
from spans that the patterns find in the corpus, as they are and rewritten in such ways.

Addresses whose at sign is spelled out in brackets, or without them together with a dot, are read by rule as well:
``jo {AT} mail.example``, ``jo at mail dot example``. They are added spans too. Their last part must look like a top-level
domain, and an article before it speaks of a dot or a place: ``there at the dot com``, ``(at) noon.Then`` and ``[at] 3.50`` are prose.

Every other kind holds a digit or an at sign, so only windows around those go to the tagger. Windows overlap by
half, and each character takes its label from the window whose middle is nearest, so a span at the edge of a
window is judged with its surroundings. An added span must pass its kind's own check (digits, check sum),
and never replaces one that a pattern found.
"""

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.llm.char_tagger import CharTagger, encode
from statloom.llm.words import short_batches

KINDS = ("email", "ip", "card", "phone")
WINDOW = 64
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A number can only start where a run of digits does; saying so keeps long runs linear.
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_HINT = re.compile(r"[0-9@]|[(\[{<]\s?at\s?[)\]}>]|\bat(?=\s+[\w-]+\s+dot\s)", re.IGNORECASE)
# An at sign in words, and what may follow: a dot in words must come first where nothing brackets the at.
_AT = re.compile(r"\s?[(\[{<]\s?at\s?[)\]}>]\s?|\sat\s", re.IGNORECASE)
_DOT = r"(?:\s?[(\[{<]\s?dot\s?[)\]}>]\s?|\sdot\s)"
_SPELLED_DOMAIN = re.compile(rf"[A-Za-z0-9-]+{_DOT}[A-Za-z0-9-]+(?:(?:\.|{_DOT})[A-Za-z0-9-]+)*", re.IGNORECASE)
_ANY_DOMAIN = re.compile(rf"[A-Za-z0-9-]+(?:(?:\.|{_DOT})[A-Za-z0-9-]+)+", re.IGNORECASE)
_LOCAL_BEFORE = re.compile(rf"(?<![A-Za-z0-9._%+-])(?:[A-Za-z0-9._%+-]+{_DOT})+$", re.IGNORECASE)

_NO_HOST = frozenset("a an the this that these those my your his her its our their any each every some no one".split())

Span = tuple[str, int, int]


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def luhn(digits: str) -> bool:
    """Whether the digits pass the check sum of card numbers."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def passes(kind: str, text: str) -> bool:
    """The check of each kind beyond its pattern."""
    digits = _digits(text)
    if kind == "ip":
        return all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in text.split("."))
    if kind == "card":
        return 13 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 9 <= len(digits) <= 15


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses around each at sign; the pattern itself would try every start of a long word."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def is_domain(value: str) -> bool:
    """Whether a domain with dots or words for them can be one, and isn't prose."""
    labels = [x for x in re.split(r"[^A-Za-z0-9-]+", value) if x and x.lower() != "dot"]
    return len(labels) > 1 and labels[0].lower() not in _NO_HOST and labels[-1].isalpha() and (labels[-1].islower() or labels[-1].isupper())


def spelled_emails(text: str) -> list[Span]:
    """Addresses whose at sign is written as a word."""
    spans, end = [], 0
    for at in _AT.finditer(text):
        start = at.start()
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = (_SPELLED_DOMAIN if at[0].strip().lower() == "at" else _ANY_DOMAIN).match(text, at.end())
        if start < at.start() and domain and is_domain(domain[0]):
            lead = max(end, start - WINDOW)
            if more := _LOCAL_BEFORE.search(text[lead:start]):
                start = lead + more.start()
            end = domain.end()
            spans.append(("email", start, end))
    return spans


def pattern_spans(text: str) -> list[Span]:
    """Spans by kind, then start; leftmost and without overlap within a kind."""
    if not _HINT.search(text):
        return []
    spans = [("email", *s) for s in _emails(text)]
    for kind, pattern in (("ip", _IP), ("card", _CARD), ("phone", _PHONE)):
        spans += [(kind, *m.span()) for m in pattern.finditer(text) if passes(kind, m[0])]
    return spans


def rewrite(kind: str, value: str, way: int) -> str:
    """The same value written another way; way 0 leaves it."""
    if kind == "email" and way:
        at, dot = ((" (at) ", " (dot) "), (" [at] ", "."), ("(at)", "."), (" at ", " dot "), (" {at} ", "."), (" (AT) ", "."))[way % 6]
        return value.replace("@", at).replace(".", dot)
    if kind == "phone" and way:
        return (value.lstrip("+"), re.sub(r"^\+[0-9]+[ -]?", "", value), value.replace(" ", "-").lstrip("+"))[way % 3]
    if kind == "card" and way:
        digits = _digits(value)
        return ".".join(digits[i : i + 4] for i in range(0, len(digits), 4)) if way % 3 == 0 else digits
    return value


def training_windows(text: str, spans: list[Span]) -> list[tuple[str, list[int]]]:
    """Windows around each span, as it is and rewritten, with a label for every character; and one
    window with digits but no span, if there is one."""
    out = []
    for i, (kind, start, end) in enumerate(spans):
        if end - start > WINDOW // 2 or any(s != spans[i] and s[1] < end and start < s[2] for s in spans):
            continue
        for way in (0, 1 + (start + i) % 6):
            value, lead = rewrite(kind, text[start:end], way), 8 + (start * 7 + way) % 16
            before, after = text[max(0, start - lead) : start], text[end : end + WINDOW]
            if any(s[1] < start and s[2] > start - lead or end <= s[1] < end + WINDOW for s in spans if s != spans[i]):
                after, before = after[:1], before[-1:]
            labels = [0] * len(before) + [1 + KINDS.index(kind)] * len(value) + [0] * WINDOW
            out.append(((before + value + after)[:WINDOW], labels[:WINDOW]))
    for hint in _HINT.finditer(text):
        start = max(0, hint.start() - 20)
        if not any(s[1] < start + WINDOW and start < s[2] for s in spans):
            out.append((text[start : start + WINDOW], [0] * WINDOW))
            break
    return out


def fit_tagger(docs: DataFrame, text: str = "text", fit_windows: int = 1500, epochs: int = 8, fit_texts: int = 50_000) -> CharTagger | None:
    """Learn from at most ``fit_windows`` windows of 64 characters, picked by hash from about ``fit_texts`` texts, which are
    picked by hash from all; None where those have no span to learn from."""

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            found = [w for t in frame[text] if t and _HINT.search(t) for w in training_windows(t, pattern_spans(t))]
            yield pd.DataFrame(found, columns=["window", "labels"])

    short_batches(docs.sparkSession)
    count = max(docs.count(), 1)
    chosen = docs.select(text).where(F.pmod(F.xxhash64(text), F.lit(count)) < fit_texts)
    made = chosen.mapInPandas(windows, "window string, labels array<int>")
    rows = made.orderBy(F.xxhash64("window"), "window", "labels").limit(fit_windows).collect()
    if not any(max(r.labels) for r in rows):
        return None
    return CharTagger(1 + len(KINDS)).fit(encode([r.window for r in rows], WINDOW), np.array([r.labels for r in rows]), epochs)


def _readable(kind: str, value: str) -> bool:
    """Whether an added span can be of its kind at all."""
    if kind == "email":
        at = _AT.search(value)
        return "@" not in value and (not at or is_domain(value[at.end() :])) and bool(re.fullmatch(
            r"[\w.%+-]+(\s?[(\[{<]\s?(at)?\s?[)\]}>]?\s?[\w-]+(\s?[(\[{<]?(\.|dot)[)\]}>]?\s?[\w-]+)+|\sat\s[\w-]+(\sdot\s[\w-]+)+)", value, re.IGNORECASE))
    if kind == "ip":
        return bool(_IP.fullmatch(value)) and passes(kind, value)
    if kind == "phone":
        return bool(re.fullmatch(r"\(?[0-9][0-9 ().-]*[0-9]", value)) and bool(re.search(r"[0-9)][ .-]+[0-9]", value)) and passes(kind, value)
    return bool(re.fullmatch(r"[0-9][0-9 .-]*[0-9]", value)) and passes(kind, value)


def tagged_spans(tagger: CharTagger, texts: list[str]) -> list[list[Span]]:
    """Spans that the tagger finds in each text, over all its windows."""
    half = WINDOW // 2
    starts = [sorted({max(0, (m.start() // half - back) * half) for m in _HINT.finditer(t) for back in (0, 1)}) for t in texts]
    places = [(i, s) for i, own in enumerate(starts) for s in own]
    labels = [{} for _ in texts]
    for k in range(0, len(places), 500):
        part = places[k : k + 500]
        for (i, s), path in zip(part, tagger.decode(encode([texts[i][s : s + WINDOW] for i, s in part], WINDOW)), strict=True):
            for at in np.flatnonzero(path):
                labels[i].setdefault(s + int(at), []).append((abs(int(at) - half), int(path[at]), s))
    out = []
    for text, own, covered in zip(texts, labels, starts, strict=True):
        covered, marked = set(covered), {}
        for at, votes in own.items():
            block = at // half * half
            middle = min((w for w in (block, block - half) if w in covered), key=lambda w: abs(at - w - half))
            marked[at] = next((label for _, label, s in votes if s == middle), 0)
        spans, start = [], None
        for at in sorted(a for a, label in marked.items() if label and a < len(text)):
            if marked.get(at - 1) != marked[at]:
                start = at
            if marked.get(at + 1) != marked[at] or at + 1 >= len(text):
                value = text[start : at + 1]
                a, b = start + len(value) - len(value.lstrip()), start + len(value.rstrip(" .,;:"))
                kind = KINDS[marked[at] - 1]
                cut = (a and text[a - 1].isalnum()) or (b < len(text) and text[b].isalnum())
                if not cut and _readable(kind, text[a:b]):
                    spans.append((kind, a, b))
        out.append(spans)
    return out


def find_personal_data(docs: DataFrame, tagger: CharTagger | None, text: str = "text") -> DataFrame:
    """Add ``pattern_spans`` and ``spans``, arrays of (kind, start, end) in code points, end exclusive.

    Both are ordered by kind (email, ip, card, phone), then start. ``spans`` holds the pattern's spans, addresses in
    words and what the tagger adds. Null and empty texts have none. Columns with these names are replaced.
    """
    short_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(tagger)
    span = "array<struct<kind: string, start: int, end: int>>"

    @F.pandas_udf(f"base {span}, every {span}")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for series in batches:
            texts = [t or "" for t in series]
            base = [pattern_spans(t) for t in texts]
            more = tagged_spans(shared.value, texts) if shared.value else [[] for _ in texts]
            sure = [b + [s for s in spelled_emails(t) if not any(s[1] < o[2] and o[1] < s[2] for o in b)] for b, t in zip(base, texts, strict=True)]
            every = [b + [s for s in m if not any(s[1] < o[2] and o[1] < s[2] for o in b)] for b, m in zip(sure, more, strict=True)]
            named = lambda spans: [{"kind": k, "start": a, "end": b} for k, a, b in sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1]))]
            yield pd.DataFrame({"base": [named(s) for s in base], "every": [named(s) for s in every]})

    found = max(docs.columns, key=len) + "_found"  # a name that no column has
    return docs.withColumn(found, find(F.col(text))).withColumns(
        {"pattern_spans": F.col(found)["base"], "spans": F.col(found)["every"]}).drop(found)


def mask(docs: DataFrame, spans: str = "spans", text: str = "text") -> DataFrame:
    """Replace each span in the text by its kind in angle brackets."""

    @F.pandas_udf("string")
    def masked(texts: pd.Series, spans: pd.Series) -> pd.Series:
        out = []
        for value, found in zip(texts, spans, strict=True):
            end, parts = 0, []
            for s in sorted(found, key=lambda s: (s["start"], -s["end"])) if value else ():
                if s["start"] >= end:
                    parts += [value[end : s["start"]], f"<{s['kind']}>"]
                end = max(end, s["end"])
            out.append("".join([*parts, value[end:]]) if parts else value)
        return pd.Series(out, dtype=object)

    return docs.withColumn(text, masked(F.col(text), F.col(spans)))
