"""Personal data: exact patterns, and further spans found by labelers that vote.

Four patterns (email, ip, card, phone) always count. Looser forms, such as
``name (at) host.org`` or a phone number without its country code, are only
candidates. Labelers vote on each: the strict pattern, lists of known prefixes
and endings, the words before the span, and its grouping. How far each labeler
can be trusted is estimated by expectation-maximisation from how often votes
occur together, over all documents. The resulting beliefs train a logistic model, which decides.

Votes are few small numbers, so all that leaves the tasks in the first pass is a
count for each combination of votes. The second pass marks the spans.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteprofile.llm.common import read, retexted, row_texts, whole_rows

KINDS = ("email", "ip", "card", "phone")
ABSTAIN, NO, YES = 0, 1, 2
LABELERS = 4
CONTEXT = 48

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
DIGITS = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PLUS = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
SPELLED_AT = re.compile(r"[\[(] ?at ?[\])] ?([A-Za-z0-9-]+(?:(?:\.| ?[\[(] ?dot ?[\])] ?)[A-Za-z0-9-]+)+)", re.I)
SPELLED_USER = re.compile(r"[A-Za-z0-9._%+-]{1,64} ?$")
LOCAL_PHONE = re.compile(r"(?<![0-9+.-])(?<!\+[0-9] )(?<!\+[0-9]{2} )\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])")

#: Endings of email hosts, first digits of cards, calling codes, and words that come before each kind.
ENDINGS = {"com", "org", "net", "edu", "gov", "info", "io", "de", "fr", "es", "uk", "eu", "it", "nl", "ch", "at", "us"}
CARD_STARTS = re.compile(r"4|5[1-5]|2[2-7]|3[47]|6011|65|35|30|36|38")
AREA_STARTS = re.compile(r"\(?[2-9][0-9]{2}")
CUES = {
    "email": {"email", "e-mail", "mail", "contact", "write", "correo", "courriel", "adresse"},
    "ip": {"ip", "host", "server", "address", "client"},
    "card": {"card", "visa", "mastercard", "amex", "credit", "debit", "karte", "carte", "tarjeta"},
    "phone": {"phone", "call", "tel", "telephone", "mobile", "cell", "fax", "telefon", "téléphone", "teléfono"},
}
OTHER_NUMBERS = {"order", "invoice", "isbn", "serial", "version", "item", "id", "ref"}

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def emails(text: str) -> Iterator[Span]:
    """Leftmost matches of ``[A-Za-z0-9._%+-]+@`` and a host with a dot.

    Looks at each @ and reads the name backwards from it, which takes linear time where a plain search may not.
    """
    low, at = 0, text.find("@")
    while at >= 0:
        name = text[low:at]
        start = low + len(name.rstrip(LOCAL))
        host = HOST.match(text, at + 1) if start < at else None
        if host:
            yield "email", start, host.end()
        low = host.end() if host else at + 1
        at = text.find("@", low)


def base_spans(text: str) -> list[Span]:
    """Spans of the four exact patterns, by kind and then by start, in code points."""
    out = list(emails(text)) if "@" in text else []
    if "." in text:
        out += [("ip", m.start(), m.end()) for m in ADDRESS.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    out += [("card", m.start(), m.end()) for m in DIGITS.finditer(text) if m.end() - m.start() >= 13 and 13 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
    if "+" in text:
        out += [("phone", m.start(), m.end()) for m in PLUS.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return out


def _cue(text: str, start: int, kind: str) -> int:
    before = {w.strip(".,:;()") for w in text[max(0, start - CONTEXT) : start].lower().split()}
    return YES if before & CUES[kind] else NO if before & OTHER_NUMBERS else ABSTAIN


def candidates(text: str, base: list[Span]) -> Iterator[tuple[Span, int]]:
    """Spans that may be personal data, with their votes packed into one number; those that touch a base span are left out."""
    taken = sorted((a, b) for _, a, b in base)

    def free(a: int, b: int) -> bool:
        return not any(x < b and a < y for x, y in taken)

    def votes(kind: str, *each: int) -> int:
        code = KINDS.index(kind)
        for v in each:
            code = 3 * code + v
        return code

    if ")" in text or "]" in text:
        for m in SPELLED_AT.finditer(text):
            user = SPELLED_USER.search(text[max(0, m.start() - 65) : m.start()])
            if user and free(start := m.start() - len(user[0]), m.end()):
                ending = re.split(r"[^A-Za-z0-9-]+", m[1])[-1].lower()
                yield ("email", start, m.end()), votes("email", ABSTAIN, YES if ending in ENDINGS else NO, _cue(text, start, "email"), YES if "." in m[1] or "dot" in m[1].lower() else NO)
    for m in DIGITS.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(d := _digits(m[0])) <= 19 and not luhn(d) and free(*m.span()):
            yield ("card", *m.span()), votes("card", NO, YES if CARD_STARTS.match(d) else NO, _cue(text, m.start(), "card"), YES if re.fullmatch(r"[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}", m[0]) else ABSTAIN)
    for m in LOCAL_PHONE.finditer(text):
        if free(*m.span()):
            yield ("phone", *m.span()), votes("phone", ABSTAIN, YES if AREA_STARTS.match(m[0]) else NO, _cue(text, m.start(), "phone"), YES if m[0][0] == "(" or m[0][3] == m[0][7] else NO)


def base_votes(text: str, span: Span) -> int:
    """The votes on a base span, from which the labelers' agreement is learnt."""
    kind, start, end = span
    found, code = text[start:end], KINDS.index(kind)
    if kind == "email":
        known, shape = found.rpartition(".")[2].lower() in ENDINGS, True
    elif kind == "ip":
        known, shape = not found.startswith(("0.", "127.", "255.")), all(p == str(int(p)) for p in found.split("."))
    elif kind == "card":
        known, shape = bool(CARD_STARTS.match(_digits(found))), len(set(re.findall("[ -]", found))) < 2
    else:
        known, shape = found[1] != "0", found.count("(") == found.count(")")
    for v in (YES, YES if known else NO, _cue(text, start, kind), YES if shape else NO):
        code = 3 * code + v
    return code


def _unpacked(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    votes = np.stack([codes // 3**k % 3 for k in reversed(range(LABELERS))], axis=1)
    return codes // 3**LABELERS, votes


def estimate_beliefs(codes: np.ndarray, counts: np.ndarray, tolerance: float = 1e-9) -> np.ndarray:
    """Probability that spans with each combination of votes are personal data, by expectation-maximisation.

    Every labeler has its own chances of each vote for true and for false spans. They start from the share of
    votes for a span, and a few imagined spans on which labelers are mostly right keep rare votes from deciding alone.
    """
    _, votes = _unpacked(codes)
    seen = np.stack([votes == v for v in (ABSTAIN, NO, YES)], axis=2).astype(float)
    belief = (1 + (votes == YES).sum(1)) / (2 + (votes != ABSTAIN).sum(1))
    prior_true, prior_false = np.array([2.0, 1.0, 4.0]), np.array([2.0, 4.0, 1.0])
    while True:
        odds = np.zeros(len(codes))
        for side, weight, prior in ((1, counts * belief, prior_true), (-1, counts * (1 - belief), prior_false)):
            chances = np.einsum("i,ijv->jv", weight, seen) + prior
            chances /= chances.sum(1, keepdims=True)
            odds += side * (np.log(weight.sum() + 1) + np.einsum("ijv,jv->i", seen, np.log(chances)))
        new = 1 / (1 + np.exp(-np.clip(odds, -40, 40)))
        if np.abs(new - belief).max() < tolerance:
            return new
        belief = new


def accepted_votes(counts: dict[int, int], threshold: float = 0.9) -> frozenset[int]:
    """Train the span classifier on the estimated beliefs and return the combinations of votes that it accepts.

    At least two labelers must also vote for a span.
    """
    if not counts:
        return frozenset()
    codes, n = np.array(sorted(counts)), np.array([counts[c] for c in sorted(counts)], float)
    target = estimate_beliefs(codes, n)
    kinds, votes = _unpacked(codes)
    x = np.column_stack([np.ones(len(codes)), *(kinds == k for k in range(len(KINDS))), *(votes[:, j] == v for j in range(LABELERS) for v in (NO, YES))]).astype(float)
    w = np.zeros(x.shape[1])
    for _ in range(50):  # Newton steps; with the ridge term the last ones change nothing.
        p = 1 / (1 + np.exp(-x @ w))
        slope = x.T @ (n * (target - p)) - w
        w += np.linalg.solve((x.T * (n * p * (1 - p))) @ x + np.eye(len(w)), slope)
    sure = 1 / (1 + np.exp(-x @ w)) >= threshold
    return frozenset(codes[sure & ((votes == YES).sum(1) >= 2)].tolist())


def learn_votes(docs: DataFrame) -> frozenset[int]:
    """Count the votes over all texts and fit the classifier; the counts are at most one for each combination."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[int] = Counter()
        for batch in batches:
            for value in batch.column(0):
                if text := value.as_py():
                    base = base_spans(text)
                    seen.update(base_votes(text, s) for s in base)
                    seen.update(code for _, code in candidates(text, base))
        yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.int64()), pa.array(list(seen.values()), pa.int64())], ["code", "n"])

    counts = docs.select("text").mapInArrow(run, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))
    return accepted_votes({r["code"]: r["n"] for r in counts.collect()})


def find_spans(text: str, accepted: frozenset[int]) -> tuple[list[Span], list[Span]]:
    """The base spans, and all spans by kind and then by start."""
    base = base_spans(text)
    more = [span for span, code in candidates(text, base) if code in accepted]
    return base, sorted(base + more, key=lambda s: (KINDS.index(s[0]), *s[1:])) if more else base


def masked(text: str, spans: list[Span]) -> str:
    """``text`` with each span, or run of overlapping spans, replaced by the name of the first one's kind."""
    out, done = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            out += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join(out) + text[done:]


def _mapped(docs: DataFrame, run: Callable[[str], tuple], schema: str, types: list[pa.DataType]) -> DataFrame:
    """``doc_id`` and what ``run`` gives for each text (null: empty)."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, 512):
                part = batch.slice(lo, 512)
                rows = [run(t.as_py() or "") for t in part.column(1)]
                yield pa.RecordBatch.from_arrays([part.column(0), *(pa.array([r[k] for r in rows], t) for k, t in enumerate(types))], names)

    names = ["doc_id", *(f.split()[0] for f in schema.split(", "))]
    return docs.select("doc_id", "text").mapInArrow(each, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {schema}")


def personal_data(docs: DataFrame) -> DataFrame:
    """Find personal data in every text.

    Returns ``doc_id``, the number of base spans of each kind, the digest of the
    base spans and the list of all spans (``kind:start:end``, ends exclusive).
    A null text is an empty one; repeated rows each give a row.
    """
    accepted = learn_votes(docs)

    def run(text: str) -> tuple:
        base, spans = find_spans(text, accepted)
        listed = lambda found: ",".join(f"{k}:{a}:{b}" for k, a, b in found)
        kinds = Counter(k for k, _, _ in base)
        return *(kinds[k] for k in KINDS), hashlib.sha256(listed(base).encode()).hexdigest(), listed(spans)

    counts = ", ".join(f"n_{k} long" for k in KINDS)
    return _mapped(docs, run, f"{counts}, base_sha256 string, spans string", [pa.int64()] * len(KINDS) + [pa.string()] * 2)


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every span found replaced by its kind in brackets; null texts stay null."""
    accepted = learn_votes(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, 512):
                part = batch.slice(lo, 512)
                texts = [t if not t else masked(t, find_spans(t, accepted)[1]) for t in row_texts(part.column(0)).column(0).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(texts, pa.string())], ["row", "new_text"])

    return retexted(whole_rows(docs), run)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document."""
    return personal_data(read(spark, folder, "documents"))
