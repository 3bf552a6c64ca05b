"""Personal data in texts: e-mail and IP addresses, card and phone numbers, bank accounts.

Regular expressions propose spans. Validators confirm or drop them: Luhn's
checksum for card numbers, the remainder by 97 for bank accounts, ranges and
digit counts for the others. Words shortly before a span that name its kind
raise its score.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.llm.corpus import keyed_texts, read_table
from millwright.llm.text_arrays import pieces

# Kinds of spans in the order in which they are listed. The first four are always reported.
KINDS = ["email", "ip", "card", "phone", "iban"]
BASE_KINDS = KINDS[:4]

DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A match starts at the first digit of a run, which keeps long runs of digits cheap.
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])")

# Score of a confirmed span without and with a word of its kind nearby.
SCORES = {"email": (0.9, 1.0), "ip": (0.6, 0.9), "card": (0.8, 1.0), "phone": (0.6, 0.9), "iban": (0.8, 1.0)}
CONTEXT_CHARS = 40
CONTEXT = {
    "email": re.compile(r"mail|contact|write to", re.I),
    "ip": re.compile(r"\bip\b|address|host|server", re.I),
    "card": re.compile(r"card|visa|credit|payment", re.I),
    "phone": re.compile(r"phone|\btel|call|mobile|fax", re.I),
    "iban": re.compile(r"iban|account|bank|konto", re.I),
}


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit: every second one from the right counts double."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def passes_mod97(account: str) -> bool:
    """Whether an account number, its first four characters moved to the end and letters read as 10 to 35, leaves 1."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_card(text: str) -> bool:
    # Longer matches are no cards; their length alone bounds the work.
    return len(text) <= 2 * 19 and 16 <= len(digits := _digits(text)) <= 19 and passes_luhn(digits)


def _is_ip(text: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in text.split("."))


def _is_iban(text: str) -> bool:
    account = text.replace(" ", "")
    return len(account) >= 15 and passes_mod97(account)


PATTERNS: list[tuple[str, re.Pattern[str], Callable[[str], bool]]] = [
    ("ip", IP, _is_ip),
    ("card", CARD, _is_card),
    ("phone", PHONE, lambda text: 8 <= len(_digits(text)) <= 15),
]
ANY_DIGIT = re.compile("[0-9]")


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Spans of e-mail addresses, found from their at signs; each reaches back as far as the one before allows."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def ibans(text: str) -> Iterator[tuple[int, int]]:
    """Spans of bank accounts. A match may run on into the words behind an account, so it is cut at its spaces until the checksum holds."""
    match = IBAN.search(text)
    while match:
        start, end = match.span()
        while end > start and not _is_iban(text[start:end]):
            end = text.rfind(" ", start, end)
        if end > start:
            yield start, end
        match = IBAN.search(text, max(end, start + 1))


def find_spans(text: str) -> list[tuple[str, int, int, float]]:
    """Kind, start, end and score of every span, by kind and then by start."""
    spans = [("email", *span) for span in emails(text)]
    if ANY_DIGIT.search(text):
        spans += [(kind, *m.span()) for kind, pattern, valid in PATTERNS for m in pattern.finditer(text) if valid(m[0])]
        spans += [("iban", *span) for span in ibans(text)]
    near = lambda kind, start: bool(CONTEXT[kind].search(text, max(0, start - CONTEXT_CHARS), start))
    return [(kind, start, end, SCORES[kind][near(kind, start)]) for kind, start, end in spans]


def personal_data(docs: DataFrame) -> DataFrame:
    """Per document row: ``doc_id``, ``text_key`` and its ``spans``, an array of kind, start, end and score.

    Starts and ends count code points; ends are exclusive. Null and empty texts
    have an empty array. Spans of different kinds may overlap.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            found = [[dict(zip(("kind", "start", "end", "score"), s, strict=True)) for s in find_spans(text.as_py())] for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_key"], pa.array(found, pa.list_(span))], names=["doc_id", "text_key", "spans"])

    return keyed_texts(docs).mapInArrow(find, "doc_id long, text_key long, spans array<struct<kind: string, start: long, end: long, score: double>>")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = personal_data(read_table(spark, data_dir, "documents"))
    of = lambda kinds: F.filter("spans", lambda s: s["kind"].isin(kinds))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id",
        *(F.size(of([kind])).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(joined(of(BASE_KINDS)), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
        F.transform("spans", lambda s: s["score"]).alias("scores"),
    )
