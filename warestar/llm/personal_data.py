"""Personal data in texts: patterns propose, checksums confirm, context decides.

Each kind has a pattern that proposes spans, a test that they must pass, and a
starting score.  Kinds that are easily mistaken start below the threshold and
count only if a word such as "phone" or "account" stands close by; they also
give way to findings of other kinds that they overlap.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

THRESHOLD = 0.5
CONTEXT_CHARS, CONTEXT_SCORE = 50, 0.4


def passes_luhn(digits: str) -> bool:
    """Check digit of payment cards."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def passes_mod97(account: str) -> bool:
    """Check digits of international bank account numbers."""
    moved = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


@dataclass(frozen=True)
class Kind:
    """What to look for.  ``needs`` is a character without which there is none."""

    name: str
    pattern: str
    confirm: Callable[[str], bool]
    needs: str = ""
    score: float = 1.0
    context: str = ""


#: Patterns start at the first digit of a run and never give back what they took,
#: so a long run of digits is read once.
KINDS = [
    Kind("email", r"", lambda s: True, "@"),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", lambda s: all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in s.split(".")), "."),
    Kind("card", r"[0-9](?:[ -]?[0-9])++", lambda s: 14 <= len(d := _digits(s)) <= 19 and passes_luhn(d)),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda s: 10 <= len(_digits(s)) <= 15, "+"),
    Kind("iban", r"", lambda s: True, score=0.9, context="iban|account|bank|konto|compte|cuenta"),
    Kind("local_phone", r"(?<![0-9+().-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])", lambda s: True,
         score=0.3, context="phone|call|tel|mobile|fax|telefon|téléphone|teléfono"),
]
_ACCOUNT = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
#: Characters in an account number, by country.
ACCOUNT_CHARS = {country: int(n) for n, countries in (group.split(":") for group in (
    "15:NO 16:BE 18:DK,FK,FO,FI,GL,NL,SD 19:MK,SI 20:AT,BA,EE,KZ,XK,LT,LU,MN 21:HR,LV,LI,CH 22:BH,BG,CR,GE,DE,IE,ME,RS,GB,VA "
    "23:TL,GI,IQ,IL,OM,SO,AE 24:AD,CZ,MD,PK,RO,SA,SK,ES,SE,TN,VG 25:LY,PT,ST 26:IS,TR 27:BI,DJ,FR,GR,IT,MR,MC,SM "
    "28:AL,AZ,BY,CY,DO,SV,GT,HN,HU,LB,NI,PL 29:BR,EG,PS,QA,UA 30:JO,KW,MU,YE 31:MT,SC 32:LC 33:RU").split()) for country in countries.split(",")}
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, found from their ``@`` outwards: a long word without one costs nothing."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            end = domain.end()
        at = text.find("@", max(at + 1, end))


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers, whatever words or numbers follow them.

    A number ends where its country's length is reached; for other countries, at
    the last blank or end where the check digits are right.
    """
    found = _ACCOUNT.search(text)
    while found:
        start, after = found.start(), found.start() + 1
        chars = ACCOUNT_CHARS.get(text[start: start + 2])
        for end in [found.end(), *(k for k in range(found.end() - 1, start, -1) if text[k] == " ")]:
            account = text[start:end].replace(" ", "")
            if (len(account) == chars if chars else len(account) >= 15) and passes_mod97(account):
                yield start, end
                after = end
                break
        found = _ACCOUNT.search(text, after)


def find_spans(text: str) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, score) of each finding, by start and then kind."""
    found = []
    digits = re.search("[0-9]", text)
    for place, kind in enumerate(KINDS):
        if kind.needs not in text or not (digits or kind.name == "email"):
            continue
        search = {"email": _emails, "iban": _accounts}.get(kind.name)
        spans = search(text) if search else (m.span() for m in re.finditer(kind.pattern, text))
        for start, end in spans:
            if not kind.confirm(text[start:end]):
                continue
            score = kind.score
            if kind.context:
                if any(start < other_end and other_start < end for other_start, _, other_end, _ in found):
                    continue
                near = text[max(0, start - CONTEXT_CHARS): start] + " " + text[end: end + CONTEXT_CHARS]
                score += CONTEXT_SCORE * bool(re.search(rf"\b(?:{kind.context})\b", near, re.IGNORECASE))
            if score >= THRESHOLD:
                found.append((start, place, end, min(score, 1.0)))
    return [(KINDS[place].name, start, end, score) for start, place, end, score in sorted(found)]


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of personal data in every whole text.

    Returns ``doc_id`` and ``spans``, an array of (kind, start, end, score) with
    positions in code points, end exclusive, by start and then kind.  A text
    that is NULL, empty or clean has an empty array.  One row per input row;
    other columns of ``docs`` play no part.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "end", "score"), s)) for s in find_spans(text.as_py() or "")]
                     for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, pa.list_(span))], ["doc_id", "spans"])

    return (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
            .mapInArrow(find, f"doc_id {dict(docs.dtypes)[id_col]}, spans array<struct<kind:string,start:int,end:int,score:double>>"))
