"""Replace personal numbers and dates with pseudonyms of the same format.

A keyed Feistel network permutes all values of one format among themselves.
Equal values get equal pseudonyms in every document, different ones stay
different, a card number keeps a right check digit and a date stays a date.  Whoever holds the key can
undo it; nobody needs a table of replacements.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import re
import unicodedata
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from geointake.sources.tables import read_table

ROUNDS = 8
KEY_CONF = "geointake.pseudonym.key"
FIRST_DAY, LAST_DAY = dt.date(1900, 1, 1).toordinal(), dt.date(2099, 12, 31).toordinal()

PATTERN = re.compile(
    r"(?P<email>(?<![\w.+-])[\w.+-]+@(?=[\w-]+(?:\.[\w-]+)+))"
    r"|(?P<secret>(?<![0-9A-Za-z])(?=[a-fA-F]*[0-9])[0-9a-f]{24,128}(?![0-9A-Za-z])|(?<![0-9A-Za-z])(?=[A-F]*[0-9])[0-9A-F]{24,128}(?![0-9A-Za-z]))"
    r"|(?P<ip>(?<![\w.])(?:25[0-5]|2[0-4]\d|1?\d?\d)(?:\.(?:25[0-5]|2[0-4]\d|1?\d?\d)){3}(?!\w|\.\d))"
    r"|(?P<iso>(?<![\w-])(?:19|20)\d\d-(?:0\d|1[0-2])-[0-3]\d(?=T\d\d:?\d\d|(?![\w-])))"
    r"|(?P<slash>(?<![\w/])[0-3]?\d/[0-3]?\d/(?:19|20)\d\d(?![\w/]))"
    r"|(?P<dotted>(?<![\w.])[0-3]?\d\.[01]?\d\.(?:19|20)\d\d(?!\w|\.\d))"
    r"|(?P<ssn>(?<![\w-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\w-]))"
    r"|(?P<card>(?<![\w.])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?!\w))"
    # A phone number shows itself by a plus, an area code in brackets or a word before it.
    r"|(?P<phone>(?<!\w)\+\d{1,3}(?:[ .-]?\(\d{1,5}\))?(?:[ .-]?\d{2,12}){1,5}(?!\w)|(?<![\w.])\(\d{2,5}\) ?\d{3,4}(?:[ .-]\d{3,4})?(?![\w-])"
    r"|(?:(?<=[Tt]el\. )|(?<=[Tt]el: )|(?<=[Pp]hone )|(?<=[Pp]hone: ))\d{2,5}(?:[ ./-]\d{2,8}){1,4}(?!\w))"
)
# Its check digits tell an account number from other text, and where it ends.
IBAN = re.compile(r"(?<!\w)(?![0-9A-F]{24})[A-Z]{2}\d\d(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{1,3})?(?!\w)")
# Every pattern needs an at sign, two digits in reach of each other or a long hexadecimal word.
CANDIDATE = r"@|[0-9][0-9a-fA-F. ()/-]{0,3}[0-9]|[0-9a-fA-F]{24}"
LEAST_PHONE = 7  # digits


@lru_cache(1 << 12)
def alphabet(letter: str) -> str:
    """The letters that may stand for one outside ASCII: its neighbours of the same case in the script's table."""
    first = ord(letter) & ~31
    kind = unicodedata.category(letter)
    return "".join(chr(i) for i in range(first, first + 32) if unicodedata.category(chr(i)) == kind)


class Permutation:
    """A keyed permutation of 0 to n - 1 without fixed points (for n > 1)."""

    def __init__(self, key: bytes, n: int, name: str):
        self.key, self.n, self.name = key, n, name.encode()
        self.half = max(1, ((n - 1).bit_length() + 1) // 2)

    def _round(self, number: int, value: int) -> int:
        text = b"%s|%d|%d|%d" % (self.name, self.n, number, value)
        return int.from_bytes(hmac.digest(self.key, text, "sha256"), "big") & ((1 << self.half) - 1)

    def _walk(self, value: int, rounds: range) -> int:
        while True:  # leaves the range at most a few times, then comes back
            left, right = value >> self.half, value & ((1 << self.half) - 1)
            for r in rounds:
                if rounds.step > 0:
                    left, right = right, left ^ self._round(r, right)
                else:
                    left, right = right ^ self._round(r, left), left
            value = left << self.half | right
            if value < self.n:
                return value

    def __call__(self, value: int, back: bool = False) -> int:
        """Forth or back.  A step of one between two Feistel passes rules out fixed points."""
        there = self._walk(value, range(ROUNDS))
        return self._walk((there + (-1 if back else 1)) % self.n, range(ROUNDS - 1, -1, -1))


def luhn_digit(digits: str) -> str:
    """The check digit that follows ``digits`` on a payment card."""
    total = sum(sum(divmod(2 * int(d), 10)) if i % 2 == 0 else int(d) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def iban_digits(country: str, body: str) -> str:
    """The check digits of an international account number."""
    return f"{98 - int(''.join(str(int(x, 36)) for x in f'{body}{country}00')) % 97:02}"


@lru_cache(1)
def late_days() -> list[int]:
    """All days after the 12th of their month."""
    return [day for day in range(FIRST_DAY, LAST_DAY + 1) if dt.date.fromordinal(day).day > 12]


def iban_at_start(text: str) -> str:
    """The longest run of whole words at the start of ``text`` that is an account number, or nothing."""
    for end in (len(text), *(i for i in range(len(text) - 1, 0, -1) if text[i] == " ")):
        plain = text[:end].replace(" ", "")
        if 15 <= len(plain) <= 34 and iban_digits(plain[:2], plain[4:]) == plain[2:4]:
            return text[:end]
    return ""


class Pseudonyms:
    """Rewrites texts; ``back`` undoes it with the same key."""

    def __init__(self, key: bytes, back: bool = False):
        self.key, self.back = key, back
        self.value = lru_cache(1 << 16)(self._value)

    def _permute(self, kind: str, value: int, n: int) -> int:
        return Permutation(self.key, n, kind)(value, self.back)

    def _number(self, kind: str, digits: str) -> str:
        return str(self._permute(kind, int(digits), 10 ** len(digits))).zfill(len(digits))

    def _refill(self, kind: str, text: str, classes: tuple[str, ...]) -> str:
        """Permute all characters of the given classes together, each within its class."""
        sizes = [next((c for c in classes if x in c), x if x.isascii() or not x.isalpha() else alphabet(x)) for x in text]
        number, n = 0, 1
        for x, c in zip(text, sizes):
            number, n = number * len(c) + c.index(x), n * len(c)
        if n == 1:
            return text
        number, out = self._permute(f"{kind} {''.join(str(len(c)) for c in sizes)}", number, n), []
        for c in reversed(sizes):
            number, i = divmod(number, len(c))
            out.append(c[i])
        return "".join(reversed(out))

    def _date(self, year: int, month: int, day: int) -> dt.date | None:
        try:
            at = dt.date(year, month, day).toordinal() - FIRST_DAY
        except ValueError:
            return None
        return dt.date.fromordinal(FIRST_DAY + self._permute("date", at, LAST_DAY - FIRST_DAY + 1))

    def _month_first(self, year: int, month: int, day: int) -> str | None:
        """Only a day after the 12th shows that the month comes first, so its pseudonym has one, too."""
        days = late_days()
        try:
            at = bisect_left(days, dt.date(year, month, day).toordinal())
        except ValueError:
            return None
        date = dt.date.fromordinal(days[self._permute("month first", at, len(days))])
        return f"{date.month:02}/{date.day:02}/{date.year}"

    def _iban(self, text: str) -> str:
        """Another account number of the same country and form."""
        plain = text.replace(" ", "")
        body = self._refill("iban " + plain[:2], plain[4:], ("0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
        refill = iter(plain[:2] + iban_digits(plain[:2], body) + body)
        return re.sub(r"\S", lambda _: next(refill), text)

    def _value(self, kind: str, text: str) -> str:
        digits = re.sub(r"\D", "", text)
        if kind == "email":
            return self._refill(kind, text, ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"))
        if kind == "secret":
            return self._refill(kind, text, ("0123456789" + ("ABCDEF" if text.isupper() else "abcdef"),))
        if kind == "ip":
            value = self._permute(kind, int.from_bytes(bytes(map(int, text.split("."))), "big"), 1 << 32)
            return ".".join(map(str, value.to_bytes(4, "big")))
        if kind == "iso":
            date = self._date(*map(int, text.split("-")))
            return date.isoformat() if date else text
        if kind in ("slash", "dotted"):
            mark = "/" if kind == "slash" else "."
            day, month, year = map(int, text.split(mark))
            if kind == "slash" and month > 12:
                return self._month_first(year, day, month) or text
            date = self._date(year, month, day)
            return f"{date.day:02}{mark}{date.month:02}{mark}{date.year}" if date else text
        if kind == "iban":
            return self._iban(text)
        if kind == "ssn":  # area 001 to 899 without 666, group 01 to 99, serial 0001 to 9999
            area, group, serial = map(int, text.split("-"))
            value = self._permute(kind, ((area - 1 - (area > 666)) * 99 + group - 1) * 9999 + serial - 1, 898 * 99 * 9999)
            area, group, serial = value // 9999 // 99 + 1, value // 9999 % 99 + 1, value % 9999 + 1
            return f"{area + (area >= 666):03}-{group:02}-{serial:04}"
        if kind == "card" and luhn_digit(digits[:-1]) == digits[-1]:
            body = self._number("card", digits[:-1])
            digits = body + luhn_digit(body)
        elif kind == "card" or len(digits) < LEAST_PHONE:
            return text
        else:  # a phone number keeps its country code
            country = re.match(r"\+\d{1,3}(?=[ .(-])|\+\d", text)
            code = re.sub(r"\D", "", country[0]) if country else ""
            digits = code + self._number(kind, digits[len(code):])
        refill = iter(digits)
        return re.sub(r"\d", lambda _: next(refill), text)

    def __call__(self, text: str) -> str:
        out, at = [], 0
        for found in IBAN.finditer(text):
            if account := iban_at_start(found[0]):
                out += [self._others(text[at : found.start()]), self.value("iban", account)]
                at = found.start() + len(account)
        return "".join([*out, self._others(text[at:])])

    def _others(self, text: str) -> str:
        return PATTERN.sub(lambda m: self.value(m.lastgroup, m[0]), text)


def pseudonym_key(spark: SparkSession) -> bytes:
    """The deployment's secret from ``geointake.pseudonym.key``; a fixed one where none is set."""
    return hashlib.sha256(spark.conf.get(KEY_CONF, "geointake").encode()).digest()


def pseudonymize(documents: DataFrame, key: bytes, text: str = "text", back: bool = False) -> DataFrame:
    """``documents`` with personal data in ``text`` replaced; rows, order of columns and all else stay.

    Found are e-mail addresses (the part before the at sign changes), IPv4 addresses,
    dates from 1900 to 2099 (2024-02-29, also before a time, 29/02/2024, 02/29/2024 and 29.02.2024), IBANs, US social security numbers, card numbers of 13 to
    19 digits, phone numbers and hexadecimal secrets of 24 digits and more.  Impossible dates, long numbers with a wrong
    check digit, groups of digits without the sign of a phone number and
    texts without such data stay as they are, nulls stay null.  ``n_chars`` stays right but for
    IP addresses and one-digit days, whose pseudonyms may be longer; it is updated if the table has it.
    """
    at = documents.columns.index(text)
    sizes = documents.columns.index("n_chars") if "n_chars" in documents.columns else None

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rewrite = Pseudonyms(key, back)
        for batch in batches:
            column = batch.column(at)
            hits = np.flatnonzero(pc.fill_null(pc.match_substring_regex(column, CANDIDATE), False).to_numpy(zero_copy_only=False))
            old = column.take(pa.array(hits)).to_pylist()
            new = [rewrite(x) for x in old]
            changed = [i for i, (a, b) in enumerate(zip(old, new)) if a != b]
            if changed:
                mask = np.zeros(batch.num_rows, bool)
                mask[hits[changed]] = True
                columns = batch.columns
                columns[at] = pc.replace_with_mask(column, pa.array(mask), pa.array([new[i] for i in changed], column.type))
                if sizes is not None:
                    kind = columns[sizes].type
                    columns[sizes] = pc.replace_with_mask(
                        columns[sizes], pa.array(mask), pa.array([len(new[i]) for i in changed]).cast(kind))
                batch = pa.record_batch(columns, schema=batch.schema)
            yield batch

    return documents.mapInArrow(replace, documents.schema)


def pseudonymous_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return pseudonymize(read_table(spark, data_dir, "documents"), pseudonym_key(spark))
