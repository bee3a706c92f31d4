"""Personal data replaced by pseudonyms of the same format.

Card and phone numbers, bank accounts, social security numbers, network addresses, dates, e-mail
addresses and values named as secrets are checked for validity and then permuted among the valid values of their
format with a keyed Feistel network. Equal values get equal pseudonyms in every document, so
links between documents stay; different values stay different.
"""

from __future__ import annotations

import datetime
import hashlib
import ipaddress
import re
import secrets
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KEY_SETTING = "spark.matchlake.pseudonym.key"
ROUNDS = 8
_FIRST_DAY = datetime.date(1900, 1, 1)
_DAYS = (datetime.date(2100, 1, 1) - _FIRST_DAY).days
_LETTERS = "abcdefghijklmnopqrstuvwxyz"

# Month names in English, German, French and Spanish.
MONTHS = {
    "en": "January February March April May June July August September October November December".split(),
    "de": "Januar Februar März April Mai Juni Juli August September Oktober November Dezember".split(),
    "fr": "janvier février mars avril mai juin juillet août septembre octobre novembre décembre".split(),
    "es": "enero febrero marzo abril mayo junio julio agosto septiembre octubre noviembre diciembre".split(),
}
# Country codes of one and of two digits; all others have three.
SHORT_CODES = re.compile(r"[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]")

# Alternatives are tried in this order at each place that starts with a digit, + or (.
_NUMBERS = re.compile(
    r"(?<![\w@.+-])(?:"
    r"(?P<iso>\d{4}(?P<dash>[-/])\d{2}(?P=dash)\d{2})"
    r"|(?P<date>\d{1,2}(?P<mark>[./])\d{1,2}(?P=mark)\d{4})"
    r"|(?P<address>\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3})"
    r"|(?P<social>\d{3}-\d{2}-\d{4})"
    r"|(?P<card>\d{13,19}|\d{4}(?P<gap>[ -])\d{4}(?P=gap)\d{4}(?P=gap)\d{1,7}|\d{4}[ -]\d{6}[ -]\d{5})"
    r"|(?P<phone>(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4})"
    r"|(?P<abroad>\+\d{1,4}(?:[ .-]?\(?\d{1,9}\)?){1,6})"
    r")(?![\w@]|[.-]\w)"
)
_MONTH = "|".join(sorted({m for names in MONTHS.values() for m in names}, key=len, reverse=True))
_WRITTEN_DATES = re.compile(
    rf"(?<!\w)(?:(?P<day>\d{{1,2}})(?P<a>\.? (?:de )?)(?P<month>{_MONTH})(?P<b>,? (?:de )?)(?P<year>\d{{4}})"
    rf"|(?P<month2>{_MONTH}) (?P<day2>\d{{1,2}}), (?P<year2>\d{{4}}))(?!\w)",
    re.IGNORECASE,
)
_LONG_ADDRESSES = re.compile(r"(?<![\w:.])(?=(?:[0-9a-f]*:){3})[0-9a-f:]{6,39}(?![\w:.]\w|\w)", re.IGNORECASE)
_SECRETS = re.compile(
    r"(?<![A-Za-z0-9])((?:token|password|passwd|secret|api[_-]?key)[\"']?\s*[=:]\s*[\"']?)([A-Za-z0-9+/_=-]{6,})", re.IGNORECASE
)
_ACCOUNTS = re.compile(r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)")
_EMAILS = re.compile(r"(?<![\w.+%-])[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
NUMBER_KINDS = ("iso", "date", "address", "social", "card", "phone", "abroad")
KINDS = (*NUMBER_KINDS, "account", "email", "long_address", "secret")


def permute(value: int, size: int, key: bytes, valid: Callable[[int], bool] = lambda _: True) -> int:
    """A keyed permutation of the valid numbers below ``size``.

    A Feistel network permutes the numbers of an even count of bits; results outside the
    range are permuted again until one is inside, which keeps the mapping one to one.
    """
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1
    while True:
        left, right = value >> half, value & mask
        for r in range(ROUNDS):
            data = bytes([r]) + right.to_bytes((half + 7) // 8, "big")
            turned = int.from_bytes(hashlib.blake2b(data, key=key, digest_size=min(64, (half + 7) // 8 + 8)).digest(), "big")
            left, right = right, left ^ (turned & mask)
        value = left << half | right
        if value < size and valid(value):
            return value


def luhn_digit(digits: str) -> str:
    """The check digit that card numbers carry after ``digits``."""
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def account_remainder(account: str) -> int:
    """An international bank account number modulo 97; 1 if valid."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97


def _refill(pattern: str, digits: str) -> str:
    """``pattern`` with its letters and digits replaced by ``digits`` in order."""
    new = iter(digits)
    return "".join(next(new) if c.isalnum() else c for c in pattern)


class Pseudonymiser:
    """Replaces the personal data in texts; ``key`` decides the pseudonyms."""

    def __init__(self, key: str):
        self.keys = {k: hashlib.blake2b(f"{k}:{key}".encode(), digest_size=32).digest() for k in KINDS}

    def _day(self, year: str, month: str, day: str) -> datetime.date | None:
        try:
            known = datetime.date(int(year), int(month), int(day))
        except ValueError:
            return None
        # One key for all spellings: a day is linked however it is written.
        at = (known - _FIRST_DAY).days
        return _FIRST_DAY + datetime.timedelta(permute(at, _DAYS, self.keys["date"])) if 0 <= at < _DAYS else None

    def iso(self, text: str) -> str | None:
        day = self._day(text[:4], text[5:7], text[8:])
        return day and day.isoformat().replace("-", text[4])

    def written_date(self, m: re.Match) -> str | None:
        """The new month is named in the language of the old one; where languages share a name, in the first."""
        name = m["month"] or m["month2"]
        names = next(names for names in MONTHS.values() if name.lower() in map(str.lower, names))
        month = [n.lower() for n in names].index(name.lower()) + 1
        if not (new := self._day(m["year"] or m["year2"], str(month), m["day"] or m["day2"])):
            return None
        word = names[new.month - 1]
        word = word.upper() if name.isupper() else word.capitalize() if name[0].isupper() else word.lower()
        return f"{new.day}{m['a']}{word}{m['b']}{new.year}" if m["month"] else f"{word} {new.day}, {new.year}"

    def date(self, text: str) -> str | None:
        """Day first, or month first where only that is a date."""
        mark = "." if "." in text else "/"
        a, b, year = text.split(mark)
        if new := self._day(year, b, a):
            return f"{new.day:02}{mark}{new.month:02}{mark}{new.year}"
        new = self._day(year, a, b)
        return new and f"{new.month:02}{mark}{new.day:02}{mark}{new.year}"

    def address(self, text: str) -> str | None:
        parts = [int(p) for p in text.split(".")]
        if max(parts) > 255:
            return None
        new = permute(int.from_bytes(bytes(parts), "big"), 1 << 32, self.keys["address"])
        return ".".join(map(str, new.to_bytes(4, "big")))

    def social(self, text: str) -> str | None:
        def valid(n: int) -> bool:
            area, group, serial = n // 10**6, n // 10**4 % 100, n % 10**4
            return 0 < area < 900 and area != 666 and group > 0 and serial > 0

        number = int(text.replace("-", ""))
        return _refill(text, f"{permute(number, 10**9, self.keys['social'], valid):09}") if valid(number) else None

    def card(self, text: str) -> str | None:
        """The first digit, which names the network, stays."""
        digits = re.sub(r"\D", "", text)
        if luhn_digit(digits[:-1]) != digits[-1]:
            return None
        width = len(digits) - 2
        body = digits[0] + f"{permute(int(digits[1:-1]), 10**width, self.keys['card']):0{width}}"
        return _refill(text, body + luhn_digit(body))

    def phone(self, text: str) -> str | None:
        """The country code stays. Without punctuation it must have valid area and exchange codes,
        which do not start with 0 or 1; numbers with such codes are permuted among themselves."""

        def coded(n: int) -> bool:
            return n // 10**9 > 1 and n // 10**6 % 10 > 1

        digits = re.sub(r"\D", "", text)
        if text[0] == "+" and digits[0] != "1":
            return self.abroad(text)
        number = int(digits[-10:])
        if text.isdigit() and not coded(number):
            return None
        new = permute(number, 10**10, self.keys["phone"], lambda n: coded(n) == coded(number))
        return _refill(text, f"{digits[:-10]}{new:010}")

    def abroad(self, text: str) -> str | None:
        """A number of 8 to 15 digits with a country code, which stays."""
        digits = re.sub(r"\D", "", text)
        if not 8 <= len(digits) <= 15:
            return None
        code = len(m[0]) if (m := SHORT_CODES.match(digits)) else 3
        width = len(digits) - code
        return _refill(text, f"{digits[:code]}{permute(int(digits[code:]), 10**width, self.keys['abroad']):0{width}}")

    def long_address(self, text: str) -> str | None:
        """A network address of 128 bits, in its shortest form."""
        try:
            known = ipaddress.IPv6Address(text)
        except ValueError:
            return None
        return str(ipaddress.IPv6Address(permute(int(known), 1 << 128, self.keys["long_address"])))

    def secret(self, text: str) -> str:
        """Hexadecimal values stay so; otherwise letters stay letters of their case and digits stay digits."""
        if re.fullmatch("[0-9a-f]+", text):
            return f"{permute(int(text, 16), 16 ** len(text), self.keys['secret']):0{len(text)}x}"
        new = self._characters(text.lower(), "secret")
        return "".join(c.upper() if old.isupper() else c for c, old in zip(new, text))

    def account(self, text: str) -> str | None:
        """Country and the kind of each character stay; the check digits are worked out anew."""
        plain = text.replace(" ", "")
        if account_remainder(plain) != 1:
            return None
        body = self._characters(plain[4:].lower(), "account").upper()
        return _refill(text, f"{plain[:2]}{98 - account_remainder(plain[:2] + '00' + body):02}{body}")

    def _replace_accounts(self, text: str) -> tuple[str, int]:
        """A match may take in words that follow the number, or begin before it: the longest valid part counts."""
        out, done, at, found = [], 0, 0, 0
        while m := _ACCOUNTS.search(text, at):
            end, new = m.end(), None
            while end > m.start() and (new := self.account(text[m.start() : end]) if _ACCOUNTS.fullmatch(text, m.start(), end) else None) is None:
                end = text.rfind(" ", m.start(), end)
            if new is None:
                at = m.start() + 1
            else:
                out += text[done : m.start()], new
                done = at = end
                found += 1
        return "".join(out) + text[done:], found

    def email(self, text: str) -> str | None:
        """The name before the @ changes, letter for letter and digit for digit."""
        name, _, domain = text.partition("@")
        return f"{self._characters(name.lower(), 'email')}@{domain}"

    def _characters(self, text: str, kind: str) -> str:
        sizes = [26 if c in _LETTERS else 10 if c.isdigit() else 1 for c in text]
        value, size = 0, 1
        for c, n in zip(text, sizes):
            value, size = value * n + (int(c, 36) - (10 if n == 26 else 0) if n > 1 else 0), size * n
        value = permute(value, size, self.keys[kind])
        out = []
        for c, n in zip(reversed(text), reversed(sizes)):
            value, digit = divmod(value, n)
            out.append(_LETTERS[digit] if n == 26 else str(digit) if n == 10 else c)
        return "".join(reversed(out))

    def replace(self, text: str) -> tuple[str, int]:
        """The text with its personal data replaced, and how many values that were."""
        found = 0

        def put(kind: str, old: str) -> str:
            nonlocal found
            new = getattr(self, kind)(old)
            found += new is not None
            return old if new is None else new

        def number(m: re.Match) -> str:
            return put(next(k for k in NUMBER_KINDS if m[k] is not None), m[0])

        def written(m: re.Match) -> str:
            nonlocal found
            new = self.written_date(m)
            found += new is not None
            return m[0] if new is None else new

        # Secrets are set aside, so that parts of them are not taken for other values.
        pieces = _SECRETS.split(text)
        if len(pieces) > 1:
            plain, names, values = pieces[::3], pieces[1::3], pieces[2::3]
            parts = [self.replace(p) for p in plain]
            new_text = parts[0][0] + "".join(n + self.secret(v) + p for n, v, (p, _) in zip(names, values, parts[1:]))
            return new_text, len(values) + sum(n for _, n in parts)
        text = _NUMBERS.sub(number, text)
        text = _WRITTEN_DATES.sub(written, text)
        if text.count(":") > 2:
            text = _LONG_ADDRESSES.sub(lambda m: put("long_address", m[0]), text)
        text, accounts = self._replace_accounts(text)
        found += accounts
        if "@" in text:
            text = _EMAILS.sub(lambda m: put("email", m[0]), text)
        return text, found


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced, and ``n_replaced``, which replaces a column of that name.

    All other columns and the order of characters outside the values stay. A NULL text stays
    NULL with 0 replacements. Values that fail their validity check are left as they are.
    """

    @F.arrow_udf("struct<text string, found bigint>")
    def replace(texts: pa.Array) -> pa.Array:
        tool = Pseudonymiser(key)
        rows = [(None, 0) if t is None else tool.replace(t) for t in texts.to_pylist()]
        return pa.StructArray.from_arrays(
            [pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.int64())], names=["text", "found"]
        )

    done = docs.withColumn("_replaced", replace("text"))
    return done.withColumns({"text": F.col("_replaced.text"), "n_replaced": F.col("_replaced.found")}).drop("_replaced")


def session_key(spark: SparkSession) -> str:
    """The secret key from the session's settings.

    Without one the session gets a random key. Pseudonyms are then the same throughout the session, but
    not in the next one; set a key of your own to link documents over several runs.
    """
    if not spark.conf.get(KEY_SETTING, ""):
        spark.conf.set(KEY_SETTING, secrets.token_hex(32))
    return spark.conf.get(KEY_SETTING)


def pseudonym_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The texts of ``documents`` with personal data replaced."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return pseudonymise(docs, session_key(spark))
