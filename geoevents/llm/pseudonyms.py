"""Format-preserving pseudonyms for personal numbers, dates and addresses.

A validated value is counted within all values of its format and moved to
another one by a keyed Feistel network.  That is a permutation: equal values
get equal pseudonyms in every document, and different ones stay different.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import ipaddress
import math
import re
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from geoevents.llm.frames import annotate

ROUNDS = 8
FIRST_DAY, LAST_DAY = dt.date(1900, 1, 1).toordinal(), dt.date(2099, 12, 31).toordinal()
LETTERS = "abcdefghijklmnopqrstuvwxyz"

#: How values of each format are written; the first format in which a place is valid counts.
PATTERNS = {
    "account": r"(?<!\w)[A-Z]{2}\d{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)(?!\w)",
    "address6": r"(?<![\w:.])(?=[A-Fa-f:]*\d)[0-9A-Fa-f]{0,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:]|\.\d)",
    "address": r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?!\w|\.\d)",
    "date": r"(?<![\w./-])(?:\d{4}(?P<s>[-/.])\d{1,2}(?P=s)\d{1,2}|\d{1,2}(?P<t>[-/.])\d{1,2}(?P=t)\d{4})(?!\w|[-/.]\d| \d{1,2}:\d\d)",
    "social": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "card": r"(?<![\w.-])(?:\d{12,19}|\d{4}(?P<u>[ -])(?:\d{4}(?P=u)\d{4}(?P=u)\d{1,7}|\d{6}(?P=u)\d{4,5}))(?!\w|[.-]\d)",
    "phone": r"(?<![\w.+-])(?:(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+\d(?:[ .-]?\(?\d\)?){7,14}"
             r"|\(?0[1-9]\d{0,3}\)?[ .-]?\d{2,4}(?:[ .-]\d{2,4}){1,3})(?!\w|[.-]\d)",
}
RULES = {kind: re.compile(pattern) for kind, pattern in PATTERNS.items()}
#: Where a value of any format may begin.
BEGIN = re.compile(r"(?<!\w)(?:[+(]?\d|::|[A-Z]{2}\d\d|[A-Fa-f][0-9A-Fa-f]{0,3}:)")
EMAIL = re.compile(r"(?<![\w.+-])[A-Za-z0-9][A-Za-z0-9._%+-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}")

#: Card numbers by their issuers' first digits and lengths.
CARDS = re.compile(
    r"4\d{12}(?:\d{3}){0,2}|5[1-5]\d{14}|(?:222[1-9]|22[3-9]\d|2[3-6]\d\d|27[01]\d|2720)\d{12}|3[47]\d{13}"
    r"|3(?:0[0-5]|[68]\d)\d{11}|35(?:2[89]|[3-8]\d)\d{12}|6(?:011|4[4-9]\d|5\d\d)\d{12}|62\d{14,17}"
    r"|(?:5018|5020|5038|5893|6304|6759|676[1-3])\d{8,15}")
#: Country codes of telephone numbers; all others have three digits.
COUNTRY = re.compile(r"1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}")


def permute(value: int, size: int, key: bytes, kind: str) -> int:
    """Another number below ``size``, by a keyed permutation of them all."""
    if size < 2:
        return value
    a = math.isqrt(size - 1) + 1
    b = -(-size // a)
    while True:
        left, right = divmod(value, b)
        for i in range(ROUNDS):
            told = f"{kind}:{size}:{i}:{right if i % 2 == 0 else left}".encode()
            mixed = int.from_bytes(hashlib.blake2b(told, key=key[:64], digest_size=16).digest())
            if i % 2 == 0:
                left = (left + mixed) % a
            else:
                right = (right + mixed) % b
        value = left * b + right
        if value < size:
            return value


def refill(text: str, digits: str) -> str:
    """The text with its digits replaced in order."""
    rest = iter(digits)
    return "".join(next(rest) if c.isdigit() else c for c in text)


def check_digit(digits: str) -> int:
    """The last digit that makes the number valid (Luhn)."""
    total = sum(int(c) if i % 2 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits)))
    return -total % 10


def card(text: str, key: bytes) -> str | None:
    """The issuer's four digits stay."""
    digits = re.sub(r"\D", "", text)
    if not CARDS.fullmatch(digits) or check_digit(digits[:-1]) != int(digits[-1]):
        return None
    size = len(digits) - 5
    body = digits[:4] + f"{permute(int(digits[4:-1]), 10 ** size, key, 'card' + digits[:4]):0{size}d}"
    return refill(text, body + str(check_digit(body)))


def phone(text: str, key: bytes) -> str | None:
    """The country code or the leading zero stays; North American area and exchange codes begin with 2 to 9."""
    digits = re.sub(r"\D", "", text)
    if text[0] == "+":
        code = COUNTRY.match(digits)[0]
    else:
        code = "0" if digits[0] == "0" else "1" if len(digits) == 11 else ""
    own = digits[len(code):]
    if code in ("", "1"):
        if len(own) != 10 or own[0] < "2" or own[3] < "2":
            return None
        area, exchange, line = int(own[:3]) - 200, int(own[3:6]) - 200, int(own[6:])
        rest, line = divmod(permute((area * 800 + exchange) * 10_000 + line, 800 * 800 * 10_000, key, "phone"), 10_000)
        return refill(text, f"{code}{rest // 800 + 200}{rest % 800 + 200}{line:04d}")
    if not (9 <= len(digits) <= 11 if code == "0" else 8 <= len(digits) <= 15):
        return None
    tens = 10 ** (len(own) - 1)
    low, size = (0, tens) if own[0] == "0" else (tens, 9 * tens)  # whether it begins with a zero stays
    return refill(text, f"{code}{low + permute(int(own) - low, size, key, f'phone{code}:'):0{len(own)}d}")


def remainder(account: str) -> int:
    """Remainder by 97 of an account number, letters counted from 10; 1 if it is valid."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97


def account(text: str, key: bytes) -> str | None:
    """International account numbers: country and letters stay; words after the number are no part of it."""
    for end in reversed([*(m.start() for m in re.finditer(" ", text)), len(text)]):
        plain = text[:end].replace(" ", "")
        if len(plain) >= 15 and remainder(plain) == 1:
            digits = re.sub(r"\D", "", plain[4:])
            new = f"{permute(int(digits), 10 ** len(digits), key, 'account' + plain[:2]):0{len(digits)}d}" if digits else ""
            check = 98 - remainder(plain[:2] + "00" + refill(plain[4:], new))
            return refill(text[:end], f"{check:02d}{new}") + text[end:]
    return None


def address6(text: str, key: bytes) -> str | None:
    try:
        value = int(ipaddress.IPv6Address(text))
    except ValueError:
        return None
    return str(ipaddress.IPv6Address(permute(value, 1 << 128, key, "address6")))


def address(text: str, key: bytes) -> str | None:
    parts = [int(x) for x in text.split(".")]
    if max(parts) > 255:
        return None
    new = permute(int.from_bytes(bytes(parts)), 1 << 32, key, "address")
    return ".".join(map(str, new.to_bytes(4)))


def social(text: str, key: bytes) -> str | None:
    """Area 000, 666 and from 900, group 00 and serial 0000 are never issued."""
    area, group, serial = map(int, text.split("-"))
    areas = [a for a in range(1, 900) if a != 666]
    if area not in areas or not group or not serial:
        return None
    place = (areas.index(area) * 99 + group - 1) * 9999 + serial - 1
    rest, serial = divmod(permute(place, len(areas) * 99 * 9999, key, "social"), 9999)
    return f"{areas[rest // 99]:03d}-{rest % 99 + 1:02d}-{serial + 1:04d}"


def date(text: str, key: bytes) -> str | None:
    """Day before month unless only the other order is a date."""
    mark = re.search(r"\D", text)[0]
    parts = text.split(mark)
    orders = [(0, 1, 2)] if len(parts[0]) == 4 else [(2, 1, 0), (2, 0, 1)]
    for y, m, d in orders:
        try:
            day = dt.date(int(parts[y]), int(parts[m]), int(parts[d])).toordinal()
        except ValueError:
            continue
        if FIRST_DAY <= day <= LAST_DAY:
            new = dt.date.fromordinal(FIRST_DAY + permute(day - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, key, "date"))
            made = {y: f"{new.year:04d}", m: f"{new.month:02d}", d: f"{new.day:02d}"}
            return mark.join(made[i] for i in range(3))
    return None


def email(text: str, key: bytes) -> str:
    """Letters and digits of the name move within their kind; case, marks and the domain stay."""
    name, domain = text.split("@")
    low = name.lower()
    sizes = [26 if c in LETTERS else 10 if c.isdigit() else 1 for c in low]
    value = 0
    for c, n in zip(low, sizes):
        value = value * n + (LETTERS.index(c) if n == 26 else int(c) if n == 10 else 0)
    value = permute(value, math.prod(sizes), key, "email" + "".join("a0-"[(n < 26) + (n < 10)] for n in sizes))
    out = []
    for c, n in zip(reversed(name), reversed(sizes)):
        value, k = divmod(value, n)
        new = LETTERS[k] if n == 26 else str(k) if n == 10 else c
        out.append(new.upper() if c.isupper() else new)
    return "".join(reversed(out)) + "@" + domain


#: The pseudonym of a value in each format, or None if it is not valid there.
FORMATS: dict[str, Callable[[str, bytes], str | None]] = {
    "account": account, "address6": address6, "address": address, "date": date, "social": social, "card": card,
    "phone": phone}


def pseudonymised(text: str, key: bytes) -> tuple[str, int]:
    """The text with pseudonyms, and how many values were replaced."""
    count = 0
    if "@" in text:
        text, count = EMAIL.subn(lambda m: email(m[0], key), text)
    out, done, at = [], 0, 0
    while begin := BEGIN.search(text, at):
        at = begin.start() + 1
        for kind, rule in RULES.items():
            found = rule.match(text, begin.start())
            if found and (new := FORMATS[kind](found[0], key)) is not None:
                out += text[done:found.start()], new
                done = at = found.end()
                count += 1
                break
    return "".join(out) + text[done:], count


def pseudonymise(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace personal values in ``text`` by pseudonyms and add ``n_replaced``.

    Covered are e-mail and internet addresses, dates from 1900 to 2099,
    card, account, phone and social security numbers, if they are valid in
    their format: check digits, issuers and numbering plans are tested.
    Dates with a time of day are time stamps and stay.  A null text stays null.  Whoever holds the key can undo
    the replacement, so it must be kept apart from the data.
    """
    fields = [T.StructField("text", T.StringType()), T.StructField("n_replaced", T.LongType())]

    def start():
        def compute(texts: pa.Array) -> list[pa.Array]:
            made = [(None, 0) if t is None else pseudonymised(t, key) for t in texts.to_pylist()]
            return [pa.array([t for t, _ in made], pa.string()), pa.array([n for _, n in made], pa.int64())]

        return compute

    return annotate(docs, "text", fields, start)
