"""Personal data replaced by surrogates of the same kind and look.

E-mail addresses, phone, card, bank account and social security numbers and
addresses of the network are permuted under a key: letters stay letters of the same
script and case, digits stay digits, and punctuation, country codes and top-level
domains stay.  The permutation maps
different values of one shape to different values, in every document alike, so
distinctness and coreference hold across the corpus without a lookup table.
Names after a form of address become invented names of the same gender and
script, word by word, also where the document has these words alone.  Numbers
that are grouped like a phone number count as one.  A surrogate that some other
value of its document has, or is, is drawn anew.  Names that stand nowhere after a
form of address are not recognized.
"""

from __future__ import annotations

import hashlib
import ipaddress
import re
import secrets
from collections.abc import Callable
from functools import lru_cache

import pandas as pd
from pyspark.sql import functions as F

EMAIL = re.compile(r"(?<![\w.+%-])[\w.+%-]+@(?:[\w-]+\.)+[^\W\d_]{2,}")
NUMBERS = re.compile(
    r"(?<![\w.])(?:(?P<ip>(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d))"
    r"(?!\.?\d)"
    r"|(?P<card>(?:[3-6]\d{3}|2(?:22[1-9]|2[3-9]\d|[3-6]\d\d|7[01]\d|720))(?:[ -]?\d{4}){2}[ -]?\d{1,7})(?!\w)"
    r"|(?P<phone>(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{3})[ .-]?\d{3}[ .-]\d{4}"
    r"|\+\d{1,3}(?:[ .-]?\d{2,4}){2,5}"
    r"|\+\d{1,3}[ .-]?(?:\(0\) ?)?\d{1,4}(?:[ .-]?\d{2,4}){2,5}"
    # National forms: pairs, an area code with one or two groups, groups of three, 3-2-2.
    r"|(?<!\d\d[ .-])0[1-9](?P<gap>[ .-]?)\d\d(?:(?P=gap)\d\d){3}(?!(?P=gap)\d)"
    r"|(?:\(0[1-9]\d{1,3}\) ?|0[1-9]\d{1,3}[ /-])\d{3,4}(?:[ -]?\d{2,4}){1,2}"
    r"|0[1-9]\d{8,9}|[6-9]\d\d(?:[ -]\d{3}){2}(?![ -]\d)|[6-9]\d\d(?:[ -]\d\d){3}(?![ -]\d)"
    r"|(?:8[ -]?)?(?:\(\d{3,5}\)|\d{3})[ -]?\d{3}-\d\d-\d\d)(?!\w))")
IBAN = re.compile(r"(?<!\w)[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)")
SOCIAL = re.compile(r"(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-])")
IPV6 = re.compile(r"(?<![\w:.])[0-9A-Fa-f:]{7,39}(?![\w:])")
# Forms of address by gender, and those for everyone.
FEMALE = "Mrs Ms Miss Madam Madame Mme Mademoiselle Mlle Frau Señora Sra Señorita Srta Signora Г-жа Госпожа".split()
MALE = "Mr Sir Monsieur Herr Señor Sr Signor Г-н Господин".split()
EITHER = "Dr Prof Professor Доктор".split()
# Offices that follow a form of address but name nobody.
OFFICES = set("president minister speaker chairman chairwoman chancellor ambassador secretary judge mayor "
              "président présidente ministre präsident präsidentin minister kanzler presidente ministro".split())
# Names that are also everyday words: alone, they are taken for the word.
WORDLIKE = set("april august bill christian dawn faith frank grace grant hope hunter joy june mark may "
               "pat rich rose sue summer will young".split())
NAMED = re.compile(r"\b(" + "|".join(FEMALE + MALE + EITHER) + r")(\.?[ \xa0])"
                   r"([^\W\d_]+(?:[ -](?!(?:" + "|".join(FEMALE + MALE + EITHER) + r")\b)"
                   r"(?=[^\W\d_a-zà-öø-ÿа-я])[^\W\d_]+){0,2})")
WORD = re.compile(r"(?<!\w)[^\W\d_]+(?!\w)")
DIGITS, LATIN, CYRILLIC = "0123456789", "abcdefghijklmnopqrstuvwxyz", "абвгдежзиклмнопрстуфхцчшэюя"
VOWELS = {LATIN: "aeiou", CYRILLIC: "аеиоу"}


def _permute(value: int, size: int, key: bytes, tweak: str) -> int:
    """A keyed permutation of 0..size-1: Feistel rounds, again while out of range."""
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1
    while True:
        left, right = value >> half, value & mask
        for step in range(6):
            told = hashlib.blake2b(f"{tweak}|{step}|{right}".encode(), key=key, digest_size=32)
            left, right = right, left ^ (int.from_bytes(told.digest()) & mask)
        value = left << half | right
        if value < size:
            return value


@lru_cache(maxsize=4096)
def _alphabet(c: str) -> str:
    """The lower-case letters or digits that may stand for ``c``; none for other characters."""
    for known in (DIGITS, LATIN, CYRILLIC):
        if c in known:
            return known
    if not c.isalpha():
        return ""
    start = ord(c) & ~127  # letters of one script lie together
    return "".join(x for x in map(chr, range(start, start + 128)) if x.isalpha() and x == x.lower())


def scramble(text: str, key: bytes, tweak: str) -> str:
    """Another text of the same shape; different texts stay different."""
    sets = [_alphabet(c.lower()) if len(c.lower()) == 1 else "" for c in text]
    value, size = 0, 1
    for c, letters in zip(text, sets):
        if letters:
            value, size = value * len(letters) + letters.index(c.lower()), size * len(letters)
    if size == 1:
        return text
    value, out = _permute(value, size, key, tweak), []
    for c, letters in zip(reversed(text), reversed(sets)):
        if letters:
            value, k = divmod(value, len(letters))
            large = letters[k].upper()
            c = large if c.isupper() and len(large) == 1 else letters[k]
        out.append(c)
    return "".join(reversed(out))


def _with_digits(shape: str, digits: str) -> str:
    """The digits put into the places that ``shape`` has digits in."""
    left = iter(digits)
    return "".join(next(left) if c in DIGITS else c for c in shape)


def _checksum(body: str) -> int:
    """The check digit that card numbers carry."""
    doubled = [int(c) * (2 - i % 2) for i, c in enumerate(reversed(body))]
    return -sum(d // 10 + d % 10 for d in doubled) % 10


def email_surrogate(value: str, key: bytes) -> str:
    local, _, host = value.lower().rpartition("@")
    name, _, top = host.rpartition(".")
    return f"{scramble(local, key, host)}@{scramble(name, key, top)}.{top}"


def card_surrogate(value: str, key: bytes) -> str:
    """Keeps the issuer's first digit, or four after a 2, and whether the check digit is right."""
    digits = re.sub(r"\D", "", value)
    issuer = digits[:4 if digits[0] == "2" else 1]
    body = issuer + scramble(digits[len(issuer):-1], key, "card" + issuer)
    check = (int(digits[-1]) - _checksum(digits[:-1]) + _checksum(body)) % 10
    return _with_digits(value, f"{body}{check}")


def phone_surrogate(value: str, key: bytes) -> str:
    """Keeps the country code or a leading 0; the same number in another notation gets the same digits."""
    digits = re.sub(r"\D", "", value)
    kept = max(len(digits) - 10, len(re.match(r"\+?(\d*)", value)[1]) if value[0] == "+" else digits[0] == "0")
    kept = min(kept, 3, len(digits) - 4)
    return _with_digits(value, digits[:kept] + scramble(digits[kept:], key, "phone"))


def _remainder(account: str) -> int:
    """What an account number leaves by 97 with its first four characters put last; 1 if it is right."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97


def iban_surrogate(value: str, key: bytes) -> str:
    """Keeps the country; the check digits fit."""
    plain = value.replace(" ", "")
    body = scramble(plain[4:], key, "iban" + plain[:2])
    left = iter(f"{plain[:2]}{98 - _remainder(plain[:2] + '00' + body):02}{body}")
    return "".join(c if c == " " else next(left) for c in value)


def social_surrogate(value: str, key: bytes) -> str:
    return scramble(value, key, "social")


def ipv6_surrogate(value: str, key: bytes) -> str:
    return str(ipaddress.IPv6Address(_permute(int(ipaddress.IPv6Address(value)), 1 << 128, key, "ipv6")))


def _is_ipv6(value: str) -> bool:
    try:
        return bool(ipaddress.IPv6Address(value)) and any(c in DIGITS for c in value)
    except ValueError:
        return False


def ip_surrogate(value: str, key: bytes) -> str:
    number = int.from_bytes(bytes(map(int, value.split("."))))
    return ".".join(map(str, _permute(number, 1 << 32, key, "ip").to_bytes(4)))


def name_surrogate(word: str, key: bytes, kind: str) -> str:
    """A word in the same script; women's first names end in a, men's in a consonant."""
    letters = CYRILLIC if any("Ѐ" <= c <= "ӿ" for c in word) else LATIN
    vowels = VOWELS[letters]
    hard = [c for c in letters if c not in vowels]
    told = hashlib.blake2b(f"name|{word.lower()}".encode(), key=key).digest()
    made = "".join(hard[told[2 * i] % len(hard)] + vowels[told[2 * i + 1] % len(vowels)]
                   for i in range(4))
    if kind != "name":
        made = made[:-1] + (vowels[0] if kind == "woman" else vowels[1] + hard[told[9] % len(hard)])
    return made.capitalize()


def name_words(text: str) -> list[tuple[int, int, str, str]]:
    """(begin, end, word, kind) of each word of a name, wherever the text has it.

    ``kind`` is woman or man for first names, else name.  Words of one letter or
    in lower case count only right after a form of address.
    """
    spans, kinds = {}, {}
    for m in NAMED.finditer(text):
        words = [w for w in WORD.finditer(text, *m.span(3)) if w[0].lower() not in OFFICES]
        for word in words:
            spans[word.start()] = word
        if len(words) > 1 and m[1] not in EITHER:
            kinds.setdefault(words[0][0].lower(), "woman" if m[1] in FEMALE else "man")
    if not spans:
        return []
    known = {w[0].lower() for w in spans.values() if len(w[0]) > 1 and not w[0][0].islower()}
    before = None
    for word in WORD.finditer(text):
        if word[0].lower() in known and not word[0][0].islower():
            beside = before is not None and word.start() == before.end() + 1
            if word[0].lower() not in WORDLIKE:
                spans[word.start()] = word
                if beside:  # "Will Smith", though not "Will it"
                    spans[before.start()] = before
            before = word
    return [(*w.span(), w[0], kinds.get(w[0].lower(), "name")) for w in spans.values()]


def replace_personal_data(text: str | None, key: bytes) -> str | None:
    """The text with a surrogate for each entity; null stays null."""
    if not text:
        return text
    found: list[tuple[int, int, str, str, Callable[[str], str]]] = []
    if "@" in text:
        found += [(*m.span(), m[0], "email", lambda v: email_surrogate(v, key))
                  for m in EMAIL.finditer(text)]
    found += [(*m.span(), m[0], "iban", lambda v: iban_surrogate(v, key))
              for m in IBAN.finditer(text) if _remainder(m[0].replace(" ", "")) == 1]
    found += [(*m.span(), m[0], "social", lambda v: social_surrogate(v, key)) for m in SOCIAL.finditer(text)]
    found += [(*m.span(), m[0], "ipv6", lambda v: ipv6_surrogate(v, key))
              for m in IPV6.finditer(text) if _is_ipv6(m[0])]
    makers = {"ip": ip_surrogate, "card": card_surrogate, "phone": phone_surrogate}
    found += [(*m.span(), m[0], m.lastgroup, lambda v, f=makers[m.lastgroup]: f(v, key))
              for m in NUMBERS.finditer(text)]
    found += [(begin, end, word, "name", lambda v, k=kind: name_surrogate(v, key, k))
              for begin, end, word, kind in name_words(text)]
    if not found:
        return text
    originals, drawn, taken = {v.lower() for _, _, v, *_ in found}, {}, set()
    out, done = [], 0
    for begin, end, value, kind, make in sorted(found, key=lambda x: (x[0], -x[1])):
        if begin < done:  # inside an entity that is replaced already
            continue
        entity = kind, value.lower()
        if entity not in drawn:
            new = make(value)
            for _ in range(100):  # a one-digit shape may have no free value
                if new.lower() not in originals and new not in taken:
                    break
                new = make(new)
            drawn[entity] = new
            taken.add(new)
        out += [text[done:begin], drawn[entity]]
        done = end
    return "".join(out) + text[done:]


def surrogate_column(text, key: str | None = None):
    """A column of texts without personal data.

    The key decides all surrogates: keep it secret, and give the same one to have
    the same surrogates in other runs.  Without one, a random key is drawn.
    """
    secret = hashlib.blake2b((key or secrets.token_hex(32)).encode(), digest_size=32).digest()

    @F.pandas_udf("string")
    def replaced(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: replace_personal_data(t, secret), na_action="ignore")

    return replaced(text)
