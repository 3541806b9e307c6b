"""Format-preserving pseudonyms for personal data in texts.

Card and bank account numbers, phone and social security numbers, network and mail
addresses, dates, access keys and hexadecimal secrets are replaced by others of the same form: a keyed Feistel network
permutes all values of a format, so that equal values get equal pseudonyms in every
document and different values stay different.  Card and account numbers keep valid check digits,
network addresses their range, and dates stay dates.  A phone number's digits change
alike with and without its country code.  A date written month first may get the same
pseudonym as one written day first, as nothing tells such dates apart.  Numbers that only look like one of
these (a wrong check digit, a 13th month) aren't touched.  It is all column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
CARD = r"\d(?:[ -]?\d){12,18}"
PHONE = r"\+\d{1,3}[ -]?\(?\d{3}\)?[ -]?\d{3}[ -]?\d{4}"
#: National forms: (212) 555-0100 and the like, and numbers of 9 to 11 digits in groups that start with a trunk zero.
NATIONAL = (
    r"(?:(?:1[ .-]?)?(?:\([2-9]\d{2}\)[ .-]?|[2-9]\d{2}[ .-])[2-9]\d{2}[ .-]\d{4}"
    r"|(?=\(?\d(?:[ ()/-]{0,2}\d){8,10}(?![ /-]?\d))(?:\(0[1-9]\d{0,3}\) ?|0[1-9]\d{0,3}[ /-])\d{2,8}(?:[ -]\d{2,4}){0,3}(?![ /-]?\d))"
)
SOCIAL = r"\d{3}-\d{2}-\d{4}"
NETWORK = r"\d{1,3}(?:\.\d{1,3}){3}"
#: Addresses of eight groups, or with groups left out after a first one of four digits.
NETWORK_6 = r"(?:[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){7}|[0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{1,4}){0,5}:(?::[0-9A-Fa-f]{1,4}){1,6})"
DATE = r"\d{4}-\d{2}-\d{2}"
NUMERIC = r"\d{2}[/.]\d{2}[/.]\d{4}"
#: Dates with a second number that can't be a month are read as month, day, year; others as day, month, year.
MONTH_FIRST = r"\d{2}/(?:1[3-9]|[23]\d)/\d{4}"
SECRET = r"(?:[0-9a-f]{32,128}|[0-9A-F]{32,128})"
ACCESS_KEY = "(?:AKIA|ASIA)[0-9A-Z]{16}"
#: Bank accounts: in one piece, or in groups of four, where only the first may hold letters.
ACCOUNT = r"[A-Z]{2}\d{2}(?:[A-Z0-9]{11,30}| [A-Z0-9]{4}(?: \d{4}){1,6}(?: \d{1,3})?)"
MONTHS = "January|February|March|April|May|June|July|August|September|October|November|December"
WORDED = rf"\d{{1,2}} (?:{MONTHS}) \d{{4}}"
MAIL = r"[\p{L}\p{N}._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
_NUMBERS = "|".join([ACCESS_KEY, ACCOUNT, NETWORK_6, WORDED, DATE, NUMERIC, SOCIAL, NETWORK, SECRET, NATIONAL, CARD])
#: A date may be followed by a time, as in 2020-01-31T10:00.
FOUND = (
    rf"(?<![\p{{L}}\p{{N}}._%+-]){MAIL}"
    rf"|(?<![A-Za-z0-9]|\d[._%+-])(?:{DATE}(?=T\d{{2}}:\d{{2}})|(?:{_NUMBERS})(?![A-Za-z0-9]|[.-]\d))|{PHONE}(?!\d)"
)
#: Dates are permuted among the 280 * 280 days from this one on, up to August 2104.
FIRST_DAY = "1890-01-01"
SIDE = 280


def _noise(key: str, round_no: Column, other: Column) -> Column:
    return F.sha2(F.concat_ws("/", F.lit(key), round_no.cast("string"), other.cast("string")), 256)


def _network(key: str, left: Column, right: Column, turn) -> Column:
    """A Feistel network that changes either half in turn by what the other one says.

    ``turn(half, noise)`` must be undone by a known step for any noise, and keep the
    half's format.  The halves never swap, so each keeps its own.
    """
    step = lambda now, r: F.when(
        r % 2 == 1, F.struct(turn(now["a"], _noise(key, r, now["b"])).alias("a"), now["b"].alias("b"))
    ).otherwise(F.struct(now["a"].alias("a"), turn(now["b"], _noise(key, r, now["a"])).alias("b")))
    return F.reduce(F.sequence(F.lit(1), F.lit(ROUNDS)), F.struct(left.alias("a"), right.alias("b")), step)


def _shifted(text: Column, noise: Column, letters: int) -> Column:
    """Digits move among digits and letters among the first ``letters`` of their case."""

    def move(c: Column, k: Column) -> Column:
        code, step = F.ascii(c), F.xxhash64(noise, k)
        among = lambda first, size: F.chr((F.lit(first) + F.pmod(code - first + F.pmod(step, F.lit(size)), F.lit(size))).cast("long"))
        return (
            F.when(code.between(48, 57), among(48, 10))
            .when(code.between(97, 96 + letters), among(97, letters))
            .when(code.between(65, 64 + letters), among(65, letters))
            .otherwise(c)
        )

    return F.array_join(F.transform(F.split(text, ""), move), "")


def _letters(key: str, text: Column, letters: int = 26) -> Column:
    """Permute the digits and letters of ``text``, each staying a digit or a letter."""
    half = F.floor(F.length(text) / 2).cast("int")
    both = _network(key, F.substr(text, F.lit(1), half), F.substr(text, half + 1), lambda t, n: _shifted(t, n, letters))
    return F.transform(F.array(both), lambda x: F.concat(x["a"], x["b"]))[0]


def _pair(key: str, number: Column, side: int) -> Column:
    """Permute a number among the first ``side`` squared."""
    turn = lambda x, noise: F.pmod(x + F.pmod(F.xxhash64(noise), F.lit(side)), F.lit(side))
    both = _network(key, F.floor(number / side), number % side, turn)
    return F.transform(F.array(both), lambda x: x["a"] * side + x["b"])[0]


def _check_sum(digits: Column) -> Column:
    """Luhn's sum: every second digit from the right is doubled, and its digits added."""

    def add(total: Column, k: Column) -> Column:
        digit = F.substr(digits, F.length(digits) - k + 1, F.lit(1)).cast("int")
        doubled = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(k % 2 == 0, doubled).otherwise(digit)

    return F.reduce(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add)


def _refilled(form: Column, digits: Column) -> Column:
    """``form`` with its digits replaced by ``digits`` in order, marks and spaces kept."""

    def fill(c: Column, k: Column) -> Column:
        nth = F.length(F.regexp_replace(F.substr(form, F.lit(1), k + 1), r"\D", ""))
        return F.when(c.rlike("^[0-9]$"), F.substr(digits, nth, F.lit(1))).otherwise(c)

    return F.array_join(F.transform(F.split(form, ""), fill), "")


def _bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` worked out once."""
    return F.transform(F.array(value), use)[0]


def _card(key: str, found: Column) -> Column:
    def replace(digits: Column) -> Column:
        body = _letters(key, F.substr(digits, F.lit(1), F.length(digits) - 1))
        whole = _bound(body, lambda b: F.concat(b, F.pmod(-_check_sum(F.concat(b, F.lit("0"))), F.lit(10)).cast("string")))
        return F.when(_check_sum(digits) % 10 == 0, _bound(whole, lambda w: _refilled(found, w))).otherwise(found)

    return _bound(F.regexp_replace(found, r"\D", ""), replace)


def _account(key: str, found: Column) -> Column:
    """Another account of the same country and form, with the check digits that belong to it."""

    def remainder(text: Column) -> Column:
        def add(total: Column, k: Column) -> Column:
            c = F.substr(text, k, F.lit(1))
            return F.when(c.rlike("[0-9]"), total * 10 + F.ascii(c) - 48).otherwise(total * 100 + F.ascii(c) - 55) % 97

        return F.reduce(F.sequence(F.lit(1), F.length(text)), F.lit(0), add)

    def spaced(text: Column) -> Column:
        nth = lambda k: F.length(F.replace(F.substr(found, F.lit(1), k + 1), F.lit(" ")))
        return F.array_join(F.transform(F.split(found, ""), lambda c, k: F.when(c == " ", c).otherwise(F.substr(text, nth(k), F.lit(1)))), "")

    def replace(plain: Column) -> Column:
        country, own = F.substr(plain, F.lit(1), F.lit(2)), F.substr(plain, F.lit(5))
        check = lambda new: F.lpad((98 - remainder(F.concat(new, country, F.lit("00")))).cast("string"), 2, "0")
        whole = _bound(_letters(key, own), lambda new: F.concat(country, check(new), new))
        valid = remainder(F.concat(own, F.substr(plain, F.lit(1), F.lit(4)))) == 1
        return F.when(valid, _bound(whole, spaced)).otherwise(found)

    return _bound(F.replace(found, F.lit(" ")), replace)


def _address(key: str, found: Column) -> Column:
    parts = F.transform(F.split(found, r"\."), lambda p: p.cast("long"))
    number = F.reduce(parts, F.lit(0).cast("long"), lambda total, p: total * 256 + p)
    written = lambda n: F.concat_ws(".", *[F.floor(n / 256**k).cast("long") % 256 for k in (3, 2, 1, 0)])
    return F.when(F.array_max(parts) < 256, _bound(_pair(key, number, 1 << 16), written)).otherwise(found)


def _date(key: str, found: Column, form: str) -> Column:
    day = F.datediff(F.try_to_timestamp(found, F.lit(form)).cast("date"), F.lit(FIRST_DAY).cast("date")).cast("long")
    moved = lambda d: F.when(
        d.between(0, SIDE * SIDE - 1), F.date_format(F.date_add(F.lit(FIRST_DAY).cast("date"), _pair(key, d, SIDE).cast("int")), form)
    ).otherwise(found)
    return _bound(day, moved)


def pseudonym(found: Column, key: str) -> Column:
    """What stands for one value that ``FOUND`` matched; the value itself if it isn't valid."""
    whole = lambda pattern: found.rlike(f"^{pattern}$")
    digits = F.regexp_replace(found, r"\D", "")
    user, host = F.substring_index(found, "@", 1), F.substring_index(found, "@", -1)
    country = F.regexp_extract(found, r"^\+\d{1,3}(?=\D)|^\+\d{1,3}(?=\d{10}$)|^\(?0|^1", 0)
    rest = F.substr(found, F.length(country) + 1)
    subscriber = _bound(_letters(key, F.regexp_replace(rest, r"\D", "")), lambda d: _refilled(rest, d))
    return (
        F.when(found.contains("@"), F.concat(_letters(key, user), F.lit("@"), host))
        .when(found.startswith("+"), F.concat(country, subscriber))
        .when(whole(ACCESS_KEY), F.concat(F.substring(found, 1, 4), _letters(key, F.substr(found, F.lit(5)))))
        .when(whole(WORDED), _date(key, found, "d MMMM yyyy"))
        .when(whole(DATE), _date(key, found, "yyyy-MM-dd"))
        .when(whole(MONTH_FIRST), _date(key, found, "MM/dd/yyyy"))
        .when(whole(r"\d{2}/\d{2}/\d{4}"), _date(key, found, "dd/MM/yyyy"))
        .when(whole(r"\d{2}\.\d{2}\.\d{4}"), _date(key, found, "dd.MM.yyyy"))
        .when(whole(SOCIAL), _bound(_letters(key, digits), lambda d: _refilled(found, d)))
        .when(whole(NETWORK), _address(key, found))
        .when(whole(f"(?:{SECRET}|{NETWORK_6})"), _letters(key, found, letters=6))
        .when(whole(NATIONAL), F.concat(country, subscriber))
        .when(whole(ACCOUNT), _account(key, found))
        .otherwise(_card(key, found))
    )


def pseudonymised(docs: DataFrame, key: str) -> DataFrame:
    """``docs``, all columns, with the personal data in ``text`` replaced, and ``n_replaced``.

    ``key`` is a secret: whoever has it can undo the pseudonyms, and a corpus must use
    one throughout for equal values to stay linked.  Texts without personal data, empty
    and null ones stay as they are.  A column called ``n_replaced`` is replaced.
    """
    text = docs["text"]

    def rebuilt(x: Column) -> Column:
        parts = F.transform(x["between"], lambda part, k: F.concat(part, F.coalesce(F.get(x["new"], k), F.lit(""))))
        changed = F.size(F.filter(F.arrays_zip(x["new"], x["old"]), lambda pair: pair["new"] != pair["old"]))
        return F.struct(F.array_join(parts, "").alias("text"), changed.cast("long").alias("n_replaced"))

    found = F.regexp_extract_all(text, F.lit(FOUND), F.lit(0))
    parts = F.transform(
        F.array(found),
        lambda old: F.struct(F.split(text, FOUND, -1).alias("between"), old.alias("old"), F.transform(old, lambda v: pseudonym(v, key)).alias("new")),
    )
    same = F.array(F.struct(text.alias("text"), F.lit(0).cast("long").alias("n_replaced")))
    result = F.when(text.rlike(FOUND), F.transform(parts, rebuilt)).otherwise(same)
    others = [docs[c] for c in docs.columns if c not in ("text", "n_replaced")]
    return docs.select(*others, F.inline(result)).select(
        *[c for c in docs.columns if c != "n_replaced"], "n_replaced"
    )
