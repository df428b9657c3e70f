"""Format-preserving pseudonyms for personal numbers, dates and addresses.

Numbers and dates that pass their kind's validity check are permuted within
the set of valid values of their format by a keyed Feistel network: a value
always becomes the same other value, so documents stay linked, and nobody
without the key can tell which it was.  Numbers that fail the check are left
alone.  E-mail addresses and long hexadecimal credentials have no such finite
set and get keyed one-way replacements.  All of it is built from Spark's own
functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MONTH = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
DIGIT = r"\d[ .()-]{0,3}"  # of a phone number, with what may follow it
# One alternative per kind of value, longest formats first.
PATTERNS = (
    r"(?<![\w.+%@-])[\w.+%-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",  # e-mail address
    r"(?<!\w)(?=[A-Fa-f]*\d)[0-9A-Fa-f]{32,}+(?!\w)",  # hexadecimal credential
    r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d)",  # IPv4 address
    r"(?<![\w-])(?:\d{4}-\d{1,2}-\d{1,2}|\d{1,2}-\d{1,2}-\d{4})(?!-|(?!T\d\d:)\w)",  # date with hyphens, year first or last, or a timestamp's
    r"(?<![\w./])(?:\d{4}([./])\d{1,2}\1\d{1,2}|\d{1,2}([./])\d{1,2}\2\d{4})(?!\w|[./]\d)",  # date with dots or slashes
    r"(?<!\w)(?:\d{1,2} " + MONTH + "|" + MONTH + r" \d{1,2},) \d{4}(?!\w)",  # date with the month's name
    r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}+(?: ?[A-Z0-9]{1,3})?+(?!\w)",  # bank account number (IBAN)
    r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",  # social security number
    r"(?<![\w+])\+1[ .-]?\(?\d{3}\)?[ .-]?\d{3}[ .-]?\d{4}(?!\w)",  # North American phone number with country code
    # Phone number of another country, with 7 to 15 digits in all.
    r"(?<![\w+])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{1,4}(?:[ .-]?\d{1,4}){0,3}[ .-]?\d{2,4}(?!\w|\.\d)" + f"(?<={DIGIT * 7})(?<!{DIGIT * 16})",
    r"(?<![\w+])\(?[2-9]\d{2}(?:\)[ .-]?|[ .-])[2-9]\d{2}[ .-]\d{4}(?!\w)",  # North American phone number
    r"(?<!\w)(?:\d{13,19}|\d{4}([ -])\d{4}\3\d{4}\3\d{4}|\d{4}([ -])\d{6}\4\d{5})(?!\w)",  # payment card number
)
PATTERN = "|".join(PATTERNS)
FIRST_DAY, DAYS = "1900-01-01", (319, 229)  # 200 years; other dates are nobody's and stay
ROUNDS = 8


def keyed_digest(key: str, kind: str, value: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), value.cast("string")), 256)


def permute(value: Column, left: int | Column, right: int | Column, key: str, kind: str) -> Column:
    """Map ``value`` one to one onto the whole numbers below ``left * right``.

    A Feistel network on the quotient and the rest by ``right``: each round
    shifts one half by a keyed digest of the other.
    """
    left, right = (F.lit(size).cast("long") if isinstance(size, int) else size for size in (left, right))

    def shift(half: Column, other: Column, size: Column, turn: Column) -> Column:
        digest = keyed_digest(key, kind, F.concat_ws("|", turn.cast("string"), other.cast("string")))
        return (half + F.conv(F.substring(digest, 1, 15), 16, 10).cast("long") % size) % size

    def half_round(state: Column, turn: Column) -> Column:
        upper, lower = state["upper"], state["lower"]
        odd = F.struct(shift(upper, lower, left, turn).alias("upper"), lower.alias("lower"))
        even = F.struct(upper.alias("upper"), shift(lower, upper, right, turn).alias("lower"))
        return F.when(turn % 2 == 1, odd).otherwise(even)

    value = value.cast("long")
    start = F.struct(((value - value % right) / right).cast("long").alias("upper"), (value % right).alias("lower"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, half_round, lambda state: state["upper"] * right + state["lower"])


def permute_digits(digits: Column, key: str, kind: str) -> Column:
    """Permute a string of 2 to 18 digits among all strings of its length."""
    length = F.length(digits)
    half = F.floor(length / 2).cast("int")
    power = lambda places: F.rpad(F.lit("1"), places + 1, F.lit("0")).cast("long")
    return F.lpad(permute(digits, power(half), power(length - half), key, kind).cast("string"), length, F.lit("0"))


def padded(value: Column, places: int) -> Column:
    return F.lpad(value.cast("long").cast("string"), places, "0")


def with_digits(written: Column, digits: Column) -> Column:
    """``written`` with its digits replaced in order, everything else kept."""
    between = F.split(written, r"\d", -1)
    return F.array_join(F.transform(between, lambda kept, at: F.concat(kept, F.substr(digits, at + 1, F.lit(1)))), "")


def luhn_sum(digits: Column) -> Column:
    """Sum of a card number's digits, every second from the right doubled."""

    def add(total: Column, place: Column) -> Column:
        digit = F.substr(digits, F.length(digits) - place, F.lit(1)).cast("int")
        doubled = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(place % 2 == 1, doubled).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add)


def card(written: Column, digits: Column, key: str) -> Column:
    payload = permute_digits(F.substr(digits, F.lit(1), F.length(digits) - 1), key, "card")
    complete = F.transform(F.array(payload), lambda p: F.concat(p, ((10 - luhn_sum(F.concat(p, F.lit("0"))) % 10) % 10).cast("string")))[0]
    return F.when(luhn_sum(digits) % 10 == 0, with_digits(written, complete)).otherwise(written)


def phone(written: Column, digits: Column, key: str) -> Column:
    """North American numbers keep valid area and exchange codes; others keep two digits.

    A number with a country code other than 1 is never taken for American.
    """
    local = F.substr(digits, F.length(digits) - 9, F.lit(10))
    area, exchange, line = (F.substr(local, F.lit(at), F.lit(size)).cast("long") for at, size in ((1, 3), (4, 3), (7, 4)))
    moved = permute((area - 200) * 8_000_000 + (exchange - 200) * 10_000 + line, 800, 8_000_000, key, "phone")
    split = lambda m: F.concat(padded(F.floor(m / 8_000_000) + 200, 3), padded(F.floor(m / 10_000) % 800 + 200, 3), padded(m % 10_000, 4))
    american = F.concat(F.substr(digits, F.lit(1), F.length(digits) - 10), F.transform(F.array(moved), split)[0])
    other = F.concat(F.substr(digits, F.lit(1), F.lit(2)), permute_digits(F.substr(digits, F.lit(3), F.length(digits) - 2), key, "phone"))
    return with_digits(written, F.when(digits.rlike(r"^1?[2-9]\d{2}[2-9]\d{6}$") & ~written.rlike(r"^\+[^1]"), american).otherwise(other))


def social_security(written: Column, digits: Column, key: str) -> Column:
    area, group, serial = (F.substr(digits, F.lit(at), F.lit(size)).cast("long") for at, size in ((1, 3), (4, 2), (6, 4)))
    valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    rank = area - 1 - F.when(area > 666, 1).otherwise(0)
    moved = permute((rank * 99 + group - 1) * 9999 + serial - 1, 898 * 99, 9999, key, "social security")

    def write(m: Column) -> Column:
        rank = F.floor(m / (99 * 9999))
        return F.concat(padded(rank + F.when(rank >= 665, 2).otherwise(1), 3), padded(F.floor(m / 9999) % 99 + 1, 2), padded(m % 9999 + 1, 4))

    return F.when(valid, with_digits(written, F.transform(F.array(moved), write)[0])).otherwise(written)


def credential(written: Column, key: str) -> Column:
    """As many hexadecimal digits, in capitals if the credential has any."""
    parts = F.sequence(F.lit(0), F.floor((F.length(written) - 1) / 128).cast("int"))
    secret = lambda part: F.when(part == 0, F.lit(key + "|credential|")).otherwise(F.concat(F.lit(key + "|credential "), part.cast("string"), F.lit("|")))
    digests = F.transform(parts, lambda part: F.sha2(F.concat(secret(part), F.lower(written)), 512))
    digits = F.substr(F.array_join(digests, ""), F.lit(1), F.length(written))
    return F.when(written.rlike("[A-F]"), F.upper(digits)).otherwise(digits)


def address(written: Column, key: str) -> Column:
    parts = F.transform(F.split(written, r"\."), lambda part: part.cast("long"))
    value = F.aggregate(parts, F.lit(0).cast("long"), lambda total, part: total * 256 + part)
    write = lambda m: F.concat_ws(".", *((F.floor(m / 256**place) % 256).cast("string") for place in (3, 2, 1, 0)))
    moved = F.transform(F.array(permute(value, 1 << 16, 1 << 16, key, "address")), write)[0]
    return F.when(F.forall(parts, lambda part: part < 256), moved).otherwise(written)


def checksum(characters: Column) -> Column:
    """The rest of a bank account number by 97, its letters read as 10 to 35."""

    def add(total: Column, at: Column) -> Column:
        code = F.ascii(F.substr(characters, at, F.lit(1)))
        return F.when(code > 57, total * 100 + code - 55).otherwise(total * 10 + code - 48) % 97

    return F.aggregate(F.sequence(F.lit(1), F.length(characters)), F.lit(0), add)


def bank_account(written: Column, digits: Column, key: str) -> Column:
    """Country and bank stay; the last ten digits change, and the check digits with them."""
    compact = F.replace(written, F.lit(" "), F.lit(""))
    country, account = F.substr(compact, F.lit(1), F.lit(2)), F.substr(compact, F.lit(5), F.length(compact))
    moved = F.concat(F.substr(digits, F.lit(3), F.length(digits) - 12), permute_digits(F.right(digits, F.lit(10)), key, "account"))

    def write(moved: Column) -> Column:
        check = 98 - checksum(F.concat(with_digits(account, moved), country, F.lit("00")))
        return with_digits(written, F.concat(padded(check, 2), moved))

    valid = (checksum(F.concat(account, F.substr(compact, F.lit(1), F.lit(4)))) == 1) & (F.length(digits) >= 12)
    return F.when(valid, F.transform(F.array(moved), write)[0]).otherwise(written)


def move_day(day: Column, form: str, key: str) -> Column:
    """Another day in the form of the date's own; NULL outside the years that have pseudonyms."""
    first = F.lit(FIRST_DAY).cast("date")
    place = F.datediff(day, first)
    moved = F.date_add(first, permute(place, *DAYS, key, "date").cast("int"))
    return F.when((place >= 0) & (place < DAYS[0] * DAYS[1]), F.date_format(moved, form))


def named_date(written: Column, key: str) -> Column:
    day_first = move_day(F.try_to_timestamp(written, F.lit("d MMMM yyyy")).cast("date"), "d MMMM yyyy", key)
    return F.coalesce(day_first, move_day(F.try_to_timestamp(written, F.lit("MMMM d, yyyy")).cast("date"), "MMMM d, yyyy", key), written)


def date(written: Column, key: str) -> Column:
    """Dates keep their way of writing; day first is tried before month first."""
    orders = (
        (r"^(\d{4})\D(\d+)\D(\d+)$", "$1-$2-$3", "yyyy-MM-dd"),
        (r"^(\d{1,2})\D(\d+)\D(\d{4})$", "$3-$2-$1", "dd-MM-yyyy"),
        (r"^(\d{1,2})\D(\d+)\D(\d{4})$", "$3-$1-$2", "MM-dd-yyyy"),
    )
    found = F.lit(None).cast("string")
    for pattern, iso, form in reversed(orders):
        day = F.when(written.rlike(pattern), F.regexp_replace(written, pattern, iso)).try_cast("date")
        found = F.coalesce(move_day(day, form, key), found)
    # Days and months below ten have one digit if the date was written so.
    found = F.when(written.rlike(r"\b\d\b"), F.regexp_replace(found, r"\b0", "")).otherwise(found)
    return F.coalesce(F.replace(found, F.lit("-"), F.regexp_extract(written, r"\D", 0)), written)


def pseudonym(written: Column, key: str) -> Column:
    """The replacement for one match of :data:`PATTERN`; itself if it is not valid."""
    digits = F.regexp_replace(written, r"\D", "")
    return (
        F.when(written.contains("@"), F.concat(F.lit("p"), F.substring(keyed_digest(key, "mail", F.lower(written)), 1, 16), F.lit("@mail.invalid")))
        .when(written.rlike("^[0-9A-Fa-f]{32,}$"), credential(written, key))
        .when(written.rlike(r"^\d+(\.\d+){3}$"), address(written, key))
        .when(written.rlike(r"^(\d{4}([./-])\d{1,2}\2\d{1,2}|\d{1,2}([./-])\d{1,2}\3\d{4})$"), date(written, key))
        .when(written.rlike(MONTH), named_date(written, key))
        .when(written.rlike(r"^[A-Z]{2}\d"), bank_account(written, digits, key))
        .when(written.rlike(r"^\d{3}-\d{2}-\d{4}$"), social_security(written, digits, key))
        .when(written.startswith("+") | (F.length(digits) == 10), phone(written, digits, key))
        .otherwise(card(written, digits, key))
    )


def pseudonymise(text: Column, key: str) -> Column:
    """The text with every personal value replaced; the same text if it has none."""
    replaced = F.transform(F.regexp_extract_all(text, F.lit(PATTERN), 0), lambda written: pseudonym(written, key))
    between = F.split(text, PATTERN, -1)
    joined = F.array_join(F.transform(F.arrays_zip(between.alias("kept"), replaced.alias("new")), lambda part: F.concat(part["kept"], F.coalesce(part["new"], F.lit("")))), "")
    return F.when(text.rlike("[0-9@]"), joined).otherwise(text)


def pseudonymise_documents(docs: DataFrame, key: str, text_column: str = "text") -> DataFrame:
    """All rows and columns of ``docs`` with pseudonyms in its texts.

    NULL and empty texts stay as they are.  The same value gets the same
    pseudonym in every document, however it is written.
    """
    return docs.withColumn(text_column, pseudonymise(F.col(text_column), key))
