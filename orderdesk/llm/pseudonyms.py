"""Format-preserving pseudonyms for personal numbers, dates, addresses and secrets.

Each value is permuted within its own format by a keyed Feistel network: a
valid card number becomes another valid card number, a date another date.
The permutation depends on the value and the key alone, so equal values stay
equal across documents, and no table of replacements is kept. Everything is
built from Spark SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

#: Rounds of the Feistel network; even, so that both halves end where they began.
ROUNDS = 8

_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
#: What follows the name of a password; after "secret" and a space only if it has a digit, as the word is common.
PASSWORD = (r"(?:(?<=(?i:password|passwd)\s{0,4}[=:]\s{0,4})|(?<=(?i:secret)[=:])|(?<=(?i:secret)\s{0,4}[=:]\s{1,4})(?=\S*[0-9]))"
            r"[^\s\"',;]{4,}+")
_END = "(?![0-9A-Za-z])"
_ADDRESS = rf"(?:{_OCTET}\.){{3}}{_OCTET}(?!\.?[0-9])"
_YEAR = "(?:1[89]|2[01])[0-9]{2}"
#: Year, month and day, or day and month in either order and the year.
_DATE = "|".join(f"(?:{_YEAR}{by}[01]?[0-9]{by}[0-3]?[0-9]|[0-3]?[0-9]{by}[0-3]?[0-9]{by}{_YEAR})(?![0-9]|{after})"
                 for by, after in (("-", "-"), ("/", "/[0-9]"), (r"\.", r"\.[0-9]")))
#: United States social security numbers, as far as they can be given out.
_SOCIAL = f"(?!000|666|9)[0-9]{{3}}(?:-(?!00)[0-9]{{2}}-| (?!00)[0-9]{{2}} )(?!0000)[0-9]{{4}}{_END}"
#: Countries by the length of their IBANs.
_IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "LY|PT|ST", 26: "IS|TR", 27: "BI|DJ|FR|GR|IT|MC|MR|SM", 28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
    29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU|YE", 31: "MT|SC", 32: "LC", 33: "RU"}
_IBAN = "|".join(f"(?:{countries})[0-9]{{2}}(?: ?[0-9A-Z]){{{n - 4}}}{_END}" for n, countries in _IBAN_COUNTRIES.items())

#: Country calling codes; no code begins with another.
_CALLING_CODE = "1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{1,3}"
#: Digits after the calling code, where a country's numbers have one length.
_PHONE_DIGITS = {8: "4[57]|65|85[23]", 9: "27|3[134]|4[18]|61|351|380|420|971", 10: "1|7|44|52|57|9[01]", 11: "86"}
#: Other numbers have up to 15 digits and end before an address or a date.
_PHONE = "|".join([*(rf"\+(?:{codes})(?: ?\(0\))?(?:[ .-]?\(?[0-9]\)?){{{n}}}{_END}" for n, codes in _PHONE_DIGITS.items()),
                   rf"\+[1-9](?:(?:[ .-](?!{_ADDRESS}|{_DATE}))?\(?[0-9]\)?){{4,14}}{_END}",
                   rf"\([2-9][0-9]{{2}}\) ?[0-9]{{3}}[ .-][0-9]{{4}}{_END}",
                   rf"[2-9][0-9]{{2}}[.-][0-9]{{3}}[.-][0-9]{{4}}{_END}"])
#: How the access tokens of well-known services begin.
_TOKEN_PREFIX = "(?:gh[opsru]_|github_pat_|glpat-|sk-|xox[abprs]-)"
#: A group of an IPv6 address.
_HEX = "[0-9a-fA-F]{1,4}"
#: Numbers, dates and keys, in the order tried.
NUMBERS = {
    "address": _ADDRESS,
    "date": _DATE,
    "social": _SOCIAL,
    "phone": _PHONE,
    "iban": _IBAN,
    "access_key": rf"AKIA[0-9A-Z]{{12,}}+{_END}",
    "token": rf"{_TOKEN_PREFIX}[0-9A-Za-z_-]{{16,}}+",
    "long_address": rf"(?=[a-fA-F:]*[0-9])(?:(?:{_HEX}:){{7}}{_HEX}|(?:{_HEX}:){{1,6}}:(?:{_HEX}(?::{_HEX}){{0,5}})?)(?![0-9A-Za-z:])",
    "hex_secret": rf"[0-9a-f]{{32,}}+{_END}",
}
#: Groups of digits with 13 or more in all, up to a value of another kind; cards are looked for among them.
_GROUP = f"[0-9]++{_END}"
NUMBERS["cards"] = rf"(?=(?:[ -]?[0-9]){{13}}){_GROUP}(?:[ -](?!{'|'.join(NUMBERS.values())}){_GROUP})*+"
#: How cards are mostly written: undivided, in fours, or as 4-6-5 and 4-6-4.
_USUAL_CARD = ("^[ -]?(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}(?:[ -][0-9]{3})?"
               "|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5})$")
#: Only tried where a number or word begins, and only at characters that can begin one of them.
_NUMBER = f"(?<![0-9A-Za-z])(?=[0-9+(A-Za-gsx])(?:{'|'.join(NUMBERS.values())})"

#: Symbol classes: first character and size of the alphabet that a character is moved in.
_ALPHABETS = {"d": ("0", 10), "a": ("a", 26), "A": ("A", 26), "h": ("a", 6), "H": ("A", 6)}
#: Characters of a secret that are permuted together; longer ones are taken block by block.
BLOCK = 64


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _rounds(start: Column, step) -> Column:
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step)


def _drawn(key: str | Column, turn: Column, *seen: Column) -> Column:
    """512 keyed pseudorandom bits as hexadecimal text."""
    return F.sha2(F.concat_ws("|", key if isinstance(key, Column) else F.lit(key), turn.cast("string"), *(s.cast("string") for s in seen)), 512)


def _bits(hexadecimal: Column, at: Column, digits: int) -> Column:
    return F.conv(F.substr(hexadecimal, at, F.lit(digits)), 16, 10).cast("long")


def permuted_symbols(value: Column, classes: Column, key: str | Column) -> Column:
    """Permute the characters of ``value``, each within the alphabet that ``classes`` names at its place.

    Letters of ``classes``: d digit, a lower-case letter, A upper-case
    letter, h hexadecimal letter; any other character stays.
    """
    half = F.floor(F.length(value) / 2).cast("int")

    def moved(character: Column, kind: Column, by: Column) -> Column:
        out = F
        for name, (first, size) in _ALPHABETS.items():
            code = F.pmod(F.ascii(character) - ord(first) + by, F.lit(size)) + ord(first)
            out = out.when(kind == name, F.char(code))
        return out.otherwise(character)

    def step(state: Column, turn: Column) -> Column:
        bits = _drawn(key, turn, state["other"], state["other_classes"])
        places = F.when(F.length(state["own"]) > 0, F.sequence(F.lit(1), F.length(state["own"]))).otherwise(
            F.array().cast("array<int>"))
        new = _with(bits, lambda drawn: F.array_join(F.transform(places, lambda i: moved(
            F.substr(state["own"], i, F.lit(1)), F.substr(state["own_classes"], i, F.lit(1)),
            _bits(drawn, (i * 4) % 124 + 1, 4))), ""))
        return F.struct(state["other"].alias("own"), state["other_classes"].alias("own_classes"),
                        new.alias("other"), state["own_classes"].alias("other_classes"))

    def part(text: Column, first: bool) -> Column:
        return F.substr(text, F.lit(1), half) if first else F.substr(text, half + 1)

    end = _rounds(F.struct(part(value, True).alias("own"), part(classes, True).alias("own_classes"),
                           part(value, False).alias("other"), part(classes, False).alias("other_classes")), step)
    return _with(end, lambda both: F.concat(both["own"], both["other"]))


def secret_pseudonym(value: Column, key: str, lower: str = "a", upper: str = "A") -> Column:
    """Another secret of the same make, whatever its length."""
    blocks = F.regexp_extract_all(value, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))
    return F.array_join(F.transform(blocks, lambda block, at: permuted_symbols(
        block, _classes(block, lower, upper), F.concat(F.lit(f"{key}|"), at.cast("string")))), "")


def permuted_number(value: Column, high: int, low: int, key: str) -> Column:
    """Permute the whole numbers 0 .. ``high`` * ``low`` - 1."""
    def step(state: Column, turn: Column) -> Column:
        by = _bits(_drawn(key, turn, state["other"], state["size"]), F.lit(1), 12)
        return F.struct(state["other"].alias("own"), state["other_size"].alias("size"),
                        F.pmod(state["own"] + by, state["size"]).alias("other"), state["size"].alias("other_size"))
    size = [F.lit(n).cast("long") for n in (high, low)]
    end = _rounds(F.struct(F.floor(value / low).cast("long").alias("own"), size[0].alias("size"),
                           F.pmod(value, F.lit(low)).cast("long").alias("other"), size[1].alias("other_size")), step)
    return _with(end, lambda both: both["own"] * low + both["other"])


def _refilled(shape: Column, symbols: Column, skip: int | Column = 0, places: str = "0-9") -> Column:
    """Put ``symbols`` in the place of the digits (or other ``places``) of ``shape``, after the first ``skip`` of them."""
    def at(i: Column, new: Column) -> Column:
        character = F.substr(shape, i, F.lit(1))
        number = F.length(F.regexp_replace(F.substr(shape, F.lit(1), i), F.lit(f"[^{places}]"), F.lit(""))) - skip
        return F.when(character.rlike(f"[{places}]") & (number > 0), F.substr(new, number, F.lit(1))).otherwise(character)
    return _with(symbols, lambda new: F.array_join(
        F.transform(F.sequence(F.lit(1), F.length(shape)), lambda i: at(i, new)), ""))


def _classes(value: Column, lower: str = "a", upper: str = "A") -> Column:
    """The symbol class of every letter and digit."""
    letters = F.regexp_replace(F.regexp_replace(value, "[a-z]", lower), "[A-Z]", upper)
    return F.regexp_replace(letters, "[0-9]", "d")


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid_card(digits: Column) -> Column:
    return F.call_function("luhn_check", digits)


def email_pseudonym(value: Column, key: str) -> Column:
    """Another address at the same domain."""
    local = F.substring_index(value, "@", 1)
    return F.concat(permuted_symbols(local, _classes(local), f"{key}|email"), F.lit("@"), F.substring_index(value, "@", -1))


def card_pseudonym(value: Column, key: str) -> Column:
    """Another card number that passes the Luhn check, with the separators of ``value``."""
    digits = _digits(value)
    body = F.substr(digits, F.lit(1), F.length(digits) - 1)
    new_body = permuted_symbols(body, F.regexp_replace(body, "[0-9]", "d"), f"{key}|card")
    return _refilled(value, _with(new_body, lambda new: F.filter(F.transform(
        F.sequence(F.lit(0), F.lit(9)), lambda d: F.concat(new, d.cast("string"))), _valid_card)[0]))


def with_new_cards(run: Column, key: str) -> Column:
    """A run of digit groups with a pseudonym for every card number in it.

    A card is a stretch of whole groups with 13 to 19 digits that passes the
    Luhn check. Stretches in a usual layout come first, then the longest of
    the others; the search goes on after each card. A stretch of plain
    numbers that passes by chance is replaced too.
    """
    def stretch(groups: Column, at: Column, n: Column) -> Column:
        return F.array_join(F.slice(groups, at + 1, n), "")

    def letter(groups: Column, at: Column) -> Column:
        """How many groups the card that begins here has: A, B, ... in a usual layout, a, b, ... in others."""
        def valid(n: Column) -> Column:
            return _with(_digits(stretch(groups, at, n)), lambda d: F.length(d).between(13, 19) & _valid_card(d))

        cards = F.filter(F.sequence(F.lit(1), F.least(F.lit(19), F.size(groups) - at)), valid)
        return _with(cards, lambda sizes: _with(
            F.filter(sizes, lambda n: stretch(groups, at, n).rlike(_USUAL_CARD)),
            lambda usual: F.when(F.size(usual) > 0, F.char(usual[0] + 64))
            .when(F.size(sizes) > 0, F.char(F.array_max(sizes) + 96)).otherwise(".")))

    def chosen(letters: Column) -> Column:
        """One mark per group: the letter where a card begins, - where it goes on, and . outside cards."""
        cards = "|".join([f"{chr(64 + n)}.{{{n - 1}}}|{chr(96 + n)}[^A-Z]{{{n - 1}}}" for n in range(1, 20)])
        taken = F.regexp_extract_all(letters, F.lit(f"{cards}|."), F.lit(0))
        return F.flatten(F.transform(taken, lambda t: F.when(F.length(t) == 1, F.array(F.when(
            t.rlike("[Aa]"), t).otherwise("."))).otherwise(
                F.concat(F.array(F.substr(t, F.lit(1), F.lit(1))), F.array_repeat(F.lit("-"), F.length(t) - 1)))))

    def renewed(groups: Column, marks: Column) -> Column:
        return F.array_join(F.transform(groups, lambda group, at: F.when(marks[at] == ".", group)
                                        .when(marks[at] == "-", "")
                                        .otherwise(card_pseudonym(stretch(groups, at, F.ascii(F.upper(marks[at])) - 64), key))), "")

    return _with(F.regexp_extract_all(run, F.lit("[ -]?[0-9]+"), F.lit(0)), lambda groups: _with(
        chosen(F.array_join(F.transform(groups, lambda _, at: letter(groups, at)), "")),
        lambda marks: renewed(groups, marks)))


def date_pseudonym(value: Column, key: str) -> Column:
    """Another date in the same order of day, month and year; a date that does not exist stays.

    Years have four digits. Where day and month can be read either way, the
    day comes first.
    """
    def read(parts: Column, year: int, month: int, day: int) -> Column:
        return F.try_to_date(F.concat_ws("-", parts[year], F.lpad(parts[month], 2, "0"), F.lpad(parts[day], 2, "0")), "yyyy-MM-dd")

    # The Gregorian calendar repeats after 400 years: 146,097 = 189 * 773 days, here from 1800 on.
    first_day = F.lit("1800-01-01").cast("date")

    def written(parts: Column) -> Column:
        year_first = F.length(parts[0]) == 4
        # A part of one digit shows that parts are written without a leading zero.
        short = F.exists(parts, lambda part: F.length(part) == 1)
        by = F.substr(F.regexp_replace(value, "[0-9]", ""), F.lit(1), F.lit(1))

        def shown(day: Column, *fields: str) -> Column:
            return F.concat_ws("", *(c for i, field in enumerate(fields) for c in ([by] if i else []) + [
                F.when(short, F.regexp_replace(F.date_format(day, field), "^0", "")).otherwise(F.date_format(day, field))]))

        def moved(day: Column, *fields: str) -> Column:
            new = F.date_add(first_day, permuted_number(F.datediff(day, first_day), 189, 773, f"{key}|date").cast("int"))
            return F.when(day.isNotNull(), _with(new, lambda d: shown(d, *fields)))

        return F.when(year_first, moved(read(parts, 0, 1, 2), "yyyy", "MM", "dd")).otherwise(F.coalesce(
            moved(read(parts, 2, 1, 0), "dd", "MM", "yyyy"), moved(read(parts, 2, 0, 1), "MM", "dd", "yyyy")))

    return F.coalesce(_with(F.split(value, "[-/.]"), written), value)


def social_pseudonym(value: Column, key: str) -> Column:
    """Another social security number that can be given out: areas 001 to 899 without 666, no part all zeros."""
    digits = _digits(value).cast("long")
    area, rest = F.floor(digits / 1_000_000), F.pmod(digits, F.lit(1_000_000))
    number = ((area - F.when(area > 666, 2).otherwise(1)) * 99 + F.floor(rest / 10_000) - 1) * 9999 + F.pmod(rest, F.lit(10_000)) - 1

    def written(new: Column) -> Column:
        area = F.floor(new / (99 * 9999)) + 1
        parts = ((area + F.when(area >= 666, 1).otherwise(0), 3), (F.pmod(F.floor(new / 9999), F.lit(99)) + 1, 2),
                 (F.pmod(new, F.lit(9999)) + 1, 4))
        return F.concat(*(F.lpad(part.cast("string"), n, "0") for part, n in parts))

    return _refilled(value, _with(permuted_number(number, 898, 99 * 9999, f"{key}|social"), written))


def iban_pseudonym(value: Column, key: str) -> Column:
    """Another IBAN of the same country with right check digits; cards are looked for in one whose own are wrong."""
    def remainder(text: Column) -> Column:
        return F.aggregate(F.sequence(F.lit(1), F.length(text)), F.lit(0), lambda sum_, i: _with(
            F.ascii(F.substr(text, i, F.lit(1))), lambda code: F.when(code < 65, F.pmod(sum_ * 10 + code - 48, F.lit(97)))
            .otherwise(F.pmod(sum_ * 100 + code - 55, F.lit(97)))))

    plain = F.regexp_replace(value, " ", "")
    country, account = F.substr(plain, F.lit(1), F.lit(2)), F.substr(plain, F.lit(5))
    new = _with(permuted_symbols(account, _classes(account), f"{key}|iban"), lambda a: F.concat(
        country, F.lpad((98 - remainder(F.concat(a, country, F.lit("00")))).cast("string"), 2, "0"), a))
    after_check = F.substr(value, F.lit(5))
    return (F.when(remainder(F.concat(account, F.substr(plain, F.lit(1), F.lit(4)))) == 1,
                   _refilled(value, new, places="0-9A-Z"))
            .when(after_check.rlike("^[0-9 ]+$"), F.concat(F.substr(value, F.lit(1), F.lit(4)), with_new_cards(after_check, key)))
            .otherwise(value))


def number_pseudonym(value: Column, key: str) -> Column:
    """Another value of the same format; a value that is not valid in its format stays.

    Card numbers must pass the Luhn check, IBANs have the right check digits
    and dates exist; the separators of a number do not change its pseudonym.
    Phone numbers keep their country code, access keys their prefix.
    """
    digits = _digits(value)
    country = F.length(F.regexp_extract(value, rf"^\+({_CALLING_CODE})", 1))
    national = F.substr(digits, country + 1)
    octets = F.split(value, r"\.")
    address = permuted_number(sum((octets[i].cast("long") * 256 ** (3 - i) for i in range(1, 4)),
                                  octets[0].cast("long") * 256 ** 3), 1 << 16, 1 << 16, f"{key}|address")
    after_prefix = F.substr(value, F.lit(5))

    def whole(name: str) -> Column:
        return value.rlike(f"^(?:{NUMBERS[name]})$")

    return (F.when(whole("address"), _with(address, lambda new: F.concat_ws(".", *(
                F.pmod(F.shiftright(new, 8 * i), F.lit(256)).cast("string") for i in (3, 2, 1, 0)))))
            .when(whole("date"), date_pseudonym(value, key))
            .when(whole("social"), social_pseudonym(value, key))
            .when(whole("phone"), _refilled(value, permuted_symbols(
                national, F.regexp_replace(national, "[0-9]", "d"), f"{key}|phone"), country))
            .when(whole("iban"), iban_pseudonym(value, key))
            .when(whole("access_key"), F.concat(F.lit("AKIA"), secret_pseudonym(after_prefix, f"{key}|access key")))
            .when(whole("token"), _with(F.regexp_extract(value, _TOKEN_PREFIX, 0), lambda prefix: F.concat(
                prefix, secret_pseudonym(F.substr(value, F.length(prefix) + 1), f"{key}|token"))))
            .when(whole("long_address"), secret_pseudonym(value, f"{key}|long address", "h", "H"))
            .when(whole("hex_secret"), secret_pseudonym(value, f"{key}|hex", "h"))
            .otherwise(with_new_cards(value, key)))


def _replaced(text: Column, pattern: str, new: Callable[[Column], Column]) -> Column:
    """The text with every match of ``pattern`` turned into ``new`` of it."""
    values = F.transform(F.regexp_extract_all(text, F.lit(f"({pattern})"), F.lit(1)), new)
    between = F.split(text, pattern, -1)
    return F.array_join(F.zip_with(between, F.concat(values, F.array(F.lit(""))), lambda a, b: F.concat(a, b)), "")


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """All columns of ``docs`` with a pseudonym for every personal value in ``text``.

    ``n_chars``, if there, is counted anew; null texts stay null. Texts
    without a digit, an ``@`` or a password's name are not searched. Phone
    numbers without a country code are found in North American form only.
    ``key`` stands in the query's plan, so keep event logs as secret as it.
    """
    text = F.col("text")
    changed = (docs
               .withColumn("text", F.when(text.rlike("(?i)password|passwd|secret"), _replaced(
                   text, PASSWORD, lambda value: secret_pseudonym(value, f"{key}|password"))).otherwise(text))
               .withColumn("text", F.when(text.contains("@"), _replaced(
                   text, EMAIL, lambda value: email_pseudonym(value, key))).otherwise(text))
               .withColumn("text", F.when(text.rlike("[0-9]"), _replaced(
                   text, _NUMBER, lambda value: number_pseudonym(value, key))).otherwise(text)))
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        changed = changed.withColumn("n_chars", F.coalesce(F.char_length("text").cast(kind), F.col("n_chars")))
    return changed
