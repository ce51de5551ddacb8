"""Format-preserving pseudonyms for personal data in text.

Each validated value is cut into parts with a range of their own (a digit, a
letter, an address byte, a place in the calendar). A keyed Feistel network adds
a hash of one half of the parts to the other half, round by round, within those
ranges. That is a permutation of all values of the format: equal values get
equal pseudonyms in every document, different values stay different, and the
holder of the key can turn them back. Numbers are permuted without their blanks
and separators, so one number gets one pseudonym however it is written. Only
DataFrame expressions are used.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recoforge.llm.common import read_table

ROUNDS = 8  # even, so that both halves return to their places
OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"

# Phone numbers, told apart by where digits and separators stand, never by the
# digits that a pseudonym changes, so that a pseudonym is found again.
AREA_FIRST = "(?:[(][0-9]{3}[)] ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
# A country code and 8 to 15 digits in all, in any grouping: +49 (0)30 / 1234567.
INTERNATIONAL = r"\+[1-9](?:(?:[ .]| ?[()/-] ?)?\d){7,14}"
# A trunk 0 and 9 to 12 digits in all: pairs (06.12.34.56.78), or an area code and the
# rest (030 1234567). Neither a card number in groups nor a date and what follows it.
PAIRS = r"0\d(?:(?: \d\d){4}|(?:\.\d\d){4}|(?:-\d\d){4}|\d{8})"
TRUNK = r"(?!\d{4}[ -](?:\d{4}[ -]\d{4}[ -]\d|\d{6}[ -]\d{4})|\d\d-\d\d-)(?:" + "|".join(
    rf"(?:\(0\d{{{n}}}\) ?|0\d{{{n}}}(?: ?[/-] ?| ))\d\d(?:[ -]?\d){{{6 - n},{9 - n}}}" for n in range(1, 6)) + ")"
# Nine digits without a trunk 0: 912 345 678, 612 34 56 78, 91 234 56 78.
NINE = r"[6-9]\d(?:\d(?:[ -]\d{3}){2}|\d(?:[ -]\d\d){3}|[ -]\d{3}(?:[ -]\d\d){2})"

# Country codes of phone numbers, told by their digits alone.
COUNTRY = "[+](?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9](?:[^0-9]*[0-9]){2})"
KEY_SETTING = "spark.recoforge.pseudonymKey"

# What counts as personal data. Possessive repeats keep the search linear.
PATTERNS = {
    "email": r"(?<![\w.+-])[\w.+-]++@(?:[A-Za-z0-9-]++\.)++[A-Za-z]{2,}",
    "address": rf"(?<![\w.])(?:{OCTET}\.){{3}}{OCTET}(?!\.?\w)",
    "date": r"(?<![\w.-])(?:1[89]|2[01])\d\d-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])(?![\w-])",
    "social": r"(?<![\w.-])\d{3}-\d\d-\d{4}(?![\w-])",
    "account": r"(?<!\w)[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}+(?: ?[A-Z0-9]{1,3})?+(?!\w)",
    "phone": rf"(?<![\w.])(?:(?:\+\d{{1,3}}[ .-]?)?{AREA_FIRST}|{INTERNATIONAL}|{PAIRS}|{TRUNK}|{NINE})(?!\w)",
    "card": r"(?<![\w.])\d(?:[ -]?\d){12,18}(?!\w)",
    "token": r"(?<!\w)(?:[0-9a-f]{64}|[0-9a-f]{40}|[0-9a-f]{32})(?!\w)",
}
# Days from 1800 to 2199, a whole cycle of the calendar, as 189 times 773 places.
FIRST_DAY, CALENDAR = "1800-01-01", (189, 773)


def _permute(parts: str, key: str, inverse: bool) -> str:
    """SQL: Feistel rounds over ``parts``, an array of ``struct<v: value, m: size of its range>``."""
    sign, order = ("-", f"sequence({ROUNDS}, 1)") if inverse else ("+", f"sequence(1, {ROUNDS})")
    # Odd rounds change the first half, even rounds the second.
    return f"""aggregate({order}, {parts}, (s, r) -> transform(s, (p, i) ->
        if((i < size(s) div 2) = (r % 2 = 1), struct(cast(pmod(p.v {sign} cast(conv(substr(sha2(concat_ws(',', '{key}', r, i,
            if(r % 2 = 1, slice(s.v, size(s) div 2 + 1, size(s)), slice(s.v, 1, size(s) div 2))), 256), 1, 14), 16, 10)
            as bigint), p.m) as bigint) as v, p.m as m), p)))"""


def _characters(value: str, digits: str, letters: bool) -> str:
    """SQL: one part for each character of ``value``; characters outside the ranges have one place."""
    small, large = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    cases = f"when instr('{digits}', c) > 0 then struct(cast(instr('{digits}', c) - 1 as bigint) as v, {len(digits)}L as m)"
    if letters:
        cases += "".join(f" when instr('{a}', c) > 0 then struct(cast(instr('{a}', c) - 1 as bigint) as v, 26L as m)"
                         for a in (small, large))
    return f"transform(split({value}, ''), c -> case {cases} else struct(0L as v, 1L as m) end)"


def _rewrite(value: str, digits: str, letters: bool, key: str, inverse: bool) -> str:
    """SQL: permute the characters of ``value`` within their ranges."""
    spelled = f"case when instr('{digits}', c) > 0 then substr('{digits}', p.v + 1, 1)"
    if letters:
        spelled += (" when c between 'a' and 'z' then chr(97 + p.v) when c between 'A' and 'Z' then chr(65 + p.v)")
    return (f"array_join(zip_with(split({value}, ''), {_permute(_characters(value, digits, letters), key, inverse)}, "
            f"(c, p) -> {spelled} else c end), '')")


def _digits(value: str) -> str:
    """SQL: ``value`` without all but its digits."""
    return f"regexp_replace({value}, '[^0-9]', '')"


def _spread(value: str, digits: str) -> str:
    """SQL: ``value`` with its digits replaced in turn by ``digits``."""
    place = "i + 1 - length(translate(substr(x.v, 1, i + 1), '0123456789', ''))"
    return (f"element_at(transform(array(struct({value} as v, {digits} as d)), x -> array_join(transform(split(x.v, ''), "
            f"(c, i) -> if(c between '0' and '9', substr(x.d, {place}, 1), c)), '')), 1)")


def _remainder(account: str) -> str:
    """SQL: ``account`` modulo 97, where the letters count from A = 10."""
    return (f"aggregate(split({account}, ''), 0, (a, c) -> case when c = '' then a when c between '0' and '9' "
            f"then (a * 10 + int(c)) % 97 else (a * 100 + ascii(c) - 55) % 97 end)")


def _checksum(digits: str) -> str:
    """SQL: Luhn sum, modulo 10, of ``digits``, whose last digit counts once."""
    return (f"aggregate(transform(split(reverse({digits}), ''), (c, i) -> if(i % 2 = 0, int(c), "
            f"int(c) * 2 - if(int(c) > 4, 9, 0))), 0, (a, x) -> a + x, a -> a % 10)")


def _pseudonym(key: str, inverse: bool) -> str:
    """SQL: the pseudonym of the match ``m``; a value that fails validation stays."""
    number = "0123456789"
    local = _rewrite("substring_index(m, '@', 1)", number, True, key + "/email", inverse)
    octets = "transform(split(m, '[.]'), o -> struct(bigint(o) as v, 256L as m))"
    octets = f"array_join(transform({_permute(octets, key + '/address', inverse)}, p -> string(p.v)), '.')"
    day = f"datediff(try_cast(m as date), date'{FIRST_DAY}')"
    places = f"array(struct(bigint({day} div {CALENDAR[1]}) as v, {CALENDAR[0]}L as m), struct(bigint({day} % {CALENDAR[1]}) as v, {CALENDAR[1]}L as m))"
    date = (f"element_at(transform(array({_permute(places, key + '/date', inverse)}), p -> "
            f"string(date_add(date'{FIRST_DAY}', int(p[0].v * {CALENDAR[1]} + p[1].v)))), 1)")
    # A phone number keeps its country code, or the first digit if that tells its format.
    code = f"regexp_extract(m, '^(?:{COUNTRY}|(?!{AREA_FIRST}$)[(]?[0-9])?', 0)"
    rest = f"substr(m, length({code}) + 1)"
    phone = f"concat({code}, {_spread(rest, _rewrite(_digits(rest), number, False, key + '/phone', inverse))})"
    social = _spread("m", _rewrite(_digits("m"), number, False, key + "/social", inverse))
    body = _rewrite(f"substr({_digits('m')}, 1, length({_digits('m')}) - 1)", number, False, key + "/card", inverse)
    card = _spread("m", f"element_at(transform(array({body}), b -> concat(b, string((10 - {_checksum('concat(b, 0)')}) % 10))), 1)")
    # An account number keeps its country; its two check digits follow from the rest.
    plain = "replace(m, ' ', '')"
    valid = f"{_remainder(f'concat(substr({plain}, 5), substr({plain}, 1, 4))')} = 1"
    inner = _rewrite(_digits(f"substr({plain}, 5)"), number, False, key + "/account", inverse)
    inner = _spread(f"substr({plain}, 5)", inner)
    check = _remainder("concat(b, substr(m, 1, 2), '00')")
    account = _spread("m", f"element_at(transform(array({inner}), b -> concat(lpad(string(98 - {check}), 2, '0'), {_digits('b')})), 1)")
    token = _rewrite("m", "0123456789abcdef", False, key + "/token", inverse)
    digits = _digits("m")
    return rf"""case when instr(m, '@') > 0 then concat({local}, '@', substring_index(m, '@', -1))
        when m rlike '^[0-9]+([.][0-9]+){{3}}$' then {octets}
        when m rlike '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$' then if(try_cast(m as date) is null, m, {date})
        when m rlike '^[0-9a-f]{{32,}}$' then {token}
        when m rlike '^[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}}$' then {social}
        when m rlike '^[A-Z]' then if({valid}, {account}, m)
        when length({digits}) < 13 or m rlike '^[+(]' then {phone}
        when {_checksum(digits)} = 0 then {card} else m end"""


def pseudonymize(documents: DataFrame, key: str, column: str = "text", inverse: bool = False) -> DataFrame:
    """Replace personal data in ``column`` by pseudonyms of the same format.

    Covers e-mail names, IPv4 addresses, ISO dates, phone numbers, US social security
    numbers, hexadecimal access tokens, and payment card and international bank
    account numbers with right check digits (the pseudonym has them too). ``key`` chooses the permutation; ``inverse`` undoes it. Null
    texts stay null. Adds ``n_replaced``, how many values changed, in place of
    any such column.
    """
    documents = documents.drop("n_replaced")
    key = key.replace("\\", "").replace("'", "")
    pattern = F.lit("|".join(PATTERNS.values()))
    columns = [F.col(f"`{c}`") for c in documents.columns]
    found = documents.select(*columns, F.regexp_extract_all(F.col(column), pattern, F.lit(0)).alias("_found"))
    found = found.withColumn("_new", F.expr(f"transform(_found, m -> {_pseudonym(key, inverse)})"))
    between = F.split(F.col(column), "|".join(PATTERNS.values()), -1)
    text = F.when(F.size("_found") > 0, F.array_join(
        F.zip_with(between, "_new", lambda b, n: F.concat(b, F.coalesce(n, F.lit("")))), "")).otherwise(F.col(column))
    changed = F.expr("size(filter(zip_with(_found, _new, (a, b) -> a != b), x -> x))")
    return found.select(*[text.alias(c) if c == column else F.col(f"`{c}`") for c in documents.columns],
                        F.when(F.col("_found").isNull(), 0).otherwise(changed).alias("n_replaced"))


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with their personal data replaced, linked by equal pseudonyms.

    The key is read from the setting ``spark.recoforge.pseudonymKey``. Without one, a
    random key is drawn for this run: nobody can undo the pseudonyms, and those of
    another run differ.
    """
    key = spark.conf.get(KEY_SETTING, None) or secrets.token_hex(16)
    return pseudonymize(read_table(spark, data_dir, "documents").select("doc_id", "text"), key).select(
        "doc_id", "n_replaced", "text")
