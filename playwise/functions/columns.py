"""Column expressions shared by the jobs. All are built-in Spark functions, so they
stay inside whole-stage code generation; none depends on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..config import LANGS, MISSING_LANG, UNKNOWN_LANG

MICROS_PER_DAY = 86_400_000_000

# Large primes (all above 2^31), used as strides of seeded permutations: a stride
# that is prime and larger than the range size is coprime with it.
PERMUTATION_PRIMES = (2147483647, 2147483659, 2147483693, 2147483713,
                      2147483743, 2147483777, 2147483783, 2147483813)


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(ts) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def day_start_micros(day) -> Column:
    """Epoch microseconds of 00:00 UTC of a date."""
    return F.unix_date(col(day)).cast("bigint") * F.lit(MICROS_PER_DAY)


def action_lang(l="l", cl="cl") -> Column:
    """Language of an action: first two characters of ``l``, else of ``cl``, else ''."""
    return F.coalesce(F.substring(F.coalesce(col(l), col(cl)), 1, 2), F.lit(""))


def raw_language(l="l", cl="cl") -> Column:
    """Language as logged: ``l``, else ``cl`` when ``l`` is null (may be null)."""
    return F.coalesce(col(l), col(cl))


def game_type(gt="gt") -> Column:
    """First character of a logged game type (case kept), ``m`` when missing."""
    return F.coalesce(F.substring(col(gt), 1, 1), F.lit("m"))


def lang_or_default(lang) -> Column:
    """Map a raw rating language to a served one: missing or empty -> en, unknown -> pt."""
    c = col(lang)
    return (F.when(c.isNull() | (c == ""), F.lit(MISSING_LANG))
            .when(c.isin(*LANGS), c)
            .otherwise(F.lit(UNKNOWN_LANG)))


def lang_order(lang) -> Column:
    """Sort key of a tag language: position in LANGS, other codes after them."""
    c = col(lang)
    key = F.lit(len(LANGS))
    for pos in range(len(LANGS) - 1, -1, -1):
        key = F.when(c == LANGS[pos], F.lit(pos)).otherwise(key)
    return key


def round_half_even_ratio(p, q) -> Column:
    """round(p / q) to an integer, ties to even, for integer p >= 0 and q > 0; exact."""
    p, q = col(p).cast("bigint"), col(q).cast("bigint")
    # (p - p % q) is a multiple of q, so the division is exact below 2^53.
    n = F.round((p - p % q) / q).cast("bigint")
    r2 = (p % q) * 2
    up = (r2 > q) | ((r2 == q) & (n % 2 == 1))
    return n + F.when(up, F.lit(1)).otherwise(F.lit(0))


def milli(rate) -> Column:
    """A rating with three decimals as an exact integer number of thousandths."""
    return F.round(col(rate) * 1000).cast("bigint")


def from_milli(x) -> Column:
    return col(x) / F.lit(1000.0)


def r3(c) -> Column:
    """Round to three decimals, half to even."""
    return F.bround(col(c), 3)


def milli_text(m) -> Column:
    """Shortest decimal text of a number given in thousandths: 350 -> 0.35, 1000 -> 1."""
    m = col(m).cast("bigint")
    whole = (m / 1000).cast("bigint").cast("string")
    frac = F.regexp_replace(F.lpad((m % 1000).cast("string"), 3, "0"), "0+$", "")
    return F.when(frac == "", whole).otherwise(F.concat(whole, F.lit("."), frac))


def id_index(c) -> Column:
    """Non-negative 31-bit index of a 64-bit id: (id ^ (id >>> 32)) & (2^31 - 1)."""
    v = col(c).cast("bigint")
    return v.bitwiseXOR(F.shiftrightunsigned(v, 32)).bitwiseAND(F.lit(2147483647)).cast("int")


def md5_prefix_value(text) -> Column:
    """Integer value of the first 8 hexadecimal digits of md5(text)."""
    return F.conv(F.substring(F.md5(col(text)), 1, 8), 16, 10).cast("bigint")


def seeded_hash(seed: int, *cols) -> Column:
    """Repeatable pseudo-random order key: a hash of the seed and the given columns."""
    return F.xxhash64(F.lit(seed), *[col(c) for c in cols])


def seeded_positions(n, k: int, seed: int, *cols) -> Column:
    """``min(k, n)`` distinct positions of 1..n, chosen pseudo-randomly from a seed.

    A seeded affine permutation ``(b + j * a) mod n`` with a prime stride ``a``
    larger than any range, so the positions never repeat. The choice only depends
    on the seed and the given columns.
    """
    n = col(n).cast("bigint")
    h = seeded_hash(seed, *cols)
    offset = F.pmod(h, n)
    primes = F.array(*[F.lit(p).cast("bigint") for p in PERMUTATION_PRIMES])
    stride = F.pmod(F.element_at(primes, (F.pmod(F.shiftright(h, 40), F.lit(len(PERMUTATION_PRIMES))) + 1)
                                 .cast("int")), n)
    count = F.least(n, F.lit(k).cast("bigint"))
    return F.when(n <= 0, F.array().cast("array<bigint>")).otherwise(
        F.transform(F.sequence(F.lit(0).cast("bigint"), count - 1),
                    lambda j: F.pmod(offset + j * stride, n) + 1))


def is_decimal_text(c) -> Column:
    """True when the text is a plain finite decimal number such as 4.167, -2 or .5."""
    return col(c).rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")
