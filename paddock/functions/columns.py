"""Column expressions used across the jobs.

All of them are built from `pyspark.sql.functions`, so they run inside the JVM and
whole-stage code generation, and all are safe under ANSI mode: text that cannot be
parsed gives null rather than an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLIS_PER_DAY = 86_400_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def concat_labels(*cols, sep: str = " ") -> Column:
    """Join values into a label; a null part is written `NA`."""
    return F.concat_ws(sep, *[F.coalesce(_col(c).cast("string"), F.lit("NA")) for c in cols])


def strip_non_ascii(c) -> Column:
    """Delete every non-ASCII character (no transliteration): `Jörg` -> `Jrg`."""
    return F.regexp_replace(_col(c), r"[^\x00-\x7F]", "")


def driver_label(forename="forename", surname="surname") -> Column:
    """`forename surname` with non-ASCII letters deleted and null parts as `NA`."""
    return strip_non_ascii(concat_labels(forename, surname, sep=" "))


def format_percent(part, whole) -> Column:
    """`part` of `whole` as a percentage with one decimal, rounded half to even: 9 of 16 -> `56.2%`.

    Tenths of a per cent are rounded as whole numbers, so exact halves are recognised.
    """
    part, whole = _col(part).cast("long"), _col(whole).cast("long")
    down, rest = F.floor(part * 1000 / whole), F.pmod(part * 1000, whole)
    up = (2 * rest > whole) | ((2 * rest == whole) & (down % 2 == 1))
    return F.when(whole > 0, F.format_string("%.1f%%", (down + up.cast("int")) / 10.0))


def parse_dmy(c) -> Column:
    """Day/month/four-digit-year text to a date; other layouts and impossible dates give null."""
    text = _col(c)
    return F.when(
        text.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"), F.try_to_date(text, "d/M/yyyy")
    )


def parse_ymd(c) -> Column:
    """A date, or year-month-day text, as a date; other text and impossible dates give null."""
    return _col(c).try_cast("date")


def millis_of_day(c) -> Column:
    """A duration in milliseconds as a clock value: it wraps at 24 hours."""
    return F.pmod(_col(c), F.lit(MILLIS_PER_DAY))


def clock_of_day_millis(c) -> Column:
    """Milliseconds since midnight of a time of day `HH:mm:ss`; other text is null."""
    pattern = r"^([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])$"
    hours, minutes, seconds = (F.regexp_extract(_col(c), pattern, k).try_cast("long") for k in range(1, 4))
    return F.when(_col(c).rlike(pattern), ((hours * 60 + minutes) * 60 + seconds) * 1000)


def full_clock_millis(c) -> Column:
    """Milliseconds of `M:SS.mmm` or `H:MM:SS.mmm`; other text is null."""
    pattern = r"^(?:([0-9]+):(?=[0-9]{2}:))?([0-9]+):([0-9]{2})\.([0-9]{3})$"
    hours, minutes, seconds, millis = (
        F.coalesce(F.regexp_extract(_col(c), pattern, k).try_cast("long"), F.lit(0)) for k in range(1, 5))
    return F.when(_col(c).rlike(pattern), ((hours * 60 + minutes) * 60 + seconds) * 1000 + millis)


def lap_clock_millis(c) -> Column:
    """Milliseconds of the first five characters read as `minutes:seconds`.

    The fraction is dropped: `1:27.452` -> 87000, `10:02.1` -> 602000.
    """
    head = F.substring(_col(c), 1, 5)
    pattern = r"^([0-9]+):([0-9]+)"
    minutes = F.regexp_extract(head, pattern, 1)
    seconds = F.regexp_extract(head, pattern, 2)
    return F.when(
        head.rlike(pattern),
        (minutes.cast("long") * 60 + seconds.cast("long")) * 1000,
    )


def plain_decimal(c) -> Column:
    """Text holding a plain decimal number (`23.456`) as a double, else null (`16:44.718`)."""
    text = F.trim(_col(c))
    return F.when(
        text.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"), text.cast("double")
    )


def _is_leap(year: Column) -> Column:
    return ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)


def anniversary(start, years) -> Column:
    """`start` moved forward by whole years; 29 February falls on 1 March in common years."""
    start = _col(start)
    year = F.year(start) + years
    month, day = F.month(start), F.dayofmonth(start)
    return F.when(
        (month == 2) & (day == 29) & ~_is_leap(year), F.make_date(year, F.lit(3), F.lit(1))
    ).otherwise(F.make_date(year, month, day))


def years_between(start, end) -> Column:
    """Calendar-aware years from `start` to `end`.

    Whole years completed, plus the days since the last anniversary divided by the
    days in that anniversary year: 1985-01-07 to 2008-03-16 is 23 + 69/366.
    """
    start, end = _col(start), _col(end)
    span = F.year(end) - F.year(start)
    whole = F.when(anniversary(start, span) > end, span - 1).otherwise(span)
    last = anniversary(start, whole)
    nxt = anniversary(start, whole + 1)
    return whole.cast("double") + F.datediff(end, last) / F.datediff(nxt, last)


def decade(year, first: int = 1950, last: int = 2019) -> Column:
    """Decade of a year: 1950..1959 -> 1950, ... 2010..2019 -> 2010; others null."""
    year = _col(year)
    return F.when((year >= first) & (year <= last), (year - F.pmod(year, F.lit(10))).cast("int"))


def age_band(age, low: int = 15, high: int = 60, width: int = 5) -> Column:
    """Five-year band of an age, closed on the right: (15, 20] -> `16-20`, ..., else null."""
    age = _col(age)
    upper = F.ceil((age - low) / width).cast("int") * width + low
    return F.when(
        (age > low) & (age <= high),
        F.concat((upper - width + 1).cast("string"), F.lit("-"), upper.cast("string")),
    )


def _cp1252_specials() -> tuple[str, str]:
    """Characters Windows-1252 places at bytes 0x80-0x9F, and those bytes as Latin-1 chars."""
    chars, latin = [], []
    for b in range(0x80, 0xA0):
        try:
            ch = bytes([b]).decode("cp1252")
        except UnicodeDecodeError:
            continue
        chars.append(ch)
        latin.append(chr(b))
    return "".join(chars), "".join(latin)


_CP1252_CHARS, _CP1252_BYTES = _cp1252_specials()


def repair_mojibake(c) -> Column:
    """Undo one round of UTF-8 text decoded as Windows-1252 (`VÃ©rgar` -> `Vérgar`).

    The text is written back as Windows-1252 bytes; when those bytes are valid UTF-8
    and decode to a different text, the decoded text replaces it.  Text that cannot
    be written as Windows-1252, or whose bytes are not UTF-8, is left unchanged.
    """
    text = _col(c)
    encodable = text.rlike("^[\\x00-\\x7F\\xA0-\\xFF" + _CP1252_CHARS + "]*$")
    as_latin1 = F.translate(text, _CP1252_CHARS, _CP1252_BYTES)
    # The guard sits inside the argument: Spark may evaluate `encode` ahead of an
    # enclosing CASE, and it raises on characters outside Latin-1.
    decoded = F.encode(F.when(encodable, as_latin1).otherwise(F.lit("")), "ISO-8859-1").cast("string")
    return F.when(
        encodable & F.is_valid_utf8(decoded) & (decoded != text), decoded
    ).otherwise(text)


def seconds(millis) -> Column:
    return _col(millis) / 1000.0


def round_hundredths(millis) -> Column:
    """Milliseconds as seconds rounded to 0.01 s, half to even, computed on the integer."""
    return F.bround(_col(millis), -1) / 1000.0


def format_clock(millis, with_millis: bool = False) -> Column:
    """Milliseconds as clock text `HH:MM:SS` (or `HH:MM:SS.mmm`), wrapping at 24 hours."""
    ms = millis_of_day(millis)
    text = F.format_string("%02d:%02d:%02d", (ms / 3_600_000).cast("long"),
                           (F.pmod(ms, F.lit(3_600_000)) / 60_000).cast("long"),
                           (F.pmod(ms, F.lit(60_000)) / 1000).cast("long"))
    if with_millis:
        text = F.concat(text, F.format_string(".%03d", F.pmod(ms, F.lit(1000))))
    return F.when(ms.isNotNull(), text)
