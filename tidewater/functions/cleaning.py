"""Column expressions that type and clean raw warehouse text.

Every helper takes and returns a ``Column`` built only from built-in Spark SQL
functions, so all cleaning runs inside whole-stage code generation on the
executors; no row ever enters a Python worker.

The rules are strict on purpose: a value that is not exactly in the documented
shape becomes NULL instead of being guessed at.
"""

from __future__ import annotations

import codecs

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str

# Patterns end with \z: a dollar sign would also match before a line break at the end.
_INT_PATTERN = r"^[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"
# M/D/YYYY with an optional H:mm and optional :ss, as written by the order and log extracts.
_WALLCLOCK_PATTERN = (
    r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})(?: ([0-9]{1,2}):([0-5][0-9])(?::([0-5][0-9]))?)?\z"
)
_STRICT_IPV4_PATTERN = r"^([0-9]{1,3})[.]([0-9]{1,3})[.]([0-9]{1,3})[.]([0-9]{1,3})\z"

MONTH_NAMES = [
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
]
DAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: ColumnLike) -> Column:
    """Strip leading and trailing space characters only; tabs and other white space stay."""
    return F.trim(_col(c))


def name_key(c: ColumnLike) -> Column:
    """Matching key of a product or other name: space-trimmed and lower-cased."""
    return F.lower(F.trim(_col(c)))


def parse_int(c: ColumnLike) -> Column:
    """Space-trimmed optional sign and ASCII digits within int range, else NULL."""
    s = F.trim(_col(c))
    return F.when(s.rlike(_INT_PATTERN), s.try_cast("int"))


def parse_decimal(c: ColumnLike, precision: int, scale: int) -> Column:
    """A plain decimal, accepting a decimal comma, rounded half away from zero to ``scale``.

    Exponents, thousands separators and anything else give NULL, as does a value
    that does not fit ``decimal(precision, scale)``.
    """
    s = F.replace(F.trim(_col(c)), F.lit(","), F.lit("."))
    return F.when(s.rlike(_DECIMAL_PATTERN), s.try_cast(f"decimal({precision},{scale})"))


def parse_money(c: ColumnLike) -> Column:
    return parse_decimal(c, 18, 2)


def parse_rate(c: ColumnLike) -> Column:
    return parse_decimal(c, 18, 4)


def parse_coordinate(c: ColumnLike) -> Column:
    return parse_decimal(c, 9, 6)


def parse_flag(c: ColumnLike) -> Column:
    """Bit-like flag: 0 is false, any other integer true, TRUE/FALSE in any case; else NULL."""
    s = F.lower(F.trim(_col(c)))
    i = parse_int(c)
    return (
        F.when(s == F.lit("true"), F.lit(True))
        .when(s == F.lit("false"), F.lit(False))
        .when(i.isNotNull(), i != F.lit(0))
    )


def parse_hour(c: ColumnLike) -> Column:
    """An unsigned tiny integer 0 to 255 (so 200 is kept), else NULL."""
    i = parse_int(c)
    return F.when(i.between(0, 255), i.cast("smallint"))


def parse_wallclock(c: ColumnLike) -> Column:
    """Read ``M/D/YYYY[ H:mm[:ss]]`` as a zone-less timestamp; NULL unless a real date and time.

    The text must have exactly the documented shape.  It is then put in the order
    year, month, day and cast, which gives NULL for 2/30 or 24:00, all without a time
    zone: the session's zone and its daylight-saving rules can never shift the value.
    """
    s = F.trim(_col(c))
    day = F.substring_index(s, " ", 1)
    month_and_day = F.replace(F.substring_index(day, "/", 2), F.lit("/"), F.lit("-"))
    clock = F.substr(s, F.length(day) + 1)
    ordered = F.concat(F.substring_index(day, "/", -1), F.lit("-"), month_and_day, clock)
    return F.when(s.rlike(_WALLCLOCK_PATTERN), ordered.try_cast("timestamp_ntz"))


def date_key(c: ColumnLike) -> Column:
    """yyyymmdd integer key of a date or timestamp; NULL stays NULL."""
    d = _col(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def full_name(first: ColumnLike, last: ColumnLike) -> Column:
    """First name, one space, last name; a NULL part counts as empty text."""
    return F.concat(
        F.coalesce(_col(first), F.lit("")), F.lit(" "), F.coalesce(_col(last), F.lit(""))
    )


def mask_email(c: ColumnLike) -> Column:
    """Replace everything before the first ``@`` with ``***``; NULL stays NULL."""
    return F.regexp_replace(_col(c), r"^[^@]*", "***")


def _cp1252_upper_controls() -> tuple[str, str]:
    """The bytes 0x80-0x9F that Windows-1252 maps to printable characters.

    Decoding as ISO-8859-1 turns every byte into the code point of the same
    value; these pairs then move the 0x80-0x9F range to the Windows-1252
    characters.  Bytes the code page leaves undefined keep their code point.
    """
    src, dst = [], []
    for b in range(0x80, 0xA0):
        try:
            ch = codecs.decode(bytes([b]), "cp1252")
        except UnicodeDecodeError:
            continue
        src.append(chr(b))
        dst.append(ch)
    return "".join(src), "".join(dst)


_CP1252_SRC, _CP1252_DST = _cp1252_upper_controls()


def decode_cp1252(c: ColumnLike) -> Column:
    """Decode Windows-1252 bytes to text (``€``, ``’``, ``–``, ``é`` ...) without a codec setting."""
    return F.translate(F.decode(_col(c), "ISO-8859-1"), _CP1252_SRC, _CP1252_DST)


def _ipv4_parts(ip: Column) -> Column:
    return F.split(ip, "[.]", -1)


def ip_invalid_loose(c: ColumnLike) -> Column:
    """True when an address is NULL or malformed by the loose rule of the log check.

    Invalid: NULL; not exactly four dot-separated parts; a first part that is
    empty or not an integer; any part that is an integer above 255.  Other
    non-integer parts and negative values pass.
    """
    ip = _col(c)
    parts = _ipv4_parts(ip)

    def as_int(i: int) -> Column:
        p = F.try_element_at(parts, F.lit(i))
        return F.when(p.rlike(_INT_PATTERN), p.try_cast("int"))

    above = F.lit(False)
    for i in range(1, 5):
        above = above | F.coalesce(as_int(i) > 255, F.lit(False))
    return (
        ip.isNull()
        | (F.size(parts) != 4)
        | as_int(1).isNull()
        | above
    )


def ip_invalid_strict(c: ColumnLike) -> Column:
    """True unless the address is four dot-separated parts of 1-3 ASCII digits, each 0 to 255."""
    ip = _col(c)
    pat = _STRICT_IPV4_PATTERN
    in_range = F.lit(True)
    for i in range(1, 5):
        in_range = in_range & (F.regexp_extract(ip, pat, i).cast("int") <= 255)
    return F.coalesce(~(ip.rlike(pat) & in_range), F.lit(True))
