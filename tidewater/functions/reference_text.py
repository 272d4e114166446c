"""The cleaning rules of :mod:`tidewater.functions.cleaning` as DuckDB SQL expression text.

Used only to write the reference SQL that states, in a second engine, what
several jobs must return; the jobs themselves never run this text.
"""

from __future__ import annotations

import codecs

from tidewater.functions.cleaning import _DECIMAL_PATTERN, _INT_PATTERN, _WALLCLOCK_PATTERN


def _full(pattern: str) -> str:
    return pattern.removeprefix("^").removesuffix(r"\z")


def trim(c: str) -> str:
    return f"trim({c}, ' ')"


def name_key(c: str) -> str:
    return f"lower(trim({c}, ' '))"


def integer(c: str) -> str:
    t = trim(c)
    return f"(CASE WHEN regexp_full_match({t}, '{_full(_INT_PATTERN)}') THEN TRY_CAST({t} AS INTEGER) END)"


def decimal(c: str, precision: int, scale: int) -> str:
    t = f"replace({trim(c)}, ',', '.')"
    return (
        f"(CASE WHEN regexp_full_match({t}, '{_full(_DECIMAL_PATTERN)}') "
        f"THEN TRY_CAST({t} AS DECIMAL({precision},{scale})) END)"
    )


def money(c: str) -> str:
    return decimal(c, 18, 2)


def rate(c: str) -> str:
    return decimal(c, 18, 4)


def flag(c: str) -> str:
    s = f"lower({trim(c)})"
    i = integer(c)
    return f"(CASE WHEN {s} = 'true' THEN TRUE WHEN {s} = 'false' THEN FALSE WHEN {i} IS NOT NULL THEN {i} <> 0 END)"


def hour(c: str) -> str:
    i = integer(c)
    return f"(CASE WHEN {i} BETWEEN 0 AND 255 THEN CAST({i} AS SMALLINT) END)"


def wallclock(c: str) -> str:
    t = trim(c)
    p = f"regexp_split_to_array({t}, '[/ :]')"
    return (
        f"(CASE WHEN regexp_full_match({t}, '{_full(_WALLCLOCK_PATTERN)}') THEN try(make_timestamp("
        f"CAST({p}[3] AS BIGINT), CAST({p}[1] AS BIGINT), CAST({p}[2] AS BIGINT), "
        f"coalesce(CAST({p}[4] AS BIGINT), 0), coalesce(CAST({p}[5] AS BIGINT), 0), "
        f"coalesce(CAST({p}[6] AS DOUBLE), 0))) END)"
    )


def date_key(ts: str) -> str:
    return f"CAST(year({ts}) * 10000 + month({ts}) * 100 + day({ts}) AS INTEGER)"


def _cp1252_code_points() -> list[int]:
    """Code point of every byte 0x80-0x9F in Windows-1252 (undefined bytes keep their value)."""
    out = []
    for b in range(0x80, 0xA0):
        try:
            out.append(ord(codecs.decode(bytes([b]), "cp1252")))
        except UnicodeDecodeError:
            out.append(b)
    return out


def decode_cp1252(blob: str) -> str:
    """Windows-1252 bytes to text, one byte at a time through its hexadecimal form."""
    table = "[" + ", ".join(str(cp) for cp in _cp1252_code_points()) + "]"
    byte = f"CAST('0x' || substr(to_hex({blob}), 2 * i + 1, 2) AS INTEGER)"
    char = f"CASE WHEN {byte} BETWEEN 128 AND 159 THEN chr({table}[{byte} - 127]) ELSE chr({byte}) END"
    return f"array_to_string(list_transform(range(0, octet_length({blob})), lambda i: {char}), '')"
