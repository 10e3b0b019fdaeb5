"""Seeded, partition-independent random draws as Column expressions.

Every draw is a pure function of a seed, a tag naming the draw and a row key:
``draw(tag) = xxhash64(row_seed, tag_code)`` with ``row_seed =
xxhash64(seed, key)``. The same seed and key give the same values whatever the
partitioning, and each draw is a couple of native hash calls inside whole-stage
code generation, with no Python in the loop. Spark's ``rand(seed)`` is not used
because its values depend on the partition layout.

``row_seed`` should be computed once per row in an inner projection and the
draws taken from that column.
"""

from __future__ import annotations

import zlib

from pyspark.sql import Column
from pyspark.sql import functions as F

BASE36_DIGITS = 10  # 36**10 < 2**63, so up to ten base-36 digits come from one draw


def row_seed(seed: int, key: Column) -> Column:
    """The per-row hash from which every draw of that row is derived."""
    return F.xxhash64(F.lit(int(seed)).cast("bigint"), key.cast("bigint"))


def tag_code(tag: str) -> int:
    """A stable 32-bit code naming a draw."""
    return zlib.crc32(tag.encode("utf-8"))


def draw(base: Column, tag: str) -> Column:
    """A uniformly distributed signed 64-bit value for draw ``tag`` of the row."""
    return F.xxhash64(base, F.lit(tag_code(tag)).cast("bigint"))


def random_int(base: Column, tag: str, low: int, high: int) -> Column:
    """Uniform integer in ``[low, high]``, both ends included."""
    return (F.lit(low).cast("bigint") + F.pmod(draw(base, tag), F.lit(high - low + 1).cast("bigint")))


def random_cents(base: Column, tag: str, low_cents: int, high_cents: int) -> Column:
    """Uniform whole number of cents in ``[low_cents, high_cents]``."""
    return random_int(base, tag, low_cents, high_cents)


def random_amount(base: Column, tag: str, low: float, high: float) -> Column:
    """Uniform amount with two decimals in ``[low, high]``, as a double."""
    cents = random_cents(base, tag, round(low * 100), round(high * 100))
    return (cents.cast("double") / F.lit(100.0)).alias(tag)


def random_token(base: Column, tag: str, length: int) -> Column:
    """Fixed-length text of upper-case ``A-Z0-9``, one base-36 digit per character.

    Tokens longer than ten characters join several ten-character draws.
    """
    parts = []
    remaining, index = length, 0
    while remaining > 0:
        width = min(remaining, BASE36_DIGITS)
        value = F.pmod(draw(base, f"{tag}.{index}"), F.lit(36**width).cast("bigint"))
        parts.append(F.lpad(F.upper(F.conv(value.cast("string"), 10, 36)), width, "0"))
        remaining -= width
        index += 1
    return parts[0] if len(parts) == 1 else F.concat(*parts)


def random_choice(base: Column, tag: str, values: list[str]) -> Column:
    """A uniform pick from a literal list."""
    if not values:
        return F.lit(None).cast("string")
    index = F.pmod(draw(base, tag), F.lit(len(values)).cast("bigint")).cast("int") + 1
    return F.element_at(F.array(*[F.lit(v) for v in values]), index)


def random_child_choice(base: Column, tag: str, parent: Column, children: dict[str, list[str]]) -> Column:
    """A uniform pick from the list belonging to ``parent`` in a literal map of lists."""
    mapping = F.create_map(
        *[item for key, values in children.items() for item in (F.lit(key), F.array(*[F.lit(v) for v in values]))]
    )
    options = F.element_at(mapping, parent)
    index = F.pmod(draw(base, tag), F.size(options).cast("bigint")).cast("int") + 1
    return F.when(F.size(options) > 0, F.element_at(options, index))


def random_identity(base: Column, tag: str, domain: str) -> tuple[Column, Column]:
    """A random name (two tokens of 8 and 10 ``A-Z0-9`` characters) and e-mail address.

    The address is ten lower-case ``a-z0-9`` characters, ``@`` and ``domain``;
    the name and address are drawn independently.
    """
    name = F.concat(
        random_token(base, f"{tag}_name.first", 8), F.lit(" "), random_token(base, f"{tag}_name.last", 10)
    )
    email = F.concat(F.lower(random_token(base, f"{tag}_email", 10)), F.lit("@" + domain))
    return name, email


def line_total(quantity: Column, unit_cents: Column) -> Column:
    """Quantity times a unit price in whole cents, as a double exact to the cent.

    Computed in integer cents so no binary rounding creeps in before the one
    division; discounts, tax and shipping are not applied.
    """
    return (quantity.cast("bigint") * unit_cents.cast("bigint")).cast("double") / F.lit(100.0)


def random_timestamp_text(base: Column, tag: str, start: str, days: int) -> Column:
    """``start`` plus 0 to ``days - 1`` days plus 0 to 86400 seconds, as ``yyyy-MM-ddTHH:mm:ss`` text.

    Computed on ``timestamp_ntz`` so the session time zone cannot shift it.
    """
    day = random_int(base, f"{tag}.day", 0, days - 1).cast("int")
    second = random_int(base, f"{tag}.sec", 0, 86400).cast("int")
    moment = F.to_timestamp_ntz(F.lit(start)) + F.make_dt_interval(day, F.lit(0), F.lit(0), second)
    return F.date_format(moment, "yyyy-MM-dd'T'HH:mm:ss")


def with_nulls(base: Column, tag: str, value: Column, null_percent: int) -> Column:
    """``value``, or null for ``null_percent`` percent of rows."""
    return F.when(random_int(base, f"{tag}.null", 0, 99) >= F.lit(null_percent), value)


def format_id(prefix: str, number: Column, digits: int) -> Column:
    """Prefix plus the number zero-padded to ``digits`` (wider numbers are not cut)."""
    return F.format_string(f"{prefix}%0{digits}d", number.cast("bigint"))
