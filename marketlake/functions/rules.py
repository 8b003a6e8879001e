"""Column expressions for the order and payment rules.

All rules are built from Spark's own functions so they run inside whole-stage
code generation; nothing here evaluates Python per row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text form of purchase times, and the pattern a text must match to be parsed.
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

# Order statuses derived from milestone times.
PROCESSING, DELIVERED, SHIPPED, APPROVED, CREATED = (
    "processing", "delivered", "shipped", "approved", "created")

DEFAULT_AS_OF = dt.datetime(2024, 1, 1, 0, 0, 0)
DEFAULT_SEED = 42


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fill_default(c: Column | str, value: str) -> Column:
    """NULL becomes ``value``; an empty string stays as it is."""
    return F.coalesce(col_(c), F.lit(value))


def format_timestamp(c: Column | str) -> Column:
    """A zone-free timestamp as 'yyyy-MM-dd HH:mm:ss' text (NULL stays NULL)."""
    return F.substring(col_(c).cast("string"), 1, 19)


def parse_timestamp(c: Column | str) -> Column:
    """Parse 'yyyy-MM-dd HH:mm:ss' text into a zone-free timestamp.

    Text in another form, or naming an impossible date, gives NULL, never an error.
    """
    text = col_(c)
    return F.when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def add_minutes(ts: Column | str, minutes: Column | int) -> Column:
    """A milestone derived from a base time and a minute offset."""
    m = minutes if isinstance(minutes, Column) else F.lit(minutes)
    return F.timestamp_add("MINUTE", m, col_(ts))


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Elapsed seconds from ``start`` to ``end`` divided by 60, truncated toward zero
    (negative when ``end`` is earlier); NULL when either is NULL."""
    seconds = F.timestamp_diff("SECOND", col_(start), col_(end))
    return ((seconds - seconds % 60) / 60).cast("bigint")


def calendar_days_between(start: Column | str, end: Column | str) -> Column:
    """Calendar days from the date of ``start`` to the date of ``end``; the times of
    day are ignored."""
    return F.datediff(F.to_date(col_(end)), F.to_date(col_(start)))


def month_start(ts: Column | str) -> Column:
    """The first day of the calendar month of a timestamp, as a date."""
    return F.trunc(F.to_date(col_(ts)), "month")


def minus_one_day(ts: Column | str) -> Column:
    """The same time of day, one calendar day earlier."""
    return col_(ts) - F.expr("INTERVAL 1 DAY")


def order_status_as_of(as_of: dt.datetime = DEFAULT_AS_OF,
                       delivered: str = "order_delivered_customer_date",
                       carrier: str = "order_delivered_carrier_date",
                       approved: str = "order_approved_at") -> Column:
    """Status from milestone times as of a moment; the first rule that holds wins.

    Milestones are not assumed to be in order, so each is tested on its own.
    """
    moment = F.lit(str(as_of)).cast("timestamp_ntz")
    return (F.when(F.col(delivered) > moment, F.lit(PROCESSING))
            .when(F.col(delivered).isNotNull(), F.lit(DELIVERED))
            .when(F.col(carrier).isNotNull(), F.lit(SHIPPED))
            .when(F.col(approved).isNotNull(), F.lit(APPROVED))
            .otherwise(F.lit(CREATED)))


def round_money(c: Column | str, places: int = 2) -> Column:
    """Round a decimal amount half up."""
    return F.round(col_(c), places)


def seeded_hash(tag: str, key: Column | str, seed: int = DEFAULT_SEED) -> Column:
    """A repeatable draw: the first 8 hex digits of md5('seed|tag|key') as an
    unsigned number. It depends only on the key, never on partitioning."""
    digest = F.md5(F.concat(F.lit(f"{seed}|{tag}|"), col_(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def seeded_int(tag: str, key: Column | str, low: int, high: int,
               seed: int = DEFAULT_SEED) -> Column:
    """A repeatable integer in the inclusive range [low, high]."""
    return (F.lit(low) + seeded_hash(tag, key, seed) % (high - low + 1)).cast("int")


def seeded_choice(tag: str, key: Column | str, values: list[str],
                  seed: int = DEFAULT_SEED) -> Column:
    """A repeatable choice from ``values``."""
    index = (seeded_hash(tag, key, seed) % len(values) + 1).cast("int")
    return F.element_at(F.array(*[F.lit(v) for v in values]), index)


def surrogate_key(key: Column | str, seed: int = DEFAULT_SEED) -> Column:
    """A UUID-shaped id from md5('seed|key'): 32 lower-case hex digits in groups of
    8-4-4-4-12. Equal keys give equal ids on every run."""
    h = F.md5(F.concat(F.lit(f"{seed}|"), col_(key).cast("string")))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4),
                       F.substring(h, 13, 4), F.substring(h, 17, 4),
                       F.substring(h, 21, 12))


def json_scalar(c: Column | str, path: str) -> Column:
    """A scalar at a JSON path, NULL when absent."""
    return F.get_json_object(col_(c), path)


def build_path(root: str, c: Column | str) -> Column:
    """Prefix a relative path with a root (NULL in, NULL out)."""
    return F.concat(F.lit(root), col_(c))


def parses_as_number(c: Column | str) -> Column:
    """The text read as a finite number, or NULL when it does not parse."""
    value = col_(c).try_cast("double")
    return F.when(~F.isnan(value) & (F.abs(value) < F.lit(float("inf"))), value)
