"""Helpers for timestamp strings, epoch seconds, and the partition and folder names derived from them.

An order book timestamp is a string with two interpretations. Its *event time* applies the UTC offset and
drives lake partitioning and all analysis. Its *wall-clock time* is the first 19 characters read as UTC,
which is what export windows filter on. Operators work on whole epoch seconds in a `second` column.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from spreadlake.functions.columns import ColumnOrName, column
from spreadlake.schemas import LAKE_PARTITION_COLUMNS

SECONDS_PER_MINUTE = 60
SECONDS_PER_TEN_MINUTES = 600
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

# yyyy-MM-ddTHH:mm:ss, an optional fraction, and an optional Z or offset. The cast validates the date.
VALID_TIME_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
    r"(?:\.\d+)?(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?\z"
)
# Fast path for the format that nearly all timestamps use. The cast also validates the time of day.
_CANONICAL_TIME_PATTERN = r"\A[1-9]\d\d\d-\d\d-\d\dT\d\d:\d\d:\d\d\+00:00\z"

# A batch folder name contains its window end, then its window start, each as yyyyMMddHHmmss.
BATCH_FOLDER_TEMPLATE = "spread_book_{end}_{start}.csv"

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def epoch_micros(dt: datetime) -> int:
    """Convert a datetime to epoch microseconds, treating a naive datetime as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=UTC)
    return (aware_dt - _EPOCH) // timedelta(microseconds=1)


def utc_datetime(second: int) -> datetime:
    """Convert an epoch second to a UTC datetime."""
    return _EPOCH + timedelta(seconds=second)


def epoch_second_bounds(start: datetime, end: datetime) -> tuple[int, int]:
    """Return the first and last whole epoch seconds within an inclusive range."""
    return (
        -(-epoch_micros(start) // MICROS_PER_SECOND),
        epoch_micros(end) // MICROS_PER_SECOND,
    )


def floor_to(value: ColumnOrName, step: int, offset: int = 0) -> Column:
    """Floor an integer to the start of its bucket, for buckets of size `step` aligned to `offset`."""
    value = column(value)
    return value - F.pmod(value - offset, F.lit(step))


def floor_second(timestamp: ColumnOrName) -> Column:
    """Round a timestamp down to an epoch second."""
    return F.unix_seconds(timestamp)


def ceil_second(timestamp: ColumnOrName) -> Column:
    """Round a timestamp up to an epoch second."""
    return F.unix_seconds(timestamp) + (
        F.pmod(F.unix_micros(timestamp), F.lit(MICROS_PER_SECOND)) > 0
    ).cast("long")


def second_to_timestamp(second: ColumnOrName) -> Column:
    """Convert an epoch second to a timestamp."""
    return F.timestamp_seconds(second)


def utc_date(second: ColumnOrName) -> Column:
    """Return the UTC date of an epoch second."""
    return F.date_from_unix_date(F.floor(column(second) / SECONDS_PER_DAY).cast("int"))


def wall_clock_second(text: ColumnOrName) -> Column:
    """Parse a timestamp string's wall-clock time as an epoch second; return null if it is invalid."""
    text = column(text)
    # A valid timestamp is ASCII, and slicing bytes is cheaper than counting characters.
    prefix = F.substring(text.cast("binary"), 1, 19).cast("string")
    wall_clock = F.when(
        text.rlike(_CANONICAL_TIME_PATTERN) | text.rlike(VALID_TIME_PATTERN), prefix
    ).try_cast("timestamp_ntz")
    return (wall_clock - F.lit("1970-01-01").cast("timestamp_ntz")).cast("long")


def offset_seconds(text: ColumnOrName) -> Column:
    """Return the UTC offset of a valid timestamp string in seconds, positive if ahead of UTC."""
    text = column(text)
    sign = F.substring(text, -6, 1)
    hours, minutes = (
        F.substring(text, start, 2).try_cast("long") for start in (-5, -2)
    )
    magnitude = hours * SECONDS_PER_HOUR + minutes * SECONDS_PER_MINUTE
    return (
        F.when(text.endswith("+00:00"), 0)
        .when(sign == "+", magnitude)
        .when(sign == "-", -magnitude)
        .otherwise(0)
    )


def event_second(text: ColumnOrName) -> Column:
    """Parse a timestamp string's event time, floored to an epoch second; return null if it is invalid."""
    return wall_clock_second(text) - offset_seconds(text)


def fraction_micros(text: ColumnOrName) -> Column:
    """Extract the fractional seconds of a valid timestamp string, truncated to microseconds."""
    text = column(text)
    digits = F.rpad(F.regexp_extract(text, r"\.(\d{1,6})", 1), 6, "0")
    return F.when(F.substring(text, 20, 1) == ".", digits.try_cast("long")).otherwise(0)


def event_time(text: ColumnOrName, second: ColumnOrName | None = None) -> Column:
    """Parse a timestamp string's event time with fractional seconds. Pass `second` if it is already parsed."""
    second = event_second(text) if second is None else column(second)
    return F.timestamp_micros(second * MICROS_PER_SECOND + fraction_micros(text))


def event_micros() -> Column:
    """Return a spread row's event time in epoch microseconds. Requires the `second` column."""
    return F.col("second") * MICROS_PER_SECOND + fraction_micros("orderbook_timestamp")


def _zero_pad(number: Column, width: int) -> Column:
    """Zero-pad to `width` digits without truncating, since a UTC offset can push the year to 10000."""
    digits = number.cast("string")
    return F.lpad(digits, F.greatest(F.length(digits), F.lit(width)), "0")


def partition_keys(second: ColumnOrName) -> dict[str, Column]:
    """Return the zero-padded UTC year, month, day, hour and minute of an epoch second."""
    date = utc_date(second)
    second_of_day = F.pmod(column(second), F.lit(SECONDS_PER_DAY))
    return {
        "year": _zero_pad(F.year(date), 4),
        "month": _zero_pad(F.month(date), 2),
        "day": _zero_pad(F.dayofmonth(date), 2),
        "hour": _zero_pad(F.floor(second_of_day / SECONDS_PER_HOUR), 2),
        "minute": _zero_pad(
            F.floor(second_of_day % SECONDS_PER_HOUR / SECONDS_PER_MINUTE), 2
        ),
    }


def partition_keys_from_path(file_path: ColumnOrName) -> dict[str, Column]:
    """Extract the five partition keys from a lake file path."""
    return {
        key: F.regexp_extract(file_path, rf"/{key}=(\d+)/", 1)
        for key in LAKE_PARTITION_COLUMNS
    }


def _fill_template(template: str, *values: Column) -> Column:
    """Replace a template's `{}` placeholders in order. This is faster than `format_string`."""
    prefix, *literals = map(F.lit, template.split("{}"))
    return F.concat(
        prefix, *(part for pair in zip(values, literals, strict=True) for part in pair)
    )


def format_iso_time(second: ColumnOrName) -> Column:
    """Format an epoch second in the exchange's usual ISO 8601 format, such as 2025-01-01T00:04:34+00:00."""
    second_of_minute = _zero_pad(F.pmod(column(second), F.lit(SECONDS_PER_MINUTE)), 2)
    return _fill_template(
        "{}-{}-{}T{}:{}:{}+00:00", *partition_keys(second).values(), second_of_minute
    )


def second_from_fields(*fields: ColumnOrName) -> Column:
    """Build an epoch second from UTC year, month, day, hour, minute and optional second strings."""
    int_fields = [column(field).try_cast("int") for field in fields]
    int_fields += [F.lit(0)] * (6 - len(int_fields))
    return F.unix_seconds(F.try_make_timestamp(*int_fields, F.lit("UTC")))


def _format_compact_time(second: Column) -> Column:
    return F.concat(
        *partition_keys(second).values(),
        _zero_pad(F.pmod(second, F.lit(SECONDS_PER_MINUTE)), 2),
    )


def batch_folder(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the batch folder name for a window between two epoch seconds."""
    template = BATCH_FOLDER_TEMPLATE.format(end="{}", start="{}")
    return _fill_template(
        template, _format_compact_time(column(end)), _format_compact_time(column(start))
    )


def utc_fields(dt: datetime) -> tuple[str, ...]:
    """Return the zero-padded UTC year, month, day, hour, minute and second of a datetime."""
    utc = utc_datetime(epoch_micros(dt) // MICROS_PER_SECOND)
    return f"{utc.year:04d}", *f"{utc:%m %d %H %M %S}".split()


def batch_folder_name(start: datetime, end: datetime) -> str:
    """Return the batch folder name for a window between two datetimes, truncated to whole seconds."""
    start_text, end_text = ("".join(utc_fields(dt)) for dt in (start, end))
    return BATCH_FOLDER_TEMPLATE.format(end=end_text, start=start_text)


def parse_batch_window(folder: ColumnOrName) -> tuple[Column, Column]:
    """Parse the window start and end, as epoch seconds, from a batch folder name."""
    timestamp_pattern = r"(\d{4,5})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)"
    pattern = BATCH_FOLDER_TEMPLATE.format(
        end=timestamp_pattern, start=timestamp_pattern
    )
    fields = [F.regexp_extract(folder, pattern, group) for group in range(1, 13)]
    return second_from_fields(*fields[6:]), second_from_fields(*fields[:6])
