"""Parse ``vanilla_tor`` bootstrap logs.

Each line starts with the elapsed time in seconds: ``3.31 [notice] progress 25%: text`` or
``5.77 [warn] text``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    struct,
    substring_index,
    transform,
    trim,
    unhex,
)

_PROGRESS_LINE_PATTERN = r"(?dm)^\d{1,9}\.\d\d \[notice\] progress \d{1,3}(?=%:)"
_WARNING_PATTERN = r"\[warn\]([^\n]*)"


def extract_stage_times(log: Column | str) -> Column:
    """Extract the bootstrap stages as (``stage``, ``hundredths``) structs in ascending stage order.

    If a stage is logged more than once, its earliest time is used. Times are integer hundredths of
    a second, which keeps their differences exact.
    """

    def parse_event(line: Column) -> Column:
        seconds = substring_index(line, " ", 1)
        return struct(
            substring_index(line, " ", -1).cast("int").alias("stage"),
            replace(seconds, lit(".")).cast("long").alias("hundredths"),
        )

    def deduplicate_by_stage(events: Column) -> Column:
        return F.filter(
            events,
            lambda event, i: ~event["stage"].eqNullSafe(get(events, i - 1)["stage"]),
        )

    events = sort_array(
        transform(regexp_extract_all(log, lit(_PROGRESS_LINE_PATTERN), 0), parse_event)
    )
    # Bind the array to a lambda argument so it is evaluated once rather than per element.
    return transform(array(events), deduplicate_by_stage)[0]


def extract_warning_templates(log: Column | str) -> Column:
    """Extract warnings in log order, replacing numbers with ``#`` and normalizing whitespace."""

    def to_template(warning: Column) -> Column:
        return trim(
            regexp_replace(regexp_replace(warning, r"\d+", "#"), r"[ \t\r]+", " ")
        )

    templates = transform(
        regexp_extract_all(log, lit(_WARNING_PATTERN), 1), to_template
    )
    return array_remove(templates, "")


def log_digest(log: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest, used to deduplicate logs without shuffling their text."""
    return unhex(sha2(log, 256))
