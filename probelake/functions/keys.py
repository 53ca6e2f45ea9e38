"""Extract metadata from object keys."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import array, array_remove, col, when

from probelake.catalog import TESTS


def extract_test_names(
    key_col: str, tests: Collection[str] = TESTS, delimiter: str = "-"
) -> Column:
    """Return an array of the ``tests`` whose names appear between two delimiters in ``key_col``.

    Matching the surrounding hyphens prevents ``vanilla_tor`` objects from being loaded as ``tor``.
    """
    matches = [col(key_col).contains(f"{delimiter}{test}{delimiter}") for test in tests]
    names = [
        when(is_match, test).otherwise("") for is_match, test in zip(matches, tests)
    ]
    # Unlike array_compact, this supports whole-stage codegen, which avoids copying the raw lines.
    return array_remove(array(*names), "")
