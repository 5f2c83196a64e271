"""Compare a DataFrame with expected rows, ignoring row order."""

import math


def assert_rows(df, expected, schema=None, key=1, rel=1e-9, tolerance=1e-9):
    """Assert that ``df`` matches ``expected`` after sorting both by the first ``key`` columns.

    ``schema``, if given, is the expected schema as a DDL string.
    """
    if schema:
        assert ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes) == schema

    def sort_key(row):
        return [(value is not None, value) for value in row[:key]]

    actual = sorted(collect_rows(df), key=sort_key)
    expected = sorted(map(tuple, expected), key=sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row)
        assert actual_row == expected_row or all(
            _is_close(*pair, rel, tolerance) for pair in zip(actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def collect_rows(df):
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def _is_close(actual, expected, rel, tolerance):
    if isinstance(actual, float) and expected is not None:
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=rel, abs_tol=tolerance
        )
    return actual == expected
