"""SQL expressions that derive file names, dates and output destinations from paths."""

from __future__ import annotations

from rasterloom.functions.sql import quote, struct

# The product label used in output names, and the supported file name date patterns in order of
# precedence.
PRODUCT_LABEL = "3IMERG"
DATE_PATTERNS = (r"3IMERG\.([0-9]{8})", r"([0-9]{4}\.[0-9]{2}\.[0-9]{2})")


def file_name(path: str) -> str:
    """Extract the base name of a path (the part after the last slash)."""
    return f"substring_index({path}, '/', -1)"


def parent_folder(path: str) -> str:
    """Extract the parent directory of a path; empty for a top-level file."""
    return f"left({path}, length({path}) - length({file_name(path)}) - 1)"


def has_suffix(path: str, suffix: str) -> str:
    """Check for a case-sensitive suffix, with no dot implied. An empty suffix always matches."""
    return f"endswith({path}, {quote(suffix)})"


def extract_date_token(path: str) -> str:
    """Extract the eight-digit date token from a file name without validating it; null if absent."""
    matches = (
        f"nullif(regexp_extract({file_name(path)}, r'{pattern}'), '')"
        for pattern in DATE_PATTERNS
    )
    return f"replace(coalesce({', '.join(matches)}), '.', '')"


def parse_date_token(token: str) -> str:
    """Parse a ``yyyyMMdd`` token as a date; null if the date is invalid."""
    iso_date = f"regexp_replace({token}, '^(?!0000)(....)(..)(..)', '$1-$2-$3')"
    return f"try_cast({iso_date} AS date)"


def output_prefix(token: str, data_name: str = "", label: str = PRODUCT_LABEL) -> str:
    """Build the prefix ``[<data name>-]<label>.<token>``; null if the token is null."""
    return f"concat({quote(f'{data_name}-{label}.' if data_name else f'{label}.')}, {token})"


def output_name(prefix: str, path: str) -> str:
    """Build a unique output name per source path that is deterministic across runs and retries."""
    return f"concat({prefix}, '_', left(md5({path}), 16), '.tif')"


def destination(folder: str, name: str) -> str:
    """Resolve the file ``name`` under ``folder`` to a struct of sink, bucket and target.

    The sink is ``s3`` for a bucket, ``local`` for a path or ``file://`` URI, else ``rejected``.
    """
    host, directory = (
        f"regexp_extract({folder}, '(?s)^(?:.*?://([^/]*))?(.*)', {group})"
        for group in (1, 2)
    )
    target = f"concat(trim(TRAILING '/' FROM {directory}), '/', {name})"
    is_local = f"({folder} RLIKE '(?i)^file://' OR NOT contains({folder}, '://'))"
    s3 = struct(sink="'s3'", bucket=host, target=f"trim(LEADING '/' FROM {target})")
    local = struct(sink="'local'", bucket="string(NULL)", target=target)
    rejected = struct(sink="'rejected'", bucket="string(NULL)", target="string(NULL)")
    return (
        f"CASE WHEN {folder} RLIKE '(?i)^s3://[^/]' THEN {s3}"
        f" WHEN {is_local} AND {directory} != '' THEN {local} ELSE {rejected} END"
    )
