"""Validate user-supplied reprojection requests and match them to source files."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rasterloom.functions import kernels, nodata
from rasterloom.functions.coordinates import try_parse_epsg
from rasterloom.functions.sql import assign, compute, first_matching_case, quote, struct
from rasterloom.operators.skew import skew_join, lookup_join
from rasterloom.runtime import checkpoint
from rasterloom.sources.geotiff import inspect_files
from rasterloom.storage import DEFAULT_STORAGE, Storage

DEFAULT_CRS = "EPSG:5070"
DEFAULT_METHOD = "nearest"


def validate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests, apply defaults, and add ``override`` and the first error, ``fault``."""
    options = requests.select(
        "request_id", "src_glob", "dst_crs", "sampling_method", "no_data_value"
    )
    parsed = compute(
        options.distinct(),
        dst_crs=f"concat('EPSG:', {try_parse_epsg(f'coalesce(dst_crs, {quote(DEFAULT_CRS)})')})",
        method=f"coalesce(sampling_method, {quote(DEFAULT_METHOD)})",
        override=nodata.parse_override("no_data_value"),
        malformed=nodata.is_malformed_override("no_data_value"),
    )
    error_code = first_matching_case(
        "",
        bad_method=f"method NOT IN ({', '.join(map(quote, kernels.METHODS))})",
        bad_crs="dst_crs IS NULL",
        bad_nodata="malformed",
    )
    return assign(parsed, fault=f"nullif({error_code}, '')").drop(
        "sampling_method", "no_data_value"
    )


def match_files(requests: DataFrame, files: DataFrame) -> DataFrame:
    """Join each request to the files whose full ``path`` matches its ``src_glob``.

    ``*`` matches any sequence of characters except ``/``. To allow an equi-join, each distinct
    glob is reduced to a ``stem`` (the folder prefix before its first wildcard) and a ``shape``
    (the literal prefix and suffix lengths of each component that contains a wildcard).
    A path is joined only to shapes whose stem is one of its ancestor folders. Masking a path and
    a matching glob with the same shape produces the same join key.
    """
    affix_lengths = struct(
        head="instr(part, '*') - 1", tail="instr(reverse(part), '*') - 1"
    )
    globs = assign(
        checkpoint(requests.select("src_glob").dropna().distinct()),
        stem="regexp_extract(src_glob, '^([^*]*/)?')",
        shape=f"transform(split(src_glob, '/'), part -> {affix_lengths})",
        mask=_mask_path_sql("src_glob"),
    )
    shapes = globs.selectExpr("stem", "size(shape) AS depth", "shape").distinct()
    stem_sql = "if(n = 0, '', concat(substring_index(path, '/', n), '/'))"
    path_stems = assign(files, depth="size(split(path, '/'))").selectExpr(
        "*", f"explode(transform(sequence(0, depth - 1), n -> {stem_sql})) AS stem"
    )
    path_shapes = skew_join(path_stems, shapes, ["stem", "depth"], "path", "shape")
    masked_paths = checkpoint(
        assign(path_shapes, mask=_mask_path_sql("path")).drop("stem", "depth")
    )
    candidates = skew_join(
        masked_paths, globs.drop("stem"), ["mask", "shape"], "path", "src_glob"
    )

    escaped_glob = r"regexp_replace(src_glob, r'([\p{Punct}&&[^*]])', r'\\$1')"
    pattern = rf"concat('^', regexp_replace({escaped_glob}, r'\*+', '[^/]*'), r'\z')"
    matches = checkpoint(
        candidates.where(f"path RLIKE {pattern}").drop("mask", "shape")
    )
    return skew_join(matches, requests, ["src_glob"], "path", "request_id")


def match_catalog(
    requests: DataFrame,
    files: DataFrame,
    storage: Storage = DEFAULT_STORAGE,
    headers_only: bool = False,
) -> DataFrame:
    """Join :func:`match_files` results to catalog rows. Only matched files are read, once each."""
    matches = checkpoint(match_files(requests, files.select("path")))
    matched_files = files.join(
        matches.select("path").distinct().hint("shuffle_hash"), "path", "left_semi"
    )
    catalog = inspect_files(matched_files, storage, headers_only=headers_only)
    return lookup_join(matches, catalog, ["path"], "request_id")


def choose_nodata(matches: DataFrame) -> DataFrame:
    """Resolve ``nodata`` for requests joined to catalog rows, and record its ``nodata_origin``.

    An override takes precedence over the file's ``source_nodata`` if the dtype can represent it.
    """
    with_override = compute(
        matches, source_nodata="nodata", held=nodata.sentinel("override", "dtype")
    )
    nodata_origin = first_matching_case(
        "none",
        malformed="malformed",
        out_of_range="override IS NOT NULL AND held IS NULL",
        override="override IS NOT NULL",
        source="source_nodata IS NOT NULL",
    )
    resolved_nodata = "if(malformed OR override IS NOT NULL, held, source_nodata)"
    return assign(
        with_override, nodata_origin=nodata_origin, nodata=resolved_nodata
    ).drop("held")


def _mask_path_sql(path: str) -> str:
    masked_part = "concat(left(part, fixed.head), '*', right(part, fixed.tail))"
    parts = f"zip_with(split({path}, '/'), shape, (part, fixed) -> if(fixed.head < 0, part, {masked_part}))"
    return f"array_join({parts}, '/')"
