"""Split GeoTIFFs of any size into compressed tiles and reproject the tiles."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from rasterloom.functions.sql import assign, struct
from rasterloom.jobs.collection import CollectionJob
from rasterloom.model import Window
from rasterloom.plans.grids import sub_grid_sql
from rasterloom.runtime import checkpoint, repartition_by_keys
from rasterloom.sinks.files import WriteResult
from rasterloom.sinks.geotiff import output_profile_sql, write_geotiffs
from rasterloom.sources.folders import scan_files
from rasterloom.sources.geotiff import (
    inspect_files,
    georeference_status_sql,
    make_source_opener,
)
from rasterloom.storage import DEFAULT_STORAGE, Storage
from rasterloom.tasks import Record
from rasterloom.tiff.directory import TiffError

DEFAULT_TILE_SIZE = 1024

_SWATH_VALUES = 32 << 20


class TiledJobResult(NamedTuple):
    """A manifest with each tile's ``status``, the number written, and the skipped source files."""

    manifest: DataFrame
    n_written: int
    skipped: DataFrame


def retile_and_reproject(
    spark: SparkSession,
    source: str,
    tile_folder: str,
    destination: str,
    job: CollectionJob,
    tile_size: int = DEFAULT_TILE_SIZE,
) -> TiledJobResult:
    """Tile each georeferenced file in a folder or glob, then warp each tile to a file with ``job``.

    Each tile gets its own grid, so neighbouring outputs may not align unless the job specifies a
    resolution. A file that fits in one tile is read once. Larger files are validated first, because
    their tiles are written by many tasks and a corrupt file must not produce partial output.
    """
    files = scan_files(spark, source, job.storage)
    catalog = checkpoint(
        inspect_files(files, job.storage, job.registry, decode_above=tile_size)
    )
    tiles = split_into_tiles(
        catalog.where("placed"), tile_folder, tile_size, job.storage
    )
    skipped = catalog.where("NOT placed").selectExpr(
        "path", f"{georeference_status_sql()} AS status", "reason"
    )
    if tiles.rejected is not None:
        damaged = tiles.rejected.selectExpr(
            "parent", "'damaged'", "'a block does not decode'"
        )
        skipped = skipped.union(damaged)
    return TiledJobResult(*job.to_folder(tiles.files, destination), skipped)


def split_into_tiles(
    catalog: DataFrame,
    destination: str,
    tile_size: int = DEFAULT_TILE_SIZE,
    storage: Storage = DEFAULT_STORAGE,
) -> WriteResult:
    """Write the tiles of each readable file as ``<path>/<tile_row>_<tile_col>.tif``.

    Tiles do not overlap, and edge tiles are cropped rather than padded. The result includes each
    tile's ``parent``, ``tile_row`` and ``tile_col``.

    In a stripped TIFF, horizontally adjacent tiles read the same strips. They are grouped into a
    *swath*, which is decoded once by a single task.
    """
    if tile_size < 1:
        raise ValueError("a tile must have at least one pixel")
    tiles_per_swath = f"greatest(int({_SWATH_VALUES / tile_size**2}D / band_count), 1)"
    tile_origins = (
        catalog.where("readable")
        .selectExpr(
            "*", f"posexplode(sequence(0, height - 1, {tile_size})) AS (tile_row, y0)"
        )
        .selectExpr(
            "*", f"posexplode(sequence(0, width - 1, {tile_size})) AS (tile_col, x0)"
        )
    )
    tiles = assign(
        tile_origins,
        grid=sub_grid_sql(
            "x0",
            "y0",
            f"least({tile_size}, width - x0)",
            f"least({tile_size}, height - y0)",
        ),
        stride=f"{tile_size} * if(layout.tiled, 1, {tiles_per_swath})",
        swath=struct(x="x0 - x0 % stride", y="y0", width="stride", height=tile_size),
    )
    parts = tiles.selectExpr(
        "concat(path, '/', tile_row, '_', tile_col, '.tif') AS output",
        "struct(path AS parent, tile_row, tile_col) AS label",
        f"{output_profile_sql('grid', geokeys='geokeys')} AS profile",
        f"{struct(x=0, y=0, width='grid.width', height='grid.height')} AS window",
        "path",
        "source",
        "swath",
        "x0",
    )

    def read_tiles(
        parts: Iterator[Record],
    ) -> Iterator[tuple[Record, np.ndarray | None]]:
        open_source = make_source_opener(storage)
        for (file, bounds), swath_parts in groupby(
            parts, itemgetter("source", "swath")
        ):
            source = open_source(file)
            swath = Window(**bounds).overlap(source.profile.grid.window)
            try:
                pixels = source.read(swath)
            except TiffError:
                yield from ((part | {"damaged": True}, None) for part in swath_parts)
                continue
            for part in swath_parts:
                yield part, pixels[
                    part["window"]._replace(x=part["x0"], y=swath.y).within(swath)
                ]

    by_swath = repartition_by_keys(parts, "path", "swath").sortWithinPartitions(
        "path", "swath"
    )
    return write_geotiffs(by_swath, read_tiles, destination, storage)
