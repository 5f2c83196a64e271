"""Compare the final tables of the upload and point streams with Python reference results."""

import math
from collections import defaultdict
from datetime import timedelta
from itertools import pairwise
from operator import itemgetter

import numpy as np

from rasterloom.queries import streams
from tests.support import earth
from tests.support.compare import assert_rows
from tests.support.plain import group_by, warp_file


def sorted_upload_events(tables):
    return sorted(
        tables.files("land_uploads"), key=itemgetter("event_time", "event_id")
    )


def test_sequencefile_stream(spark, tables):
    expected = []
    for event in (
        event for event in sorted_upload_events(tables) if event["event_type"] == "put"
    ):
        status, warped = warp_file(event["raster"], 5070)
        summary = (
            (event["name"], warped.width, warped.height, *warped.checksums())
            if warped
            else [None] * 6
        )
        expected.append((event["event_id"], event["path"], status, *summary))
    schema = (
        "event_id bigint, path string, status string, record_key string, width int, height int, "
        "n_valid bigint, value_sum double, moment double"
    )
    assert_rows(streams.stream_sequencefile(spark, tables.folder), expected, schema)


def test_catalog_stream(spark, tables):
    latest_event_by_path = {
        e["path"]: e
        for e in sorted_upload_events(tables)
        if e["event_type"] in ("put", "delete")
    }
    expected = [
        (path, event["event_id"], event["event_time"], bool(r := event["raster"]))
        + (
            (r.crs, r.width, r.height, r.bands, r.dtype, r.sentinel)
            if r
            else (None,) * 6
        )
        for path, event in latest_event_by_path.items()
        if event["event_type"] == "put"
    ]
    schema = (
        "path string, event_id bigint, event_time timestamp_ntz, readable boolean, crs string, "
        "width int, height int, band_count int, dtype string, nodata double"
    )
    assert_rows(streams.stream_catalog_upsert(spark, tables.folder), expected, schema)


def test_session_stream(spark, tables):
    sessions = []
    for events in group_by(sorted_upload_events(tables), itemgetter("folder")).values():
        sessions.append(events[:1])
        for previous, event in pairwise(events):
            if event["event_time"] - previous["event_time"] > timedelta(hours=6):
                sessions.append([])
            sessions[-1].append(event)
    expected = [
        (
            events[0]["folder"],
            events[0]["event_time"],
            events[-1]["event_time"],
            len(events),
            len({event["path"] for event in events}),
            sum(event["event_type"] == "delete" for event in events),
            sum(len(event["content"] or b"") for event in events),
        )
        for events in sessions
    ]
    schema = (
        "folder string, session_start timestamp_ntz, session_end timestamp_ntz, "
        "n_events bigint, n_paths bigint, n_deletes bigint, n_bytes bigint"
    )
    assert_rows(
        streams.stream_upload_sessions(spark, tables.folder), expected, schema, key=2
    )


def test_point_tile_stream(spark, tables):
    half_world = math.pi * earth.R
    label_flags = defaultdict(list)
    for point in tables.rows("ground_points"):
        if point["observed_at"] and (epsg_code := earth.get_epsg_code(point["crs"])):
            x, y = earth.transform(epsg_code, 3857, point["x"], point["y"])
            tile = np.floor(
                512 * np.array([x + half_world, half_world - y]) / half_world + 1e-9
            )
            if ((tile >= 0) & (tile <= 1023)).all():
                label_flags[point["observed_at"].date(), *tile.astype(int)].append(
                    point["land_class"] is not None
                )
    expected = [(*key, len(flags), sum(flags)) for key, flags in label_flags.items()]
    schema = (
        "observed_date date, tile_x int, tile_y int, n_points bigint, n_labelled bigint"
    )
    assert_rows(
        streams.stream_point_tiles(spark, tables.folder), expected, schema, key=3
    )
