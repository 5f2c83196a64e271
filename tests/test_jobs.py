"""Test the output files and error handling of the batch jobs."""

import json
from dataclasses import replace
from datetime import datetime

import numpy as np
import pytest

from rasterloom import cli
from rasterloom.geodesy.systems import EXTENDED
from rasterloom.jobs.audit import audit_outputs
from rasterloom.jobs.collection import CollectionJob, reproject_to_sequencefile
from rasterloom.jobs.dated import reproject_dated_files
from rasterloom.jobs.outcome import BadFileError
from rasterloom.jobs.refresh import WarpedTree
from rasterloom.operators.staging import MAX_STRIP_SIDE
from rasterloom.sources.folders import scan_files
from rasterloom.sources.geotiff import inspect_files
from rasterloom.sources.sequencefile import read_sequencefile
from rasterloom.sources.tables import SCHEMAS
from tests.support import tiffs
from tests.support.compare import assert_rows, collect_rows
from tests.support.folders import read_tree, get_file_stamps, write_tree
from tests.support.oddities import BASE_TIME, ARC_SECOND, random_pixels

WORLD_TIFF = tiffs.build_geotiff(
    random_pixels((2, 36, 72), "f4"),
    affine=(5, 0, -180, 0, -5, 90),
    nodata=-9999.9,
    tags={"k": "v"},
)
TILE_TIFF = tiffs.build_geotiff(
    random_pixels((2, 40, 50), "uint8"), nodata=7, tags={"k": "v"}, tile=16, planar=True
)


def assert_same_raster(content, expected):
    actual = tiffs.parse(content)
    assert (actual.crs, actual.dtype, actual.sentinel) == (
        expected.crs,
        expected.dtype,
        expected.sentinel,
    )
    assert (
        actual.affine == pytest.approx(expected.affine, rel=1e-9)
        and actual["compression"] == "deflate"
    )
    np.testing.assert_array_equal(actual.stored, expected.as_file().stored)


def run_command(capsys, *args):
    assert cli.main(list(map(str, args))) == 0
    return json.loads(capsys.readouterr().out)


def test_dated_job_resumes_idempotently(spark, tmp_path):
    source = write_tree(
        tmp_path / "in",
        {"a/2021.03.01.tif": WORLD_TIFF, "b/2021.03.01.tif": WORLD_TIFF},
    )
    out = tmp_path / "deep/out"
    assert reproject_dated_files(spark, source, f"file://{out}", "rain").n_written == 2
    complete, truncated = sorted(read_tree(out))
    (out / truncated).write_bytes(read_tree(out)[truncated][:-20])
    write_tree(tmp_path / "in", {"3IMERG.20210302.tif": WORLD_TIFF})
    before = get_file_stamps(out)

    manifest, n_written = reproject_dated_files(
        spark, source, str(out), "rain", resume=True
    )
    assert n_written == 2 and collect_rows(
        manifest.where("status = 'kept'").select("name")
    ) == [(complete,)]
    assert (
        len(get_file_stamps(out)) == 3
        and get_file_stamps(out)[complete] == before[complete]
    )
    for content in read_tree(out).values():
        assert_same_raster(content, tiffs.parse(WORLD_TIFF).reproject(3857, world=True))
        assert tiffs.parse(content).outline() == pytest.approx(
            (56, 56, 711889.094, -20037508.343, 20048966.104)
        )

    before = get_file_stamps(out)
    assert (
        reproject_dated_files(spark, source, str(out), "rain", resume=True).n_written
        == 0
    )
    assert get_file_stamps(out) == before


@pytest.mark.parametrize(
    ("job", "message"),
    [
        (reproject_dated_files, "a.tif: no_date"),
        (reproject_to_sequencefile, "b.tif: unreadable"),
    ],
)
def test_strict_mode_reports_first_bad_file_and_writes_nothing(
    spark, tmp_path, job, message
):
    files = {
        "2021.03.01.tif": WORLD_TIFF,
        "a.tif": WORLD_TIFF,
        "b.tif": b"",
        "c.tif": b"",
    }
    with pytest.raises(BadFileError, match=message):
        job(spark, write_tree(tmp_path / "in", files), f"{tmp_path}/out", strict=True)
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    "options",
    [
        {"method": "bicubic"},
        {"dst_crs": "EPSG:29999"},
        {"nodata": "none"},
        {"partitions": 0},
    ],
)
def test_invalid_options_fail_fast(options):
    with pytest.raises(ValueError):
        reproject_to_sequencefile(None, "/never/read", "/never/written", **options)


def test_sequencefile_records_preserve_block_layout_and_drop_tags(spark, tmp_path):
    strip_tiff = tiffs.build_geotiff(
        random_pixels((1, 30, 30), "int16"), nodata=7, rows_per_strip=4, tags={"k": "v"}
    )
    source = write_tree(
        tmp_path / "in",
        {f"{i}/same.tif": [TILE_TIFF, strip_tiff][i % 2] for i in range(9)},
    )
    result = reproject_to_sequencefile(
        spark, source, f"{tmp_path}/out", partitions=2, nodata=0
    )
    part_files = list((tmp_path / "out").glob("part-*"))
    assert result.n_written == 9 and len(part_files) == 2
    header = part_files[0].read_bytes()[:80]
    assert b"io.Text" in header and b"io.BytesWritable" in header

    records = collect_rows(read_sequencefile(spark, f"{tmp_path}/out"))
    assert [key for key, _ in records] == ["same.tif"] * 9
    for _, content in records:
        actual = tiffs.parse(content)
        assert actual["tags"] == []
        assert actual["layout"] == (
            (True, 16, 16, "band")
            if actual.bands == 2
            else (False, actual.width, 4, "pixel")
        )
        original = tiffs.parse(TILE_TIFF if actual.bands == 2 else strip_tiff)
        assert_same_raster(content, replace(original, nodata=0).reproject(5070))


def test_skips_file_when_nodata_override_is_out_of_dtype_range(spark, tmp_path):
    source = write_tree(tmp_path / "in", {"bytes.tif": TILE_TIFF})
    manifest, n_written = reproject_to_sequencefile(
        spark, source, f"{tmp_path}/out", nodata="-9999.0"
    )
    assert (collect_rows(manifest), n_written) == (
        [("bytes.tif", "bad_nodata", None)],
        0,
    )
    assert read_sequencefile(spark, f"{tmp_path}/out").isEmpty()


def test_wide_strips_are_warped_in_chunks_without_seams(spark, tmp_path):
    pixels = random_pixels((1, 300, MAX_STRIP_SIDE + 9), "uint8")
    wide_tiff = tiffs.build_geotiff(
        pixels,
        affine=(ARC_SECOND, 0, -100, 0, -ARC_SECOND, 40),
        nodata=7,
        rows_per_strip=50,
    )
    files = scan_files(
        spark,
        write_tree(tmp_path / "in", {"wide.tif": wide_tiff, "small.tif": TILE_TIFF}),
    )
    CollectionJob().to_folder(files, f"{tmp_path}/out")
    for name, content in {"wide.tif": wide_tiff, "small.tif": TILE_TIFF}.items():
        assert_same_raster(
            read_tree(tmp_path / "out")[name], tiffs.parse(content).reproject(5070)
        )


def test_large_file_is_validated_in_splits(spark, tmp_path):
    intact = tiffs.build_geotiff(
        random_pixels((1, 2100, 2100), "uint8"),
        nodata=7,
        compression="deflate",
        tile=512,
    )
    # Deliberately corrupt the second file at a large byte offset.
    files = {
        "whole.tif": intact,
        "torn.tif": intact[:4_000_000] + bytes(9) + intact[4_000_009:],
    }
    catalog = inspect_files(
        scan_files(spark, write_tree(tmp_path, files)), bytes_per_share=1 << 20
    )
    expected = [
        ("torn.tif", "damaged", None, None, None),
        ("whole.tif", None, *tiffs.parse(intact).checksums()),
    ]
    assert_rows(
        catalog.select("path", "problem", "n_valid", "value_sum", "moment"), expected
    )


def test_header_only_inspection_detects_truncated_file(spark, tmp_path):
    files = scan_files(
        spark, write_tree(tmp_path, {"whole.tif": TILE_TIFF, "cut.tif": TILE_TIFF[:-9]})
    )
    catalog = inspect_files(files, headers_only=True).select(
        "path", "problem", "width", "n_valid"
    )
    assert_rows(
        catalog, [("cut.tif", "damaged", None, None), ("whole.tif", None, 50, None)]
    )


def test_existing_dataset_is_not_overwritten(spark, tmp_path):
    source = write_tree(tmp_path, {"a.tif": TILE_TIFF})
    with pytest.raises(FileExistsError):
        reproject_to_sequencefile(spark, source, source)


def test_preserves_colour_tables_and_alpha_bands(spark, tmp_path):
    palette_tags = {262: (3, [3]), 320: (3, range(768))}
    grey_alpha = random_pixels((2, 20, 20), "uint8")
    grey_alpha[1] = np.where(grey_alpha[0] > 100, 0, 255)
    files = {
        "palette.tif": tiffs.build_geotiff(
            random_pixels((1, 20, 20), "uint8"), more=palette_tags
        ),
        "alpha.tif": tiffs.build_geotiff(grey_alpha, more={338: (3, [2])}),
    }
    CollectionJob(method="average").to_folder(
        scan_files(spark, write_tree(tmp_path / "in", files)), f"{tmp_path}/out"
    )
    outputs = read_tree(tmp_path / "out")
    assert tiffs.read_fields(outputs["palette.tif"])[1][320] == tuple(range(768))
    grey, alpha = tiffs.parse(outputs["alpha.tif"]).stored
    assert tiffs.read_fields(outputs["alpha.tif"])[1][338] == (2,)
    assert grey.max() <= 100 and ((grey > 0) == (alpha == 255)).all()


def test_datum_shift_moves_raster_origin(spark, tmp_path):
    osgb36_tiff = tiffs.build_geotiff(
        random_pixels((1, 9, 9), "uint8"),
        4277,
        (ARC_SECOND, 0, 0, 0, -ARC_SECOND, 51.4773),
    )
    files = scan_files(spark, write_tree(tmp_path / "in", {"a.tif": osgb36_tiff}))
    assert CollectionJob("EPSG:4326").to_folder(files, f"{tmp_path}/out").n_written == 0
    CollectionJob("EPSG:4326", registry=EXTENDED).to_folder(files, f"{tmp_path}/out")
    shifted = tiffs.parse(read_tree(tmp_path / "out")["a.tif"])
    assert shifted.affine[2] / ARC_SECOND == pytest.approx(-5.8, abs=0.1)
    np.testing.assert_array_equal(shifted.stored, tiffs.parse(osgb36_tiff).stored)


def test_incremental_refresh_rewrites_only_changed_files(spark, tmp_path):
    def make_events(*rows):
        event_rows = [
            (day, path, event_type, datetime(2021, 6, day), BASE_TIME, content)
            for day, path, event_type, content in rows
        ]
        return spark.createDataFrame(event_rows, SCHEMAS["land_uploads"])

    tree = WarpedTree(str(tmp_path), CollectionJob())
    assert (
        tree.load(
            spark.createDataFrame(
                [(path, BASE_TIME, 0, TILE_TIFF) for path in "abcd"],
                SCHEMAS["land_files"],
            )
        )
        == 4
    )
    before = get_file_stamps(tmp_path)
    changes = make_events(
        (5, "a", "put", WORLD_TIFF),
        (6, "b", "delete", None),
        (7, "c", "put", b""),
        (8, "e", "delete", None),
    )
    assert tree.refresh(changes) == 1
    rewritten = {
        path
        for path, stamp in before.items()
        if get_file_stamps(tmp_path)[path] != stamp
    }
    assert {path for path in rewritten if "_SUCCESS" not in path} == {"files/a"}
    published = collect_rows(
        scan_files(spark, tree.output_folder).select("path", "uri")
    )
    assert sorted(path for path, _ in published) == ["a", "d"]
    assert_rows(tree.manifest(spark).select("path", "uri").dropna(), published)

    before = get_file_stamps(tmp_path)
    assert (
        tree.refresh(
            changes.union(
                make_events((1, "b", "put", TILE_TIFF), (2, "e", "put", TILE_TIFF))
            )
        )
        == 0
    )
    assert get_file_stamps(tmp_path) == before
    expected = [
        ("a", "replaced", True),
        ("b", "removed", False),
        ("c", "replaced", False),
        ("d", "unchanged", True),
    ]
    assert_rows(
        tree.manifest(spark).selectExpr("path", "action", "uri IS NOT NULL"), expected
    )


def test_audit_classifies_failures_without_modifying_files(spark, tmp_path, capsys):
    def make_tile(pixels, x=0, nodata=None):
        return tiffs.build_geotiff(
            pixels, 5070, (30, 0, x, 0, -30, 0), nodata, compression="deflate"
        )

    pixels = random_pixels((2, 3, 1700), "f4")
    pixels[0, 0, :5] = np.nan
    modified = np.where(np.arange(1700) % 1000 == 9, np.float32(-1), pixels)
    # Deliberately corrupt the pixel data of the second file.
    intact = make_tile(pixels)
    corrupt = make_tile(pixels)[:99] + bytes(9) + make_tile(pixels)[108:]
    cases = {
        "ok": (make_tile(pixels, nodata="nan"), make_tile(pixels, 0.0005, "nan")),
        "wrong_pixels": (
            make_tile(pixels, nodata="nan"),
            make_tile(modified, nodata="nan"),
        ),
        "wrong_header": (intact, make_tile(pixels, 0.002)),
        "damaged": (intact, corrupt),
        "orphan": (corrupt, intact),
        "missing": (intact, None),
        "neither": (corrupt, None),
    }
    source = write_tree(
        tmp_path / "in", {name: pair[0] for name, pair in cases.items()}
    )
    outputs = {name: pair[1] for name, pair in cases.items() if pair[1]} | {
        "_stray/.x": b""
    }
    destination = write_tree(tmp_path / "out", outputs)
    before = get_file_stamps(tmp_path)
    counts = {"ok": (10200, 0), "wrong_pixels": (10200, 12)}
    expected = [
        (name, name, *counts.get(name, (None, None))) for name in list(cases)[:-1]
    ]
    expected.append(("_stray/.x", "orphan", None, None))
    assert_rows(audit_outputs(spark, source, destination, "EPSG:5070"), expected)
    assert run_command(capsys, "audit", source, destination)["outputs"]["orphan"] == 2
    assert get_file_stamps(tmp_path) == before


def test_retile_and_merge_round_trip(spark, tmp_path, capsys):
    scene = tiffs.build_geotiff(
        random_pixels((3, 70, 101), "uint16"),
        5070,
        (30, 0, 9e5, 0, -30, 2e6),
        7,
        rows_per_strip=9,
    )
    source = write_tree(tmp_path / "in", {"scene.tif": scene})
    assert run_command(
        capsys, "retile", source, tmp_path / "tiles", "--tile-size=32"
    ) == {"written": 12}
    assert run_command(capsys, "merge", tmp_path / "tiles", tmp_path / "out") == {
        "written": 1
    }
    assert_same_raster(
        read_tree(tmp_path / "out")["scene.tif/0_0.tif"], tiffs.parse(scene)
    )


def test_cli_subcommands_smoke(spark, tmp_path, capsys):
    source = write_tree(
        tmp_path / "in",
        {"2021.03.01.tif": WORLD_TIFF, "a.tif": TILE_TIFF, "b.tif": b""},
    )
    input_counts = {"unreadable": 1, "written": 2}
    tiled_report = {"written": 3, "inputs": {"written": 3}, "skipped": {"empty": 1}}
    for command, options, report in [
        ("copy", [], {"written": 3}),
        ("recompress", [], {"written": 2}),
        ("validate", [], {"inputs": {"empty": 1, "ok": 2}}),
        (
            "sequencefile",
            ["--sampling-method=mode"],
            {"written": 2, "inputs": input_counts},
        ),
        (
            "reproject",
            [f"--tile-folder={tmp_path}/tiles", "--tile-size=50"],
            tiled_report,
        ),
        (
            "watch",
            [f"--state={tmp_path}", "--once"],
            {"manifest": f"{tmp_path}/manifest"},
        ),
    ]:
        assert (
            run_command(capsys, command, source, tmp_path / command, *options) == report
        )
        assert read_tree(tmp_path / command)


def test_cli_reports_counts_and_errors(spark, tmp_path, capsys):
    source = write_tree(
        tmp_path / "in",
        {"2021.03.01.tif": WORLD_TIFF, "motif": TILE_TIFF, "skipped.TIF": TILE_TIFF},
    )
    args = (
        "dated",
        source,
        "s3://bucket/wm",
        f"--bucket-root={tmp_path}",
        "--extension=tif",
    )
    report = run_command(
        capsys, *args, "--dst-crs=epsg:3395", f"--manifest={tmp_path}/manifest"
    )
    assert report == {"written": 1, "inputs": {"no_date": 1, "written": 1}}
    ((name, content),) = read_tree(tmp_path / "bucket/wm").items()
    assert (
        name.startswith("3IMERG.20210301") and tiffs.parse(content).crs == "EPSG:3395"
    )
    assert spark.read.parquet(f"{tmp_path}/manifest").count() == 2

    assert cli.main([*args, "--strict"]) == 1
    assert "motif" in capsys.readouterr().err
