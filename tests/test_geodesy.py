"""Test projections and datum shifts using published worked examples and round trips."""

import numpy as np
import pytest

from rasterloom.geodesy.systems import EXTENDED, STANDARD, transform_arrays
from tests.support import earth

CLARKE = "+a=6378206.4 +b=6356583.8"


def transform(source, target, x, y):
    return transform_arrays(
        EXTENDED.find(source), EXTENDED.find(target), np.array(x), np.array(y)
    )


def degrees(whole_degrees, minutes, seconds):
    return whole_degrees + minutes / 60 + seconds / 3600


# Reference values from Snyder's manual and EPSG Guidance Note 7-2.
@pytest.mark.parametrize(
    ("geographic", "projected", "place", "expected", "tolerance"),
    [
        ("EPSG:4326", "EPSG:3857", (-75, 35), (-8348961.809, 4163881.144), 0.001),
        ("EPSG:4326", "EPSG:5070", (-75, 35), (1885428.391, 1535969.286), 0.001),
        ("EPSG:4326", "EPSG:3035", (5, 50), (3962799.45, 2999718.85), 0.01),
        ("EPSG:4326", "EPSG:5041", (44, 73), (3320416.75, 632668.43), 0.01),
        ("EPSG:4326", "EPSG:6933", (180, 90), (17367530.45, 7342230.14), 0.01),
        ("EPSG:4277", "EPSG:27700", (0.5, 50.5), (577274.99, 69740.50), 0.02),
        (
            "EPSG:4326",
            f"+proj=merc +lon_0=-180 {CLARKE}",
            (-75, 35),
            (11688673.7, 4139145.6),
            0.1,
        ),
        (
            "EPSG:4326",
            f"+proj=utm +zone=18 {CLARKE}",
            (-73.5, 40.5),
            (627106.5, 4484124.4),
            0.1,
        ),
        (
            "EPSG:4326",
            f"+proj=lcc +lat_1=33 +lat_2=45 +lat_0=23 +lon_0=-96 {CLARKE}",
            (-75, 35),
            (1894410.9, 1564649.5),
            0.1,
        ),
        (
            "EPSG:4326",
            "+proj=stere +lat_0=-90 +lat_ts=-71 +lon_0=70 +x_0=6000000 +y_0=6000000",
            (120, -75),
            (7255380.79, 7053389.56),
            0.01,
        ),
        (
            "EPSG:4326",
            "+proj=sinu +R=1 +lon_0=-90",
            (-75, -50),
            (0.1682814, -0.8726646),
            1e-7,
        ),
        ("EPSG:4267", "EPSG:5069", (-75, 35), (1885472.7, 1535925.0), 0.1),
    ],
)
def test_matches_published_examples(geographic, projected, place, expected, tolerance):
    assert transform(geographic, projected, *place) == pytest.approx(
        expected, abs=tolerance
    )


def test_three_parameter_datum_shift():
    north_sea_crs = "+proj=longlat +ellps=intl +towgs84=-84.87,-96.49,-116.95"
    shifted = transform(
        "EPSG:4326", north_sea_crs, degrees(2, 7, 46.38), degrees(53, 48, 33.82)
    )
    assert shifted == pytest.approx(
        (degrees(2, 7, 51.477), degrees(53, 48, 36.565)), abs=3e-7
    )


def test_seven_parameter_datum_shift_moves_greenwich_meridian_west():
    lon, _ = transform("EPSG:4277", "EPSG:4326", 0.0, 51.4773)
    assert lon * 3600 == pytest.approx(-5.8, abs=0.1)


def test_every_registered_crs_round_trips():
    for code in EXTENDED.definitions:
        params = EXTENDED.find(f"EPSG:{code}").parameters
        lon = (params.lon_0 + np.array([-2.0, 0.0, 2.5]) + 180) % 360 - 180
        lat = np.clip(params.lat_1 or params.lat_0, -80, 80) + np.array(
            [-3.0, 0.5, 4.0]
        )
        transformed = transform("EPSG:4326", f"EPSG:{code}", lon, lat)
        np.testing.assert_allclose(
            transform(f"EPSG:{code}", "EPSG:4326", *transformed), (lon, lat), atol=2e-7
        )


@pytest.mark.parametrize("code", [32601, 32615, 32733])
def test_utm_has_micrometre_accuracy_far_from_central_meridian(code):
    lon, lat = np.meshgrid(
        code % 100 * 6 - 183 + np.linspace(-30, 30, 13), np.linspace(-80, 84, 15)
    )
    actual = transform("EPSG:4326", f"EPSG:{code}", lon, lat)
    np.testing.assert_allclose(
        actual, earth.transform(4326, code, lon, lat), rtol=0, atol=1e-6
    )


def test_converts_metres_to_us_survey_feet():
    metric_crs = EXTENDED.definitions[2263].replace("us-ft", "m")
    x, _ = transform(metric_crs, "EPSG:2263", 1200.0, 0.0)
    assert x == pytest.approx(3937)


@pytest.mark.parametrize(
    ("source", "target", "place"),
    [
        ("EPSG:4326", "EPSG:3857", (0.0, 90.0)),
        ("EPSG:4326", "EPSG:4326", (0.0, 90.5)),
        ("EPSG:5070", "EPSG:5070", (0.0, 9e6)),
        ("EPSG:3857", "EPSG:4326", (0.0, np.inf)),
    ],
)
def test_out_of_domain_coordinates_return_nan(source, target, place):
    assert np.isnan(transform(source, target, *place)).all()


def test_registries_reject_unsupported_crs():
    assert STANDARD.require(" epsg:32760 ") == "EPSG:32760"
    assert STANDARD.find("EPSG:27700") is STANDARD.find("+proj=longlat") is None
    assert STANDARD.extended({4: "+proj=longlat"}).find("EPSG:4").in_degrees
    for unsupported in (
        "+proj=omerc",
        "+proj=longlat +pm=paris",
        "+proj=merc +nadgrids=a.gsb",
        "",
    ):
        with pytest.raises(ValueError, match="unknown coordinate system"):
            EXTENDED.require(unsupported)
