"""Published parameters of ellipsoids, datums and EPSG coordinate systems, in PROJ notation."""

from rasterloom.geodesy.projections import GRS80, WGS84, Ellipsoid

ELLIPSOIDS = {
    "WGS84": WGS84,
    "GRS80": GRS80,
    "airy": Ellipsoid(6377563.396, 1 / 299.3249646),
    "aust_SA": Ellipsoid(6378160.0, 1 / 298.25),
    "bessel": Ellipsoid(6377397.155, 1 / 299.1528128),
    "clrk66": Ellipsoid(6378206.4, 1 / 294.9786982139),
    "intl": Ellipsoid(6378388.0, 1 / 297),
    "krass": Ellipsoid(6378245.0, 1 / 298.3),
    "mod_airy": Ellipsoid(6377340.189, 1 / 299.3249646),
}

# Helmert parameters to WGS84 (metres, arc seconds, parts per million), accurate to a few metres.
DATUMS = {
    "WGS84": {"ellps": "WGS84"},
    "NAD83": {"ellps": "GRS80"},
    "NAD27": {"ellps": "clrk66", "towgs84": "-8,160,176"},
    "ED50": {"ellps": "intl", "towgs84": "-87,-98,-121"},
    "OSGB36": {
        "ellps": "airy",
        "towgs84": "446.448,-125.157,542.06,0.15,0.247,0.842,-20.489",
    },
    "potsdam": {
        "ellps": "bessel",
        "towgs84": "598.1,73.7,418.2,0.202,0.045,-2.455,6.7",
    },
    "ire65": {
        "ellps": "mod_airy",
        "towgs84": "482.5,-130.6,564.6,-1.042,-0.214,-0.631,8.15",
    },
    "tokyo": {"ellps": "bessel", "towgs84": "-146.414,507.337,680.507"},
}

UNITS = {"m": 1.0, "km": 1000.0, "ft": 0.3048, "us-ft": 1200 / 3937}


def _utm_zones(base_code: int, first: int, last: int, params: str) -> dict[int, str]:
    return {
        base_code + zone: f"+proj=utm +zone={zone} {params}"
        for zone in range(first, last + 1)
    }


# Coordinate systems supported by every operator. No datum shift is applied between them.
STANDARD = {
    4326: "+proj=longlat +datum=WGS84",
    4269: "+proj=longlat +datum=NAD83",
    3857: "+proj=merc +R=6378137",
    5070: "+proj=aea +lat_0=23 +lon_0=-96 +lat_1=29.5 +lat_2=45.5 +datum=NAD83",
    **_utm_zones(32600, 1, 60, "+datum=WGS84"),
    **_utm_zones(32700, 1, 60, "+south +datum=WGS84"),
}

NATIONAL = {
    # Global and polar
    3395: "+proj=merc +datum=WGS84",
    6933: "+proj=cea +lat_ts=30 +datum=WGS84",
    6931: "+proj=laea +lat_0=90 +datum=WGS84",
    6932: "+proj=laea +lat_0=-90 +datum=WGS84",
    3031: "+proj=stere +lat_0=-90 +lat_ts=-71 +datum=WGS84",
    3413: "+proj=stere +lat_0=90 +lat_ts=70 +lon_0=-45 +datum=WGS84",
    3995: "+proj=stere +lat_0=90 +lat_ts=71 +datum=WGS84",
    5041: "+proj=stere +lat_0=90 +k=0.994 +x_0=2000000 +y_0=2000000 +datum=WGS84",
    5042: "+proj=stere +lat_0=-90 +k=0.994 +x_0=2000000 +y_0=2000000 +datum=WGS84",
    # The Americas
    4267: "+proj=longlat +datum=NAD27",
    4674: "+proj=longlat +ellps=GRS80",
    5069: "+proj=aea +lat_0=23 +lon_0=-96 +lat_1=29.5 +lat_2=45.5 +datum=NAD27",
    6350: "+proj=aea +lat_0=23 +lon_0=-96 +lat_1=29.5 +lat_2=45.5 +ellps=GRS80",
    3005: "+proj=aea +lat_0=45 +lon_0=-126 +lat_1=50 +lat_2=58.5 +x_0=1000000 +datum=NAD83",
    3310: "+proj=aea +lon_0=-120 +lat_1=34 +lat_2=40.5 +y_0=-4000000 +datum=NAD83",
    3338: "+proj=aea +lat_0=50 +lon_0=-154 +lat_1=55 +lat_2=65 +datum=NAD83",
    3978: "+proj=lcc +lat_0=49 +lon_0=-95 +lat_1=49 +lat_2=77 +datum=NAD83",
    2163: "+proj=laea +lat_0=45 +lon_0=-100 +R=6370997",
    2263: "+proj=lcc +lat_0=40.1666666666667 +lon_0=-74 +lat_1=41.0333333333333"
    " +lat_2=40.6666666666667 +x_0=300000 +datum=NAD83 +units=us-ft",
    6372: "+proj=lcc +lat_0=12 +lon_0=-102 +lat_1=17.5 +lat_2=29.5 +x_0=2500000 +ellps=GRS80",
    **_utm_zones(26700, 1, 22, "+datum=NAD27"),
    **_utm_zones(26900, 1, 23, "+datum=NAD83"),
    **_utm_zones(31960, 17, 25, "+south +ellps=GRS80"),
    # Europe
    4230: "+proj=longlat +datum=ED50",
    4258: "+proj=longlat +ellps=GRS80",
    4277: "+proj=longlat +datum=OSGB36",
    4314: "+proj=longlat +datum=potsdam",
    2154: "+proj=lcc +lat_0=46.5 +lon_0=3 +lat_1=49 +lat_2=44 +x_0=700000 +y_0=6600000"
    " +ellps=GRS80",
    2157: "+proj=tmerc +lat_0=53.5 +lon_0=-8 +k=0.99982 +x_0=600000 +y_0=750000 +ellps=GRS80",
    2180: "+proj=tmerc +lon_0=19 +k=0.9993 +x_0=500000 +y_0=-5300000 +ellps=GRS80",
    3006: "+proj=utm +zone=33 +ellps=GRS80",
    3034: "+proj=lcc +lat_0=52 +lon_0=10 +lat_1=35 +lat_2=65 +x_0=4000000 +y_0=2800000"
    " +ellps=GRS80",
    3035: "+proj=laea +lat_0=52 +lon_0=10 +x_0=4321000 +y_0=3210000 +ellps=GRS80",
    3067: "+proj=utm +zone=35 +ellps=GRS80",
    27700: "+proj=tmerc +lat_0=49 +lon_0=-2 +k=0.9996012717 +x_0=400000 +y_0=-100000"
    " +datum=OSGB36",
    29902: "+proj=tmerc +lat_0=53.5 +lon_0=-8 +k=1.000035 +x_0=200000 +y_0=250000 +datum=ire65",
    **{
        31464 + zone: f"+proj=tmerc +lon_0={3 * zone} +x_0={zone}500000 +datum=potsdam"
        for zone in range(2, 6)
    },
    **_utm_zones(23000, 28, 38, "+datum=ED50"),
    **_utm_zones(25800, 28, 37, "+ellps=GRS80"),
    # Asia and Oceania
    4167: "+proj=longlat +ellps=GRS80",
    4283: "+proj=longlat +ellps=GRS80",
    4301: "+proj=longlat +datum=tokyo",
    4490: "+proj=longlat +ellps=GRS80",
    6668: "+proj=longlat +ellps=GRS80",
    2193: "+proj=tmerc +lon_0=173 +k=0.9996 +x_0=1600000 +y_0=10000000 +ellps=GRS80",
    3112: "+proj=lcc +lon_0=134 +lat_1=-18 +lat_2=-36 +ellps=GRS80",
    3577: "+proj=aea +lon_0=132 +lat_1=-18 +lat_2=-36 +ellps=GRS80",
    **_utm_zones(28300, 48, 58, "+south +ellps=GRS80"),
}
