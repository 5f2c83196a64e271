"""Writers for files, objects, GeoTIFFs, SequenceFiles and keyed tables."""
