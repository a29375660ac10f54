"""Location dimensions built from geolocation points."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PREFIX = "geolocation_zip_code_prefix"


def zip_centroids(geolocation: DataFrame) -> DataFrame:
    """Mean latitude and longitude of every non-NULL postal prefix over all its points.

    Exact repeats count every time.  ``avg`` is combined map-side, so a prefix holding a
    large share of the points is reduced before the shuffle.  The result has one row per
    prefix, which bounds it by the postal prefix space, not by the number of points.
    """
    return (geolocation.where(F.col(PREFIX).isNotNull())
            .groupBy(PREFIX)
            .agg(F.avg("geolocation_lat").alias("lat"),
                 F.avg("geolocation_lng").alias("lng"),
                 F.count(F.lit(1)).alias("n_points")))


def zip_first_points(geolocation: DataFrame) -> DataFrame:
    """The first point of every postal prefix in file order.

    Expects ``_file_path`` and ``_row_index`` (see ``read_source(with_file_order=True)``).
    ``min_by`` over the (file, row) position is an associative aggregate, so it is also
    combined map-side and never gathers a prefix's points.
    """
    order = F.struct("_file_path", "_row_index")
    first = F.min_by(F.struct("geolocation_lat", "geolocation_lng", "geolocation_city",
                              "geolocation_state"), order)
    return geolocation.groupBy(PREFIX).agg(first.alias("p")).select(PREFIX, "p.*")
