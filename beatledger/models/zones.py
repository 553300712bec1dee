"""K-means clustering of incident locations into service zones, and of community areas by category distribution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatledger.functions.geo import get_grid_cell
from beatledger.functions.measures import sum_columns
from beatledger.operators.execution import (
    create_literal_df,
    materialize,
    global_aggregate,
)
from beatledger.operators.kmeans import (
    init_centres_by_cost,
    nearest_centre,
    init_centres_with_mllib,
    refine_centres,
)
from beatledger.reports.breakdowns import count_by_area_and_category

_ZONE_SCHEMA = "zone_id int, centre_latitude double, centre_longitude double, incident_count bigint"


def cluster_service_zones(
    incidents: DataFrame, num_zones: int = 20, tolerance_degrees: float = 0.0009
) -> DataFrame:
    """Cluster geolocated incidents by latitude and longitude. Zones are numbered from south to north.

    Most k-means iterations run on pre-aggregated grid cells. Only the last, usually one or two, scan the incidents.
    """
    centroid = F.array(F.avg("latitude"), F.avg("longitude")).alias("features")
    cells = materialize(
        incidents.groupBy(*get_grid_cell()).agg(centroid, F.count("*").alias("weight"))
    )
    points = incidents.select(
        F.array("latitude", "longitude").alias("features"), F.lit(1).alias("weight")
    )
    clustering = refine_centres(
        points,
        init_centres_with_mllib(cells, num_zones, tolerance_degrees / 2),
        num_zones,
        tolerance_degrees,
    )
    rows = [
        (zone_id, *centre, weight)
        for zone_id, (centre, weight) in enumerate(
            zip(clustering.centres, clustering.weights)
        )
    ]
    return create_literal_df(incidents.sparkSession, rows, _ZONE_SCHEMA)


def cluster_community_areas(records: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Cluster community areas by each category's share of their enriched records, weighted by record count.

    ``distance`` is measured from an area's category shares to its cluster centre, so a large value marks an outlier.
    """
    counts = materialize(count_by_area_and_category(records))
    category_counts = F.map_from_entries(
        F.collect_list(F.struct("primary_description", "total_crimes"))
    ).alias("mix")
    shares = F.transform(
        "categories",
        lambda category: F.zeroifnull(F.col("mix")[category]) / F.col("total_crimes"),
    )
    areas = materialize(
        counts.groupBy("com_area")
        .agg(*sum_columns("total_crimes"), category_counts)
        .withColumn(
            "categories",
            global_aggregate(
                counts, F.sort_array(F.collect_set("primary_description"))
            ),
        )
        .select(
            "com_area", F.col("total_crimes").alias("weight"), shares.alias("features")
        )
    )
    clustering = refine_centres(
        areas, init_centres_by_cost(areas, num_clusters), num_clusters, tolerance=1e-12
    )
    return areas.withColumn("nearest", nearest_centre(clustering.centres)).select(
        "com_area",
        F.col("weight").alias("total_crimes"),
        F.col("nearest.cluster").alias("cluster_id"),
        "nearest.distance",
    )
