"""Grid-based hotspot reports. The grid does not wrap at the date line. All functions take geolocated incidents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatledger.functions.geo import (
    CELL_COLUMNS,
    encode_cell_id,
    explode_cell_offsets,
    is_own_cell,
    get_grid_cell,
    explode_neighbourhood,
    get_offset_cell,
)
from beatledger.functions.measures import total_crimes
from beatledger.functions.times import format_month, utc_month
from beatledger.operators.components import connected_components, relabel
from beatledger.operators.execution import (
    broadcast_if_small,
    materialize,
    global_aggregate,
)
from beatledger.operators.heavy_keys import salted_join
from beatledger.operators.ordering import OrderedGroups, running_count


def score_cells(incidents: DataFrame) -> DataFrame:
    """Compute the Getis-Ord Gi* statistic over each non-empty cell and its neighbours, from enriched incidents."""
    cell_counts = materialize(
        incidents.groupBy(*get_grid_cell()).agg(
            total_crimes(), F.count_if("is_index").alias("index_crimes")
        )
    )
    neighbourhoods = (
        cell_counts.select("*", explode_neighbourhood())
        .groupBy(*get_offset_cell())
        .agg(
            *(
                F.sum(F.when(is_own_cell(), F.col(name))).alias(name)
                for name in ("total_crimes", "index_crimes")
            ),
            F.sum("total_crimes").alias("nearby_crimes"),
            F.count("*").alias("nearby_cells"),
        )
        .filter(F.col("total_crimes").isNotNull())
    )
    city_stats = global_aggregate(
        cell_counts,
        F.array(F.count("*"), F.avg("total_crimes"), F.stddev_pop("total_crimes")),
    )
    num_cells = city_stats[0]
    mean = city_stats[1]
    stddev = city_stats[2]
    num_nearby = F.col("nearby_cells")
    std_error = stddev * F.sqrt(
        F.try_divide(num_cells * num_nearby - num_nearby * num_nearby, num_cells - 1)
    )
    return neighbourhoods.withColumn(
        "z_score", F.try_divide(F.col("nearby_crimes") - mean * num_nearby, std_error)
    ).drop("nearby_cells")


def find_hotspot_regions(incidents: DataFrame, density_factor: int = 2) -> DataFrame:
    """Merge dense cells that share an edge or corner into regions, each identified by its lowest-ID cell.

    A cell is dense if its count is at least ``density_factor`` times the mean count of the non-empty cells.
    """
    cell_counts = materialize(incidents.groupBy(*get_grid_cell()).agg(total_crimes()))
    cell_y, cell_x = map(F.col, CELL_COLUMNS)
    is_dense = F.col("total_crimes") >= global_aggregate(
        cell_counts, density_factor * F.avg("total_crimes")
    )
    dense_cells = materialize(
        cell_counts.filter(is_dense).withColumn(
            "region", encode_cell_id(cell_y, cell_x)
        )
    )

    forward_neighbours = dense_cells.select(
        "*", explode_cell_offsets([(0, 1), (1, -1), (1, 0), (1, 1)])
    )
    candidate_edges = forward_neighbours.select(
        "region", encode_cell_id(*get_offset_cell())
    ).toDF("a", "b")
    edges = candidate_edges.join(dense_cells.select("region").toDF("b"), "b")

    labelled_cells = materialize(
        relabel(dense_cells, "region", connected_components(edges))
    )
    region_totals = labelled_cells.groupBy("region").agg(
        F.min("cell_y").alias("region_y"),
        F.min_by("cell_x", encode_cell_id(cell_y, cell_x)).alias("region_x"),
        F.count("*").alias("region_cells"),
        F.sum("total_crimes").alias("region_crimes"),
    )
    return salted_join(
        labelled_cells, region_totals, ["region"], spread_by=CELL_COLUMNS
    ).drop("region")


def compute_hit_rates(incidents: DataFrame, quota_divisor: int = 20) -> DataFrame:
    """Compute the share of each month's dated incidents that fall in the previous month's top cells by count.

    Each month selects ``ceil(non-empty cells / quota_divisor)`` top cells, breaking ties by lowest cell ID.
    """
    # A single exact numeric sort key: count descending, then cell ID ascending.
    sort_key = (
        encode_cell_id(*map(F.col, CELL_COLUMNS))
        - F.col("total_crimes").cast("decimal(18,0)") * 2**50
    )
    cell_counts = materialize(
        incidents.groupBy(utc_month("event_time").alias("month"), *get_grid_cell())
        .agg(total_crimes())
        .withColumn("standing", sort_key)
    )
    quotas = cell_counts.groupBy("month").agg(
        F.ceil(F.count("*") / quota_divisor).alias("quota")
    )
    predicted_hotspots = (
        OrderedGroups(cell_counts, ["month"], "standing")
        .scan(cell_counts, place=running_count())
        .join(broadcast_if_small(quotas), "month")
        .filter(F.col("place") <= F.col("quota"))
        .select(
            F.add_months("month", 1).alias("month"),
            *CELL_COLUMNS,
            F.lit(True).alias("is_hot"),
        )
    )
    return (
        cell_counts.join(predicted_hotspots, ["month", *CELL_COLUMNS], "full")
        .groupBy(format_month(F.col("month")).alias("year_month"))
        .agg(
            F.count("is_hot").alias("hot_cells"),
            F.sum("total_crimes").alias("total_crimes"),
            F.zeroifnull(F.sum(F.when(F.col("is_hot"), F.col("total_crimes")))).alias(
                "hits"
            ),
        )
        .filter((F.col("hot_cells") > 0) & (F.col("total_crimes") > 0))
        .withColumn("hit_rate", F.col("hits") / F.col("total_crimes"))
    )
