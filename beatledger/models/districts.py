"""Infer district boundaries from records that have both a district and coordinates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatledger.functions.geo import CELL_COLUMNS, COORDINATE_LIMITS
from beatledger.operators.execution import broadcast_if_small, materialize

_CELLS_PER_DEGREE = 1024
# A square at level n is 2**n cells wide. The last level spans the globe, so every location gets a prediction.
_LEVELS = [0, 1, 2, 3, 4, 5, 6, 8, 12, 19]
_SQUARE_KEY = ["level", "square_y", "square_x"]


def predict_districts(
    training_df: DataFrame, records: DataFrame, min_votes: int = 2
) -> DataFrame:
    """Add ``predicted_district`` to geolocated records, based on nearby geolocated records in ``training_df``.

    The prediction is the most frequent district at the finest level of a hierarchical grid where it has at least
    ``min_votes``. This gives precise boundaries where training data is dense, and is computed per cell, not per record.
    """
    votes = (
        _with_cell(training_df)
        .groupBy(*CELL_COLUMNS, "district")
        .agg(F.count("*").alias("votes"))
    )
    top_districts = materialize(
        _explode_grid_levels(votes)
        .groupBy(*_SQUARE_KEY, "district")
        .agg(F.sum("votes").alias("votes"))
        .filter((F.col("votes") >= min_votes) | (F.col("level") == _LEVELS[-1]))
        .groupBy(*_SQUARE_KEY)
        .agg(
            F.min_by("district", F.struct(-F.col("votes"), "district")).alias("leader")
        )
    )
    records_with_cell = _with_cell(records)
    predictions = materialize(
        _explode_grid_levels(records_with_cell.select(*CELL_COLUMNS).distinct())
        .join(broadcast_if_small(top_districts), _SQUARE_KEY)
        .groupBy(*CELL_COLUMNS)
        .agg(F.min_by("leader", "level").alias("predicted_district"))
    )
    return records_with_cell.join(
        broadcast_if_small(predictions), list(CELL_COLUMNS), "left"
    ).drop(*CELL_COLUMNS)


def _with_cell(records: DataFrame) -> DataFrame:
    def get_cell_index(coordinate: str) -> Column:
        return F.floor(
            (F.col(coordinate) + COORDINATE_LIMITS[coordinate]) * _CELLS_PER_DEGREE
        )

    return records.withColumns(
        {"cell_y": get_cell_index("latitude"), "cell_x": get_cell_index("longitude")}
    )


def _explode_grid_levels(cells: DataFrame) -> DataFrame:
    return cells.withColumn("level", F.explode(F.lit(_LEVELS))).withColumns(
        {
            "square_y": F.expr("shiftright(cell_y, level)"),
            "square_x": F.expr("shiftright(cell_x, level)"),
        }
    )
