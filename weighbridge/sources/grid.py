"""Build the request grid, in which each cell is a (make, model year) pair."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, lit, xxhash64

CELL_COLUMNS = ("make", "year")

# Makes and model years that the catalogue covers by default.
DEFAULT_MAKES = ("Motomel", "Zanella", "Honda", "Kawasaki", "Harley-Davidson")
MODEL_YEARS = range(2015, 2023)


def make_year_grid(makes: DataFrame, years: Sequence[int] = MODEL_YEARS) -> DataFrame:
    """Pair each distinct `make` (by exact match) with every year, without a join."""
    years_array = lit(sorted(set(years))).cast("array<int>")
    return makes.select("make").distinct().withColumn("year", explode(years_array))


def grid_digest(cells: DataFrame) -> str:
    """Return a short, order-independent fingerprint of the grid cells."""
    checksum_expr = F.sum(xxhash64(*CELL_COLUMNS).cast("decimal(28,0)"))
    n_cells, checksum = cells.agg(count("*"), checksum_expr).first()
    return f"{n_cells}:{checksum}"
