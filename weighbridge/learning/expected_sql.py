"""DuckDB reference queries for testing the deterministic parts of the ML jobs' output."""

from __future__ import annotations

from weighbridge.reports.expected_sql import PARSED_MEASURES

MODEL_SIZES = f"""
SELECT make, model, min(displacement_ccm), min(power_hp), min(total_weight_kg)
FROM ({PARSED_MEASURES})
WHERE make IS NOT NULL AND model IS NOT NULL AND displacement_ccm > 0 AND power_hp > 0
    AND total_weight_kg BETWEEN 45 AND 600
GROUP BY make, model
"""

ROWS_PER_NAME = """
SELECT make, model, count(*) AS n_rows
FROM raw_specs WHERE make IS NOT NULL AND model IS NOT NULL GROUP BY make, model
"""
