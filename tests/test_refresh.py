"""End-to-end tests for repeated refresh runs against the same storage locations."""

from dataclasses import replace

import pytest

from tests.support import (
    RESPONSE_SCHEMA,
    collect_multiset,
    create_df,
    make_response,
    make_spec,
)
from weighbridge.plans.check import Run
from weighbridge.plans.refresh import Locations
from weighbridge.sources.service import RecordedService
from weighbridge.storage import generate_unique_name

RUN = Run(1, "nightly", "first")


class SpyService:
    """Test double that replays `responses` and records the years requested by each fetch."""

    address = "watched"
    cells_per_slice = None

    def __init__(self):
        self.responses = [make_response(1, [make_spec(), make_spec(colour="red")])]
        self.asked = []

    def fetch(self, cells, previous_passes=0):
        self.asked.append(set(collect_multiset(cells, "year")))
        responses_df = create_df(cells.sparkSession, self.responses, RESPONSE_SCHEMA)
        return RecordedService(responses_df).fetch(cells, previous_passes)


@pytest.fixture
def service():
    return SpyService()


def test_rejects_stage_path_inside_snapshot_path(folder):
    with pytest.raises(ValueError, match="overlap"):
        Locations(
            folder / "raw",
            folder / "raw" / "stage",
            folder / "alerts",
            folder / "target",
        )
