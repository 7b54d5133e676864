"""The extract task: fetch every grid cell from the service and store the responses."""

from __future__ import annotations

import hashlib
import logging
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, struct, xxhash64
from pyspark.sql.types import IntegerType, StringType

from weighbridge.functions.json_text import append_key
from weighbridge.schema import RAW_COLUMNS, RAW_SCHEMA, struct_of, prepend_fields
from weighbridge.sources.grid import CELL_COLUMNS, grid_digest
from weighbridge.sources.records import explode_json_arrays
from weighbridge.sources.responses import failure_reason, request_columns
from weighbridge.sources.service import RESPONSE_SCHEMA, Service
from weighbridge.sources.snapshot import RawSnapshot
from weighbridge.sources.stage import Stage
from weighbridge.storage import Folder, generate_unique_name

logger = logging.getLogger(__name__)

_TRACE_KEY = "_requested_as"
_TRACE_SCHEMA = struct_of(request_make=StringType(), request_year=IntegerType())
_FAILURE_SCHEMA = struct_of(
    make=StringType(), year=IntegerType(), status=IntegerType(), reason=StringType()
)


def fetch_and_store_responses(
    service: Service, cells: DataFrame, folder: Folder, completed_passes: int = 0
) -> DataFrame:
    """Fetch the cells once and return the stored responses, so later steps never refetch them.

    If the service sets `cells_per_slice`, cells are fetched in slices of about that size, each one
    checkpointed before the next. Calling again with the same cells resumes an interrupted fetch.
    """
    if not service.cells_per_slice:
        response_stage = Stage(folder, RESPONSE_SCHEMA)
        response_stage.write(service.fetch(cells, completed_passes))
        return response_stage.read()

    slices = folder / "slices"
    request = [_request_digest(service, cells), completed_passes]
    if (slices.manifest() or {}).get("request") != request:
        n_slices = cells.count() // service.cells_per_slice + 1
        slices.mark_finished(
            request=request, n_slices=n_slices, attempt=generate_unique_name("attempt")
        )
    _, n_slices, attempt = slices.manifest().values()
    stages = [
        Stage(slices / str(slice_no), RESPONSE_SCHEMA) for slice_no in range(n_slices)
    ]
    assigned_slice = pmod(xxhash64(*CELL_COLUMNS), lit(n_slices))
    for slice_no, stage in enumerate(stages):
        if not stage.holds(attempt):
            slice_cells = cells.filter(assigned_slice == slice_no)
            stage.write(service.fetch(slice_cells, completed_passes), origin=attempt)
    slices.mark_unfinished()
    return folder.spark.read.schema(RESPONSE_SCHEMA).parquet(
        *(stage.rows_path for stage in stages)
    )


def _request_digest(service: Service, cells: DataFrame) -> str:
    return hashlib.sha256(
        f"{service.address} {grid_digest(cells)}".encode()
    ).hexdigest()


@dataclass(frozen=True)
class Extractor:
    """Populates a raw snapshot from the service. Failed cells are reported without failing the task.

    With `trace_requests`, each stored record gets an extra key that identifies its source cell.
    """

    service: Service
    cells: DataFrame
    snapshot: RawSnapshot
    trace_requests: bool = False

    @cached_property
    def request(self) -> str:
        """An identifier for the service and grid, hashed because the address may contain a secret."""
        return _request_digest(self.service, self.cells)

    def run(self) -> None:
        """Fetch every cell and overwrite the snapshot with the returned records."""
        responses = fetch_and_store_responses(
            self.service, self.cells, self.snapshot.folder / "answers"
        )
        self.snapshot.folder.mark_unfinished()
        self._report_failures(responses, pass_no=1)
        self.snapshot.replace(self._lines(responses), self.request)

    def run_unless_stored(self) -> bool:
        """Run unless a completed snapshot matches this request. Return whether one was reused."""
        reused = self.snapshot.answers(self.request)
        if not reused:
            self.run()
        return reused

    def refetch_failed(self) -> None:
        """Retry only the failed cells and append their records to the snapshot."""
        n_passes = self.snapshot.n_passes
        cells = self.failed_cells().select(*CELL_COLUMNS)
        responses = fetch_and_store_responses(
            self.service, cells, self.snapshot.folder / "answers", n_passes
        )
        self._report_failures(responses, pass_no=n_passes + 1)
        self.snapshot.add_pass(self._lines(responses))

    def failed_cells(self) -> DataFrame:
        """Return each missing cell's make and year, with its last attempt's status and reason."""
        return self._failures(self.snapshot.n_passes).read()

    def traced_records(self) -> DataFrame:
        """Return the snapshot's records with leading request_make, request_year and pass_no."""
        traced = self.snapshot.read_passes(
            prepend_fields(RAW_SCHEMA, **{_TRACE_KEY: _TRACE_SCHEMA})
        )
        return traced.select(f"{_TRACE_KEY}.*", "pass_no", *RAW_COLUMNS)

    def _lines(self, responses: DataFrame) -> DataFrame:
        cell = struct(*request_columns()).alias("cell")
        lines = explode_json_arrays(responses.filter("ok"), "body", keep=[cell])
        if not self.trace_requests:
            return lines
        traced = append_key(col("record_json"), _TRACE_KEY, col("cell"))
        return lines.withColumn("record_json", traced)

    def _failures(self, pass_no: int) -> Stage:
        return Stage(
            self.snapshot.folder / "failed_cells" / f"pass_{pass_no}", _FAILURE_SCHEMA
        )

    def _report_failures(self, responses: DataFrame, pass_no: int) -> None:
        report = self._failures(pass_no)
        report.write(
            responses.filter(~col("ok")).withColumn("reason", failure_reason())
        )
        if n_failed := report.read().count():
            logger.warning(
                "%d cells got no good answer; see %s.", n_failed, report.rows_path
            )
