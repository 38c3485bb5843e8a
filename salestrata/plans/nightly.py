"""Nightly pipeline: process landed CSV files through Bronze, Silver and Gold into tested marts."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column
from pyspark.sql.functions import bit_xor, xxhash64

from salestrata.datasets import DATASETS, MAX_NULL_PCT
from salestrata.functions.clock import utc_now
from salestrata.plans import bronze, gold, incremental, marts, silver
from salestrata.quality.gate import GateFailure, raise_on_failure
from salestrata.sources.folders import Folder
from salestrata.sources.tables import IdempotencyKey
from salestrata.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class RetriesExhausted(RuntimeError):
    """Raised when a step has used all of its attempts for this run."""


@dataclass(frozen=True, eq=False)
class NightlyRun:
    """A pipeline run that can be interrupted at any point and resumed by any process.

    Progress is checkpointed under ``<warehouse>/runs/<run_id>``. Rerunning the same ID skips
    completed steps. A new ID reingests the landing folder, which only adds rows to Bronze. The
    same ID also reingests it if the files were corrected after a quality gate failure.

    The steps are ``bronze.orders``, ``bronze.customers``, ``bronze.products``, ``silver``, ``gold``
    and ``marts``. With ``only_new_loads``, a single ``refresh`` step incrementally merges new loads
    into Silver and Gold instead of rebuilding them from the full history.
    """

    warehouse: Warehouse
    landing: Folder
    run_id: str
    loaded_at: Column | None = None
    max_null_pct: float = MAX_NULL_PCT
    infer_schema: bool = False
    keep_added: bool = True
    only_new_loads: bool = False
    retries: int = 2
    retry_delay_seconds: float = 0

    def run(self, until: str = "marts") -> list[str]:
        """Run the pending steps up to and including ``until``, and return their names.

        A failed quality gate or data test raises ``GateFailure`` immediately, since the same data
        would fail again. Any other error is retried.
        """
        checkpoint_dir = self._journal()
        actions = self._actions(
            IdempotencyKey("nightly", f"{self.run_id}/{checkpoint_dir.name}")
        )
        if until not in actions:
            raise ValueError(f"{until} is not one of the steps {', '.join(actions)}")
        steps = list(actions)[: list(actions).index(until) + 1]
        pending = [
            step for step in steps if not checkpoint_dir.contains(f"{step}.done")
        ]
        for step in pending:
            self._complete(checkpoint_dir, step, actions[step])
        return pending

    def _delivery(self) -> str:
        """Return a fingerprint of the landing files' paths, sizes and modification times."""
        if not self.landing.names():
            return ""
        reader = self.landing.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        file_hash = xxhash64("path", "length", "modificationTime")
        return str(reader.load(self.landing.path).agg(bit_xor(file_hash)).first()[0])

    def _journal(self) -> Folder:
        """Return this run's checkpoint directory. Each corrected delivery gets a new one."""
        run_dir = self.warehouse.root / "runs" / self.run_id
        delivery_no = max(len(run_dir.names("delivery-*")), 1)
        checkpoint_dir = run_dir / f"delivery-{delivery_no}"
        rejected_fingerprints = [
            checkpoint_dir.read_text(name)
            for name in checkpoint_dir.names("*.refused-*")
        ]
        is_corrected = (
            rejected_fingerprints and self._delivery() not in rejected_fingerprints
        )
        return (
            run_dir / f"delivery-{delivery_no + 1}" if is_corrected else checkpoint_dir
        )

    def _actions(self, receipt: IdempotencyKey) -> dict[str, Callable[[], object]]:
        ingest = partial(
            bronze.ingest_csv,
            self.warehouse,
            landing=self.landing,
            loaded_at=self.loaded_at,
            receipt=receipt,
            infer_schema=self.infer_schema,
            keep_added=self.keep_added,
        )
        actions = {
            f"bronze.{dataset.name}": partial(ingest, dataset) for dataset in DATASETS
        }
        if self.only_new_loads:
            actions["refresh"] = partial(
                incremental.catch_up, self.warehouse, self.max_null_pct
            )
        else:
            actions["silver"] = partial(silver.run, self.warehouse, self.max_null_pct)
            actions["gold"] = partial(gold.run, self.warehouse)
        return actions | {"marts": lambda: raise_on_failure(marts.run(self.warehouse))}

    def _complete(
        self, checkpoint_dir: Folder, step: str, action: Callable[[], object]
    ) -> None:
        """Run a step with retries and checkpoint the outcome.

        Attempts are recorded before they start, so one that crashes the process still counts.
        Quality gate failures are caused by the data, so they do not count toward the retry limit.
        """
        prior_attempts, gate_failures = (
            len(checkpoint_dir.names(f"{step}.{kind}-*"))
            for kind in ("attempt", "refused")
        )
        last_error = None
        for attempt in range(prior_attempts + 1, gate_failures + self.retries + 2):
            if last_error:
                time.sleep(self.retry_delay_seconds)
            log.info("run %s: starting %s, attempt %d", self.run_id, step, attempt)
            checkpoint_dir.create_text(
                f"{step}.attempt-{attempt}", utc_now().isoformat()
            )
            try:
                action()
            except GateFailure:
                checkpoint_dir.create_text(
                    f"{step}.refused-{attempt}", self._delivery()
                )
                raise
            except Exception as exc:
                log.exception("run %s: %s failed", self.run_id, step)
                last_error = exc
            else:
                checkpoint_dir.create_text(f"{step}.done", utc_now().isoformat())
                return
        raise RetriesExhausted(
            f"run {self.run_id}: no attempts are left for {step}"
        ) from last_error
