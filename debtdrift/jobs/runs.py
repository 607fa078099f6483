"""Job execution helpers: warehouse locking, retries and concurrent steps."""

import logging
import threading
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from debtdrift.errors import DataError, RejectedInputError, WarehouseBusyError
from debtdrift.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

MAX_RETRIES = 2
RETRY_DELAY_SECONDS = 300
LEASE_SECONDS = 60


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run independent steps concurrently, so straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def run_with_retries(name: str, task: Callable[[], Any], delay_seconds: float) -> Any:
    """Run a task, retrying up to ``MAX_RETRIES`` times.

    `DataError` and `WarehouseBusyError` are not retried.
    """
    for _ in range(MAX_RETRIES):
        try:
            return task()
        except (DataError, WarehouseBusyError):
            raise
        except Exception:
            log.exception("%s failed; trying again in %s seconds", name, delay_seconds)
            time.sleep(delay_seconds)
    return task()


def report_rejects(
    rejects: DataFrame, description: str, *, strict: bool = False
) -> int:
    """Count rejected rows. If there are any, log a warning, or raise when ``strict`` is set."""
    count = rejects.count()
    if count and strict:
        raise RejectedInputError(
            f"{description}: {count}, such as {rejects.first().asDict()}"
        )
    if count:
        log.warning("%s: %d", description, count)
    return count


@contextmanager
def single_run(
    warehouse: Warehouse, lease_seconds: float = LEASE_SECONDS
) -> Iterator[None]:
    """Acquire an exclusive warehouse lease, or raise `WarehouseBusyError` if another run holds it.

    A heartbeat thread renews the run's numbered lease file. If the run is killed, the heartbeat
    stops and the next run takes over after seeing no update to the file for ``lease_seconds``.
    """
    files = warehouse.files
    lease_dir = f"{warehouse.root}/runs"
    last_run_id = max(
        (int(name.partition(".")[0]) for name in files.names(lease_dir)), default=0
    )
    lease_path = f"{lease_dir}/{last_run_id + 1}"
    if last_run_id and _is_lease_active(
        warehouse, f"{lease_dir}/{last_run_id}", lease_seconds
    ):
        raise WarehouseBusyError(
            f"run {last_run_id} is still working on {warehouse.root}"
        )
    owner = warehouse.spark.sparkContext.applicationId
    if not files.create_new(lease_path, owner):
        raise WarehouseBusyError(f"another run has just started on {warehouse.root}")

    stop_event = threading.Event()

    def renew_lease() -> None:
        while not stop_event.wait(lease_seconds / 6):
            files.write_text(lease_path, owner)

    heartbeat_thread = threading.Thread(target=renew_lease, daemon=True)
    heartbeat_thread.start()
    try:
        warehouse.refresh()
        yield
    finally:
        stop_event.set()
        heartbeat_thread.join()
        files.write_text(f"{lease_path}.ended", owner)


def _is_lease_active(
    warehouse: Warehouse, lease_path: str, lease_seconds: float
) -> bool:
    files = warehouse.files
    renewed_at = files.modified_at(lease_path)
    deadline = time.monotonic() + lease_seconds
    while not files.exists(f"{lease_path}.ended") and time.monotonic() < deadline:
        if files.modified_at(lease_path) != renewed_at:
            return True
        time.sleep(lease_seconds / 20)
    return False
