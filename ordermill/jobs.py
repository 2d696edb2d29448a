"""Registry of all jobs, keyed by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from ordermill import streaming
from ordermill.plans import identity, load, predictions, quality, rates, reports, upkeep

Job = Callable[..., DataFrame]

PACKAGES = (load, quality, rates, reports, upkeep, streaming, identity, predictions)

JOBS: dict[str, Job] = {
    name: getattr(package, name) for package in PACKAGES for name in package.__all__
}
