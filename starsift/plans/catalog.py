"""Registry of jobs by name, used by the CLI and schedulers."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from starsift.plans import (
    analysis,
    encoding,
    end_to_end,
    evaluation,
    features,
    ingest,
    products,
    profile,
    scoring,
    splits,
    streams,
    text,
    training,
)

# Listed in typical workflow order.
JOB_MODULES = (
    ingest,
    text,
    splits,
    profile,
    features,
    encoding,
    training,
    scoring,
    evaluation,
    analysis,
    products,
    streams,
    end_to_end,
)

# A job is a public function defined in one of these modules that takes ``data_dir``.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in JOB_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
    and "data_dir" in inspect.signature(member).parameters
}
