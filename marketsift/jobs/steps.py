"""Report which step of a multi-step job failed."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from marketsift.errors import StepError

log = logging.getLogger(__name__)


@contextmanager
def step(name: str) -> Iterator[None]:
    """Log the start of a step and wrap any exception it raises in a ``StepError``."""
    log.info("starting step '%s'", name)
    try:
        yield
    except Exception as error:
        raise StepError(name, error) from error
