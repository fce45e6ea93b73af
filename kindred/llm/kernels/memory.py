"""Release freed memory to keep the footprint of idle Python workers low between stages."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import wraps

from kindred.kernels.memory import release_memory


def releasing(kernel: Callable[..., Iterator]) -> Callable[..., Iterator]:
    """Decorate a batch kernel to release memory after it yields its last batch."""

    @wraps(kernel)
    def wrapper(batches: Iterator, **kwargs) -> Iterator:
        yield from kernel(batches, **kwargs)
        release_memory()

    return wrapper
