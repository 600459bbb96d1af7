"""Reduce Python worker overhead for training jobs that run thousands of short tasks."""

import gc

import numpy as np

MAX_GC_OBJECTS = 10_000
SCRATCH_BYTES = 24 * 2**20


def prepare_for_short_tasks() -> None:
    """Reduce GC and allocation overhead. Call inside a task; takes effect on new workers and after further imports.

    Spark's workers run garbage collection after every task, and traversing library objects takes longer than
    a short task itself. Frozen objects are skipped by the collector but are still freed by reference counting.
    """
    if len(gc.get_objects()) > MAX_GC_OBJECTS:
        gc.unfreeze()
        gc.collect()
        gc.freeze()
        # Freeing a large array raises glibc's mmap threshold, so smaller arrays reuse memory instead of remapping it.
        np.empty(SCRATCH_BYTES, np.uint8)
