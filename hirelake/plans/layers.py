"""Resumable multi-layer refreshes."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

from hirelake.sources.journal import Journal

log = logging.getLogger(__name__)


def build_layers(
    layers: dict[str, Callable[[], DataFrame]], journal: Journal, input_hash: str
) -> None:
    """Build the layers in order, recording each outcome and row count in the journal.

    If the last refresh is incomplete and has the same ``input_hash``, only its remaining
    layers are built. If the inputs have changed, all layers are rebuilt.
    """
    names, last_entry = list(layers), journal.latest()
    can_resume = last_entry.get("inputs") == input_hash
    start = (
        names.index(last_entry["layer"]) + (last_entry["outcome"] == "ok")
        if can_resume
        else 0
    )
    for name in names[start:] or names:
        try:
            row_count = layers[name]().count()
        except Exception as error:
            journal.add(
                {
                    "layer": name,
                    "outcome": "failed",
                    "error": str(error),
                    "inputs": input_hash,
                }
            )
            raise
        journal.add(
            {"layer": name, "outcome": "ok", "rows": row_count, "inputs": input_hash}
        )
        log.info("wrote %d rows to the %s layer", row_count, name)
