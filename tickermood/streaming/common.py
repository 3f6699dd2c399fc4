from __future__ import annotations


def run_available(stream, apply, checkpoint: str, name: str) -> None:
    """Process everything available now, micro-batch by micro-batch, then stop."""
    q = (
        stream.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .queryName(name)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
