"""Backfill a new stream's tables by replaying an existing landing table."""

from collections.abc import Sequence

from trackmill.sources.landing import Landing
from trackmill.storage.scratch import new_scratch_folder
from trackmill.streaming.inbox import Inbox, Sink


def delivery_by_poll_sql(polls: Sequence[int], num_deliveries: int) -> str:
    """Return SQL that range-partitions whole polls, in ascending order, into at most ``num_deliveries`` deliveries."""
    lower_bounds = {
        polls[len(polls) * i // num_deliveries] for i in range(num_deliveries) if polls
    }
    return " + ".join(
        ["0", *(f"int(poll_no >= {bound})" for bound in sorted(lower_bounds))]
    )


def delivery_by_hash_sql(column: str, num_deliveries: int) -> str:
    """Return SQL that hash-partitions rows by ``column`` into ``num_deliveries`` deliveries, ignoring order."""
    return f"pmod(hash({column}), {num_deliveries:d})"


def replay(landing: Landing, table: str, delivery_expr: str, sink: Sink) -> None:
    """Replay a table to ``sink`` one delivery at a time, in ascending order of ``delivery_expr``.

    The stream stops after each delivery and resumes from its checkpoint, like a scheduled job.
    """
    folder = new_scratch_folder(landing.spark, "replay")
    staging_dir = folder / "waiting"
    inbox = Inbox(table, folder / "inbox", folder / "progress")
    df = landing.table(table).selectExpr("*", f"{delivery_expr} AS delivery")
    df.write.partitionBy("delivery").parquet(staging_dir.path)
    delivery_ids = [
        int(name.removeprefix("delivery="))
        for name in staging_dir.names()
        if name.startswith("delivery=")
    ]
    inbox.folder.make_folder()
    for delivery_id in sorted(delivery_ids):
        (staging_dir / f"delivery={delivery_id}").move_to(
            inbox.folder / f"{delivery_id:06d}"
        )
        inbox.drain(sink)
