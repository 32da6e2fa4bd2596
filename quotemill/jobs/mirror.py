"""Replicate a history to the catalog while the source stays in use.

Use this to migrate a history from a directory to the catalog, increase its bucket count as the market grows, or
back it up to another store. The first run is a full copy and later runs are incremental. To cut over, run it one
last time between two loads and then point the jobs at the replica.
"""

import hashlib
import logging
from itertools import batched

from quotemill.jobs.catalog_history import CatalogHistory
from quotemill.sources.files import HadoopFileSystem
from quotemill.sources.stores import StoredHistory

log = logging.getLogger(__name__)


def mirror_history(
    source: StoredHistory, replica: CatalogHistory, days_per_load: int = 30
) -> dict[str | None, str]:
    """Sync ``replica`` with ``source`` and return each snapshot's status: ``copied``, ``unchanged`` or ``dropped``.

    The replica records each snapshot's source version, so changes are detected without opening data files. Changed
    snapshots are copied in batches of ``days_per_load``, each read back and verified before it is visible to readers.
    An interrupted run resumes after its last complete batch. The None key covers rows with no parseable process date.

    A replica containing snapshots from any other source is rejected, so swapping the arguments cannot lose data.
    """
    source_uri = HadoopFileSystem(replica.table.spark, source.path).qualified(
        source.path
    )
    source_prefix = f"copy of {hashlib.sha256(source_uri.encode()).hexdigest()[:16]}"
    replica_versions = {
        day: version.source
        for day, version in replica.table.versions().items()
        if version.source
    }
    if not all(
        version_tag.startswith(source_prefix)
        for version_tag in replica_versions.values()
    ):
        raise ValueError(
            f"{replica.path} holds snapshots that are not copies from {source.path}."
        )
    source_versions = {
        day: f"{source_prefix} {source.fingerprint((day,))}"
        for (day,) in source.partitions()
    }
    changed_dates = [
        day
        for day in source_versions
        if replica_versions.get(day) != source_versions[day]
    ]
    for days in batched(changed_dates, days_per_load):
        staged = replica.table.stage(source.read(days))
        replica.table.verify(staged)
        replica.table.switch(staged, {day: source_versions[day] for day in days})
        log.info("Copied %d rows of %d snapshots.", staged.rows, len(days))
    deleted_dates = [day for day in replica_versions if day not in source_versions]
    replica.drop(deleted_dates)
    return (
        dict.fromkeys(source_versions, "unchanged")
        | dict.fromkeys(changed_dates, "copied")
        | dict.fromkeys(deleted_dates, "dropped")
    )
