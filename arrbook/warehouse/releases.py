"""Versioned mart releases, staged alongside the published version and published atomically."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrbook.book import Book
from arrbook.functions.frames import union_by_name
from arrbook.operators.quality import compare_versions
from arrbook.sources import files
from arrbook.warehouse.marts import MARTS, refresh_marts
from arrbook.warehouse.review import CHECKS, run_checks
from arrbook.warehouse.store import RELEASES, Warehouse

BASE = "base"
CANDIDATE = "candidate"
PUBLISHED = "published"


class ReleaseStore:
    """Labelled versions of all seven marts.

    Each build is written to a new, immutable directory. A label references a version through an empty pointer file
    named with a sequence number and the version name; the highest number is current. Creating that file is atomic,
    so readers always see a complete version. Cleanup of old versions is left to the storage retention policy.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self._spark = warehouse.spark
        self._location = warehouse.path(RELEASES)

    def open(self, label: str = PUBLISHED) -> Warehouse:
        """Return the version that a label currently points to. Later releases do not affect it."""
        pointers = self._pointers(label)
        if not pointers:
            raise FileNotFoundError(f"{self._location} has no version labelled {label}")
        return self._version(pointers[-1].partition(".")[2])

    def has(self, label: str) -> bool:
        """Return whether the label has ever been assigned to a version."""
        return bool(self._pointers(label))

    def build(self, label: str, book: Book) -> Warehouse:
        """Write the book's marts as a new version and assign the label once the build is complete."""
        version = self._version(f"{label}-{uuid.uuid4().hex}")
        refresh_marts(version, book)
        self.point(label, version)
        return version

    def point(self, label: str, version: Warehouse) -> None:
        """Point a label at the given version."""
        pointers = self._pointers(label)
        sequence_number = int(pointers[-1].partition(".")[0]) + 1 if pointers else 0
        pointer_name = f"{sequence_number:08}.{version.location.rpartition('/')[2]}"
        files.write_text(
            self._spark, files.join(self._location, "labels", label, pointer_name), ""
        )

    def _pointers(self, label: str) -> list[str]:
        return files.list_entry_names(
            self._spark, files.join(self._location, "labels", label)
        )

    def _version(self, name: str) -> Warehouse:
        return Warehouse(self._spark, files.join(self._location, "versions", name))


def publish_release(
    warehouse: Warehouse, base_book: Book, candidate_book: Book
) -> DataFrame:
    """Build both versions, and publish the candidate if it passes all checks, otherwise the base.

    Returns a per-mart diff of the two versions. Rows that fail a check are quarantined in the candidate version.
    """
    releases = ReleaseStore(warehouse)
    base = releases.build(BASE, base_book)
    if not releases.has(PUBLISHED):
        releases.point(PUBLISHED, base)
    candidate = releases.build(CANDIDATE, candidate_book)
    violation_counts = {
        CHECKS[row.check_name].mart: row.violations
        for row in run_checks(candidate).collect()
    }
    label, selected_version = (
        (BASE, base) if any(violation_counts.values()) else (CANDIDATE, candidate)
    )
    releases.point(PUBLISHED, selected_version)
    return union_by_name(
        compare_versions(base.table(name), candidate.table(name), layout.key).select(
            F.lit(name).alias("mart_name"),
            "*",
            F.lit(violation_counts.get(name, 0)).cast("bigint").alias("violations"),
            F.lit(label).alias("published_version"),
        )
        for name, layout in MARTS.items()
    )
