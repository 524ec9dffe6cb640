"""Atomic table commits using versioned manifests.

Spark's overwrite mode deletes a table before its replacement is complete. Here, new data is always written
to a new subfolder, then published in a small numbered JSON manifest listing the current subfolders. An interrupted
job writes no manifest, so readers keep seeing the previous version. Nothing is overwritten or deleted.
Each table folder supports only one writer at a time.
"""

from __future__ import annotations

import json
import re
import uuid

from pyspark.sql import SparkSession

from aidloom.storage.files import Folder

_VERSION_FOLDER_PATTERN = re.compile(r"v([0-9]+)-[0-9a-f]{12}")


class VersionLog:
    """The log of published versions for a table folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = str(folder)
        self._notes = Folder(spark, f"{folder}/_versions")

    def latest(self) -> dict:
        """Return the latest manifest, including its ``number``, or an empty dict if nothing has been published."""
        manifest_names = self._notes.names()
        return (
            json.loads(self._notes.read_text(manifest_names[-1]))
            if manifest_names
            else {}
        )

    def required(self) -> dict:
        """Return the latest manifest, or raise ``FileNotFoundError`` if nothing has been published."""
        manifest = self.latest()
        if not manifest:
            raise FileNotFoundError(f"no finished table in {self.folder}")
        return manifest

    def superseded(self) -> list[str]:
        """List data folders not referenced by the latest version, excluding possible in-progress writes."""
        manifest = self.latest()
        manifest_json = json.dumps(manifest)
        matches = (
            _VERSION_FOLDER_PATTERN.fullmatch(name)
            for name in Folder(self._notes.spark, self.folder).names()
        )
        candidates = (
            match[0]
            for match in matches
            if match and int(match[1]) < next_version_number(manifest)
        )
        return [
            f"{self.folder}/{name}" for name in candidates if name not in manifest_json
        ]

    def publish(self, previous_manifest: dict, **metadata) -> dict:
        """Publish the version after ``previous_manifest``. Fails if another writer has already published it."""
        manifest = {**metadata, "number": next_version_number(previous_manifest)}
        self._notes.add_text(f"{manifest['number']:010d}.json", json.dumps(manifest))
        return manifest


def next_version_number(previous_manifest: dict) -> int:
    """Return the version number that follows the given manifest."""
    return previous_manifest.get("number", 0) + 1


def new_version_folder_name(previous_manifest: dict) -> str:
    """Generate a folder name for the next version that is unique across write attempts, including failed ones."""
    return f"v{next_version_number(previous_manifest)}-{uuid.uuid4().hex[:12]}"
