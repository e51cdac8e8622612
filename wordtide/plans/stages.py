"""Track completed pipeline stages so that an interrupted run can resume."""

import logging
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from wordtide.sources.files import Files, base_name, list_files, literal_path

logger = logging.getLogger(__name__)


def fingerprint(spark: SparkSession, path: str | None) -> int | None:
    """Hash the paths, sizes and modification times of the files under a path or glob."""
    if path is None:
        return None
    file_metadata = list_files(spark, path)
    return file_metadata.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()[0]


def stage_folders(spark: SparkSession, folder: str) -> list[str]:
    """Return the output directories of any stages that have been run in ``folder``."""
    marker_paths = Files(spark).matches(f"{literal_path(folder)}/_finished/*.json")
    return [
        f"{folder}/{base_name(marker_path).removesuffix('.json')}"
        for marker_path in marker_paths
    ]


class StageRunner:
    """Run pipeline stages, each of which writes its output to ``folder/<stage>``.

    A completed stage is skipped unless its settings or input files have changed or its upstream
    stage has rerun. If ``target`` is set, that stage always runs and later stages are skipped.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        stage_names: Sequence[str],
        target: str | None = None,
    ) -> None:
        if target is not None and target not in stage_names:
            raise ValueError(f"stage must be one of {', '.join(stage_names)}")
        self._files = Files(spark)
        self._folder = folder
        self._names = list(
            stage_names[: stage_names.index(target) + 1] if target else stage_names
        )
        self._target = target

    def path(self, name: str) -> str:
        """Return the output directory of stage ``name``."""
        return f"{self._folder}/{name}"

    def run(
        self, name: str, stage_fn: Callable[[str], object], **settings: object
    ) -> None:
        """Call ``stage_fn`` with the stage's output directory if the stage needs to run."""
        if name not in self._names:
            return
        current_settings = {key: str(value) for key, value in settings.items()}
        if stage_index := self._names.index(name):
            upstream_marker = self._files.read_marker(
                self._marker(self._names[stage_index - 1])
            )
            current_settings["after"] = upstream_marker["attempt"]
        marker_path = self._marker(name)
        if (
            name != self._target
            and self._files.read_marker(marker_path).get("settings") == current_settings
        ):
            logger.info("Stage %s is up to date", name)
            return
        logger.info("Stage %s starts", name)
        self._files.write_marker(marker_path, {})
        stage_fn(self.path(name))
        self._files.write_marker(
            marker_path, {"settings": current_settings, "attempt": uuid.uuid4().hex}
        )

    def _marker(self, name: str) -> str:
        return f"{self._folder}/_finished/{name}.json"
