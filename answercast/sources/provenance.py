"""Provenance tracking to prevent reuse of stale outputs."""

import json
from collections.abc import Mapping

from answercast.sources.inputs import Inputs, ProvenanceMismatchError


class Provenance:
    """Tracks a run's settings and the fingerprints of the inputs it has read.

    Omit `inputs` for runs whose inputs are expected to change, such as streaming jobs.
    """

    def __init__(self, settings: Mapping[str, object], inputs: Inputs | None = None):
        self._settings, self._inputs = settings, inputs

    def describe(self, options: Mapping[str, object]) -> dict:
        """Build a JSON-compatible record of input fingerprints, settings and output-specific `options`."""
        fingerprints = (
            {name: self._inputs.identity(name) for name in sorted(self._inputs.used)}
            if self._inputs
            else {}
        )
        return json.loads(
            json.dumps(
                {"inputs": fingerprints, "settings": {**self._settings, **options}}
            )
        )

    def check(
        self,
        output_name: str,
        saved_record: Mapping[str, dict],
        options: Mapping[str, object],
    ) -> None:
        """Raise `ProvenanceMismatchError`, listing every mismatch, if `saved_record` does not match the current run."""
        if self._inputs:
            # Downstream outputs inherit this output's input dependencies.
            self._inputs.used.update(saved_record["inputs"])
        current_record = self.describe(options)
        mismatches = [
            f"{name} was {saved_value}, and is now {current_record[section][name]}"
            for section, entries in saved_record.items()
            for name, saved_value in entries.items()
            if current_record[section].get(name, saved_value) != saved_value
        ]
        if mismatches:
            raise ProvenanceMismatchError(
                f"{output_name} was made by a different run; use a new output folder. {'; '.join(mismatches)}"
            )
