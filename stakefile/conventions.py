"""Operator-specific overrides of the default report layout and calculations."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakefile.functions import layout
from stakefile.settings import Profile

# Envelope attributes, in the order they appear after the namespace declarations.
ENVELOPE_ATTRIBUTES = (
    "version",
    "operatorId",
    "partitionId",
    "periodType",
    "periodStart",
    "reportType",
    "reportId",
    "seqNumber",
    "dateTime",
)


@dataclass(frozen=True)
class Conventions:
    """Four independent overrides for backward compatibility with an operator's earlier filings.

    `folders` and `currencies` are keyed by the report's default folder name, which identifies the
    report everywhere except in paths. `spellings` renames envelope attributes. `legacy_balances`
    calculates activity balances with `reports.activity.legacy_balances`.
    """

    folders: Mapping[str, str] = field(default_factory=dict)
    currencies: Mapping[str, str] = field(default_factory=dict)
    spellings: Mapping[str, str] = field(default_factory=dict)
    legacy_balances: bool = False

    def __post_init__(self) -> None:
        _validate_renames(self.folders, layout.FOLDERS)
        _validate_renames(self.spellings, ENVELOPE_ATTRIBUTES)
        _validate_keys(self.currencies, layout.FOLDERS)
        for report in self.currencies:
            self.profile_for(report, Profile())

    def spelling(self, attribute: str) -> str:
        return self.spellings.get(attribute, attribute)

    def profile_for(self, report: str, profile: Profile) -> Profile:
        return replace(profile, currency=self.currencies.get(report, profile.currency))

    def stored_path(self, default_path: str) -> str:
        """Return SQL that maps a default path to its storage path by applying folder overrides."""
        return _rename_path_folders(default_path, self.folders)

    def usual_path(self, stored_path: str = "path") -> str:
        """Return SQL that maps a storage path back to its default path.

        Files under a default folder name that is no longer in use map to an unrecognized path.
        """
        retired_folders = {folder: f"{folder}.retired" for folder in self.folders}
        return _rename_path_folders(
            stored_path, retired_folders | {v: k for k, v in self.folders.items()}
        )

    def with_usual_paths(self, archive_df: DataFrame) -> DataFrame:
        """Normalize `path` to the default folder names, which all archive jobs expect."""
        return archive_df.withColumn("path", F.expr(self.usual_path()))


def _rename_path_folders(path: str, renames: Mapping[str, str]) -> str:
    cases = [
        f"WHEN startswith({path}, 'Reports/{old}/')"
        f" THEN concat('Reports/{new}', substring({path}, {len(f'Reports/{old}/')}))"
        for old, new in renames.items()
    ]
    return f"CASE {' '.join(cases)} ELSE {path} END" if cases else path


def _validate_keys(settings: Mapping[str, str], allowed_keys: Iterable[str]) -> None:
    if unknown_keys := set(settings) - set(allowed_keys):
        raise ValueError(f"{min(unknown_keys)!r} is none of {', '.join(allowed_keys)}")


def _validate_renames(
    renames: Mapping[str, str], default_names: tuple[str, ...]
) -> None:
    _validate_keys(renames, default_names)
    names = [renames.get(name, name) for name in default_names]
    for name in names:
        if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_-]*", name) or names.count(name) > 1:
            raise ValueError(f"{name!r} must be a plain name, and used only once")


# Naming and calculation conventions of the jobs that wrote the legacy files.
LEGACY = Conventions(
    folders={layout.CASINO: "Online_Casino_Games"},
    currencies={layout.CASINO: "KES"},
    spellings={
        "operatorId": "operatiorId",
        "partitionId": "partionId",
        "reportId": "reportid",
    },
    legacy_balances=True,
)
