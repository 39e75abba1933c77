"""Sheet, table and header aliases for exports that use vendor-specific names."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from importlib.resources import files

from pyspark.sql import SparkSession

from gapledger.storage.location import Location

ALIASES_SETTING = "spark.gapledger.aliases"


@dataclass(frozen=True)
class Aliases:
    """Mappings from vendor-specific names to canonical names.

    Aliases are defined as JSON, such as `{"tables": {"Media": "buyer"}, "headers": {"Ad number": "Creative ID"}}`,
    either in a file or in a session config that applies to every job.

    Attributes:
        tables: Sheet and table name aliases, in lowercase.
        headers: Header aliases, matched exactly.
    """

    tables: Mapping[str, str]
    headers: Mapping[str, str]

    @classmethod
    def of(cls, spark: SparkSession, alias_file: str | None = None) -> Aliases:
        """Load aliases from `alias_file` if given, otherwise from the session config."""
        text = (
            Location(spark, str(alias_file)).read_text()
            if alias_file
            else spark.conf.get(ALIASES_SETTING, "{}")
        )
        return cls._parse(text)

    @classmethod
    def common(cls) -> Aliases:
        """Load the bundled `common_aliases.json`, which also serves as a template for custom alias files."""
        return cls._parse(
            files(__package__)
            .joinpath("common_aliases.json")
            .read_text(encoding="utf-8")
        )

    @classmethod
    def _parse(cls, text: str) -> Aliases:
        config = json.loads(text)
        tables = {
            alias.lower(): canonical.lower()
            for alias, canonical in config.get("tables", {}).items()
        }
        return cls(tables, config.get("headers", {}))


def renamed(
    names: Sequence[str | None], aliases: Mapping[str, str]
) -> list[str | None]:
    """Replace the first alias of each canonical name with that name, unless it is already present."""
    result, existing_names = [], set(names)
    for name in names:
        canonical = aliases.get(name, name)
        result.append(name if canonical in existing_names else canonical)
        existing_names.add(canonical)
    return result
