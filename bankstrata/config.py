"""Deployment configuration, loaded from a TOML file."""

import os
import re
import tomllib
from dataclasses import dataclass, field
from pathlib import Path
from typing import Any, Self


@dataclass(frozen=True)
class Config:
    """Store location, source, serving target and additional Spark settings.

    See `source_from_config` for `source` options and `target_from_config` for `serving` options.
    `prefix` is prepended to layer names so that several stores can share a catalog.
    """

    store: str
    inbox: str | None = None
    prefix: str = ""
    source: dict[str, Any] = field(default_factory=dict)
    serving: dict[str, Any] = field(default_factory=dict)
    spark: dict[str, str] = field(default_factory=dict)

    @classmethod
    def load(cls, path: str | Path) -> Self:
        """Load a TOML file, expanding `${NAME}` from the environment to keep secrets out of it."""
        return cls(
            **_expand_env_vars(tomllib.loads(Path(path).read_text(encoding="utf-8")))
        )


def _expand_env_vars(value: Any) -> Any:
    if isinstance(value, dict):
        return {
            key: _expand_env_vars(nested_value) for key, nested_value in value.items()
        }
    if isinstance(value, str):
        return re.sub(r"\$\{(\w+)\}", lambda match: os.environ[match[1]], value)
    return value
