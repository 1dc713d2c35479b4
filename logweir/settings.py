"""Job settings in three layers: defaults, a properties file and system properties."""

import re
from collections.abc import Iterable, Iterator, Mapping
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import SparkSession

from logweir.errors import SettingsError

# Default source settings for the staged job.
SOURCE_DEFAULTS = {
    "topic": "input-topic",
    "group.id": "my-group",
    "security.protocol": "SASL_PLAINTEXT",
    "sasl.mechanism": "PLAIN",
}

# Settings whose names contain one of these words hold credentials and are always masked.
SECRET_WORDS = ("password", "jaas")
MASK = "***"

# Logs use a broader masking pattern, since any consumer property can be passed through.
_SENSITIVE_NAME_PATTERN = re.compile(
    "|".join((*SECRET_WORDS, "secret", "token", r"\.key$")), re.IGNORECASE
)

# Prefixes that mark a JVM system property or a Spark setting as a job setting.
_SYSTEM_PREFIXES = ("logweir.", "spark.logweir.")
_BLANKS = " \t"
_BOOLEAN_VALUES = {"true": True, "false": False}


def parse_properties(lines: Iterable[str]) -> dict[str, str]:
    """Parse ``name=value`` and ``name: value`` lines, keeping the last value for duplicate names.

    Lines that start with ``#`` or ``!`` are comments. Escapes and line continuations are not
    supported, so a value such as a JAAS entry can be pasted in verbatim.
    """
    properties = {}
    for line in lines:
        name, *value = (
            part.strip(_BLANKS) for part in re.split("[=:]", line, maxsplit=1)
        )
        if name and name[0] not in "#!":
            properties[name] = "".join(value)
    return properties


def system_properties(spark: SparkSession) -> dict[str, str]:
    """Settings given as ``-Dlogweir.NAME=...`` or ``--conf spark.logweir.NAME=...``."""
    jvm_props = spark._jvm.java.lang.System.getProperties()
    properties = {
        name: jvm_props.getProperty(name) for name in jvm_props.stringPropertyNames()
    }
    properties.update(spark.conf.getAll)
    return {
        name.removeprefix(prefix): value
        for prefix in _SYSTEM_PREFIXES
        for name, value in properties.items()
        if name.startswith(prefix)
    }


def mask_secrets(settings: Mapping[str, str]) -> dict[str, str]:
    """Return a copy of ``settings`` with sensitive values masked for logging."""
    return {
        name: MASK if _SENSITIVE_NAME_PATTERN.search(name) else value
        for name, value in settings.items()
    }


def parse_instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no time zone."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


class Settings(Mapping[str, str]):
    """Layered settings in which later layers take precedence. Credentials are masked in ``repr``.

    The typed getters treat an empty value as unset, so a layer can clear a default.
    """

    def __init__(self, *layers: Mapping[str, str]):
        self._values = {
            name: value for layer in layers for name, value in layer.items()
        }

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        properties_file: str | None = None,
        overrides: Mapping[str, str] | None = None,
    ) -> "Settings":
        """Load a properties file, then apply system properties and finally ``overrides``."""
        try:
            text = (
                Path(properties_file).read_text(encoding="utf-8")
                if properties_file
                else ""
            )
        except OSError as error:
            raise SettingsError(
                f"cannot read {properties_file}: {error.strerror}"
            ) from error
        return cls(
            parse_properties(text.split("\n")),
            system_properties(spark),
            overrides or {},
        )

    def with_defaults(self, defaults: Mapping[str, str]) -> "Settings":
        return Settings(defaults, self)

    def text(self, name: str) -> str:
        if not self.get(name):
            raise SettingsError(f"setting {name!r} is required")
        return self[name]

    def integer(self, name: str, default: int | None = None) -> int | None:
        return self._typed(name, int, "a whole number", default)

    def number(self, name: str, default: float | None = None) -> float | None:
        return self._typed(name, float, "a number", default)

    def flag(self, name: str, default: bool = False) -> bool:
        return self._typed(
            name, lambda value: _BOOLEAN_VALUES[value.lower()], "true or false", default
        )

    def instant(
        self, name: str, default: datetime | None = None, required: bool = False
    ) -> datetime | None:
        if required:
            self.text(name)
        return self._typed(name, parse_instant, "an ISO 8601 time", default)

    def _typed(self, name, parse, expected, default):
        if not self.get(name):
            return default
        try:
            return parse(self[name])
        except (KeyError, ValueError):
            raise SettingsError(f"setting {name!r} must be {expected}") from None

    def __getitem__(self, name: str) -> str:
        return self._values[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._values)

    def __len__(self) -> int:
        return len(self._values)

    def __repr__(self) -> str:
        return f"Settings({mask_secrets(self)})"
