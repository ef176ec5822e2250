"""Job input and output locations, configured through environment variables."""

from collections.abc import Mapping
from dataclasses import dataclass

from wristflow.jobs.ingest import DEFAULT_DATABASE, DEFAULT_TABLE

# Maps each setting to its environment variable.
ENV_VARIABLES = {
    "root": "BUCKET",
    "staging_path": "STAGING_PATH",
    "processed_path": "PROCESSED_PATH",
    "database": "DB_NAME",
    "table": "TABLE_NAME",
}


@dataclass(frozen=True)
class Settings:
    """Storage settings: data root (e.g. an object store bucket), paths and catalog names."""

    root: str = "."
    staging_path: str = "data/staging"
    processed_path: str = "data/processed"
    database: str = DEFAULT_DATABASE
    table: str = DEFAULT_TABLE

    @classmethod
    def from_environment(cls, environment: Mapping[str, str]) -> "Settings":
        """Build settings, overriding the defaults with any non-empty ``ENV_VARIABLES``."""
        overrides = {
            name: environment.get(env_var) for name, env_var in ENV_VARIABLES.items()
        }
        return cls(**{name: value for name, value in overrides.items() if value})

    def resolve(self, path: str) -> str:
        """Resolve ``path`` against the root unless it is absolute or has a URI scheme."""
        if path.startswith("/") or ":/" in path:
            return path
        return f"{self.root.rstrip('/')}/{path}"

    @property
    def staging(self) -> str:
        """The folder of staged CSV files."""
        return self.resolve(self.staging_path)

    @property
    def processed(self) -> str:
        """The folder of cleaned Parquet files."""
        return self.resolve(self.processed_path)
