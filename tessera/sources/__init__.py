"""Sources: where collections live, their declared schemas and the readers."""

from tessera.sources.catalog import Source, SourceSet
from tessera.sources.schemas import FEATURE, INFERENCE, KINDS, LABEL, SignalKind

__all__ = ["FEATURE", "INFERENCE", "KINDS", "LABEL", "SignalKind", "Source", "SourceSet"]
