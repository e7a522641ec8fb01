"""Rules for merging changes into a table's existing rows."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import timedelta

from pyspark.sql import DataFrame

from millrace.operators.changes import (
    build_scd2_versions,
    latest_per_key,
    link_scd2_changes,
    drop_deletes,
)
from millrace.operators.sessions import merge_spans


@dataclass(frozen=True)
class MergeRule(ABC):
    """A per-key reduction whose result is independent of how the input is batched."""

    keys: Sequence[str]

    @abstractmethod
    def combine(self, df: DataFrame) -> DataFrame:
        """Reduce any mix of new changes and previously merged rows to the rows to store."""

    def visible(self, merged_df: DataFrame) -> DataFrame:
        """Return the reader-facing view of the merged rows."""
        return merged_df

    def to_dict(self) -> dict:
        settings = {
            k: list(v) if isinstance(v, tuple) else v for k, v in asdict(self).items()
        }
        return {"kind": type(self).__name__, **settings}

    @staticmethod
    def from_dict(rule_dict: dict) -> MergeRule:
        settings = dict(rule_dict)
        rule_classes = {
            rule_cls.__name__: rule_cls for rule_cls in MergeRule.__subclasses__()
        }
        return rule_classes[settings.pop("kind")](**settings)


@dataclass(frozen=True)
class Upsert(MergeRule):
    """SCD type 1: keep the row with the highest ``order`` for each key.

    If that row is a delete, it is retained as a tombstone and hidden from readers, so that an
    older, late-arriving upsert cannot reinsert the key.
    """

    order: Sequence[str]

    def combine(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, self.keys, self.order)

    def visible(self, merged_df: DataFrame) -> DataFrame:
        return drop_deletes(merged_df)


@dataclass(frozen=True)
class HistoryRule(MergeRule):
    """SCD type 2: one row per version, with ``valid_from``, ``valid_to`` and ``is_current``."""

    sequence: str
    tiebreak: Sequence[str]
    tracked: Sequence[str] = ()

    def combine(self, df: DataFrame) -> DataFrame:
        return link_scd2_changes(
            df, self.keys, self.sequence, self.tiebreak, self.tracked
        )

    def visible(self, merged_df: DataFrame) -> DataFrame:
        return build_scd2_versions(merged_df)


@dataclass(frozen=True)
class SessionRule(MergeRule):
    """Sessionization: new activity spans extend or merge stored sessions within ``gap_seconds``."""

    gap_seconds: float

    def combine(self, df: DataFrame) -> DataFrame:
        return merge_spans(df, self.keys, timedelta(seconds=self.gap_seconds))
