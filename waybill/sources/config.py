"""Configuration: subject rules, keys and metric specifications, checked before any message is read."""

import json
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from typing import NamedTuple, TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.errors import ConfigError, require, require_choice
from waybill.functions import subjects

AES_GCM = "aes-256-gcm"
HMAC_SHA256 = "hmac-sha256"
ED25519 = "ed25519"
KEY_BYTES = 32


class RuleRow(NamedTuple):
    """A row of `subject_rules`, with its settings still as JSON text."""

    rule_id: int
    rule_set: str
    pattern: str
    settings: str


@dataclass(frozen=True)
class Rule:
    """A subject rule. Each rule set has a subclass, whose fields are the settings it understands."""

    rule_id: int
    pattern: str

    def __post_init__(self) -> None:
        require(
            subjects.is_well_formed(self.pattern), f"malformed pattern {self.pattern!r}"
        )


RuleType = TypeVar("RuleType", bound=Rule)


class RuleCatalog:
    """All subject rules, in rule order."""

    def __init__(self, rows: Iterable[tuple]):
        self.rows = sorted(RuleRow(*row) for row in rows)

    def parse(self, rule_set: str, rule_type: type[RuleType]) -> list[RuleType]:
        """The rules of one set. Unknown, missing and contradictory settings are refused."""
        rules = []
        for row in self.rows:
            if row.rule_set == rule_set:
                try:
                    rules.append(
                        rule_type(row.rule_id, row.pattern, **json.loads(row.settings))
                    )
                except (TypeError, ValueError) as error:
                    raise ConfigError(
                        f"{rule_set} rule {row.rule_id}: {error}"
                    ) from error
        return rules


@dataclass(frozen=True)
class Key:
    """A secret key, or the public key of a signer."""

    key_id: str
    algorithm: str
    key_bytes: bytes = field(repr=False)

    def __post_init__(self) -> None:
        require_choice(
            f"the algorithm of key {self.key_id}",
            self.algorithm,
            (AES_GCM, HMAC_SHA256, ED25519),
        )
        require(
            self.key_id.isprintable(), f"the key id {self.key_id!r} is not printable"
        )
        require(
            len(self.key_bytes) == KEY_BYTES,
            f"key {self.key_id} must have {KEY_BYTES} bytes",
        )


class KeyRing:
    """Keys by id. They reach tasks as rows of a join, so no query plan or event log shows them."""

    def __init__(self, keys: Iterable[Key]):
        self._keys: dict[str, Key] = {}
        for key in keys:
            require(key.key_id not in self._keys, f"key {key.key_id} is listed twice")
            self._keys[key.key_id] = key

    def get(self, key_id: str, algorithm: str) -> Key:
        """The key with this id, which must be one for this algorithm."""
        key = self._keys.get(key_id)
        require(
            key and key.algorithm == algorithm,
            f"the key ring has no {algorithm} key {key_id!r}",
        )
        return key

    def attach(
        self,
        rows: DataFrame,
        key_id: Column,
        algorithm: str,
        derive: Callable[[bytes], bytes] = bytes,
    ) -> DataFrame:
        """Add `secret`, derived from the key that each row names; null if there is no such key.

        The ring is configuration, capped in size when it is read, so it is safe to broadcast.
        """
        keys = [key for key in self._keys.values() if key.algorithm == algorithm]
        ids = pa.array([key.key_id for key in keys], pa.string())
        secrets = pa.array([derive(key.key_bytes) for key in keys], pa.binary())
        ring = rows.sparkSession.createDataFrame(
            pa.table({"secret_id": ids, "secret": secrets})
        )
        return rows.join(F.broadcast(ring), key_id == F.col("secret_id"), "left").drop(
            "secret_id"
        )


@dataclass(frozen=True)
class MetricSpec:
    """A metric that workers may record; `legacy_name` is an older alias of it."""

    name: str
    kind: str
    description: str
    legacy_name: str | None = None

    def __post_init__(self) -> None:
        require_choice(
            f"the kind of metric {self.name}",
            self.kind,
            ("counter", "gauge", "observation"),
        )
