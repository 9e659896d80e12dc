"""Named data-quality rules and the columns derived from them.

A rule set is an ordered mapping of rule name to a boolean Column that is true on a pass.
A NULL test result counts as a failure, so every row is either valid or quarantined.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted execution_status values, compared case-sensitively.
STATUS_VOCABULARY = ("success", "failed", "timeout")

# Rule names in declaration order; failed-rule lists follow this order.
RULE_NAMES = ("valid_json", "agent_id_present", "status_in_vocabulary", "duration_non_negative")

TAG_COLUMN = "dq_failed_rules"


def agent_log_rules(
    vocabulary: Sequence[str] = STATUS_VOCABULARY,
    agent: str = "agent_id",
    status: str = "execution_status",
    duration: str = "duration_ms",
) -> dict[str, Column]:
    """The four rules for conformed agent-run rows.

    * valid_json: the payload gave an agent (a line that is not an object gives none)
    * agent_id_present: the agent is not empty after trimming U+0020 spaces
    * status_in_vocabulary: the status is exactly one of ``vocabulary``
    * duration_non_negative: the duration is present and at least 0
    """
    a, s, d = F.col(agent), F.col(status), F.col(duration)
    return {
        "valid_json": a.isNotNull(),
        "agent_id_present": a.isNotNull() & (F.trim(a) != F.lit("")),
        "status_in_vocabulary": s.isin(list(vocabulary)),
        "duration_non_negative": d.isNotNull() & (d >= F.lit(0)),
    }


def passes(rule: Column) -> Column:
    """Two-valued rule result: NULL becomes a failure."""
    return F.coalesce(rule, F.lit(False))


def failed_rules(rules: Mapping[str, Column]) -> Column:
    """Names of the rules a row fails, in declaration order; an empty array on a pass."""
    if not rules:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*[F.when(~passes(c), F.lit(name)) for name, c in rules.items()]))


def all_pass(tags: str | Column = TAG_COLUMN) -> Column:
    """True when a tagged row failed no rule."""
    t = F.col(tags) if isinstance(tags, str) else tags
    return F.size(t) == F.lit(0)
